"""Compile regular expressions into transition tables for minimal deterministic automata (DFAs).

Patterns are ASCII and match bytes. They support literals, `\\xHH`, character classes, groups, `|`,
`?`, `*`, `+` and `{m,n}`. A backslash escapes any punctuation. Anchors and `.` are not supported.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe separator between texts.
BARRIER = 0xFF

_LANE_BYTES = 256
_CHARACTER = r"\\x[0-9A-Fa-f]{2}|\\\W|[^\\]"
_TOKEN = re.compile(rf"\[(?:\\.|[^\]\\])+\]|\{{\d+(?:,\d*)?\}}|{_CHARACTER}|\\")
_CLASS_ITEM = re.compile(rf"({_CHARACTER})(?:-({_CHARACTER}))?")
_QUANTIFIERS = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}


class Pattern(NamedTuple):
    """A regular expression with a flag for case-insensitive matching."""

    text: str
    ignore_case: bool = False


@dataclass(frozen=True)
class Automaton:
    """A DFA with initial state 0, where `table[state, byte_class[byte]]` is the next state.

    `accepts[state]` is a bitmask of the patterns with a match ending in that state. `dead` is the
    state from which no accepting state is reachable, or -1 if there is none.
    """

    byte_class: np.ndarray
    table: np.ndarray
    accepts: np.ndarray
    dead: int

    def step(self, state: int, byte: int) -> int:
        return self.table.item(state, self.byte_class.item(byte))

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte.

        The input is split into lanes for a vectorized scan, each starting from state 0. If the
        previous lane ended in another state, a lane's states are recomputed until both runs converge.
        """
        n_lanes = -(-len(data) // _LANE_BYTES)
        classes = np.resize(self.byte_class[data], (n_lanes, _LANE_BYTES)).T.copy()
        states = np.empty(classes.shape, np.int32)
        current = np.zeros(n_lanes, np.int32)
        flat_table = self.table.ravel()
        for column, next_states in zip(classes, states):
            current = flat_table.take(
                current * self.table.shape[1] + column, out=next_states
            )
        states = states.T.ravel()[: len(data)]
        for position in ((np.flatnonzero(current) + 1) * _LANE_BYTES).tolist():
            while position < len(data):
                state = self.step(states.item(position - 1), data.item(position))
                if state == states.item(position):
                    break
                states[position] = state
                position += 1
        return states


def compile_patterns(
    patterns: Sequence[Pattern], anywhere: bool = False, backward: bool = False
) -> Automaton:
    """Compile up to 63 patterns into a single DFA.

    Matches are anchored at the first byte unless `anywhere` is set. If `backward` is set, the DFA
    matches input that is read from the last byte to the first.
    """
    if len(patterns) > 63:
        raise ValueError("an automaton takes at most 63 patterns")
    nfa = _GlushkovNFA(backward)
    fragments = [nfa.add(pattern) for pattern in patterns]
    if any(fragment.optional for fragment in fragments):
        raise ValueError("a pattern must not match the empty text")
    return _minimize_dfa(*_subset_construction(nfa, fragments, anywhere))


class _Fragment(NamedTuple):
    """A subexpression's first and last positions, as bitsets, and whether it can match empty."""

    first: int = 0
    last: int = 0
    optional: bool = True


class _GlushkovNFA:
    """A Glushkov NFA, with one state for each byte position in the patterns."""

    def __init__(self, backward: bool):
        self.matches: list[set[int]] = [set()]
        self.follows: list[int] = [0]
        self._backward = backward

    def add(self, pattern: Pattern) -> _Fragment:
        self._pattern, self._tokens, self._at = (
            pattern,
            [*_TOKEN.findall(pattern.text), ""],
            0,
        )
        fragment = self._alternatives(closed_by="")
        self.follows[0] |= fragment.first
        return fragment

    def _alternatives(self, closed_by: str) -> _Fragment:
        fragment = _Fragment(optional=False)
        while True:
            branch = _Fragment()
            while self._tokens[self._at] not in ("|", ")", ""):
                branch = self._then(branch, self._repetition())
            fragment = _Fragment(
                *(left | right for left, right in zip(fragment, branch))
            )
            if (token := self._take()) == closed_by:
                return fragment
            if token != "|":
                raise ValueError(f"unbalanced brackets in {self._pattern.text}")

    def _repetition(self) -> _Fragment:
        start, copies = self._at, [self._atom()]
        token = self._tokens[self._at]
        bounds = re.fullmatch(r"\{(\d+)(,?)(\d*)\}", _QUANTIFIERS.get(token, token))
        if not bounds:
            return copies[0]
        min_repeats = int(bounds[1])
        unbounded = bounds[2] and not bounds[3]
        n_copies = max(min_repeats, 1) if unbounded else int(bounds[3] or min_repeats)
        while len(copies) < n_copies:
            self._at = start
            copies.append(self._atom())
        self._take()
        if unbounded:
            self._link(copies[-1], copies[-1])
        fragment = _Fragment()
        for index in reversed(range(n_copies)):
            fragment = self._then(copies[index], fragment)
            fragment = fragment._replace(
                optional=fragment.optional or index >= min_repeats
            )
        return fragment

    def _atom(self) -> _Fragment:
        if (token := self._take()) == "(":
            return self._alternatives(closed_by=")")
        self.matches.append(_parse_byte_set(token, self._pattern))
        self.follows.append(0)
        position_bit = 1 << (len(self.matches) - 1)
        return _Fragment(position_bit, position_bit, False)

    def _take(self) -> str:
        self._at += 1
        return self._tokens[self._at - 1]

    def _then(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        if self._backward:
            head, tail = tail, head
        self._link(head, tail)
        return _Fragment(
            head.first | (tail.first if head.optional else 0),
            tail.last | (head.last if tail.optional else 0),
            head.optional and tail.optional,
        )

    def _link(self, head: _Fragment, tail: _Fragment) -> None:
        for position in _members(head.last):
            self.follows[position] |= tail.first


def _parse_byte_set(token: str, pattern: Pattern) -> set[int]:
    """Return the set of bytes matched by a literal or character class."""

    def parse_byte(character: str) -> int:
        return int(character[2:], 16) if len(character) == 4 else ord(character[-1])

    negated = token.startswith("[^")
    items = token[1 + negated : -1] if token.startswith("[") else token
    if (
        not token.isascii()
        or token in "[.^$?*+"
        or token[0] == "{"
        or _CLASS_ITEM.sub("", items)
    ):
        raise ValueError(f"{token} is not supported at its place in {pattern.text}")
    matched = bytes(
        byte
        for low, high in _CLASS_ITEM.findall(items)
        for byte in range(parse_byte(low), parse_byte(high or low) + 1)
    )
    if pattern.ignore_case:
        matched += matched.swapcase()
    return {byte for byte in range(BARRIER) if (byte in matched) != negated}


def _members(bit_set: int) -> Iterator[int]:
    while bit_set:
        highest_bit = bit_set.bit_length() - 1
        bit_set ^= 1 << highest_bit
        yield highest_bit


def _subset_construction(
    nfa: _GlushkovNFA, fragments: list[_Fragment], anywhere: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert the NFA to a DFA and return its byte classes, transitions and accept bitmasks."""
    classes: dict[int, int] = {}
    byte_class = []
    for byte in range(256):
        match_mask = sum(
            1 << pos for pos, byte_set in enumerate(nfa.matches) if byte in byte_set
        )
        byte_class.append(classes.setdefault(match_mask, len(classes)))

    subsets, state_ids, table = [1], {1: 0}, []
    for subset in subsets:
        reachable = 0
        for position in _members(subset):
            reachable |= nfa.follows[position]
        for match_mask in classes:
            target = reachable & match_mask | anywhere
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
            table.append(state_ids[target])
    accepts = [
        sum(
            1 << index
            for index, fragment in enumerate(fragments)
            if subset & fragment.last
        )
        for subset in subsets
    ]
    transitions = np.array(table, np.int32).reshape(len(subsets), -1)
    return np.array(byte_class, np.uint8), transitions, np.array(accepts, np.int64)


def _minimize_dfa(
    byte_class: np.ndarray, table: np.ndarray, accepts: np.ndarray
) -> Automaton:
    """Minimize a DFA with Moore's algorithm, refining groups until their states are equivalent."""

    def assign_group_ids(rows: np.ndarray) -> np.ndarray:
        seen: dict[bytes, int] = {}
        return np.array(
            [seen.setdefault(row.tobytes(), len(seen)) for row in rows], np.int32
        )

    groups = assign_group_ids(accepts[:, None])
    n_groups = 0
    while groups.max() + 1 > n_groups:
        n_groups = groups.max() + 1
        groups = assign_group_ids(np.column_stack([groups, groups[table]]))
    representatives = np.unique(groups, return_index=True)[1]
    table = groups[table[representatives]]
    accepts = accepts[representatives]
    dead = np.flatnonzero(
        (table == np.arange(n_groups)[:, None]).all(axis=1) & (accepts == 0)
    )
    return Automaton(byte_class, table, accepts, int(dead[0]) if len(dead) else -1)
