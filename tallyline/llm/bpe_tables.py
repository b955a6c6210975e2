"""Lookup tables for the backtracking encoder: token pair compatibility and longest token matches."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyline.llm.vocabulary import Vocabulary

NO_TOKEN = -1

_NEVER = 1 << 62
_PAIR_SLOT_BITS = 20
_LANE_BYTES = 512


class PairTable:
    """Checks whether two tokens are compatible, i.e. BPE encodes their concatenation as that pair.

    Precomputing all pairs would take gigabits, so each task caches them in a fixed-size hash table.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._ranks: dict[tuple[int, int], int] = {}
        self._slots: np.ndarray | None = None
        # Maps each token the encoder can emit to (merge rank, left child, right child).
        self.origins = {
            token: (-1, token, token)
            for token, token_bytes in enumerate(vocabulary.tokens)
            if len(token_bytes) == 1
        }
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            if (
                left in self.origins
                and right in self.origins
                and self.allows(left, right)
            ):
                self.origins[merged] = (rank, left, right)
                self._ranks[left, right] = rank
        # Array versions of the mappings above. A final sentinel merge keeps searches in bounds.
        self._origin_table = np.zeros((3, len(vocabulary.tokens)), np.int32)
        self._origin_table.T[list(self.origins)] = list(self.origins.values())
        merges = sorted(
            (left << 31 | right, rank) for (left, right), rank in self._ranks.items()
        )
        self._merge_table = np.array([*merges, (_NEVER, _NEVER)], np.int64).T.copy()

    def allows(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible.

        Undoes their merges, latest first, to check if a merge across their boundary applies earlier.
        """
        if left == NO_TOKEN:
            return True
        ranks = self._ranks
        origins = self.origins
        rank_limit = _NEVER
        while ranks.get((left, right), _NEVER) >= rank_limit:
            (left_rank, _, inner_left), (right_rank, inner_right, _) = (
                origins[left],
                origins[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, inner_left
            elif right_rank >= 0:
                # When ranks tie, the leftmost merge is applied first.
                rank_limit, right = right_rank + 1, inner_right
            else:
                return True
        return False

    def allows_each(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorized `allows`. Each cache slot stores a pair, with its result in the lowest bit."""
        if self._slots is None:
            self._slots = np.full(1 << _PAIR_SLOT_BITS, -1, np.int64)
        pairs = left.astype(np.int64) << 31 | right
        entries = self._slots.take(self._slot_of(pairs))
        misses = np.flatnonzero(entries >> 1 != pairs)
        new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
        new_entries = new_pairs << 1 | self._work_out(
            new_pairs >> 31, new_pairs & 0x7FFFFFFF
        )
        self._slots[self._slot_of(new_pairs)], entries[misses] = (
            new_entries,
            new_entries[inverse],
        )
        return entries & 1 == 1

    def _work_out(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute `allows` for uncached pairs, undoing one merge of each undecided pair per step."""
        ranks, left_children, right_children = self._origin_table
        merges, merge_ranks = self._merge_table
        allowed = np.ones(len(left), bool)
        rows = np.flatnonzero(left != NO_TOKEN)
        left = left[rows]
        right = right[rows]
        rank_limit = _NEVER
        while len(rows):
            pairs = left << 31 | right
            merge_indices = merges.searchsorted(pairs)
            is_merged = (merges[merge_indices] == pairs) & (
                merge_ranks[merge_indices] < rank_limit
            )
            allowed[rows[is_merged]] = False
            left_rank, right_rank = ranks[left], ranks[right]
            split_left = left_rank > right_rank
            active = np.flatnonzero(~is_merged & (split_left | (right_rank >= 0)))
            rank_limit = np.where(split_left, left_rank, right_rank + 1)[active]
            left = np.where(split_left, right_children[left], left)[active]
            right = np.where(split_left, right, left_children[right])[active]
            rows = rows[active]
        return allowed

    @staticmethod
    def _slot_of(pairs: np.ndarray) -> np.ndarray:
        hashes = pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> (64 - _PAIR_SLOT_BITS)).view(np.int64)


class TokenAutomaton:
    """An Aho-Corasick automaton over the reversed tokens, which must include all single bytes.

    Scanning a text backward yields the longest token starting at each byte. Each transition consumes
    one nibble, which shrinks the full transition table to a tenth of the size.
    """

    def __init__(self, tokens: dict[bytes, int]):
        children: dict[int, int] = {}
        depths, final_states = [0], []
        for token_bytes in tokens:
            state = 0
            for nibble in token_bytes[::-1].hex():
                parent = state
                state = children.setdefault(16 * state + int(nibble, 16), len(depths))
                if state == len(depths):
                    depths.append(depths[parent] + 1)
            final_states.append(state)

        self._edges, self._depths = np.array([[0, *children], depths], np.int32)
        self._longest = np.full(len(depths), NO_TOKEN, np.int32)
        self._longest[final_states] = list(tokens.values())
        self._reach = max(map(len, tokens))
        # Only the trie is serialized; each task builds the much larger transition table from it.
        self._steps: np.ndarray | None = None

    def _complete(self) -> None:
        """Fill in each state's missing transitions and match from its failure link, breadth-first."""
        parents, nibbles = np.divmod(self._edges, 16)
        table = np.zeros((len(parents), 16), np.int32)
        longest = self._longest
        table[parents[1:], nibbles[1:]] = np.arange(1, len(parents))
        failure_links = np.zeros(len(parents), np.int32)
        for depth in range(2, 2 * self._reach + 1):
            level = np.flatnonzero(self._depths == depth)
            if depth > 2:
                failure_links[level] = table[
                    failure_links[parents[level]], nibbles[level]
                ]
            suffixes = failure_links[level]
            table[level] = np.where(table[level] > 0, table[level], table[suffixes])
            longest[level] = np.where(
                longest[level] != NO_TOKEN, longest[level], longest[suffixes]
            )
        table *= 16
        self._steps = table.ravel()

    def longest_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each byte that does not cross a text boundary.

        The flattened texts must be non-empty. Bytes are split into lanes for a vectorized scan, each
        with a warm-up overlap equal to the maximum token length.
        """
        if self._steps is None:
            self._complete()
        n_lanes = len(data) // _LANE_BYTES + 1
        width = _LANE_BYTES + self._reach

        def split_into_lanes(values: np.ndarray) -> np.ndarray:
            padded = np.pad(
                values, (0, n_lanes * _LANE_BYTES + self._reach - len(values))
            )
            return sliding_window_view(padded, width)[::_LANE_BYTES].T.copy()

        has_next = np.ones(len(data), bool)
        has_next[offsets[1:] - 1] = False
        columns = split_into_lanes(data)
        has_next = split_into_lanes(has_next)
        states = np.zeros((width + 1, n_lanes), np.int32)
        for step in reversed(range(width)):
            mid_states = self._steps.take(
                states[step + 1] * has_next[step] + (columns[step] >> 4)
            )
            states[step] = self._steps.take(mid_states + (columns[step] & 15))
        return self._longest.take(states[:_LANE_BYTES].T.ravel()[: len(data)] >> 4)
