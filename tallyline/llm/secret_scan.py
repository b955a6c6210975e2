"""Detect and mask credentials with a single deterministic finite automaton (DFA) for all rules.

One pass over the bytes finds the end of every match, at a cost independent of the number of rules.
Only the matches are then rescanned backward to find their starts. The trade-off is compilation
cost: each rule with an unbounded suffix roughly doubles the number of states.
Matches of one rule are leftmost-longest and never overlap; matches of different rules may overlap.

Rows are scanned independently, regardless of `doc_id`. Null or empty text has no secrets and is
left unchanged by masking.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tallyline.llm.automata import BARRIER, Automaton, Pattern, compile_patterns
from tallyline.llm.batches import flatten, map_values
from tallyline.llm.corpus import sanitized_text

MASK = "[SECRET]"


@dataclass(frozen=True)
class SecretRule:
    """A rule that matches the greedy prefix pattern `lead` followed by the pattern `secret`.

    A match whose secret is shorter than `min_length` bytes is dropped but still consumes its text.
    """

    kind: str
    secret: str
    lead: str = ""
    min_length: int = 1
    ignore_case: bool = False


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        lead=r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        secret=r"[A-Za-z0-9+/_.=-]+",
        min_length=8,
        ignore_case=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Additional publicly documented token and key formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "service_token",
        r"(gh[pousr]_|xox[abprs]-|sk_live_|AIza|eyJhbGci)[A-Za-z0-9_.-]*[A-Za-z0-9_-]",
        min_length=24,
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\x20\x0A\x0D]+"
        r"-----END [A-Z ]*PRIVATE KEY-----",
    ),
)


def find_secrets(docs_df: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, sorted by start and then by rule order.

    A span holds its rule's `kind` and the `start` and exclusive `end` of the full match, as 0-based
    code point offsets.
    """
    span_type = "struct<kind: string, start: long, end: long>"
    spans = map_values(
        sanitized_text(), _get_cached_scanner(tuple(rules)).spans, f"array<{span_type}>"
    )
    return docs_df.select("doc_id", spans.alias("spans"))


def mask_secrets(
    docs_df: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = MASK
) -> DataFrame:
    """Replace each secret in `text` with `mask`, keeping all rows. Overlapping secrets get one mask."""
    scanner = _get_cached_scanner(tuple(rules))
    masked = map_values(
        sanitized_text(), lambda texts: scanner.masked(texts, mask), "string"
    )
    return docs_df.withColumn("text", coalesce(masked, "text"))


class _SecretScanner:
    def __init__(self, rules: tuple[SecretRule, ...]):
        patterns = [
            Pattern(f"({rule.lead})({rule.secret})", rule.ignore_case) for rule in rules
        ]
        self._rules = rules
        self._combined = compile_patterns(patterns, anywhere=True)
        self._backward = [
            compile_patterns([pattern], backward=True) for pattern in patterns
        ]
        self._leads = [
            compile_patterns(
                [Pattern(rule.lead, rule.ignore_case)] if rule.lead else []
            )
            for rule in rules
        ]

    def spans(self, texts: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in range(len(texts))]
        for row, text, matches in self._scan(texts):
            char_starts = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
            spans_by_row[row] = [
                (self._rules[rule_idx].kind, *char_starts.searchsorted([start, end]))
                for start, rule_idx, _, end in sorted(matches)
            ]
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        return pa.array(spans_by_row, pa.list_(span_type))

    def masked(self, texts: pa.Array, mask: str) -> pa.Array:
        """Return the masked texts, with null for texts in which no pattern matches."""
        masked_texts = [None] * len(texts)
        for row, text, matches in self._scan(texts):
            segments, last_end = [], 0
            for start, end in sorted(match[2:] for match in matches):
                if start > last_end or not segments:
                    segments.append(text[last_end:start])
                last_end = max(last_end, end)
            masked_texts[row] = (
                mask.encode()
                .join([*segments, text[last_end:]])
                .decode(errors="replace")
            )
        return pa.array(masked_texts, pa.string())

    def _scan(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, bytes, list[tuple[int, ...]]]]:
        """Yield (row index, bytes, matches), each match as (start, rule index, secret start, end)."""
        data, offsets = flatten(texts)
        data = np.insert(data, offsets[1:], BARRIER)
        offsets = offsets + np.arange(len(offsets))
        states = self._combined.run(data)
        last_bytes = np.flatnonzero((self._combined.accepts != 0)[states])
        match_offsets = last_bytes.searchsorted(offsets)
        for row in np.flatnonzero(np.diff(match_offsets)).tolist():
            text = data[offsets[row] : offsets[row + 1] - 1].tobytes()
            row_last_bytes = last_bytes[match_offsets[row] : match_offsets[row + 1]]
            ends, rule_bits = (
                row_last_bytes + 1 - offsets[row],
                self._combined.accepts[states[row_last_bytes]],
            )
            matches = [
                match
                for rule_idx in range(len(self._rules))
                for match in self._matches(
                    rule_idx, text, ends[rule_bits >> rule_idx & 1 == 1].tolist()
                )
            ]
            yield row, text, matches

    def _matches(
        self, rule_idx: int, text: bytes, ends: list[int]
    ) -> Iterator[tuple[int, ...]]:
        last_end = 0
        for start, end in sorted(
            _find_longest_matches(self._backward[rule_idx], text, ends).items()
        ):
            if start >= last_end:
                last_end = end
                secret_start = _find_longest_prefix_end(
                    self._leads[rule_idx], text, start, end - 1
                )
                if end - secret_start >= self._rules[rule_idx].min_length:
                    yield start, rule_idx, secret_start, end


_get_cached_scanner = lru_cache(maxsize=4)(_SecretScanner)


def _find_longest_matches(
    reverse_dfa: Automaton, text: bytes, ends: list[int]
) -> dict[int, int]:
    """Map each match start to the end of the longest match starting there.

    Scans backward from each end, last end first. A scan stops at any (position, state) pair that
    has already been visited, which keeps the work linear in the length of the matched text.
    """
    end_by_start, visited = {}, {}
    for end in reversed(ends):
        state = 0
        for position in reversed(range(end)):
            state = reverse_dfa.step(state, text[position])
            visited_states = visited.get(position, 0)
            if state == reverse_dfa.dead or visited_states >> state & 1:
                break
            visited[position] = visited_states | 1 << state
            if reverse_dfa.accepts.item(state):
                end_by_start.setdefault(position, end)
    return end_by_start


def _find_longest_prefix_end(
    automaton: Automaton, text: bytes, start: int, limit: int
) -> int:
    """Return the end of the longest match from `start` up to `limit`, or `start` if there is none."""
    state, end = 0, start
    for position in range(start, limit):
        state = automaton.step(state, text[position])
        if state == automaton.dead:
            break
        if automaton.accepts.item(state):
            end = position + 1
    return end
