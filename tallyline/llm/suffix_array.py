"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan 2009), and their LCP arrays.

A suffix is *S-type* (smaller) if it sorts before the suffix at the next position, and *L-type*
(larger) otherwise. An S-type suffix preceded by an L-type suffix is *leftmost S-type* (LMS). The
LMS suffixes are sorted by recursing on a text of at most half the length, and two linear passes
then induce the order of the remaining suffixes.
"""

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tallyline.llm.batches import lengths_to_offsets, unflatten

_PENDING = -1
_CHUNK_BITS = 15
_MAX_COMPARISON_WIDTH = 1024


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order."""
    if not len(data):
        return np.empty(0, np.int32)
    text = np.zeros(len(data) + 1, np.uint16)
    np.add(data, 1, out=text[:-1], dtype=np.uint16)
    return _sort_suffixes(text)[1:]


def permuted_lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor in `order`.

    Results are in text order. If both suffixes are preceded by the same byte, the LCP is one less
    than at the previous position, so only the remaining positions are compared (Kärkkäinen, Manzini
    and Puglisi 2009).
    """
    n = len(data)
    predecessors = np.full(n, n, np.int32)
    predecessors[order[1:]] = order[:-1]
    is_irreducible = predecessors == 0
    is_irreducible[:1] = True
    is_irreducible[1:] |= data[:-1] != data.take(predecessors[1:] - 1)

    padded = np.concatenate([data, np.zeros(_MAX_COMPARISON_WIDTH, np.uint8)])
    match_ends = np.zeros(n, np.int32)
    pos = np.flatnonzero(is_irreducible)
    prev_pos = predecessors[pos]
    matched = 0
    width = 16
    while len(pos):
        windows = sliding_window_view(padded[matched:], width)
        differs = windows[pos] != windows[prev_pos]
        first_diff = differs.argmax(axis=1)
        is_equal = (first_diff == 0) & ~differs[:, 0]
        max_lcp = n - np.maximum(pos, prev_pos)
        match_ends[pos] = pos + np.minimum(
            matched + np.where(is_equal, width, first_diff), max_lcp
        )
        matched += width
        active = is_equal & (matched < max_lcp)
        pos = pos[active]
        prev_pos = prev_pos[active]
        width = min(matched, _MAX_COMPARISON_WIDTH)
    return np.maximum.accumulate(match_ends) - np.arange(n, dtype=np.int32)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text terminated by a unique 0 sentinel."""
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)

    # Induced sorting orders the LMS substrings regardless of their initial order within a bucket.
    lms_by_symbol = (
        np.sort(text[lms_starts].astype(np.int64) << 32 | lms_starts) & 0xFFFFFFFF
    )
    order = buckets.induce(lms_by_symbol)
    sorted_lms = order[is_lms.take(order)]
    ranks = _rank_lms_substrings(text, lms_starts, sorted_lms)
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_starts.take(_sort_suffixes(ranks))
    return buckets.induce(sorted_lms)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols takes the type of its last one."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    run_is_s_type = (text[:-1] < text[1:])[run_ends]
    return np.append(np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    text: np.ndarray, lms_starts: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, in text order."""
    index = np.empty(len(text), np.int32)
    index[lms_starts] = np.arange(len(lms_starts))
    index = index.take(sorted_lms)
    substrings = unflatten(text, np.append(lms_starts, len(text))).take(index)
    end_symbols = np.append(text[lms_starts[1:]], 0).take(index)
    differs = pc.not_equal(substrings[1:], substrings[:-1]).to_numpy(
        zero_copy_only=False
    )
    ranks = np.zeros(len(lms_starts), np.int32)
    ranks[index[1:]] = np.cumsum(differs | (end_symbols[1:] != end_symbols[:-1]))
    return ranks


class _Buckets:
    """Suffix array buckets keyed by first symbol, with L-type suffixes before S-type in each."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self._text = text
        sizes = np.bincount(2 * text + is_s_type, minlength=2 * (int(text.max()) + 1))
        self._offsets = lengths_to_offsets(sizes)[::2]
        self._holds_smaller = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        # The symbol preceding each suffix if it has the type that the pass induces, otherwise 0.
        self._larger_before = np.roll(text * ~is_s_type, 1)
        self._smaller_before = np.roll(text * is_s_type, 1)

    def induce(self, lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from LMS positions sorted by first symbol."""
        n, symbols = len(self._text), self._text.take(lms)
        cumulative_counts = np.cumsum(
            np.bincount(symbols, minlength=len(self._offsets) - 1)
        )
        # Suffix 0 has no preceding symbol, so it is a safe filler for slots the first pass skips.
        order = np.where(self._holds_smaller, np.int32(0), np.int32(_PENDING))
        order[
            (self._offsets[1:] - cumulative_counts).take(symbols) + np.arange(len(lms))
        ] = lms
        _induce_sort(order, self._larger_before, self._offsets[:-1].copy())
        order[1:][self._holds_smaller[1:]] = _PENDING
        reversed_order = order[::-1].copy()
        _induce_sort(reversed_order, self._smaller_before, n - self._offsets[1:])
        return reversed_order[::-1].copy()


def _induce_sort(
    order: np.ndarray, preceding_symbols: np.ndarray, free_slots: np.ndarray
) -> None:
    """Scan `order` and write each suffix's left neighbor to the next free slot of its bucket.

    Only pending slots are written, so entries before the first one can be processed as a batch.
    """
    chunk_indices = np.arange(1 << _CHUNK_BITS)
    n_processed, chunk_size = 0, len(chunk_indices)
    while n_processed < len(order):
        chunk = order[n_processed : n_processed + chunk_size]
        min_index = chunk.argmin()
        if chunk[min_index] == _PENDING:
            chunk = chunk[:min_index]
        n_processed += len(chunk)
        chunk_size = min(4 * len(chunk) + 1024, len(chunk_indices))

        symbols = preceding_symbols.take(chunk)
        positions = (symbols != 0).nonzero()[0]
        keys = symbols.take(positions).astype(np.int64) << _CHUNK_BITS | positions
        keys.sort()
        symbols = keys >> _CHUNK_BITS
        indices = chunk_indices[: len(keys)]
        slots = free_slots.take(symbols) + indices
        slots[1:] -= np.maximum.accumulate(indices[1:] * (symbols[1:] != symbols[:-1]))
        order[slots] = chunk.take(keys & (len(chunk_indices) - 1)) - 1
        free_slots[symbols] = slots + 1
