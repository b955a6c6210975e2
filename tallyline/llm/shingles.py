"""Compute five-word shingle sets and b-bit MinHash signatures for batches of texts.

Words are split on ASCII whitespace and ASCII letters are lowercased. A text of one to four words
yields a single shingle containing all of them.

A signature has 120 12-bit *symbols*, packed five per 64-bit *chunk* (Li and König 2010). For two
sets with Jaccard similarity s, each symbol differs with probability just under 1 - s.
"""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallyline.llm.batches import (
    flatten,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    unflatten,
)

SHINGLE_WORDS = 5
SYMBOL_BITS = 12
SYMBOLS_PER_CHUNK = 5
N_CHUNKS = 24

SKETCH_TYPE = "n_shingles long, digest binary, signature array<long>"

_HASH_BATCH_SIZE = 1 << 16


def sketch_texts(texts: pa.Array) -> pa.Array:
    """Return the size, 128-bit digest and MinHash signature of each text's shingle set."""
    hashes, offsets = _hash_shingle_sets(texts)
    non_empty = np.flatnonzero(np.diff(offsets))
    digests = np.zeros((len(texts), 2), np.uint64)
    digests[non_empty] = np.add.reduceat(
        np.column_stack([hashes, mix64(hashes)]), offsets[non_empty]
    )
    signatures = np.zeros((len(texts), N_CHUNKS), np.int64)
    signatures[non_empty] = _compute_signatures(
        hashes.astype(np.uint32), offsets[non_empty]
    )
    row_offsets = np.arange(len(texts) + 1)
    sketches = {
        "n_shingles": np.diff(offsets),
        "digest": unflatten(digests.ravel(), 2 * row_offsets),
        "signature": pa.ListArray.from_arrays(
            N_CHUNKS * row_offsets, signatures.ravel()
        ),
    }
    return pa.StructArray.from_arrays(sketches.values(), list(sketches))


def hash_shingles(texts: pa.Array) -> pa.Array:
    """Return a list per text with the 64-bit hash of each distinct shingle."""
    hashes, offsets = _hash_shingle_sets(texts)
    return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))


class ShingleSets:
    """Exact shingle sets for a batch of texts. Shingles are compared by their words, not by hash."""

    def __init__(self, texts: pa.Array):
        _, shingles, offsets = _build_shingles(texts)
        shingle_bytes = unflatten(
            shingles.T.ravel(), SHINGLE_WORDS * np.arange(offsets[-1] + 1)
        )
        encoded = shingle_bytes.dictionary_encode()
        self._members, self._offsets = _dedup_per_text(
            np.array(encoded.indices), offsets
        )
        self._marked = np.zeros(len(encoded.dictionary), bool)
        self.sizes = np.diff(self._offsets)

    def count_shared(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Count the shingles that the text at `row` shares with each of `other_rows`."""
        shingle_ids = self._members[self._offsets[row] : self._offsets[row + 1]]
        self._marked[shingle_ids] = True
        is_shared = self._marked[
            self._members[
                concat_ranges(self._offsets[other_rows], self.sizes[other_rows])
            ]
        ]
        self._marked[shingle_ids] = False
        return np.diff(
            lengths_to_offsets(is_shared)[lengths_to_offsets(self.sizes[other_rows])]
        )


def _build_shingles(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, a word id matrix with one column per shingle, and per-text offsets.

    The shingle of a short text is padded with -1.
    """
    data, offsets = flatten(texts)
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    is_start = np.append(True, ~in_word)
    is_start[offsets] = True
    is_start = is_start[:-1] & in_word
    word_bytes = data[in_word]
    word_bytes |= (word_bytes - np.uint8(ord("A")) < 26).view(np.uint8) << 5
    word_offsets = np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    words = unflatten(word_bytes, word_offsets).dictionary_encode()

    first_word_idx = np.flatnonzero(is_start).searchsorted(offsets)
    n_words = np.diff(first_word_idx)
    n_shingles = np.maximum(n_words - SHINGLE_WORDS + 1, n_words > 0)
    pad_width = SHINGLE_WORDS - 1
    padded = np.insert(
        words.indices.to_numpy(), np.repeat(first_word_idx[1:], pad_width), -1
    )
    starts = concat_ranges(
        first_word_idx[:-1] + pad_width * np.arange(len(texts)), n_shingles
    )
    shingles = np.stack(
        [padded[position:].take(starts) for position in range(SHINGLE_WORDS)]
    )
    return words.dictionary, shingles, lengths_to_offsets(n_shingles)


def _hash_shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    vocabulary, shingles, offsets = _build_shingles(texts)
    words = vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, [*words, b""]), np.uint64)
    hashes = np.zeros(offsets[-1], np.uint64)
    for word_ids in shingles:
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes.take(word_ids)
    return _dedup_per_text(mix64(hashes), offsets)


def _dedup_per_text(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's values in place and return the deduplicated values and their offsets."""
    for text_values in np.split(values, offsets[1:-1]):
        text_values.sort()
    is_first = np.zeros(len(values) + 1, bool)
    is_first[run_offsets(values)] = is_first[offsets] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return values[unique_idx], unique_idx.searchsorted(offsets)


def _compute_signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute the packed MinHash signatures of the non-empty sets beginning at `starts`."""
    n_symbols = N_CHUNKS * SYMBOLS_PER_CHUNK
    multipliers = (
        mix64(np.arange(1, n_symbols + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    minima = np.full((n_symbols, len(starts)), np.iinfo(np.uint32).max, np.uint32)
    for batch_start in range(0, len(hashes), _HASH_BATCH_SIZE):
        batch, batch_end = (
            hashes[batch_start : batch_start + _HASH_BATCH_SIZE],
            batch_start + _HASH_BATCH_SIZE,
        )
        set_slice = slice(
            starts.searchsorted(batch_start, "right") - 1,
            starts.searchsorted(batch_end),
        )
        local_starts = np.maximum(starts[set_slice] - batch_start, 0)
        batch_minima = [
            np.minimum.reduceat(batch * multiplier, local_starts)
            for multiplier in multipliers
        ]
        minima[:, set_slice] = np.minimum(minima[:, set_slice], batch_minima)
    symbols = (mix64(minima.T.astype(np.uint64)) >> (64 - SYMBOL_BITS)).astype(np.int64)
    shifts = SYMBOL_BITS * np.arange(SYMBOLS_PER_CHUNK)
    return (symbols.reshape(len(starts), N_CHUNKS, SYMBOLS_PER_CHUNK) << shifts).sum(
        axis=2
    )
