"""Multi-index hashing to find all signature pairs within a given Hamming distance.

If two signatures differ in at most 47 symbols, then by the pigeonhole principle one of their 24
chunks differs in at most one (Norouzi, Punjani and Fleet 2012). Each chunk is therefore indexed
five times, omitting a different symbol position each time. Any such pair collides on at least one
of these 120 *probes*. Two sets with Jaccard similarity 0.75 fall within that distance with
probability 0.9998, rising to 0.9999996 at similarity 0.8.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, posexplode

from tallyline.llm.shingles import N_CHUNKS, SYMBOL_BITS, SYMBOLS_PER_CHUNK

MAX_DISTANCE = 2 * N_CHUNKS - 1
# A key packs the four remaining symbols into the low bits and the probe index into the high bits.
PROBE_SHIFT = SYMBOL_BITS * (SYMBOLS_PER_CHUNK - 1)

_LOWEST_BITS = sum(1 << SYMBOL_BITS * pos for pos in range(SYMBOLS_PER_CHUNK))
_TOP_BITS = _LOWEST_BITS << (SYMBOL_BITS - 1)
_OTHER_BITS = _TOP_BITS - _LOWEST_BITS


def explode_probe_keys(signatures: DataFrame) -> DataFrame:
    """Explode each row into one row per probe, replacing `signature` with the probe's `key`."""
    other_cols = [column for column in signatures.columns if column != "signature"]
    bit_offset = f"{SYMBOL_BITS} * error"
    return (
        signatures.select(*other_cols, posexplode("signature").alias("number", "chunk"))
        .withColumn("error", explode(lit(list(range(SYMBOLS_PER_CHUNK)))))
        .selectExpr(
            *other_cols,
            f"""shiftleft(bigint(number * {SYMBOLS_PER_CHUNK} + error), {PROBE_SHIFT})
                | shiftleft(shiftright(chunk, {bit_offset} + {SYMBOL_BITS}), {bit_offset})
                | (chunk & (shiftleft(1L, {bit_offset}) - 1)) AS key""",
        )
    )


def are_within_distance(
    left: np.ndarray, right: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Return a mask of the signature pairs within `MAX_DISTANCE` that share no earlier probe.

    The probe check assigns each pair to only one of the buckets in which it collides.
    """
    diff_bits = left ^ right
    mismatches = ((diff_bits & _OTHER_BITS) + _OTHER_BITS | diff_bits) & _TOP_BITS
    n_mismatches = np.bitwise_count(mismatches)
    is_close = n_mismatches.sum(axis=1, dtype=np.uint8) <= MAX_DISTANCE
    pair_idx = np.flatnonzero(is_close)
    chunk_idx = (n_mismatches[pair_idx] <= 1).argmax(axis=1)
    symbol_idx = (
        np.bitwise_count(np.maximum(mismatches[pair_idx, chunk_idx] - 1, 0))
        // SYMBOL_BITS
    )
    is_close[pair_idx] = chunk_idx * SYMBOLS_PER_CHUNK + symbol_idx >= probes[pair_idx]
    return is_close
