"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the character n-grams of length 1 to 4 that two texts share, normalized so that a
text's self-similarity is 1 (Ionescu, Popescu and Cahill 2014). A one-vs-rest regression is fitted
for each language. The Nystroem approximation expresses each as a weighted sum of kernels against a
few landmark texts, so the linear system scales with the number of landmarks, not the corpus size.

Each row is classified independently on its full text, regardless of `doc_id`. Null texts and texts
without letters are labelled `und` with score 0, as are all texts if there was no training data.
Ties between languages are broken alphabetically.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, collect_set, row_number, when, xxhash64

from tallyline.llm.batches import (
    decode_code_points,
    flatten,
    map_values,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    iter_slices,
    unflatten,
)
from tallyline.llm.corpus import sanitized_text
from tallyline.operators.joins import lookup_join
from tallyline.workspace import checkpoint

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# Low enough to accept a text split evenly between two languages.
MIN_SCORE = 0.4

# Inverse temperature of the softmax that turns regression outputs (0/1 targets) into scores.
_SHARPNESS = 10
_NGRAM_HASH_BITS = 40
_CHUNK_CHARS = 1 << 14
_MATRIX_CELLS = 1 << 21
_FITTING_TASKS = 12


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier holding the landmark n-grams and their per-language `weights`.

    The weights are the product of the landmark presence matrix and the regression coefficients.
    Precomputing them reduces prediction to one matrix multiplication per batch.
    """

    languages: list[str]
    grams: pd.Index
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of the text's most likely `language` and its `score`, from 0 to 1."""
        text_or_empty = when(_has_letter(text), text).otherwise("")
        return map_values(
            text_or_empty, self._predict_batch, "language string, score double"
        )

    def _predict_batch(self, texts: pa.Array) -> pa.Array:
        labels = pa.array([UNDETERMINED, *self.languages])
        scores = np.zeros((len(texts), len(labels)))
        if self.languages:
            outputs = _presence_product(texts, self.grams, self.weights)
            exp_outputs = np.exp(
                _SHARPNESS * (outputs - outputs.max(axis=1, keepdims=True))
            )
            scores[:, 1:] = exp_outputs / exp_outputs.sum(axis=1, keepdims=True)
            scores[pc.binary_length(texts).to_numpy() == 0] = 0
        predictions = [labels.take(scores.argmax(axis=1)), scores.max(axis=1).round(6)]
        return pa.StructArray.from_arrays(predictions, ["language", "score"])


def fit_language_model(
    docs: DataFrame,
    examples_per_language: int = 1000,
    n_landmarks: int = 256,
    ridge: float = 0.05,
    landmark_grams: int = 4096,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, skipping rows with a null language or no letters.

    Up to `examples_per_language` rows per language are sampled by row hash. Landmarks are selected
    round-robin across languages. Each keeps at most `landmark_grams` n-grams, sampled by hash,
    which caps the model at `n_landmarks * landmark_grams` n-grams regardless of text length.
    Training examples are never truncated when compared with the landmarks.
    """
    examples = checkpoint(
        _sample_examples(docs, examples_per_language).repartition(_FITTING_TASKS)
    )
    languages = sorted(examples.agg(collect_set("lang")).first()[0])
    if not languages:
        return LanguageModel([], pd.Index([]), np.empty((0, 0)))

    landmarks = _choose_landmarks(examples, n_landmarks, landmark_grams)
    ngrams = landmarks.grams
    scale = 1 / np.sqrt(landmarks.sizes)

    def accumulate_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(scale), len(scale) + len(languages)))
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                kernel = (
                    _presence_product(batch["text"][rows], ngrams, landmarks) * scale
                )
                labels = pc.index_in(
                    batch["lang"][rows], pa.array(languages)
                ).to_numpy()
                sums += kernel.T @ np.hstack(
                    [kernel, labels[:, None] == np.arange(len(languages))]
                )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = examples.mapInArrow(
        accumulate_normal_equations, "sums binary"
    ).collect()
    sums = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(len(scale), -1)
    lhs, rhs = np.hsplit(sums, [len(scale)])
    penalty = (
        ridge
        * sum(block.T @ block for block in landmarks.slabs())
        * np.outer(scale, scale)
    )
    # Duplicate landmarks can make the system singular.
    coefficients = np.linalg.lstsq(lhs + penalty, rhs, rcond=1e-12)[0] * scale[:, None]
    weights = np.vstack([block @ coefficients for block in landmarks.slabs()])
    return LanguageModel(languages, ngrams, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the `doc_id`, predicted `language` and `score` for each row."""
    predictions = docs.select(
        "doc_id", model.predict(sanitized_text()).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, that score at least `min_score` for one of the model's languages.

    If the model has no languages, only texts without letters are dropped.
    """
    docs_with_letters = docs.where(_has_letter(sanitized_text()))
    if not model.languages:
        return docs_with_letters
    return docs_with_letters.where(
        model.predict(sanitized_text())["score"] >= min_score
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_examples(docs: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to `max_examples` rows (`lang`, `text`, `place`) per language, ranked by hash."""
    labelled = docs.select(
        col("lang").cast("string"),
        sanitized_text().alias("text"),
        (xxhash64("doc_id", "text") / 2.0**64 + 0.5).alias("draw"),
    ).where(col("lang").isNotNull() & _has_letter(col("text")))
    # Downsample each language to about twice the limit so a dominant one cannot skew the shuffle.
    sampled = lookup_join(labelled, labelled.groupBy("lang").count(), "lang").where(
        col("draw") * col("count") <= 2 * max_examples
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return sampled.select("lang", "text", rank.alias("place")).where(
        col("place") <= max_examples
    )


class _Landmarks:
    """A bit-packed presence matrix with one row per n-gram and one column per landmark."""

    dtype = np.dtype(np.float32)

    def __init__(self, ngram_sets: list[np.ndarray]):
        ngrams = np.unique(np.concatenate(ngram_sets))
        self.grams = pd.Index(ngrams)
        self.sizes = np.array([len(ngram_set) for ngram_set in ngram_sets])
        self.shape = len(ngrams), len(ngram_sets)
        self._bits = np.zeros((len(ngrams), len(ngram_sets) // 8 + 1), np.uint8)
        for column, ngram_set in enumerate(ngram_sets):
            self._bits[ngrams.searchsorted(ngram_set), column // 8] |= (
                0x80 >> column % 8
            )

    def __getitem__(self, rows: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(self._bits[rows], axis=1, count=self.shape[1]).astype(
            self.dtype
        )

    def slabs(self) -> Iterator[np.ndarray]:
        """Iterate over the matrix in row blocks of bounded size."""
        return (self[rows].astype(np.float64) for rows in _iter_row_slices(*self.shape))


def _choose_landmarks(
    examples: DataFrame, n_landmarks: int, max_ngrams: int
) -> _Landmarks:
    def extract_ngram_sets(texts: pa.Array) -> pa.Array:
        rows, ngrams = _distinct_ngrams(texts)
        offsets = rows.searchsorted(np.arange(len(texts) + 1))
        sizes = np.minimum(np.diff(offsets), max_ngrams)
        return unflatten(
            ngrams[concat_ranges(offsets[:-1], sizes)], lengths_to_offsets(sizes)
        )

    selected = examples.orderBy("place", "lang").limit(n_landmarks)
    ngram_rows = selected.select(
        map_values(col("text"), extract_ngram_sets, "binary")
    ).collect()
    return _Landmarks([np.frombuffer(row[0], np.uint64) for row in ngram_rows])


def _iter_row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Iterate over consecutive row slices of up to `_MATRIX_CELLS` cells, but at least one row."""
    step = max(_MATRIX_CELLS // n_columns, 1)
    return (slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step))


def _presence_product(
    texts: pa.Array, vocabulary: pd.Index, matrix: np.ndarray | _Landmarks
) -> np.ndarray:
    """Multiply the texts' L2-normalized presence vectors by a matrix with one row per n-gram."""
    rows, ngrams = _distinct_ngrams(texts)
    norms = np.sqrt(np.maximum(np.bincount(rows, minlength=len(texts)), 1))
    columns = vocabulary.get_indexer(ngrams)
    rows = rows[columns >= 0]
    columns = columns[columns >= 0]
    product = np.zeros((len(texts), matrix.shape[1]))
    for text_slice in _iter_row_slices(len(texts), len(vocabulary)):
        entry_slice = slice(*rows.searchsorted([text_slice.start, text_slice.stop]))
        codes, unique_columns = pd.factorize(columns[entry_slice])
        presence = np.zeros(
            (text_slice.stop - text_slice.start, len(unique_columns)), matrix.dtype
        )
        presence[rows[entry_slice] - text_slice.start, codes] = 1
        for ngram_slice in _iter_row_slices(len(unique_columns), matrix.shape[1]):
            product[text_slice] += (
                presence[:, ngram_slice] @ matrix[unique_columns[ngram_slice]]
            )
    return product / norms[:, None]


def _distinct_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and hashes of each lowercased text's distinct n-grams, sorted by row."""
    lowered = pc.utf8_lower(texts)
    code_points, _ = decode_code_points(flatten(lowered)[0])
    row_ids = np.repeat(
        np.arange(len(texts), dtype=np.uint32), pc.utf8_length(lowered).to_numpy()
    )
    chunk_keys = [np.empty(0, np.uint64)]
    for start in range(0, len(code_points), _CHUNK_CHARS):
        chunk = slice(start, start + _CHUNK_CHARS + MAX_NGRAM_LENGTH - 1)
        char_hashes = hashes = mix64(code_points[chunk].astype(np.uint64) + 1)
        rows = row_ids[chunk].astype(np.uint64) << _NGRAM_HASH_BITS
        keys = [rows | hashes >> (64 - _NGRAM_HASH_BITS)]
        for offset in range(1, MAX_NGRAM_LENGTH):
            hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + char_hashes[offset:]
            keys.append(
                (rows[offset:] | hashes >> (64 - _NGRAM_HASH_BITS))[
                    rows[offset:] == rows[:-offset]
                ]
            )
        chunk_keys.append(_dedup_sorted(np.sort(np.concatenate(keys))))
    # The concatenated chunks are already nearly sorted, which merge sort takes advantage of.
    keys = _dedup_sorted(np.sort(np.concatenate(chunk_keys), kind="stable"))
    return (keys >> _NGRAM_HASH_BITS).astype(np.int64), keys & (
        (1 << _NGRAM_HASH_BITS) - 1
    )


def _dedup_sorted(sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values[run_offsets(sorted_values)[:-1]]
