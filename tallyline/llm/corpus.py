"""Document table reader and the edge-case handling shared by all operators.

A document has an integer `doc_id` and a `text` of any length. Null text is treated as empty, and
invalid UTF-8 bytes are replaced with U+FFFD. Empty input produces an empty result. Extra columns
may have any name: reporting operators ignore them, and operators that filter or rewrite documents
pass them through unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sequence,
    transform,
    when,
)

# Word separators, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and sanitized `text`, dropping rows with a null `doc_id`."""
    return docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), sanitized_text().alias("text")
    )


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of optimizer rewrites."""
    return transform(array(value), lambda x: func(x))[0]


def index_range(stop: Column, step: int = 1) -> Column:
    """Return the array 0, step, 2 * step, ... below `stop`; empty unless `stop` is positive."""
    empty = array().cast("array<int>")
    return when(stop > 0, sequence(lit(0), stop - 1, lit(step))).otherwise(empty)
