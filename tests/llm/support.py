"""Small corpora and helpers for the LLM tests."""

import random
import re
from collections import Counter

import pyarrow as pa

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row",
    "digest",
    "kept",
    "place",
    "ids",
    "length",
    "block",
    "score",
    "a.b",
)


def random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows covering nulls, empty and very long texts, ties and duplicates."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, "ONE"),
        (6, random_text(1, 80)),
        (6, random_text(1, 80)),
        (7, random_text(1, 80).replace(" ", " \n")),
        (8, random_text(2, 60)),
        (8, random_text(3, 60)),
        (None, random_text(2, 60)),
        (None, None),
        (9, random_text(4, 40_000)),
        (10, "x" * 30_000),
        (11, "1234 5678 ?! " * 9),
        (12, "nul\x00 no break 日本語 🙂🙂 é   \x85 İß"),
        (-(2**63), random_text(5, 20)),
        (2**63 - 1, random_text(5, 20)),
    ]


def make_documents_df(spark, rows, n_partitions: int = 3, **columns):
    """Build a DataFrame of (doc_id, text) rows, plus columns that collide with internal names."""
    table = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        **{
            name: pa.array([name] * len(rows), pa.string()) for name in CLASHING_COLUMNS
        },
        **columns,
    }
    return spark.createDataFrame(pa.table(table)).coalesce(n_partitions)


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or iterable of rows to a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
