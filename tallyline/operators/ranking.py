"""Global and per-group top-k selection, and deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, row_number, spark_partition_id

SortOrder = Sequence[Column | str]


def check_k(k: int) -> None:
    """Raise `ValueError` if k is below 1, where Spark would silently return no rows."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the first k rows in the given order. Each task emits only its local top k."""
    check_k(k)
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first k rows of each group, with their 1-based rank in `place`.

    To limit skew, each task shuffles at most k rows per group. For small k, Spark applies this
    optimization automatically.
    """
    check_k(k)

    def rank_and_limit(candidates: DataFrame, *keys: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn("place", rank).filter(col("place") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_task", spark_partition_id())
        df = rank_and_limit(with_partition_id, *group_cols, "_task").drop("_task")
    return rank_and_limit(df, *group_cols)


def top_k_position(order_by: SortOrder) -> Column:
    """Return the 1-based rank of each row, for a DataFrame already limited by `top_k`."""
    return row_number().over(Window.orderBy(*order_by))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    recency: Column | str = "line_id",
    totals: Sequence[Column] = (),
) -> DataFrame:
    """Return `columns` from each key's latest row, plus any `totals` aggregated over all its rows.

    `recency` must be unique within a key. This uses an aggregate rather than a window, so each task
    reduces a hot key to one row before the shuffle.
    """
    latest = [max_by(column, recency).alias(column) for column in columns]
    return df.groupBy(*keys).agg(*latest, *totals)
