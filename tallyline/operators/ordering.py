"""Distributed row numbers and running totals for data too large to sort in a single task.

Both operators range-partition the data, compute within each partition and then add an offset for
the preceding ones. The partitions are checkpointed because Spark resamples range bounds per job.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tallyline.operators.ranking import SortOrder
from tallyline.workspace import checkpoint


def number_rows(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add consecutive row numbers starting at 1. `order_by` must not produce ties.

    The result is sorted within and across partitions, so it can be written without another sort.
    """
    partitioned = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    # Only one small row per partition is collected to the driver.
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_row"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    next_row_number = 1
    for partition_id, first_row_id, n_rows in partition_stats:
        offsets[partition_id] = next_row_number - first_row_id
        next_row_number += n_rows
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_range")
    return partitioned.withColumn(output_col, col("_row") + offset).drop(
        "_range", "_row"
    )


def running_totals(
    df: DataFrame, key: str, order_by: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Add a per-key cumulative sum of each named measure, including the current row."""
    partitioned = checkpoint(
        df.repartitionByRange(key, *order_by).withColumn("_range", spark_partition_id())
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(key, "_range")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .withColumn(
            "_carried",
            struct(*(F.sum(n).over(preceding_window).alias(n) for n in measures)),
        )
        .withColumn("_continues", count("*").over(preceding_window) > 0)
        .filter("_continues")
        .select(key, "_range", "_carried")
    )
    running_window = (
        Window.partitionBy(key, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.withColumns(
            {
                name: F.sum(measure).over(running_window)
                for name, measure in measures.items()
            }
        )
        # Only a partition's first key can continue from an earlier partition, so the broadcast
        # has at most one row per partition.
        .join(broadcast(offsets), [key, "_range"], "left")
        .withColumns({n: col(n) + coalesce(f"_carried.{n}", lit(0)) for n in measures})
        .drop("_range", "_carried")
    )
