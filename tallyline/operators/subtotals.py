"""Subtotals at several grains in one table."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import lit


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_grains(grains: Mapping[str, GroupedData], *measures: Column) -> DataFrame:
    """Aggregate `measures` for each named grouping and union the results, labeled by `grain`.

    Unlike in a cube, each grain may have its own input, and the grand total row is present even
    when the input is empty. The inputs should be pre-aggregated.
    """
    return union_tables(
        grouped.agg(*measures).select(lit(name).alias("grain"), "*")
        for name, grouped in grains.items()
    )
