"""Validation and quarantine of malformed lines.

Without a quarantine path, the job fails on the first malformed line and quotes it in the error.
With one, the job skips malformed lines and overwrites the Parquet table
`<quarantine_path>/<input table>` with them.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyline.sources.layouts import Layout
from tallyline.workspace import checkpoint


def validate_and_summarize(
    lines: DataFrame,
    layout: Layout,
    agg_fn: Callable[..., DataFrame],
    quarantine_path: str | None,
) -> DataFrame:
    """Validate the lines and aggregate the valid ones in a single pass.

    `agg_fn(df, *extra_keys)` aggregates typed rows by its own grouping keys plus any extra keys.
    It must produce exactly one group for the layout's placeholder line.
    """
    if quarantine_path is None:
        return checkpoint(agg_fn(layout.valid_or_fail(lines)))
    aggregated = checkpoint(agg_fn(layout.flagged(lines), "fault"))
    malformed = aggregated.filter("fault IS NOT NULL").select("fault.row.*")
    malformed.write.mode("overwrite").parquet(f"{quarantine_path}/{layout.table}")
    return aggregated.filter("fault IS NULL").drop("fault")


def write_quarantine(malformed: DataFrame, path: str) -> None:
    """Overwrite a quarantine table, rebalancing first to avoid one small file per input split."""
    malformed.hint("rebalance").write.mode("overwrite").parquet(path)
