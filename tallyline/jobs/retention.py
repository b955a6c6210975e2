"""A stored table of delivered lines, with compaction and an optional retention period."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyline.sinks.tables import StoredTable
from tallyline.sources.archive import (
    LINE_SCHEMA,
    get_high_water_marks,
    select_incremental_lines,
)


class LineStore(StoredTable):
    """An incrementally loaded table that derives its high-water marks from its own rows.

    The retention cutoff date is its only progress metadata.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, LINE_SCHEMA)

    def add(self, lines: DataFrame) -> list[date]:
        """Append lines that are neither stored nor expired, and return their delivery dates."""
        source_marks = get_high_water_marks(
            lines.filter(col("delivered_on") >= str(self._expired_before()))
        )
        stored_marks = get_high_water_marks(
            self.read().filter(col("delivered_on").isin(list(source_marks)))
        )
        new_lines, delivery_dates = select_incremental_lines(
            lines, source_marks, stored_marks
        )
        if delivery_dates:
            self.append(new_lines.select("line_id", "delivered_on", "line"))
        return delivery_dates

    def maintain(self, retention_days: int | None = None) -> None:
        """Atomically compact the table into large files, then delete the superseded files.

        If `retention_days` is set, deliveries more than that many days older than the latest one
        expire and cannot be ingested again. Only files written by this instance are deleted.
        """
        if retention_days is not None and retention_days < 0:
            raise ValueError(
                f"the retention must not be negative, but is {retention_days}"
            )
        lines = self.read()
        cutoff_date = self._expired_before()
        if retention_days is not None and (
            latest := lines.agg(F.max("delivered_on")).first()[0]
        ):
            cutoff_date = latest - timedelta(
                min(retention_days, (latest - cutoff_date).days)
            )
        # Cluster by delivery date so that reads filtered by date can skip files.
        retained_lines = lines.filter(col("delivered_on") >= str(cutoff_date))
        rebalanced_lines = retained_lines.hint("rebalance", "delivered_on")
        sorted_lines = rebalanced_lines.sortWithinPartitions("delivered_on", "line_id")
        self.replace(sorted_lines, expired_before=cutoff_date.isoformat())
        self.remove_superseded()

    def _expired_before(self) -> date:
        return date.fromisoformat(
            self.latest().progress.get("expired_before", str(date.min))
        )
