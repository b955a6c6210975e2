"""Aggregations over the raw trip log. Duplicate and restated records are included."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    trunc,
    when,
)

from tallyline.functions.dates import (
    parse_date,
    is_rolled_over,
    weekday_index,
    weekday_label,
)
from tallyline.operators.subtotals import union_grains
from tallyline.workspace import checkpoint


def _trip_total_aggregates() -> list[Column]:
    return [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("trips", "active_vehicles")
    ]


def base_weekday_totals(
    trips: DataFrame, *also_by: str, fallback_date: date | None = None
) -> DataFrame:
    """Sum `trips` and `active_vehicles` per `base` and `weekday` as 64-bit integers.

    Rows with an invalid date use the weekday of `fallback_date`, or `0` if it is not set.
    """
    effective_date = coalesce("trip_date", lit(fallback_date))
    return (
        trips.groupBy("base", weekday_index(effective_date).alias("weekday"), *also_by)
        .agg(*_trip_total_aggregates())
        .withColumn("weekday", weekday_label("weekday"))
    )


def reconcile_weekday_totals(strict: DataFrame, loose: DataFrame) -> DataFrame:
    """Return the bases and weekdays where two `base_weekday_totals` results differ."""

    def prefix_measures(totals: DataFrame, prefix: str) -> DataFrame:
        renames = {"trips": f"{prefix}_trips", "active_vehicles": f"{prefix}_vehicles"}
        return totals.withColumnsRenamed(renames)

    return (
        prefix_measures(strict, "strict")
        .join(prefix_measures(loose, "loose"), ["base", "weekday"], "full")
        .filter(
            "NOT (strict_trips <=> loose_trips AND strict_vehicles <=> loose_vehicles)"
        )
    )


def trip_subtotals(trips: DataFrame) -> DataFrame:
    """Sum trips and vehicles by base and month, with subtotals for each and a grand total."""
    monthly_totals = checkpoint(
        trips.groupBy("base", trunc("trip_date", "month").alias("month_start")).agg(
            *_trip_total_aggregates()
        )
    ).filter("month_start IS NOT NULL")
    grains = {
        "base_month": monthly_totals.groupBy("base", "month_start"),
        "base": monthly_totals.groupBy("base"),
        "month": monthly_totals.groupBy("month_start"),
        "all": monthly_totals.groupBy(),
    }
    return union_grains(
        grains, *_trip_total_aggregates(), count_distinct("base").alias("n_bases")
    )


def trip_date_audit(trips: DataFrame) -> DataFrame:
    """Parse each distinct date string and label it `plain`, `rolled` (rolled over) or `bad`."""
    raw = col("date_text")
    parsed = col("trip_date")
    kind = (
        when(parsed.isNull(), "bad")
        .when(is_rolled_over(raw, parsed), "rolled")
        .otherwise("plain")
    )
    return (
        trips.groupBy("date_text")
        .agg(count("*").alias("n_lines"))
        .withColumn("trip_date", parse_date(raw))
        .select(
            "date_text",
            kind.alias("kind"),
            "trip_date",
            weekday_index(parsed).alias("weekday_index"),
            weekday_label(weekday_index(parsed)).alias("weekday"),
            "n_lines",
        )
    )
