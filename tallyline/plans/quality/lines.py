"""Data quality metrics for raw lines, per delivery and per source file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, min_by, when

from tallyline.sources.layouts import BAD_NUMBER, EMPTY, FIELD_COUNT, VALID, Layout


def delivery_quality(lines: DataFrame, layout: Layout) -> DataFrame:
    """Count the valid, empty, malformed and duplicate lines in each delivery of one input.

    A valid line is a duplicate if the same text appeared earlier, in any delivery. Duplicates are
    derived by counting first occurrences, which reduces all copies to one row before the shuffle.
    """
    # Key every line by delivery date and status, and valid lines by their text as well.
    keys = f"""stack(
        2, delivered_on, status, string(NULL),
        date(NULL), 'first', if(status = '{VALID}', line, NULL)
    ) AS (day, kind, text)"""

    def count_kinds(*kinds: str) -> Column:
        return F.sum(when(col("kind").isin(*kinds), col("n")).otherwise(0))

    return (
        layout.classified(lines)
        .selectExpr("delivered_on", "line_id", keys)
        .filter("kind != 'first' OR text IS NOT NULL")
        .groupBy("day", "kind", "text")
        .agg(
            min_by("delivered_on", "line_id").alias("delivered_on"),
            expr("if(kind = 'first', 1, count(*)) AS n"),
        )
        .groupBy(lit(layout.table).alias("table_name"), "delivered_on")
        .agg(
            count_kinds(VALID, EMPTY, FIELD_COUNT, BAD_NUMBER).alias("n_lines"),
            count_kinds(VALID).alias("n_valid"),
            count_kinds(EMPTY).alias("n_empty"),
            count_kinds(FIELD_COUNT, BAD_NUMBER).alias("n_malformed"),
            (count_kinds(VALID) - count_kinds("first")).alias("n_repeated"),
        )
    )


def file_counts(lines: DataFrame, layout: Layout | None) -> DataFrame:
    """Return `n_lines` and `n_valid` per `source_file`. Without a layout, no line is valid."""
    classified = (
        layout.classified(lines) if layout else lines.withColumn("status", lit(EMPTY))
    )
    return classified.groupBy("source_file").agg(
        count("*").alias("n_lines"), count_if(col("status") == VALID).alias("n_valid")
    )
