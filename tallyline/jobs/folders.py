"""Jobs that map delivered files to their target tables and replay archived lines as text files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    row_number,
    struct,
    when,
)

from tallyline.operators.joins import lookup_join
from tallyline.operators.subtotals import union_tables
from tallyline.plans.quality.lines import file_counts
from tallyline.sinks.text import BYTE_ORDER_MARK, preserve_leading_bom
from tallyline.sources import deliveries

IGNORED = "ignored"
LINES_PER_FILE = 4_000_000


def route_files(spark: SparkSession, root: str) -> DataFrame:
    """List every file in the delivery directories with its target table and line counts.

    `n_lines` is null for a file with no readable lines: one that is empty, is corrupt, or has a
    name that Spark treats as hidden.
    """
    routes = deliveries.ROUTES
    counts = [
        *(
            file_counts(deliveries.read_routed(spark, root, layout), layout)
            for layout in routes.values()
        ),
        file_counts(deliveries.read_unrouted(spark, root), None),
        deliveries.list_entries(spark, root).selectExpr(
            "*", "bigint(NULL) n_lines", "0L n_valid"
        ),
    ]
    targets = (
        when(col("file_name") == layout.file_name, name)
        for name, layout in routes.items()
    )
    return (
        union_tables(counts)
        .withColumns(deliveries.delivery_path_columns(spark, root))
        .withColumn("routed_to", coalesce(*targets, lit(IGNORED)))
        .groupBy("delivered_on", "file_name", "routed_to")
        .agg(F.sum("n_lines").alias("n_lines"), F.sum("n_valid").alias("n_valid"))
    )


def replay_as_text(lines: DataFrame, path: str, by_delivery: bool = False) -> None:
    """Write archived lines as text files in a new directory, as input for a report or stream.

    Every non-empty line round-trips unchanged. An empty line is inserted before any line starting
    with U+FEFF so that the character is not stripped as a byte order mark.
    """
    line = col("line")
    text = when(line.startswith(BYTE_ORDER_MARK), concat(lit("\n"), line)).otherwise(
        line
    )
    partition_cols = ["delivered_on"] if by_delivery else []
    lines.select(*partition_cols, text).write.partitionBy(*partition_cols).text(path)


def replay_with_ids(lines: DataFrame, path: str) -> None:
    """Write `line_id<TAB>line` to new delivery date partitions. Null lines are written as empty."""
    text = expr(r"concat(line_id, '\t', coalesce(line, ''))")
    lines.select("delivered_on", text).write.partitionBy("delivered_on").text(path)


def replay_as_ordered_files(lines: DataFrame, root: str, cut_on: date) -> None:
    """Write each delivery as two or more files that preserve line order when sorted by name.

    Files up to and including the first file of the `cut_on` date are written under `root/drop=1`,
    and the rest under `drop=2`. Null lines are written as empty lines.
    """
    id_ranges = lines.groupBy("delivered_on").agg(
        F.min("line_id").cast("double").alias("first"),
        F.max("line_id").cast("double").alias("last"),
        expr(f"count(*) DIV {LINES_PER_FILE} + 2 AS n_files"),
    )
    file_index = expr("floor(n_files * (line_id - first) / (last - first + 1))")
    in_first_drop = struct("delivered_on", file_index) <= struct(
        lit(cut_on), lit(0).cast("long")
    )
    partition_cols = ["drop", "delivered_on", "file"]
    is_first = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy("line_id")) == 1
    )
    (
        lookup_join(lines, id_ranges, "delivered_on")
        # Use fixed-width file numbers so that lexicographic order matches numeric order.
        .withColumns(
            {"drop": when(in_first_drop, 1).otherwise(2), "file": 10**9 + file_index}
        )
        .withColumn("line", preserve_leading_bom(coalesce("line", lit("")), is_first))
        .sortWithinPartitions(*partition_cols, "line_id")
        .select(*partition_cols, "line")
        .write.partitionBy(*partition_cols)
        .text(root)
    )


def write_delivery_folders(lines: DataFrame, root: str) -> None:
    """Write lines (`delivered_on`, `file_name`, `line`) as files in new delivery directories.

    Every line is read back exactly once, with nulls as empty lines. Lines are not shuffled, so many
    tasks write a large file as part files. The rare lines that start with U+FEFF are written to a
    separate part file prefixed with an actual byte order mark (BOM).
    """
    partition_cols = ["delivered_on", "file_name"]
    dir_name = concat("file_name", lit(deliveries.PARTS_SUFFIX)).alias("file_name")
    lines = lines.select("delivered_on", dir_name, "line")
    has_bom = col("line").startswith(BYTE_ORDER_MARK)
    is_first = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy("line")) == 1
    )
    bom_lines = lines.filter(has_bom).withColumn(
        "line", preserve_leading_bom(col("line"), is_first)
    )
    non_bom_lines = lines.filter(col("line").isNull() | ~has_bom)
    non_bom_lines.union(bom_lines).write.partitionBy(*partition_cols).text(root)
