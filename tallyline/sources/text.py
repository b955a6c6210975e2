"""Batch and streaming readers that load text files as DataFrames of lines.

A path can be a file, a folder or a glob. `delivered_on` is parsed from the name of the file's
parent or grandparent folder (`2023-05-01` or `delivered_on=2023-05-01`), falling back to the file's
modification date in UTC.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    octet_length,
    substring_index,
    unix_date,
    when,
)

from tallyline.functions.dates import utc_date
from tallyline.operators.joins import lookup_join
from tallyline.workspace import checkpoint

# Size of the line ID range reserved for each delivery date.
IDS_PER_DELIVERY = 10**14


def read_lines(spark: SparkSession, path: str, **options: bool) -> DataFrame:
    """Read text files as `source_file` and `line` columns, passing `options` to Spark's reader."""
    lines = spark.read.options(recursiveFileLookup=True, **options).text(path)
    return lines.selectExpr("_metadata.file_path AS source_file", "value AS line")


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream `source_file`, `delivered_on` and `line` from files as they arrive at `path`."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(path).select(*_line_columns())


def list_text_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files `read_lines` would read, with unencoded `path`, size and modification time."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.selectExpr(
        "_metadata.file_path AS source_file",
        "path",
        "length AS n_bytes",
        "unix_millis(modificationTime) AS changed_at",
    )


def read_lines_with_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read `line_id`, `delivered_on` and `line` from lines prefixed with an ID and a tab.

    A line without an ID fails the job.
    """
    lines = (
        spark.read.option("recursiveFileLookup", True)
        .text(path)
        .select(*_line_columns())
    )
    return lines.selectExpr(
        r"bigint(substring_index(line, '\t', 1)) AS line_id",
        "delivered_on",
        r"substr(line, instr(line, '\t') + 1) AS line",
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into the archive schema: `line_id`, `delivered_on`, `line`.

    IDs increase by delivery date, file name and position in the file. A delivery's IDs depend only
    on its own files, so ordering is preserved when deliveries are read in separate runs.
    """
    return read_lines_with_positions(spark, path).drop("source_file", "line_no")


def read_lines_with_positions(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Like `read_numbered_lines`, but include `source_file` and the `line_no` within that file.

    Offsets are computed from cumulative line counts per file block to avoid shuffling the lines.
    """
    lines = checkpoint(
        spark.read.option("recursiveFileLookup", True)
        .text(path)
        .select(*_line_columns(), col("_metadata.file_block_start").alias("block"))
        .withColumn("scan_no", monotonically_increasing_id())
    )
    block_keys = ["delivered_on", "source_file", "block"]
    delivery_window = Window.partitionBy("delivered_on").orderBy("source_file", "block")
    last_line_id = unix_date("delivered_on").cast("bigint") * IDS_PER_DELIVERY + F.sum(
        "n_lines"
    ).over(delivery_window)
    file_window = Window.partitionBy("delivered_on", "source_file").orderBy("block")
    last_line_no = F.sum("n_lines").over(file_window)
    block_offsets = (
        lines.groupBy(*block_keys)
        .agg(count("*").alias("n_lines"), F.max("scan_no").alias("last_scan_no"))
        .select(
            *block_keys,
            "last_scan_no",
            last_line_id.alias("last_id"),
            last_line_no.alias("last_no")
        )
    )
    return lookup_join(lines, block_offsets, block_keys).selectExpr(
        "scan_no - last_scan_no + last_id AS line_id",
        "delivered_on",
        "line",
        "source_file",
        "scan_no - last_scan_no + last_no AS line_no",
    )


def _line_columns() -> list[Column]:
    modified_date = utc_date("_metadata.file_modification_time")
    return [
        col("_metadata.file_path").alias("source_file"),
        coalesce(_folder_date(1), _folder_date(2), modified_date).alias("delivered_on"),
        col("value").alias("line"),
    ]


def _folder_date(levels_up: int) -> Column:
    path_suffix = substring_index("_metadata.file_path", "/", -1 - levels_up)
    name = substring_index(substring_index(path_suffix, "/", 1), "=", -1)
    return when((octet_length(name) == 10) & name.contains("-"), name.try_cast("date"))
