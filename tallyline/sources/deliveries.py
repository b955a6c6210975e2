"""Readers for delivery folders, where files are routed to tables by exact file name.

Files are stored at `root/2023-05-01/movies.dat` or, when written by Spark, as part files under
`root/delivered_on=2023-05-01/file_name=movies.dat.parts/`. The second form prevents Spark from
treating a file as hidden because of its name's prefix or suffix.
"""

from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    get,
    length,
    lit,
    split,
    substring,
    substring_index,
    try_url_decode,
    when,
)

from tallyline import files
from tallyline.functions.text import replace_text
from tallyline.sources.layouts import MOVIES, RATINGS, Layout
from tallyline.sources.text import read_lines

ROUTES = {"movies": MOVIES, "ratings": RATINGS}

PARTS_SUFFIX = ".parts"
_PARTS_PREFIX = "file_name="


def read_routed(spark: SparkSession, root: str, layout: Layout) -> DataFrame:
    """Read `source_file` and `line`, opening only the files that match the layout's file name."""
    pattern = f"{root}/*/{{{layout.file_name},{_PARTS_PREFIX}{layout.file_name}{PARTS_SUFFIX}}}"
    if files.glob(spark, pattern):
        return read_lines(spark, pattern)
    return read_lines(spark, root).filter(lit(False))


def read_unrouted(spark: SparkSession, root: str) -> DataFrame:
    """Read `source_file` and `line` from unrouted files, tolerating corrupt or missing files."""
    lines = read_lines(spark, root, ignoreCorruptFiles=True, ignoreMissingFiles=True)
    routed_names = [layout.file_name for layout in ROUTES.values()]
    return lines.filter(
        ~delivery_path_columns(spark, root)["file_name"].isin(routed_names)
    )


def list_entries(spark: SparkSession, root: str) -> DataFrame:
    """List every entry in the delivery folders as `source_file`, even if Spark cannot read it."""
    paths = [quote(path, safe=":/=") for path in files.glob(spark, f"{root}/*/*")]
    return spark.createDataFrame(
        pa.table({"source_file": pa.array(paths, pa.string())})
    )


def delivery_path_columns(spark: SparkSession, root: str) -> dict[str, Column]:
    """Derive `delivered_on` and `file_name` columns from a `source_file` path under `root`."""
    depth = files.qualify_path(spark, root).count("/") + 1
    folder, entry = (
        _url_decode(get(split("source_file", "/"), depth + n)) for n in range(2)
    )
    is_parts_folder = entry.startswith(_PARTS_PREFIX) & entry.endswith(PARTS_SUFFIX)
    name_length = length(entry) - len(_PARTS_PREFIX + PARTS_SUFFIX)
    original_name = _url_decode(substring(entry, len(_PARTS_PREFIX) + 1, name_length))
    return {
        "delivered_on": substring_index(folder, "=", -1).try_cast("date"),
        "file_name": when(is_parts_folder, original_name).otherwise(entry),
    }


def _url_decode(name: Column) -> Column:
    return coalesce(try_url_decode(replace_text(name, "+", "%2B")), name)
