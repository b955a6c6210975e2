"""Write a single DataFrame column as text files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id, when

from tallyline import files

# Readers strip this character from the start of a file.
BYTE_ORDER_MARK = "\ufeff"

_IDS_PER_PARTITION = 2**33


def write_lines(df: DataFrame, column: str, path: str, *, replace: bool) -> None:
    """Write one line per row into a folder of part files.

    Reading the files in name order preserves row order. With `replace`, Spark overwrites the path,
    including partial output from an aborted run; otherwise the write fails if the path exists.
    """
    is_first_in_partition = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    lines = df.select(preserve_leading_bom(col(column), is_first_in_partition))
    lines.write.mode("overwrite" if replace else "errorifexists").text(path)


def preserve_leading_bom(line: Column, is_first_in_file: Column) -> Column:
    """Prepend a BOM if a file's first line starts with U+FEFF, so readers keep the original."""
    needs_bom = is_first_in_file & line.startswith(BYTE_ORDER_MARK)
    return when(needs_bom, concat(lit(BYTE_ORDER_MARK), line)).otherwise(line)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Check for the `_SUCCESS` marker, which Spark writes after committing the last file."""
    return files.exists(spark, f"{path}/_SUCCESS")


def check_output_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if an output that must not be overwritten already exists."""
    if files.exists(spark, path):
        raise FileExistsError(f"the output {path} already exists")


def check_paths_disjoint(
    spark: SparkSession, inputs: list[str], outputs: list[str | None]
) -> None:
    """Raise if an output path contains, or is nested under, an input or another output.

    Overwriting such an output would destroy the other data, or a rerun would read it as input.
    Input globs are expanded to all matching paths.
    """
    input_paths = [
        match for path in inputs for match in files.glob(spark, path) or [path]
    ]
    reserved_paths = [f"{files.qualify_path(spark, path)}/" for path in input_paths]
    for path in filter(None, outputs):
        output = f"{files.qualify_path(spark, path)}/"
        for other in reserved_paths:
            if other.startswith(output) or output.startswith(other):
                raise ValueError(f"the output {output} overlaps with {other}")
        reserved_paths.append(output)
