"""SparkSession setup for the CLI. Library functions use the caller's session."""

import math
from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Shuffles of known size use extra partitions when needed to stay within this many rows per task.
ROWS_PER_TASK_SETTING = "spark.tallyline.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs checkpoint every iteration; let Spark delete unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs rerun the same plans and reuse generated code while it is cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with `DEFAULT_SETTINGS`, overridden by `settings`."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.appName("tallyline").config(conf=conf).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a task should sort or aggregate."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def tasks_for(spark: SparkSession, n_rows: int) -> int:
    """Return the shuffle partition count for `n_rows` rows, never below the session's setting."""
    return max(shuffle_partitions(spark), math.ceil(n_rows / rows_per_task(spark)))
