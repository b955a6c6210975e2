"""Test helpers for building small inputs and comparing results."""

import os
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from datetime import date
from itertools import count
from pathlib import Path
from tempfile import TemporaryDirectory
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline import files
from tallyline.sources.archive import LINE_SCHEMA, UNROUTED_SCHEMA, UNROUTED_TABLE
from tallyline.sources.layouts import INPUTS
from tallyline.workspace import get_shared_folder

DAY = date(2023, 1, 1)


def arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def lines(spark, texts, delivered_on=DAY) -> DataFrame:
    """Build a DataFrame of raw lines for one delivery, with line IDs starting at 1."""
    rows = [(line_id, delivered_on, text) for line_id, text in enumerate(texts, 1)]
    return make_df(spark, rows, LINE_SCHEMA)


def write_archive(folder: Path, **tables) -> str:
    """Write an archive with the given rows per table, leaving unspecified tables empty."""
    schemas = {layout.table: LINE_SCHEMA for layout in INPUTS} | {
        UNROUTED_TABLE: UNROUTED_SCHEMA
    }
    for table, schema in schemas.items():
        pq.write_table(
            arrow_table(tables.get(table, []), schema), folder / f"{table}.parquet"
        )
    return str(folder)


def write_text(path: Path, texts) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in texts), encoding="utf-8")
    return str(path)


def read_output_lines(folder) -> list[str]:
    """Read the lines of a folder's part files in file name order."""
    parts = sorted(Path(folder).glob("part-*"))
    return "".join(part.read_text(encoding="utf-8") for part in parts).split("\n")[:-1]


def to_multiset(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def fail_at_commit(commit_number: int):
    """Return a context manager that fails the n-th commit after writing but before publishing."""
    original_publish = files.publish_small_text
    counter = count(1)

    def publish_or_fail(*args):
        if next(counter) == commit_number:
            raise InterruptedError("stopped by the test")
        original_publish(*args)

    return mock.patch.object(files, "publish_small_text", publish_or_fail)


def count_rows_shuffled_or_written(spark, action) -> int:
    """Return the number of rows an action shuffles or writes to files."""
    return sum(collect_task_metrics(spark, action, "(?:Shuffle )?Records Written"))


def bytes_shuffled(spark, action) -> int:
    return sum(collect_task_metrics(spark, action, "Shuffle Bytes Written"))


def peak_disk_usage(spark, action) -> int:
    """Return the peak size in bytes of an action's shuffle files and intermediate results."""
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    folders = [
        *disk_block_manager.localDirsString(),
        get_shared_folder(spark).removeprefix("file:"),
    ]
    baseline_sizes = _file_sizes(folders)
    peak_bytes = 0
    is_done = False
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(action)
        while not is_done:
            is_done = bool(wait([future], timeout=0.1).done)
            sizes = _file_sizes(folders)
            peak_bytes = max(
                peak_bytes,
                sum(sizes[path] for path in sizes.keys() - baseline_sizes.keys()),
            )
    future.result()
    return peak_bytes


def _file_sizes(folders) -> dict[str, int]:
    sizes = {}
    for folder in folders:
        for parent, _, names in os.walk(folder):
            for path in (f"{parent}/{name}" for name in names):
                with suppress(FileNotFoundError):
                    sizes[path] = os.path.getsize(path)
    return sizes


def session_with_settings(spark, settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


def collect_task_metrics(spark, action, metric: str) -> list[int]:
    """Run an action with a dedicated event log and return the metric's value for each task."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    with TemporaryDirectory() as folder:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(folder).as_uri()),
            conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            action()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = Path(folder, "events").read_text(encoding="utf-8")
    return list(map(int, re.findall(rf'"{metric}":(\d+)', events)))
