"""Exactly-once ingestion of delivered text files into the archive.

Each run writes its lines and a manifest of their source files to a hidden staging directory, then
renames it to the table's `intake=N` partition. The commit is atomic, so an interrupted run can be
retried and no stream reads a line twice. Each table supports only one writer at a time.
"""

import json
import re
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, xxhash64, zeroifnull

from tallyline import files
from tallyline.sources.archive import Archive, by_delivery, get_high_water_marks
from tallyline.sources.layouts import Layout
from tallyline.sources.text import (
    IDS_PER_DELIVERY,
    list_text_files,
    read_lines_with_positions,
)

_MANIFEST_FILE = "_files.json"
_EMPTY_FILE_STATS = {"n_lines": 0, "digest": 0}

FileRecords = dict[str, dict[str, Any]]


def archive_text(archive: Archive, layout: Layout, input_path: str) -> list[str]:
    """Assign ids to the lines of files not yet ingested and append them to the archive.

    Files are identified by path, and only new ones are ingested. Line ids continue from the last
    id of the same delivery date. If a file is unreadable or its content has changed since
    ingestion, the run fails with an error naming it. Returns the paths of the added files.
    """
    spark = archive.spark
    table_path = archive.path(layout.table)
    partitions = [
        name for name in files.list_names(spark, table_path) if name[0] not in "._"
    ]
    if not all(name.startswith("intake=") for name in partitions):
        raise ValueError(
            f"{table_path} has lines without a record of the files that they came from"
        )
    ingested: FileRecords = {}
    for name in partitions:
        ingested |= json.loads(
            files.read_small_text(spark, f"{table_path}/{name}/{_MANIFEST_FILE}")
        )

    # Safe to collect: one row per file, no larger than the listing Spark holds to plan a scan.
    file_rows = list_text_files(spark, input_path).collect()
    incoming = {row.source_file: row.asDict() for row in file_rows}
    _check_unchanged(spark, incoming, ingested)
    new_files = {
        name: record for name, record in incoming.items() if name not in ingested
    }
    if not new_files:
        return []

    lines, manifest = _read_files_with_stats(spark, new_files)
    archived_lines = archive.lines(layout) if partitions else lines.limit(0)
    same_day_lines = archived_lines.filter(
        col("delivered_on").isin(list(get_high_water_marks(lines)))
    )
    offsets = {
        day: max_id % IDS_PER_DELIVERY
        for day, max_id in get_high_water_marks(same_day_lines).items()
    }
    line_id = (col("line_id") + zeroifnull(by_delivery(offsets))).alias("line_id")

    staging_path = f"{table_path}/.draft-{uuid.uuid4().hex}"
    lines.select(line_id, "delivered_on", "line").write.partitionBy(
        "delivered_on"
    ).parquet(staging_path)
    files.publish_small_text(
        spark, f"{staging_path}/{_MANIFEST_FILE}", json.dumps(manifest)
    )
    files.atomic_rename(
        spark, staging_path, f"{table_path}/intake={len(partitions) + 1}"
    )
    return sorted(record["path"] for record in new_files.values())


def _check_unchanged(
    spark: SparkSession, incoming: FileRecords, ingested: FileRecords
) -> None:
    """Re-read files whose size or modification time changed, and raise if their lines differ."""
    modified = {
        name: record
        for name, record in incoming.items()
        if name in ingested and not record.items() <= ingested[name].items()
    }
    for name, record in (
        _read_files_with_stats(spark, modified)[1] if modified else {}
    ).items():
        if any(record[key] != ingested[name][key] for key in _EMPTY_FILE_STATS):
            raise ValueError(f"{record['path']} has changed since it was archived")


def _read_files_with_stats(
    spark: SparkSession, records: FileRecords
) -> tuple[DataFrame, FileRecords]:
    """Return the files' lines, and their records extended with a line count and content digest."""
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", record["path"])
        for record in records.values()
    ]
    lines = read_lines_with_positions(spark, escaped_paths)
    stats_df = lines.groupBy("source_file").agg(
        count("*").alias("n_lines"),
        bit_xor(xxhash64("line_no", "line")).alias("digest"),
    )
    stats = {row.source_file: row.asDict() for row in stats_df.collect()}
    return lines, {
        name: record | stats.get(name, _EMPTY_FILE_STATS)
        for name, record in records.items()
    }
