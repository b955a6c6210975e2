"""Versioned Parquet tables that batch and streaming jobs update through atomic commits.

Each write puts its rows in a new folder under `data/`, then publishes a numbered commit file under
`commits/` listing the table's current folders. Readers use the latest commit, so partial writes are
never visible. The commit also stores the writer's `progress`, such as the deliveries ingested so
far, which keeps it consistent with the data.

Once a table exceeds `MAX_FOLDERS`, size-tiered compaction merges the newest folders of similar
size. This keeps both the folder count and write amplification logarithmic in the table size.

A table supports one writer at a time, and files are never overwritten. A writer can optionally
delete superseded files, but only its own; `unused_folders` lists the rest for external cleanup.
"""

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyline import files

# Number of versions to retain. If set, each commit cleans up this writer's older versions.
KEEP_VERSIONS_SETTING = "spark.tallyline.keepVersions"
MAX_FOLDERS = 8

RowSelector = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Commit:
    """A snapshot of a table's data folders and writer progress at a given `version`."""

    version: int = 0
    folders: list[str] = field(default_factory=list)
    progress: dict[str, Any] = field(default_factory=dict)


class StoredTable:
    """A versioned table that supports atomic appends and full replacement.

    If `period` is given (a non-null integer expression over the table's columns), each folder is
    partitioned by it, so that reads can prune to the periods they need.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, period: Column | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.period = period
        self._own_folders: set[str] = set()
        self._own_commits: list[Commit] = []

    def latest(self) -> Commit:
        """Return the latest commit, or an empty version 0 if there is none."""
        names = files.list_names(self.spark, f"{self.path}/commits")
        commit_files = [name for name in names if name.endswith(".json")]
        if not commit_files:
            return Commit()
        commit_json = files.read_small_text(
            self.spark, f"{self.path}/commits/{commit_files[-1]}"
        )
        return Commit(**json.loads(commit_json))

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self.read_stored()

    def read_stored(self, periods: Iterable[int] | None = None) -> DataFrame:
        """Read the current rows as stored, optionally pruned to the given `periods`."""
        folders = self.latest().folders
        if periods is not None:
            partition_names = {f"period={period}" for period in periods}
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in files.list_names(self.spark, self._data_path(folder))
                if name in partition_names
            ]
        return self._scan(folders)

    def append(self, rows: DataFrame, **progress: Any) -> None:
        """Append `rows` in a new commit."""
        parent = self.latest()
        self._publish(
            parent, self._tidied([*parent.folders, self._write(rows)]), progress
        )

    def replace(self, rows: DataFrame, **progress: Any) -> None:
        """Replace the table's contents with `rows`."""
        self._publish(self.latest(), [self._write(rows)], progress)

    def compact(self) -> None:
        """Compact the table into a single folder of large files to speed up reads."""
        self.replace(self.read().hint("rebalance"))

    def remove_superseded(self, keep_versions: int = 1) -> None:
        """Delete this instance's folders and commits, except those the retained versions need.

        Any reader still using an older version will fail.
        """
        if keep_versions < 1:
            raise ValueError("the latest version must be kept")
        while len(self._own_commits) > keep_versions:
            files.remove(
                self.spark, self._commit_path(self._own_commits.pop(0).version)
            )
        retained = [*self._own_commits, self.latest()]
        for folder in self._own_folders.difference(
            *(commit.folders for commit in retained)
        ):
            files.remove(self.spark, self._data_path(folder))
            self._own_folders.remove(folder)

    def unused_folders(self) -> list[str]:
        """List data folders from superseded or aborted writes, for an external retention policy."""
        names = set(files.list_names(self.spark, f"{self.path}/data")) - set(
            self.latest().folders
        )
        return sorted(map(self._data_path, names))

    def _tidied(self, folders: list[str]) -> list[str]:
        """Compact the newest folders into one if there are more than `MAX_FOLDERS`.

        Compaction starts at the first folder that is no larger than all later folders combined.
        """
        if len(folders) > MAX_FOLDERS:
            sizes = [
                files.get_total_bytes(self.spark, self._data_path(folder))
                for folder in folders
            ]
            for start, size in enumerate(sizes[:-1]):
                if size <= sum(sizes[start + 1 :]):
                    return [
                        *folders[:start],
                        self._write(self._united(folders[start:])),
                    ]
        return folders

    def _united(self, folders: list[str]) -> DataFrame:
        return self._scan(folders).hint("rebalance")

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = list(map(self._data_path, folders))
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*paths) if paths else reader.parquet().filter(lit(False))

    def _write(self, rows: DataFrame) -> str:
        folder, writer = uuid.uuid4().hex, rows.write
        if self.period is not None:
            # Rebalance so small partitions get one file and large ones are split across tasks.
            rebalanced = rows.withColumn("period", self.period).hint(
                "rebalance", "period"
            )
            writer = rebalanced.write.partitionBy("period")
        self._own_folders.add(folder)
        writer.parquet(self._data_path(folder))
        return folder

    def _publish(
        self, parent: Commit, folders: list[str], progress: dict[str, Any]
    ) -> None:
        commit = Commit(parent.version + 1, folders, parent.progress | progress)
        path = self._commit_path(commit.version)
        files.publish_small_text(self.spark, path, json.dumps(asdict(commit)))
        self._own_commits.append(commit)
        if keep_versions := self.spark.conf.get(KEEP_VERSIONS_SETTING, None):
            self.remove_superseded(int(keep_versions))

    def _data_path(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"


class MergedTable(StoredTable):
    """A merge-on-read table with one row per key.

    `combine` reduces rows of the table's schema to one per key, and must be associative and
    commutative. Each merge can then write only its own rows without rewriting existing data,
    while `read` combines the small number of folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: RowSelector,
        period: Column | None = None,
    ):
        super().__init__(spark, path, schema, period)
        self.combine = combine

    def read(self) -> DataFrame:
        """Read the current version of the table, merged to one row per key."""
        folders = self.latest().folders
        return self._united(folders) if len(folders) > 1 else self._scan(folders)

    def read_some(
        self, key_filter: RowSelector, periods: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the current rows for keys matching `key_filter`, filtering before the shuffle."""
        return self.combine(key_filter(self.read_stored(periods)))

    def merge(self, rows: DataFrame, **progress: Any) -> None:
        """Merge `rows` into the table, ignoring columns that are not in its schema."""
        empty_df = self._scan([])
        self.append(
            self.combine(empty_df.union(rows.select(*empty_df.columns))), **progress
        )

    def _united(self, folders: list[str]) -> DataFrame:
        return self.combine(self._scan(folders))


def net_weights(rows: DataFrame) -> DataFrame:
    """Sum `weight` over otherwise identical rows and drop zero totals. Usable as a `combine`."""
    key_columns = [column for column in rows.columns if column != "weight"]
    return (
        rows.groupBy(*key_columns)
        .agg(F.sum("weight").alias("weight"))
        .filter("weight != 0")
    )
