"""Intermediate results, stored in the cluster's shared folder so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from tallyline import files
from tallyline.session import rows_per_task

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FILE_COST_SETTING = "spark.sql.files.openCostInBytes"
# Each pass rescans the input, and beyond this limit stored tables take more disk than the shuffles.
_MAX_PASSES = 4

Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tallyline-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder under the shared folder for the lifetime of the application."""
    return files.make_temporary_folder(
        spark, get_shared_folder(spark), f"tallyline-{label}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, preserving partitions and ordering."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_measure(
    df: DataFrame, **totals: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and observe aggregate metrics over all its rows in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in totals.items()]
    return checkpoint(df.observe(observation, *metrics)), observation.get


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write a DataFrame as Parquet and read it back.

    Unlike a checkpoint, this also replaces the optimizer's size estimate with the actual size.
    Iterative self-joins need this, since the estimate would otherwise compound on every iteration.
    """
    path = f"{new_scratch_folder(df.sparkSession, 'table')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Scratch storage for a sequence of large steps, limiting disk usage to data still needed.

    Checkpoints and shuffle files normally remain until they are garbage collected. Inside this
    context manager, the session deletes an action's shuffle files as soon as the action finishes,
    and stored tables can be removed explicitly. Remaining tables are deleted on exit, so any result
    used after the `with` block must be checkpointed.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}
        self._earlier_settings: dict[str, str | None] = {}

    def __enter__(self) -> "Scratch":
        self._root = new_scratch_folder(self._spark, "steps")
        self._override(_SHUFFLE_CLEANUP_SETTING, "true")
        return self

    def __exit__(self, *_: object) -> None:
        for name, value in self._earlier_settings.items():
            if value is None:
                self._spark.conf.unset(name)
            else:
                self._spark.conf.set(name, value)
        files.remove(self._spark, self._root)

    def store(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame as compressed Parquet and read it back."""
        return self._store([df])

    def store_in_passes(
        self, step: Callable[[Column], DataFrame], key: str, n_rows: int
    ) -> DataFrame:
        """Store the result of a step that processes each value of `key` independently.

        `step` must filter its input of about `n_rows` rows by the predicate it receives. Each key
        matches in exactly one pass, and only one pass has shuffle files on disk at a time.
        """
        n_passes = max(1, min(n_rows // rows_per_task(self._spark), _MAX_PASSES))
        return self._store(
            step(pmod(xxhash64(key), n_passes) == n) for n in range(n_passes)
        )

    def remove(self, *tables: DataFrame) -> None:
        """Delete the files of tables that were stored here and will not be read again."""
        for table in tables:
            files.remove(self._spark, self._folders.pop(table))

    def _store(self, parts: Iterable[DataFrame]) -> DataFrame:
        folder = f"{self._root}/{uuid.uuid4().hex}"
        for part in parts:
            part.write.parquet(folder, mode="append", compression="zstd")
        # Read one file per task, as written. The files are small, but several would overload a task.
        max_partition_bytes = self._spark.conf.get("spark.sql.files.maxPartitionBytes")
        self._override(_FILE_COST_SETTING, max_partition_bytes)
        table = self._spark.read.schema(part.schema).parquet(folder)
        self._folders[table] = folder
        return table

    def _override(self, name: str, value: str) -> None:
        previous_value = self._spark.conf.get(name, None)
        if previous_value != value:
            self._earlier_settings.setdefault(name, previous_value)
            self._spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently. Wait for all before raising the first failure."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
