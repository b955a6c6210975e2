"""Block-partitioned ratings, for alternating movie and user updates without reshuffling them.

Users are hashed to blocks and movies to shards (Zhou, Wilkinson, Schreiber and Pan 2008). A *cell*
holds the ratings of one (block, shard) pair as a single row of arrays. Blocks and shards exchange
*messages*: one `values` array per cell, with an entry for each of its movies. Both sides know the
movie order, so no ids are sent, and a step shuffles at most eight bytes per rating, far fewer when
movies repeat.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, spark_partition_id, when, xxhash64

from tallyline.operators.joins import HotKeys
from tallyline.session import rows_per_task, shuffle_partitions
from tallyline.workspace import checkpoint

# Approximate factor by which packing rows into arrays reduces memory use.
_PACKING_FACTOR = 8
_MESSAGE_SCHEMA = "block int, shard int, values array<double>"
_CELL_SCHEMA = (
    f"{_MESSAGE_SCHEMA}, movie_ids array<string>, counts array<bigint>, "
    "user_ids array<int>, movies array<int>, ratings array<int>"
)

CogroupStep = Callable[[pa.Table, pa.Table], pa.Table]


class RatingBlocks:
    """Checkpointed ratings (`user_id`, `movie_id`, `rating`), partitioned for fitting offsets.

    An offset is sum(residuals) / (count + `damping`), where a residual is a rating minus `mean`
    and the other side's offset. `first_sums` holds the initial messages, with user offsets of 0.
    Use as a context manager, which unpersists the cached cells on exit.
    """

    def __init__(self, ratings: DataFrame, n_lines: int, mean: float, damping: float):
        spark = ratings.sparkSession
        self._mean, self._damping = mean, damping
        self._hot = HotKeys.find(ratings, ["user_id"])
        parallelism = min(
            shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        n_blocks = max(
            parallelism, math.ceil(n_lines / (_PACKING_FACTOR * rows_per_task(spark)))
        )
        # Salt hot users to spread their ratings over all blocks, even if they repeat one movie.
        salt = when(self._hot.is_hot(), xxhash64("movie_id", spark_partition_id()))
        hashes = {"block": xxhash64("user_id", salt), "shard": xxhash64("movie_id")}
        cells = checkpoint(
            ratings.withColumns(
                {k: pmod(v, n_blocks).cast("int") for k, v in hashes.items()}
            )
            .repartition(self._hot.n_tasks, *hashes)
            .groupBy(*hashes)
            .applyInArrow(_make_cell_packer(mean), _CELL_SCHEMA)
        )
        n_partitions = max(shuffle_partitions(spark), n_blocks)
        self._sides = {
            side: cells.select(*hashes, *columns)
            .repartition(n_partitions, side)
            .persist()
            for side, columns in (
                ("block", ["user_ids", "movies", "ratings"]),
                ("shard", ["movie_ids", "counts"]),
            )
        }
        self.first_sums = cells.select(
            *(col(name).alias(name) for name in (*hashes, "values"))
        )

    def movie_offsets(self, sums: DataFrame) -> DataFrame:
        """Compute movie offset messages from the per-cell movie residual sums."""
        return checkpoint(
            self._deliver(
                sums, "shard", _make_movie_step(self._damping), _MESSAGE_SCHEMA
            )
        )

    def movie_sums(self, offsets: DataFrame) -> DataFrame:
        """Fit user offsets from movie offset messages and return updated movie residual sums."""
        hot_users = (
            self.users(offsets, only_hot=True).collect() if self._hot.hashes else []
        )
        step = _make_user_step(
            self._mean, self._damping, {row.user_id: row.offset for row in hot_users}
        )
        return self._deliver(offsets, "block", step, _MESSAGE_SCHEMA)

    def movies(self, sums: DataFrame) -> DataFrame:
        """Compute (`movie_id`, `offset`, `n_ratings`) from movie residual sum messages."""
        step = _make_movie_step(self._damping, as_rows=True)
        return self._deliver(
            sums, "shard", step, "movie_id string, offset double, n_ratings long"
        )

    def users(self, offsets: DataFrame, only_hot: bool = False) -> DataFrame:
        """Compute (`user_id`, `offset`, `n_ratings`) from movie offset messages."""
        step = _make_user_step(self._mean, self._damping, {}, as_rows=True)
        partials = self._deliver(
            offsets, "block", step, "user_id int, total double, n long"
        )
        offset = F.sum("total") / (F.sum("n") + self._damping)
        selected = partials.filter(self._hot.is_hot()) if only_hot else partials
        return selected.groupBy("user_id").agg(
            offset.alias("offset"), F.sum("n").alias("n_ratings")
        )

    def __enter__(self) -> "RatingBlocks":
        return self

    def __exit__(self, *_: object) -> None:
        for cells in self._sides.values():
            cells.unpersist()

    def _deliver(
        self, messages: DataFrame, side: str, step: CogroupStep, schema: str
    ) -> DataFrame:
        def sort_and_apply(cells: pa.Table, received: pa.Table) -> pa.Table:
            sort_keys = [("block", "ascending"), ("shard", "ascending")]
            return step(cells.sort_by(sort_keys), received.sort_by(sort_keys))

        cogrouped = self._sides[side].groupBy(side).cogroup(messages.groupBy(side))
        return cogrouped.applyInArrow(sort_and_apply, schema)


def _make_cell_packer(mean: float) -> Callable[[pa.Table], pa.Table]:
    """Build a UDF that packs a cell's ratings into one row. `movies` indexes into `movie_ids`."""

    def pack(table: pa.Table) -> pa.Table:
        encoded = table["movie_id"].combine_chunks().dictionary_encode()
        movie_idx = encoded.indices.to_numpy()
        ratings = table["rating"].to_numpy()
        arrays = {
            "values": np.bincount(movie_idx, ratings - mean),
            "movie_ids": encoded.dictionary,
            "counts": np.bincount(movie_idx),
            "user_ids": table["user_id"].to_numpy(),
            "movies": movie_idx,
            "ratings": ratings,
        }
        cell = table.select(["block", "shard"]).slice(0, 1)
        for name, array in arrays.items():
            cell = cell.append_column(
                name, pa.ListArray.from_arrays([0, len(array)], array)
            )
        return cell

    return pack


def _make_movie_step(damping: float, as_rows: bool = False) -> CogroupStep:
    """Build the per-shard UDF that sums movie residuals and returns each cell's movie offsets."""

    def step(cells: pa.Table, messages: pa.Table) -> pa.Table:
        encoded = cells["movie_ids"].combine_chunks().flatten().dictionary_encode()
        movie_idx = encoded.indices.to_numpy()
        sums = messages["values"].combine_chunks()
        n = np.bincount(movie_idx, pc.list_flatten(cells["counts"]).to_numpy()).astype(
            np.int64
        )
        offsets = np.bincount(movie_idx, sums.flatten().to_numpy()) / (n + damping)
        if as_rows:
            return pa.table(
                {"movie_id": encoded.dictionary, "offset": offsets, "n_ratings": n}
            )
        cell_offsets = pa.ListArray.from_arrays(sums.offsets, offsets[movie_idx])
        return messages.drop_columns("values").append_column("values", cell_offsets)

    return step


def _make_user_step(
    mean: float, damping: float, hot_offsets: dict[int, float], as_rows: bool = False
) -> CogroupStep:
    """Build the per-block UDF that fits user offsets and returns updated movie residual sums.

    `hot_offsets` holds precomputed offsets for users whose ratings span multiple blocks.
    """

    def step(cells: pa.Table, messages: pa.Table) -> pa.Table:
        encoded = cells["user_ids"].combine_chunks().flatten().dictionary_encode()
        user_idx = encoded.indices.to_numpy()
        movie_biases = messages["values"].combine_chunks()
        starts = np.repeat(
            movie_biases.offsets[:-1], pc.list_value_length(cells["movies"]).to_numpy()
        )
        movie_idx = starts + pc.list_flatten(cells["movies"]).to_numpy()
        centered = pc.list_flatten(cells["ratings"]).to_numpy() - mean
        totals = np.bincount(
            user_idx, centered - movie_biases.flatten().to_numpy()[movie_idx]
        )
        n = np.bincount(user_idx)
        if as_rows:
            return pa.table({"user_id": encoded.dictionary, "total": totals, "n": n})
        offsets = totals / (n + damping)
        for user_id, offset in hot_offsets.items():
            offsets[encoded.dictionary.to_numpy() == user_id] = offset
        sums = np.bincount(movie_idx, centered - offsets[user_idx])
        cell_sums = pa.ListArray.from_arrays(movie_biases.offsets, sums)
        return messages.drop_columns("values").append_column("values", cell_sums)

    return step
