"""Joins between a large, possibly skewed fact table and a lookup table.

The lookup has few rows per key but may have any number of keys. It is materialized first and its
size is estimated. A small lookup is broadcast, which avoids shuffling the fact table.
Otherwise both sides are shuffled, and hot keys are salted to spread them across many tasks.
"""

from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tallyline.session import shuffle_partitions, tasks_for
from tallyline.workspace import checkpoint_and_measure

# Maximum uncompressed size of a broadcast lookup.
BROADCAST_CONFIG_KEY = "spark.tallyline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_HASH_COL = "_hash"
_SALT_COL = "_salt"
_ROW_OVERHEAD_BYTES = 32
_SAMPLING_FACTOR = 100
_MIN_SAMPLED_ROWS = 10

JoinKeys = str | Sequence[str]


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join facts with a lookup. `how` is inner, left, left_semi or left_anti."""
    return Lookup(lookup).attach(facts, on, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    origin: str = "line_id",
) -> DataFrame:
    """Join facts with a lookup known to be large, skipping its checkpoint and size estimate.

    Hot keys are salted. See `HotKeys.find` for `origin`.
    """
    hot_keys = HotKeys.find(facts, _as_list(on), origin)
    return hot_keys.join(hot_keys.widen(hot_keys.scatter(facts)), lookup, how)


def make_key_filter(
    keys_df: DataFrame, on: JoinKeys
) -> Callable[[DataFrame], DataFrame]:
    """Build a null-safe filter that keeps the rows whose keys appear in `keys_df`.

    Keys are compared by hash to keep the lookup narrow, so collisions can cause false positives.
    """
    key_hash = xxhash64(*_as_list(on))
    lookup = Lookup(keys_df.select(key_hash.alias(_HASH_COL)).distinct())
    return lambda df: lookup.attach(
        df.withColumn(_HASH_COL, key_hash), _HASH_COL, "left_semi"
    ).drop(_HASH_COL)


class Lookup:
    """A checkpointed lookup table of known size that can be reused across joins.

    Any additional aggregates are computed in the same pass and stored in `totals`.
    """

    def __init__(self, df: DataFrame, **totals: Column):
        self.rows, self.totals = checkpoint_and_measure(
            df, n_rows=expr("count(*)"), n_bytes=_estimate_size_bytes(df), **totals
        )
        self.n_rows = self.totals["n_rows"]
        self.is_small = (self.totals["n_bytes"] or 0) <= _get_broadcast_threshold(
            df.sparkSession
        )

    def renamed(self, *columns: str) -> "Lookup":
        """Return a copy with renamed columns, so the lookup can be joined a second time."""
        other = copy(self)
        other.rows = self.rows.toDF(*columns)
        return other

    def attach(self, facts: DataFrame, on: JoinKeys, how: str = "inner") -> DataFrame:
        """Join facts with this lookup, using a broadcast join if small, otherwise a salted join."""
        if self.is_small:
            return facts.join(broadcast(self.rows), _as_list(on), how)
        return salted_join(facts, self.rows, on, how)


class RepeatedJoin:
    """Joins the same facts with a new lookup on each iteration, shuffling the facts at most once.

    The facts should be checkpointed, so that lost partitions of the cached, shuffled copy are cheap
    to recompute. Use as a context manager to unpersist that copy on exit.
    """

    def __init__(self, facts: DataFrame, on: JoinKeys):
        self._facts = facts
        self._keys = _as_list(on)
        self._hot: HotKeys | None = None
        self._arranged: DataFrame | None = None

    def __call__(self, lookup: Lookup) -> DataFrame:
        if lookup.is_small:
            return lookup.attach(self._facts, self._keys)
        if self._hot is None:
            hot_keys = self._hot = HotKeys.find(self._facts, self._keys)
            self._arranged = (
                hot_keys.arrange(self._facts)
                .sortWithinPartitions(*hot_keys.join_keys)
                .persist()
            )
        return self._hot.join(self._arranged, lookup.rows, "inner")

    def __enter__(self) -> "RepeatedJoin":
        return self

    def __exit__(self, *_: object) -> None:
        if self._arranged is not None:
            self._arranged.unpersist()


def cluster_by(df: DataFrame, keys: JoinKeys) -> DataFrame:
    """Repartition by key, splitting hot keys across partitions. See `HotKeys.gather`."""
    return HotKeys.find(df, _as_list(keys)).gather(df)


def aggregate_by(
    df: DataFrame, keys: JoinKeys, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run aggregations whose groupings all include `keys`, with one shuffle of the raw rows.

    This pays off when there are at least as many groups as rows. Rows with hot keys bypass the
    repartition and are aggregated normally. The input should be stored or checkpointed.
    """
    hot_keys = HotKeys.find(df, _as_list(keys))
    result = aggregate(
        df.filter(~hot_keys.is_hot()).repartition(hot_keys.n_tasks, *hot_keys.keys)
    )
    return (
        result.union(aggregate(df.filter(hot_keys.is_hot())))
        if hot_keys.hashes
        else result
    )


@dataclass(frozen=True)
class HotKeys:
    """The skewed keys that would overload a shuffle partition, and the settings for salting them.

    The choice of hot keys affects only load balancing, never the result. The same is true of
    `n_tasks`, which scales with the table size to keep per-task memory bounded.
    """

    keys: list[str]
    hashes: list[int]
    n_salts: int
    origin: str | None
    n_tasks: int

    @classmethod
    def find(
        cls, facts: DataFrame, keys: list[str], origin: str = "line_id"
    ) -> "HotKeys":
        """Sample the facts to detect keys that fill more than half of an average partition.

        `origin` names the column holding the id of each row's stored source row. If it is present,
        sampling is a filter on it that Spark pushes down to the scan, so unsampled rows are never
        parsed. Otherwise the facts are computed in full and should be checkpointed.
        """
        n_salts = 2 * shuffle_partitions(facts.sparkSession)
        if origin in facts.columns:
            sample = facts.filter(xxhash64(origin) % _SAMPLING_FACTOR == 0)
        else:
            sample = facts.sample(1 / _SAMPLING_FACTOR, seed=0)
            origin = None
        # The rollup adds a row with a null hash that holds the total sample size.
        counts = dict(
            sample.select(xxhash64(*keys).alias("hash"))
            .rollup("hash")
            .count()
            .orderBy(desc("count"))
            .take(n_salts + 1)
        )
        n_sampled = counts.pop(None, 0)
        threshold = max(n_sampled / n_salts, _MIN_SAMPLED_ROWS)
        hashes = [key_hash for key_hash, n in counts.items() if n >= threshold]
        n_tasks = tasks_for(facts.sparkSession, n_sampled * _SAMPLING_FACTOR)
        return cls(keys, hashes, n_salts, origin, n_tasks)

    @property
    def join_keys(self) -> list[str]:
        """The key columns, plus the salt column if any key is hot."""
        return [*self.keys, _SALT_COL] if self.hashes else self.keys

    def scatter(self, facts: DataFrame) -> DataFrame:
        """Salt hot keys by `origin` or partition id, so that task retries get the same salt."""
        if not self.hashes:
            return facts
        salt_source = (
            F.hash(self.origin)
            if self.origin in facts.columns
            else spark_partition_id()
        )
        salt = when(self.is_hot(), pmod(salt_source, lit(self.n_salts))).otherwise(0)
        return facts.withColumn(_SALT_COL, salt)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Salt the rows and repartition them by `join_keys`."""
        return self.scatter(df).repartition(self.n_tasks, *self.join_keys)

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition the facts, or rows derived from them, by key, splitting up hot keys.

        If no key is hot, grouping by the keys and any additional columns needs no further shuffle.
        """
        return self.arrange(df).drop(_SALT_COL)

    def widen(self, salted: DataFrame) -> DataFrame:
        """Repartition one side of a join if `n_tasks` exceeds the session's shuffle partitions."""
        if self.n_tasks <= shuffle_partitions(salted.sparkSession):
            return salted
        return salted.repartition(self.n_tasks, *self.join_keys)

    def join(self, salted: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Join salted facts with a lookup, replicating its hot-key rows for every salt value."""
        if self.hashes:
            max_salt = when(self.is_hot(), self.n_salts - 1).otherwise(0)
            lookup = lookup.withColumn(_SALT_COL, explode(sequence(lit(0), max_salt)))
        return salted.join(self.widen(lookup).hint("merge"), self.join_keys, how).drop(
            _SALT_COL
        )

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return xxhash64(*self.keys).isin(self.hashes)


def _as_list(keys: JoinKeys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, or -1 if the session disables broadcast joins."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)))


def _estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the size of `df` as an in-memory hash table."""
    size_exprs = [
        f"zeroifnull(octet_length(string(`{field.name}`)))"
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    fixed_bytes = _ROW_OVERHEAD_BYTES + 8 * len(df.columns)
    return expr(f"sum({' + '.join([f'{fixed_bytes}L', *size_exprs])})")
