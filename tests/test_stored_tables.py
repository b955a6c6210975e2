"""Tests for versioned table storage and upsert jobs."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyline import files
from tallyline.jobs import upserts
from tallyline.jobs.retention import LineStore
from tallyline.sinks.tables import (
    KEEP_VERSIONS_SETTING,
    MAX_FOLDERS,
    MergedTable,
    StoredTable,
)
from tests.support import to_multiset, make_df, lines, fail_at_commit

SCHEMA = "key int, n bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    assert table.read().collect() == []
    table.append(make_df(spark, [(1, 1)], SCHEMA), batch_id=4)
    snapshot = table.read()
    table.replace(make_df(spark, [(2, 2)], SCHEMA))
    assert (snapshot.collect(), table.read().collect()) == ([(1, 1)], [(2, 2)])
    assert table.latest().progress == {"batch_id": 4}
    assert len(table.unused_folders()) == 1


def test_second_writer_cannot_commit_same_version(spark, tmp_path):
    files.publish_small_text(spark, f"{tmp_path}/1.json", "first")
    with pytest.raises(FileExistsError):
        files.publish_small_text(spark, f"{tmp_path}/1.json", "second")
    assert files.read_small_text(spark, f"{tmp_path}/1.json") == "first"


def test_merge_rewrites_only_newest_folders(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), SCHEMA, add_up)
    table.merge(spark.range(3, 9000).selectExpr("int(id) AS key", "id AS n"))
    folder_history = []
    for batch in range(17):
        table.merge(make_df(spark, [(batch % 2, 1), (2, 1)], SCHEMA))
        folder_history.append(table.latest().folders)
    assert max(map(len, folder_history)) == MAX_FOLDERS
    assert len({folders[0] for folders in folder_history}) == 1
    merged = table.read_some(lambda rows: rows.filter("key < 3"))
    assert dict(merged.collect()) == {0: 9, 1: 8, 2: 17}
    table.compact()
    assert len(table.latest().folders) == 1
    assert dict(table.read().filter("key < 4").collect()) == {0: 9, 1: 8, 2: 17, 3: 3}


def test_read_stored_prunes_partitions_by_period(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, period=col("key"))
    table.append(make_df(spark, [(1, 1), (2, 2), (3, 3)], SCHEMA))
    table.append(make_df(spark, [(2, 5)], SCHEMA))
    assert to_multiset(table.read_stored([2, 9])) == to_multiset([(2, 2), (2, 5)])
    assert len(table.read_stored([2, 9]).inputFiles()) == 2


def test_version_cleanup_is_opt_in_and_limited_to_own_writes(spark, tmp_path):
    default_writer = StoredTable(spark, str(tmp_path), SCHEMA)
    cleanup_session = spark.newSession()
    cleanup_session.conf.set(KEEP_VERSIONS_SETTING, "2")
    cleanup_writer = StoredTable(cleanup_session, str(tmp_path), SCHEMA)
    for n, table in enumerate([default_writer] * 3 + [cleanup_writer] * 5):
        table.replace(make_df(spark, [(1, n)], SCHEMA))
    assert (
        len(list(tmp_path.glob("data/*")))
        == len(list(tmp_path.glob("commits/*.json")))
        == 3 + 2
    )
    assert (
        default_writer.read().collect() == cleanup_writer.read().collect() == [(1, 7)]
    )


def test_maintenance_compacts_applies_optional_retention_and_recovers_from_failure(
    spark, tmp_path
):
    days = [date(2023, 1, 1), date(2023, 1, 2), date(2023, 1, 12)]
    expired, oldest_retained, latest = (lines(spark, ["a", None], day) for day in days)
    store = LineStore(spark, str(tmp_path))
    assert [store.add(df) for df in (latest, expired, expired)] == [
        days[2:],
        days[:1],
        [],
    ]
    store.maintain()
    with fail_at_commit(1), pytest.raises(InterruptedError):
        store.maintain(retention_days=10)
    assert to_multiset(store.read()) == to_multiset(expired) + to_multiset(latest)

    store.maintain(retention_days=10)
    assert [store.add(df) for df in (expired, latest, oldest_retained)] == [
        [],
        [],
        days[1:2],
    ]
    store.maintain(retention_days=10)
    assert to_multiset(store.read()) == to_multiset(oldest_retained) + to_multiset(
        latest
    )
    assert (
        len(list(tmp_path.rglob("*.parquet")))
        == len(list(tmp_path.rglob("*.json")))
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "MOVIE_CATALOG",
        "MOVIE_LISTINGS",
        "LATEST_RATINGS",
        "TRIP_DAYS",
        "MOVIE_RATING_TOTALS",
    ],
)
def test_upsert_is_order_independent_idempotent_and_atomic(odd, tmp_path, name):
    upsert = getattr(upserts, name)
    lines = odd.lines(upsert.layout)
    full_load_path = f"{tmp_path}/once"
    incremental_path = f"{tmp_path}/runs"
    days = upsert.run(lines, full_load_path)

    assert upsert.run(lines, incremental_path, days[3:]) == days[3:]
    assert upsert.run(lines, incremental_path, days[3:]) == []
    with fail_at_commit(1), pytest.raises(InterruptedError):
        upsert.run(lines, incremental_path, days[:2])
    assert upsert.table(odd.spark, incremental_path).latest().version == 1
    assert upsert.run(lines, incremental_path, days[:1]) == days[:1]
    assert upsert.run(lines, incremental_path) == days[1:3]

    full_load_df, incremental_df = (
        upsert.table(odd.spark, path).read()
        for path in (full_load_path, incremental_path)
    )
    assert sorted(incremental_df.collect()) == sorted(full_load_df.collect())
