"""Tests for loads, exports, delivery folders and the archive. All input is synthetic."""

import os
from datetime import date

import pytest

from tallyline.cli import TABLE_LOADS, main
from tallyline.jobs import exports, folders, loads, upserts
from tallyline.jobs.archiving import archive_text
from tallyline.queries.tables import archive_text_deliveries, route_folder_files
from tallyline.sinks.tables import StoredTable
from tallyline.sinks.text import write_lines
from tallyline.sources.archive import Archive
from tallyline.sources.layouts import INPUTS, MOVIES, RATINGS
from tallyline.sources.text import IDS_PER_DELIVERY, read_lines, read_numbered_lines
from tests.support import (
    DAY,
    to_multiset,
    lines,
    fail_at_commit,
    write_archive,
    write_text,
    read_output_lines,
)


def test_line_ids_follow_delivery_file_and_position_regardless_of_partitioning(
    spark, tmp_path
):
    texts = [f"line {n}" for n in range(300)]
    write_text(tmp_path / "2023-01-01/a", texts[:100])
    write_text(tmp_path / "2023-01-01/b/part-0", texts[100:250])
    write_text(tmp_path / "delivered_on=2023-01-02/a", texts[250:])
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "200")

    day1_start_id = (date(2023, 1, 1) - date(1970, 1, 1)).days * IDS_PER_DELIVERY + 1
    day2_start_id = day1_start_id + IDS_PER_DELIVERY
    expected = zip(
        [
            *range(day1_start_id, day1_start_id + 250),
            *range(day2_start_id, day2_start_id + 50),
        ],
        texts,
    )
    default_df, split_df = (
        read_numbered_lines(session, str(tmp_path))
        for session in (spark, small_split_session)
    )
    assert (
        to_multiset(default_df.drop("delivered_on"))
        == to_multiset(split_df.drop("delivered_on"))
        == to_multiset(expected)
    )


def test_delivery_date_falls_back_to_mtime_outside_dated_folder(spark, tmp_path):
    source = write_text(tmp_path / "movies.dat", ["1::A::B"])
    os.utime(source, (0, 2 * 86_400 - 1))
    assert read_numbered_lines(spark, source).first().delivered_on == date(1970, 1, 2)


def test_load_fails_on_malformed_line_unless_quarantined(spark, tmp_path):
    source = write_text(
        tmp_path / "in/2023-05-01/movies.dat", ["007::A::X|X", "id::title::genres"]
    )
    table_path = f"{tmp_path}/table"
    quarantine_path = f"{tmp_path}/bad"
    for _ in range(2):
        main(
            [
                "load",
                "movies",
                f"{tmp_path}/in",
                table_path,
                "--quarantine",
                quarantine_path,
            ]
        )
    with pytest.raises(Exception, match="'id::title::genres'"):
        main(["load", "movies", source, table_path])
    loaded_df = spark.read.parquet(table_path)
    assert loaded_df.schema == loads.MOVIE_TABLE.schema
    assert loaded_df.drop("line_id").collect() == [
        (date(2023, 5, 1), "007", "A", ["X", "X"])
    ]
    quarantined_df = spark.read.parquet(f"{quarantine_path}/movie_lines")
    assert quarantined_df.select("line", "reason").collect() == [
        ("id::title::genres", "bad_number")
    ]


@pytest.mark.parametrize("name", TABLE_LOADS)
def test_every_layout_loads_from_file_folder_and_glob(spark, tmp_path, name):
    load = TABLE_LOADS[name]
    table_path = f"{tmp_path}/table"
    quarantine_path = f"{tmp_path}/bad"
    write_text(
        tmp_path / "in/2023-01-01/a",
        [f"-7\t{load.layout.stand_in}", "8\t", "9\tjunk\t!"],
    )
    for source in (f"{tmp_path}/in/{path}" for path in ("2023-01-01/a", "", "*/?")):
        with pytest.raises(Exception, match="'junk\t!'"):
            main(["load", name, source, table_path, "--with-ids"])
        loaded_df = load.from_text(
            spark, source, table_path, quarantine_path, with_ids=True
        )
        assert [row[:2] for row in loaded_df.collect()] == [(-7, DAY)]
        quarantined_df = spark.read.parquet(f"{quarantine_path}/{load.layout.table}")
        assert quarantined_df.select("line_id", "line").collect() == [(9, "junk\t!")]


def test_late_arriving_same_day_file_is_archived_and_upserted(spark, tmp_path):
    archive = Archive(spark, f"{tmp_path}/archive")
    landing_dir = f"{tmp_path}/in"
    lines_by_file = {
        "z [1]": ["1::Old::War", ""],
        "a": ["1::New::War"],
        "b": ["1::New::War"],
    }
    for name, texts in lines_by_file.items():
        source = write_text(tmp_path / "in/2023-01-01" / name, texts)
        with fail_at_commit(1), pytest.raises(InterruptedError):
            archive_text(archive, MOVIES, landing_dir)
        assert archive_text(archive, MOVIES, landing_dir) == [f"file:{source}"]
        assert upserts.MOVIE_CATALOG.run(
            archive.lines(MOVIES), f"{tmp_path}/catalog"
        ) == [DAY]

    assert archive_text(archive, MOVIES, landing_dir) == []
    archived_rows = archive.lines(MOVIES).orderBy("line_id").collect()
    assert [row.line for row in archived_rows] == [
        "1::Old::War",
        "",
        "1::New::War",
        "1::New::War",
    ]
    catalog_df = upserts.MOVIE_CATALOG.table(spark, f"{tmp_path}/catalog").read()
    assert catalog_df.select("title", "n_lines").collect() == [("New", 3)]


def test_modified_or_unreadable_file_is_named_in_error_and_not_archived(
    spark, tmp_path
):
    archive = Archive(spark, f"{tmp_path}/archive")
    archive_text(archive, MOVIES, write_text(tmp_path / "swapped.dat", ["a", "b"]))
    with pytest.raises(ValueError, match="swapped.dat has changed"):
        archive_text(archive, MOVIES, write_text(tmp_path / "swapped.dat", ["b", "a"]))
    with pytest.raises(Exception, match="plain.gz"):
        archive_text(
            archive, MOVIES, write_text(tmp_path / "plain.gz", ["not compressed"])
        )
    assert archive.lines(MOVIES).count() == 2


def test_archive_round_trip_preserves_line_order_and_content(odd):
    expected = [
        (layout.table, line_no, row.delivered_on, row.line or "")
        for layout in INPUTS
        for line_no, row in enumerate(
            odd.lines(layout).sort("delivered_on", "line_id").collect(), 1
        )
    ]
    assert to_multiset(
        archive_text_deliveries(odd.spark, odd.folder).drop("line_id")
    ) == to_multiset(expected)


def test_end_to_end_from_text_deliveries_to_tables(spark, tmp_path):
    archive_path = f"{tmp_path}/archive"
    deliveries = {
        "2023-01-01": ["1::Old::War", "2::Other::War"],
        "2023-02-01": ["1::New::Drama"],
    }
    for day in ["2023-02-01", "2023-01-01", "2023-01-01"]:
        source = write_text(tmp_path / day / "movies.dat", deliveries[day])
        main(["archive", "movies", source, archive_path])
        main(["upsert", "movie-catalog", archive_path, f"{tmp_path}/catalog"])
        main(["stream", "genre-counts", archive_path, f"{tmp_path}/counts"])
    main(["query", "movie_genre_rows", archive_path, f"{tmp_path}/rows"])

    assert Archive(spark, archive_path).lines(MOVIES).count() == 3
    catalog_df = upserts.MOVIE_CATALOG.table(spark, f"{tmp_path}/catalog").read()
    assert to_multiset(catalog_df.select("title", "n_lines")) == to_multiset(
        [("New", 2), ("Other", 1)]
    )
    counts_df = StoredTable(
        spark, f"{tmp_path}/counts/result", "genre string, n bigint"
    ).read()
    assert to_multiset(counts_df) == to_multiset([("War", 2), ("Drama", 1)])
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 3


def test_files_are_routed_by_exact_name(spark, tmp_path):
    delivery_dir = tmp_path / "in box" / "2023-01-01"
    write_text(delivery_dir / "movies.dat", ["1::A::B", "", "1::2::3::4"])
    unmatched_files = ["Movies.dat", "movies.dat.bak", "old/movies.dat", "read me+%41"]
    for name in unmatched_files:
        write_text(delivery_dir / name, ["1::A::B"])
    unreadable_files = [
        "not really.gz",
        ".DS_Store",
        "_SUCCESS",
        "ratings.dat._COPYING_",
    ]
    for name in unreadable_files:
        write_text(delivery_dir / name, ["no archive"])
    main(["route", str(delivery_dir.parent), f"{tmp_path}/routed"])
    routed_df = spark.read.parquet(f"{tmp_path}/routed")
    ignored_rows = [
        (DAY, name.split("/")[0], "ignored", 1, 0) for name in unmatched_files
    ]
    ignored_rows += [(DAY, name, "ignored", None, 0) for name in unreadable_files]
    assert to_multiset(routed_df) == to_multiset(
        [(DAY, "movies.dat", "movies", 3, 1), *ignored_rows]
    )


def test_routing_counts_replayed_files_with_special_names(spark, tmp_path):
    names = [
        "ratings.dat._COPYING_",
        "_SUCCESS",
        ".hidden",
        "x.gz",
        "",
        "a=b.parts",
        "a/b %41",
    ]
    unrouted_rows = [(n, DAY, name, "") for n, name in enumerate(names)]
    archive_path = write_archive(tmp_path, other_lines=unrouted_rows)
    assert to_multiset(route_folder_files(spark, archive_path)) == to_multiset(
        (DAY, n, "ignored", 1, 0) for n in names
    )


def test_unrouted_lines_merge_into_routed_file_with_same_name(spark, tmp_path):
    unrouted_rows = [
        (1, DAY, "movies.dat", "2::B::War"),
        (2, DAY, "ratings.dat", "2::B::War"),
    ]
    archive_path = write_archive(
        tmp_path, movie_lines=[(1, DAY, None)], other_lines=unrouted_rows
    )
    assert to_multiset(route_folder_files(spark, archive_path)) == to_multiset(
        [(DAY, "movies.dat", "movies", 2, 1), (DAY, "ratings.dat", "ratings", 1, 0)]
    )


def test_round_trip_preserves_leading_byte_order_mark(spark, tmp_path):
    texts = ["\ufeffa", "\ufeffb"]
    write_lines(lines(spark, texts).coalesce(1), "line", str(tmp_path), replace=True)
    assert [row.line for row in read_lines(spark, str(tmp_path)).collect()] == texts


@pytest.mark.parametrize("by_delivery", [False, True])
def test_replayed_lines_read_back_unchanged(odd, tmp_path, by_delivery):
    archived_df = odd.lines(RATINGS)
    folders.replay_as_text(archived_df, f"{tmp_path}/text", by_delivery)
    replayed_df = read_lines(odd.spark, f"{tmp_path}/text")
    not_empty = "line != ''"
    assert to_multiset(replayed_df.filter(not_empty)[["line"]]) == to_multiset(
        archived_df.filter(not_empty)[["line"]]
    )


def test_export_is_globally_sorted_and_splits_hot_key_across_files(large, tmp_path):
    texts = [f"{900 - n}::{7 if n % 10 else n}::+04::0" for n in range(900)] + [
        "-1::7:: ::0"
    ]
    write_text(tmp_path / "part-00009.txt", ["stale"])
    exported_rows = exports.write_ratings_by_movie(
        lines(large, texts), str(tmp_path)
    ).collect()

    assert [row.line_no for row in exported_rows] == list(range(1, 902))
    assert read_output_lines(tmp_path) == [row.export_line for row in exported_rows]
    assert read_output_lines(tmp_path)[:3] == ["0\t900,4", "10\t890,4", "100\t800,4"]
    assert "7\t-1," in read_output_lines(tmp_path)
    assert max(part.read_text().count("\n") for part in tmp_path.glob("part-*")) < 450


def test_genre_extract_preserves_raw_lines(spark, tmp_path):
    movies_df = lines(spark, ["1::A::Fantasy", "1::B::Fantasy", "2::C::War"])
    expected = ["+5:: 1 :: ::x", "5::1::4::0", "5::1::4::0"]
    ratings_df = lines(spark, [*expected, "5::01::4::0", "5::2::4::0", "5::1::4.5::0"])
    for _ in range(2):
        exports.write_genre_extract(movies_df, ratings_df, str(tmp_path), "Fantasy")
    assert sorted(read_output_lines(tmp_path)) == expected


def test_tsv_conversion_writes_one_folder_per_table(spark, tmp_path):
    inputs = {
        MOVIES: lines(spark, ["1::A\tB:::C", "", None]),
        RATINGS: lines(spark, ["::::"]),
    }
    exports.write_tab_separated(inputs, str(tmp_path))
    assert read_output_lines(tmp_path / "movie_lines") == ["1\tA B\t:C"]
    assert read_output_lines(tmp_path / "rating_lines") == ["\t\t"]
