"""Tests for streaming jobs across micro-batches and restarts. All input is synthetic."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyline.plans.movies.genres import genre_counts
from tallyline.sinks.tables import MAX_FOLDERS, StoredTable
from tallyline.sources.archive import LINE_SCHEMA, Archive
from tallyline.sources.layouts import MOVIES, RATINGS, VIDEOS
from tallyline.sources.text import stream_lines
from tallyline.streaming import (
    joined_ratings,
    ratings,
    sessions,
    top_movies,
    totals,
    videos,
)
from tests.support import (
    DAY,
    arrow_table,
    to_multiset,
    lines,
    count_rows_shuffled_or_written,
    fail_at_commit,
    write_text,
)

FIRST_OF_FEBRUARY = 1_675_209_600


class StreamHarness:
    """Run a streaming job against an input directory, rebuilding the job for each run."""

    def __init__(self, spark, base_dir, job_factory, *job_args):
        self.inbox, self.n_files = base_dir / "inbox", 0
        self.folder = str(base_dir / "job")
        self.job = lambda: job_factory(
            stream_lines(spark, str(self.inbox)), self.folder, *job_args
        )

    def deliver(self, *texts, on="2023-02-02", stop_at=None):
        """Add a file and process all input. If `stop_at` is set, fail at that commit and restart."""
        self.n_files += 1
        write_text(self.inbox / on / f"file-{self.n_files}", texts)
        return run_to_completion(self.job, stop_at)


def run_to_completion(build_job, stop_at):
    if stop_at:
        with fail_at_commit(stop_at), pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            build_job().catch_up()
    return build_job().catch_up()


def add_file(archive, layout, texts, on=DAY):
    """Write a Parquet file to the archive from a mapping of line ID to text."""
    Path(archive.path(layout.table)).mkdir(exist_ok=True)
    table = arrow_table(
        [(line_id, on, text) for line_id, text in texts.items()], LINE_SCHEMA
    )
    pq.write_table(table, f"{archive.path(layout.table)}/{min(texts)}.parquet")


def test_genre_counts(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, totals.keep_genre_counts)
    assert dict(harness.deliver("1::A::War|War", "junk", "").collect()) == {"War": 2}
    assert dict(harness.deliver("1::A::War|Drama", stop_at=1).collect()) == {
        "War": 3,
        "Drama": 1,
    }


def test_single_file_table_can_be_streamed(odd, tmp_path):
    result = totals.keep_genre_counts(odd.stream(MOVIES), str(tmp_path)).catch_up()
    assert to_multiset(result) == to_multiset(genre_counts(odd.movies()))


def test_weekday_totals(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, totals.keep_weekday_totals)
    harness.deliver("B,1/1/2015,1,10", "B,soon,2,20")
    result = harness.deliver("B,1/8/2015,3,-30", "junk", stop_at=1)
    assert to_multiset(result) == to_multiset([("B", "THR", -20, 4), ("B", "0", 20, 2)])


def test_movie_can_reenter_top_k(spark, tmp_path):
    movies = MOVIES.valid(lines(spark, ["1::A::Fantasy", "2::B::Fantasy", "3::C::War"]))
    harness = StreamHarness(spark, tmp_path, top_movies.keep_top_movies, movies, 1)
    assert harness.deliver("1::1::4::0", "1::2::5::0", "1::3::9::0").collect() == [
        ("2", "B", 1, 5.0)
    ]
    assert harness.deliver("2::2::1::0", stop_at=1).collect() == [("1", "A", 1, 4.0)]


def test_movie_can_reenter_top_k_from_outside_shortlist(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(top_movies, "SHORTLIST_FACTOR", 2)
    movies = MOVIES.valid(lines(spark, [f"{n}::T::Fantasy" for n in range(6)]))
    harness = StreamHarness(spark, tmp_path, top_movies.keep_top_movies, movies, 1)
    harness.deliver(*(f"1::{n}::{n}::0" for n in range(6)))
    assert harness.deliver("2::5::0::0", "2::4::0::0", stop_at=2).collect() == [
        ("3", "T", 1, 3.0)
    ]
    assert harness.deliver("2::1::9::0", stop_at=3).collect() == [("1", "T", 2, 5.0)]


def test_category_can_reenter_top_k(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, totals.keep_top_categories, 1)
    assert harness.deliver("v|u|1|a|4", "v|u|1|b|5").collect() == [("b", 1, 5.0)]
    assert harness.deliver("v|u|1|b|0", stop_at=1).collect() == [("a", 1, 4.0)]


def test_superseded_video_records_are_retracted_from_category_means(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))

    def build_job():
        return videos.keep_current_category_means(
            archive.stream(VIDEOS), f"{tmp_path}/job"
        )

    def ingest(texts, stop_at=None):
        add_file(archive, VIDEOS, texts)
        return run_to_completion(build_job, stop_at)

    ingest({5: "v|u|1|a|1e30", 6: "w|u|1|a|2", 7: "x|u|1|gone|1"})
    result = ingest({1: "w|u|1|late|5", 8: "v|u|1|b|3", 9: "x|u|1|b|4"}, stop_at=2)
    assert to_multiset(result) == to_multiset([("a", 1, 2.0), ("b", 2, 3.5)])


def test_deduplicates_records_and_quarantines_malformed_lines(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, ratings.keep_distinct_ratings)
    harness.deliver("1::7::4::100", "1::7::4::100", "1::7:: ::x", "junk")
    result = harness.deliver(
        "01:: 7::+4::100", "1::7::\t::x", "1::7::4:: 100", "junk", stop_at=2
    )
    assert to_multiset(result) == to_multiset(
        [(1, "7", 4, "100"), (1, "7", None, "x"), (1, "7", 4, " 100")]
    )
    quarantine = StoredTable(
        spark, f"{harness.folder}/quarantine", ratings.QUARANTINE_SCHEMA
    )
    assert to_multiset(quarantine.read().select("line", "reason")) == {
        ("junk", "field_count"): 2
    }


def test_routes_records_over_62_days_late_to_late_table(spark, tmp_path):
    movies = MOVIES.valid(lines(spark, ["7::A::War|War", "7::A::War"]))
    harness = StreamHarness(spark, tmp_path, ratings.keep_daily_genre_ratings, movies)
    too_late = f"1::7::1::{FIRST_OF_FEBRUARY - 1}"
    harness.deliver(f"1::7::5::{FIRST_OF_FEBRUARY}", "1::7::1::never")
    at_cutoff = f"1::7::2::{FIRST_OF_FEBRUARY}"
    result = harness.deliver(at_cutoff, too_late, too_late, on="2023-04-04", stop_at=2)
    assert result.collect() == [(date(2023, 2, 1), "War", 2, 3.5)]
    late_table = StoredTable(spark, f"{harness.folder}/late", ratings.LATE_SCHEMA)
    assert to_multiset(late_table.read()) == {(date(2023, 4, 4), too_late): 2}


def test_late_event_merges_sessions_across_month_boundary(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, sessions.keep_rating_sessions)

    def ingest(events, **options):
        texts = [
            f"1::7::{rating}::{FIRST_OF_FEBRUARY + offset}" for offset, rating in events
        ]
        offset_exprs = [
            f"unix_seconds({bound}_at) - {FIRST_OF_FEBRUARY}"
            for bound in ("started", "ended")
        ]
        return sorted(
            harness.deliver(*texts, **options)
            .selectExpr(*offset_exprs, "avg_rating")
            .collect()
        )

    assert ingest([(-100, 1), (3500, " ")]) == [(-100, -100, 1.0), (3500, 3500, None)]
    assert ingest([(1700, 4)], stop_at=1) == [(-100, 3500, 2.5)]
    assert ingest([(5300, 4), (7101, 5)]) == [(-100, 5300, 3.0), (7101, 7101, 5.0)]


@pytest.mark.parametrize(
    "build, line, column",
    [
        (totals.keep_weekday_totals, "B,1/1/2015,1,1", "trips"),
        (sessions.keep_rating_sessions, "1::7::4::100", "n_lines"),
    ],
)
def test_replay_is_idempotent_after_failure_between_write_and_checkpoint(
    spark, tmp_path, build, line, column
):
    harness = StreamHarness(spark, tmp_path, build)
    write_text(harness.inbox / "first", [line])
    job = harness.job()

    def write_then_fail(batch_df, batch_id):
        job.step(batch_df, batch_id)
        raise InterruptedError("stopped by the test")

    with pytest.raises(StreamingQueryException, match="stopped"):
        replace(job, step=write_then_fail).catch_up()
    assert harness.deliver(line).select(column).collect() == [(2,)]


def test_late_movie_listings_update_unmatched_and_already_joined_ratings(
    spark, tmp_path
):
    archive = Archive(spark, str(tmp_path))

    def build_job():
        job_args = archive.stream(RATINGS), f"{tmp_path}/job", archive.stream(MOVIES)
        return joined_ratings.keep_ratings_with_movies(*job_args)

    def run_join(stop_at=None):
        return [
            row[-3:-1]
            for row in sorted(run_to_completion(build_job, stop_at).collect())
        ]

    add_file(archive, MOVIES, {1: "1::Old::War"}, date(2023, 1, 1))
    add_file(archive, RATINGS, {1: "5::1::4::0", 2: "5::2:: ::0"}, date(2023, 1, 1))
    add_file(
        archive,
        RATINGS,
        {3: "5::1::4::0", 4: "5::9::4::0", 5: "junk"},
        date(2023, 3, 1),
    )
    assert run_join() == [("listed", "Old"), ("unlisted", None)] * 2
    late_listings = {2: "1::New::War", 3: "2::Draft::War", 4: "2::B::War"}
    add_file(archive, MOVIES, late_listings, date(2023, 2, 1))
    assert run_join(2) == [
        ("listed", "Old"),
        ("waited", "B"),
        ("listed", "New"),
        ("unlisted", None),
    ]


@pytest.mark.parametrize(
    "build, layout, template",
    [
        (videos.keep_current_category_means, VIDEOS, "v{n}|u|1|a|{stars}"),
        (top_movies.keep_top_movies, RATINGS, "1::{n}::{stars}::100"),
        (sessions.keep_rating_sessions, RATINGS, "{n}::7::{stars}::100"),
        (ratings.keep_distinct_ratings, RATINGS, "{n}::7::{stars}::100"),
    ],
)
def test_single_row_batch_shuffles_and_writes_few_rows_of_large_table(
    spark, tmp_path, build, layout, template
):
    archive = Archive(spark, str(tmp_path))
    n_rows = 5000
    movies = MOVIES.valid(lines(spark, [f"{n}::T::Fantasy" for n in range(n_rows)]))
    extra_args = (movies, 2) if build is top_movies.keep_top_movies else ()
    add_file(archive, layout, {n: template.format(n=n, stars=3) for n in range(n_rows)})
    job = build(archive.stream(layout), f"{tmp_path}/job", *extra_args)
    assert count_rows_shuffled_or_written(spark, job.catch_up) >= n_rows
    add_file(archive, layout, {n_rows: template.format(n=17, stars=5)})
    assert 0 < count_rows_shuffled_or_written(spark, job.catch_up) < 100


def test_folder_count_stays_bounded_across_many_batches(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    for n in range(MAX_FOLDERS + 3):
        add_file(
            archive,
            RATINGS,
            {2 * n: f"{n}::7::4::{n * 10**6}", 2 * n + 1: "0::7::4::0"},
        )
    job = ratings.keep_distinct_ratings(archive.stream(RATINGS, 1), f"{tmp_path}/job")
    assert job.catch_up().count() == MAX_FOLDERS + 3
    for table_name in ("result", "quarantine"):
        assert (
            len(StoredTable(spark, f"{tmp_path}/job/{table_name}", "").latest().folders)
            <= MAX_FOLDERS
        )
