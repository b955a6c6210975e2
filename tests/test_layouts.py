"""Tests for line validation and field parsing in each layout. All lines are synthetic."""

from datetime import date

import pytest

from tallyline.sources.layouts import (
    INPUTS,
    LOOSE_MOVIES,
    LOOSE_TRIPS,
    MOVIES,
    RATINGS,
    TRIPS,
    VIDEOS,
)
from tests.support import to_multiset, lines, physical_plan

STATUS_CASES = [
    (MOVIES, "valid", ["1::A::B", " +01\t::::Me@Home::|::"]),
    (MOVIES, "empty", [None, "", "::::"]),
    (MOVIES, "field_count", [" ", ":::", "7::No Genre::", "1::A::B::C"]),
    (MOVIES, "bad_number", ["id::title::genres", "2147483648::A::B"]),
    (RATINGS, "valid", ["1::x::-9::y", "1:: :: :: "]),
    (RATINGS, "field_count", ["1::2::::4"]),
    (RATINGS, "bad_number", ["1::2::3.5::4", " ::2::3::4"]),
    (TRIPS, "valid", ["B,junk,1,2", ",B,,1/1/2015, 1 ,-2,"]),
    (TRIPS, "field_count", ["B,,1,2", "B,1/1/2015,1,2,note"]),
    (TRIPS, "bad_number", ["base,date,active_vehicles,trips"]),
    (LOOSE_TRIPS, "valid", [",,1,2", "B,1/1/2015,1,2,note"]),
    (LOOSE_TRIPS, "bad_number", ["B,1/1/2015,,1,2"]),
    (LOOSE_MOVIES, "valid", [" ", "id::a::b::c"]),
    (VIDEOS, "valid", ["v|u|1|4", "v|u|1|c|2|3|a|b|c|4.5|"]),
    (VIDEOS, "field_count", ["v|u|4", "v|u|1|c|2|3|a|b|c|d|4.5"]),
    (VIDEOS, "bad_number", ["v|u|1|c|NaN", "v|u|1|c|4.5| "]),
]


@pytest.mark.parametrize("layout, status, texts", STATUS_CASES)
def test_status(spark, layout, status, texts):
    classified_df = layout.classified(lines(spark, texts)).select("line", "status")
    assert dict(classified_df.collect()) == dict.fromkeys(texts, status)


def test_strict_and_loose_genre_parsing(spark):
    lines_df = lines(spark, ["1::T::A||B|", "7::No Genre::", "2::T::|", "3::T::A|A"])
    assert [row.genres for row in MOVIES.valid(lines_df).collect()] == [
        ["A", "B"],
        [],
        ["A", "A"],
    ]
    loose_genres = [row.genres for row in LOOSE_MOVIES.valid(lines_df).collect()]
    assert loose_genres == [["A", "", "B"], ["No Genre"], [], ["A", "A"]]


def test_line_with_unparseable_date_remains_valid(spark):
    trips_df = TRIPS.valid(lines(spark, [" b,1/1/2015,10,100", "b,2015-01-01,1,2"]))
    assert to_multiset(
        trips_df.select("base", "trip_date", "weekday", "active_vehicles", "trips")
    ) == to_multiset([(" b", date(2015, 1, 1), "THR", 10, 100), ("b", None, "0", 1, 2)])


def test_video_fields_are_indexed_from_both_ends(spark):
    texts = ["v|u|1|4", "v|u|1|c|60|2.5", "v||u|1| |60|x|2", "v|u|1|c|60|9| a |a|.5"]
    videos_df = VIDEOS.valid(lines(spark, texts))
    assert videos_df.select(
        "category", "seconds", "views", "related", "rating"
    ).collect() == [
        ("4", None, None, [], 4.0),
        ("c", None, None, [], 2.5),
        ("", 60, None, [], 2.0),
        ("c", 60, 9, ["a", "a"], 0.5),
    ]


def test_malformed_line_raises_despite_column_pruning(spark):
    validated_df = RATINGS.valid_or_fail(
        lines(spark, ["1::2::3::4", "", "1::2::3.5::4"])
    )
    with pytest.raises(Exception, match=r"rating_lines \(bad_number\): '1::2::3.5::4'"):
        validated_df.filter("rating IS NOT NULL AND user_id > 5").count()


@pytest.mark.parametrize(
    "layout", [*INPUTS, LOOSE_TRIPS], ids=lambda layout: layout.table
)
def test_flagged_lines_split_into_valid_and_malformed(odd, layout):
    flagged_df = layout.flagged(odd.lines(layout))
    valid_df = flagged_df.filter("fault IS NULL").drop("fault")
    assert valid_df.collect() == layout.valid(odd.lines(layout)).collect()
    malformed_df = flagged_df.filter("fault IS NOT NULL").select("fault.row.*")
    assert malformed_df.collect() == layout.malformed(odd.lines(layout)).collect()


def test_plan_splits_line_once_and_prunes_unused_columns(sample):
    plan = physical_plan(
        sample.ratings().filter("rated_at IS NOT NULL").select("movie_id")
    )
    assert plan.count("split(") == 1
    assert "ReadSchema: struct<line:string>" in plan


def test_delivery_date_filter_is_pushed_down(sample):
    plan = physical_plan(sample.ratings().filter("delivered_on = DATE '2023-01-01'"))
    assert "EqualTo(delivered_on,2023-01-01)" in plan
