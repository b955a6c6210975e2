"""End-to-end report tests, from text files to exact output lines. All input is synthetic."""

from functools import partial
from pathlib import Path

import pytest

from tallyline.cli import main
from tallyline.jobs import all_reports, reports
from tests.support import (
    to_multiset,
    count_rows_shuffled_or_written,
    write_text,
    read_output_lines,
)

FILES = {
    "movies.dat": [
        "1::Amber Gate (1995)::Animation|Children's|Fantasy",
        "2::Borrowed Sky, The (1998)::Adventure|Fantasy",
        "3::Cold Ledger (2001)::Drama",
        "",
        "4::Dragon: Part Two (1999)::Fantasy",
        "5::Echo Valley (1987)::Comedy|Drama",
        "6::False Dawn (2003)::Dark Fantasy|Drama",
        "10::Glass Forest (1992)::Adventure|Fantasy",
    ],
    "ratings.dat": [
        f"{user}::{movie}::{rating}::1000"
        for movie, ratings in {
            1: "5444",
            2: "34",
            3: "5",
            4: "554",
            6: "5",
            10: "2",
            99: "5",
        }.items()
        for user, rating in enumerate(ratings)
    ],
    "trips.csv": [
        "B001,1/1/2015,10,100",
        "B001,01/08/2015,20,250",
        "B001,1/4/2015,5,40",
        "B001,1/5/2015,7,60",
        "B002,1/2/2015,3,30",
        "B002,1/3/2015,4,45",
        "B002,1/10/2015,6,55",
        "B002,1/6/2015,1,9",
        "B002,1/7/2015,2,11",
    ],
    "videos.txt": [
        "v1|u1|10|Music|200|1000|4.5",
        "v2|u2|11|Music|180|900|4.0",
        "v3|u3|12| Comedy |60|50|3.0",
        "v4|u4|13|Comedy|3.5",
        "v5|u5|14|Comedy|61|51|a|b|c|3.5",
        "v6||u6|15|People & Blogs|90|10|4.03125",
        "v7|u7|16|Sports|30|5|2.0|",
    ],
    "users.dat": ["1::F::25"],
}
GENRE_COUNTS = [
    "Adventure\t2",
    "Animation\t1",
    "Children's\t1",
    "Comedy\t1",
    "Dark Fantasy\t1",
    "Drama\t3",
    "Fantasy\t4",
]
WEEKDAY_TOTALS = [
    "B001,SUN\t40,5",
    "B001,MON\t60,7",
    "B001,THR\t350,30",
    "B002,TUE\t9,1",
    "B002,WED\t11,2",
    "B002,FRI\t30,3",
    "B002,SAT\t100,10",
]
TOP_MOVIES = [
    "Borrowed Sky, The (1998)\t3.5",
    "Amber Gate (1995)\t4.3",
    "Dragon: Part Two (1999)\t4.7",
]
TOP_CATEGORIES = ["Comedy 3.3333", "People & Blogs 4.0313", "Music 4.2500"]


def format_as_tuples(report_lines):
    return ["(" + line.replace("\t", ",") + ")" for line in report_lines]


@pytest.fixture
def inputs(spark, tmp_path) -> Path:
    for file_name, file_lines in FILES.items():
        write_text(tmp_path / "in" / file_name, file_lines)
    return tmp_path / "in"


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.mark.parametrize(
    "command, source, extra, expected",
    [
        ("genre-counts", "movies.dat", [], GENRE_COUNTS),
        ("weekday-totals", "*.csv", ["--fallback-date", "2024-01-02"], WEEKDAY_TOTALS),
        ("top-movies", "", ["3"], TOP_MOVIES),
        ("top-categories", "videos.txt", ["3"], TOP_CATEGORIES),
    ],
)
def test_sorted_reports_overwrite_output_of_interrupted_run(
    inputs, output, command, source, extra, expected
):
    write_text(Path(output, "part-00007.txt"), ["stale"])
    write_text(Path(output, "_temporary/0/task_0/part-00008.txt"), ["half-written"])
    main([command, str(inputs / source), output, *extra])
    assert read_output_lines(output) == expected


@pytest.mark.parametrize(
    "command, source, expected",
    [
        ("genre-counts-loose", "movies.dat", GENRE_COUNTS),
        ("weekday-totals-loose", "trips.csv", WEEKDAY_TOTALS),
    ],
)
def test_loose_reports_fail_if_output_exists(inputs, output, command, source, expected):
    main([command, str(inputs / source), output])
    files_before = sorted(Path(output).iterdir())
    with pytest.raises(FileExistsError):
        main([command, str(inputs / source), output])
    assert sorted(Path(output).iterdir()) == files_before
    assert sorted(read_output_lines(output)) == sorted(format_as_tuples(expected))


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "genre-counts in",
        "weekday-totals",
        "top-movies in out",
        "top-categories in out 0",
    ],
)
def test_rejects_missing_or_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2


@pytest.mark.parametrize(
    "job", [reports.write_top_movies, reports.write_top_categories]
)
def test_rejects_k_below_one(spark, inputs, output, job):
    with pytest.raises(ValueError, match="at least 1"):
        job(spark, str(inputs), output, 0)


def test_sort_order_is_preserved_across_part_files(large, inputs, output):
    reports.write_weekday_totals(large, str(inputs / "trips.csv"), output)
    assert len(list(Path(output).glob("part-*"))) > 1
    assert read_output_lines(output) == WEEKDAY_TOTALS


def test_malformed_line_is_quoted_in_error_and_previous_report_is_preserved(
    spark, inputs, output
):
    reports.write_top_movies(spark, str(inputs), output, 3)
    write_text(inputs / "ratings.dat", [*FILES["ratings.dat"], "1::3::3.5::0"])
    with pytest.raises(Exception, match="'1::3::3.5::0'"):
        reports.write_top_movies(spark, str(inputs), output, 3)
    assert read_output_lines(output) == TOP_MOVIES


def test_all_malformed_lines_are_quarantined(spark, inputs, output, tmp_path):
    write_text(
        inputs / "movies.dat", [*FILES["movies.dat"], "x::T::A|B", "7::T::", "7::T::"]
    )
    write_text(inputs / "ratings.dat", [*FILES["ratings.dat"], "1::3::3.5::0"])
    reports.write_top_movies(
        spark, str(inputs), output, 3, quarantine_path=f"{tmp_path}/bad"
    )
    assert read_output_lines(output) == TOP_MOVIES
    quarantined = spark.read.parquet(f"{tmp_path}/bad/*")
    file_name_expr = "substring_index(source_file, '/', -1)"
    assert to_multiset(
        quarantined.selectExpr(file_name_expr, "line", "n_fields", "reason")
    ) == {
        ("movies.dat", "x::T::A|B", 3, "bad_number"): 1,
        ("movies.dat", "7::T::", 2, "field_count"): 2,
        ("ratings.dat", "1::3::3.5::0", 4, "bad_number"): 1,
    }


@pytest.mark.parametrize("target", ["", "in", "in/report"])
def test_rejects_output_path_overlapping_input(spark, inputs, tmp_path, target):
    with pytest.raises(ValueError, match="overlaps"):
        reports.write_genre_counts(spark, str(inputs), str(tmp_path / target))
    assert (inputs / "movies.dat").exists()


def test_rejects_output_path_overlapping_input_glob(spark, inputs, tmp_path):
    with pytest.raises(ValueError, match="overlaps"):
        reports.write_genre_counts(spark, f"{tmp_path}/*/movies.dat", str(inputs))
    assert (inputs / "movies.dat").exists()


def test_weekday_totals_sort_by_concatenated_base_and_day_number(
    spark, tmp_path, output
):
    trip_lines = [
        "B1,1/3/2015,1,1",
        "B1,1/4/2015,1,1",
        "B10,1/4/2015,1,1",
        "B1 ,1/3/2015,1,1",
    ]
    reports.write_weekday_totals(
        spark, write_text(tmp_path / "log", trip_lines), output
    )
    keys = [line.partition("\t")[0] for line in read_output_lines(output)]
    assert keys == ["B1 ,SAT", "B1,SUN", "B1,SAT", "B10,SUN"]


def test_movies_of_other_genres_are_not_shuffled(spark, inputs, tmp_path, output):
    war_movies = [f"{n}::T::War" for n in range(99, 999)]
    write_text(inputs / "movies.dat", [*FILES["movies.dat"], *war_movies])
    write_report = partial(reports.write_top_movies, quarantine_path=f"{tmp_path}/bad")
    assert (
        count_rows_shuffled_or_written(
            spark, lambda: write_report(spark, str(inputs), output, 3)
        )
        < 50
    )
    assert read_output_lines(output) == TOP_MOVIES


def test_sums_exceed_int32_and_invalid_dates_group_separately_without_fallback(
    spark, tmp_path, output
):
    input_path = write_text(
        tmp_path / "log", ["B,soon,1,2147483647", "B,later,-3,2147483647"]
    )
    reports.write_weekday_totals(spark, input_path, output)
    assert read_output_lines(output) == ["B,0\t4294967294,-2"]


def test_top_k_breaks_ties_by_name_ascending(spark, tmp_path, output):
    video_lines = ["v|u|1|b|0.1", "v|u|1|b|0.2", "v|u|1|a|0.15", "v|u|1|c|5"]
    reports.write_top_categories(
        spark, write_text(tmp_path / "videos", video_lines), output, 2
    )
    assert read_output_lines(output) == ["a 0.1500", "c 5.0000"]


def test_top_movies_joins_on_string_id_and_excludes_unrated_movies(
    spark, inputs, output
):
    catalog = [
        "01::P::Fantasy",
        "2::Z::Fantasy",
        "2::Y::Fantasy",
        "2::X::War",
        "3::N::Fantasy",
    ]
    write_text(inputs / "movies.dat", catalog)
    write_text(
        inputs / "ratings.dat",
        ["1::1::5::0", "1:: 2 ::4::0", "1::2:: ::0", "1::3:: ::0"],
    )
    reports.write_top_movies(spark, str(inputs), output, 10)
    assert read_output_lines(output) == ["Y\t4.0"]


def test_restart_reruns_only_incomplete_reports(spark, inputs, output, monkeypatch):
    def fail_after_partial_write(spark, input_path, output_path, **options):
        write_text(Path(output_path, "part-00000.txt"), ["half-written"])
        raise InterruptedError

    def run_reports():
        return all_reports.write_all_reports(
            spark, str(inputs), output, k_movies=3, k_categories=3
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            all_reports, "write_loose_weekday_totals", fail_after_partial_write
        )
        run_reports()
    marker_mtimes = {
        marker: marker.stat().st_mtime_ns for marker in Path(output).glob("*/_SUCCESS")
    }
    assert len(marker_mtimes) == 5

    expected = {
        "genre_count_report": GENRE_COUNTS,
        "genre_count_loose_report": format_as_tuples(GENRE_COUNTS),
        "base_weekday_report": WEEKDAY_TOTALS,
        "base_weekday_loose_report": format_as_tuples(WEEKDAY_TOTALS),
        "top_fantasy_movies_report": TOP_MOVIES,
        "top_video_categories_report": TOP_CATEGORIES,
    }
    assert to_multiset(run_reports()) == to_multiset(
        (name, line) for name in expected for line in expected[name]
    )
    assert {
        marker: marker.stat().st_mtime_ns for marker in marker_mtimes
    } == marker_mtimes
