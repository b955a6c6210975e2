"""Tests for invariants that must hold across query results for any input."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tallyline.plans.movies.catalog import titles_in_genre
from tallyline.plans.movies.genres import genre_counts, movie_genre_rows
from tallyline.plans.movies.matching import ratings_of_genre
from tallyline.plans.movies.rankings import top_movies
from tallyline.plans.ratings.totals import rating_totals
from tallyline.plans.trips.totals import base_weekday_totals
from tallyline.queries.registry import QUERIES
from tallyline.sources.layouts import MOVIES, RATINGS, TRIPS
from tests.support import to_multiset


def collect_top_fantasy_movies(movies_df, ratings_df, k):
    return top_movies(
        titles_in_genre(movies_df, "Fantasy"), rating_totals(ratings_df), k
    ).collect()


@pytest.mark.parametrize(
    "layout, summary",
    [(MOVIES, genre_counts), (TRIPS, base_weekday_totals), (RATINGS, rating_totals)],
)
def test_totals_are_independent_of_row_order_and_partitioning(odd, layout, summary):
    lines_df = odd.lines(layout)
    shuffled_df = lines_df.repartition(7).sortWithinPartitions(desc("line"))
    assert to_multiset(summary(layout.valid(shuffled_df))) == to_multiset(
        summary(layout.valid(lines_df))
    )


def test_genre_counts_match_grouped_genre_rows(odd):
    movie_genres_df = movie_genre_rows(odd.movies())
    assert to_multiset(genre_counts(odd.movies())) == to_multiset(
        movie_genres_df.groupBy("genre").count()
    )


def test_weekday_totals_reconcile_with_input(odd):
    sums = [F.sum("trips"), F.sum("active_vehicles")]
    assert (
        base_weekday_totals(odd.trips()).agg(*sums).first()
        == odd.trips().agg(*sums).first()
    )


def test_top_k_is_prefix_of_full_ranking(odd):
    full_ranking = collect_top_fantasy_movies(odd.movies(), odd.ratings(), 1000)
    assert 10 < len(full_ranking) < 1000
    for k in (1, 10):
        assert (
            collect_top_fantasy_movies(odd.movies(), odd.ratings(), k)
            == full_ranking[:k]
        )


def test_genre_ranking_on_extract_matches_full_dataset(odd):
    movies_df = odd.movies()
    ratings_df = odd.ratings()
    extract_df = ratings_of_genre(movies_df, ratings_df, "Fantasy")
    assert collect_top_fantasy_movies(
        movies_df, extract_df, 100
    ) == collect_top_fantasy_movies(movies_df, ratings_df, 100)


def test_documented_queries_match_registry():
    text = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE)) == sorted(QUERIES)
