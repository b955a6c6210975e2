"""Check approximate queries against error bounds and iterative ones against brute-force results."""

from collections import Counter

import pytest

from tallyline.functions.dates import utc_month
from tallyline.plans.ratings.totals import given
from tallyline.plans.videos.categories import QUANTILES
from tallyline.queries import ratings, videos
from tallyline.sources.archive import Archive
from tests import brute_force
from tests.support import to_multiset


@pytest.fixture(params=["sample", "odd"])
def archive(request):
    return request.getfixturevalue(request.param)


def get_video_links(archive) -> dict[str, set[str]]:
    related_by_video = {
        row.video_id: row.related
        for row in archive.videos().orderBy("line_id").collect()
    }
    return {
        video: (set(related) & related_by_video.keys()) - {video}
        for video, related in related_by_video.items()
    }


def test_category_quantiles(archive):
    values = brute_force.group_by_key(
        ((row.category, measure), row[measure])
        for row in archive.videos().collect()
        for measure in ("rating", "views")
        if row[measure] is not None
    )
    estimates = videos.approx_category_quantiles(
        archive.spark, archive.folder
    ).collect()
    assert to_multiset(row[:3] for row in estimates) == to_multiset(
        (*key, len(values[key])) for key in values
    )
    for row in estimates:
        group_values = values[row.category, row.measure]
        for name, quantile in QUANTILES.items():
            assert row[name] in group_values
            assert (
                sum(value < row[name] for value in group_values)
                <= (quantile + 0.005) * row.n
            )
            assert (
                sum(value <= row[name] for value in group_values)
                >= (quantile - 0.005) * row.n
            )


def test_genre_audience(archive):
    movies = archive.movies().collect()
    genres_by_movie = brute_force.sets_by_key(
        (row.movie_id, g) for row in movies for g in row.genres
    )
    ratings_df = (
        given(archive.ratings())
        .select("user_id", "movie_id", utc_month("rated_at"))
        .dropna()
    )
    users = brute_force.sets_by_key(
        ((genre, month), user)
        for user, movie, month in ratings_df.collect()
        for genre in genres_by_movie.get(movie, ())
    )
    estimates = sorted(
        ratings.approx_genre_audience(archive.spark, archive.folder).collect()
    )
    assert [row[:2] for row in estimates] == sorted(users)
    cumulative_users = {}
    for genre, month, n_users, n_users_to_date in estimates:
        cumulative_users.setdefault(genre, set()).update(users[genre, month])
        assert n_users == pytest.approx(len(users[genre, month]), rel=0.05, abs=2)
        assert n_users_to_date == pytest.approx(
            len(cumulative_users[genre]), rel=0.05, abs=2
        )


def assert_reports_the_most_rated(archive):
    counts = dict(given(archive.ratings()).groupBy("movie_id").count().collect())
    total = sum(counts.values())
    heavy_hitters = ratings.approx_most_rated_movies(
        archive.spark, archive.folder
    ).collect()
    assert {row.movie_id for row in heavy_hitters} >= {
        m for m in counts if counts[m] >= total / 1000
    }
    for movie, estimate, n_total in heavy_hitters:
        assert counts[movie] >= total / 2000 >= abs(estimate - counts[movie])
        assert n_total == total


def test_most_rated_movies(archive):
    assert_reports_the_most_rated(archive)


def test_most_rated_movies_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    movie_id_expr = "CASE WHEN id % 1000 < 50 THEN id % 1000 WHEN id % 2100 = 777 THEN -1 ELSE id END"
    spark.range(300_000).selectExpr(
        "id AS line_id",
        "current_date AS delivered_on",
        f"concat('1::', {movie_id_expr}, '::3::0') AS line",
    ).write.parquet(f"{tmp_path}/rating_lines.parquet")
    assert_reports_the_most_rated(Archive(spark, str(tmp_path)))


def test_bias_adjusted_ratings(archive):
    rating_rows = (
        given(archive.ratings()).select("user_id", "movie_id", "rating").collect()
    )
    actual = ratings.bias_adjusted_movie_ratings(
        archive.spark, archive.folder
    ).collect()
    assert {row.movie_id: row.n_ratings for row in actual} == Counter(
        row.movie_id for row in rating_rows
    )
    adjusted = {row.movie_id: row.adjusted_rating for row in actual}
    assert adjusted == pytest.approx(
        brute_force.adjusted_ratings(rating_rows), rel=1e-9
    )


def test_video_rank_matches_pagerank(archive):
    links = get_video_links(archive)
    actual = videos.related_video_rank(archive.spark, archive.folder).collect()
    in_degrees = Counter(target for targets in links.values() for target in targets)
    assert sorted(row.video_id for row in actual) == sorted(links)
    assert all(row.n_incoming == in_degrees[row.video_id] for row in actual)
    scores = {row.video_id: row.score for row in actual}
    assert scores == pytest.approx(brute_force.page_rank(links), rel=1e-9)


def test_video_groups_match_connected_components(archive):
    links = get_video_links(archive)
    components = brute_force.components(
        links, [(a, b) for a in links for b in links[a]]
    )
    groups_by_id = {min(group): group for group in components}
    expected = [
        (video, group_id, len(group))
        for group_id, group in groups_by_id.items()
        for video in group
    ]
    assert to_multiset(
        videos.related_video_groups(archive.spark, archive.folder)
    ) == to_multiset(expected)
