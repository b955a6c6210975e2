"""Test on synthetic ratings that campaign detection uses disk for only one step at a time."""

import pytest

from tallyline.operators import minhash
from tallyline.plans.ratings.campaigns import top_movies_without_campaigns
from tallyline.session import ROWS_PER_TASK_SETTING
from tests.scaling.support import make_movies_df, random_viewings, make_ratings_df
from tests.support import peak_disk_usage, session_with_settings


@pytest.fixture
def in_passes(spark):
    """Return a session configured so that a few thousand rows require multiple passes."""
    return session_with_settings(spark, {ROWS_PER_TASK_SETTING: 15_000})


def test_ranking_frees_disk_space_after_each_step(in_passes):
    campaign_lines = [
        f"{user}::{movie}::5::0" for user in (-1, -2, -3) for movie in range(1000, 1006)
    ]
    ratings_df = make_ratings_df(
        in_passes, random_viewings(6000, 10, 500) | {6100: [1000]}, campaign_lines
    )
    movies_df = make_movies_df(in_passes, {1000: ["Fantasy"]})
    top_movies = []

    def rank():
        top_movies.extend(
            top_movies_without_campaigns(movies_df, ratings_df, "Fantasy", 5).collect()
        )

    assert peak_disk_usage(in_passes, rank) < 50 * 60_000
    assert top_movies == [("1000", "T", 1, 3.0)]


def test_minhash_bands_are_not_all_shuffled_at_once(in_passes):
    elements_df = in_passes.range(4001).selectExpr(
        "id AS set_id", "id % 4000 AS element"
    )
    pairs = []

    def collect_candidate_pairs():
        pairs.extend(minhash.candidate_pairs(elements_df, 32, 3).collect())

    assert peak_disk_usage(in_passes, collect_candidate_pairs) < 650 * 4000
    assert pairs == [(0, 4000)]
