"""Test that additional iterations shuffle bias arrays rather than user or movie rows."""

import random

import pytest

from tallyline.operators.joins import HotKeys
from tallyline.plans.ratings.bias import bias_adjusted_movie_ratings
from tallyline.sources.layouts import RATINGS
from tests import brute_force
from tests.support import lines, count_rows_shuffled_or_written


def test_ten_iterations_with_hot_keys_shuffle_each_rating_about_once(large):
    # Skewed synthetic data: user 0 and movie 0 each account for a third of the ratings.
    rng = random.Random(5)
    texts = [
        f"{n % 3 and rng.randrange(4000)}::{(n + 1) % 3 and rng.randrange(900)}::{stars}::0"
        for n, stars in enumerate(rng.choices(range(1, 6), k=15_000))
    ]
    ratings_df = RATINGS.valid(lines(large, texts))
    actual = []
    assert HotKeys.find(ratings_df, ["user_id"]).hashes
    rows_written = count_rows_shuffled_or_written(
        large, lambda: actual.extend(bias_adjusted_movie_ratings(ratings_df).collect())
    )
    rating_rows = ratings_df.select("user_id", "movie_id", "rating").collect()
    adjusted_ratings = {row.movie_id: row.adjusted_rating for row in actual}
    assert adjusted_ratings == pytest.approx(
        brute_force.adjusted_ratings(rating_rows), rel=1e-9
    )
    assert rows_written < 2 * len(texts)
