"""Test that campaign detection shuffles each rating a few times rather than once per window."""

from tallyline.plans.ratings.campaigns import detect_campaign_bursts
from tests.scaling.support import random_viewings, make_ratings_df
from tests.support import count_rows_shuffled_or_written

# Synthetic campaign: three users, each with five ratings that just fit in one 14-day window.
CAMPAIGN_DAYS = [70, 73, 77, 80, 83]
CAMPAIGN_LINES = [
    f"{user}::{1000 + day}::5::{day * 86_400}"
    for user in (-1, -2, -3)
    for day in CAMPAIGN_DAYS
]


def test_detects_slow_campaign_without_shuffling_ratings_per_window(large):
    ratings_df = make_ratings_df(large, random_viewings(5000, 3, 500), CAMPAIGN_LINES)
    actual = []
    rows_written = count_rows_shuffled_or_written(
        large, lambda: actual.extend(detect_campaign_bursts(ratings_df).collect())
    )
    assert sorted(row.user_id for row in actual) == sorted(
        [-1, -2, -3] * len(CAMPAIGN_DAYS)
    )
    assert rows_written < 12 * 15_000
