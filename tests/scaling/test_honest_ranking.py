"""Test that excluding campaigns from a ranking costs little more than detecting them."""

from tallyline.plans.ratings.campaigns import top_movies_without_campaigns
from tests.scaling.support import make_movies_df, random_viewings, make_ratings_df
from tests.support import count_rows_shuffled_or_written


def test_ranking_excludes_campaign_with_hot_user_and_limits_shuffle(large):
    # Synthetic data: one user has a quarter of all ratings and also joins a one-day campaign.
    movies_by_user = random_viewings(4000, 3, 500) | {4100: range(4000)}
    campaign_lines = [
        f"{user}::{movie}::5::0"
        for user in (-1, -2, 4100)
        for movie in range(1000, 1006)
    ]
    ratings_df = make_ratings_df(large, movies_by_user, campaign_lines)
    movies_df = make_movies_df(large, {1000: ["Fantasy"]})
    top_movies = []

    def rank():
        top_movies.extend(
            top_movies_without_campaigns(movies_df, ratings_df, "Fantasy", 5).collect()
        )

    rows_written = count_rows_shuffled_or_written(large, rank)
    assert top_movies == [("1000", "T", 1, 3.0)]
    assert rows_written < 20 * 16_000
