"""Test that the favorite genres job handles more ratings with more tasks, not larger ones."""

from collections import Counter

from tallyline.operators.joins import BROADCAST_CONFIG_KEY
from tallyline.plans.ratings.audience import user_favorite_genres
from tallyline.session import ROWS_PER_TASK_SETTING
from tests.scaling import support
from tests.support import to_multiset, session_with_settings


def test_shuffle_rows_per_task_are_bounded(spark):
    session = session_with_settings(
        spark, {ROWS_PER_TASK_SETTING: 2000, BROADCAST_CONFIG_KEY: 10_000}
    )
    movies_by_user = support.random_viewings(5000, 6, 500)
    genres = support.random_genres(500)
    actual = []
    inputs = support.make_movies_df(session, genres), support.make_ratings_df(
        session, movies_by_user
    )

    def get_expected_favorite(user):
        counts = Counter(
            genre for movie in movies_by_user[user] for genre in genres[movie]
        )
        genre = min(counts, key=lambda name: (-counts[name], name))
        return user, genre, counts[genre], 3.0, counts[genre] / 6

    def run():
        actual.extend(user_favorite_genres(*inputs).collect())

    assert support.max_task_shuffle_rows(session, run) < 5000
    assert to_multiset(actual) == to_multiset(
        map(get_expected_favorite, movies_by_user)
    )
