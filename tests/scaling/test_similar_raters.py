"""Test that duplicate account detection handles more ratings with more tasks, not larger ones."""

from tallyline.plans.ratings.copies import approx_similar_raters
from tallyline.session import ROWS_PER_TASK_SETTING
from tests.scaling.support import (
    max_task_shuffle_rows,
    random_viewings,
    make_ratings_df,
)
from tests.support import session_with_settings


def test_rating_and_band_shuffle_rows_per_task_are_bounded(spark):
    session = session_with_settings(spark, {ROWS_PER_TASK_SETTING: 4000})
    movies_by_user = random_viewings(2000, 15, 3000)
    ratings_df = make_ratings_df(
        session, movies_by_user | {2000: [*movies_by_user[0], 3000]}
    )
    actual = []

    def run():
        actual.extend(approx_similar_raters(ratings_df).collect())

    assert max_task_shuffle_rows(session, run) < 8000
    assert actual == [(0, 2000, 15, 15 / 16)]
