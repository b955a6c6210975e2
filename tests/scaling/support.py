"""Synthetic users, movies and ratings for tests that measure shuffle and write volume."""

import random

from tallyline.sources.layouts import MOVIES, RATINGS
from tests.support import lines, collect_task_metrics

GENRES = ["Action", "Comedy", "Drama", "Fantasy", "Horror", "Mystery", "Romance", "War"]


def random_viewings(n_users, movies_per_user, n_movies):
    rng = random.Random(1)
    return {
        user: rng.sample(range(n_movies), movies_per_user) for user in range(n_users)
    }


def random_genres(n_movies, genres_per_movie=3):
    rng = random.Random(2)
    return {movie: rng.sample(GENRES, genres_per_movie) for movie in range(n_movies)}


def make_ratings_df(spark, movies_by_user, extra_lines=()):
    """Build three-star ratings for each user's movies, dated on one day of the year per user."""
    texts = [
        f"{u}::{movie}::3::{u % 365 * 86_400}"
        for u in movies_by_user
        for movie in movies_by_user[u]
    ]
    return RATINGS.valid(lines(spark, [*texts, *extra_lines]))


def make_movies_df(spark, genres):
    return MOVIES.valid(
        lines(spark, [f"{m}::T::{'|'.join(genres[m])}" for m in genres])
    )


def max_task_shuffle_rows(spark, action) -> int:
    """Return the maximum number of shuffle rows read by any task of the action."""
    return max(collect_task_metrics(spark, action, "Total Records Read"))
