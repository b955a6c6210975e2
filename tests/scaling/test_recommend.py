"""Test that recommendations stay efficient and exact when the catalog is too large to broadcast."""

from collections import Counter

from tallyline.defaults import TRAINING_CUTOFF
from tallyline.operators.joins import BROADCAST_CONFIG_KEY
from tallyline.plans.ratings import recommend
from tests.scaling.support import (
    make_movies_df,
    random_genres,
    random_viewings,
    make_ratings_df,
)
from tests.support import (
    to_multiset,
    count_rows_shuffled_or_written,
    session_with_settings,
)


def brute_force_recommendations(movies_by_user, genres, k):
    weights = {
        movie: dict.fromkeys(
            movie_genres, recommend.GENRE_AFFINITY_WEIGHT // len(movie_genres)
        )
        | {recommend.ALL_GENRES: recommend.GLOBAL_AFFINITY_WEIGHT}
        for movie, movie_genres in genres.items()
    }
    popularity = Counter(
        movie for movies in movies_by_user.values() for movie in movies
    )
    genre_totals = Counter()
    for movie in popularity.elements():
        genre_totals.update(weights[movie])
    for user, movies in movies_by_user.items():
        affinity = Counter({recommend.ALL_GENRES: recommend.BASE_AFFINITY})
        for movie in movies:
            affinity.update(weights[movie])
        scored = sorted(
            (
                -max(
                    affinity[g] * (w * popularity[m] / genre_totals[g])
                    for g, w in weights[m].items()
                ),
                str(m),
            )
            for m in popularity.keys() - set(movies)
        )
        yield from (
            (user, rank, movie) for rank, (_, movie) in enumerate(scored[:k], 1)
        )


def test_large_catalog_is_pruned_to_top_candidates_before_user_join(spark):
    session = session_with_settings(spark, {BROADCAST_CONFIG_KEY: 150_000})
    movies_by_user = random_viewings(1500, 6, 1000)
    genres = random_genres(1000)
    actual = []
    movies_df = make_movies_df(session, genres)
    ratings_df = make_ratings_df(session, movies_by_user)

    def run():
        actual.extend(
            recommend.recommend_movies(movies_df, ratings_df, TRAINING_CUTOFF).collect()
        )

    rows_written = count_rows_shuffled_or_written(session, run)
    assert to_multiset(actual) == to_multiset(
        brute_force_recommendations(movies_by_user, genres, 10)
    )
    assert rows_written < 13 * 9000


def test_falls_back_to_lower_ranked_movies_when_user_rated_all_top_candidates(spark):
    movies_by_user = random_viewings(100, 6, 150) | {100: range(140)}
    genres = random_genres(150)
    movies_df = make_movies_df(spark, genres)
    ratings_df = make_ratings_df(spark, movies_by_user)
    result_df = recommend.recommend_movies(movies_df, ratings_df, TRAINING_CUTOFF, k=3)
    assert to_multiset(result_df) == to_multiset(
        brute_force_recommendations(movies_by_user, genres, 3)
    )
