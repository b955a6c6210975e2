"""Test that baskets replicated across tiles are compact and ties are still broken by movie ID."""

from tallyline.plans.ratings.overlap import similar_movies
from tests import brute_force
from tests.scaling.support import random_viewings, make_ratings_df
from tests.support import to_multiset, bytes_shuffled


def test_baskets_are_shuffled_in_packed_form(spark):
    ratings_df = make_ratings_df(spark, random_viewings(400, 150, 1000))
    assert (
        bytes_shuffled(spark, lambda: similar_movies(ratings_df).count())
        < 70 * 400 * 150
    )


def test_ties_are_broken_by_smaller_movie_id_regardless_of_popularity(spark):
    # Overlaps of 3/6, 4/8 and 5/10 users all have the same Jaccard similarity.
    user_sets = [{0, 1, 2}, {0, 1, 2, 3, 10, 11}, {0, 1, 2, 3, 4, 20, 21, 22, 23}]
    users_by_movie = {"0": set(range(6))} | {
        str(n): user_sets[n // 10 - 1] for n in range(10, 40)
    }
    movies_by_user = brute_force.sets_by_key(
        (u, movie) for movie in users_by_movie for u in users_by_movie[movie]
    )
    result_df = similar_movies(make_ratings_df(spark, movies_by_user), k=2)
    assert to_multiset(result_df) == to_multiset(
        brute_force.nearest_neighbors(users_by_movie, 2, 3)
    )
