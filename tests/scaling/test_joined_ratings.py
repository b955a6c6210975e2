"""Test that the streaming ratings-movies join does not shuffle a title with every rating."""

import random

from tallyline.sources.archive import Archive
from tallyline.sources.layouts import MOVIES, RATINGS
from tallyline.streaming.joined_ratings import keep_ratings_with_movies
from tests.support import to_multiset, bytes_shuffled, lines


def test_long_titles_add_few_shuffle_bytes(spark, tmp_path):
    # The synthetic titles are random so that they do not compress. Movie 0 is a hot key.
    rng = random.Random(7)
    archive = Archive(spark, str(tmp_path))
    actual = []
    titles = [rng.randbytes(200).hex() for _ in range(300)]
    rated_movie_ids = [n % 3 and rng.randrange(300) for n in range(30_000)]
    ratings_df = lines(spark, [f"1::{movie}::3::0" for movie in rated_movie_ids])
    ratings_df.union(ratings_df.limit(50)).repartition(2).write.parquet(
        archive.path(RATINGS.table)
    )
    movies_df = lines(
        spark, [f"{movie}::{title}::War" for movie, title in enumerate(titles)]
    )
    movies_df.write.parquet(archive.path(MOVIES.table))
    job_args = archive.stream(RATINGS, 1), f"{tmp_path}/job", archive.stream(MOVIES)
    job = keep_ratings_with_movies(*job_args)

    shuffle_bytes = bytes_shuffled(
        spark, lambda: actual.extend(job.catch_up().collect())
    )
    expected = enumerate((titles[movie] for movie in rated_movie_ids), 1)
    assert to_multiset((row.line_id, row.title) for row in actual) == to_multiset(
        expected
    )
    assert shuffle_bytes < 150 * len(rated_movie_ids)
