"""Check that models beat baselines on holdout data without leakage. Small inputs are synthetic."""

import math
from collections import Counter
from datetime import date, timedelta
from itertools import islice
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tallyline.defaults import FORECAST_START, TRAINING_CUTOFF
from tallyline.plans.ratings.bias import predict_ratings
from tallyline.plans.ratings.recommend import recommend_movies
from tallyline.plans.ratings.totals import given
from tallyline.plans.trips.days import get_latest_trip_days
from tallyline.plans.trips.forecast import forecast_base_trips
from tallyline.plans.videos.classify import predict_video_category
from tallyline.queries import ratings, trips, videos
from tallyline.sources.layouts import MOVIES, RATINGS, TRIPS, VIDEOS
from tests import brute_force
from tests.support import to_multiset, lines


def is_holdout():
    return col("delivered_on") >= lit(TRAINING_CUTOFF)


def replace_where(df, condition, column, value):
    return df.withColumn(column, when(condition, value).otherwise(col(column)))


def split_ratings(archive):
    ratings_df = given(archive.ratings())
    return (
        ratings_df.filter(~is_holdout()).collect(),
        ratings_df.filter(is_holdout()).collect(),
    )


def test_rating_predictions_beat_movie_mean_baseline(sample):
    train_rows, holdout_rows = split_ratings(sample)
    ratings_by_movie = brute_force.group_by_key(
        (row.movie_id, row.rating) for row in train_rows
    )
    movie_means = {m: fmean(ratings_by_movie[m]) for m in ratings_by_movie}
    global_mean = fmean(row.rating for row in train_rows)
    predictions = ratings.predict_ratings(sample.spark, sample.folder).collect()

    assert sorted(row.line_id for row in predictions) == sorted(
        row.line_id for row in holdout_rows
    )
    model_mse = fmean((row.prediction - row.rating) ** 2 for row in predictions)
    baseline_mse = fmean(
        (movie_means.get(row.movie_id, global_mean) - row.rating) ** 2
        for row in predictions
    )
    assert math.sqrt(model_mse) <= 0.97 * math.sqrt(baseline_mse)


def test_rating_predictions_are_in_range_and_ignore_holdout_ratings(odd):
    original, perturbed = (
        dict(
            predict_ratings(df, TRAINING_CUTOFF)
            .select("line_id", "prediction")
            .collect()
        )
        for df in (
            odd.ratings(),
            replace_where(given(odd.ratings()), is_holdout(), "rating", 1),
        )
    )
    assert original and all(1 <= prediction <= 5 for prediction in original.values())
    assert perturbed == pytest.approx(original)


def collect_recommendations(archive):
    train_rows, _ = split_ratings(archive)
    seen = brute_force.sets_by_key((row.user_id, row.movie_id) for row in train_rows)
    catalog = {row.movie_id for row in train_rows}
    actual = sorted(ratings.recommend_movies(archive.spark, archive.folder).collect())
    expected_counts = {
        user: min(10, len(catalog) - len(seen[user])) for user in sorted(seen)
    }
    assert [row[:2] for row in actual] == [
        (u, n + 1) for u in expected_counts for n in range(expected_counts[u])
    ]
    recs_by_user = brute_force.sets_by_key(
        (row.user_id, row.movie_id) for row in actual
    )
    assert all(
        len((recs_by_user[user] & catalog) - seen[user]) == expected_counts[user]
        for user in recs_by_user
    )
    return seen, recs_by_user


def test_recommendations_beat_popularity_baseline(sample):
    seen, recs_by_user = collect_recommendations(sample)
    holdout_by_user = brute_force.sets_by_key(
        (row.user_id, row.movie_id) for row in split_ratings(sample)[1]
    )
    user_counts = Counter(movie for movies in seen.values() for movie in movies)
    popular_movies = sorted(user_counts, key=lambda movie: (-user_counts[movie], movie))
    returning_users = holdout_by_user.keys() & seen.keys()
    baseline = {
        u: set(islice((m for m in popular_movies if m not in seen[u]), 10))
        for u in returning_users
    }
    hits = sum(
        len(recs_by_user[user] & holdout_by_user[user]) for user in returning_users
    )
    assert hits > 1.1 * sum(
        len(baseline[user] & holdout_by_user[user]) for user in returning_users
    )


def test_recommendations_on_edge_case_lines(odd):
    collect_recommendations(odd)


def test_recommendations_match_preferences_exclude_seen_and_ignore_holdout(spark):
    movie_lines = [f"{n}::T::{'War' if n < 10 else 'Drama'}" for n in range(20)]
    movies_df = MOVIES.valid(lines(spark, movie_lines))
    seen = {1: range(9), 2: range(10, 19), 3: [*range(20), "unlisted"], 4: range(20)}
    train_df = lines(
        spark, [f"{user}::{movie}::3::0" for user in seen for movie in seen[user]]
    )
    holdout_df = lines(spark, ["1::9::3::0", "5::new::3::0"], TRAINING_CUTOFF)
    recs_df = recommend_movies(
        movies_df, RATINGS.valid(train_df.union(holdout_df)), TRAINING_CUTOFF, k=2
    )
    assert to_multiset(recs_df.filter("place = 1")) == to_multiset(
        [(1, 1, "9"), (2, 1, "19"), (4, 1, "unlisted")]
    )
    assert recs_df.count() == 5


def test_forecasts_beat_recent_median_baseline(sample):
    recent_trips = brute_force.group_by_key(
        (row.base, row.trips)
        for row in get_latest_trip_days(sample.trips()).collect()
        if 0 < (FORECAST_START - row.trip_date).days <= 28
    )
    forecasts = trips.forecast_base_trips(sample.spark, sample.folder).collect()
    horizon = [FORECAST_START + timedelta(days=n) for n in range(28)]
    assert to_multiset(row[:2] for row in forecasts) == to_multiset(
        (base, day) for base in recent_trips for day in horizon
    )
    eval_rows = [row for row in forecasts if (row.trips or 0) > 0]
    model_error = median(abs(row.forecast - row.trips) / row.trips for row in eval_rows)
    baseline_error = median(
        abs(median(recent_trips[row.base]) - row.trips) / row.trips for row in eval_rows
    )
    assert model_error <= 0.7 * baseline_error


def test_forecasts_are_finite_and_ignore_actuals_in_horizon(odd):
    in_horizon = col("trip_date") >= lit(FORECAST_START)
    original, perturbed = (
        to_multiset(forecast_base_trips(df, FORECAST_START).drop("trips"))
        for df in (odd.trips(), replace_where(odd.trips(), in_horizon, "trips", 999))
    )
    assert original == perturbed
    assert original and all(0 <= forecast < math.inf for _, _, forecast in original)


def test_forecasts_for_bases_with_sparse_history(spark):
    trip_lines = [
        "once,1/1/2023,1,8",
        "idle,1/1/2023,1,0",
        "idle,1/2/2023,1,-5",
        "gone,1/1/2022,1,8",
    ]
    forecasts_df = forecast_base_trips(
        TRIPS.valid(lines(spark, trip_lines)), date(2023, 1, 3), n_days=7
    )
    assert to_multiset(forecasts_df.select("base", "forecast")) == {
        ("once", 8.0): 7,
        ("idle", 0.0): 7,
    }


def test_clusters_are_compact_and_converged(sample):
    trip_counts = brute_force.group_by_key(
        ((row.base, row.trip_date.isoweekday() % 7), row.trips)
        for row in get_latest_trip_days(sample.trips()).collect()
    )
    weekday_medians = {
        base: [median(trip_counts.get((base, d), [0])) for d in range(7)]
        for base, _ in trip_counts
    }
    expected = {
        base: np.divide(medians, sum(medians))
        for base, medians in weekday_medians.items()
        if min(medians) > 0
    }
    actual = trips.cluster_bases_by_weekday(sample.spark, sample.folder).collect()

    assert sorted(row.base for row in actual) == sorted(expected)
    profiles = np.array([r.profile for r in actual])
    cluster_ids = np.array([r.cluster_id for r in actual])
    np.testing.assert_allclose(profiles, [expected[row.base] for row in actual])
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[cluster_ids == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert ((profiles - centroids[cluster_ids]) ** 2).sum() <= 0.4 * profiles.var(
        axis=0
    ).sum() * len(actual)


def test_category_predictions_beat_majority_class_baseline(sample):
    latest_by_id = {
        row.video_id: row for row in sample.videos().orderBy("line_id").collect()
    }
    pre_cutoff_rows = (
        row for row in latest_by_id.values() if row.delivered_on < TRAINING_CUTOFF
    )
    train_ids = {row.video_id for row in pre_cutoff_rows if row.category}
    [(majority_class, _)] = Counter(
        latest_by_id[video].category for video in train_ids
    ).most_common(1)
    predictions = videos.predict_video_category(sample.spark, sample.folder).collect()

    assert sorted(row.video_id for row in predictions) == sorted(
        latest_by_id.keys() - train_ids
    )
    eval_rows = [row for row in predictions if row.category]
    accuracy = fmean(row.predicted_category == row.category for row in eval_rows)
    assert accuracy >= fmean(row.category == majority_class for row in eval_rows) + 0.3


def test_category_predictions_ignore_holdout_labels(odd):
    original, perturbed = (
        dict(predict_video_category(df, TRAINING_CUTOFF).drop("category").collect())
        for df in (
            odd.videos(),
            replace_where(odd.videos(), is_holdout(), "category", "Secret"),
        )
    )
    assert original == perturbed
    assert original and all(original.values())


def test_each_feature_alone_determines_category(spark):
    train_lines = [
        "a|ann|1|Cats|4",
        "b|bo|1|Dogs|4",
        "c|cy|1|Dogs|4",
        "d|di|1|Eels|x|x|from_d|4",
    ]
    holdout_lines = [
        "by_ann|ann|1|?|4",
        "to_a|zed|1|?|x|x|a|4",
        "from_d|zed|1|?|4",
        "no_clue|zed|1| |4",
    ]
    videos_df = VIDEOS.valid(
        lines(spark, train_lines).union(lines(spark, holdout_lines, TRAINING_CUTOFF))
    )
    predictions = dict(
        predict_video_category(videos_df, TRAINING_CUTOFF).drop("category").collect()
    )
    assert predictions == {
        "by_ann": "Cats",
        "to_a": "Cats",
        "from_d": "Eels",
        "no_clue": "Dogs",
    }
