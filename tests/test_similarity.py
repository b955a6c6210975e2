"""Tests for movie similarity, near-duplicate accounts and rating campaigns, on synthetic data."""

import random

import pytest

from tallyline.operators import minhash
from tallyline.plans.ratings.campaigns import (
    detect_campaign_bursts,
    top_movies_without_campaigns,
    exclude_campaign_ratings,
)
from tallyline.plans.ratings.copies import approx_similar_raters
from tallyline.plans.ratings.overlap import similar_movies
from tallyline.plans.ratings.totals import given
from tallyline.sources.layouts import MOVIES, RATINGS
from tests import brute_force
from tests.support import to_multiset, make_df, lines, count_rows_shuffled_or_written

EDGE_CASE_LINES = [None, "", "junk", "1::blank:: ::0", "1::1::3.5::0"]


def make_ratings_df(spark, movies_by_user):
    rating_lines = [
        f"{user}::{movie}::3::0"
        for user, movies in movies_by_user.items()
        for movie in movies
    ]
    return RATINGS.valid(
        lines(spark, rating_lines + rating_lines[::7] + EDGE_CASE_LINES)
    )


@pytest.mark.parametrize("session", ["large", "spark"])
def test_similar_movies_matches_brute_force_with_heavy_users(request, session):
    rng = random.Random(3)
    sizes = [60, 60, 50, 40, 30, *(rng.randint(1, 7) for _ in range(40))]
    movies_by_user = {
        user: rng.sample(range(60), size) for user, size in enumerate(sizes)
    }
    movies_by_user |= {100: movies_by_user[10], 101: movies_by_user[10]}
    users_by_movie = brute_force.sets_by_key(
        (str(m), user) for user in movies_by_user for m in movies_by_user[user]
    )
    ratings = make_ratings_df(request.getfixturevalue(session), movies_by_user)
    assert to_multiset(similar_movies(ratings, k=4)) == to_multiset(
        brute_force.nearest_neighbors(users_by_movie, 4, 3)
    )


def test_similar_movies_does_not_materialize_pairs_for_heavy_users(spark):
    movies_by_user = {
        user: random.Random(user).sample(range(1500), 1100) for user in range(12)
    }
    ratings = make_ratings_df(spark, movies_by_user)
    assert (
        count_rows_shuffled_or_written(spark, lambda: similar_movies(ratings).count())
        < 10 * 12 * 1100
    )


def brute_force_similar_raters(ratings):
    movies_by_user = brute_force.sets_by_key(
        given(ratings).select("user_id", "movie_id").collect()
    )
    active_users = {
        user: movies for user, movies in movies_by_user.items() if len(movies) >= 10
    }
    return to_multiset(
        pair for pair in brute_force.pairwise_jaccard(active_users) if pair[3] >= 0.7
    )


def assert_finds_the_similar_raters(ratings):
    exact_pairs = brute_force_similar_raters(ratings)
    approx_pairs = to_multiset(approx_similar_raters(ratings))
    assert approx_pairs <= exact_pairs
    assert len(approx_pairs) >= 0.9 * len(exact_pairs) > 0


def test_similar_raters_on_sample_data(sample):
    assert_finds_the_similar_raters(sample.ratings())


def test_similar_raters_at_similarity_threshold(spark):
    movies_by_user = {
        2 * pair
        + side: ["hot", *range(100 * pair + 3 * side, 100 * pair + 16 + 3 * side)]
        for pair in range(100)
        for side in (0, 1)
    }
    assert_finds_the_similar_raters(make_ratings_df(spark, movies_by_user))


def test_similar_raters_with_exact_duplicates_and_low_activity_accounts(large):
    movies_by_user = dict.fromkeys(range(-3, 5), range(12)) | dict.fromkeys(
        range(20, 25), range(1, 13)
    )
    movies_by_user |= {30: range(9), 31: range(9), 32: range(500), 33: range(10)}
    assert_finds_the_similar_raters(make_ratings_df(large, movies_by_user))


def test_near_duplicate_accounts_in_sample_are_flagged_as_campaigns(sample):
    similar_users = {
        user
        for pair in brute_force_similar_raters(sample.ratings())
        for user in pair[:2]
    }
    flagged_users = {
        row.user_id for row in detect_campaign_bursts(sample.ratings()).collect()
    }
    assert (
        len(similar_users & flagged_users)
        >= 0.9 * max(len(similar_users), len(flagged_users))
        > 0
    )


def test_detects_campaigns_and_keeps_organic_ratings(large):
    rng = random.Random(4)

    def make_burst(user, day, movies, stars):
        return [
            f"{user}::{movie}::{rng.choice(stars)}::{86_400 * day + user}"
            for movie in movies
        ]

    organic_bursts = [
        make_burst(u, rng.randrange(30), rng.sample(range(80), 15), [2, 3, 4])
        for u in range(300)
    ]
    organic_bursts += [
        make_burst(user, 5, range(40, 52), [3]) for user in (400, 401, 402)
    ]
    organic_bursts += [
        make_burst(410, 5, range(60, 72), [1]),
        make_burst(411, 25, range(60, 72), [1]),
    ]
    organic_bursts += [make_burst(500, 2, range(30, 70), [2, 3, 4])]
    campaign_bursts = [
        make_burst(500 + n, 10 + n % 3, rng.sample(range(14), 13), [1])
        for n in range(6)
    ]
    campaign_bursts += [
        make_burst(600 + n, 10, rng.sample(range(14), 13), [5]) for n in range(3)
    ]
    retained_lines = [line for burst in organic_bursts for line in burst] + [
        "500::1::1::never"
    ]
    ratings = RATINGS.valid(
        lines(
            large,
            retained_lines
            + [line for burst in campaign_bursts for line in burst]
            + [None],
        )
    )

    bursts = detect_campaign_bursts(ratings)
    assert to_multiset(
        bursts.select("campaign_id", "direction", "n_accounts", "user_id")
    ) == to_multiset(
        [("1970-01-11/500", "down", 6, 500 + n) for n in range(6)]
        + [("1970-01-11/600", "up", 3, 600 + n) for n in range(3)]
    )
    assert sorted(
        row.line for row in exclude_campaign_ratings(ratings, bursts).collect()
    ) == sorted(retained_lines)


def test_ranking_excludes_campaign_with_majority_of_ratings(spark):
    movies = MOVIES.valid(
        lines(spark, ["0::Pushed::Fantasy", "50::Liked::Fantasy", "junk"])
    )
    organic_lines = [
        f"{day}::{m}::2::{86_400 * day}" for day in range(20) for m in range(10)
    ]
    organic_lines += ["1::50::4::0", "2::50::4::never"]
    campaign_lines = [
        f"{user}::{m}::5::0" for user in range(100, 700) for m in range(10)
    ]
    ratings = RATINGS.valid(
        lines(spark, organic_lines + campaign_lines + EDGE_CASE_LINES)
    )
    top_movies = top_movies_without_campaigns(movies, ratings, "Fantasy", 5)
    assert top_movies.collect() == [("50", "Liked", 2, 4.0), ("0", "Pushed", 20, 2.0)]


def test_detects_common_attack_patterns_but_not_organic_spikes(spark):
    rng, day_seconds = random.Random(6), 86_400

    def make_lines(users, movies, stars, timestamp_fn):
        return [
            f"{u}::{m}::{rng.choice(stars)}::{timestamp_fn(u, m)}"
            for u in users
            for m in movies
        ]

    organic_lines = []
    for user in range(600):
        organic_lines += make_lines(
            [user],
            rng.sample(range(120), 15),
            [2, 3, 3, 4],
            lambda u, m: u % 90 * day_seconds,
        )
    organic_lines += make_lines(
        range(9000, 9400), [200], [4, 5, 5], lambda u, m: (40 + u % 2) * day_seconds
    )
    organic_lines += make_lines(
        range(9400, 9440), [200], [4, 5, 5], lambda u, m: (45 + u % 20) * day_seconds
    )
    organic_lines += make_lines(
        range(9500, 9800), [201], [5], lambda u, m: 89 * day_seconds
    )

    def make_campaign(first_user, n_users, movies, rating, timestamp_fn):
        return make_lines(
            range(first_user, first_user + n_users), movies, [rating], timestamp_fn
        )

    campaigns = {
        # Upvote six movies and downvote six competitors.
        (1000, "both"): make_campaign(
            1000, 50, range(6), 5, lambda u, m: 10 * day_seconds
        )
        + make_campaign(1000, 50, range(6, 12), 1, lambda u, m: 10 * day_seconds),
        # One large and one small campaign, each lasting minutes and crossing midnight.
        (2000, "up"): make_campaign(
            2000, 50, range(20, 32), 5, lambda u, m: 20 * day_seconds + 60 * (m - 26)
        ),
        (6000, "up"): make_campaign(
            6000, 3, range(80, 87), 5, lambda u, m: 70 * day_seconds + 60 * (m - 83)
        ),
        # Campaigns with few targets: seven movies and a single movie.
        (3000, "down"): make_campaign(
            3000, 50, range(40, 47), 1, lambda u, m: 30 * day_seconds
        ),
        (5000, "down"): make_campaign(
            5000, 80, [70], 1, lambda u, m: (60 + u % 4) * day_seconds
        ),
        # Each account rates two movies a day over six days.
        (4000, "up"): make_campaign(
            4000, 6, range(50, 62), 5, lambda u, m: (50 + (u + m) % 6) * day_seconds
        ),
    }
    ratings = RATINGS.valid(lines(spark, sum(campaigns.values(), organic_lines)))

    bursts = detect_campaign_bursts(ratings)
    memberships = bursts.selectExpr(
        "struct(campaign_id, direction)", "user_id"
    ).collect()
    users_by_campaign = brute_force.sets_by_key(memberships)
    assert {
        (min(users), direction): users
        for (_, direction), users in users_by_campaign.items()
    } == {
        key: {int(line.partition("::")[0]) for line in campaign}
        for key, campaign in campaigns.items()
    }
    assert to_multiset(
        exclude_campaign_ratings(ratings, bursts).select("line")
    ) == to_multiset(zip(organic_lines))


def make_rating_lines(day, users, movies, stars):
    rng = random.Random(day)
    return [
        f"{u}::{m}::{rng.choice(stars)}::{86_400 * day}" for u in users for m in movies
    ]


def make_organic_ratings():
    """Build 180 days of organic ratings. Movie IDs >= 1000 have too few rated days for spike detection."""
    rng = random.Random(8)
    rating_lines = make_rating_lines(
        0, [0], range(1000, 1100), [3]
    ) + make_rating_lines(179, [179], range(1000, 1100), [3])
    for user in range(3600):
        rating_lines += make_rating_lines(
            user % 180, [user], rng.sample(range(600), 10), [2, 3, 3, 4]
        )
    return rating_lines


def test_detects_campaigns_regardless_of_size(spark):
    organic_lines = make_organic_ratings()
    campaigns = [
        make_rating_lines(20, range(10_000, 10_050), range(1000, 1010), [5]),
        make_rating_lines(40, range(11_000, 11_400), range(1010, 1020), [5]),
        # Five movies with no organic ratings.
        make_rating_lines(60, range(12_000, 12_400), range(2000, 2005), [1]),
        # Two opposing campaigns that leave the mean rating unchanged.
        make_rating_lines(80, range(13_000, 13_400), range(1020, 1030), [5]),
        make_rating_lines(80, range(14_000, 14_400), range(1020, 1030), [1]),
        # No two accounts rate the same set of movies.
        make_rating_lines(100, range(15_000, 15_400), range(1030, 1040), [5])
        + [
            line
            for n in range(400)
            for line in make_rating_lines(100, [15_000 + n], [n], [3])
        ],
        # One campaign that makes up a third of all rows.
        make_rating_lines(120, range(20_000, 22_755), range(1040, 1050), [5]),
    ]
    rating_lines = sum(campaigns, organic_lines)
    assert len(rating_lines) == 3 * len(campaigns[-1])
    ratings = RATINGS.valid(lines(spark, rating_lines))

    bursts = detect_campaign_bursts(ratings)
    users_by_campaign = brute_force.sets_by_key(
        bursts.select("campaign_id", "user_id").collect()
    )
    assert sorted(users_by_campaign.values(), key=min) == [
        {int(line.partition("::")[0]) for line in campaign} for campaign in campaigns
    ]
    assert to_multiset(
        exclude_campaign_ratings(ratings, bursts).select("line")
    ) == to_multiset(zip(organic_lines))


def test_organic_spike_on_multiple_new_movies_is_not_flagged(spark):
    rating_lines = make_organic_ratings() + make_rating_lines(
        40, range(10_000, 10_400), range(2000, 2008), [4, 5, 5]
    )
    for n in range(320):
        rating_lines += make_rating_lines(
            45 + n // 16, [11_000 + n], [2000 + n % 8], [5 if n % 3 else 4]
        )
    assert (
        detect_campaign_bursts(RATINGS.valid(lines(spark, rating_lines))).count() == 0
    )


def make_elements_df(spark, sets):
    rows = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    return make_df(spark, rows, "set_id long, element long")


def test_sets_with_a_match_agrees_with_scoring_all_candidate_pairs(large):
    rng = random.Random(9)
    sets = [rng.sample(range(22), 8) for _ in range(150)] + [range(100, 108)] * 2
    elements = make_elements_df(large, sets)
    scored_pairs = minhash.exact_similarity(
        minhash.candidate_pairs(elements, 4, 1), elements
    )
    similar_pairs = scored_pairs.filter("similarity >= 0.6").select("a", "b").collect()
    expected = {set_id for pair in similar_pairs for set_id in pair}
    assert 2 < len(expected) < len(sets)
    assert to_multiset(minhash.sets_with_a_match(elements, 4, 1, 0.6)) == to_multiset(
        zip(expected)
    )


def test_sets_with_a_match_does_not_materialize_pairs_for_large_clusters(spark):
    sets = [range(10)] * 2000 + [[*range(10, 20), 100 + n] for n in range(2000)]
    elements = make_elements_df(spark, sets)
    matches = []

    def collect_matches():
        matches.extend(minhash.sets_with_a_match(elements, 32, 3, 0.5).collect())

    assert count_rows_shuffled_or_written(spark, collect_matches) < 200 * len(sets)
    assert len(matches) == len(sets)
