"""Detect coordinated rating campaigns (shilling attacks) that promote or demote movies.

A rating's `push` is its deviation from the movie's baseline rating. Ratings are assigned to short
and long sliding windows with 50% overlap, so attacks that cross midnight or proceed slowly are not
split. A rating's *target* is its movie, deviation direction and window. Two detectors flag ratings:

* A *wave* needs many accounts but only one movie: on some days it receives several times its usual
  rating volume, with a mean far from that of its other days. A spike on a new release is not a
  wave, since later ratings either agree with it or do not exist yet.
* *Lockstep* behavior needs several movies but only two accounts. Their *bursts* (an account's
  ratings in one window) cover mostly the same movies, overlap more than chance explains, and
  deviate strongly on several shared targets. Adding some average filler ratings does not hide this.

A campaign is a connected component of account-days, linked by flagged ratings on shared targets.
Ratings by the same accounts on other days are unaffected.

Ratings are shuffled by movie or account before being exploded into windows. Each step deletes the
scratch data that later steps do not need.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    avg,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_entries,
    median,
    sequence,
    shiftrightunsigned,
    sqrt,
    stddev_pop,
    struct,
    try_element_at,
    unix_date,
    when,
    xxhash64,
)

from tallyline.functions.dates import utc_date
from tallyline.operators import minhash
from tallyline.operators.components import connected_components
from tallyline.operators.joins import (
    HotKeys,
    Lookup,
    aggregate_by,
    cluster_by,
    lookup_join,
    salted_join,
)
from tallyline.plans.movies.catalog import titles_in_genre
from tallyline.plans.movies.rankings import top_movies
from tallyline.plans.ratings.totals import STARS, given, rating_totals
from tallyline.workspace import Scratch, checkpoint

_ACCOUNT_DAY_KEYS = ["user_id", "rated_on"]
_FLAGGED_COLUMNS = [*_ACCOUNT_DAY_KEYS, "movie_id", "push", "target"]
_PRIOR_WEIGHT_DAYS = 5
# Twice the standard deviation of legitimate ratings, in stars.
_NOISE_FACTOR = 2.2
# At this standard deviation ratings are polarized, so opposing deviations may cancel out.
_POLARIZATION_THRESHOLD = 1.5


@dataclass(frozen=True)
class CampaignRules:
    """Thresholds for campaign detection."""

    min_push: float = 0.5
    # Ratings this many days apart always share a window; those twice as far apart never do.
    days_apart: tuple[int, ...] = (1, 7)
    # Lockstep detection.
    min_movies: int = 5
    min_similarity: float = 0.5
    # Wave detection.
    min_wave_accounts: int = 20
    min_surge: float = 3.0
    min_other_days: int = 5


def detect_campaign_bursts(
    ratings: DataFrame, rules: CampaignRules = CampaignRules()
) -> DataFrame:
    """Return one row per account and UTC day that belongs to a campaign.

    `campaign_id` combines the campaign's first day with the lowest user id on that day, and
    `n_accounts` is the campaign's size. `n_movies` counts the account's flagged movies for the day,
    and `push` is their mean absolute deviation in stars. `direction` is `up`, `down` or `both`.
    """
    valid_ratings = (
        given(ratings)
        .filter(
            col("rating").between(STARS[0], STARS[-1]) & col("rated_at").isNotNull()
        )
        .withColumn("rated_on", utc_date("rated_at"))
    )
    hot_users = HotKeys.find(valid_ratings, ["user_id"])
    daily_ratings = (
        hot_users.gather(valid_ratings)
        .groupBy(*_ACCOUNT_DAY_KEYS, "movie_id")
        .agg(avg("rating").alias("rating"))
        .withColumn("is_busy", _is_high_activity(hot_users, rules))
    )
    with Scratch(ratings.sparkSession) as scratch:
        daily_ratings = scratch.store(daily_ratings)
        by_day = daily_ratings.groupBy("movie_id", "rated_on")
        daily_stats = scratch.store(
            by_day.agg(expr("count(*) n"), expr("avg(rating) mean"))
        )
        global_mean = daily_stats.agg(avg("mean")).first()[0] or 0.0
        daily_totals = Lookup(
            daily_stats.groupBy("rated_on").agg(F.sum("n").alias("n_of_day"))
        )
        baselines = Lookup(
            _compute_baseline_ratings(
                daily_totals.attach(daily_stats, "rated_on"), global_mean
            )
        )
        with_baseline = baselines.attach(daily_ratings, "movie_id").withColumn(
            "push", expr("rating - usual")
        )
        deviations = scratch.store(with_baseline.drop("usual"))
        wave_ratings = checkpoint(_filter_wave_pushes(deviations, daily_stats, rules))
        scratch.remove(daily_ratings, daily_stats)

        probabilities = aggregate_by(
            deviations,
            "movie_id",
            lambda df: _estimate_target_probabilities(
                df, daily_totals, baselines.n_rows, rules
            ),
        )
        enriched = _attach_target_probabilities(
            deviations.filter("is_busy"), probabilities, wave_ratings, rules, scratch
        )
        candidates = _find_candidate_bursts(
            deviations, hot_users, enriched, rules, scratch
        )
        scratch.remove(enriched)
        burst_ratings = scratch.store(
            _filter_burst_pushes(deviations, candidates, rules)
        )
        scratch.remove(deviations)
        flagged = checkpoint(
            wave_ratings.union(_find_coordinated_pushes(burst_ratings, rules, scratch))
        )
    return _group_into_campaigns(flagged)


def exclude_campaign_ratings(ratings: DataFrame, bursts: DataFrame) -> DataFrame:
    """Drop ratings whose account and day appear in `bursts`, from `detect_campaign_bursts`."""
    with_date = ratings.withColumn("rated_on", utc_date("rated_at"))
    filtered = lookup_join(
        with_date, bursts.select(*_ACCOUNT_DAY_KEYS), _ACCOUNT_DAY_KEYS, "left_anti"
    )
    return filtered.select(*ratings.columns)


def top_movies_without_campaigns(
    movies: DataFrame, ratings: DataFrame, genre: str, k: int
) -> DataFrame:
    """Return a genre's k highest-rated movies, excluding campaign ratings."""
    totals = rating_totals(
        exclude_campaign_ratings(ratings, detect_campaign_bursts(ratings))
    )
    return top_movies(titles_in_genre(movies, genre), totals, k).drop("rating_sum")


def _compute_baseline_ratings(daily_stats: DataFrame, global_mean: float) -> DataFrame:
    """Compute each movie's baseline `usual`: its average daily mean, shrunk to the global mean.

    Days are weighted equally, so even a campaign that supplies most of a movie's ratings has little
    effect. `shares` is the sum of the movie's daily shares of all ratings.
    """
    baseline = (F.sum("mean") + _PRIOR_WEIGHT_DAYS * global_mean) / (
        count("*") + _PRIOR_WEIGHT_DAYS
    )
    return daily_stats.groupBy("movie_id").agg(
        baseline.alias("usual"), expr("sum(n / n_of_day) AS shares")
    )


def _is_high_activity(hot_users: HotKeys, rules: CampaignRules) -> Column:
    """Match every rating in a burst of at least `min_movies`, allowing false positives.

    Hot users, whose ratings do not fit in one task, always match.
    """
    max_gap_days = 2 * max(rules.days_apart) - 1
    user_window = Window.partitionBy(
        "user_id", when(hot_users.is_hot(), col("movie_id"))
    )
    date_window = user_window.orderBy(unix_date("rated_on"))
    n_before_start, n_through_end = (
        count("*").over(
            date_window.rangeBetween(Window.unboundedPreceding, upper_bound)
        )
        for upper_bound in (-max_gap_days - 1, max_gap_days)
    )
    return hot_users.is_hot() | (n_through_end - n_before_start >= rules.min_movies)


def _windows(rules: CampaignRules) -> list[Column]:
    """Return the ids of the sliding windows that contain a row's `rated_on` date."""
    return [
        xxhash64(lit(slide_days), floor(unix_date("rated_on") / slide_days) + offset)
        for slide_days in rules.days_apart
        for offset in (0, 1)
    ]


def _explode_windows(df: DataFrame, rules: CampaignRules) -> DataFrame:
    """Explode each row into one row per `window` that contains its date."""
    return df.withColumn("window", explode(array(*_windows(rules))))


def _period(rules: CampaignRules) -> Column:
    """Return a time bucket of a few long windows, used to pack a movie's targets into one row."""
    return floor(unix_date("rated_on") / (4 * max(rules.days_apart)))


def _target_key(window: Column | str = "window") -> Column:
    return xxhash64("movie_id", col("push") > 0, window)


def _local_target_key(is_up: Column | str, window: Column | str) -> Column:
    """Return a target's key within its movie. All movies share the same small set of keys."""
    return xxhash64(is_up, window)


def _filter_wave_pushes(
    deviations: DataFrame, daily_stats: DataFrame, rules: CampaignRules
) -> DataFrame:
    """Keep ratings on wave days that deviate in the wave's direction and reach its rounded mean."""
    movie_window = Window.partitionBy("movie_id")
    non_surge_mean = when(~col("is_surge"), col("mean"))
    surges = (
        daily_stats.withColumn(
            "is_surge", col("n") >= rules.min_surge * median("n").over(movie_window)
        )
        .withColumn("other_mean", avg(non_surge_mean).over(movie_window))
        .withColumn("n_other_days", count(non_surge_mean).over(movie_window))
        .filter(col("is_surge") & (col("n_other_days") >= rules.min_other_days))
    )
    margin_of_error = _NOISE_FACTOR * sqrt(1 / col("n") + 1 / col("n_other_days"))
    waves = (
        _explode_windows(surges, rules)
        .groupBy("movie_id", "window", "other_mean", "n_other_days")
        .agg(
            F.sum("n").alias("n"),
            expr("sum(n * mean) / sum(n) AS mean"),
            collect_list("rated_on").alias("days"),
        )
        .withColumn("shift", expr("mean - other_mean"))
        .filter(col("n") >= rules.min_wave_accounts)
        .filter(F.abs("shift") >= rules.min_push + margin_of_error)
        .select(
            "movie_id", explode("days").alias("rated_on"), "window", "mean", "shift"
        )
    )
    return (
        lookup_join(deviations, waves, ["movie_id", "rated_on"])
        .filter("push * shift > 0 AND (rating - round(mean)) * shift >= 0")
        .withColumn("target", _target_key())
        .select(*_FLAGGED_COLUMNS)
    )


def _filter_burst_pushes(
    deviations: DataFrame, candidates: DataFrame, rules: CampaignRules
) -> DataFrame:
    """Keep ratings in candidate bursts, with their `windows`. Non-candidate windows are null."""
    accounts = candidates.groupBy("user_id").agg(
        collect_list("window").alias("windows")
    )
    windows = (
        when(array_contains("windows", window), window) for window in _windows(rules)
    )
    return (
        lookup_join(deviations.filter("is_busy"), accounts, "user_id")
        .select(
            *_ACCOUNT_DAY_KEYS, "movie_id", "push", array(*windows).alias("windows")
        )
        .filter("array_max(windows) IS NOT NULL")
    )


def _find_coordinated_pushes(
    burst_ratings: DataFrame, rules: CampaignRules, scratch: Scratch
) -> DataFrame:
    """Find strong deviations in similar bursts that share a target with another such burst."""
    exploded = (
        burst_ratings.withColumn("window", explode("windows"))
        .filter("window IS NOT NULL")
        .withColumns({"target": _target_key(), "set_id": xxhash64("user_id", "window")})
    )
    movie_sets = exploded.selectExpr("set_id", "xxhash64(movie_id, window) AS element")
    movie_sets = (
        cluster_by(movie_sets, "set_id").distinct().sortWithinPartitions("set_id")
    )
    matched = minhash.sets_with_a_match(
        scratch.store(movie_sets),
        n_bands=32,
        hashes_per_band=3,
        min_similarity=rules.min_similarity,
    )
    strong_deviations = lookup_join(
        exploded.filter(F.abs("push") >= rules.min_push), matched, "set_id"
    )
    coordinated = checkpoint(
        lookup_join(
            strong_deviations, _find_shared_targets(strong_deviations), "target"
        )
    )
    qualifying_bursts = (
        coordinated.groupBy("set_id").count().filter(col("count") >= rules.min_movies)
    )
    return lookup_join(coordinated, qualifying_bursts, "set_id").select(
        *_FLAGGED_COLUMNS
    )


def _attach_target_probabilities(
    deviations: DataFrame,
    probabilities: DataFrame,
    wave_ratings: DataFrame,
    rules: CampaignRules,
    scratch: Scratch,
) -> DataFrame:
    """Join high-activity ratings to their target probabilities and write the result to scratch.

    `aim` holds the entry from `_estimate_target_probabilities` for each of a rating's windows.
    `in_wave` is true if the account has a rating in a wave on that day, and null otherwise.
    """
    probabilities = scratch.store(probabilities)
    wave_days = Lookup(
        wave_ratings.select(*_ACCOUNT_DAY_KEYS, lit(True).alias("in_wave")).distinct()
    )
    target_keys = (
        _local_target_key(col("push") > 0, window) for window in _windows(rules)
    )
    target_stats = array(*(try_element_at("chances", key) for key in target_keys))

    def join_probabilities(pass_filter: Column) -> DataFrame:
        batch = wave_days.attach(
            deviations.filter(pass_filter), _ACCOUNT_DAY_KEYS, "left"
        )
        batch = batch.withColumn("period", _period(rules))
        joined = salted_join(
            batch, probabilities.filter(pass_filter), ["movie_id", "period"], "left"
        )
        return joined.select(
            *_ACCOUNT_DAY_KEYS, "push", "in_wave", target_stats.alias("aim")
        )

    stored = scratch.store_in_passes(join_probabilities, "movie_id", deviations.count())
    scratch.remove(probabilities)
    return stored


def _find_candidate_bursts(
    deviations: DataFrame,
    hot_users: HotKeys,
    enriched: DataFrame,
    rules: CampaignRules,
    scratch: Scratch,
) -> DataFrame:
    """Return the `user_id` and `window` of candidate bursts for the similarity comparison.

    A candidate must share enough targets with other accounts, and their joint probability must be
    below one over the number of burst pairs in the window. All accounts on a burst's most-hit
    target count as just two, so a large fraud ring does not raise its own threshold. Bursts whose
    days all belong to waves are already flagged and are skipped.
    """
    activity = _explode_windows(
        hot_users.gather(deviations).select(*_ACCOUNT_DAY_KEYS).distinct(), rules
    )
    burst_counts = Lookup(
        activity.groupBy("window").agg(count_distinct("user_id").alias("n_bursts"))
    )

    def aggregate_bursts(pass_filter: Column) -> DataFrame:
        return (
            hot_users.gather(enriched.filter(pass_filter))
            .withColumn("window", array(*_windows(rules)))
            .select("user_id", "push", "in_wave", inline(arrays_zip("window", "aim")))
            .select("*", "aim.*")
            .groupBy("user_id", "window")
            .agg(
                count("*").alias("size"),
                count("n_hits").alias("n_common"),
                F.max("n_hits").alias("most_hits"),
                F.sum(log("chance")).alias("log_chance"),
                avg(when(col("n_hits") > 0, F.abs("push"))).alias("push"),
                count("in_wave").alias("n_settled"),
            )
            .filter(
                f"n_common >= greatest({rules.min_movies}, {rules.min_similarity} * size)"
            )
            .filter(col("push") >= rules.min_push)
            .filter("n_settled < size")
        )

    bursts = scratch.store_in_passes(aggregate_bursts, "user_id", enriched.count())
    anomaly_score = expr("-log_chance - n_common * ln(size)")
    threshold = expr("2 * ln(greatest(n_bursts - most_hits, 0) + 2)")
    candidates = burst_counts.attach(bursts, "window").filter(
        anomaly_score >= threshold
    )
    return candidates.select("user_id", "window")


def _estimate_target_probabilities(
    deviations: DataFrame, daily_totals: Lookup, n_movies: int, rules: CampaignRules
) -> DataFrame:
    """Estimate the probability of each shared target hit by a high-activity account.

    Returns a `chances` map per `movie_id` and `period`. Each target (see `_find_shared_targets`)
    maps to its `n_hits` and `chance`, the probability that a legitimate rating in its window hits
    it. Each direction gets half of the movie's mean share of ratings on days outside the window.
    Days are weighted equally, smoothed by one extra day on which all movies have equal shares. A
    volume spike consistent with the baseline rating raises the probability, but only through
    ratings in the opposite direction. The observed hit rate is used only as an upper bound, so a
    fraud ring is not mistaken for popularity.
    """

    def aggregate_direction(is_up: bool) -> Column:
        user = when((col("push") > 0) == is_up, col("user_id"))
        period = when(user.isNotNull() & col("is_busy"), col("period"))
        return struct(
            lit(is_up).alias("is_up"),
            count(user).alias("n_hits"),
            (F.min(user) < F.max(user)).alias("is_common"),
            F.min(period).alias("first"),
            F.max(period).alias("last"),
        )

    window_totals = (
        _explode_windows(daily_totals.rows, rules)
        .groupBy("window")
        .agg(count("*").alias("n_days"), F.sum("n_of_day").alias("n_pushes"))
    )
    # The date range bounds the number of days and windows, so both are always safe to broadcast.
    with_totals = deviations.join(broadcast(daily_totals.rows), "rated_on")
    is_near_baseline = (F.abs(avg("push")) < rules.min_push) & (
        stddev_pop("push") < _POLARIZATION_THRESHOLD
    )
    targets = (
        _explode_windows(with_totals.withColumn("period", _period(rules)), rules)
        .groupBy("movie_id", "window")
        .agg(
            count("*").alias("n"),
            expr("max(shares) - sum(1 / n_of_day) AS shares_outside"),
            is_near_baseline.alias("is_calm"),
            array(aggregate_direction(True), aggregate_direction(False)).alias("sides"),
        )
        .filter("n > 1")
        .select("*", inline("sides"))
        .filter("is_common")
        .join(broadcast(window_totals), "window")
    )
    smoothed_shares = col("shares_outside") + 1 / lit(max(n_movies, 1))
    base_rate = smoothed_shares / (daily_totals.n_rows - col("n_days") + 1) / 2
    spike_rate = expr("if(is_calm, 2 * (n - n_hits) / n_pushes, 0)")
    probability = least(
        greatest(base_rate, spike_rate), expr("n_hits / n_pushes")
    ).alias("chance")
    entry = struct(_local_target_key("is_up", "window"), struct("n_hits", probability))
    return (
        targets.withColumn("period", explode(sequence("first", "last")))
        .select("movie_id", "period", entry.alias("entry"))
        .groupBy("movie_id", "period")
        .agg(map_from_entries(collect_list("entry")).alias("chances"))
    )


def _find_shared_targets(deviations: DataFrame) -> DataFrame:
    """Return each `target` hit by multiple accounts, with its rating count as `n_hits`."""
    return (
        deviations.groupBy("target")
        .agg(
            count("*").alias("n_hits"), expr("min(user_id) < max(user_id) AS is_common")
        )
        .filter("is_common")
        .drop("is_common")
    )


def _group_into_campaigns(flagged: DataFrame) -> DataFrame:
    """Group account-days into campaigns by shared targets, and summarize each account-day."""
    # Targets get the lower node ids, so the first contraction merges each target's accounts.
    node_id = shiftrightunsigned(xxhash64(*_ACCOUNT_DAY_KEYS), 1)
    edges = flagged.select(
        node_id.alias("source"), expr("~shiftrightunsigned(target, 1) AS target")
    )
    polarity = F.sum("push") / F.sum(F.abs("push"))
    direction = (
        when(polarity > 0.5, "up").when(polarity < -0.5, "down").otherwise("both")
    )
    account_days = checkpoint(
        flagged.drop("target")
        .distinct()
        .groupBy(*_ACCOUNT_DAY_KEYS, node_id.alias("node"))
        .agg(
            direction.alias("direction"),
            count("*").alias("n_movies"),
            avg(F.abs("push")).alias("push"),
        )
        .join(connected_components(edges), "node")
    )
    earliest = F.min(struct("rated_on", "user_id"))
    campaigns = account_days.groupBy("component").agg(
        concat_ws("/", earliest["rated_on"], earliest["user_id"]).alias("campaign_id"),
        count_distinct("user_id").alias("n_accounts"),
    )
    return lookup_join(
        account_days, campaigns.filter("n_accounts > 1"), "component"
    ).select(
        "campaign_id", *_ACCOUNT_DAY_KEYS, "direction", "n_accounts", "n_movies", "push"
    )
