"""Cluster bases by their weekday trip distribution, independent of total volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, median, size, sort_array, struct

from tallyline.functions.dates import WEEKDAYS, weekday_index
from tallyline.operators.kmeans import assign_clusters
from tallyline.plans.trips.days import get_latest_trip_days


def weekday_shares(trips: DataFrame) -> DataFrame:
    """Return a `profile` per `base`: median trips by weekday, Sunday first, normalized to sum to 1.

    Only bases with a positive median on all seven weekdays are included.
    """
    medians = sort_array(collect_list(struct("weekday", "median")))["median"]
    return (
        get_latest_trip_days(trips)
        .groupBy("base", weekday_index("trip_date").alias("weekday"))
        .agg(median("trips").alias("median"))
        .filter("median > 0")
        .groupBy("base")
        .agg(medians.alias("medians"), F.sum("median").alias("total"))
        .filter(size("medians") == len(WEEKDAYS))
        .selectExpr("base", "transform(medians, median -> median / total) AS profile")
    )


def cluster_bases_by_weekday(trips: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return each base's `weekday_shares` with a k-means `cluster_id`."""
    return assign_clusters(weekday_shares(trips), "profile", n_clusters)
