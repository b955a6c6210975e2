"""K-means clustering of an array column using Spark ML."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tallyline.workspace import checkpoint_and_measure, run_concurrently


def assign_clusters(
    points: DataFrame, features_col: str, k: int, n_init: int = 4
) -> DataFrame:
    """Add a `cluster_id` from 0 to k - 1.

    A single run can converge to a poor local optimum or leave a cluster empty, so `n_init` models
    are fitted concurrently. The one with the fewest empty clusters, then the lowest cost, is used.
    """
    points, metrics = checkpoint_and_measure(points, n_points=count("*"))
    if not metrics["n_points"]:
        return points.withColumn("cluster_id", lit(0))
    vectors = points.withColumn("_vector", array_to_vector(col(features_col)))

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=k, seed=seed, featuresCol="_vector", predictionCol="cluster_id"
        )
        # An initialization step may find only one new center, so k clusters can take k steps.
        return kmeans.setInitSteps(k).setMaxIter(50).setTol(1e-6).fit(vectors)

    def get_selection_key(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), model.summary.trainingCost

    models = run_concurrently(
        points.sparkSession, *(partial(fit, seed) for seed in range(n_init))
    )
    return min(models, key=get_selection_key).transform(vectors).drop("_vector")
