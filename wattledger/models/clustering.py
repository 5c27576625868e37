"""Cluster market-days by intraday price shape across all markets."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    broadcast,
    col,
    count,
    lit,
    transform,
    zip_with,
)

from wattledger.errors import ConvergenceError
from wattledger.operators.periods import build_daily_price_curves
from wattledger.schemas import DAY_KEY, DOUBLE_ARRAY, INT, LONG, schema
from wattledger.sources.scratch import cached, materialise
from wattledger.sources.tables import TableSpec
from wattledger.sources.warehouse import Warehouse

MEAN_SHAPES = TableSpec(
    "price_shapes", schema(cluster_id=INT, days=LONG, mean_shape=DOUBLE_ARRAY)
)

_DAYS_PER_TASK = 250_000
_MIN_TASKS = 4


def fit_kmeans(
    daily_df: DataFrame,
    features_col: str,
    num_clusters: int,
    seed: int,
    max_passes: int = 1000,
) -> KMeansModel | None:
    """Fit k-means to an array column with one row per market-day. Return None if the input is empty.

    Random initialisation depends on partitioning and row order, so rows are repartitioned and sorted by key
    to make the model reproducible on any number of executors. Raises ``ConvergenceError`` on reaching ``max_passes``.
    """
    num_days = daily_df.count()
    if not num_days:
        return None
    num_partitions = max(_MIN_TASKS, math.ceil(num_days / _DAYS_PER_TASK))
    partitioned_df = daily_df.repartition(
        num_partitions, *DAY_KEY
    ).sortWithinPartitions(*DAY_KEY)
    with cached(
        partitioned_df.select(array_to_vector(features_col).alias("features"))
    ) as features_df:
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=max_passes,
            tol=5e-3,
            solver="row",
            predictionCol="cluster_id",
        )
        model = kmeans.fit(features_df)
    if model.summary.numIter >= max_passes:
        raise ConvergenceError(
            f"the cluster centres did not settle in {max_passes} passes"
        )
    return model


def normalize_daily_curves(prices: DataFrame) -> DataFrame:
    """Return each day's z-score normalized price curve as ``shape``, excluding incomplete and constant curves."""
    curves = build_daily_price_curves(prices).filter(
        array_min("curve") < array_max("curve")
    )
    shape = transform("curve", lambda price: (price - col("mean")) / col("deviation"))
    return curves.select(*DAY_KEY, shape.alias("shape"))


def cluster_shapes(
    prices: DataFrame, warehouse: Warehouse, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Return each day's ``cluster_id`` and squared Euclidean ``distance`` from its cluster's mean shape.

    The mean shapes are written to the ``price_shapes`` table.
    """
    shapes = materialise(normalize_daily_curves(prices)).withColumn(
        "features", array_to_vector("shape")
    )
    model = fit_kmeans(shapes, "shape", num_clusters, seed)
    assignments = (
        model.transform(shapes) if model else shapes.withColumn("cluster_id", lit(0))
    )

    centroid_table = warehouse.table(MEAN_SHAPES)
    mean_shape = vector_to_array(Summarizer.mean(col("features")))
    centroid_table.write(
        assignments.groupBy("cluster_id").agg(
            count("*").alias("days"), mean_shape.alias("mean_shape")
        )
    )
    residuals = zip_with("shape", "mean_shape", lambda value, mean: value - mean)
    distance = aggregate(residuals, lit(0.0), lambda acc, x: acc + x * x)
    # Safe to broadcast: the table has one row per cluster regardless of input size.
    return assignments.join(broadcast(centroid_table.read()), "cluster_id").select(
        *DAY_KEY, "cluster_id", distance.alias("distance")
    )
