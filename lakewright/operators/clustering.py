"""Repeatable k-means."""

import logging
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from lakewright.workspace import cached, materialize_with_count, run_concurrently

log = logging.getLogger(__name__)

MAX_ITERATIONS = 30
POINTS_PER_TASK = 20_000
MAX_TASKS = 8_192


def _fit(points: DataFrame, k: int, seed: int, tolerance: float) -> KMeansModel:
    # One far outlier takes up a whole seeding step, so fewer steps could find fewer than k centres.
    return KMeans(
        k=k, seed=seed, initSteps=k - 1, maxIter=MAX_ITERATIONS, tol=tolerance
    ).fit(points)


def assign_clusters(
    rows: DataFrame,
    key: str,
    point: Column,
    k: int,
    seed: int,
    starts: int = 4,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Add ``cluster_id``, from 0, by k-means over ``point``, an array of doubles.

    The best of several ``starts`` is kept, since one can end in a poor local optimum. Each stops when
    no centre moves by more than ``tolerance``. MLlib draws its first centres per partition, so the
    points are laid out by ``key`` and by their number alone: the same rows and seed then give the
    same clusters on any cluster.
    """
    stored, n_points = materialize_with_count(rows, "points")
    if n_points < 2 or k < 2:
        return stored.withColumn("cluster_id", lit(0))
    vectors = stored.withColumn("features", array_to_vector(point))
    n_tasks = min(-(-n_points // POINTS_PER_TASK), MAX_TASKS)
    with cached(
        vectors.repartition(n_tasks, key).sortWithinPartitions(key).select("features")
    ) as points:
        fits = (
            partial(_fit, points, k, seed + start, tolerance) for start in range(starts)
        )
        models = run_concurrently(rows.sparkSession, *fits)
    best = min(models, key=lambda model: model.summary.trainingCost)
    if best.summary.numIter == MAX_ITERATIONS:
        log.warning(
            "the centres still moved by more than %g after %d iterations",
            tolerance,
            MAX_ITERATIONS,
        )
    return best.transform(vectors).select(
        *rows.columns, col("prediction").alias("cluster_id")
    )
