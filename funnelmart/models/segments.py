"""Cluster visitors by their counts of views, cart adds, purchases and active days."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmart.functions.shop import FUNNEL_STAGES, funnel_counts
from funnelmart.plans.visitors import identified
from funnelmart.runtime import materialize, get_partition_values, run_concurrently

ACTIVITY_COLUMNS = [*FUNNEL_STAGES, "active_days"]

Centres = list[list[float]]


def aggregate_visitor_activity(events: DataFrame) -> DataFrame:
    """Aggregate countable events into the ``ACTIVITY_COLUMNS`` counts for each visitor."""
    active_days = F.count_distinct("event_date").alias("active_days")
    return identified(events).groupBy("visitor_id").agg(*funnel_counts(), active_days)


def _log_features() -> list[Column]:
    """Return the activity counts, log-transformed so that outliers such as crawlers do not dominate the variance."""
    return [F.log1p(metric) for metric in ACTIVITY_COLUMNS]


def _squared_distances(centres: Centres) -> Column:
    return F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(_log_features(), centre, strict=True))
            for centre in centres
        )
    )


def assign_segment(centres: Centres) -> Column:
    """Return the index of the cluster centre nearest to each visitor."""
    if not centres:
        return F.lit(None).cast("int")
    distances = _squared_distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _reseed_empty_clusters(points: DataFrame, centres: Centres, k: int) -> Centres:
    """Reseed each empty cluster with the point farthest from its centre. Stop early if every point is at a centre."""
    while True:
        centres = [
            centres[segment]
            for segment in sorted(get_partition_values(points, assign_segment(centres)))
        ]
        if len(centres) == k:
            return centres
        sq_distance, *farthest_point = (
            points.select(F.array_min(_squared_distances(centres)), *_log_features())
            .agg(F.max(F.struct("*")))
            .head()[0]
        )
        if sq_distance < 1e-24:
            return centres
        centres.append(farthest_point)


def fit_centres(visitors: DataFrame, k: int = 5, restarts: int = 3) -> Centres:
    """Return up to ``k`` cluster centres from the lowest-cost k-means run, least active first.

    Visitors with identical counts are collapsed into one weighted point, so each iteration processes
    only the few distinct feature vectors rather than all visitors.
    """
    points = materialize(
        visitors.groupBy(*ACTIVITY_COLUMNS).count().orderBy(*ACTIVITY_COLUMNS),
        "behaviours",
    )
    if points.count() <= k:
        return sorted(map(list, points.select(*_log_features()).collect()), key=sum)
    vectors = points.withColumn("features", array_to_vector(F.array(*_log_features())))
    estimators = [
        KMeans(k=k, initSteps=k, weightCol="count", seed=seed, tol=0.01)
        for seed in range(restarts)
    ]
    models = run_concurrently(
        visitors.sparkSession,
        *(partial(estimator.fit, vectors) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return _reseed_empty_clusters(
        points,
        sorted((centre.tolist() for centre in best_model.clusterCenters()), key=sum),
        k,
    )


def summarize_segments(segmented_visitors: DataFrame) -> DataFrame:
    """Compute each segment's size and centre, the mean of ln(1 + count) for each activity column."""
    means = (
        F.avg(x).alias(f"log_{metric}")
        for metric, x in zip(ACTIVITY_COLUMNS, _log_features(), strict=True)
    )
    return segmented_visitors.groupBy("segment").agg(
        F.count("*").alias("n_visitors"), *means
    )
