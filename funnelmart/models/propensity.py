"""Predict, at add-to-cart time, whether the item will be purchased within a day."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmart.functions.shop import (
    ADD_TO_CART,
    TRANSACTION,
    SESSION_GAP_MS,
    is_event_type,
)
from funnelmart.functions.times import time_bucket
from funnelmart.functions.values import all_not_null
from funnelmart.operators.joins import union_all
from funnelmart.operators.ranking import running_sums
from funnelmart.operators.timeline import SHORT_SLICE_MS, SHORT_SLICES_PER_LONG
from funnelmart.plans.conversion import VISITOR_ITEM_KEY, cart_outcomes
from funnelmart.runtime import materialize

CART_KEY = [*VISITOR_ITEM_KEY, "cart_ms"]
_COUNT_COLUMNS = ("events", "carts", "sales")


def _cumulative_counts_at_lags(
    events: DataFrame, key: str, lags_ms: dict[str, int]
) -> DataFrame:
    """Compute cumulative event, cart add and sale counts per ``key``, as of each lag before each cart add."""
    event_flags = events.select(
        key,
        F.col("event_ms").alias("at_ms"),
        F.lit(1).alias("is_events"),
        is_event_type(ADD_TO_CART).cast("int").alias("is_carts"),
        is_event_type(TRANSACTION).cast("int").alias("is_sales"),
    )
    carts = events.filter(is_event_type(ADD_TO_CART)).select(
        *VISITOR_ITEM_KEY, F.col("event_ms").alias("cart_ms")
    )
    as_of_rows = carts.withColumn(
        "lag", F.explode(F.lit(list(lags_ms.values())))
    ).withColumn("at_ms", F.col("cart_ms") - F.col("lag"))
    increments = {
        metric: F.coalesce(f"is_{metric}", F.lit(0)) for metric in _COUNT_COLUMNS
    }
    bucket = time_bucket("at_ms", SHORT_SLICE_MS)
    totals = running_sums(
        union_all([event_flags, as_of_rows]),
        [key],
        "at_ms",
        bucket,
        increments,
        SHORT_SLICES_PER_LONG,
    )
    return (
        totals.filter(F.col("lag").isNotNull())
        .groupBy(*CART_KEY)
        .agg(
            *(
                F.max(F.when(F.col("lag") == lag, F.col(metric))).alias(
                    f"{prefix}_{metric}"
                )
                for prefix, lag in lags_ms.items()
                for metric in _COUNT_COLUMNS
            )
        )
    )


def _feature_columns() -> dict[str, Column]:
    recent_counts = {
        metric: F.col(f"visitor_{metric}") - F.col(f"earlier_{metric}")
        for metric in _COUNT_COLUMNS
    }
    return {
        **{
            f"recent_{metric}": F.log1p(recent_counts[metric])
            for metric in _COUNT_COLUMNS
        },
        **{f"past_{metric}": F.log1p(f"earlier_{metric}") for metric in _COUNT_COLUMNS},
        "visitor_buy_rate": F.least(
            (F.col("earlier_sales") + 1) / (F.col("earlier_carts") + 2), F.lit(1.0)
        ),
        "item_buy_rate": F.least(
            (F.col("item_sales") + 5) / (F.col("item_carts") + 10), F.lit(1.0)
        ),
        "item_demand": F.log1p("item_carts"),
    }


def build_cart_examples(events: DataFrame) -> DataFrame:
    """Build one example per distinct cart add, with the ``bought`` label and point-in-time correct features.

    The features cover the visitor's last 30 minutes, the visitor's earlier history, and the item.
    """
    columns = [*VISITOR_ITEM_KEY, "event_ms", "event_date", "event_type"]
    valid_events = materialize(
        events.filter(all_not_null(*VISITOR_ITEM_KEY, "event_ms"))
        .select(*columns)
        .distinct(),
        "known-events",
    )
    visitor_counts = _cumulative_counts_at_lags(
        valid_events, "visitor_id", {"visitor": 0, "earlier": SESSION_GAP_MS}
    )
    item_counts = _cumulative_counts_at_lags(
        valid_events.filter(F.col("event_type").isin(ADD_TO_CART, TRANSACTION)),
        "item_id",
        {"item": 0},
    )
    return (
        cart_outcomes(valid_events)
        .join(visitor_counts, CART_KEY)
        .join(item_counts, CART_KEY)
        .select(
            *CART_KEY,
            F.col("sale_ms").isNotNull().alias("bought"),
            *(v.alias(k) for k, v in _feature_columns().items()),
        )
    )


def train(examples: DataFrame, folder: str) -> None:
    """Fit a logistic regression and save it to a new ``folder``.

    One synthetic example per class, with all features zero, acts as a prior. This keeps the fit
    well-defined when the training set is empty or has a single class.
    """
    feature_cols = list(_feature_columns())
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias("bought")
    )
    labelled = (
        union_all([examples, prior])
        .fillna(0.0, feature_cols)
        .withColumn("label", F.col("bought").cast("double"))
    )
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(regParam=0.001, tol=1e-5),
    ]
    Pipeline(stages=stages).fit(labelled).save(folder)


def score(examples: DataFrame, folder: str) -> DataFrame:
    """Predict each example's purchase ``probability`` with the model saved in ``folder``."""
    predictions = PipelineModel.load(folder).transform(examples)
    return predictions.select(
        *CART_KEY, "bought", vector_to_array("probability")[1].alias("probability")
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row of ranking (``roc_auc``) and calibration (mean probability vs. purchase rate) metrics."""
    labelled = predictions.withColumn("label", F.col("bought").cast("double"))
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
    return labelled.agg(
        F.count("*").alias("cart_adds"),
        F.lit(roc_auc).alias("roc_auc"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("share_bought"),
        F.avg((F.col("probability") - F.col("label")) ** 2).alias("brier_score"),
    )
