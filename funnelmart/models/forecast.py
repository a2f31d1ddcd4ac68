"""Top-down forecasting of daily views per parent category.

Most categories have too little traffic to estimate weekly seasonality or a trend. The shop-wide total
is therefore forecast with a recency-weighted robust regression over its full history, and then
allocated to categories by their recent share of views.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmart.functions.values import safe_ratio
from funnelmart.plans.marts import with_parent_label

FIT_HALF_LIFE_DAYS = 56
SHARE_HALF_LIFE_DAYS = 28

# Huber threshold on log-scale residuals, which caps the influence of outlier days.
_SPIKE_THRESHOLD = 0.05
_REFITS = 20


def daily_views(item_daily: DataFrame, items: DataFrame) -> DataFrame:
    """Sum ``views`` by ``parent_category`` and ``date_key``, omitting days without views."""
    item_views = with_parent_label(item_daily.filter(F.col("views") > 0), items)
    return item_views.groupBy("parent_category", "date_key").agg(
        F.sum("views").alias("views")
    )


def extrapolate_daily_series(totals: list[int], horizon: int) -> list[float]:
    """Forecast a daily series from its level, weekday effects and trend, fitted with Huber loss on a log scale.

    Days with zero views are treated as outages and excluded from the fit. The forecast is scaled down
    only if such gaps are typical, or according to the length of an ongoing outage.
    """
    series = np.array(totals, float)
    steps = np.arange(horizon)
    weights = 0.5 ** (np.arange(len(series))[::-1] / FIT_HALF_LIFE_DAYS)
    active_idx = np.flatnonzero(series)
    if len(active_idx) < 14:
        return [float(np.average(series, weights=weights)) if totals else 0.0] * horizon

    design = np.column_stack(
        [
            np.ones(len(active_idx)),
            (active_idx - active_idx[-1]) / 365,
            np.eye(7)[active_idx % 7],
        ]
    )
    log_views = np.log(series[active_idx])
    recency = 0.5 ** ((active_idx[-1] - active_idx) / FIT_HALF_LIFE_DAYS)
    fit_weights = recency
    ridge_penalty = np.diag([0.0] + [0.01] * 8)
    for _ in range(_REFITS):
        coefs = np.linalg.solve(
            (design.T * fit_weights) @ design + ridge_penalty,
            (design.T * fit_weights) @ log_views,
        )
        fit_weights = (
            recency
            * _SPIKE_THRESHOLD
            / np.maximum(np.abs(log_views - design @ coefs), _SPIKE_THRESHOLD)
        )
    level = coefs[0]
    trend = coefs[1]
    weekday_effects = coefs[2:]
    forecast = np.exp(
        level + trend * (steps + 1) / 365 + weekday_effects[(len(series) + steps) % 7]
    )
    return (
        forecast / np.median(np.diff(active_idx)) * weights[active_idx[-1]]
    ).tolist()


def forecast_category_views(
    views: DataFrame, start_date: date, horizon: int = 14
) -> DataFrame:
    """Forecast ``predicted_views`` for ``horizon`` days from ``start_date``, for each category with earlier views."""
    age = F.datediff(F.lit(start_date), "date_key")
    history = views.filter(age > 0)
    by_age = dict(history.groupBy(age).agg(F.sum("views")).collect())
    totals = extrapolate_daily_series(
        [by_age.get(n, 0) for n in range(max(by_age, default=0), 0, -1)], horizon
    )

    weights = history.groupBy("parent_category").agg(
        F.sum(F.col("views") * F.pow(0.5, age / SHARE_HALF_LIFE_DAYS)).alias("weight")
    )
    shares = weights.withColumn(
        "share", safe_ratio("weight", weights.agg(F.sum("weight")).scalar())
    )
    return shares.select(
        "*", F.posexplode(F.lit(totals)).alias("ahead", "total")
    ).select(
        "parent_category",
        F.date_add(F.lit(start_date), F.col("ahead")).alias("date_key"),
        (F.col("share") * F.col("total")).alias("predicted_views"),
    )


def evaluate(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute the weighted absolute percentage error (WAPE) at category level and for the daily totals."""
    joined = predictions.join(actuals, ["parent_category", "date_key"], "left").fillna(
        0, "views"
    )
    error = F.col("predicted_views") - F.col("views")
    daily_errors = joined.groupBy("date_key").agg(
        F.sum("views").alias("actual"),
        F.sum(F.abs(error)).alias("gross"),
        F.abs(F.sum(error)).alias("net"),
    )
    return daily_errors.agg(
        F.sum("actual").alias("actual_views"),
        F.try_divide(F.sum("gross"), F.sum("actual")).alias("category_error"),
        F.try_divide(F.sum("net"), F.sum("actual")).alias("total_error"),
    )
