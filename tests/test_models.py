"""Tests for model invariants on edge-case data and accuracy on held-out sample data."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from funnelmart.models import categorizer, forecast, propensity, segments
from funnelmart.queries.shop import Shop
from funnelmart.runtime import create_small_df
from tests.support import assert_rows_equal, collect_tuples


def test_cart_features_do_not_leak_future_events(spark, awkward_extract):
    events = Shop(spark, awkward_extract).event_rows
    all_features_df = propensity.build_cart_examples(events).drop("bought")
    cart_times = sorted(row.cart_ms for row in all_features_df.collect())
    cutoff_ms = cart_times[len(cart_times) // 2]
    as_of_features_df = propensity.build_cart_examples(
        events.filter(F.col("event_ms") <= cutoff_ms)
    ).drop("bought")
    assert_rows_equal(
        as_of_features_df, all_features_df.filter(F.col("cart_ms") <= cutoff_ms)
    )


@pytest.mark.parametrize("n_behaviours", [1, 3, 5, 6])
def test_segment_count_matches_distinct_behaviours_up_to_limit(spark, n_behaviours):
    rows = [(1, 0, 0, 1)] * 5000 + [(1000 + n, 0, 0, 1) for n in range(1, n_behaviours)]
    activity_df = create_small_df(
        spark,
        rows,
        ", ".join(f"{column} BIGINT" for column in segments.ACTIVITY_COLUMNS),
    )
    segments_df = activity_df.select(
        segments.assign_segment(segments.fit_centres(activity_df))
    ).distinct()
    assert_rows_equal(
        segments_df, [(segment,) for segment in range(min(5, n_behaviours))]
    )


def test_saved_categorizer_ignores_case_and_handles_unknown_words(spark, tmp_path):
    train_rows = [(1, "red shoe", 7), (2, "blue shoe", 7), (3, "Große Tasse", 8)]
    train_df = create_small_df(
        spark, train_rows, "item_id INT, title STRING, category_id INT"
    )
    categorizer.Categorizer.train(train_df, str(tmp_path))
    test_df = create_small_df(
        spark,
        enumerate(["GROSSE", "große", "Shoe!", "unheard of", "?"]),
        "item_id INT, title STRING",
    )
    predicted = categorizer.Categorizer.load(spark, str(tmp_path)).predict(test_df)
    assert_rows_equal(predicted.drop("title"), enumerate([8, 8, 7, 7, 7]))


def test_categorizer_uses_words_shared_by_many_categories(spark, tmp_path):
    train_rows = [("shoe", category) for category in [*range(1, 10), 4]] + [
        ("mug", 20)
    ] * 3
    train_df = create_small_df(spark, train_rows, "title STRING, category_id INT")
    predicted = categorizer.Categorizer.train(
        train_df, str(tmp_path), own_share=0.9
    ).predict(train_df)
    assert_rows_equal(
        predicted.drop("category_id").distinct(), [("shoe", 4), ("mug", 20)]
    )


def test_forecast_uses_full_history():
    constant_series = [1000] * 200
    assert forecast.extrapolate_daily_series(
        [1040, *constant_series[1:]], 14
    ) != pytest.approx(forecast.extrapolate_daily_series(constant_series, 14), rel=1e-6)
    assert min(forecast.extrapolate_daily_series([1000] * 30 + [0] * 110, 14)) > 10


def test_forecast_captures_seasonality_and_trend_despite_outliers():
    true_series = [
        (1000 + 20 * (day // 7)) * (5 if day % 7 > 4 else 10) for day in range(94)
    ]
    observed = true_series[3:80]
    observed[40], observed[-2] = 0, 5 * observed[-2]
    assert forecast.extrapolate_daily_series(observed, 14) == pytest.approx(
        true_series[80:], rel=0.03
    )


@pytest.mark.parametrize(
    "totals", [[], [3], [0] * 30, [9] + [0] * 40, list(range(400, 0, -10))]
)
def test_forecast_from_sparse_history_is_finite_and_non_negative(totals):
    predicted = forecast.extrapolate_daily_series(totals, 14)
    assert len(predicted) == 14
    assert all(0 <= value < math.inf for value in predicted)
