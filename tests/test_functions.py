from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from funnelmart.functions import shop, times, values
from funnelmart.runtime import create_small_df
from tests.support import collect_tuples


def evaluate_expression(spark, cases, data_type, expression):
    """Evaluate ``expression`` with each case as column ``x`` and return a dict of input to result."""
    return dict(
        collect_tuples(
            create_small_df(
                spark, [(case,) for case in cases], f"x {data_type}"
            ).select("x", expression)
        )
    )


def test_epoch_conversion_uses_utc_and_truncates_toward_zero(spark):
    cases = {
        1433203199999: datetime(2015, 6, 1, 23, 59, 59),
        1433203200000: datetime(2015, 6, 2),
        -999: datetime(1970, 1, 1),
        -1999: datetime(1969, 12, 31, 23, 59, 59),
        253402300799999: datetime(9999, 12, 31, 23, 59, 59),
        253402300800000: None,
        -62135596800999: datetime(1, 1, 1),
        -(2**63): None,
        None: None,
    }
    assert (
        evaluate_expression(spark, cases, "BIGINT", times.epoch_ms_to_timestamp("x"))
        == cases
    )
    assert evaluate_expression(spark, cases, "BIGINT", times.epoch_ms_to_date("x")) == {
        k: v and v.date() for k, v in cases.items()
    }


def test_time_buckets_have_equal_width_before_and_after_epoch(spark):
    cases = [-(2**63), -11, -10, -1, 0, 9, 10, 2**63 - 1]
    assert evaluate_expression(spark, cases, "BIGINT", times.time_bucket("x", 10)) == {
        ms: ms // 10 for ms in cases
    }


def test_calendar_parts_use_iso_week_and_calendar_year(spark):
    dates_df = create_small_df(
        spark, [(date(2016, 1, 1),), (date(2014, 12, 29),)], "x DATE"
    )
    calendar_df = dates_df.withColumns(
        times.calendar_parts("x") | times.calendar_names("x")
    ).drop("x")
    assert collect_tuples(calendar_df) == [
        (2016, 1, 1, 53, 1, "Jan", "Fri"),
        (2014, 4, 12, 1, 29, "Dec", "Mon"),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_id_accepts_only_digits_with_optional_sign_and_spaces(
    spark, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = {
        " 12 ": 12,
        "+007": 7,
        "0" * 30 + "1": 1,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    cases |= dict.fromkeys(
        [None, "", " ", "1.5", "1e3", "12x", "\t1", "1\n", "- 1", "١٢", str(2**63)]
    )
    assert evaluate_expression(spark, cases, "STRING", values.parse_id("x")) == cases


def test_parse_price_returns_decimal_or_null(spark):
    cases = {
        "19.99": Decimal("19.99"),
        "5": Decimal(5),
        "9999999999.9": Decimal("9999999999.9"),
    }
    cases |= dict.fromkeys(["5.", ".5", "1.234", " 5", "-5", "9" * 11, "5\n"])
    assert evaluate_expression(spark, cases, "STRING", values.parse_price("x")) == cases


@pytest.mark.parametrize(
    ("selected", "exact", "matched"),
    [
        (["1"], False, {"1", "21", "1.5"}),
        (["1"], True, {"1"}),
        ([".", "7"], False, {"1.5", "7"}),
        ([], False, set()),
        (None, True, {"1", "21", "1.5", "7"}),
    ],
)
def test_selection_uses_literal_substring_or_exact_match(
    spark, selected, exact, matched
):
    results = evaluate_expression(
        spark,
        ["1", "21", "1.5", "7"],
        "STRING",
        values.matches_selection("x", selected, exact),
    )
    assert {label for label, is_match in results.items() if is_match} == matched


def test_isin_null_safe_treats_null_as_value(spark):
    assert evaluate_expression(
        spark, [1, 2, None], "INT", values.isin_null_safe("x", {1, None})
    ) == {1: True, 2: False, None: True}
    assert evaluate_expression(
        spark, [1, None], "INT", values.isin_null_safe("x", set())
    ) == {1: False, None: False}


def test_safe_ratio_returns_zero_for_zero_denominator_and_is_not_capped(spark):
    assert evaluate_expression(
        spark, [0, 2], "INT", values.safe_ratio(F.lit(3), "x", scale=100)
    ) == {0: 0.0, 2: 150.0}


def test_event_key_skips_nulls(spark):
    rows = [(1433116800000, "u1", 10, None), (1, None, 5, ""), (1, "5", None, None)]
    df = create_small_df(
        spark, rows, "ms BIGINT, visitor STRING, item BIGINT, txn STRING"
    )
    known_key, null_visitor_key, null_item_key = collect_tuples(
        df.select(shop.event_key(*df.columns))
    )
    assert known_key == ("da4fc0423aad80d45589db01f6efa503",)
    assert null_visitor_key == null_item_key
