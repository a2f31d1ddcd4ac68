"""Tests for raw column profiling. All test data is synthetic."""

import re

from funnelmart.plans import monitoring
from funnelmart.runtime import create_small_df
from tests.golden import FIRST
from tests.support import assert_rows_equal, get_physical_plan


def test_distinct_counts_are_aggregated_separately_per_column(spark):
    rows = [(1, "é ", FIRST), (1, "", FIRST), (None, None, FIRST)]
    df = create_small_df(spark, rows, "count BIGINT, value STRING, ingestion_date DATE")
    profile_df = monitoring.profile_columns({"t": df})
    assert_rows_equal(
        profile_df,
        [("t", FIRST, "count", 3, 1, 0, 1, None), ("t", FIRST, "value", 3, 1, 1, 2, 2)],
    )
    grouping_keys = re.findall(
        r"Aggregate\(keys=\[(.*?)\]", get_physical_plan(profile_df)
    )
    assert max(len(keys.split(",")) for keys in grouping_keys) == 2
