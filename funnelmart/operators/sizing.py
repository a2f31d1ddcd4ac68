"""Partition sizing based on row counts.

A session uses one shuffle partition count for all tables and coalesces partitions by compressed size.
Narrow rows take many times that space in a sort or a hash table, so such tasks grow until they spill.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000

_MIN_ROWS_PER_TASK = 5_000
_SKEW_CHECK_BUCKETS = 256


def estimate_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for ``ROWS_PER_TASK`` rows each, with at least one per core unless the input is tiny."""
    min_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / _MIN_ROWS_PER_TASK)
    )
    return max(math.ceil(n_rows / ROWS_PER_TASK), min_parallelism, 1)


def _reduce_if_skewed(
    rows: DataFrame, keys: Sequence[str], reduced: DataFrame
) -> tuple[DataFrame, int]:
    """Return ``reduced`` if a hot key could overload a task, otherwise ``rows``, along with the task count.

    Skew is detected by counting rows per key hash bucket. Using ``reduced`` costs a second shuffle.
    """
    bucket_counts = [
        n
        for _, n in rows.groupBy(F.pmod(F.xxhash64(*keys), _SKEW_CHECK_BUCKETS))
        .count()
        .collect()
    ]
    is_skewed = (
        max(bucket_counts, default=0)
        > sum(bucket_counts) / _SKEW_CHECK_BUCKETS + ROWS_PER_TASK
    )
    return reduced if is_skewed else rows, estimate_num_tasks(
        rows.sparkSession, sum(bucket_counts)
    )


def repartition_by_key_range(
    rows: DataFrame, keys: Sequence[str], copies: str
) -> DataFrame:
    """Range-partition by ``keys``, adding a ``copies`` column with the number of input rows each row represents.

    Duplicate rows are pre-aggregated only if a hot key could overload a task.
    """
    prepared, n_tasks = _reduce_if_skewed(
        rows, keys, rows.groupBy(*rows.columns).agg(F.count("*").alias(copies))
    )
    partitioned = prepared.repartitionByRange(n_tasks, *keys)
    return (
        partitioned.withColumn(copies, F.lit(1).cast("long"))
        if prepared is rows
        else partitioned
    )


def group_by_near_unique_keys(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by nearly unique ``keys``. Use only with aggregates that are unaffected by duplicate rows.

    A plain ``groupBy`` would fill one hash table with a whole input split and another with a whole shuffle partition.
    """
    prepared, n_tasks = _reduce_if_skewed(rows, keys, rows.distinct())
    return prepared.repartition(n_tasks, *keys).groupBy(*keys)
