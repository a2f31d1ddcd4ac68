"""Top-k rows, running totals and medians, computed without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelmart.operators.joins import join_skewed
from funnelmart.runtime import create_lookup_df, materialize
from funnelmart.schemas import BIGINT, INT, columns

_MEDIAN_BUCKETS_PER_LOG_UNIT = 256


def top_per_key(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies this limit before the shuffle, so each task sends at most ``k`` rows of a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= k
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``. Null keys are treated as equal."""
    return top_per_key(rows, keys, order, 1, "_position").drop("_position")


def running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: Column,
    sums: Mapping[str, Column],
    buckets_per_group: int = 0,
) -> DataFrame:
    """Add running ``sums`` per non-null key, over all rows up to and including the current ``order`` value.

    ``bucket`` must be non-decreasing in ``order``. Rows are summed within their bucket, and only the bucket
    totals are combined per key, so the buckets determine how finely a hot key is split.
    For very many buckets, set ``buckets_per_group`` to sum their totals in a second level of groups.
    """
    bucketed = rows.withColumn("_band", bucket)
    totals = bucketed.groupBy(*keys, "_band").agg(
        *(F.sum(expr).alias(name) for name, expr in sums.items())
    )
    if buckets_per_group:
        subtotal_cols = {name: F.col(f"_own_{name}") for name in sums}
        subtotals = totals.toDF(*keys, "_fine", *(f"_own_{name}" for name in sums))
        cumulative = running_sums(
            subtotals,
            keys,
            "_fine",
            F.floor(F.col("_fine") / buckets_per_group),
            subtotal_cols,
        )
        offset_cols = (
            (F.col(name) - expr).alias(name) for name, expr in subtotal_cols.items()
        )
        offsets = cumulative.select(*keys, F.col("_fine").alias("_band"), *offset_cols)
    else:
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy("_band")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = totals.withColumns(
            {
                name: F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
                for name in sums
            }
        )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(order)
    return (
        bucketed.join(offsets, [*keys, "_band"])
        .withColumns(
            {
                name: F.col(name) + F.sum(expr).over(bucket_window)
                for name, expr in sums.items()
            }
        )
        .drop("_band")
    )


def global_running_sums(
    rows: DataFrame, order: Sequence[Column], sums: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add running integer ``sums`` over the whole table in a strict ``order``; also return the grand totals.

    The table is range-partitioned evenly, and one subtotal per partition is collected. Range
    bounds come from a sample, so the partitioned table is materialized before it is used twice.
    """
    partitioned = rows.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized = materialize(partitioned, "ranges")
    subtotals = materialized.groupBy("_range").agg(
        *(F.sum(expr).alias(name) for name, expr in sums.items())
    )
    totals = dict.fromkeys(sums, 0)
    offset_rows = []
    for subtotal in sorted(subtotals.collect()):
        offset_rows.append((subtotal["_range"], *totals.values()))
        totals = {name: total + subtotal[name] for name, total in totals.items()}
    offsets = create_lookup_df(
        rows.sparkSession,
        offset_rows,
        columns(_range=INT, **dict.fromkeys(sums, BIGINT)),
    )
    partition_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        name: F.col(name) + F.sum(expr).over(partition_window)
        for name, expr in sums.items()
    }
    return (
        materialized.join(offsets, "_range").withColumns(running_cols).drop("_range"),
        totals,
    )


def exact_median(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the count ``n`` and exact ``median`` of the non-null values for each non-null key.

    Spark's built-in ``median`` holds all of a group's distinct values in one task's memory. This
    function ranks values within narrow logarithmic buckets instead.
    """
    value = F.col(value_col).cast("double")
    histogram = (
        rows.filter(value.isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    bucket = F.floor(
        F.signum(value) * F.log1p(F.abs(value)) * _MEDIAN_BUCKETS_PER_LOG_UNIT
    )
    ranked = running_sums(
        histogram, keys, value_col, bucket, {"_upto": F.col("_copies")}
    )
    group_sizes = histogram.groupBy(*keys).agg(F.sum("_copies").alias("n"))
    is_middle_value = F.col("n").between(
        (F.col("_upto") - F.col("_copies")) * 2, F.col("_upto") * 2
    )
    return (
        join_skewed(ranked, group_sizes, keys)
        .filter(is_middle_value)
        .groupBy(*keys, "n")
        .agg(F.avg(value).alias("median"))
    )
