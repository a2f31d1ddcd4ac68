"""Reconcile every staging table and mart against values recomputed from the raw layer.

Load-time checks only compare counts. An audit also detects stale or incorrect rows, for example
when a raw batch was replaced but not restaged.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmart.functions.shop import event_key
from funnelmart.functions.times import epoch_ms_to_date, epoch_ms_to_timestamp
from funnelmart.jobs.rules import LENIENT_OPTIONS, Rules
from funnelmart.operators.sizing import estimate_num_tasks
from funnelmart.plans import marts, staging
from funnelmart.runtime import Scratch, run_concurrently, create_small_df
from funnelmart.schemas import (
    AUDIT_FINDINGS,
    DIM_DATE,
    DIM_ITEM,
    FACT_DAILY_EVENTS,
    FACT_ITEM_DAILY,
    MART_TABLES,
    RAW_CATEGORY_TREE,
    RAW_EVENTS,
    RAW_ITEM_PROPERTIES,
    STG_CATEGORY_TREE,
    STG_EVENTS,
    STG_ITEM_PROPERTIES,
    TableSpec,
)
from funnelmart.sources.warehouse import Warehouse

_SUMMARY_SCHEMA = (
    "table_name STRING, stored_rows BIGINT, expected_rows BIGINT, missing_rows BIGINT, surplus_rows BIGINT, "
    "passed BOOLEAN"
)


def diff_rows(
    stored_df: DataFrame,
    expected_df: DataFrame,
    derived_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each mismatched ``row`` as JSON, with its ``missing`` or ``surplus`` count in ``n_rows``. Comparison is null-safe.

    ``derived_cols`` maps columns to expressions over the other columns. Their values are shuffled only where they differ from the expression.
    """
    column_names, count_diff, derived_cols = (
        stored_df.columns,
        F.col("_excess"),
        derived_cols or {},
    )
    encoded_cols = {
        name: F.when(~F.col(name).eqNullSafe(expr), F.array(name))
        for name, expr in derived_cols.items()
    }
    decoded_cols = {
        name: F.when(F.col(name).isNull(), expr).otherwise(F.col(name)[0])
        for name, expr in derived_cols.items()
    }
    signed_df = (
        stored_df.withColumn("_sign", F.lit(1))
        .union(expected_df.select(*column_names, F.lit(-1)))
        .withColumns(encoded_cols)
    )
    repartitioned_df = signed_df.repartition(
        estimate_num_tasks(stored_df.sparkSession, signed_df.count()), *column_names
    )
    mismatched_df = (
        repartitioned_df.groupBy(*column_names)
        .agg(F.sum("_sign").alias("_excess"))
        .filter(count_diff != 0)
    )
    return mismatched_df.withColumns(decoded_cols).select(
        F.when(count_diff > 0, "surplus").otherwise("missing").alias("finding"),
        F.abs(count_diff).alias("n_rows"),
        F.to_json(F.struct(*column_names), {"ignoreNullFields": "false"}).alias("row"),
    )


def _derived_columns(spec: TableSpec) -> dict[str, Column]:
    if spec is STG_EVENTS:
        return {
            "event_id": event_key(
                "event_ms", "visitor_id", "item_id", "transaction_id"
            ),
            "event_ts": epoch_ms_to_timestamp("event_ms"),
            "event_date": epoch_ms_to_date("event_ms"),
        }
    return (
        {"property_ts": epoch_ms_to_timestamp("source_timestamp")}
        if spec is STG_ITEM_PROPERTIES
        else {}
    )


def _build_expected_tables(
    warehouse: Warehouse, rules: Rules, scratch: Scratch
) -> dict[TableSpec, DataFrame]:
    staged_df = staging.select_staged_events(
        scratch.save(staging.rank_raw_events(warehouse[RAW_EVENTS].read()))
    )
    properties_df = scratch.save(
        staging.build_staged_properties(
            warehouse[RAW_ITEM_PROPERTIES].read(), rules.property_policy
        )
    )
    tree_df = staging.build_staged_tree(warehouse[RAW_CATEGORY_TREE].read())
    events_df = staging.filter_countable(staged_df)
    return {
        STG_EVENTS: staged_df,
        STG_ITEM_PROPERTIES: properties_df,
        STG_CATEGORY_TREE: tree_df,
        DIM_DATE: marts.dim_date(events_df.withColumnRenamed("event_date", "date_key")),
        DIM_ITEM: marts.dim_item(properties_df, tree_df),
        FACT_DAILY_EVENTS: marts.fact_daily_events(events_df),
        FACT_ITEM_DAILY: marts.fact_item_daily(events_df),
    }


def audit(warehouse: Warehouse, rules: Rules = LENIENT_OPTIONS) -> DataFrame:
    """Write all mismatches to ``ops.audit_findings`` and return one summary row per table. No other table is modified.

    Historical rows whose raw data was replaced by a full load are reported as surplus.
    """
    findings_table = warehouse[AUDIT_FINDINGS]

    def reconcile_table(spec: TableSpec, expected_df: DataFrame) -> tuple:
        stored_df = warehouse[spec].read()
        partition_filter = {"table_name": [spec.label]}
        expected_df = scratch.save(expected_df) if spec in MART_TABLES else expected_df
        findings_df = diff_rows(stored_df, expected_df, _derived_columns(spec))
        findings_table.replace(
            findings_df.withColumn("table_name", F.lit(spec.label)), **partition_filter
        )
        finding_counts = dict(
            findings_table.read(**partition_filter)
            .groupBy("finding")
            .sum("n_rows")
            .collect()
        )
        n_stored = stored_df.count()
        n_missing = finding_counts.get("missing", 0)
        n_surplus = finding_counts.get("surplus", 0)
        return (
            spec.label,
            n_stored,
            n_stored - n_surplus + n_missing,
            n_missing,
            n_surplus,
            not finding_counts,
        )

    with Scratch(warehouse.spark, "audit") as scratch:
        expected_tables = _build_expected_tables(warehouse, rules, scratch)
        summary_rows = run_concurrently(
            warehouse.spark,
            *(partial(reconcile_table, *entry) for entry in expected_tables.items())
        )
    return create_small_df(warehouse.spark, summary_rows, _SUMMARY_SCHEMA)
