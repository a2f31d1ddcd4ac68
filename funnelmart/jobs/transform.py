"""Transform raw batches into staging tables and marts.

Each step accepts any number of batches and produces the same tables as processing them one at a time.
Event processing is incremental: its cost depends on the affected days, not on the size of the history.
"""

from collections.abc import Collection
from dataclasses import astuple, dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmart.errors import DataQualityError
from funnelmart.functions.shop import CATEGORY_PROPERTY
from funnelmart.functions.times import epoch_ms_to_date, is_on_dates
from funnelmart.jobs.ledger import get_last_full_load_date
from funnelmart.jobs.rules import LENIENT_OPTIONS, Rules
from funnelmart.operators.joins import KeyHashes, union_all
from funnelmart.plans import checks, marts, staging
from funnelmart.runtime import (
    Scratch,
    cached,
    materialized,
    get_partition_values,
    run_concurrently,
    create_small_df,
)
from funnelmart.schemas import (
    CHECK_RESULTS,
    DIM_DATE,
    DIM_ITEM,
    FACT_DAILY_EVENTS,
    FACT_ITEM_DAILY,
    RAW_CATEGORY_TREE,
    RAW_EVENTS,
    RAW_ITEM_PROPERTIES,
    REJECTED_CATEGORIES,
    REJECTED_EVENTS,
    REJECTED_PROPERTIES,
    STG_CATEGORY_TREE,
    STG_EVENTS,
    STG_ITEM_PROPERTIES,
    REJECTED_CATEGORY_VALUES,
    STALE_EVENT_DATES,
    TableSpec,
)
from funnelmart.sources.warehouse import Warehouse

Days = set[date | None]

FACT_BUILDERS = {
    FACT_DAILY_EVENTS: partial(marts.fact_daily_events, apart=True),
    FACT_ITEM_DAILY: marts.fact_item_daily,
}


@dataclass(frozen=True)
class CheckResult:
    """Result of one data quality check on one batch."""

    ingestion_date: date
    check_name: str
    observed: int = 0
    expected: int = 0
    passed: bool = True


def _require_empty(df: DataFrame, message: str) -> None:
    if first_row := df.head():
        raise DataQualityError(f"{message}, such as {first_row.asDict()}")


def _require_valid_events(incoming_df: DataFrame, existing_df: DataFrame) -> None:
    event_ids_df = checks.event_ids_per_batch(incoming_df).union(
        existing_df.select("event_id")
    )
    _require_empty(
        event_ids_df.groupBy("event_id").count().filter(F.col("count") > 1),
        "an event id is repeated",
    )
    _require_empty(
        staging.find_uncountable_events(incoming_df),
        "an event lacks its time, type or item",
    )


def get_processed_batches(warehouse: Warehouse) -> set[date]:
    """Return the batches whose events went through staging. An all-duplicate batch appears only in quarantine."""
    return warehouse[STG_EVENTS].dates("ingestion_date") | warehouse[
        REJECTED_EVENTS
    ].dates("ingestion_date")


def read_event_history(warehouse: Warehouse, **filters: Collection[date]) -> DataFrame:
    """Read all ingested events, including duplicates, in the raw schema.

    Batches whose raw rows were overwritten by a full load are reconstructed from staging and quarantine.
    """
    raw_df = warehouse[RAW_EVENTS].read(**filters)
    cutoff = get_last_full_load_date(warehouse, [RAW_EVENTS])
    superseded = {
        batch
        for batch in filters.get("ingestion_date", get_processed_batches(warehouse))
        if batch < cutoff
    }
    if not superseded:
        return raw_df
    duplicates_df = (
        warehouse[REJECTED_EVENTS]
        .read(ingestion_date=superseded)
        .filter(F.col("reason").startswith("repeat"))
    )
    staged_df = staging.to_raw_events(
        warehouse[STG_EVENTS].read(ingestion_date=superseded)
    )
    return union_all(
        [
            raw_df.filter(F.col("ingestion_date") >= cutoff),
            staged_df,
            duplicates_df.drop("reason"),
        ]
    )


def count_rows_by_day(raw_events: DataFrame) -> dict[date | None, int]:
    """Count rows per event date. The result is safe to collect because it has only one row per day."""
    return dict(raw_events.groupBy(epoch_ms_to_date("timestamp")).count().collect())


def _record_stale_days(
    warehouse: Warehouse, batches: Collection[date], days: Days
) -> Days:
    """Record the batches' staged event dates if any fall outside ``days``, and return their recorded dates.

    The dates are persisted before restaging so that they survive a crash.
    """
    stale_table = warehouse[STALE_EVENT_DATES]
    staged_table = warehouse[STG_EVENTS]
    if staged_table.days(ingestion_date=batches) - days:
        dates_df = staged_table.read(ingestion_date=batches).select(
            *STALE_EVENT_DATES.schema.names
        )
        stale_table.replace(
            stale_table.read(ingestion_date=batches).union(dates_df).distinct(),
            ingestion_date=batches,
        )
    if not stale_table.folders(ingestion_date=batches):
        return set()
    return get_partition_values(stale_table.read(ingestion_date=batches), "event_date")


def stage_events(
    warehouse: Warehouse,
    batches: Collection[date],
    rules: Rules = LENIENT_OPTIONS,
    upcoming: Collection[date] = (),
) -> Days:
    """Overwrite ``batches`` in the staged and rejected event tables, and return the days that may have changed.

    Deduplication keeps each event in the earliest batch that contains it. Duplicates share an event date,
    so only the days of the old and new rows are read. Events on those days in later, already staged batches
    are deduplicated again, unless those batches are in ``upcoming`` and will be restaged anyway.
    """
    if not batches:
        return set()
    raw = warehouse[RAW_EVENTS]
    staged = warehouse[STG_EVENTS]
    rejected = warehouse[REJECTED_EVENTS]
    first_batch = min(batches)
    other_batches = get_processed_batches(warehouse) - set(batches) - set(upcoming)
    later_batches = {batch for batch in other_batches if batch > first_batch}
    if missing_raw := set(staged.batches(ingestion_date=later_batches)) - set(
        raw.batches(ingestion_date=later_batches)
    ):
        raise ValueError(
            f"{first_batch} lies before the staged batch {max(missing_raw)}, whose raw rows were replaced"
        )

    events_df = raw.read(ingestion_date=batches)
    row_counts = count_rows_by_day(events_df)
    days = set(row_counts) | _record_stale_days(warehouse, batches, set(row_counts))
    if rules.strict:
        _require_valid_events(
            events_df,
            staged.read(ingestion_date=other_batches, event_date=days | {None}),
        )

    retained_rejects = []
    filters = {"ingestion_date": [*batches, *later_batches]}
    if later_batches:
        events_df = events_df.unionByName(
            raw.read(ingestion_date=later_batches).filter(
                is_on_dates("timestamp", days)
            )
        )
        retained_rejects = [
            rejected.read(ingestion_date=later_batches).filter(
                ~is_on_dates("timestamp", days)
            )
        ]
        row_counts, filters["event_date"] = count_rows_by_day(events_df), days
    with Scratch(warehouse.spark, "staging") as scratch:
        if earlier_batches := other_batches - later_batches:
            history_df = staging.to_raw_events(
                staged.read(ingestion_date=earlier_batches, event_date=days)
            )
            shared_hashes = KeyHashes.of(
                events_df, staging.event_key_columns()
            ).shared_with(history_df, scratch)
            events_df = events_df.unionByName(
                scratch.save(shared_hashes.sift(history_df))
            )

        with cached(
            staging.rank_raw_events(events_df).filter(
                F.col("ingestion_date") >= first_batch
            )
        ) as ranked_df:
            rejected_df = union_all(
                [staging.select_rejected_events(ranked_df), *retained_rejects]
            )
            run_concurrently(
                warehouse.spark,
                partial(
                    staged.expecting(row_counts).as_they_come().replace,
                    staging.select_staged_events(ranked_df),
                    **filters,
                ),
                partial(
                    rejected.replace,
                    rejected_df,
                    ingestion_date=filters["ingestion_date"],
                ),
            )
    return days


def restate_fact(
    warehouse: Warehouse, fact: TableSpec, events: DataFrame, days: Days
) -> None:
    """Recompute ``days`` of a fact table from all their countable ``events``. Days with no events are cleared."""
    warehouse[fact].replace(FACT_BUILDERS[fact](events), date_key=days)


def read_events_for_days(warehouse: Warehouse, days: Days) -> DataFrame:
    """Read the countable events for ``days`` across all batches, including late-arriving events."""
    return staging.filter_countable(warehouse[STG_EVENTS].read(event_date=days))


def restate_days(
    warehouse: Warehouse, days: Days, events: DataFrame | None = None
) -> None:
    """Update the date dimension and both fact tables for ``days``. ``events`` defaults to the staged events."""
    events = read_events_for_days(warehouse, days) if events is None else events

    def update_daily_fact_and_dim_date() -> None:
        restate_fact(warehouse, FACT_DAILY_EVENTS, events, days)
        dim_date = warehouse[DIM_DATE]
        populated_days = warehouse[FACT_DAILY_EVENTS].filled("date_key", date_key=days)
        if new_days := populated_days - {
            day for (day,) in dim_date.read().select("date_key").collect()
        }:
            dim_date.insert_missing(
                marts.dim_date(
                    create_small_df(warehouse.spark, zip(new_days), "date_key DATE")
                )
            )

    update_item_fact = partial(restate_fact, warehouse, FACT_ITEM_DAILY, events, days)
    run_concurrently(warehouse.spark, update_daily_fact_and_dim_date, update_item_fact)


def stage_properties(
    warehouse: Warehouse, batches: Collection[date], rules: Rules = LENIENT_OPTIONS
) -> None:
    """Merge ``batches`` into the staged item properties.

    A batch overwrites rows from an earlier load with the same ingestion date, so corrections take
    effect. Replaying an old batch cannot revert a newer one.
    """
    incoming_df = warehouse[RAW_ITEM_PROPERTIES].read(ingestion_date=batches)
    policy = rules.property_policy
    rejected_df = staging.filter_rejected(incoming_df, staging.property_reject_reason())
    if rules.strict:
        _require_empty(rejected_df, "a property row has no key")
    updates_df = staging.normalize_properties(incoming_df)
    may_take_precedence = policy.may_beat(min(batches, default=date.max)) & ~F.col(
        "ingestion_date"
    ).isin(list(batches))
    run_concurrently(
        warehouse.spark,
        partial(
            warehouse[STG_ITEM_PROPERTIES].merge,
            updates_df,
            policy.precedence(),
            may_take_precedence,
        ),
        partial(
            warehouse[REJECTED_PROPERTIES].replace, rejected_df, ingestion_date=batches
        ),
    )


def stage_tree(warehouse: Warehouse, rules: Rules = LENIENT_OPTIONS) -> None:
    """Upsert the raw category tree into staging as a single snapshot. Categories absent from it are kept."""
    raw = warehouse[RAW_CATEGORY_TREE]
    snapshot_df = raw.read()
    rejected_df = staging.find_rejected_categories(snapshot_df)
    if rules.strict:
        _require_empty(rejected_df, "a category id is missing or repeated")
    run_concurrently(
        warehouse.spark,
        partial(
            warehouse[STG_CATEGORY_TREE].upsert, staging.build_staged_tree(snapshot_df)
        ),
        partial(
            warehouse[REJECTED_CATEGORIES].replace,
            rejected_df,
            ingestion_date=raw.batches(),
        ),
    )


def read_staged_categories(
    warehouse: Warehouse, raw_properties: DataFrame
) -> DataFrame:
    """Read the staged category rows for items that have a category row in ``raw_properties``."""
    category_updates_df = marts.filter_category_properties(
        staging.normalize_properties(raw_properties)
    )
    return warehouse[STG_ITEM_PROPERTIES].read_shard(
        CATEGORY_PROPERTY, category_updates_df
    )


def upsert_items(warehouse: Warehouse, categories: DataFrame) -> None:
    """Upsert item dimension rows built from the given staged category rows."""
    warehouse[DIM_ITEM].upsert(
        marts.dim_item(categories, warehouse[STG_CATEGORY_TREE].read())
    )


def update_dim_item(
    warehouse: Warehouse, batches: Collection[date], rules: Rules = LENIENT_OPTIONS
) -> None:
    """Upsert items whose current category came from ``batches``. Other items keep their existing parent category."""
    current_df = read_staged_categories(
        warehouse, warehouse[RAW_ITEM_PROPERTIES].read(ingestion_date=batches)
    )
    with materialized(
        current_df.filter(F.col("ingestion_date").isin(list(batches))), "categories"
    ) as updates_df:
        unparseable_df = marts.find_unparseable_categories(updates_df)
        if rules.strict:
            _require_empty(unparseable_df, "a category is not an integer")
        run_concurrently(
            warehouse.spark,
            partial(upsert_items, warehouse, updates_df),
            partial(
                warehouse[REJECTED_CATEGORY_VALUES].replace,
                unparseable_df,
                ingestion_date=batches,
            ),
        )


def check_batches(
    warehouse: Warehouse, batches: Collection[date], days: Days | None = None
) -> list[CheckResult]:
    """Run the three data quality checks on the stored tables and record the results. An empty batch passes.

    Passing ``days`` avoids a lookup, but it must include every day affected by the batches.
    """
    raw_df = warehouse[RAW_EVENTS].read(ingestion_date=batches)
    staged_df = warehouse[STG_EVENTS].read(ingestion_date=batches)
    fact = warehouse[FACT_DAILY_EVENTS].read(
        date_key=days or warehouse[STG_EVENTS].days(ingestion_date=batches)
    )
    fact_days = fact.select("date_key", F.lit(min(batches)).alias("since")).distinct()
    plans = {
        "event_counts_match": checks.event_counts_match(raw_df, staged_df),
        "event_ts_not_null": checks.event_ts_not_null(staged_df),
        "fact_daily_populated": checks.fact_daily_populated(staged_df, fact_days),
    }
    rows_per_check = run_concurrently(
        warehouse.spark, *(plan.collect for plan in plans.values())
    )
    metrics = {
        (row.ingestion_date, name): (row.observed, row.expected, row.passed)
        for name, rows in zip(plans, rows_per_check, strict=True)
        for row in rows
    }
    results = [
        CheckResult(batch, name, *metrics.get((batch, name), ()))
        for batch in sorted(batches)
        for name in plans
    ]
    table = warehouse[CHECK_RESULTS]
    table.replace(table.frame(map(astuple, results)), ingestion_date=batches)
    return results


def apply_event_batches(
    warehouse: Warehouse,
    batches: Collection[date],
    rules: Rules = LENIENT_OPTIONS,
    upcoming: Collection[date] = (),
) -> Days:
    """Stage the events in ``batches``, then restate and return the affected days.

    A batch whose raw events were overwritten by a full load keeps its staged events.
    """
    cutoff = get_last_full_load_date(warehouse, [RAW_EVENTS])
    days = stage_events(
        warehouse, [batch for batch in batches if batch >= cutoff], rules, upcoming
    )
    restate_days(warehouse, days)
    return days


def apply_item_batches(
    warehouse: Warehouse, batches: Collection[date], rules: Rules = LENIENT_OPTIONS
) -> None:
    """Stage the category tree and the item properties in ``batches``, then update the item dimension."""
    run_concurrently(
        warehouse.spark,
        partial(stage_properties, warehouse, batches, rules),
        partial(stage_tree, warehouse, rules),
    )
    update_dim_item(warehouse, batches, rules)


def apply_batches(
    warehouse: Warehouse,
    batches: Collection[date],
    rules: Rules = LENIENT_OPTIONS,
    upcoming: Collection[date] = (),
) -> list[CheckResult]:
    """Apply raw batches to all staging tables and marts, then run the data quality checks."""
    if not batches:
        return []

    def process_events() -> list[CheckResult]:
        return check_batches(
            warehouse, batches, apply_event_batches(warehouse, batches, rules, upcoming)
        )

    results, _ = run_concurrently(
        warehouse.spark,
        process_events,
        partial(apply_item_batches, warehouse, batches, rules),
    )
    return results
