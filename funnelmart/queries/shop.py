"""Input tables for the queries, derived from a shop's extract or read from its warehouse."""

from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from funnelmart import schemas
from funnelmart.functions.times import Period
from funnelmart.jobs import transform
from funnelmart.jobs.rules import Rules
from funnelmart.plans import marts, staging
from funnelmart.runtime import run_concurrently, new_scratch_path
from funnelmart.schemas import TableSpec
from funnelmart.sources.extract import Extract
from funnelmart.sources.warehouse import Warehouse

# Ingestion date assigned to an extract's CSV delivery.
DELIVERY_DATE = date(2016, 3, 1)


class Shop(Extract):
    """Lazy DataFrames for the warehouse tables that would result from loading every batch of an extract.

    If ``period`` is set, events outside it are filtered out at read time.
    """

    def __init__(self, spark: SparkSession, folder: str, period: Period | None = None):
        super().__init__(spark, folder)
        self._period = period

    @cached_property
    def raw_events(self) -> DataFrame:
        """Raw events as ingested."""
        df = self.table("raw_events")
        return (
            df.filter(self._period.may_contain_ms("timestamp")) if self._period else df
        )

    @cached_property
    def raw_item_properties(self) -> DataFrame:
        """The raw item property change log as ingested."""
        return self.table("raw_item_properties")

    @cached_property
    def raw_category_tree(self) -> DataFrame:
        """The raw category tree as ingested."""
        return self.table("raw_category_tree")

    @property
    def raw_tables(self) -> dict[str, DataFrame]:
        """The three raw tables, keyed by name."""
        return {spec.label: getattr(self, spec.label) for spec in schemas.RAW_TABLES}

    @cached_property
    def raw_ingestion_state(self) -> DataFrame:
        """The saved ingestion offsets for the CSV delivery."""
        return self.table("ingestion_state")

    @cached_property
    def rules(self) -> Rules:
        """The ingest options required to read the CSV delivery."""
        return Rules(multiline=self.has_line_breaks())

    @cached_property
    def event_rows(self) -> DataFrame:
        """All raw event rows, normalized but not deduplicated."""
        return staging.normalize_events(self.raw_events)

    @cached_property
    def stg_events(self) -> DataFrame:
        """Staged events, deduplicated to one row per event."""
        return staging.build_staged_events(self.raw_events)

    @cached_property
    def events(self) -> DataFrame:
        """Staged events that are counted in the fact tables."""
        return staging.filter_countable(self.stg_events)

    @cached_property
    def funnel_events(self) -> DataFrame:
        """A faster alternative to ``events`` for reports that do not distinguish between non-funnel event types."""
        return staging.funnel_events(self.raw_events)

    @cached_property
    def property_changes(self) -> DataFrame:
        """All property changes with a non-null item ID and property name."""
        return staging.normalize_properties(self.raw_item_properties)

    @cached_property
    def stg_item_properties(self) -> DataFrame:
        """The current value for each item and property."""
        return staging.build_staged_properties(self.raw_item_properties)

    @cached_property
    def stg_category_tree(self) -> DataFrame:
        """The staged category tree, with one row per category."""
        return staging.build_staged_tree(self.raw_category_tree)

    @cached_property
    def dim_item(self) -> DataFrame:
        """The item dimension, with each item's category and parent category."""
        return marts.dim_item(self.stg_item_properties, self.stg_category_tree)

    @cached_property
    def fact_daily_events(self) -> DataFrame:
        """The daily events fact table, with one row per date and event type."""
        return marts.fact_daily_events(self.events)

    @cached_property
    def fact_item_daily(self) -> DataFrame:
        """The item fact table, with one row per date and item."""
        return marts.fact_item_daily(self.funnel_events)

    @cached_property
    def item_activity(self) -> DataFrame:
        """Item fact rows before aggregation by date and item."""
        return marts.item_contributions(self.funnel_events)

    def warehouse(self, *tables: TableSpec) -> Warehouse:
        """Create a warehouse in the shared scratch space and seed it with ``tables``."""
        warehouse = Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))
        run_concurrently(
            self.spark,
            *(
                partial(warehouse[spec].replace, getattr(self, spec.label))
                for spec in tables
            ),
        )
        return warehouse

    def rebuild(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a warehouse table with ``df`` and read it back."""
        table = self.warehouse()[spec]
        table.replace(df)
        return table.read()


def _stored_table_property(spec: TableSpec) -> cached_property:
    return cached_property(lambda shop: shop.warehouse()[spec].read())


class StoredShop(Shop):
    """A ``Shop`` that reads its tables from the warehouse in ``folder`` instead of restaging them."""

    raw_events = _stored_table_property(schemas.RAW_EVENTS)
    raw_item_properties = _stored_table_property(schemas.RAW_ITEM_PROPERTIES)
    raw_category_tree = _stored_table_property(schemas.RAW_CATEGORY_TREE)
    stg_events = _stored_table_property(schemas.STG_EVENTS)
    stg_item_properties = _stored_table_property(schemas.STG_ITEM_PROPERTIES)
    stg_category_tree = _stored_table_property(schemas.STG_CATEGORY_TREE)
    dim_item = _stored_table_property(schemas.DIM_ITEM)
    fact_daily_events = _stored_table_property(schemas.FACT_DAILY_EVENTS)
    fact_item_daily = _stored_table_property(schemas.FACT_ITEM_DAILY)
    item_activity = _stored_table_property(schemas.FACT_ITEM_DAILY)

    @cached_property
    def event_rows(self) -> DataFrame:
        """Normalized event rows for every batch in the fact tables, including batches no longer in the raw layer."""
        return staging.normalize_events(transform.read_event_history(self.warehouse()))

    @property
    def funnel_events(self) -> DataFrame:
        """The countable events, which are already deduplicated."""
        return self.events

    def warehouse(self, *tables: TableSpec) -> Warehouse:
        """Return the existing warehouse, which already contains all ``tables``."""
        return Warehouse(self.spark, self.folder)


def open_shop(spark: SparkSession, folder: str, period: Period | None = None) -> Shop:
    """Open ``folder`` as an extract if it contains one, otherwise as a warehouse."""
    if Extract(spark, folder).exists():
        return Shop(spark, folder, period)
    if Warehouse(spark, folder).exists():
        return StoredShop(spark, folder)
    raise FileNotFoundError(f"{folder} holds neither an extract nor a warehouse")
