"""Item and category sales reports that supplement the dashboard, built from the item fact and dimension tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelmart.functions.shop import FUNNEL_STAGES, category_label, funnel_sums
from funnelmart.functions.times import Period
from funnelmart.functions.values import safe_ratio
from funnelmart.operators.ranking import global_running_sums, top_per_key
from funnelmart.plans.marts import item_totals, with_parent_label

SUBTOTAL_LABEL = "ALL"


def _substrings(text: Column) -> Column:
    """Return the distinct non-empty substrings of a short string."""
    positions = F.sequence(F.lit(1), F.length(text))
    return F.array_distinct(
        F.flatten(
            F.transform(
                positions,
                lambda start: F.transform(
                    positions, lambda length: text.substr(start, length)
                ),
            )
        )
    )


def kpis_by_parent_selection(
    item_daily: DataFrame, items: DataFrame, period: Period
) -> DataFrame:
    """Compute the dashboard totals for each parent filter option, under both substring and exact matching.

    Each label is exploded into its substrings so that matching selections can be found with an equi-join.
    """
    aggregations = [F.max("last_day").alias("last_day"), *funnel_sums()]
    match_modes = F.explode(F.lit(["contains", "exact"]))
    labelled_items = with_parent_label(
        item_totals(item_daily.filter(period.contains("date_key"))), items
    )
    selection_totals = (
        labelled_items.groupBy("parent_category")
        .agg(*aggregations)
        .withColumn("selection", F.explode(_substrings(F.col("parent_category"))))
        .withColumn("match_mode", match_modes)
        .filter(
            (F.col("match_mode") == "contains")
            | (F.col("selection") == F.col("parent_category"))
        )
        .groupBy("selection", "match_mode")
        .agg(*aggregations)
    )
    selections = items.select(
        category_label("parent_category_id").alias("selection"),
        match_modes.alias("match_mode"),
    )
    return selections.distinct().join(
        selection_totals, ["selection", "match_mode"], "left"
    )


def parent_month_cube(item_daily: DataFrame, items: DataFrame) -> DataFrame:
    """Compute funnel totals, distinct items and conversion per parent category and month, with all subtotals."""
    month = F.col("date_key").cast("string").substr(1, len("yyyy-mm")).alias("month")
    item_monthly = with_parent_label(
        item_daily.groupBy("item_id", month).agg(*funnel_sums()), items
    )
    return (
        item_monthly.cube("parent_category", "month")
        .agg(*funnel_sums(), F.count_distinct("item_id").alias("n_items"))
        .fillna(SUBTOTAL_LABEL, ["parent_category", "month"])
        .withColumn("conversion_pct", safe_ratio("transactions", "views", scale=100))
    )


def top_items_per_parent(
    item_daily: DataFrame, items: DataFrame, period: Period, k: int = 10
) -> DataFrame:
    """Return the top ``k`` viewed items by sales in each parent category."""
    viewed_items = item_totals(item_daily.filter(period.contains("date_key"))).filter(
        F.col("views") > 0
    )
    top_items = top_per_key(
        with_parent_label(viewed_items, items),
        ["parent_category"],
        [F.desc("transactions"), "item_id"],
        k,
    )
    conversion_rate = safe_ratio("transactions", "views").alias("conversion_rate")
    return top_items.select(
        "parent_category", "position", "item_id", *FUNNEL_STAGES, conversion_rate
    )


def weekly_movers(item_daily: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` items with the largest week-over-week increase in views for each calendar week."""
    by_item_week = item_daily.groupBy(
        "item_id", F.trunc("date_key", "week").alias("week_start")
    )
    item_window = Window.partitionBy("item_id").orderBy("week_start")
    is_consecutive_week = F.lag("week_start").over(item_window) == F.date_sub(
        "week_start", 7
    )
    weekly_gains = (
        by_item_week.agg(F.sum("views").alias("views"))
        .withColumn(
            "previous_views",
            F.when(is_consecutive_week, F.lag("views").over(item_window)).otherwise(0),
        )
        .withColumn("gain", F.col("views") - F.col("previous_views"))
        .filter(F.col("gain") > 0)
    )
    top_movers = top_per_key(
        weekly_gains, ["week_start"], [F.desc("gain"), "item_id"], k
    )
    return top_movers.select(
        "week_start", "position", "item_id", "views", "previous_views", "gain"
    )


def abc_classes(
    item_daily: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all items by sales and assign ABC classes using two cumulative sales percentage thresholds."""
    sales = F.col("transactions")
    ranked, totals = global_running_sums(
        item_totals(item_daily).select("item_id", sales),
        [sales.desc(), F.col("item_id")],
        {"position": F.lit(1), "sold_so_far": sales},
    )
    total_sales = totals["sold_so_far"]
    scaled_preceding_sales = (F.col("sold_so_far") - sales) * 100
    abc_class = (
        F.when((sales > 0) & (scaled_preceding_sales < total_sales * a_percent), "A")
        .when((sales > 0) & (scaled_preceding_sales < total_sales * b_percent), "B")
        .otherwise("C")
    )
    cumulative_share = safe_ratio("sold_so_far", F.lit(total_sales))
    return ranked.select(
        "item_id",
        sales,
        "position",
        cumulative_share.alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
