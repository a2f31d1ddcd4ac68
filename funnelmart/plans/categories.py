"""Paths and rollups over the full category hierarchy. The item dimension stores only the direct parent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmart.functions.shop import FUNNEL_STAGES, funnel_counts, funnel_sums
from funnelmart.operators.graph import ancestry
from funnelmart.operators.joins import join_skewed


def _resolve_ancestry(tree: DataFrame) -> DataFrame:
    hierarchy = ancestry(
        tree.select(
            F.col("category_id").alias("node"), F.col("parent_id").alias("parent")
        )
    )
    return hierarchy.withColumnsRenamed({"node": "category_id", "parent": "parent_id"})


def category_paths(tree: DataFrame) -> DataFrame:
    """Return each staged category's root, depth and path; if they are null, ``status`` gives the reason."""
    path_from_root = F.when(F.col("status") == "rooted", F.reverse("lineage"))
    return _resolve_ancestry(tree).select(
        "category_id",
        "parent_id",
        "status",
        path_from_root[0].alias("root_id"),
        (F.array_size(path_from_root) - 1).alias("depth"),
        F.array_join(path_from_root.cast("array<string>"), "/").alias("path"),
    )


def subtree_funnel(events: DataFrame, items: DataFrame, tree: DataFrame) -> DataFrame:
    """Compute the funnel and exact distinct visitor count for each category, including its descendants.

    Events are pre-aggregated per category, so only the aggregated rows are replicated to its ancestors.
    """
    lineages = _resolve_ancestry(tree).select("category_id", "lineage")
    item_categories = items.select("item_id", "category_id")

    def explode_to_ancestors(rows: DataFrame) -> DataFrame:
        return join_skewed(rows, lineages, ["category_id"]).withColumn(
            "category_id", F.explode("lineage")
        )

    categorized = join_skewed(
        events.select("item_id", "visitor_id", "event_type"),
        item_categories,
        ["item_id"],
    )
    direct_counts = categorized.groupBy("category_id").agg(
        *funnel_counts(), F.count_distinct("item_id").alias("n_items")
    )
    funnel = (
        explode_to_ancestors(direct_counts)
        .groupBy("category_id")
        .agg(*funnel_sums(), F.sum("n_items").alias("n_items"))
    )
    subtree_visitors = explode_to_ancestors(
        categorized.select("category_id", "visitor_id").distinct()
    )
    visitor_counts = subtree_visitors.groupBy("category_id").agg(
        F.count_distinct("visitor_id").alias("n_visitors")
    )
    return (
        lineages.join(funnel, "category_id", "left")
        .join(visitor_counts, "category_id", "left")
        .select("category_id", *FUNNEL_STAGES, "n_visitors", "n_items")
        .fillna(0)
    )
