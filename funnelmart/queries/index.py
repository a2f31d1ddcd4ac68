"""Registry of the warehouse queries available from the CLI, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from funnelmart.queries import (
    affinity,
    dashboard,
    merchandising,
    models,
    quality,
    sketches,
    streams,
    visitors,
)


def _index_by_name(
    *queries: Callable[..., DataFrame]
) -> dict[str, Callable[..., DataFrame]]:
    return {query.__name__: query for query in queries}


REPORTS = _index_by_name(
    dashboard.mart_coverage,
    quality.load_audit,
    quality.late_event_profile,
    quality.dq_event_counts_match,
    quality.dq_event_ts_not_null,
    quality.dq_fact_daily_populated,
    quality.dq_facts_agree,
    quality.dq_primary_key,
    quality.dq_uncategorized_causes,
    quality.dq_stale_properties,
    quality.dq_raw_column_profile,
    quality.dq_daily_volume_anomalies,
    merchandising.kpis_by_parent_selection,
    merchandising.parent_month_cube,
    merchandising.top_items_per_parent,
    merchandising.item_weekly_movers,
    merchandising.item_abc_classes,
    merchandising.item_catalog_wide,
    merchandising.item_property_history,
    merchandising.parent_funnel_as_of,
    merchandising.order_revenue,
    merchandising.out_of_stock_views,
    merchandising.category_paths,
    merchandising.category_subtree_funnel,
    visitors.calendar_rollup,
    visitors.visitor_profiles,
    visitors.visitor_sessions,
    visitors.ordered_funnel,
    visitors.cart_abandonment,
    visitors.cohort_retention,
    visitors.rolling_active_visitors,
    visitors.crawler_detection,
    visitors.smoothed_item_conversion,
    affinity.items_bought_together,
    affinity.item_purchase_clusters,
    affinity.next_viewed_items,
    affinity.item_pagerank,
    affinity.similar_items_by_audience,
    sketches.approx_daily_uniques,
    sketches.visitor_sketch_rollup,
    sketches.approx_audience_overlap,
    sketches.approx_heavy_hitters,
    sketches.approx_dwell_quantiles,
    streams.trending_items,
)

MODELS = _index_by_name(
    models.recommend_items,
    models.cart_purchase_propensity,
    models.visitor_segments,
    models.predict_item_category,
    models.forecast_parent_views,
    models.item_embeddings,
)
