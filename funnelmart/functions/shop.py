"""E-commerce constants and expressions: funnel stages, event keys and category labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelmart.functions.times import DAY_MS, MINUTE_MS
from funnelmart.functions.values import as_column

# Funnel event types and the measure that counts each one.
VIEW = "view"
ADD_TO_CART = "addtocart"
TRANSACTION = "transaction"
FUNNEL_STAGES = {"views": VIEW, "add_to_cart": ADD_TO_CART, "transactions": TRANSACTION}

# The property that holds an item's category, and the label for items without a parent category.
CATEGORY_PROPERTY = "categoryid"
UNCATEGORIZED = "UNCATEGORIZED"

# Session inactivity timeout, and the conversion window from add-to-cart to purchase.
SESSION_GAP_MS = 30 * MINUTE_MS
CART_LIFETIME_MS = DAY_MS


def normalize_event_type(event_type: Column | str) -> Column:
    """Lowercase the event type. Whitespace is significant and is not trimmed."""
    return F.lower(event_type)


def is_event_type(event_type: str) -> Column:
    """Return a predicate that matches exactly the given event type."""
    return F.col("event_type") == event_type


def transaction_key(transaction_id: Column | str) -> Column:
    """Return the transaction id as used in the event key, with null coalesced to an empty string."""
    return F.coalesce(as_column(transaction_id), F.lit(""))


def event_key(
    event_ms: Column | str,
    visitor_id: Column | str,
    item_id: Column | str,
    transaction_id: Column | str,
) -> Column:
    """Return the MD5 hash of an event's natural key. Nulls are skipped, so distinct keys can collide."""
    return F.md5(
        F.concat_ws(
            "::", event_ms, visitor_id, item_id, transaction_key(transaction_id)
        )
    )


def is_order_line() -> Column:
    """Return a predicate that matches transaction events with a non-empty transaction id."""
    return is_event_type(TRANSACTION) & (F.col("transaction_id") != "")


def category_label(parent_id: Column | str) -> Column:
    """Return the label used to display and filter a parent category."""
    return F.coalesce(as_column(parent_id).cast("string"), F.lit(UNCATEGORIZED)).alias(
        "parent_category"
    )


def funnel_counts() -> list[Column]:
    """Return aggregate expressions that count events per funnel stage."""
    return [
        F.count_if(is_event_type(event_type)).alias(measure)
        for measure, event_type in FUNNEL_STAGES.items()
    ]


def funnel_sums() -> list[Column]:
    """Return aggregate expressions that sum the results of ``funnel_counts``."""
    return [F.sum(measure).alias(measure) for measure in FUNNEL_STAGES]
