"""Two small synthetic batches whose expected tables and reports were computed by hand."""

from datetime import date

from funnelmart.schemas import RAW_CATEGORY_TREE, RAW_EVENTS, RAW_ITEM_PROPERTIES
from funnelmart.sources.warehouse import Warehouse

FIRST, SECOND = date(2024, 2, 1), date(2024, 2, 2)
JUNE_1, JUNE_2, JUNE_3 = (date(2015, 6, day) for day in (1, 2, 3))

# Covers an exact duplicate, two events in one second, an uppercase event type, two types in one millisecond,
# both sides of midnight, a late-arriving event for a known visitor, and a transaction without a view.
EVENTS = [
    (1433116800000, "u1", "view", 10, None, FIRST),
    (1433116800000, "u1", "view", 10, None, FIRST),
    (1433116800999, "u1", "VIEW", 10, None, FIRST),
    (1433120400000, "u2", "view", 10, None, FIRST),
    (1433120400000, "u2", "addtocart", 10, None, FIRST),
    (1433124000000, "u2", "transaction", 10, "t1", FIRST),
    (1433203199999, "u3", "view", 20, None, FIRST),
    (1433203200000, "u3", "view", 30, None, FIRST),
    (1433127600000, "u1", "view", 20, None, SECOND),
    (1433289600000, "u4", "transaction", 40, "t2", SECOND),
]
# Cases by item ID: an update (10), an older value in a later batch (20), a root category (30), no rows (40),
# a null value (50), and a null timestamp with an unknown category (60).
PROPERTIES = [
    (1433000000000, 10, "categoryid", "100", FIRST),
    (1433100000000, 10, "categoryid", "200", FIRST),
    (1433100000000, 10, "colour", "dark red", FIRST),
    (1433100000000, 20, "categoryid", "200", FIRST),
    (1433100000000, 30, "categoryid", "1", FIRST),
    (1433100000000, 50, "categoryid", None, FIRST),
    (None, 60, "categoryid", "999", FIRST),
    (1433100000000, 60, "categoryid", "100", FIRST),
    (1433000000000, 20, "categoryid", "100", SECOND),
]
CATEGORY_TREE_ROWS = [
    (1, None, FIRST),
    (21, None, FIRST),
    (100, 1, FIRST),
    (200, 21, FIRST),
]


def load_raw(
    warehouse: Warehouse, events=EVENTS, properties=PROPERTIES, tree=CATEGORY_TREE_ROWS
) -> Warehouse:
    """Overwrite the warehouse's raw tables with the given rows."""
    for spec, rows in (
        (RAW_EVENTS, events),
        (RAW_ITEM_PROPERTIES, properties),
        (RAW_CATEGORY_TREE, tree),
    ):
        warehouse[spec].replace(warehouse[spec].frame(rows))
    return warehouse
