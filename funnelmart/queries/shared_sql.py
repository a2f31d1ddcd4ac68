"""Shared DuckDB common table expressions (CTEs) for the SQL queries. DuckDB only evaluates referenced CTEs."""

IN_PERIOD = "BETWEEN DATE '2015-05-01' AND DATE '2015-10-01'"

FUNNEL_COUNTS = """
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'addtocart') AS add_to_cart,
    count(*) FILTER (event_type = 'transaction') AS transactions"""

DAILY_MEASURES = """
    count(*) AS total_events,
    count(DISTINCT visitor_id) AS unique_visitors,
    count(DISTINCT item_id) AS unique_items"""


def try_cast_bigint(expr: str) -> str:
    """Return SQL that casts a string expression to BIGINT, or to null if it is not a valid 64-bit integer."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({expr}) AS BIGINT) END"


def price(expr: str) -> str:
    """Return SQL that casts a string expression to DECIMAL(12, 2), or to null if it is not a valid price."""
    pattern = r"[0-9]{1,10}(\.[0-9]{1,2})?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DECIMAL(12, 2)) END"


def event_ctes(raw_table: str = "raw_events", prefix: str = "") -> str:
    """Build the ``event_rows``, ``staged`` and ``counted`` CTEs and both fact CTEs from a raw events table."""
    return f"""
{prefix}event_rows AS (
    SELECT visitorid AS visitor_id, lower(event) AS event_type, itemid AS item_id, transactionid AS transaction_id,
           timestamp AS ms, make_timestamp(timestamp // 1000 * 1000000) AS event_ts, event_ts::DATE AS date_key,
           ingestion_date
    FROM {raw_table}),
{prefix}staged AS (
    SELECT * FROM {prefix}event_rows
    QUALIFY row_number() OVER (PARTITION BY ms, visitor_id, item_id, coalesce(transaction_id, '')
                               ORDER BY ingestion_date, event_type NULLS LAST, transaction_id NULLS LAST) = 1),
{prefix}counted AS (
    SELECT * FROM {prefix}staged WHERE ms IS NOT NULL AND event_type IS NOT NULL AND item_id IS NOT NULL),
{prefix}type_days AS (SELECT date_key, event_type, {DAILY_MEASURES} FROM {prefix}counted GROUP BY ALL),
{prefix}item_days AS (SELECT date_key, item_id, {FUNNEL_COUNTS} FROM {prefix}counted GROUP BY ALL)"""


def item_ctes(
    raw_properties: str = "raw_item_properties", raw_tree: str = "raw_category_tree"
) -> str:
    """Build the item property, category tree and item dimension CTEs from the raw tables."""
    return f"""
changes AS (
    SELECT itemid AS item_id, property, value, make_timestamp(timestamp // 1000 * 1000000) AS property_ts,
           timestamp AS source_timestamp, ingestion_date
    FROM {raw_properties} WHERE itemid IS NOT NULL AND property IS NOT NULL),
current_values AS (
    SELECT DISTINCT ON (item_id, property) * FROM changes
    ORDER BY ingestion_date DESC, source_timestamp DESC NULLS FIRST, value NULLS LAST),
newest_values AS (
    SELECT DISTINCT ON (item_id, property) * FROM changes
    ORDER BY source_timestamp DESC NULLS FIRST, value NULLS LAST, ingestion_date),
tree AS (
    SELECT categoryid AS category_id, min(parentid) AS parent_id, max(ingestion_date) AS ingestion_date
    FROM {raw_tree} WHERE categoryid IS NOT NULL GROUP BY ALL),
items AS (
    SELECT item_id, category_id, parent_id AS parent_category_id, property_ts AS updated_at
    FROM (SELECT *, {try_cast_bigint("value")} AS category_id FROM current_values WHERE property = 'categoryid')
    LEFT JOIN tree USING (category_id))"""


def session_cte(source_table: str) -> str:
    """Build the ``sessioned`` CTE, which adds a ``session_number`` and drops rows with a null visitor or timestamp."""
    return f"""
paused AS (SELECT *, ms - lag(ms) OVER (PARTITION BY visitor_id ORDER BY ms) AS pause
           FROM {source_table} WHERE visitor_id IS NOT NULL AND ms IS NOT NULL),
sessioned AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800000) OVER (PARTITION BY visitor_id ORDER BY ms)
                  AS session_number
    FROM paused)"""


PARENT_LABEL_EXPR = "coalesce(parent_category_id::VARCHAR, 'UNCATEGORIZED')"

SHOP_CTES = f"""{event_ctes()}, {item_ctes()},
labelled AS (SELECT counted.*, {PARENT_LABEL_EXPR} AS parent_category FROM counted LEFT JOIN items USING (item_id))"""


def _field(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def _is_invalid_integer(name: str) -> str:
    return f"{_field(name)} IS NOT NULL AND {try_cast_bigint(_field(name))} IS NULL"


_INTEGER_FIELDS = ("timestamp", "itemid", "categoryid", "parentid")
_TEXT_FIELDS = ("visitorid", "event", "transactionid", "property", "value")
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,]*),'

DELIVERY_CTES = f"""
numbered_lines AS (
    SELECT file_name, line, string_split(header, ',') AS names,
           row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS record_no
    FROM csv_lines JOIN csv_files USING (file_name)
    WHERE file_name IN ('events', 'item_properties_part1', 'item_properties_part2', 'category_tree')),
split_lines AS (
    SELECT *, [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
               FOR f IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN}', 1)] AS fields
    FROM numbered_lines),
records AS (
    SELECT file_name, record_no, line,
           {", ".join(f"{try_cast_bigint(_field(name))} AS {name}" for name in _INTEGER_FIELDS)},
           {", ".join(f"{_field(name)} AS {name}" for name in _TEXT_FIELDS)},
           if(file_name = 'category_tree',
              CASE WHEN {_is_invalid_integer("categoryid")} THEN 'categoryid' WHEN {_is_invalid_integer("parentid")} THEN 'parentid' END,
              CASE WHEN {_is_invalid_integer("timestamp")} THEN 'timestamp' WHEN {_is_invalid_integer("itemid")} THEN 'itemid' END
           ) AS bad_column
    FROM split_lines),
delivered AS (SELECT *, DATE '2016-03-01' AS ingestion_date FROM records WHERE bad_column IS NULL),
delivered_events AS (
    SELECT timestamp, visitorid, event, itemid, transactionid, ingestion_date
    FROM delivered WHERE file_name = 'events'),
delivered_properties AS (SELECT * FROM delivered WHERE file_name LIKE 'item_properties%'),
delivered_tree AS (SELECT * FROM delivered WHERE file_name = 'category_tree'),
file_lengths AS (
    SELECT file_name, count(line_id) AS n_lines FROM csv_files LEFT JOIN csv_lines USING (file_name)
    WHERE file_name IN ('events', 'item_properties_part1', 'item_properties_part2') GROUP BY ALL)"""
