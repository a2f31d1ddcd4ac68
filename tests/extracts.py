"""Builders for small test extracts and CSV deliveries. All rows, including the corrupted ones, are synthetic."""

import random
from collections.abc import Collection
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from funnelmart.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, midnight_ms
from funnelmart.sources.extract import SCHEMAS

BATCHES = [date(2016, 2, day) for day in (1, 2, 4)]

# Boundary dates for the report range, weeks, months, years and model holdout periods.
DAYS = [
    date(1969, 12, 29),
    date(2014, 12, 29),
    date(2015, 4, 30),
    date(2015, 5, 1),
    date(2015, 5, 3),
    date(2015, 5, 4),
    date(2015, 5, 28),
    date(2015, 8, 31),
    date(2015, 9, 18),
    date(2015, 10, 1),
    date(2016, 1, 1),
]
# Sums of these offsets fall exactly on, just before and just after every time threshold in the queries.
TIME_OFFSETS_MS = [
    0,
    0,
    1,
    -1,
    999,
    MINUTE_MS,
    30 * MINUTE_MS,
    30 * MINUTE_MS,
    4 * HOUR_MS,
    DAY_MS,
]

VISITORS = [
    None,
    "",
    "a",
    "A",
    "a ",
    "5",
    "gäst",
    "b",
    "c",
    "d",
    "e",
    "f",
    "crawler",
    "crawler",
    "crawler",
]
EVENT_TYPES = [
    None,
    "",
    "VIEW",
    "view ",
    "quickview",
    "ÜBERBLICK",
    "addtocart ",
    *["view", "addtocart", "transaction"] * 5,
]
ITEMS = [None, -3, 0, 5, 5, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 2**40]
TRANSACTION_IDS = [None, None, "", "t1", "t2", "t3", "t4", "t5", "T5"]
PROPERTY_VALUES = {
    "categoryid": [
        None,
        "",
        " 100 ",
        "0200",
        "+210",
        "1",
        "21",
        "7",
        "8",
        "9",
        "999",
        "1.5",
        "\t100",
        "9" * 20,
    ],
    "price": [
        None,
        "19.99",
        "5",
        "5.5",
        "5.",
        "1.234",
        " 5",
        "free",
        "9" * 10,
        "9" * 11,
        "7\n",
    ],
    "available": [None, "0", "0", "1", "1", " 1", "true"],
    "title": [None, "", "Red Shoe", "red shoe", "Große Tasse", "GROSSE TASSE", "?!"],
    "brand": ['a "b", c', "back\\", "ünï"],
    "CategoryID": ["100"],
    None: ["x"],
}
# Covers roots, a duplicate row, two parents, a null ID, a missing parent, a cycle with a branch and a self-loop.
CATEGORY_TREE_ROWS = [
    (1, None),
    (21, None),
    (100, 1),
    (100, 1),
    (200, 21),
    (210, 200),
    (210, 100),
    (None, 1),
    (300, 55),
    (301, 300),
]
CATEGORY_TREE_ROWS += [(6, 7), (7, 6), (8, 7), (9, 9)]
HEADERS = {
    "events": "itemid,note,event,timestamp,visitorid,transactionid",
    "item_properties_part1": "timestamp,itemid,property,value",
    "item_properties_part2": "value,property,itemid,feed,timestamp",
    "category_tree": "parentid,categoryid",
    "stray": "a,b",
}


def _random_timestamp_ms(rng: random.Random) -> int | None:
    return (
        None
        if rng.random() < 0.03
        else midnight_ms(rng.choice(DAYS)) + sum(rng.choices(TIME_OFFSETS_MS, k=2))
    )


def _generate_events(
    rng: random.Random, count: int, batches: list[date], existing_events: list[tuple]
) -> list[tuple]:
    rows = []
    for _ in range(count):
        timestamp_ms = _random_timestamp_ms(rng)
        visitor_id = rng.choice(VISITORS)
        item_id = rng.choice(ITEMS)
        transaction_id = rng.choice(TRANSACTION_IDS)
        if (existing_events or rows) and rng.random() < 0.6:
            timestamp_ms, visitor_id, _, previous_item_id, transaction_id, _ = (
                rng.choice(existing_events + rows)
            )
            timestamp_ms = timestamp_ms and timestamp_ms + rng.choice(TIME_OFFSETS_MS)
            item_id = previous_item_id if rng.random() < 0.8 else item_id
        rows.append(
            (
                timestamp_ms,
                visitor_id,
                rng.choice(EVENT_TYPES),
                item_id,
                transaction_id or rng.choice([None, ""]),
                rng.choice(batches),
            )
        )
    return rows + rows[:10] * 2


def _generate_properties(rng: random.Random, count: int) -> list[tuple]:
    names = rng.choices(list(PROPERTY_VALUES), weights=[4, 3, 3, 2, 1, 1, 1], k=count)
    rows = [
        (
            _random_timestamp_ms(rng),
            rng.choice(ITEMS[:-2]),
            name,
            rng.choice(PROPERTY_VALUES[name]),
            rng.choice(BATCHES),
        )
        for name in names
    ]
    return rows + [
        (timestamp_ms, item_id, name, rng.choice(PROPERTY_VALUES[name]), batch)
        for timestamp_ms, item_id, name, _, batch in rows[:40]
    ]


def _generate_csv_line(rng: random.Random, header: str, record: dict) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value).replace("\n", "")
        if isinstance(value, int) and rng.random() < 0.08:
            text = rng.choice([f" {text} ", f"{text}x", "1.43e12", "9" * 19, " "])
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set(',"') or rng.random() < 0.1
            else text
        )

    fields = [format_field(record.get(name, "extra")) for name in header.split(",")]
    return ",".join(
        rng.choices(
            [fields, fields[:-2], [*fields, "spare"], [], [header]], [30, 1, 1, 1, 1]
        )[0]
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables so that ties, duplicates, nulls and boundary values are frequent."""
    rng = random.Random(seed)
    events = _generate_events(rng, 700, BATCHES, [])
    records = {
        "events": ("raw_events", _generate_events(rng, 80, BATCHES, events)),
        "item_properties_part1": ("raw_item_properties", _generate_properties(rng, 60)),
        "item_properties_part2": ("raw_item_properties", _generate_properties(rng, 10)),
        "category_tree": (
            "raw_category_tree",
            [(100, 21), (200, None), (999, 1), (999, 21), (None, 4), (8, 1)],
        ),
        "stray": ("raw_events", events[:3]),
    }
    lines = [
        (
            name,
            _generate_csv_line(
                rng, HEADERS[name], dict(zip(SCHEMAS[table].names, row, strict=False))
            ),
        )
        for name, (table, rows) in records.items()
        for row in rows
    ]
    saved_at = datetime(2016, 2, 29, tzinfo=UTC)
    return {
        "raw_events": events,
        "raw_item_properties": _generate_properties(rng, 300),
        "raw_category_tree": [
            (*edge, rng.choice(BATCHES)) for edge in CATEGORY_TREE_ROWS
        ],
        "resent_events": _generate_events(
            rng, 120, [BATCHES[1], date(2016, 2, 3)], events
        ),
        "csv_files": list(HEADERS.items()),
        "csv_lines": [
            (line_number, *line)
            for line_number, line in zip(
                rng.sample(range(-500, 5000), len(lines)), lines
            )
        ],
        "ingestion_state": [
            ("events", 7, None, saved_at),
            ("item_properties_part1", None, True, saved_at),
            ("item_properties_part2", -4, False, None),
            ("gone", None, None, saved_at),
        ],
        "erasure_requests": list(
            enumerate([None, "", "a", "a", "gäst", "crawler", "B", ".*", "nobody"])
        ),
    }


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a Parquet file using the schema of the named extract table."""
    records = [dict(zip(SCHEMAS[table_name].names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_extract(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write an extract, creating an empty table for any table missing from ``tables``."""
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def write_delivery(folder: Path, n_events: int, bad: Collection[int] = ()) -> str:
    """Write a CSV delivery. Events whose 1-based index is in ``bad`` get an invalid item ID."""
    folder.mkdir(exist_ok=True)
    events = [
        f"{n * 40_000_000},v{n % 2},view,{'x' if n in bad else n % 3},"
        for n in range(1, n_events + 1)
    ]
    files = {
        "events": ["timestamp,visitorid,event,itemid,transactionid", *events],
        "item_properties_part1": [
            "timestamp,itemid,property,value",
            "9,1,categoryid,10",
            "",
            "1,1,categoryid,11",
        ],
        "item_properties_part2": [
            "itemid,value,property,timestamp",
            "2,10,categoryid,5",
        ],
        "category_tree": ["categoryid,parentid", "10,1", "11,2"],
    }
    for name, lines in files.items():
        (folder / f"{name}.csv").write_text("\n".join(lines) + "\n")
    return str(folder)
