"""Tests for reading CSV files. All records, including malformed ones, are synthetic."""

import csv
import gzip
import io
import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelmart.errors import DeliveryError
from funnelmart.runtime import create_small_df
from funnelmart.sources.delivery import EVENTS, PROPERTIES, open_delivery, parse_records
from funnelmart.sources.lines import number_lines
from tests.support import assert_rows_equal

HEADER = "timestamp,visitorid,event,itemid,transactionid"
LINES = ["" if n % 11 == 3 else "é" * (n % 37) + str(n // 2) for n in range(3000)]


def parse(spark, source, header, lines):
    records_df = parse_records(
        create_small_df(spark, [(line,) for line in lines], "line STRING"),
        source,
        header,
    )
    return records_df.select(*source.fields, "bad_column")


def read_events(spark, folder, multiline=False):
    (file,) = open_delivery(spark, str(folder), [EVENTS], multiline)
    return file.parse(file.lines().rows).select("record_no", *EVENTS.fields)


@pytest.mark.parametrize("split_bytes", ["1000", "128m"])
def test_line_numbers_do_not_depend_on_splits(spark, configure, tmp_path, split_bytes):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    (tmp_path / "file").write_text("\n".join(LINES))
    numbered = number_lines(spark, str(tmp_path / "file"))
    assert numbered.count == len(LINES)
    assert_rows_equal(numbered.rows, enumerate(LINES))


def test_line_numbers_are_stable_when_parallelism_changes(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "30000"})
    (tmp_path / "file").write_text("\n".join(LINES))
    numbered = number_lines(spark, str(tmp_path / "file"))
    configure({"spark.sql.files.maxPartitionBytes": "40000"})
    assert_rows_equal(numbered.rows, enumerate(LINES))


def test_part_files_are_read_in_numeric_order(spark, tmp_path):
    for part_number in range(30):
        (tmp_path / f"part-{part_number}").write_text(
            "".join(f"{line}\n" for line in LINES[part_number * 100 :][:100])
        )
    (tmp_path / "_SUCCESS").touch()
    assert_rows_equal(number_lines(spark, str(tmp_path)).rows, enumerate(LINES))


def test_fields_are_mapped_by_header_name(spark):
    lines = [
        'x,7,"a, ""b""", 5 ,VIEW,c\\',
        "x,7",
        "x,7,,5,view,,spare",
        "",
        'x,"","",+5,"",""',
        ",,a\uffffb",
    ]
    assert_rows_equal(
        parse(
            spark,
            EVENTS,
            'note,itemid,"visitorid",timestamp,event,transactionid',
            lines,
        ),
        [
            (5, 'a, "b"', "VIEW", 7, "c\\", None),
            (None, None, None, 7, None, None),
            (5, None, "view", 7, None, None),
            (None,) * 6,
            (5, None, None, None, None, None),
            (None, "a\uffffb", None, None, None, None),
        ],
    )


def test_preserves_long_values_and_drops_extra_fields(spark):
    value = 'a "b",' * 50_000
    lines = [
        '1,2,text,"' + value.replace('"', '""') + '"' + ",x" * 50_000,
        "3,4" + "," * 50_000,
    ]
    parsed_df = parse(spark, PROPERTIES[0], "timestamp,itemid,property,value", lines)
    assert_rows_equal(
        parsed_df, [(1, 2, "text", value, None), (3, 4, None, None, None)]
    )


def test_malformed_quoting_does_not_raise_or_drop_lines(spark):
    lines = ["".join(chars) for chars in itertools.product('",1 \r', repeat=6)]
    assert len(parse(spark, EVENTS, HEADER, lines).collect()) == len(lines)


def test_reports_first_invalid_integer_column(spark):
    lines = [
        HEADER,
        "1.43e12,v,view,1,",
        "1,v,view,12x,",
        f"1,v,view,{2**63},",
        " ,v,view,1,",
    ]
    bad_columns_df = parse(spark, EVENTS, HEADER, lines).select("bad_column")
    assert_rows_equal(bad_columns_df, [("timestamp",)] * 3 + [("itemid",)] * 2)


TEXTS = st.text(st.sampled_from(list("ab ,\"\\\t#;'é😀\r\x00\uffff")), max_size=8)
NUMBERS = st.none() | st.integers(-(2**63), 2**63 - 1)
QUOTING = st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])


@settings(max_examples=30, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(NUMBERS, NUMBERS, TEXTS, TEXTS), min_size=20), QUOTING)
def test_csv_records_round_trip(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
    parsed_df = parse(
        spark,
        PROPERTIES[0],
        "timestamp,itemid,property,value",
        buffer.getvalue().split("\n")[:-1],
    )
    assert_rows_equal(
        parsed_df,
        [
            (ms, item, name or None, value or None, None)
            for ms, item, name, value in records
        ],
    )


@pytest.mark.parametrize("broadcast_rows", [2, 1000])
def test_distributed_line_numbering_when_splits_exceed_collect_limit(
    spark, configure, tmp_path, monkeypatch, broadcast_rows
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr("funnelmart.sources.lines.COLLECTED_SPLITS", 2)
    monkeypatch.setattr("funnelmart.sources.lines.BROADCAST_ROW_LIMIT", broadcast_rows)
    for part_number, part_lines in enumerate(itertools.batched(LINES, 250)):
        (tmp_path / f"part-{part_number}").write_text("\n".join(part_lines) + "\n")
    numbered = number_lines(spark, str(tmp_path))
    assert numbered.count == len(LINES)
    assert_rows_equal(numbered.rows, list(enumerate(LINES)))


def test_handles_crlf_line_endings_and_byte_order_mark(spark, tmp_path):
    (tmp_path / "events.csv").write_bytes(
        f"﻿{HEADER}\r\n1,v,view,2,t\r\n\r\n3,v,view,4,\r\n".encode()
    )
    expected = [
        (1, 1, "v", "view", 2, "t"),
        (2, *[None] * 5),
        (3, 3, "v", "view", 4, None),
    ]
    assert_rows_equal(read_events(spark, tmp_path), expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_fields_span_lines_splits_and_tasks(
    spark, configure, tmp_path, line_end
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    texts = ["plain", "two\nlines", '"\n\n"', "a,\r\nb\n", "\n" * 80]
    records = [(n, texts[n % 5], "view", n, texts[n % 3]) for n in range(1, 200)]
    with open(tmp_path / "events.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([EVENTS.fields, *records])
    assert_rows_equal(
        read_events(spark, tmp_path, multiline=True),
        [(record[0], *record) for record in records],
    )


@pytest.mark.parametrize(
    ("last_line", "message"),
    [("", "never closed"), ('3,c",view,4,', "opens on line 2")],
)
def test_unescaped_quotes_raise_only_in_multiline_mode(
    spark, monkeypatch, tmp_path, last_line, message
):
    monkeypatch.setattr("funnelmart.sources.lines.LONGEST_RECORD", 100)
    (tmp_path / "events.csv").write_text(
        "\n".join([HEADER, '1,a",view,2,', *["2,b,view,3,"] * 20, last_line, ""])
    )
    with pytest.raises(DeliveryError, match=message):
        read_events(spark, tmp_path, multiline=True)
    assert read_events(spark, tmp_path).count() == 22


def test_reads_compressed_part_files_when_first_is_empty(spark, tmp_path):
    parts_dir = tmp_path / "events.csv"
    parts_dir.mkdir()
    for part_number, text in enumerate(
        ["", f"{HEADER}\n1,a,view,2,\n", "3,b,view,4,\n"]
    ):
        (parts_dir / f"part-{part_number}.gz").write_bytes(gzip.compress(text.encode()))
    assert_rows_equal(
        read_events(spark, tmp_path),
        [(1, 1, "a", "view", 2, None), (2, 3, "b", "view", 4, None)],
    )


def test_missing_empty_and_unknown_files_are_skipped(spark, tmp_path):
    (tmp_path / "events.csv").touch()
    (tmp_path / "events_backup.csv").write_text(HEADER)
    (tmp_path / "category_tree.csv").write_text("parentid,categoryid")
    (tree_file,) = open_delivery(spark, str(tmp_path))
    assert (tree_file.source.name, tree_file.lines().count) == ("category_tree", 0)


def test_missing_column_or_folder_raises(spark, tmp_path):
    (tmp_path / "events.csv").write_text("timestamp,visitorid,Event,itemid\n")
    with pytest.raises(DeliveryError, match="lacks event, transactionid"):
        open_delivery(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        open_delivery(spark, str(tmp_path / "nowhere"))
