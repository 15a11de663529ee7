"""Tests for decoding saved sheets and mapping rows to the schema. Malformed files are synthetic."""

import csv
import io
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from puzzleshelf.plans import headers
from puzzleshelf.sources import grids
from puzzleshelf.sources.layout import SHEET_COLUMNS
from puzzleshelf.sources.tables import table_path
from tests.helpers import HEADER, create_df, payload, collect_sorted


def decode_texts(spark, decode, texts) -> dict:
    return dict(
        collect_sorted(
            decode(create_df(spark, "text string", [(text,) for text in texts]), "text")
        )
    )


def check_payloads(spark, *payloads):
    return headers.check_fetches(
        create_df(spark, "id bigint, payload string", enumerate(payloads))
    )


def test_decode_json_requires_single_object_with_string_arrays(spark):
    invalid = [
        *(
            None,
            "",
            "null",
            "<html>",
            '{"error": {}}',
            '{"values": [["a"]]',
            '{"Values": []}',
        ),
        *(
            '{"values": [["a", 1]]}',
            '{"values": [[null]]}',
            '{"values": [null]}',
            "{'values': []}",
        ),
        *(
            '{"values": "[[]]"}',
            '{"values": ["[]"]}',
            '[{"values": []}]',
            '{"values": []} x',
        ),
        *(
            '{"values": []}]',
            '{"values": []},{"values": []}',
            '{"values": [], "n": NaN}',
        ),
    ]
    expected = {
        ' {"values": []}\n': [],
        '{"a": {"values": 1}, "values": [[], ["", " \\u00e9"]]}': [[], ["", " é"]],
        **dict.fromkeys(invalid),
    }
    assert decode_texts(spark, grids.decode_json, expected) == expected


def test_decode_csv_preserves_all_rows_and_cells(spark):
    expected = {
        '\ufeff"a",\r\n\n b\\,"x""\r\n,y"': [["a", ""], [""], [" b\\", 'x"\r\n,y']],
        "\n": [[""]],
        "a\n\n": [["a"], [""]],
        '""': [[""]],
        "\ufeff\ufeff,": [["\ufeff", ""]],
        **dict.fromkeys([None, "", "\ufeff", 'a\n"open', '"a"b', 'a"b"', "a\rb"]),
    }
    assert decode_texts(spark, grids.decode_csv, expected) == expected


CELLS = st.text('a,"\n\\ é😀', max_size=4)
GRIDS = st.lists(st.lists(CELLS, min_size=1, max_size=4), min_size=1, max_size=4)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(GRIDS, min_size=20, max_size=40))
def test_grids_round_trip_through_csv_and_json(spark, sheets):
    def as_csv(grid) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerows(grid)
        return buffer.getvalue()

    for encode, decode in ((as_csv, grids.decode_csv), (as_json, grids.decode_json)):
        expected = {encode(grid): grid for grid in sheets}
        assert decode_texts(spark, decode, expected) == expected


def as_json(grid) -> str:
    return json.dumps({"values": grid})


def test_unreadable_sheets_are_quarantined_with_raw_text(spark, root):
    downloads_df = create_df(
        spark, "sheet_downloads", [(1, "a\nb,c"), (2, '"open'), (3, None)]
    )
    rows_df = grids.store_grids(
        grids.decode_csv(downloads_df, "csv_text"), "csv_text", root
    )
    assert collect_sorted(rows_df) == [(1, 0, ["a"]), (1, 1, ["b", "c"])]
    assert collect_sorted(spark.read.parquet(table_path(root, "quarantine"))) == [
        (2, '"open'),
        (3, None),
    ]


def test_header_validation_statuses(spark):
    sheets_df = check_payloads(
        spark,
        payload(),
        "{",
        as_json([["A banner"]]),
        payload(header=["Rating", *HEADER]),
        payload(header=["Count", "Count"]),
        payload(header=[*HEADER, "Source", "", "", "source"]),
        payload(header=[*HEADER, "Constraint Count"]),
    )
    assert collect_sorted(sheets_df, "id", *headers.HEADER_CHECK_COLUMNS) == [
        (0, "ok", 52, "Count", None),
        (1, "unreadable", None, None, None),
        (2, "no_header", None, None, None),
        (3, "count_moved", 53, "12", None),
        (4, "count_moved", 2, None, None),
        (5, "repeated_name", 56, "Count", ""),
        (6, "repeated_name", 53, "Count", "Constraint Count"),
    ]


def test_all_columns_are_mapped_by_header_name(spark):
    columns = list(SHEET_COLUMNS)
    column_order = [*reversed(range(33)), 33, *reversed(range(34, 52))]
    sheets_df = check_payloads(
        spark,
        payload(
            [columns[i] for i in column_order], header=[HEADER[i] for i in column_order]
        ),
        payload([*columns, "surplus"], [], ["", " x"]),
        payload(columns, header=[*HEADER[:-1], "sr. no."]),
        payload(columns, header=HEADER[1:]),
    )
    assert collect_sorted(headers.parse_sheet_records(sheets_df, ["id"])) == [
        (0, 2, *columns),
        (1, 2, *columns),
        (1, 3, *[None] * 52),
        (1, 4, "", " x", *[None] * 50),
        (2, 2, *columns[:-1], None),
    ]
