"""Edge-case tests for column expressions. All malformed text in this file is synthetic."""

import json
from datetime import UTC, date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from puzzleshelf.functions import cells, display, json_text, links, text, times, vectors
from tests.helpers import create_df, collect_sorted


def check(spark, column_fn, expected: dict, data_type: str = "string") -> None:
    df = create_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert dict(collect_sorted(df.select("value", column_fn("value")))) == expected


def test_parses_sheet_dates(spark):
    invalid = [
        "",
        "31-Feb-2023",
        "3-July-2023",
        "3-Jul-23",
        " 3-Jul-2023",
        "3-Jul-2023\n",
    ]
    expected = dict.fromkeys([*invalid, "0-Jan-2020", "1-Jan-0000", "2023-07-03", None])
    expected |= dict.fromkeys(
        ["3-Jul-2023", "03-jul-2023", "3-JUL-2023"], date(2023, 7, 3)
    )
    check(spark, cells.sheet_date, {**expected, "29-Feb-2024": date(2024, 2, 29)})


def test_parses_whole_numbers(spark):
    invalid = dict.fromkeys(
        ["", "2,157", "12.5", "-1", "+1", " 1", "1\n", "٣", "1" * 19, None]
    )
    check(spark, cells.whole_number, {"007": 7, "9" * 18: 10**18 - 1, **invalid})


def test_link_markers_are_matched_anywhere(spark):
    video_ids = {
        "?rev=9&v=A": "9",
        "?v=A#t=5": "A#t=5",
        "é😀?v=Q\nR": "Q\nR",
        "?v=&x": "",
        "?V=A": None,
    }
    check(spark, links.video_id, {**video_ids, None: None})
    check(
        spark,
        links.video_offset,
        {"v=A&list=PL1&t=5s": "PL1", "v=A&t=": "", "v=A": None},
    )
    routes = {
        "/shorts/D?v=Q": "accepted",
        "/shorts/D": "short",
        "": "bad_link",
        None: "bad_link",
    }
    check(spark, links.link_route, routes)


def test_parses_offsets_to_seconds(spark):
    valid = {None: 0, "": 0, "425": 425, "425s": 425, "7m5s": 425, "1h3s": 3603}
    invalid = dict.fromkeys(["5s7m", "7M", "7m5", "m", "PL1", "1" * 10, " 5s"])
    check(
        spark, links.offset_seconds, {**valid, **invalid, "999999999h": 3599999996400}
    )


def test_builds_deep_links_and_thumbnail_urls(spark):
    expected = {None: "v=B&t=9s", "": "v=B&t=9s", "1m": "v=B&t=9s&t=1m"}
    check(spark, lambda offset: links.deep_link(lit("v=B&t=9s"), offset), expected)
    check(
        spark,
        links.thumbnail,
        {"%s": "https://img.youtube.com/vi/%s/mqdefault.jpg", None: None},
    )


def test_clock_wraps_at_24_hours_but_ceil_minutes_does_not(spark):
    expected_times = {
        0: "00:00:00",
        86399: "23:59:59",
        90061: "01:01:01",
        -1: "23:59:59",
        None: None,
    }
    check(spark, times.clock, expected_times, "bigint")
    expected_minutes = {
        0: 0,
        60: 1,
        61: 2,
        86400: 1440,
        -61: -1,
        None: None,
        6 * 10**17 + 1: 10**16 + 1,
    }
    check(spark, times.ceil_minutes, expected_minutes, "bigint")


def test_utc_truncation_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999999, UTC) for year in (1969, 2025)
    ]
    expected_hours = {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    }
    check(spark, times.utc_hour, expected_hours, "timestamp")
    check(spark, times.utc_day, {ts: ts.date() for ts in timestamps}, "timestamp")


def test_formats_display_text(spark):
    puzzle_type, number = lit("Loop"), lit(3)
    by_title = {"": "Loop #3", " ": " ", "Own": "Own"}
    check(
        spark,
        lambda title: display.display_title(title, puzzle_type, number, lit("")),
        by_title,
    )
    by_source = {None: "Loop #3", " ": "Loop #3 ( )", "Daily": "Loop #3 (Daily)"}
    check(
        spark,
        lambda source: display.display_title(lit(""), puzzle_type, number, source),
        by_source,
    )
    counts = {0: "0 rows", 1: "1 row", 1234567: "1,234,567 rows"}
    check(spark, lambda n: display.count_text(n, "row"), counts, "bigint")
    check(spark, display.label_text, {"": "-", " ": " ", "0": "0"})


def test_normalises_and_tokenises_text(spark):
    check(
        spark,
        text.ascii_lower,
        {"ABC": "abc", "ÉCOLE": "École", "\u212a": "\u212a", None: None},
    )
    check(
        spark, text.spelling_key, {"  ZOE\u0308   B ": "zoë b", "Zoe\tb\t": "zoe\tb\t"}
    )
    check(spark, text.words, {"The OTTER, the 2nd": ["the", "otter", "2nd"], None: []})


def test_cosine_similarity(spark):
    df = spark.sql(
        "SELECT map('a', 3, 'b', 4) AS x, map('b', 2) AS y, map('c', 1) AS z"
    )
    assert collect_sorted(
        df.select(
            vectors.cosine_similarity("x", "y"), vectors.cosine_similarity("x", "z")
        )
    ) == [(0.8, 0.0)]


def test_decodes_only_valid_json_string_arrays(spark):
    invalid = [
        *(
            '[1,"a"]',
            '["a",null]',
            '[["a"]]',
            "['a']",
            '["a",]',
            '["a"] ["b"]',
            '{"a":"b"}',
        ),
        *("[extra puzzle]", '["\\x"]', '["a\tb"]', '\xa0["a"]', '["cut', "", None),
    ]
    valid = {"[]": [], ' [ "a" ,\n"" ]\r\n': ["a", ""], json.dumps(['é"😀']): ['é"😀']}
    large_array = ['a"b'] * 50_000
    expected = {**dict.fromkeys(invalid), **valid, json.dumps(large_array): large_array}
    check(spark, json_text.string_array, expected)


def reference_parse_string_array(raw_json: str) -> list[str] | None:
    try:
        value = json.loads(raw_json)
    except ValueError:
        return None
    return (
        value
        if isinstance(value, list) and all(isinstance(x, str) for x in value)
        else None
    )


JSON_FRAGMENTS = st.sampled_from(
    ['"a"', '""', ",", ",", " ", '"', "\\", "1", "[", "]", "\n"]
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(JSON_FRAGMENTS, max_size=6).map("".join), min_size=100, max_size=200
    )
)
def test_json_decoding_matches_standard_library(spark, bodies):
    check(
        spark,
        json_text.string_array,
        {f"[{b}]": reference_parse_string_array(f"[{b}]") for b in bodies},
    )
