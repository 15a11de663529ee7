"""Tests for building and publishing a catalogue from sheet rows."""

from datetime import UTC, datetime, timedelta
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from puzzleshelf.operators.checks import row_hash
from puzzleshelf.plans import build, headers, publish, sheet, storage
from puzzleshelf.plans.browse import BrowseRequest
from puzzleshelf.plans.catalogue import Catalogue
from puzzleshelf.plans.specs import CATEGORY_TABLES
from puzzleshelf.plans.storage import get_build_time
from puzzleshelf.sources.tables import BASE_TABLES, table_path
from puzzleshelf.sources.versions import VersionedFolder
from tests.helpers import (
    EXTRA_TITLE,
    WATCH_URL,
    base_tables,
    executed_plan,
    create_df,
    with_row_numbers,
    payload,
    puzzle,
    collect_sorted,
    sheet_row,
    values_of,
    video,
)

ROWS = [
    sheet_row(
        2,
        f"{WATCH_URL}v=A&t=13m23s",
        EXTRA_TITLE,
        video_date="junk",
        host_1="Zed",
        source_name="Daily",
        gas_date="3-Jun-2023",
    ),
    sheet_row(
        1,
        f"{WATCH_URL}v=A",
        length_seconds="2157",
        host_1="Bo",
        host_3="Al",
        puzzle_title="First",
        subtype_1="Thermo",
        subtype_12="Arrow",
        setter_1="Sam",
        aka_2="Ghost",
    ),
    sheet_row(
        3, f"{WATCH_URL}v=A&list=PL1&t=5s", EXTRA_TITLE, super_category="Pencil Puzzles"
    ),
    sheet_row(
        4, f"{WATCH_URL}v=B&t=9s", length_seconds="90061", super_category="Other"
    ),
    sheet_row(
        5,
        f"{WATCH_URL}v=B&t=1m",
        EXTRA_TITLE,
        video_type="Cryptic",
        super_category="Crossword",
    ),
    sheet_row(6, f"{WATCH_URL}v=C", EXTRA_TITLE, setter_1="Kit", aka_1="K"),
    sheet_row(7, "https://video.example/shorts/D"),
    sheet_row(8, "https://video.example/E"),
    sheet_row(
        9,
        f"{WATCH_URL}v=F",
        "[Extra Puzzle]",
        puzzle_title=" ",
        subtype_1="0",
        gas_date="n/a",
    ),
    sheet_row(10, f"{WATCH_URL}v=&x=1", length_seconds="1,000"),
]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("catalogue"))
    return root, dict(
        collect_sorted(
            build.build(create_df(spark, "sheet_rows", with_row_numbers(ROWS)), root)
        )
    )


def test_row_counts(built):
    assert built[1] == {
        "rejects": 2,
        "video": 4,
        "video_host": 2,
        "puzzle": 8,
        "puzzle_subtype": 3,
        "puzzle_setter": 2,
        "all_puzzles": 6,
        "sudoku_puzzles": 4,
        "gas_puzzles": 1,
        "not_gas_puzzles": 3,
        "pencil_puzzles": 1,
        "crossword_puzzles": 1,
    }


def test_extra_puzzles_inherit_video_attributes(spark, built):
    wide_df = Catalogue.open(spark, built[0]).wide
    assert collect_sorted(
        wide_df, "puzzle_id", "puzzle_title", "solvers", "setters", "subtypes"
    ) == [
        (1, "First", ["Al", "Bo"], ["Sam"], ["Arrow", "Thermo"]),
        (2, "Sudoku #2 (Daily)", ["Al", "Bo"], None, None),
        (3, "Sudoku #3", ["Al", "Bo"], None, None),
        (5, "Cryptic #5", None, None, None),
        (9, " ", None, None, ["0"]),
        (10, "Sudoku #10", None, None, None),
    ]
    assert collect_sorted(
        wide_df, "puzzle_id", "video.href", "video_length", "video_minutes"
    ) == [
        (1, f"{WATCH_URL}v=A", "00:35:57", 36),
        (2, f"{WATCH_URL}v=A&t=13m23s", "00:35:57", 36),
        (3, f"{WATCH_URL}v=A&t=PL1", "00:35:57", 36),
        (5, f"{WATCH_URL}v=B&t=9s&t=1m", "01:01:01", 1502),
        (9, f"{WATCH_URL}v=F", "00:01:00", 1),
        (10, f"{WATCH_URL}v=&x=1", None, None),
    ]


def test_rejected_rows_retain_all_columns(spark, built):
    stored_table = pq.read_table(
        table_path(VersionedFolder(spark, built[0]).current(), "rejects")
    )
    assert stored_table.sort_by("row_no").to_pylist() == [
        {**row, "reason": reason}
        for row, reason in zip(with_row_numbers(ROWS)[6:], ["short", "bad_link"])
    ]


def test_category_table_is_stored_sorted_by_id(spark, built):
    stored_table = pq.read_table(
        table_path(VersionedFolder(spark, built[0]).current(), "sudoku_puzzles")
    )
    assert stored_table["puzzle_id"].to_pylist() == [1, 2, 9, 10]


def test_manifest_matches_table_row_counts_and_fingerprints(spark, built):
    catalogue = Catalogue.open(spark, built[0])
    for name, *manifest_stats in collect_sorted(
        catalogue.manifest, "table_name", "n_rows", "fingerprint"
    ):
        df = catalogue.table(name)
        hashes = values_of(df.select(row_hash(df)), "row_hash")
        assert manifest_stats == [
            len(hashes),
            sha256(f"{len(hashes)}:{sum(hashes)}".encode()).hexdigest(),
        ]


def test_open_triggers_no_jobs_and_reads_counts_from_manifest(
    spark, built, as_if_large
):
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    initial_job_count = get_job_count()
    catalogue = Catalogue.open(spark, built[0])
    catalogue.register_views()
    result = catalogue.browse("all_puzzles", BrowseRequest())
    assert get_job_count() == initial_job_count
    assert all("manifest" in file for file in result.count.inputFiles())
    assert result.heading() == "6 rows"


def test_small_catalogue_wide_view_avoids_shuffle_on_puzzle_id(
    spark, built, as_if_large
):
    plan = executed_plan(Catalogue.open(spark, built[0]).wide)
    assert "Exchange hashpartitioning(puzzle_id" not in plan


@pytest.fixture
def written_plans(spark, as_if_large, monkeypatch) -> list[str]:
    """Capture the physical plan of each Parquet write in the test, with broadcast joins disabled."""
    plans, writer_cls = [], type(spark.range(1).write)
    original_parquet = writer_cls.parquet

    def record_plan(self, *args) -> None:
        plans.append(executed_plan(self._df))
        original_parquet(self, *args)

    monkeypatch.setattr(writer_cls, "parquet", record_plan)
    return plans


def test_large_build_joins_sheet_only_once(spark, root, written_plans):
    build.build(create_df(spark, "sheet_rows", with_row_numbers(ROWS * 2)), root)
    assert "".join(written_plans).count("Join [row_no") == 1


def test_build_does_not_read_its_output_tables(spark, root, written_plans, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    publish.package(base_tables(spark, video=[video("A")], puzzle=[puzzle(1)]), root)
    assert len(written_plans) > 12 and root not in "".join(written_plans)


def test_build_sheets_filters_rows_with_single_semi_join(spark, root, written_plans):
    fetches_df = create_df(
        spark, "id bigint, payload string", [(1, payload(*ROWS)), (2, None)]
    )
    build.build_sheets(headers.check_fetches(fetches_df), "id", root)
    assert "".join(written_plans).count("LeftSemi") == 1


def test_build_timestamp_is_utc(spark, built, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    build_time = get_build_time(
        Catalogue.open(spark, built[0]).sql("SELECT * FROM db_metadata")
    )
    assert timedelta(0) <= datetime.now(UTC) - build_time < timedelta(minutes=30)


def stop(*_):
    raise OSError("stopped by the test")


def test_failed_publish_is_not_visible_until_retried(spark, root, monkeypatch):
    def publish_puzzle(puzzle_id: int) -> None:
        base = base_tables(spark, video=[video("A")], puzzle=[puzzle(puzzle_id)])
        publish.publish_categories(base, root)

    def get_published_ids() -> list[int]:
        return values_of(
            publish.open_categories(spark, root).tables["sudoku_puzzles"], "puzzle_id"
        )

    publish_puzzle(1)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(publish, "write_stamp", stop)
        publish_puzzle(2)
    assert get_published_ids() == [1]
    publish_puzzle(2)
    assert get_published_ids() == [2]


def test_failed_build_preserves_previous_version(spark, built, monkeypatch):
    monkeypatch.setattr(storage, "write_stamp", stop)
    with pytest.raises(OSError):
        build.build(
            create_df(spark, "sheet_rows", with_row_numbers(ROWS[:2])), built[0]
        )
    assert Catalogue.open(spark, built[0]).table("sudoku_puzzles").count() == 4


def test_release_token_is_independent_of_input_row_order(spark, built, root):
    build.build(
        create_df(spark, "sheet_rows", with_row_numbers(reversed(ROWS))),
        f"{root}/again",
    )
    first, second = (
        collect_sorted(
            publish.package(
                Catalogue.open(spark, catalogue_dir).base, f"{root}/releases"
            )
        )
        for catalogue_dir in (built[0], f"{root}/again")
    )
    assert first == second and len({row[-1] for row in first}) == 1
    assert [row[:3] for row in first] == sorted(
        (name, built[1][name], name in BASE_TABLES)
        for name in (*BASE_TABLES, *CATEGORY_TABLES)
    )


def test_sql_parameters_are_bound_as_literals(spark, built):
    catalogue = Catalogue.open(spark, built[0])
    query = "WITH t AS (FROM all_puzzles) SELECT puzzle_id FROM t WHERE puzzle_title = :title;"
    assert collect_sorted(catalogue.sql(query, {"title": "First"})) == [(1,)]
    assert collect_sorted(catalogue.sql(query, {"title": "x' OR '1'='1"})) == []
    ordered_df = catalogue.sql(
        "SELECT puzzle_id FROM sudoku_puzzles ORDER BY 1 DESC -- newest first"
    )
    assert [row.puzzle_id for row in ordered_df.collect()] == [10, 9, 2, 1]


def test_sql_rejects_mutating_statements(spark, built, root):
    catalogue = Catalogue.open(spark, built[0])
    for statement in (
        "DROP VIEW puzzle",
        "INSERT INTO video_host VALUES ('A', 'Eve')",
        "WITH t AS (SELECT 'A', 'Eve') INSERT INTO video_host SELECT * FROM t",
        "FROM video_host INSERT INTO video_host SELECT *",
        f"INSERT OVERWRITE DIRECTORY '{root}' USING parquet SELECT 1",
        "SELECT 1); DROP VIEW puzzle; SELECT (1",
        "SET spark.sql.ansi.enabled = false",
    ):
        with pytest.raises(ValueError):
            catalogue.sql(statement)


def test_invalid_rows_are_rejected_with_reasons(spark):
    cases = [
        (sheet_row(1, "v=A", EXTRA_TITLE), "repeated_serial"),
        (sheet_row("001", "v=A"), None),
        (sheet_row(2, "v=A"), "repeated_video"),
        (sheet_row(2, "v=B"), "repeated_serial"),
        (sheet_row(3, "v=C", video_date="31-Feb-2023"), "bad_date"),
        (sheet_row(3, "v=C"), None),
        (sheet_row("4a", "v=D"), "bad_serial"),
        (sheet_row(5, "v=E", None), "missing_cell"),
        (sheet_row(6, "v=F", host_1="Al", host_3="Al"), "repeated_host"),
        (
            sheet_row(7, "v=F", EXTRA_TITLE, host_1="Al", host_3="Al", video_date=""),
            None,
        ),
        (sheet_row(8, "v=G", subtype_2=" ", subtype_9=" "), "repeated_subtype"),
        (sheet_row(9, "v=H", setter_1="Sam", setter_2="Sam"), "repeated_setter"),
        (sheet_row(10, None), "bad_link"),
    ]
    rows = with_row_numbers(row for row, _ in cases)
    rejects_df = build.find_rejects(sheet.route(create_df(spark, "sheet_rows", rows)))
    assert collect_sorted(rejects_df, "row_no", "reason") == [
        (row["row_no"], reason) for row, (_, reason) in zip(rows, cases) if reason
    ]


def test_each_sheet_is_built_atomically(spark, root):
    payloads = [
        payload(*ROWS),
        payload(sheet_row(1, f"{WATCH_URL}v=A", host_1="Cy")),
        payload(),
        "<html>",
        payload(*ROWS, header=["Count"]),
        payload(*ROWS, []),
        payload(*ROWS, sheet_row(1, "v=Z", video_date="")),
        payload(*ROWS, sheet_row("01", "v=Z")),
        payload(*ROWS, sheet_row(11, "v=A")),
        payload(sheet_row(1, "v=A", setter_1="Sam", setter_5="Sam")),
    ]
    checked_df = headers.check_fetches(
        create_df(spark, "id bigint, payload string", enumerate(payloads))
    )
    assert collect_sorted(build.build_sheets(checked_df, "id", root)) == [
        (0, "built", None, 8, 4),
        (1, "built", None, 1, 1),
        (2, "built", None, 0, 0),
        (3, "unreadable", "unreadable", None, None),
        (4, "bad_header", "count_moved", None, None),
        (5, "bad_row", "missing_cell", None, None),
        (6, "bad_row", "bad_date", None, None),
        (7, "duplicate_key", "repeated_serial", None, None),
        (8, "duplicate_key", "repeated_video", None, None),
        (9, "duplicate_key", "repeated_setter", None, None),
    ]

    def read_published_table(name: str):
        return spark.read.parquet(
            table_path(VersionedFolder(spark, root).current(), name)
        )

    assert values_of(read_published_table("puzzle"), "id") == [0] * 8 + [1]
    same_serial_df = read_published_table("sudoku_puzzles").where("puzzle_id = 1")
    assert collect_sorted(same_serial_df, "id", "solvers") == [
        (0, ["Al", "Bo"]),
        (1, ["Cy"]),
    ]
    for sheet_id, solvers in ((0, ["Al", "Bo"]), ("1", ["Cy"])):
        catalogue = Catalogue.open(spark, root, sheet_id)
        assert values_of(catalogue.wide.where("puzzle_id = 1"), "solvers") == [solvers]
        category_dfs = [
            catalogue.table(f"{category}_puzzles")
            for category in ("sudoku", "pencil", "crossword")
        ]
        assert catalogue.wide.count() == sum(df.count() for df in category_dfs)
        assert "id" not in catalogue.wide.columns
    assert values_of(Catalogue.open(spark, root, 2).manifest, "n_rows") == [0] * 10
    for invalid_sheet_id in (None, 3, "x"):
        with pytest.raises(ValueError):
            Catalogue.open(spark, root, invalid_sheet_id)
    warnings_df = read_published_table("link_warnings").where("id = 0")
    assert values_of(warnings_df, "video_link") == ["https://video.example/E"]
