"""Jobs on a partitioned catalogue skip most irrelevant data when reading and writing."""

import json
from dataclasses import replace
from datetime import date
from itertools import product
from pathlib import Path
from shutil import copytree

import pytest
from pyspark.sql.functions import array_contains, col

from puzzleshelf.cli import main
from puzzleshelf.operators import digest_tree
from puzzleshelf.operators.facets import Selection
from puzzleshelf.operators.filters import Filter
from puzzleshelf.operators.merge import xor_bitmaps
from puzzleshelf.plans import browse, edits, publish, records, releases
from puzzleshelf.plans.browse import BrowseRequest
from puzzleshelf.plans.catalogue import Catalogue
from puzzleshelf.plans.corrections import apply_corrections
from puzzleshelf.plans.export import export_table
from puzzleshelf.plans.specs import RECORD_KEYS, TABLE_SPECS
from puzzleshelf.plans.storage import DIGESTS, PARTITION_KEYS_SETTING
from puzzleshelf.sources import keys
from puzzleshelf.sources.tables import BASE_TABLES, BaseTables, write_tables
from tests.helpers import (
    make_edit,
    executed_plan,
    create_df,
    collect_sorted,
    rows_read,
    values_of,
)

N_PUZZLES, N_PARTITIONS = 120_000, 4
RARE_SETTER_REQUEST = BrowseRequest(selections=[Selection("Setter", "Setter 7")])


def generate_synthetic_tables(spark) -> dict:
    """Generate two puzzles per video, with skewed values independent of the IDs and each other."""

    def build_skewed_expr(label: str, cardinality: int) -> str:
        return f"'{label} ' || int({cardinality} * pow(pmod(xxhash64(id, '{label}'), 10000) / 10000, 2))"

    categories = "'Sudoku', 'Pencil Puzzles', 'Crossword', ''"
    category_expr = f"elt(greatest(pmod(hash(id, 1), 8) - 3, 1), {categories})"
    videos_df = spark.range(N_PUZZLES // 2).selectExpr(
        "id", "hex(xxhash64(id)) AS video_id"
    )
    puzzles_df = spark.range(N_PUZZLES).selectExpr("id", "id AS puzzle_id")
    return {
        "video": videos_df.selectExpr(
            *(
                "video_id",
                "'Video ' || id AS video_title",
                f"{build_skewed_expr('Kind', 20)} AS video_type",
            ),
            f"{category_expr} AS super_category",
            "date'2018-01-01' + pmod(hash(id, 2), 2900) AS video_date",
            *("id % 5000 AS length_seconds", "'?v=' || video_id AS video_link"),
        ),
        "video_host": videos_df.selectExpr(
            "video_id", f"{build_skewed_expr('Host', 12)} AS host"
        ),
        "puzzle": puzzles_df.selectExpr(
            *("puzzle_id", "'Puzzle ' || id AS puzzle_title"),
            f"{build_skewed_expr('Kind', 20)} AS puzzle_type",
            *(
                f"{category_expr} AS super_category",
                "hex(xxhash64(id div 2)) AS video_id",
            ),
            *(
                "string(NULL) AS video_offset",
                f"{build_skewed_expr('Source', 30)} AS source_name",
            ),
            f"{build_skewed_expr('Pack', 40)} AS collection_name",
            *(
                "if(id % 5 = 0, date'2023-01-01', NULL) AS gas_date",
                "string(NULL) AS gas_num",
            ),
        ),
        "puzzle_subtype": puzzles_df.selectExpr(
            "puzzle_id", f"{build_skewed_expr('Rule', 200)} AS subtype"
        ),
        "puzzle_setter": puzzles_df.selectExpr(
            "puzzle_id",
            "'Setter ' || pmod(xxhash64(id, 3), 12000) AS setter",
            "'' AS aka",
        ),
    }


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory) -> BaseTables:
    return BaseTables(
        **write_tables(
            generate_synthetic_tables(spark), str(tmp_path_factory.mktemp("tables"))
        )
    )


@pytest.fixture(scope="module")
def published(spark, base, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("catalogue") / "it's here")
    spark.conf.set(PARTITION_KEYS_SETTING, N_PUZZLES * 3 // 2 // N_PARTITIONS)
    try:
        publish.package(base, root)
    finally:
        spark.conf.unset(PARTITION_KEYS_SETTING)
    return root


@pytest.fixture(scope="module")
def original(spark, published) -> Catalogue:
    return Catalogue.open(spark, published)


@pytest.fixture(scope="module")
def corrections(spark, original):
    """Return the moved and deleted puzzle IDs and two batches of edits.

    The first batch moves one of the rare setter's sudokus to the crossword category.
    """
    setter_puzzles_df = original.table("not_gas_puzzles").where(
        array_contains("setters", "Setter 7")
    )
    moved_id, deleted_id, *_ = values_of(setter_puzzles_df, "puzzle_id")
    batches = [
        [make_edit(1, moved_id, 0, "super_category", "Crossword")],
        [
            make_edit(2, deleted_id, 0),
            make_edit(3, moved_id, 1, "puzzle_title", ""),
            make_edit(4, 5, 0, "gas_num", ""),
        ],
    ]
    return moved_id, deleted_id, batches


@pytest.fixture(scope="module")
def corrected(spark, published, corrections, tmp_path_factory) -> list[Catalogue]:
    """Apply each batch to a copy of the catalogue and return the resulting versions."""
    root = str(tmp_path_factory.mktemp("corrected") / "copy")
    versions = []
    copytree(published, root)
    for batch in corrections[2]:
        apply_corrections(root, create_df(spark, "cell_edits", batch))
        versions.append(Catalogue.open(spark, root))
    return versions


def get_row_count(catalogue: Catalogue, table_name: str) -> int:
    return catalogue.contents.tables[table_name].totals.n_rows


def test_lookups_read_small_fraction_of_table(spark, base, original, record_property):
    lookups = {
        "video": ["video_type = 'Kind 7'", "super_category = 'Crossword'"],
        "video_host": ["host = 'Host 7'"],
        "puzzle": ["puzzle_type = 'Kind 7'", "super_category = 'Pencil Puzzles'"],
        "puzzle_subtype": ["subtype = 'Rule 7'"],
        "puzzle_setter": ["setter = 'Setter 7'"],
    }
    lookups["video"].append(
        col("video_date").between(date(2024, 3, 1), date(2024, 3, 31))
    )
    lookups["puzzle"] += ["source_name = 'Source 9'", "collection_name = 'Pack 7'"]
    read_fractions = {}
    for name, predicates in lookups.items():
        for predicate in predicates:
            with rows_read(spark) as read_metrics:
                n_matches = original.table(name).where(predicate).count()
            assert n_matches == getattr(base, name).where(predicate).count() > 0
            read_fractions[f"{name}: {predicate}"] = round(
                read_metrics.total / get_row_count(original, name), 2
            )
    record_property("shares read", read_fractions)
    assert (
        max(read_fractions.values()) < 0.5
        and sum(read_fractions.values()) / len(read_fractions) < 1 / 3
    )


def test_point_lookups_read_few_rows(spark, base, original):
    [(video_id,)] = collect_sorted(base.puzzle.where("puzzle_id = 77777"), "video_id")
    with rows_read(spark) as read_metrics:
        actual = collect_sorted(
            records.get_puzzle_records(original, [77777]), "outcome", "video_title"
        )
        assert actual == [("found", "Video 38888")]
    assert read_metrics.total < 0.02 * sum(
        get_row_count(original, name) for name in base.by_name()
    )
    with rows_read(spark) as read_metrics:
        actual = collect_sorted(
            records.get_video_records(original, [video_id, "8"]), "video_id", "outcome"
        )
        assert dict(actual) == {video_id: "found", "8": "no_video"}
    assert read_metrics.total < 0.1 * get_row_count(original, "video")
    with rows_read(spark) as read_metrics:
        assert original.table("puzzle").where("puzzle_id = 77777").count() == 1
    assert read_metrics.total < 0.05 * N_PUZZLES


@pytest.mark.parametrize("name", ["sudoku_puzzles", "all_puzzles"])
def test_selective_filter_reads_once_for_count_facets_and_page(spark, original, name):
    request = BrowseRequest(
        [Filter("setters", "array_has", "Setter 7")], added_facets=["solvers"]
    )
    with rows_read(spark) as read_metrics:
        result = original.browse(name, request)
        actual = [
            collect_sorted(df) for df in (result.count, result.facets, result.page)
        ]
    full_scan = browse.browse(original.table(name), TABLE_SPECS[name], request)
    assert actual == [
        collect_sorted(df) for df in (full_scan.count, full_scan.facets, full_scan.page)
    ]
    source_tables, max_fraction = (
        ([name], 0.05) if name in RECORD_KEYS else (BASE_TABLES, 0.1)
    )
    assert actual[2] and read_metrics.total < max_fraction * sum(
        get_row_count(original, n) for n in source_tables
    )


@pytest.mark.parametrize("selections", [[], [Selection("Solver", "Host 0")]])
def test_common_value_is_counted_and_paginated_without_full_scan(
    spark, original, selections
):
    name = "sudoku_puzzles"
    request = BrowseRequest(selections=selections, exclude=["puzzle_id"])
    for _ in range(2):
        with rows_read(spark) as read_metrics:
            result = original.browse(name, request)
            actual = collect_sorted(result.count), collect_sorted(result.page)
        full_scan = browse.browse(original.table(name), TABLE_SPECS[name], request)
        assert actual == (
            collect_sorted(full_scan.count),
            collect_sorted(full_scan.page),
        )
        assert read_metrics.total < 0.15 * get_row_count(original, name)
        request = replace(request, after=result.next_cursor())


def test_cli_and_exports_use_index(spark, published, original, root, capsys):
    expected_df = original.table("sudoku_puzzles").where(
        array_contains("setters", "Setter 7")
    )
    ids = values_of(expected_df, "puzzle_id")
    with rows_read(spark) as read_metrics:
        main(["browse", published, "sudoku_puzzles", "--select", "Setter", "Setter 7"])
        export_table(original, "sudoku_puzzles", RARE_SETTER_REQUEST, root, "ndjson")
    assert capsys.readouterr().out.startswith(f"{len(ids)} rows where")
    lines = [
        line
        for file in Path(root).glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert sorted(json.loads(line)["Id"] for line in lines) == ids
    assert read_metrics.total < 0.15 * get_row_count(original, "sudoku_puzzles")


@pytest.mark.parametrize("listed_keys", [0, keys.MAX_LISTED_KEYS])
def test_index_lookup_matches_full_scan(original, monkeypatch, listed_keys):
    monkeypatch.setattr("puzzleshelf.plans.catalogue.MAX_LISTED_KEYS", listed_keys)
    cases = [
        ("sudoku_puzzles", [("Solver", "Host 0")]),
        ("sudoku_puzzles", [("Solver", "Host 1"), ("Constraints", "Rule 1")]),
        ("gas_puzzles", [("Constraints", "Rule 1"), ("Constraints", "Rule 2")]),
        (
            "pencil_puzzles",
            [("Type", "Kind 9"), ("Type", "Kind 9"), ("Solver", "Host 2")],
        ),
    ]
    for name, selections in cases:
        request = BrowseRequest(
            selections=[Selection(*selection) for selection in selections]
        )
        indexed_ids, scanned_ids = (
            values_of(
                browse.get_matching_rows(df, TABLE_SPECS[name], request), "puzzle_id"
            )
            for df in (original.candidates(name, request), original.table(name))
        )
        assert indexed_ids == scanned_ids and bool(scanned_ids) == (
            name != "gas_puzzles"
        )


def test_wide_view_shuffles_only_for_video_join(original, corrected, as_if_large):
    for version in (original, corrected[-1]):
        catalogue = Catalogue._whole(version.spark, version.contents)
        plan_lines = executed_plan(catalogue.wide).splitlines()
        [shuffle] = (line for line in plan_lines if "Exchange" in line)
        assert "video_id" in shuffle
        table_df = catalogue.table("crossword_puzzles")
        view_df = catalogue.wide.where("super_category = 'Crossword'").select(
            *table_df.columns
        )
        assert collect_sorted(view_df) == collect_sorted(table_df)


def test_single_edit_rewrites_one_partition_per_affected_table(corrected):
    def count_written_partitions(catalogue: Catalogue, version: int) -> dict[str, int]:
        return {
            name: len(partition_ids)
            for name in RECORD_KEYS
            for folder, partition_ids in catalogue.contents.tables[name].folders.items()
            if Path(folder).parent.name.startswith(f"{version:08d}")
        }

    affected_tables = (
        "puzzle",
        "sudoku_puzzles",
        "not_gas_puzzles",
        "crossword_puzzles",
    )
    assert count_written_partitions(corrected[0], 1) == dict.fromkeys(
        affected_tables, 1
    )
    assert count_written_partitions(corrected[0], 0)["puzzle"] == N_PARTITIONS - 1


def test_incremental_corrections_match_full_rebuild(
    spark, base, corrections, corrected, root
):
    moved_id, deleted_id, batches = corrections
    patched_df = edits.patch_puzzles(
        base.puzzle, create_df(spark, "cell_edits", sum(batches, []))
    )
    manifest_df = publish.package(replace(base, puzzle=patched_df), root)
    incremental = corrected[-1]
    rebuilt = Catalogue.open(spark, root)
    assert collect_sorted(incremental.manifest) == collect_sorted(manifest_df)

    def read_comparison_dfs(catalogue: Catalogue) -> list:
        digests_df = xor_bitmaps(
            catalogue.contents.read_with_patch(spark, DIGESTS), "digest"
        )
        tables = map(catalogue.table, ("puzzle", "sudoku_puzzles", "crossword_puzzles"))
        return [digests_df, catalogue.facet_index(), *tables]

    for actual_df, expected_df in zip(
        read_comparison_dfs(incremental), read_comparison_dfs(rebuilt)
    ):
        assert (
            actual_df.count() == expected_df.count()
            and actual_df.exceptAll(expected_df).isEmpty()
        )
    sudoku_ids = values_of(
        incremental.browse("sudoku_puzzles", RARE_SETTER_REQUEST).page, "puzzle_id"
    )
    crossword_ids = values_of(
        incremental.browse("crossword_puzzles", RARE_SETTER_REQUEST).page, "puzzle_id"
    )
    assert moved_id in crossword_ids and not {moved_id, deleted_id} & set(sudoku_ids)
    with rows_read(spark) as read_metrics:
        assert releases.compare(incremental, rebuilt).isEmpty()
    assert read_metrics.total < 2000


@pytest.mark.parametrize("named_ranges", [0, digest_tree.MAX_RANGES])
def test_release_diff_finds_changes_without_full_scan(
    spark, original, corrections, corrected, monkeypatch, named_ranges
):
    monkeypatch.setattr(digest_tree, "MAX_RANGES", named_ranges)
    moved_id, deleted_id = map(str, corrections[:2])
    with rows_read(spark) as read_metrics:
        changes = collect_sorted(
            releases.compare(original, corrected[-1]).drop("slot_value")
        )
    assert changes == sorted(
        [
            ("crossword_puzzles", moved_id, "added", None),
            ("puzzle", moved_id, "changed", "puzzle_title,super_category"),
            ("puzzle", deleted_id, "dropped", None),
            *product(
                ("sudoku_puzzles", "not_gas_puzzles"),
                (moved_id, deleted_id),
                ["dropped"],
                [None],
            ),
        ]
    )
    full_scan_rows = 2 * sum(get_row_count(original, name) for name in RECORD_KEYS)
    assert read_metrics.total < (0.05 if named_ranges else 0.4) * full_scan_rows
