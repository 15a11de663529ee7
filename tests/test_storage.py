"""Tests for exports, versioning, change logs and scratch storage."""

import csv
import json
import re
from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from puzzleshelf.operators.digest_tree import find_differing_keys, build_digest_tree
from puzzleshelf.sources import changelog, exports, scratch, versions
from puzzleshelf.sources.changelog import ChangeLog, LoggedTable
from puzzleshelf.sources.clustering import Clustering, write_clustered
from puzzleshelf.sources.keys import KeySet
from puzzleshelf.sources.partitions import Partitioning, write_partitioned
from puzzleshelf.sources.tables import table_path, write_table
from puzzleshelf.sources.versions import VersionedFolder
from tests.helpers import executed_plan, create_df, collect_sorted

# Synthetic titles covering whitespace, escaping, Unicode and null edge cases.
TITLES = [
    "a\nb",
    "a\r\nb",
    "x\r",
    " pad ",
    '"q", r',
    "back\\",
    '\\"',
    "#1",
    "é😀\u2028",
    None,
]
SCHEMA = (
    "Id int, `A. Title` string, Date date, Tags array<string>, Card struct<a: string>"
)
ROWS = [
    (i, title, date(2023, 7, 3), [title, ""], {"a": title})
    for i, title in enumerate(TITLES)
]
ROWS.append((99, "x" * 50_000, None, None, None))


def test_csv_uses_standard_dialect_and_round_trips(spark, root):
    df = create_df(spark, SCHEMA, ROWS).repartition(3)
    exports.write_csv(df, root)
    assert collect_sorted(exports.read_csv(spark, root, df.schema)) == ROWS
    titles = {}
    for path in Path(root).glob("part-*"):
        assert path.read_bytes().startswith(b"Id,A. Title,Date,Tags,Card\r\n")
        with path.open(newline="", encoding="utf-8") as file:
            titles |= {
                int(row["Id"]): row["A. Title"]
                for row in csv.DictReader(file, strict=True)
            }
    assert titles == {row[0]: row[1] or "" for row in ROWS}


def test_empty_csv_export_includes_header(spark, root):
    exports.write_csv(create_df(spark, SCHEMA, ROWS).where("Id < 0"), root)
    file_contents = [path.read_bytes() for path in Path(root).glob("part-*")]
    assert file_contents == [b"Id,A. Title,Date,Tags,Card\r\n"]


def test_ndjson_preserves_nulls_and_writes_one_line_per_row(spark, root):
    df = create_df(spark, SCHEMA, ROWS)
    exports.write_ndjson(df, root)
    assert collect_sorted(exports.read_ndjson(spark, root, df.schema)) == [
        (*row, 5) for row in ROWS
    ]


def test_json_documents_contain_expected_page_rows(spark, as_if_large, root):
    df = create_df(spark, SCHEMA, ROWS)
    documents_df = exports.build_json_documents(df, ["Id"], page_size=4)
    actual = collect_sorted(documents_df)
    assert [row[:2] for row in actual] == sorted(
        product(exports.JSON_SHAPES, (1, 2, 3))
    )
    for shape, page_no, n_rows, first_id, last_id, json_text in actual:
        page = json.loads(json.dumps(ROWS[4 * page_no - 4 : 4 * page_no], default=str))
        objects = [dict(zip(df.columns, row)) for row in page]
        expected = {
            "default": {"columns": df.columns, "rows": page},
            "array": objects,
            "object": {str(row["Id"]): row for row in objects},
        }
        assert (n_rows, first_id, last_id) == (
            len(page),
            str(page[0][0]),
            str(page[-1][0]),
        )
        assert json.loads(json_text) == expected[shape]
    exports.write_json_documents(documents_df, root)
    written_df = spark.read.text(root)
    assert collect_sorted(written_df, "shape", "value") == collect_sorted(
        documents_df, "shape", "json_text"
    )


def test_clustered_files_cover_separate_ranges(spark, as_if_large, root):
    df = spark.range(4000).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id % 50)) AS tag"
    )
    clustered_df = write_clustered(
        df, root, "tags", Clustering(("tag", "id"), ("tag",))
    )
    assert collect_sorted(clustered_df) == collect_sorted(df)
    files = Path(table_path(root, "tags")).glob("*.parquet")
    tag_stats = [
        pq.read_metadata(file).row_group(0).column(1).statistics for file in files
    ]
    assert sum(stats.min <= "25" <= stats.max for stats in tag_stats) <= 2
    assert sum(stats.max == "hot" for stats in tag_stats) >= 2


def test_key_lookup_reads_single_bucket_sorted_by_value(spark, root):
    df = spark.range(4000).selectExpr("id", "hash(id) AS tag")
    bucket_spec = Partitioning("id", 32)
    table = write_partitioned(df, f"{root}/full", bucket_spec, ["id", "tag"])
    assert (
        collect_sorted(table.read_bucketed(spark)) == collect_sorted(df)
        and table.totals.n_rows == 4000
    )
    [file] = table.read_near(KeySet.of(spark.range(7, 8))).inputFiles()
    bucket_data = pq.read_table(file).to_pydict()
    assert 7 in bucket_data["id"] and bucket_data["tag"] == sorted(bucket_data["tag"])
    assert table.read_bucketed(spark).where("id = 7").count() == 1
    for i, partitioning in enumerate([bucket_spec, bucket_spec._replace(range_bits=4)]):
        empty_table = write_partitioned(
            df.where("id < 0"), f"{root}/{i}", partitioning, ["id"]
        )
        assert (
            empty_table.totals == (0, 0) and empty_table.read_bucketed(spark).isEmpty()
        )


def test_deep_digest_tree_finds_all_differing_keys(spark):
    old_df = spark.range(-3000, 3000).selectExpr("id", "if(id = 5, NULL, '') AS cell")
    new_df = (
        spark.range(-2999, 3001)
        .selectExpr("id", "'' AS cell")
        .union(old_df.where("id = 9"))
    )
    trees = [
        build_digest_tree({"t": df}, {"t": "id"}, depth)
        for df, depth in ((old_df, 3), (new_df, 4))
    ]
    materialized_trees = map(scratch.materialize, trees)
    assert collect_sorted(find_differing_keys(*materialized_trees, depth=3)) == [
        (-3000,),
        (5,),
        (9,),
        (3000,),
    ]


def test_tables_are_never_overwritten(spark, root):
    write_table(spark.range(1), root, "numbers")
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(2), root, "numbers")


def test_only_committed_versions_are_visible(spark, root):
    folder = VersionedFolder(spark, root)
    with folder.new_version() as first, pytest.raises(FileNotFoundError):
        folder.current()
    with pytest.raises(OSError), folder.new_version():
        raise OSError("stopped by the test")
    assert folder.current() == first
    with folder.new_version() as second:
        assert folder.current() == first
    assert folder.versions() == [(0, first), (1, second)]


def test_change_log_preserves_upserts_and_deletes_across_compactions(
    spark, root, monkeypatch
):
    monkeypatch.setattr(changelog, "MERGE_WIDTH", 2)
    keyed_table = LoggedTable("keyed", "id int, batch int", ("id",))
    append_only_table = LoggedTable("appended", "id int, batch int")
    log, expected = ChangeLog(spark, root), {}
    for batch in range(7):
        assert collect_sorted(log.read(keyed_table)) == sorted(expected.items())
        rows = [(batch, batch), (10 + batch, batch), (99, batch)]
        upserts_df = create_df(spark, keyed_table.schema, rows)
        deletes_df = create_df(spark, "id int", [(batch - 2,)])
        log.commit(
            {
                keyed_table: keyed_table.with_deletions(upserts_df, deletes_df),
                append_only_table: upserts_df,
            }
        )
        expected.update(rows)
        expected.pop(batch - 2, None)
    assert collect_sorted(log.read(keyed_table)) == sorted(expected.items())
    assert collect_sorted(
        log.read(keyed_table, create_df(spark, "id int", [(1,), (10,)]))
    ) == [(10, 0)]
    assert log.read(append_only_table).count() == 21


def test_long_change_log_reads_few_folders_and_buckets(
    spark, root, configure, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    monkeypatch.setattr(versions, "_MARKERS_PER_GROUP", 7)
    table = LoggedTable("appended", "id bigint", filed_by="id")
    log = ChangeLog(spark, root)
    for batch in range(40):
        log.commit({table: spark.range(batch, batch + 1, numPartitions=1)})
    assert collect_sorted(log.read(table)) == list(zip(range(40)))
    assert len({file.rpartition("/")[0] for file in log.read(table).inputFiles()}) == 4
    matched_df = log.read(table, matching=create_df(spark, "id int", [(3,), (38,)]))
    assert collect_sorted(matched_df) == [(3,), (38,)]
    assert re.search(
        r"PushedFilters: \[.*In\(_bucket, \[\d+,\d+\]", executed_plan(matched_df)
    )


def test_checkpoint_folder_defaults_to_warehouse_in_local_mode(
    spark, root, monkeypatch
):
    monkeypatch.setattr(
        type(spark), "conf", property(lambda _: {"spark.sql.warehouse.dir": root})
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.get_checkpoint_folder(spark).startswith(f"{root}/")


def test_scratch_cleanup_removes_only_tables_created_in_context(spark):
    existing_df = scratch.materialize(spark.range(3))
    with scratch.short_lived_steps(spark):
        [file] = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
        assert scratch.get_checkpoint_folder(spark).removeprefix("file:") in file
        assert spark.read.parquet(file).count() == 1
    with pytest.raises(AnalysisException):
        spark.read.parquet(file)
    assert existing_df.count() == 3


def test_cluster_requires_configured_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_SETTING: "hdfs:///work"}
    )
    assert scratch.new_folder(configured_session, "step").startswith("hdfs:///work/")
