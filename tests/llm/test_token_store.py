import struct
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from puzzleshelf.llm import queries, token_store
from puzzleshelf.llm.encoding import Encoder
from puzzleshelf.llm.token_store import StorageLayout, TokenStore
from tests.helpers import arrow_table, executed_plan, collect_sorted
from tests.llm.corpora import documents, generate_text

EOS_TOKEN_ID = 2
EDGE_CASE_CHARS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\0.,'!$é×÷ßя語😀\u0301"
]
EDGE_CASE_CHARS += ["  ", "'s", "'re", "the", "The", "42", "<|endoftext|>", "<|", "|>"]
TEXTS = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=30).map("".join)
)


@cache
def tokenizers(name: str = "byte_bpe_50k.json") -> tuple[Tokenizer, Encoder]:
    tokenizer_json = (
        Path(queries.tokenizer_file()).with_name(name).read_text(encoding="utf-8")
    )
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def reference_token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return [
        *tokenizers(name)[0].encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@given(texts=st.lists(TEXTS, max_size=8))
@settings(deadline=None, max_examples=400)
def test_chunked_encoding_matches_reference_tokenizer(name, texts):
    actual = tokenizers(name)[1].encode(pa.array(texts, pa.string()), EOS_TOKEN_ID)
    assert actual.to_pylist() == [reference_token_ids(text, name) for text in texts]


def stored(spark, root, rows, **options) -> TokenStore:
    store = TokenStore(spark, root)
    store.write(
        documents(spark, rows), queries.tokenizer_file(), end_id=EOS_TOKEN_ID, **options
    )
    return store


def test_handles_edge_case_rows(spark, root):
    rows = [(None, "no id"), (-5, None), (1, ""), (2, "a"), (2, "a"), (2, "b")]
    rows += [(3, generate_text(0, 100_000))]
    token_ids = [reference_token_ids(text) for _, text in rows]
    starts = accumulate(map(len, token_ids), initial=0)
    assert collect_sorted(stored(spark, root, reversed(rows)).documents()) == [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, token_ids)
    ]


@pytest.mark.parametrize(
    "encoding, named",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_files_have_configured_encoding_row_groups_and_page_indexes(
    spark, root, encoding, named
):
    layout = StorageLayout(
        encoding, row_group_bytes=8 << 10, page_bytes=1 << 10, page_rows=4
    )
    stored(
        spark, root, [(i, generate_text(i, 200)) for i in range(1200)], layout=layout
    )
    for file in Path(root, "tokens").glob("*.parquet"):
        metadata = pq.read_metadata(file)
        doc_id_column = metadata.row_group(0).column(0)
        ids_column = metadata.row_group(0).column(4)
        assert metadata.num_row_groups > 1 and named in ids_column.encodings
        assert doc_id_column.has_column_index and ids_column.has_offset_index


def test_selective_reads_use_predicate_pushdown_and_column_pruning(
    spark, root, configure
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    rows = [(i, generate_text(i, i % 9), None, f"{-i % 7}") for i in range(300)]
    store = stored(spark, root, rows, order=["source"])
    stream = [
        token_id
        for row in sorted(rows, key=lambda row: row[3])
        for token_id in reference_token_ids(row[1])
    ]
    for start, end in [
        (0, 1),
        (17, 1500),
        (len(stream) - 3, 10**9),
        (10**8, 10**9),
        (5, 5),
    ]:
        chunks = collect_sorted(store.token_range(start, end), "start", "ids")
        assert [token_id for _, ids in chunks for token_id in ids] == stream[start:end]
    assert "GreaterThanOrEqual(offset" in executed_plan(store.token_range(17, 1500))
    plan = executed_plan(
        store.documents().where("doc_id = 7").select("start", "n_tokens")
    )
    assert "EqualTo(doc_id,7)" in plan and "ids:" not in plan


def test_preserves_stored_order_across_splits_without_shuffle(
    spark, root, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = [(-i % 97, generate_text(i, 10 + i % 30)) for i in range(600)]
    input_dir = tmp_path / "docs"
    input_dir.mkdir()
    for part_id, part_rows in (
        ("9", rows[:50]),
        ("10", rows[50:400]),
        ("11", rows[400:]),
    ):
        table = arrow_table("doc_id bigint, text string", part_rows)
        pq.write_table(table, input_dir / f"part-{part_id}.parquet", row_group_size=20)
    docs = spark.read.parquet(str(input_dir))
    store = TokenStore(spark, root)
    store.write(docs, queries.tokenizer_file(), end_id=EOS_TOKEN_ID, order="stored")
    token_ids = [reference_token_ids(text) for _, text in rows]
    starts = accumulate(map(len, token_ids), initial=0)
    assert collect_sorted(store.documents(), "start", "ids") == list(
        zip(starts, token_ids)
    )
    chunks = collect_sorted(store.token_range(5000, 9000), "start", "ids")
    assert sum((ids for _, ids in chunks), []) == sum(token_ids, [])[5000:9000]
    plan = executed_plan(
        token_store._shard_by_file_split(docs, docs.columns, StorageLayout())
    )
    assert docs.rdd.getNumPartitions() > 8 and " Exchange" not in plan


def test_empty_input_returns_no_rows(spark, root):
    assert collect_sorted(stored(spark, root, []).documents()) == []


def test_sample_corpus_matches_reference(spark, data_dir):
    expected, start = [], 0
    for doc_id, text in collect_sorted(
        queries.read_corpus_table(spark, data_dir), "doc_id", "text"
    ):
        ids = reference_token_ids(text)
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert collect_sorted(queries.token_stream(spark, data_dir)) == expected
