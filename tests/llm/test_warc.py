import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest

from puzzleshelf.llm import queries, warc
from puzzleshelf.llm.warc import read_warc, write_warc
from puzzleshelf.llm.warc_records import GZIP_MAGIC, ArchiveFile, compress_record
from tests.helpers import create_df, collect_sorted
from tests.llm.corpora import generate_text, with_conflicting_columns


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    return compress_record({"WARC-Type": "resource"}, block, level)


def digest(html: str) -> str:
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def read_in_ranges(archive: bytes, split_bytes: int) -> list[bytes | None]:
    bounds = pairwise([*range(0, len(archive), split_bytes), len(archive)])
    return [
        record.block if record.headers else None
        for start, end in bounds
        for record in ArchiveFile(pa.BufferReader(archive)).records(start, end)
    ]


@pytest.mark.parametrize("size", [1, 2, 61, 8192, 70_000, 10**7])
def test_splits_read_each_record_once_despite_embedded_gzip_headers(size):
    random_bytes = random.Random(0).randbytes(200 if size < 100 else 1_200_000)
    # Synthetic payloads that mimic archives, stored uncompressed to expose their gzip magic bytes.
    fake_archives = [
        GZIP_MAGIC * 9,
        gzip.compress(b"no record"),
        make_gzip_member(b"inner") * 3,
        make_gzip_member(b"x")[:-3],
    ]
    blocks = [
        b"",
        *fake_archives,
        random_bytes,
        make_gzip_member(b"inner") * (2 if size < 8192 else 300),
        b"\r\n\r\n",
    ]
    assert (
        read_in_ranges(
            b"".join(make_gzip_member(block, level=0) for block in blocks), size
        )
        == blocks
    )


@pytest.mark.parametrize("size", [1, 50, 10**6])
def test_corruption_is_reported_without_losing_valid_records(size):
    # Deliberately corrupt test data.
    parts = [
        b"junk",
        make_gzip_member(b"a"),
        make_gzip_member(b"b"),
        make_gzip_member(b"lost")[:-5],
        make_gzip_member(b"c"),
        make_gzip_member(b"d"),
    ]
    assert read_in_ranges(b"".join(parts), size) == [None, b"a", b"b", None, b"c", b"d"]
    assert read_in_ranges(b"".join(parts[1:4]), size) == [b"a", b"b", None]


def test_edge_case_rows_round_trip_with_small_splits(spark, tmp_path, as_if_large):
    output_dir = str(tmp_path / "a folder, 100% é")
    long_text = generate_text(0, 200_000, "cc")
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/\r\nWARC-Type: x", "é\r\n\r\n"),
    ]
    rows += [
        (4, "u", long_text),
        (4, "u", long_text),
        (None, "u", long_text),
        (5, "u", "same"),
        (5, "v", "same"),
    ]
    rows += [(page_id, "u", "hot") for page_id in range(10, 200)]
    fetched_at = datetime(2026, 1, 5, tzinfo=UTC)
    files_df = write_warc(pages(spark, rows), output_dir, fetched_at=fetched_at)
    assert sum(count for _, count, _ in collect_sorted(files_df)) == len(rows)
    records_df = read_warc(spark, output_dir, split_bytes=100_000)
    assert collect_sorted(
        records_df, "page_id", "url", "refers_to", "payload_bytes", "payload"
    ) == [
        (None, "u", 4, len(long_text.encode()), None),
        (1, "about:blank", 2, 0, None),
        (2, "about:blank", None, 0, b""),
        (3, "http://a.example/%0D%0AWARC-Type:%20x", None, 6, "é\r\n\r\n".encode()),
        *[(4, "u", None, len(long_text.encode()), long_text.encode())] * 2,
        (5, "u", 5, 4, None),
        (5, "v", None, 4, b"same"),
        *((page_id, "u", 199, 3, None) for page_id in range(10, 199)),
        (199, "u", None, 3, b"hot"),
    ]
    hot_key_df = (
        records_df.where("page_id >= 10")
        .select("record_type", "payload_digest", "date")
        .distinct()
    )
    assert collect_sorted(hot_key_df) == [
        (record_type, digest("hot"), fetched_at)
        for record_type in ("response", "revisit")
    ]


def test_archives_are_standard_gzip_and_small_payloads_are_not_deduplicated(
    spark, root
):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_warc(pages(spark, rows), root, min_revisit_bytes=3)
    records = collect_sorted(
        read_warc(spark, root), "page_id", "record_type", "record_id"
    )
    assert [record_type for _, record_type, _ in records] == [
        "response",
        "response",
        "revisit",
        "response",
    ]
    text = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(root).iterdir()
    ).decode()
    assert (
        text.count("WARC/1.1\r\n") == 4
        and f"WARC-Refers-To: {records[3][2]}\r\n" in text
    )
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, rows), root)


def test_empty_table_round_trip(spark, root):
    assert (
        collect_sorted(write_warc(pages(spark, []), root))
        == collect_sorted(read_warc(spark, root))
        == []
    )


def test_sample_pages_round_trip(spark, data_dir):
    rows = collect_sorted(
        queries.read_corpus_table(spark, data_dir, "pages"), "page_id", "html"
    )
    max_id_by_html = {html: page_id for page_id, html in rows}
    assert collect_sorted(queries.warc_round_trip(spark, data_dir)) == [
        (page_id, len(html.encode()), digest(html))
        + (
            ("response", None)
            if max_id_by_html[html] == page_id
            else ("revisit", max_id_by_html[html])
        )
        for page_id, html in rows
    ]


def test_converts_s3a_uri_for_pyarrow():
    # The bucket name is a placeholder.
    assert (
        warc.to_arrow_uri("s3a://example-bucket/a b/s3a:")
        == "s3://example-bucket/a%20b/s3a:"
    )
