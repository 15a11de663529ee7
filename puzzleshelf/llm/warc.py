"""Write pages to WARC archives, and read archives in parallel by byte ranges.

Tasks open the files through PyArrow, so a folder may be on a shared disk, HDFS, S3 or GCS. For
S3 and GCS, PyArrow reads credentials from its own environment, not from the Hadoop configuration.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    length,
    lit,
    sequence,
    sha2,
)
from pyspark.sql.pandas.types import from_arrow_schema

from puzzleshelf.llm.arrays import SLICE_BYTES, iter_text_slices
from puzzleshelf.llm.warc_records import (
    ArchiveFile,
    Record,
    compress_record,
    format_head,
    sha1_base32,
    split_message,
)
from puzzleshelf.operators.reshape import alias_columns, record
from puzzleshelf.operators.sizing import repartition_small_input
from puzzleshelf.operators.skew import lookup
from puzzleshelf.sources.files import list_names, resolve_hadoop_path
from puzzleshelf.sources.scratch import materialize

NO_URL = "about:blank"
# The WARC 1.1 profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.string(),
        "refers_to": pa.string(),
        "payload_bytes": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def to_arrow_uri(hadoop_path: str) -> str:
    """Convert a Hadoop path to a PyArrow URI by percent-encoding it and mapping s3a and s3n to s3."""
    return quote(re.sub("^s3[an]:", "s3:", hadoop_path), safe="/:@")


def _resolve_filesystem(hadoop_path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(to_arrow_uri(hadoop_path))


def _format_target_uri(url: str | None) -> str:
    return (
        _INVALID_HEADER_CHARS.sub(lambda match: quote(match[0]), url) if url else NO_URL
    )


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['page_id']} {_format_target_uri(page['url'])} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_page(
    page: dict, original: dict | None, html: bytes, date: str, level: int
) -> bytes:
    digest = sha1_base32(html)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(html),
    }
    http_head = format_head("HTTP/1.1 200 OK", http_headers)
    if original in (None, page):
        return compress_record(headers, http_head + html, level)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest),
        "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return compress_record(headers, http_head, level)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
    level: int = 6,
) -> DataFrame:
    """Archive each ``page_id``, ``url`` and ``html`` in a new folder, and return the files written.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response record and the others become revisit records. Each task streams to a
    temporary file and renames it on completion, so a retried task overwrites its own output.

    Null html becomes an empty payload, and a missing URL is written as ``about:blank``. Null ids
    rank lowest, and ties are broken by URL. Duplicate rows are all written, with the same record
    type. Other columns are ignored, and empty input produces an empty folder.
    """
    spark = pages.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, folder)
    hadoop_fs.mkdirs(hadoop_path)
    qualified_path = hadoop_fs.makeQualified(hadoop_path).toString()
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        arrow_fs, path = _resolve_filesystem(qualified_path)
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{path}/_{uuid.uuid4().hex}"
        n_records = 0
        with arrow_fs.open_output_stream(temp_path, None, SLICE_BYTES) as output:
            for batch in chain([first_batch], batches):
                for row_slice in iter_text_slices(batch["html"]):
                    for row in batch[row_slice].to_pylist():
                        output.write(_serialize_page(**row, date=date, level=level))
                n_records += len(batch)
            n_bytes = output.tell()
        arrow_fs.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch(
            {"file": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )

    page = record(page_id=col("page_id").cast("long"), url=col("url").cast("string"))
    html = coalesce(col("html").cast("binary"), lit(b""))
    payloads = repartition_small_input(
        pages.select(*alias_columns(page=page, html=html)), "page"
    )
    payloads = payloads.withColumn("hash", sha2("html", 256))
    originals = materialize(
        payloads.where(length("html") >= min_revisit_bytes)
        .groupBy("hash")
        .agg(*alias_columns(original=F.max("page"), copies=count("*")))
        .where("copies > 1")
    )
    pages_with_originals = lookup(
        payloads, originals, ["hash"], "left", spread_by=["page"]
    )
    return materialize(
        pages_with_originals.select("page", "original", "html").mapInArrow(
            write_partition, "file string, n_records long, n_bytes long"
        )
    )


def _record_to_row(file_path: str, warc_record: Record) -> tuple:
    """Convert a WARC record to a row matching ``_RECORD_SCHEMA``."""
    get_header = warc_record.headers.get
    record_type = get_header("warc-type", "damaged")
    http_headers = {}
    payload = warc_record.block
    if get_header("content-type", "").startswith("application/http"):
        http_headers, payload = split_message(warc_record.block)
    if record_type == "revisit":
        digest = get_header("warc-payload-digest", "").removeprefix("sha1:")
        payload_fields = http_headers.get("content-length"), digest or None, None
    elif record_type == "damaged":
        payload_fields = None, None, None
    else:
        payload_fields = str(len(payload)), sha1_base32(payload), payload
    names = (
        "warc-record-id",
        "warc-target-uri",
        "warc-date",
        "page-id",
        "refers-to-page-id",
    )
    return (
        file_path,
        warc_record.offset,
        warc_record.end - warc_record.offset,
        record_type,
        *map(get_header, names),
        *payload_fields,
    )


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        arrow_fs, path = _resolve_filesystem(split["path"])
        with arrow_fs.open_input_file(path) as file:
            for warc_record in ArchiveFile(file).records(split["start"], split["end"]):
                rows.append(_record_to_row(split["path"], warc_record))
                buffered_bytes += (
                    len(warc_record.block) + warc_record.end - warc_record.offset
                )
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)


def read_warc(
    spark: SparkSession, path: str, *, split_bytes: int | None = None
) -> DataFrame:
    """Read the ``.warc.gz`` files under ``path`` into a DataFrame with one row per record.

    Files are split into ranges of ``split_bytes``: by default 128 MB, or less to keep all cores busy.
    Each task scans its range for the gzip magic bytes, validates a member by decoding it, and reads
    the records that start inside the range.

    The columns are ``file``, ``offset``, ``length``, ``record_type``, ``record_id``, ``url``,
    ``date``, ``page_id``, ``refers_to`` (a revisit's original page id), ``payload_bytes``,
    ``payload_digest`` (base32 SHA-1) and ``payload``. Revisit records have a size and digest but a
    null payload. Unparseable byte ranges produce a row of type ``damaged``, and an empty folder
    returns no rows.
    """
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    files = listing.select("path", "length").where("length > 0")
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism
    split_size = split_bytes or min(max(bytes_per_core, SLICE_BYTES), 128 << 20)
    starts = explode(sequence(lit(0), col("length") - 1, lit(split_size)))
    end = least(col("start") + split_size, "length")
    ranges = files.withColumn("start", starts).select("path", "start", end.alias("end"))
    records = ranges.repartitionByRange(
        2 * (total_bytes // split_size + 1), "path", "start"
    ).mapInArrow(_read_ranges, from_arrow_schema(_RECORD_SCHEMA))
    numeric_columns = {
        name: col(name).try_cast("long")
        for name in ("page_id", "refers_to", "payload_bytes")
    }
    return records.withColumns(
        {**numeric_columns, "date": col("date").try_cast("timestamp")}
    )
