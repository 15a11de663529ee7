"""Store a corpus as token ids in Parquet list columns, laid out for selective reads.

``tokens`` has one row per document, in shards numbered in stream order. Each row stores its
``offset`` within its shard, and ``shards`` stores each shard's start position. This allows the ids
to be written in one pass, while a stream range still maps to a filter on two sorted columns.
"""

import math
import os
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    input_file_block_start,
    input_file_name,
    least,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)

from puzzleshelf.functions import ColumnLike
from puzzleshelf.llm.arrays import is_run_start, reduce_runs
from puzzleshelf.llm.batches import release_memory, small_batches
from puzzleshelf.llm.encoding import Encoder
from puzzleshelf.operators.reshape import alias_columns
from puzzleshelf.operators.sizing import estimate_input_bytes, is_plain_scan
from puzzleshelf.sources.scratch import materialize

_TOKEN_SCHEMA = "doc_id long, shard long, offset long, n_tokens long, ids array<int>"
_SHARD_SCHEMA = "shard long, shard_start long, shard_end long"
_BATCHES_PER_RELEASE = 16
_FILE_SIZE_BITS = 40


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding for token ids, and target sizes for shard input, row groups and pages."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    shard_bytes: int = 128 << 20
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def options(self) -> dict[str, object]:
        """Return Parquet writer options. The page index (offsets, min/max) is added by default."""
        use_dictionary = {"dictionary": True, "delta": False}[self.encoding]
        return {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": 1,
            # V2 pages delta-encode integers unless they are dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": use_dictionary,
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes a tokenized corpus in ``folder``."""

    spark: SparkSession
    folder: str

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKEN_SCHEMA).parquet(f"{self.folder}/tokens")

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    def _placed(self, tokens: DataFrame) -> DataFrame:
        # Safe to broadcast: one short row per file is smaller than Spark's own file listing.
        start = col("shard_start") + col("offset")
        return tokens.join(broadcast(self._shards()), "shard").select(
            "doc_id", start.alias("start"), "n_tokens", "ids"
        )

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start`` in the stream, ``n_tokens`` and ``ids``.

        No token data is read unless ``ids`` is selected. If the stream is ordered by id, a filter
        on ``doc_id`` also skips row groups and pages.
        """
        return self._placed(self._tokens())

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return ``documents`` sliced to the stream range ``[start, end)``, reading few others."""
        shards = self._shards().where(
            (col("shard_end") > start) & (col("shard_start") < end)
        )
        first_shard, last_shard, first_start, last_start = shards.agg(
            F.min("shard"), F.max("shard"), F.min("shard_start"), F.max("shard_start")
        ).first()
        if first_shard is None or end <= start:
            return self.documents().limit(0)
        shard, offset = col("shard"), col("offset")
        start_candidates = self._tokens().where(
            (shard == first_shard) & (offset <= start - first_start)
        )
        first_offset = start_candidates.agg(F.max(offset)).first()[0] or 0
        overlapping = self._tokens().where(
            ((shard > first_shard) | (shard == first_shard) & (offset >= first_offset))
            & (
                (shard < last_shard)
                | (shard == last_shard) & (offset < end - last_start)
            )
        )
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(end)) - slice_start
        ids = F.slice(
            "ids", (slice_start - col("start") + 1).cast("int"), length.cast("int")
        )
        sliced_columns = alias_columns(start=slice_start, n_tokens=length, ids=ids)
        return self._placed(overlapping).select("doc_id", *sliced_columns)

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        *,
        end_id: int,
        order: Sequence[ColumnLike] | Literal["stored"] = (),
        layout: StorageLayout = StorageLayout(),
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> None:
        """Tokenize each text in full, append ``end_id``, and write sorted by ``order``, then id.

        ``order="stored"`` preserves the file and row order of ``docs`` and needs no shuffle. Input
        that is not a plain file scan is materialized first.

        The folder must be new, and is readable once ``shards`` is written. Null text encodes to
        just ``end_id``. Null ids sort first, ties on id are broken by text, and duplicate rows are
        preserved. Other columns are ignored, and empty input produces an empty store.
        """
        sc = self.spark.sparkContext
        tokenizer_broadcast = sc.broadcast(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Each task has one core, and every extra thread would retain its own memory.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            yield from _encode_batches(batches, tokenizer_broadcast.value, end_id)
            release_memory()

        doc_id = col(id_column).cast("long")
        text = col(text_column).cast("string")
        columns = alias_columns(doc_id=doc_id, text=text)
        if order == "stored":
            texts = _shard_by_file_split(docs, columns, layout)
        else:
            texts = _shard_by_range(docs, columns, struct(*order, doc_id), layout)
        tokens = texts.mapInArrow(encode_shard, _TOKEN_SCHEMA)
        with small_batches(self.spark):
            tokens.write.options(**layout.options()).parquet(f"{self.folder}/tokens")
        end = F.sum("size").over(Window.orderBy("shard"))
        sizes = self._tokens().groupBy("shard").agg(F.sum("n_tokens").alias("size"))
        shards = sizes.select(
            "shard", *alias_columns(shard_start=end - col("size"), shard_end=end)
        )
        shards.write.parquet(f"{self.folder}/shards")


def _shard_by_range(
    docs: DataFrame, columns: Sequence[Column], sort_key: Column, layout: StorageLayout
) -> DataFrame:
    texts = docs.select(sort_key.alias("place"), *columns)
    return (
        texts.repartitionByRange(_shard_count(texts, layout), "place")
        .sortWithinPartitions("place", "text")
        .select(spark_partition_id().cast("long").alias("shard"), "doc_id", "text")
    )


def _shard_by_file_split(
    docs: DataFrame, columns: Sequence[Column], layout: StorageLayout
) -> DataFrame:
    """Assign one shard per file split, numbered by file index and the split's byte offset."""
    docs = docs if is_plain_scan(docs) else materialize(docs)
    source_columns = alias_columns(
        file=input_file_name(), split=input_file_block_start()
    )
    texts = docs.select(*source_columns, *columns)
    # Safe to collect: Spark already holds the file listing. Longer names have higher part numbers.
    file_names = (row.file for row in texts.select("file").distinct().collect())
    files = pa.array(
        sorted(file_names, key=lambda name: (len(name), name)), pa.string()
    )
    base_shard_ids = pa.table(
        {"file": files, "first": np.arange(len(files)) << _FILE_SIZE_BITS}
    )
    return (
        texts.join(broadcast(docs.sparkSession.createDataFrame(base_shard_ids)), "file")
        .selectExpr("first + split AS shard", "doc_id", "text")
        .coalesce(_shard_count(texts, layout))
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize this task's shards in sequence, yielding rows with their offset in the shard."""
    encoder, last_shard, last_end = None, -1, 0
    for batch_index, batch in enumerate(filter(len, batches)):
        encoder = encoder or Encoder(tokenizer_json)
        if batch_index % _BATCHES_PER_RELEASE == 0:
            release_memory()
        ids = encoder.encode(batch["text"], end_id)
        shards = batch["shard"].to_numpy()
        bounds = ids.offsets.to_numpy().astype(np.int64)
        offsets = bounds[:-1] - reduce_runs(
            np.minimum, bounds[:-1], is_run_start(shards)
        )
        offsets[shards == last_shard] += last_end
        last_shard = shards[-1]
        last_end = offsets[-1] + len(ids[-1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": shards,
                "offset": offsets,
                "n_tokens": np.diff(bounds),
                "ids": ids,
            }
        )


def _shard_count(texts: DataFrame, layout: StorageLayout) -> int:
    """Estimate the shard count from input file size, or from text size if not read from files."""
    n_bytes = estimate_input_bytes(texts) if texts.inputFiles() else math.inf
    if n_bytes >= 2**62:
        n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(
        texts.sparkSession.sparkContext.defaultParallelism,
        -(-n_bytes // layout.shard_bytes),
    )


def with_checksums(documents: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, the unsigned CRC-32 of the ids as little-endian int32."""

    def replace_ids(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = batch["ids"].values.to_numpy().astype("<i4", copy=False)
        bounds = pairwise(batch["ids"].offsets.to_pylist())
        checksums = pa.array(
            [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
        )
        return batch.drop_columns("ids").append_column("ids_crc32", checksums)

    schema = f"{documents.drop('ids').schema.toNullable().toDDL()}, ids_crc32 long"
    checksummed = documents.mapInArrow(
        lambda batches: map(replace_ids, batches), schema
    )
    with small_batches(documents.sparkSession):
        return materialize(checksummed)
