"""Exact substring deduplication: remove passages that also occur in an earlier document.

The corpus is split into phrases by prefix-free parsing, and its suffixes are sorted using the
suffix arrays of the dictionary and the parse. Duplicates are found by comparing adjacent suffixes.

Equal substrings have the same first trigger, so the dictionary is sharded by each phrase's closing
trigger. Each shard sorts its suffixes independently, up to the minimum duplicate length:

1. Count triggers in each block of documents and find those that occur in multiple documents.
   Duplicates can only contain these shared triggers, so the rest of the corpus is pruned.
2. Shuffle each phrase that ends with a shared trigger to its shard, along with the start of the
   parse that follows it.
3. Sort each shard and send the positions of substrings seen in an earlier document back to their
   blocks.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length, pmod, xxhash64

from puzzleshelf.llm.arrays import (
    to_binary_array,
    factorize_rows,
    expand_counts,
    is_run_start,
    reduce_runs,
    mix_bits,
    gather_substrings,
    to_byte_buffer,
)
from puzzleshelf.llm.documents import select_id_and_text
from puzzleshelf.llm.packets import (
    PACKET_SCHEMA,
    Post,
    as_records,
    apply_per_partition,
    compress,
    decompress,
    pack_local_state,
    read_local_state,
    forward_local_state,
)
from puzzleshelf.llm.prefix_free import TriggerRule, sort_suffixes
from puzzleshelf.operators.sizing import get_shuffle_partitions

_COUNT_DTYPE = np.dtype([("trigger", "<u4"), ("count", "<u2")])
_HOT_FLAG_DTYPE = np.dtype([("trigger", "<u4"), ("hot", "?")])
_STARTS_DTYPE = np.dtype([("first", "<u4"), ("count", "u1")])

# Batch size small enough for the suffix sort to fit in a CPU core's cache.
_EXCERPTS_PER_SORT = 1000

_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def _hash_strings(strings: np.ndarray) -> np.ndarray:
    words = np.zeros((len(strings), -(-strings.shape[1] // 8)), np.uint64)
    words.view(np.uint8)[:, : strings.shape[1]] = strings
    words ^= words >> np.uint64(32)
    factors = mix_bits(np.arange(1, words.shape[1] + 1, dtype=np.uint64)) | np.uint64(1)
    return mix_bits(words @ factors)


class _Block(NamedTuple):
    """Documents concatenated in a deterministic order, so offsets are stable across reads."""

    ids: pa.Array
    data: np.ndarray
    bounds: np.ndarray


def _read_block(docs: pa.Table) -> _Block:
    ordered = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return _Block(
        ordered["doc_id"].combine_chunks(), *to_byte_buffer(decompress(ordered["text"]))
    )


@dataclass(frozen=True)
class _DuplicateSubstringSearch:
    """Per-partition stages of the search, run over ``parts`` blocks and ``parts`` shards."""

    triggers: TriggerRule
    parts: int
    hot_count: int
    post: Post

    @property
    def excerpt_layout(self) -> np.dtype:
        """Record dtype for a trigger and its surrounding text.

        ``place`` is the trigger's offset in its block. ``lead`` and ``tail`` are the number of
        bytes included before and after it.
        """
        text = ("text", "u1", (self.triggers.depth + self.triggers.margin,))
        return np.dtype(
            [("doc_id", "<i8"), ("place", "<u4"), ("lead", "u1"), ("tail", "u1"), text]
        )

    def _keys(self, data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a key per substring, with its shard in the high 32 bits and a hash in the low."""
        hashes = _hash_strings(gather_substrings(data, starts, length))
        return (hashes % np.uint64(self.parts << 32)).astype(np.int64)

    def _find_triggers(
        self, block: _Block
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the offset, row and key of each trigger fully inside a document with an id."""
        offsets = self.triggers.find(block.data)
        rows, _ = expand_counts(np.diff(np.searchsorted(offsets, block.bounds)))
        has_id = block.ids.is_valid().to_numpy(zero_copy_only=False)
        is_valid = has_id[rows] & (
            offsets + self.triggers.width <= block.bounds[rows + 1]
        )
        offsets, rows = offsets[is_valid], rows[is_valid]
        return offsets, rows, self._keys(block.data, offsets, self.triggers.width)

    def _entries(self, excerpts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each excerpt's entry index and the distinct entries with their minimum doc ids."""
        content = np.column_stack(
            [excerpts["lead"], excerpts["tail"], excerpts["text"]]
        )
        entry_idx, uniques = factorize_rows(content)
        entries = excerpts.take(uniques)
        min_ids = np.full(len(uniques), np.iinfo(np.int64).max)
        np.minimum.at(min_ids, entry_idx, np.ascontiguousarray(excerpts["doc_id"]))
        entries["doc_id"] = min_ids
        return entry_idx, entries

    def _all_starts(self, excerpts: np.ndarray) -> np.ndarray:
        lead_bytes = excerpts["lead"].astype(np.int64)
        count = lead_bytes + excerpts["tail"] - self.triggers.margin + 1
        return as_records(_STARTS_DTYPE, excerpts["place"] - lead_bytes, count)

    def count_triggers(self, part: int, docs: pa.Table) -> pa.Table:
        _, rows, keys = self._find_triggers(_read_block(docs))
        order = np.argsort(keys)
        run_starts = np.flatnonzero(is_run_start(keys[order]))
        keys, rows = keys[order[run_starts]], rows[order]
        # A trigger that repeats only within one document counts once.
        is_shared = np.minimum.reduceat(rows, run_starts) < np.maximum.reduceat(
            rows, run_starts
        )
        counts = np.where(is_shared, np.diff(run_starts, append=len(order)), 1)
        counts = np.minimum(counts, np.iinfo(_COUNT_DTYPE["count"]).max)
        return self.post.pack(
            as_records(_COUNT_DTYPE, keys & 0xFFFFFFFF, counts), keys >> 32, part
        )

    def judge_triggers(self, part: int, packets: pa.Table) -> pa.Table:
        counts, block_ids = self.post.unpack(packets, _COUNT_DTYPE)
        order = np.argsort(np.ascontiguousarray(counts["trigger"]))
        triggers = counts["trigger"][order]
        block_ids = block_ids[order]
        totals = reduce_runs(
            np.add, counts["count"][order].astype(np.int64), is_run_start(triggers)
        )
        is_shared = totals > 1
        hot_flags = as_records(
            _HOT_FLAG_DTYPE, triggers[is_shared], totals[is_shared] > self.hot_count
        )
        return self.post.pack(hot_flags, block_ids[is_shared], part)

    def send_phrases(self, part: int, docs: pa.Table, packets: pa.Table) -> pa.Table:
        depth = self.triggers.depth
        width = self.triggers.width
        margin = self.triggers.margin
        block = _read_block(docs)
        offsets, rows, keys = self._find_triggers(block)
        hot_flags, shard_ids = self.post.unpack(packets, _HOT_FLAG_DTYPE)
        shared_keys = shard_ids << 32 | hot_flags["trigger"]
        is_shared = pc.is_in(keys, pa.array(shared_keys)).to_numpy(zero_copy_only=False)

        # Each trigger covers the substrings that start after the previous trigger's start.
        # Substrings that fully contain a trigger unique to one document cannot be duplicates.
        lead_bytes = offsets - np.maximum(
            np.append(0, offsets + 1)[:-1], block.bounds[rows]
        )
        next_unique = np.minimum.accumulate(
            np.where(is_shared, len(block.data), offsets)[::-1]
        )[::-1]
        last_window = np.minimum(block.bounds[rows + 1] - width, next_unique - 1)
        tail_bytes = np.minimum(last_window - offsets, margin)
        n_substrings = np.where(
            is_shared, np.maximum(lead_bytes + tail_bytes - margin + 1, 0), 0
        )

        # To avoid skew, shard each substring around a hot trigger by its own content hash.
        is_hot = np.isin(keys, shared_keys[hot_flags["hot"]])
        indices, shifts = expand_counts(
            np.where(is_hot, n_substrings, n_substrings > 0)
        )
        offsets = offsets[indices]
        rows = rows[indices]
        keys = keys[indices]
        is_hot = is_hot[indices]
        lead_bytes = lead_bytes[indices] - shifts
        tail_bytes = np.where(is_hot, margin - lead_bytes, tail_bytes[indices])
        keys[is_hot] = self._keys(block.data, (offsets - lead_bytes)[is_hot], depth)

        texts = gather_substrings(
            np.pad(block.data, (margin, depth)), offsets, depth + margin
        )
        masks = np.tri(depth + margin + 1, depth + margin, -1, np.uint8)
        texts *= masks.take(depth + tail_bytes, axis=0) - masks.take(
            margin - lead_bytes, axis=0
        )
        ids = block.ids.fill_null(0).to_numpy()[rows]
        excerpts = as_records(
            self.excerpt_layout, ids, offsets, lead_bytes, tail_bytes, texts
        )
        # A hot substring may make up much of the corpus, so deduplicate within the block first and
        # shuffle only the earliest document's occurrences for comparison with other blocks.
        hot_idx = np.flatnonzero(is_hot)
        send_mask = np.ones(len(excerpts), bool)
        local_starts, duplicate_idx = self._repeated_starts(excerpts.take(hot_idx))
        send_mask[hot_idx[duplicate_idx]] = False
        outgoing = self.post.pack(
            excerpts.compress(send_mask), keys[send_mask] >> 32, part
        )
        return forward_local_state(outgoing, pack_local_state(local_starts, part))

    def _origins(
        self, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each suffix's entry index, lead length and the minimum doc id that contains it."""
        width = self.triggers.width
        margin = self.triggers.margin
        n_batches = len(entries) // _EXCERPTS_PER_SORT + 1
        batch_ids = _hash_strings(
            entries["text"][:, margin : margin + width]
        ) % np.uint64(n_batches)
        order = np.argsort(batch_ids)
        results = []
        for indices in np.split(order, np.flatnonzero(np.diff(batch_ids[order])) + 1):
            batch = entries.take(indices)
            lead_bytes, tail_bytes = (
                batch[field].astype(np.int64) for field in ("lead", "tail")
            )
            rows, lookback, is_new = sort_suffixes(
                self.triggers, batch["text"], lead_bytes, tail_bytes
            )
            ids = np.ascontiguousarray(batch["doc_id"])[rows]
            results.append(
                np.stack(
                    [indices[rows], lookback, reduce_runs(np.minimum, ids, is_new)]
                )
            )
        return tuple(np.hstack(results))

    def _repeated_starts(self, excerpts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the runs of substrings seen in an earlier document and each run's excerpt index.

        Identical excerpts share one dictionary entry, so their suffixes are sorted only once.
        """
        entry_idx, entries = self._entries(excerpts)
        suffix_entries, lookback, source_ids = self._origins(entries)
        max_source_ids = np.full(len(entries), np.iinfo(np.int64).min)
        np.maximum.at(max_source_ids, suffix_entries, source_ids)
        is_full_duplicate = excerpts["doc_id"] > max_source_ids[entry_idx]

        # Any other excerpt is from its entry's earliest document and is at most partly duplicated.
        duplicates = np.flatnonzero(source_ids < entries["doc_id"][suffix_entries])
        duplicates = duplicates[np.argsort(suffix_entries[duplicates], kind="stable")]
        bounds = np.searchsorted(
            suffix_entries[duplicates], np.arange(len(entries) + 1)
        )
        rows, ordinals = expand_counts(
            np.where(is_full_duplicate, 0, np.diff(bounds)[entry_idx])
        )
        offsets = (
            excerpts["place"][rows]
            - lookback[duplicates[bounds[entry_idx[rows]] + ordinals]]
        )
        starts = np.append(
            self._all_starts(excerpts.compress(is_full_duplicate)),
            as_records(_STARTS_DTYPE, offsets, np.ones(len(rows))),
        )
        return starts, np.append(np.flatnonzero(is_full_duplicate), rows)

    def sort_shard(self, part: int, packets: pa.Table) -> pa.Table:
        excerpts, block_ids = self.post.unpack(packets, self.excerpt_layout)
        starts, rows = self._repeated_starts(excerpts)
        return forward_local_state(
            self.post.pack(starts, block_ids[rows], part), packets
        )

    def cut_repeats(self, part: int, docs: pa.Table, packets: pa.Table) -> pa.Table:
        ids, data, bounds = _read_block(docs)
        runs = np.append(
            self.post.unpack(packets, _STARTS_DTYPE)[0],
            read_local_state(packets, _STARTS_DTYPE),
        )
        runs = runs[np.argsort(runs["first"])]
        starts = runs["first"].astype(np.int64)
        ends = starts + runs["count"] + self.triggers.depth - 1
        rows = np.searchsorted(bounds, starts, side="right") - 1

        is_new_span = is_run_start(rows) | (starts > np.roll(ends, 1))
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]
        rows = rows[is_new_span]
        spans = pa.StructArray.from_arrays(
            [starts - bounds[rows], ends - bounds[rows]], ["start", "end"]
        )
        span_offsets = np.searchsorted(rows, np.arange(len(bounds)))
        cumulative_removed = np.append(0, np.cumsum(ends - starts))[span_offsets]
        lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        return pa.table(
            {
                "doc_id": ids,
                "n_bytes": np.diff(bounds),
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
                "kept": to_binary_array(data[keep_mask], bounds - cumulative_removed),
            }
        )


def _apply_cogrouped(
    blocks: DataFrame, packets: DataFrame, func: Callable, schema: str
) -> DataFrame:
    return (
        blocks.groupBy("part")
        .cogroup(packets.groupBy("part"))
        .applyInArrow(
            lambda key, docs, incoming: func(key[0].as_py(), docs, incoming), schema
        )
    )


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    min_bytes: int = 50,
    block_bytes: int = 4 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Returns one row per input row with ``doc_id``, the UTF-8 length ``n_bytes``, the maximal removed
    ``spans`` as ``[start, end)`` byte offsets, and the ``kept`` bytes, which may split a multi-byte
    character. Substrings are matched against the original input and never cross documents. The
    result is exact: hashes only determine where bytes are compared. Each task holds about
    ``block_bytes`` of text at a time, or a single larger document.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are left intact and excluded from matching. Other columns are ignored,
    and empty input returns no rows.
    """
    triggers = TriggerRule(min_bytes)
    texts = select_id_and_text(docs, id_column, text_column)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_blocks = max(n_partitions, math.ceil(total_bytes / block_bytes))
    # A trigger is hot if its excerpts alone would exceed half the size of a block.
    hot_threshold = max(
        1, total_bytes // (2 * n_blocks * (min_bytes + triggers.margin))
    )
    search = _DuplicateSubstringSearch(
        triggers, n_blocks, hot_threshold, Post.among(n_blocks)
    )

    text = arrow_udf(compress, "binary")(col("text").cast("binary"))
    part = pmod(xxhash64("doc_id"), n_blocks).cast("int")
    # Repartition explicitly so that all three passes over the blocks reuse one shuffle.
    blocks = texts.withColumns({"text": text, "part": part}).repartition(
        n_partitions, "part"
    )
    relay = search.post.relayed
    counts = relay(apply_per_partition(blocks, search.count_triggers), _COUNT_DTYPE)
    hot_flags = relay(
        apply_per_partition(counts, search.judge_triggers), _HOT_FLAG_DTYPE
    )
    phrases = _apply_cogrouped(blocks, hot_flags, search.send_phrases, PACKET_SCHEMA)
    starts = relay(
        apply_per_partition(relay(phrases, search.excerpt_layout), search.sort_shard),
        _STARTS_DTYPE,
    )
    return _apply_cogrouped(blocks, starts, search.cut_repeats, _RESULT_SCHEMA)
