"""Count phrases with the stripes pattern: each prefix has a map from next word to count.

Each task emits one stripe per prefix for every few megabytes of text, and stripes with the same
prefix are summed element-wise. A phrase can only be frequent if both its prefix and suffix are, so
the corpus is scanned once per prefix length and rare phrases are pruned before the shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    concat_ws,
    explode,
    lit,
    ltrim,
    map_from_arrays,
    map_values,
    xxhash64,
)

from puzzleshelf.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    hash_spans,
    is_run_start,
    mix_bits,
    to_byte_buffer,
)
from puzzleshelf.llm.batches import coalesce_batches, small_batches
from puzzleshelf.llm.bit_filter import BitFilter
from puzzleshelf.operators.reshape import union_by_name
from puzzleshelf.operators.sizing import coalesce_by_input_size, get_shuffle_partitions
from puzzleshelf.sources.scratch import materialize

# Catch-all entry for occurrences that extend to no frequent phrase: rare words and segment ends.
OTHER_TOKEN = ""
BLOCK_BYTES = 6 * SLICE_BYTES

_STRIPE_KEY = ["lang", "prefix", "shard"]
_STRIPE_SCHEMA = (
    "lang string, prefix string, shard int, words array<string>, counts array<long>"
)
# Next words are shuffled as a single string, which takes half the space of a map or an array.
_PACKED_STRIPE_SCHEMA = (
    "lang string, prefix string, shard int, words string, counts array<int>"
)
_SHARDS_PER_PARTITION = 4
_FILTER_BITS_PER_PHRASE = 16

_IN_WORD, _BLANK, _STOP = range(3)
_BYTE_CLASSES = np.full(256, _IN_WORD, np.uint8)
_BYTE_CLASSES[list(b" \t")] = _BLANK
_BYTE_CLASSES[list(b".,;:!?\n\v\f\r")] = _STOP


class _TokenizedBatch:
    """A batch's words in order, encoded as indices (``numbers``) into ``vocabulary``.

    The last vocabulary entry is ``OTHER_TOKEN``. ``room`` holds the number of words from each
    position to the end of its segment, which is delimited by punctuation or a line break.
    """

    def __init__(self, batch: pa.RecordBatch) -> None:
        data, offsets = to_byte_buffer(pc.ascii_lower(batch["text"]))
        byte_classes = _BYTE_CLASSES[data]
        in_word = byte_classes == _IN_WORD
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        words = to_binary_array(
            data[in_word], np.append(0, np.cumsum(lengths))
        ).dictionary_encode()
        self.numbers = words.indices.to_numpy()
        self.vocabulary = pa.concat_arrays(
            [words.dictionary.cast(pa.string()), pa.array([OTHER_TOKEN])]
        )
        self.word_hashes = _hash_texts(self.vocabulary)

        is_segment_start = np.zeros(len(starts) + 1, bool)
        is_segment_start[
            np.searchsorted(
                starts, np.append(np.flatnonzero(byte_classes == _STOP), offsets)
            )
        ] = 1
        segment_offsets = np.flatnonzero(is_segment_start)
        self.room = np.repeat(
            segment_offsets[1:], np.diff(segment_offsets)
        ) - np.arange(len(starts))
        langs = batch["lang"].dictionary_encode()
        self.lang_names = langs.dictionary
        self.langs = np.repeat(
            langs.indices.to_numpy(), np.diff(np.searchsorted(starts, offsets))
        )

    def phrases(self, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each ``n_words`` phrase and a hash of its language and words."""
        starts = np.flatnonzero(self.room >= n_words)
        hashes = _hash_texts(self.lang_names)[self.langs[starts]]
        for i in range(n_words):
            hashes = mix_bits(hashes) + self.word_hashes[self.numbers[starts + i]]
        return starts, hashes.view(np.int64)


def _hash_texts(texts: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(texts)
    return hash_spans(data, offsets[:-1], np.diff(offsets))


class _Prefixes(NamedTuple):
    """Candidate prefixes of length ``n_words``, with shard counts for hot ones indexed by hash."""

    n_words: int
    frequent: BitFilter | None
    shards: pd.Series
    default_shards: int = 1


def _build_stripes(
    keys: pa.RecordBatch, cells: np.ndarray, counts: np.ndarray, vocabulary: pa.Array
) -> pa.RecordBatch:
    """Build one stripe per key from a sparse count matrix.

    ``cells`` must be sorted, distinct flat indices into a ``keys`` by ``vocabulary`` matrix.
    """
    offsets = np.searchsorted(cells, np.arange(len(keys) + 1) * len(vocabulary)).astype(
        np.int32
    )
    words = pa.ListArray.from_arrays(offsets, vocabulary.take(cells % len(vocabulary)))
    entries = [words, pa.ListArray.from_arrays(offsets, counts)]
    return pa.record_batch([*keys.columns, *entries], [*_STRIPE_KEY, "words", "counts"])


def _pack_stripes(stripes: pa.RecordBatch) -> pa.RecordBatch:
    *keys, words, counts = stripes.columns
    entries = [pc.binary_join(words, " "), counts.cast(pa.list_(pa.int32()))]
    return pa.record_batch([*keys, *entries], stripes.column_names)


def _unpack_stripes(stripes: pa.RecordBatch) -> pa.RecordBatch:
    *keys, words, counts = stripes.columns
    entries = [pc.split_pattern(words, " "), counts.cast(pa.list_(pa.int64()))]
    return pa.record_batch([*keys, *entries], stripes.column_names)


def _count(batch: pa.RecordBatch, prefixes: _Prefixes) -> pa.RecordBatch:
    tokens = _TokenizedBatch(batch)
    n_words = prefixes.n_words
    starts, hashes = tokens.phrases(n_words)
    next_word_ids = tokens.numbers
    if prefixes.frequent:
        is_candidate = prefixes.frequent.holds(hashes)
        starts, hashes = starts[is_candidate], hashes[is_candidate]
        # The extended phrase's suffix (all but its first word) must also be frequent.
        can_extend = (tokens.room[starts] > n_words) & (np.diff(starts, append=0) == 1)
        candidate_ids = tokens.numbers.take(starts + n_words, mode="clip")
        next_word_ids = np.where(can_extend, candidate_ids, len(tokens.vocabulary) - 1)
    n_shards = np.append(prefixes.shards.to_numpy(), prefixes.default_shards).astype(
        np.uint64
    )
    shards = (
        tokens.word_hashes[next_word_ids]
        % n_shards[prefixes.shards.index.get_indexer(hashes)]
    )

    # Group by word ids rather than hashes so that hash collisions cannot affect the counts.
    stripe_ids = tokens.langs[starts]
    for key_part in (
        *(tokens.numbers[starts + i] for i in range(n_words)),
        shards.view(np.int64),
    ):
        stripe_ids, unique_keys = pd.factorize(
            stripe_ids.astype(np.int64) << 32 | key_part
        )
    sample_indices = np.empty(len(unique_keys), np.int64)
    sample_indices[stripe_ids] = np.arange(len(stripe_ids))
    word_ids = tokens.numbers[starts[sample_indices, None] + np.arange(n_words)]
    prefix_words = pa.ListArray.from_arrays(
        np.arange(len(sample_indices) + 1) * n_words,
        tokens.vocabulary.take(word_ids.ravel()),
    )
    langs = tokens.lang_names.take(tokens.langs[starts[sample_indices]])
    keys = [
        langs,
        pc.binary_join(prefix_words, " "),
        shards[sample_indices].astype(np.int32),
    ]
    cells, counts = np.unique(
        stripe_ids * len(tokens.vocabulary) + next_word_ids, return_counts=True
    )
    return _build_stripes(
        pa.record_batch(keys, _STRIPE_KEY), cells, counts, tokens.vocabulary
    )


def _sum_stripes(stripes: pa.RecordBatch, min_count: int = 0) -> pa.RecordBatch:
    """Sum adjacent stripes with equal keys. Entries below ``min_count`` go to ``OTHER_TOKEN``."""
    is_new_key = np.zeros(len(stripes), bool)
    for name in _STRIPE_KEY:
        is_new_key |= is_run_start(stripes[name].dictionary_encode().indices.to_numpy())
    words = stripes["words"].flatten()
    counts = stripes["counts"].flatten().to_numpy()
    if min_count:
        words = pc.if_else(counts < min_count, OTHER_TOKEN, words)
    words = words.dictionary_encode()
    stripe_ids = np.repeat(np.cumsum(is_new_key) - 1, stripes["counts"].value_lengths())
    cells = stripe_ids * len(words.dictionary) + words.indices.to_numpy()
    order = np.argsort(cells)
    run_starts = np.flatnonzero(is_run_start(cells[order]))
    sums = np.add.reduceat(counts[order], run_starts)
    keys = stripes.select(_STRIPE_KEY).filter(is_new_key)
    return _build_stripes(keys, cells[order[run_starts]], sums, words.dictionary)


def _merge_sorted(
    batches: Iterator[pa.RecordBatch], min_count: int
) -> Iterator[pa.RecordBatch]:
    """Merge a sorted stream of stripes. Only a batch's last stripe can continue into the next."""
    pending = []
    for batch in coalesce_batches(batches, BLOCK_BYTES):
        merged = _sum_stripes(pa.concat_batches([*pending, _unpack_stripes(batch)]))
        pending = [merged[-1:]]
        yield _sum_stripes(merged[:-1], min_count)
    yield from (_sum_stripes(stripe, min_count) for stripe in pending)


def _count_prefix_stripes(
    texts: DataFrame, prefixes: _Prefixes, min_count: int
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_stripes(_count(batch, prefixes))
            for batch in coalesce_batches(batches, BLOCK_BYTES)
        )

    return (
        texts.mapInArrow(count_partition, _PACKED_STRIPE_SCHEMA)
        .repartition(*_STRIPE_KEY)
        .sortWithinPartitions(xxhash64(*_STRIPE_KEY), *_STRIPE_KEY)
        .mapInArrow(lambda batches: _merge_sorted(batches, min_count), _STRIPE_SCHEMA)
        .select("lang", "prefix", map_from_arrays("words", "counts").alias("stripe"))
    )


def stripe_total() -> Column:
    """Sum a stripe's counts: its prefix's frequency, or the word count for the empty prefix."""
    return aggregate(map_values("stripe"), lit(0).cast("long"), lambda acc, n: acc + n)


def explode_frequent_phrases(stripes: DataFrame) -> DataFrame:
    """Explode stripes into one row per frequent ``phrase``, with its ``lang`` and ``count``."""
    return (
        stripes.select("lang", "prefix", explode("stripe").alias("word", "count"))
        .where(col("word") != OTHER_TOKEN)
        .select(
            "lang", ltrim(concat_ws(" ", "prefix", "word")).alias("phrase"), "count"
        )
    )


def _next_prefixes(stripes: DataFrame, n_words: int) -> _Prefixes:
    """Build a bounded-size filter of frequent phrases and shard those that would cause skew."""

    def hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, hashes = _TokenizedBatch(batch).phrases(n_words)
            yield pa.record_batch({"hash": hashes, "count": batch["count"]})

    phrases = explode_frequent_phrases(stripes).withColumnRenamed("phrase", "text")
    hashed = materialize(
        coalesce_by_input_size(phrases).mapInArrow(
            hash_phrases, "hash long, count long"
        )
    )
    max_shards = _SHARDS_PER_PARTITION * get_shuffle_partitions(stripes.sparkSession)
    n_shards = ceil(col("count") / hashed.agg(F.sum("count")).scalar() * max_shards)
    hot_keys = (
        hashed.select("hash", n_shards.alias("shards")).where("shards > 1").toArrow()
    )
    shards_by_hash = (
        pd.Series(hot_keys["shards"].to_numpy(), hot_keys["hash"].to_numpy())
        .groupby(level=0)
        .max()
    )
    return _Prefixes(
        n_words, BitFilter(hashed, "hash", _FILTER_BITS_PER_PHRASE), shards_by_hash
    )


def count_stripes(texts: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """Compute the ``stripe`` of each frequent ``prefix`` shorter than ``max_words``.

    ``texts`` must have ``lang`` and ``text`` columns. A stripe holds the exact count of every word
    that follows the prefix at least ``min_count`` times; remaining occurrences are counted under
    ``OTHER_TOKEN``. The empty prefix holds the unigram counts. It and other hot prefixes are
    sharded into several stripes by the hash of the next word. A few rare prefixes may also appear
    in the output.
    """
    spark, levels = texts.sparkSession, []
    prefixes = _Prefixes(
        0, None, pd.Series([], dtype=np.int64), get_shuffle_partitions(spark)
    )
    with small_batches(spark):
        for n_words in range(max_words):
            if levels:
                prefixes = _next_prefixes(levels[-1], n_words)
            levels.append(
                materialize(_count_prefix_stripes(texts, prefixes, min_count))
            )
    return union_by_name(levels)
