"""Detect benchmark text in training documents, allowing for word substitutions.

Matching uses spaced seeds: masks that ignore some positions in a sequence of words. The masks are
chosen so that, wherever the substitutions fall in a window, at least one mask avoids them all.

Boilerplate in the benchmark produces seeds shared by many items. These high-frequency ("crowded")
seeds are extended with surrounding words until a hit implies an overlap, which avoids comparing a
text against all of those items.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count_distinct,
    explode,
    greatest,
    lit,
    sort_array,
    xxhash64,
)

from puzzleshelf.functions.json_text import digest
from puzzleshelf.llm.arrays import (
    to_binary_array,
    mix_bits,
    iter_text_slices,
    to_byte_buffer,
)
from puzzleshelf.llm.bit_filter import BitFilter
from puzzleshelf.llm.documents import (
    select_id_and_text,
    to_keyed_rows,
    row_key,
    select_and_repartition_texts,
)
from puzzleshelf.llm.words import split_words
from puzzleshelf.operators.reshape import alias_columns
from puzzleshelf.operators.sizing import coalesce_by_input_size, fits_broadcast
from puzzleshelf.operators.skew import lookup
from puzzleshelf.sources.scratch import materialize, short_lived_steps

# Seeds in more distinct passages than this are extended. The threshold does not affect results.
CROWD = 32

_NO_WORD = 0
_PRIME = np.uint64(0x100000001B3)


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    Items shorter than the window must occur in full, with the allowed substitutions prorated and
    rounded down, and are matched using ``short_masks``. Items shorter than ``min_words`` are
    treated as common phrases and only match texts that consist of exactly the same words.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")
    short_masks: tuple[str, ...] = ("1111", "11011")
    min_words: int = 5

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch("1([01]*1)?", m) and len(m) <= self.window
            for m in self.all_masks
        ):
            raise ValueError(
                "A mask has ones and zeros, a one at each end, and fits the window."
            )
        for length in range(self.min_words, self.window + 1):
            placements = [
                {shift + position for position in self.compared_places(mask)}
                for mask in (self.masks if length == self.window else self.short_masks)
                for shift in range(length - len(mask) + 1)
            ]
            for replaced in combinations(range(length), length - self.agreeing(length)):
                if not any(positions.isdisjoint(replaced) for positions in placements):
                    raise ValueError(
                        f"No mask fits around {replaced} replaced of {length} words."
                    )

    @staticmethod
    def compared_places(mask: str) -> list[int]:
        return [position for position, digit in enumerate(mask) if digit == "1"]

    @property
    def all_masks(self) -> tuple[str, ...]:
        return self.masks + self.short_masks

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed in a window containing it."""
        return self.window - min(map(len, self.all_masks))

    def agreeing(self, n_words: np.ndarray | int) -> np.ndarray | int:
        """Return the matching words required per window for an item of length ``n_words``."""
        length = np.minimum(n_words, self.window)
        return length - length * self.substitutions // self.window


class _BenchmarkIndex(NamedTuple):
    """Distinct benchmark ``passages`` indexed by seed, and the ``members`` of each ``item_set``."""

    passages: DataFrame
    members: DataFrame
    crowded: BitFilter
    known: BitFilter


def _seed_extensions(rule: OverlapRule, number: int) -> list[list[int]]:
    """List the sets of context positions that extend the seed of mask ``number`` to an overlap."""
    mask, extensions = rule.all_masks[number], set()
    seed = {rule.lead + position for position in rule.compared_places(mask)}
    is_short = number >= len(rule.masks)
    for length in range(rule.min_words, rule.window) if is_short else [rule.window]:
        n_missing = max(rule.agreeing(length) - len(seed), 0)
        for start in range(rule.lead + len(mask) - length, rule.lead + 1):
            unused = set(range(start, start + length)) - seed
            extensions.update(
                frozenset((*seed, *extra)) for extra in combinations(unused, n_missing)
            )
    return sorted(map(sorted, extensions))


def _generate_batch_seeds(
    batch: pa.RecordBatch,
    rule: OverlapRule,
    extensions: list[list[list[int]]],
    crowded: BitFilter | None,
    known: BitFilter | None,
) -> Iterator[pa.RecordBatch]:
    words = split_words(batch["text"])
    word_counts = np.bincount(words.rows, minlength=len(batch))
    # Pad between texts with a full window so that no seed or context spans two texts.
    slots = np.arange(len(words.rows)) + (words.rows + 1) * rule.window
    padded_hashes = np.full(
        len(slots) + (len(batch) + 2) * rule.window, _NO_WORD, np.uint64
    )
    padded_hashes[slots] = words.hashes()
    contexts = sliding_window_view(padded_hashes, rule.lead + rule.window)
    powers = np.cumprod(np.full(contexts.shape[1], _PRIME))

    def build_batch(
        hits: np.ndarray, seeds: np.ndarray, hit_contexts: np.ndarray
    ) -> pa.RecordBatch:
        rows = words.rows[hits]
        data = hit_contexts.view(np.uint8)
        return pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "needed": rule.agreeing(word_counts[rows]),
                "word": hits - (np.cumsum(word_counts) - word_counts)[rows],
                "seed": seeds,
                "context": to_binary_array(
                    data.ravel(), np.arange(len(hits) + 1) * data.shape[1]
                ),
            }
        )

    def extend_seeds(hits: np.ndarray, number: int) -> Iterator[pa.RecordBatch]:
        hit_contexts = contexts[slots[hits] - rule.lead]
        required_matches = rule.agreeing(word_counts[words.rows[hits]])
        for positions in extensions[number]:
            word_hashes = hit_contexts[:, positions]
            seeds = mix_bits(word_hashes @ powers[positions]).view(np.int64)
            is_candidate = (
                known.holds(seeds) if known else len(positions) >= required_matches
            )
            is_candidate &= (word_hashes != _NO_WORD).all(1)
            if is_candidate.any():
                # Zero out the ignored words so that all items with this seed share one passage.
                masked_contexts = np.zeros_like(hit_contexts[is_candidate])
                masked_contexts[:, positions] = word_hashes[is_candidate]
                yield build_batch(
                    hits[is_candidate], seeds[is_candidate], masked_contexts
                )

    # A text shorter than min_words gets one exact-match seed that includes the surrounding padding.
    phrase_starts = (np.cumsum(word_counts) - word_counts)[
        (word_counts > 0) & (word_counts < rule.min_words)
    ]
    phrase_contexts = contexts[slots[phrase_starts] - rule.lead]
    yield build_batch(
        phrase_starts,
        mix_bits(phrase_contexts @ powers + np.uint64(1)).view(np.int64),
        phrase_contexts,
    )

    for mask_index, mask in enumerate(rule.all_masks):
        positions = rule.compared_places(mask)
        seeds = np.full(len(padded_hashes) - rule.window, mask_index, np.uint64)
        for position in positions:
            seeds *= _PRIME
            seeds += padded_hashes[position : position + len(seeds)]
        seeds = mix_bits(seeds[slots]).view(np.int64)
        is_candidate = padded_hashes[slots + positions[-1]] != _NO_WORD
        if known:
            is_candidate &= known.holds(seeds)
        else:
            mask_applies = (word_counts < rule.window) == (
                mask_index >= len(rule.masks)
            )
            is_candidate &= (mask_applies & (word_counts >= rule.min_words))[words.rows]
        hits = np.flatnonzero(is_candidate)
        if crowded and (is_frequent := crowded.holds(seeds[hits])).any():
            yield from extend_seeds(hits[is_frequent], mask_index)
            hits = hits[~is_frequent]
        yield build_batch(hits, seeds[hits], contexts[slots[hits] - rule.lead])


def _generate_seeds(
    texts: DataFrame,
    rule: OverlapRule,
    crowded: BitFilter | None = None,
    known: BitFilter | None = None,
) -> DataFrame:
    """Generate a ``seed`` for each mask at each ``word``, with the surrounding word hashes.

    High-frequency seeds in ``crowded`` are replaced by their extensions. If ``known`` is given,
    only seeds that pass that filter are returned; otherwise the texts are treated as benchmark
    items.
    """
    extensions = [
        _seed_extensions(rule, mask_index) for mask_index in range(len(rule.all_masks))
    ]

    def hash_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                yield from _generate_batch_seeds(
                    batch[rows], rule, extensions, crowded, known
                )

    keyed_texts = texts.select(row_key().alias("key"), "text")
    key_type = keyed_texts.schema["key"].dataType.simpleString()
    return keyed_texts.mapInArrow(
        hash_seeds, f"key {key_type}, needed long, word long, seed long, context binary"
    )


def _verify_hits(hits: pa.RecordBatch, rule: OverlapRule) -> pa.RecordBatch:
    """Return the hits that have a matching window, with the first and last matching word."""
    doc_hashes, item_hashes = (
        to_byte_buffer(hits[column])[0]
        .view(np.uint64)
        .reshape(-1, rule.lead + rule.window)
        for column in ("context", "item_context")
    )
    is_equal = (doc_hashes == item_hashes) & (doc_hashes != _NO_WORD)
    required_matches = hits["needed"].to_numpy()
    matched = np.zeros_like(is_equal)
    for start in range(rule.lead + 1):
        window = slice(start, start + rule.window)
        matched[:, window] |= (
            is_equal[:, window]
            & (is_equal[:, window].sum(1) >= required_matches)[:, None]
        )
    context_start = hits["word"].to_numpy() - rule.lead
    return pa.record_batch(
        {
            "key": hits["key"],
            "item_set": hits["item_set"],
            "first_word": context_start + matched.argmax(1),
            "last_word": context_start
            + matched.shape[1]
            - 1
            - matched[:, ::-1].argmax(1),
        }
    ).filter(matched.any(1))


def _build_benchmark_index(benchmark: DataFrame, rule: OverlapRule) -> _BenchmarkIndex:
    """Index the benchmark by seed, deduplicating passages shared by multiple items."""
    items = select_id_and_text(benchmark, "item_id", "text")
    base_seeds = materialize(
        coalesce_by_input_size(_generate_seeds(items, rule).select("seed", "context"))
    )
    passage_counts = base_seeds.groupBy("seed").agg(
        count_distinct(xxhash64("context")).alias("passages")
    )
    crowded = BitFilter(
        materialize(
            coalesce_by_input_size(passage_counts.where(col("passages") > CROWD))
        ),
        "seed",
    )

    passage_keys = ["seed", "item_context", "needed"]
    seeds = _generate_seeds(items, rule, crowded).select(
        "seed", "needed", *alias_columns(item_context="context", item_id="key.doc_id")
    )
    item_passages = materialize(coalesce_by_input_size(seeds.distinct()))
    item_set = bit_xor(xxhash64("item_id")).alias("item_set")
    passages = materialize(
        coalesce_by_input_size(item_passages.groupBy(*passage_keys).agg(item_set))
    )
    members = lookup(item_passages, passages, passage_keys, spread_by=["item_id"])
    known = BitFilter(
        base_seeds.select("seed").union(passages.select("seed")).distinct(), "seed"
    )
    return _BenchmarkIndex(
        passages, members.select("item_set", "item_id").distinct(), crowded, known
    )


def _candidates(
    texts: DataFrame, index: _BenchmarkIndex, rule: OverlapRule
) -> DataFrame:
    """Join each seed in the texts to the few passages that contain it, salting hot seeds."""
    candidate_seeds = _generate_seeds(texts, rule, index.crowded, index.known).drop(
        "needed"
    )
    if not fits_broadcast(index.passages):
        # Materialize so that hot key detection does not hash the corpus a second time.
        candidate_seeds = materialize(candidate_seeds)
    return lookup(
        candidate_seeds, index.passages, ["seed"], spread_by=["key", "word"]
    ).drop("seed")


def _find_overlaps(
    texts: DataFrame, index: _BenchmarkIndex, rule: OverlapRule
) -> DataFrame:
    """Return verified spans (``first_word`` to ``last_word``) for each ``key`` and ``item_set``."""
    hits = _candidates(texts, index, rule)
    key_type = hits.schema["key"].dataType.simpleString()
    return hits.mapInArrow(
        lambda batches: (_verify_hits(batch, rule) for batch in batches),
        f"key {key_type}, item_set long, first_word long, last_word long",
    )


def _with_item_stats(matches: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``n_items`` and the minimum ``item_id``, computed once per distinct ``item_sets``."""
    matches = materialize(coalesce_by_input_size(matches)).withColumn(
        "mixture", xxhash64("item_sets")
    )
    matched_sets = matches.select(
        "mixture", explode("item_sets").alias("item_set")
    ).distinct()
    item_stats = (
        lookup(
            materialize(coalesce_by_input_size(members)),
            matched_sets,
            ["item_set"],
            spread_by=["item_id"],
        )
        .groupBy("mixture")
        .agg(
            *alias_columns(n_items=count_distinct("item_id"), item_id=F.min("item_id"))
        )
    )
    return lookup(matches, item_stats, ["mixture"], spread_by=["key"])


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Flag each row as ``contaminated`` if it overlaps the ``text`` of any benchmark ``item_id``.

    The result also has ``doc_id``, the number of overlapping items (``n_items``), their minimum
    ``item_id``, and the number of words the overlaps span (``overlap_words``). Words are compared
    by 64-bit hash, ignoring case and punctuation. Seeds are prefiltered with a bounded-size bit
    filter before the benchmark join, which keeps the shuffle small without false negatives.
    Passages shared by multiple items are verified once.

    Null and empty texts never match, and long texts are not truncated. Duplicate rows are
    preserved, and duplicate items count once. Items with a null id still cause contamination but
    are excluded from ``n_items``. Other columns are ignored. An empty benchmark leaves all rows
    clean, and empty input returns no rows.
    """
    index = _build_benchmark_index(benchmark, rule)
    overlaps = _find_overlaps(
        select_and_repartition_texts(docs, id_column, text_column), index, rule
    )
    doc_window = Window.partitionBy("key").orderBy("first_word")
    preceding_rows = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    first_new_word = greatest("first_word", F.max("last_word").over(preceding_rows) + 1)
    matches = (
        overlaps.distinct()
        .withColumn(
            "new_words", greatest(col("last_word") - first_new_word + 1, lit(0))
        )
        .groupBy("key")
        .agg(
            sort_array(collect_set("item_set")).alias("item_sets"),
            F.sum("new_words").alias("overlap_words"),
        )
    )
    return (
        docs.select(row_key(id_column, text_column).alias("key"))
        .join(_with_item_stats(matches, index.members), "key", "left")
        .withColumn("contaminated", col("overlap_words").isNotNull())
        .fillna(0, ["n_items", "overlap_words"])
        .select("key.doc_id", "contaminated", "n_items", "item_id", "overlap_words")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` would flag, preserving all columns."""
    texts = select_and_repartition_texts(docs, id_column, text_column)
    with short_lived_steps(docs.sparkSession) as persist_result:
        overlaps = _find_overlaps(texts, _build_benchmark_index(benchmark, rule), rule)
        contaminated = persist_result(
            overlaps.select(digest("key").alias("digest")).distinct()
        )
    keyed_rows = to_keyed_rows(docs, row_key(id_column, text_column))
    return keyed_rows.join(contaminated, "digest", "anti").select("row.*")
