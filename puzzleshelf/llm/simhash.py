"""Group near-duplicate documents by SimHash fingerprints, matched using deletion variants.

Fingerprints are split into ``d // 2 + 1`` segments, so any two within Hamming distance ``d`` have a
segment that differs in at most one bit. That segment matches exactly or with one wildcard bit.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    min_by,
    sequence,
    shiftleft,
    shiftrightunsigned,
)
from xxhash import xxh64_intdigest

from puzzleshelf.functions.json_text import digest
from puzzleshelf.llm.documents import (
    to_keyed_rows,
    row_key,
    select_and_repartition_texts,
)
from puzzleshelf.operators.graphs import connected_components
from puzzleshelf.operators.reshape import alias_columns, record
from puzzleshelf.operators.sizing import coalesce_by_input_size
from puzzleshelf.operators.skew import lookup
from puzzleshelf.sources.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash by strict bitwise majority of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Text shorter than a shingle is treated
    as a single shingle, and text with no words has a fingerprint of zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.uint32)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [simhash(value.as_py() or b"", shingle_words) for value in texts]
        return pa.array(values, pa.int64())

    return compute_fingerprints(text.cast("binary"))


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side of the next join is broadcast.

    Spark's size estimates ignore the rows added by an explode. Whenever the fingerprint table looks
    small, it would otherwise collect dozens of rows per fingerprint in a single process.
    """
    return df.hint("merge")


def _explode_segments(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per fingerprint segment with its ``first`` and ``last`` bit and ``value``."""
    n_segments = max_distance // 2 + 1
    segments = []
    for i in range(n_segments):
        start = FINGERPRINT_BITS * i // n_segments
        end = FINGERPRINT_BITS * (i + 1) // n_segments
        mask = shiftleft(
            shiftrightunsigned(lit(-1).cast("long"), FINGERPRINT_BITS - end + start),
            start,
        )
        value = col("fingerprint").bitwiseAND(mask)
        segments.append(record(first=lit(start), last=lit(end - 1), value=value))
    return fingerprints.select("fingerprint", inline(array(*segments)))


def _match_segment_values(segments: DataFrame, hot_threshold: int) -> DataFrame:
    """Find pairs of segment values, ``low`` and ``high``, that differ in at most one bit.

    Only distinct values are indexed, so at most two rows share a variant. A value whose wildcard
    bit is unset already equals that variant, so variants are generated only for set bits. A pair is
    flagged ``crowded`` if either value occurs in more than ``hot_threshold`` fingerprints.
    """
    value_counts = segments.groupBy("first", "last", "value").count()
    is_hot = col("count") > hot_threshold
    variants = (
        value_counts.withColumn("wildcard", explode(sequence("first", "last")))
        .where("getbit(value, wildcard) = 1")
        .withColumn("low", expr("value & ~shiftleft(1L, wildcard)"))
        .select("first", "low", *alias_columns(high="value", high_crowded=is_hot))
    )
    low_values = value_counts.select(
        "first", *alias_columns(low="value", low_crowded=is_hot)
    )
    one_bit_matches = variants.join(
        _force_shuffle_join(low_values), ["first", "low"]
    ).selectExpr("first", "low", "high", "low_crowded OR high_crowded AS crowded")
    exact_matches = value_counts.where("count > 1").select(
        "first", *alias_columns(low="value", high="value", crowded=is_hot)
    )
    return one_bit_matches.unionByName(exact_matches)


def _expand_bit_flips(midpoints: DataFrame) -> DataFrame:
    flips = expr(
        f"array_append(transform(sequence(0, {FINGERPRINT_BITS - 1}), b -> shiftleft(1L, b)), 0L)"
    )
    return midpoints.withColumn("flip", explode(flips)).selectExpr(
        "fingerprint", "midpoint ^ flip AS midpoint"
    )


def _find_midpoint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges with the same connected components as an all-pairs comparison, in linear work.

    Two fingerprints are within ``max_distance`` if and only if some midpoint is within half that
    distance of both. All fingerprints around a midpoint are linked to the smallest of them.
    """
    inner_ball = fingerprints.select(
        "fingerprint", col("fingerprint").alias("midpoint")
    ).distinct()
    for _ in range(max_distance // 2):
        inner_ball = _expand_bit_flips(inner_ball.distinct())
    outer_ball = _expand_bit_flips(inner_ball) if max_distance % 2 else inner_ball
    min_fingerprints = inner_ball.groupBy("midpoint").agg(
        F.min("fingerprint").alias("dst")
    )
    edges = outer_ball.join(_force_shuffle_join(min_fingerprints), "midpoint")
    return edges.select(*alias_columns(src="fingerprint"), "dst").where("src <> dst")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, hot_threshold: int = 32
) -> DataFrame:
    """Return ``(src, dst)`` edges connecting distinct fingerprints within ``max_distance`` bits.

    Candidate pairs with matching segments are verified by Hamming distance. This is quadratic, so
    when more than ``hot_threshold`` fingerprints share a segment value they are connected through
    midpoints instead, which gives the same components.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits.")
    segments = _explode_segments(fingerprints, max_distance)
    matches = materialize(
        coalesce_by_input_size(_match_segment_values(segments, hot_threshold))
    )

    def get_matching_segments(pairs: DataFrame) -> DataFrame:
        values = pairs.select(
            "first", explode(array("low", "high")).alias("value")
        ).distinct()
        return lookup(segments, values, ["first", "value"], spread_by=["fingerprint"])

    sparse_matches = matches.where("NOT crowded")
    candidates = get_matching_segments(sparse_matches)
    src_candidates = candidates.select(
        "first", *alias_columns(low="value", src="fingerprint")
    )
    dst_candidates = candidates.select(
        "first", *alias_columns(high="value", dst="fingerprint")
    )
    verified_edges = (
        sparse_matches.join(_force_shuffle_join(src_candidates), ["first", "low"])
        .join(_force_shuffle_join(dst_candidates), ["first", "high"])
        .where(f"(low <> high OR src < dst) AND bit_count(src ^ dst) <= {max_distance}")
        .select("src", "dst")
    )
    hot_segments = get_matching_segments(matches.where("crowded"))
    return verified_edges.unionByName(_find_midpoint_edges(hot_segments, max_distance))


def _with_canonical_keys(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its component's minimum key as ``keeper``."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    fingerprinted = materialize(
        texts.select(
            *alias_columns(
                key=row_key(), fingerprint=fingerprint(col("text"), shingle_words)
            )
        )
    )
    distinct = materialize(
        coalesce_by_input_size(fingerprinted.select("fingerprint").distinct())
    )
    labels = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).toDF("fingerprint", "label")
    with_labels = lookup(
        fingerprinted, labels, ["fingerprint"], "left", spread_by=["key"]
    )
    members = materialize(
        coalesce_by_input_size(
            with_labels.withColumn("label", coalesce("label", "fingerprint"))
        )
    )
    groups = members.groupBy("label").agg(
        *alias_columns(keeper=F.min("key"), n_rows=count("*"))
    )
    # Most groups are singletons, so omit them from the lookup table, which may be broadcast.
    canonical_keys = materialize(
        coalesce_by_input_size(groups.where("n_rows > 1").drop("n_rows"))
    )
    joined = lookup(members, canonical_keys, ["label"], "left", spread_by=["key"])
    return joined.withColumn("keeper", coalesce("keeper", "key"))


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of every row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest document id in the connected component. Fingerprints are deduplicated before matching.

    Null or blank text has a fingerprint of zero and is matched like any other. Long texts are not
    truncated, and duplicate input rows are all returned. ``component_id`` is null if every id in
    the component is null. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_and_repartition_texts(docs, id_column, text_column)
    return _with_canonical_keys(texts, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, preserving all columns.

    The row with the smallest id is kept, once even if it is duplicated. A row with a null id is
    kept only if its component has no non-null id. Ties on id and text are broken by a digest of all
    columns. Only the keys of rows to drop are joined to the texts, and they are broadcast when
    small enough.
    """
    texts = select_and_repartition_texts(docs, id_column, text_column)
    members = _with_canonical_keys(texts, shingle_words, max_distance)
    key_groups = members.groupBy(
        *alias_columns(digest=digest("key"), stays=col("key") == col("keeper"))
    )
    duplicate_keys = materialize(
        coalesce_by_input_size(key_groups.count().where("NOT stays OR count > 1"))
    )
    keyed_rows = to_keyed_rows(docs, row_key(id_column, text_column))
    tied_keys = duplicate_keys.where("stays")
    deduplicated = keyed_rows.join(duplicate_keys, "digest", "anti")
    if not tied_keys.isEmpty():
        tied_groups = keyed_rows.join(materialize(tied_keys), "digest", "semi").groupBy(
            "digest"
        )
        deduplicated = deduplicated.union(tied_groups.agg(min_by("row", digest("row"))))
    return deduplicated.select("row.*")
