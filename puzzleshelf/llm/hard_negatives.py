"""Mine hard negatives for embedding model training: rows near an anchor with a different label.

The search is exact. Rows are hash-partitioned by id into shards, and anchors into blocks. Each task
processes one (shard, block) tile, so frequent labels and duplicate vectors cannot cause task skew.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from puzzleshelf.llm.arrays import expand_counts
from puzzleshelf.llm.length_buckets import ScoreBands, Vectors, top_k_per_band
from puzzleshelf.operators.ordering import top_k
from puzzleshelf.operators.reshape import (
    first_per_key,
    alias_columns,
    record,
    union_by_name,
)
from puzzleshelf.operators.sizing import coalesce_by_input_size
from puzzleshelf.operators.skew import lookup
from puzzleshelf.sources.scratch import materialize, short_lived_steps

_TILE_KEY = ["pool", "shard", "block"]


@dataclass(frozen=True)
class MiningRule:
    """Mining settings: up to ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``min_percent`` and ``max_percent`` of its positive's score. Lower
    scores are too easy, and higher ones are likely mislabelled. Components are multiplied by
    ``scale`` and floored, so scores are integers and reproducible across machines.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError(
                "The numbers of positives and negatives and the scale start at 1."
            )
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("The percentages must be in order, from 0 to 100.")


def _search_tile(candidates: pa.Table, anchors: pa.Table, k: int) -> pa.Table:
    dims = [
        pc.list_value_length(table["vector"]).to_numpy()
        for table in (candidates, anchors)
    ]
    max_dim = np.concatenate(dims).max(initial=1)
    tags = pc.unique(candidates["tag"])

    def to_vectors(table: pa.Table, n_components: np.ndarray) -> Vectors:
        values = np.zeros((len(table), max_dim))
        values[np.arange(max_dim) < n_components[:, None]] = pc.list_flatten(
            table["vector"]
        )
        tag_codes = pc.index_in(table["tag"], tags).fill_null(-1)
        return Vectors.of(table["vec_id"].to_numpy(), tag_codes.to_numpy(), values)

    anchor_idx, _ = expand_counts(pc.list_value_length(anchors["bands"]).to_numpy())
    flat_bands = pc.list_flatten(anchors["bands"]).combine_chunks()
    bands = ScoreBands(
        anchor_idx,
        flat_bands.field("low").to_numpy(),
        flat_bands.field("high").to_numpy(),
    )
    band_idx, ids, scores = top_k_per_band(
        *map(to_vectors, (candidates, anchors), dims), bands, k
    )
    key_columns = {
        "anchor_id": anchors["vec_id"].take(anchor_idx[band_idx]),
        "band": flat_bands.take(band_idx),
    }
    return pa.table({**key_columns, "id": ids, "score": scores})


def _top_k_per_band(
    candidates_df: DataFrame, anchors_df: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Return the top ``k`` candidates in each of an anchor's score ``bands``, ranked in ``place``.

    Each anchor is compared with candidates in the same ``pool`` that have a different ``tag``.
    """
    input_dfs = [
        candidates_df.select("pool", lit(1).alias("row")),
        anchors_df.select("pool", "vec_id"),
    ]
    grid_sizes_df = (
        union_by_name(input_dfs)
        .groupBy("pool")
        .agg(*(ceil(count(name) / tile_rows) for name in ("row", "vec_id")))
        .toDF("pool", "shards", "blocks")
    )
    grid_sizes_df = materialize(
        coalesce_by_input_size(grid_sizes_df.where("blocks > 0"))
    )

    def group_by_tile(
        df: DataFrame, hash_column: str, explode_column: str
    ) -> GroupedData:
        return (
            lookup(df, grid_sizes_df, ["pool"], spread_by=["vec_id"])
            .withColumn(hash_column, pmod(xxhash64("vec_id"), col(f"{hash_column}s")))
            .withColumn(
                explode_column, explode(sequence(lit(0), col(f"{explode_column}s") - 1))
            )
            # Both sides share a source table, so alias the columns to avoid an ambiguous cogroup.
            .select(
                *alias_columns(
                    **{name: name for name in (*df.columns, "shard", "block")}
                )
            )
            .groupBy(*_TILE_KEY)
        )

    band_type = anchors_df.schema["bands"].dataType.elementType
    schema = StructType.fromDDL("anchor_id long, id long, score long").add(
        "band", band_type
    )
    tiles = group_by_tile(candidates_df, "shard", "block").cogroup(
        group_by_tile(anchors_df, "block", "shard")
    )
    matches_df = tiles.applyInArrow(
        lambda shard, block: _search_tile(shard, block, k), schema
    )
    return top_k(matches_df, ["anchor_id", "band"], [desc("score"), "id"], k)


def _negative_score_bands(positives_df: DataFrame, rule: MiningRule) -> DataFrame:
    """Collect each anchor's allowed score ranges for negatives, at most one per positive."""
    one_percent = col("score").cast("decimal(20, 0)") / 100
    band = record(
        low=ceil(one_percent * rule.min_percent).cast("long"),
        high=floor(one_percent * rule.max_percent).cast("long"),
        positive_id="id",
        positive_score="score",
    )
    return (
        positives_df.select(*alias_columns(vec_id="anchor_id", band=band))
        .where("band.low <= band.high")
        .groupBy("vec_id")
        .agg(collect_list("band").alias("bands"))
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    rule: MiningRule = MiningRule(),
    *,
    tile_rows: int = 8192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with scores and a rank.

    Scores are inner products with the anchor. Positives are the top-scoring other rows with the
    anchor's label, and negatives are the top-scoring rows with other labels that satisfy ``rule``.
    Ties go to the smaller id. Each task holds about ``tile_rows`` rows and as many anchors; this
    setting does not affect the result. A positive that scores below zero has no negatives.

    Rows with a null id, label or vector are dropped, as are rows with a component that is null,
    non-finite or overflows 64 bits after scaling. Rows are deduplicated by id, keeping the first by
    label and vector. Short or empty vectors are zero-padded, and pairs whose score overflows 64
    bits are skipped. Other columns are ignored, and empty input returns no rows.
    """
    raw_vector = col(vector_column).cast("array<double>")
    is_valid = forall(raw_vector, lambda x: F.abs(x * rule.scale) < 2.0**63)
    quantised_vector = transform(raw_vector, lambda x: floor(x * rule.scale))
    valid_df = embeddings.where(is_valid).select(
        *alias_columns(vec_id=col(id_column).cast("long"), label=label_column),
        *alias_columns(vector=quantised_vector, is_anchor=is_anchor),
    )
    deduplicated_df = first_per_key(
        valid_df.dropna(subset=["vec_id", "label"]), ["vec_id"], ["label"]
    )
    with short_lived_steps(embeddings.sparkSession) as materialize_result:
        # Negatives share one pool. Materializing the constant keeps it usable as an equi-join key.
        vectors_df = materialize(
            coalesce_by_input_size(deduplicated_df.withColumn("pool", lit(0)))
        )
        positive_pool_df = vectors_df.select(
            "vec_id", "vector", "is_anchor", *alias_columns(pool="label", tag="vec_id")
        )
        unbounded_bands = array(record(low=lit(-(2**63)), high=lit(2**63 - 1)))
        anchors_df = positive_pool_df.where("is_anchor").withColumn(
            "bands", unbounded_bands
        )
        positives_df = _top_k_per_band(
            positive_pool_df, anchors_df, rule.positives, tile_rows
        )

        negative_pool_df = vectors_df.select(
            "vec_id", "vector", "is_anchor", *alias_columns(pool="pool", tag="label")
        )
        anchor_bands_df = negative_pool_df.where("is_anchor").join(
            _negative_score_bands(positives_df, rule), "vec_id"
        )
        anchors_df = materialize(coalesce_by_input_size(anchor_bands_df))
        negatives_df = _top_k_per_band(
            negative_pool_df, anchors_df, rule.negatives, tile_rows
        )
        triplets_df = negatives_df.select(
            *alias_columns(
                anchor_id="anchor_id", positive_id="band.positive_id", rank="place"
            ),
            *alias_columns(
                negative_id="id",
                positive_score="band.positive_score",
                negative_score="score",
            ),
        )
        return materialize_result(coalesce_by_input_size(triplets_df))
