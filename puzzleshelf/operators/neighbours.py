"""Approximate nearest neighbour search over sparse vectors by cosine similarity.

Rows are sorted into several random orderings that keep similar vectors close together, as in an
LSH forest (Bawa, Condie and Ganesan, 2005). Each ordering is split into equal-sized blocks, and
each block is searched with a matrix product. Blocks are assigned by position rather than by hash
value, so the cost per row and ordering is constant even if most vectors are similar.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    least,
    lit,
    log,
    map_keys,
    map_values,
    pmod,
    sort_array,
    transform,
    xxhash64,
    zip_with,
)

from puzzleshelf.functions.times import floor_div
from puzzleshelf.operators.ordering import top_k, with_position
from puzzleshelf.operators.reshape import alias_columns, record
from puzzleshelf.sources.scratch import materialize

ORDERINGS_PER_DOUBLING = 1.5
BLOCK_ROWS = 128


def _minhash_signature(seed: Column) -> Column:
    """Return the vector's features in a random order that tends to put higher weights first.

    All vectors draw the same random number for a feature, so similar vectors share long prefixes.
    """

    def build_sort_key(feature: Column, weight: Column) -> Column:
        uniform = (pmod(xxhash64(seed, feature), 2**53) + 1) / 2.0**53
        return record(arrival=-log(uniform) / (weight * weight), feature=feature)

    return sort_array(zip_with("features", "weights", build_sort_key))["feature"]


def _make_block_search(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the per-block k-NN search as a closure, so executors need not import this package."""

    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        n_rows = len(block)
        row_idx = np.repeat(np.arange(n_rows), block["features"].map(len))
        weights = np.concatenate(block["weights"].to_list())
        weights = weights / np.sqrt(np.bincount(row_idx, weights**2))[row_idx]
        col_idx, features = pd.factorize(np.concatenate(block["features"].to_list()))
        matrix = np.zeros((n_rows, len(features)))
        matrix[row_idx, col_idx] = weights
        cosines = matrix @ matrix.T
        np.fill_diagonal(cosines, -np.inf)
        n_neighbours = min(k, n_rows - 1)
        neighbour_idx = np.argpartition(-cosines, n_neighbours, axis=1)[
            :, :n_neighbours
        ].ravel()
        query_idx = np.repeat(np.arange(n_rows), n_neighbours)
        ids = block["id"].to_numpy()
        similarity = np.minimum(cosines[query_idx, neighbour_idx], 1.0)
        return pd.DataFrame(
            {
                "id": ids[query_idx],
                "neighbour": ids[neighbour_idx],
                "similarity": similarity,
            }
        )

    return search_block


def find_nearest_neighbours(
    df: DataFrame,
    key_col: str,
    vector_col: str,
    k: int,
    orderings_per_doubling: float = ORDERINGS_PER_DOUBLING,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours for each row.

    Each result has its rank in ``place``, the ``neighbour`` key and the exact ``similarity``.
    ``vector_col`` must be a non-empty map from features to positive weights. The number of
    orderings is logarithmic in the row count; more orderings and larger blocks improve recall.
    """
    if block_rows <= k:
        raise ValueError("A block must hold more than k rows.")
    features = transform(map_keys(vector_col), lambda feature: xxhash64(feature))
    weights = map_values(vector_col).cast("array<double>")
    vectors = materialize(
        df.select(*alias_columns(id=key_col, features=features, weights=weights))
    )
    n_vectors = max(vectors.count(), 1)
    last_block = max(n_vectors // block_rows - 1, 0)
    n_orderings = math.ceil(orderings_per_doubling * n_vectors.bit_length())
    seed = col("seed")
    seeds = list(range(n_orderings))
    replicated = vectors.withColumn("seed", explode(lit(seeds)))
    hashed = replicated.withColumns(
        {"signature": _minhash_signature(seed), "tie": xxhash64(seed, "id")}
    )
    ordered = with_position(hashed, ["seed", "signature", "tie"], "position")
    # Merge the remainder into the last block so no block is too small to supply k neighbours.
    block_id = least(
        floor_div((col("position") - 1) % n_vectors, block_rows), lit(last_block)
    )
    key_type = df.schema[key_col].dataType.simpleString()
    candidates = (
        ordered.select("id", "features", "weights", "seed", block_id.alias("block"))
        .groupBy("seed", "block")
        .applyInPandas(
            _make_block_search(k),
            f"id {key_type}, neighbour {key_type}, similarity double",
        )
        .groupBy(col("id").alias(key_col), "neighbour")
        .agg(F.max("similarity").alias("similarity"))
    )
    nearest = top_k(candidates, [key_col], [desc("similarity"), "neighbour"], k)
    return nearest.select(key_col, "place", "neighbour", "similarity")
