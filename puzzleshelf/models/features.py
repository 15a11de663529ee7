"""Convert rows to hashed feature vectors, which need no vocabulary and handle unseen values."""

from dataclasses import replace
from datetime import date

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from puzzleshelf.functions import ColumnLike, as_column
from puzzleshelf.operators.reshape import record
from puzzleshelf.operators.sizing import repartition_small_input
from puzzleshelf.plans.view import join_puzzle_details
from puzzleshelf.sources.scratch import write_intermediate
from puzzleshelf.sources.tables import BaseTables

N_FEATURES = 2**16


def prepare_feature_inputs(base: BaseTables, condition: Column) -> DataFrame:
    """Join puzzles matching ``condition`` to their details, repartitioned for feature extraction."""
    return join_puzzle_details(
        replace(base, puzzle=repartition_small_input(base.puzzle, "puzzle_id")),
        condition,
    )


def published_before(cutoff: date) -> Column:
    return col("video_date") < lit(cutoff)


def tokens(**array_columns: ColumnLike) -> Column:
    """Concatenate array columns into one array of ``keyword=value`` tokens, dropping nulls."""

    def add_prefix(prefix: str, values: ColumnLike) -> Column:
        non_null_values = array_compact(
            coalesce(as_column(values).cast("array<string>"), array())
        )
        return transform(
            non_null_values, lambda value: concat(lit(f"{prefix}="), value)
        )

    return concat(
        *(add_prefix(prefix, values) for prefix, values in array_columns.items())
    )


def build_hashed_vectors(
    weights: DataFrame, key: str, size: int = N_FEATURES
) -> DataFrame:
    """Aggregate rows of ``key``, ``token`` and ``weight`` into one sparse ``features`` vector per key.

    Weights are summed by token hash first, so no key collects more than ``size`` entries. Spark has
    no function that builds a sparse vector, so the underlying structs are written to Parquet and
    read back as ``VectorUDT``.
    """
    entries = sort_array(collect_list(struct("index", "weight")))
    vector_struct = record(
        type=lit(0).cast("tinyint"),
        size=lit(size),
        indices=entries["index"],
        values=entries["weight"],
    )
    raw_vectors = (
        weights.groupBy(key, pmod(F.hash("token"), size).alias("index"))
        .agg(F.sum("weight").cast("double").alias("weight"))
        .groupBy(key)
        .agg(vector_struct.alias("features"))
    )
    schema = StructType([weights.schema[key]]).add("features", VectorUDT())
    return weights.sparkSession.read.schema(schema).parquet(
        write_intermediate(raw_vectors)
    )
