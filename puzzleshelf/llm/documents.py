"""Helpers for corpus operators to select document columns and join results back to input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from puzzleshelf.functions.json_text import digest
from puzzleshelf.operators.reshape import record
from puzzleshelf.operators.sizing import repartition_small_input


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions. Null text becomes empty."""
    return docs.select(
        col(id_column).cast("long").alias("doc_id"),
        coalesce(col(text_column).cast("string"), lit("")).alias("text"),
    )


def select_and_repartition_texts(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Apply ``select_id_and_text`` and repartition small inputs across all cores.

    Use this before expensive per-row processing.
    """
    return repartition_small_input(
        select_id_and_text(docs, id_column, text_column), "doc_id"
    )


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Build a compact, non-null key that distinguishes rows even with null or duplicate ids.

    Keys sort by id, with nulls last.
    """
    return record(
        id_missing=col(id_column).isNull(),
        doc_id=col(id_column).cast("long"),
        text_hash=xxhash64(coalesce(col(text_column).cast("string"), lit(""))),
    )


def to_keyed_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Pack each row into a ``row`` struct alongside the ``digest`` of its key.

    A materialized struct differs in type from a newly computed one, so joining on struct keys would
    add a shuffle. Joining on digests avoids this. Select ``row.*`` to restore the original columns.
    """
    return docs.select(digest(key).alias("digest"), struct("*").alias("row"))
