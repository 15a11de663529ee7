"""Find exact duplicate documents by grouping on a 128-bit hash, then comparing the bytes."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    md5,
    sha2,
    when,
    xxhash64,
)

from puzzleshelf.llm.bit_filter import BitFilter
from puzzleshelf.llm.documents import select_and_repartition_texts
from puzzleshelf.operators.reshape import alias_columns
from puzzleshelf.operators.sizing import coalesce_by_input_size
from puzzleshelf.operators.skew import lookup
from puzzleshelf.sources.scratch import materialize

KEEP_STRATEGIES = {"smallest": F.min, "largest": F.max}


def find_exact_duplicates(
    docs: DataFrame,
    *,
    keep: Literal["smallest", "largest"] = "smallest",
    normalise: Callable[[Column], Column] | None = None,
    content_hash: Callable[[Column], Column] = md5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Rows with identical text after ``normalise`` form a group, and the row with the smallest or
    largest id is kept. Rows shown to be unique by their hash skip the text shuffle. Duplicate
    candidates are grouped by both ``content_hash`` and text, so a hash collision never merges
    different texts. This is the only shuffle of text, and each task sends a text at most once.
    Groups are joined back to their rows on two hashes, with salting for large groups.

    Null text is treated as empty, and long texts are compared in full. Repeated rows each count
    towards the group size and get the same result. A row with a null id is kept only if all ids in
    its group are null. Other columns are ignored, and empty input returns no rows.
    """
    text = col("text")
    texts_df = (
        select_and_repartition_texts(docs, id_column, text_column)
        .withColumn("text", normalise(text) if normalise else text)
        .withColumn("hash", content_hash(text))
    )
    digest = sha2("text", 256).alias("text_sha256")
    short_hash = xxhash64("hash")
    hashes_df = materialize(
        texts_df.select("doc_id", short_hash.alias("short_hash"), digest)
    )
    counts_df = hashes_df.groupBy("short_hash").count()
    duplicate_filter = BitFilter(
        materialize(coalesce_by_input_size(counts_df.where("count > 1"))), "short_hash"
    )

    candidates_df = texts_df.where(duplicate_filter.passes(short_hash))
    groups_df = candidates_df.groupBy("hash", "text").agg(
        *alias_columns(
            keeper=KEEP_STRATEGIES[keep]("doc_id"),
            size=count("*"),
            short_hash=short_hash,
        ),
        digest,
    )
    group_lookup_df = materialize(
        coalesce_by_input_size(groups_df.drop("hash", "text"))
    )
    joined_df = lookup(
        hashes_df,
        group_lookup_df,
        ["short_hash", "text_sha256"],
        "left",
        spread_by=["doc_id"],
    )
    keep_id = when(isnull("size"), col("doc_id")).otherwise(col("keeper"))
    return joined_df.select(
        "doc_id",
        *alias_columns(keep_id=keep_id, group_size=coalesce("size", lit(1))),
        *alias_columns(
            kept=col("doc_id").eqNullSafe(keep_id), text_sha256="text_sha256"
        ),
    )
