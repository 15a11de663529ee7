"""Find all pairs of strings within edit distance 1 or 2 without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    least,
    left,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from puzzleshelf.operators.reshape import alias_columns, union_by_name
from puzzleshelf.operators.sizing import repartition_small_input
from puzzleshelf.operators.skew import lookup
from puzzleshelf.sources.scratch import materialize

# A signature is extended by this many characters while more than CROWD strings share it.
_STEP_CHARS = 16
CROWD = 32


def find_one_edit_pairs(df: DataFrame, text_col: str) -> DataFrame:
    """Return all pairs of rows whose strings are at edit distance 1, as structs ``a`` and ``b``.

    Each string is split into a prefix and a suffix at every position, skipping zero or one
    character. Two distinct strings share a split if and only if one character was substituted,
    inserted or deleted there, so the join has no false positives other than hash collisions.
    """

    def hash_splits(side: str, gaps: list[int]) -> DataFrame:
        pos, gap = col("at"), col("gap")
        text = col(side)[text_col]
        prefix = left(text, pos)
        suffix = substr(text, pos + gap + 1)
        return (
            repartition_small_input(df, text_col)
            .select(struct(*df.columns).alias(side), explode(lit(gaps)).alias("gap"))
            .where(F.length(text) >= gap)
            .withColumn("at", explode(sequence(lit(0), F.length(text) - gap)))
            .select(side, xxhash64(prefix, suffix).alias("cut"))
        )

    a, b = col("a")[text_col], col("b")[text_col]
    is_ordered = (F.length(a) > F.length(b)) | ((F.length(a) == F.length(b)) & (a < b))
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast.
    return (
        hash_splits("a", gaps=[1])
        .join(hash_splits("b", gaps=[0, 1]).hint("merge"), "cut")
        .where(is_ordered & (levenshtein(a, b, 1) == 1))
        .select("a", "b")
        .distinct()
    )


def _extend_signatures(signatures: DataFrame, text_col: str) -> DataFrame:
    """Extend each signature with every variant of its next chunk, up to two deletions in total."""
    pos = col("at")
    chunk = col("piece")
    n_deleted = col("deleted")

    def explode_deletions(chunks: DataFrame) -> DataFrame:
        no_op_pos = least(F.length(chunk), lit(_STEP_CHARS))
        start_pos = when(n_deleted < 2, least(pos, no_op_pos)).otherwise(no_op_pos)
        variant = concat(left(chunk, pos), substr(chunk, pos + 2))
        return chunks.withColumn(
            "at", explode(sequence(start_pos, no_op_pos))
        ).withColumns(
            {"piece": variant, "deleted": n_deleted + (pos < no_op_pos).cast("int")}
        )

    lookahead = substr(
        col("row")[text_col], col("length") + n_deleted + 1, lit(_STEP_CHARS + 2)
    )
    chunks = repartition_small_input(signatures).withColumns(
        {"piece": lookahead, "at": lit(0)}
    )
    extension = left(chunk, lit(_STEP_CHARS))
    length = col("length") + F.length(extension)
    extended_cols = alias_columns(
        signature=xxhash64("signature", extension), length=length
    )
    return (
        explode_deletions(explode_deletions(chunks))
        .groupBy(
            "row", *extended_cols, (F.length(extension) < _STEP_CHARS).alias("is_whole")
        )
        .agg(F.min(n_deleted).alias("deleted"))
    )


def find_two_edit_candidates(df: DataFrame, text_col: str) -> DataFrame:
    """Return candidate row pairs ``a`` and ``b``, a superset of those within edit distance 2.

    Such strings are equal after deleting at most two characters from each. A signature hashes a
    prefix of a deletion variant, and is extended until few strings share it or it covers the whole
    variant. This keeps a common prefix of any length from producing a quadratic number of pairs.
    """
    initial_cols = alias_columns(signature=lit(0), length=lit(0), deleted=lit(0))
    pending = df.select(struct(*df.columns).alias("row"), *initial_cols)
    finished = []
    while True:
        signatures = materialize(_extend_signatures(pending, text_col))
        bucket_sizes = (
            signatures.groupBy("signature", "is_whole").count().where("count > 1")
        )
        needs_extension = f"count > {CROWD} AND NOT is_whole AS grows"
        buckets = materialize(bucket_sizes.selectExpr("signature", needs_extension))
        members = lookup(signatures, buckets, ["signature"], spread_by=["row"])
        pending = members.where("grows")
        finished.append(members.where("NOT grows").select("row", "signature"))
        if buckets.where("grows").isEmpty():
            break
    final_signatures = union_by_name(finished)
    return (
        final_signatures.toDF("a", "signature")
        .join(final_signatures.toDF("b", "signature"), "signature")
        .where(col("a")[text_col] < col("b")[text_col])
        .select("a", "b")
        .distinct()
    )


def find_two_edit_pairs(df: DataFrame, text_col: str) -> DataFrame:
    """Return all pairs of rows whose strings are at edit distance 1 or 2, as ``a`` and ``b``."""
    a, b = col("a")[text_col], col("b")[text_col]
    return find_two_edit_candidates(df, text_col).where(levenshtein(a, b, 2) > 0)
