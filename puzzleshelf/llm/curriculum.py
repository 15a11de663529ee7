"""Mix sources into a single training order using weights that vary over the course of training.

A source's schedule gives its weight at evenly spaced points from the start to the end of training,
with linear interpolation in between. The total area under the schedule determines the source's
share of all words. The cumulative area determines how much of that share should be consumed by a
given point, and inverting it gives each document's position.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from puzzleshelf.functions import quoted
from puzzleshelf.functions.json_text import digest, to_json
from puzzleshelf.llm.documents import to_keyed_rows, row_key
from puzzleshelf.operators.ordering import with_position
from puzzleshelf.operators.reshape import alias_columns, record
from puzzleshelf.operators.sizing import get_shuffle_partitions
from puzzleshelf.operators.skew import lookup
from puzzleshelf.sources.scratch import materialize

_SLICES_PER_PARTITION = 4


class MixPlan(NamedTuple):
    """Sampling plan for a data mix, excluding the document text.

    ``documents`` has every input row with its ``size``, ``source_size`` and its source's
    ``target``. ``draws`` has one row each time a document is sampled, with the ``epoch`` and its
    ``position`` from 0 to 1.
    """

    documents: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's sampled word count (``taken``) and first and last position.

        Rows are range-sorted by first position, with unsampled rows last.
        """
        draw_stats = self.draws.groupBy("row_id").agg(
            *alias_columns(
                n_draws=count("*"),
                first_position=F.min("position"),
                last_position=F.max("position"),
            )
        )
        doc_usage = self.documents.join(draw_stats, "row_id", "left").select(
            "key.row.doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * coalesce("n_draws", lit(0))).alias("taken"),
            "key.source",
            "first_position",
            "last_position",
        )
        return doc_usage.orderBy(asc_nulls_last("first_position"), "doc_id")


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]], source_column: str = "source"
) -> DataFrame:
    """Assign schedules round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(col(source_column).cast("string").alias("source")).distinct()
    choices = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    schedule_index = ((col("place") - 1) % len(schedules)).cast("int")
    return with_position(sources, [asc_nulls_last("source")], "place").select(
        "source", get(choices, schedule_index).alias("weights")
    )


def _mix_key(
    docs: DataFrame, id_column: str, text_column: str, source_column: str
) -> Column:
    """Build a key that matches only for rows that are identical in every column."""
    metadata = struct(
        *(col(quoted(name)) for name in docs.columns if name != text_column)
    )
    return record(
        row=row_key(id_column, text_column),
        source=col(source_column).cast("string"),
        others=xxhash64(to_json(metadata)),
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's ``weights``, the cumulative ``areas`` under them, and their ``mean``."""
    raw_weights = col("weights").cast("array<double>")
    is_valid = forall(raw_weights, lambda weight: (weight >= 0) & (weight < math.inf))
    weights = (
        when(is_valid & (size(raw_weights) > 1), raw_weights)
        .when(is_valid & (size(raw_weights) == 1), concat(raw_weights, raw_weights))
        .otherwise(
            raise_error("A schedule needs at least one weight, and none below zero.")
        )
    )
    areas = aggregate(
        sequence(lit(1), size("weights") - 1),
        array(lit(0.0)),
        lambda acc, i: array_append(
            acc, get(acc, i - 1) + (get("weights", i - 1) + get("weights", i)) / 2
        ),
    )
    return (
        schedules.groupBy(record(source=col("source").cast("string")).alias("origin"))
        .agg(F.max(weights).alias("weights"))
        .withColumn("areas", areas)
        .withColumn("mean", element_at("areas", -1) / (size("weights") - 1))
    )


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_epochs: float
) -> float:
    """Increase the words per unit of weight until the uncapped sources fill the budget."""
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        word_cap = col("source_size") * max_epochs
        is_capped = word_cap <= col("mean") * words_per_weight
        n_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(col("source_size") * budget - when(is_capped, word_cap).otherwise(0)),
            F.sum(when(~is_capped, col("mean"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_n_capped = n_capped


def _with_word_offsets(doc_epochs: DataFrame) -> DataFrame:
    """Add ``words_before``, the exclusive running word count per source and epoch in ``lot`` order.

    ``lot`` is a uniform hash, so its range is split into equal slices that are summed separately.
    For any one source, a task processes at most one slice, or one total per slice.
    """
    n_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(doc_epochs.sparkSession)
    slice_keys = ["origin", "epoch", "slice"]
    sliced = doc_epochs.withColumn(
        "slice", shiftright("lot", 64 - n_slices.bit_length())
    )
    epoch_window = Window.partitionBy("origin", "epoch").orderBy("slice")
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(F.sum("size").alias("words"))
        .select(
            *slice_keys,
            (F.sum("words").over(epoch_window) - col("words")).alias("offset"),
        )
    )
    slice_window = Window.partitionBy(*slice_keys).orderBy("lot", "key", "row_id")
    return sliced.join(offsets, slice_keys).withColumn(
        "words_before", col("offset") + F.sum("size").over(slice_window) - col("size")
    )


def _with_position(draws: DataFrame, target_fraction: Column) -> DataFrame:
    """Add the ``position`` at which a source has consumed ``target_fraction`` of its target."""
    n_steps = size("weights") - 1
    reached_areas = F.filter(
        F.slice("areas", 1, n_steps), lambda area: area <= col("due")
    )
    remainder = col("due") - get("areas", "step")
    weight = get("weights", "step")
    slope = get("weights", col("step") + 1) - weight
    # Solve weight * x + slope * x^2 / 2 = remainder, in a form that also works for zero slope.
    root = sqrt(greatest(weight * weight + 2 * slope * remainder, lit(0.0)))
    step_fraction = coalesce(try_divide(2 * remainder, weight + root), lit(0.0))
    return (
        draws.withColumn("due", target_fraction * element_at("areas", -1))
        .withColumn("step", size(reached_areas) - 1)
        .withColumn("position", (col("step") + step_fraction) / n_steps)
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Plan how often each document is sampled and where it appears in the training order.

    ``schedules`` has ``source`` and ``weights`` columns. A total of ``budget`` times the corpus
    word count is allocated to sources in proportion to their mean weight. Each source is capped at
    ``max_epochs`` times its own word count, and any excess is redistributed to the others. Sources
    are reshuffled every epoch, deterministically for a given ``seed``. Documents are never split,
    so a target can be missed by up to half a document.

    Null is a valid source, and sources without a schedule are not sampled. Documents with null text
    or no words are never sampled, and very long ones are sampled in full or not at all. Duplicate
    rows and rows with a null id count as separate documents. Other columns are ignored, and empty
    input returns an empty plan.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "The budget cannot be negative, and the epochs must be above zero."
        )
    key = _mix_key(docs, id_column, text_column, source_column)
    doc_sizes = materialize(
        docs.select(
            *alias_columns(key=key, size=word_count(col(text_column))),
            monotonically_increasing_id().alias("row_id"),
        )
    )
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = doc_sizes.withColumn("origin", record(source="key.source"))
    sources = materialize(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(_integrate_schedules(schedules), "origin", "left")
        .fillna({"mean": 0.0})
    )
    words_per_weight = _solve_words_per_weight(
        sources, float(budget), float(max_epochs)
    )
    targets = sources.withColumn(
        "target",
        least(col("mean") * words_per_weight, col("source_size") * float(max_epochs)),
    )

    def with_targets(df: DataFrame) -> DataFrame:
        return lookup(
            df, targets, ["origin"], spread_by=["row_id"], sample_from=doc_sizes
        )

    doc_epochs = (
        doc_sizes.where("size > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(math.ceil(max_epochs) - 1))))
        .withColumn("lot", xxhash64(lit(seed), "epoch", "key.row", "key.source"))
    )
    midpoint = col("epoch") * col("source_size") + col("words_before") + col("size") / 2
    sampled = with_targets(_with_word_offsets(doc_epochs)).where(
        midpoint < col("target")
    )
    draws = _with_position(sampled, try_divide(midpoint, col("target")))
    return MixPlan(
        with_targets(doc_sizes).select(
            "row_id", "key", "size", "source_size", "target"
        ),
        draws.select("row_id", "key", "size", "epoch", "position"),
    )


def apply_mix_plan(
    docs: DataFrame,
    plan: MixPlan,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the rows that ``plan`` was built from, once per draw and range-sorted by position.

    All columns are preserved, even for rows with the same id and text. Ties in position are broken
    by id.
    """
    keyed_rows = to_keyed_rows(
        docs, _mix_key(docs, id_column, text_column, source_column)
    )
    draws = plan.draws.select(
        *alias_columns(digest=digest("key"), position="position", tie="key.row")
    )
    sampled = keyed_rows.dropDuplicates(["digest"]).join(draws, "digest")
    return sampled.orderBy("position", "tie", "digest").select("row.*")
