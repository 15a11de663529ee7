"""Approximate aggregations, for when exact results are too slow to compute or not mergeable."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    posexplode_outer,
    when,
    year,
    zeroifnull,
)

from puzzleshelf.operators.facets import count_values
from puzzleshelf.operators.reshape import alias_columns, unpivot_slots
from puzzleshelf.operators.sketches import (
    distinct_sketch,
    find_heavy_hitters,
    in_sample,
)
from puzzleshelf.plans.specs import CategorySpec
from puzzleshelf.plans.view import build_category_table, build_listed_puzzles
from puzzleshelf.sources.layout import SETTER_SLOTS
from puzzleshelf.sources.tables import BaseTables

LENGTH_PERCENTILES = (50, 90, 99)
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def yearly_sketches(base: BaseTables) -> DataFrame:
    """Return the puzzle count and HLL sketches of setters and videos per constraint and year."""
    # Exploding setters duplicates each puzzle, so count it and its video on the first row only.
    is_first_setter = zeroifnull("setter_no") == 0
    return (
        build_listed_puzzles(base)
        .withColumn("subtype", explode(array_distinct("subtypes")))
        .select("*", posexplode_outer("setters").alias("setter_no", "setter"))
        .groupBy("subtype", year("video_date").alias("video_year"))
        .agg(
            *alias_columns(
                n_puzzles=count_if(is_first_setter),
                setters=distinct_sketch("setter"),
                videos=distinct_sketch(when(is_first_setter, col("video_id"))),
            )
        )
    )


def estimate_sizes_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate counts per constraint and year, with an all-years rollup under a null year."""
    return sketches.groupingSets(
        [["subtype", "video_year"], ["subtype"]], "subtype", "video_year"
    ).agg(
        *alias_columns(
            n_puzzles=F.sum("n_puzzles"),
            approx_setters=hll_sketch_estimate(hll_union_agg("setters")),
            approx_videos=hll_sketch_estimate(hll_union_agg("videos")),
        )
    )


def estimate_length_quantiles(base: BaseTables) -> DataFrame:
    """Return the min, max and approximate quantiles of video length per constraint."""
    probabilities = [percent / 100 for percent in LENGTH_PERCENTILES]
    quantiles = percentile_approx("length_seconds", probabilities, QUANTILE_ACCURACY)
    return (
        build_listed_puzzles(base)
        .where(isnotnull("length_seconds"))
        .select(explode("subtypes").alias("subtype"), "video_id", "length_seconds")
        .distinct()
        .groupBy("subtype")
        .agg(
            count("*").alias("n_videos"),
            F.min("length_seconds").alias("min_seconds"),
            F.max("length_seconds").alias("max_seconds"),
            *(
                quantiles[i].alias(f"p{p}_seconds")
                for i, p in enumerate(LENGTH_PERCENTILES)
            ),
        )
    )


def find_most_credited_setters(
    sheet: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return the setters with at least ``min_share`` of all credits on the raw sheet."""
    credits = unpivot_slots(sheet, [], setter=SETTER_SLOTS)
    heavy_hitters = find_heavy_hitters(credits, "setter", min_share, tolerance)
    return heavy_hitters.toDF("setter", "approx_credits", "n_credits")


def estimate_facet_counts(
    base: BaseTables, spec: CategorySpec, sampling_factor: int = 10
) -> DataFrame:
    """Estimate a table's facet counts from a 1-in-``sampling_factor`` sample of its puzzles.

    All three puzzle tables are sampled by puzzle id before any shuffle.
    """
    is_sampled = in_sample("puzzle_id", sampling_factor)
    sample = replace(
        base,
        puzzle=base.puzzle.where(is_sampled),
        puzzle_subtype=base.puzzle_subtype.where(is_sampled),
        puzzle_setter=base.puzzle_setter.where(is_sampled),
    )
    return (
        count_values(build_category_table(sample, spec), spec.facets)
        .withColumnRenamed("n_rows", "n_sampled")
        .withColumn("approx_rows", col("n_sampled") * sampling_factor)
    )
