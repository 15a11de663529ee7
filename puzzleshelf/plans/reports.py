"""Exact reports on solvers, setters, constraints, series and videos."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    isnotnull,
    isnull,
    trunc,
    when,
    year,
    zeroifnull,
)

from puzzleshelf.functions.cells import null_to_blank, whole_number
from puzzleshelf.functions.links import offset_seconds
from puzzleshelf.operators.facets import DEFAULT_FACET_SIZE
from puzzleshelf.operators.ordering import with_sequence_columns, most_frequent, top_k
from puzzleshelf.operators.pairs import count_co_occurrences
from puzzleshelf.operators.reshape import (
    collect_sets,
    explode_entries,
    explode_with_rollup,
    alias_columns,
)
from puzzleshelf.operators.skew import lookup
from puzzleshelf.plans.specs import GAS_PUZZLES, SUDOKU_PUZZLES
from puzzleshelf.plans.view import belongs_to_table, is_listed, build_listed_puzzles
from puzzleshelf.sources.scratch import materialize
from puzzleshelf.sources.tables import BaseTables


def top_constraints_per_solver(
    base: BaseTables, size: int = DEFAULT_FACET_SIZE
) -> DataFrame:
    """Return the most common constraints among the sudoku puzzles that each host solved."""
    counts = (
        build_listed_puzzles(base, SUDOKU_PUZZLES)
        .select(explode(array_distinct("solvers")).alias("host"), "subtypes")
        .select("host", explode_with_rollup("subtypes").alias("subtype"))
        .groupBy("host", "subtype")
        .agg(count("*").alias("n_puzzles"))
    )
    # The rollup row (null subtype) always ranks first and holds the host's total.
    order_by = [desc("n_puzzles"), asc_nulls_first("subtype")]
    return (
        top_k(counts, ["host"], order_by, size + 1)
        .withColumn("place", col("place") - 1)
        .withColumn("host_puzzles", F.max("n_puzzles").over(Window.partitionBy("host")))
        .where("place > 0")
        .withColumn("puzzle_share", col("n_puzzles") / col("host_puzzles"))
    )


def compute_constraint_pair_stats(puzzle_subtypes: DataFrame) -> DataFrame:
    """Compute the lift and Jaccard index of each pair of co-occurring constraints."""
    rule_sets = collect_sets(puzzle_subtypes, ["puzzle_id"], "subtype", "subtypes")
    counts = materialize(
        count_co_occurrences(rule_sets, "subtypes").where("left <= right")
    )
    pairs = counts.where("left < right").toDF("subtype_a", "subtype_b", "n_both")
    subtype_counts = counts.where("left = right").select("left", "n")
    for side, other_side in (("a", "b"), ("b", "a")):
        totals = subtype_counts.toDF(f"subtype_{side}", f"n_{side}")
        pairs = lookup(
            pairs, totals, [f"subtype_{side}"], spread_by=[f"subtype_{other_side}"]
        )
    n_puzzles = puzzle_subtypes.select(count_distinct("puzzle_id")).scalar()
    n_both = col("n_both")
    n_a = col("n_a")
    n_b = col("n_b")
    return pairs.select(
        "subtype_a",
        "subtype_b",
        n_both,
        n_a,
        n_b,
        *alias_columns(
            lift=n_both / n_a * n_puzzles / n_b, jaccard=n_both / (n_a + n_b - n_both)
        ),
    )


def rank_constraints_by_year(base: BaseTables) -> DataFrame:
    """Compute each sudoku constraint's yearly share and rank, with the previous year's values."""
    counts = materialize(
        build_listed_puzzles(base, SUDOKU_PUZZLES)
        .select(
            year("video_date").alias("video_year"),
            explode_with_rollup("subtypes").alias("subtype"),
        )
        .groupBy("subtype", "video_year")
        .agg(count("*").alias("n_puzzles"))
    )
    # Share and rank depend only on the count, and n rows have fewer than sqrt(2n) distinct counts.
    # Each year's highest count is its total, from the rollup row (null subtype).
    rank_window = Window.partitionBy("video_year").orderBy(desc("n_puzzles"))
    ranks = (
        counts.groupBy("video_year", "n_puzzles")
        .agg(count("subtype").alias("tied"))
        .select(
            "video_year",
            "n_puzzles",
            (col("n_puzzles") / F.max("n_puzzles").over(rank_window)).alias(
                "year_share"
            ),
            (F.sum("tied").over(rank_window) - col("tied") + 1)
            .cast("int")
            .alias("year_rank"),
        )
    )
    subtype_window = Window.partitionBy("subtype").orderBy("video_year")
    previous_year_window = subtype_window.rangeBetween(-1, -1)
    subtype_counts = counts.where(isnotnull("subtype"))
    return lookup(
        subtype_counts, ranks, ["video_year", "n_puzzles"], spread_by=["subtype"]
    ).select(
        *counts.columns,
        "year_share",
        "year_rank",
        F.max("year_share").over(previous_year_window).alias("previous_share"),
        F.max("year_rank").over(previous_year_window).alias("previous_rank"),
        F.min("video_year").over(subtype_window).alias("first_year"),
    )


def build_puzzle_cube(base: BaseTables) -> DataFrame:
    """Count puzzles and videos by category, year, host and constraint; null marks a rollup.

    Puzzles are pre-aggregated per video, which reduces skew from hot videos before the join and
    avoids a distinct count of videos. Each video belongs to one year, so years are rolled up last.
    """
    subtypes = collect_sets(base.puzzle_subtype, ["puzzle_id"], "subtype", "subtypes")
    hosts = collect_sets(base.video_host, ["video_id"], "host", "hosts")
    counts_per_video = materialize(
        base.puzzle.where(is_listed())
        .join(subtypes, "puzzle_id", "left")
        .select(
            "video_id",
            "super_category",
            explode_with_rollup("subtypes").alias("subtype"),
        )
        .withColumn("super_category", explode_with_rollup(array("super_category")))
        .groupBy("video_id", "super_category", "subtype")
        .agg(count("*").alias("n_puzzles"))
    )
    video_years = base.video.select("video_id", year("video_date").alias("video_year"))
    videos = video_years.join(hosts, "video_id", "left")
    dimensions = ["super_category", "video_year", "host", "subtype"]
    return (
        lookup(counts_per_video, videos, ["video_id"], spread_by=["subtype"])
        .withColumn("host", explode_with_rollup("hosts"))
        .groupBy(*dimensions)
        .agg(*alias_columns(n_puzzles=F.sum("n_puzzles"), n_videos=count("*")))
        .withColumn("video_year", explode_with_rollup(array("video_year")))
        .groupBy(*dimensions)
        .agg(*alias_columns(n_puzzles=F.sum("n_puzzles"), n_videos=F.sum("n_videos")))
    )


def profile_setters(base: BaseTables) -> DataFrame:
    """Summarise each setter's output, date range, co-setters, top constraint and top solver.

    Videos, co-setters, constraints and solvers are counted in a single aggregation. This avoids a
    join on the setter and limits skew by spreading a prolific setter over one key per value.
    """
    values_by_kind = {
        "video": array("video_id"),
        "partner": array_remove("setters", col("setter")),
        "subtype": "subtypes",
        "solver": "solvers",
    }

    def when_kind(kind: str, column: str) -> Column:
        return when(col("kind") == kind, col(column))

    return (
        build_listed_puzzles(base)
        .withColumns(
            {"is_gas": belongs_to_table(GAS_PUZZLES), "setter": explode("setters")}
        )
        .select(
            "setter",
            "is_gas",
            "video_date",
            explode_entries(values_by_kind).alias("kind", "values"),
        )
        .withColumn("value", explode(array_distinct("values")))
        .groupBy("setter", "kind", "value")
        .agg(
            *alias_columns(
                n=count("*"), n_gas=count_if("is_gas"), video_date=F.min("video_date")
            )
        )
        .groupBy("setter")
        .agg(
            *alias_columns(
                n_puzzles=F.sum(when_kind("video", "n")),
                n_videos=count(when_kind("video", "value")),
                n_gas=F.sum(when_kind("video", "n_gas")),
                first_date=F.min(when_kind("video", "video_date")),
                last_date=F.max(when_kind("video", "video_date")),
                n_partners=count(when_kind("partner", "value")),
                top_subtype=most_frequent(when_kind("subtype", "value"), "n"),
                top_solver=most_frequent(when_kind("solver", "value"), "n"),
            )
        )
    )


def summarise_solvers_by_month(base: BaseTables) -> DataFrame:
    """Total each host's videos, puzzles and duration by month, counting each video's length once."""
    puzzle_counts = base.puzzle.groupBy("video_id").agg(count("*").alias("n_puzzles"))
    cumulative_window = Window.partitionBy("host").orderBy("month_start")
    return (
        base.video.join(base.video_host.distinct(), "video_id")
        .join(puzzle_counts, "video_id", "left")
        .groupBy("host", trunc("video_date", "month").alias("month_start"))
        .agg(
            *alias_columns(
                n_videos=count("*"),
                n_puzzles=F.sum(zeroifnull("n_puzzles")),
                total_seconds=F.sum(zeroifnull("length_seconds")),
                n_unknown_length=count_if(isnull("length_seconds")),
            )
        )
        .withColumn("running_seconds", F.sum("total_seconds").over(cumulative_window))
    )


def find_series_gaps(puzzles: DataFrame) -> DataFrame:
    """Find the ranges of GAS numbers missing between each collection's lowest and highest number."""
    gas_numbers = (
        puzzles.where(belongs_to_table(SUDOKU_PUZZLES))
        .select(
            *alias_columns(
                collection_name=null_to_blank("collection_name"),
                n=whole_number("gas_num"),
            )
        )
        .where(isnotnull("n"))
        .distinct()
    )
    number = col("n")
    next_number = col("following.n")
    return (
        with_sequence_columns(gas_numbers, ["collection_name"], ["n"])
        .select(
            "collection_name",
            *alias_columns(
                gap_from=number + 1,
                gap_to=next_number - 1,
                n_missing=next_number - number - 1,
            ),
        )
        .where("n_missing > 0")
    )


def compute_solve_lag_by_month(base: BaseTables) -> DataFrame:
    """Summarise the lag in days from a GAS puzzle's date to its video, by video month.

    Exact quantiles are computed from a histogram of one-day bins, whose size is bounded by the
    date range.
    """
    histogram = (
        build_listed_puzzles(base, GAS_PUZZLES)
        .groupBy(
            trunc("video_date", "month").alias("month_start"),
            datediff("video_date", "gas_date").alias("lag"),
        )
        .agg(count("*").alias("n"))
    )
    month_window = Window.partitionBy("month_start")
    lag, n = col("lag"), col("n")

    def percentile(percent: int) -> Column:
        return F.min(when(col("up_to") * 100 >= col("total") * percent, lag))

    return (
        histogram.withColumn("up_to", F.sum(n).over(month_window.orderBy(lag)))
        .withColumn("total", F.sum(n).over(month_window))
        .groupBy("month_start")
        .agg(
            *alias_columns(
                n_puzzles=F.sum(n),
                n_negative=F.sum(when(lag < 0, n).otherwise(0)),
                mean_lag=F.sum(lag * n) / F.sum(n),
                median_lag=percentile(50),
                p90_lag=percentile(90),
                max_lag=F.max(lag),
            )
        )
    )


def build_video_chapters(base: BaseTables) -> DataFrame:
    """Compute each puzzle's start and end time in its video; null if its offset cannot be parsed."""
    starts = base.puzzle.select(
        "puzzle_id", "video_id", offset_seconds("video_offset").alias("start_seconds")
    ).withColumn("is_unknown", isnull("start_seconds"))
    # Sort null start times last so they don't affect other chapters' numbers or end times.
    sequenced = with_sequence_columns(
        starts, ["video_id"], ["is_unknown", "start_seconds", "puzzle_id"]
    )
    video_lengths = base.video.select("video_id", "length_seconds")
    has_start = ~col("is_unknown")
    end_seconds = coalesce("following.start_seconds", "length_seconds")
    return lookup(
        sequenced, video_lengths, ["video_id"], spread_by=["puzzle_id"]
    ).select(
        "puzzle_id",
        "video_id",
        "start_seconds",
        when(has_start, col("place")).alias("chapter_no"),
        when(has_start, end_seconds).alias("end_seconds"),
    )
