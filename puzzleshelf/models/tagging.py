"""Suggest constraints for a sudoku based on its title words and setters.

The model is a noisy-OR: each constraint has a base rate, and each feature (``cue``, a word or a
setter) has an independent probability of implying it. Training is a count aggregation and inference
is a join, so the model is stored as two tables that scale with the number of setters.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    equal_null,
    explode_outer,
    flatten,
    get,
    inline,
    lit,
    product,
    sort_array,
    struct,
    transform,
    try_divide,
    zeroifnull,
)

from puzzleshelf.functions.text import words
from puzzleshelf.models.features import published_before, prepare_feature_inputs, tokens
from puzzleshelf.operators.ordering import top_k
from puzzleshelf.operators.reshape import (
    collect_children,
    explode_with_rollup,
    alias_columns,
    record,
    union_by_name,
)
from puzzleshelf.operators.skew import find_hot_keys, lookup, salted_join
from puzzleshelf.plans.specs import SUDOKU_PUZZLES
from puzzleshelf.plans.view import belongs_to_table
from puzzleshelf.sources.scratch import materialize
from puzzleshelf.sources.tables import BaseTables, table_path, write_tables
from puzzleshelf.sources.versions import VersionedFolder

N_SUGGESTIONS = 5
# Pseudo-count used to smooth each feature's rates towards the base rates.
SMOOTHING_PUZZLES = 5

_FIRST_DEPTH, _DEEPENING = 8, 4
# Larger than a score's rounding error, so pruning never drops a constraint that could tie.
_SCORE_EPSILON = 1e-9


def _fit_tagger(puzzles: DataFrame) -> dict[str, DataFrame]:
    counts = materialize(
        puzzles.select(explode_with_rollup("cues").alias("cue"), "subtypes")
        .select("cue", explode_with_rollup("subtypes").alias("subtype"))
        .groupBy("cue", "subtype")
        .agg(count("*").alias("n"))
    )
    total = counts.where("cue IS NULL AND subtype IS NULL").select("n").scalar()
    base_rates = counts.where("cue IS NULL AND subtype IS NOT NULL").select(
        "subtype", (col("n") / total).alias("base_rate")
    )
    feature_counts = counts.where("subtype IS NULL").select(
        "cue", col("n").alias("n_cue")
    )
    pairs = lookup(counts.dropna(), feature_counts, ["cue"], spread_by=["subtype"])
    pairs = lookup(pairs, base_rates, ["subtype"], spread_by=["cue"])
    base_rate = col("base_rate")
    smoothed_rate = (col("n") + SMOOTHING_PUZZLES * base_rate) / (
        col("n_cue") + SMOOTHING_PUZZLES
    )
    strength = try_divide(smoothed_rate - base_rate, 1 - base_rate)
    associations = pairs.where(strength > 0).select(
        "cue",
        record(subtype="subtype", base_rate=base_rate, strength=strength).alias("link"),
    )
    return {
        "base_rates": base_rates,
        "links": collect_children(associations, ["cue"], "link", "links"),
    }


def _get_top_associations(associations: DataFrame, depth: int) -> DataFrame:
    """Return each feature's top ``depth`` associations and the next one's strength as ``rest``."""
    strength_first = transform(
        "links",
        lambda entry: record(
            **{field: entry[field] for field in ("strength", "subtype", "base_rate")}
        ),
    )
    next_strength = zeroifnull(get("links", depth)["strength"])
    return associations.withColumn(
        "links", sort_array(strength_first, asc=False)
    ).select(
        "cue", *alias_columns(links=F.slice("links", 1, depth), rest=next_strength)
    )


def _find_candidates_at_depth(
    puzzles: DataFrame, base_rates: DataFrame, associations: DataFrame, depth: int
) -> DataFrame:
    """Find each puzzle's top-k candidates (``contenders``) from ``depth`` associations per feature.

    The associations read so far give an upper bound (``at_most``) on the probability that a
    constraint is absent. The lower bound (``at_least``) assumes every other feature implies it with
    strength ``rest``. ``is_settled`` is true if no unseen constraint can reach the top k.
    """
    # Base rates are not shuffled with each puzzle, so reading more of them is cheap.
    top_base_rates = (
        base_rates.orderBy(desc("base_rate"), "subtype")
        .limit(_DEEPENING * depth)
        .select(
            collect_list(struct(lit(0.0).alias("strength"), "subtype", "base_rate"))
        )
        .scalar()
    )
    features = puzzles.select("puzzle_id", explode_outer("cues").alias("cue"))
    top_associations = lookup(
        features,
        _get_top_associations(associations, depth),
        ["cue"],
        "left",
        spread_by=["puzzle_id"],
    )
    association_lists = collect_list(struct("links", "rest"))
    residual_factor = product(1 - zeroifnull("rest"))
    upper_bound = (1 - col("base_rate")) * product(1 - col("strength"))
    bounds = (
        top_associations.groupBy("puzzle_id")
        .agg(*alias_columns(lists=association_lists, unread=residual_factor))
        .withColumn(
            "lists", array_append("lists", record(links=top_base_rates, rest=lit(0.0)))
        )
        .select("puzzle_id", "unread", inline("lists"))
        .select("puzzle_id", "unread", "rest", inline("links"))
        .groupBy("puzzle_id", "unread", "subtype", "base_rate")
        .agg(
            *alias_columns(
                at_most=upper_bound,
                at_least=upper_bound * col("unread") / residual_factor,
            )
        )
        .withColumn("seen", struct("at_most", "at_least", "subtype", "base_rate"))
        .groupBy("puzzle_id", "unread")
        .agg(sort_array(collect_list("seen")).alias("seen"))
    )
    threshold = (
        coalesce(get("seen", N_SUGGESTIONS - 1)["at_most"], lit(1.0)) + _SCORE_EPSILON
    )
    unseen_lower_bound = (1 - zeroifnull(array_min(top_base_rates["base_rate"]))) * col(
        "unread"
    )
    candidate_cols = alias_columns(
        judged="puzzle_id",
        contenders=F.filter(
            "seen", lambda candidate: candidate["at_least"] <= threshold
        ),
        # A constraint with no association can only reach the top k if it has a top base rate.
        is_settled=(col("unread") == 1) | (unseen_lower_bound > threshold),
    )
    candidates = bounds.select(*candidate_cols).hint("merge")
    return puzzles.join(candidates, equal_null("puzzle_id", "judged")).drop("judged")


def _find_all_candidates(
    puzzles: DataFrame, base_rates: DataFrame, associations: DataFrame
) -> DataFrame:
    """Find candidates by iterative deepening, reprocessing only the unresolved puzzles."""
    unresolved = puzzles.groupBy("puzzle_id").agg(
        flatten(collect_list("cues")).alias("cues")
    )
    resolved_dfs, depth = [], _FIRST_DEPTH
    while not (resolved_dfs and unresolved.isEmpty()):
        candidates = materialize(
            _find_candidates_at_depth(unresolved, base_rates, associations, depth)
        )
        resolved_dfs.append(candidates.where("is_settled"))
        unresolved = candidates.where("NOT is_settled").select("puzzle_id", "cues")
        depth *= _DEEPENING
    return union_by_name(resolved_dfs)


def _rank_suggestions(
    puzzles: DataFrame, base_rates: DataFrame, associations: DataFrame
) -> DataFrame:
    """Rank each puzzle's top constraints, with the same result as exhaustive scoring.

    Common words are weakly associated with most constraints, so exhaustive scoring needs a row per
    puzzle and constraint. Instead, prune by bounds and fully score only the remaining candidates.
    """
    # Once exploded, the associations are far larger than their files suggest: too big to broadcast.
    strengths = (
        associations.select("cue", inline("links")).drop("base_rate").hint("merge")
    )
    candidate_features = (
        _find_all_candidates(puzzles, base_rates, associations)
        .select("puzzle_id", "cues", inline("contenders"))
        .select("puzzle_id", "subtype", "base_rate", explode_outer("cues").alias("cue"))
    )
    hot_keys = find_hot_keys(candidate_features, ["cue", "subtype"])
    absence_prob = (1 - col("base_rate")) * product(1 - zeroifnull("strength"))
    # Round to 12 decimal places so that floating-point multiplication order cannot break ties.
    scores = (
        salted_join(
            candidate_features,
            strengths,
            ["cue", "subtype"],
            "left",
            hot=hot_keys,
            spread_by=["puzzle_id"],
        )
        .groupBy("puzzle_id", "subtype", "base_rate")
        .agg(absence_prob.cast("decimal(13, 12)").alias("absence"))
    )
    suggestions = top_k(scores, ["puzzle_id"], ["absence", "subtype"], N_SUGGESTIONS)
    return suggestions.select("puzzle_id", "place", "subtype")


def constraint_suggestions(
    base: BaseTables, cutoff: date, root: str, retrain: bool = True
) -> DataFrame:
    """Predict the top constraints for each sudoku from ``cutoff`` on, training on earlier ones."""
    features = tokens(
        word=words("puzzle_title"), video_word=words("video_title"), setter="setters"
    )
    puzzles = materialize(
        prepare_feature_inputs(base, belongs_to_table(SUDOKU_PUZZLES)).select(
            "puzzle_id",
            "subtypes",
            *alias_columns(cues=features, is_training=published_before(cutoff))
        )
    )
    spark = puzzles.sparkSession
    models = VersionedFolder(spark, root)
    if retrain:
        with models.new_version() as folder:
            write_tables(_fit_tagger(puzzles.where("is_training")), folder)
    base_rates, associations = (
        spark.read.parquet(table_path(models.current(), name))
        for name in ("base_rates", "links")
    )
    return _rank_suggestions(
        puzzles.where("NOT is_training").drop("subtypes"), base_rates, associations
    )
