"""Estimate a video's length from its hosts, its puzzles and their constraints."""

import math
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    col,
    concat_ws,
    count,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log2,
    zeroifnull,
)

from puzzleshelf.functions.times import DAY, MINUTE
from puzzleshelf.models.features import (
    build_hashed_vectors,
    published_before,
    prepare_feature_inputs,
    tokens,
)
from puzzleshelf.models.store import score_with_stored_model
from puzzleshelf.operators.reshape import collect_children, alias_columns
from puzzleshelf.operators.skew import lookup
from puzzleshelf.sources.tables import BaseTables

# Hosts, types and constraints have low cardinality; a small feature space keeps iterations cheap.
N_FEATURES = 2**14
SHORTEST_SECONDS, LONGEST_SECONDS = 1, DAY - 1
# Length of a synthetic example with all-zero features, added so the training set is never empty.
PRIOR_SECONDS = 30 * MINUTE


def _build_video_features(base: BaseTables) -> DataFrame:
    """Build feature vectors, weighting video tokens 1 and puzzle tokens by share of puzzles."""
    puzzle_counts = base.puzzle.groupBy("video_id").agg(count("*").alias("n_puzzles"))
    hosts = collect_children(base.video_host, ["video_id"], "host", "hosts")
    video_tokens = tokens(
        video_type=array("video_type"),
        video_category=array("super_category"),
        host="hosts",
        hosts=array(concat_ws("+", "hosts")),
        size_class=array(floor(3 * log2(zeroifnull("n_puzzles") + 1))),
    )
    puzzle_tokens = tokens(
        type=array("puzzle_type"),
        is_gas=array(isnotnull("gas_date")),
        subtype="subtypes",
        n_subtypes=array(zeroifnull(array_size("subtypes"))),
    )
    video_weights = (
        base.video.join(puzzle_counts, "video_id", "left")
        .join(hosts, "video_id", "left")
        .select(
            "video_id", *alias_columns(token=explode(video_tokens), weight=lit(1.0))
        )
    )
    puzzles = prepare_feature_inputs(base, lit(True))
    puzzles_with_counts = lookup(
        puzzles,
        puzzle_counts,
        ["video_id"],
        spread_by=["puzzle_id"],
        sample_from=base.puzzle,
    )
    puzzle_weights = puzzles_with_counts.select(
        "video_id",
        *alias_columns(token=explode(puzzle_tokens), weight=1 / col("n_puzzles"))
    )
    return build_hashed_vectors(
        video_weights.unionByName(puzzle_weights), "video_id", N_FEATURES
    )


def _fit(known: DataFrame) -> PipelineModel:
    """Fit a ridge regression on log length, since features affect length multiplicatively."""
    prior = known.sparkSession.range(1, numPartitions=1).select(
        array_to_vector(array_repeat(lit(0.0), N_FEATURES)).alias("features"),
        lit(PRIOR_SECONDS).alias("length_seconds"),
    )
    training = known.select(*prior.columns).unionByName(prior)
    regression = LinearRegression(regParam=0.05, maxIter=25, tol=1e-4, solver="l-bfgs")
    return Pipeline(stages=[regression]).fit(
        training.withColumn("label", log("length_seconds"))
    )


def estimate_video_lengths(
    base: BaseTables, cutoff: date, root: str, retrain: bool = True
) -> DataFrame:
    """Estimate lengths for videos from ``cutoff`` on and those with a missing or invalid length."""
    has_valid_length = zeroifnull("length_seconds").between(
        SHORTEST_SECONDS, LONGEST_SECONDS
    )
    is_training = (published_before(cutoff) & has_valid_length).alias("is_training")
    videos = base.video.select("video_id", "length_seconds", is_training)
    examples = videos.join(_build_video_features(base), "video_id")
    scored = score_with_stored_model(examples, _fit, root, retrain)
    min_log_length = lit(math.log(SHORTEST_SECONDS))
    max_log_length = lit(math.log(LONGEST_SECONDS))
    predicted = exp(least(greatest("prediction", min_log_length), max_log_length))
    return scored.select(
        "video_id",
        *alias_columns(actual_seconds="length_seconds", predicted_seconds=predicted)
    )
