"""Classify puzzles by their words and tags to score GAS similarity and suggest categories."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    count_if,
    get,
    isnotnull,
    lit,
    zeroifnull,
)

from puzzleshelf.functions.text import words
from puzzleshelf.models.features import (
    N_FEATURES,
    published_before,
    prepare_feature_inputs,
    tokens,
)
from puzzleshelf.models.store import score_with_stored_model
from puzzleshelf.operators.reshape import alias_columns
from puzzleshelf.plans.specs import LISTED_CATEGORIES, SUDOKU_PUZZLES
from puzzleshelf.plans.view import belongs_to_table, is_listed
from puzzleshelf.sources.tables import BaseTables

# The ridge (L2) penalty applies to the summed loss, so its effect shrinks as the catalogue grows.
RIDGE_PENALTY = 6.0


def _fit_pipeline(
    known: DataFrame, n_classes: int, classifier: Callable[[int], Estimator]
) -> PipelineModel:
    """Fit a pipeline that predicts ``label`` from ``tokens``.

    ``classifier`` builds an estimator from the row count, and may use the ``balance`` column for
    balanced class weights. One empty example per class acts as a weak prior, and keeps a class in
    the model even if it has no training rows.
    """
    classes = known.sparkSession.range(n_classes, numPartitions=1)
    prior_examples = classes.select(*alias_columns(tokens=array(), label="id"))
    training = known.select("tokens", "label").unionByName(prior_examples)
    label = col("label").cast("int")
    class_counts = training.agg(
        *(count_if(label == class_id) for class_id in range(n_classes))
    ).first()
    class_weight = get(
        lit([sum(class_counts) / n_classes / count for count in class_counts]), label
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=N_FEATURES
    )
    stages = [hashing_tf, classifier(sum(class_counts))]
    return Pipeline(stages=stages).fit(training.withColumn("balance", class_weight))


def _build_ridge_logistic(n_rows: int) -> Estimator:
    """Build a logistic regression with an L2 penalty.

    Standardisation is disabled because it would leave rare tokens almost unpenalised.
    """
    return LogisticRegression(
        regParam=RIDGE_PENALTY / n_rows, standardization=False, maxIter=30, tol=1e-4
    )


def _build_balanced_naive_bayes(_: int) -> Estimator:
    return NaiveBayes(weightCol="balance")


def score_gas_similarity(
    base: BaseTables, cutoff: date, model_root: str, retrain: bool = True
) -> DataFrame:
    """Score each sudoku published on or after ``cutoff`` from 0 to 1 for similarity to the GAS series.

    The series' date, number and collection are excluded from the features to avoid label leakage.
    """
    feature_tokens = tokens(
        word=words("puzzle_title"),
        type=array("puzzle_type"),
        source=array("source_name"),
        subtype="subtypes",
        n_subtypes=array(zeroifnull(array_size("subtypes"))),
        setter="setters",
    )
    examples = prepare_feature_inputs(base, belongs_to_table(SUDOKU_PUZZLES)).select(
        "puzzle_id",
        *alias_columns(
            tokens=feature_tokens,
            label=isnotnull("gas_date").cast("int"),
            is_training=published_before(cutoff),
        ),
    )
    fit = partial(_fit_pipeline, n_classes=2, classifier=_build_ridge_logistic)
    return score_with_stored_model(examples, fit, model_root, retrain).select(
        "puzzle_id",
        *alias_columns(
            is_gas=col("label") == 1, gas_score=vector_to_array("probability")[1]
        ),
    )


def suggest_categories(
    base: BaseTables, cutoff: date, model_root: str, retrain: bool = True
) -> DataFrame:
    """Suggest a listed category for each puzzle that is unlisted or published on or after ``cutoff``.

    Naive Bayes trains in one pass, and balanced class weights prevent a bias towards Sudoku.
    """
    categories = lit(list(LISTED_CATEGORIES))
    feature_tokens = tokens(
        word=words("puzzle_title"),
        video_word=words("video_title"),
        source=array("source_name"),
        subtype="subtypes",
    )
    examples = prepare_feature_inputs(base, lit(True)).select(
        "puzzle_id",
        "super_category",
        *alias_columns(
            tokens=feature_tokens,
            label=array_position(categories, col("super_category")) - 1,
            is_training=is_listed() & published_before(cutoff),
        ),
    )
    suggested_category = get(categories, col("prediction").cast("int")).alias(
        "suggested_category"
    )
    fit = partial(
        _fit_pipeline,
        n_classes=len(LISTED_CATEGORIES),
        classifier=_build_balanced_naive_bayes,
    )
    predictions = score_with_stored_model(examples, fit, model_root, retrain)
    return predictions.select("puzzle_id", "super_category", suggested_category)
