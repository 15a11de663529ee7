"""Save versioned models and load the latest version."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from puzzleshelf.sources.scratch import materialize
from puzzleshelf.sources.versions import VersionedFolder


def save_model(spark: SparkSession, model: PipelineModel, root: str) -> None:
    with VersionedFolder(spark, root).new_version() as folder:
        model.save(f"{folder}/model")


def load_model(spark: SparkSession, root: str) -> PipelineModel:
    return PipelineModel.load(f"{VersionedFolder(spark, root).current()}/model")


def score_with_stored_model(
    examples: DataFrame,
    fit: Callable[[DataFrame], PipelineModel],
    root: str,
    retrain: bool,
) -> DataFrame:
    """Score the examples not marked ``is_training`` with the latest model under ``root``.

    If ``retrain`` is set, first fit a model on the training examples and save it as a new version.
    """
    spark = examples.sparkSession
    if retrain:
        examples = materialize(examples)
        save_model(spark, fit(examples.where("is_training")), root)
    return load_model(spark, root).transform(examples.where("NOT is_training"))
