"""Cluster setters into styles based on the constraints they use."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, expr, lit

from puzzleshelf.functions.vectors import norm
from puzzleshelf.models.features import build_hashed_vectors
from puzzleshelf.plans.similarity import MIN_STYLE_USES, build_setter_styles
from puzzleshelf.sources.scratch import materialize
from puzzleshelf.sources.tables import write_table
from puzzleshelf.sources.versions import VersionedFolder

N_STYLES = 8


def _compute_centroids(weights: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each style's mean weight per constraint, keyed by name rather than feature hash."""
    cluster_sizes = members.groupBy("style_no").agg(count("*").alias("n_setters"))
    return (
        weights.join(members, "setter")
        .groupBy("style_no", col("token").alias("subtype"))
        .agg(F.sum("weight").alias("total"))
        .join(broadcast(cluster_sizes), "style_no")
        .select("style_no", "n_setters", "subtype", expr("total / n_setters AS weight"))
    )


def cluster_styles(
    credits: DataFrame, puzzle_subtypes: DataFrame, root: str, n_styles: int = N_STYLES
) -> DataFrame:
    """Assign a ``style_no`` to each setter with enough puzzles and publish the cluster ``centres``.

    Vectors are L2-normalized, so k-means compares constraint preferences rather than puzzle counts.
    """
    styles = materialize(build_setter_styles(credits, puzzle_subtypes, MIN_STYLE_USES))
    weights = (
        styles.withColumn("length", norm("style"))
        .select("setter", "length", explode("style").alias("token", "n"))
        .select("setter", "token", (col("n") / col("length")).alias("weight"))
    )
    vectors = build_hashed_vectors(weights, "setter")
    k = vectors.select("features").distinct().limit(n_styles).count()
    if k < 2:
        assignments = vectors.withColumn("style_no", lit(0))
    else:
        k_means = KMeans(k=k, maxIter=40, tol=0.003, seed=0, predictionCol="style_no")
        assignments = k_means.fit(vectors).transform(vectors)
    members = styles.join(assignments, "setter").select("setter", "n_uses", "style_no")
    with VersionedFolder(credits.sparkSession, root).new_version() as folder:
        members = write_table(members, folder, "members")
        write_table(_compute_centroids(weights, members), folder, "centres")
    return members
