"""Resolve setter names that refer to the same person and propose merges.

Candidate pairs are generated from spelling, aliases, collaborators and style. Pairs in which both
names have an alias are labelled from the alias graph and used to train a classifier on non-alias
features. The classifier then scores every candidate, so it can detect typos that have no alias and
distinguish two people who share an alias, such as the name of their duo.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    length,
    levenshtein,
    lit,
    log,
    map_entries,
    regexp_replace,
    struct,
    transform,
    zeroifnull,
)

from puzzleshelf.functions.cells import blank_to_null
from puzzleshelf.functions.text import spelling_key, words
from puzzleshelf.functions.vectors import cosine_similarity
from puzzleshelf.models.store import load_model, save_model
from puzzleshelf.operators.edit_distance import find_one_edit_pairs, find_two_edit_pairs
from puzzleshelf.operators.graphs import (
    connected_components,
    find_roots,
    with_node_attribute,
)
from puzzleshelf.operators.ordering import most_frequent
from puzzleshelf.operators.reshape import (
    first_per_key,
    alias_columns,
    record,
    union_by_name,
)
from puzzleshelf.operators.skew import find_hot_keys, lookup, salted_join
from puzzleshelf.plans.network import build_alias_edges, build_collaboration_edges
from puzzleshelf.plans.similarity import build_setter_styles
from puzzleshelf.sources.scratch import materialize

MIN_CONFIDENCE = 0.5
FEATURES = (
    "spelling",
    "same_stem",
    "near_stem",
    "style",
    "shared_partners",
    "log_credits",
)

# For shorter stems, an edit distance of two indicates a different name rather than a typo.
_MIN_TWO_EDIT_CHARS = 5


def _stem_name(name_col: str) -> Column:
    """Normalize a name to letters and digits, dropping the suffix of a handle like ``ann_sets``."""
    without_suffix = regexp_replace(spelling_key(name_col), r"(?<=.)_[^_]*\z", "")
    return regexp_replace(without_suffix, r"[^\p{L}\p{N}]", "")


def _build_name_profiles(credits: DataFrame, puzzle_subtypes: DataFrame) -> DataFrame:
    """Return each name's credit count, stem, style and alias component (``identity``), if any."""
    identities = connected_components(build_alias_edges(credits)).toDF(
        "setter", "identity"
    )
    return (
        credits.groupBy("setter")
        .agg(count("*").alias("n_credits"))
        .withColumn("stem", _stem_name("setter"))
        .withColumn("stem", coalesce(blank_to_null("stem"), "setter"))
        .join(identities, "setter", "left")
        .join(
            build_setter_styles(credits, puzzle_subtypes, min_uses=1), "setter", "left"
        )
    )


def _most_credited_names(names: DataFrame, group_col: str) -> DataFrame:
    """Return the most credited name in each group."""
    top_name = most_frequent("setter", "n_credits").alias("leader")
    return names.where(isnotnull(group_col)).groupBy(group_col).agg(top_name)


def _with_most_credited_name(names: DataFrame, group_col: str) -> DataFrame:
    joined = lookup(
        names, _most_credited_names(names, group_col), [group_col], spread_by=["setter"]
    )
    return joined.select("setter", "leader")


def _build_blocking_keys(profiles: DataFrame, partners: DataFrame) -> DataFrame:
    """Build blocking keys (``trait``) pairing each name word with a partner or top constraint."""
    usage_counts = transform(
        map_entries("style"), lambda entry: record(n=entry["value"], name=entry["key"])
    )
    attributes = profiles.select(
        "setter", array_max(usage_counts)["name"].alias("habit")
    ).dropna()
    attributes = attributes.union(partners.select("src", "dst"))
    names = profiles.select(
        "setter", "n_credits", words(spelling_key("setter")).alias("words")
    )
    return (
        lookup(attributes, names, ["setter"], spread_by=["habit"])
        .withColumn("word", explode("words"))
        .select("setter", "n_credits", struct("habit", "word").alias("trait"))
    )


def _candidates(profiles: DataFrame, partners: DataFrame) -> DataFrame:
    """Generate candidate pairs from similar spellings, linked aliases and shared blocking keys.

    All stems at edit distance one are paired, as are stems at distance two that are long enough to
    retain most of their letters. A name can only merge into a more frequent one, so each member of
    a stem, identity or blocking key group is paired with the group's most credited name.
    """
    stems = materialize(_most_credited_names(profiles, "stem"))
    long_stems = stems.where(length("stem") >= _MIN_TWO_EDIT_CHARS)
    pair_dfs = [
        _with_most_credited_name(profiles, "stem"),
        _with_most_credited_name(profiles, "identity"),
        _with_most_credited_name(
            materialize(_build_blocking_keys(profiles, partners)), "trait"
        ),
        find_one_edit_pairs(stems, "stem").select("a.leader", "b.leader"),
        find_two_edit_pairs(long_stems, "stem").select("a.leader", "b.leader"),
    ]
    return union_by_name(df.toDF("src", "dst") for df in pair_dfs).where("src <> dst")


def _build_pair_features(profiles: DataFrame, partners: DataFrame) -> DataFrame:
    """Compute features for each candidate pair, with ``dst`` as the more frequent name."""
    both_directions = array(
        struct("src", "dst"), struct(*alias_columns(src="dst", dst="src"))
    )
    pairs = _candidates(profiles, partners).select(inline(both_directions)).distinct()
    nodes = profiles.select(col("setter").alias("node"), struct("*").alias("name"))
    src_profile = col("src_name")
    dst_profile = col("dst_name")
    edit_distance = levenshtein(src_profile["stem"], dst_profile["stem"])
    max_length = greatest(
        length(src_profile["stem"]), length(dst_profile["stem"]), lit(1)
    )
    pair_features = materialize(
        with_node_attribute(materialize(pairs), nodes, "name")
        .where("(src_name.n_credits, dst) < (dst_name.n_credits, src)")
        # Exclude collaborators: names credited on the same puzzle are different people.
        .join(partners, ["src", "dst"], "anti")
        .select(
            "src",
            "dst",
            *alias_columns(
                label=(src_profile["identity"] == dst_profile["identity"]).cast(
                    "double"
                ),
                spelling=1 - edit_distance / max_length,
                same_stem=(edit_distance == 0).cast("double"),
                near_stem=(edit_distance <= 1).cast("double"),
                style=zeroifnull(
                    cosine_similarity(src_profile["style"], dst_profile["style"])
                ),
                log_credits=log(src_profile["n_credits"]),
            ),
        )
    )
    src_partners = partners.select("src", col("dst").alias("partner"))
    dst_partners = partners.select(
        *alias_columns(dst="src", partner="dst", is_shared=lit(1.0))
    )
    hot_keys = find_hot_keys(src_partners, ["src"])
    pair_keys = pair_features.select("src", "dst")
    overlaps = (
        salted_join(
            src_partners, pair_keys, ["src"], hot=hot_keys, spread_by=["partner"]
        )
        .join(dst_partners, ["dst", "partner"], "left")
        .groupBy("src", "dst")
        .agg(avg(zeroifnull("is_shared")).alias("shared_partners"))
    )
    return pair_features.join(overlaps, ["src", "dst"], "left").fillna(
        {"shared_partners": 0.0}
    )


def _score_candidate_pairs(pair_features: DataFrame, root: str) -> DataFrame:
    spark = pair_features.sparkSession
    # Add a synthetic perfect match and total mismatch so training works with few or no aliases.
    is_match = col("id").cast("double")
    synthetic_examples = spark.range(2, numPartitions=1).select(
        *alias_columns(
            label=is_match,
            **{**dict.fromkeys(FEATURES, is_match), "log_credits": lit(0.0)},
        )
    )
    training = (
        pair_features.where(isnotnull("label"))
        .select(*synthetic_examples.columns)
        .unionByName(synthetic_examples)
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=20, tol=1e-4),
    ]
    save_model(spark, Pipeline(stages=stages).fit(training), root)
    confidence = vector_to_array("probability")[1].alias("confidence")
    return (
        load_model(spark, root)
        .transform(pair_features)
        .select("src", "dst", confidence, *FEATURES)
    )


def propose_name_merges(
    credits: DataFrame, puzzle_subtypes: DataFrame, root: str
) -> DataFrame:
    """Return one row per name to merge, with its confidence and similarity scores.

    Each name links only to its best match among more frequent names, ``matched_with``, so an
    ambiguous name cannot connect two people. ``merge_into`` is the root of that chain of matches.
    """
    profiles = materialize(_build_name_profiles(credits, puzzle_subtypes))
    pair_features = materialize(
        _build_pair_features(profiles, materialize(build_collaboration_edges(credits)))
    )
    confident_pairs = _score_candidate_pairs(pair_features, root).where(
        col("confidence") >= MIN_CONFIDENCE
    )
    matches = materialize(
        first_per_key(confident_pairs, ["src"], ["confidence", "dst"], descending=True)
    )
    return matches.join(find_roots(matches).toDF("src", "merge_into"), "src").select(
        col("src").alias("setter"),
        "merge_into",
        col("dst").alias("matched_with"),
        "confidence",
        *alias_columns(spelling_similarity="spelling", style_similarity="style"),
        "shared_partners",
    )
