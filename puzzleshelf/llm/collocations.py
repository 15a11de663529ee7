"""Mine collocations per language: phrases whose parts rarely occur independently.

All counts come from a single stripes table. Stripe entries are the candidate phrases, stripe totals
give the frequencies of their parts, and the largest entries identify candidates that are subsumed
by a longer phrase.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    instr,
    lit,
    make_valid_utf8,
    map_filter,
    map_values,
    sequence,
    size,
    split,
    substr,
    zeroifnull,
)

from puzzleshelf.llm.language import UNDETERMINED
from puzzleshelf.llm.stripes import (
    OTHER_TOKEN,
    count_stripes,
    explode_frequent_phrases,
    stripe_total,
)
from puzzleshelf.operators.ordering import top_k
from puzzleshelf.operators.reshape import first_per_key, alias_columns
from puzzleshelf.operators.sizing import coalesce_by_input_size, repartition_small_input
from puzzleshelf.operators.skew import lookup
from puzzleshelf.sources.scratch import materialize, short_lived_steps

MAX_SCORE = 1_000_000

_PHRASE_KEY = ["lang", "phrase"]


def _prefix_totals(stripes: DataFrame) -> DataFrame:
    """Return each prefix's ``total`` and the count of its most frequent right extension."""
    next_word_counts = map_values(
        map_filter("stripe", lambda word, _: word != OTHER_TOKEN)
    )
    return stripes.groupBy("lang", col("prefix").alias("phrase")).agg(
        *alias_columns(
            total=F.sum(stripe_total()), longer=F.max(array_max(next_word_counts))
        )
    )


def _drop_subsumed_phrases(
    candidates: DataFrame, totals: DataFrame, percent: int
) -> DataFrame:
    """Drop phrases contained in a longer candidate with at least ``percent`` of their count.

    A phrase is at least as frequent as any phrase containing it, so only one-word extensions need
    to be checked.
    """
    suffix = substr("phrase", instr("phrase", " ") + 1)
    left_extensions = candidates.select(
        "lang", *alias_columns(phrase=suffix, longer="count")
    )
    maxima = (
        left_extensions.unionByName(totals.drop("total"))
        .groupBy(*_PHRASE_KEY)
        .max("longer")
    )
    extension_count, phrase_count = (
        zeroifnull(name).cast("decimal(20, 0)") for name in ("longer", "count")
    )
    return (
        candidates.join(maxima.toDF(*_PHRASE_KEY, "longer"), _PHRASE_KEY, "left")
        .where(100 * extension_count < percent * phrase_count)
        .drop("longer")
    )


def _min_dice_scores(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Return each phrase's minimum Dice ``score`` across splits, with the head and tail counts."""
    n_words = size(split("phrase", " "))
    split_at = col("cut")
    splits = phrases.withColumn(
        "cut", explode(sequence(lit(1), n_words - 1))
    ).withColumns(
        {
            "head": call_function("substring_index", col("phrase"), lit(" "), split_at),
            "tail": call_function(
                "substring_index", col("phrase"), lit(" "), split_at - n_words
            ),
        }
    )
    scored = splits
    for part in ("head", "tail"):
        counts = totals.select("lang", "phrase", "total").toDF(
            "lang", part, f"{part}_count"
        )
        scored = lookup(
            scored, counts, ["lang", part], spread_by=["phrase"], sample_from=splits
        )
    denominator = "CAST(head_count AS decimal(20, 0)) + tail_count"
    score = expr(f"CAST(count AS decimal(20, 0)) * {2 * MAX_SCORE} div ({denominator})")
    scored = scored.withColumn("score", score).drop("head", "tail")
    return first_per_key(scored, _PHRASE_KEY, ["score", "cut"])


def score_phrases(stripes: DataFrame, subsumed_percent: int = 80) -> DataFrame:
    """Score phrases from precomputed stripes. See ``mine_collocations`` for the output."""
    totals = materialize(coalesce_by_input_size(_prefix_totals(stripes)))
    candidates = explode_frequent_phrases(stripes.where("prefix <> ''"))
    phrases = materialize(
        coalesce_by_input_size(
            _drop_subsumed_phrases(candidates, totals, subsumed_percent)
        )
    )
    lang_totals = totals.where("phrase = ''").select(
        "lang", col("total").alias("lang_words")
    )
    scored = _min_dice_scores(phrases, totals)
    return lookup(
        scored,
        materialize(lang_totals),
        ["lang"],
        spread_by=["phrase"],
        sample_from=phrases,
    )


def mine_collocations(
    docs: DataFrame,
    *,
    min_count: int = 30,
    max_words: int = 4,
    subsumed_percent: int = 80,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Find and score phrases of 2 to ``max_words`` words that occur at least ``min_count`` times.

    Texts are lowercased (ASCII only), split into segments on ``.,;:!?`` and line breaks, and split
    into words on spaces and tabs. All occurrences within a segment are counted, including
    overlapping ones. A phrase is dropped if a longer candidate containing it has at least
    ``subsumed_percent`` of its count.

    Each two-way split of a phrase is scored with the Dice coefficient: twice the phrase count
    divided by the sum of its parts' counts, in integer millionths. The result has one row per
    ``lang`` and ``phrase`` with its ``count`` and minimum ``score`` (ties go to the first split),
    the number of words before that split as ``cut``, its ``head_count`` and ``tail_count``, and the
    language's total word count as ``lang_words``.

    Null text is treated as empty, and a null language as ``und``. Texts are not truncated, and rows
    are not deduplicated. Other columns are ignored, and empty input returns no rows.
    """
    if min_count < 1 or max_words < 2 or subsumed_percent < 1:
        raise ValueError("Phrases need two words or more, and positive thresholds.")
    lang = coalesce(col(lang_column).cast("string"), lit(UNDETERMINED))
    text = make_valid_utf8(col(text_column).cast("string"))
    texts = docs.select(*alias_columns(lang=lang, text=text))
    with short_lived_steps(docs.sparkSession) as persist_result:
        stripes = count_stripes(repartition_small_input(texts), max_words, min_count)
        return persist_result(
            coalesce_by_input_size(score_phrases(stripes, subsumed_percent))
        )


def top_collocations(phrases: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` per language by score, count and phrase, with a 1-based ``rank``."""
    top_phrases = top_k(phrases, ["lang"], [desc("score"), desc("count"), "phrase"], k)
    return top_phrases.withColumn("rank", col("place").cast("long")).drop("place")
