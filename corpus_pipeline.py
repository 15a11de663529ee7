"""Pipeline that converts raw documents into a stream of training tokens.

Each stage takes a session, the previous stage's output, and the input table directory. All stages
except the last preserve the input columns, including extra ones. No stage truncates long texts,
and empty input yields empty output. The first stage lowers the session's Arrow batch size so the
limit still applies when the caller writes its result; ``run`` restores the setting.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from puzzleshelf.llm import queries
from puzzleshelf.llm.batches import limit_python_batches, small_batches
from puzzleshelf.llm.curriculum import apply_mix_plan
from puzzleshelf.llm.decontamination import drop_contaminated
from puzzleshelf.llm.language import fit_language_model, filter_languages
from puzzleshelf.llm.simhash import drop_near_duplicates
from puzzleshelf.llm.token_store import TokenStore, with_checksums
from puzzleshelf.sources.scratch import (
    new_folder,
    short_lived_folder,
    short_lived_steps,
)
from puzzleshelf.sources.tables import write_table


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as one of the corpus languages, at a 0.5 probability threshold.

    Classification uses only the text, so ``lang`` may be null and duplicates get the same result.
    Null texts and texts without letters are dropped. If no row has a language label, all rows are
    dropped.
    """
    # Classification is lazy, so the batch limit must still be set when the caller writes.
    limit_python_batches(spark)
    return filter_languages(docs, fit_language_model(docs), min_score=0.5)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id (nulls last) in each cluster.

    Exact duplicates collapse to one row, and null and empty texts form a single cluster.
    """
    with small_batches(spark):
        return drop_near_duplicates(
            docs,
            shingle_words=queries.SHINGLE_WORDS,
            max_distance=queries.MAX_BIT_DISTANCE,
        )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark passage, regardless of id. Null texts are kept."""
    with small_batches(spark):
        return drop_contaminated(
            docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
        )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice according to the mix plan, and sort into training order.

    Null counts as its own source, duplicate rows are sampled independently, and texts without
    words are dropped.
    """
    return apply_mix_plan(docs, queries.plan_production_mix(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row as token ids and return per-document metadata read back from the store.

    The stream preserves the rows' storage order, which is the training order, so a document
    sampled twice appears at two positions. Input that is not yet stored is materialized first.
    Null text is encoded as just the end-of-document id.
    """
    store = TokenStore(spark, new_folder(spark, "tokens"))
    tokenizer = queries.tokenizer_file()
    store.write(docs, tokenizer, end_id=queries.END_OF_DOCUMENT_ID, order="stored")
    return with_checksums(store.documents())


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each intermediate result is written to Parquet and deleted once the next stage finishes.
    """
    docs = queries.read_corpus_table(spark, sf_dir)
    *intermediate_stages, (_, last_stage) = STAGES
    with small_batches(spark), ExitStack() as cleanup_stack:
        for name, stage in intermediate_stages:
            with cleanup_stack.pop_all(), short_lived_steps(spark):
                stage_dir = cleanup_stack.enter_context(
                    short_lived_folder(spark, "stage")
                )
                docs = write_table(stage(spark, docs, sf_dir), stage_dir, name)
        return last_stage(spark, docs, sf_dir)
