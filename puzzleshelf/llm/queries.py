"""Queries that run each corpus operator with production settings on a directory of tables."""

import os
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, crc32, length, lower, lpad, sha2, size

from puzzleshelf.functions.text import ascii_lower
from puzzleshelf.llm.batches import small_batches
from puzzleshelf.llm.byte_pairs import BytePairCodec, decode_documents, encode_documents
from puzzleshelf.llm.collocations import top_collocations, mine_collocations
from puzzleshelf.llm.curriculum import MixPlan, plan_mix, assign_schedules_round_robin
from puzzleshelf.llm.decontamination import detect_contamination
from puzzleshelf.llm.exact_copies import find_exact_duplicates
from puzzleshelf.llm.language import fit_language_model, identify_languages
from puzzleshelf.llm.repeats import remove_duplicate_substrings
from puzzleshelf.llm.simhash import find_near_duplicates
from puzzleshelf.llm.style_tree import extract_main_text
from puzzleshelf.llm.token_store import TokenStore, with_checksums
from puzzleshelf.llm.toxicity import fit_toxicity_model, score_toxicity
from puzzleshelf.llm.warc import read_warc, write_warc
from puzzleshelf.operators.reshape import alias_columns
from puzzleshelf.sources.scratch import materialize, new_folder
from puzzleshelf.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
END_OF_DOCUMENT_ID = 2
# Source weights average 3, 1 and 2: the first decays, the second ramps up, the third peaks midway.
WEIGHT_SCHEDULES = ((4, 2), (0.5, 1.5), (1.5, 2.5, 1.5))

EXACT_COPY_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(content) AS text_sha256
FROM (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS content
    FROM documents
)
WINDOW copies AS (PARTITION BY content)
"""

PHRASE_COLLOCATIONS_SQL = r"""
WITH lowered AS (
    SELECT coalesce(lang, 'und') AS lang,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM (SELECT lang, unnest(regexp_split_to_array(text, '[.,;:!?\n-\r]')) AS piece FROM lowered)
), counts AS (
    SELECT lang, array_to_string(words[first:first + size - 1], ' ') AS phrase, size, count(*) AS f
    FROM (SELECT *, generate_subscripts(words, 1) AS first FROM pieces), range(1, 5) sizes(size)
    WHERE first + size - 1 <= len(words) GROUP BY ALL
), candidates AS (
    SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND f >= 30
), inner_phrases AS (
    SELECT lang, array_to_string(words[first:last], ' ') AS phrase, max(f) AS longer
    FROM candidates, range(1, 5) firsts(first), range(1, 5) lasts(last)
    WHERE first < last AND last <= size AND last - first + 1 < size GROUP BY ALL
), scored AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, tail.f AS r,
           (2000000 * c.f::HUGEINT // (head.f + tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS k
          FROM candidates LEFT JOIN inner_phrases USING (lang, phrase)
          WHERE 100 * coalesce(longer, 0) < 80 * f) c
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY ALL)
    USING (lang)
QUALIFY rank <= 2000
"""


def read_corpus_table(
    spark: SparkSession, sf_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plan_production_mix(docs: DataFrame) -> MixPlan:
    """Plan a training mix of 1.5 times the corpus size, with at most two epochs per document."""
    return plan_mix(
        docs,
        assign_schedules_round_robin(docs, WEIGHT_SCHEDULES),
        budget=1.5,
        max_epochs=2,
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def curriculum_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many words the training mix uses from each document and when it uses them."""
    return plan_production_mix(read_corpus_table(spark, sf_dir)).usage()


def main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return extract_main_text(read_corpus_table(spark, sf_dir, "pages"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that also occur in an earlier document.

    Returns each document's removal counts and a digest of its remaining text.
    """
    return remove_duplicate_substrings(
        read_corpus_table(spark, sf_dir), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    docs = read_corpus_table(spark, sf_dir)
    groups = find_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back and return each record's metadata."""
    output_dir = new_folder(spark, "warc")
    write_warc(
        read_corpus_table(spark, sf_dir, "pages"), output_dir, min_revisit_bytes=0
    )
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the ``held_out`` fifth of labels from training."""
    docs = read_corpus_table(spark, sf_dir)
    held_out = _in_fold(5, 0)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, sf_dir, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    docs = read_corpus_table(spark, sf_dir)
    held_out = _in_fold(3, 1)
    return identify_languages(docs, fit_language_model(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    return find_exact_duplicates(
        read_corpus_table(spark, sf_dir), keep="largest", normalise=ascii_lower
    )


def token_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write tokenized documents to a token store in id order and read them back with checksums."""
    store = TokenStore(spark, new_folder(spark, "tokens"))
    store.write(
        read_corpus_table(spark, sf_dir), tokenizer_file(), end_id=END_OF_DOCUMENT_ID
    )
    return with_checksums(store.documents())


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that match a benchmark passage on at least 11 of 13 consecutive words."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return detect_contamination(read_corpus_table(spark, sf_dir), benchmark)


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring collocations for each language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts of its
    lowest-scoring split, and ``n`` is the language's total word count.
    """
    phrases = mine_collocations(
        read_corpus_table(spark, sf_dir), min_count=30, max_words=4
    )
    count_cols = alias_columns(
        a="count", l="head_count", r="tail_count", n="lang_words"
    )
    return top_collocations(phrases, 2000).select(
        "lang", "rank", "phrase", *count_cols, "score"
    )


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""

    @arrow_udf("string")
    def hash_token_ids(batch: pa.Array) -> pa.Array:
        ids = batch.values.to_numpy().astype("<u4")
        bounds = pairwise(batch.offsets.to_pylist())
        return pa.array(
            [sha256(ids[start:end]).hexdigest() for start, end in bounds], pa.string()
        )

    codec = BytePairCodec.load(tokenizer_file())
    decoded = decode_documents(
        encode_documents(read_corpus_table(spark, sf_dir), codec), codec
    )
    summary_cols = alias_columns(
        n_tokens=size("ids").cast("long"),
        ids_sha256=hash_token_ids("ids"),
        decoded_sha256=sha2("text", 256),
    )
    with small_batches(spark):
        return materialize(decoded.select("doc_id", *summary_cols))
