from hashlib import sha256

from pyspark.sql.functions import length

from puzzleshelf.functions.text import ascii_lower
from puzzleshelf.llm import bit_filter, queries
from puzzleshelf.llm.exact_copies import find_exact_duplicates
from tests.helpers import assert_matches_sql, executed_plan, collect_sorted
from tests.llm.corpora import documents

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_keeps_smallest_id_for_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (4, "A"),
        (None, "A"),
        (None, "alone"),
    ]
    rows += [(5, long_text + "a"), (6, long_text + "b"), (7, long_text + "a")]
    assert collect_sorted(
        find_exact_duplicates(documents(spark, rows)), *DEDUP_RESULT_COLUMNS
    ) == [
        (None, None, 1, True),
        (None, 4, 2, False),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 2, True),
        (3, 3, 2, True),
        (4, 4, 2, True),
        (5, 5, 2, True),
        (6, 6, 1, True),
        (7, 5, 2, False),
    ]


def test_normalisation_ignores_only_ascii_case(spark):
    docs = documents(spark, enumerate(["École", "ÉCOLE", "école"]))
    upper_hash, lower_hash = (
        sha256(text.encode()).hexdigest() for text in ("École", "école")
    )
    assert collect_sorted(
        find_exact_duplicates(docs, keep="largest", normalise=ascii_lower)
    ) == [
        (0, 1, 2, False, upper_hash),
        (1, 1, 2, True, upper_hash),
        (2, 2, 1, True, lower_hash),
    ]


def test_hash_collisions_do_not_merge_distinct_texts_under_skew(spark, as_if_large):
    texts = ["hot"] * 300 + ["hat", "hut", "hut"]
    result_df = find_exact_duplicates(
        documents(spark, enumerate(texts)), content_hash=length
    )
    assert collect_sorted(result_df, *DEDUP_RESULT_COLUMNS) == [
        (i, texts.index(text), texts.count(text), i == texts.index(text))
        for i, text in enumerate(texts)
    ]
    assert "_piece" in executed_plan(result_df)


def test_filter_false_positives_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(bit_filter, "BITS_PER_HASH", 1)
    docs = spark.range(30_000).selectExpr("id AS doc_id", "string(id % 20000) AS text")
    assert collect_sorted(find_exact_duplicates(docs), *DEDUP_RESULT_COLUMNS) == [
        (i, i % 20_000, 1 + (i % 20_000 < 10_000), i < 20_000) for i in range(30_000)
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(find_exact_duplicates(documents(spark, []))) == []


def test_sample_corpus_matches_sql(spark, data_dir):
    result_df = queries.exact_copy_groups(spark, data_dir)
    assert_matches_sql(result_df, data_dir, queries.EXACT_COPY_GROUPS_SQL)


def test_sample_corpus_matches_python_reference(spark, data_dir):
    ids_by_text = {}
    for doc_id, text in collect_sorted(
        queries.read_corpus_table(spark, data_dir), "doc_id", "text"
    ):
        ids_by_text.setdefault((text or "").encode().lower(), []).append(doc_id)
    assert collect_sorted(queries.exact_copy_groups(spark, data_dir)) == sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids), sha256(text).hexdigest())
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )
