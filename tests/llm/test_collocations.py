import random
import re
from collections import Counter

import pytest

from puzzleshelf.llm import bit_filter, queries, stripes
from puzzleshelf.llm.collocations import (
    top_collocations,
    mine_collocations,
    score_phrases,
)
from puzzleshelf.llm.stripes import OTHER_TOKEN, count_stripes
from tests.helpers import assert_matches_sql, create_df, collect_sorted
from tests.llm.corpora import documents, generate_text

COLUMNS = ("lang", "phrase", "count", "head_count", "tail_count", "lang_words", "score")


def brute_force_collocations(rows, min_count: int, max_words: int = 4) -> list[tuple]:
    ngram_counts, word_totals = Counter(), Counter()
    for _, text, lang in rows:
        lang, lowercase_text = "und" if lang is None else lang, (
            text or ""
        ).encode().lower().decode()
        for segment in re.split("[.,;:!?\n-\r]", lowercase_text):
            words = tuple(re.findall("[^ \t]+", segment))
            word_totals[lang] += len(words)
            for n in range(1, max_words + 1):
                ngram_counts.update(
                    (lang, words[i : i + n]) for i in range(len(words) - n + 1)
                )
    candidates = {
        key: n for key, n in ngram_counts.items() if n >= min_count and len(key[1]) > 1
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), n in candidates.items()
        for end in range(len(words) + 1)
        for start in range(end)
        if end - start < len(words)
        and 100 * n >= 80 * ngram_counts[lang, words[start:end]]
    }
    collocations = []
    for lang, words in candidates.keys() - subsumed:
        n = ngram_counts[lang, words]
        split_counts = [
            (ngram_counts[lang, words[:k]], ngram_counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        head_count, tail_count = min(
            split_counts, key=lambda pair: 2_000_000 * n // sum(pair)
        )
        score = 2_000_000 * n // (head_count + tail_count)
        collocations.append(
            (lang, " ".join(words), n, head_count, tail_count, word_totals[lang], score)
        )
    return sorted(collocations)


def random_rows() -> list[tuple]:
    rng = random.Random(0)
    words = [
        "a",
        "A",
        "a",
        "b",
        "c",
        "É",
        "é",
        "x\xa0y",
        "new york city",
        "ad hoc",
        "p q r s t",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", "\r\n", "\v", "?!"]

    def make_text(i: int) -> str:
        sampled_words = rng.choices(
            [*words, *generate_text(i, 4).split()], k=rng.randrange(40)
        )
        return "".join(word + rng.choice(separators) for word in sampled_words).strip(
            rng.choice(" x")
        )

    return [
        (i, make_text(i), rng.choice(["en", "en", "und", None, ""])) for i in range(400)
    ]


@pytest.mark.parametrize(("min_count", "max_words"), [(1, 2), (4, 4), (9, 5)])
def test_matches_brute_force(spark, min_count, max_words):
    rows = random_rows()
    result_df = mine_collocations(
        documents(spark, rows), min_count=min_count, max_words=max_words
    )
    assert collect_sorted(result_df, *COLUMNS) == brute_force_collocations(
        rows, min_count, max_words
    )


def test_matches_brute_force_with_small_batches_and_saturated_filter(
    spark, as_if_large, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(stripes, "BLOCK_BYTES", 1)
    monkeypatch.setattr(
        bit_filter.BitFilter, "holds", lambda _, hashes: hashes == hashes
    )
    rows = random_rows()
    result_df = mine_collocations(documents(spark, rows), min_count=4)
    assert collect_sorted(result_df, *COLUMNS) == brute_force_collocations(rows, 4)


def test_hot_prefix_is_sharded_and_preserves_counts(spark):
    rows = [("en", f"the w{i % 50}. the. the rare{i}") for i in range(500)]
    stripes_df = count_stripes(
        create_df(spark, "lang string, text string", rows), 2, min_count=10
    )
    shards = [
        dict(stripe)
        for (stripe,) in collect_sorted(stripes_df.where("prefix = 'the'"), "stripe")
    ]
    assert len(shards) > 8 and sum(map(len, shards)) == 51
    assert sum(map(Counter, shards), Counter()) == {
        OTHER_TOKEN: 1000,
        **{f"w{i}": 10 for i in range(50)},
    }


def test_scores_are_exact_beyond_64_bits(spark):
    n = 4 * 10**18
    rows = [("", {"a": n, "b": n + 1}), ("a", {"b": n}), ("b", {OTHER_TOKEN: n + 1})]
    stripes_df = create_df(spark, "prefix string, stripe map<string, bigint>", rows)
    result_df = score_phrases(stripes_df.selectExpr("'en' AS lang", "*"))
    assert collect_sorted(result_df, *COLUMNS) == [
        ("en", "a b", n, n, n + 1, 2 * n + 1, 999_999)
    ]


def test_handles_edge_case_rows_and_ties(spark):
    rows = [(1, None, "en"), (2, "", None), (3, " .\n", "xx")]
    rows += [(None, "é b. z b2. z1 c", "en")] * 30
    rows += [(4, "ho " * 500_000, None), (5, "w" * 1_000_000, "en")]
    result_df = mine_collocations(documents(spark, rows))
    assert collect_sorted(result_df, *COLUMNS) == brute_force_collocations(rows, 30)
    assert collect_sorted(top_collocations(result_df, 2), "lang", "rank", "phrase") == [
        ("en", 1, "z b2"),
        ("en", 2, "z1 c"),
        ("und", 1, "ho ho ho ho"),
    ]


def test_handles_empty_input(spark):
    assert collect_sorted(mine_collocations(documents(spark, []))) == []


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    result_df = queries.phrase_collocations(spark, data_dir)
    assert_matches_sql(result_df, data_dir, queries.PHRASE_COLLOCATIONS_SQL)
