import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from puzzleshelf.llm import bit_filter, decontamination, queries
from puzzleshelf.llm.decontamination import (
    OverlapRule,
    detect_contamination,
    drop_contaminated,
)
from puzzleshelf.llm.words import split_words
from tests.helpers import create_df, collect_sorted, values_of
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

BENCHMARK_WORDS = [f"word{i}" for i in range(13)]


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "item_id bigint, text string", rows)
    )


def test_split_words_ignores_case_and_punctuation_across_scripts():
    texts = pa.array(["skipped", "It’s «ÉTÉ»—a_b\xa042", None, "x", "y日本語。z"])[1:]
    words = split_words(texts)
    actual = [
        bytes(words.data[start : start + n]).decode()
        for start, n in zip(words.starts, words.lengths)
    ]
    assert actual == ["it", "s", "été", "a", "b", "42", "x", "y", "日", "本", "語", "z"]
    assert words.rows.tolist() == [0] * 6 + [2] + [3] * 5
    hashes = split_words(pa.array([f"{'a' * 99}b {'a' * 99}c {'A' * 99}B"])).hashes()
    assert hashes[0] == hashes[2] != hashes[1]


def test_detects_overlaps_with_at_most_two_substitutions(spark):
    substitutions = [
        positions for n in range(4) for positions in combinations(range(13), n)
    ]
    texts = [
        " ".join("x" if i in positions else w for i, w in enumerate(BENCHMARK_WORDS))
        for positions in substitutions
    ]
    benchmark_df = benchmark(spark, [(7, " ".join(BENCHMARK_WORDS))])
    result_df = detect_contamination(documents(spark, enumerate(texts)), benchmark_df)
    matching_positions = [
        [i for i in range(13) if i not in positions] for positions in substitutions
    ]
    assert collect_sorted(result_df) == [
        (
            (i, True, 1, 7, matches[-1] - matches[0] + 1)
            if len(matches) >= 11
            else (i, False, 0, None, 0)
        )
        for i, matches in enumerate(matching_positions)
    ]


@pytest.mark.parametrize("crowd", [0, decontamination.CROWD])
def test_short_item_mismatch_tolerance_depends_on_length(spark, monkeypatch, crowd):
    monkeypatch.setattr(decontamination, "CROWD", crowd)
    items = {n: [f"item{n}word{i}" for i in range(n)] for n in range(1, 13)}
    texts, expected = [], []
    for n, words in items.items():
        for positions in (
            positions for k in range(3) for positions in combinations(range(n), k)
        ):
            text = " ".join(
                "x" if i in positions else word for i, word in enumerate(words)
            )
            texts += [text, f"{generate_text(n, 20)} {text} {generate_text(n, 3)}"]
            within_tolerance = len(positions) <= (n >= 7)
            expected += [
                n if within_tolerance else None,
                n if within_tolerance and n >= 5 else None,
            ]
    benchmark_df = benchmark(
        spark, [(n, " ".join(words)) for n, words in items.items()]
    )
    result_df = detect_contamination(documents(spark, enumerate(texts)), benchmark_df)
    assert collect_sorted(result_df, "doc_id", "item_id") == list(enumerate(expected))


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask fits"):
        OverlapRule(masks=("1111111",))


@pytest.mark.parametrize("crowd", [0, 1, decontamination.CROWD])
def test_matches_brute_force_with_saturated_filter(
    spark, as_if_large, monkeypatch, crowd
):
    monkeypatch.setattr(bit_filter, "BITS_PER_HASH", 1)
    monkeypatch.setattr(decontamination, "CROWD", crowd)
    rng = random.Random(0)
    items = [rng.choices("aaabbc", k=rng.randrange(5, 30)) for _ in range(12)]
    texts = [rng.choices("aaabbc", k=rng.randrange(40)) for _ in range(80)]

    def find_overlap_positions(text: list[str], item: list[str]) -> set[int]:
        overlap_positions = set()
        for offset in range(-len(item), len(text)):
            matches = [
                i
                for i, word in enumerate(item, offset)
                if i >= 0 and text[i : i + 1] == [word]
            ]
            for start in matches:
                window = [i for i in matches if start <= i < start + 13]
                if len(window) >= min(11, len(item) - (len(item) >= 7)):
                    overlap_positions.update(range(start, window[-1] + 1))
        return overlap_positions

    expected = []
    for doc_id, text in enumerate(texts):
        overlaps = {
            i: positions
            for i, item in enumerate(items)
            if (positions := find_overlap_positions(text, item))
        }
        covered_positions = set().union(*overlaps.values())
        expected.append(
            (
                doc_id,
                bool(overlaps),
                len(overlaps),
                min(overlaps, default=None),
                len(covered_positions),
            )
        )
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    result_df = detect_contamination(
        docs_df, benchmark(spark, enumerate(map(" ".join, items)))
    )
    assert collect_sorted(result_df) == expected
    assert 10 < sum(row[1] for row in expected) < 70


def test_candidate_count_does_not_grow_with_items_sharing_a_prompt(spark):
    prompt = " ".join(BENCHMARK_WORDS)
    rule = OverlapRule()
    partial_prompt_rows = [
        (i, f"{' '.join(BENCHMARK_WORDS[:9])} {generate_text(i, 20)}")
        for i in range(50)
    ]
    docs_df = documents(
        spark, [*partial_prompt_rows, (50, prompt), (51, f"{prompt} own7 end")]
    )

    def make_benchmark(n_items: int):
        return benchmark(
            spark, [(i, f"{prompt} own{i} last{i}") for i in range(n_items)]
        )

    def count_candidates(n_items: int) -> int:
        index = decontamination._build_benchmark_index(make_benchmark(n_items), rule)
        return decontamination._candidates(
            docs_df.select("doc_id", "text"), index, rule
        ).count()

    assert count_candidates(400) == count_candidates(40)
    assert collect_sorted(
        detect_contamination(docs_df, make_benchmark(400)).where("contaminated")
    ) == [
        (50, True, 400, 0, 13),
        (51, True, 400, 0, 14),
    ]


def test_handles_edge_case_rows(spark):
    item_text = " ".join(BENCHMARK_WORDS)
    null_id_text = generate_text(1, 20)
    items = [
        (1, item_text),
        (1, item_text),
        (2, item_text),
        (None, null_id_text),
        (3, None),
        (4, "too short"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, item_text),
        (3, item_text),
        (3, "far too short"),
        (None, null_id_text),
    ]
    rows += [(4, f"{generate_text(2, 300_000)} {', '.join(BENCHMARK_WORDS).upper()}")]
    rows += [(5, " ".join(BENCHMARK_WORDS[:7])), (6, " ".join(BENCHMARK_WORDS[7:]))]
    docs_df = documents(spark, rows)
    assert collect_sorted(detect_contamination(docs_df, benchmark(spark, items))) == [
        (None, True, 0, None, 20),
        *((doc_id, False, 0, None, 0) for doc_id in (1, 2, 3)),
        *((doc_id, True, 2, 1, 13) for doc_id in (3, 3, 4)),
        *((doc_id, False, 0, None, 0) for doc_id in (5, 6)),
    ]
    clean_df = drop_contaminated(docs_df, benchmark(spark, items))
    assert clean_df.dtypes == docs_df.dtypes and values_of(clean_df, "doc_id") == [
        1,
        2,
        3,
        5,
        6,
    ]


def test_handles_empty_inputs(spark):
    rows = [(1, " ".join(BENCHMARK_WORDS))]
    assert (
        collect_sorted(
            detect_contamination(documents(spark, []), benchmark(spark, rows))
        )
        == []
    )
    result_df = detect_contamination(documents(spark, rows), benchmark(spark, []))
    assert collect_sorted(result_df) == [(1, False, 0, None, 0)]


def test_detects_contamination_in_sample_corpus(spark, data_dir):
    def read_normalized_texts(table_name: str, id_column: str) -> dict[int, str]:
        rows = collect_sorted(
            queries.read_corpus_table(spark, data_dir, table_name), id_column, "text"
        )
        return {
            row_id: " ".join(re.findall(r"\w+", text.lower())) for row_id, text in rows
        }

    items = read_normalized_texts("benchmark", "item_id").values()
    texts = read_normalized_texts("documents", "doc_id")
    assert collect_sorted(
        queries.benchmark_overlaps(spark, data_dir), "doc_id", "contaminated"
    ) == [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
