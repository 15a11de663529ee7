import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from puzzleshelf.llm import queries
from puzzleshelf.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicates,
    simhash,
)
from tests.helpers import create_df, collect_sorted, work_done
from tests.llm.corpora import documents, generate_text

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "one\x0bTWO",
        "a b c d",
        "É\xa0é\x1cx y z",
        "a b " * 9,
        generate_text(0, 70_000),
    ],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert simhash(text.encode(), 3) & UINT64_MASK == reference_fingerprint(text)


@pytest.mark.parametrize(
    "distance, crowd", [(0, 32), (1, 32), (2, 999), (2, 3), (3, 3), (5, 999)]
)
def test_edges_connect_exactly_the_fingerprints_within_hamming_distance(
    spark, distance, crowd
):
    rng = random.Random(distance)
    flippable_bits = [0, 1, 7, 20, 21, 31, 32, 41, 42, 50, 62, 63]
    fingerprints = {
        (centre ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(6))))
        - 2**63
        for centre in [0, 2**63, *(rng.getrandbits(64) for _ in range(20))]
        for _ in range(rng.choice([2, 5, 25]))
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= distance
    ]
    edges = collect_sorted(
        find_near_duplicate_edges(
            create_df(spark, "fingerprint bigint", zip(fingerprints)), distance, crowd
        )
    )
    assert all(((a ^ b) & UINT64_MASK).bit_count() <= distance for a, b in edges)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, similar_pairs)


LONG_TEXT = generate_text(1, 20_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, " "),
    (4, LONG_TEXT),
    (4, LONG_TEXT),
    (3, f"{LONG_TEXT} more"),
    (None, LONG_TEXT),
]
EDGE_CASE_ROWS += [(None, "no id at all"), (4, "the same id, another text")]


def test_handles_edge_case_rows(spark):
    assert collect_sorted(
        find_near_duplicates(documents(spark, EDGE_CASE_ROWS)), "doc_id", "component_id"
    ) == [
        (None, None),
        (None, 3),
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 3),
        (4, 3),
        (4, 4),
    ]


def test_deduplication_keeps_one_complete_row_per_group(spark, as_if_large):
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS * 2, *((i, "a crowd of copies") for i in range(10, 300))],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted(
        deduplicated_df.selectExpr("doc_id", "right(text, 4)", "key")
    ) == [
        (None, " all", "own key"),
        (1, None, "own key"),
        (3, "more", "own key"),
        (4, "text", "own key"),
        (10, "pies", "own key"),
    ]


def create_distinct_documents(spark, n: int):
    return spark.range(n).selectExpr("id AS doc_id", "'text number ' || id AS text")


def test_deduplication_does_not_collect_all_fingerprint_variants(spark):
    with work_done(spark) as metrics:
        assert (
            drop_near_duplicates(create_distinct_documents(spark, 20_000)).count()
            == 20_000
        )
    assert metrics.largest_result < 1_500_000


def test_component_assignment_does_not_collect_unique_documents(spark):
    with work_done(spark) as metrics:
        components_df = find_near_duplicates(create_distinct_documents(spark, 50_000))
        assert components_df.where("doc_id = component_id").count() == 50_000
    assert metrics.largest_result < 600_000


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(find_near_duplicates(documents(spark, []))) == []


def test_sample_corpus_matches_all_pairs_comparison(spark, data_dir):
    texts = collect_sorted(queries.read_corpus_table(spark, data_dir), "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    components = reference_connected_components(fingerprints, similar_pairs)
    assert collect_sorted(queries.near_copy_groups(spark, data_dir)) == [
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
