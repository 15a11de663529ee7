import random
from hashlib import sha256
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view

from puzzleshelf.llm import packets, queries
from puzzleshelf.llm.prefix_free import TriggerRule, rank_strings, sort_suffixes
from puzzleshelf.llm.repeats import remove_duplicate_substrings
from tests.helpers import executed_plan, collect_sorted
from tests.llm.corpora import documents, generate_text

# A small alphabet and repeated fragments produce many ties. The zero byte is also the padding byte.
BYTE_FRAGMENTS = st.lists(st.sampled_from(b"\0\1a"), min_size=1, max_size=12).map(bytes)
REPETITIVE_BYTES = st.lists(BYTE_FRAGMENTS, min_size=1, max_size=3).flatmap(
    lambda fragments: st.lists(st.sampled_from(fragments), max_size=40).map(b"".join)
)


def reference_remove_repeats(rows, min_bytes: int) -> list[tuple]:
    """Return each row's ID, size, removed spans and retained bytes using a full substring index."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_substring = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - min_bytes + 1):
            min_id_by_substring.setdefault(data[start : start + min_bytes], doc_id)
    results = []
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(0 if doc_id is None else len(data) - min_bytes + 1):
            if min_id_by_substring[data[start : start + min_bytes]] < doc_id:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(b for b, removed in zip(data, removal_mask) if not removed),
            )
        )
    return results


@given(st.lists(REPETITIVE_BYTES, max_size=20))
@settings(deadline=None)
def test_strings_are_ranked_in_byte_order(strings):
    lengths = np.array([len(string) for string in strings], np.int64)
    data = np.frombuffer(b"".join(strings), np.uint8)
    ranks = rank_strings(data, np.cumsum(lengths) - lengths, lengths)
    assert ranks.tolist() == [sorted(set(strings)).index(string) for string in strings]


@given(REPETITIVE_BYTES | st.binary(max_size=300), st.sampled_from([8, 9, 15, 50, 51]))
@settings(deadline=None, max_examples=300)
def test_prefix_free_parsing_sorts_all_suffixes(text, depth):
    triggers = TriggerRule(depth)
    data = np.frombuffer(text, np.uint8)
    positions, margin = triggers.find(data), triggers.margin
    left_lengths = np.diff(positions, prepend=-1) - 1
    right_lengths = np.minimum(len(data) - triggers.width - positions, margin)
    is_valid = left_lengths + right_lengths >= margin
    positions, left_lengths, right_lengths = (
        positions[is_valid],
        left_lengths[is_valid],
        right_lengths[is_valid],
    )
    windows = sliding_window_view(np.pad(data, (margin, depth)), depth + margin)[
        positions
    ]
    row_indices, offsets, is_group_start = sort_suffixes(
        triggers, windows, left_lengths, right_lengths
    )
    actual = [text[start : start + depth] for start in positions[row_indices] - offsets]
    assert actual == sorted(
        text[start : start + depth] for start in range(len(text) - depth + 1)
    )
    assert is_group_start.tolist() == [a != b for a, b in pairwise([None, *actual])]


def assert_matches_reference(spark, rows, min_bytes: int = 50, **options) -> None:
    actual = collect_sorted(
        remove_duplicate_substrings(
            documents(spark, rows), min_bytes=min_bytes, **options
        )
    )
    assert sorted(actual, key=repr) == sorted(
        reference_remove_repeats(rows, min_bytes), key=repr
    )


def test_handles_edge_case_rows(spark):
    passage = generate_text(0, 30)[:100]
    long_text = generate_text(1, 50_000, "bb")
    rows = [
        (1, None),
        (2, ""),
        (3, passage),
        (3, passage),
        (3, passage[::-1]),
        (None, passage),
    ]
    rows += [(4, passage[:49]), (5, passage[:50]), (6, passage[50:] + passage[:50])]
    rows += [
        (None, "n" * 60),
        (7, "n" * 60),
        (8, "\0" * 70),
        (9, "\0" * 49),
        (-(2**63), "\0" * 50),
    ]
    rows += [
        (10, "é" * 40),
        (11, f"è{'é' * 30}ê"),
        (12, long_text + long_text),
        (2**63 - 1, long_text[-900:]),
    ]
    rows += [(13, "x" * 25), (14, "y" * 25), (15, "x" * 25 + "y" * 25)]
    assert_matches_reference(spark, rows)


@pytest.mark.parametrize(
    "length, has_relays", [(13, False), (50, False), (50, True), (500, False)]
)
def test_matches_reference_across_blocks_with_skewed_passages(
    spark, monkeypatch, length, has_relays
):
    if has_relays:
        monkeypatch.setattr(packets, "MAX_DIRECT_PARTS", 0)
    rng = random.Random(length)
    sources = [generate_text(seed, 300) for seed in range(20)] + [
        "".join(rng.choices("ab", k=900))
    ]

    def build_spliced_text(doc_id: int) -> str:
        suffixes = (rng.choice(sources)[rng.randrange(600) :] for _ in range(3))
        fragments = [suffix[: rng.randrange(3 * length)] for suffix in suffixes]
        return generate_text(doc_id, 3).join(
            [*fragments, sources[0][: length + 9], str(doc_id)]
        )

    rows = [(doc_id, build_spliced_text(doc_id)) for doc_id in range(300)]
    assert_matches_reference(spark, rows, length, block_bytes=100 * length)


def test_text_shuffle_is_reused_across_all_three_passes(spark, data_root):
    result_df = queries.repeated_passages(spark, str(data_root / "sf0.001"))
    result_df.collect()
    assert executed_plan(result_df).count("ReusedExchange") == 2


def test_sender_emits_thousand_packets_for_million_partitions():
    partition_ids = np.arange(0, 10**6, 5)
    assert (
        len(
            packets.Post.among(10**6).pack(partition_ids, partition_ids, sender=123_456)
        )
        == 1000
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(remove_duplicate_substrings(documents(spark, []))) == []


def test_smallest_sample_corpus_matches_reference(spark, data_root):
    corpus_dir = str(data_root / "sf0.001")
    texts = collect_sorted(
        queries.read_corpus_table(spark, corpus_dir), "doc_id", "text"
    )
    assert collect_sorted(queries.repeated_passages(spark, corpus_dir)) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_remove_repeats(texts, 50)
    ]
