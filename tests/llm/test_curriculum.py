import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from puzzleshelf.llm import queries
from puzzleshelf.llm.curriculum import (
    apply_mix_plan,
    plan_mix,
    assign_schedules_round_robin,
    word_count,
)
from tests.helpers import create_df, collect_sorted, values_of
from tests.llm.corpora import documents

SCHEDULE_SCHEMA = "source string, weights array<double>"


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [None, "", " \t\n\x0b\x0c\r", "a\xa0b\x1cc d", " a\x0bb  c "]
    counts_df = documents(spark, enumerate(texts)).select(
        "doc_id", word_count(col("text"))
    )
    assert collect_sorted(counts_df) == list(enumerate([0, 0, 0, 1, 3]))


def test_assigns_schedules_round_robin_in_code_point_order_nulls_last(spark):
    docs_df = documents(
        spark, [(1, "", None, name) for name in (None, "é", "b10", "b2", "Z", "Z")]
    )
    schedules = dict(
        collect_sorted(assign_schedules_round_robin(docs_df, [[3], [1], [2, 0]]))
    )
    assert schedules == {"Z": [3], "b10": [1], "b2": [2, 0], "é": [3], None: [1]}


def test_each_source_follows_its_schedule_through_training(spark, as_if_large):
    schedules = {"fading": [4, 0], "late": [0, 0, 8], "steady": [2]}
    sources = ["fading"] * 4 + ["late", "steady"]
    docs_df = documents(
        spark, [(i, "w " * (1 + i % 7), None, sources[i % 6]) for i in range(1800)]
    )
    mix_plan = plan_mix(
        docs_df,
        create_df(spark, SCHEDULE_SCHEMA, schedules.items()),
        budget=0.9,
        max_epochs=2,
    )
    samples = collect_sorted(
        mix_plan.draws, "position", "key.row.doc_id", "key.source", "size"
    )
    target = 0.3 * sum(1 + i % 7 for i in range(1800))
    expected_cdfs = {
        "fading": lambda t: 2 * t - t * t,
        "late": lambda t: max(2 * t - 1, 0) ** 2,
        "steady": lambda t: t,
    }
    for progress in np.linspace(0, 1, 21):
        for name, cdf in expected_cdfs.items():
            sampled_words = sum(
                size
                for position, _, source, size in samples
                if source == name and position <= progress
            )
            assert sampled_words == pytest.approx(target * cdf(progress), abs=3.51)
    mixed_df = apply_mix_plan(docs_df, mix_plan)
    assert mixed_df.dtypes == docs_df.dtypes
    assert [row.doc_id for row in mixed_df.collect()] == [
        doc_id for _, doc_id, *_ in samples
    ]


def test_handles_edge_case_rows_and_exhausted_sources(spark):
    rows = [
        (1, None, None, "big"),
        (2, "", None, "empty"),
        (3, "w w", None, "unlisted"),
    ]
    rows += [
        (4, "w " * 5),
        (4, "w " * 5),
        (None, "w " * 10),
        (5, "w " * 30_000, None, "middling"),
    ]
    rows += [(6, "w " * 69_978, None, "big")]
    weights = {"big": [1], "empty": [1], "middling": [1], None: [1]}
    docs_df = documents(spark, rows)
    mix_plan = plan_mix(
        docs_df,
        create_df(spark, SCHEDULE_SCHEMA, weights.items()),
        budget=1.5,
        max_epochs=2,
    )
    assert collect_sorted(
        mix_plan.usage(), "doc_id", "size", "source_size", "target", "taken"
    ) == [
        (None, 10, 20, 40, 20),
        (1, 0, 69_978, 89_960, 0),
        (2, 0, 0, 0, 0),
        (3, 2, 2, 0, 0),
        (4, 5, 20, 40, 10),
        (4, 5, 20, 40, 10),
        (5, 30_000, 30_000, 60_000, 60_000),
        (6, 69_978, 69_978, 89_960, 69_978),
    ]
    assert values_of(apply_mix_plan(docs_df, mix_plan), "doc_id") == [
        None,
        None,
        4,
        4,
        4,
        4,
        5,
        5,
        6,
    ]


def test_rows_with_duplicate_id_and_text_preserve_other_columns(spark):
    docs_df = documents(
        spark, [(1, "a b", "en", "s"), (1, "a b", "de", "s"), (1, "a b", "de", "s")]
    )
    mix_plan = plan_mix(
        docs_df, assign_schedules_round_robin(docs_df, [[1]]), budget=2, max_epochs=2
    )
    assert (
        values_of(apply_mix_plan(docs_df, mix_plan), "lang") == ["de"] * 4 + ["en"] * 2
    )
    positions = mix_plan.usage().toArrow()["first_position"].to_pylist()
    assert positions == sorted(positions)


def test_handles_empty_input(spark):
    assert (
        collect_sorted(queries.plan_production_mix(documents(spark, [])).usage()) == []
    )


def test_sample_corpus_meets_targets_regardless_of_partitioning(
    spark, data_dir, configure
):
    docs_df = queries.read_corpus_table(spark, data_dir)
    rows = collect_sorted(docs_df, "doc_id", "source", "text")
    word_counts = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        for doc_id, _, text in rows
    }
    source_totals = Counter()
    for doc_id, source, _ in rows:
        source_totals[source] += word_counts[doc_id]
    weights = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(source_totals))
    }
    capped_targets = {}
    for _ in source_totals:
        remaining_budget = 1.5 * source_totals.total() - sum(capped_targets.values())
        words_per_weight = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped_targets
        )
        capped_targets |= {
            s: 2 * n
            for s, n in source_totals.items()
            if weights[s] * words_per_weight > 2 * n
        }

    actual = collect_sorted(queries.curriculum_mix(spark, data_dir))
    assert [row[:2] for row in actual] == list(word_counts.items())
    for name, total in source_totals.items():
        source_rows = [row for row in actual if row[5] == name]
        target = capped_targets.get(name, weights[name] * words_per_weight)
        assert all(row[2:4] == (total, pytest.approx(target)) for row in source_rows)
        assert all(
            sampled_words in (0, size, 2 * size)
            for _, size, _, _, sampled_words, *_ in source_rows
        )
        assert (
            abs(sum(row[4] for row in source_rows) - target)
            <= max(row[1] for row in source_rows) / 2
        )
    configure({"spark.sql.shuffle.partitions": "3"})
    repartitioned_usage_df = queries.plan_production_mix(docs_df.repartition(5)).usage()
    assert collect_sorted(repartitioned_usage_df, "doc_id", "taken") == [
        (row[0], row[4]) for row in actual
    ]
