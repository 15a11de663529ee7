"""The predicate index matches the same rows as evaluating each filter as a Spark predicate."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import array

from puzzleshelf.operators import filters
from puzzleshelf.operators.filters import Filter, FilterError
from puzzleshelf.operators.predicate_index import count_matching_rows
from puzzleshelf.queries import browsing
from tests.awkward_tables import OPERATORS
from tests.helpers import executed_plan, create_df, collect_sorted

SCHEMA = "id bigint, text string, number bigint, day date, tags array<string>"
TEXTS = [None, "", " ", "=", "a", "a\0", "Abc", "xabcd", "a%c", "a\\b", "É😀é\n", "a,b"]
NUMBERS = [None, -(2**63), -1, 0, 7, 16, 2**63 - 1]
DAYS = [None, date(1, 1, 1), date(1969, 12, 31), date(2024, 2, 29)]
OPERANDS = {
    "text": [*TEXTS, "ABC", "%b_", "_abc%", "😀é\n", "^a.$", "["],
    "number": [None, "-1", "+7", "0,16", "7,", str(-(2**63)), str(2**63), "1.0", " 7"],
    "day": [
        "1969-12-31",
        "2024-02-29,0001-01-01",
        "2023-02-29",
        "0000-01-01",
        "2024-2-29",
    ],
    "tags": [None, "", "a", "a,b"],
    "unknown": ["a"],
}


@pytest.fixture(scope="module")
def cases(spark):
    """Return a table, saved filter rows, and each form's expected match count and max ID."""
    rng = random.Random(0)
    ids = [*range(-70, 70), 2**63 - 1, -(2**63), 10**12]
    tag_arrays = [None, [], ["a"], ["", "a", "a"], ["a,b", None]]
    rows = [(i, *map(rng.choice, (TEXTS, NUMBERS, DAYS, tag_arrays))) for i in ids]
    df = create_df(spark, SCHEMA, rows)
    conditions = [
        (c, op, value) for c in OPERANDS for value in OPERANDS[c] for op in OPERATORS
    ]
    predicates = {}
    for cond in conditions:
        try:
            predicates[cond] = filters.build_predicate(df, Filter(*cond))
        except FilterError:
            continue
    results = collect_sorted(df.select("id", array(*predicates.values())))
    ids_by_cond = {
        cond: {i for i, row in results if row[n]} for n, cond in enumerate(predicates)
    }
    forms = [[cond] for cond in conditions]
    forms += [rng.choices(list(predicates), k=2 + n % 2) for n in range(400)]
    forms += [form * 2 for form in forms[::50]]
    matches = [
        set.intersection(*(ids_by_cond.get(cond, set()) for cond in form))
        for form in forms
    ]
    saved_filters = [
        (form_id, *cond) for form_id, form in enumerate(forms) for cond in form
    ]
    return (
        df,
        saved_filters,
        [(n, len(ids), max(ids, default=None)) for n, ids in enumerate(matches)],
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_index_matches_predicate_for_every_operator(spark, request, cases, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    df, saved_filters, expected = cases
    assert (
        collect_sorted(
            count_matching_rows(
                df, "id", create_df(spark, "saved_filters", saved_filters)
            )
        )
        == expected
    )
    assert sum(n_rows > 0 for _, n_rows, _ in expected) > 500


def test_job_count_does_not_scale_with_form_count(spark):
    ids = np.arange(5000)
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    df = spark.range(5000).selectExpr(
        "id", "id * 7919 % 9973 AS n", "string(id % 50) AS tag"
    )

    def run_and_count_jobs(n_forms: int) -> int:
        saved_filters, expected = [], []
        for form_id in range(n_forms):
            saved_filters += [
                (form_id, "n", "gt", str(form_id)),
                (form_id, "n", "lte", str(form_id + 500)),
            ]
            saved_filters += [(form_id, "tag", "eq", str(form_id % 50))]
            tagged_ids = ids[form_id % 50 :: 50]
            matching_ids = [
                i
                for i in tagged_ids.tolist()
                if form_id < i * 7919 % 9973 <= form_id + 500
            ]
            expected.append(
                (form_id, len(matching_ids), max(matching_ids, default=None))
            )
        jobs_before = get_job_count()
        assert (
            collect_sorted(
                count_matching_rows(
                    df, "id", create_df(spark, "saved_filters", saved_filters)
                )
            )
            == expected
        )
        return get_job_count() - jobs_before

    assert run_and_count_jobs(10_000) <= run_and_count_jobs(10) + 2


def test_handles_empty_filters_and_empty_table(spark):
    df = create_df(spark, SCHEMA, [(1,)])
    saved_filters = [(1, "text", "not_null", None)]
    assert (
        collect_sorted(
            count_matching_rows(df, "id", create_df(spark, "saved_filters", []))
        )
        == []
    )
    result_df = count_matching_rows(
        df.limit(0), "id", create_df(spark, "saved_filters", saved_filters)
    )
    assert collect_sorted(result_df) == [(1, 0, None)]


def test_saved_filters_evaluate_view_once(spark, data_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    assert (
        executed_plan(browsing.column_filters(spark, data_dir)).count("/puzzle.parquet")
        == 1
    )
