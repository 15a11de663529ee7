from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from puzzleshelf.llm.batches import BATCH_BYTES_CONFIG_KEY
from puzzleshelf.sources.scratch import get_checkpoint_folder
from puzzleshelf.sources.tables import table_path, write_table
from tests.helpers import arrow_table, collect_sorted, values_of
from tests.llm.corpora import documents, generate_text

LEAKED_TEXT = generate_text("leak", 20)


def write_benchmark(output_dir: Path) -> str:
    items = arrow_table("item_id bigint, text string", [(1, LEAKED_TEXT)])
    pq.write_table(items, table_path(str(output_dir), "benchmark"))
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_benchmark(tmp_path)
    clean_rows = [
        (i, generate_text(i, 60, lang), lang, f"s{i % 3}")
        for i, lang in enumerate(["aa", "bb"] * 30)
    ]
    clean_rows += [
        (None, generate_text("no id", 60), None, None),
        (60, generate_text("long", 30_000), "aa", "s0"),
    ]
    no_language_rows = [
        (70, None, "aa", "s0"),
        (71, "", None, None),
        (72, "1 + 2", "bb", "s1"),
    ]
    duplicate_rows = [clean_rows[0], (80, clean_rows[2][1].upper(), "aa", "s2")]
    contaminated_rows = [(90, f"{generate_text('host', 60)} {LEAKED_TEXT}", "aa", "s1")]
    docs_df = input_df = documents(
        spark, clean_rows + no_language_rows + duplicate_rows + contaminated_rows
    )

    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = write_table(stage(spark, docs_df, data_dir), data_dir, name)
        outputs.append(docs_df)
    assert all(output_df.dtypes == input_df.dtypes for output_df in outputs[:-1])
    for output_df, expected_rows in zip(
        outputs,
        [
            clean_rows + duplicate_rows + contaminated_rows,
            clean_rows + contaminated_rows,
            clean_rows,
        ],
    ):
        assert Counter(values_of(output_df, "doc_id")) == Counter(
            row[0] for row in expected_rows
        )

    files = sorted(Path(table_path(data_dir, "source_mixing")).glob("part-*"))
    mixed_ids = pa.concat_tables(map(pq.read_table, files))["doc_id"].to_pylist()
    assert set(Counter(mixed_ids).values()) == {1, 2} and set(mixed_ids) <= {
        row[0] for row in clean_rows
    }
    starts, doc_ids, token_counts = zip(
        *collect_sorted(outputs[-1], "start", "doc_id", "n_tokens")
    )
    assert list(doc_ids) == mixed_ids and starts == tuple(
        accumulate(token_counts[:-1], initial=0)
    )


def count_full_row_shuffles(df) -> int:
    """Count the exchanges in the physical plan that carry full rows, including the text column."""

    def count_exchanges(node) -> int:
        is_full_row_exchange = (
            "Exchange" in node.nodeName() and "text:" in node.schema().catalogString()
        )
        children = node.children()
        return is_full_row_exchange + sum(
            count_exchanges(children.apply(i)) for i in range(children.size())
        )

    return count_exchanges(df._jdf.queryExecution().executedPlan().initialPlan())


def test_stages_chain_without_writes_and_limit_text_shuffles(
    spark, tmp_path, as_if_large
):
    rows = [(i, generate_text(i % 30, 20), "aa", f"s{i % 3}") for i in range(40)]
    docs_df = write_table(documents(spark, rows), str(tmp_path), "documents")
    assert (
        count_full_row_shuffles(corpus_pipeline.remove_near_copies(spark, docs_df, ""))
        == 1
    )
    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, "")
    assert count_full_row_shuffles(mixed_df) == 2
    stream = collect_sorted(
        corpus_pipeline.write_tokens(spark, mixed_df, ""), "start", "doc_id"
    )
    assert [doc_id for _, doc_id in stream] == mixed_df.toArrow()["doc_id"].to_pylist()


def test_handles_empty_corpus(spark, tmp_path):
    data_dir = write_benchmark(tmp_path)
    write_table(documents(spark, []), data_dir, "documents")
    batch_bytes = spark.conf.get(BATCH_BYTES_CONFIG_KEY)
    assert collect_sorted(corpus_pipeline.run(spark, data_dir)) == []
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == batch_bytes
    assert not list(Path(get_checkpoint_folder(spark)).glob("puzzleshelf/stage-*"))
