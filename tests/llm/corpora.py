"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": "ka lo mi nu pe ra so ti va ye".split(),
    "bb": "brü dre fla grö klä pfe schu sto wür zwi".split(),
    "cc": "ба ве ги до жу за ки ло му ны".split(),
}
# Names that the operators also use for their internal columns.
CONFLICTING_COLUMN_NAMES = "key row hash part size site page score fingerprint position origin place lot label a.b".split()


def generate_text(seed: object, n_words: int, language: str = "aa") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame with the conflicting columns. Rows may omit trailing values."""
    return with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
