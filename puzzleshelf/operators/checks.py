"""Integrity checks that report every violation instead of stopping at the first."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    sha2,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from puzzleshelf.functions import ColumnLike, quoted
from puzzleshelf.functions.cells import blank_to_null
from puzzleshelf.operators.ordering import most_frequent
from puzzleshelf.operators.reshape import alias_columns, record, union_with_label


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], position_col: str
) -> DataFrame:
    """Return duplicate keys with their count (``n_copies``) and first and last positions."""
    return (
        df.groupBy(*key_cols)
        .agg(
            count("*").alias("n_copies"),
            F.min(position_col).alias(f"first_{position_col}"),
            F.max(position_col).alias(f"last_{position_col}"),
        )
        .where("n_copies > 1")
    )


def find_null_violations(
    df: DataFrame, required_cols: Mapping[str, ColumnLike], position_col: str
) -> DataFrame:
    """Compute each required column's null count and first null position in a single pass."""
    null_stats = [
        record(
            column_name=lit(name),
            n_checked=count("*"),
            n_violations=count_if(isnull(value)),
            **{f"first_{position_col}": F.min(when(isnull(value), col(position_col)))},
        )
        for name, value in required_cols.items()
    ]
    return df.agg(array(*null_stats).alias("findings")).select(inline("findings"))


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each text column's null, empty, padded and distinct counts and most frequent value.

    All metrics are exact and derived from a single count by column and value.
    """
    cells = df.select(posexplode(array(*columns)).alias("column_no", "cell"))
    counts = cells.groupBy("column_no", "cell").agg(count("*").alias("n"))
    # Add a zero count per column so that every column is profiled even if the table is empty.
    zero_counts = df.sparkSession.range(len(columns), numPartitions=1).select(
        *alias_columns(column_no=col("id").cast("int"), cell=lit(None), n=lit(0))
    )
    cell = col("cell")
    n = col("n")
    non_blank = blank_to_null("cell")
    return (
        counts.unionByName(zero_counts)
        .groupBy("column_no")
        .agg(
            *alias_columns(
                n_null=F.sum(when(cell.isNull(), n).otherwise(0)),
                n_empty=F.sum(when(cell == "", n).otherwise(0)),
                n_padded=F.sum(when(cell != trim(cell), n).otherwise(0)),
                n_distinct=count(non_blank),
                max_chars=coalesce(F.max(length(cell)), lit(0)),
                top_value=most_frequent(non_blank, n),
                top_count=F.max(when(non_blank.isNotNull(), n).otherwise(0)),
            )
        )
        .select(get(lit(list(columns)), "column_no").alias("column_name"), "*")
        .drop("column_no")
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    counts = {name: df.agg(count("*").alias("n_rows")) for name, df in tables.items()}
    return union_with_label(counts, "table_name")


def _iter_hash_inputs(path: str, data_type: DataType) -> Iterator[str]:
    """Yield hash inputs with null flags and array sizes, as hashing skips nulls and flattens arrays."""
    yield f"{path} IS NULL"
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_hash_inputs(f"{path}.{quoted(field.name)}", field.dataType)
    else:
        yield path
        if isinstance(data_type, ArrayType):
            yield f"array_size({path})"


def row_hash(df: DataFrame, besides: Sequence[str] = ()) -> Column:
    """Hash all columns of a row except those in ``besides``.

    The hash distinguishes nulls from empty strings and respects column boundaries, even in structs.
    """
    fields = (field for field in df.schema if field.name not in besides)
    hash_inputs = (
        expr
        for field in fields
        for expr in _iter_hash_inputs(quoted(field.name), field.dataType)
    )
    return F.expr(f"xxhash64({', '.join(hash_inputs)}) AS row_hash")


class Totals(NamedTuple):
    """A table's row count and sum of row hashes. Both are additive across partitions."""

    n_rows: int
    hash_sum: int


def totals_aggregates(hashes: Column) -> list[Column]:
    """Return the aggregate expressions that compute ``Totals`` from row hashes."""
    hash_sum = zeroifnull(F.sum(hashes.cast("decimal(20, 0)")))
    return alias_columns(n_rows=count(hashes), hash_sum=hash_sum)


def observe_totals(
    df: DataFrame, besides: Sequence[str] = ()
) -> tuple[DataFrame, Callable[[], Totals]]:
    """Return the observed DataFrame and a function that gets its totals after an action has run."""
    observation = Observation()
    observed_df = df.observe(observation, *totals_aggregates(row_hash(df, besides)))
    return observed_df, lambda: Totals(
        *(int(observation.get[name]) for name in Totals._fields)
    )


def fingerprint() -> Column:
    """Return a digest of a table's totals. It detects changes but is not tamper-proof."""
    hash_sum = when(col("n_rows") > 0, col("hash_sum"))
    return sha2(concat_ws(":", "n_rows", hash_sum), 256)
