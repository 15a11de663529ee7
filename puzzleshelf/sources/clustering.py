"""Cluster tables to enable data skipping on selective reads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from puzzleshelf.operators.sizing import sort_globally
from puzzleshelf.sources.tables import table_path

# A page is the smallest unit a scan can read. Parquet's default limit is 20,000 rows.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 128}


@dataclass(frozen=True)
class Clustering:
    """A table's storage layout, optimized for lookups.

    Rows are sorted across files by ``sort_by``, so Parquet's min/max statistics can prune files,
    row groups and pages. Columns in ``bloom_filters`` get a Bloom filter per row group, which
    supports equality lookups on columns late in the sort order. ``sort_by`` should end with the
    table's key so that a hot value is spread over many files. With ``is_ranged``, the input is
    already range-partitioned in that order and is not shuffled.
    """

    sort_by: tuple[str, ...]
    bloom_filters: tuple[str, ...] = ()
    is_ranged: bool = False


def write_clustered(
    rows: DataFrame, folder: str, name: str, clustering: Clustering
) -> DataFrame:
    """Write a new table with the given clustering and return a DataFrame that reads it back.

    The output is not partitioned by value: partition directories cannot distinguish empty strings
    from null, and every typo would create a new partition.
    """
    path = table_path(folder, name)
    options = {
        f"parquet.bloom.filter.enabled#{column}": True
        for column in clustering.bloom_filters
    }
    options |= {**SMALL_PAGE_OPTIONS, "parquet.bloom.filter.adaptive.enabled": True}
    if clustering.is_ranged:
        sorted_rows = rows.sortWithinPartitions(*clustering.sort_by)
    else:
        sorted_rows = sort_globally(rows, *clustering.sort_by)
    sorted_rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
