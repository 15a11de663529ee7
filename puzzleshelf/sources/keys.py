"""Sets of lookup keys, represented to maximize data skipping in scans."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from puzzleshelf.operators.filters import any_of
from puzzleshelf.operators.key_filter import KeyFilter
from puzzleshelf.operators.sizing import fits_broadcast
from puzzleshelf.sources.scratch import materialize

MAX_LISTED_KEYS = 500
# Longer IN lists are pushed down to Parquet only as a min/max range.
_KEYS_PER_LIST = 10


@dataclass(frozen=True)
class KeySet:
    """``rows`` has one column of distinct keys. Small sets are also collected into ``listed``."""

    rows: DataFrame
    listed: Sequence[object] | None = None

    @classmethod
    def if_few(cls, distinct_keys: DataFrame) -> Self | None:
        head = distinct_keys.limit(MAX_LISTED_KEYS + 1).toArrow()
        if len(head) > MAX_LISTED_KEYS:
            return None
        return cls(
            distinct_keys.sparkSession.createDataFrame(head), head.column(0).to_pylist()
        )

    @classmethod
    def of(cls, keys: DataFrame) -> Self:
        """Materialize the distinct non-null values of a single-column DataFrame as a key set."""
        distinct_keys = materialize(keys.dropna().distinct())
        return cls.if_few(distinct_keys) or cls(distinct_keys)

    @property
    def column(self) -> str:
        return self.rows.columns[0]

    @cached_property
    def scan_filter(self) -> Column:
        """A pushdown predicate for Parquet's page index: exact if ``listed``, else a key range."""
        key = col(self.column)
        if self.listed is None:
            return key.between(*self.rows.agg(F.min(key), F.max(key)).first())
        return any_of(
            key.isin(*batch) for batch in batched(self.listed, _KEYS_PER_LIST)
        )

    def values_of(self, expression: Column) -> set[int]:
        """Collect the distinct values of a bounded-cardinality expression over the keys."""
        values = self.rows.select(expression)
        return {
            row[0]
            for row in (values.distinct() if self.listed is None else values).collect()
        }

    @cached_property
    def _filter(self) -> KeyFilter:
        return KeyFilter.of(self.rows)

    def _sift(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into candidates that need a join with the keys and definite non-matches."""
        types_match = rows.select(self.column).dtypes == self.rows.dtypes
        if self.listed is not None or fits_broadcast(self.rows) or not types_match:
            return rows, rows.limit(0)
        return self._filter.split(rows, self.column)

    def pick(self, prefiltered: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set. ``scan_filter`` must already be applied."""
        if self.listed is not None:
            return prefiltered
        candidates, _ = self._sift(prefiltered)
        return candidates.join(self.rows, self.column, "semi").select(
            *prefiltered.columns
        )

    def omit(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        candidates, unmatched = self._sift(rows)
        return unmatched.unionByName(candidates.join(self.rows, self.column, "anti"))
