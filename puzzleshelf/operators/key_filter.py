"""Prefilter rows against a key set of any size without a shuffle, using a broadcast bitmap."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, pmod, xxhash64, zeroifnull

from puzzleshelf.operators import bitmaps
from puzzleshelf.sources.scratch import materialize

# A 4 MB bitmap in at most ~500k rows. Five million keys give a false positive rate of about 1 in 7.
_SLOTS = 2**25


def _slot(key: str) -> Column:
    return pmod(xxhash64(key), _SLOTS).alias("_slot")


@dataclass(frozen=True)
class KeyFilter:
    """A single-hash Bloom filter. It has false positives but no false negatives, even for null."""

    bitmap: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame) -> Self:
        """Build a filter from a single-column DataFrame. Its type must match the keys to test."""
        [key_col] = keys_df.columns
        return cls(
            materialize(bitmaps.pack(keys_df.select(_slot(key_col)), "_slot", []))
        )

    def mark(self, rows: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add a boolean column ``flag_col`` that is true if the row's key may be in the set."""
        might_contain = zeroifnull("_bits").bitwiseAND(bitmaps.bit_mask("_slot")) != 0
        return (
            rows.select("*", _slot(key))
            .withColumn("_block", bitmaps.block_index("_slot"))
            .join(broadcast(self.bitmap.toDF("_block", "_bits")), "_block", "left")
            .select(*rows.columns, might_contain.alias(flag_col))
        )

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split the rows into possible matches and definite non-matches."""
        flagged = self.mark(rows, key, "_passes")
        return flagged.where("_passes").drop("_passes"), flagged.where(
            "NOT _passes"
        ).drop("_passes")
