"""Test rows for membership in a set of hashes on the map side, using a size-bounded bitset."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    col,
)

BITS_PER_HASH = 1 << 12
MAX_BITS = 1 << 29
_BITMAP_BYTES = 4096


class BitFilter:
    """Bloom-style filter over a column of 64-bit hashes: false positives but no false negatives.

    The bitset is broadcast and capped at 64 MB. Past the cap, more hashes only raise the false
    positive rate.
    """

    def __init__(
        self, rows: DataFrame, column: str, bits_per_hash: int | None = None
    ) -> None:
        target_bits = (
            1 << (rows.count() * (bits_per_hash or BITS_PER_HASH)).bit_length()
        )
        n_bits = min(max(target_bits, 8 * _BITMAP_BYTES), MAX_BITS)
        bit = col(column).bitwiseAND(n_bits - 1) + 1
        bitmaps = rows.groupBy(bitmap_bucket_number(bit) - 1).agg(
            bitmap_construct_agg(bitmap_bit_position(bit))
        )
        bits = np.zeros((n_bits // 8 // _BITMAP_BYTES, _BITMAP_BYTES), np.uint8)
        for bucket, bitmap in bitmaps.collect():
            bits[bucket] = np.frombuffer(bitmap, np.uint8)
        self._bits = rows.sparkSession.sparkContext.broadcast(bits.ravel())

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        bits = self._bits.value
        positions = hashes & (8 * len(bits) - 1)
        return (bits[positions >> 3] >> (positions & 7).astype(np.uint8) & 1).view(bool)

    def passes(self, hash_column: Column) -> Column:
        might_contain = arrow_udf(
            lambda hashes: pa.array(self.holds(hashes.to_numpy())), "boolean"
        )
        return might_contain(hash_column)
