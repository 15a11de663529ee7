"""Shuffle billions of small records between numbered partitions, packed into far fewer rows.

All records from one partition to another are sent as a single row. With very many partitions these
rows would be nearly empty, so partitions are grouped and records are repacked at a relay for each
pair of groups. Each of the n partitions then sends only about sqrt(n) rows.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from zstandard import ZstdCompressor, ZstdDecompressor

from puzzleshelf.llm.arrays import to_binary_array, is_run_start, to_byte_buffer

PACKET_SCHEMA = "part int, sender int, compressed boolean, records binary"
# Up to this many partitions, the extra relay shuffle costs more than the small rows it avoids.
MAX_DIRECT_PARTS = 10_000

_MIN_COMPRESSED_BYTES = 2048
_NO_SENDER = -1


def compress(values: pa.Array) -> pa.Array:
    """Compress with zstd, as text benefits from the entropy coding Spark's default codec lacks."""
    return pa.array(
        map(ZstdCompressor(level=1).compress, values.to_pylist()), pa.binary()
    )


def decompress(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return pa.array(map(ZstdDecompressor().decompress, values.to_pylist()), pa.binary())


def _pack(records: np.ndarray, destinations: np.ndarray, sender: int) -> pa.Table:
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    run_starts = np.flatnonzero(is_run_start(destinations[order]))
    offsets = np.append(run_starts, len(order)) * records.itemsize
    payloads = to_binary_array(records.take(order).view(np.uint8), offsets)
    should_compress = records.nbytes > _MIN_COMPRESSED_BYTES * len(run_starts)
    return pa.table(
        {
            "part": destinations[order[run_starts]].astype(np.int32),
            "sender": np.full(len(run_starts), sender, np.int32),
            "compressed": np.full(len(run_starts), should_compress),
            "records": compress(payloads) if should_compress else payloads,
        }
    )


def _unpack(packets: pa.Table, layout: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode packets into their records and the sender of each record."""
    compressed = packets.filter(pc.field("compressed"))
    uncompressed = packets.filter(~pc.field("compressed"))
    payloads = pa.chunked_array(
        [decompress(compressed["records"]), *uncompressed["records"].chunks]
    )
    senders = np.concatenate(
        [compressed["sender"], uncompressed["sender"]], dtype=np.int64
    )
    data, offsets = to_byte_buffer(payloads)
    return data.view(layout), np.repeat(senders, np.diff(offsets) // layout.itemsize)


def as_records(layout: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), layout)
    for name, values in zip(layout.names, fields, strict=True):
        records[name] = values
    return records


def pack_local_state(records: np.ndarray, part: int) -> pa.Table:
    """Pack state for a later step in the same partition. Intermediate steps forward it unread."""
    return _pack(records, np.full(len(records), part), _NO_SENDER)


def forward_local_state(outgoing: pa.Table, incoming: pa.Table) -> pa.Table:
    state_packets = incoming.filter(pc.field("sender") == _NO_SENDER)
    return pa.concat_tables([outgoing, state_packets.cast(outgoing.schema)])


def read_local_state(packets: pa.Table, layout: np.dtype) -> np.ndarray:
    return _unpack(packets.filter(pc.field("sender") == _NO_SENDER), layout)[0]


def _unpack_messages(
    packets: pa.Table, layout: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    return _unpack(packets.filter(pc.field("sender") != _NO_SENDER), layout)


def apply_per_partition(
    rows: DataFrame, step: Callable[[int, pa.Table], pa.Table]
) -> DataFrame:
    """Call ``step`` with the id and rows of each ``part``, and return the resulting packets."""
    return rows.groupBy("part").applyInArrow(
        lambda key, group: step(key[0].as_py(), group), PACKET_SCHEMA
    )


def _routed_dtype(layout: np.dtype) -> np.dtype:
    """Wrap ``layout`` with an address: the destination before the relay, and the sender after."""
    return np.dtype([("address", "<i4"), ("record", layout)])


@dataclass(frozen=True)
class Post:
    """Routes records between partitions. A ``group_size`` of 0 disables relays."""

    group_size: int

    @classmethod
    def among(cls, num_partitions: int) -> "Post":
        return cls(
            0
            if num_partitions <= MAX_DIRECT_PARTS
            else math.isqrt(num_partitions - 1) + 1
        )

    def pack(
        self, records: np.ndarray, destinations: np.ndarray, sender: int
    ) -> pa.Table:
        if not self.group_size:
            return _pack(records, destinations, sender)
        relay_ids = sender - sender % self.group_size + destinations // self.group_size
        return _pack(
            as_records(_routed_dtype(records.dtype), destinations, records),
            relay_ids,
            sender,
        )

    def relayed(self, packets: DataFrame, layout: np.dtype) -> DataFrame:
        """Return the packets addressed to their destination partitions, relaying if enabled."""

        def relay(relay_id: int, incoming: pa.Table) -> pa.Table:
            records, senders = _unpack_messages(incoming, _routed_dtype(layout))
            records_with_sender = as_records(records.dtype, senders, records["record"])
            return forward_local_state(
                _pack(records_with_sender, records["address"], relay_id), incoming
            )

        return apply_per_partition(packets, relay) if self.group_size else packets

    def unpack(
        self, packets: pa.Table, layout: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the received records and the source partition of each."""
        if not self.group_size:
            return _unpack_messages(packets, layout)
        records, _ = _unpack_messages(packets, _routed_dtype(layout))
        return np.ascontiguousarray(records["record"]), records["address"].astype(
            np.int64
        )
