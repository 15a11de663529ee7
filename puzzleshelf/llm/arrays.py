"""NumPy views of Arrow string arrays, and vectorized helpers shared by several operators."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task's intermediate arrays are tens of times larger than the text slice being processed.
SLICE_BYTES = 1 << 20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their ``n + 1`` offsets. Nulls count as empty."""
    filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if isinstance(filled, pa.ChunkedArray):
        filled = filled.combine_chunks()
    if not len(filled):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and their ``offsets``, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield one or more consecutive slices of about ``target_bytes``, never splitting a text."""
    ends = np.cumsum(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64
    )
    splits = np.flatnonzero(np.diff(ends // target_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *splits.tolist(), len(texts)])
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    group_starts = np.cumsum(counts, dtype=np.int64) - counts
    return group_ids, np.arange(len(group_ids)) - group_starts[group_ids]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def reduce_runs(
    ufunc: np.ufunc, values: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Reduce each run of values and broadcast the result to every element of the run."""
    return ufunc.reduceat(values, np.flatnonzero(is_start))[np.cumsum(is_start) - 1]


def gather_substrings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Copy ``length`` bytes from each start offset into the rows of a matrix."""
    windows = np.ndarray(
        max(len(data) - length + 1, 0), f"V{length}", data, strides=(1,)
    )
    return windows[starts].view(np.uint8).reshape(-1, length)


def factorize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode a byte matrix, returning a code per row and one row index per code."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    encoded = to_binary_array(matrix.reshape(-1), offsets).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    representative_rows = np.empty(len(encoded.dictionary), np.int64)
    representative_rows[codes] = np.arange(len(matrix))
    return codes, representative_rows


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return sliding 8-byte windows as little-endian uint64 values, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values."""
    mixed = values * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    mixed *= _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    chunks = _uint64_windows(data)
    hashes = mix_bits(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    spans, positions = expand_counts((lengths[long_spans] - 1) // 8)
    spans = long_spans[spans]
    offsets = 8 * (positions + 1)
    tail = (
        chunks[starts[spans] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - offsets, 8)]
    )
    tail = mix_bits(tail + offsets.astype(np.uint64) * _GOLDEN_RATIO)
    hashes[long_spans] += np.add.reduceat(tail, np.flatnonzero(positions == 0))
    return hashes + lengths.astype(np.uint64)
