"""Vectorized BPE merging over contiguous arrays of token ids and merge ranks.

Each word is stored as a row of tokens and a parallel row with the merge rank of each adjacent pair.
Each step finds the lowest rank, merges that pair and recomputes the two adjacent ranks. Words with
the same token count are batched into one matrix and processed together.
"""

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from puzzleshelf.llm.arrays import gather_substrings, to_byte_buffer

# Scanning is quadratic in word length, so longer words keep their ranks in a heap.
SHORT_WORD_BYTES = 128

_NO_MERGE = np.iinfo(np.uint32).max
_NO_TOKEN = -1


def pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


@dataclass(frozen=True, eq=False)
class MergeTable:
    """BPE merge rules: each byte's token id, and token ``pairs`` and merged ``results`` by rank."""

    byte_ids: np.ndarray
    pairs: pd.Index
    results: np.ndarray

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # get_indexer returns -1 for a missing pair, which wraps to _NO_MERGE and ranks last.
        indices = self.pairs.get_indexer(pack_pair_keys(left, right).ravel())
        return indices.astype(np.uint32).reshape(left.shape)

    def _unmerged(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte matrix's initial token ids and each token's merge rank with the next."""
        tokens = self.byte_ids[words]
        ranks = np.full(words.shape, _NO_MERGE, np.uint32)
        ranks[:, :-1] = self._ranks(tokens[:, :-1], tokens[:, 1:])
        return tokens, ranks

    def _delete_boundaries(
        self, tokens: np.ndarray, ranks: np.ndarray, at: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row's token at index ``at`` with the next and update the adjacent ranks."""
        rows = np.arange(len(tokens))
        width = tokens.shape[1] - 1
        tokens[rows, at] = self.results[ranks[rows, at]]
        ranks[rows, at] = _NO_MERGE
        keep_mask = np.arange(width + 1) != at[:, None] + 1
        tokens, ranks = (
            matrix[keep_mask].reshape(len(rows), width) for matrix in (tokens, ranks)
        )
        for boundary in (at - 1, at):
            valid = np.flatnonzero((boundary >= 0) & (boundary < width - 1))
            left = boundary[valid]
            ranks[valid, left] = self._ranks(
                tokens[valid, left], tokens[valid, left + 1]
            )
        return tokens, ranks

    def _merge_short(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge short words in batches, writing tokens to ``ids`` at each word's start offset."""
        max_width = int(lengths.max(initial=1))
        offsets, (tokens, ranks) = starts[:0], self._unmerged(
            np.zeros((0, max_width), np.uint8)
        )
        for width in range(max_width, 0, -1):
            new_offsets = starts[lengths == width]
            new_tokens, new_ranks = self._unmerged(
                gather_substrings(data, new_offsets, width)
            )
            offsets = np.append(offsets, new_offsets)
            tokens = np.vstack([tokens, new_tokens])
            ranks = np.vstack([ranks, new_ranks])
            merge_idx = ranks.argmin(axis=1)
            done = ranks[np.arange(len(offsets)), merge_idx] == _NO_MERGE
            ids[offsets[done, None] + np.arange(width)] = tokens[done]
            offsets = offsets[~done]
            tokens, ranks = self._delete_boundaries(
                tokens[~done], ranks[~done], merge_idx[~done]
            )

    def _merge_long(self, word: np.ndarray) -> list[int]:
        """Merge one long word using a heap, in the same merge order as ``_merge_short``.

        Positions consumed by a merge are set to ``_NO_TOKEN``.
        """
        [tokens], [ranks] = (matrix.tolist() for matrix in self._unmerged(word[None]))
        prev_idx = list(range(-1, len(word)))
        next_idx = list(range(1, len(word) + 1))
        heap = sorted((rank, i) for i, rank in enumerate(ranks) if rank != _NO_MERGE)
        while heap:
            rank, i = heapq.heappop(heap)
            if rank != ranks[i]:
                continue
            right = next_idx[i]
            tokens[i], tokens[right] = int(self.results[rank]), _NO_TOKEN
            ranks[i] = ranks[right] = _NO_MERGE
            next_idx[i], prev_idx[next_idx[right]] = next_idx[right], i
            for left in (prev_idx[i], i):
                if left >= 0 and next_idx[left] < len(word):
                    pair = tokens[left] << 32 | tokens[next_idx[left]]
                    ranks[left] = (
                        self.pairs.get_loc(pair) if pair in self.pairs else _NO_MERGE
                    )
                    if ranks[left] != _NO_MERGE:
                        heapq.heappush(heap, (ranks[left], left))
        return tokens

    def apply(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. When ranks tie, the leftmost pair merges first."""
        data, bounds = to_byte_buffer(words)
        starts, lengths = bounds[:-1], np.diff(bounds)
        ids = np.full(len(data), _NO_TOKEN, np.int32)
        is_short = lengths <= SHORT_WORD_BYTES
        self._merge_short(data, starts[is_short], lengths[is_short], ids)
        for start, end in zip(starts[~is_short], bounds[1:][~is_short]):
            ids[start:end] = self._merge_long(data[start:end])
        token_idx = np.flatnonzero(ids != _NO_TOKEN)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_idx, bounds), ids[token_idx]
        )
