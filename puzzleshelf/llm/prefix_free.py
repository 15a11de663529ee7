"""Suffix sorting by prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019).

A trigger is a text window selected by its rolling hashes. A phrase spans from the start of one
trigger to the end of the next, so phrase suffixes that contain the closing trigger are prefix-free.
Two text suffixes can therefore be compared by their phrase suffixes, with ties broken by the parse
suffixes that follow them.
"""

from dataclasses import dataclass

import numpy as np

from puzzleshelf.llm.arrays import (
    factorize_rows,
    expand_counts,
    is_run_start,
    gather_substrings,
)

_HASHED_BYTES = 4
_HASH_FACTOR = np.uint32(0x9E3779B1)
# Chunk size small enough for the hashes to fit in a CPU core's cache.
_CACHED_BYTES = 30_000


@dataclass(frozen=True)
class TriggerRule:
    """Trigger selection rule that guarantees a full trigger in every ``depth``-byte substring.

    A window is a trigger if its minimum rolling hash is in the first or last position. Unlike
    selecting by hash modulo a constant, this bounds the phrase length.
    """

    depth: int

    def __post_init__(self) -> None:
        if not 2 * _HASHED_BYTES <= self.depth <= 500:
            raise ValueError(
                f"Repeats must be from {2 * _HASHED_BYTES} to 500 bytes long."
            )

    @property
    def width(self) -> int:
        return (self.depth + 1 + _HASHED_BYTES) // 2

    @property
    def margin(self) -> int:
        """Maximum number of bytes a ``depth``-byte substring extends past a trigger it contains."""
        return self.depth - self.width

    def find(self, data: np.ndarray) -> np.ndarray:
        """Return the start position of every trigger."""
        offsets = range(0, len(data) - self.width + 1, _CACHED_BYTES)
        positions = (
            i + self._find(data[i : i + _CACHED_BYTES + self.width - 1])
            for i in offsets
        )
        return np.concatenate([np.zeros(0, np.int64), *positions])

    def _find(self, data: np.ndarray) -> np.ndarray:
        windows = np.ndarray(len(data) - _HASHED_BYTES + 1, "<u4", data, strides=(1,))
        hashes = windows * _HASH_FACTOR
        hashes_per_window = self.width - _HASHED_BYTES + 1
        min_hashes, span = hashes, 1
        while span < hashes_per_window:
            step = min(span, hashes_per_window - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        first = hashes[: len(min_hashes)]
        last = hashes[hashes_per_window - 1 :]
        return np.flatnonzero((min_hashes == first) | (min_hashes == last))


def rank_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the zero-based dense rank of each string in lexicographic order.

    Strings are deduplicated and sorted by their first eight bytes. Only ties are compared in full.
    """
    row_bytes = 8 * (int(lengths.max(initial=0)) // 8 + 2)
    rows = gather_substrings(np.pad(data, (0, row_bytes)), starts, row_bytes)
    rows *= np.tri(row_bytes, row_bytes, -1, np.uint8).take(lengths, axis=0)
    # Store the length last so that a string sorts before the same string with trailing zero bytes.
    rows.view(">u8")[:, -1] = lengths
    codes, unique_idx = factorize_rows(rows)
    prefixes = rows.view(">u8")[unique_idx, 0].astype(np.uint64)
    order = np.argsort(prefixes)
    is_new_prefix = is_run_start(prefixes[order])
    tied = np.flatnonzero(~(is_new_prefix & np.roll(is_new_prefix, -1)))
    tied_strings = (
        rows.take(unique_idx[order[tied]], axis=0).view(f"S{row_bytes}").ravel()
    )
    order[tied] = order[tied][np.argsort(tied_strings, kind="stable")]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    return ranks[codes]


def rank_parse_suffixes(parse: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of a parse by prefix doubling.

    For each phrase, ``parse`` holds its rank and ``n_remaining`` holds the number of phrases that
    follow it in the same text.
    """
    ranks, span = parse, 1
    while span <= n_remaining.max(initial=0):
        next_ranks = np.where(n_remaining >= span, np.roll(ranks, -span) + 1, 0)
        ranks = np.unique(ranks * (len(parse) + 1) + next_ranks, return_inverse=True)[1]
        span *= 2
    return ranks


def sort_suffixes(
    triggers: TriggerRule,
    excerpts: np.ndarray,
    lead_bytes: np.ndarray,
    tail_bytes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the suffixes that start in each excerpt's first phrase into corpus suffix array order.

    Each row of ``excerpts`` is centered on a trigger, preceded by ``lead_bytes`` bytes of the
    phrase it closes and followed by ``tail_bytes`` bytes.

    Returns three arrays over the sorted suffixes of at least ``depth`` bytes: the excerpt index,
    the number of bytes the suffix starts before the trigger, and whether its first ``depth`` bytes
    differ from those of the previous suffix.
    """
    width, margin = triggers.width, triggers.margin
    n_excerpts, row_bytes = excerpts.shape
    data = np.ascontiguousarray(excerpts).reshape(-1)
    centers = np.arange(n_excerpts) * row_bytes + margin

    # Build the parse from each center trigger onward as dictionary ranks, then rank its suffixes.
    starts = triggers.find(data)
    rows = starts // row_bytes
    center_offsets = starts % row_bytes - margin
    in_bounds = (center_offsets >= 0) & (center_offsets <= tail_bytes[rows])
    starts, rows = starts[in_bounds], rows[in_bounds]
    phrase_counts = np.bincount(rows, minlength=n_excerpts)
    n_remaining = np.cumsum(phrase_counts)[rows] - np.arange(len(rows)) - 1
    next_starts = np.where(
        n_remaining > 0, np.roll(starts, -1), (centers + tail_bytes)[rows]
    )
    parse = rank_strings(data, starts, next_starts + width - starts)
    parse_ranks = rank_parse_suffixes(parse, n_remaining)[is_run_start(rows)]

    # Build the dictionary of phrases that end with a center trigger, then rank its suffixes.
    phrase_ranks = rank_strings(data, centers - lead_bytes, lead_bytes + width)
    _, dictionary, entry_idx = np.unique(
        phrase_ranks, return_index=True, return_inverse=True
    )
    phrases, lookback = expand_counts(lead_bytes[dictionary] + 1)
    dictionary_ranks = rank_strings(
        data, centers[dictionary][phrases] - lookback, lookback + width
    )
    shortest_suffixes = np.flatnonzero(lookback == 0)

    # Sort the text suffixes by dictionary rank, breaking ties by parse rank.
    rows, lookback = expand_counts(lead_bytes + tail_bytes - margin + 1)
    lookback += margin - tail_bytes[rows]
    prefix_ranks = dictionary_ranks[shortest_suffixes[entry_idx][rows] + lookback]
    order = np.argsort(prefix_ranks * len(parse) + parse_ranks[rows])
    rows, lookback = rows[order], lookback[order]

    differs_from_prev = is_run_start(prefix_ranks[order])
    tied = np.flatnonzero(~differs_from_prev)
    tail_data = np.ascontiguousarray(excerpts[:, margin + width :])
    mismatches = np.ones((len(tied), margin + 1), bool)
    mismatches[:, :-1] = tail_data.take(rows[tied], 0) != tail_data.take(
        rows[tied - 1], 0
    )
    differs_from_prev[tied] = mismatches.argmax(axis=1) < margin - lookback[tied]
    return rows, lookback, differs_from_prev
