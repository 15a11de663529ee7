"""Maximum inner product search within a tile of vectors (LEMP; Teflioudi et al., 2015).

Vectors are bucketed by descending norm, and each bucket keeps a sorted index of its unit vectors
per coordinate. To reach a score threshold, a vector must lie within some angle of the anchor, which
gives a feasible range for each coordinate. The ranges for the anchor's largest coordinates are
intersected, and the remaining candidates are scored exactly. The threshold rises across buckets.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from puzzleshelf.llm.arrays import expand_counts, is_run_start, reduce_runs

FOCUS_COORDINATES = 4

# The first buckets are small, to establish a score threshold before many candidates are verified.
_FIRST_BUCKET_ROWS, _MAX_BUCKET_ROWS = 128, 2048
_MIN_LENGTH_RATIO = 0.9
_ANCHOR_BATCH_SIZE = 256
_MAX_CELLS_PER_BATCH = 1 << 20
# Above this fraction of a bucket, one matrix multiplication is faster than gathering candidates.
_WIDE_SHARE = 1 / 16
# Bounds are widened by this margin, which far exceeds floating-point rounding error.
_TOLERANCE = 1e-6
_EXACT_FLOAT_LIMIT = 2.0**52
_LIST_SPACING = 4


class Vectors(NamedTuple):
    """Integer-valued vectors stored as floats. Vectors with equal ``tags`` are never paired."""

    ids: np.ndarray
    tags: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, tags: np.ndarray, values: np.ndarray) -> Self:
        return cls(ids, tags, values, np.linalg.norm(values, axis=1))

    def take(self, rows: np.ndarray | slice) -> Self:
        return type(self)(*(column[rows] for column in self))

    def directions(self) -> np.ndarray:
        return self.values / np.maximum(self.lengths, 1)[:, None]


class ScoreBands(NamedTuple):
    """Inclusive score ranges to search, from ``lows`` to ``highs``. ``anchors`` must be sorted."""

    anchors: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class FocusCoordinates(NamedTuple):
    """Each anchor's largest ``coordinates`` by magnitude, and its ``angles`` to those axes."""

    coordinates: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, anchors: Vectors) -> Self:
        directions = anchors.directions()
        coordinates = np.argsort(-abs(directions), axis=1)[:, :FOCUS_COORDINATES]
        return cls(
            coordinates,
            np.arccos(np.take_along_axis(directions, coordinates, 1).clip(-1, 1)),
        )


class Bucket:
    """Vectors of similar norm, with a sorted index of their unit vectors for each coordinate."""

    def __init__(self, rows: Vectors) -> None:
        by_coordinate = np.ascontiguousarray(rows.directions().T)
        self.rows, self.size = rows, len(rows.ids)
        self.lists = np.argsort(by_coordinate, axis=1).astype(np.int16)
        self.places = np.empty_like(self.lists)
        np.put_along_axis(
            self.places, self.lists, np.arange(self.size, dtype=np.int16), 1
        )
        # Offset and concatenate the sorted lists so that one binary search covers all of them.
        offsets = _LIST_SPACING * np.arange(len(self.lists))[:, None]
        self.sorted_values = (
            np.take_along_axis(by_coordinate, self.lists, 1) + offsets
        ).ravel()

    def feasible_ranges(
        self, anchor_norms: np.ndarray, focus: FocusCoordinates, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index range that may reach the threshold, per anchor and focus coordinate."""
        best_case_norms = np.where(
            thresholds > 0, self.rows.lengths[0], self.rows.lengths[-1]
        )
        max_angles = np.arccos(
            (thresholds / np.maximum(anchor_norms * best_case_norms, 1)).clip(-1, 1)
        )[:, None]
        lower_bounds = np.cos(np.minimum(focus.angles + max_angles, np.pi)) - _TOLERANCE
        upper_bounds = np.cos(np.maximum(focus.angles - max_angles, 0)) + _TOLERANCE
        bounds = (
            np.stack([lower_bounds, upper_bounds]) + _LIST_SPACING * focus.coordinates
        )
        positions = (
            np.searchsorted(self.sorted_values, bounds) - self.size * focus.coordinates
        )
        return tuple(positions.astype(np.int16))

    def _scan(
        self, coordinates: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return anchor and row indices within all ranges: scan the narrowest, probe the rest."""
        narrowest = (ends - starts).argmin(axis=1)
        anchor_idx, offsets = expand_counts((ends - starts).min(axis=1))
        scan_idx = anchor_idx, narrowest[anchor_idx]
        row_idx = self.lists[coordinates[scan_idx], starts[scan_idx] + offsets]
        positions = self.places[coordinates[anchor_idx], row_idx[:, None]]
        in_range = (
            (positions >= starts[anchor_idx]) & (positions < ends[anchor_idx])
        ).all(axis=1)
        return anchor_idx[in_range], row_idx[in_range]

    def _mask(
        self, coordinates: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the same intersection as ``_scan`` as an anchors-by-rows mask, for wide ranges."""
        positions = self.places[coordinates]
        return ((positions >= starts[..., None]) & (positions < ends[..., None])).all(
            axis=1
        )

    def verified(
        self, anchors: Vectors, focus: FocusCoordinates, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield anchor indices, row indices and exact scores, covering all pairs at or above threshold."""
        max_scores = anchors.lengths * self.rows.lengths[0] * (1 + _TOLERANCE)
        ranges = (
            focus.coordinates,
            *self.feasible_ranges(anchors.lengths, focus, thresholds),
        )
        is_wide = (ranges[2] - ranges[1]).min(axis=1) > _WIDE_SHARE * self.size
        is_wide &= max_scores < _EXACT_FLOAT_LIMIT

        narrow_idx = np.flatnonzero((max_scores >= thresholds) & ~is_wide)
        anchor_idx, row_idx = self._scan(*(array[narrow_idx] for array in ranges))
        batch_size = max(_MAX_CELLS_PER_BATCH // len(self.lists), 1)
        for start in range(0, len(row_idx), batch_size):
            pairs = (
                narrow_idx[anchor_idx[start : start + batch_size]],
                row_idx[start : start + batch_size],
            )
            products, fits_int64 = _exact_products(
                anchors.take(pairs[0]), self.rows.take(pairs[1])
            )
            yield pairs[0][fits_int64], pairs[1][fits_int64], products[fits_int64]

        wide_idx = np.flatnonzero((max_scores >= thresholds) & is_wide)
        is_candidate = self._mask(*(array[wide_idx] for array in ranges))
        row_idx = np.flatnonzero(is_candidate.any(axis=0))
        products = anchors.values[wide_idx] @ self.rows.values[row_idx].T
        anchor_idx, match_idx = np.nonzero(
            is_candidate[:, row_idx] & (products >= thresholds[wide_idx, None])
        )
        yield wide_idx[anchor_idx], row_idx[match_idx], products[
            anchor_idx, match_idx
        ].astype(np.int64)


def _exact_products(left: Vectors, right: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact inner product of each pair of rows, and whether it fits in int64."""
    fits_int64 = left.lengths * right.lengths < _EXACT_FLOAT_LIMIT
    products = np.where(
        fits_int64, np.einsum("ij,ij->i", left.values, right.values), 0
    ).astype(np.int64)
    for i in np.flatnonzero(~fits_int64):
        product = sum(int(a) * int(b) for a, b in zip(left.values[i], right.values[i]))
        if -(2**63) <= product < 2**63:
            products[i], fits_int64[i] = product, True
    return products, fits_int64


def build_length_buckets(rows: Vectors) -> list[Bucket]:
    """Bucket vectors by descending norm. A bucket ends when it is full or the norm drops by 10%."""
    rows = rows.take(np.lexsort((rows.ids, -rows.lengths)))
    buckets = []
    start = 0
    while start < len(rows.ids):
        cutoff_idx = np.searchsorted(
            -rows.lengths, -_MIN_LENGTH_RATIO * rows.lengths[start], "right"
        )
        capacity = min(_FIRST_BUCKET_ROWS << len(buckets), _MAX_BUCKET_ROWS)
        end = start + min(max(cutoff_idx - start, _FIRST_BUCKET_ROWS), capacity)
        buckets.append(Bucket(rows.take(slice(start, end))))
        start = end
    return buckets


def _search_buckets(
    buckets: list[Bucket], anchors: Vectors, bands: ScoreBands, k: int
) -> np.ndarray:
    focus = FocusCoordinates.of(anchors)
    band_thresholds = bands.lows.copy()
    best = np.zeros((3, 0), np.int64)
    band_offsets = np.searchsorted(bands.anchors, np.arange(len(anchors.ids) + 1))
    for bucket in buckets:
        anchor_thresholds = np.minimum.reduceat(band_thresholds, band_offsets[:-1])
        if (
            anchors.lengths * bucket.rows.lengths[0] * (1 + _TOLERANCE)
            < anchor_thresholds
        ).all():
            break
        candidates = [best]
        for anchor_idx, row_idx, pair_scores in bucket.verified(
            anchors, focus, anchor_thresholds
        ):
            tags_differ = anchors.tags[anchor_idx] != bucket.rows.tags[row_idx]
            pair_idx, local_band_idx = expand_counts(
                np.diff(band_offsets)[anchor_idx] * tags_differ
            )
            band_idx = band_offsets[anchor_idx[pair_idx]] + local_band_idx
            scores = pair_scores[pair_idx]
            in_band = (scores >= band_thresholds[band_idx]) & (
                scores <= bands.highs[band_idx]
            )
            candidates.append(
                np.stack(
                    [
                        band_idx[in_band],
                        bucket.rows.ids[row_idx[pair_idx[in_band]]],
                        scores[in_band],
                    ]
                )
            )
        band_idx, ids, scores = best = np.hstack(candidates)
        band_idx, ids, scores = best = best[:, np.lexsort((ids, ~scores, band_idx))]
        ranks = np.arange(len(band_idx)) - reduce_runs(
            np.minimum, np.arange(len(band_idx)), is_run_start(band_idx)
        )
        # Keep the threshold inclusive, since a tied score can still win with a smaller id.
        band_thresholds[band_idx[ranks == k - 1]] = scores[ranks == k - 1]
        best = best[:, ranks < k]
    return best


def top_k_per_band(
    rows: Vectors, anchors: Vectors, bands: ScoreBands, k: int
) -> np.ndarray:
    """Return the top ``k`` matches per band as three array rows: band indices, ids and scores.

    Ties go to the smaller id. Every anchor must have at least one band.
    """
    buckets = build_length_buckets(rows)
    results = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(anchors.ids), _ANCHOR_BATCH_SIZE):
        anchor_slice = slice(start, start + _ANCHOR_BATCH_SIZE)
        band_slice = slice(
            *np.searchsorted(bands.anchors, [anchor_slice.start, anchor_slice.stop])
        )
        batch_bands = ScoreBands(
            bands.anchors[band_slice] - start,
            bands.lows[band_slice],
            bands.highs[band_slice],
        )
        results.append(
            _search_buckets(buckets, anchors.take(anchor_slice), batch_bands, k)
        )
        results[-1][0] += band_slice.start
    return np.hstack(results)
