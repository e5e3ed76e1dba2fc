"""Dominant colors by median cut (Heckbert, "Color Image Quantization for Frame Buffer Display", 1982).

Pixels are counted in histogram bins of 8 x 8 x 8 values, all initially in one box. The most populated
box with more than one bin is split at the median of its widest axis until there are enough boxes. Ties
go to the lowest index, so a palette is a deterministic function of the pixels. Each split is vectorized
across all images in a batch.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from shelflens.functions.arrays import group_values, to_list_array

MIN_ALPHA = 128
_LEVELS = 32
_PIXELS_PER_CHUNK = 2**14


def palettes(
    images: Sequence[np.ndarray], color_count: int, pixel_step: int
) -> pa.ListArray:
    """Extract up to ``color_count`` ``[r, g, b]`` colors per image, most frequent first."""
    histograms = [_build_histogram(image, pixel_step) for image in images]
    image_ids = np.repeat(
        np.arange(len(images)), [histogram.shape[1] for histogram in histograms]
    )
    bin_codes, counts, *channel_sums = np.concatenate(histograms, axis=1)
    coordinates = np.stack(np.unravel_index(bin_codes, (_LEVELS,) * 3), axis=1)

    shape = (len(images), color_count)
    box_ids = np.zeros(len(bin_codes), np.int64)
    for new_box_id in range(1, color_count):
        box_ids[
            _bins_above_next_split(image_ids, box_ids, coordinates, counts, shape)
        ] = new_box_id

    box_counts = _weighted_bincount_2d(image_ids, box_ids, counts, shape)
    box_sums = np.stack(
        [
            _weighted_bincount_2d(image_ids, box_ids, channel, shape)
            for channel in channel_sums
        ],
        axis=2,
    )
    order = np.argsort(-box_counts, axis=1, kind="stable")
    box_counts = np.take_along_axis(box_counts, order, 1)
    box_sums = np.take_along_axis(box_sums, order[:, :, None], 1)
    non_empty = box_counts > 0
    colors = box_sums[non_empty] // box_counts[non_empty][:, None]
    return group_values(to_list_array(colors.astype(np.int32)), non_empty.sum(axis=1))


def _build_histogram(image: np.ndarray, pixel_step: int) -> np.ndarray:
    """Return one column per non-empty bin, with rows for the bin code, pixel count and three channel sums.

    Pixels are read as ``0xAABBGGRR`` in chunks that fit in the CPU cache. The bin code holds the five
    high bits of each channel, so only the three low bits are accumulated, with two sums packed per int64.
    """
    pixels = np.ascontiguousarray(image).view("<u4").ravel()[::pixel_step]
    count_and_red, green_and_blue = np.zeros((2, _LEVELS**3), np.int64)
    for start in range(0, len(pixels), _PIXELS_PER_CHUNK):
        chunk = pixels[start : start + _PIXELS_PER_CHUNK]
        chunk = chunk[chunk >= MIN_ALPHA << 24]
        bin_codes = (
            (chunk & 0xF8) << 7 | (chunk & 0xF800) >> 6 | (chunk & 0xF80000) >> 19
        ).astype(np.intp)
        np.add.at(count_and_red, bin_codes, (chunk & 7).astype(np.int64) | 1 << 32)
        np.add.at(
            green_and_blue,
            bin_codes,
            (chunk & 0x700).astype(np.int64) << 24 | chunk >> 16 & 7,
        )
    bin_codes = np.flatnonzero(count_and_red != 0)
    counts, *low_bit_sums = *np.divmod(count_and_red[bin_codes], 1 << 32), *np.divmod(
        green_and_blue[bin_codes], 1 << 32
    )
    return np.vstack(
        [
            bin_codes,
            counts,
            8 * counts * np.unravel_index(bin_codes, (_LEVELS,) * 3) + low_bit_sums,
        ]
    )


def _bins_above_next_split(
    image_ids: np.ndarray,
    box_ids: np.ndarray,
    coordinates: np.ndarray,
    counts: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Return the indices of the bins that move to the new box in each image's next split."""
    splittable_counts = _weighted_bincount_2d(image_ids, box_ids, counts, shape) * (
        _weighted_bincount_2d(image_ids, box_ids, None, shape) > 1
    )
    box_to_split = np.where(
        splittable_counts.any(axis=1), splittable_counts.argmax(axis=1), -1
    )
    bins = np.flatnonzero(box_ids == box_to_split[image_ids])
    image_ids, coordinates, counts = image_ids[bins], coordinates[bins], counts[bins]

    marginals = np.stack(
        [
            _weighted_bincount_2d(image_ids, levels, counts, (shape[0], _LEVELS))
            for levels in coordinates.T
        ],
        axis=1,
    )
    min_levels = (marginals > 0).argmax(axis=2)
    max_levels = _LEVELS - 1 - (marginals[:, :, ::-1] > 0).argmax(axis=2)
    split_axes = (max_levels - min_levels).argmax(axis=1)
    image_range = np.arange(shape[0])
    cumulative = marginals[image_range, split_axes].cumsum(axis=1)
    split_levels = np.minimum(
        (2 * cumulative >= cumulative[:, -1:]).argmax(axis=1),
        max_levels[image_range, split_axes] - 1,
    )
    return bins[
        coordinates[np.arange(len(bins)), split_axes[image_ids]]
        > split_levels[image_ids]
    ]


def _weighted_bincount_2d(
    rows: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray | None,
    shape: tuple[int, int],
) -> np.ndarray:
    return (
        np.bincount(rows * shape[1] + columns, weights, shape[0] * shape[1])
        .reshape(shape)
        .astype(np.int64)
    )
