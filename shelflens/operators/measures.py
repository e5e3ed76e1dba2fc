"""Decode a column of images once and compute any number of measures from the pixels.

Decoding runs in the JVM and the measures run in one Arrow pass within the same task, so pixels are
never shuffled or stored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from shelflens.functions.arrays import (
    top_k_indices,
    group_values,
    slice_batches,
    to_list_array,
)
from shelflens.functions.palette import palettes
from shelflens.functions.pictures import decode_image, to_pixel_arrays
from shelflens.runtime import map_batches

IMAGES_PER_CALL = 256

_RANKED_CLASS_TYPE = pa.struct([("class_id", pa.int32()), ("score", pa.float64())])


class Measure(Protocol):
    @property
    def fields(self) -> dict[str, pa.DataType]:
        """The names and types of the columns that the measure adds."""

    def __call__(self, images: Sequence[np.ndarray]) -> list[pa.Array]:
        """Return one array per field, with one value per ``height x width x 4`` image."""


@dataclass(frozen=True)
class Palette:
    """Extracts a ``palette`` of up to ``color_count`` dominant colors, sampling every ``pixel_step``-th pixel."""

    color_count: int = 6
    pixel_step: int = 1
    fields = {"palette": pa.list_(pa.list_(pa.int32()))}

    def __post_init__(self) -> None:
        if self.color_count < 1 or self.pixel_step < 1:
            raise ValueError("color_count and pixel_step must be at least 1")

    def __call__(self, images: Sequence[np.ndarray]) -> list[pa.Array]:
        return [palettes(images, self.color_count, self.pixel_step)]


@dataclass(frozen=True)
class Inference:
    """Runs one forward pass of a broadcast model and returns the requested ``outputs``, prefixed with ``prefix``.

    ``features`` is the penultimate layer and ``scores`` has one score per class. ``best`` lists
    the ``top_k`` classes by descending score, with ties broken by descending class id.
    """

    model: Broadcast
    outputs: Sequence[str]
    top_k: int = 1
    prefix: str = ""

    def __post_init__(self) -> None:
        if self.top_k < 1:
            raise ValueError(f"k must be at least 1, not {self.top_k}")

    @property
    def fields(self) -> dict[str, pa.DataType]:
        element_types = {
            "features": pa.float32(),
            "scores": pa.float64(),
            "best": _RANKED_CLASS_TYPE,
        }
        return {
            self.prefix + output: pa.list_(element_types[output])
            for output in self.outputs
        }

    def __call__(self, images: Sequence[np.ndarray]) -> list[pa.Array]:
        features, scores = self.model.value.predict(images)
        scores = np.asarray(scores, np.float64)
        builders = {
            "features": lambda: to_list_array(np.asarray(features, np.float32)),
            "scores": lambda: to_list_array(scores),
            "best": lambda: top_k_classes(scores, self.top_k),
        }
        return [builders[output]() for output in self.outputs]


class PixelSummary:
    """Computes the size, channel sums and one off-center pixel of an image, to verify that it decoded correctly."""

    fields = {
        "width": pa.int32(),
        "height": pa.int32(),
        **{f"sum_{channel}": pa.int64() for channel in ("r", "g", "b", "alpha")},
        "probe": pa.list_(pa.int32()),
    }

    def __call__(self, images: Sequence[np.ndarray]) -> list[pa.Array]:
        heights, widths, _ = np.array([image.shape for image in images], np.int32).T
        channel_sums = np.array(
            [image.sum(axis=0, dtype=np.int64).sum(axis=0) for image in images]
        )
        probes = [
            image[height // 3, width // 4, :3]
            for image, height, width in zip(images, heights, widths)
        ]
        return [
            *map(pa.array, (widths, heights, *channel_sums.T)),
            to_list_array(np.array(probes, np.int32)),
        ]


def top_k_classes(scores: np.ndarray, k: int) -> pa.ListArray:
    """Return the top ``k`` ``(class_id, score)`` pairs per row of ``scores``, breaking ties by descending class id."""
    class_ids = scores.shape[1] - 1 - top_k_indices(scores[:, ::-1], k)
    columns = [
        class_ids.ravel().astype(np.int32),
        np.take_along_axis(scores, class_ids, axis=1).ravel(),
    ]
    ranked_classes = pa.StructArray.from_arrays(
        columns, fields=list(_RANKED_CLASS_TYPE)
    )
    return group_values(ranked_classes, np.full(len(scores), class_ids.shape[1]))


def measure_images(files_df: DataFrame, *measures: Measure) -> DataFrame:
    """Replace ``content`` with ``decoded`` and the measures' fields, which are null if no image was decoded.

    All rows and other columns are preserved. ``files_df`` may be a streaming DataFrame.
    """
    passthrough_fields = [field for field in files_df.schema if field.name != "content"]
    measure_schema = pa.schema(
        [field for measure in measures for field in measure.fields.items()]
    )
    schema = StructType(
        [
            *passthrough_fields,
            *from_arrow_schema(
                measure_schema.insert(0, pa.field("decoded", pa.bool_()))
            ),
        ]
    )

    def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, IMAGES_PER_CALL):
            *passthrough_columns, images = batch.columns
            measure_columns = _measure_column(images, measures, measure_schema)
            yield pa.record_batch(
                [*passthrough_columns, images.is_valid(), *measure_columns],
                names=schema.names,
            )

    decoded_df = files_df.select(
        *(field.name for field in passthrough_fields),
        decode_image(files_df.sparkSession).alias("picture"),
    )
    return map_batches(decoded_df, measure_batches, schema)


def _measure_column(
    column: pa.StructArray, measures: Sequence[Measure], schema: pa.Schema
) -> list[pa.Array]:
    images = to_pixel_arrays(column)
    if not images:
        return [pa.nulls(len(column), field.type) for field in schema]
    is_valid = column.is_valid().to_numpy(zero_copy_only=False)
    indices = pa.array(is_valid.cumsum() - 1, mask=~is_valid)
    return [values.take(indices) for measure in measures for values in measure(images)]
