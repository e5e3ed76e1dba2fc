"""Format detection and decoding for images stored in a binary column.

Spark's ``image`` data source only reads files, and lists all of them up front. Downloaded bytes are
never written to files, so the same JDK codecs are called through a small Java UDF instead.
"""

from __future__ import annotations

import weakref

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelflens.runtime import create_java_object

IMAGE_TYPE = "struct<height: int, width: int, rgba: binary>"
MAX_PIXELS_CONFIG_KEY = "spark.shelflens.maxPixels"

# Magic bytes of each file format, in hex.
SIGNATURES = {"jpeg": "FFD8FF", "png": "89504E47", "gif": "47494638", "bmp": "424D"}

_DECODER_UDF_NAME = "shelflens_decode_picture"
_MAX_PIXELS_PER_VALUE = (2**31 - 2**20) // 4
_sessions_with_decoder: weakref.WeakSet = weakref.WeakSet()


def detect_image_format(content_col: str = "content") -> Column:
    """Detect ``jpeg``, ``png``, ``gif`` or ``bmp`` from the magic bytes; null for anything else."""
    when_clauses = " ".join(
        f"WHEN substring({content_col}, 1, {len(signature) // 2}) = X'{signature}' THEN '{name}'"
        for name, signature in SIGNATURES.items()
    )
    return F.expr(f"CASE {when_clauses} END")


def decode_image(spark: SparkSession, content_col: str = "content") -> Column:
    """Decode an image to :data:`IMAGE_TYPE`, row-major from the top left; null if truncated or unsupported.

    Oversized images are never skipped. The job fails if the pixel data exceeds Spark's 2 GB limit for
    a single value, or the optional limit set by :data:`MAX_PIXELS_CONFIG_KEY`.
    """
    if spark not in _sessions_with_decoder:
        return_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(IMAGE_TYPE)
        decoder = create_java_object(spark, __package__, "PictureDecoder")
        spark._jsparkSession.udf().register(_DECODER_UDF_NAME, decoder, return_type)
        _sessions_with_decoder.add(spark)
    max_pixels = min(
        int(spark.conf.get(MAX_PIXELS_CONFIG_KEY, str(_MAX_PIXELS_PER_VALUE))),
        _MAX_PIXELS_PER_VALUE,
    )
    return F.call_function(
        _DECODER_UDF_NAME,
        F.col(content_col),
        detect_image_format(content_col),
        F.lit(max_pixels),
    )


def to_pixel_arrays(images: pa.StructArray) -> list[np.ndarray]:
    """Return a zero-copy ``height x width x 4`` view of each non-null image in an Arrow column."""
    heights, widths, pixels = images.flatten()
    return [
        np.frombuffer(rgba.as_buffer(), np.uint8).reshape(height, width, 4)
        for height, width, rgba in zip(heights.to_pylist(), widths.to_pylist(), pixels)
        if height is not None
    ]


def sample_grid(picture: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize the RGB channels to ``height x width`` by nearest-neighbor sampling at the grid cell centers."""
    rows = np.arange(1, 2 * height, 2) * picture.shape[0] // (2 * height)
    columns = np.arange(1, 2 * width, 2) * picture.shape[1] // (2 * width)
    return picture.take(rows, axis=0).take(columns, axis=1)[:, :, :3]


def resize_bilinear(picture: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize the RGB channels to ``height x width`` by bilinear interpolation at the grid cell centers."""
    resized = picture[:, :, :3]
    for size in (height, width):
        max_index = len(resized) - 1
        centers = np.clip(
            (np.arange(size) + 0.5) * len(resized) / size - 0.5, 0, max_index
        )
        lower = centers.astype(int)
        weight = (centers - lower).astype(np.float32)[:, None, None]
        resized = (
            resized[lower] * (1 - weight)
            + resized[np.minimum(lower + 1, max_index)] * weight
        ).swapaxes(0, 1)
    return resized
