"""Tests for image decoding and palette extraction on synthetic images, some of them deliberately corrupted."""

import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from shelflens.functions.palette import palettes
from shelflens.functions.pictures import (
    MAX_PIXELS_CONFIG_KEY,
    decode_image,
    detect_image_format,
    resize_bilinear,
    sample_grid,
)
from shelflens.operators.measures import Palette
from tests.support import formats
from tests.support.plain import median_cut

RNG = np.random.default_rng(0)
RGBA = RNG.integers(0, 256, (5, 7, 4))
RGB = RGBA[:, :, :3]
GRAY = RGBA[:, :, 0]
ALPHA = RGBA[:, :, 3]
OPAQUE = np.full_like(GRAY, 255)


def decode(spark, contents) -> list[np.ndarray | None]:
    files_df = spark.createDataFrame(
        [(content,) for content in contents], "content binary"
    )
    return [
        image
        and np.frombuffer(image.rgba, np.uint8).reshape(image.height, image.width, 4)
        for (image,) in files_df.select(decode_image(spark)).collect()
    ]


def test_lossless_formats_decode_to_exact_pixels(spark):
    lut, indices = RGBA[0].astype(np.uint8), GRAY % 7
    cases = {
        "rgb": (formats.png(RGB), [RGB, OPAQUE]),
        "rgba": (formats.png(RGBA, 6), [RGBA]),
        "gray": (formats.png(GRAY, 0), [GRAY, GRAY, GRAY, OPAQUE]),
        "gray with alpha": (
            formats.png(np.dstack([GRAY, ALPHA]), 4),
            [GRAY, GRAY, GRAY, ALPHA],
        ),
        "one bit": (formats.png(GRAY % 2, 0, depth=1), [GRAY % 2 * 255] * 3 + [OPAQUE]),
        "sixteen bits": (formats.png(RGBA * 257, 6, depth=16), [RGBA]),
        "indexed": (
            formats.png(
                indices, 3, PLTE=lut[:, :3].tobytes(), tRNS=lut[:, 3].tobytes()
            ),
            [lut[indices]],
        ),
        "gamma is ignored": (
            formats.png(RGB, gAMA=struct.pack(">I", 100_000)),
            [RGB, OPAQUE],
        ),
        "bytes after the end": (formats.png(RGB) + b"\n\n", [RGB, OPAQUE]),
        "bmp": (formats.bmp(RGB), [RGB, OPAQUE]),
        "gif": (formats.convert_image(spark, formats.png(RGB), "gif"), [RGB, OPAQUE]),
    }
    images = decode(spark, [content for content, _ in cases.values()])
    for (name, (_, channels)), image in zip(cases.items(), images):
        assert np.array_equal(image, np.dstack(channels)), name


def test_subsampled_jpeg_is_close_to_source(spark):
    gradient = np.dstack([*np.indices((40, 50)) * 3, np.full((40, 50), 90)])
    (image,) = decode(
        spark, [formats.convert_image(spark, formats.png(gradient), "jpeg")]
    )
    assert np.abs(image[:, :, :3] - gradient).mean() < 3


@pytest.mark.parametrize("name", ["png", "bmp", "gif", "jpeg"])
def test_file_truncated_at_any_offset_is_undecodable(spark, name):
    content = formats.convert_image(spark, formats.png(RGB), name)
    images = decode(spark, [content[:size] for size in range(len(content) + 1)])
    assert [size for size, image in enumerate(images) if image is not None] == [
        len(content)
    ]


def test_unsupported_content_and_invalid_dimensions_are_undecodable(spark):
    oversized_bmp = bytearray(formats.bmp(RGB))
    struct.pack_into("<ii", oversized_bmp, 18, 60_000, 60_000)
    tiff = formats.convert_image(spark, formats.png(RGB), "tiff")
    assert (
        decode(
            spark,
            [None, b"", b"<svg/>", b"BMW dealers", b"GIF8", bytes(oversized_bmp), tiff],
        )
        == [None] * 7
    )


def test_corrupt_bytes_do_not_fail_task(spark):
    corrupt_files = []
    for format_name in ("png", "bmp", "gif", "jpeg"):
        original = np.frombuffer(
            formats.convert_image(spark, formats.png(RGB), format_name), np.uint8
        )
        for offset in range(min(len(original), 250)):
            corrupt_files.append(
                np.where(
                    np.arange(len(original)) == offset, original ^ 0xA5, original
                ).tobytes()
            )
    assert len(decode(spark, corrupt_files)) == len(corrupt_files)


def test_detects_format_from_magic_bytes(spark):
    expected = {
        b"\xff\xd8\xff": "jpeg",
        b"\x89PNG!": "png",
        b"GIF87a": "gif",
        b"BM": "bmp",
        b"B": None,
        b"": None,
    }
    files_df = spark.createDataFrame(
        [(content,) for content in expected], "content binary"
    )
    assert [
        name for (name,) in files_df.select(detect_image_format()).collect()
    ] == list(expected.values())


@pytest.mark.parametrize(
    "pixels, palette",
    [
        ([(200, 100, 50, 255)], [[200, 100, 50]]),
        ([(0, 0, 255, 255)] + [(255, 0, 0, 255)] * 3, [[255, 0, 0], [0, 0, 255]]),
        ([(8, 8, 8, 255), (15, 15, 15, 255)], [[11, 11, 11]]),
        ([(1, 2, 3, 127), (4, 5, 6, 128)], [[4, 5, 6]]),
        ([(1, 2, 3, 0)], []),
    ],
)
def test_known_palettes(pixels, palette):
    assert palettes([np.array([pixels], np.uint8)], 6, 1).to_pylist() == [palette]


IMAGE_STRATEGY = arrays(
    np.uint8,
    st.tuples(st.integers(1, 6), st.integers(1, 6), st.just(4)),
    elements=st.sampled_from([0, 7, 8, 127, 128, 255]) | st.integers(0, 255),
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(IMAGE_STRATEGY, min_size=1, max_size=4),
    st.integers(1, 9),
    st.integers(1, 4),
)
def test_batched_palettes_match_reference(images, color_count, pixel_step):
    expected = [median_cut(image, color_count, pixel_step) for image in images]
    assert palettes(images, color_count, pixel_step).to_pylist() == expected


@pytest.mark.parametrize("pixel_step", [1, 3])
def test_large_image_palette_matches_reference(pixel_step):
    image = RNG.choice([0, 5, 100, 103, 255], (250, 300, 4)).astype(np.uint8)
    assert palettes([image], 6, pixel_step).to_pylist() == [
        median_cut(image, 6, pixel_step)
    ]


@pytest.mark.parametrize("arguments", [(0, 1), (6, 0)])
def test_palette_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Palette(*arguments)


def test_resizing():
    assert np.array_equal(sample_grid(RGBA, 5, 7), RGB) and np.array_equal(
        resize_bilinear(RGBA, 5, 7), RGB
    )
    assert np.allclose(
        resize_bilinear(RGBA[:2, :4], 1, 2)[0],
        [RGB[:2, :2].mean((0, 1)), RGB[:2, 2:4].mean((0, 1))],
    )


def test_decodes_image_over_100_megapixels(spark):
    width, height = 10_001, 10_000
    compressed_rows = zlib.compress(
        b"".join(b"\0" + bytes([y % 251]) * width for y in range(height)), 1
    )
    chunks = [
        b"IHDR" + struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0),
        b"IDAT" + compressed_rows,
        b"IEND",
    ]
    framed = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    files_df = spark.createDataFrame(
        [(b"\x89PNG\r\n\x1a\n" + b"".join(framed),)], "content binary"
    )
    checksum = 0
    for y in range(height):
        checksum = zlib.crc32(bytes([y % 251] * 3 + [255]) * width, checksum)
    assert files_df.select(decode_image(spark).rgba.alias("rgba")).selectExpr(
        "crc32(rgba)"
    ).collect() == [(checksum,)]


def test_exceeding_opt_in_pixel_limit_fails_job(spark, settings):
    settings({MAX_PIXELS_CONFIG_KEY: "34"})
    with pytest.raises(Exception, match="7 x 5 has over 34 pixels"):
        decode(spark, [formats.png(RGB)])
