"""Minimal PNG, BMP, GIF and JPEG support for encoding known pixels and decoding the sample images without the JDK."""

from __future__ import annotations

import struct
import zlib

import numpy as np

_PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def png(samples, color_type: int = 2, depth: int = 8, **chunks: bytes) -> bytes:
    """Encode ``samples``, an array of shape ``height x width [x channels]``, as a PNG."""
    samples = np.asarray(samples)
    height, width = samples.shape[:2]
    if depth == 1:
        scanlines = np.packbits(samples.astype(np.uint8), axis=1)
    else:
        scanlines = samples.astype(">u2" if depth == 16 else np.uint8).reshape(
            height, -1
        )
    chunks = {
        "IHDR": struct.pack(">IIBBBBB", width, height, depth, color_type, 0, 0, 0),
        **chunks,
        "IDAT": zlib.compress(
            b"".join(b"\0" + scanline.tobytes() for scanline in scanlines)
        ),
        "IEND": b"",
    }
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(data))
        + name.encode()
        + data
        + struct.pack(">I", zlib.crc32(name.encode() + data))
        for name, data in chunks.items()
    )


def bmp(rgb) -> bytes:
    rgb = np.asarray(rgb, np.uint8)
    height, width, _ = rgb.shape
    data = b"".join(
        row[:, ::-1].tobytes() + b"\0" * (-3 * width % 4) for row in rgb[::-1]
    )
    header = struct.pack(
        "<IIIIiiHHIIiiII",
        54 + len(data),
        0,
        54,
        40,
        width,
        height,
        1,
        24,
        0,
        len(data),
        0,
        0,
        0,
        0,
    )
    return b"BM" + header + data


def convert_image(spark, content: bytes, format_name: str) -> bytes:
    """Re-encode an image with the JDK's encoder for ``format_name``, such as ``jpeg`` or ``gif``."""
    jvm = spark._jvm
    output = jvm.java.io.ByteArrayOutputStream()
    image = jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(content))
    assert jvm.javax.imageio.ImageIO.write(image, format_name, output)
    return bytes(output.toByteArray())


def decode(content: bytes | None) -> np.ndarray | None:
    """Decode an image to a ``height x width x 4`` RGBA array, or return None if it cannot be decoded.

    Supports only the format variants used in the sample tables.
    """
    for signature, decoder in {
        b"\xff\xd8\xff": _decode_jpeg,
        b"\x89PNG": _decode_png,
        b"GIF8": _decode_gif,
        b"BM": _decode_bmp,
    }.items():
        if content and content.startswith(signature):
            try:
                samples = decoder(content)
            except (struct.error, zlib.error, IndexError, KeyError, ValueError):
                return None
            rgb = (
                samples[:, :, :3] if samples.shape[2] > 2 else samples[:, :, [0, 0, 0]]
            )
            alpha = (
                samples[:, :, -1]
                if samples.shape[2] in (2, 4)
                else np.full(samples.shape[:2], 255)
            )
            return np.dstack([rgb, alpha]).astype(np.uint8)
    return None


def _decode_bmp(content: bytes) -> np.ndarray:
    data_offset, _, width, height = struct.unpack_from("<IIii", content, 10)
    scanlines = np.frombuffer(
        content, np.uint8, height * (-(-3 * width // 4) * 4), data_offset
    ).reshape(height, -1)
    return scanlines[::-1, : 3 * width].reshape(height, width, 3)[:, :, ::-1]


def _decode_png(content: bytes) -> np.ndarray:
    chunks, pos = {}, 8
    while b"IEND" not in chunks:
        size, chunk_type = struct.unpack_from(">I4s", content, pos)
        chunks[chunk_type] = (
            chunks.get(chunk_type, b"") + content[pos + 8 : pos + 8 + size]
        )
        pos += size + 12
    width, height, _, color_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    n_channels = _PNG_CHANNELS[color_type]
    scanlines = [[0] * (n_channels * (width + 1))]
    for filter_type, *deltas in (
        np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8)
        .reshape(height, -1)
        .tolist()
    ):
        scanline = [0] * n_channels
        for pos, delta in enumerate(deltas):
            left, up, upper_left = (
                scanline[pos],
                scanlines[-1][pos + n_channels],
                scanlines[-1][pos],
            )
            paeth = min(
                left,
                up,
                upper_left,
                key=lambda value: abs(left + up - upper_left - value),
            )
            scanline.append(
                (delta + (0, left, up, (left + up) // 2, paeth)[filter_type]) % 256
            )
        scanlines.append(scanline)
    samples = np.array(scanlines)[1:, n_channels:].reshape(height, width, n_channels)
    if color_type == 3:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[samples[:, :, 0]]
    return samples


def _decode_gif(content: bytes) -> np.ndarray:
    n_colors = 2 << (content[10] & 7)
    color_table = np.c_[
        np.frombuffer(content, np.uint8, 3 * n_colors, 13).reshape(-1, 3),
        np.full(n_colors, 255),
    ]
    pos = 13 + 3 * n_colors
    if content[pos : pos + 2] == b"\x21\xf9":
        color_table[content[pos + 6], 3] = 0 if content[pos + 3] & 1 else 255
        pos += 8
    width, height, _, min_code_size = struct.unpack_from("<HHBB", content, pos + 5)
    data, pos = b"", pos + 11
    while content[pos]:
        data = data + content[pos + 1 : pos + 1 + content[pos]]
        pos = pos + 1 + content[pos]
    bits = int.from_bytes(data, "little")
    clear_code = 1 << min_code_size
    indices = []
    code_table = [[code] for code in range(clear_code + 2)]
    prev_entry = None
    while len(indices) < width * height:
        bits, code = divmod(bits, 1 << min(len(code_table).bit_length(), 12))
        if code == clear_code:
            code_table = code_table[: clear_code + 2]
            prev_entry = None
            continue
        entry = (
            code_table[code] if code < len(code_table) else prev_entry + prev_entry[:1]
        )
        if prev_entry:
            code_table.append(prev_entry + entry[:1])
        indices += entry
        prev_entry = entry
    return color_table[np.reshape(indices, (height, width))]


def _decode_jpeg(content: bytes) -> np.ndarray:
    """Decode a baseline JPEG with one quantization table, one pair of Huffman tables and no subsampling."""
    segments, pos = {}, 2
    while 0xDA not in segments:
        marker, size = struct.unpack_from(">xBH", content, pos)
        segments.setdefault(marker, []).append(content[pos + 4 : pos + 2 + size])
        pos += size + 2
    height, width, n_planes = struct.unpack_from(">xHHB", segments[0xC0][0])
    dc_codes, ac_codes = map(_parse_huffman_codes, segments[0xC4])
    bits = iter(
        "".join(f"{byte:08b}" for byte in content[pos:].replace(b"\xff\0", b"\xff"))
    )

    def read_coefficient(codes: dict[str, int]) -> tuple[int, int]:
        codeword = next(bits)
        while codeword not in codes:
            codeword += next(bits)
        size = codes[codeword] & 15
        value = int("0" + "".join(next(bits) for _ in range(size)), 2)
        return codes[codeword], (
            value if 2 * value >= 1 << size else value + 1 - (1 << size)
        )

    zigzag = sorted(
        np.ndindex(8, 8), key=lambda index: (sum(index), index[1 - sum(index) % 2])
    )
    dct_basis = (
        np.cos(np.outer(np.arange(8), np.arange(0.5, 8)) * np.pi / 8)
        / np.sqrt([8] + [4] * 7)[:, None]
    )
    planes = np.zeros((n_planes, height + 7, width + 7))
    dc_values = [0] * n_planes
    for row, column, plane in np.ndindex((height + 7) // 8, (width + 7) // 8, n_planes):
        dc_values[plane] += read_coefficient(dc_codes)[1]
        coefficients = [dc_values[plane]]
        while len(coefficients) < 64 and (entry := read_coefficient(ac_codes))[0]:
            coefficients += [0] * (entry[0] >> 4) + [entry[1]]
        block = np.zeros((8, 8))
        for index, value, scale in zip(zigzag, coefficients, segments[0xDB][0][1:]):
            block[index] = value * scale
        planes[plane, 8 * row : 8 * row + 8, 8 * column : 8 * column + 8] = (
            dct_basis.T @ block @ dct_basis
        )
    samples = np.clip(np.rint(planes[:, :height, :width]), -128, 127).transpose(1, 2, 0)
    if n_planes == 3:
        samples = (
            samples
            @ np.array([[1, 0, 1.402], [1, -0.344136, -0.714136], [1, 1.772, 0]]).T
        )
    return np.clip(np.floor(samples + 128.5), 0, 255)


def _parse_huffman_codes(segment: bytes) -> dict[str, int]:
    codes, code, symbols = {}, 0, iter(segment[17:])
    for code_length, count in enumerate(segment[1:17], start=1):
        codes |= {
            f"{code + offset:0{code_length}b}": next(symbols) for offset in range(count)
        }
        code = (code + count) * 2
    return codes
