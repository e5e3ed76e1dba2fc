"""Tests for decoding raw HTTP response bodies. All pages, including the corrupted ones, are synthetic."""

import gzip
import zlib

import pyarrow as pa
import pytest

from shelflens.llm.warc import HeaderFields
from shelflens.llm.web_pages import decode_chunked, parse_page
from tests.llm.support import prose

TEXT = prose(0, 20_000)
BODY = TEXT.encode()


def extract_text(body: bytes, encoding: str) -> str:
    return parse_page(
        HeaderFields([("Content-Type", "text/plain"), ("Content-Encoding", encoding)]),
        body,
    ).text


@pytest.mark.parametrize(
    "encoding, pack",
    [
        ("", bytes),
        ("gzip", lambda body: gzip.compress(body[:100]) + gzip.compress(body[100:])),
        ("x-gzip", lambda body: gzip.compress(body) + b"\r\n"),
        ("deflate", lambda body: zlib.compress(body, wbits=-zlib.MAX_WBITS)),
        ("br", lambda body: pa.compress(body, "brotli", asbytes=True)),
        ("zstd", lambda body: pa.compress(body, "zstd", asbytes=True)),
        (
            "Deflate, BR",
            lambda body: pa.compress(zlib.compress(body), "brotli", asbytes=True),
        ),
    ],
)
def test_extracts_full_text_from_compressed_body(encoding, pack):
    assert extract_text(pack(BODY), encoding) == TEXT
    assert extract_text(b"", encoding) == ""


def test_extracts_partial_text_from_truncated_gzip_body():
    text = extract_text(gzip.compress(BODY)[:-1000], "gzip")
    assert TEXT.startswith(text) and len(text) > 0.9 * len(TEXT)


@pytest.mark.parametrize("encoding", ["gzip", "br", "zstd", "compress"])
def test_raises_when_body_cannot_be_decompressed(encoding):
    with pytest.raises(ValueError, match=f"cannot unpack the body as {encoding}"):
        extract_text(b"\xff" * 20, encoding)


@pytest.mark.parametrize(
    "body", [b"Dear reader,\nhello", b"2026 in review\r\nhello", b"<p>hello</p>\n", b""]
)
def test_decode_chunked_leaves_unchunked_body_unchanged(body):
    assert decode_chunked(body) == body


def test_decode_chunked_accepts_padding_extensions_and_bare_line_feeds():
    assert (
        decode_chunked(
            b"2 \r\nab\r\nA;name=value\r\n0123456789\r\n1\nc\n0\r\nTrailer: 1\r\n\r\n"
        )
        == b"ab0123456789c"
    )
