"""Extract the title, text and links from an HTTP response."""

from __future__ import annotations

import codecs
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa

from shelflens.llm.warc import GZIP_MAGIC, HeaderFields

# Every alternative can also match up to the end of the input, so malformed markup is parsed in linear time.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|template|title)(?=[\s/>])[^>]*>? (.*?) (?:</\1\s*>|\Z)
           | (/?[a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*+) >?
           | [!?][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_LINK_PATTERN = re.compile(
    r"""\s(href|src)\s*=\s*(?:"([^"]*)|'([^']*)|(\S+))""", re.IGNORECASE
)
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]+)[ \t]*(?:;[^\n]*|\r)?\n")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# HTML elements that start a new line.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul".split()
)
_HTML_TYPES = ("text/html", "application/xhtml+xml")
# Maps HTTP Content-Encoding values to Arrow codec names.
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}


@dataclass
class Page:
    text: str
    title: str | None = None
    links: list[dict[str, str]] = field(default_factory=list)


def parse_page(headers: HeaderFields, body: bytes) -> Page:
    """Parse a response body, raising ValueError if it is not HTML or plain text, or cannot be decompressed."""
    content_type = headers.get("Content-Type") or "text/html"
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain"):
        raise ValueError(f"no text in {media_type}")
    for encoding in reversed(
        (headers.get("Content-Encoding") or "").lower().replace(",", " ").split()
    ):
        body = _decompress(body, encoding)
    text = _decode(body, content_type)
    return parse_html(text) if media_type in _HTML_TYPES else Page(text)


def parse_html(html: str) -> Page:
    """Extract the visible text (one line per block element), the first title, and all links with their anchor text."""
    leading_text, *parts = _MARKUP_PATTERN.split(html)
    page = Page("")
    lines = [[leading_text]]
    anchor_text = None
    for hidden_tag, hidden_text, tag, attributes, text in zip(
        *(parts[group::5] for group in range(5))
    ):
        if tag:
            tag = tag.lower()
            if tag.lstrip("/") in _BLOCK_TAGS:
                lines.append([])
            elif tag == "/a":
                anchor_text = None
            if attributes and (link := _LINK_PATTERN.search(attributes)):
                page.links.append(
                    {
                        "path": f"{tag.upper()}@/{link[1].lower()}",
                        "url": unescape(link[link.lastindex]),
                    }
                )
                anchor_text = (
                    page.links[-1].setdefault("text", []) if tag == "a" else anchor_text
                )
        elif hidden_tag and hidden_tag.lower() == "title" and page.title is None:
            page.title = _clean_text([hidden_text])
        if text:
            lines[-1].append(text)
            if anchor_text is not None:
                anchor_text.append(text)
    for link in page.links:
        if "text" in link:
            link["text"] = _clean_text(link["text"])
    page.text = "\n".join(filter(None, map(_clean_text, filter(None, lines))))
    return page


def decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers store the body already decoded but keep the header; such a body is returned unchanged.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, position):
        position = min(size_match.end() + int(size_match[1], 16), len(body))
        chunks.append(body[size_match.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _clean_text(pieces: list[str]) -> str:
    return " ".join("".join(map(unescape, pieces)).split())


def _decompress(body: bytes, encoding: str) -> bytes:
    if encoding == "identity":
        return body
    if encoding in _ARROW_CODECS:
        with suppress(OSError):
            return pa.CompressedInputStream(
                pa.BufferReader(body), _ARROW_CODECS[encoding]
            ).read()
    if encoding in ("gzip", "x-gzip", "deflate"):
        # Try a gzip or zlib header first, then the raw stream that some servers send for "deflate".
        for window_bits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
            with suppress(zlib.error):
                return b"".join(_inflate(body, window_bits))
    raise ValueError(f"cannot unpack the body as {encoding}")


def _inflate(body: bytes, window_bits: int) -> Iterator[bytes]:
    """Decompress each member of a body. The last may be incomplete, since crawlers truncate long responses."""
    while True:
        decompressor = zlib.decompressobj(window_bits)
        yield decompressor.decompress(body)
        if not (body := decompressor.unused_data).startswith(GZIP_MAGIC):
            return


def _decode(body: bytes, content_type: str) -> str:
    """Decode with the first usable charset from the BOM, the header or the page itself, falling back to UTF-8."""
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    declared_charsets = _CHARSET_PATTERN.findall(
        content_type.encode() + b" " + body[:1024]
    )
    for charset in (*bom_charsets, *map(bytes.decode, declared_charsets)):
        try:
            return body.decode(charset, "replace")
        except (LookupError, UnicodeError):
            continue
    return body.decode("utf-8", "replace")
