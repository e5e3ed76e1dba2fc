"""Tests for derived WARC records. All responses are synthetic, and some are deliberately corrupted."""

import gzip
import json

import pytest

from shelflens.llm.derivatives import derive_records
from shelflens.llm.warc import (
    WarcRecord,
    digest_matches,
    compute_digest,
    read_archives,
    write_archives,
)
from shelflens.llm.web_pages import parse_html
from tests.llm.support import LONG_TEXT

PAGE = """<!DOCTYPE html><title>Caf&eacute;</title><script>if (a<b) write("</p>")</script><!-- <p>no -->
<h1>Menu</h1><p>Tea <b>&amp;</b>
cake<br>1 < 2 <a class="a>b" href='/more?a=1&amp;b'>see <i>more</i></a><img src=x.png>"""


def response(
    name: str,
    body: bytes,
    headers: str = "Content-Type: text/html",
    **fields: str | None,
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    defaults = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:{name}>",
        "WARC-Date": "2026-01-01T00:00:00Z",
        "WARC-Target-URI": f"http://example.org/{name}",
    }
    overrides = {
        f"WARC-{key.replace('_', '-')}": value for key, value in fields.items()
    }
    return bytes(WarcRecord.around(block, defaults | overrides))


def make_records_df(spark, records):
    rows = [(i or None, record, "clash") for i, record in enumerate(records)]
    return spark.createDataFrame(rows, "number int, record binary, problem string")


def test_derived_records_are_linked_and_preserve_headers_and_digests(spark):
    headers = (
        "Content-Type: text/html\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2;\r\n path=/"
    )
    source = response(
        "menu", PAGE.encode(), headers, Payload_Digest=compute_digest(PAGE.encode())
    )
    rows = derive_records(make_records_df(spark, [source, source])).collect()
    assert rows[:2] == rows[2:]
    metadata, conversion = (WarcRecord.parse(row.record) for row in rows[:2])
    assert conversion.block.decode() == "Menu\nTea & cake\n1 < 2 see more"
    assert (
        metadata.fields.get("warc-concurrent-to")
        == conversion.fields.get("WARC-Record-ID")
        != rows[0].record_id
    )
    for row, record in zip(rows, (metadata, conversion)):
        assert (row.refers_to, row.target_uri, row.source_intact) == (
            "<urn:menu>",
            "http://example.org/menu",
            True,
        )
        assert row.source_payload_digest == compute_digest(
            PAGE.encode()
        ) and digest_matches(row.block_digest, record.block)

    envelope = json.loads(metadata.block)["Envelope"]
    assert (
        list(map(tuple, envelope["WARC-Header-Metadata"]))
        == WarcRecord.parse(source).fields
    )
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http_metadata["Headers"][1:] == [
        ["Set-Cookie", "a=1"],
        ["Set-Cookie", "b=2; path=/"],
    ]
    links = [
        {"path": "A@/href", "url": "/more?a=1&b", "text": "see more"},
        {"path": "IMG@/src", "url": "x.png"},
    ]
    assert http_metadata["HTML-Metadata"] == {"Title": "Café", "Links": links}


def test_handles_edge_case_records(spark):
    compressed = gzip.compress("<p>grün".encode("cp1252"))
    chunked = b"".join(
        b"%x\r\n%b\r\n" % (len(part), part)
        for part in (compressed[:9], compressed[9:], b"")
    )
    encoding_headers = "Content-Type: text/html; charset=windows-1252\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked"
    expected_texts = {
        response("empty", b""): "",
        response(
            "long", LONG_TEXT.encode(), "Content-Type: text/plain; charset=unheard-of"
        ): LONG_TEXT,
        response("encoded", chunked, encoding_headers): "grün",
        response("altered", b"before").replace(b"before", b"after!"): "after!",
    }
    unreadable = [
        response("other", b"\xff", header)
        for header in ("Content-Type: image/png", "Content-Encoding: br")
    ]
    malformed = [
        None,
        b"",
        b"no record",
        response("cut", b"some text")[:-9],
        response("nameless", b"", Record_ID=None),
    ]
    records = [
        *expected_texts,
        *unreadable,
        *malformed,
        response("request", b"", Type="request"),
    ]

    rows = derive_records(
        make_records_df(spark, records), carry=["number", "problem"]
    ).collect()
    conversions = [row for row in rows if row.warc_type == "conversion"]
    assert {
        records[row.number or 0]: WarcRecord.parse(row.record).block.decode()
        for row in conversions
    } == expected_texts
    assert [row.source_intact for row in conversions] == [True, True, True, False]
    errors = [(records[row.number], row.warc_type) for row in rows if row.problem]
    assert errors == [
        *((record, "metadata") for record in unreadable),
        *((record, None) for record in malformed),
    ]
    assert len(rows) == 2 * len(expected_texts) + len(errors)
    assert derive_records(make_records_df(spark, [])).collect() == []


def test_archives_round_trip_and_report_corruption(spark, tmp_path):
    records = [response(str(i), b"WARC/1.1\r\n\r\n" * i) for i in range(40)]
    files = write_archives(
        make_records_df(spark, [*records, None]).coalesce(2),
        str(tmp_path),
        file_bytes=2000,
    ).collect()
    assert len(files) > 2 and sum(file.n_records for file in files) == 40
    (tmp_path / "plain cut.warc").write_bytes(records[0] + records[9][:-30])
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(records[1])[:-40])
    actual = [row.record for row in read_archives(spark, str(tmp_path)).collect()]
    assert sorted(actual, key=repr) == sorted(
        [*records, records[0], records[9][:-30], None], key=repr
    )


@pytest.mark.parametrize(
    "broken", ["<", "<a ", '<a b="', "<!--", "<script>", "<a href=x>", "<title "]
)
def test_parses_malformed_html_in_linear_time(broken):
    assert parse_html("start " + broken * 100_000).text.startswith("start")
