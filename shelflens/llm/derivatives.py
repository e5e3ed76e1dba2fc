"""Derive WAT-style metadata records and WET-style plain-text records from WARC responses."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from shelflens.functions.arrays import slice_batches
from shelflens.llm.warc import (
    HeaderFields,
    WarcRecord,
    digest_matches,
    compute_digest,
    split_message,
)
from shelflens.llm.web_pages import Page, decode_chunked, parse_page
from shelflens.runtime import map_batches

_RESPONSES_PER_BATCH = 500

# Maps output columns to the header fields they are copied from in the derived record.
_FIELD_COLUMNS = {
    "warc_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "block_digest": "WARC-Block-Digest",
    "source_payload_digest": "WARC-Source-Payload-Digest",
}
_DERIVED_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_FIELD_COLUMNS, pa.string()),
        "source_intact": pa.bool_(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)


def derive_records(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return a ``metadata`` and a ``conversion`` row per response in the binary ``record`` column, without a shuffle.

    In the output, ``record`` holds the derived record, which references the response by id and keeps
    its URI, date and payload digest. The metadata record references its conversion record and stores
    the response's WARC headers, HTTP headers and digests, plus the page title and links, as JSON.
    ``source_intact`` indicates whether the declared digests match, and is null if none are declared.
    Ids depend only on the response, so reruns and duplicate rows produce byte-identical output.

    Pages are never truncated, and an empty page produces empty text. A response with no extractable
    text produces only a metadata row, with the reason in ``problem``. A null or malformed record
    produces one row with only ``problem`` set. Other record types and empty input produce no rows.
    The ``carry`` columns are passed through, including nulls, unless their names collide with output
    columns. All other columns are ignored.
    """
    carry = [name for name in carry if name.lower() not in _DERIVED_SCHEMA.names]

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _RESPONSES_PER_BATCH):
            responses = enumerate(batch["record"].to_pylist())
            rows = [
                (index, row)
                for index, raw in responses
                for row in _derive_rows(raw or b"")
            ]
            derived = pa.RecordBatch.from_pylist(
                [row for _, row in rows], _DERIVED_SCHEMA
            )
            source_indices = pa.array([index for index, _ in rows], pa.int32())
            passthrough = [batch[name].take(source_indices) for name in carry]
            yield pa.record_batch([*passthrough, *derived.columns], names=schema.names)

    schema = StructType(
        [*(records.schema[name] for name in carry), *from_arrow_schema(_DERIVED_SCHEMA)]
    )
    return map_batches(records.select(*carry, "record"), derive_batches, schema)


def _derive_rows(raw: bytes) -> list[dict]:
    try:
        response = WarcRecord.parse(raw)
    except ValueError as error:
        return [{"problem": str(error)}]
    if (response.fields.get("WARC-Type") or "").lower() != "response":
        return []
    if not response.fields.get("WARC-Record-ID"):
        return [{"problem": "the response has no id to refer to"}]

    if response.block.startswith(b"HTTP/"):
        status_line, headers, body = split_message(response.block)
    else:
        status_line, body = None, response.block
        headers = HeaderFields([("Content-Type", response.fields.get("Content-Type"))])
    payload = (
        decode_chunked(body)
        if "chunked" in (headers.get("Transfer-Encoding") or "").lower()
        else body
    )
    try:
        page, problem = parse_page(headers, payload), None
    except ValueError as error:
        page, problem = None, str(error)

    block_digest, payload_digest = (
        response.fields.get(f"WARC-{part}-Digest") for part in ("Block", "Payload")
    )
    # Crawlers differ on whether they compute the payload digest before or after chunked decoding, so accept either.
    payload_intact = digest_matches(payload_digest, payload) or digest_matches(
        payload_digest, body
    )
    checks = {digest_matches(block_digest, response.block), payload_intact} - {None}
    digests = {
        "Block-Digest": block_digest or compute_digest(response.block),
        "Payload-Digest": payload_digest or compute_digest(payload),
    }

    conversion = page and _build_derived_record(
        response, digests, "conversion", "text/plain; charset=utf-8", page.text
    )
    envelope = json.dumps(
        _build_envelope(response, digests, status_line, headers, page),
        ensure_ascii=False,
    )
    metadata = _build_derived_record(
        response, digests, "metadata", "application/json", envelope, conversion
    )
    status_columns = {
        "source_intact": all(checks) if checks else None,
        "problem": problem,
    }
    return [
        _row(record) | status_columns for record in (metadata, conversion) if record
    ]


def _build_envelope(
    response: WarcRecord,
    digests: dict[str, str],
    status_line: str | None,
    headers: HeaderFields,
    page: Page | None,
) -> dict:
    html = page and {"Title": page.title, "Links": page.links}
    http = {"Status-Line": status_line, "Headers": headers, "HTML-Metadata": html}
    payload = {
        "Actual-Content-Length": len(response.block),
        **digests,
        "HTTP-Response-Metadata": http,
    }
    return {
        "Envelope": {
            "Format": "WARC",
            "WARC-Header-Metadata": response.fields,
            "Payload-Metadata": payload,
        }
    }


def _build_derived_record(
    response: WarcRecord,
    digests: dict[str, str],
    warc_type: str,
    content_type: str,
    content: str,
    concurrent_to: WarcRecord | None = None,
) -> WarcRecord:
    source_id = response.fields.get("WARC-Record-ID")
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{source_id} {digests['Block-Digest']} {warc_type}"
    )
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Refers-To": source_id,
        "WARC-Concurrent-To": concurrent_to
        and concurrent_to.fields.get("WARC-Record-ID"),
        **{
            name: response.fields.get(name)
            for name in ("WARC-Target-URI", "WARC-Date", "WARC-Truncated")
        },
        "WARC-Source-Payload-Digest": digests["Payload-Digest"],
        "Content-Type": content_type,
    }
    return WarcRecord.around(content.encode(errors="replace"), fields)


def _row(record: WarcRecord) -> dict:
    fields = dict(record.fields)
    return {
        "record": bytes(record),
        **{column: fields.get(name) for column, name in _FIELD_COLUMNS.items()},
    }
