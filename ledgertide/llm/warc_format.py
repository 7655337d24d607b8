"""Serialize and parse WARC 1.1 (ISO 28500) records."""

import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Maps record columns to WARC header names. WARC-Page-ID is an extension to the standard.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to_record": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}

_CONTROL_CHARS = re.compile(r"[\x00-\x1F\x7F]")
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_HEX_SHA256 = re.compile(r"sha256:[0-9a-f]{64}")


def _sha256_digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a record, escaping control characters in headers to prevent header injection."""
    headers = headers | {
        "WARC-Block-Digest": _sha256_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {_CONTROL_CHARS.sub(lambda match: quote(match[0]), str(value))}\r\n"
        for name, value in headers.items()
        if value is not None
    ]
    return b"".join(
        [b"WARC/1.1\r\n", "".join(lines).encode(), b"\r\n", block, b"\r\n\r\n"]
    )


def format_warcinfo(file_name: str, date: str) -> bytes:
    """Serialize the ``warcinfo`` record written at the start of a file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: ledgertide\r\nformat: WARC File Format 1.1\r\n"
    )


def format_record(record: dict) -> bytes:
    """Serialize a response or revisit record, recomputing its length and block digest."""
    is_revisit = record["record_type"] == "revisit"
    headers = {header: record[column] for column, header in HEADERS.items()}
    headers["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE if is_revisit else None
    headers["Content-Type"] = "application/http; msgtype=response"
    return _serialize_record(
        headers, record["http_head"] + (b"" if is_revisit else record["payload"])
    )


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] = f"{headers[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    return headers


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from a stream, skipping other record types.

    Raises ``ValueError`` if a record is malformed, is truncated or fails SHA-256 verification.
    """
    for version in iter(stream.readline, b""):
        if not version.strip():
            continue
        headers = _read_headers(stream) if version.startswith(b"WARC/") else {}
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("a record lacks its version line or its length")
        block = stream.read(int(headers["content-length"]))
        if len(block) < int(headers["content-length"]):
            raise ValueError("the last record is cut short")
        record = {
            column: headers.get(header.lower()) for column, header in HEADERS.items()
        }
        if record["record_type"] in ("response", "revisit"):
            yield _with_payload(record, block)


def _with_payload(record: dict, block: bytes) -> dict:
    head_end = _HTTP_HEADER_END.search(block) if block.startswith(b"HTTP/") else None
    head = block[: head_end.end()] if head_end else b""
    record |= {
        "page_id": int(record["page_id"]) if record["page_id"] else None,
        "http_head": head,
    }
    if record["record_type"] == "revisit":
        return record | {"payload": None, "payload_bytes": None}
    payload = block[len(head) :]
    digest = _sha256_digest(payload)
    declared = record["payload_digest"] or digest
    if declared != digest and _HEX_SHA256.fullmatch(declared):
        raise ValueError(
            f"the payload of {record['record_id']} does not have its stated digest"
        )
    return record | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": declared,
    }
