"""Serialize and parse WARC 1.1 (ISO 28500) records.

Headers are derived deterministically from the page, so identical pages serialize to identical bytes.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

# Standard profile URI for a revisit record whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
RECORD_COLUMNS = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_HTTP_LENGTH = re.compile(rb"^content-length:\s*(\d+)", re.IGNORECASE | re.MULTILINE)
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_PLACEHOLDER_URI = "about:blank"
_DOUBLE_CRLF = b"\r\n\r\n"


def build_warcinfo_record(name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    fields = {
        "WARC-Record-ID": _make_record_id(name),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        "warcinfo", fields, b"software: tillroll\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: dict, date: str) -> bytes:
    """Build a response record, or a revisit record if the page's ``original`` is set.

    ``page`` has ``page_id``, ``url``, ``payload``, ``copy`` (the number of preceding duplicate rows) and
    ``original`` (the ``page_id`` and ``url`` of the referenced response, or None).
    """
    digest = _labelled_digest(page["payload"])
    original = page["original"]
    fields = {
        "WARC-Record-ID": _make_record_id(
            page["page_id"], page["url"], digest, page["copy"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode()
    if original is None:
        return _serialize_record("response", fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(
            original["page_id"], original["url"], digest, 0
        ),
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
        "WARC-Truncated": "length",
    }
    return _serialize_record("revisit", fields | revisit_fields, http_header)


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield a dict of ``RECORD_COLUMNS`` for each response and revisit record.

    A truncated record or a SHA-256 digest mismatch raises an error.
    """
    for fields, block in read_records(stream):
        if fields["warc-type"] not in ("response", "revisit"):
            continue
        http_header, _, payload = block.partition(_DOUBLE_CRLF)
        size = len(payload)
        digest = _labelled_digest(payload)
        if fields["warc-type"] == "revisit":
            length_match = _HTTP_LENGTH.search(http_header)
            payload = None
            size = length_match and int(length_match[1])
            digest = fields.get("warc-payload-digest", "")
        _verify_digest(fields, "warc-payload-digest", digest)
        algorithm, _, value = digest.partition(":")
        page_id, refers_to = (
            fields.get(name) for name in ("warc-page-id", "warc-refers-to-page-id")
        )
        yield {
            "page_id": page_id and int(page_id),
            "url": (
                None
                if fields["warc-target-uri"] == _PLACEHOLDER_URI
                else fields["warc-target-uri"]
            ),
            "record_type": fields["warc-type"],
            "refers_to": refers_to and int(refers_to),
            "payload_bytes": size,
            "payload_digest": (
                base64.b32decode(value).hex() if algorithm == "sha256" else None
            ),
            "payload": payload,
        }


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.partition(b":")
            fields[name.decode().lower()] = value.strip().decode()
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
            raise ValueError(f"record {fields['warc-record-id']} is cut short")
        _verify_digest(fields, "warc-block-digest", _labelled_digest(block))
        yield fields, block


def _serialize_record(warc_type: str, fields: dict[str, object], block: bytes) -> bytes:
    fields = {
        "WARC-Type": warc_type,
        **fields,
        "WARC-Block-Digest": _labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + _DOUBLE_CRLF


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(parts)).urn}>"


def _encode_uri(url: str | None) -> str:
    return _INVALID_URI_CHARS.sub(
        lambda match: quote(match[0]), url or _PLACEHOLDER_URI
    )


def _labelled_digest(content: bytes) -> str:
    return f"sha256:{base64.b32encode(hashlib.sha256(content).digest()).decode()}"


def _verify_digest(fields: dict[str, str], field_name: str, actual: str) -> None:
    expected = fields.get(field_name, "")
    if expected.startswith("sha256:") and expected != actual:
        raise ValueError(
            f"record {fields['warc-record-id']} doesn't match its {field_name}"
        )
