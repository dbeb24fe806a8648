"""Build and parse individual WARC 1.1 records, and format their CDXJ index lines."""

import base64
import hashlib
import json
import re
import string
import zlib
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

GZIP_WBITS = 16 + zlib.MAX_WBITS

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_TERMINATOR = b"\r\n\r\n"
_URL_PATTERN = re.compile(r"\w+://(?:[^/@]*@)?(?:www\.)?([^/?#]*)([^#]*)")


def encode_digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def build_header_fields(
    page_id: int | None,
    url: str | None,
    digest: str,
    original_id: int | None,
    captured_at: str,
) -> dict[str, str]:
    """Build a page's WARC header fields: a revisit if ``original_id`` refers to another page, otherwise a response."""
    is_revisit = original_id not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(url or f"urn:page:{page_id}", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original_id, digest),
        }
    return fields


def build_record(fields: dict[str, str], payload: bytes) -> bytes:
    """Encode a record as a standalone gzip member. Revisit records keep the HTTP header but omit the payload."""
    block = _encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if fields["WARC-Type"] != "revisit":
        block += payload
    record = (
        _encode_header("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + _HEADER_TERMINATOR
    )
    return zlib.compress(record, level=1, wbits=GZIP_WBITS)


def format_index_line(
    fields: dict[str, str], filename: str, offset: int, length: int
) -> str:
    """Format a CDXJ line with the record's location, sortable by reversed hostname, path and timestamp."""
    url = fields["WARC-Target-URI"]
    url_match = _URL_PATTERN.match(url)
    url_key = (
        f"{','.join(reversed(url_match[1].split('.')))}){url_match[2] or '/'}"
        if url_match
        else url
    )
    entry = {
        "url": url,
        "mime": "warc/revisit" if fields["WARC-Type"] == "revisit" else "text/html",
        "status": 200,
        "digest": fields["WARC-Payload-Digest"],
        "filename": filename,
        "offset": offset,
        "length": length,
    }
    return f"{url_key.lower()} {re.sub('[^0-9]', '', fields['WARC-Date'])} {json.dumps(entry)}\n"


def parse_record(raw_record: bytes) -> dict:
    """Parse the main fields and payload of a plain or gzipped record, verifying any declared SHA-1 payload digest."""
    record = (
        zlib.decompress(raw_record, GZIP_WBITS)
        if raw_record.startswith(b"\x1f\x8b")
        else raw_record
    )
    header, _, body = record.partition(_HEADER_TERMINATOR)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= content_length <= len(body):
        raise ValueError("Not a whole WARC record")

    payload = body[:content_length]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_HEADER_TERMINATOR)[2]
    algorithm, _, digest = fields.get("warc-payload-digest", "").upper().partition(":")
    if fields.get("warc-type") == "revisit":
        payload = None
    else:
        sha1 = hashlib.sha1(payload).digest()
        if algorithm == "SHA1" and digest not in (
            encode_digest(sha1),
            sha1.hex().upper(),
        ):
            raise ValueError("The payload does not match its digest")
        digest = encode_digest(sha1)
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "original_record_id": fields.get("warc-refers-to"),
        "payload_digest": digest or None,
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload,
    }


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{page_id}/{digest}')}>"


def _encode_header(start_line: str, fields: dict) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _HEADER_TERMINATOR
    )
