"""Encode and decode records in the WARC 1.1 format (ISO 28500)."""

import base64
import hashlib
import string
import uuid
from collections.abc import Mapping
from urllib.parse import quote

# Standard profile URI for a revisit record whose payload duplicates that of another record.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Extension header field, ignored by other readers.
PAGE_ID = "WARC-Page-ID"

_BLANK_LINE = b"\r\n\r\n"


def as_uri(url: str) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters so the URL is valid in a header."""
    return quote(url, safe=string.punctuation)


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used by WARC tools."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def record_id(*key_parts: object) -> str:
    """Build a deterministic record id, so that other tasks can reference the record."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete record, omitting headers whose value is None."""
    headers = {**headers, "Content-Length": len(block)}
    header_lines = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return (
        "\r\n".join(["WARC/1.1", *header_lines]).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )


def info_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts a file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(file_name),
        "WARC-Date": date,
    }
    headers |= {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return encode_record(
        headers, b"software: meteo-spark\r\nformat: WARC File Format 1.1\r\n"
    )


def capture_record(
    page_id: int | None,
    url: str,
    payload: bytes,
    date: str,
    original: tuple[int, str] | None = None,
) -> tuple[dict[str, object], bytes]:
    """Return the headers and bytes of a response record, or of a revisit if ``original`` (page id, URL) is given."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    block += _BLANK_LINE if original else _BLANK_LINE + payload
    payload_digest = digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id(page_id, url, payload_digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": as_uri(url),
        "WARC-Payload-Digest": payload_digest,
        "WARC-Block-Digest": digest(block),
        PAGE_ID: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD,
            "WARC-Refers-To": record_id(*original, payload_digest, date),
            "WARC-Refers-To-Target-URI": as_uri(original[1]),
            "WARC-Refers-To-Date": date,
        }
    return headers, encode_record(headers, block)


def decode_capture(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a response or revisit into its headers and inline payload. Raise ``ValueError`` if it is corrupt."""
    header_bytes, _, body = record.partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    block = body[: int(headers["Content-Length"])]
    if digest(block) != headers["WARC-Block-Digest"]:
        raise ValueError(f"record {headers['WARC-Record-ID']} doesn't match its digest")
    return headers, block.partition(_BLANK_LINE)[2]
