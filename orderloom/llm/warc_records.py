"""Serialize and parse WARC 1.1 records. All headers and digests are derived from the record's content."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

# A WARC extension field for the page id, and the target URI used for pages without a URL.
PAGE_ID_FIELD = "WARC-Page-ID"
DEFAULT_TARGET_URI = "about:blank"

_VERSION_LINE = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or does not match its digests or manifest."""


def record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_warcinfo_record(identifier: str, date: str) -> bytes:
    """Build the warcinfo record that starts each file."""
    fields = {"Content-Type": "application/warc-fields"}
    return _record(
        "warcinfo",
        identifier,
        date,
        fields,
        b"software: orderloom\r\nformat: WARC File Format 1.1\r\n",
    )


def build_page_record(
    identifier: str,
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: tuple | None,
) -> bytes:
    """Build a response record, or a revisit record if ``original`` gives a response's ``(record id, URL)``."""
    fields = {
        "WARC-Target-URI": _encode_url(url),
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields[PAGE_ID_FIELD] = page_id
    http_header = _HTTP_HEAD % len(payload)
    if original is None:
        return _record("response", identifier, date, fields, http_header + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original[0],
        "WARC-Refers-To-Target-URI": _encode_url(original[1]),
        "WARC-Refers-To-Date": date,
    }
    return _record("revisit", identifier, date, fields, http_header)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record in an uncompressed stream, verifying its digest."""
    while line := stream.readline():
        if line != _VERSION_LINE:
            raise CorruptArchiveError(f"A record begins with {line[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = stream.read(int(fields.get("Content-Length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE or labelled_digest(
            block
        ) != fields.get("WARC-Block-Digest"):
            raise CorruptArchiveError(
                f"The record {fields.get('WARC-Record-ID')} is cut off or altered"
            )
        yield fields, block


def extract_http_payload(block: bytes) -> bytes:
    return block.partition(_BLANK_LINE)[2]


def _encode_url(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters to prevent header injection."""
    return quote(url, safe=string.punctuation) if url else DEFAULT_TARGET_URI


def _record(
    record_type: str,
    identifier: str,
    date: str,
    extra_fields: Mapping[str, object],
    block: bytes,
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": identifier,
        "WARC-Date": date,
        **extra_fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(f"{name}: {value}" for name, value in fields.items()).encode()
    return b"".join([_VERSION_LINE, header, _BLANK_LINE, block, _BLANK_LINE])
