"""Serialize and parse WARC 1.1 response and revisit records."""

import base64
import hashlib
import re
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# WARC format constants.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"

_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7F]")
_RECORD_ID_PATTERN = re.compile(r"<urn:page:(-?\d*):\w+>")


class Record(NamedTuple):
    """A parsed record. Revisits have an empty payload and the original page id in ``refers_to``."""

    page_id: int | None
    record_type: str
    refers_to: int | None
    payload: bytes


class Page(NamedTuple):
    """The id and URL that identify a page in a record."""

    page_id: int | None
    url: str | None


def build_record(
    page: Page, payload: bytes, warc_date: str, original: Page | None = None
) -> bytes:
    """Serialize a response record, or a payload-free revisit if the page duplicates ``original``.

    Control characters and spaces in URLs are percent-encoded. A missing URL is ``about:blank``.
    """
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _BLANK_LINE
        + (b"" if original else payload)
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _format_record_id(page, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target(original),
            "WARC-Refers-To-Date": warc_date,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [_VERSION, *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(record: bytes) -> Record:
    """Parse a record produced by :func:`build_record`. Raises on any other input."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields.get("Content-Length", -1))
    if version != _VERSION or body[length:] != _BLANK_LINE:
        raise ValueError("not one whole WARC record")
    return Record(
        page_id=_parse_page_id(fields["WARC-Record-ID"]),
        record_type=fields["WARC-Type"],
        refers_to=(
            _parse_page_id(fields["WARC-Refers-To"])
            if "WARC-Refers-To" in fields
            else None
        ),
        payload=body[body.index(_BLANK_LINE) + len(_BLANK_LINE) : length],
    )


def _format_record_id(page: Page, digest: str) -> str:
    return f"<urn:page:{'' if page.page_id is None else page.page_id}:{digest}>"


def _parse_page_id(record_id: str) -> int | None:
    raw_id = _RECORD_ID_PATTERN.fullmatch(record_id)[1]
    return int(raw_id) if raw_id else None


def _target(page: Page) -> str:
    return _UNSAFE_IN_HEADER.sub(
        lambda match: quote(match[0]), page.url or "about:blank"
    )
