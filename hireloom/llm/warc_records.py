"""Serialize and parse WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

import json
import re
from collections.abc import Mapping
from typing import Any
from urllib.parse import quote

# WARC profile for a revisit record whose payload is identical to that of the referenced record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"


def build_page_record(page: Mapping[str, Any], date: str) -> bytes:
    """Build a response record with the page's ``payload``, or a revisit record without it if ``refers_to`` is set."""
    payload = page["payload"]
    refers_to = page["refers_to"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if refers_to else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": page["digest"],
        **(
            {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": f"<{refers_to}>"}
            if refers_to
            else {}
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE


def format_index_line(
    page: Mapping[str, Any], timestamp: str, archive: str, offset: int, length: int
) -> bytes:
    url = _escape_url(page["url"])
    mime = "warc/revisit" if page["refers_to"] else "text/html"
    metadata = {"url": url, "mime": mime, "status": "200", "digest": page["digest"]}
    location = {"filename": archive, "offset": offset, "length": length}
    return f"{_surt_key(url)} {timestamp} {json.dumps(metadata | location)}\n".encode()


def parse_index_line(line: bytes) -> dict[str, Any]:
    _, timestamp, fields = line.decode(errors="replace").split(" ", 2)
    return json.loads(fields) | {"timestamp": timestamp}


def parse_record(record: bytes) -> dict[str, Any]:
    """Parse a WARC record into its main fields and raw payload. For an HTTP message, the payload is the body.

    A revisit record has a null payload and takes ``payload_bytes`` from its HTTP Content-Length header.
    """
    version, warc_headers, body = _parse_message(record)
    block_size = _parse_int(warc_headers.get("content-length", ""))
    if not version.startswith("WARC/") or block_size is None or len(body) < block_size:
        raise ValueError("not a whole WARC record")
    payload = body[:block_size]
    status_line = ""
    http_headers = {}
    if warc_headers.get("content-type", "").startswith("application/http"):
        status_line, http_headers, payload = _parse_message(payload)
    is_revisit = warc_headers.get("warc-type") == "revisit"
    return {
        "record_id": _strip_brackets(warc_headers.get("warc-record-id")),
        "record_type": warc_headers.get("warc-type"),
        "url": _strip_brackets(warc_headers.get("warc-target-uri")),
        "date": warc_headers.get("warc-date"),
        "refers_to": _strip_brackets(warc_headers.get("warc-refers-to")),
        "status": _parse_int(status_line.partition(" ")[2][:3]),
        "content_type": (http_headers or warc_headers).get("content-type"),
        "digest": warc_headers.get("warc-payload-digest"),
        "payload_bytes": (
            _parse_int(http_headers.get("content-length", ""))
            if is_revisit
            else len(payload)
        ),
        "payload": None if is_revisit else payload,
    }


def _format_headers(first_line: str, headers: Mapping[str, Any]) -> bytes:
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in headers.items())]
        ).encode()
        + _BLANK_LINE
    )


def _parse_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    first_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", head.decode(errors="replace")
    ).split("\r\n")
    headers = (line.partition(":") for line in lines)
    return (
        first_line,
        {name.lower(): value.strip(" \t") for name, _, value in headers},
        body,
    )


def _escape_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f<>]", lambda match: quote(match[0]), url)


def _surt_key(url: str) -> str:
    """Return the URL's SURT key, e.g. ``org,example)/page``. Reversing the host makes a site's pages sort together."""
    host, rest = re.match(
        r"(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?([^/?#]*)([^#]*)", url.lower()
    ).groups()
    return f"{','.join(reversed(host.split('.')))}){rest or '/'}"


def _strip_brackets(uri: str | None) -> str | None:
    return uri and uri.removeprefix("<").removesuffix(">")


def _parse_int(text: str) -> int | None:
    return int(text) if text.isdecimal() and len(text) < 19 else None
