"""Reading and writing the records of a ``.warc.gz`` file (ISO 28500), inside a task.

Such a file is a row of gzip *members*, each holding a record. A member carries its own checksum,
so a reader can start anywhere and find the next one.
"""

import gzip
import http.client
import io
import json
import re
import zlib
from collections.abc import Iterator
from types import SimpleNamespace
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem

_GZIP_MAGIC = b"\x1f\x8b\x08"
_AUTO_DETECT_WBITS = 32 + zlib.MAX_WBITS
_BLOCK_BYTES = 8192
_WARC_HEADER_PATTERN = re.compile(rb"(?:\r\n)*WARC/[0-9.]+\r\n(.*?)\r\n\r\n", re.DOTALL)
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def resolve_filesystem(qualified_path: str) -> tuple[FileSystem, str]:
    """Arrow's file system and path for a path as Hadoop writes it."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", qualified_path), "/:@"))


def encode_gzip_member(
    fetch_id: int, crawl_id: int, url: str, fetched_at: str, html: str | None
) -> bytes:
    """A fetch as a response record or, if it failed, as a metadata record.

    A field of this library's own holds the two ids and the address exactly as it was asked for.
    """
    kind = "metadata"
    content_type = "application/warc-fields"
    block = b"outcome: failed\r\n"
    if html is not None:
        kind = "response"
        content_type = "application/http; msgtype=response"
        body = html.encode()
        head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        block = f"{head}Content-Length: {len(body)}\r\n\r\n".encode() + body
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": fetched_at,
        "WARC-Target-URI": quote(url, _URI_SAFE_CHARS),
        "Hirelens-Fetch": json.dumps([fetch_id, crawl_id, url]),
        "Content-Type": content_type,
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(
        f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0
    )


def read_split(file: BinaryIO, start: int, stop: int, size: int) -> Iterator[dict]:
    """The fetches in the members that start in a range of a file, and any ``damage`` after them.

    A stretch without a sound member is reported by the split of the member before it, or by the
    first split. Every byte of a file is thus accounted for by exactly one split.
    """
    position, in_step = start, start == 0
    while True:
        offset, content, end = _find_next_member(
            file, position, size if in_step else stop
        )
        if in_step and offset > position:
            yield {
                "offset": position,
                "damage": f"{offset - position} unreadable bytes",
            }
        if offset >= stop:
            return
        try:
            yield from (
                {"offset": offset, **fetch} for fetch in _parse_fetches(content)
            )
        except (ValueError, KeyError, zlib.error, http.client.HTTPException) as error:
            yield {"offset": offset, "damage": f"malformed record: {error!r}"}
        position, in_step = end, True


def _find_next_member(
    file: BinaryIO, position: int, limit: int
) -> tuple[int, bytes, int]:
    """The start, content and end of the first sound member, or the limit if none starts before."""
    while position < limit:
        file.seek(position)
        found = file.read(_BLOCK_BYTES + len(_GZIP_MAGIC) - 1).find(_GZIP_MAGIC)
        if found >= 0 and (member := _decompress_member(file, position + found)):
            return position + found, *member
        position += found + 1 if found >= 0 else _BLOCK_BYTES
    return limit, b"", limit


def _decompress_member(file: BinaryIO, offset: int) -> tuple[bytes, int] | None:
    inflater = zlib.decompressobj(_AUTO_DETECT_WBITS)
    content = bytearray()
    file.seek(offset)
    try:
        while not inflater.eof and (block := file.read(_BLOCK_BYTES)):
            content += inflater.decompress(block)
    except zlib.error:
        return None
    is_sound = inflater.eof and content.startswith(b"WARC/")
    return (
        (bytes(content), file.tell() - len(inflater.unused_data)) if is_sound else None
    )


def _parse_fetches(content: bytes) -> Iterator[dict]:
    """The HTTP responses and failed fetches among a member's records, numbered as ``place``."""
    position = 0
    place = 0
    end = len(content.rstrip(b"\r\n"))
    while position < end:
        if not (head := _WARC_HEADER_PATTERN.match(content, position)):
            raise ValueError("no WARC header")
        lines = (line.partition(":") for line in head[1].decode().split("\r\n"))
        fields = {name.lower(): value.strip() for name, _, value in lines}
        position = head.end() + int(fields["content-length"])
        if not head.end() <= position <= len(content):
            raise ValueError("wrong Content-Length")
        is_http = fields.get("content-type", "").startswith("application/http")
        has_page = is_http and fields["warc-type"] == "response"
        own = fields.get("hirelens-fetch")
        if has_page or own:
            asked = (
                json.loads(own)
                if own
                else (None, None, fields["warc-target-uri"].strip("<>"))
            )
            yield {
                **dict(zip(("fetch_id", "crawl_id", "url"), asked, strict=True)),
                "place": place,
                "fetched_at": fields["warc-date"],
                "html": (
                    _decode_http_body(content[head.end() : position])
                    if has_page
                    else None
                ),
            }
            place += 1


def _decode_http_body(message: bytes) -> str | None:
    """The text that an HTTP response carries, or None unless its status is 200."""
    response = http.client.HTTPResponse(
        SimpleNamespace(makefile=lambda _: io.BytesIO(message))
    )
    response.begin()
    if response.status != http.HTTPStatus.OK:
        return None
    try:
        body = response.read()
    except http.client.IncompleteRead as cut_off:
        body = cut_off.partial
    if response.getheader("Content-Encoding", "identity") != "identity":
        body = zlib.decompressobj(_AUTO_DETECT_WBITS).decompress(body)
    try:
        return body.decode(response.headers.get_content_charset("utf-8"), "replace")
    except LookupError:
        return body.decode("utf-8", "replace")
