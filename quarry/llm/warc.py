"""Derivative WARC records: metadata and plain text of captured web pages.

Each response record yields a `metadata` record (status, headers of the source, title and links found) and a `conversion`
record with the page's plain text. Both name the response in WARC-Refers-To and repeat its target, date and payload
digest; their own identifiers follow from the response's, so a repeated run gives equal records. Written one after the
other, the `record` values (WARC/1.1, one gzip member each) form a valid .warc.gz file.

Other record types and null or broken records yield nothing; a response without a text page yields its metadata only.
Repeated rows yield repeated records.
"""

from __future__ import annotations

import gzip
import re
import sys
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from html import unescape
from uuid import NAMESPACE_URL, uuid5

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_with_tasks

FIELDS = ("record_type", "record_id", "refers_to", "target_uri", "warc_date", "source_digest", "block_digest", "content", "record")
NOT_SHOWN = re.compile(r"<!--.*?-->|<(script|style|noscript|template|head|title)\b.*?</\1\s*>", re.S | re.I)
BLOCK_END = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|header|footer|nav|aside|form|main|pre|blockquote)\b[^>]*>", re.I)
ANY_TAG = re.compile(r"<[!/?a-zA-Z][^>]*>")
TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.S | re.I)
LINK = re.compile(r"<a\s[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)


def digest(data: bytes) -> str:
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def read_headers(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """First line, headers by lower-case name (continued lines joined) and what follows the blank line."""
    head, _, rest = data.partition(b"\r\n\r\n")
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    return first, {name.strip().lower(): value.strip() for name, found, value in (line.partition(":") for line in lines) if found}, rest


def payload(headers: dict[str, str], body: bytes) -> bytes:
    """The body without transfer and content encoding."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        joined = []
        while body:
            size, _, body = body.partition(b"\r\n")
            length = int(size.partition(b";")[0].strip() or b"0", 16)
            if not length:
                break
            joined.append(body[:length])
            body = body[length + 2:]
        body = b"".join(joined)
    coding = headers.get("content-encoding", "").lower()
    return zlib.decompress(body, 47) if coding in ("gzip", "x-gzip", "deflate") else body


def plain_text(html: str) -> str:
    """Visible text: a line for each block, white space within lines as one space."""
    marked = ANY_TAG.sub("", BLOCK_END.sub("\n", NOT_SHOWN.sub(" ", html).replace("\n", " ")))
    return "\n".join(line for part in marked.split("\n") if (line := " ".join(unescape(part).split())))


def build(kind: str, source: dict[str, str], content_type: str, block: bytes, text: str) -> tuple:
    """One derivative record, as the values of FIELDS."""
    refers_to = source["warc-record-id"]
    record_id = f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{kind} {refers_to}')}>"
    values = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": refers_to, "WARC-Target-URI": source.get("warc-target-uri"),
              "WARC-Date": source.get("warc-date"), "WARC-Source-Payload-Digest": source.get("warc-payload-digest"),
              "WARC-Block-Digest": digest(block), "Content-Type": content_type, "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in values.items() if value is not None)
    record = gzip.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n", compresslevel=1, mtime=0)
    return (kind, record_id, refers_to, source.get("warc-target-uri"), source.get("warc-date"), source.get("warc-payload-digest"),
            values["WARC-Block-Digest"], text, record)


def derive(record: bytes | None) -> list[tuple]:
    """Metadata and conversion records of one response record (plain or as a gzip member)."""
    record = bytes(record or b"")
    try:
        version, source, rest = read_headers(gzip.decompress(record) if record[:2] == b"\x1f\x8b" else record)
        if not version.startswith("WARC/") or source.get("warc-type") != "response" or "warc-record-id" not in source:
            return []
        status, headers, body = read_headers(rest[:int(source.get("content-length", len(rest)))])
        body = payload(headers, body)
    except (ValueError, EOFError, OSError, zlib.error):
        return []  # not a whole record
    source.setdefault("warc-payload-digest", digest(body))
    kind = headers.get("content-type", "text/html").lower()
    fields = [("status", status), *((f"source-{name}", value) for name, value in headers.items())]
    html = None
    if kind.startswith(("text/", "application/xhtml")):
        charset = re.search(r"charset=[\"']?([\w-]+)", kind)
        try:
            html = body.decode(charset[1] if charset else "utf-8", "replace")
        except LookupError:
            html = body.decode("utf-8", "replace")
        if title := TITLE.search(html):
            fields.append(("title", " ".join(unescape(title[1]).split())))
        fields += [("outlink", " ".join(unescape("".join(link)).split())) for link in LINK.findall(html)]
    described = "".join(f"{name}: {value}\r\n" for name, value in fields)
    out = [build("metadata", source, "application/warc-fields", described.encode(), described)]
    if html is not None:
        text = html if kind.startswith("text/plain") else plain_text(html)
        out.append(build("conversion", source, "text/plain; charset=utf-8", text.encode("utf-8", "replace"), text))
    return out


def derivative_records(responses: DataFrame, record: str = "record", keep: tuple[str, ...] = ()) -> DataFrame:
    """The derivative records of a column of WARC records, one row each, with the columns in `keep`."""
    ship_with_tasks(sys.modules[__name__])
    kinds = ", ".join(f"{name}: {'binary' if name == 'record' else 'string'}" for name in FIELDS)

    @F.pandas_udf(f"array<struct<{kinds}>>")
    def derived(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for records in batches:
            yield pd.Series([[dict(zip(FIELDS, row)) for row in derive(one)] for one in records], dtype=object)

    found: Column = derived(F.col(f"`{record}`"))
    return responses.select(*keep, F.explode(found).alias("derived")).select(*keep, "derived.*")
