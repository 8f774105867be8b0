"""Building derived WARC records from archived web responses.

Each response gives two records that name it in ``WARC-Refers-To``: a metadata
record with the response's status, headers, title and digests, and a conversion
record with the page as plain text. The metadata record also names the
conversion. Identifiers follow from the response's own, so a repeated run writes
the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD = (
    "record_id string, type string, refers_to string, target_uri string, date string, content_type string, "
    "block_digest string, source_digest string, block string"
)
_HIDDEN = re.compile(r"(?is)<!--.*?-->|<(script|style|template|noscript)\b.*?</\1\s*>|<head\b.*?</head\s*>")
_TITLE = re.compile(r"(?is)<title\b[^>]*>(.*?)</title\s*>")
_BREAKING = re.compile(r"(?i)</?(?:p|div|br|hr|h[1-6]|li|ul|ol|dl|dt|dd|tr|table|nav|article|section|header|footer|aside|main|form|pre|blockquote)\b[^>]*>")
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;.*)?\Z")
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one line a block."""
    page = _TAG.sub("", _BREAKING.sub("\n", re.sub(r"\s+", " ", _HIDDEN.sub(" ", page))))
    lines = (" ".join(line.split()) for line in html.unescape(page).split("\n"))
    return "\n".join(line for line in lines if line)


def joined_chunks(body: bytes) -> bytes:
    """The content of a chunked body; a body that is not made of chunks is returned as it is.

    A body cut short keeps what arrived. Chunk extensions and trailers are left out.
    """
    chunks, at = [], 0
    while at < len(body):
        end = body.find(b"\r\n", at)
        size = _CHUNK_SIZE.match(body, at, end if end >= 0 else len(body))
        if not size:
            return body
        if end < 0 or not int(size[1], 16):
            break
        at = end + 2 + int(size[1], 16)
        chunks.append(body[end + 2 : at])
        if body[at : at + 2] not in (b"\r\n", b"\r", b""):
            return body
        at += 2
    return b"".join(chunks)


def read_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and decoded body of an HTTP response; bytes without a header are all body."""
    head, gap, body = block.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"HTTP/"):
        return "", [], block
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = [(name.strip(), value.strip()) for name, _, value in (line.partition(":") for line in lines)]
    if any(name.lower() == "transfer-encoding" and value.lower().split(",")[-1].strip() == "chunked" for name, value in headers):
        body = joined_chunks(body)
    if any(name.lower() == "content-encoding" and value.lower() in ("gzip", "x-gzip") for name, value in headers):
        unpacked = zlib.decompressobj(31)
        try:
            body = unpacked.decompress(body) + unpacked.flush()
        except zlib.error:  # the body does not hold what its header says; it is taken as it is
            pass
    return status, headers, body


def _derived(record_id: str | None, uri: str | None, date: str | None, block: bytes | None) -> Iterator[tuple]:
    block = bytes(block or b"")
    status, headers, body = read_response(block)
    kind = next((value for name, value in headers if name.lower() == "content-type"), "")
    charset = re.search(r"(?i)charset=[\"']?([\w.:-]+)", kind)
    try:
        page = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")
    markup = "html" in kind.lower() or not kind
    text = plain_text(page) if markup else page
    title = _TITLE.search(page) if markup else None
    name = f"{record_id}|{uri}|{date}"
    ids = {k: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}|{k}')}>" for k in ("metadata", "conversion")}
    source = digest(block.partition(b"\r\n\r\n")[2] if status else block)
    fields = [("status", status), *((f"header-{n.lower()}", v) for n, v in headers), ("title", " ".join(html.unescape(title[1]).split()) if title else "")]
    fields += [("source-payload-digest", source), ("conversion", ids["conversion"]), ("text-characters", str(len(text)))]
    known = "".join(f"{n}: {v}\r\n" for n, v in fields if v)
    for k, kind_, content in (("metadata", "application/warc-fields", known), ("conversion", "text/plain; charset=utf-8", text)):
        yield ids[k], k, record_id, uri, date, kind_, digest(content.encode("utf-8", "replace")), source, content


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for each of ``responses(record_id, target_uri, date, block)``.

    ``block`` holds the HTTP response as bytes. Returns ``record_id``, ``type``,
    ``refers_to``, ``target_uri``, ``date``, ``content_type``, ``block_digest``,
    ``source_digest`` (of the response's payload as archived) and ``block``. A
    null or empty block gives empty text; nulls in the other columns are passed
    on. Repeated responses give repeated records. Other columns are not read.
    """

    def derive(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORD.split(", ")]
        for frame in frames:
            for start in range(0, len(frame), 256):
                rows = frame.iloc[start : start + 256].itertuples(index=False, name=None)
                yield pd.DataFrame([r for row in rows for r in _derived(*row)], columns=names)

    columns = [F.col(c).cast("string") for c in ("record_id", "target_uri", "date")]
    return responses.select(*columns, F.col("block").cast("binary")).mapInPandas(derive, RECORD)


def written_records(records: DataFrame) -> DataFrame:
    """``value``: each record as it stands in a WARC file, without the blank lines that end it."""
    fields = [
        ("WARC-Type", "type"), ("WARC-Record-ID", "record_id"), ("WARC-Date", "date"), ("WARC-Target-URI", "target_uri"),
        ("WARC-Refers-To", "refers_to"), ("WARC-Block-Digest", "block_digest"), ("Content-Type", "content_type"),
    ]
    # Fields without a value are left out, as concat is null then and concat_ws skips nulls.
    lines = [F.concat(F.lit(f"{name}: "), F.col(c)) for name, c in fields]
    length = F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string"))
    return records.select(F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, length), F.lit("\r\n\r\n"), F.col("block")).alias("value"))


def write_warc(records: DataFrame, folder: str) -> None:
    """Write derived records as compressed WARC files, one for each partition."""
    written_records(records).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)
