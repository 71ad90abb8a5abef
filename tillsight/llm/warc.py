"""Derivatives of web-archive responses: linked metadata and plain-text conversions.

Every ``response`` record gives a ``metadata`` record (status, headers and digest of
the source, title and outgoing links) and, if it is text, a ``conversion`` record. Both
refer to the response by its id and keep its address and date, so that each can be
traced back. Records are rows; files are read and written by Spark's text source,
which splits large uncompressed archives between tasks.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NAMES = uuid.UUID("6f0c2f6e-54c8-5c0e-9a3c-6f9d1f1b7c55")  # of the ids of derivatives
_DROPPED = re.compile(r"<(script|style|template|noscript|head|nav|svg)\b.*?</\1\s*>|<!--.*?-->", re.S | re.I)
_REST = r"""(?:[^<>"']|"[^"<]*"|'[^'<]*')*+>"""  # of a tag, up to its end
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|header|footer|blockquote|pre|hr|title|dd|dt)\b" + _REST, re.I)
_TAG = re.compile("<[!/?a-z]" + _REST, re.I)
_TITLE = re.compile(r"<title[^<>]*>([^<]*)", re.I)
_LINK = re.compile(r"""<a\s(?:[^<>]*?\s)?href\s*=\s*(?:"([^"<>]*)"|'([^'<>]*)'|([^\s"'<>]+))""", re.I)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)
_CHUNK = re.compile(rb"([0-9a-fA-F]{1,8})[ \t]*(?:;[^\r\n]*)?\r\n")
PAGES = ("text/html", "application/xhtml+xml")


def plain_text(page: str) -> str:
    """The text of an HTML page, a line per block, without menus and scripts."""
    text = _TAG.sub("", _BREAK.sub("\n", _DROPPED.sub(" ", page)))
    lines = (" ".join(line.split()) for line in html.unescape(text).splitlines())
    return "\n".join(line for line in lines if line)


def headers(block: str) -> dict[str, str]:
    """Header fields by lower-case name; folded lines are joined, repeated names too."""
    fields: dict[str, str] = {}
    for line in re.sub(r"\r?\n[ \t]+", " ", block).splitlines()[1:]:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            fields[name] = f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
    return fields


def unchunked(body: bytes) -> bytes:
    """A body sent in chunks, put together. Many archives store it so already under the
    old header: what does not begin with the size of a chunk is returned as it is."""
    parts, at = [], 0
    while size := _CHUNK.match(body, at):
        length = int(size[1], 16)
        if not length:
            break
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts) if parts or size else body


def unpacked(body: bytes, encoding: str) -> bytes | None:
    """A body without its compression, as far as it goes if it is cut short or broken;
    None for kinds that cannot be undone here."""
    for name in reversed([e.strip().lower() for e in encoding.split(",")]):
        if name in ("gzip", "x-gzip") and body[:2] == b"\x1f\x8b":
            body = _inflated(body, 31)
        elif name == "deflate":
            body = _inflated(body, 15) or _inflated(body, -15) or body
        elif name not in ("", "identity", "gzip", "x-gzip"):
            return None
    return body


def _inflated(body: bytes, window: int) -> bytes:
    parts = []
    try:
        while body:
            stream = zlib.decompressobj(window)
            # In steps, so that what comes before an error is not lost.
            for at in range(0, len(body), 65536):
                parts.append(stream.decompress(body[at : at + 65536]))
                if stream.eof:
                    break
            body = stream.unused_data + body[at + 65536 :] if stream.eof else b""
    except zlib.error:
        pass
    return b"".join(parts)


def decoded(page: bytes, content_type: str) -> str:
    """A page as text, in the charset of its header, its byte order mark or itself."""
    marks = {codecs.BOM_UTF8: "utf-8-sig", codecs.BOM_UTF16_LE: "utf-16", codecs.BOM_UTF16_BE: "utf-16"}
    marked = next((name for mark, name in marks.items() if page.startswith(mark)), None)
    named = _CHARSET.search(content_type) or _CHARSET.search(page[:4096].decode("latin-1"))
    try:
        return page.decode(marked or (named[1] if named else "utf-8"), "replace")
    except LookupError:
        return page.decode("utf-8", "replace")


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record(kind: str, source: dict[str, str], content_type: str, content: str) -> tuple[str, ...]:
    refers_to, data = source["warc-record-id"], content.encode("utf-8", "replace")
    record_id = f"<urn:uuid:{uuid.uuid5(NAMES, f'{kind} {refers_to}')}>"
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        "WARC-Refers-To": refers_to,
        "WARC-Target-URI": source.get("warc-target-uri"),
        "WARC-Date": source.get("warc-date"),
        "WARC-Block-Digest": digest(data),
        "Content-Type": content_type,
        "Content-Length": str(len(data)),
    }
    head = "\r\n".join(["WARC/1.0", *(f"{k}: {v}" for k, v in fields.items() if v)])
    return record_id, kind, refers_to, source.get("warc-target-uri"), source.get("warc-date"), fields["WARC-Block-Digest"], content, f"{head}\r\n\r\n{data.decode()}"


def derivatives(record: bytes) -> Iterator[tuple[str, ...]]:
    """The metadata record of a response, and its conversion record if it holds text;
    nothing for other records."""
    head, _, block = record.partition(b"\r\n\r\n")
    source = headers(head.decode("utf-8", "replace"))
    if source.get("warc-type", "").lower() != "response" or not source.get("warc-record-id"):
        return
    if source.get("content-length", "").isdigit():
        block = block[: int(source["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    http = http.decode("utf-8", "replace")
    sent = headers(http)
    if "chunked" in sent.get("transfer-encoding", "").lower():
        payload = unchunked(payload)
    body, content_type = unpacked(payload, sent.get("content-encoding", "")), sent.get("content-type", "")
    kind = content_type.partition(";")[0].strip().lower()
    readable = body is not None and (kind.startswith("text/") or kind in PAGES or not kind and b"\0" not in body[:1024])
    page = decoded(body, content_type) if readable else ""
    is_page = kind in PAGES or not kind
    title = _TITLE.search(page) if is_page else None
    about = [("status", http.partition("\r\n")[0]), *((f"http-{k}", v) for k, v in sent.items())]
    about += [("source-payload-digest", source.get("warc-payload-digest") or digest(payload))]
    about += [("source-block-digest", source["warc-block-digest"])] if source.get("warc-block-digest") else []
    about += [("title", " ".join(html.unescape(title[1]).split()))] if title else []
    about += [("outlink", "".join(html.unescape("".join(link)).split())) for link in (_LINK.findall(page) if is_page else [])]
    yield _record("metadata", source, "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in about))
    if readable:
        yield _record("conversion", source, "text/plain; charset=UTF-8", plain_text(page) if is_page else page)


def derivative_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """The derivatives of each response in ``record_col`` (whole WARC records, text or binary):
    ``record_id, record_type, refers_to, target_uri, date, block_digest, content, record``.

    Ids are derived from the response's id, so a repeated run gives the same records and
    a repeated row gives repeated ones. Null rows, rows that are no response and
    responses without an id give none. A broken page gives what text it has. Images and
    other data that is no text, or is compressed in a way unknown here, give metadata only.
    """
    columns = ["record_id", "record_type", "refers_to", "target_uri", "date", "block_digest", "content", "record"]

    def each(batches):
        for batch in batches:
            found = [d for r in batch.column(0) if r.is_valid for d in derivatives(r.as_py())]
            arrays = [pa.array(c, pa.string()) for c in zip(*found)] if found else [pa.array([], pa.string())] * len(columns)
            yield pa.RecordBatch.from_arrays(arrays, columns)

    return records.select(F.col(record_col).cast("binary")).mapInArrow(each, ", ".join(f"{c} string" for c in columns))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files, one per row in ``record`` (binary)."""
    parts = spark.read.option("lineSep", "\r\n\r\nWARC/").text(path)
    record = F.col("value").cast("binary")
    whole = F.when(F.col("value").startswith("WARC/"), record).otherwise(F.concat(F.lit(b"WARC/"), record))
    return parts.where("value <> ''").select(whole.alias("record"))


def write_warc(records: DataFrame, path: str, record_col: str = "record") -> None:
    """Writes text records as WARC files, one per task."""
    records.select(record_col).write.option("lineSep", "\r\n\r\n").text(path)
