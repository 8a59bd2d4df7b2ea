"""Derived records of a web archive.

For each HTTP response record, two further records are built: ``conversion``, the page as plain
text, and ``metadata``, what is known of the response. Both refer to the response by its
identifier, carry its target and date, and name each other. Digests are SHA-1 in base 32, as web
archives write them; those of the response are recomputed from its bytes as stored. For the text,
chunks are joined and gzip or deflate is undone. A response whose type holds no text, such as an
image, or whose encoding cannot be undone, has an empty conversion record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.llm.page_text import LEFT_OUT, Node, lines, parse
from tillcast.llm.words import slices

RECORD = """warc_type string, record_id string, refers_to string, concurrent_to string,
            target_uri string, date string, content_type string, source_headers map<string,string>,
            source_digest string, block_digest string, content_length long, block string"""
#: What a plain-text copy of a page leaves out; menus and the like stay.
UNSEEN = LEFT_OUT & {"head", "script", "style", "template", "title", "noscript", "svg", "object", "iframe"}


#: Content types that hold text; a response without a type is read as a page.
TEXT_TYPE = re.compile(r"\s*(?:$|;|text/|[^;]*(?:html|xml|json|javascript|ecmascript|yaml)\b)", re.I)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers by their lower-case name, and payload of an HTTP response."""
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers: dict[str, str] = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if colon:
            name = name.strip().lower()
            headers[name] = f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
    return status, headers, payload


def _show_all(node: Node) -> None:
    for n in node.elements():
        n.skip = n.tag in UNSEEN
        _show_all(n)


def _joined_chunks(data: bytes) -> bytes:
    """The content of a chunked body, also of one cut off; bodies stored without chunks stay."""
    out, at = [], 0
    while True:
        end = data.find(b"\r\n", at)
        size = re.fullmatch(rb"\s*([0-9a-fA-F]+)\s*(?:;.*)?", data[at:end]) if end >= 0 else None
        if not size:
            return b"".join(out) if out else data
        length = int(size[1], 16)
        if not length:
            return b"".join(out)
        out.append(data[end + 2:end + 2 + length])
        at = end + 4 + length


def _inflated(data: bytes, bits: int) -> bytes | None:
    """What can be read of compressed data, None if it is not in this format."""
    out, rest = [], data
    while rest:
        member = zlib.decompressobj(bits)
        try:
            for k in range(0, len(rest), 1 << 14):
                out.append(member.decompress(rest[k:k + (1 << 14)]))
                if member.eof:
                    rest = member.unused_data + rest[k + (1 << 14):]
                    break
            else:
                break
        except zlib.error:
            break
    return b"".join(out) if any(out) or rest is not data else None


def content(headers: dict[str, str], payload: bytes) -> bytes:
    """The payload without its transfer and content encodings; empty for unknown encodings."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        payload = _joined_chunks(payload)
    encodings = f"{headers.get('content-encoding', '')},{headers.get('transfer-encoding', '')}".lower()
    for name in reversed([e.strip() for e in encodings.split(",")]):
        if name in ("gzip", "x-gzip"):
            # Archives may keep the header of a body that they stored unpacked.
            payload = (_inflated(payload, 31) or b"") if payload[:2] == b"\x1f\x8b" else payload
        elif name == "deflate":
            plain = _inflated(payload, 15)
            plain = _inflated(payload, -15) if plain is None else plain
            payload = payload if plain is None else plain
        elif name not in ("", "identity", "chunked"):
            return b""
    return payload


def plain_text(headers: dict[str, str], payload: bytes) -> str:
    """All visible text of a payload, one line for each block."""
    if not TEXT_TYPE.match(headers.get("content-type", "")):
        return ""
    payload = content(headers, payload)
    charset = re.search(r"charset=\"?([\w-]+)", headers.get("content-type", ""))
    try:
        text = payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        text = payload.decode("utf-8", "replace")
    if "html" not in (headers.get("content-type") or "html").lower():
        return text
    root = parse(text)
    _show_all(root)
    return "\n".join(line for _, _, line in lines(root))


def derived_records(record_id: str, uri: str | None, date: str | None, block: bytes | None) -> list[dict]:
    """The conversion and the metadata record of one response."""
    status, headers, payload = split_response(block or b"")
    new_id = lambda kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {record_id}')}>"
    source = digest(payload)
    fields = {"http-status": status, "payload-digest": source, "payload-length": str(len(payload)),
              **{f"http-{k}": v for k, v in headers.items()}}
    blocks = {"conversion": ("text/plain", plain_text(headers, payload)),
              "metadata": ("application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields.items()))}
    ids = {kind: new_id(kind) for kind in blocks}
    out = []
    for (kind, (content_type, text)), other in zip(blocks.items(), ("metadata", "conversion")):
        data = text.encode()
        out.append({"warc_type": kind, "record_id": ids[kind], "refers_to": record_id,
                    "concurrent_to": ids[other], "target_uri": uri, "date": date,
                    "content_type": content_type, "source_headers": list(headers.items()),
                    "source_digest": source, "block_digest": digest(data),
                    "content_length": len(data), "block": text})
    return out


def derive(responses: DataFrame) -> DataFrame:
    """Two records for each row of ``responses`` (``record_id, target_uri, date, block``).

    A NULL or empty block gives records of an empty page. Other columns are not read; rows
    without a ``record_id`` cannot be referred to and are left out.
    """
    types = {"source_headers": pa.map_(pa.string(), pa.string()), "content_length": pa.int64()}
    schema = pa.schema([(f.split()[0], types.get(f.split()[0], pa.string()))
                        for f in re.sub(r"<.*?>", "", RECORD).split(",")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "block")):
            rows = zip(*(c.to_pylist() for c in part.columns))
            yield pa.RecordBatch.from_pylist([r for row in rows for r in derived_records(*row)], schema)

    return responses.where("record_id is not null").select(
        "record_id", "target_uri", "date", "block").mapInArrow(run, RECORD)
