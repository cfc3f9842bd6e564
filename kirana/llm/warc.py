"""Derived records of web archives: metadata and plain text for every response.

Each response gives two records in the WARC 1.0 format.  The metadata record holds a JSON object with
the page's title and links and the source's headers; the conversion record holds the page's text.
Both name the response they refer to, repeat its address, date and payload digest, and carry a digest
of their own block.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE = ["record_id", "target_uri", "date", "headers", "payload"]
DERIVED = ["record_id", "record_type", "refers_to", "target_uri", "date", "refers_to_digest", "block_digest", "record"]
#: Ends every record; Spark's text writer puts it behind each row.
RECORD_END = "\r\n\r\n"

# Every pattern takes an open comment, tag or quote to the end of the page, so each match moves on and none is tried twice.
_mark = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|"
                   r"<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<fields>(?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?)*+)(?:>|\Z)",
                   re.S | re.I)
_field = re.compile(r"([^\s=/]++)(?:\s*+=\s*+(?:\"([^\"]*+)(?:\"|\Z)|'([^']*+)(?:'|\Z)|([^\s\"']\S*+)))?", re.S)
_close = {name: re.compile(rf"</{name}(?=[\s/>]|\Z)", re.I) for name in ("script", "style", "template", "noscript", "title")}
_breaking = frozenset("address article aside blockquote br dd div dl dt fieldset footer form h1 h2 h3 h4 h5 h6 head header hr li "
                      "main nav ol option p pre section table td th title tr ul".split())


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _target(fields: str) -> str | None:
    """The value of the first ``href`` among a tag's attributes."""
    for field in _field.finditer(fields):
        if field[1].lower() == "href":
            return html.unescape(field[field.lastindex]).strip() if field.lastindex > 1 else None
    return None


def page_parts(page: str) -> tuple[str, list[str], str]:
    """The title, link targets and visible text of a page, one line per block of text.

    The page is read once from start to end.  A tag, comment or script that is never closed reaches to
    the end of the page, as in a browser; a title that is never closed is ordinary text.
    """
    title, links, text, at, last_title = None, [], [], 0, len(page)
    while mark := _mark.search(page, at):
        text.append(page[at:mark.start()])
        at, name = mark.end(), (mark["name"] or "").lower()
        text.append("\n" if name in _breaking else "" if name else " ")
        if mark["end"] or not name:
            continue
        if name == "a" and (target := _target(mark["fields"])) is not None:
            links.append(target)
        elif name in _close and (name != "title" or at < last_title):
            close = _close[name].search(page, at)
            if name != "title":
                text.append(" ")
                at = close.start() if close else len(page)
            elif close:
                title = _mark.sub("", page[at:close.start()]) if title is None else title
                at = close.start()
            else:
                last_title = at
    text.append(page[at:])
    lines = (" ".join(line.split()) for line in html.unescape("".join(text)).split("\n"))
    return " ".join(html.unescape(title or "").split()), links, "\n".join(filter(None, lines))


def _record(kind: str, content_type: str, response: dict, payload_digest: str, block: bytes) -> tuple:
    source = response["record_id"] or ""
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>"
    fields = [("WARC-Type", kind), ("WARC-Record-ID", name), ("WARC-Refers-To", response["record_id"]),
              ("WARC-Target-URI", response["target_uri"]), ("WARC-Date", response["date"]),
              ("WARC-Refers-To-Payload-Digest", payload_digest), ("WARC-Block-Digest", _digest(block)),
              ("Content-Type", content_type), ("Content-Length", len(block))]
    head = "".join(f"{key}: {' '.join(str(value).split())}\r\n" for key, value in fields if value is not None)
    return (name, kind, response["record_id"], response["target_uri"], response["date"], payload_digest, _digest(block),
            b"WARC/1.0\r\n" + head.encode() + b"\r\n" + block)


def derived_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for each row (record_id, target_uri, date, headers, payload).

    ``headers`` maps names to values and ``payload`` is the page as text.  A null payload counts as
    an empty page; null fields are left out of a record's head, null headers become an empty object.
    Repeated responses give repeated records with the same identifiers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                rows = []
                for response in batch.slice(start, 200).to_pylist():
                    page = response["payload"] or ""
                    title, links, text = page_parts(page)
                    digest = _digest(page.encode())
                    about = {"title": title, "links": links, "headers": dict(response["headers"] or []),
                             "payload-digest": digest, "payload-length": len(page.encode())}
                    rows.append(_record("metadata", "application/json", response, digest,
                                        json.dumps(about, ensure_ascii=False).encode()))
                    rows.append(_record("conversion", "text/plain; charset=utf-8", response, digest, text.encode()))
                kinds = [pa.string()] * 7 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], DERIVED)

    return responses.select(*RESPONSE).mapInArrow(run, ", ".join(f"{name} string" for name in DERIVED[:-1]) + ", record binary")


def write_records(records: DataFrame, folder: str, compression: str = "none") -> None:
    """Write ``records`` as WARC files to the new ``folder``, one file per task."""
    (records.select(F.col("record").cast("string").alias("value")).write.option("lineSep", RECORD_END)
     .option("compression", compression).text(folder))
