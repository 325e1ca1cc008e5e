"""Write pages to WARC archives, and read chosen records back by an index.

Every record is a gzip member of its own, so it can be read alone. The index
has the file, offset and length of each record. Reading sorts the wanted
records by place and fetches neighbours with one request.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rancfg.llm.near import small
from rancfg.llm.storage import fresh_path, stored

INDEX = "page_id long, url string, file string, offset long, length long, digest string, record_type string"
#: Bytes between two records that are read rather than skipped, and the most in one request.
GAP, REQUEST = 1 << 16, 1 << 24
#: Bytes of archives that one task reads, roughly.
SHARE = 1 << 24


def _record_id(page_id: int | None) -> str:
    """A record's URI: its page id as the number of a UUID."""
    return f"<urn:uuid:{uuid.UUID(int=page_id % 2**64) if page_id is not None else uuid.uuid4()}>"


def _page_of(record_id: str) -> int:
    number = uuid.UUID(record_id[10:-1]).int
    return number - 2**64 if number >= 2**63 else number


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """The bytes of a response record, or of a revisit record if
    ``refers_to`` is given; the latter has the headers of the response only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]' + chr(39))}")
    head.append(f"WARC-Payload-Digest: sha1:{digest}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {_record_id(refers_to)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(raw: bytes) -> tuple[dict[str, str], int, bytes]:
    """A record's headers, the payload length its response states, and the payload it holds."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    stated = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    return fields, stated, payload


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write one record for each row of ``pages (page_id, url, html)`` below
    ``folder`` and return their index, which is itself written first.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest id is stored and the others refer to it. ``folder`` must
    be a path that all executors share. A task writes to a file with a new
    name, and only files of tasks that succeeded are in the index, so a lost
    executor leaves at most an unused file.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    digests = stored(pages.select("page_id", F.sha1(html).alias("sha1")).where(F.length(html) >= least_bytes), "digests")
    latest = digests.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = stored(digests.join(small(stored(latest, "latest")), "sha1").where("page_id != refers_to").select("page_id", "refers_to").distinct(), "revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        file, at, out = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            rows = []
            out = out or store.open_output_stream(file, compression=None)
            for row in batch.to_pylist():
                payload = (row["html"] or "").encode()
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                member = gzip.compress(make_record(row["page_id"], row["url"], payload, digest, row["refers_to"], date), 3, mtime=0)
                out.write(member)
                kind = "response" if row["refers_to"] is None else "revisit"
                rows.append({"page_id": row["page_id"], "url": row["url"], "file": file, "offset": at, "length": len(member), "digest": digest, "record_type": kind})
                at += len(member)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_INDEX_ARROW)
        if out:
            out.close()

    known = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").join(small(revisits), "page_id", "left")
    return stored(known.mapInArrow(write, INDEX), "index")


_INDEX_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("digest", pa.string()), ("record_type", pa.string())])
_READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def read_archives(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records that ``index`` lists, any part of a full index, from
    the archives below ``folder``.

    A revisit has no payload of its own; its length and digest are those of
    the page it repeats. A record whose payload doesn't match its digest is an
    error. Without ``payloads``, they are checked but not returned.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            wanted, at = batch.to_pylist(), 0
            while at < len(wanted):
                first, to, end = wanted[at], at, wanted[at]["offset"]
                while to < len(wanted) and wanted[to]["file"] == first["file"] and wanted[to]["offset"] <= end + GAP and (to == at or wanted[to]["offset"] + wanted[to]["length"] - first["offset"] <= REQUEST):
                    end = max(end, wanted[to]["offset"] + wanted[to]["length"])
                    to += 1
                if first["file"] != name:
                    name, source = first["file"], store.open_input_file(first["file"])
                data = source.read_at(end - first["offset"], first["offset"])
                rows = [_row(x["page_id"], data[x["offset"] - first["offset"] :][: x["length"]], payloads) for x in wanted[at:to]]
                yield pa.RecordBatch.from_pylist(rows, schema=_READ_ARROW)
                at = to

    places = index.select("page_id", "file", "offset", "length")
    # The index is small where the archives are large, so its own size must not set the number of tasks.
    tasks = 1 + (places.agg(F.sum("length")).first()[0] or 0) // SHARE
    return places.repartition(tasks, "file", F.floor(F.col("offset") / SHARE)).sortWithinPartitions("file", "offset").mapInArrow(fetch, _READ)


_READ_ARROW = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def _row(page_id: int | None, member: bytes, payloads: bool) -> dict[str, object]:
    fields, stated, payload = read_record(gzip.decompress(member))
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the record of page {page_id} is damaged")
    refers_to = _page_of(fields["WARC-Refers-To"]) if kind == "revisit" else None
    return {"page_id": page_id, "payload_bytes": stated, "payload_digest": digest, "record_type": kind, "refers_to": refers_to, "payload": payload if payloads and kind == "response" else None}


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive all ``pages`` in the shared folder and read every record back:
    ``(page_id, payload_bytes, payload_digest, record_type, refers_to)``.

    NULL html is an empty payload, and a NULL url is left out of the record. A
    page with a NULL id is a response, as are rows that repeat the largest id
    of equal payloads.
    """
    folder = fresh_path(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder), folder, payloads=False).drop("payload")
