"""Web archives (WARC 1.1) in which a payload is stored once.

A crawl fetches the same payload again and again. ``write_crawl`` stores every
page as a response record. ``resolve_revisits`` then looks at the records'
headers alone: they are shuffled by payload digest, and each later record of a
payload is joined to the first one. ``write_deduplicated`` reads the records
where they lie, in storage order, and writes new archives with fresh headers,
in which later records are revisits that name the original and carry no payload.
Payloads are never shuffled.

Archives are files of gzip members, one per record, as other tools expect. Tasks
write them under names of their own and report what they hold; an index lists
the files of the attempts that succeeded, so what a lost or repeated task wrote
besides is never read. Folders are paths or URIs that every executor reaches.

``page_id`` may be null or repeated; null is last where the smallest one counts.
A null ``html`` is an empty payload. A null ``url`` gives a record without target.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.llm.staging import staged

#: Size at which an archive is closed, in compressed bytes.
ARCHIVE_BYTES = 256 << 20
#: Tasks that rewrite or read archives, at most.
MAX_TASKS = 10_000
#: A payload counts as hot if more than one in this many records has it, so there are fewer hot payloads than this.
HOT_SHARE = 1000

RESPONSE, REVISIT = "response", "revisit"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, url string, payload_digest string, payload_bytes long, record_id string, date string, path string, offset long, size long"
RECORD = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, fields: dict, block: bytes) -> bytes:
    """A record as one gzip member; fields without value are left out, line breaks in values are percent-encoded."""
    head = {"WARC-Type": kind, **fields, "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in head.items() if value is not None]
    text = "\r\n".join(["WARC/1.1", *(line.replace("\r", "%0D").replace("\n", "%0A") for line in lines), "", ""])
    return zlib.compress(text.encode() + block + b"\r\n\r\n", 1, 31)


def http_head(payload_bytes: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()


def records(file) -> Iterator[tuple[dict, bytes]]:
    """Header fields and block of each record of an archive, read one at a time."""
    with gzip.GzipFile(fileobj=file) as data:
        while version := data.readline():
            if not version.startswith(b"WARC/1."):
                raise ValueError(f"expected a WARC record, found {version[:40]!r}")
            fields = {}
            while line := data.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            block = data.read(int(fields["Content-Length"]))
            if data.read(4) != b"\r\n\r\n":
                raise ValueError(f"record {fields.get('WARC-Record-ID')} is cut off")
            yield fields, block


class Archives:
    """Archives that one task writes, each closed at ``ARCHIVE_BYTES``."""

    def __init__(self, folder: str):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.store.create_dir(self.root)
        self.file = None

    def add(self, member: bytes) -> tuple[str, int, int]:
        """Store a record; its path, offset and size."""
        if self.file is None or self.offset >= ARCHIVE_BYTES:
            self.close()
            self.path, self.offset = f"{self.root}/{uuid.uuid4().hex}.warc.gz", 0
            self.file = self.store.open_output_stream(self.path, compression=None)
        self.file.write(member)
        self.offset += len(member)
        return self.path, self.offset - len(member), len(member)

    def close(self) -> None:
        if self.file is not None:
            self.file.close()


def rows_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def arrow_schema(ddl: str) -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def write_crawl(pages: DataFrame, folder: str) -> DataFrame:
    """Write a response record for each row of ``pages`` (``page_id``, ``url``, ``html``); return the index of records."""
    date, schema = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"), arrow_schema(INDEX)

    def write(batches):
        archives = Archives(folder)
        for batch in batches:
            rows = []
            for page_id, url, html in zip(*(batch.column(i) for i in range(3))):
                page_id, url, payload = page_id.as_py(), url.as_py(), (html.as_py() or "").encode()
                digest, record_id = payload_digest(payload), f"<urn:uuid:{uuid.uuid4()}>"
                fields = {"WARC-Record-ID": record_id, "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}", "Page-ID": page_id}
                place = archives.add(record(RESPONSE, fields, http_head(len(payload)) + payload))
                rows.append((page_id, url, digest, len(payload), record_id, date, *place))
            yield rows_of(rows, schema)
        archives.close()

    listed = pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(write, INDEX)
    return staged(listed, "crawl-index")


def resolve_revisits(index: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``index`` plus ``original``: the first record with the same payload, null for that one itself.

    The first record is that with the smallest ``page_id``. Payloads under
    ``min_bytes`` are left as they are. Payloads that very many records share
    are few, so their originals are broadcast and their records stay where they
    are; all others meet in a shuffle.
    """
    place = F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "record_id", "url", "date")
    shared = index.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("original"))
    shared = staged(shared.where("n > 1"), "shared-payloads")
    is_hot = F.col("n") * HOT_SHARE > index.count()
    hot, others = F.broadcast(shared.where(is_hot).drop("n")), shared.where(~is_hot).drop("n")
    resolved = index.join(hot, "payload_digest").unionByName(index.join(hot, "payload_digest", "left_anti").join(others, "payload_digest", "left"))
    own = F.col("original.record_id") == F.col("record_id")
    return resolved.withColumn("original", F.when(~own, F.col("original")))


def write_deduplicated(resolved: DataFrame, folder: str) -> DataFrame:
    """Write the records of ``resolved`` into new archives, revisits without payload; return ``path`` and ``size`` of each."""

    def write(batches):
        archives, source, path, sizes = Archives(folder), None, None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["path"] != path:
                    path, source = row["path"], archives.store.open_input_file(row["path"])
                fields = {"WARC-Record-ID": row["record_id"], "WARC-Date": row["date"], "WARC-Target-URI": row["url"],
                          "WARC-Payload-Digest": f"sha1:{row['payload_digest']}", "Page-ID": row["page_id"]}
                if original := row["original"]:
                    fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": original["record_id"], "WARC-Refers-To-Target-URI": original["url"],
                               "WARC-Refers-To-Date": original["date"], "Refers-To-Page-ID": original["page_id"]}
                    member = record(REVISIT, fields, http_head(row["payload_bytes"]))
                else:
                    _, block = next(records(pa.BufferReader(source.read_at(row["size"], row["offset"]))))
                    member = record(RESPONSE, fields, block)
                new_path, offset, size = archives.add(member)
                sizes[new_path] = offset + size
        archives.close()
        yield pa.RecordBatch.from_pydict({"path": pa.array(sizes, pa.string()), "size": pa.array(sizes.values(), pa.int64())})

    tasks = min(MAX_TASKS, max(resolved.sparkSession.sparkContext.defaultParallelism, resolved.select("path").distinct().count()))
    in_place = resolved.repartitionByRange(tasks, "path", "offset").sortWithinPartitions("path", "offset")
    return staged(in_place.mapInArrow(write, "path string, size long"), "archives")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the files in ``archives`` (``path``): its page, type, full payload's digest and size, and payload.

    Digests of stored payloads are checked. A revisit has the digest and size of
    the payload it stands for, ``refers_to``, and no payload.
    """
    schema = arrow_schema(RECORD)
    number = lambda text: None if text is None else int(text)

    def read(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, at = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_stream(at, compression=None) as file:
                    for fields, block in records(file):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        kind, digest, size = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:"), len(payload)
                        if kind == REVISIT:
                            size, payload = int(head.rpartition(b"Content-Length: ")[2]), None
                        elif payload_digest(payload) != digest:
                            raise ValueError(f"payload of {fields['WARC-Record-ID']} in {path} doesn't match its digest")
                        rows.append((number(fields.get("Page-ID")), fields.get("WARC-Target-URI"), kind, digest, size, number(fields.get("Refers-To-Page-ID")), payload if with_payload else None))
                        held += len(block)
                        if held > 4 << 20 or len(rows) == 10_000:
                            yield rows_of(rows, schema)
                            rows, held = [], 0
                yield rows_of(rows, schema)

    tasks = min(MAX_TASKS, max(1, archives.count()))  # a file is work for a task, however short its row
    return archives.select("path").repartitionByRange(tasks, "path").mapInArrow(read, RECORD)
