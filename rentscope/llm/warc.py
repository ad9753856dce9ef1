"""Web archives: writing captures as WARC records and assembling them again.

A capture is a transaction of three records, each a gzip member of its own: the
response (or a revisit, where an identical payload is stored elsewhere), its
request, and a metadata record. The latter two name the first in their
WARC-Concurrent-To field. Archives may hold records in any order and in any file,
so captures are put together by a join on that field.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.columns import open_store, shared_folder

_RECORD = ("record_id string, type string, uri string, date string, concurrent_to string, refers_to string, "
           "payload_digest string, payload_bytes long, http_head string, fields string, payload binary")
_RECORD_ARROW = pa.schema([(f.split()[0], {"long": pa.int64(), "binary": pa.binary()}.get(f.split()[1], pa.string()))
                           for f in _RECORD.split(", ")])
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Compressed bytes read at a time.
READ_BYTES = 1 << 15
#: Payload bytes of records handed on together.
BATCH_BYTES = 1 << 23


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as payload digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int, stated: str, number: int, kind: str) -> str:
    """A stable identifier of one record of a capture, named by its page, payload digest and number among equal ones."""
    return f"<urn:uuid:{hashlib.md5(f'{kind} {page_id} {stated} {number}'.encode()).hexdigest()}>"


def record(fields: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member. Fields without a value are left out."""
    lines = [f"{k}: {v}" for k, v in fields.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def capture(page_id: int, number: int, url: str | None, payload: bytes, same_as: int | None, date: str) -> Iterator[bytes]:
    """The records of one capture; same_as is the page whose first response holds the same payload."""
    url = url and "".join(f"%{ord(c):02X}" if c <= " " else c for c in url)
    stated = digest(payload)
    own = record_id(page_id, stated, number, "capture")
    common = {"WARC-Target-URI": url, "WARC-Date": date}
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    kind = {"WARC-Type": "response"} if same_as is None else {
        "WARC-Type": "revisit", "WARC-Profile": _IDENTICAL, "WARC-Refers-To": record_id(same_as, stated, 0, "capture")}
    yield record({**kind, "WARC-Record-ID": own, **common, "WARC-Payload-Digest": f"sha1:{stated}",
                  "Content-Type": "application/http; msgtype=response"}, http + (payload if same_as is None else b""))
    yield record({"WARC-Type": "request", "WARC-Record-ID": record_id(page_id, stated, number, "request"), **common,
                  "WARC-Concurrent-To": own, "Content-Type": "application/http; msgtype=request"},
                 f"GET {url or '/'} HTTP/1.1\r\n\r\n".encode())
    yield record({"WARC-Type": "metadata", "WARC-Record-ID": record_id(page_id, stated, number, "metadata"), **common,
                  "WARC-Concurrent-To": own, "Content-Type": "application/warc-fields"},
                 f"page-id: {page_id}\r\n".encode())


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> None:
    """Write a capture of every (page_id, url, html) row into WARC files of a new folder.

    Of pages with equal payloads of at least min_bytes, the one with the largest
    page_id is written as a response and the others as revisits of it. A null html
    is an empty payload and a null url is left out of the records. Rows without a
    page_id are left out; rows that repeat one are captures of their own. The table
    ``archives`` in the folder names the finished files.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.coalesce("html", F.lit("")).alias("html")).where("page_id IS NOT NULL")
    keys = pages.where(F.octet_length("html") >= min_bytes).select("page_id", F.unhex(F.sha2("html", 256)).alias("key"))
    newest = keys.groupBy("key").agg(F.max("page_id").alias("same_as"))
    repeats = (keys.join(newest, "key").where("page_id < same_as").distinct().groupBy("page_id")
               .agg(F.map_from_entries(F.collect_list(F.struct("key", "same_as"))).alias("stored")))

    def write(batches):
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        task, count, number, last = TaskContext.get(), 0, 0, None
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        with store.open_output_stream(f"{base}/{name}") as stream:
            for b in batches:
                for page_id, url, html, stored in zip(*(b.column(c).to_pylist() for c in ("page_id", "url", "html", "stored"))):
                    number = number + 1 if (page_id, html) == last else 0
                    last, payload = (page_id, html), html.encode()
                    same_as = dict(stored).get(hashlib.sha256(payload).digest()) if stored else None
                    if same_as is None and number and len(payload) >= min_bytes:
                        same_as = page_id
                    for data in capture(page_id, number, url, payload, same_as, date):
                        stream.write(data)
                        count += 1
        yield pa.RecordBatch.from_pydict({"name": [name], "records": [count]})

    (pages.join(repeats, "page_id", "left").repartition("page_id").sortWithinPartitions("page_id", "html", "url")
     .select("page_id", "url", "html", "stored").mapInArrow(write, "name string, records long")
     .write.parquet(f"{folder}/archives"))


def members(source) -> Iterator[bytes]:
    """The unpacked gzip members of a stream."""
    data, out, unpacker = b"", [], zlib.decompressobj(31)
    while data := data or source.read(READ_BYTES):
        out.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(out)
            out, unpacker = [], zlib.decompressobj(31)
    if any(out):
        raise ValueError("archive ends inside a record")


def parse(data: bytes, payloads: bool = True) -> tuple:
    """A record as a row of the columns of read_records."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block, kind = rest[:int(fields["Content-Length"])], fields["WARC-Type"]
    http, text, payload, stated = None, None, None, fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None
    if kind == "metadata":
        text = block.decode()
    else:
        http, _, payload = block.partition(b"\r\n\r\n")
        http = http.decode()
    if kind == "response" and stated is not None and digest(payload) != stated:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} differs from its digest")
    return (fields["WARC-Record-ID"], kind, fields.get("WARC-Target-URI"), fields["WARC-Date"],
            fields.get("WARC-Concurrent-To"), fields.get("WARC-Refers-To"), stated,
            len(payload) if kind == "response" else None, http, text, payload if payloads and kind == "response" else None)


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in a folder, payloads checked against their digests."""
    def read(batches):
        store, base = open_store(folder)
        for b in batches:
            for name in b.column("name").to_pylist():
                with store.open_input_stream(f"{base}/{name}") as source:
                    rows, held = [], 0
                    for data in members(source):
                        rows.append(parse(data, payloads))
                        held += len(data)
                        if held >= BATCH_BYTES:
                            yield _table(rows)
                            rows, held = [], 0
                    if rows:
                        yield _table(rows)

    files = spark.read.parquet(f"{folder}/archives").select("name")
    return files.repartition(spark.sparkContext.defaultParallelism * 4, "name").mapInArrow(read, _RECORD)


def _table(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RECORD_ARROW)], schema=_RECORD_ARROW)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: capture_id and the structs response, request and metadata.

    ``response`` holds the response or revisit record. A request or metadata record
    that is missing leaves a null struct; one whose response is missing is left out.
    """
    whole = records.where("type IN ('response', 'revisit')").select(
        F.col("record_id").alias("capture_id"),
        F.struct("type", "uri", "date", "refers_to", "payload_digest", "payload_bytes", "http_head", "payload").alias("response"))
    joined = records.where("concurrent_to IS NOT NULL").groupBy(F.col("concurrent_to").alias("capture_id")).agg(
        F.max(F.when(F.col("type") == "request", F.struct("record_id", "uri", "http_head"))).alias("request"),
        F.max(F.when(F.col("type") == "metadata", F.struct("record_id", "fields"))).alias("metadata"))
    return whole.join(joined, "capture_id", "left")


def archives_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every stored page, read the archives back and list each page's record and payload digest."""
    folder = shared_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    pages = captures(read_records(spark, folder, payloads=False)).select(
        F.regexp_extract("metadata.fields", r"page-id: (-?\d+)", 1).cast("long").alias("page_id"), "capture_id",
        "response.type", "response.refers_to", "response.payload_digest", "response.payload_bytes")
    stored = pages.where("type = 'response'").select(
        F.col("capture_id").alias("refers_to"), F.col("page_id").alias("stored_id"), F.col("payload_bytes").alias("stored_bytes"))
    return pages.join(stored, "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "stored_bytes").alias("payload_bytes"), "payload_digest",
        F.col("type").alias("record_type"), F.col("stored_id").alias("refers_to"))
