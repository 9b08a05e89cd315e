"""WARC archives of web pages: writing with segments, and reassembly on reading.

A page becomes a ``response`` record: an HTTP response with chunked transfer
framing. Long records are cut into segments. The first segment keeps the type;
``continuation`` records name it as their origin and count on. Of pages with
equal payloads, one is stored and the others become ``revisit`` records.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_kpi.llm.texts import utf8

VERSION = b"WARC/1.1\r\n"
PAGE_TYPES = ("response", "revisit")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(payload[i:i + size]), payload[i:i + size]) for i in range(0, len(payload), size)]
    return b"".join(parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """Undo chunked transfer framing; a broken frame is an error."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(out)
        at = end + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        out.append(body[end + 2:at])
        at += 2


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"%b%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (VERSION, lines.encode(), len(block), block)


def page_records(record_id: str, page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                 date: str, segment_bytes: int, chunk_bytes: int) -> list[bytes]:
    """The WARC records of one page, archived at ``date``: a revisit, or a response in one or more segments."""
    url = None if url is None else url.replace("\r", "%0D").replace("\n", "%0A")
    common = {"WARC-Record-ID": f"<urn:x-page:{record_id}>", "WARC-Date": date, "WARC-Target-URI": url, "X-Page-ID": page_id,
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
        return [_record({"WARC-Type": "revisit", **common, "WARC-Profile": REVISIT_PROFILE, "X-Refers-To-Page-ID": refers_to}, block)]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload, chunk_bytes)
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(parts) == 1:
        return [_record({"WARC-Type": "response", **common}, block)]
    records = [_record({"WARC-Type": "response", **common, "WARC-Segment-Number": 1}, parts[0])]
    for number, part in enumerate(parts[1:], 2):
        records.append(_record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:x-page:{record_id}-{number}>", "WARC-Date": date,
            "WARC-Segment-Origin-ID": common["WARC-Record-ID"], "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}, part))
    return records


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = 16384, chunk_bytes: int = 4096,
                   records_per_file: int = 5000) -> None:
    """Write ``page_id``, ``url`` and ``html`` rows as gzipped WARC files into a new folder.

    Of pages with equal payloads, the one with the largest ``page_id`` is stored in full and
    the others revisit it. Null html is an empty payload. A page without an id is always
    stored in full and is never referred to. Rows that repeat the largest id are all stored.
    A file has at most ``records_per_file`` records, so its size is bounded.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    ids = pages.select("page_id", "digest")
    repeated = ids.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = ids.join(repeated.drop("n"), "digest").where("page_id < refers_to").distinct()
    pages = pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")

    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches):
        task, row = TaskContext.get().partitionId(), 0
        for batch in batches:
            out = []
            columns = [batch.column(name).to_pylist() for name in ("page_id", "url", "refers_to")]
            for page_id, url, refers_to, payload in zip(*columns, utf8(batch.column("html"))):
                row += 1
                # The text writer ends each row with the record's last line feed.
                out += [r[:-1] for r in page_records(f"{task}-{row}", page_id, url, payload, refers_to, date, segment_bytes, chunk_bytes)]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    (pages.mapInArrow(records, "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", records_per_file).option("compression", "gzip").text(folder))


def unpacked(content: bytes) -> bytes:
    """The records of an archive file, which may be plain or have any number of gzip members."""
    return gzip.decompress(content) if content.startswith(b"\x1f\x8b") else content


def _fields(lines: list[bytes]) -> dict[str, str]:
    return {name.decode().strip(): value.decode().strip() for name, _, value in (line.partition(b":") for line in lines)}


def parse_records(data: bytes):
    """The records of one archive file of any WARC 1 version, as pairs of header fields and block."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].split(b"\r\n")
        if not version.startswith(b"WARC/1."):
            raise ValueError("a record does not start where the one before ends")
        fields = _fields(lines)
        start = end + 4
        at = start + int(fields["Content-Length"])
        if data[at:at + 4] != b"\r\n\r\n":
            raise ValueError("a record is longer or shorter than its Content-Length")
        yield fields, data[start:at]
        at += 4


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read WARC files into one row per response or revisit; records of other types are passed over.

    Segments are grouped by the record that they continue, ordered by number and checked
    against the total length. Only segmented records are shuffled. Returns ``page_id``, ``url``,
    ``record_type``, ``refers_to``, ``payload`` (null for revisits), ``payload_bytes`` and
    ``payload_digest``. A payload that does not match its recorded SHA-1 is an error. Page ids are null in archives of other writers, and so
    are sizes and digests that a revisit doesn't state.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    kind = ("origin string, number int, total long, page_id long, url string, record_type string, refers_to long, "
            "digest string, block binary")
    names = [part.strip().split(" ")[0] for part in kind.split(",")]
    number = lambda value: None if value is None else int(value)

    def parsed(segmented: bool):
        def parse(batches):
            for batch in batches:
                for content in batch.column("content").to_pylist():
                    rows = []
                    for f, block in parse_records(unpacked(content)):
                        if ("WARC-Segment-Number" in f) == segmented and (segmented or f["WARC-Type"] in PAGE_TYPES):
                            rows.append((f.get("WARC-Segment-Origin-ID", f["WARC-Record-ID"]), number(f.get("WARC-Segment-Number")),
                                         number(f.get("WARC-Segment-Total-Length")), number(f.get("X-Page-ID")), f.get("WARC-Target-URI"),
                                         f["WARC-Type"], number(f.get("X-Refers-To-Page-ID")), f.get("WARC-Payload-Digest"), block))
                    yield pa.RecordBatch.from_pydict({name: [row[i] for row in rows] for i, name in enumerate(names)}, schema=schema)
        return parse

    schema = pa.schema([("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("page_id", pa.int64()), ("url", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("digest", pa.string()), ("block", pa.binary())])
    segments = files.mapInArrow(parsed(True), kind)
    first = lambda name: F.max(F.when(F.col("number") == 1, F.col(name))).alias(name)
    joined = (segments.groupBy("origin").agg(
        F.sort_array(F.collect_list(F.struct("number", "block"))).alias("parts"), F.max("total").alias("total"),
        *[first(name) for name in ("page_id", "url", "record_type", "refers_to", "digest")])
        .withColumn("block", F.aggregate(F.transform("parts", lambda p: p["block"]), F.lit(b""), lambda a, b: F.concat(a, b)))
        .withColumn("block", F.when((F.length("block") == F.col("total")) & (F.element_at("parts", -1)["number"] == F.size("parts")), F.col("block"))
                    .otherwise(F.raise_error(F.concat(F.lit("segments are missing from record "), "origin")))))
    wanted = ["page_id", "url", "record_type", "refers_to", "digest", "block"]
    records = files.mapInArrow(parsed(False), kind).select(wanted).unionByName(joined.where(F.col("record_type").isin(*PAGE_TYPES) | F.col("record_type").isNull()).select(wanted))

    def decode(batches):
        for batch in batches:
            payloads, sizes, digests = [], [], []
            for record_type, digest, block in zip(*[batch.column(n).to_pylist() for n in ("record_type", "digest", "block")]):
                head, _, body = block.partition(b"\r\n\r\n")
                fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(b":") for line in head.split(b"\r\n")[1:])}
                size = fields.get(b"content-length")
                payload = None
                if record_type == "response":
                    payload = dechunked(body) if fields.get(b"transfer-encoding", b"").lower() == b"chunked" else body
                    found = payload_digest(payload)
                    # Some writers take the digest before they undo the chunks.
                    if digest and digest.startswith("sha1:") and digest[5:] != found and digest[5:] != payload_digest(body):
                        raise ValueError("a payload does not match its digest")
                    digest = found
                payloads.append(payload)
                sizes.append(len(payload) if payload is not None else None if size is None else int(size))
                digests.append(digest and digest.removeprefix("sha1:"))
            kept = [batch.column(n) for n in ("page_id", "url", "record_type", "refers_to")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(payloads, pa.binary()), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
                                             ["page_id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"])

    return records.mapInArrow(decode, "page_id long, url string, record_type string, refers_to long, payload binary, "
                                      "payload_bytes long, payload_digest string")
