"""Archives of other writers, and pipeline stages on tables with clashing column names. All pages and texts are made up."""

import gzip
import os

import corpus_pipeline
from retail_kpi.llm import warc


def record(kind, block, version="1.0", **fields):
    lines = "".join(f"{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items())
    return f"WARC/{version}\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{kind}>\r\n{lines}Content-Length:{len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_mixed_records_in_many_members(spark, scratch):
    page = b"HTTP/1.1 200 OK\r\ncontent-type:text/html\r\n\r\n<p>one</p>"
    parts = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n3\r\ntwo\r\n0\r\n\r\n"
    records = [
        record("warcinfo", b"software: by hand\r\n"), record("request", b"GET / HTTP/1.1\r\n\r\n"),
        record("response", page, WARC_Target_URI="http://a.example/", WARC_Payload_Digest="sha1:" + warc.payload_digest(b"<p>one</p>")),
        record("response", parts[:30], "1.1", WARC_Target_URI="http://b.example/", WARC_Segment_Number=1).replace(b"<urn:response>", b"<urn:long>"),
        record("continuation", parts[30:], "1.1", WARC_Segment_Origin_ID="<urn:long>", WARC_Segment_Number=2, WARC_Segment_Total_Length=len(parts)),
        record("revisit", b"HTTP/1.1 200 OK\r\n\r\n", WARC_Target_URI="http://c.example/"),
    ]
    with open(os.path.join(scratch, "members.warc.gz"), "wb") as file:
        file.write(b"".join(map(gzip.compress, records)))
    with open(os.path.join(scratch, "plain.warc"), "wb") as file:
        file.write(records[0] + records[2])
    found = sorted((r.url, r.record_type, r.payload and bytes(r.payload), r.payload_bytes) for r in warc.read_archives(spark, scratch).collect())
    one = ("http://a.example/", "response", b"<p>one</p>", 10)
    assert found == [one, one, ("http://b.example/", "response", b"two", 3), ("http://c.example/", "revisit", None, None)]


def test_written_records_have_a_date(spark, scratch):
    warc.write_archives(spark.createDataFrame([(1, "u", "x" * 300), (2, "u", "y")], "page_id long, url string, html string"), scratch + "/out", segment_bytes=100)
    texts = [open(os.path.join(scratch, "out", name), "rb").read() for name in os.listdir(scratch + "/out") if name.endswith(".gz")]
    fields = [f for text in texts for f, _ in warc.parse_records(warc.unpacked(text))]
    assert len(fields) > 3 and all(len(f["WARC-Date"]) == 20 for f in fields)


def test_repeated_passages_keep_a_column_of_that_name(spark):
    passage = "a made-up passage of well over fifty bytes that two documents share"
    docs = spark.createDataFrame([(1, passage, "mine"), (2, "é " + passage + " end", "yours"), (3, None, None)], "doc_id long, text string, repeats string")
    found = corpus_pipeline.remove_repeated_passages(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [(1, passage, "mine"), (2, "é  end", "yours"), (3, None, None)]
