"""Web archives with an index: write WARC files, read selected records back.

``write_archives`` stores every page as one gzip member of a WARC 1.1 file
and returns an index: file, offset, length, URL and digest per record.
``read_records`` takes any selection of index rows, sorts it by place and
fetches neighbouring records with one byte-range read.

Both use pyarrow's file systems, so the folder can be any store that
``pyarrow.fs.FileSystem.from_uri`` reaches (a shared disk, S3, GCS, HDFS).
"""

from __future__ import annotations

import hashlib
import uuid
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotfeed.llm.common import scratch_path, stored

INDEX = "page_id long, url string, record_type string, digest string, file string, offset long, length long"
RECORD = "page_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, payload binary"
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or a plain path."""
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def record_bytes(page_id, url, payload: bytes, digest: str, refers_to) -> bytes:
    """One WARC record as a gzip member.

    A revisit keeps the HTTP header, and so the payload's length, but not the payload.
    """
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}",
            *([f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"] if revisit else []),
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    z = zlib.compressobj(3, zlib.DEFLATED, 31)
    return z.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + z.flush()


def parse_record(member: bytes) -> dict:
    """Fields of :data:`RECORD` from one gzip member; the digest is recomputed where there is a payload."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[:int(fields["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    page = lambda name: int(fields[name][len("<urn:page:"):-1]) if fields.get(name, "<urn:page:None>") != "<urn:page:None>" else None
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": page("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "url": fields["WARC-Target-URI"], "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
            "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, file_mb: int = 512) -> DataFrame:
    """Write every page (page_id, url, html) as a WARC record; return the stored index.

    Of pages with equal html of at least 100 bytes, the one with the smallest
    page_id is the response and the others are revisits of it.  Null html is
    an empty payload, a null url an empty target, a null page_id is read back
    as null; repeated rows are repeated records, and those of the smallest page_id are all responses.

    Every task writes files with names of its own, and only the files of
    tasks that finished are in the index, so a repeated task does no harm.
    """
    html = F.coalesce("html", F.lit(""))
    p = pages.select("page_id", "url", html.alias("html"))
    digest = F.sha2(F.col("html").cast("binary"), 256)
    first = p.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy(digest.alias("digest")).agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    p = p.withColumn("digest", digest).join(first, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to"))

    def write(batches):
        store, root = opened(folder)
        store.create_dir(root, recursive=True)
        out, name, at = None, None, 0
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if out is None or at >= file_mb << 20:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                data = record_bytes(row["page_id"], row["url"], row["html"].encode(), row["digest"], row["refers_to"])
                out.write(data)
                index.append({"page_id": row["page_id"], "url": row["url"], "digest": row["digest"], "file": name, "offset": at,
                              "length": len(data), "record_type": "response" if row["refers_to"] is None else "revisit"})
                at += len(data)
            yield pa.RecordBatch.from_pylist(index, schema=INDEX_ARROW)
        if out is not None:
            out.close()

    return stored(p.mapInArrow(write, INDEX), "warc-index")


INDEX_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("digest", pa.string()),
                         ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
RECORD_ARROW = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                          ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def read_records(index: DataFrame, folder: str, payloads: bool = True, gap: int = 1 << 16, most: int = 8 << 20) -> DataFrame:
    """Fetch the records of the given index rows.

    Index rows are small, so the number of tasks follows from the length of
    the records: one for every ``most`` bytes.  Rows are dealt out by file and
    region of as many bytes and sorted by offset; records with at most ``gap`` bytes between them share one read of up to ``most``
    bytes (a longer record is read alone).  Without ``payloads`` the payload
    column is null.
    """
    places = index.select("file", "offset", "length")
    tasks = -(-(index.agg(F.sum("length").alias("n")).first()["n"] or 1) // most)
    places = places.repartition(tasks, "file", F.floor(F.col("offset") / most)).sortWithinPartitions("file", "offset")

    def fetch(batches):
        store, root = opened(folder)
        open_name, source = None, None

        def records(run):
            nonlocal open_name, source
            if run[0]["file"] != open_name:
                if source is not None:
                    source.close()
                open_name, source = run[0]["file"], store.open_input_file(f"{root}/{run[0]['file']}")
            start = run[0]["offset"]
            data = source.read_at(run[-1]["offset"] + run[-1]["length"] - start, start)
            rows = []
            for r in run:
                row = parse_record(data[r["offset"] - start:r["offset"] - start + r["length"]])
                rows.append(row if payloads else row | {"payload": None})
            return pa.RecordBatch.from_pylist(rows, schema=RECORD_ARROW)

        run = []
        for batch in batches:
            for r in batch.to_pylist():
                if run and (r["file"] != run[-1]["file"] or r["offset"] - run[-1]["offset"] - run[-1]["length"] > gap
                            or r["offset"] + r["length"] - run[0]["offset"] > most):
                    yield records(run)
                    run = []
                run.append(r)
        if run:
            yield records(run)

    return places.mapInArrow(fetch, RECORD)


def archived_pages(spark, folder: str) -> DataFrame:
    """Archive all pages and describe every record as read back from the archives."""
    archive = scratch_path(spark, "warc")
    index = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    return read_records(index, archive, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
