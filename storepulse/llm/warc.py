"""WARC archives with an index that is read first.

Tasks write gzip-compressed archives and return one index row per record:
archive, offset, length, URL and payload digest.  Reading starts from selected
index rows, sorted by place, and fetches neighbouring records in one range.
"""

from __future__ import annotations

import base64
import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.sources.sinks import materialize, new_run_dir

REVISIT_BYTES = 1000  # shorter payloads are stored each time
GAP, RANGE = 64 << 10, 8 << 20  # bytes skipped and bytes fetched in one read
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, url string, digest string, archive string, offset long, length long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")


def _record(page_id: int, url: str | None, html: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit keeps the HTTP header and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n"
    block = http.encode() + (html if refers_to is None else b"")
    header = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
              "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:  # control characters would end the header line
        clean = re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url)
        header.append(f"WARC-Target-URI: {clean}")
    if refers_to is not None:
        header += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _parse(record: bytes) -> tuple:
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    refers_to = fields.get("WARC-Refers-To")
    return (int(fields["WARC-Record-ID"][10:-1]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
            refers_to and int(refers_to[10:-1]),
            base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
            int(re.search(rb"Content-Length: (\d+)", http)[1]), None if refers_to else payload)


def revisits(pages: DataFrame) -> DataFrame:
    """Pages whose payload another page has too, and the page that stores it: the
    one with the largest id.  Only digests are shuffled."""
    digests = pages.select("page_id", F.sha1(F.col("html").cast("binary")).alias("digest"),
                           F.octet_length("html").alias("bytes")).where(F.col("bytes") >= REVISIT_BYTES)
    stored = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    return digests.join(stored.where("n > 1"), "digest").where("page_id != refers_to").select(
        "page_id", "refers_to")


def write_archives(pages: DataFrame, path: str) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the index.

    A null html is an empty payload.  Every attempt of a task writes an archive
    of its own and only finished attempts reach the index, so a file that a lost
    executor left behind is never read.  ``path`` must be a folder that all
    executors share.
    """
    files, folder = FileSystem.from_uri(path)
    files.create_dir(folder)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = FileSystem.from_uri(path)
        archive = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with files.open_output_stream(archive, compression=None) as out:
            for batch in batches:
                rows = []
                for k in range(batch.num_rows):
                    page_id, url, html, digest, refers_to = (c[k].as_py() for c in batch.columns)
                    member = gzip.compress(_record(page_id, url, html, digest, refers_to, date), 4, mtime=0)
                    out.write(member)
                    rows.append((page_id, url, digest, archive, offset, len(member)))
                    offset += len(member)
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.string(), pa.string(),
                                                                     pa.string(), pa.int64(), pa.int64()])],
                        ["page_id", "url", "digest", "archive", "offset", "length"])

    again = materialize(revisits(pages), f"{path}/revisits")
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest")).join(
        again, "page_id", "left").select("page_id", "url", "html", "digest", "refers_to")
    return materialize(rows.mapInArrow(write, INDEX), f"{path}/index")


def read_records(index: DataFrame, path: str) -> DataFrame:
    """Records of the given index rows, from the archives under ``path``.

    Rows are sorted by archive and offset, and records that lie at most 64 KB
    apart are fetched together, up to 8 MB at once.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(path)
        for batch in batches:
            places = list(zip(*(batch.column(k).to_pylist() for k in range(3))))
            while places:
                archive, begin, length = places[0]
                n, end = 1, begin + length
                while (n < len(places) and places[n][0] == archive and places[n][1] - end <= GAP
                       and sum(places[n][1:]) - begin <= RANGE):
                    end, n = sum(places[n][1:]), n + 1
                with files.open_input_file(archive) as file:
                    data = file.read_at(end - begin, begin)
                rows = [_parse(gzip.decompress(data[at - begin:at - begin + size])) for _, at, size in places[:n]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [
                        pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()])],
                    [field.split()[0] for field in RECORDS.split(", ")])
                places = places[n:]

    return index.select("archive", "offset", "length").repartitionByRange("archive", "offset").sortWithinPartitions(
        "archive", "offset").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page under ``root`` and report each record as read back."""
    path = new_run_dir(spark, "warc")
    index = write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    return read_records(index, path).select(
        "page_id", F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type", "refers_to")
