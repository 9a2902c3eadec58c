"""Deterministic WARC archives of crawled pages, and reading them back.

Records are range-sorted by page, written in shards that roll over by compressed size,
and given regenerated headers and digests. A shard is written under a temporary name
and renamed; only shards listed in the manifest, which is committed last, are read.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.shared import read_texts, stored
from starmart.session import work_folder

LEAST_SHARED = 1000
SHARD_BYTES = 16 << 20
TASK_BYTES = 128 << 20
CHUNK = 1 << 16
# Every record carries this date unless the caller names the crawl's own, so that reruns agree.
CRAWL_DATE = "2024-01-01T00:00:00Z"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, bytes long"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary")


def _record(page_id, url, payload: bytes, digest: str, copy: int, refers_to, date: str) -> bytes:
    """One compressed record: an HTTP response, or a revisit with its headers alone."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    name = "none" if page_id is None else page_id
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{name}:{digest}:{copy}>"), ("WARC-Date", date)]
    if url is not None:
        # A line break in an address would end the header.
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Profile", IDENTICAL), ("WARC-Refers-To", f"<urn:page:{refers_to}:{digest}:0>")]
    fields += [("WARC-Payload-Digest", f"sha1:{digest}"),
               ("WARC-Block-Digest", f"sha1:{hashlib.sha1(block).hexdigest()}"),
               ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


class _Shards:
    """Writes records to files that roll over, each renamed when complete."""

    def __init__(self, folder: str, part: int, limit: int):
        self.files, self.base = fs.FileSystem.from_uri(folder)
        self.part, self.limit, self.number, self.out, self.done = part, limit, 0, None, []

    def add(self, record: bytes) -> None:
        if self.out is None:
            self.temporary = f"{self.base}/.{uuid.uuid4().hex}.tmp"
            self.out, self.records, self.size = self.files.open_output_stream(self.temporary), 0, 0
        self.out.write(record)
        self.records, self.size = self.records + 1, self.size + len(record)
        if self.size >= self.limit:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            name = f"pages-{self.part:06d}-{self.number:04d}.warc.gz"
            self.files.move(self.temporary, f"{self.base}/{name}")
            self.done.append((name, self.records, self.size))
            self.out, self.number = None, self.number + 1


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, date: str = CRAWL_DATE) -> DataFrame:
    """Write one record for every row of ``pages`` (page_id, url, html); return the manifest.

    ``folder`` is a new folder, as a URI, on storage all executors reach. A null html is
    an empty payload. Of equal payloads of 1000 bytes or more, the largest page_id keeps
    the payload and the others revisit it; among repeated rows of that page the first
    keeps it. Smaller payloads are all kept. A null url leaves out the address.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn(
        "digest", F.sha1("payload"))
    shared = (rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest")
              .agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1"))
    shared = stored(shared, "shared-payloads").drop("n")
    # A note of what a page refers to is sorted next to the page, so that payloads move once.
    notes = (rows.select("page_id", "digest").join(shared, "digest")
             .select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"),
                     "digest", "keeper").distinct())
    lines = (rows.withColumn("keeper", F.lit(None).cast("long")).unionByName(notes)
             .repartitionByRange("page_id", "digest")
             .sortWithinPartitions("page_id", "digest", F.desc_nulls_last("keeper"), "url"))

    def write(batches):
        shards = _Shards(folder, TaskContext.get().partitionId(), shard_bytes)
        last, copy, keeper, noted = None, 0, None, False
        for batch in batches:
            for row in zip(*batch.columns):
                page_id, url, payload, digest, own_keeper = (value.as_py() for value in row)
                if (page_id, digest) != last:
                    last, copy, keeper, noted = (page_id, digest), 0, None, False
                if payload is None:
                    keeper, noted = own_keeper, True
                    continue
                revisits = noted and (copy > 0 or page_id != keeper)
                shards.add(_record(page_id, url, payload, digest, copy, keeper if revisits else None, date))
                copy += 1
        shards.close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([d[i] for d in shards.done], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64()))],
            names=["file", "records", "bytes"])

    files, base = fs.FileSystem.from_uri(folder)
    files.create_dir(base, recursive=True)
    lines.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _members(stream):
    """The decompressed members of a gzip stream, one at a time."""
    unzip, parts, data = zlib.decompressobj(31), [], stream.read(CHUNK)
    while data:
        parts.append(unzip.decompress(data))
        data = unzip.unused_data
        if unzip.eof:
            yield b"".join(parts)
            unzip, parts = zlib.decompressobj(31), []
        data = data or stream.read(CHUNK)
    if parts:
        raise ValueError("archive ends within a record")


def parse_record(record: bytes) -> tuple:
    """The fields of RECORD; raises ValueError when a digest does not fit its content."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    if f"sha1:{hashlib.sha1(block).hexdigest()}" != fields["WARC-Block-Digest"]:
        raise ValueError(f"damaged block in {fields['WARC-Record-ID']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    page = lambda name: None if (n := fields[name].split(":")[2]) == "none" else int(n)
    return (page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"],
            None if response else page("WARC-Refers-To"), size, digest, payload if response else None)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [c.split() for c in RECORD.split(", ")]
    columns = [pa.array(values, kinds[kind]) for values, (_, kind) in zip(zip(*rows), fields)]
    return pa.RecordBatch.from_arrays(columns, names=[name for name, _ in fields])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the shards listed in the manifest, checked against its digests.

    The payload of a revisit is null; its size and digest are those of the full payload.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    count, size = manifest.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    # A list of names is small whatever the archives hold, so the number of tasks follows their bytes.
    tasks = max(1, min(count, 4 * spark.sparkContext.defaultParallelism), size // TASK_BYTES)

    def parse(batches):
        files, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with files.open_input_stream(f"{base}/{name}", compression=None) as stream:
                    for member in _members(stream):
                        rows.append(parse_record(member))
                        held += len(member)
                        if held > 4 << 20:
                            yield _batch(rows)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows)

    return manifest.select("file").repartition(tasks).mapInArrow(parse, RECORD)


def run_archive_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Archive all pages and list the records read back."""
    folder = work_folder(spark, "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    write_archives(read_texts(spark, location, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
