"""WARC archives with an index of byte ranges, read back range by range.

Each task writes its pages to an archive of its own, one gzip member per record, and
returns where every record lies. The index is stored before anything is read. Readers
sort the chosen records by file and offset and fetch neighbours in one request. Files go
through a file-system URI, so the archives can lie in any store that the cluster shares.
A repeated task writes a new file; the index names only the files of finished tasks.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow._shipping import ship_by_value
from chargeflow.session import work_dir

ship_by_value(__name__)

LEAST_REVISIT_BYTES = 1000
GAP = 64 << 10  # bytes between two records that are read along rather than skipped
MOST_READ = 8 << 20  # most bytes of one request, unless one record is larger
INDEX = "file string, offset long, length long, url string, digest string, page_id {id}"
RECORD = ("page_id {id}, url string, record_type string, refers_to {id}, payload_digest string, "
          "payload_bytes long, payload binary")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def warc_record(page_id, url, payload: bytes, size: int, digest: str, original) -> bytes:
    """One WARC record; a revisit keeps the HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url))
    if original is not None:
        head += [f"WARC-Refers-To: <urn:page:{original}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    head.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of one record; the payload's digest is checked."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page = lambda name: fields.get(name, "")[10:-1] or None
    if fields["WARC-Type"] == "response":
        if len(payload) != size or hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged record of page {page('WARC-Record-ID')}")
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_digest": digest, "payload_bytes": size, "payload": payload}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write `pages` (page_id, url, html) as archives under `folder`; returns the stored index.

    Of pages with equal payloads of 1000 bytes or more, the one with the largest page_id
    keeps it and the others refer to it. A null html is an empty payload, a null url has no
    header. Rows without a page_id, and equal rows that share the largest one, keep their
    payload. An empty table writes no archive and gives an empty index.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"),
                        F.octet_length(payload).cast("long").alias("bytes"))
    repeated = rows.where(F.col("bytes") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    repeated.select(F.col("digest").alias("payload_key"), "original").write.parquet(f"{folder}/repeated")
    # Short payloads are never shared; their own ids spread them over the join's tasks.
    key = F.when(F.col("bytes") >= LEAST_REVISIT_BYTES, F.col("digest")).otherwise(F.coalesce(F.col("page_id").cast("string"), "digest"))
    joined = rows.withColumn("payload_key", key).join(spark.read.parquet(f"{folder}/repeated"), "payload_key", "left")
    original = F.when(F.col("original") != F.col("page_id"), F.col("original"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, offset, path = None, 0, f"{folder}/archives/{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            index = []
            for page_id, url, html, digest, size, original in batch.itertuples(index=False, name=None):
                if out is None:
                    system, name = _open(path)
                    system.create_dir(name.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(name, compression=None)
                packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                record = packer.compress(warc_record(page_id, url, html.encode(), size, digest, original)) + packer.flush()
                out.write(record)
                index.append((path, offset, len(record), url, digest, page_id))
                offset += len(record)
            yield pd.DataFrame(index, columns=["file", "offset", "length", "url", "digest", "page_id"])
        if out is not None:
            out.close()

    kind = dict(pages.dtypes)["page_id"]
    # Ids travel as text: pandas would turn ids next to nulls into floating-point numbers.
    ready = joined.select(F.col("page_id").cast("string"), "url", "html", "digest", "bytes", original.cast("string"))
    index = ready.mapInPandas(write, INDEX.format(id="string")).withColumn("page_id", F.col("page_id").cast(kind))
    index.write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_ranges(rows: pd.DataFrame) -> Iterator[bytes]:
    """The records at (file, offset, length), sorted; neighbours come with one read."""
    start = 0
    while start < len(rows):
        file, first = rows["file"].iat[start], rows["offset"].iat[start]
        end, stop = start, first
        while end < len(rows) and rows["file"].iat[end] == file and rows["offset"].iat[end] - stop <= GAP and (
                end == start or rows["offset"].iat[end] + rows["length"].iat[end] - first <= MOST_READ):
            stop = rows["offset"].iat[end] + rows["length"].iat[end]
            end += 1
        system, name = _open(file)
        with system.open_input_file(name) as source:
            block = source.read_at(int(stop - first), int(first))
        for i in range(start, end):
            at = int(rows["offset"].iat[i] - first)
            yield zlib.decompress(block[at: at + int(rows["length"].iat[i])], 31)
        start = end


def read_records(index: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The records that the rows of `index` name: page_id, url, record_type, refers_to,
    payload_digest, payload_bytes and payload (empty for a revisit), or some of them.

    Ranges of one archive are spread over tasks in stretches, so a large archive is read
    by many tasks at once, in as many as the bytes to read ask for.
    """
    kind = dict(index.dtypes)["page_id"]
    schema = RECORD.format(id="string")
    wanted = columns or [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([{k: r[k] for k in wanted} for r in map(parse_record, read_ranges(batch))], columns=wanted)

    size = index.agg(F.sum("length")).first()[0] or 0
    stretch = F.floor(F.col("offset") / MOST_READ)
    stretches = index.select("file", "offset", "length").repartition(size // MOST_READ + 1, "file", stretch)
    kept = ", ".join(c for c in schema.split(", ") if c.split()[0] in wanted)
    records = stretches.sortWithinPartitions("file", "offset").mapInPandas(read, kept).select(*wanted)
    return records.select([F.col(c).cast(kind).alias(c) if c in ("page_id", "refers_to") else F.col(c) for c in wanted])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the stored pages, then say of every record what the archives hold."""
    index = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), work_dir(spark, "warc"))
    return read_records(index, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
