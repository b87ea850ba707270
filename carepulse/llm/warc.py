"""Web pages as WARC archives that can be read record by record.

Spark writes each partition as one gzip stream, which can only be read from its start. The normaliser inflates
such a file once, in pieces, writes every record again as a gzip member of its own, and lists where each member
lies. Readers then fetch single records by offset.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.session import job_dir

CRLF = "\r\n"
_BLANK_LINES = re.compile(rb"[\r\n]*")
INDEX = "file string, offset long, length long, record_id string, record_type string, target_uri string"
RECORDS = "record_id string, record_type string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32, without Python: eight groups of 20 bits, four digits each."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, out_dir: str, date: str = "2026-06-30T00:00:00Z", least_bytes: int = 0) -> None:
    """``pages(page_id, url, html)`` as gzipped WARC files, one stream each.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest page_id is stored as a
    response; the others become revisits of it, which keep the payload's length and digest but not the payload. Null
    payloads are empty and null addresses are left out; repeated rows give repeated records; a null page_id is an id
    like any other, and the smallest; other columns are ignored.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(
        F.coalesce("page_id", F.lit(-(1 << 62))).alias("page_id"),
        F.regexp_replace("url", r"\s", "%20").alias("url"),
        payload.alias("html"),
        base32_sha1(payload.cast("binary")).alias("digest"),
    )
    large = F.octet_length("html") >= least_bytes
    firsts = pages.filter(large).groupBy(F.col("digest").alias("same")).agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    joined = pages.join(firsts.filter("n > 1"), (F.col("digest") == F.col("same")) & large, "left")
    revisit = F.coalesce(F.col("page_id") < F.col("first"), F.lit(False))
    record_id = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"),
        line("Content-Length", F.octet_length("html").cast("string")),
        F.lit(CRLF),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", record_id(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(
            revisit,
            F.concat(
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                line("WARC-Refers-To", record_id(F.col("first"))),
            ),
        ).otherwise(F.lit("")),
        F.lit(f"Content-Type: application/http; msgtype=response{CRLF}"),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit(CRLF),
        F.col("block"),
    )
    streams = joined.withColumn("block", block).select(record.alias("value")).write.option("lineSep", CRLF * 2)
    streams.option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(out_dir)  # they are soon written anew


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of an address as Spark gives it, such as file:/a/b."""
    return fs.FileSystem.from_uri(re.sub(r"^(\w+):/(?!/)", r"\1:///", path)) if ":" in path else (fs.LocalFileSystem(), path)


def inflated(chunks: Iterator[bytes], most: int = 1 << 22) -> Iterator[bytes]:
    """The contents of a gzip file of one or more members, in pieces of up to ``most`` bytes."""
    engine = zlib.decompressobj(31)
    for chunk in chunks:
        while chunk:
            piece = engine.decompress(chunk, most)
            yield piece
            chunk = engine.unused_data if engine.eof else engine.unconsumed_tail
            if engine.eof:
                engine = zlib.decompressobj(31)
            elif not chunk and len(piece) == most:  # zlib may hold more output than it has input left
                yield from iter(lambda: engine.decompress(b"", most), b"")


def split_records(data: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of a WARC stream: headers by lower-case name, and the record's bytes without its closing blank lines."""
    held, need = bytearray(), 0
    for piece in data:
        held += piece
        while len(held) >= need:
            start = _BLANK_LINES.match(held).end()
            end = held.find(b"\r\n\r\n", start)
            if end < 0:
                need = len(held) + 1
                break
            headers = parse_headers(bytes(held[start:end]))
            need = end + 4 + int(headers["content-length"])
            if len(held) < need:
                break
            yield headers, bytes(held[start:need])
            del held[:need]
            need = 1
    if held.strip(b"\r\n"):
        raise ValueError("the archive ends within a record")


def parse_headers(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode("utf-8", "replace").split(CRLF)[1:])
    return {name.strip().lower(): value.strip() for name, value in pairs}


def normalise_archives(spark: SparkSession, archive_dir: str, out_dir: str) -> DataFrame:
    """Rewrite the archives with one gzip member for each record, and return the index of members.

    The index is stored in ``out_dir/index``. It alone says which files count: a task that is run again writes a file
    of its own, and the file of the lost attempt is in no index.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(archive_dir).select("path")
    target = f"{out_dir}/archives"

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                source, source_path = _open(path)
                out_fs, out_path = _open(target)
                out_fs.create_dir(out_path, recursive=True)
                name = f"{path.rsplit('/', 1)[-1].split('.')[0]}-{uuid.uuid4().hex[:8]}.warc.gz"
                rows, offset = [], 0
                with source.open_input_stream(source_path, compression=None) as read, out_fs.open_output_stream(f"{out_path}/{name}", compression=None) as write:
                    for headers, record in split_records(inflated(iter(lambda: read.read(1 << 20), b""))):
                        member = zlib.compressobj(6, zlib.DEFLATED, 31)
                        data = member.compress(record + b"\r\n\r\n") + member.flush()
                        write.write(data)
                        rows.append((f"{target}/{name}", offset, len(data), headers["warc-record-id"], headers["warc-type"], headers.get("warc-target-uri")))
                        offset += len(data)
                yield pd.DataFrame(rows, columns=["file", "offset", "length", "record_id", "record_type", "target_uri"])

    files.mapInPandas(rewrite, INDEX).write.parquet(f"{out_dir}/index")
    return spark.read.schema(INDEX).parquet(f"{out_dir}/index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, each fetched by its offset.

    Length and digest are those of the full payload: measured where the payload is stored, and from the record's headers
    for a revisit. A stored payload that differs from its digest is an error.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, members in batch.groupby("file", sort=False):
                rows = []
                source, path = _open(file)
                with source.open_input_file(path) as read:
                    for offset, length in zip(members["offset"], members["length"]):
                        read.seek(offset)
                        rows.append(_record(zlib.decompress(read.read(length), 31)))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")])

    return index.select("file", "offset", "length").mapInPandas(fetch, RECORDS)


def _record(data: bytes) -> tuple:
    head, rest = data.split(b"\r\n\r\n", 1)
    headers = parse_headers(head)
    http, payload = rest[: int(headers["content-length"])].split(b"\r\n\r\n", 1)
    digest, size = headers["warc-payload-digest"].removeprefix("sha1:"), int(parse_headers(http)["content-length"])
    if headers["warc-type"] == "response":
        size, found = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if found != digest:
            raise ValueError(f"{headers['warc-record-id']}: the payload's digest is {found}, not {digest}")
    names = ("warc-record-id", "warc-type", "warc-refers-to", "warc-target-uri")
    return (*map(headers.get, names), digest, size, payload)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, make the archives readable by record, and list what they hold."""
    out = job_dir(spark, "page-archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), f"{out}/streams")
    records = read_records(normalise_archives(spark, f"{out}/streams", out))
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
