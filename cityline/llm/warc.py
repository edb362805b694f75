"""WARC archives: write pages, bring whole-file gzip archives into seekable form, read them back.

Some crawlers compress an archive as one gzip stream, so no record can be read without inflating
all before it. The normaliser inflates such a stream once, writes every record as a gzip member
of its own, and lists each member's place in a sidecar index beside the archive.

Archives lie under a folder that all executors reach (a URI that pyarrow can open). Each is
written under a name of its own attempt and renamed when complete, so a repeated task leaves the
same files.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import os
import time
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import count
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityline.llm.common import read_table, stored, utf8
from cityline.session import work_root

#: Shorter payloads are stored each time, even if equal to another.
REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEVEL = 3


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder[:1] == "/" else folder.replace(":/", ":///", 1))


def _write_whole(folder: str, name: str, write: Callable[[BinaryIO], None]) -> None:
    """Write a file under a passing name and rename it when it is complete."""
    store, root = _open(folder)
    store.create_dir(root, recursive=True)
    passing = f"{root}/.{uuid.uuid4().hex}-{name}"
    with store.open_output_stream(passing, compression=None) as out:
        write(out)
    store.move(passing, f"{root}/{name}")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str, place: str) -> bytes:
    """One response record, or a revisit record that holds only the HTTP header.

    ``date`` is the time of archiving. ``place`` names a record without a page id; no two share it.
    """
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    name = lambda x: f"<urn:page:{f'none:{place}' if x is None else x}>"
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", name(page_id)), ("WARC-Date", date),
            ("WARC-Target-URI", json.dumps(url)[1:-1] if url is not None else None), ("WARC-Payload-Digest", f"sha1:{digest}"),
            ("WARC-Refers-To", name(refers_to) if refers_to is not None else None),
            ("WARC-Profile", REVISIT_PROFILE if refers_to is not None else None),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head if v is not None) + "\r\n").encode() + block + b"\r\n\r\n"


def parse(raw: bytes) -> tuple[dict[str, str], bytes]:
    """A record's header fields and its block."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def records(stream: BinaryIO) -> Iterator[bytes]:
    """The records of an inflated archive, one after another; only one is in memory at a time."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = [line]
        while (line := stream.readline()) not in (b"\r\n", b""):
            head.append(line)
        length = next(int(x.split(b":", 1)[1]) for x in head if x.lower().startswith(b"content-length:"))
        yield b"".join(head) + b"\r\n" + stream.read(length) + b"\r\n\r\n"


def normalise(folder: str, source: str, target: str) -> int:
    """Rewrite one archive with a gzip member for each record, and its index; the number of records."""
    places: list[str] = []

    def members(out: BinaryIO) -> None:
        at = 0
        store, root = _open(folder)
        with store.open_input_stream(f"{root}/{source}", compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream:
            for raw in records(stream):
                member = gzip.compress(raw, LEVEL, mtime=0)
                out.write(member)
                places.append(f"{at} {len(member)}\n")
                at += len(member)

    _write_whole(folder, target, members)
    _write_whole(folder, f"{target}.idx", lambda out: out.write("".join(places).encode()))
    return len(places)


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add ``digest`` and ``refers_to``: for equal payloads of some length, the largest page_id is the original."""
    hashed = pages.withColumn("digest", F.sha1("payload")).withColumn("long", F.octet_length("payload") >= REVISIT_BYTES)
    repeated = (hashed.where("long").groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").select(F.col("digest").alias("d"), "original"))
    # Stored, so that Spark knows its size and chooses the join by it.
    return (hashed.join(stored(repeated), F.col("long") & (F.col("digest") == F.col("d")), "left")
            .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")))
            .select("page_id", "url", "payload", "digest", "refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, payload, digest, refers_to) as whole-file gzip archives, one a task; their names."""
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        name, numbers = f"crawl-{part:06d}.warc.gz", count()

        def stream(out: BinaryIO) -> None:
            packer = zlib.compressobj(1, wbits=31)
            for batch in batches:
                for row in batch.itertuples(index=False):
                    ids = [None if pd.isna(x) else int(x) for x in (row.page_id, row.refers_to)]
                    out.write(packer.compress(record(ids[0], row.url, row.payload, row.digest, ids[1], date, f"{part}:{next(numbers)}")))
            out.write(packer.flush())

        _write_whole(folder, name, stream)
        yield pd.DataFrame({"archive": [name]})

    return pages.mapInPandas(write, "archive string").checkpoint()


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise the named archives of a folder; the names of the seekable ones."""
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name in batch["archive"]:
                normalise(folder, name, f"seekable-{name}")
                yield pd.DataFrame({"archive": [f"seekable-{name}"]})

    return archives.mapInPandas(rewrite, "archive string").checkpoint()


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read the records of seekable archives by their indexes.

    Returns page_id, url, payload_bytes and payload_digest (of the full payload), record_type and
    refers_to. A response whose payload does not match its stated digest raises an error.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open(folder)
        number = lambda x: int(x[10:-1]) if x and not x.startswith("<urn:page:none:") else None
        for batch in batches:
            for name in batch["archive"]:
                with store.open_input_stream(f"{root}/{name}.idx", compression=None) as index:
                    places = [tuple(map(int, line.split())) for line in index.read().splitlines()]
                rows = []
                with store.open_input_file(f"{root}/{name}") as archive:
                    for at, length in places:
                        fields, block = parse(gzip.decompress(archive.read_at(length, at)))
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
                        if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"{name} at {at}: the payload does not match its digest")
                        url = fields.get("WARC-Target-URI")
                        rows.append((number(fields["WARC-Record-ID"]), None if url is None else json.loads(f'"{url}"'),
                                     int(http.rpartition(b": ")[2]), digest, kind, number(fields.get("WARC-Refers-To"))))
                frame = pd.DataFrame(rows, columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"])
                yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    return archives.mapInPandas(read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                                      "refers_to long")


def archive_pages(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write ``pages`` to seekable WARC archives under ``folder`` and return their records, read back.

    One row per page. Null html is an empty payload; null ids and urls stay null. Rows that share
    the largest id of a group of equal payloads are all responses. Ids must be integers.
    """
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), utf8(html).alias("payload"))
    return read_archives(normalise_archives(write_archives(with_revisits(rows), folder), folder), folder)


def page_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives in the shared work folder, and what the archives hold."""
    pages = read_table(spark, tables_dir, "pages")
    return archive_pages(pages, os.path.join(work_root(spark), "warc")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
