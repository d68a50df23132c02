"""WARC archives of web pages: written, brought to one gzip member per record, indexed and read back.

Archives are plain files in a shared folder. Every writer works on a file of its own and gives it its
name when it is whole, so a task that runs again replaces its own file only.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.storage import new_folder, stored
from stratus.sources.tables import read_table

MIN_REVISIT_BYTES = 100
GZIP_LEVEL = 3
INDEX = "archive string, offset long, length long, record_id string"


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``pages`` and a column ``refers_to``: the smallest page id with the same payload of ``min_bytes`` or
    more, null for that page itself. Only ids and digests are compared; payloads aren't moved for it."""
    sizes = pages.filter(F.octet_length("html") >= min_bytes).select("page_id", F.sha2("html", 256).alias("digest"))
    first = sizes.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    later = sizes.join(first, "digest").filter("page_id <> refers_to").select("page_id", "refers_to").distinct()
    return pages.join(stored(later, "revisits"), "page_id", "left")


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC/1.1 record; a revisit keeps the payload's digest and HTTP header, not the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
            "WARC-Target-URI": "".join((url or "").splitlines()), "WARC-Payload-Digest": "sha256:" + hashlib.sha256(payload).hexdigest(),
            "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    block = http + payload if refers_to is None else http
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v)
    return b"WARC/1.1\r\n" + lines.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"


def located(address: str) -> tuple[fs.FileSystem, str]:
    """File system and path of an address as Spark writes it; some stores have other names outside Hadoop."""
    scheme, colon, rest = address.partition(":")
    if scheme in ("s3a", "s3n"):
        address = "s3:" + rest
    elif scheme == "dbfs":
        address = "/dbfs/" + rest.lstrip("/")
    elif scheme in ("wasb", "wasbs"):
        address = "abfss:" + rest.replace(".blob.", ".dfs.", 1)
    return fs.FileSystem.from_uri(address)


def read_record(stream) -> tuple[dict[str, str], bytes, bytes] | None:
    """The next record's header fields, its header as it stands, and its block; None at the end."""
    line = stream.readline()
    while line == b"\r\n":
        line = stream.readline()
    if not line:
        return None
    head, written = {}, [line]
    while (line := stream.readline()) not in (b"\r\n", b""):
        written.append(line)
        name, _, value = line.decode().partition(":")
        head[name.strip().lower()] = value.strip()
    return head, b"".join(written), stream.read(int(head["content-length"]))


class _Whole:
    """A new file that gets its name only when everything is written."""

    def __init__(self, path: str):
        self.files, self.path = located(path)
        self.part = f"{self.path}.{TaskContext.get().taskAttemptId()}"
        self.files.create_dir(self.path.rpartition("/")[0], recursive=True)

    def __enter__(self):
        self.out = self.files.open_output_stream(self.part, compression=None)
        return self.out

    def __exit__(self, error, *_):
        self.out.close()
        if error is None:
            self.files.move(self.part, self.path)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """``(archive)``: a path per partition of ``pages(page_id, url, html, refers_to)``, each file one gzip stream.

    Every row gives a record, repeated rows too. Null html is an empty payload, and a null url is left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{TaskContext.get().partitionId():06d}.warc.gz"
        with _Whole(path) as out, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=GZIP_LEVEL, mtime=0) as stream:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    stream.write(record(page_id, url, (html or "").encode(), refers_to))
        yield pa.RecordBatch.from_arrays([pa.array([path])], ["archive"])

    return stored(pages.select("page_id", "url", "html", "refers_to").mapInArrow(run, "archive string"), "archives")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite whole-file gzip archives with a member per record; returns the index ``(archive, offset,
    length, record_id)``, which also lies beside each archive as ``.idx``. Headers stay byte for byte. A file is
    inflated once, as a stream; files that already have several members are read the same way."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source in (path for batch in batches for path in batch.column(0).to_pylist()):
            files, name = located(source)
            path, rows, offset = f"{folder}/{name.rpartition('/')[2]}", [], 0
            with files.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream, _Whole(path) as out:
                while found := read_record(stream):
                    head, written, block = found
                    member = gzip.compress(written + b"\r\n" + block + b"\r\n\r\n", GZIP_LEVEL, mtime=0)
                    out.write(member)
                    rows.append((path, offset, len(member), head["warc-record-id"]))
                    offset += len(member)
            with _Whole(path + ".idx") as out:
                out.write("".join(f"{at} {size} {name}\n" for _, at, size, name in rows).encode())
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate([pa.string(), pa.int64(), pa.int64(), pa.string()])],
                                             ["archive", "offset", "length", "record_id"])

    n = archives.count()
    spread = archives.repartitionByRange(max(1, n), "archive")
    return stored(spread.mapInArrow(run, INDEX), "archive_index")


def read_archives(index: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of the records that ``index`` names,
    each read at its offset. A revisit's size and digest are those of the payload it stands for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda urn: int(urn.strip("<>").rpartition(":")[2])
        path = source = None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if archive != path:
                    files, name = located(archive)
                    path, source = archive, files.open_input_file(name)
                source.seek(offset)
                head, _, block = read_record(gzip.GzipFile(fileobj=pa.BufferReader(source.read(length))))
                http, _, payload = block.partition(b"\r\n\r\n")
                revisit = head["warc-type"] == "revisit"
                size = int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload)
                digest = head["warc-payload-digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
                rows.append((number(head["warc-record-id"]), size, digest, head["warc-type"], number(head["warc-refers-to"]) if revisit else None))
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
                                             ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return index.select("archive", "offset", "length").mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def run_archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives, normalise them, and list their records as read back."""
    folder = new_folder(spark, "warc")
    archives = write_archives(with_revisits(read_table(spark, tables_dir, "pages")), f"{folder}/streams")
    return read_archives(normalise_archives(archives, f"{folder}/records"))
