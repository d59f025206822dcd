"""WARC archives in which every record is a Zstandard frame of its own.

Each file starts with a skippable frame that holds the dictionary with which its
records are compressed, built from records of that file. A reader needs nothing
but the file. Payloads that occur more than once are stored once; the other
records revisit it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.sources.storage import make_dirs, run_folder, table_path

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D

#: A file is closed once it holds this many compressed bytes.
FILE_BYTES = 32 << 20

#: The dictionary's size, and how many bytes of a file's first records it is built from.
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One uncompressed WARC record; a revisit (``refers_to`` given) has the HTTP header but no payload."""
    name = f"<urn:page:{'' if page_id is None else page_id}>"
    target = (url or name[1:-1]).replace("\r", "%0D").replace("\n", "%0A")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    header = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {name}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        header += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
        payload = b""
    header.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(header).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def _dictionary(samples: list[bytes]):
    """A trained dictionary; where there is too little to train on, the records themselves."""
    import zstandard

    try:
        # Fixed parameters: trying out many takes far longer and gains little.
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8, steps=0, level=3)
    except zstandard.ZstdError:
        raw = b"".join(samples)[-DICTIONARY_BYTES:].rjust(8, b"\0")
        return zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def archive_files(records: Iterator[bytes], file_bytes: int = FILE_BYTES) -> Iterator[bytes]:
    """The content of successive archive files."""
    import zstandard

    records = iter(records)
    more = True
    while more:
        first, size = [], 0
        for record in records:
            first.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                break
        if not first:
            return
        dictionary = _dictionary(first)
        stored = dictionary.as_bytes()
        compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
        out = io.BytesIO()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(stored)) + stored)
        for record in first:
            out.write(compressor.compress(record))
        del first
        more = False
        if out.tell() >= file_bytes:
            more = True
        else:
            for record in records:
                out.write(compressor.compress(record))
                if out.tell() >= file_bytes:
                    more = True
                    break
        yield out.getvalue()


def read_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of every record of an archive file."""
    import zstandard

    magic, size = struct.unpack_from("<II", content)
    if magic != DICTIONARY_FRAME:
        raise ValueError("not an archive with a leading dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size])
    frames = io.BytesIO(content)
    frames.seek(8 + size)
    with zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(frames, read_across_frames=True) as stream:
        lines = io.BufferedReader(stream, 1 << 20)
        while version := lines.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError("a record does not start with its version")
            fields = {}
            while (line := lines.readline()) not in (b"\r\n", b""):
                name, _, value = line.decode().partition(":")
                fields[name] = value.strip()
            block = lines.read(int(fields["Content-Length"]))
            lines.read(4)
            yield fields, block


def _digest() -> Column:
    return F.sha1(F.coalesce(F.col("payload"), F.lit("")).cast("binary"))


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of payloads that another page with a larger id has too.

    Each page and digest has one row, however often the page is repeated. Payloads under ``least_bytes`` are left out. Only digests are shuffled here.
    """
    digests = pages.where(F.coalesce(F.octet_length("payload"), F.lit(0)) >= least_bytes).select(
        "page_id", _digest().alias("digest")
    )
    repeated = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.join(repeated, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str | None = None, least_bytes: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``payload``) to ``folder``.

    Files appear under their final names only when complete, and a task that
    runs again replaces its own files with equal ones. A null payload is empty;
    a null url is replaced by the record's name. Rows that repeat a page id are
    all written.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    make_dirs(pages.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        system, root = FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        task = TaskContext.get()
        records = (
            record_bytes(page_id, url, (payload.as_py() or "").encode(), refers_to, date)
            for batch in batches
            for page_id, url, payload, refers_to in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), batch.column(3).to_pylist())
        )
        for number, content in enumerate(archive_files(records, file_bytes)):
            name = f"pages-{task.partitionId():06d}-{number:04d}.warc.zst"
            unfinished = f"{root}/_{name}.{task.taskAttemptId()}"
            with system.open_output_stream(unfinished) as out:
                out.write(content)
            system.move(unfinished, f"{root}/{name}")
            yield pa.record_batch([pa.array([name]), pa.array([len(content)], pa.int64())], ["file", "size"])

    rows = pages.select("page_id", "url", "payload", _digest().alias("digest")).join(revisits(pages, least_bytes), ["page_id", "digest"], "left")
    # A fixed order within partitions makes a repeated task cut its files at the same records.
    rows = rows.sortWithinPartitions("page_id", "url", "digest").select("page_id", "url", "payload", "refers_to")
    rows.mapInArrow(write, "file string, size long").write.parquet(f"{folder}/_files")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """What the records say: page, length and digest of the full payload, record type and page referred to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page = lambda name: int(name[len("<urn:page:") : -1]) if name and name != "<urn:page:>" else None
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in read_archive(content.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if fields["WARC-Type"] == "response" and (len(payload) != length or payload_digest(payload) != digest):
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                    rows.append((page(fields["WARC-Record-ID"]), length, digest, fields["WARC-Type"], page(fields.get("WARC-Refers-To"))))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)], ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder).select("content")
    return files.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and report what reading the archives gives back."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", F.col("html").alias("payload"))
    folder = run_folder(spark, "warc")
    write_archives(pages, folder)
    return read_archives(spark, folder)
