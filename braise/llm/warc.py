"""WARC archives of web pages, compressed record by record with a dictionary of their own.

An archive starts with a skippable zstandard frame that holds the dictionary,
built from the archive's records.  Each record is a frame, so a reader can
start at any of them.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from braise.llm.frequent_keys import with_value
from braise.llm.storage import new_folder, stored

#: Marks the skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
#: Bytes of records that the dictionary is built from, taken evenly over the archive.
SAMPLE_BYTES = 2 * 1024 * 1024
#: Bytes of records after which a new archive starts.
ARCHIVE_BYTES = 16 * 1024 * 1024

ARCHIVE_SCHEMA = "path string, n_records long, n_bytes long"
RECORD_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id: int | None, url: str | None, payload: bytes, response: int | None, is_response: bool,
                  date: str) -> bytes:
    """One WARC record: the response with its payload, or a revisit that names the response's record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if is_response else http
    target = re.sub(r"\s", "%20", url) if url else f"urn:page:{page_id}"
    head = ["WARC/1.1", f"WARC-Type: {'response' if is_response else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Target-URI: {target}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}"]
    if not is_response:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{response}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def compress_archive(records: list[bytes]) -> bytes:
    """The dictionary frame, followed by a frame for each record."""
    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    samples = [r[i:i + 4096] for r in records[::step] for i in range(0, len(r), 4096)]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:  # too few records to learn from: they are the dictionary
        dictionary = zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\n"),
                                                   dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content = dictionary.as_bytes()
    dictionary.precompute_compress(level=3)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(content)), content, *map(compressor.compress, records)])


def read_archive(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of every record in an archive."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary")
    known = zstandard.ZstdCompressionDict(stream.read(size))
    with zstandard.ZstdDecompressor(dict_data=known).stream_reader(stream, read_across_frames=True) as plain:
        rest = b""
        while True:
            while b"\r\n\r\n" not in rest:
                more = plain.read(1 << 16)
                if not more:
                    if rest:
                        raise ValueError("the archive ends within a record")
                    return
                rest += more
            head, rest = rest.split(b"\r\n\r\n", 1)
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            left, parts = int(headers["Content-Length"]) + 4 - len(rest), [rest]
            while left > 0:
                parts.append(plain.read(left))
                if not parts[-1]:
                    raise ValueError("the archive ends within a record")
                left -= len(parts[-1])
            whole, length = b"".join(parts), int(headers["Content-Length"])
            rest = whole[length + 4:]
            yield headers, whole[:length]


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) and return the table of archives.

    Among equal payloads the row with the largest page_id becomes the
    response and the others revisit it; rows that repeat that id are
    responses too.  A null html is an empty payload.  ``folder`` must be one
    that every executor can write to.  A task that is run again writes new
    files, and only those in the returned table count.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = pages.withColumn("content", F.unhex(F.sha1("html")))
    responses = keyed.groupBy("content").agg(F.max("page_id").alias("response"))
    linked = with_value(keyed, responses, "content", "response")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = fs.FileSystem.from_uri(folder)
        target.create_dir(root, recursive=True)
        records: list[bytes] = []

        def flush() -> pa.RecordBatch:
            data, name = compress_archive(records), f"pages-{uuid.uuid4().hex}.warc.zst"
            with target.open_output_stream(f"{root}/{name}", compression=None) as out:
                out.write(data)
            row = {"path": f"{folder}/{name}", "n_records": len(records), "n_bytes": len(data)}
            records.clear()
            return pa.RecordBatch.from_pylist([row])

        size = 0
        for batch in batches:
            for page_id, url, html, response in zip(*(batch.column(c) for c in ("page_id", "url", "html", "response"))):
                page_id, response = page_id.as_py(), response.as_py()
                records.append(format_record(page_id, url.as_py(), html.as_py().encode(), response, page_id == response, date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield flush()
                    size = 0
        if records:
            yield flush()

    return stored(linked.mapInArrow(write, ARCHIVE_SCHEMA), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """What the records of ``archives`` say about every page; a response's payload is digested again."""

    def page(urn: str) -> int | None:
        name = urn.strip("<>").rsplit(":", 1)[1]
        return None if name == "None" else int(name)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            source, name = fs.FileSystem.from_uri(path)
            rows = []
            with source.open_input_stream(name, compression=None) as stream:
                for headers, block in read_archive(stream):
                    http, payload = block.split(b"\r\n\r\n", 1)
                    kind, refers = headers["WARC-Type"], headers.get("WARC-Refers-To")
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if kind == "response" and base32_sha1(payload) != digest:
                        raise ValueError(f"a payload in {path} does not match its digest")
                    rows.append((page(headers["WARC-Record-ID"]), int(http.rsplit(b": ", 1)[1]), digest, kind,
                                 page(refers) if refers else None))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return archives.select("path").repartition(archives.sparkSession.sparkContext.defaultParallelism).mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to archives in the shared folder and read back from them."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return read_archives(write_archives(pages, new_folder(spark, "warc")))
