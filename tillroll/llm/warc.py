"""Web archives with dictionary-compressed records.

Pages become WARC records, each its own Zstandard frame, so one record can be
read without the rest of its file.  All frames use a dictionary trained on a
bounded sample of the archived records; it stands in a skippable frame at the
start of every file, so a file can be read alone.  Payloads that occur again
are stored once, and the other records refer to it.

Each task writes one file under a temporary name and renames it when complete;
a repeated task writes the same file again.  Files lie in a folder that driver
and executors share, given as a path or URI.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The skippable frame that holds a dictionary in compressed web archives.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 1 << 16

#: At most so many pages, in the order of a hash of their id, train the dictionary.
SAMPLE_PAGES = 400
SAMPLE_BYTES = 1 << 16

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _filesystem(uri: str):
    from pyarrow.fs import FileSystem, LocalFileSystem

    return (LocalFileSystem(), re.sub("^file:/*", "/", uri)) if uri.startswith(("file:", "/")) else FileSystem.from_uri(uri)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, response_id: int | None, date: str) -> bytes:
    """One WARC record; with ``response_id`` a revisit without payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if response_id is not None else http + payload
    fields = {
        "WARC-Type": "response" if response_id is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block))}
    if response_id is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{response_id}>"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def train_dictionary(records: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A Zstandard dictionary; records too few or too short to train on serve as they are."""
    import zstandard

    try:
        return zstandard.train_dictionary(size, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:size]


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   min_revisit_bytes: int = 0) -> DataFrame:
    """Write every row of ``pages`` and list the files, with their number of records.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the largest id is stored in full and the others revisit it; rows that
    repeat that id are stored in full too, as are rows without an id.  A null
    payload is empty.  The files are written when the result is evaluated.
    """
    import zstandard

    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("long").alias("_id"), F.col(url_col).alias("_url"), F.coalesce(payload_col, F.lit("")).cast("binary").alias("_payload"))
    sampled = rows.select("_id").orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE_PAGES)
    sample = rows.join(F.broadcast(sampled.distinct()), "_id", "left_semi").select("_id", "_url", F.substring("_payload", 1, SAMPLE_BYTES).alias("_payload")).limit(SAMPLE_PAGES).collect()
    dictionary = train_dictionary([record(r["_id"], r["_url"], bytes(r["_payload"]), None, date) for r in sample])

    rows = rows.withColumn("_sha1", F.unhex(F.sha1("_payload")))
    stored_as = rows.where(F.length("_payload") >= min_revisit_bytes).groupBy("_sha1").agg(F.max("_id").alias("_response"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    rows = rows.join(stored_as, "_sha1", "left").select("_id", "_url", "_payload", F.when(F.col("_id") != F.col("_response"), F.col("_response")).alias("_response"))

    def write(batches):
        task = TaskContext.get()
        files, path = _filesystem(folder)
        files.create_dir(path, recursive=True)
        name, part = f"{path}/pages-{task.partitionId():05d}.warc.zst", f"{path}/.{task.partitionId():05d}-{task.taskAttemptId()}"
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        count = 0
        with files.open_output_stream(part) as out:
            if dictionary:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            for batch in batches:
                for page_id, url, payload, response in zip(*batch.columns):
                    out.write(compressor.compress(record(page_id.as_py(), url.as_py(), payload.as_py(), response.as_py(), date)))
                    count += 1
        files.move(part, name)
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count])], names=["file", "records"])

    return rows.mapInArrow(write, "file string, records bigint")


def read_records(stream):
    """(fields, block) of every record of an archive, one at a time."""
    import zstandard

    start = stream.read(8)
    dictionary = None
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == DICTIONARY_FRAME:
        dictionary, start = zstandard.ZstdCompressionDict(stream.read(struct.unpack("<I", start[4:])[0])), b""
    stream.seek(stream.tell() if dictionary else 0)
    plain = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(stream, read_across_frames=True), 1 << 20)
    while plain.readline():
        fields = {}
        while line := plain.readline().decode().rstrip("\r\n"):
            name, _, value = line.partition(": ")
            fields[name] = value
        block = plain.read(int(fields["Content-Length"]))
        plain.read(4)
        yield fields, block


def read_archives(manifest: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the files in ``manifest``, checked against its digest.

    A revisit's size and digest are those of the payload it refers to.
    ``payloads=False`` leaves the payload column out.
    """
    def rows(fields, block):
        page = lambda name: int(found[1]) if (found := re.fullmatch("<urn:page:(-?[0-9]+)>", fields.get(name, ""))) else None
        http, _, payload = block.partition(b"\r\n\r\n")
        said, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
        if kind == "response" and digest(payload) != said:
            raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
        return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": kind, "refers_to": page("WARC-Refers-To"),
                "payload_digest": said, "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1])} | ({"payload": payload if kind == "response" else None} if payloads else {})

    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload_digest": pa.string(), "payload_bytes": pa.int64()}
    if payloads:
        kinds["payload"] = pa.binary()

    def read(batches):
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with _filesystem(folder)[0].open_input_file(name) as stream:
                    held, size = [], 0
                    for fields, block in read_records(stream):
                        held.append(rows(fields, block))
                        size += len(block)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(held, pa.schema(kinds))
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, pa.schema(kinds))

    schema = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint" + ", payload binary" * payloads
    # One file a task; with a number, Spark does not merge the small list again.
    return manifest.select("file").repartitionByRange(max(1, manifest.count()), "file").mapInArrow(read, schema)
