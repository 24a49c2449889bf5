"""Web archives of Zstandard-compressed WARC records: a writer and a validating reader."""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysort.llm.texts import utf8
from staysort.session import stored

#: A skippable frame with this magic number at the start of an archive holds its dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_CHUNK = 1 << 16
_SAMPLES, _SAMPLE_BYTES, _DICTIONARY_BYTES = 200, 8192, 32768
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = """archive string, record_id string, record_type string, target_uri string, refers_to string,
    payload_bytes long, payload_digest string, payload binary, error string"""


def mark_revisits(records: DataFrame, key: str, payload: str, least_bytes: int = 100) -> DataFrame:
    """Add payload_digest (SHA-256) and refers_to: of records with equal payloads of at least
    `least_bytes`, the smallest key, null for the record that has it.

    Only digests are grouped. A null payload is empty; records without a key refer to others
    but are never referred to.
    """
    named = records.drop("payload_digest", "refers_to").withColumn("payload_digest", F.sha2(utf8(payload), 256))
    firsts = (
        named.where(F.octet_length(utf8(payload)) >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.min(key).alias("refers_to"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    # Written out, so that Spark knows its size and can split the records of a very common payload.
    firsts = stored(firsts, "first_payloads")
    other = F.col("refers_to").eqNullSafe(F.col(key))
    return named.join(firsts, "payload_digest", "left").withColumn("refers_to", F.when(~other, F.col("refers_to")))


def _record(row: dict, date: str) -> bytes:
    payload, digest, refers = row["payload"], row["payload_digest"], row["refers_to"]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    headers = {
        "WARC-Type": "response" if refers is None else "revisit",
        "WARC-Record-ID": f"<urn:record:{'' if row['record_id'] is None else row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["target_uri"] or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers is None:
        block += payload
    else:
        headers |= {"WARC-Refers-To": f"<urn:record:{refers}>", "WARC-Profile": _REVISIT}
    headers["Content-Length"] = str(len(block))
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=200, d=8)
    except zstandard.ZstdError:  # too few or too small samples to learn from
        return None


def _shared_folder(spark: SparkSession, folder: str) -> str:
    """`folder` in full, created if need be: without a scheme it is on Spark's default file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    store.mkdirs(path)
    return store.makeQualified(path).toString()


def _open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a full path, and the path on it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), unquote(re.sub("^file:(//)?", "", uri))
    return fs.FileSystem.from_uri(uri)


def write_archives(records: DataFrame, folder: str, date: str) -> int:
    """Write `records` to `folder`, an archive for each partition, and return their number.

    Needs the columns record_id, target_uri, payload, payload_digest and refers_to. An archive
    begins with a dictionary trained on some of its own records, unless they are too few; each
    record is a frame of its own. A revisit holds the headers of its response, not the payload.
    The folder's store has to be one that pyarrow opens. A task writes beside the archive and
    renames at the end, so a task that runs twice leaves one archive.
    """

    shared = _shared_folder(records.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (_record(row, date) for batch in batches for row in batch.to_pylist())
        first = list(islice(rows, _SAMPLES))
        if not first:
            return
        task = TaskContext.get()
        store, path = _open_store(shared)
        part, name = f"{path}/_{task.taskAttemptId()}", f"{path}/records-{task.partitionId():06d}.warc.zst"
        words = _dictionary([row[:_SAMPLE_BYTES] for row in first])
        packer = zstandard.ZstdCompressor(level=3, **({"dict_data": words} if words else {}))
        count = 0
        with store.open_output_stream(part) as out:
            if words:
                out.write(struct.pack("<II", DICTIONARY_MAGIC, len(words.as_bytes())) + words.as_bytes())
            for source in (first, rows):
                for row in source:
                    out.write(packer.compress(row))
                    count += 1
        store.move(part, name)
        yield pa.RecordBatch.from_pydict({"records": [count]})

    chosen = records.select(
        F.col("record_id").cast("string"), "target_uri", utf8("payload").alias("payload"), "payload_digest",
        F.col("refers_to").cast("string"),
    )
    return chosen.mapInArrow(write, "records long").agg(F.sum("records")).first()[0] or 0


def _frames(archive: BinaryIO) -> Iterator[bytes]:
    """The content of each frame, with the dictionary of a leading skippable frame."""
    words, waiting = None, archive.read(8)
    if len(waiting) == 8 and struct.unpack_from("<I", waiting)[0] == DICTIONARY_MAGIC:
        size, waiting = struct.unpack_from("<I", waiting, 4)[0], b""
        content = archive.read(size)
        if len(content) < size:
            raise ValueError("the dictionary frame is cut short")
        if content.startswith(_FRAME_MAGIC):
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        words = zstandard.ZstdCompressionDict(content)
    unpacker = zstandard.ZstdDecompressor(**({"dict_data": words} if words else {}))
    while waiting := waiting or archive.read(_CHUNK):
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not (waiting := waiting or archive.read(_CHUNK)):
                raise ValueError("the last frame is cut short")
            parts.append(frame.decompress(waiting))
            waiting = frame.unused_data
        yield b"".join(parts)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parse(record: bytes) -> dict:
    """One record as a row of the reader; raises ValueError for what is missing or untrue."""
    head, found, rest = record.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/1."):
        raise ValueError("no WARC header")
    fields = _headers(head)
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if name not in fields:
            raise ValueError(f"header {name} is missing")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"content-length is {size}, the block has {len(rest) - 4} bytes")
    payload, length = rest[:size], size
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        length = int(_headers(http).get("content-length", len(payload)))
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit:
        if length != len(payload):
            raise ValueError(f"the payload has {len(payload)} bytes instead of {length}")
        own = hashlib.sha256(payload).hexdigest()
        if digest not in ("", own):
            raise ValueError("the payload does not match its digest")
        digest = own
    bare = lambda name: fields[name].strip("<>").removeprefix("urn:record:") if name in fields else None
    return {
        "record_id": bare("warc-record-id"), "record_type": fields["warc-type"], "refers_to": bare("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"), "payload_bytes": length, "payload_digest": digest,
        "payload": None if revisit else payload, "error": None,
    }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the `.warc.zst` archives in `folder`.

    Headers, lengths and SHA-256 digests are checked. A record that fails gives a row with an
    `error`; where the compressed data itself is damaged, one such row stands for the rest of
    the archive. A revisit has the length and digest of the payload it refers to, and a null
    payload. Archives are streamed: a task holds one record and some 16 MB of rows at a time.
    """
    schema = pa.schema([(name, pa.int64() if name == "payload_bytes" else pa.binary() if name == "payload" else pa.string())
                        for name in re.findall(r"(\w+) (?:string|long|binary)", _READ)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["path"].to_pylist()):
            store, path = _open_store(name)
            rows, size = [], 0
            with store.open_input_stream(path, compression=None) as archive:
                for row in _rows(archive):
                    rows.append({"archive": name, **row})
                    size += (row.get("payload_bytes") or 0) + _CHUNK // 16
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    # Only the names are read here, but the files' sizes still decide how many a task gets.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return files.select("path").mapInArrow(read, _READ)


def _rows(archive: BinaryIO) -> Iterator[dict]:
    try:
        for record in _frames(archive):
            try:
                yield _parse(record)
            except ValueError as wrong:
                yield {"error": str(wrong)}
    except (ValueError, zstandard.ZstdError) as wrong:
        yield {"error": f"unreadable from here on: {wrong}"}
