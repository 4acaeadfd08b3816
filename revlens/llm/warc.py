"""Web archives of Zstandard frames: one frame for each WARC record, compressed
with a dictionary that the archive carries in its leading skippable frame.

Archives are ordinary files in a folder that all executors reach (a local
or mounted path, HDFS or an object store). Writing returns one row for each
archive; only archives listed there count, so files left by lost executors do no harm.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.texts import slices
from revlens.llm.work_tables import stored

#: Marks the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "record_id string, record_type string, url string, refers_to string,"
    " payload binary, payload_bytes long, payload_digest string, archive string, problem string"
)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _headers(lines: list[tuple[str, str | None]]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in lines if v is not None).encode()


def _record(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """A response record, or a revisit, whose block has no payload, if ``refers_to`` is given."""
    http = b"HTTP/1.1 200 OK\r\n" + _headers([("Content-Type", "text/html"), ("Content-Length", str(len(payload)))]) + b"\r\n"
    block = http if refers_to is not None else http + payload
    if url is not None:
        url = "".join(f"%{ord(c):02X}" if c < " " else c for c in url)
    head = _headers(
        [
            ("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", f"<{record_id}>"),
            ("WARC-Target-URI", url),
            ("WARC-Payload-Digest", f"sha1:{sha1_base32(payload)}"),
            ("WARC-Block-Digest", f"sha1:{sha1_base32(block)}"),
            ("WARC-Profile", None if refers_to is None else REVISIT_PROFILE),
            ("WARC-Refers-To", None if refers_to is None else f"<{refers_to}>"),
            ("Content-Type", "application/http; msgtype=response"),
            ("Content-Length", str(len(block))),
        ]
    )
    return b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes], size: int) -> bytes:
    """Trained on the first records of an archive; empty if they are too few or too alike."""
    try:
        return zstandard.train_dictionary(size, [r[:8192] for r in records], k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(
    records: DataFrame, folder: str, max_bytes: int = 256 << 20, sample_records: int = 200, dictionary_bytes: int = 32 << 10
) -> DataFrame:
    """Writes ``records`` (record_id, url, payload, refers_to) to new archives in ``folder``.

    Rows with ``refers_to`` become revisits, the others responses; a NULL payload counts as empty, a NULL url has no
    header. Each task begins a new archive after ``max_bytes`` and trains each archive's dictionary on its first
    ``sample_records`` records. Returns (archive, records, bytes) and writes when that is computed."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[bytes]:
            for batch in batches:
                done = 0
                for part in slices(batch.column(2)):
                    own = batch.slice(done, len(part)).to_pydict()
                    done += len(part)
                    for i, url, payload, to in zip(*own.values(), strict=True):
                        yield _record(i, url, payload or b"", to)

        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        store.create_dir(root, recursive=True)
        left = rows()
        while first := list(itertools.islice(left, sample_records)):
            shared = _dictionary(first, dictionary_bytes)
            packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(shared) if shared else None)
            path, n, size = f"{root}/{uuid.uuid4().hex}.warc.zst", 0, 8 + len(shared)
            with store.open_output_stream(path) as out:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(shared)) + shared)
                for record in itertools.chain(first, left):
                    frame = packer.compress(record)
                    out.write(frame)
                    n, size = n + 1, size + len(frame)
                    if size >= max_bytes and n >= len(first):
                        break
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{path.rpartition('/')[2]}"], "records": [n], "bytes": [size]})

    columns = records.select("record_id", "url", F.col("payload").cast("binary").alias("payload"), "refers_to")
    return columns.mapInArrow(write, "archive string, records long, bytes long")


def _frames(source: pa.NativeFile, unpacker: zstandard.ZstdDecompressor, data: bytes) -> Iterator[bytes]:
    """The content of each frame, reading on as needed."""
    while data or (data := source.read(1 << 20)):
        frame, parts = unpacker.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            if not (data := source.read(1 << 20)):
                raise ValueError("the archive ends within a record")
        data = frame.unused_data
        yield b"".join(parts)


def _read_head(data: bytes) -> tuple[str, dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    return first, {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}, rest


def parse_record(data: bytes) -> dict:
    """One record's fields; ``problem`` says which header, length or digest is wrong, and is NULL for a sound record."""
    version, head, rest = _read_head(data)
    kind, length, problem = head.get("warc-type"), head.get("content-length", ""), None
    block = rest[:-4]
    _, http, payload = _read_head(block)
    digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
    said = http.get("content-length", "")
    if not version.startswith("WARC/1."):
        problem = "version"
    elif not kind or not head.get("warc-record-id"):
        problem = "missing header"
    elif rest[-4:] != b"\r\n\r\n" or not length.isdigit() or int(length) != len(block):
        problem = "record length"
    elif head.get("warc-block-digest", "").removeprefix("sha1:") != sha1_base32(block):
        problem = "block digest"
    elif kind == "response" and said != str(len(payload)):
        problem = "payload length"
    elif kind == "response" and digest != sha1_base32(payload):
        problem = "payload digest"
    refers_to = head.get("warc-refers-to")
    return {
        "record_id": head.get("warc-record-id", "").strip("<>") or None,
        "record_type": kind,
        "url": head.get("warc-target-uri"),
        "refers_to": refers_to and refers_to.strip("<>"),
        "payload": payload if kind == "response" else None,
        "payload_bytes": int(said) if said.isdigit() else None,
        "payload_digest": digest or None,
        "problem": problem,
    }


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the archives named in column ``archive``, one row each, as ``RECORDS`` says. Each archive is read by one task.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for revisits, which carry none. A record that
    breaks its own lengths or digests has its ``problem`` named; an archive that breaks off within a record is an error."""
    kinds = pa.schema(
        [(k, {"payload": pa.binary(), "payload_bytes": pa.int64()}.get(k, pa.string())) for k in (c.split()[0] for c in RECORDS.split(","))]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            store, path = fs.FileSystem.from_uri(name) if "://" in name or name.startswith("file:") else (fs.LocalFileSystem(), name)
            with store.open_input_stream(path) as source:
                mark, size = struct.unpack("<II", source.read(8))
                if mark != DICTIONARY_FRAME:
                    raise ValueError(f"{name} doesn't begin with a dictionary frame")
                shared = source.read(size)
                if shared[:4] == zstandard.FRAME_HEADER:  # the dictionary may be compressed itself
                    shared = zstandard.ZstdDecompressor().decompress(shared, max_output_size=1 << 27)
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared) if shared else None)
                rows, held = [], 0
                for data in _frames(source, unpacker, b""):
                    row = parse_record(data) | {"archive": name} | ({} if with_payload else {"payload": None})
                    rows.append(row)
                    held += len(data) if with_payload else 500
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    names = archives.select("archive")
    return names.repartition(max(1, names.count()), "archive").mapInArrow(read, RECORDS)


def with_first_copy(pages: DataFrame, key: str, payload: str) -> DataFrame:
    """``pages`` with ``first_copy``: the largest ``key`` among the rows of equal payload, NULL for that row itself.

    Only payloads that repeat are looked up, from a stored table, so that Spark can
    see its size: it sends a small one to all tasks, and else splits the rows of a payload that very many pages share."""
    digest = F.sha1(F.coalesce(F.col(payload), F.lit("")).cast("binary"))
    copies = pages.groupBy(digest.alias("_digest")).agg(F.max(key).alias("_first"), F.count("*").alias("_n"))
    repeated = stored(copies.where("_n > 1").drop("_n"))
    found = pages.withColumn("_digest", digest).join(repeated, "_digest", "left")
    return found.withColumn("first_copy", F.when(F.col("_first") != F.col(key), F.col("_first"))).drop("_digest", "_first")
