"""Web archives in which every record can be read by itself.

Archives often arrive as one gzip stream over the whole file, in which no
record can be reached without inflating all before it. They are inflated
once, and every record is written as its own gzip member beside an index of
offsets. Files lie in the shared work folder, reached through pyarrow's file
systems; a stored table names those of the tasks that succeeded.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermopile.llm.work import Workspace

LEAST_REVISIT_BYTES = 1000
CHUNK = 1 << 20
GZIP = 31
# What a revisit states about the record it refers to, as named by the format.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "path string, offset long, length long"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "file:///" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit states its payload's size and digest but not its bytes."""
    kind = "response" if refers_to is None else "revisit"
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
              "WARC-Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
              "WARC-Target-URI": " ".join((url or "").split()),
              "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
              "X-Payload-Length": len(payload)}
    if page_id is not None:
        fields["X-Page-ID"] = page_id
    if refers_to is not None:
        fields["X-Refers-To-Page"] = refers_to
        fields["WARC-Profile"] = SAME_PAYLOAD
        payload = b""
    fields["Content-Length"] = len(payload)
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + payload + b"\r\n\r\n"


def _write_streams(folder: str):
    """Write the pages of each partition as one gzip stream."""
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, packer, n = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, zlib.compressobj(6, zlib.DEFLATED, GZIP), 0
        for batch in batches:
            for row in zip(*batch.columns):
                if out is None:
                    system, place = _open(path)
                    system.create_dir(place.rpartition("/")[0])
                    out = system.open_output_stream(place, compression=None)
                page_id, url, payload, refers_to = (value.as_py() for value in row)
                out.write(packer.compress(_record(page_id, url, (payload or "").encode(), refers_to)))
                n += 1
        if out is not None:
            out.write(packer.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})
    return written


def _inflated(stream) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, chunk by chunk."""
    unpacker = zlib.decompressobj(GZIP)
    while data := stream.read(CHUNK):
        while data:
            yield unpacker.decompress(data)
            data = unpacker.unused_data
            if unpacker.eof:
                unpacker = zlib.decompressobj(GZIP)


def _split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records; only the one being read is held in memory."""
    held = bytearray()
    need = None
    for chunk in chunks:
        held += chunk
        while True:
            if need is None:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                need = end + 8 + int(_fields(bytes(held[:end]))["content-length"])
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = None
    if held:
        raise ValueError("the archive ends within a record")


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column(0).to_pylist():
            target, offset, index = f"{path.removesuffix('.warc.gz')}-{uuid.uuid4().hex}", 0, []
            system, source = _open(path)
            _, place = _open(target)
            with system.open_input_stream(source, compression=None) as stream, system.open_output_stream(f"{place}.members.warc.gz", compression=None) as out:
                for record in _split_records(_inflated(stream)):
                    packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                    member = packer.compress(record) + packer.flush()
                    out.write(member)
                    index.append((offset, len(member)))
                    offset += len(member)
            with system.open_output_stream(f"{place}.index.jsonl", compression=None) as out:
                out.write("".join(json.dumps({"offset": a, "length": n}) + "\n" for a, n in index).encode())
            offsets, lengths = zip(*index) if index else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{target}.members.warc.gz"] * len(index), pa.string()), pa.array(offsets, pa.int64()),
                 pa.array(lengths, pa.int64())], ["path", "offset", "length"])


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Rewrite whole-stream archives so that each record is a gzip member.

    ``archives`` has one ``path`` for each file; any number of members per
    file is read. Beside each new file lies its index, one JSON line with
    offset and length for each record. Returns the same index as a stored
    table with the new ``path``. Archives are dealt to as many tasks as there
    are archives: their paths are short, so Spark would merge them into one.
    """
    work = Workspace(archives.sparkSession, "archive_index")
    paths = archives.select("path")
    return work.store(paths.repartition(max(paths.count(), 1)).mapInArrow(_normalise, RECORD_SCHEMA))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive every row of ``pages`` and return the index of its record.

    ``pages`` needs ``page_id``, ``url`` and ``payload`` (null counts as
    empty). Of equal payloads of at least 1000 bytes, only the page with the
    largest id is written in full; the others refer to it. Rows that share
    that id and payload are each written in full, as are pages without id.
    """
    work = Workspace(pages.sparkSession, "archives")
    keyed = pages.select("page_id", "url", "payload", F.sha1("payload").alias("digest"))
    large = keyed.where((F.octet_length("payload") >= LEAST_REVISIT_BYTES) & F.col("page_id").isNotNull())
    copies = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("_least"))
    copies = copies.where("_least < refers_to").drop("_least")
    revisits = large.select("page_id", "digest").distinct().join(copies, "digest").where("page_id < refers_to")
    marked = keyed.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "refers_to")
    streams = work.store(marked.mapInArrow(_write_streams(f"{work.root}/files"), "path string, n_records long"))
    return normalise_archives(streams)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files: dict = {}
    for batch in batches:
        rows = []
        for path, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
            if path not in files:
                for open_file in files.values():
                    open_file.close()
                system, place = _open(path)
                files = {path: system.open_input_file(place)}
            head, _, body = zlib.decompress(files[path].read_at(length, offset), GZIP).partition(b"\r\n\r\n")
            fields = _fields(head)
            if fields["warc-type"] not in ("response", "revisit"):
                continue
            number = lambda name: int(fields[name]) if name in fields else None
            full = fields["warc-type"] == "response"
            payload = body[:-4]
            rows.append((number("x-page-id"), len(payload) if full else number("x-payload-length"),
                         hashlib.sha1(payload).hexdigest() if full else fields.get("warc-payload-digest", "").removeprefix("sha1:"),
                         fields["warc-type"], number("x-refers-to-page"), payload if full else None))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 6, kinds)], names)


def read_records(index: DataFrame) -> DataFrame:
    """The pages among the records that an index points to; revisits have no ``payload``.

    Records of other kinds, such as requests and notes on the archive, are passed over.
    """
    return index.select("path", "offset", "length").mapInArrow(
        _read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")
