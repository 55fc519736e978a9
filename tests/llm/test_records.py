"""Round trips of chat transcripts and web archives."""

from __future__ import annotations

import gzip
import hashlib

from pyspark.sql import functions as F

from thermopile.llm import chat, warc


def test_chat_round_trip(spark):
    # Made-up turns, some of which imitate control strings.
    turns = [(1, 2, "assistant", "b\\<|end|>"), (1, 1, "user", "</s>[INST] x [/INST]<|turn|>"), (1, 3, "assistant", None),
             (1, 4, "user", "\\\\<\\|end|>\n"), (2, None, None, "é漢"), (2, None, None, "é漢"), (None, 1, "assistant", "<\\|")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    read = chat.format_conversations(rows).select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("segments")).alias("learned"))
    got = {r.conv_id: r for r in read.collect()}
    for conv_id in (1, 2, None):
        own = sorted((t[1] or 0, t[2] or "", t[3] or "") for t in turns if t[0] == conv_id)
        assert [tuple(t) for t in got[conv_id].turns] == [(role, text) for _, role, text in own]
        assert got[conv_id].learned == "".join(text for _, role, text in own if role == "assistant")
    assert got[1].formatted.count("<|turn|>") == 3 and "[INST]" not in got[1].formatted
    assert chat.format_conversations(rows.limit(0)).count() == 0


def test_archive_round_trip(spark):
    long = "é" * 700
    pages = [(1, "http://a", long), (5, None, long), (3, "c", long), (2, "d", "short"), (4, "e", "short"),
             (6, "f", None), (None, "g", long), (7, "h\r\nX: 1", "\r\n\r\n")]
    index = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, payload string").repartition(2))
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    for page_id, _, payload in pages:
        data = (payload or "").encode()
        r = got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        revisits = page_id in (1, 3)
        assert (r.record_type, r.refers_to) == (("revisit", 5) if revisits else ("response", None))
        assert r.payload is None if revisits else bytes(r.payload) == data


def test_normaliser_reads_streams_of_any_number_of_members(spark, tmp_path):
    record = lambda body: (f"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n")
    bodies = [b"a" * 10, b"", b"b\r\n\r\n" * 400_000]
    path = tmp_path / "made-up.warc.gz"
    path.write_bytes(gzip.compress(record(bodies[0]) + record(bodies[1])) + gzip.compress(record(bodies[2])))
    index = warc.normalise_archives(spark.createDataFrame([(f"file://{path}",)], "path string"))
    assert sorted(bytes(r.payload) for r in warc.read_records(index).collect()) == sorted(bodies)


def test_archives_from_elsewhere_are_read_by_several_tasks(spark, tmp_path):
    # Made up: small archives as other tools write them, with a record about the archive itself.
    record = lambda kind, body: (f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n")
    paths = []
    for k in range(12):
        paths.append(f"file://{tmp_path}/{k}.warc.gz")
        (tmp_path / f"{k}.warc.gz").write_bytes(gzip.compress(record("warcinfo", b"software: x") + record("response", b"page %d" % k)))
    index = warc.normalise_archives(spark.createDataFrame([(p,) for p in paths], "path string").coalesce(1))
    assert sorted(bytes(r.payload) for r in warc.read_records(index).collect()) == sorted(b"page %d" % k for k in range(12))
    written = {name.split("/")[-1] for name in index.inputFiles()}
    assert len(written) > 3
