"""What the whole chain of corpus stages keeps, cuts and packs."""

from __future__ import annotations

import collections
import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from thermopile.llm.jobs import tokenizer_file


def _text(name: str, first: int = 0, count: int = 120) -> str:
    return " ".join(f"{name}{k}" for k in range(first, first + count))


def test_stages_drop_copies_and_junk_and_keep_clean_texts_whole(spark, tmp_path):
    clean = {k: _text(name) for k, name in enumerate("abcdef")}
    passage = _text("shared", count=60)
    # The letters around the passage differ, so exactly it and its spaces go.
    cut = {10: (_text("p") + " p", _text("p", 500)), 11: (_text("q") + " q", _text("q", 500))}
    rows = [*clean.items(), *((k, f"{head} {passage} {tail}") for k, (head, tail) in cut.items()),
            (20, clean[0]), (21, clean[1] + " more"), (22, "too short"), (23, "again and " * 100), (24, None), (25, "")]
    docs = [(k, text, "en", "web", len(text or "")) for k, text in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        os.path.join(tmp_path, "documents.parquet"))
    wanted = clean | {k: head + tail for k, (head, tail) in cut.items()}
    found = collections.defaultdict(list)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        ids = np.frombuffer(r.ids, "<u2").tolist()
        for piece in r.pieces:
            found[piece.doc_id].append(ids[piece.offset:piece.offset + piece.length])
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert set(found) == set(wanted)
    for doc_id, copies in found.items():
        ids = tokenizer.encode(wanted[doc_id], add_special_tokens=False).ids + [1]
        assert len(copies) in (1, 2) and all(copy == ids for copy in copies)
