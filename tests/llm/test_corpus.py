"""Corpus operators against brute force on small documents."""

from __future__ import annotations

import base64
import collections
import os
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import SCHEMA, make_documents, texts_by_id
from thermopile.llm import classifier, neardup, packing, passages, phrases, quality, sharding, suffixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ROWS = make_documents()
TEXTS = texts_by_id(ROWS)
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_suffix_array_and_repeats():
    draw = np.random.default_rng(1)
    for trial in range(300):
        s = np.append(draw.integers(trial % 2, 4, draw.integers(1, 50)), [3, 0]).astype(np.uint8)
        data, length = bytes(s), 3
        assert suffixes.suffix_array(s).tolist() == sorted(range(len(s)), key=lambda i: data[i:])
        found = suffixes.repeated_starts(s, length)
        for i in range(len(s) - length):
            part = data[i:i + length]
            if 0 not in part:
                assert found[i] == any(data[j:j + length] == part for j in range(len(s)) if j != i)


def test_quality_measures(docs, no_docs):
    found = {r.doc_id: r.quality for r in quality.judge_quality(docs).collect() if r.doc_id is not None}
    for doc_id, text in TEXTS.items():
        words = WORD.findall(text)
        runs = collections.Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        got = found[doc_id]
        assert (got.n_words, got.word_chars, got.n_dup_lines, got.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert got.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    kept = quality.keep_good_texts(docs)
    assert kept.columns == docs.columns and kept.count() == sum(
        r.quality.kept for r in quality.judge_quality(docs).collect())
    assert quality.keep_good_texts(no_docs).count() == 0


def test_near_duplicate_groups(docs, no_docs):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def shingles(text):
        words = WORD.findall(text.translate(lower))
        return {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()

    sets = {doc_id: shingles(text) for doc_id, text in TEXTS.items()}
    group = {doc_id: doc_id for doc_id in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    found = neardup.near_duplicates(docs, 4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), group[k]) for k in sets}
    one_each = neardup.keep_one_of_each(docs)
    assert one_each.columns == docs.columns and one_each.where("doc_id is null").count() == 2
    assert neardup.near_duplicates(no_docs).count() == 0


def test_repeated_passages(docs, no_docs):
    length = 200
    data = [(row[0], (row[1] or "").encode()) for row in ROWS]
    times = collections.Counter(text[i:i + length] for _, text in data for i in range(len(text) - length + 1))
    found = {r.doc_id: r.passages for r in passages.cut_repeated_passages(docs).collect()}
    for doc_id, text in data:
        cut = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if times[text[i:i + length]] > 1:
                cut[i:i + length] = True
        if doc_id is not None:
            got = found[doc_id]
            assert (got.n_bytes, got.n_removed) == (len(text), cut.sum())
            assert got.n_spans == np.count_nonzero(np.diff(np.concatenate(([0], cut.view(np.int8)))) == 1)
            assert bytes(got.kept) == bytes(np.frombuffer(text, np.uint8)[~cut])
    assert passages.keep_unrepeated_text(docs).columns == docs.columns
    assert passages.cut_repeated_passages(no_docs).count() == 0


def test_packed_sequences(docs, no_docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    whole = collections.Counter()
    for _, text, *_ in ROWS:
        whole[tuple(tokenizer.encode(text or "", add_special_tokens=False).ids + [1])] += 1
    parts = collections.defaultdict(dict)
    for r in packing.packed_sequences(docs.where("doc_id is not null"), TOKENIZER).collect():
        ids = np.frombuffer(r.ids, "<u2").tolist()
        assert len(ids) == r.n_tokens <= 4096
        for piece in r.pieces:
            parts[piece.doc_id][piece.piece] = ids[piece.offset:piece.offset + piece.length]
    for doc_id, text in TEXTS.items():
        ids = sum((parts[doc_id][k] for k in sorted(parts[doc_id])), [])
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [1]
    assert packing.packed_sequences(no_docs, TOKENIZER).count() == 0


def test_control_tokens_in_other_case_are_plain_text(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    # Made up: texts that hold the name of a control token.
    texts = ["A <|ENDOFTEXT|> b", "<|EndOfText|>.", "x<|endoftext|> Y.", "plain A b."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for r in packing.cut_into_pieces(docs, TOKENIZER, keep_ids=True).collect():
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [1]
        assert np.frombuffer(r.ids, "<u2").tolist() == ids


def test_words_have_the_ids_of_the_whole_tokenizer():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    # Made up: scripts, signs and spaces that a tokenizer may treat in its own way.
    words = ["don't", "DOGS'.", "'tis", "x'll!", "a.b,c", "(word)", "snake_case", "555-9979", "m\u00b2", "\u2167.", "\u00c9t\u00e9,",
             "e\u0301te\u0301", "\u1112\u1161\u11ab", "\ud55c\uae00", "\u039f\u0394\u039f\u03a3", "\u0130stanbul", "Stra\u00dfe", "\u1e9e",
             "\u201cquote\u201d.", "\u2026.", "a\u00a0b", "a\u0085b", "a\x1cb", "\x00", "\u4f60\u597d\uff0cx", "\uf900", "\ufb01n", "\u0928\u092e\u0938\u094d\u0924\u0947",
             "\U0001f600!", "\U00010400a", "\u212a", "\u01c5", "\u2122", "<|endoftext|>", "x<|startoftext|>y", "<|EndOfText|>"]
    words += [a + b for a in words for b in words]
    texts = [*words, " ".join(words[:40]), "", " ", "\n x\t\r\x0b\x0cy "]
    encode = packing._encoder.__wrapped__(TOKENIZER)
    for text, ids in zip(texts, encode([text.encode() for text in texts]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_plain_words_are_not_normalized_one_by_one(monkeypatch):
    import tokenizers
    whole = []

    class Watched:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def __getattr__(self, name):
            if name.startswith("encode"):
                whole.append(name)
            return getattr(self.tokenizer, name)

    load = tokenizers.Tokenizer.from_file
    monkeypatch.setattr(tokenizers, "Tokenizer", type("Tokenizer", (), {"from_file": lambda path: Watched(load(path))}))
    encode = packing._encoder.__wrapped__(TOKENIZER)
    text = "Plain words, (even) \u00e9t\u00e9 and 12.5% of them."
    assert np.frombuffer(encode([text.encode()])[0], "<u4").tolist() == load(TOKENIZER).encode(text, add_special_tokens=False).ids
    assert not whole


def test_known_words_are_freed_after_use(monkeypatch):
    monkeypatch.setattr(packing, "KEPT_SECONDS", 0.5)
    with packing._shared_encoder(TOKENIZER) as first:
        first([b"some words"])
    with packing._shared_encoder(TOKENIZER) as second:
        assert second is first
        time.sleep(1)
        assert packing._encoder.cache_info().currsize == 1
    packing._release.join(20)
    assert packing._encoder.cache_info().currsize == 0


def test_packing_plan_fills_sequences():
    draw = np.random.default_rng(3)
    lengths = np.clip(draw.lognormal(6.3, 1.1, 20_000).astype(int), 1, 4096)
    runs = packing.plan_packing(np.bincount(lengths, minlength=4097))
    ordered = np.sort(lengths)[::-1]
    at = np.arange(len(ordered))
    run = runs[np.searchsorted(runs[:, 0], at, "right") - 1]
    filled = np.bincount(run[:, 1] + at - run[:, 0], ordered)
    assert filled.max() <= 4096 and len(filled) <= 1.01 * np.ceil(lengths.sum() / 4096)


def test_balanced_shards(docs, no_docs):
    found = sharding.balanced_shards(docs.drop("shard"), "text", 4).collect()
    slots = collections.defaultdict(list)
    shards = collections.defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        shards[r.text].add(r.shard)
    assert len(found) == len(ROWS) and all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(len(own) == 1 for text, own in shards.items() if text)
    assert sharding.balanced_shards(no_docs.drop("shard"), "text", 4).count() == 0


def test_phrase_fingerprints(spark):
    text = TEXTS[3] + " " + TEXTS[4]
    pairs = [(text, text), (text, text + " more"), (text, TEXTS[6]), ("", None), ("", "a b"), (None, None)]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r.x for r in df.select(phrases.likeness(phrases.fingerprint("a"), phrases.fingerprint("b")).alias("x")).collect()]
    assert got[0] == got[3] == got[5] == 1 and got[1] > 0.8 and got[2] < 0.5 and got[4] == 0
    assert phrases.phrases(b"a a b a b") == {b"a", b"a b"}


def test_fingerprints_of_text_without_spaces():
    draw = np.random.default_rng(8)
    text = "".join(map(chr, 0x4E00 + np.minimum(draw.zipf(1.3, 3000), 2000)))
    sign = lambda t: base64.b64encode(phrases._smallest_hashes(t.encode())).decode()
    for edited in ("a" + text, text[:1500] + "漢" + text[1500:], text[1:]):
        assert phrases._likeness(sign(text), sign(edited)) > 0.8
        full = [phrases.phrases(t.encode()) for t in (text, edited)]
        assert abs(phrases._likeness(sign(text), sign(edited)) - len(full[0] & full[1]) / len(full[0] | full[1])) < 0.2
    assert b"".join(phrases.pieces(text.encode())) == text.encode()


def test_quality_scores_match_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = classifier.score_quality(docs.select("doc_id", "text")).join(labels, "doc_id")
    right = scored.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("double"))).first()[0]
    assert right > 0.93


def test_quality_scores_of_odd_texts(docs, no_docs):
    assert classifier.score_quality(docs).count() == len(ROWS)
    assert classifier.score_quality(no_docs).count() == 0
