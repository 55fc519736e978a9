"""A quality classifier trained without labels, from heuristics that overlap."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from thermopile.llm.quality import repetition
from thermopile.llm.words import text_blocks

# The scorer is fitted on about this many documents, drawn by a hash of id and
# text; everything else covers all documents.
SAMPLE_DOCS = 6000
BUCKETS = 2048
LEAST_SCORE = 0.5
# Most good texts that a heuristic may call bad. Bad texts are bad in different
# ways; without this bound, the rarer ways count as errors on good texts.
FALSE_ALARMS = 0.002


def heuristic_votes(measures: Column) -> list[Column]:
    """Each heuristic's vote on a text: 1 good, 0 bad, -1 no opinion."""
    share = lambda part, whole: measures[part] / F.greatest(F.lit(1), measures[whole])
    vote = lambda bad, good: F.when(bad, 0).when(good, 1).otherwise(-1)
    letters = share("word_chars", "n_words")
    return [
        vote(measures["n_words"] < 30, measures["n_words"] >= 80),
        vote(share("n_symbols", "word_chars") > 0.03, share("n_symbols", "word_chars") < 0.005),
        vote(share("n_repeat_words", "n_words") > 0.3, share("n_repeat_words", "n_words") < 0.1),
        vote(share("dup_line_chars", "word_chars") > 0.2, share("dup_line_chars", "word_chars") < 0.05),
        vote(share("run_chars_5", "word_chars") > 0.2, share("run_chars_5", "word_chars") < 0.05),
        vote((letters < 2.5) | (letters > 12), (letters > 3.5) & (letters < 9)),
    ]


def estimate_posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Chance that a text is good, for each pattern of votes.

    Expectation-maximisation over ``counts`` of each row of ``votes`` (-1: no
    opinion) estimates how often each heuristic is right on good and on bad
    texts, with at most ``FALSE_ALARMS`` bad votes on good ones. It starts from
    the belief that any bad vote is probably right.
    """
    cast = votes >= 0
    good = np.where((votes == 0).any(1), 0.1, 0.9)
    for _ in range(rounds):
        rates = []
        for belief in (good, 1 - good):
            weight = (belief * counts)[:, None] * cast
            rates.append(((weight * (votes == 1)).sum(0) + 1) / (weight.sum(0) + 2))
        rates[0] = np.maximum(rates[0], 1 - FALSE_ALARMS)
        prior = ((good * counts).sum() + 1) / (counts.sum() + 2)
        log = [np.where(cast, np.where(votes == 1, np.log(r), np.log(1 - r)), 0).sum(1) for r in rates]
        good = 1 / (1 + np.exp(np.clip(log[1] + np.log(1 - prior) - log[0] - np.log(prior), -50, 50)))
    return good


def _features(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of hashed three-byte strings in each text."""
    found = [np.zeros((0, BUCKETS), np.float32)]
    for block in text_blocks(texts):
        data = block.data.astype(np.uint32)
        keys = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(21)
        text = np.repeat(np.arange(len(block)), np.diff(block.bounds))
        inside = text[:-2] == text[2:]
        counts = np.bincount(text[:-2][inside] * BUCKETS + keys[inside], minlength=len(block) * BUCKETS)
        counts = counts.reshape(len(block), BUCKETS)
        found.append(np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32))
    return np.concatenate(found)


@F.arrow_udf(ArrayType(FloatType()))
def features(text: pa.Array) -> pa.Array:
    found = _features(text)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * BUCKETS), pa.array(found.ravel()))


def fit_scorer(x: np.ndarray, good: np.ndarray, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on chances, by accelerated gradient descent."""
    weight, bias = np.zeros(x.shape[1], np.float32), 0.0
    ahead, ahead_bias = weight, bias
    for k in range(rounds):
        off = 1 / (1 + np.exp(-(x @ ahead + ahead_bias))) - good
        step = ahead - 2.0 * (x.T @ off / max(len(x), 1) + 1e-5 * ahead).astype(np.float32)
        step_bias = ahead_bias - 2.0 * float(off.mean() if len(x) else 0)
        push = k / (k + 3)
        ahead, ahead_bias = step + push * (step - weight), step_bias + push * (step_bias - bias)
        weight, bias = step, step_bias
    return weight, bias


def score_quality(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Add ``weak_label``, ``score`` and ``kept`` to every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``. Heuristics vote on all texts; the
    chance of being good that follows from the votes is ``weak_label``. On a
    sample of about ``sample_docs`` texts, a linear scorer of hashed
    three-byte strings learns to predict it. ``score`` lies between 0 and 1,
    and texts from 0.5 are kept. Null texts count as empty; columns with the
    names added are replaced.
    """
    votes = F.array(*heuristic_votes(F.col("_measures")))
    voted = docs.withColumn("_measures", repetition("text")).withColumn("_votes", votes).drop("_measures")
    patterns = voted.groupBy("_votes").agg(F.count("*").alias("n")).collect()
    if not patterns:
        patterns = [([-1] * 6, 0)]
    seen, counts = np.array([p[0] for p in patterns]), np.array([p[1] for p in patterns], float)
    chance = {tuple(v): float(p) for v, p in zip(seen.tolist(), estimate_posteriors(seen, counts))}
    weak_label = F.arrow_udf(lambda votes: pa.array([chance[tuple(v)] for v in votes.to_pylist()], pa.float64()), DoubleType())
    share = min(1.0, sample_docs / max(counts.sum(), 1))
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = voted.where(drawn).select(features("text").alias("x"), weak_label("_votes").alias("good")).toArrow()
    x = sample["x"].combine_chunks().values.to_numpy().reshape(-1, BUCKETS)
    weight, bias = fit_scorer(x, sample["good"].to_numpy())
    score = F.arrow_udf(lambda text: pa.array((1 / (1 + np.exp(-(_features(text) @ weight + bias)))).astype(float)), DoubleType())
    return (voted.withColumn("weak_label", weak_label("_votes")).withColumn("score", score("text"))
            .withColumn("kept", F.col("score") >= LEAST_SCORE).drop("_votes"))
