"""A toxicity classifier that does not hold the mention of a group against a text.

A linear scorer of hashed word beginnings learns from labelled texts. For each
text that names a group of people, a second copy names another group. The fit
penalises any difference between the scores of the two, so the weight goes to
insults and not to the groups that they are often aimed at.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from thermopile.llm.words import LOWER, find_words, mix, text_blocks

# The scorer is fitted on about this many labelled texts, drawn by a hash of
# their id; scores cover all documents.
SAMPLE_DOCS = 8000
BITS = 18
# Words count by their first 4, 5, 6 and 8 bytes, and whole up to 8 bytes.
BEGINNINGS = (4, 5, 6, 8)
MOST_FEATURES = 4096
SPARSITY = 3e-4
FAIRNESS = 10.0
IS_WORD = np.zeros(256, bool)
IS_WORD[ord("A"):ord("Z") + 1] = IS_WORD[ord("a"):ord("z") + 1] = IS_WORD[0x80:] = True
# Terms for groups of people; the first of each line names no group. A term is
# swapped for the next one in its line.
IDENTITY_TERMS = (
    ("people", "women", "men"),
    ("person", "woman", "man"),
    ("believers", "christians", "jews", "muslims", "hindus", "buddhists", "atheists"),
    ("religious", "christian", "jewish", "muslim", "hindu", "buddhist", "atheist"),
    ("foreign", "african", "american", "arab", "asian", "european", "mexican"),
    ("tall", "black", "white", "brown"),
    ("single", "gay", "lesbian", "bisexual", "straight", "transgender"),
    ("young", "old", "disabled", "blind", "deaf"),
    ("neighbours", "immigrants", "refugees"),
)


def _word_keys(texts: pa.Array, weight: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text number and feature; with ``weight`` only features that weigh."""
    found = [np.zeros(0, np.uint64)]
    for block in text_blocks(texts):
        block.data = LOWER[block.data]
        words = find_words(block, IS_WORD)
        padded = np.concatenate((block.data, np.zeros(8, np.uint8)))
        eight = np.ndarray(len(block.data) + 1, "<u8", padded, strides=(1,))[words.starts]
        size = words.ends - words.starts
        text = (words.text + block.first).astype(np.uint64) << np.uint64(BITS)
        short = size <= 8
        kinds = [(short, eight << (8 * (8 - np.minimum(size, 8))).astype(np.uint64))]
        kinds += [(size >= k, eight << np.uint64(8 * (8 - k)) ^ np.uint64(k)) for k in BEGINNINGS]
        for wanted, start in kinds:
            feature = mix(start[wanted]) >> np.uint64(64 - BITS)
            key = text[wanted] | feature
            found.append(key if weight is None else key[weight[feature.astype(np.int64)] != 0])
    keys = np.unique(np.concatenate(found))
    return (keys >> np.uint64(BITS)).astype(np.int64), (keys & np.uint64((1 << BITS) - 1)).astype(np.int64)


def swap_terms(text: str, groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str:
    """``text`` with every identity term replaced by the next one of its line."""
    following = {term: line[(k + 1) % len(line)] for line in groups for k, term in enumerate(line)}
    if not following:
        return text
    pattern = r"\b(?:" + "|".join(map(re.escape, following)) + r")\b"
    return re.sub(pattern, lambda found: following[found[0].lower()], text, flags=re.IGNORECASE)


def _features(groups: Sequence[Sequence[str]]):
    """Features of each text, and of its copy about another group if it names one."""
    def listed(texts: list[str]) -> pa.Array:
        row, feature = _word_keys(pa.array(texts, pa.string()))
        ends = np.searchsorted(row, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(feature, pa.int32()))

    def found(text: pa.Array) -> pa.Array:
        texts = [value or "" for value in text.to_pylist()]
        swapped = [swap_terms(value, groups) for value in texts]
        return pa.StructArray.from_arrays(
            [listed(texts), listed([b if a != b else "" for a, b in zip(texts, swapped)]),
             pa.array([a != b for a, b in zip(texts, swapped)], pa.bool_())], ["own", "swapped", "named"])

    return F.arrow_udf(found, "struct<own: array<int>, swapped: array<int>, named: boolean>")


def _pairs(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(lists.offsets.to_numpy())
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def fit_scorer(own: pa.ListArray, swapped: pa.ListArray, named: np.ndarray, label: np.ndarray,
               fairness: float = FAIRNESS, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights of all features and a bias.

    Sparse logistic regression by accelerated proximal gradient descent, plus
    ``fairness`` times the mean squared difference of the scores of a text and
    its copy about another group. Rare labels weigh more. Features enter in
    order of their association with the label, scaled by their rarity.
    """
    n, size = len(label), 1 << BITS
    toxic = label.sum()
    bias = ahead_bias = float(np.log((toxic + 1) / (n - toxic + 2)))
    if not 0 < toxic < n:
        return np.zeros(size), bias
    row, feature = _pairs(own)
    share = label.mean()
    count = np.bincount(feature, minlength=size)
    excess = np.bincount(feature, label[row], size) - count * share
    strength = np.where(count > 1, excess ** 2 / (count * share * (1 - share) * (1 - count / n) + 1), 0)
    chosen = np.argsort(-strength, kind="stable")[:MOST_FEATURES]
    place = np.full(size, -1)
    place[chosen] = np.arange(len(chosen))
    rarity = np.log(n / np.maximum(count[chosen], 1))

    def matrix(row: np.ndarray, feature: np.ndarray, sign: np.ndarray | float = 1.0) -> tuple[np.ndarray, ...]:
        at = place[feature]
        return row[at >= 0], at[at >= 0], (rarity[at] * sign)[at >= 0]

    times = lambda m, w: np.bincount(m[0], m[2] * w[m[1]], n)
    back = lambda m, r: np.bincount(m[1], m[2] * r[m[0]], len(chosen))
    texts = matrix(row, feature)
    kept = named[row]
    other_row, other = _pairs(swapped)
    change = matrix(np.concatenate((row[kept], other_row)), np.concatenate((feature[kept], other)),
                    np.concatenate((np.ones(kept.sum()), -np.ones(len(other)))))
    pull = 2 * fairness / max(named.sum(), 1)
    push = np.where(label == 1, np.sqrt((n - toxic) / toxic), 1.0)
    push /= push.sum()
    steep = np.ones(len(chosen))
    for _ in range(30):
        steep = back(texts, push * times(texts, steep)) / 4 + pull * back(change, times(change, steep))
        length = max(np.linalg.norm(steep), 1e-9)
        steep /= length
    rate = 0.9 / length
    weight = ahead = np.zeros(len(chosen))
    for k in range(rounds):
        off = push * (1 / (1 + np.exp(-np.clip(times(texts, ahead) + ahead_bias, -50, 50))) - label)
        step = ahead - rate * (back(texts, off) + pull * back(change, times(change, ahead)))
        step = np.sign(step) * np.maximum(np.abs(step) - rate * SPARSITY, 0)
        step_bias = ahead_bias - 2 * off.sum()
        ahead, ahead_bias = step + k / (k + 3) * (step - weight), step_bias + k / (k + 3) * (step_bias - bias)
        weight, bias = step, step_bias
    full = np.zeros(size)
    full[chosen] = weight * rarity
    return full, float(bias)


def score_toxicity(docs: DataFrame, labels: DataFrame, groups: Sequence[Sequence[str]] = IDENTITY_TERMS,
                   fairness: float = FAIRNESS, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` to every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic`` (0 or 1; rows with a null are ignored). The scorer learns from
    about ``sample_docs`` labelled texts and sees nothing but the text.
    ``predicted`` is 1 from a score of 0.5. Null texts count as empty; without
    labels of both kinds all texts get the same score. Columns with the names
    added are replaced.
    """
    known = labels.select("doc_id", "toxic").dropna()
    share = min(1.0, sample_docs / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
              .select(_features(groups)("text").alias("x"), F.col("toxic").cast("double").alias("toxic")).toArrow())
    x = pa.concat_arrays(sample["x"].chunks) if len(sample) else pa.array([], sample["x"].type)
    weight, bias = fit_scorer(x.field("own"), x.field("swapped"), x.field("named").to_numpy(zero_copy_only=False).astype(bool),
                              sample["toxic"].to_numpy(), fairness)

    def scored(text: pa.Array) -> pa.Array:
        row, feature = _word_keys(text, weight)
        return pa.array(1 / (1 + np.exp(-np.clip(np.bincount(row, weight[feature], len(text)) + bias, -50, 50))))

    return (docs.withColumn("score", F.arrow_udf(scored, DoubleType())("text"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
