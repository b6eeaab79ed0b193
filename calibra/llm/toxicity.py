"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Only some toxic documents are marked; the rest of the corpus is unlabelled, not clean.
A linear classifier over the distinct words of a text therefore minimises the
non-negative positive-unlabelled risk: the loss of calling unlabelled texts toxic is
corrected by the share of toxic texts among them and kept from falling below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calibra.llm import words as w
from calibra.sources.tables import load

HASH_BITS = 20


def _features(column: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words of each text, and how many each text has."""
    found, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for texts in w.blocks(column):
        words = w.find_words(texts, w.ALPHANUMERIC)
        hashes = w.span_hash(texts.rolling(lower=True), words.start, words.stop)
        number = (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)
        text = words.text
        if wanted is not None:
            text, number = text[wanted[number]], number[wanted[number]]
        keys = np.unique((text << HASH_BITS) | number)
        found.append(keys & ((1 << HASH_BITS) - 1))
        counts.append(np.bincount(keys >> HASH_BITS, minlength=len(texts)))
    return np.concatenate(found), np.concatenate(counts)


@dataclass
class Classifier:
    """Adds up weights of the distinct words of a text."""

    weights: np.ndarray  # one for each hashed word; most are 0
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        number, counts = _features(column, self.weights != 0)
        text = np.repeat(np.arange(len(counts)), counts)
        total = np.bincount(text, weights=self.weights[number], minlength=len(counts))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(
    positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
    vocabulary: int = 2048, steps: int = 400, rate: float = 0.05, decay: float = 1e-4,
) -> Classifier:
    """Fit a classifier to the feature lists of toxic and of unlabelled texts.

    ``prior`` is the share of toxic texts among the unlabelled. Words count when their
    share of toxic texts stands out most against that of unlabelled texts.
    """
    weights = np.zeros(1 << HASH_BITS)
    base = float(np.log(prior / (1 - prior)))
    if not positive or not unlabelled:
        return Classifier(weights, base)
    share = [np.bincount(np.concatenate(x), minlength=len(weights)) / len(x) for x in (positive, unlabelled)]
    error = np.sqrt(share[1] * (1 - share[1]) / len(positive) + 1 / len(positive) ** 2)
    telling = (share[0] - share[1]) / error
    chosen = np.sort(np.argsort(-np.abs(telling), kind="stable")[:vocabulary])
    chosen = chosen[np.abs(telling[chosen]) > 4]
    if not len(chosen):
        return Classifier(weights, base)
    place = np.full(len(weights), -1)
    place[chosen] = np.arange(len(chosen))
    sides = []
    for texts in (positive, unlabelled):
        number = place[np.concatenate(texts)]
        row = np.repeat(np.arange(len(texts)), [len(x) for x in texts])[number >= 0]
        sides.append((row, number[number >= 0], len(texts)))

    value = np.zeros(len(chosen) + 1)
    value[-1] = base
    first, second = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        p, u = (_sigmoid(np.bincount(r, weights=value[c], minlength=n) + value[-1]) for r, c, n in sides)
        negative_risk = -np.log1p(-u * (1 - 1e-12)).mean() + prior * np.log1p(-p * (1 - 1e-12)).mean()
        # logistic losses: calling toxic texts clean, and unlabelled texts toxic less the toxic ones' part
        as_toxic, as_clean = prior * (p - 1) / len(p), (-prior * p / len(p), u / len(u))
        if negative_risk >= 0:
            parts = (as_toxic + as_clean[0], as_clean[1])
        else:  # overfitted: step back until the corrected risk is a risk again
            parts = (-as_clean[0], -as_clean[1])
        slope = decay * value
        slope[-1] = 0
        for (row, column, _), part in zip(sides, parts, strict=True):
            slope[:-1] += np.bincount(column, weights=part[row], minlength=len(chosen))
            slope[-1] += part.sum()
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    weights[chosen] = value[:-1]
    return Classifier(weights, float(value[-1]))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    max_positive: int = 8000, max_unlabelled: int = 16000,
) -> Classifier:
    """Train on at most so many confirmed toxic and so many unlabelled documents.

    Both samples are the documents with the smallest hashed keys, so reruns agree. The
    share of toxic texts comes from all given labels. Without toxic labels every text
    scores the prior.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("label"))
    n, toxic = known.agg(F.count("*"), F.sum("label")).first()
    prior = min(0.5, max(0.001, ((toxic or 0) + 0.5) / (n + 1)))

    def sample(frame: DataFrame, most: int) -> list[np.ndarray]:
        chosen = frame.select(F.xxhash64(F.col(key).cast("string")).alias("place"), F.col(text).alias("text"))
        measured = w.add_measures(
            chosen, "text", "words array<int>",
            lambda c: {"words": _as_lists(*_features(c))},
        ).select("place", "words")
        return [np.array(r.words, np.int64) for r in measured.orderBy("place").limit(most).collect()]

    place = lambda *more: F.xxhash64(F.col(key).cast("string"), *more)
    marked = known.where("label = 1").orderBy(place()).limit(max_positive).select(key)
    positive = sample(docs.join(F.broadcast(marked), key, "left_semi"), max_positive)
    # about twice as many as wanted get their words counted
    share = min(1.0, 2 * max_unlabelled / max(1, docs.count()))
    others = docs.where(F.pmod(place(F.lit(7)), F.lit(1 << 20)) < share * (1 << 20))
    return train(positive, sample(others, max_unlabelled), prior)


def _as_lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values.astype(np.int32))
    )


def score_toxicity(docs: DataFrame, model: Classifier, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    The score depends on the text alone; equal texts score the same, NULL and empty ones
    as a text without telling words. Input columns named like a result are replaced.
    """
    scored = w.add_measures(docs, text, "score double", lambda c: {"score": pa.array(model.score(c))})
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the keys is held out from training."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    labels = load(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_toxicity(docs.where(~held_out), labels.where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
