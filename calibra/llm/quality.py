"""Keeping documents of good quality by weak supervision.

Each quality rule looks at one measure of a text and votes good, bad, or abstains. How
far each rule can be trusted is estimated from all documents by expectation
maximisation, without labels: rules that agree with the weighted majority gain weight.
A document stays when its posterior probability of being good reaches a threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calibra.llm import words as w
from calibra.sources.tables import load

SYMBOLS = w.byte_set(*((ord(c), ord(c)) for c in "#*$%&|<>"))
UPPER = w.byte_set((0x41, 0x5A))
LETTERS = w.byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_lines bigint, n_upper bigint, n_letters bigint, n_plain_words bigint, "
    "n_wide bigint"
)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def _of_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Make equal hashes of different texts differ."""
    return hashes ^ w.mix(text.astype(np.uint64) + np.uint64(1))


def _measure_block(texts: w.Texts) -> np.ndarray:
    """One row of measures for each text, in the order of ``MEASURES``."""
    data = texts.data
    words = w.find_words(texts, w.SPACED)
    sums = texts.rolling()
    begins = (data & 0xC0) != 0x80  # bytes that begin a code point

    # lines with a word that equal an earlier line of the same text
    breaks = np.flatnonzero(data == 0x0A)
    start = np.unique(np.concatenate([texts.bounds[:-1], breaks + 1]))
    start = start[start < len(data)]
    stop = np.minimum(np.append(start[1:], len(data)), np.append(breaks, len(data))[np.searchsorted(breaks, start)])
    filled = np.searchsorted(words.start, stop) > np.searchsorted(words.start, start)
    start, stop = start[filled], stop[filled]
    line_text = np.searchsorted(texts.bounds, start, "right") - 1
    lines = np.bincount(line_text, minlength=len(texts))
    _, earliest = np.unique(_of_text(w.span_hash(sums, start, stop), line_text), return_index=True)
    repeated_lines = lines - np.bincount(line_text[earliest], minlength=len(texts))

    # words inside a window of three words that the text holds more than once
    text = words.text
    first, hashes = w.windows(w.span_hash(sums, words.start, words.stop), words, 3)
    again = first[_repeated(_of_text(hashes, text[first]))]
    covered = np.zeros(len(text) + 2, bool)
    for k in range(3):
        covered[again + k] = True
    repeats = np.bincount(text[covered[: len(text)]], minlength=len(texts))

    plain = LETTERS[data[words.start]]  # words that begin with a letter
    return np.stack(
        [
            words.counts, texts.per_text(begins & w.SPACED[data]), texts.per_text(SYMBOLS[data]),
            repeated_lines, repeats, lines, texts.per_text(UPPER[data]), texts.per_text(LETTERS[data] & begins),
            np.bincount(text[plain], minlength=len(texts)),
            texts.per_text(data >= 0xE0),  # code points of scripts that seldom part words by spaces
        ],
        axis=1,
    )


def measure(column: pa.Array) -> dict[str, pa.Array]:
    names = [f.split()[0] for f in MEASURES.split(", ")]
    rows = np.concatenate([np.zeros((0, len(names)), np.int64), *map(_measure_block, w.blocks(column))])
    return {name: pa.array(rows[:, i].astype(np.int64)) for i, name in enumerate(names)}


@dataclass(frozen=True)
class Rule:
    """Votes good where ``value`` lies in ``good``, bad where it lies outside ``fair``."""

    name: str
    value: Column
    good: tuple[float, float]
    fair: tuple[float, float]

    def vote(self) -> Column:
        return (
            F.when(self.value.between(*self.good), 1)
            .when(self.value.isNull() | self.value.between(*self.fair), 0)
            .otherwise(-1)
        )


def standard_rules() -> list[Rule]:
    """Rules on shares of a text's words, lines and letters.

    The length of words says nothing in scripts such as Chinese or Thai, so that rule abstains there.
    """
    of = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))
    return [
        Rule("symbols", of("n_symbols", "n_words"), (0, 0.05), (0, 0.1)),
        Rule("repeated_words", of("n_repeat_words", "n_words"), (0, 0.2), (0, 0.3)),
        Rule("repeated_lines", of("n_dup_lines", "n_lines"), (0, 0.2), (0, 0.4)),
        Rule("capitals", of("n_upper", "n_letters"), (0, 0.15), (0, 0.3)),
        Rule("word_length", F.when(2 * F.col("n_wide") <= F.col("n_letters"), of("word_chars", "n_words")), (3, 10), (2, 14)),
        Rule("plain_words", of("n_plain_words", "n_words"), (0.8, 1), (0.6, 1)),
    ]


def fit(
    votes: np.ndarray, counts: np.ndarray, steps: int = 200
) -> tuple[float, np.ndarray, np.ndarray]:
    """Log odds of good before any vote, and what a good and a bad vote of each rule add.

    ``votes`` holds one row per distinct pattern of votes (-1, 0, 1), ``counts`` how many
    documents show it. Expectation maximisation estimates, for each rule, how often it
    calls good texts good and bad texts bad. A rule sees one kind of fault only, so it
    may miss most bad texts, but it calls at most one in 200 good ones bad: the bounds
    keep the two classes from changing places. Ten imagined votes steady rules
    that seldom vote.
    """
    prior, spares, catches = 0.8, np.full(votes.shape[1], 0.999), np.full(votes.shape[1], 0.3)
    for_good, for_bad = (votes > 0) * counts[:, None], (votes < 0) * counts[:, None]
    for _ in range(steps):
        start = float(np.log(prior / (1 - prior)))
        praise, blame = np.log(spares / (1 - catches)), np.log((1 - spares) / catches)
        good = 1 / (1 + np.exp(-(start + (votes > 0) @ praise + (votes < 0) @ blame)))
        before = np.concatenate([[prior], spares, catches])
        spares = (good @ for_good + 9.99) / (good @ (for_good + for_bad) + 10)
        catches = ((1 - good) @ for_bad + 3) / ((1 - good) @ (for_good + for_bad) + 10)
        spares, catches = np.clip(spares, 0.995, 0.9999), np.clip(catches, 0.2, 0.99)
        prior = float(np.clip((good @ counts + 8) / (counts.sum() + 10), 0.5, 0.98))
        if np.abs(np.concatenate([[prior], spares, catches]) - before).max() < 1e-6:
            break
    return start, praise, blame


def score_quality(
    docs: DataFrame, text: str = "text", rules: list[Rule] | None = None, min_words: int = 50,
    max_repeats: int = 50, threshold: float = 0.5,
) -> DataFrame:
    """``docs`` with its measures, ``base_failed``, ``quality`` (the posterior) and ``kept``.

    A text fails outright with fewer than ``min_words`` words or with more than
    ``max_repeats`` percent of them inside repeated three-word windows. All documents
    count in the estimate, through the number of documents behind each pattern of votes
    (at most 3 to the number of rules). NULL and empty texts have no words and fail;
    equal rows get equal verdicts; an empty table stays empty. Input columns named like
    a measure are replaced.
    """
    rules = standard_rules() if rules is None else rules
    measured = w.add_measures(docs, text, MEASURES, measure)
    votes = [r.vote() for r in rules]
    patterns = (
        w.add_measures(docs.select(text), text, MEASURES, measure)
        .groupBy(*(v.alias(f"vote_{i}") for i, v in enumerate(votes))).count().collect()
    )
    table = np.array([list(p) for p in patterns], float).reshape(-1, len(rules) + 1)
    start, praise, blame = fit(table[:, :-1], table[:, -1])
    odds = F.lit(start)
    for vote, up, down in zip(votes, praise, blame, strict=True):
        odds += F.when(vote > 0, float(up)).when(vote < 0, float(down)).otherwise(0.0)
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeats * F.col("n_words"))
    return (
        measured.withColumn("base_failed", base_failed)
        .withColumn("quality", 1 / (1 + F.exp(-odds)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
    )


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that ``score_quality`` keeps, with their own columns only."""
    packed = docs.select(F.struct(*docs.columns).alias("document"), F.col(text).alias("body"))
    return score_quality(packed, "body").where("kept").select("document.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality",
    )
