"""Document quality learned from trusted positives and unlabelled web text.

A small neural network reads language-neutral measurements of a text, and how
typical its words and pairs of neighbouring words are of trusted texts.  It is
fitted by minimising the non-negative unbiased risk: the loss of the trusted
positives, weighted by the class prior, plus what remains of the unlabelled
loss once the positives hidden in it are taken out.  That remainder can't
fall below zero, which keeps the network from explaining it away.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlines.llm.common import read, remainder_is
from planlines.sources.tables import cut_lineage

# About so many rows of each kind are drawn to fit the network, whatever the input's size.
SAMPLE_ROWS = 15_000
SYMBOLS = b"!\"#$%&'()*+,-./0123456789:;<=>?@[\\]^_`{|}~"
HIDDEN = 24
# Words, then pairs of words, are counted in so many slots by a hash.
WORD_SLOTS, PAIR_SLOTS = 1 << 15, 1 << 17
CACHED_WORDS = 100_000


def measure(text: str | None) -> list[float]:
    """Measurements of one whole text; all zero where it holds no word."""
    words = text.split() if text else []
    if not words:
        return [0.0] * (12 + len(SYMBOLS))
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    chars = np.bincount(raw, minlength=256)
    n, size = len(words), len(raw)
    distinct = len(set(words))
    letters = sum(map(str.isalpha, words))
    stats = [
        np.log1p(n) / 5,
        distinct / n,
        np.log(distinct) / max(np.log(n), 1),
        sum(a == b for a, b in zip(words, words[1:])) / n,
        sum(map(str.isupper, words)) / n,
        sum(map(str.istitle, words)) / n,
        letters / n,
        size / n / 10,
        chars[10] / n,
        chars[65:91].sum() / size,
        chars[97:123].sum() / size,
        chars[128:].sum() / size,
    ]
    return stats + np.sqrt(chars[np.frombuffer(SYMBOLS, np.uint8)] / n).tolist()


class WordSlots(dict):
    """The hash of each word, kept for the next text."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = code = zlib.crc32(word.encode("utf-8", "replace"))
        return code

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The distinct slots of a text's words and of its pairs, the pairs' behind the words'."""
        words = text.split() if text else []
        codes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        pairs = (codes[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ codes[1:]) * np.uint64(0xBF58476D1CE4E5B9)
        return (np.unique(codes % np.uint64(WORD_SLOTS)).astype(np.int64),
                np.unique(pairs >> np.uint64(40)).astype(np.int64) % PAIR_SLOTS + WORD_SLOTS)


@dataclass(frozen=True)
class WordCounts:
    """In how many unlabelled (row 0) and trusted texts (row 1) each slot occurs."""

    texts: np.ndarray
    slots: np.ndarray

    def leaning(self, slots: np.ndarray, own: int | None) -> float:
        """How much more common the slots are in trusted texts, on average, as a logarithm.

        A text that was counted itself names its row as ``own`` and is taken
        out, so that it is judged by others alone.
        """
        if not len(slots):
            return 0.0
        found, texts = self.slots[:, slots].astype(float), self.texts.astype(float)
        if own is not None:
            found[own] -= 1
            texts[own] -= 1
        share = np.log(np.maximum(found, 0) + 0.5) - np.log(texts + 1)[:, None]
        return float((share[1] - share[0]).mean())


def measure_all(texts: pd.Series, counts: WordCounts, own: pd.Series | None = None) -> np.ndarray:
    """The measurements of each text, with how its words and its pairs lean."""
    known, rows = WordSlots(), []
    for text, row in zip(texts, [None] * len(texts) if own is None else own.astype(int)):
        rows.append(measure(text) + [counts.leaning(slots, row) for slots in known.of(text)])
    return np.array(rows, np.float64).reshape(len(texts), -1)


def count_words(sample: DataFrame) -> WordCounts:
    """Count the slots of a bounded sample; no more than the slots' numbers reach the driver."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, found = WordSlots(), np.zeros((2, WORD_SLOTS + PAIR_SLOTS), np.int64)
        for batch in batches:
            for positive, text in zip(batch["positive"].astype(int), batch["text"]):
                for slots in known.of(text):
                    found[positive, slots] += 1
        positive, slot = np.nonzero(found)
        yield pd.DataFrame({"positive": positive, "slot": slot, "n": found[positive, slot]})

    rows = (sample.mapInPandas(counted, "positive int, slot int, n long").groupBy("positive", "slot")
            .agg(F.sum("n").alias("n")).toPandas())
    slots = np.zeros((2, WORD_SLOTS + PAIR_SLOTS), np.int32)
    slots[rows["positive"], rows["slot"]] = rows["n"]
    texts = sample.agg(F.count_if(~F.col("positive")), F.count_if("positive")).first()
    return WordCounts(np.array(texts), slots)


@dataclass(frozen=True)
class QualityModel:
    """The fitted network; ``prior`` is the score of every text if it could not be fitted."""

    prior: float
    counts: WordCounts | None = None
    mean: np.ndarray | None = None
    scale: np.ndarray | None = None
    layers: tuple[np.ndarray, ...] = ()

    def score_texts(self, texts: pd.Series) -> np.ndarray:
        if self.mean is None:
            return np.full(len(texts), self.prior)
        return self.score(measure_all(texts, self.counts))

    def score(self, rows: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        x = np.clip((rows - self.mean) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(np.tanh(x @ w1 + b1) @ w2 + b2, -30, 30)[:, 0]))


def fit_nonnegative_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float, counts: WordCounts,
                         steps: int = 500, rate: float = 0.01) -> QualityModel:
    """Fit the network to positives and unlabelled rows, given the share of positives."""
    if not len(positive) or not len(unlabelled):
        return QualityModel(prior)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    x = np.clip((np.vstack([positive, unlabelled]) - mean) / scale, -8, 8)
    n_pos = len(positive)
    rng = np.random.default_rng(7)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 1)), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, steps + 1):
        hidden = np.tanh(x @ layers[0] + layers[1])
        out = (hidden @ layers[2] + layers[3])[:, 0]
        prob = 1 / (1 + np.exp(-np.clip(out, -30, 30)))
        as_negative = np.logaddexp(0, out)  # logistic loss of calling a row negative
        rest = as_negative[n_pos:].mean() - prior * as_negative[:n_pos].mean()
        slope = np.empty(len(x))
        if rest >= 0:
            slope[:n_pos] = prior * (prob[:n_pos] - 1 - prob[:n_pos]) / n_pos
            slope[n_pos:] = prob[n_pos:] / (len(x) - n_pos)
        else:  # the remainder is below zero: step back up until it is not
            slope[:n_pos] = prior * prob[:n_pos] / n_pos
            slope[n_pos:] = -prob[n_pos:] / (len(x) - n_pos)
        back = slope[:, None] * layers[2].T * (1 - hidden**2)
        slopes = [x.T @ back + 1e-4 * layers[0], back.sum(0),
                  hidden.T @ slope[:, None] + 1e-4 * layers[2], slope.sum(keepdims=True)]
        for i, g in enumerate(slopes):
            first[i] += 0.1 * (g - first[i])
            second[i] += 0.001 * (g * g - second[i])
            layers[i] = layers[i] - rate * (first[i] / (1 - 0.9**step)) / (
                np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(prior, counts, mean, scale, tuple(layers))


def train_quality_model(docs: DataFrame, labels: DataFrame,
                        sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on about ``sample_rows`` positives and as many unlabelled documents.

    Rows whose id has a CRC-32 that leaves 1 when divided by 3 are never
    learned from.  The class prior is the share of positives among the
    labelled rows.  Labels that are null, or whose document is missing, are
    left out; without positives every text scores the prior (0.5 if there are
    no labels at all).
    """
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    known = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
             .where(~remainder_is(F.col("doc_id"), 3, 1))
             .select("doc_id", F.col("quality").cast("int").alias("quality")))
    n_known, n_positive = known.agg(F.count("*"), F.count_if(F.col("quality") == 1)).first()
    prior = min(max(n_positive / n_known, 0.01), 0.99) if n_known else 0.5
    n_docs = docs.count()
    if not n_positive or not n_docs:
        return QualityModel(prior)
    trusted = (known.where((F.col("quality") == 1) & (draw < sample_rows / n_positive))
               .select("doc_id").distinct())
    texts = (docs.select("doc_id", F.col("text").cast("string").alias("text"))
             .where(~remainder_is(F.col("doc_id"), 3, 1)))
    # ``trusted`` holds about sample_rows ids at most, so every executor can have a copy.
    positive = (texts.join(F.broadcast(trusted), "doc_id", "left_semi")
                .select(F.lit(True).alias("positive"), "text"))
    unlabelled = (texts.where(1 - draw < 1.5 * sample_rows / n_docs)
                  .select(F.lit(False).alias("positive"), "text"))

    # Written once, as it is read to count words and again to measure texts by them.
    sample, _ = cut_lineage(positive.unionByName(unlabelled))
    counts = count_words(sample)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"positive": batch["positive"],
                                "measures": list(measure_all(batch["text"], counts, batch["positive"]))})

    rows = sample.mapInPandas(measured, "positive boolean, measures array<double>").toPandas()
    if rows.empty:
        return QualityModel(prior)
    x, trusted_rows = np.array(rows["measures"].tolist()), rows["positive"].to_numpy(bool)
    order = np.lexsort(x.T)  # the same network, whatever order the rows arrive in
    x, trusted_rows = x[order], trusted_rows[order]
    return fit_nonnegative_risk(x[trusted_rows], x[~trusted_rows], prior, counts)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with its ``score`` from 0 to 1.

    A null text scores as an empty one; repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score_texts(texts))

    return docs.select(F.struct("*").alias("row"),
                       score(docs["text"].cast("string")).alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and predicted label of every document, and whether it was held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read(spark, folder, "labels"))
    scored = score_quality(docs, model)
    return scored.select(
        F.col("row.doc_id").alias("doc_id"),
        remainder_is(F.col("row.doc_id"), 3, 1).alias("held_out"),
        "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier accepts (score of 0.5 or more), with all their columns."""
    model = train_quality_model(docs, read(spark, folder, "labels"))
    return score_quality(docs, model).where("score >= 0.5").select("row.*")
