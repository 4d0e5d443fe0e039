"""Language-model scores that add up every way to write a text in subword pieces.

The pieces are those of an existing vocabulary.  Each has a weight, and the
chance of a word is the sum over all ways to split it, found by a forward
recursion over its characters.  Words that the training documents hold are
further pieces of the lattice, weighted by how often they occur; what
absolute discounting takes from them goes to the splits.

A text that has used a word is likelier to use it again.  So the words of a
document follow a Dirichlet process: each is either drawn anew with the chances
above, or repeats one of the words so far.  The score adds up every way in which
that gives the text, and the chances of all texts of a length sum to 1.  How
strongly texts repeat themselves is fitted to the training documents.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planlines.llm.common import document_key, read, remainder_is, text_of
from planlines.sources.tables import cut_lineage

VOCABULARY = "piece_bpe_32k.model"
# Words that make up at least this share of all tokens can't be more than 250,000,
# so each executor looks them up in its own copy; the others are joined.
COMMON_SHARE = 1 / 250_000
COUNTED_AT_ONCE = 500_000
# Strength of the process by which documents repeat their words, where none teaches it.
STRENGTH = 1000.0
START = "▁"
END = b""
# Stands for a document's length among the counts of words; no word holds a space.
LENGTH = b" "


def vocabulary_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def tokens(text: str) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case, and the end mark."""
    return [*text.encode("utf-8").lower().split(), END]


def log10_again(start: float, times: float) -> float:
    """Log10 of (start + 1) * (start + 2) * ... * (start + times - 1)."""
    return (math.lgamma(start + times) - math.lgamma(start + 1)) / math.log(10)


def log10_again_column(start: Column, times: Column) -> Column:
    """The same by Stirling's series, for columns."""

    def log_gamma(x: Column) -> Column:  # but for a constant
        y = x + 8
        series = (y - 0.5) * F.log(y) - y + 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * y * y * y * y * y)
        return series - F.log(math.prod((x + i for i in range(1, 8)), start=x))

    return (log_gamma(start + times) - log_gamma(start + 1)) / math.log(10)


def log10_text(counts: Counter, scores: dict[bytes, float], strength: float) -> float:
    """Log10 chance of a text by how often it uses each word, from the words' own log10 chances.

    Words without a score are left out, for the caller to add.
    """
    total = -math.log10(strength) - log10_again(strength, counts.total())
    first = math.log10(strength)
    for word, n in counts.items():
        if (score := scores.get(word)) is not None:
            total += first + score
            if n > 1:
                total += log10_again(strength * 10 ** score, n)
    return total


def count_words(docs: DataFrame, learns: Column) -> DataFrame:
    """How many of the rows that ``learns`` marks (``docs``) use a ``word`` so many ``times``.

    Counts are partial sums.  Words of other rows are there with 0 times, and
    ``LENGTH`` has the number of tokens of each marked row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in counts], pa.binary()), pa.array([n for _, n in counts], pa.int64()),
                 pa.array(list(counts.values()), pa.int64())], ["word", "times", "docs"])

        for batch in batches:
            for text, learn in zip(batch.column(0), batch.column(1)):
                words = tokens(text.as_py())
                if learn.as_py():
                    counts.update(Counter(words).items())
                    counts[LENGTH, len(words)] += 1
                else:
                    counts.update(zip(set(words), repeat(0)))
                if len(counts) > COUNTED_AT_ONCE:
                    yield counted()
                    counts.clear()
        yield counted()

    return (docs.select(text_of(docs).alias("text"), learns.alias("learns"))
            .mapInArrow(count, "word binary, times long, docs long"))


def fitted_strength(uses: DataFrame, scores: DataFrame, first_uses: int) -> float:
    """The strength under which the training documents are likeliest.

    ``first_uses`` is the number of different words of each document, summed
    up, less the number of documents.
    """
    # Exact below 100, and within half a percent above, so that few different numbers remain.
    times = F.round(F.exp(F.round(F.log("times"), 2)))
    rows = (uses.where("times > 1").join(scores.select("word", "score"), "word", "left")
            .groupBy(times.alias("times"), F.round("score", 2).alias("score")).agg(F.sum("docs").alias("docs")).collect())
    if not rows:
        return STRENGTH
    # Lengths have no score.
    terms = [(r["times"], 1.0, -r["docs"]) if r["score"] is None else (r["times"], 10 ** r["score"], r["docs"]) for r in rows]

    def total(exponent: float) -> float:
        strength = 10 ** exponent
        return first_uses * exponent + sum(n * log10_again(strength * chance, k) for k, chance, n in terms)

    low, high = 0.0, 6.0
    while high - low > 1e-3:
        third = (high - low) / 3
        if total(low + third) < total(high - third):
            low += third
        else:
            high -= third
    return 10 ** ((low + high) / 2)


class Lattice:
    """Chances of words as sums over all splits into weighted pieces."""

    def __init__(self, weights: dict[str, float], byte_weights: list[float]):
        self.weights, self.byte_weights = weights, byte_weights
        self.longest = max(map(len, weights), default=1)

    def log10(self, word: str) -> float:
        """Log of a word's chance; the recursion is rescaled, so no word is too long."""
        text, weights, longest = START + word, self.weights, self.longest
        ways, shift = [1.0], 0.0
        for end in range(1, len(text) + 1):
            total = 0.0
            for begin in range(max(0, end - longest), end):
                if (w := weights.get(text[begin:end])) is not None:
                    total += ways[begin] * w
            if text[end - 1:end] not in weights:  # spelled in bytes
                total += ways[end - 1] * math.prod(
                    self.byte_weights[b] for b in text[end - 1].encode("utf-8"))
            ways.append(total)
            if total < 1e-200:
                for i in range(max(0, end - longest), end + 1):
                    ways[i] *= 1e200
                shift -= 200
        return math.log10(ways[-1]) + shift


def learn_lattice(words: DataFrame, vocabulary: str) -> Lattice:
    """Weigh a vocabulary's pieces by their use in the distinct training words.

    Every word counts once, since the pieces stand in for words that were not
    seen.  Pieces that are never used keep a little weight, falling with
    their rank in the vocabulary.
    """
    from sentencepiece import SentencePieceProcessor

    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_file=vocabulary)
        uses = np.zeros(model.vocab_size(), np.int64)
        for batch in batches:
            texts = [w.decode("utf-8") for w in batch.column(0).to_pylist() if w]
            for ids in model.encode(texts, num_threads=1):
                uses += np.bincount(ids, minlength=len(uses)) if len(ids) > 1000 else 0
                if len(ids) <= 1000:
                    for i in ids:
                        uses[i] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(uses)), pa.array(uses[uses > 0])],
                                         ["piece", "uses"])

    # One row per piece of the vocabulary at most.
    used = (words.where("count > 0").select("word").mapInArrow(use, "piece long, uses long")
            .groupBy("piece").agg(F.sum("uses").alias("uses")).collect())
    model = SentencePieceProcessor(model_file=vocabulary)
    size = model.vocab_size()
    weight = 1 / (np.arange(size) + 10.0)
    for row in used:
        weight[row["piece"]] += row["uses"]
    weight /= weight.sum()
    whole, byte = {}, [1e-9] * 256
    for i in range(size):
        if model.is_byte(i):
            byte[int(model.id_to_piece(i)[3:-1], 16)] = float(weight[i])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            whole[model.id_to_piece(i)] = float(weight[i])
    return Lattice(whole, byte)


def word_scores(words: DataFrame, lattice: Lattice, n: int, kinds: int, discount: float) -> DataFrame:
    """``base`` and ``score`` of each word: log10 chances by count alone and by the model."""
    shared = words.sparkSession.sparkContext.broadcast(lattice)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = shared.value
        new = discount * kinds / n if n else 1.0
        for batch in batches:
            counts = batch.column(1).to_numpy()
            split = np.array([lattice.log10(w.decode("utf-8")) for w in batch.column(0).to_pylist()])
            with np.errstate(divide="ignore"):
                seen = np.log10(np.maximum(counts - discount, 0) / max(n, 1))
            score = np.logaddexp2(seen / math.log10(2), (math.log10(new) + split) / math.log10(2)) * math.log10(2)
            base = np.log10((counts + 0.1) / (n + 0.1 * (kinds + 1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(base), pa.array(score)],
                ["word", "count", "base", "score"])

    return words.mapInArrow(score, "word binary, count long, base double, score double")


def score_documents(docs: DataFrame, learns: Column, vocabulary: str) -> DataFrame:
    """Scores of every document: log10 chances of its words and its end.

    ``doc`` tells documents apart (id and digest of the text); rows that agree
    in both are one document.  A null text counts as empty and has the end
    mark alone.  Without training rows, the vocabulary's own weights remain.
    """
    counted = F.count_if(F.col("count") > 0).alias("kinds")
    is_length = F.col("word") == F.lit(LENGTH)
    uses, used = cut_lineage(count_words(docs, learns), F.sum(
        F.when(F.col("times") > 0, F.when(is_length, -F.col("docs")).otherwise(F.col("docs")))).alias("first"))
    words, found = cut_lineage(uses.where(~is_length).groupBy("word").agg(F.sum(F.col("times") * F.col("docs")).alias("count")),
                               F.sum("count").alias("n"), counted,
                               F.count_if(F.col("count") == 1).alias("once"),
                               F.count_if(F.col("count") == 2).alias("twice"))
    n, kinds, once, twice = found["n"] or 0, found["kinds"], found["once"], found["twice"]
    discount = min(max(once / (once + 2 * twice), 0.1), 0.95) if once else 0.5
    scores, _ = cut_lineage(word_scores(words, learn_lattice(words, vocabulary), n, kinds, discount))
    strength = fitted_strength(uses, scores, used["first"] or 0)
    rows = scores.where(F.col("count") >= max(n * COMMON_SHARE, 1)).collect()
    shared = docs.sparkSession.sparkContext.broadcast(
        ({bytes(r["word"]): r["base"] for r in rows}, {bytes(r["word"]): r["score"] for r in rows}))

    def read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One row with a document's sums over common words, then one for each other word.
        # A space comes before the first one's digest, so that it meets no word in the join
        # and such rows spread evenly.
        bases, chances = shared.value
        for batch in batches:
            for at in range(0, len(batch), 512):
                rows = batch.slice(at, 512)
                docs_at, names, times, sums = [], [], [], []
                for i, (text, digest) in enumerate(zip(rows.column(1), rows.column(2))):
                    counts = Counter(tokens(text.as_py()))
                    size, rest = counts.total(), {}
                    known, base, score = 0, 0.0, log10_text(counts, chances, strength)
                    for word, n in counts.items():
                        if (x := bases.get(word)) is None:
                            rest[word] = n
                        else:  # common words are all known
                            known, base = known + n, base + n * x
                    docs_at += [i] * (len(rest) + 1)
                    names += [b" %d" % digest.as_py(), *rest]
                    times += [1, *rest.values()]
                    sums += [(size, known, base, score)] + [(0, 0, 0.0, 0.0)] * len(rest)
                take = pa.array(docs_at, pa.int32())
                n_tokens, known, base, score = zip(*sums)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(take), rows.column(2).take(take), pa.array(names, pa.binary()),
                     pa.array(times, pa.int32()), pa.array(n_tokens, pa.int64()), pa.array(known, pa.int64()),
                     pa.array(base, pa.float64()), pa.array(score, pa.float64())],
                    ["id", "digest", "word", "times", "tokens", "known", "base0", "score0"])

    key = document_key(docs)
    rows = docs.select(key["id"].cast("long").alias("id"), text_of(docs).alias("text"),
                       key["text"].alias("digest")).mapInArrow(
        read_words, "id long, digest long, word binary, times int, tokens long, known long, "
                    "base0 double, score0 double")
    add = lambda own, joined: F.sum(F.col(own) + F.coalesce(joined, F.lit(0)))
    times = F.col("times")
    again = F.when(times > 1, log10_again_column(strength * F.pow(F.lit(10.0), "score"), times)).otherwise(0.0)
    copies = F.count_if(F.col("tokens") > 0)
    return (rows.join(scores, "word", "left").groupBy("id", "digest")
            .agg(copies.alias("copies"), F.sum("tokens").alias("tokens"),
                 add("known", times * (F.col("count") > 0).cast("int")).alias("known"),
                 add("base0", times * F.col("base")).alias("base_score"),
                 add("score0", F.col("score") + math.log10(strength) + again).alias("score"))
            .select(F.col("id").alias("doc_id"), (F.col("tokens") / F.col("copies")).cast("long").alias("n_tokens"),
                    (F.col("known") / F.col("copies")).cast("long").alias("n_known"),
                    F.lit(n).cast("long").alias("train_tokens"),
                    (F.col("base_score") / F.col("copies")).alias("base_score"),
                    (F.col("score") / F.col("copies")).alias("score")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document under a model that a tenth of them did not teach."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = score_documents(docs, ~remainder_is(F.col("doc_id"), 10, 0), vocabulary_file())
    return scored.select("doc_id", remainder_is(F.col("doc_id"), 10, 0).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
