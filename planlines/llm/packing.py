"""Packing documents into fixed token windows: concatenate and cut.

One pass turns texts into token ids and notes where each document starts
within its partition, or within its part of an input file where the files'
order counts.  Prefix sums over the totals of these then place every document
in one global stream, which is cut every ``window`` tokens.  A document that
crosses a cut gives one piece on either side.
"""

from __future__ import annotations

import functools
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from planlines.llm.common import read, text_of
from planlines.session import conf_set
from planlines.sources.tables import cut_lineage

WINDOW = 4096
END_ID = 2
VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 690_000
# Workers that earlier stages have used still hold memory for them, so they keep fewer words.
CACHED_WORDS_AFTER_STAGES = 300_000
WORDS_TOGETHER = 100
# Texts go to the encoder in small batches, as each one is held by Spark and by Python at once.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "512"}
MARKS = ".,;:!?"
# Letters below this one stay whole in lower case.
LATIN_END = "\u0130"
# What tells the runs of documents apart that one task reads in a row.
RUN = ["file", "block", "part"]


def vocabulary_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Token ids of texts as little-endian 32-bit numbers.

    The vocabulary splits at white space before anything else, so each word
    is encoded once and then looked up.
    """

    def __init__(self, path: str, cached_words: int | None = None):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.cached_words = CACHED_WORDS if cached_words is None else cached_words
        self.known: dict[bytes, bytes] = {}
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.ends_word[number] = token.endswith("</w>")

    def learn_one_by_one(self, words: list[str]) -> None:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        self.known.update((w.encode("utf-8"), pack_ids(x.ids)) for w, x in zip(words, found))

    def learn_letters(self, words: list[str]) -> None:
        """Encode words of letters together, which takes half the time."""
        lines = [words[at:at + WORDS_TOGETHER] for at in range(0, len(words), WORDS_TOGETHER)]
        found = self.tokenizer.encode_batch_fast([" ".join(x) for x in lines], add_special_tokens=False)
        for line, encoding in zip(lines, found):
            ids = np.array(encoding.ids, "<u4")
            ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
            if len(ends) != len(line):
                # Some letters come apart in lower case, and their words end more than once.
                self.learn_one_by_one(line)
                continue
            packed, ends = ids.tobytes(), ends.tolist()
            self.known.update((w.encode("utf-8"), packed[start:end]) for w, start, end in zip(line, [0, *ends], ends))

    def learn(self, words: set[bytes]) -> None:
        """Encode new words; a mark after a Latin letter is a token of its own."""
        letters, marked, others = set(), [], []
        for word in words:
            text = word.decode("utf-8")
            if text.isalpha():
                letters.add(text)
            elif text[-1] in MARKS and text[:-1].isalpha() and text[-2] < LATIN_END:
                marked.append(word)
                if word[:-1] not in self.known:
                    letters.add(text[:-1])
            else:
                others.append(text)
        self.learn_one_by_one([*others, *MARKS] if marked else others)
        self.learn_letters(list(letters))
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1:]]) for w in marked)

    def __call__(self, text: str) -> bytes:
        words = text.encode("utf-8").split()
        found = list(map(self.known.get, words))
        if None in found:
            new = {w for w, ids in zip(words, found) if ids is None}
            if len(self.known) + len(new) > self.cached_words:
                self.known.clear()
                new = set(words)
            self.learn(new)
            found = [self.known[w] if ids is None else ids for w, ids in zip(words, found)]
        return b"".join(found)


@functools.cache
def word_encoder(path: str, cached_words: int | None = None) -> WordEncoder:
    """One encoder for each Python worker, which later tasks find with its words."""
    # Spark already keeps every core busy with tasks; more threads only get in their way.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path, cached_words)


def file_split(docs: DataFrame) -> tuple[Column, Column]:
    """The file each row is read from and where its split of that file starts, if it is read from one."""
    try:
        source = docs.metadataColumn("_metadata")
    except AnalysisException:
        return F.lit(""), F.lit(0)
    return source["file_path"], source["file_block_start"]


def run_order() -> list[Column]:
    """Sorts runs as their rows were written; Spark's file numbers outgrow their leading zeros."""
    number = lambda pattern: F.regexp_extract("file", pattern, 1).try_cast("long")
    return [number(r"part-(\d+)[^/]*$"), number(r"-c(\d+)[^/]*$"), *map(F.col, RUN)]


def token_ids(docs: DataFrame, vocabulary: str, end_id: int = END_ID, in_file_order: bool = False,
              cached_words: int | None = None) -> DataFrame:
    """Each document's ids, its run, and the ids before it in that run."""
    end = pack_ids([end_id])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(vocabulary, cached_words), TaskContext.get().partitionId()
        totals: dict[tuple[str, int], int] = {}
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                ids = [encoder(x.as_py()) + end for x in rows.column(1)]
                sizes, starts = [len(x) // 4 for x in ids], []
                for run, size in zip(zip(rows.column(2).to_pylist(), rows.column(3).to_pylist()), sizes):
                    starts.append(totals.get(run, 0))
                    totals[run] = starts[-1] + size
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(2), rows.column(3), pa.array([part] * len(ids), pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", *RUN, "before", "doc_tokens", "ids"])

    file, block = file_split(docs) if in_file_order else (F.lit(""), F.lit(0))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of(docs).alias("text"),
                        file.alias("file"), block.cast("long").alias("block"))
            .mapInArrow(encode, "doc_id long, file string, block long, part int, before long, doc_tokens long, "
                                "ids binary"))


def pack(docs: DataFrame, vocabulary: str, window: int = WINDOW, in_file_order: bool = False,
         cached_words: int | None = None) -> DataFrame:
    """One row per piece of a document in a window, with the piece's ``ids``.

    Every id of every row lies in exactly one piece.  A null or empty text is
    its end id alone; rows that share an id are packed one by one.  All
    windows but the last are full.  With ``in_file_order``, documents that are
    read from a table follow each other as they were written to it; Spark
    itself deals out files by size.  ``cached_words`` bounds the words whose ids
    a worker keeps; fewer take less memory and more time.
    """
    # The written rows fix each document's place, so a retried task can't move it.
    with conf_set(docs.sparkSession, SMALL_BATCHES):
        encoded, _ = cut_lineage(token_ids(docs, vocabulary, in_file_order=in_file_order, cached_words=cached_words))
    # One row per input split, whose prefix sums are small enough to copy everywhere.
    totals = encoded.groupBy(*RUN).agg(F.max(F.col("before") + F.col("doc_tokens")).alias("total"))
    earlier = Window.orderBy(*run_order()).rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(*RUN, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = encoded.join(F.broadcast(bases), RUN).withColumn("at", F.col("base") + F.col("before"))
    first = F.floor(F.col("at") / window)
    last = F.floor((F.col("at") + F.col("doc_tokens") - 1) / window)
    cut = placed.select("doc_id", "doc_tokens", "ids", "at",
                        F.explode(F.sequence(first, last)).alias("sequence_id"))
    start = F.greatest(F.col("sequence_id") * window - F.col("at"), F.lit(0))
    stop = F.least((F.col("sequence_id") + 1) * window - F.col("at"), F.col("doc_tokens"))
    return cut.select(
        "doc_id", start.alias("start"), (stop - start).alias("length"), "doc_tokens", "sequence_id",
        (F.col("at") + start - F.col("sequence_id") * window).alias("offset"),
        F.substring("ids", (start * 4 + 1).cast("int"), ((stop - start) * 4).cast("int")).alias("ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document went, with a checksum of its ids."""
    pieces = pack(read(spark, folder, "documents"), vocabulary_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training windows as pieces with their token ids, in the order in which the documents are stored."""
    return pack(docs, vocabulary_file(), in_file_order=True, cached_words=CACHED_WORDS_AFTER_STAGES)
