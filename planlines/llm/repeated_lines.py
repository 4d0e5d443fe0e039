"""Removal of lines that an earlier line of the corpus nearly repeats.

An exact set-similarity join.  A line is the set of its words, and two lines
match if they share at least four fifths of their joint words.  Each line's
words are ordered from rare to common.  Two matching lines must share one of
their first few words, and how far along it stands, how long both lines are
and a bitmap of their words rule out most other pairs before the full sets
are compared.  Lines of a large family of near copies are first compared with
its earliest members, which settles most of them without pairing them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planlines.llm.common import SPACE, read, text_of
from planlines.sources.tables import cut_lineage

PERCENT = 80
# Words are counted in so many buckets by digest, which any executor can hold.
COUNTERS = 1 << 17
# A line first meets the earliest line that shares one of so many of its rarest words.
FIRST_WORDS = 3
# In a family of copies it then meets so many of the first lines with such a word.
FIRST_LINES = 32
# The places of lines to compare are broadcast up to this number, at about 100 bytes each.
MOST_BROADCAST = 500_000


def words_in(text: Column) -> Column:
    # Splitting at a single blank is much faster than at a pattern, which few texts need.
    words = F.when(text.rlike(r"[\x09-\x0D]"), F.split(text, SPACE)).otherwise(F.split(text, " "))
    return F.array_remove(words, "")


def bucket(digest: Column) -> Column:
    return digest.bitwiseAND(F.lit(COUNTERS - 1)).cast("int")


def word_frequencies(docs: DataFrame) -> Column:
    """An array with a number from 0 to 127 for each bucket: how common its words are in ``docs``."""
    words = docs.select(F.explode(words_in(text_of(docs))).alias("word"))
    counts = words.groupBy(bucket(F.xxhash64("word")).alias("bucket")).agg(F.log2(F.count("*") + 1).alias("n"))
    table = ["0"] * COUNTERS
    for row in counts.collect():
        table[row["bucket"]] = str(min(int(row["n"] * 4), 127))
    return F.split(F.lit(",".join(table)), ",").cast("array<bigint>")


def ranked_words(line: Column, frequencies: Column) -> Column:
    """Distinct words of a line from rare to common: the frequency in 7 bits, then 56 bits of digest."""
    digests = F.array_distinct(F.transform(words_in(line), lambda w: F.xxhash64(w)))
    return F.sort_array(F.transform(digests, lambda w: F.call_function(
        "shiftleft", F.get(frequencies, bucket(w)), F.lit(56)).bitwiseOR(F.shiftrightunsigned(w, 8))))


def numbered_lines(docs: DataFrame) -> DataFrame:
    """The ``text`` of every line and its ``place``: id and digest of the document, and number there."""
    lines = docs.select(docs["doc_id"], F.hash(text_of(docs)).alias("tag"),
                        F.posexplode(F.split(text_of(docs), "\n")).alias("line", "text"))
    return lines.select(F.struct("doc_id", "tag", "line").alias("place"), "text")


def bitmap(words: Column, half: int) -> Column:
    """One half of a 128-bit map, in which each word flips a bit.

    The bits in which two lines differ are at most the words in which they do.
    """
    own = F.filter(words, lambda w: w.bitwiseAND(F.lit(64)) == 64 * half)
    return F.aggregate(own, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(F.lit(63)).cast("int"))))


def ranked_lines(docs: DataFrame) -> DataFrame:
    """What stands for every line that has words: its size, digests, bitmap and ``rarest`` words.

    Two matching lines share one of their rarest words.  These are stored as
    short digests: words that agree in them by chance only add a pair to compare.
    """
    lines = numbered_lines(docs).select("place", ranked_words(F.col("text"), word_frequencies(docs)).alias("words"))
    size = F.size("words")
    rarest = F.slice("words", F.lit(1), size - F.ceil(size * PERCENT / 100).cast("int") + 1)
    # Written before they are used, so that words are ranked once.
    ranked, _ = cut_lineage(lines.select(
        "place", size.alias("size"),
        F.xxhash64("words").alias("digest"), F.xxhash64(F.lit(1), "words").alias("digest2"),
        bitmap(F.col("words"), 0).alias("bits_a"), bitmap(F.col("words"), 1).alias("bits_b"),
        F.transform(rarest, lambda w: F.hash(w)).alias("rarest")))
    return ranked.where("size > 0")


def shared_words_needed(sizes: Column) -> Column:
    """Words that two lines must share to match, from the sum of their sizes."""
    return F.ceil(sizes * PERCENT / (100 + PERCENT))


def unlike_bits(a: str, b: str) -> Column:
    return sum(F.bit_count(F.col(f"{a}.{bits}").bitwiseXOR(F.col(f"{b}.{bits}"))) for bits in ("bits_a", "bits_b"))


def may_match(a: str, b: str) -> Column:
    """Whether the sizes and bitmaps of two lines allow a match."""
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    both = size_a + size_b
    return ((F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * PERCENT)
            & (unlike_bits(a, b) <= both - 2 * shared_words_needed(both)))


def first_words(classes: DataFrame) -> DataFrame:
    """Each line once for each of a few of its rarest words.

    These are the least rare of them: the very rarest are often slips that no
    other copy of the line has.
    """
    line = F.struct("place", "size", "bits_a", "bits_b").alias("line")
    return classes.select(line, F.explode(F.slice(F.reverse("rarest"), 1, FIRST_WORDS)).alias("word"))


def pairs_of(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """Each line of ``rows`` with the lines ``first`` of ``earlier`` that share its word and may match it."""
    return (rows.join(earlier, "word").where((F.col("first.place") < F.col("line.place")) & may_match("line", "first"))
            .select(F.col("line.place").alias("later"), F.col("first.place").alias("earlier")).distinct())


def pairs_with_earliest(classes: DataFrame) -> DataFrame:
    """Each line with the earliest that has one of its rarest words."""
    rows = first_words(classes)
    return pairs_of(rows, rows.groupBy("word").agg(F.min("line").alias("first")))


def pairs_in_families(classes: DataFrame, settled: DataFrame) -> DataFrame:
    """The lines still open in families of ``settled`` ones, each with the first few lines of its rarest words.

    Nearly every copy of a much copied line matches one of these, so a large
    family is never paired with itself.
    """
    rows = first_words(classes)
    is_settled = F.col("line.place") == settled["place"]
    words = rows.join(settled, is_settled, "left_semi").select("word").distinct()
    family, _ = cut_lineage(rows.join(words, "word", "left_semi"))
    turn = F.row_number().over(Window.partitionBy("word").orderBy("line.place"))
    first = family.withColumn("turn", turn).where(F.col("turn") <= FIRST_LINES).select("word", F.col("line").alias("first"))
    return pairs_of(family.join(settled, is_settled, "left_anti"), first)


def candidate_pairs(classes: DataFrame) -> DataFrame:
    """Each line that is not yet ``settled`` with every earlier line that may match it."""
    # Settled lines have a negative size, in place of a flag that only one side needs:
    # so both sides stay alike and are shuffled once.
    signed = F.when(F.col("settled"), -F.col("size")).otherwise(F.col("size")).alias("signed")
    rows = classes.select("place", signed, "bits_a", "bits_b", F.posexplode("rarest").alias("at", "word"))
    a, b = rows.alias("a"), rows.alias("b")
    size_a, size_b = F.abs("a.signed"), F.abs("b.signed")
    both = size_a + size_b
    need = shared_words_needed(both)
    left = F.least(size_a - F.col("a.at"), size_b - F.col("b.at"))
    # One condition on both sides, which can't be moved below the shuffle of one.
    open_and_later = F.when(F.col("b.signed") > 0, F.col("a.place") < F.col("b.place"))
    return (a.join(b, (F.col("a.word") == F.col("b.word")) & open_and_later
                   & (F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * PERCENT)
                   & (left >= need) & (unlike_bits("a", "b") <= both - 2 * need))
            .select(F.col("b.place").alias("later"), F.col("a.place").alias("earlier")).distinct())


def word_sets(places: DataFrame, docs: DataFrame) -> DataFrame:
    """The distinct words of the lines at ``places``."""
    wanted, found = cut_lineage(places.distinct(), F.count("*").alias("n"))
    if found["n"] <= MOST_BROADCAST:  # spares the shuffle of all lines
        wanted = F.broadcast(wanted)
    return cut_lineage(numbered_lines(docs).join(wanted, "place", "left_semi").dropDuplicates(["place"])
                       .select("place", F.array_distinct(words_in(F.col("text"))).alias("words")))[0]


def sets_of_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    return word_sets(pairs.select(F.col("later").alias("place")).union(pairs.select("earlier")), docs)


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Later lines of ``pairs`` whose full word set matches that of the earlier one."""
    shared = F.size(F.array_intersect("words", "others"))
    return (pairs.join(sets.withColumnRenamed("place", "later"), "later")
            .join(sets.select(F.col("place").alias("earlier"), F.col("words").alias("others")), "earlier")
            .where(shared * 100 >= (F.size("words") + F.size("others") - shared) * PERCENT)
            .select(F.col("later").alias("place")).distinct())


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, its ``text`` without repeats, and their line numbers.

    ``removed`` lists the lines that match an earlier one, by id of the
    document and place in it; the first stays.  Lines without words stay.  A
    null text counts as empty.  Rows that agree in id and text are one
    document; null ids come first.
    """
    lines = ranked_lines(docs)
    key = ["digest", "digest2"]
    classes, _ = cut_lineage(lines.groupBy(*key).agg(
        F.min("place").alias("place"), *(F.first(c).alias(c) for c in ("size", "bits_a", "bits_b", "rarest"))))
    pairs, _ = cut_lineage(pairs_with_earliest(classes))
    repeats, _ = cut_lineage(confirmed(pairs, sets_of_pairs(pairs, docs)))
    pairs, _ = cut_lineage(pairs_in_families(classes, repeats))
    repeats, _ = cut_lineage(repeats.union(confirmed(pairs, sets_of_pairs(pairs, docs))))
    marked = repeats.select(F.col("place"), F.lit(True).alias("found"))
    pairs, _ = cut_lineage(candidate_pairs(
        classes.join(marked, "place", "left").withColumn("settled", F.col("found").isNotNull())))
    repeats = marked.unionByName(confirmed(pairs, sets_of_pairs(pairs, docs)).withColumn("found", F.lit(True)))
    removed = (lines.select("place", *key)
               .join(classes.join(repeats, "place", "left").select(F.col("place").alias("first"), "found", *key), key)
               .where("found or place <> first").groupBy("place.doc_id", "place.tag")
               .agg(F.collect_set("place.line").alias("removed")))
    rows = docs.select(F.struct("*").alias("row"), F.hash(text_of(docs)).alias("tag"))
    same = F.col("row.doc_id").eqNullSafe(removed["doc_id"]) & (rows["tag"] == removed["tag"])
    found = rows.join(removed, same, "left").withColumn("text", F.coalesce(F.col("row.text").cast("string"), F.lit("")))
    split = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("removed"))
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(split, i)), "\n"))
    return found.select("row", text.alias("text"), F.sort_array(F.coalesce("removed", F.array())).alias("removed"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated lines, and which lines went."""
    cut = remove_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", "text", "removed")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without repeated lines; those of which no word is left are dropped.

    ``n_chars``, where there is one, follows the new text.
    """
    cut = remove_repeated_lines(docs).where((F.size("removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    changed = {"text": F.when(F.size("removed") > 0, F.col("text")).otherwise(F.col("row.text").cast("string")),
               "n_chars": F.when(F.size("removed") > 0, F.length("text")).otherwise(F.col("row.n_chars"))
               if "n_chars" in docs.columns else None}
    return cut.select(*(changed[c].alias(c) if changed.get(c) is not None else F.col("row").getField(c).alias(c)
                        for c in docs.columns))
