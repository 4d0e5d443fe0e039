"""URL filter: hand-written rules first, then a character language model.

Two smoothed variable-order Markov models are learned, one from the URLs
that the rules accept and one from those they reject.  A URL that no rule
fits is judged by the difference of its log-likelihoods per character,
against a threshold calibrated on labelled URLs that the models never saw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planlines.llm.common import lower_ascii, read
from planlines.sources.tables import cut_lineage

ALLOW, BLOCK = "allow", "block"
# (verdict, host and path): a rule fits its host and all subdomains.
RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)
# Characters before the one that is predicted.
CONTEXT = 3
# Letters, a digit, nine signs, any other character, and the marks of both ends.
SIGNS = "-._~/%+=&"
SYMBOLS = 26 + 1 + len(SIGNS) + 3


def url_host(url: Column) -> Column:
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct of the longest fitting rule and its verdict, or null."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def character_grams(host: Column, path: Column) -> Column:
    """Each character of a URL with the ``CONTEXT`` characters before it, over a small alphabet."""
    plain = F.regexp_replace(lower_ascii(F.concat(host, path)), r"[0-9]", "0")
    plain = F.regexp_replace(plain, r"(?s)[^a-z0\-._~/%+=&]", "*")
    marked = F.concat(F.lit("^" * CONTEXT), plain, F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(plain) + 1),
                       lambda i: F.substring(marked, i, F.lit(CONTEXT + 1)))


def log_ratios(grams: DataFrame) -> DataFrame:
    """Log-likelihood ratio of accepted to rejected for each gram.

    ``grams`` has every ``gram`` that occurs, with its count among accepted
    and rejected URLs.  Probabilities start even over the alphabet and are
    refined by ever longer contexts (Witten-Bell): the more kinds of
    characters a context was followed by, the more the shorter one counts.
    """
    chance = {k: F.lit(1.0 / SYMBOLS) for k in (ALLOW, BLOCK)}
    last = F.substring("gram", CONTEXT + 1, 1)
    for length in range(1, CONTEXT + 1):
        context = F.substring("gram", CONTEXT + 1 - length, length)
        after, exact = Window.partitionBy(context), Window.partitionBy(context, last)
        for k in (ALLOW, BLOCK):
            grams = grams.withColumn(f"{k}_{length}", (
                F.sum(k).over(exact) + F.size(F.collect_set(F.when(F.col(k) > 0, last)).over(after))
                * chance[k]) / F.greatest(F.sum(k).over(after) + F.size(
                    F.collect_set(F.when(F.col(k) > 0, last)).over(after)), F.lit(1e-9)))
            seen = F.sum(k).over(after) > 0
            grams = grams.withColumn(f"{k}_{length}", F.when(seen, F.col(f"{k}_{length}"))
                                     .otherwise(chance[k]))
            chance[k] = F.col(f"{k}_{length}")
    return grams.select("gram", (F.ln(chance[ALLOW]) - F.ln(chance[BLOCK])).alias("ratio"))


def calibrated_threshold(scored: DataFrame) -> float:
    """Score at which the shares of wrongly accepted and wrongly rejected URLs add up to least.

    ``scored`` has ``score`` and ``accepted``.  Scores are counted in steps of
    0.01, and the threshold lies in the middle of the gap between two steps.
    Without URLs of both kinds it is 0.
    """
    steps = (scored.groupBy(F.floor(F.col("score") * 100).alias("step"))
             .agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")))
    below = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    wrong = (F.coalesce(F.sum("good").over(below), F.lit(0)) / F.sum("good").over(whole)
             + 1 - F.coalesce(F.sum("bad").over(below), F.lit(0)) / F.sum("bad").over(whole))
    counts = steps.agg(F.sum("good"), F.sum("bad")).first()
    if not counts[0] or not counts[1]:
        return 0.0
    middle = (F.col("step") + F.coalesce(F.lag("step").over(Window.orderBy("step")) + 1, "step")) / 2
    best = steps.select(middle.alias("middle"), wrong.alias("wrong")).orderBy("wrong", F.abs("middle"), "middle").first()
    return best["middle"] / 100


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """Every row's ``page_id``, ``host``, ``path``, fitting ``rule``, ``score`` and ``verdict``.

    Null URLs and those without ``://`` have an empty host and path, and are
    judged as such.  Equal URLs get equal verdicts.  ``score`` is null where a
    rule decides.
    """
    split, _ = cut_lineage(pages.select("page_id", url_host(pages["url"].cast("string")).alias("host"),
                                        url_path(pages["url"].cast("string")).alias("path")))
    split = split.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    # One in five labelled URLs is kept from the models, to set the threshold.
    urls, _ = cut_lineage(split.select("host", "path", F.col("fit.verdict").alias("label")).distinct()
                          .withColumn("aside", F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0))
    grams = urls.select("*", F.explode(character_grams(F.col("host"), F.col("path"))).alias("gram"))
    learned = lambda kind: F.count_if((F.col("label") == kind) & ~F.col("aside")).alias(kind)
    ratios, _ = cut_lineage(log_ratios(grams.groupBy("gram").agg(learned(ALLOW), learned(BLOCK))))
    # At most SYMBOLS ** (CONTEXT + 1) grams exist, 2.3 million, so every executor can hold them.
    scored, _ = cut_lineage(grams.where(F.col("label").isNull() | F.col("aside"))
                            .join(F.broadcast(ratios), "gram")
                            .groupBy("host", "path", "label").agg(F.avg("ratio").alias("score")))
    threshold = calibrated_threshold(
        scored.where(F.col("label").isNotNull()).select("score", (F.col("label") == ALLOW).alias("accepted")))
    judged = F.when(F.col("score") >= threshold, ALLOW).otherwise(BLOCK)
    return (split.join(scored.where(F.col("label").isNull()).drop("label"), ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", judged).alias("verdict"), "score"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read(spark, folder, "pages"))
