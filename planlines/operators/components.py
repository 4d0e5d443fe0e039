"""Connected groups in a graph of links.

Two steps take turns.  In the first, each node tells its larger neighbours of
its smallest one; in the second, it tells the smaller ones.  Links thus come to
lead straight to the smallest node of their group, in few rounds even for long
chains, and no node ever gathers its neighbours in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlines.sources.tables import cut_lineage

LINK = ["node", "other"]


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("smallest"))


def _tell_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("other", "node"))
    told = both.where("other > node").join(_smallest(both), "node")
    return told.select(F.col("other").alias("node"), F.least("node", "smallest").alias("other")).distinct()


def _tell_smaller(links: DataFrame) -> DataFrame:
    """Expects links that lead to a smaller node."""
    smallest = _smallest(links)
    told = links.join(smallest, "node").where("other != smallest").select(F.col("other").alias("node"), "smallest")
    return told.union(smallest).distinct().toDF(*LINK)


def connected_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``group_id``, the smallest node that links lead to, for every linked node.

    Links have no direction; repeated ones, loops, links of a node to itself
    and links with a NULL end change nothing.  Nodes without a link to another
    are not returned, nor does an empty table return any.
    """
    trace = [F.count(F.lit(1)).alias("links"), F.bit_xor(F.xxhash64(*LINK)).alias("digest")]
    ends = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    now, seen = cut_lineage(ends.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("other")))
                            .distinct(), *trace)
    before = None
    # A round that leaves all links as they were ends the search.
    while seen != before:
        before = seen
        larger, _ = cut_lineage(_tell_larger(now))
        now, seen = cut_lineage(_tell_smaller(larger), *trace)
    return now.select("node", F.col("other").alias("group_id")).union(now.select("other", "other").distinct())
