"""Walking a forest stored as an adjacency list.

Paths are built by pointer doubling (see :func:`hierarchy_paths`), which needs
about ``log2(depth)`` joins.  A plain breadth-first walk, one join per level,
serves searches that carry no path and cross-checks the doubling walk.  Every
step is written to the shared checkpoint folder so lineage stays short and a
lost executor only recomputes one step.  Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlines.functions.text import PATH_SEPARATOR, prepend_path
from planlines.sources.tables import cut_lineage


# Doubling resolves chains of up to 2**62 nodes, far beyond any real tree.
_MAX_DOUBLINGS = 64


class HierarchyTooDeep(RuntimeError):
    """Raised when the forest is deeper than the allowed number of levels."""


def filter_roots(nodes: DataFrame, parent: str = "parent_id") -> DataFrame:
    return nodes.where(F.col(parent).isNull())


def union_levels(levels: list[DataFrame]) -> DataFrame:
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


def walk_down(nodes: DataFrame, seeds: DataFrame, node_id: str, parent: str,
              extend, max_depth: int | None = 100) -> DataFrame:
    """Breadth-first walk from ``seeds`` down to every reachable node.

    ``seeds`` has ``node_id`` and any carried columns plus ``depth``;
    ``extend()`` returns the carried columns of a child row as expressions over
    the joined aliases ``c`` (the child node) and ``f`` (its parent's frontier row).  Raises :class:`HierarchyTooDeep`
    when a node sits deeper than ``max_depth``.
    """
    rows = F.count(F.lit(1)).alias("rows")
    by_parent, _ = cut_lineage(nodes)
    frontier, seen = cut_lineage(seeds, rows)
    levels = [frontier]
    depth = 0
    while seen["rows"] > 0:
        depth += 1
        child = by_parent.alias("c").join(frontier.alias("f"),
                                          F.col(f"c.{parent}") == F.col(f"f.{node_id}"))
        level = child.select(F.col(f"c.{node_id}").alias(node_id), *extend(),
                             F.lit(depth).cast("bigint").alias("depth"))
        frontier, seen = cut_lineage(level, rows)
        if max_depth is not None and depth > max_depth and seen["rows"] > 0:
            raise HierarchyTooDeep(f"hierarchy is deeper than {max_depth} levels")
        levels.append(frontier)
    return union_levels(levels)


def hierarchy_paths(nodes: DataFrame, node_id: str = "service_id", parent: str = "parent_id",
                    name: str = "name", sep: str = PATH_SEPARATOR,
                    max_depth: int | None = 100) -> DataFrame:
    """Name path and id path of every node reachable from a root, leaf first.

    ``nodes`` may hold several rows per node (tied names); each multiplies the
    paths below it.  A NULL name makes the name path NULL for the node's whole
    subtree.  Nodes under a missing parent or inside a cycle are never reached.
    Returns ``(node_id, name_path, id_path, depth)`` without removing repeats.

    The paths are built by pointer doubling: every row holds the path of a
    stretch of its ancestor chain and the id of the next ancestor above that
    stretch; one self-join per step appends the ancestor's own stretch, so a
    chain of ``d`` levels needs about ``log2(d)`` steps instead of ``d``.  A
    stretch that would repeat a node is a cycle and is dropped; a stretch whose
    next ancestor does not exist dangles and is dropped by the inner join.
    """
    progress = [F.count_if(F.col("_above").isNotNull()).alias("open"),
                F.max(F.when(F.col("_above").isNull(), F.col("depth"))).alias("deepest")]
    stretch, stats = cut_lineage(nodes.select(
        F.col(node_id).alias("_node"), F.col(parent).alias("_above"),
        F.col(name).cast("string").alias("name_path"),
        F.col(node_id).cast("string").alias("id_path"),
        F.array(F.col(node_id)).alias("_ids"),
        F.lit(0).cast("bigint").alias("depth")), *progress)
    for _ in range(_MAX_DOUBLINGS):
        if max_depth is not None and (stats["deepest"] or 0) > max_depth:
            raise HierarchyTooDeep(f"hierarchy is deeper than {max_depth} levels")
        if stats["open"] == 0:
            break
        low = stretch.where(F.col("_above").isNotNull()).alias("lo")
        high = stretch.alias("hi")
        joined = low.join(high, F.col("lo._above") == F.col("hi._node")).where(
            ~F.arrays_overlap(F.col("lo._ids"), F.col("hi._ids")))
        longer = joined.select(
            F.col("lo._node").alias("_node"), F.col("hi._above").alias("_above"),
            prepend_path(F.col("lo.name_path"), F.col("hi.name_path"), sep).alias("name_path"),
            prepend_path(F.col("lo.id_path"), F.col("hi.id_path"), sep).alias("id_path"),
            F.concat(F.col("lo._ids"), F.col("hi._ids")).alias("_ids"),
            (F.col("lo.depth") + F.col("hi.depth") + F.lit(1)).alias("depth"))
        stretch, stats = cut_lineage(
            stretch.where(F.col("_above").isNull()).unionByName(longer), *progress)
    else:
        raise HierarchyTooDeep("hierarchy did not resolve; chains are too long")
    return stretch.select(F.col("_node").alias(node_id), "name_path", "id_path", "depth")


def hierarchy_paths_by_level(nodes: DataFrame, node_id: str = "service_id",
                             parent: str = "parent_id", name: str = "name",
                             sep: str = PATH_SEPARATOR, max_depth: int | None = 100) -> DataFrame:
    """The same result as :func:`hierarchy_paths`, walking one level per step from the roots.

    Kept as an independent cross-check of the doubling walk.
    """
    cols = nodes.select(node_id, parent, name)
    seeds = filter_roots(cols, parent).select(
        F.col(node_id), F.col(name).cast("string").alias("name_path"),
        F.col(node_id).cast("string").alias("id_path"),
        F.lit(0).cast("bigint").alias("depth"))

    def extend():
        return [prepend_path(F.col(f"c.{name}").cast("string"), F.col("f.name_path"), sep)
                .alias("name_path"),
                prepend_path(F.col(f"c.{node_id}").cast("string"), F.col("f.id_path"), sep)
                .alias("id_path")]

    return walk_down(cols, seeds, node_id, parent, extend, max_depth)
