"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Keys with a larger share of all rows than this are joined by broadcast.
HOT_SHARE = 0.001


def join_to_one(many: DataFrame, one: DataFrame, key: str, total: int) -> DataFrame:
    """Join the rows of ``many`` to the only row that ``one`` has for their key.

    ``one`` has a column ``n`` with the key's rows in ``many``, ``total`` in
    all.  Rows of a hot key stay where they are and get its row by broadcast,
    which is at most 1 / ``HOT_SHARE`` rows; the others meet theirs in a shuffle.
    """
    is_hot = F.col("n") > HOT_SHARE * total
    hot, rest = F.broadcast(one.where(is_hot)), one.where(~is_hot)
    return many.join(hot, key).unionByName(many.join(hot.select(key), key, "left_anti").join(rest, key))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest id reachable from every id that has a link: (``node``, ``root``).

    Large-star and small-star steps (union-find by shuffles) hang every node
    below the smallest neighbour it knows until all trees have depth one.  The
    smallest neighbour is a partial aggregate and is joined back by
    :func:`join_to_one`, so a node with very many links never meets in one
    task.  Each step is cut off with ``checkpoint()``; nothing but a few counts
    per round reaches the driver, and no round follows once the trees are flat.
    Links with a null end or with equal ends are ignored; no links give no rows.
    """
    edges = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("root")))
        .distinct()
        .checkpoint()
    )
    while not _is_flat(edges):
        both = _large_star(edges, 2 * edges.count()).checkpoint()
        edges = _small_star(both, both.count()).checkpoint()
    roots = edges.select(F.col("root").alias("node"), F.col("root")).distinct()
    return edges.unionByName(roots)


def _is_flat(edges: DataFrame) -> bool:
    """Whether every node of distinct ``edges`` has one root, which hangs below no other."""
    below = F.struct(F.col("node").alias("id"), F.lit(1).alias("hangs"))
    above = F.struct(F.col("root").alias("id"), F.lit(0).alias("hangs"))
    ends = edges.select(F.inline(F.array(below, above))).groupBy("id").agg(F.sum("hangs").alias("roots"), F.count("*").alias("n"))
    return ends.where((F.col("roots") > 0) & (F.col("n") > 1)).isEmpty()


def _large_star(edges: DataFrame, total: int) -> DataFrame:
    """Hang every larger neighbour of a node below the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least"), F.count(F.lit(1)).alias("n"))
    larger = both.where(F.col("root") > F.col("node"))
    return join_to_one(larger, least, "node", total).select(
        F.col("root").alias("node"), F.least("node", "least").alias("root")
    ).distinct()


def _small_star(edges: DataFrame, total: int) -> DataFrame:
    """Hang a node and its smaller neighbours below the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"), F.count(F.lit(1)).alias("n"))
    moved = join_to_one(edges, least, "node", total).where(F.col("root") != F.col("least"))
    return least.select("node", F.col("least").alias("root")).unionByName(
        moved.select(F.col("root").alias("node"), F.col("least").alias("root"))
    ).distinct()
