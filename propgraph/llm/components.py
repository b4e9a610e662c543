"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propgraph.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Each pass ties a node's larger neighbours to its smallest one and then its
    smaller neighbours likewise, until every component is a star around its
    smallest node. A pass costs a few shuffles of the remaining links, whose
    number never grows, and passes grow with the logarithm of a component's
    size. Passes are kept in the shared checkpoint folder, so a lost executor
    costs one pass. Self-links and links with a null end are left out.
    """
    tree = cut_lineage(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
        .where("a is not null and b is not null and node != parent")
        .distinct()
    )
    while not _is_stars(tree):
        both = tree.select("node", F.col("parent").alias("other")).unionAll(
            tree.select(F.col("parent").alias("node"), F.col("node").alias("other"))
        )
        lowest = both.groupBy("node").agg(F.min("other").alias("low"))
        large = (
            both.join(lowest, "node")
            .where("other > node")
            .select(F.col("other").alias("node"), F.least("node", "low").alias("parent"))
            .distinct()
        )
        lowest = large.groupBy("node").agg(F.min("parent").alias("low"))
        small = large.join(lowest, "node").where("parent != low").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
        tree = cut_lineage(small.unionAll(lowest.select("node", F.col("low").alias("parent"))).distinct())
    return tree.select("node", F.col("parent").alias("component")).unionAll(
        tree.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    )


def _is_stars(tree: DataFrame) -> bool:
    """Whether every node has one parent that has none itself."""
    ends = tree.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        tree.select(F.col("parent").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    odd = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or (up = 1 and down = 1)")
    return odd.isEmpty()
