"""Connected components of a graph given as links, for clusters of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vereda.sources.files import staged


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (``a``, ``b``) the smallest node that it is connected with, as ``root``.

    In each turn a node takes the smallest root among its neighbours, and then the
    root of that root, so that long chains shorten by half.  Every turn is stored;
    it ends when no root changes.
    """
    both = staged(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "component-links")
    roots = staged(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")).withColumnRenamed("a", "node"), "component-roots")
    while True:
        near = both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("near"))
        step = roots.join(near, roots.node == near.a).select("node", "root", F.least("root", "near").alias("next"))
        onward = roots.select(F.col("node").alias("next"), F.col("root").alias("beyond"))
        step = staged(step.join(onward, "next").select("node", F.col("beyond").alias("root"), (F.col("root") != F.col("beyond")).alias("moved")), "component-roots")
        roots = step.drop("moved")
        if step.where("moved").isEmpty():
            return roots
