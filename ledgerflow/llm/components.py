"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored


def components(links: DataFrame) -> DataFrame:
    """Component of every node of `links` (columns a, b: bigint).

    Returns node, label; nodes of one component share a label.  Each pass
    points every node at its smallest neighbour and replaces the ends of
    every link by what they point at; links inside one node vanish.  The ids
    should be random (hashes): then a pass removes a constant share of the
    nodes and a handful of passes ends any graph.  A table without links
    gives no rows.
    """
    links = links.where("a <> b")
    labels = None
    while True:
        ends = links.select("a", "b").union(links.select("b", "a"))
        points = stored(ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"))
                        .select("node", F.least("node", "to").alias("to")), "components")
        to_b = points.select(F.col("node").alias("b"), F.col("to").alias("to_b"))
        rest = stored(links.join(points.withColumnRenamed("node", "a"), "a").join(to_b, "b")
                      .where("to <> to_b")
                      .select(F.least("to", "to_b").alias("a"), F.greatest("to", "to_b").alias("b"))
                      .distinct(), "components")
        if labels is None:
            labels = points.withColumnRenamed("to", "label")
        else:
            labels = (labels.join(points.withColumnRenamed("node", "label"), "label", "left")
                      .select("node", F.coalesce("to", "label").alias("label")))
        if rest.isEmpty():
            return labels
        links = rest
