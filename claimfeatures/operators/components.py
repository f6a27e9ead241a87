"""Connected components of links, such as those between ids or documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimfeatures.sources.tables import work_dir


def written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again. That cuts its
    lineage, and Spark then knows its size when it plans a join, so long
    rows need no shuffle where the other side is small enough to broadcast."""
    path = work_dir(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is
    named by its smallest node.

    Alternates two steps until every node has one link, to the smallest node
    of its component: every node tells its larger neighbours of its smallest
    one, then its smaller neighbours. The number of rounds grows with the
    logarithm of a component's size, and each link is one row of a join, so no
    task holds a component.
    """
    edges = written(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("least")).filter("node <> least").distinct())
    while not _unsettled(edges).isEmpty():
        edges = written(_small_star(_large_star(edges)).distinct())
    return edges.select("node", F.col("least").alias("component")).union(
        edges.select("least", F.col("least").alias("component")).distinct()
    )


def _unsettled(edges: DataFrame) -> DataFrame:
    """Nodes with several smaller neighbours, or with smaller and larger ones."""
    ends = edges.select("node", F.lit(1).alias("down"), F.lit(0).alias("up")).union(edges.select("least", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).filter("down > 1 or down = 1 and up = 1")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("least", "node"))
    lowest = both.groupBy("node").agg(F.least(F.col("node"), F.min("least")).alias("m"))
    return both.filter("least > node").join(lowest, "node").select(F.col("least").alias("node"), F.col("m").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("node").agg(F.min("least").alias("m"))
    joined = edges.join(lowest, "node").filter("least <> m").select(F.col("least").alias("node"), F.col("m").alias("least"))
    return joined.union(lowest.select("node", "m"))
