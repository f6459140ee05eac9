"""Intermediate tables and graph components shared by the operators here."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restledger.runtime import new_run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it
    back: later steps start from the files, whichever executors are lost."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _settled(edges: DataFrame) -> bool:
    """Whether every edge (a, b) hangs a node on the smallest one of its component:
    each a has one edge, and no a is another edge's b."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("hangs")), F.struct(F.col("b").alias("id"), F.lit(0).alias("hangs")))).alias("e"))
    nodes = ends.groupBy("e.id").agg(F.sum("e.hangs").alias("hangs"), F.min("e.hangs").alias("least"))
    return nodes.agg(F.count_if(F.col("hangs") > F.col("least"))).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b; any order, repeats allowed).

    Returns id and component, the smallest id reachable, for every id in a link
    of two different ids. Alternates two rewritings that hang neighbours on the
    smallest node nearby until every node hangs on its component's smallest;
    rounds grow with the logarithm of the longest chain, not with its length.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    around = Window.partitionBy("a")
    while not _settled(edges):
        both = edges.union(edges.select("b", "a"))
        large = both.withColumn("m", F.least("a", F.min("b").over(around))).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        small = large.withColumn("m", F.min("b").over(around))
        edges = saved(
            small.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct(),
            "links",
        )
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
