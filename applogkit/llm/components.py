"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applogkit.session import new_run_dir


def keep(df: DataFrame) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and go on from there, so a lost executor costs no recomputation.

    The table is Parquet: small on disk, read by column, and of a known size when joins are planned.
    """
    path = new_run_dir(df.sparkSession, "kept")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _lowest(edges: DataFrame) -> DataFrame:
    """Per node ``u`` its smallest neighbour ``low``."""
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node points at one root and no root points on."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into")))
    tangled = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where("out + into > 1 and out > 0")
    return tangled.isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of each node of an edge table (a, b), as (node, component).

    The component is named by its smallest node. Loops and edges with a null end
    are ignored, repeated edges are harmless, and an empty table gives an empty
    result. Each contraction joins edges with one row per node and never gathers
    the neighbours of a node, so nodes with very many links are no burden. The
    number of contractions grows with the logarithm of the longest path.
    """
    now = keep(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while not _is_settled(now):
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_lowest(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct())
        small = large.join(_lowest(large), "u").select("u", "v", "low")
        now = keep(small.select(F.inline(F.array(
            F.struct(F.col("u").alias("u"), F.col("low").alias("v")),
            F.struct(F.col("v").alias("u"), F.col("low").alias("v"))))).where("u <> v").distinct())
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
