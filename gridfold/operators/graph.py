"""Connected components of an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, src: str, dst: str, checkpoint_dir: str) -> DataFrame:
    """``(node, component)`` for every node with an edge; the component is its smallest node.

    Edges are rewritten until each points from a node straight to the smallest
    node of its component.  A round has two steps, which keep the number of
    edges and need rounds in proportion to the logarithm of a chain's length:

    * every node hands its larger neighbours to its smallest neighbour;
    * every node hands itself and its smaller neighbours to the smallest of them.

    Minima are combined before the shuffle and joined back on the node, so a
    node with very many edges is split like any skewed join key.  Each round is
    written to ``checkpoint_dir`` (a shared folder), which keeps plans short and
    lets a job go on after executors are lost.
    """
    spark = edges.sparkSession

    def smallest(e: DataFrame) -> DataFrame:
        return e.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))

    def written(e: DataFrame, name: str) -> DataFrame:
        path = f"{checkpoint_dir}/{name}"
        e.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    def mark(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

    pairs = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u is not null and v is not null")
    down = written(pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges_0")
    before, now, i = None, mark(down), 0
    while now != before:
        i += 1
        both = down.where("u <> v").select("u", "v").unionByName(
            down.where("u <> v").select(F.col("v").alias("u"), F.col("u").alias("v")))
        up = (both.join(smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .unionByName(down.where("u = v").select("u", "v")).distinct())
        up = written(up, f"up_{i}")
        low = smallest(up)
        down = (up.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .unionByName(low.select("u", F.col("m").alias("v"))).distinct())
        down = written(down, f"edges_{i}")
        before, now = now, mark(down)
    roots = down.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return (down.select(F.col("u").alias("node"), F.col("v").alias("component"))
                .unionByName(roots).distinct())
