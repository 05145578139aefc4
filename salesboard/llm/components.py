"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from salesboard.sources.storage import run_token, work_path, work_root


def cut(rows: DataFrame) -> DataFrame:
    """Store rows in the shared checkpoint folder, so that what follows neither recomputes them nor
    depends on the executors that made them. A session without such a folder gets a temporary one."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_root(spark))
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Write rows to the shared work folder and read them again: Spark then plans joins by their true size."""
    path = work_path(rows.sparkSession, "stored", run_token())
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of edges (a, b): the smallest id that it can reach.

    Nodes hang themselves under smaller neighbours, alternately for all neighbours and for the
    smaller ones, until each component is a star. No node's neighbours are gathered in one place,
    and the number of steps grows with the logarithm of the longest path. Nulls and loops are left out.
    """
    edges = cut(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(smallest, "a").select(F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e"))
        edges = cut(small.select("e.*").where("a <> b").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
