"""Connected components and stored intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipcast.session import work_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written to a new folder in the cluster's shared work folder, and read back.

    What follows starts from the files, so a lost executor costs no recomputation.
    """
    path = f"{work_dir(frame.sparkSession)}/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stored_by(frame: DataFrame, column: str, name: str) -> DataFrame:
    """Like `stored`, in buckets of `column`: grouping or joining by it moves no row of these again.

    The catalog knows the table only until it is read; the files stay.
    """
    spark = frame.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    frame.write.bucketBy(buckets, column).option("path", f"{work_dir(spark)}/{table}").saveAsTable(table, format="parquet")
    found = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return found


def components(links: DataFrame) -> DataFrame:
    """The connected component of every node of `links` (columns a and b, long).

    Returns node and component, its smallest node, for all nodes but those.
    Alternates two steps until nothing changes: each node links its larger
    neighbours, then its smaller ones, to its smallest neighbour. Both only
    group and join by node, and the number of rounds grows with the logarithm
    of the longest path.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("node > to")
    edges, before = stored(edges.distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("node", F.col("to").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("lowest"))
        larger = both.where(F.col("to") > F.col("node")).join(lowest, "node")
        larger = larger.select(F.col("to").alias("node"), F.col("lowest").alias("to"))
        smallest = larger.groupBy("node").agg(F.min("to").alias("smallest"))
        moved = larger.join(smallest, "node").where(F.col("to") != F.col("smallest"))
        moved = moved.select(F.col("to").alias("node"), F.col("smallest").alias("to"))
        edges = stored(moved.union(smallest).distinct(), "links")
