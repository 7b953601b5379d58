"""Intermediate tables in the shared work folder, and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_work_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the cluster's shared work folder and read it back.

    Cuts the lineage: later steps, and tasks repeated after an executor is
    lost, read the files instead of computing the table again.
    """
    return staged_at(df, new_work_dir(df.sparkSession, purpose))


def staged_at(df: DataFrame, path: str, rows_at_once: int | None = None) -> DataFrame:
    """:func:`staged` in a new folder that the caller names, so that it can delete it.

    Tasks hold ``rows_at_once`` rows in memory while they write or read the table.
    Rows of several megabytes need it, as Parquet measures its groups only now and then.
    """
    options = {} if rows_at_once is None else {"parquet.block.row.count.limit": str(rows_at_once)}
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete_stage(spark: SparkSession, path: str) -> None:
    """Delete a table that the same run wrote with :func:`staged_at`, after its last use."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _with_lowest(edges: DataFrame, node: str, other: str) -> DataFrame:
    """Each edge with the lowest node among ``node`` and its partners.

    An aggregate and a join instead of a window, so that a node with very many
    partners is pre-aggregated and its join partition can be split.
    """
    lowest = edges.groupBy(node).agg(F.least(F.min(other), F.first(node)).alias("lowest"))
    return edges.join(lowest, node)


def _only_stars(links: DataFrame) -> bool:
    """Whether each node has one lower partner at most, which has none itself."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("lower"), F.lit(0).alias("higher")).union(links.select("v", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("lower").alias("lower"), F.max("higher").alias("higher")).where("lower > 1 or lower + higher > 1").isEmpty()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of every node of an undirected graph, as ``node, component``.

    ``component`` is the lowest node reachable.  Works by alternating two star
    operations: each node's larger partners move to its lowest partner, then its
    smaller partners do, until every edge points at its component's lowest node.
    Edges with a null end and self-loops are ignored; repeated edges do no harm.
    """
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    folder, step = new_work_dir(edges.sparkSession, "components"), 0
    links = staged_at(links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct(), f"{folder}/0")
    while not _only_stars(links):
        both = links.union(links.select("v", "u"))
        large = _with_lowest(both, "u", "v").where("v > u").select(F.col("v").alias("u"), F.col("lowest").alias("v")).distinct()
        small = _with_lowest(large, "u", "v")
        moved = small.where("v != lowest").select("v", "lowest").union(small.select("u", "lowest"))
        step += 1
        links = staged_at(moved.toDF("u", "v").where("u != v").distinct(), f"{folder}/{step}")
        delete_stage(edges.sparkSession, f"{folder}/{step - 1}")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(links.select("v", "v").distinct())
