"""Staging of a projected graph as stored tables split by vertex kind and edge label.

Later queries that need one kind or one label read only that part: the
filter on the partition column prunes whole folders before any file is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stage_graph(vertices: DataFrame, edges: DataFrame, folder: str) -> tuple[str, str]:
    """Write ``vertices`` split by ``type`` and ``edges`` split by ``label`` under ``folder``.

    Values are taken exactly as they are, so ``Route`` and ``route `` get
    parts of their own. Neither output may exist yet. Returns both paths.
    """
    vpath = f"{folder.rstrip('/')}/vertices"
    epath = f"{folder.rstrip('/')}/edges"
    vertices.write.mode("errorifexists").partitionBy("type").parquet(vpath)
    edges.write.mode("errorifexists").partitionBy("label").parquet(epath)
    return vpath, epath


def read_staged(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a staged table back with the schema of ``like``, partition values kept as text."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def part_counts(spark: SparkSession, vpath: str, epath: str, vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Rows per written part: ``graph_table``, ``part``, ``rows``, read back from storage."""
    v = read_staged(spark, vpath, vertices).groupBy(F.col("type").alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    e = read_staged(spark, epath, edges).groupBy(F.col("label").alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    return v.select(F.lit("vertices").alias("graph_table"), "part", "rows").unionByName(
        e.select(F.lit("edges").alias("graph_table"), "part", "rows")
    )


# Rows per staged part in SQL over views air_vertices and air_edges, for tests.
STAGE_GRAPH_PARTITIONS_SQL = """
SELECT 'vertices' AS graph_table, type AS part, COUNT(*) AS rows
FROM air_vertices WHERE type IN ('airport', 'country', 'continent') GROUP BY type
UNION ALL
SELECT 'edges', label, COUNT(*) FROM air_edges GROUP BY label
"""
