"""Staged exports of a graph, stored as one table of vertices and one of edges.

Tables are read by name from a base folder (``<base>/<name>.parquet``), so
filters and column pruning reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propgraph.operators.graph import PropertyGraph


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_staged_graph(
    spark: SparkSession,
    base_dir: str,
    vertices: str = "air_vertices",
    edges: str = "air_edges",
) -> PropertyGraph:
    """The staged vertex and edge tables as a graph, rows as they are."""
    return PropertyGraph(read_table(spark, base_dir, vertices), read_table(spark, base_dir, edges))
