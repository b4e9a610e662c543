"""Merge the current GraphML file of every landing path into one graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propgraph.plans.ingest import current_by_path
from propgraph.schemas import AIRPORT_COLUMNS, EDGE_COLUMNS, VERTEX_COLUMNS
from propgraph.session import cut_lineage
from propgraph.sources.graphml import GraphMLScan


def merge_current_files(scan: GraphMLScan, out_dir: str) -> DataFrame:
    """Write the merged graph below ``out_dir`` and return its vertices with their merged degrees.

    Nodes of the same type and code are one vertex, whatever file they are from;
    its other properties all come from one node, that of the latest file (then
    of the larger document id, then the smaller node id). Equal edges between
    the same vertices are one edge. ``vertices`` and ``edges``, neither of which
    may exist yet, have the loader's columns, with a new id per vertex.

    Returns ``type, code, doc_id``, the airport properties, ``out_edges`` and
    ``in_edges``; a self-loop counts in both.
    """
    current = cut_lineage(current_by_path(scan).select("doc_id", "arrived_at"))
    nodes = scan.vertices.join(current, "doc_id")
    properties = [name for name, _ in VERTEX_COLUMNS if name not in ("id", "type", "code")]
    # Inverting the bits of an id turns its order around.
    latest = F.max_by(F.struct("doc_id", *properties), F.struct("arrived_at", "doc_id", F.bitwise_not("id")))
    merged = cut_lineage(nodes.groupBy("type", "code").agg(latest.alias("node")).withColumn("merged_id", F.monotonically_increasing_id()))

    names = merged.select("merged_id", F.col("type").alias("merged_type"), F.col("code").alias("merged_code"))
    known = cut_lineage(nodes.join(names, F.col("type").eqNullSafe(F.col("merged_type")) & F.col("code").eqNullSafe(F.col("merged_code"))).select("doc_id", "id", "merged_id"))
    edges = (
        scan.edges.join(current, "doc_id", "left_semi")
        .join(known.toDF("doc_id", "src", "merged_src"), ["doc_id", "src"])
        .join(known.toDF("doc_id", "dst", "merged_dst"), ["doc_id", "dst"])
        .select(F.col("merged_src").alias("src"), F.col("merged_dst").alias("dst"), "label", "dist")
        .distinct()
    )
    vertices = merged.select(F.col("merged_id").alias("id"), "type", "code", "node.*")
    vertices.select([name for name, _ in VERTEX_COLUMNS]).write.parquet(f"{out_dir}/vertices")
    edges.select([name for name, _ in EDGE_COLUMNS]).write.parquet(f"{out_dir}/edges")

    written = scan.docs.sparkSession.read.parquet(f"{out_dir}/edges")
    ends = written.select(F.col("src").alias("id"), F.lit(1).alias("leaves"), F.lit(0).alias("enters")).unionAll(written.select("dst", F.lit(0), F.lit(1)))
    degrees = ends.groupBy("id").agg(F.sum("leaves").alias("out_edges"), F.sum("enters").alias("in_edges"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("out_edges", "in_edges")]
    return vertices.join(degrees, "id", "left").select("type", "code", "doc_id", *(c for c in properties if c in AIRPORT_COLUMNS or c == "desc"), *counts)
