"""Batch jobs over GraphML deliveries: load, validate, answer and save.

Each delivery row (``doc_id``, ``path``, ``arrived_at``, ``body``) is one
graph. Documents never mix: the typed tables carry ``doc_id`` and every graph
operator joins on it. A document with any violation is rejected whole, so a
partial graph is never loaded.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgraph.functions.text import run_stamp
from propgraph.session import cut_lineage
from propgraph.operators.graph import PropertyGraph
from propgraph.plans.elevations import elevations_by_country
from propgraph.plans.routes import routes_to
from propgraph.sinks.text import elevation_lines, route_lines, write_lines
from propgraph.sources.graphml import PIECE_CHARS, GraphMLScan


def document_graph(scan: GraphMLScan) -> PropertyGraph:
    """The valid documents' typed tables as one graph scoped by ``doc_id``."""
    return PropertyGraph(scan.vertices, scan.edges, scope=["doc_id"])


def ingest_status(scan: GraphMLScan) -> DataFrame:
    """One row per document: ``doc_id``, ``status`` and the rows it adds to each table."""
    v = scan.vertices.groupBy("doc_id").agg(F.count(F.lit(1)).alias("v"))
    e = scan.edges.groupBy("doc_id").agg(F.count(F.lit(1)).alias("e"))
    valid = scan.valid.withColumn("ok", F.lit(True))
    docs = scan.docs.select("doc_id").join(valid, "doc_id", "left").join(v, "doc_id", "left").join(e, "doc_id", "left")
    ok = F.coalesce(F.col("ok"), F.lit(False))
    return docs.select(
        "doc_id",
        F.when(ok, F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
        F.when(ok, F.coalesce("v", F.lit(0))).cast("bigint").alias("vertices"),
        F.when(ok, F.coalesce("e", F.lit(0))).cast("bigint").alias("edges"),
    )


def rejections(scan: GraphMLScan) -> DataFrame:
    """Rejected documents with their violations: ``doc_id, path, arrived_at, rule, ref``."""
    meta = [c for c in ("path", "arrived_at") if c in scan.docs.columns]
    return scan.violations.join(scan.docs.select("doc_id", *meta), "doc_id", "left").select(
        "doc_id", *meta, "rule", "ref"
    )


def ingest(scan: GraphMLScan, out_dir: str) -> DataFrame:
    """Write the typed vertex and edge tables and the rejections under ``out_dir``; return the status.

    Writes ``vertices``, ``edges`` and ``rejected``, none of which may exist yet.
    """
    scan.materialize()
    scan.vertices.write.mode("errorifexists").parquet(f"{out_dir}/vertices")
    scan.edges.write.mode("errorifexists").parquet(f"{out_dir}/edges")
    rejections(scan).write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    return ingest_status(scan)


def doc_routes(scan: GraphMLScan, destination: str = "SEA") -> DataFrame:
    """The route question within each valid document: ``doc_id, Airport, Route``."""
    return routes_to(document_graph(scan), destination)


def doc_elevations(scan: GraphMLScan) -> DataFrame:
    """The elevation question within each valid document."""
    return elevations_by_country(document_graph(scan))


def report_lines(scan: GraphMLScan) -> DataFrame:
    """Saved lines of both questions for every valid document: ``doc_id, result, line``."""
    b1 = route_lines(doc_routes(scan)).select("doc_id", F.lit("b1").alias("result"), "line")
    b2 = elevation_lines(doc_elevations(scan)).select("doc_id", F.lit("b2").alias("result"), "line")
    return b1.unionByName(b2)


def report_job(
    scan: GraphMLScan,
    out_base: str,
    now: _dt.datetime | None = None,
    preview: bool = True,
) -> DataFrame:
    """The whole report: validate, answer both questions, preview and save them under one run stamp.

    Lines go to ``<out_base>/<stamp>-b1`` and ``<out_base>/<stamp>-b2``, and
    rejected documents with their reasons to ``<out_base>/<stamp>-rejected``;
    an existing folder is never overwritten. Returns the saved lines.
    """
    stamp = run_stamp(now)
    scan.materialize()
    # Both results are stored once; the preview, the saved lines and the returned rows read them.
    routes = cut_lineage(doc_routes(scan))
    elevations = cut_lineage(doc_elevations(scan))
    if preview:
        routes.show(20, truncate=20)
        elevations.show(20, truncate=20)
    b1 = route_lines(routes).select("doc_id", F.lit("b1").alias("result"), "line")
    b2 = elevation_lines(elevations).select("doc_id", F.lit("b2").alias("result"), "line")
    write_lines(b1, f"{out_base}/{stamp}-b1")
    write_lines(b2, f"{out_base}/{stamp}-b2")
    rejections(scan).write.mode("errorifexists").parquet(f"{out_base}/{stamp}-rejected")
    return b1.unionByName(b2)


def current_by_path(scan: GraphMLScan) -> DataFrame:
    """Per landing path with a valid delivery: its current delivery and the number of deliveries.

    The current delivery is the valid one with the latest ``arrived_at``,
    ties going to the larger ``doc_id``. Columns: ``path, doc_id, arrived_at,
    deliveries``.
    """
    docs = scan.docs.select("doc_id", "path", "arrived_at")
    counts = docs.groupBy("path").agg(F.count(F.lit(1)).alias("deliveries"))
    best = (
        docs.join(scan.valid, "doc_id", "left_semi")
        .groupBy("path")
        .agg(F.max(F.struct("arrived_at", "doc_id")).alias("w"))
    )
    return best.join(counts, "path").select(
        "path", F.col("w.doc_id").alias("doc_id"), F.col("w.arrived_at").alias("arrived_at"),
        F.col("deliveries").cast("bigint").alias("deliveries"),
    )


def read_deliveries(spark: SparkSession, base_dir: str, table: str = "gml_docs") -> DataFrame:
    """The delivery table of a folder."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def scan_folder(
    spark: SparkSession, base_dir: str, piece_chars: int = PIECE_CHARS, upto: str = "full"
) -> GraphMLScan:
    """A scan of every delivery in ``base_dir``, materialized in the checkpoint folder up to ``upto``."""
    return GraphMLScan(read_deliveries(spark, base_dir), piece_chars).materialize(upto)
