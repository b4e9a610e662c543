"""Ready-to-run jobs over a folder of tables, each a function of ``(spark, base_dir)``.

``base_dir`` holds the staged graph as ``air_vertices.parquet`` and
``air_edges.parquet`` and the GraphML deliveries as ``gml_docs.parquet``.
Every job reads whole tables and returns a lazy DataFrame; jobs that also
write take an output folder, or make a fresh one below the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgraph.functions.text import run_stamp
from propgraph.operators.graph import PropertyGraph
from propgraph.operators.projection import (
    edge_label_projection as _edge_label_projection,
    required_properties as _required_properties,
    require_no_violations,
    vertex_kind_projection as _vertex_kind_projection,
)
from propgraph.plans import countries as _countries
from propgraph.plans import elevations as _elev
from propgraph.plans import network as _network
from propgraph.plans import routes as _routes
from propgraph.plans import structure as _structure
from propgraph.plans.ingest import doc_elevations, doc_routes, ingest, rejections, report_job, scan_folder
from propgraph.plans.merge import merge_current_files
from propgraph.session import cut_lineage, scratch_folder
from propgraph.sinks import staging as _staging
from propgraph.sinks import text as _text
from propgraph.sinks.graphml import export_graph
from propgraph.sinks.snapshot import PathSnapshot
from propgraph.sources.graphml import GraphMLScan
from propgraph.sources.staged import read_staged_graph
from propgraph.streaming.deliveries import StreamIngest, StreamReport, run_batches, table_stream


def _staged(spark: SparkSession, base_dir: str) -> PropertyGraph:
    return read_staged_graph(spark, base_dir)


def load_staged_graph(spark: SparkSession, base_dir: str) -> PropertyGraph:
    """The staged graph as the loader keeps it: projected by kind and label, after validation.

    Fails when any vertex or edge lacks a required property, as the loader does.
    """
    g = _staged(spark, base_dir)
    require_no_violations(_required_properties(g.vertices, g.edges), "the staged graph")
    return PropertyGraph(_vertex_kind_projection(g.vertices), _edge_label_projection(g.edges))


# --------------------------------------------------------------- projections
def vertex_kind_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airports, countries and continents, with every column outside a vertex's kind NULL."""
    return _vertex_kind_projection(_staged(spark, base_dir).vertices)


def edge_label_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every edge, with its distance kept only on routes."""
    return _edge_label_projection(_staged(spark, base_dir).edges)


def required_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staged vertex or edge lacking a property the loader requires."""
    g = _staged(spark, base_dir)
    return _required_properties(g.vertices, g.edges)


# ------------------------------------------------------- subgraphs, patterns
def filter_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edge subgraph of the label ``route``: its edges."""
    return _structure.edges_with_label(_staged(spark, base_dir), "route")


def filter_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subgraph induced by airports: the edges whose two endpoints are airports."""
    return _structure.edges_within_kind(_staged(spark, base_dir), "airport")


def match_one_hop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each edge bound with its source and target vertices."""
    return _structure.one_hop(_staged(spark, base_dir))


def match_two_hop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every walk of two edges ending at a vertex coded SEA."""
    return _structure.two_hop_into(_staged(spark, base_dir), "SEA")


def match_converging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of edges into one vertex, the first from a continent."""
    return _structure.converging_from(_staged(spark, base_dir), "continent")


def graph_sql_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the views ``vertices`` and ``edges`` and count edges by label and endpoint kinds in SQL."""
    return _structure.edge_kinds_via_views(spark, _staged(spark, base_dir))


def stage_graph_partitions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage the projected graph split by kind and label; rows per written part, read back."""
    g = _staged(spark, base_dir)
    v = _vertex_kind_projection(g.vertices)
    e = _edge_label_projection(g.edges)
    folder = out_dir or scratch_folder(spark, "staged-graph")
    vpath, epath = _staging.stage_graph(v, e, folder)
    return _staging.part_counts(spark, vpath, epath, v, e)


# ------------------------------------------------------------------- checks
def airports_missing_parents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airports the elevation question leaves out for lack of a country or continent edge."""
    return _elev.airports_missing_parents(_staged(spark, base_dir))


def countries_on_two_continents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries whose airports fall under more than one continent."""
    return _elev.countries_on_two_continents(_staged(spark, base_dir))


def airport_country_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airports whose country property disagrees with a country vertex that has an edge to them."""
    return _elev.airport_country_mismatch(_staged(spark, base_dir))


def dangling_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edges to or from a vertex id that does not exist."""
    return _structure.dangling_edges(_staged(spark, base_dir))


def route_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route in- and out-degree of every airport and the two-route walks through it."""
    return _structure.route_degrees(_staged(spark, base_dir))


# ------------------------------------------------------------------- routes
def routes_direct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct routes into SEA from airports with negative latitude and longitude."""
    return _routes.routes_direct(_staged(spark, base_dir))


def routes_one_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-stop routes into SEA from airports with negative latitude and longitude."""
    return _routes.routes_one_stop(_staged(spark, base_dir))


def routes_up_to_one_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """The route question: south-west airports reaching SEA directly or with one stop, and how."""
    return _routes.routes_to(_staged(spark, base_dir))


def route_count_by_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct and one-stop walk counts into SEA per south-west origin."""
    return _routes.route_count_by_origin(_staged(spark, base_dir))


def route_walks_k_stops(spark: SparkSession, base_dir: str, max_stops: int = 3) -> DataFrame:
    """Route walk counts into SEA per south-west origin and stop count up to three."""
    return _routes.route_walks_k_stops(_staged(spark, base_dir), max_stops)


def fewest_stops_to_destination(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every airport that reaches SEA by routes, the fewest stops needed."""
    return _routes.fewest_stops(_staged(spark, base_dir))


def shortest_miles_to_destination(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every airport that reaches SEA by routes, the fewest miles and the next airport on the way."""
    return _network.shortest_miles(_staged(spark, base_dir))


def airport_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """How central each airport is in the whole route network."""
    return _network.airport_scores(_staged(spark, base_dir))


def country_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct routes, one-stop connections and stopovers between each pair of countries."""
    return _countries.country_connections(_staged(spark, base_dir))


# --------------------------------------------------------------- elevations
def elevations_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """The elevation question, with each list flattened to comma-joined text."""
    e = _elev.elevations_by_country(_staged(spark, base_dir))
    return e.withColumn("Airport elevations", F.array_join("Airport elevations", ","))


def result_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Print the console preview of both results and return the elevation preview as rows."""
    g = _staged(spark, base_dir)
    routes = _routes.routes_to(g)
    elevations = cut_lineage(_elev.elevations_by_country(g))
    routes.show(20, truncate=20)
    elevations.show(20, truncate=20)
    return _elev.result_preview(elevations)


def result_text_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both results rendered as saved text lines, each written to its own folder."""
    g = _staged(spark, base_dir)
    b1 = cut_lineage(_text.route_lines(_routes.routes_to(g)).select(F.lit("b1").alias("result"), "line"))
    b2 = cut_lineage(_text.elevation_lines(_elev.elevations_by_country(g)).select(F.lit("b2").alias("result"), "line"))
    folder = out_dir or scratch_folder(spark, "result-lines")
    _text.write_lines(b1, f"{folder}/b1")
    _text.write_lines(b2, f"{folder}/b2")
    return b1.unionByName(b2)


def run_time(now: _dt.datetime | None = None) -> _dt.datetime:
    """The run time used for output stamps."""
    return now or _dt.datetime.now()


# ------------------------------------------------------------------ GraphML
def _scan(spark: SparkSession, base_dir: str, upto: str = "full"):
    return scan_folder(spark, base_dir, upto=upto)


def graphml_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key declarations of each well-formed GraphML delivery."""
    return _scan(spark, base_dir, "parsed").keys


def graphml_elements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every node and edge of each well-formed delivery, with properties resolved to names."""
    return _scan(spark, base_dir, "elements").element_maps.drop("plist", "salt")


def graphml_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every break of the loader's rules in each delivery."""
    return _scan(spark, base_dir, "elements").violations


def graphml_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected deliveries with their landing path, arrival time and every violation.

    These are the rows the load and report jobs set aside: one per break of
    the loader's rules, so an operator can see where a file came from and
    everything wrong with it before it is delivered again.
    """
    return rejections(_scan(spark, base_dir, "elements"))


def graphml_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed vertex table of every valid delivery."""
    return _scan(spark, base_dir).vertices


def graphml_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed edge table of every valid delivery."""
    return _scan(spark, base_dir).edges


def graphml_large_file_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Element counts and byte size of each well-formed delivery, read in parallel pieces."""
    return _scan(spark, base_dir, "parsed").element_counts


def graphml_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every delivery into typed tables, setting rejected ones aside; the per-document status."""
    return ingest(_scan(spark, base_dir), out_dir or scratch_folder(spark, "graphml-ingest"))


def doc_routes_up_to_one_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """The route question within each valid delivery."""
    return doc_routes(_scan(spark, base_dir))


def doc_elevations_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """The elevation question within each valid delivery, lists flattened to comma-joined text."""
    e = doc_elevations(_scan(spark, base_dir))
    return e.withColumn("Airport elevations", F.array_join("Airport elevations", ","))


def route_report_job(
    spark: SparkSession, base_dir: str, out_base: str | None = None, now: _dt.datetime | None = None
) -> DataFrame:
    """The whole batch report over the deliveries: the saved lines of both questions."""
    return report_job(_scan(spark, base_dir), out_base or scratch_folder(spark, "route-report"), now)


def graphml_stream_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the deliveries as a stream until all have been read; the per-document status."""
    job = StreamIngest(spark, out_dir or scratch_folder(spark, "graphml-stream"))
    job.run(table_stream(spark, base_dir, "gml_docs.parquet"))
    return job.status()


def route_report_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report job run as a stream until all deliveries have been read; the saved lines."""
    job = StreamReport(spark, out_dir or scratch_folder(spark, "route-stream"))
    job.run(table_stream(spark, base_dir, "gml_docs.parquet"))
    return job.lines()


def _path_snapshot(spark: SparkSession, base_dir: str, out_dir: str | None) -> PathSnapshot:
    """Stream the deliveries into a per-path snapshot until all have been read."""
    snap = PathSnapshot(spark, out_dir or scratch_folder(spark, "path-snapshot"))
    run_batches(
        table_stream(spark, base_dir, "gml_docs.parquet"),
        lambda batch, batch_id: snap.apply(GraphMLScan(batch).materialize(), batch_id),
        f"{snap.folder}/checkpoint",
    )
    return snap


def graphml_snapshot_by_path(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep typed tables current per landing path as deliveries stream in; the current delivery per path."""
    return _path_snapshot(spark, base_dir, out_dir).summary()


def route_walks_by_path(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_stops: int = 3
) -> DataFrame:
    """Route walk counts into SEA within each landing path's current graph.

    The deliveries stream into the per-path snapshot; its vertex and edge
    tables, keyed by path, then form one graph per path, and for each path,
    south-west origin and stop count up to ``max_stops`` the walks that reach
    SEA are counted. A path whose later delivery replaced an earlier one is
    counted over the later graph only. Columns: ``path, origin_id,
    origin_code, stops, walks``.
    """
    snap = _path_snapshot(spark, base_dir, out_dir)
    # The walk steps read both tables several times; store them once instead of
    # resolving the latest version of every bucket again for each read.
    graph = PropertyGraph(cut_lineage(snap.table("vertices")), cut_lineage(snap.table("edges")), scope=["path"])
    return _routes.route_walks_k_stops(graph, max_stops)


def graphml_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the staged graph as one GraphML document that the loader accepts; its nodes and edges, read back."""
    return export_graph(_staged(spark, base_dir), out_dir or scratch_folder(spark, "graphml-export"))


def merged_graph(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the current delivery of every landing path into one stored graph; its vertices with their degrees."""
    return merge_current_files(_scan(spark, base_dir), out_dir or scratch_folder(spark, "merged-graph"))


def _read_lines(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    out = None
    for result, folder in folders.items():
        df = spark.read.text(folder).select(F.lit(result).alias("result"), F.col("value").alias("line"))
        out = df if out is None else out.unionByName(df)
    return out


def text_sink_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save both results of the staged graph as text lines, then read the folders back: ``result, line``."""
    folder = out_dir or scratch_folder(spark, "text-roundtrip")
    result_text_lines(spark, base_dir, folder)
    return _read_lines(spark, {"b1": f"{folder}/b1", "b2": f"{folder}/b2"})


def batch_job_roundtrip(
    spark: SparkSession, base_dir: str, out_base: str | None = None, now: _dt.datetime | None = None
) -> DataFrame:
    """Run the whole report job over the deliveries, then read the stamped folders back: ``result, line``."""
    when = run_time(now)
    base = out_base or scratch_folder(spark, "report-roundtrip")
    route_report_job(spark, base_dir, base, when)
    stamp = run_stamp(when)
    return _read_lines(spark, {"b1": f"{base}/{stamp}-b1", "b2": f"{base}/{stamp}-b2"})
