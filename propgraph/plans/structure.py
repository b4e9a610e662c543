"""Structural queries over a graph: subgraphs, patterns, SQL views, degrees, dangling edges.

These size and check the pattern matches before they run: dangling edges are
silently dropped by every match, and route degrees give the number of
two-route walks through each airport.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgraph.operators.graph import PropertyGraph, join_on
from propgraph.schemas import ROUTE


def edges_with_label(graph: PropertyGraph, label: str = ROUTE) -> DataFrame:
    """The edge side of the edge subgraph for ``label`` (compared exactly)."""
    return graph.filter_edges(F.col("label") == F.lit(label)).edges


def edges_within_kind(graph: PropertyGraph, kind: str = "airport") -> DataFrame:
    """The edge side of the subgraph induced by vertices of ``kind``."""
    return graph.filter_vertices(F.col("type") == F.lit(kind)).edges


def one_hop(graph: PropertyGraph) -> DataFrame:
    """Each edge with its source and target vertex: ``(a)-[e]->(b)``, every kind and label."""
    m = graph.match([("a", "e", "b")])
    return m.select(
        *graph.scope,
        F.col("a.id").alias("a_id"), F.col("a.type").alias("a_type"), F.col("a.code").alias("a_code"),
        F.col("e.label").alias("label"), F.col("e.dist").alias("dist"),
        F.col("b.id").alias("b_id"), F.col("b.type").alias("b_type"), F.col("b.code").alias("b_code"),
    )


def two_hop_into(graph: PropertyGraph, code: str = "SEA") -> DataFrame:
    """Every walk ``(a)-[e]->(c); (c)-[d]->(b)`` that ends at a vertex coded ``code``."""
    m = graph.match([("c", "d", "b"), ("a", "e", "c")], where={"b": F.col("code") == F.lit(code)})
    return m.select(
        *graph.scope,
        F.col("a.id").alias("a_id"), F.col("c.id").alias("c_id"), F.col("b.id").alias("b_id"),
        F.col("e.label").alias("e_label"), F.col("d.label").alias("d_label"),
    )


def converging_from(graph: PropertyGraph, kind: str = "continent") -> DataFrame:
    """Every ordered pair of edges ``(a)-[e]->(b); (c)-[d]->(b)`` with ``a`` of ``kind``."""
    m = graph.match([("a", "e", "b"), ("c", "d", "b")], where={"a": F.col("type") == F.lit(kind)})
    return m.select(
        *graph.scope,
        F.col("a.id").alias("a_id"), F.col("b.id").alias("b_id"), F.col("c.id").alias("c_id"),
        F.col("e.label").alias("e_label"), F.col("d.label").alias("d_label"),
    )


# Edge counts by label and endpoint kinds, written against the two views.
EDGE_KINDS_VIEW_SQL = """
SELECT /*+ SHUFFLE_HASH(s, t) */ e.label, s.type AS src_type, t.type AS dst_type, COUNT(*) AS edges
FROM edges e JOIN vertices s ON s.id = e.src JOIN vertices t ON t.id = e.dst
GROUP BY e.label, s.type, t.type
"""


def edge_kinds_via_views(spark: SparkSession, graph: PropertyGraph) -> DataFrame:
    """Register the views ``vertices`` and ``edges`` and count edges by label and endpoint kinds."""
    graph.create_views("vertices", "edges")
    return spark.sql(EDGE_KINDS_VIEW_SQL).select(
        "label", "src_type", "dst_type", F.col("edges").cast("bigint").alias("edges")
    )


def dangling_edges(graph: PropertyGraph) -> DataFrame:
    """Edges whose source or target names no vertex, with ``missing`` = src, dst or both."""
    scope = list(graph.scope)
    ids = graph.vertices.select(*scope, "id").distinct()
    src_ok = join_on(graph.edges, ids.withColumnRenamed("id", "__s"), [("src", "__s")], scope, "left")
    src_ok = src_ok.withColumn("__has_src", F.col("__s").isNotNull()).drop("__s")
    both = join_on(src_ok, ids.withColumnRenamed("id", "__d"), [("dst", "__d")], scope, "left")
    both = both.withColumn("__has_dst", F.col("__d").isNotNull()).drop("__d")
    missing = (
        F.when(~F.col("__has_src") & ~F.col("__has_dst"), F.lit("both"))
        .when(~F.col("__has_src"), F.lit("src"))
        .when(~F.col("__has_dst"), F.lit("dst"))
    )
    return both.select(*scope, "src", "dst", "label", "dist", missing.alias("missing")).where(
        F.col("missing").isNotNull()
    )


def route_degrees(graph: PropertyGraph) -> DataFrame:
    """Route out- and in-degree of every airport, and the number of two-route walks through it."""
    scope = list(graph.scope)
    routes = graph.edges.where(F.col("label") == F.lit(ROUTE)).select(*scope, "src", "dst")
    out_deg = routes.groupBy(*scope, F.col("src").alias("__o")).agg(F.count(F.lit(1)).alias("out_routes"))
    in_deg = routes.groupBy(*scope, F.col("dst").alias("__i")).agg(F.count(F.lit(1)).alias("in_routes"))
    airports = graph.vertices.where(F.col("type") == F.lit("airport")).select(*scope, "id", "code")
    out = join_on(airports, out_deg, [("id", "__o")], scope, "left")
    out = join_on(out, in_deg, [("id", "__i")], scope, "left")
    o = F.coalesce("out_routes", F.lit(0)).cast("bigint")
    i = F.coalesce("in_routes", F.lit(0)).cast("bigint")
    return out.select(*scope, "id", "code", o.alias("out_routes"), i.alias("in_routes"), (o * i).alias("two_hop_walks"))


# The same results in SQL over views air_vertices and air_edges, for tests.
FILTER_EDGES_SQL = "SELECT src, dst, label, dist FROM air_edges WHERE label = 'route'"

FILTER_VERTICES_SQL = """
SELECT e.src, e.dst, e.label, e.dist FROM air_edges e
WHERE e.src IN (SELECT id FROM air_vertices WHERE type = 'airport')
  AND e.dst IN (SELECT id FROM air_vertices WHERE type = 'airport')
"""

MATCH_ONE_HOP_SQL = """
SELECT a.id AS a_id, a.type AS a_type, a.code AS a_code, e.label, e.dist,
       b.id AS b_id, b.type AS b_type, b.code AS b_code
FROM air_edges e JOIN air_vertices a ON a.id = e.src JOIN air_vertices b ON b.id = e.dst
"""

MATCH_TWO_HOP_SQL = """
SELECT a.id AS a_id, c.id AS c_id, b.id AS b_id, e.label AS e_label, d.label AS d_label
FROM air_edges e JOIN air_edges d ON d.src = e.dst
JOIN air_vertices a ON a.id = e.src JOIN air_vertices c ON c.id = e.dst JOIN air_vertices b ON b.id = d.dst
WHERE b.code = 'SEA'
"""

MATCH_CONVERGING_SQL = """
SELECT a.id AS a_id, b.id AS b_id, c.id AS c_id, e.label AS e_label, d.label AS d_label
FROM air_edges e JOIN air_edges d ON d.dst = e.dst
JOIN air_vertices a ON a.id = e.src JOIN air_vertices b ON b.id = e.dst JOIN air_vertices c ON c.id = d.src
WHERE a.type = 'continent'
"""

GRAPH_SQL_VIEWS_SQL = """
SELECT e.label, s.type AS src_type, t.type AS dst_type, COUNT(*) AS edges
FROM air_edges e JOIN air_vertices s ON s.id = e.src JOIN air_vertices t ON t.id = e.dst
GROUP BY e.label, s.type, t.type
"""

DANGLING_EDGES_SQL = """
SELECT e.src, e.dst, e.label, e.dist,
       CASE WHEN s.id IS NULL AND t.id IS NULL THEN 'both' WHEN s.id IS NULL THEN 'src' ELSE 'dst' END AS missing
FROM air_edges e LEFT JOIN air_vertices s ON s.id = e.src LEFT JOIN air_vertices t ON t.id = e.dst
WHERE s.id IS NULL OR t.id IS NULL
"""

ROUTE_DEGREES_SQL = """
WITH o AS (SELECT src AS id, COUNT(*) AS n FROM air_edges WHERE label = 'route' GROUP BY src),
i AS (SELECT dst AS id, COUNT(*) AS n FROM air_edges WHERE label = 'route' GROUP BY dst)
SELECT a.id, a.code, coalesce(o.n, 0) AS out_routes, coalesce(i.n, 0) AS in_routes,
       coalesce(o.n, 0) * coalesce(i.n, 0) AS two_hop_walks
FROM air_vertices a LEFT JOIN o ON o.id = a.id LEFT JOIN i ON i.id = a.id
WHERE a.type = 'airport'
"""
