"""The route question and its relatives.

Which airports with negative latitude and longitude reach a destination code
directly or with one stop, and by which routes? Airports are vertices with
``type`` exactly ``airport`` and routes are edges with ``label`` exactly
``route``; every vertex on a walk must be an airport. Walks may repeat
vertices, parallel edges repeat rows, and only the origin's position is
tested (strictly, so 0 and NULL fail).

Listing queries (``routes_direct``, ``routes_one_stop``, ``routes_to``) bind
walks with ``PropertyGraph.match``, written from the destination backwards so
the selective end is joined first. Counting queries never list walks: they
propagate per-airport walk counts backwards from the destination, one join and
one pre-aggregated group-by per step, so their cost follows the number of
routes rather than the number of walks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propgraph.functions.text import route_string
from propgraph.operators.graph import PropertyGraph, join_on
from propgraph.schemas import ROUTE
from propgraph.session import cut_lineage

DESTINATION = "SEA"


def south_west() -> Column:
    """The default origin test: latitude and longitude both strictly negative."""
    return (F.col("lat") < 0) & (F.col("lon") < 0)


def _is_airport() -> Column:
    return F.col("type") == F.lit("airport")


def _is_route() -> Column:
    return F.col("label") == F.lit(ROUTE)


def routes_direct(graph: PropertyGraph, destination: str = DESTINATION, origin: Column | None = None) -> DataFrame:
    """One row per route from an origin airport to an airport coded ``destination``."""
    origin = south_west() if origin is None else origin
    m = graph.match(
        [("a", "e", "b")],
        where={
            "b": _is_airport() & (F.col("code") == F.lit(destination)),
            "e": _is_route(),
            "a": _is_airport() & origin,
        },
    )
    return m.select(
        *graph.scope,
        F.col("a.code").alias("Airport"),
        route_string(F.col("a.code"), F.col("b.code")).alias("Route"),
    )


def routes_one_stop(graph: PropertyGraph, destination: str = DESTINATION, origin: Column | None = None) -> DataFrame:
    """One row per walk of two routes, through any airport, from an origin to the destination."""
    origin = south_west() if origin is None else origin
    m = graph.match(
        [("c", "d", "b"), ("a", "e", "c")],
        where={
            "b": _is_airport() & (F.col("code") == F.lit(destination)),
            "d": _is_route(),
            "c": _is_airport(),
            "e": _is_route(),
            "a": _is_airport() & origin,
        },
    )
    return m.select(
        *graph.scope,
        F.col("a.code").alias("Airport"),
        route_string(F.col("a.code"), F.col("c.code"), F.col("b.code")).alias("Route"),
    )


def routes_to(
    graph: PropertyGraph,
    destination: str = DESTINATION,
    origin: Column | None = None,
    stops: Sequence[int] = (0, 1),
) -> DataFrame:
    """Routes with the given stop counts (0 and 1) from origins to the destination, as a bag."""
    parts = []
    for s in stops:
        if s == 0:
            parts.append(routes_direct(graph, destination, origin))
        elif s == 1:
            parts.append(routes_one_stop(graph, destination, origin))
        else:
            raise ValueError("listing supports 0 and 1 stops; use route_walks_k_stops to count longer walks")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ counting
def _airports(graph: PropertyGraph) -> DataFrame:
    return graph.vertices.where(_is_airport())


def airport_routes(graph: PropertyGraph) -> DataFrame:
    """Routes whose two endpoints are airports: scope, ``src``, ``dst``."""
    scope = list(graph.scope)
    ids = _airports(graph).select(*scope, "id")
    sub = PropertyGraph(ids, graph.edges.where(_is_route()).select(*scope, "src", "dst"), scope)
    sub = sub.filter_vertices(F.lit(True))
    return sub.edges


def _step(routes: DataFrame, counts: DataFrame, scope: list[str]) -> DataFrame:
    """Walk counts one route further back: for each ``src``, the sum over its routes of the target's count."""
    return (
        join_on(routes, counts, [("dst", "v")], scope)
        .groupBy(*scope, F.col("src").alias("v"))
        .agg(F.sum("walks").alias("walks"))
    )


def _last_leg(graph: PropertyGraph, routes: DataFrame, destination: str) -> DataFrame:
    """For each airport, the number of routes from it straight to an airport coded ``destination``."""
    scope = list(graph.scope)
    dest = _airports(graph).where(F.col("code") == F.lit(destination)).select(
        *scope, F.col("id").alias("v"), F.lit(1).cast("bigint").alias("walks")
    )
    return _step(routes, dest, scope)


def _origins(graph: PropertyGraph, origin: Column | None) -> DataFrame:
    origin = south_west() if origin is None else origin
    return _airports(graph).where(origin).select(
        *graph.scope, F.col("id").alias("origin_id"), F.col("code").alias("origin_code")
    )


def route_walks_k_stops(
    graph: PropertyGraph,
    max_stops: int = 3,
    destination: str = DESTINATION,
    origin: Column | None = None,
) -> DataFrame:
    """For each origin and stop count up to ``max_stops``, the number of route walks to the destination.

    Columns: scope, ``origin_id``, ``origin_code``, ``stops``, ``walks``; only
    pairs with at least one walk appear. Step ``k`` joins the routes once with
    the counts of step ``k - 1`` and sums per source, with map-side partial
    sums, so a hub with many routes never gathers its rows in one task.
    """
    scope = list(graph.scope)
    routes = airport_routes(graph)
    counts = _last_leg(graph, routes, destination)
    levels = []
    for stops in range(max_stops + 1):
        if stops:
            counts = _step(routes, counts, scope)
            if stops % 4 == 0:
                counts = cut_lineage(counts)
        levels.append(counts.withColumn("stops", F.lit(stops)))
    walks = levels[0]
    for lv in levels[1:]:
        walks = walks.unionByName(lv)
    out = join_on(walks, _origins(graph, origin), [("v", "origin_id")], scope)
    return out.where(F.col("walks") > 0).select(
        *scope,
        "origin_id",
        "origin_code",
        F.col("stops").cast("int").alias("stops"),
        F.col("walks").cast("bigint").alias("walks"),
    )


def route_count_by_origin(
    graph: PropertyGraph, destination: str = DESTINATION, origin: Column | None = None
) -> DataFrame:
    """Per origin airport with any walk: the number of direct and of one-stop walks to the destination."""
    scope = list(graph.scope)
    w = route_walks_k_stops(graph, 1, destination, origin)
    return (
        w.groupBy(*scope, "origin_id", "origin_code")
        .agg(
            F.coalesce(F.sum(F.when(F.col("stops") == 0, F.col("walks"))), F.lit(0)).cast("bigint").alias("direct"),
            F.coalesce(F.sum(F.when(F.col("stops") == 1, F.col("walks"))), F.lit(0)).cast("bigint").alias("one_stop"),
        )
    )


def fewest_stops(graph: PropertyGraph, destination: str = DESTINATION) -> DataFrame:
    """For every airport that starts a route walk to the destination, the fewest stops needed.

    A breadth-first search backwards from the destination: level ``k`` holds
    the airports first found ``k`` routes before it. Each level is
    checkpointed, so the plan stays flat however deep the search goes, and the
    search ends when a level is empty. Nothing but the emptiness test reaches
    the Spark driver.
    """
    scope = list(graph.scope)
    routes = cut_lineage(airport_routes(graph).select(*scope, "src", "dst").distinct())
    dest = _airports(graph).where(F.col("code") == F.lit(destination)).select(*scope, F.col("id").alias("v"))

    def predecessors(frontier: DataFrame) -> DataFrame:
        found = join_on(routes, frontier, [("dst", "v")], scope, "left_semi")
        return found.select(*scope, F.col("src").alias("v")).distinct()

    frontier = cut_lineage(predecessors(dest).withColumn("stops", F.lit(0)))
    levels = [frontier]
    seen = frontier.select(*scope, "v")
    level = 0
    while not frontier.isEmpty():
        level += 1
        found = join_on(predecessors(frontier), seen, [("v", "v")], scope, "left_anti")
        frontier = cut_lineage(found.withColumn("stops", F.lit(level)))
        levels.append(frontier)
        seen = seen.unionByName(frontier.select(*scope, "v"))
        if level % 8 == 0:
            seen = cut_lineage(seen)
    result = levels[0]
    for lv in levels[1:]:
        result = result.unionByName(lv)
    air = _airports(graph).select(*scope, F.col("id").alias("__id"), "code")
    return join_on(result, air, [("v", "__id")], scope).select(
        *scope,
        F.col("v").alias("id"),
        "code",
        F.col("stops").cast("int").alias("stops"),
    )


# The route question in SQL over views air_vertices and air_edges, for tests.
ROUTES_DIRECT_SQL = """
SELECT a.code AS "Airport", a.code || '-' || b.code AS "Route"
FROM air_edges e JOIN air_vertices a ON a.id = e.src JOIN air_vertices b ON b.id = e.dst
WHERE e.label = 'route' AND a.type = 'airport' AND b.type = 'airport'
  AND a.lat < 0 AND a.lon < 0 AND b.code = 'SEA'
"""

ROUTES_ONE_STOP_SQL = """
SELECT a.code AS "Airport", a.code || '-' || c.code || '-' || b.code AS "Route"
FROM air_edges e JOIN air_edges d ON d.src = e.dst
JOIN air_vertices a ON a.id = e.src JOIN air_vertices c ON c.id = e.dst JOIN air_vertices b ON b.id = d.dst
WHERE e.label = 'route' AND d.label = 'route'
  AND a.type = 'airport' AND c.type = 'airport' AND b.type = 'airport'
  AND a.lat < 0 AND a.lon < 0 AND b.code = 'SEA'
"""

ROUTES_UP_TO_ONE_STOP_SQL = ROUTES_DIRECT_SQL + "UNION ALL" + ROUTES_ONE_STOP_SQL

ROUTE_COUNT_BY_ORIGIN_SQL = """
WITH walks AS (
  SELECT a.id AS origin_id, a.code AS origin_code, 1 AS direct, 0 AS one_stop
  FROM air_edges e JOIN air_vertices a ON a.id = e.src JOIN air_vertices b ON b.id = e.dst
  WHERE e.label = 'route' AND a.type = 'airport' AND b.type = 'airport'
    AND a.lat < 0 AND a.lon < 0 AND b.code = 'SEA'
  UNION ALL
  SELECT a.id, a.code, 0, 1
  FROM air_edges e JOIN air_edges d ON d.src = e.dst
  JOIN air_vertices a ON a.id = e.src JOIN air_vertices c ON c.id = e.dst JOIN air_vertices b ON b.id = d.dst
  WHERE e.label = 'route' AND d.label = 'route'
    AND a.type = 'airport' AND c.type = 'airport' AND b.type = 'airport'
    AND a.lat < 0 AND a.lon < 0 AND b.code = 'SEA'
)
SELECT origin_id, origin_code, CAST(SUM(direct) AS BIGINT) AS direct, CAST(SUM(one_stop) AS BIGINT) AS one_stop
FROM walks GROUP BY origin_id, origin_code
"""

# Walk counts per origin and stop count, for stops 0 to 3, by unrolled joins.
ROUTE_WALKS_K_STOPS_SQL = """
WITH ap AS (SELECT id, code, lat, lon FROM air_vertices WHERE type = 'airport'),
r AS (
  SELECT e.src, e.dst FROM air_edges e
  JOIN ap s ON s.id = e.src JOIN ap t ON t.id = e.dst WHERE e.label = 'route'
),
w0 AS (SELECT r.src AS v, COUNT(*) AS n FROM r JOIN ap b ON b.id = r.dst WHERE b.code = 'SEA' GROUP BY r.src),
w1 AS (SELECT r.src AS v, SUM(w0.n) AS n FROM r JOIN w0 ON w0.v = r.dst GROUP BY r.src),
w2 AS (SELECT r.src AS v, SUM(w1.n) AS n FROM r JOIN w1 ON w1.v = r.dst GROUP BY r.src),
w3 AS (SELECT r.src AS v, SUM(w2.n) AS n FROM r JOIN w2 ON w2.v = r.dst GROUP BY r.src),
w AS (
  SELECT v, 0 AS stops, n FROM w0 UNION ALL SELECT v, 1, n FROM w1
  UNION ALL SELECT v, 2, n FROM w2 UNION ALL SELECT v, 3, n FROM w3
)
SELECT a.id AS origin_id, a.code AS origin_code, CAST(w.stops AS INT) AS stops, CAST(w.n AS BIGINT) AS walks
FROM w JOIN ap a ON a.id = w.v WHERE a.lat < 0 AND a.lon < 0 AND w.n > 0
"""

# Breadth-first search backwards from the destination, as a keyed recursive query.
FEWEST_STOPS_TO_DESTINATION_SQL = """
WITH RECURSIVE ap AS (SELECT id, code FROM air_vertices WHERE type = 'airport'),
r AS (
  SELECT e.src, e.dst FROM air_edges e
  JOIN ap s ON s.id = e.src JOIN ap t ON t.id = e.dst WHERE e.label = 'route'
),
bfs(v, stops) USING KEY (v) AS (
  SELECT DISTINCT r.src, 0 FROM r JOIN ap b ON b.id = r.dst WHERE b.code = 'SEA'
  UNION
  SELECT r.src, min(w.stops) + 1 FROM r JOIN bfs w ON w.v = r.dst
  WHERE r.src NOT IN (SELECT v FROM recurring.bfs)
  GROUP BY r.src
)
SELECT b.v AS id, ap.code, CAST(b.stops AS INT) AS stops FROM bfs b JOIN ap ON ap.id = b.v
"""
