"""How well pairs of countries are connected by air."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propgraph.operators.graph import PropertyGraph
from propgraph.operators.pattern_counts import count_matches
from propgraph.schemas import ROUTE

#: The same result as SQL over the staged tables.
COUNTRY_CONNECTIONS_SQL = """
WITH airports AS (SELECT id FROM air_vertices WHERE type = 'airport'),
countries AS (SELECT id, code FROM air_vertices WHERE type = 'country'),
members AS (
    SELECT DISTINCT c.id AS country_id, c.code, a.id AS airport_id
    FROM air_edges e JOIN countries c ON c.id = e.src JOIN airports a ON a.id = e.dst
),
routes AS (
    SELECT e.src, e.dst FROM air_edges e JOIN airports a ON a.id = e.src JOIN airports b ON b.id = e.dst
    WHERE e.label = 'route'
),
walks AS (
    SELECT src, dst, NULL AS stopover FROM routes
    UNION ALL
    SELECT r.src, s.dst, r.dst FROM routes r JOIN routes s ON s.src = r.dst
)
SELECT a.country_id AS from_id, a.code AS from_code, b.country_id AS to_id, b.code AS to_code,
       count(*) FILTER (stopover IS NULL) AS direct, count(stopover) AS one_stop, count(DISTINCT stopover) AS stopovers
FROM walks JOIN members a ON a.airport_id = src JOIN members b ON b.airport_id = dst
GROUP BY ALL
"""


def country_connections(graph: PropertyGraph) -> DataFrame:
    """Per ordered pair of countries, its direct routes, its one-stop connections and their stopovers.

    A country has the airports that an edge of any label leads to from it;
    several such edges count once, and an airport of two countries counts for
    both. Repeated routes count each time. The stopover can be any airport, also
    one without a country. Returns ``from_id, from_code, to_id, to_code, direct,
    one_stop, stopovers`` for pairs with a connection, a country with itself included.
    """
    places = graph.vertices.where(F.col("type").isin("airport", "country")).select("id", "type", "code")
    routes = graph.edges.where(F.col("label") == ROUTE).select("src", "dst", F.lit("route").alias("kind"))
    countries = places.where("type = 'country'").select(F.col("id").alias("src"))
    members = graph.edges.join(countries, "src", "left_semi").select("src", "dst").distinct().withColumn("kind", F.lit("member"))
    network = PropertyGraph(places, routes.unionByName(members))

    ends = {"from_id": "a.id", "from_code": "a.code", "to_id": "b.id", "to_code": "b.code"}
    where = {name: "type = 'country'" for name in "ab"} | {name: "type = 'airport'" for name in ("origin", "target")}
    where |= {name: "kind = 'member'" for name in ("a_has", "b_has")} | {"flight": "kind = 'route'"}
    owners = [("a", "a_has", "origin"), ("b", "b_has", "target")]

    direct = count_matches(network, [*owners, ("origin", "flight", "target")], ends, where)
    # Each half of a connection is counted on its own, so that no row per connection and stopover is shuffled.
    where |= {"stopover": "type = 'airport'", "onward": "kind = 'route'"}
    halves = (
        ([owners[0], ("origin", "flight", "stopover")], {"from_id": "a.id", "from_code": "a.code", "stopover_id": "stopover.id"}),
        ([owners[1], ("stopover", "onward", "target")], {"to_id": "b.id", "to_code": "b.code", "stopover_id": "onward.src"}),
    )
    arriving, leaving = (
        count_matches(network, pattern, by, {name: test for name, test in where.items() if any(name in part for part in pattern)})
        for pattern, by in halves
    )
    connections = arriving.join(leaving.withColumnRenamed("matches", "onward"), "stopover_id").groupBy(*ends)
    one_stop = connections.agg(F.sum(F.col("matches") * F.col("onward")).alias("one_stop"), F.count("*").alias("stopovers"))
    none = F.lit(0).cast("bigint")
    both = direct.select(*ends, F.col("matches").alias("direct"), none.alias("one_stop"), none.alias("stopovers")).unionByName(
        one_stop.select(*ends, none.alias("direct"), "one_stop", "stopovers")
    )
    return both.groupBy(*ends).agg(*(F.sum(c).alias(c) for c in ("direct", "one_stop", "stopovers")))
