"""The elevation question and the checks around it.

For each continent and country, what are its airports' elevations? The
bindings are a continent ``a``, a country ``c`` and an airport ``b`` with edges
``a -> b`` and ``c -> b`` of any label. Groups are keyed by display text:
the continent's ``desc`` and ``code(desc)`` for the country. An airport
appears once per pair of parent edges, so lists keep repeats.

The plan never enumerates the pattern row by row: each side is first reduced
to one row per (airport, parent text) with an edge count, the two sides join
on the airport, and the list is rebuilt from (elevation, multiplicity) pairs.
A shuffle therefore carries at most one record per distinct elevation of a
group, however many airports a large country holds; only the final list,
which is the result itself, is materialized whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propgraph.functions.text import elevations_text, preview_cell
from propgraph.operators.graph import PropertyGraph, join_on


def _kind(graph: PropertyGraph, kind: str) -> DataFrame:
    return graph.vertices.where(F.col("type") == F.lit(kind))


def country_text(code: str = "code", desc: str = "desc"):
    """The country's display text ``code(desc)``; NULL when either part is."""
    return F.concat(F.col(code), F.lit("("), F.col(desc), F.lit(")"))


def _parent_counts(graph: PropertyGraph, kind: str, text, name: str) -> DataFrame:
    """Per (airport id, parent text): the number of edges into it from parents of ``kind``."""
    scope = list(graph.scope)
    parents = _kind(graph, kind).select(*scope, F.col("id").alias("__pid"), text.alias(name))
    edges = graph.edges.select(*scope, "src", "dst")
    return (
        join_on(edges, parents, [("src", "__pid")], scope)
        .groupBy(*scope, F.col("dst").alias("b_id"), name)
        .agg(F.count(F.lit(1)).alias(f"n_{name}"))
    )


def elevation_bindings(graph: PropertyGraph) -> DataFrame:
    """Per (Continent, Country, elevation): the number of pattern bindings, with scope."""
    scope = list(graph.scope)
    cont = _parent_counts(graph, "continent", F.col("desc"), "Continent")
    ctry = _parent_counts(graph, "country", country_text(), "Country")
    airports = _kind(graph, "airport").select(*scope, F.col("id").alias("__bid"), "elev")
    pairs = join_on(cont, ctry.withColumnRenamed("b_id", "__b"), [("b_id", "__b")], scope)
    pairs = join_on(pairs, airports, [("b_id", "__bid")], scope)
    return pairs.groupBy(*scope, "Continent", "Country", "elev").agg(
        F.sum(F.col("n_Continent") * F.col("n_Country")).alias("n")
    )


def elevations_by_country(graph: PropertyGraph) -> DataFrame:
    """One row per continent and country text with its airports' elevations.

    Columns: scope, ``Continent``, ``Country``, ``Airport elevations``
    (``array<string>``, sorted as integers; NULL elevations are left out), in
    ascending order of Continent and Country.
    """
    scope = list(graph.scope)
    b = elevation_bindings(graph)
    grouped = b.groupBy(*scope, "Continent", "Country").agg(
        F.sort_array(F.collect_list(F.struct("elev", "n"))).alias("__pairs")
    )
    expanded = F.flatten(
        F.transform(
            F.filter("__pairs", lambda p: p["elev"].isNotNull()),
            lambda p: F.array_repeat(p["elev"].cast("string"), p["n"].cast("int")),
        )
    )
    return grouped.select(*scope, "Continent", "Country", expanded.alias("Airport elevations")).orderBy(
        *scope, "Continent", "Country"
    )


def result_preview(elevations: DataFrame, rows: int = 20, width: int = 20) -> DataFrame:
    """The first ``rows`` rows in Continent, Country order, with cells cut to ``width`` characters.

    Columns: ``rank``, ``Continent``, ``Country``, ``elevations`` (the list as
    text). Only the first rows are kept before ranking, so this is a top-k,
    not a full sort.
    """
    top = elevations.orderBy("Continent", "Country").limit(rows)
    ranked = top.withColumn(
        "rank", F.row_number().over(_order_window()).cast("int")
    )
    return ranked.select(
        "rank",
        preview_cell("Continent", width).alias("Continent"),
        preview_cell("Country", width).alias("Country"),
        preview_cell(elevations_text("Airport elevations"), width).alias("elevations"),
    )


def _order_window():
    from pyspark.sql import Window

    return Window.orderBy(F.col("Continent").asc_nulls_first(), F.col("Country").asc_nulls_first())


def airports_missing_parents(graph: PropertyGraph) -> DataFrame:
    """Airports lacking an edge from a country, from a continent, or both.

    Columns: ``id``, ``code``, ``has_country``, ``has_continent``.
    """
    scope = list(graph.scope)
    parents = graph.vertices.where(F.col("type").isin("country", "continent")).select(
        *scope, F.col("id").alias("__pid"), F.col("type").alias("__kind")
    )
    flags = (
        join_on(graph.edges.select(*scope, "src", "dst"), parents, [("src", "__pid")], scope)
        .groupBy(*scope, F.col("dst").alias("__aid"))
        .agg(
            F.max(F.col("__kind") == F.lit("country")).alias("has_country"),
            F.max(F.col("__kind") == F.lit("continent")).alias("has_continent"),
        )
    )
    airports = _kind(graph, "airport").select(*scope, "id", "code")
    out = join_on(airports, flags, [("id", "__aid")], scope, "left")
    out = out.select(
        *scope,
        "id",
        "code",
        F.coalesce("has_country", F.lit(False)).alias("has_country"),
        F.coalesce("has_continent", F.lit(False)).alias("has_continent"),
    )
    return out.where(~(F.col("has_country") & F.col("has_continent")))


def countries_on_two_continents(graph: PropertyGraph) -> DataFrame:
    """Countries whose airports fall under two or more continents.

    Columns: ``country_id``, ``Country``, ``continents`` (distinct continent
    ids) and ``airports`` (distinct airport ids under any continent).
    """
    scope = list(graph.scope)
    edges = graph.edges.select(*scope, "src", "dst")
    airports = _kind(graph, "airport").select(*scope, F.col("id").alias("__bid"))

    def parent_pairs(kind: str, name: str) -> DataFrame:
        p = _kind(graph, kind).select(*scope, F.col("id").alias("__pid"))
        e = join_on(edges, p, [("src", "__pid")], scope)
        e = join_on(e, airports, [("dst", "__bid")], scope, "left_semi")
        return e.select(*scope, F.col("src").alias(name), F.col("dst").alias(f"b_{name}")).distinct()

    cont = parent_pairs("continent", "continent_id")
    ctry = parent_pairs("country", "country_id")
    pairs = join_on(ctry, cont, [("b_country_id", "b_continent_id")], scope)
    agg = pairs.groupBy(*scope, "country_id").agg(
        F.countDistinct("continent_id").alias("continents"),
        F.countDistinct("b_country_id").alias("airports"),
    ).where(F.col("continents") >= 2)
    names = _kind(graph, "country").select(*scope, F.col("id").alias("__cid"), country_text().alias("Country"))
    return join_on(agg, names, [("country_id", "__cid")], scope).select(
        *scope, "country_id", "Country", "continents", "airports"
    )


def airport_country_mismatch(graph: PropertyGraph) -> DataFrame:
    """Airports whose own ``country`` differs from the code of a country with an edge to them.

    One row per distinct (airport, country) pair joined by an edge of any
    label, kept when the property is NULL or differs exactly from the code.
    """
    scope = list(graph.scope)
    countries = _kind(graph, "country").select(*scope, F.col("id").alias("country_id"), F.col("code").alias("country_code"))
    airports = _kind(graph, "airport").select(*scope, F.col("id").alias("airport_id"), F.col("country").alias("airport_country"))
    pairs = (
        join_on(graph.edges.select(*scope, "src", "dst"), countries.select(*scope, "country_id"), [("src", "country_id")], scope)
        .select(*scope, F.col("src").alias("c"), F.col("dst").alias("a"))
        .distinct()
    )
    out = join_on(pairs, airports, [("a", "airport_id")], scope)
    out = join_on(out, countries, [("c", "country_id")], scope)
    keep = F.col("airport_country").isNull() | ~F.col("airport_country").eqNullSafe(F.col("country_code"))
    return out.where(keep).select(*scope, "airport_id", "airport_country", "country_id", "country_code")


# The same results in SQL over views air_vertices and air_edges, for tests; the list is flattened
# to comma-joined text, and an all-NULL group gives ''.
ELEVATIONS_BY_COUNTRY_SQL = """
SELECT a."desc" AS "Continent", c.code || '(' || c."desc" || ')' AS "Country",
       coalesce(string_agg(CAST(b.elev AS VARCHAR), ',' ORDER BY b.elev), '') AS "Airport elevations"
FROM air_edges e JOIN air_edges d ON d.dst = e.dst
JOIN air_vertices a ON a.id = e.src JOIN air_vertices c ON c.id = d.src JOIN air_vertices b ON b.id = e.dst
WHERE a.type = 'continent' AND c.type = 'country' AND b.type = 'airport'
GROUP BY 1, 2
"""

RESULT_PREVIEW_SQL = """
WITH g AS (
  SELECT a."desc" AS continent, c.code || '(' || c."desc" || ')' AS country,
         '[' || coalesce(string_agg(CAST(b.elev AS VARCHAR), ', ' ORDER BY b.elev), '') || ']' AS elevations
  FROM air_edges e JOIN air_edges d ON d.dst = e.dst
  JOIN air_vertices a ON a.id = e.src JOIN air_vertices c ON c.id = d.src JOIN air_vertices b ON b.id = e.dst
  WHERE a.type = 'continent' AND c.type = 'country' AND b.type = 'airport'
  GROUP BY 1, 2
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY continent NULLS FIRST, country NULLS FIRST) AS INT) AS rank, * FROM g
)
SELECT rank,
  CASE WHEN length(continent) > 20 THEN substr(continent, 1, 17) || '...' ELSE continent END AS "Continent",
  CASE WHEN length(country) > 20 THEN substr(country, 1, 17) || '...' ELSE country END AS "Country",
  CASE WHEN length(elevations) > 20 THEN substr(elevations, 1, 17) || '...' ELSE elevations END AS elevations
FROM r WHERE rank <= 20
"""

AIRPORTS_MISSING_PARENTS_SQL = """
WITH p AS (
  SELECT e.dst AS aid, bool_or(v.type = 'country') AS has_country, bool_or(v.type = 'continent') AS has_continent
  FROM air_edges e JOIN air_vertices v ON v.id = e.src WHERE v.type IN ('country', 'continent')
  GROUP BY e.dst
)
SELECT a.id, a.code, coalesce(p.has_country, false) AS has_country, coalesce(p.has_continent, false) AS has_continent
FROM air_vertices a LEFT JOIN p ON p.aid = a.id
WHERE a.type = 'airport' AND NOT (coalesce(p.has_country, false) AND coalesce(p.has_continent, false))
"""

COUNTRIES_ON_TWO_CONTINENTS_SQL = """
WITH b AS (
  SELECT DISTINCT c.id AS country_id, a.id AS continent_id, ap.id AS airport_id
  FROM air_edges e JOIN air_edges d ON d.dst = e.dst
  JOIN air_vertices a ON a.id = e.src JOIN air_vertices c ON c.id = d.src JOIN air_vertices ap ON ap.id = e.dst
  WHERE a.type = 'continent' AND c.type = 'country' AND ap.type = 'airport'
)
SELECT b.country_id, v.code || '(' || v."desc" || ')' AS "Country",
       COUNT(DISTINCT continent_id) AS continents, COUNT(DISTINCT airport_id) AS airports
FROM b JOIN air_vertices v ON v.id = b.country_id
GROUP BY b.country_id, v.code, v."desc" HAVING COUNT(DISTINCT continent_id) >= 2
"""

AIRPORT_COUNTRY_MISMATCH_SQL = """
SELECT DISTINCT a.id AS airport_id, a.country AS airport_country, c.id AS country_id, c.code AS country_code
FROM air_edges e JOIN air_vertices c ON c.id = e.src JOIN air_vertices a ON a.id = e.dst
WHERE c.type = 'country' AND a.type = 'airport'
  AND (a.country IS NULL OR a.country IS DISTINCT FROM c.code)
"""
