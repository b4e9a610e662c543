"""Result rows saved as plain text lines, one folder per result.

Lines use the bracketed row format: ``[B,B-SEA]`` for a route and
``[Asia,JP(Japan),[13, 50, 116]]`` for an elevation row. Nothing is quoted
or escaped, NULL prints as ``null``, and repeated rows give repeated lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propgraph.functions.text import elevations_text, row_line, text_field


def route_lines(routes: DataFrame) -> DataFrame:
    """Saved lines of the route result: ``[Airport,Route]``; other columns (the scope) are kept."""
    keep = [c for c in routes.columns if c not in ("Airport", "Route")]
    return routes.select(*keep, row_line(text_field("Airport"), text_field("Route")).alias("line"))


def elevation_lines(elevations: DataFrame) -> DataFrame:
    """Saved lines of the elevation result: ``[Continent,Country,[e1, e2]]``."""
    keep = [c for c in elevations.columns if c not in ("Continent", "Country", "Airport elevations")]
    line = row_line(text_field("Continent"), text_field("Country"), elevations_text("Airport elevations"))
    return elevations.select(*keep, line.alias("line"))


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write the ``line`` column as text files into ``folder``, which must not exist yet."""
    lines.select(F.col("line")).write.mode("errorifexists").text(folder)


# Both results as saved lines in SQL over views air_vertices and air_edges, for tests.
RESULT_TEXT_LINES_SQL = """
WITH b1 AS (
  SELECT a.code AS airport, a.code || '-' || b.code AS route
  FROM air_edges e JOIN air_vertices a ON a.id = e.src JOIN air_vertices b ON b.id = e.dst
  WHERE e.label = 'route' AND a.type = 'airport' AND b.type = 'airport'
    AND a.lat < 0 AND a.lon < 0 AND b.code = 'SEA'
  UNION ALL
  SELECT a.code, a.code || '-' || c.code || '-' || b.code
  FROM air_edges e JOIN air_edges d ON d.src = e.dst
  JOIN air_vertices a ON a.id = e.src JOIN air_vertices c ON c.id = e.dst JOIN air_vertices b ON b.id = d.dst
  WHERE e.label = 'route' AND d.label = 'route'
    AND a.type = 'airport' AND c.type = 'airport' AND b.type = 'airport'
    AND a.lat < 0 AND a.lon < 0 AND b.code = 'SEA'
), b2 AS (
  SELECT a."desc" AS continent, c.code || '(' || c."desc" || ')' AS country,
         '[' || coalesce(string_agg(CAST(b.elev AS VARCHAR), ', ' ORDER BY b.elev), '') || ']' AS elevations
  FROM air_edges e JOIN air_edges d ON d.dst = e.dst
  JOIN air_vertices a ON a.id = e.src JOIN air_vertices c ON c.id = d.src JOIN air_vertices b ON b.id = e.dst
  WHERE a.type = 'continent' AND c.type = 'country' AND b.type = 'airport'
  GROUP BY 1, 2
)
SELECT 'b1' AS result, '[' || coalesce(airport, 'null') || ',' || coalesce(route, 'null') || ']' AS line FROM b1
UNION ALL
SELECT 'b2', '[' || coalesce(continent, 'null') || ',' || coalesce(country, 'null') || ',' || elevations || ']' FROM b2
"""
