"""A directed property multigraph over two DataFrames, and its operators.

``PropertyGraph`` pairs a vertex table (with an ``id`` column) and an edge
table (with ``src`` and ``dst``). An optional *scope* names columns that both
tables carry, such as ``doc_id`` when many independent graphs share one pair
of tables: every join then includes the scope, so graphs never mix.

All operators are lazy DataFrame transformations: subgraphs are filters and
semi-joins, and pattern matching is a tree of equi-joins that Catalyst plans
and AQE re-plans at runtime (broadcasting sides that turn out small, splitting
skewed join partitions).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class PropertyGraph:
    """Immutable vertex and edge tables, optionally scoped by shared key columns."""

    def __init__(self, vertices: DataFrame, edges: DataFrame, scope: Sequence[str] = ()):
        missing = [c for c in ("id",) if c not in vertices.columns]
        missing += [c for c in ("src", "dst") if c not in edges.columns]
        missing += [c for c in scope if c not in vertices.columns or c not in edges.columns]
        if missing:
            raise ValueError(f"graph tables lack required columns: {missing}")
        self.vertices = vertices
        self.edges = edges
        self.scope = tuple(scope)

    # ----------------------------------------------------------------- subgraphs
    def filter_edges(self, condition: Column | str) -> PropertyGraph:
        """Edge subgraph: keep the edges that satisfy ``condition`` and every vertex."""
        return PropertyGraph(self.vertices, self.edges.where(condition), self.scope)

    def filter_vertices(self, condition: Column | str) -> PropertyGraph:
        """Induced subgraph: keep matching vertices and the edges whose two endpoints survive."""
        kept = self.vertices.where(condition)
        ids = kept.select(*self.scope, "id")
        edges = _semi(self.edges, ids, "src", self.scope)
        edges = _semi(edges, ids, "dst", self.scope)
        return PropertyGraph(kept, edges.select(*self.edges.columns), self.scope)

    # ------------------------------------------------------------------ matching
    def match(
        self,
        pattern: Sequence[tuple[str, str, str]],
        where: Mapping[str, Column | str] | None = None,
    ) -> DataFrame:
        """Bind every walk that fits ``pattern``.

        ``pattern`` lists directed edges as ``(source, edge, target)`` names,
        like the motif ``(a)-[e]->(b); (b)-[d]->(c)``. A name used twice is the
        same vertex. ``where`` maps a name to a predicate over that element's
        own columns; it is applied before any join, so it reaches the scan.

        The result has one struct column per name (plus the scope columns) and
        one row per binding. Names may bind the same vertex or edge, so this
        matches walks, and parallel edges give separate rows.

        Joins follow the pattern order: the first edge starts from its target
        when the target has a predicate (for example a destination code), so
        write patterns from their most selective end.
        """
        where = dict(where or {})
        scope = list(self.scope)
        vertex_names = {n for s, _, d in pattern for n in (s, d)}
        edge_names = [e for _, e, _ in pattern]
        if len(set(edge_names)) != len(edge_names) or vertex_names & set(edge_names):
            raise ValueError("edge names must be distinct and differ from vertex names")

        def vertex(name: str) -> DataFrame:
            v = self.vertices
            if name in where:
                v = v.where(where[name])
            return v.select(*scope, F.struct(*[c for c in self.vertices.columns]).alias(name))

        def edge(name: str) -> DataFrame:
            e = self.edges
            if name in where:
                e = e.where(where[name])
            return e.select(*scope, F.struct(*[c for c in self.edges.columns]).alias(name))

        bound: set[str] = set()
        out: DataFrame | None = None
        for src, name, dst in pattern:
            e = edge(name)
            if out is None:
                if dst in where:
                    out = _join(vertex(dst), e, [(F.col(f"{name}.dst"), F.col(f"{dst}.id"))], scope)
                    bound.add(dst)
                else:
                    out = e
            else:
                keys = []
                if src in bound:
                    keys.append((F.col(f"{name}.src"), F.col(f"{src}.id")))
                if dst in bound:
                    keys.append((F.col(f"{name}.dst"), F.col(f"{dst}.id")))
                if not keys:
                    raise ValueError("each pattern edge after the first must touch a bound vertex")
                out = _join(out, e, keys, scope)
            for end, field in ((src, "src"), (dst, "dst")):
                if end in bound:
                    if end == src and end == dst and field == "dst":
                        out = out.where(F.col(f"{name}.src") == F.col(f"{name}.dst"))
                    continue
                # Hashing the vertices spares sorting the edges, of which a hub may have a large share.
                out = _join(out, vertex(end).hint("shuffle_hash"), [(F.col(f"{name}.{field}"), F.col(f"{end}.id"))], scope)
                bound.add(end)
        return out

    # ---------------------------------------------------------------------- SQL
    def create_views(self, vertices_view: str = "vertices", edges_view: str = "edges") -> None:
        """Register the two tables as temporary views for ``spark.sql``."""
        self.vertices.createOrReplaceTempView(vertices_view)
        self.edges.createOrReplaceTempView(edges_view)


def _semi(edges: DataFrame, ids: DataFrame, end: str, scope: Sequence[str]) -> DataFrame:
    """Keep edges whose ``end`` column names a surviving vertex id."""
    ids = ids.withColumnRenamed("id", "__id")
    for s in scope:
        ids = ids.withColumnRenamed(s, f"__r_{s}")
    cond = edges[end] == ids["__id"]
    for s in scope:
        cond = cond & (edges[s] == ids[f"__r_{s}"])
    return edges.join(ids, cond, "left_semi")


def _join(left: DataFrame, right: DataFrame, keys, scope: Sequence[str]) -> DataFrame:
    """Inner equi-join on struct-field keys plus the shared scope columns."""
    if scope:
        renamed = right
        for s in scope:
            renamed = renamed.withColumnRenamed(s, f"__r_{s}")
        cond = None
        for lk, rk in keys:
            c = lk == rk
            cond = c if cond is None else cond & c
        for s in scope:
            cond = cond & (left[s] == renamed[f"__r_{s}"])
        joined = left.join(renamed, cond, "inner")
        return joined.drop(*[f"__r_{s}" for s in scope])
    cond = None
    for lk, rk in keys:
        c = lk == rk
        cond = c if cond is None else cond & c
    return left.join(right, cond, "inner")


def join_on(
    left: DataFrame,
    right: DataFrame,
    pairs: Sequence[tuple[str, str]],
    scope: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Equi-join on ``(left column, right column)`` pairs plus the shared scope columns.

    The right side's scope columns are renamed first, so tables derived from
    one source join without ambiguity, and only the left side's copies remain.
    """
    r = right
    for s in scope:
        r = r.withColumnRenamed(s, f"__r_{s}")
    cond = None
    for lk, rk in pairs:
        c = left[lk] == r[rk]
        cond = c if cond is None else cond & c
    for s in scope:
        c = left[s] == r[f"__r_{s}"]
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how not in ("left_semi", "left_anti", "semi", "anti") and scope:
        out = out.drop(*[f"__r_{s}" for s in scope])
    return out
