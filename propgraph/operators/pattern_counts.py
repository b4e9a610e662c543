"""Count and add up pattern matches per group without listing them.

A pattern whose edges form a tree is counted from its leaves inwards: each
branch is reduced to one row per vertex it hangs from and group, and the next
edge multiplies these counts. A hub with a million edges on either side costs
two million rows this way, where its matches would be a million million.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propgraph.operators.graph import PropertyGraph


def count_matches(
    graph: PropertyGraph,
    pattern: Sequence[tuple[str, str, str]],
    by: Mapping[str, str],
    where: Mapping[str, Column | str] | None = None,
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Per group of ``by``, how many bindings ``graph.match(pattern, where)`` has.

    ``by`` names the group columns and ``sums`` the columns to add up over all
    bindings, each as ``element.column``: ``by={"origin": "a.code"}``,
    ``sums={"miles": "e.dist"}``. Missing values add nothing to a sum, and form
    a group of their own in ``by``. Without group columns there is one row.

    Returns the scope columns, the group columns, ``matches`` and the sums.
    Patterns with a cycle, or in several parts, are refused: ``match`` lists
    the bindings of a cycle.
    """
    where, sums, scope = dict(where or {}), dict(sums or {}), list(graph.scope)
    outputs = [*scope, *by, "matches", *sums]
    if len(set(outputs)) != len(outputs):
        raise ValueError(f"output columns must be distinct: {outputs}")
    links = _links(pattern)
    sources = {out: tuple(path.split(".", 1)) for out, path in {**by, **sums}.items()}
    unknown = {element for element, _ in sources.values()} | set(where)
    unknown -= set(links) | {edge for _, edge, _ in pattern}
    if unknown:
        raise ValueError(f"not in the pattern: {sorted(unknown)}")
    totals = [f"_sum_{name}" for name in sums]

    def element(table: DataFrame, name: str, *ends: Column) -> DataFrame:
        """One pattern element on its own: each row is one match, with its values to add up."""
        if name in where:
            table = table.where(where[name])
        keys = [F.col(sources[k][1]).alias(k) for k in by if sources[k][0] == name]
        values = [F.coalesce(F.col(sources[s][1]), F.lit(0)) if sources[s][0] == name else F.lit(0) for s in sums]
        return table.select(*scope, *ends, *keys, F.lit(1).cast("bigint").alias("_n"), *(v.alias(t) for v, t in zip(values, totals)))

    def joined(left: DataFrame, right: DataFrame, at: str) -> DataFrame:
        """Every match of the left side with every match of the right side at the same vertex."""
        right = right.withColumnsRenamed({c: f"_right{c}" for c in ("_n", *totals)})
        both = left.join(right, [*scope, "_at"])
        keys = [k for k in by if k in both.columns]
        added = [(F.col(t) * F.col("_right_n") + F.col(f"_right{t}") * F.col("_n")).alias(t) for t in totals]
        return both.select(*scope, F.col(at).alias("_at"), *keys, (F.col("_n") * F.col("_right_n")).alias("_n"), *added)

    def grouped(matches: DataFrame, *at: str) -> DataFrame:
        keys = [k for k in by if k in matches.columns]
        return matches.groupBy(*scope, *at, *keys).agg(*(F.sum(c).alias(c) for c in ("_n", *totals)))

    def branch(vertex: str, above: str | None = None) -> DataFrame:
        """Matches of the part of the pattern that hangs from ``vertex``, away from the edge ``above``."""
        found = element(graph.vertices, vertex, F.col("id").alias("_at"))
        for edge, near, far, other in links[vertex]:
            if edge != above:
                steps = element(graph.edges, edge, F.col(near).alias("_near"), F.col(far).alias("_at"))
                found = joined(found, grouped(joined(steps, branch(other, edge), "_near"), "_at"), "_at")
        return found

    result = grouped(branch(_middle(links, pattern, {sources[k][0] for k in by})))
    counted = result.select(*scope, *by, F.col("_n").alias("matches"), *(F.col(t).alias(s) for t, s in zip(totals, sums)))
    return counted if scope or by else counted.fillna(0)


def _links(pattern: Sequence[tuple[str, str, str]]) -> dict[str, list[tuple[str, str, str, str]]]:
    """Per vertex name its edges, as ``(edge, column of this end, column of the other end, other vertex)``."""
    links: dict[str, list[tuple[str, str, str, str]]] = {}
    for src, edge, dst in pattern:
        links.setdefault(src, []).append((edge, "src", "dst", dst))
        links.setdefault(dst, []).append((edge, "dst", "src", src))
    edges = {edge for _, edge, _ in pattern}
    if len(edges) != len(pattern) or edges & set(links):
        raise ValueError("edge names must be distinct and differ from vertex names")
    if not pattern or len(links) != len(pattern) + 1 or len(_distances(links, pattern[0][0])) != len(links):
        raise ValueError("the pattern's edges must form one tree")
    return links


def _distances(links: Mapping[str, list], start: str) -> dict[str, int]:
    """Edges between ``start`` and every vertex name connected to it."""
    found, waiting = {start: 0}, [start]
    for name in waiting:
        for *_, other in links[name]:
            if other not in found:
                found[other] = found[name] + 1
                waiting.append(other)
    return found


def _middle(links: Mapping[str, list], pattern: Sequence[tuple[str, str, str]], grouped: set[str]) -> str:
    """The vertex name nearest to all elements with group columns, so that these travel over few edges."""
    ends = {name for src, edge, dst in pattern for name in (src, dst) if grouped & {name, edge}}
    return min(links, key=lambda name: max((_distances(links, name)[end] for end in ends), default=0))
