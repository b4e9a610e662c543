"""Grouped pattern counts against nested loops, and country connections against SQL."""

import collections
import itertools
import random

import pytest

from conftest import data_dir
from helpers import bag, duck
from propgraph import jobs
from propgraph.operators.graph import PropertyGraph
from propgraph.operators.pattern_counts import count_matches
from propgraph.plans import countries
from test_graph_ops import airport, graph, place

CHAIN = [("a", "e", "b"), ("b", "f", "c")]
CONVERGING = [("a", "e", "b"), ("c", "f", "b")]
BRANCHED = [("a", "e", "b"), ("b", "f", "c"), ("d", "g", "b")]

CASES = [
    (CHAIN, {"start": "a.code"}, {"c": "code = 'X'"}, {"miles": "e.dist", "onward": "f.dist"}),
    (CONVERGING, {"left": "a.code", "right": "c.code"}, {"e": "label = 'route'"}, {"miles": "f.dist"}),
    (BRANCHED, {"label": "g.label", "end": "c.id"}, {}, {"height": "d.elev"}),
    (BRANCHED, {}, {"b": "code = 'X'"}, {"miles": "g.dist"}),
]


def random_tables(seed):
    """Repeated codes, missing distances, parallel edges, self-loops and edges to vertices that do not exist."""
    rng = random.Random(seed)
    vertices = [airport(i, rng.choice("XYZ"), 1, 1, elev=rng.choice([None, 5, 70])) for i in range(6)]
    edges = [(rng.randrange(7), rng.randrange(7), rng.choice(["route", "serves"]), rng.choice([None, 1, 20, 300])) for _ in range(14)]
    return vertices, edges


def looped(vertices, edges, pattern, by, where, sums):
    """Try every edge for every edge name."""
    nodes = {v[0]: {"id": v[0], "code": v[2], "elev": v[8]} for v in vertices}
    lines = [dict(zip(("src", "dst", "label", "dist"), e)) for e in edges]
    found = collections.defaultdict(lambda: [0] * (1 + len(sums)))
    for chosen in itertools.product(lines, repeat=len(pattern)):
        bound = {}
        for (src, name, dst), line in zip(pattern, chosen):
            bound[name] = line
            if any(line[end] not in nodes or bound.setdefault(vertex, nodes[line[end]])["id"] != line[end] for vertex, end in ((src, "src"), (dst, "dst"))):
                break
        else:
            if all(bound[name][rule.split(" = ")[0]] == rule.split("'")[1] for name, rule in where.items()):
                value = lambda path: bound[path.split(".")[0]][path.split(".")[1]]
                row = found[tuple(value(p) for p in by.values())]
                for i, n in enumerate([1, *(value(p) or 0 for p in sums.values())]):
                    row[i] += n
    return bag((*key, *row) for key, row in found.items())


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("case", CASES)
def test_counts_equal_nested_loops(spark, seed, case):
    vertices, edges = random_tables(seed)
    pattern, by, where, sums = case
    found = count_matches(graph(spark, vertices, edges), pattern, by, where, sums)
    assert found.columns == [*by, "matches", *sums]
    assert bag(found.collect()) == looped(vertices, edges, pattern, by, where, sums)


def test_graphs_of_a_scope_never_mix(spark):
    vertices = spark.createDataFrame([(g, i) for g in (1, 2) for i in (1, 2)], "doc_id bigint, id bigint")
    edges = spark.createDataFrame([(1, 1, 2), (2, 1, 2), (2, 1, 2)], "doc_id bigint, src bigint, dst bigint")
    found = count_matches(PropertyGraph(vertices, edges, ["doc_id"]), CONVERGING, {})
    assert bag(found.collect()) == bag([(1, 1), (2, 4)])


def test_no_match_and_refused_patterns(spark):
    g = graph(spark, [place(1, "country", "US", "x")], [])
    assert count_matches(g, CHAIN, {"start": "a.code"}).collect() == []
    assert bag(count_matches(g, CHAIN, {}).collect()) == bag([(0,)])
    refused = [[("a", "e", "a")], [*CHAIN, ("c", "g", "a")], [("a", "e", "b"), ("c", "f", "d")], [("a", "e", "b"), ("b", "e", "c")], []]
    for pattern in refused:
        with pytest.raises(ValueError):
            count_matches(g, pattern, {})
    for by in ({"x": "z.id"}, {"matches": "a.id"}):
        with pytest.raises(ValueError):
            count_matches(g, CHAIN, by)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_country_connections_match_their_sql(spark, folder):
    base = data_dir(folder)
    found = bag(jobs.country_connections(spark, base).collect())
    assert found and found == duck(base, countries.COUNTRY_CONNECTIONS_SQL)


def test_airports_of_two_countries_and_none(spark):
    vertices = [place(1, "country", "US", "x"), place(2, "country", "FR", "y")] + [airport(i, "A", 1, 1) for i in (10, 11, 12)]
    edges = [(1, 10, "contains", None), (1, 10, "serves", None), (2, 10, "contains", None), (2, 11, "contains", None)]
    edges += [(10, 12, "route", 1), (12, 11, "route", 1), (12, 11, "route", 2), (11, 11, "route", 0)]
    found = countries.country_connections(graph(spark, vertices, edges))
    assert bag(found.collect()) == bag([(1, "US", 2, "FR", 0, 2, 1), (2, "FR", 2, "FR", 1, 3, 2)])


def test_connections_are_added_up_without_a_group_per_stopover(spark):
    g = graph(spark, [place(1, "country", "US", "x"), airport(10, "A", 1, 1)], [(1, 10, "contains", None), (10, 10, "route", 1)])
    plan = countries.country_connections(g)._jdf.queryExecution().optimizedPlan().toString()
    groups = [line.split("Aggregate [")[1].split("]")[0] for line in plan.splitlines() if "Aggregate [" in line]
    assert groups and not any("from_id" in keys and "to_id" in keys and "stopover_id" in keys for keys in groups)
