"""Fewest miles, airport scores and the merged graph against plain Python."""

import collections
import random

import numpy as np
import pytest

import graphml_brute
from conftest import data_dir
from helpers import bag
from propgraph import jobs
from propgraph.sources.staged import read_staged_graph
from test_graph_ops import airport, graph, place


def random_graph(spark, seed):
    """Airports with ties, repeated codes, parallel routes, self-loops, free routes and routes that are not flown."""
    rng = random.Random(seed)
    codes = ["SEA", "SEA", None, "A", "B", "sea", "C", "D", "E", "F", "G"]
    vertices = [airport(i, code or "", 1, 1)[:2] + (code,) + airport(i, "X", 1, 1)[3:] for i, code in enumerate(codes)] + [place(50, "country", "US", "x")]
    edges = [(rng.choice([*range(11), 50, 77]), rng.choice([*range(11), 50, 77]), rng.choice(["route"] * 5 + ["serves"]), rng.choice([0, 0, 1, 2, 2, 5, 9, -1, None])) for _ in range(35)]
    return graph(spark, vertices, edges)


def staged(spark, name):
    return read_staged_graph(spark, data_dir(name))


def rows(g):
    airports = {v.id: v.code for v in g.vertices.where("type = 'airport'").collect()}
    return airports, [(e.src, e.dst, e.dist) for e in g.edges.where("label = 'route'").collect() if e.src in airports and e.dst in airports]


def best_walks(airports, routes):
    best = {}
    while True:
        new = {}
        for src, dst, dist in routes:
            if dist is None or dist < 0:
                continue
            if airports[dst] == "SEA":
                rest = (0, 0)
            elif dst in best:
                rest = best[dst][:2]
            else:
                continue
            new[src] = min(new.get(src, (1 << 60,)), (dist + rest[0], 1 + rest[1], dst))
        if new == best:
            return bag((i, airports[i], miles, n - 1, after) for i, (miles, n, after) in best.items())
        best = new


def scores(airports, routes):
    number = {i: k for k, i in enumerate(airports)}
    out = collections.Counter(r[0] for r in routes)
    found = np.full(len(airports), 1 / max(1, len(airports)))
    for _ in range(200):
        new = np.full(len(airports), 0.15 / len(airports) + 0.85 * sum(found[number[i]] for i in airports if not out[i]) / len(airports))
        for src, dst, _ in routes:
            new[number[dst]] += 0.85 * found[number[src]] / out[src]
        found = new
    return {i: found[k] for i, k in number.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_merged_graph(spark, scratch, name):
    docs = {d.doc_id: d for d in spark.read.parquet(f"{data_dir(name)}/gml_docs.parquet").collect()}
    read = {i: graphml_brute.read(i, d.body) for i, d in docs.items()}
    current = {}
    for i, d in sorted(docs.items(), key=lambda x: (x[1].arrived_at, x[0])):
        if read[i]["well_formed"] and not read[i]["violations"]:
            current[d.path] = i
    chosen, edges = {}, set()
    for i in current.values():
        nodes = {v[1]: v for v in read[i]["vertices"]}
        for v in nodes.values():
            rank = (docs[i].arrived_at, i, -v[1])
            if v[2:4] not in chosen or chosen[v[2:4]][0] < rank:
                chosen[v[2:4]] = (rank, v)
        edges |= {(nodes[e[1]][2:4], nodes[e[2]][2:4], *e[3:]) for e in read[i]["edges"] if e[1] in nodes and e[2] in nodes}
    leaving, entering = collections.Counter(e[0] for e in edges), collections.Counter(e[1] for e in edges)
    expected = bag((*key, v[0], *v[4:14], leaving[key], entering[key]) for key, (_, v) in chosen.items())
    assert bag(jobs.merged_graph(spark, data_dir(name), scratch).collect()) == expected
    assert spark.read.parquet(f"{scratch}/edges").count() == len(edges)
    assert spark.read.parquet(f"{scratch}/vertices").select("id").distinct().count() == len(chosen)
