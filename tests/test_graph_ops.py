"""Graph operators and the two questions on small graphs built in the tests."""

import collections
import itertools

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import bag
from propgraph.operators.graph import PropertyGraph
from propgraph.plans import elevations, routes, structure
from propgraph.schemas import EDGE_SCHEMA, VERTEX_SCHEMA
from propgraph.sinks import text


def airport(i, code, lat, lon, elev=100, country="US"):
    return (i, "airport", code, "K" + code, code + " Airport", "US-WA", 2, 9000, elev, country, "City " + code,
            float(lat), float(lon), None, None)


def place(i, kind, code, desc):
    return (i, kind, code) + (None,) + (desc,) + (None,) * 10


def graph(spark, vertices, edges):
    v = spark.createDataFrame(vertices, VERTEX_SCHEMA)
    e = spark.createDataFrame([(s, d, lab, dist) for s, d, lab, dist in edges], EDGE_SCHEMA)
    return PropertyGraph(v, e)


ROUTE_AIRPORTS = [
    airport(0, "SEA", 47, -122), airport(1, "A", 33, -84), airport(2, "B", -1, -8), airport(3, "C", -33, -84),
    airport(4, "D", -3, -72), airport(5, "E", -93, 4), airport(6, "F", 0, -84), airport(7, "G", 40, -104),
    airport(8, "I", -23, -14),
]
ROUTES = [(1, 3), (2, 0), (3, 0), (4, 5), (5, 0), (6, 5), (7, 0), (8, 1)]


def route_graph(spark, extra=(), vertices=()):
    edges = [(s, d, "route", 811) for s, d in ROUTES] + list(extra)
    return graph(spark, ROUTE_AIRPORTS + list(vertices), edges)


def test_route_fixture(spark):
    got = bag(routes.routes_to(route_graph(spark)).collect())
    assert got == bag([("B", "B-SEA"), ("C", "C-SEA"), ("D", "D-E-SEA")])


def test_parallel_routes_repeat_rows(spark):
    got = bag(routes.routes_to(route_graph(spark, [(2, 0, "route", 5)])).collect())
    assert got[("B", "B-SEA")] == 2


def test_added_stop_gives_both_walks(spark):
    got = bag(routes.routes_to(route_graph(spark, [(2, 3, "route", 5)])).collect())
    assert got[("B", "B-SEA")] == 1 and got[("B", "B-C-SEA")] == 1


def test_self_loops_are_walks(spark):
    got = bag(routes.routes_to(route_graph(spark, [(2, 2, "route", 1), (0, 0, "route", 1)])).collect())
    assert got[("B", "B-B-SEA")] == 1
    assert got[("B", "B-SEA-SEA")] == 1 and got[("C", "C-SEA-SEA")] == 1


def test_every_airport_coded_sea_is_a_destination(spark):
    g = route_graph(spark, [(2, 20, "route", 1)], [airport(20, "SEA", 10, 10)])
    assert bag(routes.routes_direct(g).collect())[("B", "B-SEA")] == 2


def test_routes_through_countries_and_other_labels_do_not_count(spark):
    g = route_graph(spark, [(2, 30, "route", 1), (30, 0, "route", 1), (4, 0, "codeshare", None), (4, 0, "Route", 1)],
                    [place(30, "country", "XX", "Nowhere")])
    got = bag(routes.routes_to(g).collect())
    assert got == bag([("B", "B-SEA"), ("C", "C-SEA"), ("D", "D-E-SEA")])


def test_null_code_gives_null_route(spark):
    v = ROUTE_AIRPORTS + [airport(21, "Q", -5, -5)]
    v[-1] = v[-1][:2] + (None,) + v[-1][3:]
    g = graph(spark, v, [(s, d, "route", 1) for s, d in ROUTES] + [(21, 0, "route", 1)])
    assert bag(routes.routes_direct(g).collect())[(None, None)] == 1


CONTINENTS = [place(0, "continent", "EU", "Europe"), place(1, "continent", "SA", "South America"),
              place(2, "continent", "AS", "Asia")]
COUNTRIES = [place(i, "country", c, d) for i, c, d in [
    (4, "CN", "China"), (5, "JP", "Japan"), (6, "IN", "India"), (7, "AR", "Argentina"), (8, "BR", "Brazil"),
    (9, "CL", "Chile"), (10, "ES", "Spain"), (11, "IT", "Italy"), (12, "DE", "Germany")]]
PARENTS = [(13, "PEK", 116, 4, 2), (14, "PVG", 13, 4, 2), (15, "CAN", 50, 4, 2), (16, "ITM", 50, 5, 2),
           (17, "EZE", 67, 7, 1), (18, "AEP", 18, 7, 1), (19, "BSB", 3497, 8, 1)]


def containment_graph(spark, extra=(), vertices=()):
    airports = [airport(i, c, 10, 10, elev) for i, c, elev, _, _ in PARENTS]
    edges = [(c, i, "contains", None) for i, _, _, c, _ in PARENTS] + [(k, i, "contains", None) for i, _, _, _, k in PARENTS]
    return graph(spark, CONTINENTS + COUNTRIES + airports + list(vertices), edges + list(extra))


def elevation_rows(g):
    return [(r[0], r[1], list(r[2])) for r in elevations.elevations_by_country(g).collect()]


def test_containment_fixture(spark):
    assert elevation_rows(containment_graph(spark)) == [
        ("Asia", "CN(China)", ["13", "50", "116"]),
        ("Asia", "JP(Japan)", ["50"]),
        ("South America", "AR(Argentina)", ["18", "67"]),
        ("South America", "BR(Brazil)", ["3497"]),
    ]


def test_country_on_two_continents_gives_two_rows(spark):
    g = containment_graph(spark, [(0, 13, "contains", None)])
    rows = elevation_rows(g)
    assert ("Europe", "CN(China)", ["116"]) in rows and ("Asia", "CN(China)", ["13", "50", "116"]) in rows
    two = structure_rows(elevations.countries_on_two_continents(g))
    assert two == [(4, "CN(China)", 2, 3)]


def structure_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_doubled_edges_repeat_elevations_and_other_labels_count(spark):
    g = containment_graph(spark, [(5, 16, "serves", None)])
    assert ("Asia", "JP(Japan)", ["50", "50"]) in elevation_rows(g)


def test_airport_lacking_a_parent_is_left_out_and_reported(spark):
    airports = [airport(40, "ZZZ", 1, 1, 7)]
    g = containment_graph(spark, [(4, 40, "contains", None)], airports)
    assert all("7" not in r[2] for r in elevation_rows(g))
    missing = structure_rows(elevations.airports_missing_parents(g))
    assert missing == [(40, "ZZZ", True, False)]


def test_unknown_kind_and_dangling_edges(spark):
    g = route_graph(spark, [(2, 99, "route", 1), (50, 0, "route", 1)], [place(50, "heliport", "H", "Pad")])
    dangling = structure_rows(structure.dangling_edges(g))
    assert dangling == [(2, 99, "route", 1, "dst")]
    kept = structure.edges_within_kind(g, "airport").collect()
    assert all(r.src != 50 and r.dst != 99 for r in kept)


# ----------------------------------------------------------- brute force
def nested_loop_two_hop(vertices, edges, code):
    ids = {v[0]: v for v in vertices}
    out = collections.Counter()
    for (a, c, l1, _), (c2, b, l2, _) in itertools.product(edges, edges):
        if c == c2 and a in ids and c in ids and b in ids and ids[b][2] == code:
            out[(a, c, b, l1, l2)] += 1
    return out


def nested_loop_converging(vertices, edges):
    ids = {v[0]: v for v in vertices}
    out = collections.Counter()
    for (a, b, l1, _), (c, b2, l2, _) in itertools.product(edges, edges):
        if b == b2 and a in ids and b in ids and c in ids and ids[a][1] == "continent":
            out[(a, b, c, l1, l2)] += 1
    return out


small_edges = st.lists(
    st.tuples(st.integers(0, 6), st.integers(0, 6), st.sampled_from(["route", "contains"]), st.just(None)),
    max_size=14,
)


@settings(max_examples=12, deadline=None)
@given(small_edges)
def test_match_equals_nested_loops(spark, edges):
    vertices = [airport(0, "SEA", 1, 1), airport(1, "B", -1, -1), place(2, "continent", "C1", "One"),
                place(3, "country", "K1", "Land"), airport(4, "SEA", 2, 2), airport(5, "X", -3, -3)]
    g = graph(spark, vertices, edges)
    assert bag(structure.two_hop_into(g, "SEA").collect()) == nested_loop_two_hop(vertices, edges, "SEA")
    assert bag(structure.converging_from(g, "continent").collect()) == nested_loop_converging(vertices, edges)


def brute_walks(vertices, edges, max_stops, code="SEA"):
    ap = {v[0]: v for v in vertices if v[1] == "airport"}
    r = [(s, d) for s, d, lab, _ in edges if lab == "route" and s in ap and d in ap]
    out = collections.Counter()
    paths = [[e] for e in r]
    for stops in range(max_stops + 1):
        for p in paths:
            a = ap[p[0][0]]
            if ap[p[-1][1]][2] == code and a[11] is not None and a[11] < 0 and a[12] < 0:
                out[(a[0], a[2], stops)] += 1
        paths = [p + [e] for p in paths for e in r if e[0] == p[-1][1]]
    return out


def brute_fewest(vertices, edges, code="SEA"):
    ap = {v[0]: v for v in vertices if v[1] == "airport"}
    r = [(s, d) for s, d, lab, _ in edges if lab == "route" and s in ap and d in ap]
    best = {}
    frontier = {s for s, d in r if ap[d][2] == code}
    level = 0
    while frontier:
        for v in frontier:
            best[v] = level
        level += 1
        frontier = {s for s, d in r if d in frontier} - set(best)
    return {(v, ap[v][2], k) for v, k in best.items()}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5), st.just("route"), st.just(1)), max_size=10))
def test_walk_counts_and_fewest_stops_equal_brute_force(spark, edges):
    vertices = [airport(0, "SEA", 1, 1), airport(1, "B", -1, -1), airport(2, "C", -2, -5),
                airport(3, "D", 4, -1), airport(4, "SEA", -1, -1), place(5, "country", "K", "Land")]
    g = graph(spark, vertices, edges)
    got = collections.Counter({(r.origin_id, r.origin_code, r.stops): r.walks
                               for r in routes.route_walks_k_stops(g, 3).collect()})
    assert got == brute_walks(vertices, edges, 3)
    assert {tuple(r) for r in routes.fewest_stops(g).collect()} == brute_fewest(vertices, edges)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 4), st.sampled_from(["route", "x"]), st.just(None)),
                max_size=12))
def test_cycles_and_self_loops_in_patterns(spark, edges):
    vertices = [airport(i, f"C{i}", 1, 1) for i in range(5)]
    g = graph(spark, vertices, edges)
    tri = g.match([("a", "e", "b"), ("b", "f", "c"), ("c", "h", "a")], where={"e": "label = 'route'"})
    got = bag(tri.select("a.id", "b.id", "c.id", "e.label", "f.label", "h.label").collect())
    exp = collections.Counter()
    for (a, b, l1, _), (b2, c, l2, _), (c2, a2, l3, _) in itertools.product(edges, edges, edges):
        if b == b2 and c == c2 and a == a2 and l1 == "route":
            exp[(a, b, c, l1, l2, l3)] += 1
    assert got == exp
    loops = bag(g.match([("a", "e", "a")]).select("a.id", "e.label").collect())
    assert loops == collections.Counter((s, lab) for s, d, lab, _ in edges if s == d)


def plan_without_broadcasts(spark, capsys, rows):
    """The plan of ``rows()`` as for vertices too many to be broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows().explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return capsys.readouterr().out


def test_one_stop_routes_of_a_hub_are_not_sorted_to_find_airports(spark, capsys):
    plan = plan_without_broadcasts(spark, capsys, lambda: routes.routes_one_stop(route_graph(spark)))
    assert plan.count("ShuffledHashJoin") == 2  # the stopovers and the origins


def test_routes_up_to_one_stop_of_a_hub_are_not_sorted_to_find_airports(spark, capsys):
    plan = plan_without_broadcasts(spark, capsys, lambda: routes.routes_to(route_graph(spark)))
    assert plan.count("ShuffledHashJoin") == 3  # origins of direct routes, stopovers, and their origins


def test_saved_route_lines_of_a_hub_are_not_sorted_to_find_airports(spark, capsys):
    plan = plan_without_broadcasts(spark, capsys, lambda: text.route_lines(routes.routes_to(route_graph(spark))))
    assert plan.count("ShuffledHashJoin") == 3


def test_one_hop_pattern_sorts_no_edges(spark, capsys):
    plan = plan_without_broadcasts(spark, capsys, lambda: structure.one_hop(route_graph(spark)))
    assert plan.count("ShuffledHashJoin") == 2 and "Sort" not in plan


def test_counting_edge_kinds_by_sql_sorts_no_edges(spark, capsys):
    plan = plan_without_broadcasts(spark, capsys, lambda: structure.edge_kinds_via_views(spark, route_graph(spark)))
    assert plan.count("ShuffledHashJoin") == 2 and "Sort" not in plan
