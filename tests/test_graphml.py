"""The distributed GraphML reader against a whole-file reading, on real and on made-up files."""

import collections
import datetime as dt

import duckdb
import pytest

import graphml_brute as brute
from conftest import data_dir
from helpers import bag
from propgraph import jobs
from propgraph.plans import ingest
from propgraph.sources.graphml import GraphMLScan, piece_transitions

KEYS = [("type", "node", "string"), ("code", "node", "string"), ("icao", "node", "string"),
        ("desc", "node", "string"), ("region", "node", "string"), ("runways", "node", "int"),
        ("longest", "node", "int"), ("elev", "node", "int"), ("country", "node", "string"),
        ("city", "node", "string"), ("lat", "node", "double"), ("lon", "node", "double"),
        ("author", "node", "string"), ("date", "node", "string"), ("dist", "edge", "int"),
        ("labelV", "node", "string"), ("labelE", "edge", "string")]


def key_decls(ids=None, quote="'"):
    q = quote
    out = []
    for i, (name, kind, typ) in enumerate(KEYS):
        kid = ids[i] if ids else name
        out.append(f"<key id={q}{kid}{q} for={q}{kind}{q} attr.name={q}{name}{q} attr.type={q}{typ}{q}></key>")
    return "\n".join(out)


def node(i, props, kid=None):
    data = "".join(f"<data key='{(kid or {}).get(k, k)}'>{v}</data>" for k, v in props)
    return f"<node id='{i}'>{data}</node>"


def airport_props(code, lat, lon, elev=10):
    return [("type", "airport"), ("code", code), ("icao", "K" + code), ("desc", code + " Field"),
            ("region", "XY-01"), ("runways", "2"), ("longest", "9000"), ("elev", str(elev)),
            ("country", "XY"), ("city", "Town"), ("lat", str(lat)), ("lon", str(lon))]


def edge(i, s, t, label="route", dist="5"):
    d = f"<data key='labelE'>{label}</data>" + (f"<data key='dist'>{dist}</data>" if dist is not None else "")
    return f"<edge id='{i}' source='{s}' target='{t}'>{d}</edge>"


def document(body_elements, keys=None):
    return ("<?xml version='1.0' ?>\n<graphml xmlns='http://graphml.graphdrawing.org/xmlns'>\n"
            + (keys or key_decls()) + "\n<graph id='g' edgedefault='directed'>\n"
            + "\n".join(body_elements) + "\n</graph>\n</graphml>\n")


BASE = [node(0, airport_props("SEA", 47, -122)), node(2, airport_props("B", -1, -8)),
        node(3, airport_props("C", -33, -84)), node(4, airport_props("D", -3, -72)),
        node(5, airport_props("E", -93, 4)), edge(8, 2, 0), edge(9, 3, 0), edge(10, 4, 5), edge(11, 5, 0)]



def country(i, code, inside=None):
    """A node, with a graph inside it if there are elements for one."""
    whole = node(i, [("type", "country"), ("code", code), ("desc", "x")])
    return whole if inside is None else whole.replace("</node>", f"<graph id='in{i}'>{inside}</graph></node>")


# Made-up documents for the test, each exercising one case.
DOCS = {
    1: document(BASE),
    2: document(BASE[:1] + ["<!-- <node id='77'></node> -->", node(6, [("type", "country"), ("code", "AR"),
                ("desc", "<![CDATA[Arg & <main>]]>"), ("elev", "12")])] + BASE[1:]),
    3: document(BASE).replace("</graph>\n</graphml>\n", ""),
    4: document(BASE)[:-60],
    5: document(BASE + [node(12, [("type", "airport"), ("code", "Q"), ("desc", "No position")])]),
    6: document(BASE + [edge(13, 2, 0, "route", None)]),
    7: document(BASE + ["<node id='n0'><data key='type'>country</data><data key='code'>N</data>"
                        "<data key='desc'>x</data></node>"]),
    8: document(BASE + [edge(14, 2, 404)]),
    9: document(BASE + [node(2, airport_props("B2", 1, 1))]),
    10: document(BASE + ["<node id='20'><data key='type'>country</data><data key='code'>A</data>"
                         "<data key='code'>B</data><data key='desc'>x</data></node>"]),
    11: document(BASE + [node(21, airport_props("Z", 1, 1, elev="1.5"))]),
    12: document([node(i, [(k, v) for k, v in airport_props(c, la, lo)], {k: f"d{j}" for j, (k, _, _) in enumerate(KEYS)})
                  for i, c, la, lo in [(0, "SEA", 1, 1), (1, "B", -1, -1)]] + [edge(2, 1, 0).replace("'labelE'", "'d16'").replace("'dist'", "'d14'")],
                 key_decls([f"d{j}" for j in range(len(KEYS))], '"')),
    13: document(BASE + [node(30, [("type", "heliport"), ("code", "H"), ("desc", "Pad")]), edge(15, 30, 0),
                         "<edge id='16' source='2' target='0'/>", node(31, [("type", "country"), ("code", "  Pad  "),
                         ("desc", "a&amp;b&#233;\nline")])]),
    14: document(BASE).replace("\n", "\r\n"),
    15: document(BASE + [node(40, [("type", "country"), ("code", "a<!-- x -->b"), ("desc", "x<?pi y?>z<![CDATA[<!-- kept --> <data> ]]>")]),
                         node(41, [("type", "country"), ("code", "   "), ("desc", "<![CDATA[  ]]>")]), node(42, [("type", "country"), ("code", ""), ("desc", " <!-- --> ")])]),
    16: document([]).replace("<graph id='g' edgedefault='directed'>\n\n</graph>", "<graph id='g'/>"),
    17: document([]).replace("<graph id='g' edgedefault='directed'>\n\n</graph>", ""),
    18: document(BASE + ["</graph><graph id='h > g'>", node(50, [("type", "country"), ("code", "H"), ("desc", "second graph")])]),
    19: document(BASE).replace("<graph id='g'", "<graph id=g"),
    20: document(BASE + ["<!-- two -- hyphens -->"]),
    21: document([node("01", airport_props("A", 1, 1)), node("+1", airport_props("B", 1, 1)), edge(2, 1, "001")]),
    22: document([node(1, airport_props("A", 1, 1, elev="abc")), node(2, [("type", "country"), ("code", "C"), ("desc", "x"), ("elev", "abc")])],
                 key_decls().replace("attr.name='elev' attr.type='int'", "attr.name='elev' attr.type='string'")),
    23: document(BASE + [country(60, "A", country(61, "B", country(62, "C") + edge(70, 62, 60)) + edge(71, 61, 62)), edge(72, 60, 62),
                         edge(73, 60, 61).replace("</edge>", f"<graph>{country(63, 'D')}</graph></edge>"), country(64, "E", "")]),
    24: document([country(60, "A", country(61, "B")).replace("</graph></node>", "</node></graph>")]),
    25: document([country(60, "A", country(61, "B")).replace("</graph></node>", "</graph></edge>")]),
    26: document([country(60, "A", country(61, "B") + "<!-- </graph> -->").replace("<data key='desc'>x", "<data key='desc'><![CDATA[</graph><node>]]>")]),
    27: document([country(60, "A")[:-7] + "</graph></node>", country(61, "B")]),
    28: document(["<node id='60'><graph/></node>", "<edge source='60' target='60'></node>"]),
    29: document(["<node id='60'><graph id='a'><node id='61'/><node id='62'/></graph></node>", "<edge source='60' target='61'/>"]),
    # Ends of CDATA sections where none is open, and sections that hold the start of another.
    30: document([node(60, [("type", "country"), ("code", "<![CDATA[a <![CDATA[ </node>]]>b"), ("desc", "<![CDATA[ ]]> <![CDATA[]]>")]),
                  node(61, [("type", " country"), ("code", "&#32;"), ("desc", "\u2003")])]).replace("<graph id='g'", "<graph id='g]]>g'"),
}


@pytest.fixture(scope="module")
def made_up(spark):
    rows = [(i, f"/landing/t/{i % 4}.graphml", dt.datetime(2026, 1, 1 + i), body) for i, body in DOCS.items()]
    return spark.createDataFrame(rows, "doc_id bigint, path string, arrived_at timestamp, body string")


def expected(rows):
    exp = collections.defaultdict(list)
    for d, b in rows:
        r = brute.read(d, b)
        for k in ("keys", "elements", "violations", "vertices", "edges"):
            exp[k] += r[k]
        if r["well_formed"]:
            exp["counts"].append(r["counts"])
    return exp


def actual(scan):
    return {
        "keys": scan.keys.collect(),
        "elements": [(r.doc_id, r.element, r.ref, r.source, r.target, tuple(sorted(r.props.items())))
                     for r in scan.element_maps.collect()],
        "violations": scan.violations.collect(),
        "vertices": scan.vertices.collect(),
        "edges": scan.edges.collect(),
        "counts": scan.element_counts.collect(),
    }


@pytest.mark.parametrize("piece_chars", [1 << 20, 64, 211])
def test_made_up_documents_match_whole_file_reading(spark, made_up, piece_chars):
    got = actual(GraphMLScan(made_up, piece_chars).materialize())
    exp = expected([(r.doc_id, r.body) for r in made_up.collect()])
    for k in got:
        assert bag(got[k]) == bag(exp[k]), k


def test_rules_on_made_up_documents(spark, made_up):
    v = {(r.doc_id, r.rule) for r in GraphMLScan(made_up).violations.collect()}
    assert {(3, "malformed"), (4, "malformed"), (5, "missing"), (6, "missing"), (7, "bad_id"),
            (8, "undeclared_endpoint"), (9, "repeated_id"), (10, "repeated_property"), (11, "bad_value")} <= v
    assert not any(d in (1, 2, 12, 13, 14) for d, _ in v)


def test_values_are_decoded_and_kept_exactly(spark, made_up):
    scan = GraphMLScan(made_up)
    rows = {(r.doc_id, r.id): r for r in scan.vertices.collect()}
    assert rows[(2, 6)]["desc"] == "Arg & <main>" and rows[(2, 6)]["elev"] is None
    assert rows[(13, 31)]["code"] == "  Pad  " and rows[(13, 31)]["desc"] == "a&bé\nline"
    assert (13, 30) not in rows
    labels = bag((r.doc_id, r.src, r.dst, r.label, r.dist) for r in scan.edges.where("doc_id = 13").collect())
    assert labels[(13, 2, 0, "edge", None)] == 1 and labels[(13, 30, 0, "route", 5)] == 1
    keyed = {(r.doc_id, r.code) for r in scan.vertices.where("doc_id = 12").collect()}
    assert keyed == {(12, "SEA"), (12, "B")}


def test_document_routes_stay_within_each_document(spark, made_up):
    scan = GraphMLScan(made_up).materialize()
    got = bag(ingest.doc_routes(scan).collect())
    assert got[(1, "B", "B-SEA")] == 1 and got[(1, "C", "C-SEA")] == 1 and got[(1, "D", "D-E-SEA")] == 1
    assert got[(12, "B", "B-SEA")] == 1
    assert not any(d in (3, 4, 5) for d, _, _ in got)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_real_deliveries_match_whole_file_reading(spark, folder):
    base = data_dir(folder)
    rows = duckdb.connect().execute(f"select doc_id, body from '{base}/gml_docs.parquet'").fetchall()
    scan = ingest.scan_folder(spark, base)
    got = actual(scan)
    exp = expected(rows)
    for k in got:
        assert bag(got[k]) == bag(exp[k]), k


def test_ingest_status_counts_rows(spark, made_up, scratch):
    status = {r.doc_id: r for r in ingest.ingest(GraphMLScan(made_up), scratch).collect()}
    assert status[1].status == "loaded" and status[1].vertices == 5 and status[1].edges == 4
    assert status[3].status == "rejected" and status[3].vertices is None
    written = spark.read.parquet(f"{scratch}/vertices")
    assert written.where("doc_id = 1").count() == 5
    assert spark.read.parquet(f"{scratch}/rejected").where("doc_id = 3").count() == 1


def test_empty_and_blank_bodies_are_malformed(spark):
    # Made-up deliveries: an empty file, a blank file and a bare root element.
    rows = [(1, ""), (2, "   \n"), (3, "<graphml/>"), (4, DOCS[1])]
    df = spark.createDataFrame(rows, "doc_id bigint, body string")
    v = bag(GraphMLScan(df, 64).violations.collect())
    assert v == bag([(1, "malformed", None), (2, "malformed", None), (3, "malformed", None)])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejections_carry_path_and_arrival_of_every_violation(spark, folder):
    base = data_dir(folder)
    rows = duckdb.connect().execute(f"select doc_id, path, arrived_at, body from '{base}/gml_docs.parquet'").fetchall()
    exp = []
    for d, path, arrived, body in rows:
        # Spark returns timestamps naive, in the session's UTC zone.
        arrived = arrived.astimezone(dt.timezone.utc).replace(tzinfo=None)
        exp += [(d, path, arrived, rule, ref) for _, rule, ref in brute.read(d, body)["violations"]]
    got = [tuple(r) for r in jobs.graphml_rejections(spark, base).collect()]
    assert bag(got) == bag(exp)
    assert {r[0] for r in got} == {d for d, _, _, b in rows if brute.read(d, b)["violations"]}


def test_each_state_of_a_piece_takes_one_search_for_comments(spark):
    pieces = spark.createDataFrame([(1, 0, "<!-- a --> <!-- b"), (1, 1, "c --> <![CDATA[ d"), (1, 2, "]]> e")], "doc_id int, piece int, text string")
    states = piece_transitions(pieces)
    assert states._jdf.queryExecution().analyzed().toString().count("regexp_replace(") == 3
    assert [tuple(r) for r in states.orderBy("piece").collect()] == [(1, 0, 1, None, None), (1, 1, 2, 2, 2), (1, 2, 0, 1, 0)]


def test_elements_meet_their_keys_without_a_shuffle(spark, made_up):
    plan = GraphMLScan(made_up).materialize("parsed").elements._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("explode(elements")]


def test_only_elements_that_break_a_rule_get_a_list_of_rules(spark, made_up):
    plan = GraphMLScan(made_up).materialize("elements").violations._jdf.queryExecution().optimizedPlan().toString()
    assert "array_contains(" not in plan and "explode(filter(" not in plan
