"""Physical plans of the main queries, and a GraphML round trip of the staged graph."""

import datetime as dt
from xml.sax.saxutils import escape, quoteattr

import pytest

from conftest import data_dir
from propgraph import jobs
from propgraph.plans import ingest
from propgraph.plans.routes import routes_to


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["routes_up_to_one_stop", "elevations_by_country", "match_two_hop",
                                  "route_walks_k_stops", "dangling_edges"])
def test_plans_push_filters_and_stay_in_the_jvm(spark, name):
    p = plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "EvalPython" not in p and "ArrowEvalPython" not in p
    if name != "dangling_edges":
        pushed = [line for line in p.splitlines() if "PushedFilters" in line]
        assert any("EqualTo(" in line.split("PushedFilters")[1] for line in pushed)


def test_route_scan_reads_only_needed_columns(spark):
    p = plan(jobs.routes_direct(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<id:bigint,type:string,code:string>" in p
    assert "ReadSchema: struct<src:bigint,dst:bigint,label:string>" in p


KEYS = [("type", "node", "string"), ("code", "node", "string"), ("icao", "node", "string"),
        ("desc", "node", "string"), ("region", "node", "string"), ("runways", "node", "int"),
        ("longest", "node", "int"), ("elev", "node", "int"), ("country", "node", "string"),
        ("city", "node", "string"), ("lat", "node", "double"), ("lon", "node", "double"),
        ("dist", "edge", "int"), ("labelE", "edge", "string")]


def render(vertices, extra_ids, edges):
    """The rows as one GraphML file, keys named d0, d1, ... in a shuffled order."""
    ids = {name: f"d{(i * 5) % len(KEYS)}" for i, (name, _, _) in enumerate(KEYS)}
    out = ["<?xml version='1.0' encoding='UTF-8'?>", "<graphml xmlns='http://graphml.graphdrawing.org/xmlns'>"]
    for name, kind, typ in reversed(KEYS):
        out.append(f"<key id='{ids[name]}' for='{kind}' attr.name='{name}' attr.type='{typ}'/>")
    out.append("<graph id='g' edgedefault='directed'><!-- vertices -->")
    for v in vertices:
        data = "".join(
            f"<data key='{ids[k]}'>{escape(str(v[k]))}</data>" for k, _, _ in KEYS[:12] if v[k] is not None
        )
        out.append(f"<node id={quoteattr(str(v['id']))}>{data}</node>")
    for i in extra_ids:
        out.append(f"<node id='{i}'><data key='{ids['type']}'>unknown</data><data key='{ids['code']}'>X</data>"
                   f"<data key='{ids['desc']}'>missing vertex</data></node>")
    for n, e in enumerate(edges):
        dist = f"<data key='{ids['dist']}'>{e['dist']}</data>" if e["dist"] is not None else ""
        out.append(f"<edge id='e{n}' source='{e['src']}' target='{e['dst']}'>"
                   f"<data key='{ids['labelE']}'>{escape(e['label'])}</data>{dist}</edge>")
    out.append("</graph></graphml>")
    return "\n".join(out)
