"""Random documents cut at random piece sizes read exactly like whole files."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

import graphml_brute as brute
from helpers import bag
from propgraph.sources.graphml import GraphMLScan
from test_graphml import airport_props, document, edge, node

# Made-up markup fragments that look like element boundaries but sit inside comments or CDATA.
COMMENTS = ["<!-- </node> -->", "<!-- <node id='9'></node> -->", "<!-- <![CDATA[ </edge> -->",
            "<!-- a > b -->", "<!---->"]
CDATA = ["<![CDATA[</node>]]>", "<![CDATA[<!-- x]]>", "<![CDATA[-->]]>", "<![CDATA[a </edge> b]]>", "plain"]

element = st.one_of(
    st.tuples(st.just("node"), st.integers(0, 6), st.sampled_from(CDATA), st.sampled_from(["airport", "country"])),
    st.tuples(st.just("edge"), st.integers(0, 6), st.integers(0, 6), st.just(None)),
    st.tuples(st.just("comment"), st.sampled_from(COMMENTS), st.just(None), st.just(None)),
)


def render(items):
    out = []
    for n, (kind, a, b, c) in enumerate(items):
        if kind == "node":
            props = airport_props(f"C{a}", -1, -1) if c == "airport" else [("type", "country"), ("code", "K"), ("desc", "x")]
            props = [(k, b if k == "desc" else v) for k, v in props]
            out.append(node(a, props))
        elif kind == "edge":
            out.append(edge(100 + n, a, b))
        else:
            out.append(a)
    return document(out)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(element, min_size=1, max_size=12), min_size=1, max_size=3), st.integers(16, 300))
def test_random_documents_any_piece_size(spark, docs, piece_chars):
    rows = [(i, f"/p/{i}", dt.datetime(2026, 1, 1), render(items)) for i, items in enumerate(docs)]
    df = spark.createDataFrame(rows, "doc_id bigint, path string, arrived_at timestamp, body string")
    scan = GraphMLScan(df, piece_chars).materialize()
    exp_v, exp_viol = [], []
    for i, _, _, body in rows:
        r = brute.read(i, body)
        exp_v += r["elements"]
        exp_viol += r["violations"]
    got_el = [(r.doc_id, r.element, r.ref, r.source, r.target, tuple(sorted(r.props.items())))
              for r in scan.element_maps.collect()]
    assert bag(got_el) == bag(exp_v)
    assert bag(scan.violations.collect()) == bag(exp_viol)
