"""A plain-Python reading of GraphML documents, one whole file at a time.

Tests compare the distributed reader with it. It parses each file with the
standard library's XML parser and applies the loader's rules directly.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

AIRPORT = ("icao", "region", "runways", "longest", "elev", "country", "city", "lat", "lon")
KINDS = ("airport", "country", "continent")
INT = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TAIL = re.compile(r"</graphml\s*>(\s|<!--(?:(?!-->).)*-->|<\?.*?\?>)*\Z", re.S)


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _is_long(s):
    return s is not None and INT.fullmatch(s) is not None and -(2**63) <= int(s) < 2**63


def _is_int(s):
    return s is not None and INT.fullmatch(s) is not None and -(2**31) <= int(s) < 2**31


def read(doc_id: int, body: str) -> dict:
    """Keys, elements, violations and typed rows of one document."""
    out = {"keys": [], "elements": [], "violations": [], "vertices": [], "edges": [], "well_formed": False}
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        root = None
    graphs = [] if root is None else [g for g in root if _local(g.tag) == "graph"]
    if root is None or _local(root.tag) != "graphml" or not TAIL.search(body):
        out["violations"].append((doc_id, "malformed", None))
        return out
    out["well_formed"] = True
    keys = {}
    for k in root:
        if _local(k.tag) == "key":
            kid = k.get("id")
            out["keys"].append((doc_id, kid, k.get("for"), k.get("attr.name"), k.get("attr.type")))
            if kid is not None and kid not in keys:
                keys[kid] = (k.get("attr.name"), k.get("attr.type"))
    nodes, edges = [], []
    found = [e for g in graphs for e in g]
    for el in found:  # grows by the elements of graphs inside nodes and edges
        kind = _local(el.tag)
        if kind not in ("node", "edge"):
            continue
        found += [e for g in el if _local(g.tag) == "graph" for e in g]
        props = []
        for d in el:
            if _local(d.tag) != "data" or d.get("key") is None:
                continue
            name, typ = keys.get(d.get("key"), (d.get("key"), "string"))
            props.append((name if name is not None else d.get("key"), typ or "string", "".join(d.itertext())))
        pmap = {}
        for n, _, v in props:
            pmap[n] = v
        rec = (kind, el.get("id"), el.get("source"), el.get("target"), props, pmap)
        (nodes if kind == "node" else edges).append(rec)
        out["elements"].append((doc_id, kind, el.get("id"), el.get("source"), el.get("target"), tuple(sorted(pmap.items()))))
    viol = out["violations"]
    seen = {}

    def number(ref):
        return int(ref) if _is_long(ref) else ref

    for kind, ref, src, dst, props, pmap in nodes + edges:
        names = [n for n, _, _ in props]
        if kind == "node":
            bad_id = not _is_long(ref)
            missing = any(k not in pmap for k in ("type", "code", "desc")) or (
                pmap.get("type") == "airport" and any(k not in pmap for k in AIRPORT)
            )
        else:
            bad_id = not _is_long(src) or not _is_long(dst)
            missing = pmap.get("labelE") == "route" and "dist" not in pmap
        bad_value = any(
            (t == "int" and not _is_int(v)) or (t == "long" and not _is_long(v))
            or (t in ("double", "float") and DECIMAL.fullmatch(v) is None)
            or (pmap.get("type") == "airport" and kind == "node" and (
                (n in ("runways", "longest", "elev") and not _is_int(v)) or (n in ("lat", "lon") and DECIMAL.fullmatch(v) is None)))
            or (pmap.get("labelE") == "route" and kind == "edge" and n == "dist" and not _is_int(v))
            for n, t, v in props
        )
        for rule, hit in (("bad_id", bad_id), ("missing", missing), ("bad_value", bad_value),
                          ("repeated_property", len(names) != len(set(names)))):
            if hit:
                viol.append((doc_id, rule, ref))
        if kind == "node" and ref is not None:
            seen.setdefault(number(ref), []).append(ref)
    for refs in seen.values():
        viol += [(doc_id, "repeated_id", ref) for ref in sorted(refs)[1:]]
    for kind, ref, src, dst, props, pmap in edges:
        if number(src) not in seen or number(dst) not in seen:
            viol.append((doc_id, "undeclared_endpoint", ref))
    out["counts"] = (doc_id, len(nodes), len(edges), len(body.encode("utf-8")))
    if viol:
        return out

    def num(v, kind):
        if v is None:
            return None
        try:
            return int(v) if kind == "int" else float(v)
        except ValueError:
            return None

    for kind, ref, src, dst, props, p in nodes:
        t = p.get("type")
        if t not in KINDS:
            continue
        a = t == "airport"
        g = (lambda k: p.get(k) if a else None)
        out["vertices"].append((
            doc_id, int(ref), t, p.get("code"), g("icao"), p.get("desc"), g("region"),
            num(g("runways"), "int"), num(g("longest"), "int"), num(g("elev"), "int"),
            g("country"), g("city"), num(g("lat"), "double"), num(g("lon"), "double"), None, None,
        ))
    for kind, ref, src, dst, props, p in edges:
        label = p.get("labelE", "edge")
        out["edges"].append((doc_id, int(src), int(dst), label, num(p.get("dist"), "int") if label == "route" else None))
    return out
