"""Verdicts on web addresses: rules against a plain version, templates on planted sites."""

import random
import re

from pyspark.sql import functions as F

from propgraph.llm.url_templates import judge_urls

BLOCK, ALLOW = ("net/", "example.com/de/"), ("example.net/en/", "org/fr/")


def plain_parts(url):
    if url is None or "://" not in url:
        return "", "", None
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in (*BLOCK, *ALLOW) if (f".{host}").endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    return host, path, max(fits, key=len, default=None)


def made_up_urls():
    draw = random.Random(4)
    hosts = ["example.net", "a.Example.NET", "badexample.net", "x.example.com", "example.com", "y.org", "org", "net", "İ.org", "user@h.net:80"]
    paths = ["", "/", "/en", "/en/", "/en/1.html", "/de/x?q=/fr/", "/fr/a#b", "//fr/", "?a=://b", "/a/b/c/d/e/f", "/fr/\nx"]
    urls = [draw.choice(["http", "", "ftp", "a:b"]) + "://" + draw.choice(hosts) + draw.choice(paths) for _ in range(300)]
    return [*urls, None, "", "no address", "://", "x:/y", "http://h.net/" + "long/" * 5000]


def test_rules_equal_a_plain_version(spark):
    rows = [(i, u, "clash", "clash") for i, u in enumerate(made_up_urls())] + [(None, "http://y.org/fr/1", "clash", "clash")] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, salt string")
    found = judge_urls(pages, F.lit(None).cast("boolean"), BLOCK, ALLOW).collect()
    assert len(found) == len(rows)
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted((tuple(r)[:4] for r in found), key=key) == sorted(((i, *plain_parts(u)) for i, u, *_ in rows), key=key)
    assert all(r["verdict"] == ("block" if r["rule"] in BLOCK else "allow") for r in found)


def test_only_templates_with_bad_pages_are_rejected(spark):
    """Two made-up sites: one with a bad branch beside good ones, one that is good throughout."""
    draw = random.Random(1)
    rows = []
    for i in range(3000):
        site, branch = draw.choice(["forum.test", "news.test"]), draw.choice(["topic", "user", "promo"])
        bad = site == "forum.test" and branch == "promo"
        label = (not bad) if draw.random() < 0.3 else None
        rows.append((i, f"https://{site}/{branch}/{draw.choice(['item', 'post'])}-{i}/view", label, bad))
    pages = spark.createDataFrame(rows, "page_id long, url string, good boolean, bad boolean")
    found = {r["id"]: r for r in judge_urls(pages, F.col("good")).collect()}
    assert all(found[i]["verdict"] == ("block" if bad else "allow") for i, _, _, bad in rows)
    templates = {(r["host"], r["template"]) for r in found.values()}
    assert ("forum.test", "/promo/*/*") in templates
    # Branches that are alike share a wildcard.
    assert {t for host, t in templates if host == "news.test"} == {"/*/*/*"}


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), F.lit(True)).collect() == []
