"""Near-copy classes and repeated passages against direct comparisons."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from corpus_rows import no_documents, odd_documents, odd_rows, words

from propgraph.llm.components import connected_components
from propgraph.llm.shingle_join import segment_keys, shingle_classes, size_bands, without_near_copies


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def shingle_set(text, size):
    own = split(text)
    return {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if len(own) >= size else {tuple(own)} - {()}


def classes_of(rows, size, percent):
    sets = {i: shingle_set(t, size) for i, t in rows}
    root = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if sets[a] and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_classes_equal_all_pairs(spark, size, percent):
    draw, rows = random.Random(3), []
    for family in range(12):
        base = words(family, draw.choice([3, 9, 12, 20, 60, 250]))
        for _ in range(12):
            own = list(base)
            for _ in range(draw.randrange(6)):
                own[draw.randrange(len(own))] = draw.choice(["x", "y", base[0]])
            rows.append((len(rows), " ".join(own[: len(own) - draw.randrange(3)])))
    found = shingle_classes(spark.createDataFrame(rows, "doc_id long, text string"), shingle=size, percent=percent).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == classes_of(rows, size, percent)


def test_linked_sets_share_a_segment():
    draw = np.random.default_rng(1)
    for percent in (80, 90):
        for n in (10, 19, 47, 300, 2000):
            base = np.unique(draw.integers(0, 1 << 63, n, dtype=np.uint64))
            other = np.unique(np.concatenate((base[: -(-percent * n // 100)], draw.integers(0, 1 << 63, 0, dtype=np.uint64))))
            shared = [
                np.intersect1d(segment_keys(base, b, percent), segment_keys(other, b, percent)).size
                for b in size_bands(percent)
                if b.difference and b.low <= len(base) < b.high and len(other) >= b.visitors
            ]
            assert shared and max(shared) > 0


def test_odd_documents_have_classes(spark):
    rows = shingle_classes(odd_documents(spark)).collect()
    assert len(rows) == len(odd_rows())
    by_id = {r["id"]: r for r in rows}
    assert [by_id[i]["component_id"] for i in (1, 2, 3, 4, 5, 6, 7, 8, 11)] == [1, 1, 1, 4, 5, 6, 7, 7, 11]
    assert by_id[4]["n_shingles"] == 0 and by_id[None]["component_id"] is None
    assert shingle_classes(no_documents(spark)).count() == 0


def test_one_of_each_class_stays(spark):
    docs = odd_documents(spark)
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 9, 10, 11, 11, 12, 13, 14]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (None, 3), (60, 50)], "a long, b long")
    assert dict(connected_components(links).collect()) == {**dict.fromkeys(range(41), 0), 50: 50, 60: 50}
