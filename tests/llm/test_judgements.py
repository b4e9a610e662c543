"""Languages, quality, licences, shards and vector search on small tables."""

import os
import random
from collections import Counter

import numpy as np
from corpus_rows import no_documents, odd_documents, odd_rows, words

from pyspark.sql import functions as F

from propgraph.llm.hash_shards import assign_shards
from propgraph.llm.language_id import identify_languages
from propgraph.llm.licenses import TEMPLATES, find_licenses
from propgraph.llm.quality import judge_quality, text_counts
from propgraph.llm import topk
from propgraph.llm.topk import highest_products

LABELS = "doc_id long, quality int, toxic int"


def table(spark, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet"))


def test_held_out_languages(spark):
    docs = table(spark, "documents")
    rows = identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 20
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.95


def test_languages_of_odd_documents(spark):
    rows = {r["doc_id"]: r for r in identify_languages(odd_documents(spark)).collect()}
    assert [rows[i]["lang_pred"] for i in (4, 5, 6, 7)] == ["und", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    assert identify_languages(no_documents(spark)).count() == 0


def plain_counts(text):
    own = [w for line in text.split("\n") for w in line.replace("\t", " ").split(" ") if w]
    windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" \t")]
    return [len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)]


def test_text_counts():
    draw = random.Random(4)
    texts = ["", "a b c a b c", "a\na\n\na \n"] + ["".join(draw.choice("ab é#|\n\t ") for _ in range(draw.randrange(90))) for _ in range(300)]
    found = text_counts([t.encode() for t in texts])
    assert np.array(list(found.values())).T.tolist() == [plain_counts(t) for t in texts]


def test_quality_keeps_good_documents(spark):
    docs, labels = table(spark, "documents"), table(spark, "labels")
    rows = judge_quality(docs, labels).join(labels, "doc_id").where("not base_failed").collect()
    assert all(r["kept"] == (r["quality"] == 1) for r in rows)
    assert {r["kept"] for r in rows} == {True, False}


def test_quality_of_odd_documents(spark):
    none = spark.createDataFrame([], LABELS)
    rows = {r["doc_id"]: r for r in judge_quality(odd_documents(spark), none).collect()}
    assert rows[1]["kept"] and rows[9]["kept"] and not rows[4]["kept"] and rows[4]["base_failed"]
    labels = spark.createDataFrame([(1, 1, None), (1, 1, 0), (None, 1, 0), (7, None, None), (9, 0, 0)], LABELS)
    assert judge_quality(odd_documents(spark), labels).count() == len(odd_rows())
    assert judge_quality(no_documents(spark), labels).count() == 0


def test_licenses(spark):
    gpl = "This work is licensed under the GNU General Public License, version 3."
    texts = [
        (1, "x Released under the MIT License. y under the mit license"), (2, f"{' '.join(words(1, 90))} {gpl}"), (3, "under the mit\nlicense"),
        (4, "Apache License, Version 2.0; CC BY-NC 4.0"), (5, "the general license of the public work"), (6, "under the mit"), (7, "license under the"),
    ]
    rows = {r["doc_id"]: r for r in find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [rows[i]["labels"] for i in range(1, 8)] == ["mit", "gpl-3", "mit", "apache-2,cc-by-nc", "", "", ""]
    assert [rows[i]["base_labels"] for i in (1, 2, 4)] == ["mit", "", "apache-2,cc-by-nc"]
    assert (rows[1]["n_base"], rows[1]["first_word"], rows[1]["last_word"], rows[1]["n_words"]) == (2, 2, 7, 11)
    assert rows[2]["first_word"] is None and rows[2]["score"] == 1.0
    assert find_licenses(odd_documents(spark)).where("labels = 'mit'").count() == 1
    assert find_licenses(no_documents(spark)).count() == 0


def test_several_licenses_in_a_long_text(spark):
    # Made up for the test: every notice among long prose that holds the words of all of them.
    prose = sorted({w for t in TEMPLATES for w in t.text.split()}) + words(9, 3000)
    random.Random(9).shuffle(prose)
    notices = {t.label: t.text for t in TEMPLATES}
    texts = [" ".join(prose[:1500] + [notice] + prose[1500:]) for notice in notices.values()]
    texts += [" ".join(prose[:900] + [notices["mit"]] + prose[900:1800] + [notices["gpl-3"]] + prose[1800:] + [notices["cc-by"]]), " ".join(prose)]
    # The key phrases in their places, without the words between them.
    bsd = notices["bsd"].split()
    texts.append(" ".join(prose + bsd[:8] + words(10, 9) + bsd[17:] + prose))
    rows = {r["doc_id"]: r["labels"] for r in find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [rows[i] for i in range(len(texts))] == [*notices, "cc-by,gpl-3,mit", "", "bsd"]


def test_shards_fit_their_limit(spark):
    docs = odd_documents(spark).unionByName(spark.range(500).select(F.lit(77).cast("long").alias("doc_id"), F.repeat(F.lit("x"), F.lit(50)).alias("text")), allowMissingColumns=True)
    rows = assign_shards(docs, 2000).collect()
    assert len(rows) == len(odd_rows()) + 500
    size, count = Counter(), Counter(r["shard"] for r in rows)
    for r in rows:
        size[r["shard"]] += r["n_bytes"]
        assert len(r["shard"]) == r["depth"]
    assert all(total <= 2000 or count[shard] == 1 for shard, total in size.items())
    names = sorted(shard for shard in size if len(shard) < 62)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))
    assert {r["shard"] for r in assign_shards(odd_documents(spark), 1 << 30).collect()} == {""}
    assert assign_shards(no_documents(spark), 10).count() == 0


def test_highest_products(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, draw.integers(-3, 4, 8).astype(float).tolist(), "clash") for i in range(300)]
    odd = [(300, None, None), (301, [1.0, None], None), (302, [float("nan")] * 8, None), (303, [float("inf")] * 8, None), (20, vectors[20][1], None), (None, [1.0] * 8, None)]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, id string")
    found = highest_products(frame, F.col("vec_id") % 20 == 0, k=7).collect()
    sound = vectors + [odd[4]]
    matrix = np.floor(np.array([v for _, v, _ in sound]) * 64).astype(int)
    expected = []
    for q, (name, _, _) in enumerate(sound):
        if name % 20 == 0:
            ranked = sorted((-int(matrix[q] @ matrix[i]), sound[i][0]) for i in range(len(sound)) if i != q)[:7]
            expected += [(name, r + 1, i, -score) for r, (score, i) in enumerate(ranked)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert highest_products(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_highest_products_of_very_unequal_vectors(spark, monkeypatch):
    """Several blocks, and queries a thousand times longer than most vectors."""
    monkeypatch.setattr(topk, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 10)
    draw = np.random.default_rng(7)
    vectors = draw.normal(size=(600, 24)) * 1000.0 ** draw.integers(0, 3, (600, 1))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = highest_products(frame, F.col("vec_id") % 20 == 0).collect()
    whole = np.floor(64 * vectors).astype(np.int64)
    expected = []
    for q in range(0, 600, 20):
        best = sorted((-int(whole[q] @ whole[v]), v) for v in range(600) if v != q)[:20]
        expected += [(q, rank, v, -score) for rank, (score, v) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in found) == expected
