"""Resampling towards a target against a count of every n-gram."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from corpus_rows import SCHEMA, no_documents, odd_rows

from propgraph.llm.resampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    grams = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(g.encode()) % 10_000 for g in grams]


def plain_resample(rows, target, percent=5):
    found = [(i, *features(t)) for i, t in rows]
    corpus = Counter(b for *_, f in found for b in f)
    wanted = Counter(b for t in target for b in features(t)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in range(10_000)]
    scored = []
    for i, n, f in found:
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        scored.append((i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    eligible = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0]))
    rank = {id(r): k for k, r in enumerate(eligible[: percent * len(eligible) // 100], 1)}
    return [(*r, rank.get(id(r))) for r in scored]


def lines_and_words():
    """Made-up texts that share lines, with words that meet across line ends."""
    draw = random.Random(5)
    pool = ["Home", "a menu line", "", "  ", "é ü", "all rights reserved 2020", "a,b;C"]
    word = lambda: draw.choice(["one", "two", "Three", "vier", "日本", "x1"])
    return ["\n".join(draw.choice(pool) if draw.random() < 0.6 else " ".join(word() for _ in range(9)) for _ in range(draw.randrange(0, 9))) for _ in range(300)]


def test_draw_equals_a_plain_version(spark):
    rows = odd_rows() + [(100 + i, t, None, None, "clash", "clash", "clash") for i, t in enumerate(lines_and_words())]
    target = ["one two three vier one two", "all rights reserved", None, "", "Über x1\nx1 x1"]
    drawn = resample(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int"), percent=20)
    key = lambda r: tuple((x is not None, x) for x in r)
    expected = plain_resample([(r[0], r[1]) for r in rows], target, percent=20)
    assert sorted((tuple(r) for r in drawn.collect()), key=key) == sorted(expected, key=key)


def test_documents_like_the_target_are_drawn(spark):
    like = [(i, " ".join(random.Random(i).choices(["galaxy", "orbit", "comet", "moon"], k=60))) for i in range(20)]
    other = [(i, " ".join(random.Random(i).choices(["ledger", "invoice", "audit", "tax"], k=60))) for i in range(20, 400)]
    target = spark.createDataFrame([("the moon and a comet in orbit around the galaxy",)], "text string")
    drawn = resample(spark.createDataFrame(like + other, "doc_id long, text string"), target).where("rank is not null").collect()
    assert {r["id"] for r in drawn} == set(range(20))


def test_empty_tables(spark):
    empty = no_documents(spark)
    assert resample(empty, empty).collect() == []
    one = spark.createDataFrame(odd_rows(), SCHEMA)
    assert resample(one, empty).count() == len(odd_rows())
