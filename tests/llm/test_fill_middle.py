"""Fill-in-the-middle examples against a text-by-text version, and their way back."""

import hashlib
import random
import re

from corpus_rows import SCHEMA, no_documents, odd_rows

from propgraph.llm.fill_middle import fill_in_middle, restored_text

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def example(doc_id, text, seed=42, percent=50, suffix_first=80):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = UNITS.findall(text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts_with_marks():
    """Made-up texts of words, blanks, other alphabets and broken marks."""
    draw = random.Random(3)
    parts = ["ab", "é", "日本", " ", "\n", "\t ", "<P", "S>", "<", ">", "<M>", "x y", "\u00a0", "\x1c"]
    return ["".join(draw.choice(parts) for _ in range(draw.randrange(0, 12))) for _ in range(600)]


def test_examples_equal_a_plain_version(spark):
    long_text = "".join(f"word{i} " for i in range(400_000))  # over two blocks
    rows = odd_rows() + [(100 + i, t, None, None, "clash", "clash", "clash") for i, t in enumerate([*texts_with_marks(), long_text])]
    for percent, suffix_first in ((50, 80), (100, 50)):
        made = fill_in_middle(spark.createDataFrame(rows, SCHEMA), percent=percent, suffix_first_percent=suffix_first)
        found = made.withColumn("back", restored_text("output", "form")).collect()
        assert len(found) == len(rows)
        key = lambda r: tuple((x is not None, x) for x in r)
        expected = [(r[0], *example(r[0], r[1], 42, percent, suffix_first), r[1] or "") for r in rows]
        assert sorted((tuple(r) for r in found), key=key) == sorted(expected, key=key)


def test_no_documents_give_no_examples(spark):
    made = fill_in_middle(no_documents(spark))
    assert made.withColumn("back", restored_text("output", "form")).collect() == []
