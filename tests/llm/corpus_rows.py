"""Small corpora for the tests of the corpus operators; all texts are made up here."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, id string, row string, key string"


def words(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    """Random made-up words."""
    draw = random.Random(seed)
    return ["".join(draw.choice("abdeinorst") for _ in range(draw.randrange(2, 8))) + str(draw.randrange(vocabulary) % 7) for _ in range(n)]


def odd_rows() -> list[tuple]:
    """Null, empty and blank texts, one very long text, copies, near copies, a null id and repeated rows."""
    base = words(1, 300)
    near = base[:150] + ["changed"] + base[151:]
    texts = [
        (1, " ".join(base)), (2, " ".join(base)), (3, " ".join(near)), (4, None), (5, ""), (6, " \n\t "), (7, "Two words"), (8, "two WORDS"),
        (9, " ".join(words(2, 30_000))), (10, " ".join(words(3, 80) + base[50:130] + words(4, 80))), (11, " ".join(words(5, 200))), (11, " ".join(words(5, 200))),
        (None, " ".join(words(6, 60))), (12, "a" * 3000), (13, "é 　ß  x\n\nÀ 日本語 12 it's"), (14, " ".join(words(7, 60)) + " released under the MIT License."),
    ]
    return [(i, t, "en" if t else None, None, "clash", "clash", "clash") for i, t in texts]


def odd_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(odd_rows(), SCHEMA)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
