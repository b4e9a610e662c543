"""Quality rules for texts: plain counts, then a likelihood ratio of hashed n-grams.

Two multinomial models over hashed one- and two-token sequences are estimated:
one from the trusted documents, one from the whole corpus. A text's score is the
mean logarithm of their ratio over its n-grams, so that long and short texts
compare. One threshold, placed between the scores of labelled good and bad
documents, decides every text alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propgraph.llm.text_arrays import Words, byte_class, mix, runs, sequence_hash

_U = np.uint64
#: Hashed n-gram buckets of both models.
BUCKETS = 1 << 14
#: Labelled documents that the models and the threshold are fitted on, at most.
LABELLED_DOCUMENTS = 50_000
#: Losing a trusted document counts as much as keeping this many bad ones.
TRUSTED_WEIGHT = 20

_LETTERS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_MARKS = byte_class((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set from each bound to the next."""
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs twice or more, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return twice, later


def text_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of each text."""
    words = Words(texts)
    n, data = len(texts), words.data
    leads = ((data & 0xC0) != 0x80) & (data != 32) & ((data < 9) | (data > 13))

    line_end = np.flatnonzero(data == 10)
    line_start = np.concatenate(([0], line_end[:-1] + 1))
    filled = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    line_start, line_end = line_start[filled], line_end[filled]
    text = np.searchsorted(words.text_start, line_start, "right") - 1
    _, later = _repeated(words.span_hash(line_start, line_end) ^ mix(text.astype(_U)))

    text_of_word = np.repeat(np.arange(n), np.diff(words.bounds))
    window = words.shingles(3)
    inside = np.flatnonzero(text_of_word[: len(window)] == text_of_word[2:]) if len(window) else np.zeros(0, np.int64)
    twice, _ = _repeated(window[inside] ^ mix(text_of_word[inside].astype(_U)))
    covered = np.zeros(len(words.hash), bool)
    for j in range(3):
        covered[inside[twice] + j] = True
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": _per_text(leads, words.text_start),
        "n_symbols": _per_text(_SYMBOLS[data], words.text_start),
        "n_dup_lines": np.bincount(text[later], minlength=n),
        "n_repeat_words": _per_text(covered, words.bounds),
    }


def ngram_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket and the text number of every n-gram.

    Tokens are runs of letters and digits, and runs of punctuation marks; their
    n-grams are single tokens and neighbouring pairs.
    """
    letters, marks = Words(texts, _LETTERS), Words(texts, _MARKS)
    start = np.concatenate((letters.start, marks.start))
    order = np.argsort(start, kind="stable")
    token = np.concatenate((letters.hash, marks.hash))[order]
    text = np.searchsorted(letters.text_start, start[order], "right") - 1
    pair = sequence_hash([token[:-1], token[1:]])[text[:-1] == text[1:]] if len(token) else token
    pair_text = text[1:][text[:-1] == text[1:]]
    return (np.concatenate((token, pair)) % _U(BUCKETS)).astype(np.int64), np.concatenate((text, pair_text))


@dataclass(frozen=True)
class QualityModel:
    """The log ratio of each bucket and the lowest score to keep."""

    log_ratio: np.ndarray
    threshold: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The mean log ratio of each text's n-grams; 0 without any."""
        bucket, text = ngram_buckets(texts)
        total = np.bincount(text, self.log_ratio[bucket], len(texts))
        return total / np.maximum(np.bincount(text, minlength=len(texts)), 1)


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit both multinomials and the threshold.

    The corpus model counts every document. The trusted one counts labelled
    documents of quality 1 that are not toxic, at most ``LABELLED_DOCUMENTS`` of
    all labelled ones, taken in the order of a hash of their ids. Without any
    trusted document, every score is 0 and every text is kept.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy(F.col("doc_id").alias("labelled_id"))
        .agg((F.min("quality") * F.min(F.when(F.coalesce("toxic", F.lit(0)) == 0, 1).otherwise(0)) == 1).alias("trusted"), F.max("quality").alias("good"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(LABELLED_DOCUMENTS)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = texts.join(F.broadcast(chosen), F.col("id") == F.col("labelled_id"), "left").select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            trusted = batch.column("trusted").to_numpy(zero_copy_only=False)
            for first, run in runs(batch.column("text")):
                bucket, text = ngram_buckets(run)
                seen[0] += np.bincount(bucket, minlength=BUCKETS)
                seen[1] += np.bincount(bucket[trusted[first + text]], minlength=BUCKETS)
        used = np.flatnonzero(seen[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[0][used]), pa.array(seen[1][used])], ["bucket", "corpus", "trusted"])

    counted = marked.mapInArrow(count, "bucket long, corpus long, trusted long").groupBy("bucket").agg(F.sum("corpus"), F.sum("trusted")).collect()
    seen = np.zeros((2, BUCKETS))
    for bucket, corpus, trusted in counted:
        seen[:, bucket] = corpus, trusted
    if not seen[1].any():
        return QualityModel(np.zeros(BUCKETS), 0.0)
    share = (seen + 1) / (seen.sum(axis=1, keepdims=True) + BUCKETS)
    model = QualityModel(np.log(share[1]) - np.log(share[0]), 0.0)

    labelled = texts.join(F.broadcast(chosen), F.col("id") == F.col("labelled_id")).where("trusted or good = 0")
    judged = labelled.select("trusted", quality_columns("text", model).alias("found")).select("trusted", "found.score", "found.base_failed").collect()
    scored = [row for row in judged if not row["base_failed"]]
    return QualityModel(model.log_ratio, _threshold(np.array([r[1] for r in scored if r[0]]), np.array([r[1] for r in scored if not r[0]])))


def _threshold(good: np.ndarray, bad: np.ndarray) -> float:
    """The middle of the gap between neighbouring scores where the weighted errors are fewest."""
    score = np.concatenate((good, bad))
    if not len(good) or not len(bad):
        return float(score.min()) - 1.0 if len(score) else 0.0
    order = np.argsort(score, kind="stable")
    cost = np.concatenate((np.full(len(good), TRUSTED_WEIGHT), np.full(len(bad), -1)))[order]
    best = int(np.argmin(np.concatenate(([0], np.cumsum(cost)))))  # so many scores lie below
    ranked = np.concatenate(([score.min() - 1.0], score[order], [score.max() + 1.0]))
    return float((ranked[best] + ranked[best + 1]) / 2)


def quality_columns(text: Column | str, model: QualityModel) -> Column:
    """A struct of the counts of a text, its score and the two verdicts.

    ``base_failed`` holds for texts of under 50 words, or where over half of the
    words stand in repeated three-word windows; ``kept`` is false for these and
    for scores below the threshold. A null text counts as empty.
    """

    @F.arrow_udf("struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,base_failed:boolean,kept:boolean,score:double>")
    def judge(column: pa.Array) -> pa.Array:
        parts = []
        for _, run in runs(column):
            found = text_counts(run)
            found["base_failed"] = (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
            score = model.scores(run)
            found["kept"] = ~found["base_failed"] & (score >= model.threshold)
            found["score"] = score
            parts.append(pa.StructArray.from_arrays([pa.array(v) for v in found.values()], list(found)))
        return pa.concat_arrays(parts)

    return judge(text)


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, counts, score and verdicts (see ``quality_columns``)."""
    model = fit_quality_model(docs, labels, id_col, text_col)
    return docs.select(F.col(id_col), quality_columns(F.col(text_col), model).alias("found")).select(F.col(id_col), "found.*")
