"""Language identification by words, with a backoff to character n-grams.

A known word counts with the logarithm of its frequency in each language. A word
that was not learned counts with the mean over its known character n-grams, of
the longest length of which it has any. The language with the highest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propgraph.llm.text_arrays import Words, byte_class, runs
from propgraph.session import cut_lineage

_U = np.uint64
#: Labelled documents to learn from, at most in expectation.
TRAINING_DOCUMENTS = 20_000
#: Words, and n-grams of each length, that the model keeps: the most frequent ones.
VOCABULARY = 50_000
LONGEST_GRAM = 4
UNDETERMINED = "und"

_LETTERS = byte_class((0x61, 0x7A), (0x80, 0xFF))


def _grams(words: Words, chosen: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` characters in the chosen words, and which of these words each is from."""
    first = np.flatnonzero((words.data & 0xC0) != 0x80)
    a, b = np.searchsorted(first, words.start[chosen]), np.searchsorted(first, words.end[chosen])
    count = np.maximum(b - a - size + 1, 0)
    word = np.repeat(np.arange(len(chosen)), count)
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + a[word]
    return words.span_hash(first[at], first[at + size]), word


@dataclass(frozen=True)
class LanguageModel:
    """For words (0) and n-grams (by length): sorted hashes and their log frequencies by language."""

    languages: list[str]
    known: list[np.ndarray]
    log_frequency: list[np.ndarray]

    def _look_up(self, level: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        table = self.known[level]
        if not len(table):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
        return at, table[at] == hashes

    def word_scores(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Scores by language of each distinct word, and the distinct word of each word."""
        _, sample, which = np.unique(words.hash, return_index=True, return_inverse=True)
        scores = np.zeros((len(sample), len(self.languages)))
        at, found = self._look_up(0, words.hash[sample])
        scores[found] = self.log_frequency[0][at[found]]
        rest = np.flatnonzero(~found)
        for size in range(LONGEST_GRAM, 0, -1):
            if not len(rest):
                break
            hashes, word = _grams(words, sample[rest], size)
            at, found = self._look_up(size, hashes)
            at, word = at[found], word[found]
            count = np.bincount(word, minlength=len(rest))
            for k in range(len(self.languages)):
                scores[rest, k] = np.bincount(word, self.log_frequency[size][at, k], len(rest)) / np.maximum(count, 1)
            rest = rest[count == 0]
        return scores, which

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """The language and its posterior probability for texts in lower case."""
        words = Words(texts, _LETTERS)
        scores, which = self.word_scores(words)
        text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        total = np.stack([np.bincount(text, scores[which, k], len(texts)) for k in range(len(self.languages))], axis=1) if self.languages else np.zeros((len(texts), 1))
        best = total.argmax(axis=1)
        chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        ascii_letters = np.diff(np.concatenate(([0], np.cumsum((words.data >= 97) & (words.data <= 122))))[words.text_start]) > 0
        names, chances = [], np.zeros(len(texts))
        for i, letters in enumerate(ascii_letters):
            if self.languages and (letters or any(c.isalpha() for c in texts[i].decode("utf-8", "replace"))):
                names.append(self.languages[best[i]])
                chances[i] = chance[i]
            else:
                names.append(UNDETERMINED)
        return names, chances


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn word and n-gram frequencies from labelled texts.

    Rows without a label are left out. Of more than ``documents`` rows, a share
    chosen by a hash of the text is used, so that repeated runs learn the same.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    share = documents / max(1, labelled.count())
    if share < 1:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                own = pc.utf8_lower(batch.column("text").filter(pc.equal(batch.column("lang"), lang)))
                for _, run in runs(own):
                    words = Words(run, _LETTERS)
                    _, sample, often = np.unique(words.hash, return_index=True, return_counts=True)
                    for size in range(LONGEST_GRAM + 1):
                        hashes, word = _grams(words, sample, size) if size else (words.hash[sample], np.arange(len(sample)))
                        values, where = np.unique(hashes, return_inverse=True)
                        sums = np.bincount(where, often[word], len(values)).astype(np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang] * len(values), pa.string()), pa.array(np.full(len(values), size, np.int32)), pa.array(values.view(np.int64)), pa.array(sums)],
                            ["lang", "size", "hash", "n"],
                        )

    counts = labelled.mapInArrow(count, "lang string, size int, hash long, n long").groupBy("size", "hash", "lang").agg(F.sum("n").alias("n"))
    by_hash = counts.groupBy("size", "hash").agg(F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"))
    by_hash = cut_lineage(by_hash.where("n > 1"))
    kept = [by_hash.where(F.col("size") == size).orderBy(F.desc("n"), "hash").limit(VOCABULARY).collect() for size in range(LONGEST_GRAM + 1)]
    languages = sorted({lang for rows in kept for row in rows for lang in row["by_lang"]})
    known, logs = [], []
    for rows in kept:
        rows = sorted(rows, key=lambda r: r["hash"] % (1 << 64))
        seen = np.array([[r["by_lang"].get(lang, 0) for lang in languages] for r in rows], float).reshape(len(rows), len(languages))
        known.append(np.array([r["hash"] for r in rows], np.int64).view(_U))
        logs.append(np.log((seen + 0.5) / (seen.sum(axis=0) + 0.5 * max(1, len(rows)))))
    return LanguageModel(languages, known, logs)


def language_column(text: Column | str, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) of a text; ``und`` and 0 if it is null or has no letter."""

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(column: pa.Array) -> pa.Array:
        names, chances = [], []
        for _, run in runs(pc.utf8_lower(column)):
            own, chance = model.predict(run)
            names += own
            chances.append(chance)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(chances) if chances else np.zeros(0))], ["lang_pred", "score"])

    return predict(text)


def held_out(id_col: Column | str) -> Column:
    """Whether a document belongs to the quarter that is kept from training; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string") if isinstance(id_col, str) else id_col.cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``id, held_out, lang_pred, score`` of every document, learned from the labelled ones that are not held out."""
    model = fit_language_model(docs.where(~held_out(id_col) & F.col(id_col).isNotNull()), text_col, lang_col)
    return docs.select(F.col(id_col), held_out(id_col).alias("held_out"), language_column(F.col(text_col), model).alias("found")).select(id_col, "held_out", "found.*")
