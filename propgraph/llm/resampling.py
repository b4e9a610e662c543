"""Draw documents that resemble a target set, by importance weights over hashed n-grams.

A document's weight sums how much likelier each of its n-grams is in the target than in
the corpus; noise of the Gumbel distribution, drawn from its id, turns the highest
sums into a weighted sample without replacement.

Corpora repeat lines: menus, notices, headings. Words never reach across a line end,
so texts are taken apart into lines, the n-grams of each distinct line of a run of texts
are hashed once and counted as often as the line occurs, and those that reach from
one line into the next are added for themselves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propgraph.llm.running_totals import running_totals
from propgraph.llm.text_arrays import Words, byte_class, runs
from propgraph.session import cut_lineage

BUCKETS = 10_000
LONGEST_GRAM = 3
#: Letters, digits and everything beyond ASCII, once A-Z are lower-case.
_WORD_BYTES = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def _checksum_table() -> np.ndarray:
    """The CRC-32 of each single byte, without its first and last inversion."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_BYTE = _checksum_table()


def _apply(tables: np.ndarray, checksums: np.ndarray) -> np.ndarray:
    return tables[0][checksums & 255] ^ tables[1][checksums >> 8 & 255] ^ tables[2][checksums >> 16 & 255] ^ tables[3][checksums >> 24]


def _shift_tables() -> list[np.ndarray]:
    """How 1, 2, 4 and more further bytes change a checksum: a table for each of its four bytes."""
    value = np.arange(256, dtype=np.uint32)
    step = np.stack([_BYTE[(value << 8 * i) & 255] ^ ((value << 8 * i) >> 8) for i in range(4)])
    tables = [step]
    for _ in range(30):
        tables.append(np.stack([_apply(tables[-1], part) for part in tables[-1]]))
    return tables


_SHIFTS = _shift_tables()


def joined_checksums(left: np.ndarray, right: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of ``left``, a space and ``right``, from the checksums of both sides."""
    spaced = ~left
    spaced = ~(_BYTE[(spaced ^ np.uint32(32)) & 255] ^ (spaced >> 8))
    for bit in range(int(right_bytes.max(initial=0)).bit_length()):
        longer = np.flatnonzero(right_bytes >> bit & 1)
        spaced[longer] = _apply(_SHIFTS[bit], spaced[longer])
    return spaced ^ right


@dataclass(frozen=True)
class LineGrams:
    """The hashed n-grams of a run of texts, those of equal lines only once.

    ``bucket`` and ``owner`` list n-grams; owners below ``len(times)`` are distinct lines
    that occur so many times, later ones are texts with an n-gram across lines.
    ``line`` and ``text`` tell which distinct line each line is and which text it is in.
    """

    bucket: np.ndarray
    owner: np.ndarray
    times: np.ndarray
    line: np.ndarray
    text: np.ndarray
    n_words: np.ndarray

    def corpus_counts(self) -> np.ndarray:
        """How often each bucket occurs in the run."""
        weight = np.concatenate((self.times, np.ones(len(self.n_words), np.int64)))
        return np.bincount(self.bucket, weight[self.owner], BUCKETS).astype(np.int64)

    def per_text(self, value: np.ndarray) -> np.ndarray:
        """The sum of a value per bucket over all n-grams of each text."""
        own = np.bincount(self.owner, value[self.bucket], len(self.times) + len(self.n_words))
        return (np.bincount(self.text, own[self.line], len(self.n_words)) + own[len(self.times) :]).astype(np.int64)


def line_grams(texts: list[bytes]) -> LineGrams:
    """Cut texts into lines and hash the runs of one to ``LONGEST_GRAM`` words."""
    words = Words(texts, _WORD_BYTES, lower=True)
    line_end = np.flatnonzero(words.data == 10)
    line_start = np.concatenate(([0], line_end[:-1] + 1))
    text = np.searchsorted(words.text_start, line_start, "right") - 1
    _, sample, line, times = np.unique(words.span_hash(line_start, line_end), return_index=True, return_inverse=True, return_counts=True)
    fresh = np.zeros(len(line_end), bool)
    fresh[sample] = True

    line_of_word = np.searchsorted(line_end, words.start)
    text_of_word = text[line_of_word]
    size = words.end - words.start
    _, known, which = np.unique(words.hash, return_index=True, return_inverse=True)
    data = words.data.tobytes()
    checksum = np.array([zlib.crc32(data[a:b]) for a, b in zip(words.start[known].tolist(), words.end[known].tolist(), strict=True)], np.uint32)[which]

    buckets, owners = [], []
    at, gram = np.arange(len(size)), checksum
    for n in range(1, LONGEST_GRAM + 1):
        if n > 1:
            inside = at + n - 1 < len(size)
            at, gram = at[inside], gram[inside]
            inside = text_of_word[at] == text_of_word[at + n - 1]
            at, gram = at[inside], gram[inside]
            gram = joined_checksums(gram, checksum[at + n - 1], size[at + n - 1])
        across = line_of_word[at] != line_of_word[at + n - 1]
        # Repeated lines are left out here; their last words still begin n-grams that cross the line end.
        used = across | fresh[line_of_word[at]]
        buckets.append((gram[used] % BUCKETS).astype(np.int64))
        owners.append(np.where(across, len(times) + text_of_word[at], line[line_of_word[at]])[used])
        near = fresh[line_of_word[at]] | (line_of_word[np.minimum(at + LONGEST_GRAM - 1, len(size) - 1)] != line_of_word[at])
        at, gram = at[near], gram[near]
    return LineGrams(np.concatenate(buckets), np.concatenate(owners), times, line, text, np.diff(words.bounds))


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        target = batch.column("target")
        for side in (0, 1):
            for _, run in runs(batch.column("text").filter(pc.equal(target, bool(side)))):
                seen[side] += line_grams(run).corpus_counts()
    used = np.flatnonzero(seen.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[0][used]), pa.array(seen[1][used])], ["bucket", "corpus", "target"])


def bucket_gains(docs: DataFrame, target: DataFrame, text_col: str = "text") -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares in the target and in the corpus, rounded down."""
    texts = docs.select(F.col(text_col).alias("text"), F.lit(False).alias("target"))
    texts = texts.unionAll(target.select(F.col(text_col).alias("text"), F.lit(True).alias("target")))
    counted = texts.mapInArrow(_bucket_counts, "bucket long, corpus long, target long").groupBy("bucket").agg(F.sum("corpus"), F.sum("target"))
    seen = np.zeros((2, BUCKETS))
    for bucket, corpus, wanted in counted.collect():  # one row a bucket at most
        seen[:, bucket] = corpus, wanted
    (s, t), (all_s, all_t) = seen, seen.sum(axis=1)
    return np.floor(1000 * np.log((t + 1) * (all_s + BUCKETS) / ((s + 1) * (all_t + BUCKETS)))).astype(np.int64)


def resample(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, percent: int = 5, least_words: int = 20
) -> DataFrame:
    """One row per document: ``id, n_words, n_features, weight, score, rank``.

    ``percent`` of the documents with ``least_words`` words or more are drawn: those of
    the highest scores, ranked from 1, ties to the smaller id. Others have no rank. A null
    text has no words; a null id draws like an empty one. Repeated rows are documents
    of their own with equal scores. Without a target, n-grams that the corpus has
    often count least. A single text is hashed at once and takes some 40 bytes of
    memory for each of its own.
    """
    gains = bucket_gains(docs, target, text_col)

    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(column: pa.Array) -> pa.Array:
        names = ["n_words", "n_features", "weight"]
        parts = [pa.StructArray.from_arrays([pa.array([], pa.int64())] * 3, names)]
        for _, run in runs(column):
            grams = line_grams(run)
            found = grams.n_words.astype(np.int64), grams.per_text(np.ones(BUCKETS)), grams.per_text(gains)
            parts.append(pa.StructArray.from_arrays([pa.array(v) for v in found], names))
        return pa.concat_arrays(parts)

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))
    weighed = docs.select(F.col(id_col).alias("id"), weigh(F.col(text_col)).alias("found"), noise.alias("noise"))
    scored = cut_lineage(weighed.select("id", "found.*", (F.col("found.weight") + F.col("noise")).alias("score")))

    eligible = F.col("n_words") >= least_words
    drawn = percent * scored.where(eligible).count() // 100
    order = F.struct(~eligible, -F.col("score"), F.col("id"))
    ranked = running_totals(scored.withColumns({"place": order, "row": F.lit(1)}), "place", ["row"])
    rank = F.col("row_before") + 1
    return ranked.select("id", "n_words", "n_features", "weight", "score", F.when(eligible & (rank <= drawn), rank).alias("rank"))
