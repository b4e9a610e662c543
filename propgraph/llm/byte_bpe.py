"""Byte-level BPE, encoded and decoded by DuckDB queries inside each task.

A merge table lists which two neighbouring tokens contract into which one; the
new token's number is also the merge's rank. A recursive query holds one row per
token of each word, joins neighbours with the merge table and contracts each
word's pair of the lowest rank, from the left, until no pair is left. Ids become
bytes again by a join with the vocabulary and an aggregation in their order.

Texts are cut before white space, so that each distinct stretch of text is
encoded once per worker.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propgraph.llm.text_arrays import Words, runs
from propgraph.llm.word_codes import CodeCache

#: Encodes the words in ``symbols(word, pos, stop, token)``, where a token covers the bytes from ``pos`` to ``stop``.
#: A pair's rank, place and the length of its first token are packed into one number, so that the
#: smallest is the leftmost pair of the lowest rank.
CONTRACT_SQL = """
WITH RECURSIVE parts AS (
    SELECT word, pos, stop, token, 0 AS step FROM symbols
    UNION ALL (
        WITH pairs AS (
            SELECT a.word, a.pos, a.stop, b.stop AS far, merged
            FROM parts a JOIN parts b ON a.stop = b.pos JOIN merges ON a.token = merges.first AND b.token = merges.second
        ), best AS (
            SELECT word, min((merged::BIGINT << 40) | (pos::BIGINT << 12) | (stop - pos)) AS packed FROM pairs GROUP BY word
        ), hits AS (
            SELECT best.word, pos AS place, stop AS gone, far, merged
            FROM best JOIN pairs ON pos = ((packed >> 12) & 268435455)::INT
        )
        SELECT word, pos, CASE WHEN pos = place THEN far ELSE stop END, CASE WHEN pos = place THEN merged ELSE token END, step + 1
        FROM parts JOIN hits USING (word) WHERE pos <> gone
    )
), last AS (SELECT word, max(step) AS step FROM parts GROUP BY word)
SELECT word, list(token ORDER BY pos) AS tokens FROM parts JOIN last USING (word, step) GROUP BY word ORDER BY word
"""
#: The same for long words: a step contracts all pairs of a word's lowest rank. Where such pairs overlap,
#: as in a row of one letter, every second one contracts.
CONTRACT_LONG_SQL = """
WITH RECURSIVE parts AS (
    SELECT word, pos, token, 0 AS step FROM symbols
    UNION ALL
    SELECT word, pos, token, step FROM (
        SELECT word, pos, CASE WHEN hit THEN merged ELSE token END AS token, step + 1 AS step,
               coalesce(lag(hit) OVER line, false) AS gone
        FROM (
            SELECT *, merged = best AND (nr - max(CASE WHEN merged = best THEN 0 ELSE nr END) OVER line) % 2 = 1 AS hit
            FROM (
                SELECT pairs.*, merged, min(merged) OVER (PARTITION BY word) AS best
                FROM (
                    SELECT *, lead(token) OVER line AS next, row_number() OVER line AS nr
                    FROM parts WINDOW line AS (PARTITION BY word ORDER BY pos)
                ) pairs LEFT JOIN merges ON pairs.token = merges.first AND pairs.next = merges.second
            ) WHERE best IS NOT NULL
            WINDOW line AS (PARTITION BY word ORDER BY pos ROWS UNBOUNDED PRECEDING)
        ) WINDOW line AS (PARTITION BY word ORDER BY pos)
    ) WHERE NOT gone
), last AS (SELECT word, max(step) AS step FROM parts GROUP BY word)
SELECT word, list(token ORDER BY pos) AS tokens FROM parts JOIN last USING (word, step) GROUP BY word ORDER BY word
"""
#: Bytes from which on a word is long.
LONG_WORD = 256
#: Decodes the token rows in ``ids(row, pos, token)``.
DECODE_SQL = """
SELECT row, list(bytes ORDER BY pos) AS bytes FROM ids JOIN vocabulary USING (token) GROUP BY row ORDER BY row
"""
#: Words that one recursive query encodes, and stretches that are split into words at once.
WORDS_AT_ONCE = 25_000
#: Distinct stretches of text that a worker remembers, in some 20 bytes each.
REMEMBERED = 1_500_000
#: Distinct words that it remembers, in some 200 bytes each.
REMEMBERED_WORDS = 250_000
#: Text that is encoded at once.
RUN_BYTES = 1 << 22
#: White space outside ASCII; texts with any are not cut into stretches.
_WIDE_BLANK = re.compile(b"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


class ByteBPE:
    """A vocabulary of byte strings by rank, with its split pattern."""

    def __init__(self, ranks: str, pattern: str):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self.pattern = regex.compile(pattern)
        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        merges = [(self.ranks[t[:i]], self.ranks[t[i:]], r) for t, r in self.ranks.items() for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        first, second, merged = (pa.array(c, pa.int32()) for c in zip(*merges, strict=True)) if merges else [pa.array([], pa.int32())] * 3
        self._table("merges", first=first, second=second, merged=merged)
        self._table("vocabulary", token=pa.array(list(self.ranks.values()), pa.int32()), bytes=pa.array(list(self.ranks), pa.binary()))
        self.single = np.array([self.ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        self.words: dict[bytes, bytes] = {}
        self.encoded = CodeCache(self._encode_stretches, pa.binary(), remembered=REMEMBERED)
        self.decoded = CodeCache(self._decode_stretches, pa.binary(), np.uint8, REMEMBERED)

    def _table(self, name: str, **columns: pa.Array) -> None:
        self.database.register("given", pa.table(columns))
        self.database.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.database.unregister("given")

    def _lists(self, query: str) -> tuple[pa.Array, np.ndarray]:
        """The second column of a query's result, flat, and where each list in it begins."""
        column = self.database.sql(query).to_arrow_table().column(1).combine_chunks()
        return column.flatten(), column.offsets.to_numpy()

    def _learn(self, words: list[bytes], query: str) -> None:
        """Encode words that are not a token themselves."""
        for i in range(0, len(words), WORDS_AT_ONCE):
            some = words[i : i + WORDS_AT_ONCE]
            word = np.repeat(np.arange(len(some), dtype=np.int32), np.fromiter(map(len, some), np.int64, len(some)))
            pos = np.arange(len(word), dtype=np.int32) + word  # a gap between words keeps them apart
            self.database.register("symbols", pa.table({"word": word, "pos": pos, "stop": pos + 1, "token": self.single[np.frombuffer(b"".join(some), np.uint8)]}))
            tokens, at = self._lists(query)
            flat = tokens.to_numpy().astype(np.uint32)
            self.words.update((w, flat[a:b].tobytes()) for w, a, b in zip(some, at[:-1], at[1:], strict=True))

    def _encode_stretches(self, stretches: pa.Array) -> list[bytes]:
        codes: list[bytes] = []
        for first in range(0, len(stretches), WORDS_AT_ONCE):
            if len(self.words) > REMEMBERED_WORDS:
                self.words.clear()
            split = [[w.encode() for w in self.pattern.findall(s.decode())] for s in stretches.slice(first, WORDS_AT_ONCE).to_pylist()]
            new = {w for words in split for w in words if w not in self.words}
            self.words.update((w, self.ranks[w].to_bytes(4, "little")) for w in new if w in self.ranks)
            self._learn([w for w in new if w not in self.ranks and len(w) < LONG_WORD], CONTRACT_SQL)
            self._learn([w for w in new if w not in self.ranks and len(w) >= LONG_WORD], CONTRACT_LONG_SQL)
            codes += [b"".join([self.words[w] for w in words]) for words in split]
        return codes

    def _decode_stretches(self, stretches: pa.Array) -> list[bytes]:
        """The bytes of stretches of ids, each given as unsigned 32-bit integers."""
        ids = [np.frombuffer(s, np.uint32) for s in stretches.to_pylist()]
        row = np.repeat(np.arange(len(ids), dtype=np.int32), [len(i) for i in ids])
        token = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)
        self.database.register("ids", pa.table({"row": row, "pos": np.arange(len(row), dtype=np.int32), "token": token}))
        pieces, at = self._lists(DECODE_SQL)
        ends = np.concatenate(([0], np.cumsum(pc.binary_length(pieces).to_numpy())))[at].tolist()
        data = b"".join(pieces.to_pylist())
        found = iter(data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))
        return [next(found) if len(i) else b"" for i in ids]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of the texts, where each stretch of them begins, and the first stretch of each text; both with the end."""
        words, n = Words(texts), len(texts)
        wide = np.array([bool(_WIDE_BLANK.search(t)) for t in texts])
        text = np.repeat(np.arange(n), np.diff(words.bounds))
        keep = ~wide[text]
        # A stretch ends with a word or with its text; the line ends between texts belong to none.
        ends = np.concatenate((words.end[keep] - text[keep], words.text_start[1:] - 1 - np.arange(n)))
        owner = np.concatenate((text[keep], np.arange(n)))
        order = np.lexsort((ends, owner))
        offsets = np.concatenate(([0], ends[order]))
        ids, at = self._translate(self.encoded, b"".join(texts), offsets)
        return ids, at, np.searchsorted(owner[order], np.arange(n + 1))

    def decode(self, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, and where those of each stretch begin; stretches may be cut anywhere."""
        return self._translate(self.decoded, np.ascontiguousarray(ids, np.uint32), at * 4)

    @staticmethod
    def _translate(cache: CodeCache, data: bytes | np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
        distinct = values.dictionary_encode()
        return cache.spread(cache.numbers(distinct.dictionary)[distinct.indices.to_numpy()])


@lru_cache(maxsize=2)
def _bpe(ranks: str, pattern: str) -> ByteBPE:
    return ByteBPE(ranks, pattern)


def byte_bpe_column(text: Column | str, ranks: str, pattern: str) -> Column:
    """A struct of a text's ``ids`` (little-endian unsigned 32-bit integers) and the bytes ``decoded`` from them.

    ``ranks`` is the content of a rank file: a base64 token and its rank per
    line. A null text counts as empty.
    """

    @F.arrow_udf("struct<ids:binary,decoded:binary>")
    def both(column: pa.Array) -> pa.Array:
        bpe, ids, decoded = _bpe(ranks, pattern), [], []
        for _, run in runs(column, RUN_BYTES):
            codes, at, first = bpe.encode(run)
            data, data_at = bpe.decode(codes, at)
            for values, start, out in ((codes.astype("<u4"), at[first], ids), (data, data_at[first], decoded)):
                out += [values[a:b].tobytes() for a, b in zip(start[:-1], start[1:], strict=True)]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["ids", "decoded"])

    return both(text)


def encode_and_decode(docs: DataFrame, ranks: str, pattern: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids, decoded`` of every document (see ``byte_bpe_column``)."""
    return docs.select(F.col(id_col), byte_bpe_column(F.col(text_col), ranks, pattern).alias("found")).select(F.col(id_col), "found.*")
