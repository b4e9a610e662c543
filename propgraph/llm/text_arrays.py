"""Words of many texts at once, as NumPy arrays.

Tasks hand over Arrow string columns; the functions here find the words of
all texts in a few array operations and give each word a 64-bit hash, so that
no Python loop runs per word. Texts are handled in runs of about a megabyte to
keep memory flat; a longer text forms a run of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

RUN_BYTES = 1 << 20
#: Rows that Spark hands to Python at once, so that batches of long texts fit in a worker's memory.
BATCH_ROWS = 2000

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes hashed at once, so that the hashes of a long text take no more memory than its words do.
_BLOCK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that near values get unrelated hashes."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_KEYS = mix(np.arange(1, 257, dtype=_U))


def _powers(base: int) -> np.ndarray:
    factors = np.full(_BLOCK, base, _U)
    factors[0] = 1
    return np.cumprod(factors, dtype=_U)


_POWERS, _INVERSES = _powers(_BASE), _powers(_BASE_INVERSE)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans: whether a byte lies in one of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but the space and the control characters tab to carriage return.
NOT_BLANK = byte_class((0x00, 0x08), (0x0E, 0x1F), (0x21, 0xFF))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words:
    """The words of a run of texts.

    ``start`` and ``end`` are byte positions in ``data``, where the texts follow
    one another with a line end after each; ``hash`` is equal for equal words;
    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, texts: list[bytes], word_bytes: np.ndarray = NOT_BLANK, lower: bool = False):
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        self.data = _LOWER[data] if lower else data
        self.text_start = np.zeros(len(texts) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1, out=self.text_start[1:])
        inside = word_bytes[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if inside[0]:
            edges = np.concatenate(([0], edges))
        self.start, self.end = edges[::2], edges[1::2]
        self.bounds = np.searchsorted(self.start, self.text_start)

    @cached_property
    def hash(self) -> np.ndarray:
        return self.span_hash(self.start, self.end)

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span of ``data``."""
        back = _INVERSES[start % _BLOCK]
        if len(self.data) > _BLOCK:
            back *= np.array([pow(_BASE_INVERSE, first, 1 << 64) for first in range(0, len(self.data) + 1, _BLOCK)], _U)[start // _BLOCK]
        return mix((self._sums_before(end) - self._sums_before(start)) * back + (end - start).astype(_U) * _U(0xD6E8FEB86659FD93))

    def _blocks(self) -> Iterator[tuple[int, np.ndarray]]:
        """Where each block begins, and the hash sums of all bytes before each of its places."""
        total = _U(0)
        for first in range(0, len(self.data), _BLOCK):
            block = self.data[first : first + _BLOCK]
            sums = np.full(len(block) + 1, total, _U)
            sums[1:] += np.cumsum(_BYTE_KEYS[block] * _POWERS[: len(block)], dtype=_U) * _U(pow(_BASE, first, 1 << 64))
            total = sums[-1]
            yield first, sums

    @cached_property
    def _sums(self) -> np.ndarray:
        return np.concatenate([np.zeros(1, _U), *(sums[1:] for _, sums in self._blocks())])

    def _sums_before(self, place: np.ndarray) -> np.ndarray:
        """The hash sum of all bytes before each place; those of a long text are never held all at once."""
        if len(self.data) <= 4 * RUN_BYTES:
            return self._sums[place]
        order = np.argsort(place, kind="stable")
        ranked, found, done = place[order], np.zeros(len(place), _U), 0
        for first, sums in self._blocks():
            upto = np.searchsorted(ranked, first + len(sums), "left")
            found[order[done:upto]] = sums[ranked[done:upto] - first]
            done = upto
        return found

    def shingles(self, size: int) -> np.ndarray:
        """A hash of the ``size`` words from each word on; those that reach into the next text mean nothing."""
        n = max(0, len(self.hash) - size + 1)
        return sequence_hash([self.hash[j : j + n] for j in range(size)])

    def shingle_set(self, i: int, size: int, shingles: np.ndarray) -> np.ndarray:
        """The distinct shingle hashes of text ``i``, sorted; a text of fewer words is one shingle."""
        a, b = self.bounds[i], self.bounds[i + 1]
        if b - a >= size:
            return np.unique(shingles[a : b - size + 1])
        return sequence_hash([self.hash[j : j + 1] for j in range(a, b)]) if b > a else np.zeros(0, _U)


def sequence_hash(parts: list[np.ndarray]) -> np.ndarray:
    """Hashes of sequences, from the hashes of their first, second and later members."""
    total = np.full(len(parts[0]), len(parts), _U)
    for part in parts:
        total = mix(total * _U(_BASE) + part)
    return total


def limit_batches(spark: SparkSession) -> None:
    """Have the session hand at most ``BATCH_ROWS`` rows to Python at once."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


def release_unused() -> None:
    """Give memory that Arrow keeps from earlier batches back to the system, as workers live for many jobs."""
    pa.default_memory_pool().release_unused()


def runs(texts: pa.Array, limit: int = RUN_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as UTF-8 in runs of about ``limit`` bytes, each with its first row number; null reads as empty."""
    release_unused()
    binary = pa.binary() if pa.types.is_string(texts.type) else pa.large_binary()
    first, run, size = 0, [], 0
    for start in range(0, len(texts), 100):
        for i, text in enumerate(texts.slice(start, 100).cast(binary).to_pylist(), start):
            text = text or b""
            if run and size + len(text) > limit:
                yield first, run
                first, run, size = i, [], 0
            run.append(text)
            size += len(text)
    if run:
        yield first, run


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One Arrow list per array."""
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))
