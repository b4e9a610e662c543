"""Token ids of a corpus in compressed shards that can be searched without unpacking.

A shard is a wavelet matrix: one bit-plane per bit of the ids, highest first, where
each plane holds its ids in the order that the planes above left, zeros before
ones. Counting the ones up to a position (rank) leads from any position down the
planes, so single tokens can be read, counted and located in one shard file.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propgraph.llm.word_codes import encode_words

#: Tokens after which a shard is closed; a longer document has a shard of its own.
SHARD_TOKENS = 1 << 22
_MAGIC = b"wavelet1"


class WaveletMatrix:
    """A sequence of unsigned integers in bit-planes."""

    def __init__(self, size: int, zeros: list[int], planes: np.ndarray):
        self.size, self.zeros, self.planes = size, zeros, planes
        self._ones: np.ndarray | None = None

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        levels = max(1, int(values.max()).bit_length()) if len(values) else 1
        planes, zeros = np.zeros((levels, -(-len(values) // 64)), np.uint64), []
        for level in range(levels):
            one = (values >> (levels - 1 - level)) & 1 == 1
            packed = np.packbits(one, bitorder="little")
            planes[level].view(np.uint8)[: len(packed)] = packed
            low = values[~one]
            zeros.append(len(low))
            values = np.concatenate((low, values[one]))
        return cls(len(values), zeros, planes)

    def _plane(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level].view(np.uint8), count=self.size, bitorder="little").view(bool)

    def all(self) -> np.ndarray:
        """The whole sequence."""
        values = np.zeros(self.size, np.uint32)
        for level in reversed(range(len(self.zeros))):
            one, above = self._plane(level), np.empty(self.size, np.uint32)
            above[~one] = values[: self.zeros[level]]
            above[one] = values[self.zeros[level] :] | np.uint32(1 << (len(self.zeros) - 1 - level))
            values = above
        return values

    def rank(self, level: int, position: np.ndarray) -> np.ndarray:
        """How many ones stand before each position of a plane."""
        if self._ones is None:
            counts = np.bitwise_count(self.planes).astype(np.int64)
            self._ones = np.concatenate((np.zeros((len(counts), 1), np.int64), np.cumsum(counts, axis=1)), axis=1)
        word, bit = np.divmod(np.asarray(position, np.int64), 64)
        own = np.append(self.planes[level], np.uint64(0))[word] & ((np.uint64(1) << bit.astype(np.uint64)) - np.uint64(1))
        return self._ones[level][word] + np.bitwise_count(own)

    def access(self, position: np.ndarray) -> np.ndarray:
        """The values at some positions."""
        position = np.asarray(position, np.int64)
        value = np.zeros(len(position), np.uint32)
        for level, zeros in enumerate(self.zeros):
            before = self.rank(level, position)
            one = self.rank(level, position + 1) > before
            position = np.where(one, zeros + before, position - before)
            value = value * np.uint32(2) + one
        return value

    def _range(self, value: int, start: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of a value within a range stand below the last plane."""
        if value >> len(self.zeros):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = (int(x) for x in self.rank(level, np.array([start, stop])))
            start, stop = (zeros + a, zeros + b) if value >> (len(self.zeros) - 1 - level) & 1 else (start - a, stop - b)
        return start, stop

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """How often a value occurs in a range."""
        a, b = self._range(value, start, self.size if stop is None else stop)
        return b - a

    def find(self, value: int) -> np.ndarray:
        """All positions of a value, found by going back up the planes (select)."""
        position = np.arange(*self._range(value, 0, self.size))
        for level in reversed(range(len(self.zeros))):
            one = value >> (len(self.zeros) - 1 - level) & 1
            plane = self._plane(level)
            position = np.flatnonzero(plane if one else ~plane)[position - one * self.zeros[level]]
        return position


def write_shard(doc_ids: list[int | None], lengths: np.ndarray, tokens: np.ndarray) -> bytes:
    """One shard file: document ids and lengths, then the bit-planes; compressed as a whole."""
    matrix = WaveletMatrix.build(tokens)
    parts = [
        struct.pack("<QQQ", len(doc_ids), matrix.size, len(matrix.zeros)),
        np.array([d is None for d in doc_ids], np.uint8).tobytes(),
        np.array([d or 0 for d in doc_ids], np.int64).tobytes(),
        lengths.astype(np.int64).tobytes(),
        np.array(matrix.zeros, np.int64).tobytes(),
        matrix.planes.tobytes(),
    ]
    raw = b"".join(parts)
    return _MAGIC + struct.pack("<Q", len(raw)) + pa.compress(raw, "zstd", asbytes=True)


def read_shard(data: bytes) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """Document ids, their lengths and the tokens of a shard file."""
    if data[:8] != _MAGIC:
        raise ValueError("not a token shard")
    raw = pa.decompress(data[16:], struct.unpack("<Q", data[8:16])[0], "zstd", asbytes=True)
    docs, size, levels = struct.unpack("<QQQ", raw[:24])
    at = 24 + docs
    missing = np.frombuffer(raw, np.uint8, docs, 24)
    numbers = np.frombuffer(raw, np.int64, 2 * docs + levels, at)
    planes = np.frombuffer(raw, np.uint64, offset=at + numbers.nbytes).reshape(levels, -1)
    ids = [None if gone else int(d) for gone, d in zip(missing, numbers[:docs], strict=True)]
    return ids, numbers[docs : 2 * docs], WaveletMatrix(size, numbers[2 * docs :].tolist(), planes)


def _build(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Shards of one partition, numbered by the partition and their place in it."""
    part, number = TaskContext.get().partitionId() << 32, 0
    ids: list[int | None] = []
    lengths: list[np.ndarray] = []
    tokens: list[np.ndarray] = []

    def shard() -> pa.RecordBatch:
        data = write_shard(ids, np.concatenate(lengths), np.concatenate(tokens))
        return pa.RecordBatch.from_arrays(
            [pa.array([part + number]), pa.array([len(ids)]), pa.array([sum(map(len, tokens))]), pa.array([data], pa.binary())], ["shard", "n_docs", "n_tokens", "data"]
        )

    for batch in batches:
        names = batch.column("id").to_pylist()
        for first, codes, start in encode_words(batch.column("text"), tokenizer_json, end_id):
            ids += names[first : first + len(start) - 1]
            lengths.append(np.diff(start))
            tokens.append(codes)
            if sum(map(len, tokens)) >= SHARD_TOKENS:
                yield shard()
                ids, lengths, tokens, number = [], [], [], number + 1
    if ids:
        yield shard()


def write_token_shards(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, close it with ``end_id`` and write the ids in ascending order of the document ids.

    The folder holds a table of shard files (``shard, n_docs, n_tokens, data``),
    committed as a whole by Spark. Null ids come first, and a null text counts as empty.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id")
    shards = ordered.mapInArrow(lambda b: _build(b, tokenizer_json, end_id), "shard long, n_docs long, n_tokens long, data binary")
    shards.write.option("compression", "uncompressed").parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """``id, start, n_tokens, tokens`` of every document, from the shard files alone.

    ``start`` counts the tokens of all documents before it; ``tokens`` holds the
    ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(path)
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = shards.select("shard", F.coalesce(before, F.lit(0)).alias("start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data in zip(batch.column("start").to_pylist(), batch.column("data"), strict=True):
                ids, lengths, matrix = read_shard(data.as_py())
                tokens, end = matrix.all(), np.cumsum(lengths)
                for i in range(0, len(ids), 1000):
                    own = slice(i, i + 1000)
                    low = int(end[i] - lengths[i])
                    offsets = np.concatenate(([0], end[own] - low)) * 4
                    values = pa.Array.from_buffers(
                        pa.large_binary(), len(lengths[own]), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(tokens[low : int(end[own][-1])])]
                    )
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[own], pa.int64()), pa.array(first + end[own] - lengths[own]), pa.array(lengths[own]), values.cast(pa.binary())],
                        ["id", "start", "n_tokens", "tokens"],
                    )

    return shards.select("shard", "data").join(starts, "shard").select("start", "data").mapInArrow(unpack, "id long, start long, n_tokens long, tokens binary")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """``id, position`` of every occurrence of a token, located in the bit-planes."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("data"):
                ids, lengths, matrix = read_shard(data.as_py())
                found, end = matrix.find(token), np.cumsum(lengths)
                doc = np.searchsorted(end, found, "right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[d] for d in doc], pa.int64()), pa.array(found - (end - lengths)[doc], pa.int64())], ["id", "position"]
                )

    return spark.read.parquet(path).select("data").mapInArrow(locate, "id long, position long")
