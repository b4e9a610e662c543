"""Exact search for the highest inner products, by the threshold algorithm.

Vectors are cut into blocks. Within a block every dimension has a list of its
vectors sorted by value. A query reads the lists from the end that its own sign
favours, scores each vector it meets, and stops once no vector that it has not
met can still reach its current k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propgraph.session import cut_lineage

BLOCK_VECTORS, BLOCK_QUERIES = 4096, 1024
FIRST_DEPTH = 64


class SortedLists:
    """A block of integer vectors with one sorted list per dimension.

    Queries may have components up to ``largest_asked``; products are added in the
    narrowest type that holds every sum exactly.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, largest_asked: int):
        self.ids = ids
        largest = int(np.abs(vectors).max(initial=0)) * largest_asked * vectors.shape[1]
        exact = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
        self.vectors = vectors.astype(exact)
        self.order = np.argsort(vectors, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)

    def search(self, query: np.ndarray, k: int, own: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``k`` best vectors but row ``own``; ties go to smaller ids."""
        n = len(self.ids)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        weights = query.astype(self.vectors.dtype)
        met = np.zeros(n, bool)
        if own is not None:
            met[own] = True
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth = FIRST_DEPTH
        while True:
            depth = min(depth, n)
            reached = np.zeros(n, bool)
            reached[self.order[up, n - depth :]] = True
            reached[self.order[down, :depth]] = True
            new = np.flatnonzero((reached | (depth == n)) & ~met)
            met[new] = True
            rows = np.concatenate((rows, new))
            scores = np.concatenate((scores, (self.vectors[new] @ weights).astype(np.int64)))
            if len(rows) > k:
                least = np.partition(scores, len(scores) - k)[len(scores) - k]
                near = scores >= least
                rows, scores = rows[near], scores[near]
            bound = int(query[up] @ self.values[up, n - depth] + query[down] @ self.values[down, depth - 1])
            if depth == n or len(rows) >= k and scores.min() > bound:
                best = np.lexsort((self.ids[rows], -scores))[:k]
                return rows[best], scores[best]
            depth *= 2


def _blocks(vectors: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Rows of ``row, id, vector`` gathered into one row per block of about ``size``."""
    count = max(1, -(-vectors.count() // size))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows, ids, found = None, [], [], []

        def packed() -> pa.RecordBatch:
            width = max(map(len, found))
            matrix = np.zeros((len(found), width), np.int64)
            for i, v in enumerate(found):
                matrix[i, : len(v)] = v
            small = matrix.astype(np.int16) if np.abs(matrix).max(initial=0) < 1 << 15 else matrix
            values = [block, np.array(rows, np.int64).tobytes(), np.array(ids, np.int64).tobytes(), small.tobytes(), width, small.itemsize]
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], [f"{name}_{c}" for c in ("block", "rows", "ids", "data", "width", "bytes")])

        for batch in batches:
            for b, row, i, vector in zip(*(batch.column(c) for c in ("block", "row", "id", "vector")), strict=True):
                if b.as_py() != block:
                    if rows:
                        yield packed()
                    block, rows, ids, found = b.as_py(), [], [], []
                rows.append(row.as_py())
                ids.append(i.as_py())
                found.append(vector.values.to_numpy(zero_copy_only=False))
        if rows:
            yield packed()

    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(count)))
    columns = ", ".join(f"{name}_{c}" for c in ("block long", "rows binary", "ids binary", "data binary", "width long", "bytes long"))
    return cut_lineage(dealt.repartition("block").sortWithinPartitions("block", "row").mapInArrow(gather, columns)), count


def _numbers(count: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def _unpack(row: dict, name: str, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    own = np.frombuffer(row[f"{name}_data"], np.int16 if row[f"{name}_bytes"] == 2 else np.int64).reshape(-1, row[f"{name}_width"]).astype(np.int64)
    padded = np.zeros((len(own), width), np.int64)
    padded[:, : own.shape[1]] = own
    return np.frombuffer(row[f"{name}_rows"], np.int64), np.frombuffer(row[f"{name}_ids"], np.int64), padded


def highest_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other vectors of every query.

    Components are rounded down to integers after multiplication by ``scale``;
    the score is the inner product of these. Equal scores are ranked by smaller
    ids. Vectors that are null or hold a null or non-finite component take no
    part, nor do rows without an id. A shorter vector counts as filled up with
    zeros. Repeated ids are separate rows; only the query's own row is left out.
    """
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = cut_lineage(
        vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & sound).select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).cast("long").alias("id"),
            F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
            is_query.alias("asks"),
        )
    )
    candidates, n_blocks = _blocks(rows.drop("asks"), BLOCK_VECTORS, "v")
    queries, q_blocks = _blocks(rows.where("asks").drop("asks"), BLOCK_QUERIES, "q")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                pair = batch.slice(i, 1).to_pylist()[0]
                width = max(pair["v_width"], pair["q_width"], 1)
                v_rows, v_ids, block = _unpack(pair, "v", width)
                q_rows, q_ids, asked = _unpack(pair, "q", width)
                lists, own = SortedLists(v_ids, block, int(np.abs(asked).max(initial=0))), {r: j for j, r in enumerate(v_rows.tolist())}
                found = [lists.search(q, k, own.get(r)) for r, q in zip(q_rows.tolist(), asked, strict=True)]
                often = [len(r) for r, _ in found]
                met = np.concatenate([r for r, _ in found])
                values = [np.repeat(q_rows, often), np.repeat(q_ids, often), v_rows[met], v_ids[met], np.concatenate([s for _, s in found])]
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["query_row", "query_id", "row", "vec_id", "score"])

    # Each block of queries meets each block of vectors in a task of its own.
    asked = queries.withColumn("v_block", F.explode(_numbers(n_blocks)))
    given = candidates.withColumn("q_block", F.explode(_numbers(q_blocks)))
    best = asked.join(given, ["q_block", "v_block"]).mapInArrow(search, "query_row long, query_id long, row long, vec_id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
