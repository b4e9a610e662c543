"""Set-similarity join of texts on word shingles, through parity sketches.

The shingles of a text are dealt over segments by their hash, and each flips one
bit of its segment, a bit-vector so wide that it is kept as the XOR of its set
bits' codes. Two sketches then differ in at most as many segments as the sets
have shingles that are not shared. A similarity threshold bounds that difference
by ``d`` for a text and all that it may be linked with; among ``d + 1 + s``
segments at least ``1 + s`` are therefore equal. Sketches are joined on equal
segments, with the ``s`` lightest of each text left out: of the equal segments
the heaviest always remains. No linked pair can be missed.

Joined texts form candidate groups. Inside a group, blocks of texts are compared
in tasks: first by sizes and sketch distance, then on the exact sets. A pair
whose texts are already connected in its block is not compared again, so that
large families of copies cost about one comparison per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propgraph.llm.components import connected_components
from propgraph.llm.text_arrays import Words, lists, mix, runs
from propgraph.session import cut_lineage

_U = np.uint64
#: Shingles in one block of a candidate group; a task holds two blocks.
BLOCK_SHINGLES = 2_000_000
#: Ids of candidates that are broadcast at most (8 bytes each); more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class Band:
    """Set sizes from ``low`` to below ``high`` and the largest difference of a linked pair of them."""

    number: int
    low: int
    high: int
    difference: int
    visitors: int  # smaller sets from this size on may be linked with one of the band


def size_bands(percent: int, largest: int = 1 << 31) -> list[Band]:
    """Bands that cover all set sizes, each about as wide as two steps of the threshold."""
    bands, low = [], 1
    while low < largest:
        high = max(low + 1, low * 10_000 // (percent * percent))
        difference = 2 * (high - 1) * (100 - percent) // (100 + percent)
        bands.append(Band(len(bands), low, high, difference, -(-percent * low // 100)))
        low = high
    return bands


def segment_keys(shingles: np.ndarray, band: Band, percent: int) -> np.ndarray:
    """Join keys of one sorted set in one band: a hash of each segment that could be the only one shared."""
    count = band.difference + 2 + band.difference // 8
    segment = (((shingles >> _U(32)) * _U(count)) >> _U(32)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
    value, weight = np.zeros(count, _U), np.bincount(segment, minlength=count)
    value[segment[first]] = np.bitwise_xor.reduceat(mix(shingles), first)
    partner = min(band.high - 1, len(shingles) * 100 // percent)
    difference = (len(shingles) + partner) * (100 - percent) // (100 + percent)
    heaviest = np.argsort(weight, kind="stable")[-(difference + 1) :]
    return mix(value[heaviest] ^ mix(heaviest.astype(_U) + _U(band.number << 40)))


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The number of shingles of each text, and a fingerprint of their set."""
    for batch in batches:
        for first, texts in runs(batch.column("text")):
            words = Words(texts, lower=True)
            shingles = words.shingles(size)
            counts, prints = [], []
            for i in range(len(texts)):
                own = words.shingle_set(i, size, shingles)
                counts.append(len(own))
                prints.append(np.array([len(own), own.sum(dtype=_U), np.bitwise_xor.reduce(mix(own), initial=_U(0))], _U).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id")[first : first + len(texts)], pa.array(counts, pa.int64()), pa.array(prints, pa.binary())], ["id", "n_shingles", "fingerprint"]
            )


def _keys(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The join keys of each text, from its own size band and the next if it may be linked there."""
    bands = size_bands(percent)
    lows = np.array([b.low for b in bands])
    for batch in batches:
        for first, texts in runs(batch.column("text")):
            words = Words(texts, lower=True)
            shingles = words.shingles(size)
            keys = []
            for i in range(len(texts)):
                own = words.shingle_set(i, size, shingles)
                k = int(np.searchsorted(lows, len(own), "right")) - 1
                near = [b for b in bands[max(k, 0) : k + 2] if b.difference and len(own) >= b.visitors]
                keys.append(np.concatenate([segment_keys(own, b, percent) for b in near]).view(np.int64) if near and len(own) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("id")[first : first + len(texts)], lists(keys, pa.int64())], ["id", "keys"])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in runs(batch.column("text")):
            words = Words(texts, lower=True)
            shingles = words.shingles(size)
            sets = [words.shingle_set(i, size, shingles) for i in range(len(texts))]
            own = batch.slice(first, len(texts))
            yield pa.RecordBatch.from_arrays(
                [own.column("id"), own.column("family"), own.column("blocks"), pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "family", "blocks", "shingles"]
            )


def linked_pairs(ids: np.ndarray, sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all texts which chains of linked pairs connect.

    ``sides`` is 0 or 1 for texts of two different blocks, between which alone
    pairs are compared, or 2 for texts of one block.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sides, sets = ids[order], sides[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    sketches = np.zeros((len(sets), 32), _U)
    for i, s in enumerate(sets):
        sketches[i] = np.packbits((np.bincount((s & _U(2047)).astype(np.int64), minlength=2048) & 1).astype(np.uint8), bitorder="little").view(_U)
    group, found = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        stop = np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
        near = np.flatnonzero((group[i + 1 : stop] != group[i]) & ((sides[i] == 2) | (sides[i + 1 : stop] != sides[i]))) + i + 1
        if len(near):
            apart = np.bitwise_count(sketches[near] ^ sketches[i]).sum(axis=1, dtype=np.int64)
            near = near[apart * (100 + percent) <= (sizes[near] + sizes[i]) * (100 - percent)]
        for j in near:
            if group[j] == group[i]:
                continue
            at = np.searchsorted(sets[j], sets[i])
            at[at == len(sets[j])] = 0
            shared = int(np.count_nonzero(sets[j][at] == sets[i]))
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                found.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return found


def _verify(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows of one task key; rows come sorted by it."""

    def links(rows: list[tuple]) -> pa.RecordBatch:
        own = linked_pairs(
            np.array([r[3] for r in rows]), [np.frombuffer(r[4], _U) for r in rows], np.array([2 if r[1] == r[2] else int(r[5] == r[2]) for r in rows]), percent
        )
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in own], pa.int64()) for k in (0, 1)], ["a", "b"])

    rows: list[tuple] = []
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("family", "block_a", "block_b", "id", "shingles", "block")), strict=True):
            if rows and rows[0][:3] != row[:3]:
                yield links(rows)
                rows = []
            rows.append(row)
    if rows:
        yield links(rows)


def _broadcast(ids: DataFrame) -> DataFrame:
    """A stored list of documents, marked for broadcasting if it is short enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def shingle_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, percent: int = 90) -> DataFrame:
    """The class of every text under links of at least ``percent`` Jaccard similarity.

    Words are runs of characters other than blanks, compared with A-Z in lower
    case; a text's set holds its distinct runs of ``shingle`` words, or its whole
    sequence if it has fewer. Returns ``id, n_shingles, component_id``, one row
    per input row; the component is the smallest id that links lead to. Texts
    that are null or without words have no shingles and stay alone. Rows with
    equal ids count as one document; a null id stays null.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = cut_lineage(texts.mapInArrow(lambda b: _sketch(b, shingle), "id long, n_shingles long, fingerprint binary"))

    # Equal sets are one node from here on, named by their smallest id; other texts take no part in the join.
    nodes = sketched.where("n_shingles > 0").groupBy("fingerprint").agg(F.min("id").alias("node")).where("node is not null")
    placed = cut_lineage(sketched.join(nodes, "fingerprint", "left").select("id", "n_shingles", "node"))
    copies = cut_lineage(placed.where("id is not null").groupBy("id").agg(F.max(F.col("id") == F.col("node")).alias("named")).where("not coalesce(named, false)").select("id"))
    keys = texts.where("id is not null").mapInArrow(lambda b: _keys(b, shingle, percent), "id long, keys array<long>")
    keys = keys.join(_broadcast(copies), "id", "left_anti").select("id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b")
    candidates = keys.join(shared.select("key", "a"), "key").where("id != a").select("a", F.col("id").alias("b")).distinct()
    families = connected_components(candidates).select(F.col("node").alias("id"), F.col("component").alias("family"))

    sizes = placed.select("id", "n_shingles").join(families, "id").groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    families = cut_lineage(families.join(sizes, "family"))
    sets = texts.join(_broadcast(families), "id").select("id", "text", "family", "blocks")
    tasks = (
        sets.mapInArrow(lambda b: _sets(b, shingle), "id long, family long, blocks long, shingles binary")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("family", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"), "id", "shingles", "block")
    )
    task = ["family", "block_a", "block_b"]
    links = tasks.repartition(*task).sortWithinPartitions(*task).mapInArrow(lambda b: _verify(b, percent), "a long, b long")

    # A repeated id ties the sets of its rows together.
    repeated = placed.where("id is not null").groupBy("id").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b")
    tied = placed.join(repeated.select("id", "a"), "id").select("a", F.col("node").alias("b"))
    classes = connected_components(links.unionAll(tied))
    return placed.join(classes, "node", "left").select("id", "n_shingles", F.coalesce("component", "node", "id").alias("component_id"))


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the document of the smallest id from each class of near copies.

    Documents without words stay, as do rows without an id. Rows with equal ids
    are one document, which stays or goes as a whole.
    """
    classes = shingle_classes(docs, id_col, text_col, shingle, percent)
    copies = cut_lineage(classes.where("id != component_id").select(F.col("id").alias("_copy_id")).distinct())
    return docs.join(_broadcast(copies), F.col(id_col) == F.col("_copy_id"), "left_anti")
