"""Pack documents into token sequences of a fixed length with next to no padding.

Long documents fill whole sequences of their own; the rest of each document is a
piece shorter than a sequence. Most pieces are placed uncut, by cutting-stock
patterns over a histogram of their lengths: documents are ranked within their
length class, and ranks map to places in the patterns. A small share of the
documents is poured into the gaps that remain, cut where a gap ends; what is left
of it fills whole sequences, and its last tokens short ones of 2^n tokens, which
need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propgraph.llm.cutting_stock import plan_patterns
from propgraph.llm.running_totals import running_totals
from propgraph.llm.word_codes import encode_words
from propgraph.session import cut_lineage, scratch_folder

#: Length classes of pieces; a class spans a sequence's length divided by this.
CLASSES = 128
#: Documents up to which the list of cuts is broadcast to the stored tokens.
BROADCAST_DOCUMENTS = 1_000_000


def _encode(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, ids, start in encode_words(batch.column("text"), tokenizer_json, end_id):
            n = len(start) - 1
            data = ids.astype("<u4" if ids.max(initial=0) >> 16 else "<u2")
            tokens = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((start * data.itemsize).astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id")[first : first + n], pa.array(np.diff(start)), pa.array(np.full(n, data.itemsize, np.int32)), tokens], ["id", "n", "width", "tokens"]
            )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"]
    for batch in batches:
        for first in range(0, len(batch), 500):
            out: list[tuple] = []
            for row in batch.slice(first, 500).to_pylist():
                ids = np.frombuffer(row["tokens"], f"<u{row['width']}").astype("<u4")
                out += [(row["id"], c["start"], c["length"], row["n"], c["sequence_id"], c["offset"], ids[c["start"] : c["start"] + c["length"]].tobytes()) for c in row["cuts"]]
            kinds = [pa.int64()] * 6 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], k) for i, k in enumerate(kinds)], names)


def _plan(pieces: DataFrame, room: int) -> tuple[float, list[tuple[np.ndarray, int]], int]:
    """The share of pieces to pour, the patterns for the others, and the gaps that these leave."""
    unit = room // CLASSES
    count, total = pieces.agg(F.count("*"), F.coalesce(F.sum("rest"), F.lit(0))).first()
    share = min(1.0, 0.7 * unit * count / max(1, total) + 4 / max(1, count) ** 0.5)
    while True:
        sums = pieces.groupBy("class").agg(
            F.count(F.when(F.col("draw") >= share, 1)).alias("n"), F.coalesce(F.sum(F.when(F.col("draw") >= share, F.col("rest"))), F.lit(0)).alias("tokens")
        ).collect()
        demand = np.zeros(CLASSES, np.int64)
        for row in sums:
            demand[row["class"] - 1] = row["n"]
        placed = sum(row["tokens"] for row in sums)
        patterns = plan_patterns(demand)
        gaps = room * sum(n for _, n in patterns) - placed
        if total - placed >= gaps:
            return share, patterns, gaps
        share = min(1.0, 1.5 * share)


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, room: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece of every document with its place.

    Returns ``id, start, length, doc_tokens, sequence_id, offset, tokens``: the
    piece's first token and length within its document (whose ``doc_tokens``
    include the closing ``end_id``), its sequence and place there, and its ids as
    little-endian unsigned 32-bit integers. Pieces of a sequence follow one
    another without a gap from 0. A null text counts as empty and is packed as
    its ``end_id``. ``room`` must be a power of two of at least 128.
    """
    spark = docs.sparkSession
    path = scratch_folder(spark, "packed-tokens")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    encoded = texts.mapInArrow(lambda b: _encode(b, tokenizer_json, end_id), "id long, n long, width int, tokens binary")
    encoded.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)

    lengths = stored.select("row", F.expr(f"n div {room}").alias("full"), (F.col("n") % room).alias("rest")).withColumn("draw", F.pmod(F.xxhash64("row"), F.lit(1 << 20)) / (1 << 20))
    lengths = cut_lineage(lengths.withColumn("class", F.ceil(F.col("rest") / (room // CLASSES)).cast("int")))
    pieces = lengths.where("rest > 0")
    share, patterns, gaps = _plan(pieces, room)
    planned = sum(n for _, n in patterns)

    # Ranks of a class map to the places of its length in the patterns.
    places, taken, sequence = [], np.zeros(CLASSES, np.int64), 0
    for pattern, copies in patterns:
        for c in np.flatnonzero(pattern).tolist():
            per = int(pattern[c])
            places.append((c + 1, int(taken[c]), int(taken[c]) + per * copies, per, sequence))
            taken[c] += per * copies
        sequence += copies
    layout = spark.createDataFrame(places, "class int, low long, high long, per long, first long")
    ranked = running_totals(pieces.where(F.col("draw") >= share).withColumn("one", F.lit(1)), "row", ["one"], "class")
    set_out = ranked.join(F.broadcast(layout), "class").where("one_before >= low and one_before < high").withColumn("sequence_id", F.expr("first + (one_before - low) div per"))
    inside = Window.partitionBy("sequence_id").orderBy("class", "row")
    set_out = cut_lineage(
        set_out.select("row", F.col("full") * room, "rest", "sequence_id", F.coalesce(F.sum("rest").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).toDF(
            "row", "start", "length", "sequence_id", "offset"
        )
    )

    # The other pieces form one line of tokens, and so do the gaps they go to.
    lines = running_totals(lengths.withColumn("poured", F.when(F.col("draw") < share, F.col("rest")).otherwise(0)), "row", ["full", "poured"])
    lines = cut_lineage(lines)
    surplus = (lines.agg(F.sum("poured")).first()[0] or 0) - gaps
    whole, last = divmod(surplus, room)
    short = [1 << bit for bit in reversed(range(room.bit_length() - 1)) if last >> bit & 1]
    free = set_out.groupBy("sequence_id").agg(F.sum("length").alias("used")).select("sequence_id", "used", (room - F.col("used")).alias("gap")).where("gap > 0")
    free = free.unionAll(spark.range(planned, planned + whole).select("id", F.lit(0).cast("long"), F.lit(room).cast("long")))
    free = free.unionAll(spark.createDataFrame([(planned + whole + i, 0, size) for i, size in enumerate(short)], "sequence_id long, used long, gap long"))
    free = running_totals(free, "sequence_id", ["gap"])

    def cells(low: str, size: str) -> Column:
        return F.explode(F.sequence(F.expr(f"{low} div {room}"), F.expr(f"({low} + {size} - 1) div {room}")))

    wanting = lines.where("poured > 0").select("row", "full", "poured", "poured_before", cells("poured_before", "poured").alias("cell"))
    offered = free.select("sequence_id", "used", "gap", "gap_before", cells("gap_before", "gap").alias("cell"))
    begin, end = F.greatest("poured_before", "gap_before"), F.least(F.col("poured_before") + F.col("poured"), F.col("gap_before") + F.col("gap"))
    poured = wanting.join(offered, "cell").withColumns({"begin": begin, "end": end}).where(f"begin < end and begin div {room} = cell")
    poured = poured.select(
        "row", (F.col("full") * room + F.col("begin") - F.col("poured_before")).alias("start"), (F.col("end") - F.col("begin")).alias("length"),
        "sequence_id", (F.col("used") + F.col("begin") - F.col("gap_before")).alias("offset"),
    )
    long = lines.where("full > 0").select("row", "full_before", F.explode(F.sequence(F.lit(0).cast("long"), F.col("full") - 1)).alias("k"))
    long = long.select("row", F.col("k") * room, F.lit(room).cast("long"), F.col("full_before") + F.col("k") + planned + whole + len(short), F.lit(0).cast("long"))

    cuts = set_out.unionAll(poured).unionAll(long).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "sequence_id", "offset"))).alias("cuts"))
    cuts = cut_lineage(cuts)
    few = cuts.count() <= BROADCAST_DOCUMENTS
    return stored.join(F.broadcast(cuts) if few else cuts, "row").select("id", "n", "width", "tokens", "cuts").mapInArrow(
        _cut, "id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"
    )
