"""Split a table into shards of limited size by extendible hashing.

Every row has a hash code. A shard is named by the first bits of the codes it
holds, and only a shard above the limit is split on one more bit. The sizes are
summed once over short prefixes; the directory of shards is found on these sums,
and only the rows of prefixes that are still too large need longer ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propgraph.session import cut_lineage

#: Bits of a code: first of the key's hash, then of a row number, which splits repeated keys.
KEY_BITS, ROW_BITS = 40, 22
CODE_BITS = KEY_BITS + ROW_BITS
#: Bits that a pass looks further than an even split would need.
SPARE_BITS = 4


def _prefix(code: str, depth: Column | int) -> Column:
    """The first ``depth`` bits of a code as a number."""
    return F.call_function("shiftright", F.col(code), (F.lit(CODE_BITS) - depth).cast("int"))


def assign_shards(docs: DataFrame, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_bytes, shard, depth`` for every row; the texts of a shard have ``limit`` bytes at most.

    ``shard`` is the shard's prefix in binary digits, of which it has ``depth``;
    a table within the limit is the one shard of the empty prefix. A row above
    the limit by itself gets a shard of its own, named by its whole code. A null
    text has 0 bytes. Rows with equal or null ids stay together only as far as
    they fit.
    """
    key = F.call_function("shiftrightunsigned", F.xxhash64(id_col), F.lit(64 - KEY_BITS))
    row = F.call_function("shiftrightunsigned", F.xxhash64(F.monotonically_increasing_id()), F.lit(64 - ROW_BITS))
    rows = cut_lineage(docs.select(F.col(id_col), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), (key * (1 << ROW_BITS) + row).alias("code")))

    large = F.col("n_bytes") > limit
    placed = rows.where(large).select(id_col, "n_bytes", "code", F.lit(CODE_BITS).alias("depth"))
    pending = rows.where(~large)
    total = pending.agg(F.sum("n_bytes")).first()[0] or 0
    reach = min(CODE_BITS, SPARE_BITS + max(0, math.ceil(math.log2(max(1, total) / limit))))
    shallowest = 0
    while True:
        cells = pending.groupBy(_prefix("code", reach).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"))
        parents = cells.withColumn("depth", F.explode(F.sequence(F.lit(shallowest), F.lit(reach)))).withColumn(
            "parent", F.call_function("shiftright", F.col("cell"), F.lit(reach) - F.col("depth"))
        )
        fitting = parents.groupBy("depth", "parent").agg(F.sum("n_bytes").alias("total")).where(F.col("total") <= limit)
        directory = cut_lineage(
            parents.join(fitting, ["depth", "parent"], "left").groupBy("cell").agg(F.min(F.when(F.col("total").isNotNull() | (F.col("depth") == CODE_BITS), F.col("depth"))).alias("depth"))
        )
        found = pending.withColumn("cell", _prefix("code", reach)).join(directory, "cell")
        placed = placed.unionAll(found.where("depth is not null").select(id_col, "n_bytes", "code", "depth"))
        if directory.where("depth is null").isEmpty():
            break
        pending = cut_lineage(found.where("depth is null").select(id_col, "n_bytes", "code"))
        shallowest, reach = reach + 1, min(CODE_BITS, reach + 2 * SPARE_BITS)
    digits = F.substring(F.lpad(F.bin("code"), CODE_BITS, "0"), F.lit(1), F.col("depth"))
    return placed.select(id_col, "n_bytes", digits.alias("shard"), "depth")
