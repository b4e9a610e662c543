"""An exactly-once, append-only sink for ``foreachBatch``.

A micro-batch may run again after a failure, with the same batch id. Each
run writes its tables under ``<table>/batch_id=<id>/attempt=<uuid>`` and
then a commit marker; readers keep, for every batch id, the committed
attempt with the smallest attempt id. A replayed batch therefore never
duplicates rows, and nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BatchSink:
    """Tables appended one micro-batch at a time under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, batch_id: int, tables: dict[str, DataFrame], text: dict[str, DataFrame] | None = None) -> None:
        """Write one batch's tables (Parquet) and text folders, then commit the attempt."""
        # A letter first, so partition discovery always reads the id as text.
        attempt = "a" + uuid.uuid4().hex
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{self._path(name)}/batch_id={batch_id}/attempt={attempt}")
        for name, df in (text or {}).items():
            df.select("line").write.mode("errorifexists").text(f"{self._path(name)}/batch_id={batch_id}/attempt={attempt}")
        marker = self.spark.createDataFrame([(batch_id,)], "committed bigint")
        marker.coalesce(1).write.mode("errorifexists").parquet(
            f"{self._path('_commits')}/batch_id={batch_id}/attempt={attempt}"
        )

    def _committed(self) -> DataFrame:
        commits = self.spark.read.parquet(self._path("_commits"))
        return commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """All committed rows of a Parquet table, one attempt per batch."""
        reader = self.spark.read
        df = reader.parquet(self._path(name))
        keep = self._committed()
        out = df.join(keep, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")
        if schema is not None:
            out = out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        return out

    def read_text(self, name: str) -> DataFrame:
        """All committed lines of a text folder: ``line``."""
        df = self.spark.read.text(self._path(name))
        keep = self._committed()
        return df.join(keep, ["batch_id", "attempt"], "left_semi").select(F.col("value").alias("line"))
