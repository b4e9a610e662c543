"""Typed graph tables kept current per landing path, by copy-on-write upserts.

Rows are grouped into hash buckets of ``path``. Applying a batch of
deliveries rewrites only the buckets whose current delivery changed, as a
new version folder ``<table>/version=<n>/bucket=<b>``, and records the
changed buckets of the version in a small ``manifest`` table. A reader takes,
for each bucket, its latest committed version from the manifest (at most one
row per bucket) and reads only those folders, by partition pruning, so reads
do not grow with the number of versions; a bucket rewritten with no rows of a
table is empty in it. Nothing is overwritten or deleted: an upsert commits
when its delivery counts, written last, land, so a failed upsert leaves the
previous snapshot intact. Files of old versions can be removed by a later
clean-up.

Tables: ``current`` (path, doc_id, arrived_at), ``vertices`` and ``edges``
(typed rows keyed by path) and ``deliveries`` (per path and version, the
number of deliveries seen, valid or not).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from propgraph.sources.graphml import GraphMLScan

BUCKETS = 64
_TABLES = ("current", "vertices", "edges")


class PathSnapshot:
    """The snapshot stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.buckets = buckets

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("path"), F.lit(self.buckets)).cast("int")

    def _raw(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self._path(name))
        except AnalysisException:
            return None

    def _committed(self) -> DataFrame | None:
        """The versions whose upsert finished: their delivery counts are written last."""
        df = self._raw("deliveries")
        return None if df is None else df.select("version").distinct()

    def _current_versions(self) -> dict[int, int]:
        """For each bucket ever changed, its latest committed version; at most ``buckets`` entries."""
        manifest, committed = self._raw("manifest"), self._committed()
        if manifest is None or committed is None:
            return {}
        rows = (
            manifest.join(committed, "version", "left_semi")
            .groupBy("bucket")
            .agg(F.max("version").alias("version"))
            .collect()
        )
        return {int(r["bucket"]): int(r["version"]) for r in rows}

    def _latest(self, name: str, versions: dict[int, int] | None = None) -> DataFrame | None:
        versions = self._current_versions() if versions is None else versions
        if not versions:
            return None
        df = self._raw(name)
        if df is None:
            return None
        pairs = F.create_map(*[F.lit(x) for b, v in sorted(versions.items()) for x in (b, v)])
        # Only partition columns are named, so the scan reads just the current folders.
        return df.where(F.col("version") == F.try_element_at(pairs, F.col("bucket")))

    def _next_version(self) -> int:
        """One more than any version written, finished or not, so a failed upsert is never mixed in."""
        tops = []
        for name in (*_TABLES, "manifest", "deliveries"):
            df = self._raw(name)
            if df is not None:
                tops.append(df.agg(F.max("version")).first()[0])
        tops = [int(t) for t in tops if t is not None]
        return max(tops) + 1 if tops else 0

    def _version_of(self, batch_id: int) -> int | None:
        """The version that a batch was committed as."""
        df = self._raw("deliveries")
        row = None if df is None else df.where(F.col("batch_id") == batch_id).select("version").first()
        return None if row is None else int(row["version"])

    def apply(self, scan: GraphMLScan, batch_id: int | None = None) -> int:
        """Upsert one batch of deliveries; returns the version written.

        A stream may run a batch again after a failure. A batch whose
        ``batch_id`` is committed already changes nothing.
        """
        done = None if batch_id is None else self._version_of(batch_id)
        if done is not None:
            return done
        version = self._next_version()
        docs = scan.docs.select("doc_id", "path", "arrived_at")
        best = (
            docs.join(scan.valid, "doc_id", "left_semi")
            .groupBy("path")
            .agg(F.max(F.struct("arrived_at", "doc_id")).alias("w"))
            .select("path", F.col("w.doc_id").alias("doc_id"), F.col("w.arrived_at").alias("arrived_at"))
        )
        # The committed versions are resolved once; this upsert reads every table at them.
        versions = self._current_versions()
        current = self._latest("current", versions)
        if current is None:
            winners = best
        else:
            cur = current.select("path", F.struct("arrived_at", "doc_id").alias("cw"))
            winners = best.join(cur, "path", "left").where(
                F.col("cw").isNull() | (F.struct("arrived_at", "doc_id") > F.col("cw"))
            ).select("path", "doc_id", "arrived_at")
        winners = winners.withColumn("bucket", self._bucket()).persist()
        changed = winners.select("bucket").distinct()
        fresh = {
            "current": winners,
            "vertices": _keyed_by_path(scan.vertices, winners),
            "edges": _keyed_by_path(scan.edges, winners),
        }
        for name in _TABLES:
            new = fresh[name].select(*[c for c in fresh[name].columns if c != "version"])
            old = self._latest(name, versions)
            if old is not None:
                kept = (
                    old.join(changed, "bucket", "left_semi")
                    .join(winners.select("path"), "path", "left_anti")
                    .drop("version")
                )
                new = new.unionByName(kept.select(*new.columns))
            new.withColumn("version", F.lit(version)).write.mode("append").partitionBy(
                "version", "bucket"
            ).parquet(self._path(name))
        changed.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(
            self._path("manifest")
        )
        counts = docs.groupBy("path").agg(F.count(F.lit(1)).alias("deliveries"))
        counts = counts.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        counts.withColumn("version", F.lit(version)).withColumn("bucket", self._bucket()).write.mode(
            "append"
        ).partitionBy("version", "bucket").parquet(self._path("deliveries"))
        winners.unpersist()
        return version

    def table(self, name: str) -> DataFrame:
        """The current rows of ``current``, ``vertices`` or ``edges``."""
        df = self._latest(name)
        if df is None:
            raise ValueError("the snapshot is empty")
        return df.drop("version", "bucket")

    def summary(self) -> DataFrame:
        """Per path with a valid delivery: ``path, doc_id, arrived_at, deliveries``."""
        counts = self._raw("deliveries").groupBy("path").agg(F.sum("deliveries").cast("bigint").alias("deliveries"))
        return self.table("current").join(counts, "path", "left").select("path", "doc_id", "arrived_at", "deliveries")


def _keyed_by_path(rows: DataFrame, winners: DataFrame) -> DataFrame:
    """Typed rows of the winning deliveries, keyed by path instead of doc_id."""
    w = winners.select(F.col("doc_id").alias("__doc"), "path", "bucket")
    out = rows.join(w, rows["doc_id"] == w["__doc"], "inner")
    cols = [c for c in rows.columns if c != "doc_id"]
    return out.select("path", *cols, "bucket")
