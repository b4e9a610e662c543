"""Streams of GraphML deliveries, and the jobs that process them as they land.

Deliveries are Parquet files in a landing folder, read by Spark's file
stream source; ``pattern`` picks the files of the delivery table. Files that
arrive late, days after the stamp in their path, are processed like any
other: no watermark drops anything, because every document is a graph of its
own and needs no state across documents. Progress lives in the query's
checkpoint folder, so a restarted job resumes where it stopped, and the
``BatchSink`` keeps replayed micro-batches from repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgraph.plans.ingest import ingest_status, rejections, report_lines
from propgraph.session import cut_lineage
from propgraph.sources.graphml import PIECE_CHARS, GraphMLScan
from propgraph.streaming.batch_sink import BatchSink


def delivery_stream(spark: SparkSession, landing: str, pattern: str = "*.parquet", files_per_batch: int = 16) -> DataFrame:
    """The delivery rows of ``landing`` as a stream, a bounded number of files per micro-batch.

    ``landing`` is a folder or a glob such as ``<folder>/*`` for files in
    dated subfolders; ``pattern`` filters file names.
    """
    sample = spark.read.option("pathGlobFilter", pattern).parquet(landing)
    return (
        spark.readStream.schema(sample.schema)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def table_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int = 16) -> DataFrame:
    """The delivery table ``<base_dir>/<name>`` as a stream, whether it is one file or a folder of part files."""
    files = spark.read.parquet(f"{base_dir}/{name}").inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}"):
        return delivery_stream(spark, base_dir, name, files_per_batch)
    return delivery_stream(spark, f"{base_dir}/{name}", files_per_batch=files_per_batch)


def _run(stream: DataFrame, handler, checkpoint: str, once: bool) -> None:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()


class StreamIngest:
    """Continuous GraphML load: typed tables, per-document status and rejections, appended per batch."""

    def __init__(self, spark: SparkSession, out_dir: str, piece_chars: int = PIECE_CHARS):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.sink = BatchSink(spark, f"{self.out_dir}/tables")
        self.piece_chars = piece_chars

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Load one micro-batch of deliveries."""
        scan = GraphMLScan(batch, self.piece_chars).materialize()
        self.sink.write(
            batch_id,
            {
                "vertices": scan.vertices,
                "edges": scan.edges,
                "status": ingest_status(scan),
                "rejected": rejections(scan),
            },
        )

    def run(self, stream: DataFrame, once: bool = True) -> None:
        """Process ``stream``; with ``once`` the available files are processed and the call returns."""
        _run(stream, self.process, f"{self.out_dir}/checkpoint", once)

    def status(self) -> DataFrame:
        return self.sink.read("status")

    def vertices(self) -> DataFrame:
        return self.sink.read("vertices")

    def edges(self) -> DataFrame:
        return self.sink.read("edges")

    def rejected(self) -> DataFrame:
        return self.sink.read("rejected")


class StreamReport:
    """The report job run continuously: each landed document's route and elevation lines, saved once."""

    def __init__(self, spark: SparkSession, out_dir: str, piece_chars: int = PIECE_CHARS):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.sink = BatchSink(spark, f"{self.out_dir}/output")
        self.piece_chars = piece_chars

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Validate one micro-batch, then append its lines and its rejections."""
        scan = GraphMLScan(batch, self.piece_chars).materialize()
        lines = cut_lineage(report_lines(scan))
        self.sink.write(
            batch_id,
            {"lines": lines, "rejected": rejections(scan)},
            text={
                "b1": lines.where(F.col("result") == F.lit("b1")),
                "b2": lines.where(F.col("result") == F.lit("b2")),
            },
        )

    def run(self, stream: DataFrame, once: bool = True) -> None:
        _run(stream, self.process, f"{self.out_dir}/checkpoint", once)

    def lines(self) -> DataFrame:
        return self.sink.read("lines")

    def rejected(self) -> DataFrame:
        return self.sink.read("rejected")


def run_batches(stream: DataFrame, handler, checkpoint: str, once: bool = True) -> None:
    """Run ``handler(batch, batch_id)`` on each micro-batch of ``stream``."""
    _run(stream, handler, checkpoint, once)
