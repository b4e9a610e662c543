"""Session helpers: settings for local runs and shared folders for lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, partitions: int | None = None, app: str = "propgraph") -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", str(partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    This is the folder named by ``spark.checkpoint.dir`` (or set on the
    context). A local session that names none uses a
    ``_checkpoints`` folder in its warehouse; on a cluster the setting is
    required.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf and not spark.sparkContext.master.startswith(("local[", "local-cluster")) and spark.sparkContext.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not conf:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        conf = f"{warehouse.rstrip('/')}/_checkpoints"
    spark.sparkContext.setCheckpointDir(conf)
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and forget its lineage.

    Iterative jobs call this so their plans stay flat and lost executors
    never force a recomputation from the start.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder, for outputs a job stages."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def store_rows(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written below the shared checkpoint folder as a compressed table, and read from there.

    Like ``cut_lineage``, but it takes far less room for long texts and nested rows, and
    readers load only the columns they need. Row groups are small and their size is
    tested every few rows, so that a task never holds many rows of a megabyte at once.
    """
    path = scratch_folder(rows.sparkSession, name)
    rows.write.options(**{"compression": "zstd", "parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 8}).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
