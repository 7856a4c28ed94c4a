"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row bounds under which a side table is broadcast; above them the join shuffles.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def work_dir(spark: SparkSession) -> str:
    """Shared folder for stage outputs: the cluster's ``spark.checkpoint.dir``.

    Stage outputs must survive the loss of any executor and be visible to all
    of them, so they go under the checkpoint folder the deployment names.  A
    folder set with ``SparkContext.setCheckpointDir`` is used when the setting
    is absent.  Only a local-mode session, whose tasks all run on one machine,
    falls back to a folder of its own application.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        # One machine runs every task, so a folder of this application is shared.
        folder = f"{tempfile.gettempdir()}/workgauge-{sc.applicationId}"
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise ValueError(
        "no shared work folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder every executor can reach"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() write under the configured work folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_dir(spark) + "/checkpoints")


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small derived table with a reliable checkpoint."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write a large derived table to the work folder in compressed columns and read it back."""
    path = f"{work_dir(df.sparkSession)}/stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES,
             row_bytes=None) -> bool:
    """Whether a table fits into every executor and the driver.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap on large
    inputs.  ``row_bytes`` (a column expression, default a fixed 64 bytes per
    row) estimates each row's size, so wide rows such as word vectors are
    bounded by bytes as well as by rows.
    """
    size = row_bytes if row_bytes is not None else F.lit(64)
    probe = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("b")).first()
    return probe["n"] <= max_rows and (probe["b"] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                       max_bytes: int = MAX_BROADCAST_BYTES, row_bytes=None) -> DataFrame:
    """Hint a broadcast only when the table is proven small (:func:`is_small`); otherwise leave the join to shuffle."""
    return F.broadcast(df) if is_small(df, max_rows, max_bytes, row_bytes) else df


def spread_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-spread rows over the session's parallelism when the scan gives fewer tasks.

    Text work is CPU-bound per row.  A large input already arrives in many
    splits and is left alone (no shuffle); a small file with a single row
    group would otherwise be chunked by one task.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)
