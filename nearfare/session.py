"""Session-level helpers: table loading, lineage cuts and size-checked broadcasts."""

from __future__ import annotations

import math
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count we are willing to ship to every executor as a broadcast.
# The check runs on the actual data (a count), never on an estimate.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Rows of one task, about, where it must remember most of what it reads.
TASK_ROWS = 1 << 18


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any.

    ``spark.checkpoint.dir`` is read from the session; it is never invented here,
    because a machine-local folder would break on a cluster.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage of a DataFrame that several later actions reuse.

    Uses a reliable checkpoint in the session's shared checkpoint folder, so the
    result survives the loss of an executor. Without a configured folder the
    DataFrame is returned unchanged and Spark recomputes it from its (deterministic)
    lineage when needed.
    """
    if checkpoint_dir(df.sparkSession) is None:
        return df
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when a count proves it has at most ``max_rows`` rows.

    Beyond that bound the DataFrame is returned as is and Spark plans a shuffled
    join, with adaptive execution splitting skewed partitions.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def task_count(df: DataFrame) -> int:
    """So many tasks that each gets about :data:`TASK_ROWS` rows of ``df`` at most, so that memory doesn't grow with the table."""
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / TASK_ROWS))


def write_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` and return the written table.

    With a ``path`` the rows are written there as Parquet and read back (the path
    must not exist yet; nothing already there is replaced); without one they go
    to a new folder below the session's checkpoint folder, or else its warehouse.
    """
    if path is None:
        shared = checkpoint_dir(df.sparkSession) or df.sparkSession.conf.get("spark.sql.warehouse.dir")
        path = f"{shared}/table-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
