"""Helpers the operators share: tables by folder, intermediate tables on shared storage, checked broadcasts."""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A side is broadcast only when its rows, counted first, stay at or below this many bytes.
BROADCAST_BYTES = 16 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder of the session; where none is set, one inside the warehouse is."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(
            spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
        )
    return context.getCheckpointDir()


class Workspace:
    """Parquet tables in the shared folder that live as long as the ``with`` block that made them."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/work-{uuid.uuid4().hex}"
        self.stored: list[str] = []
        self.kept: set[str] = set()

    def store(self, df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
        """Write ``df`` once and return it as read back, so that later steps neither repeat nor lose it."""
        path = f"{self.folder}/{name}"
        self.stored.append(name)
        df.write.parquet(path, compression=compression)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """A table of this workspace, or ``df`` read from it, that outlives the workspace."""
        self.kept.add(name)
        return self.spark.read.parquet(f"{self.folder}/{name}") if df is None else df

    def drop(self, name: str) -> None:
        """Delete a table of this workspace that no later step reads."""
        self._delete(f"{self.folder}/{name}")

    def finish(self, df: DataFrame) -> DataFrame:
        """A result that outlives the workspace: a reliable checkpoint, which Spark's cleaner looks after."""
        return df.checkpoint()

    def _delete(self, folder: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Give out a workspace; at the end its tables, which only this call made, go but for those kept."""
    space = Workspace(spark)
    try:
        yield space
    finally:
        for name in space.stored:
            if name not in space.kept:
                space.drop(name)


def broadcast_checked(stored: DataFrame, row_bytes: int) -> DataFrame:
    """Hint a broadcast of a stored table when its counted rows fit; else Spark shuffles and splits hot keys."""
    return F.broadcast(stored) if stored.count() * row_bytes <= BROADCAST_BYTES else stored


def mark_keys(keys: DataFrame, column: str, bits: int) -> np.ndarray:
    """A filter of ``bits`` bits, however many keys there are: see :func:`marked`. ``bits`` is a power of two."""
    bit = F.pmod(column, F.lit(bits)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("own"))
    marks = np.zeros(max(bits, 1 << 15) >> 3, np.uint8)
    # Parts have 32,768 bits each.
    for part, own in parts.collect():
        marks[(part - 1) << 12 : part << 12] = np.frombuffer(own, np.uint8)
    return marks


def marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True for every key that is in the filter, and for a few others."""
    place = keys.view(np.uint64) & np.uint64(8 * len(marks) - 1)
    return (marks[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1).view(bool)


def split_words(text: str | F.Column, separators: str) -> F.Column:
    """The words between runs of ``separators``, after an empty string and before another; null has no words."""
    text = F.col(text) if isinstance(text, str) else text
    return F.split(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")), f"[{separators}]+")


def word_count(text: str) -> F.Column:
    """Number of runs of characters other than space, tab, line feed, VT, FF and CR; 0 for null."""
    return (F.size(split_words(text, r"\x20\x09-\x0D")) - 2).cast("long")
