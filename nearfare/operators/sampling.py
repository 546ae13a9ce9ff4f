"""Reproducible exact-size selection and splits by seeded hash order.

Rows are ordered by ``md5(salt || id)`` (lower-case hex), then by id. Selecting
"the first n rows" of that order with ``orderBy().limit(n)`` would send n rows
through a single task, so instead:

1. every row gets a bucket, the first four hex digits of its hash (65,536
   buckets, a size bound that does not grow with the data);
2. one small aggregation counts rows per bucket, which gives each bucket its
   start position in the global order;
3. a bucket that no cut point falls inside is assigned whole, with no sort;
4. only the few buckets that hold a cut point are ranked, each on its own.

The result is exactly the rows the global order would pick, for any
partitioning or input order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PREFIX_HEX = 4


def hash_order_key(id_col: str, salt: str) -> Column:
    """Lower-case hex md5 of ``salt || id``."""
    return F.md5(F.concat(F.lit(salt), F.col(id_col)))


def floor_fraction(fraction: float, n: int) -> int:
    """``floor(fraction * n)`` with the product taken in double precision."""
    return int(math.floor(float(fraction) * float(n)))


def _hashed(df: DataFrame, id_col: str, salt: str) -> DataFrame:
    h = hash_order_key(id_col, salt)
    return df.withColumns({"_h": h, "_b": F.conv(F.substring(h, 1, _PREFIX_HEX), 16, 10).cast("int")})


def _bucket_starts(hashed: DataFrame) -> list[tuple[int, int, int]]:
    """(bucket, start position, row count) in hash order; at most 65,536 entries."""
    counts = sorted((r[0], r[1]) for r in hashed.groupBy("_b").count().collect())
    out, start = [], 0
    for bucket, count in counts:
        out.append((bucket, start, count))
        start += count
    return out


def hash_segments(df: DataFrame, id_col: str, salt: str, cuts: Sequence[int], column: str = "segment") -> DataFrame:
    """Add ``column`` = number of cut positions ``c`` with ``c <= position``.

    ``position`` is the 0-based place of the row in ``(md5(salt || id), id)`` order;
    with cuts ``[c1, c2]`` segment 0 holds positions below c1, segment 1 those in
    ``[c1, c2)`` and segment 2 the rest. A row passes a cut when its bucket comes
    after the cut's bucket; only rows in a bucket that holds a cut are ranked.
    """
    cuts = sorted(int(c) for c in cuts)
    hashed = _hashed(df, id_col, salt)
    starts = _bucket_starts(hashed)
    # For each cut: the bucket holding position c and the offset of c inside it.
    located = []
    for c in cuts:
        spot = next(((b, c - s) for b, s, n in starts if s <= c < s + n), None)
        located.append(spot if spot is not None else (1 << _PREFIX_HEX * 4, 0))
    split_buckets = sorted({b for b, offset in located if offset > 0})

    def segment(local: Column | None) -> Column:
        total = F.lit(0)
        for b, offset in located:
            passed = F.col("_b") > F.lit(b)
            if local is not None and offset > 0:
                passed = passed | ((F.col("_b") == F.lit(b)) & (local >= F.lit(offset)))
            elif offset == 0:
                passed = F.col("_b") >= F.lit(b)
            total = total + F.when(passed, F.lit(1)).otherwise(F.lit(0))
        return total.cast("int")

    in_split = F.col("_b").isin(split_buckets) if split_buckets else F.lit(False)
    whole = hashed.where(~in_split).withColumn(column, segment(None))
    local = F.row_number().over(Window.partitionBy("_b").orderBy("_h", id_col)) - 1
    ranked = hashed.where(in_split).withColumn("_local", local).withColumn(column, segment(F.col("_local")))
    out_cols = df.columns + [column]
    return whole.select(*out_cols).unionByName(ranked.select(*out_cols))


def hash_positions(df: DataFrame, id_col: str, salt: str, column: str = "position") -> DataFrame:
    """Add the exact 0-based position of every row in ``(md5(salt || id), id)`` order.

    Rows are ranked within their hash bucket (65,536 groups of similar size) and
    offset by the bucket's start, so no task sorts more than its bucket.
    """
    hashed = _hashed(df, id_col, salt)
    starts = _bucket_starts(hashed)
    spark = df.sparkSession
    lookup = F.broadcast(spark.createDataFrame(
        [(b, s) for b, s, _ in starts],
        T.StructType([T.StructField("_b", T.IntegerType()), T.StructField("_start", T.LongType())]),
    ))
    pos = F.col("_start") + F.row_number().over(Window.partitionBy("_b").orderBy("_h", id_col)) - 1
    return hashed.join(lookup, "_b").withColumn(column, pos).select(*df.columns, column)


def take_first_by_hash(df: DataFrame, n: int, id_col: str, salt: str) -> DataFrame:
    """The first ``n`` rows in ``(md5(salt || id), id)`` order."""
    if n <= 0:
        return df.limit(0)
    return hash_segments(df, id_col, salt, [n], "_seg").where(F.col("_seg") == 0).drop("_seg")


def take_fraction(df: DataFrame, fraction: float = 0.01, seed: int = 42, id_col: str = "id", n_rows: int | None = None) -> DataFrame:
    """Exactly ``floor(fraction * N)`` rows chosen by the ``subset:<seed>:`` hash order."""
    n_total = df.count() if n_rows is None else n_rows
    return take_first_by_hash(df, floor_fraction(fraction, n_total), id_col, f"subset:{seed}:")


def sample_exact(df: DataFrame, n: int, seed: int = 42, id_col: str = "id") -> DataFrame:
    """Exactly ``n`` rows without replacement, by the ``split:<seed>:`` hash order."""
    return take_first_by_hash(df, n, id_col, f"split:{seed}:")


def subtract_rows(df: DataFrame, remove: DataFrame) -> DataFrame:
    """Rows of ``df`` equal to no row of ``remove`` (all columns, nulls equal).

    Every copy of a matching row goes; other rows keep all their copies.
    """
    cond = None
    for c in df.columns:
        term = df[c].eqNullSafe(remove[c])
        cond = term if cond is None else cond & term
    return df.join(remove, cond, "left_anti")


def test_size(m: int, train_fraction: float = 0.8) -> int:
    return m - floor_fraction(train_fraction, m)


def split_sides(subset: DataFrame, train_fraction: float = 0.8, seed: int = 42, id_col: str = "id", m: int | None = None) -> DataFrame:
    """Tag each subset row with ``side`` 'test' (drawn first) or 'train'."""
    m = subset.count() if m is None else m
    seg = hash_segments(subset, id_col, f"split:{seed}:", [test_size(m, train_fraction)], "_seg")
    side = F.when(F.col("_seg") == 0, F.lit("test")).otherwise(F.lit("train"))
    return seg.withColumn("side", side).drop("_seg")


def train_test_split(subset: DataFrame, train_fraction: float = 0.8, seed: int = 42, id_col: str = "id", m: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Exact-size disjoint (train, test); the test side is the first ``m - floor(0.8 m)`` rows."""
    sides = split_sides(subset, train_fraction, seed, id_col, m)
    train = sides.where(F.col("side") == "train").drop("side")
    test = sides.where(F.col("side") == "test").drop("side")
    return train, test


def split_three_ways(subset: DataFrame, train_fraction: float = 0.6, outer_train_fraction: float = 0.8, seed: int = 42, id_col: str = "id", m: int | None = None) -> DataFrame:
    """Tag rows 'test', 'validation' or 'train' by one hash order.

    Test is the same first ``m - floor(0.8 m)`` rows as the two-way split, then
    ``floor(0.8 m) - floor(0.6 m)`` validation rows, then ``floor(0.6 m)`` train rows.
    """
    m = subset.count() if m is None else m
    c1 = test_size(m, outer_train_fraction)
    c2 = m - floor_fraction(train_fraction, m)
    seg = hash_segments(subset, id_col, f"split:{seed}:", [c1, c2], "_seg")
    side = F.when(F.col("_seg") == 0, "test").when(F.col("_seg") == 1, "validation").otherwise("train")
    return seg.withColumn("side", side).drop("_seg")


def hash_folds(df: DataFrame, folds: int = 5, seed: int = 42, id_col: str = "id") -> DataFrame:
    """Add ``fold`` = position % folds in the ``fold:<seed>:`` hash order."""
    pos = hash_positions(df, id_col, f"fold:{seed}:", "_p")
    return pos.withColumn("fold", F.pmod(F.col("_p"), F.lit(folds)).cast("int")).drop("_p")
