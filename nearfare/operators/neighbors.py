"""Exact k-nearest-neighbour search over DataFrames.

A neighbour of a query row is a training row with fewer than k training rows
strictly closer, i.e. ``rank() <= k`` over the query's pairs ordered by distance.
Every row tied at the k-th distance is therefore kept. Ranking once at the
largest k answers every smaller k as a filter on the rank.

Pair scoring never shuffles the pairs themselves:

* when a count proves the training side small enough to broadcast, the query
  side is hash-partitioned by its id and joined to the broadcast training rows;
  the per-query window then needs no exchange at all;
* otherwise Spark forms a partitioned product of the two sides and a partial
  ``WindowGroupLimit`` trims every task to about k rows per query before the
  only shuffle.

:mod:`nearfare.operators.pruned` adds a grid-pruned strategy that scores only
candidate pairs and stays exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearfare.functions.distance import Side, prefixed
from nearfare.functions.rounding import mean_prediction, to_cents_value
from nearfare.session import DEFAULT_BROADCAST_ROWS

#: Rows of either side in a block of pairs.
BLOCK_TRAIN, BLOCK_TEST = 1 << 14, 1 << 12

PAIR_COLUMNS = ["query_id", "neighbor_id", "actual", "neighbor_label", "dist"]

Distance = Callable[[Side, Side], Column]


def side_columns(df: DataFrame, prefix: str, id_col: str, label_col: str | None, columns: Sequence[str]) -> DataFrame:
    """Project one side of the pair table: id, label and features under ``prefix``."""
    sel = [F.col(id_col).alias(f"{prefix}id")]
    if label_col is not None:
        sel.append(F.col(label_col).alias(f"{prefix}label"))
    sel += [F.col(c).alias(f"{prefix}{c}") for c in columns]
    return df.select(*sel)


def _target_partitions(spark, rows: int) -> int:
    parallelism = spark.sparkContext.defaultParallelism
    return max(1, min(rows, 4 * parallelism))


def cross_pairs(
    test: DataFrame,
    train: DataFrame,
    columns: Sequence[str],
    id_col: str = "id",
    label_col: str | None = "label",
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    train_rows: int | None = None,
    test_rows: int | None = None,
) -> DataFrame:
    """Every (query, training) row pair, query columns prefixed ``q_``, training ``n_``."""
    q = side_columns(test, "q_", id_col, label_col, columns)
    n = side_columns(train, "n_", id_col, label_col, columns)
    n_train = train.count() if train_rows is None else train_rows
    if n_train <= broadcast_rows:
        n_test = test.count() if test_rows is None else test_rows
        q = q.repartition(_target_partitions(test.sparkSession, n_test), "q_id")
        return q.crossJoin(F.broadcast(n))
    return q.crossJoin(n.hint("shuffle_replicate_nl"))


def blocked_pairs(test: DataFrame, train: DataFrame, columns: Sequence[str], train_rows: int, test_rows: int, id_col: str = "id", label_col: str | None = "label") -> DataFrame:
    """The pairs of :func:`cross_pairs`, dealt so that a partition holds one block of rows of each side.

    A block's ids fit the dictionary of a Parquet column, so a written pair takes a few bits for
    each id and not its text, however many pairs there are.
    """
    q = side_columns(test, "q_", id_col, label_col, columns)
    n = side_columns(train, "n_", id_col, label_col, columns).withColumn("n_block", F.lit(0))
    train_blocks = max(1, math.ceil(train_rows / BLOCK_TRAIN))
    test_blocks = max(1, math.ceil(test_rows / BLOCK_TEST), math.ceil(_target_partitions(test.sparkSession, test_rows) / train_blocks))
    if train_blocks > 1:
        n = n.withColumn("n_block", F.pmod(F.xxhash64("n_id"), F.lit(train_blocks)).cast("int"))
    q = q.withColumn("q_block", F.explode(F.sequence(F.lit(0), F.lit(train_blocks - 1))))
    place = F.col("q_block") * test_blocks + F.pmod(F.xxhash64("q_id"), F.lit(test_blocks)).cast("int")
    q = q.repartitionById(train_blocks * test_blocks, place)
    n = F.broadcast(n) if train_rows <= DEFAULT_BROADCAST_ROWS else n
    return q.join(n, F.col("q_block") == F.col("n_block")).drop("q_block", "n_block")


def pair_table(pairs: DataFrame, distance: Distance, label: bool = True) -> DataFrame:
    """Score a ``q_``/``n_`` pair table: query_id, neighbor_id, actual, neighbor_label, dist."""
    cols = [F.col("q_id").alias("query_id"), F.col("n_id").alias("neighbor_id")]
    if label:
        cols += [F.col("q_label").alias("actual"), F.col("n_label").alias("neighbor_label")]
    cols.append(distance(prefixed("q_"), prefixed("n_")).alias("dist"))
    return pairs.select(*cols)


def pair_distances(
    test: DataFrame,
    train: DataFrame,
    distance: Distance,
    columns: Sequence[str],
    id_col: str = "id",
    label_col: str | None = "label",
    **kwargs,
) -> DataFrame:
    """All test x train pairs with their distance and both labels."""
    return pair_table(cross_pairs(test, train, columns, id_col, label_col, **kwargs), distance, label_col is not None)


# Above this many test x train pairs the grid-pruned search replaces the full scan.
SCAN_PAIR_LIMIT = 20_000_000


def ranked_neighbors(
    test: DataFrame,
    train: DataFrame,
    distance: Distance,
    columns: Sequence[str],
    k_max: int,
    numeric: Sequence[str] = (),
    lower_bound_weight: float | None = None,
    id_col: str = "id",
    label_col: str | None = "label",
    train_rows: int | None = None,
    test_rows: int | None = None,
    strategy: str = "auto",
) -> DataFrame:
    """Neighbour pairs with ``rank <= k_max`` for every test row, exactly.

    ``strategy`` is ``'scan'`` (score every pair), ``'grid'`` (two-pass grid
    search of :mod:`nearfare.operators.pruned`; needs ``lower_bound_weight``) or
    ``'auto'``: the grid once the pair count passes :data:`SCAN_PAIR_LIMIT`.
    """
    n_train = train.count() if train_rows is None else train_rows
    n_test = test.count() if test_rows is None else test_rows
    k_max = max(k_max, 1)
    if strategy == "auto":
        big = n_train * n_test > SCAN_PAIR_LIMIT and n_train > 4 * k_max
        strategy = "grid" if big and lower_bound_weight and numeric else "scan"
    if strategy == "grid":
        from nearfare.operators.pruned import pruned_neighbors

        return pruned_neighbors(
            test, train, columns, numeric, distance, k_max, lower_bound_weight, id_col, label_col, train_rows=n_train
        )
    pairs = pair_distances(test, train, distance, columns, id_col, label_col, train_rows=n_train, test_rows=n_test)
    return rank_neighbors(pairs, k_max)


def rank_neighbors(pairs: DataFrame, k_max: int) -> DataFrame:
    """Pairs with ``rank <= k_max`` per query, ``rank = 1 + #pairs strictly closer``.

    Pairs without a distance (null or NaN) are never neighbours.
    """
    w = Window.partitionBy("query_id").orderBy("dist")
    scored = pairs.where(F.col("dist").isNotNull() & ~F.isnan("dist"))
    return scored.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= F.lit(k_max))


def top_k_per_key(pairs: DataFrame, k: int) -> DataFrame:
    """At most k pairs per query by (dist, neighbor_id); ``rank`` is the 1-based position."""
    w = Window.partitionBy("query_id").orderBy("dist", "neighbor_id")
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))


def k_table(spark, ks: Sequence[tuple[int, int]]) -> DataFrame:
    """Small table of (k_requested, k) pairs."""
    schema = T.StructType([T.StructField("k_requested", T.IntegerType()), T.StructField("k", T.IntegerType())])
    return spark.createDataFrame([(int(a), int(b)) for a, b in ks], schema)


def effective_ks(ks: Sequence[int], train_rows: int) -> list[tuple[int, int]]:
    """(K, min(K, train rows)) for every requested K."""
    return [(int(k), int(min(k, train_rows))) for k in ks]


def _k_array(ks: Sequence[tuple[int, int]]) -> Column:
    return F.array(*[F.struct(F.lit(a).alias("k_requested"), F.lit(b).alias("k")) for a, b in ks])


def with_ks(df: DataFrame, ks: Sequence[tuple[int, int]]) -> DataFrame:
    """One copy of every row per requested K, with ``k_requested`` and effective ``k``."""
    return df.withColumn("_kk", F.explode(_k_array(ks))).withColumns(
        {"k_requested": F.col("_kk.k_requested"), "k": F.col("_kk.k")}
    ).drop("_kk")


def neighbors_for_ks(ranked: DataFrame, ks: Sequence[tuple[int, int]]) -> DataFrame:
    """Expand ranked pairs to one row per (k_requested, pair) with ``rank <= k``."""
    return with_ks(ranked, ks).where(F.col("rank") <= F.col("k"))


def neighbor_summary(ranked_k: DataFrame, keys: Sequence[str] = ("k_requested", "query_id")) -> DataFrame:
    """Per query (and k): neighbour count, label sum and the k-th distance.

    A row is one neighbour, or a profile of ``weight`` equal ones with the sum of their labels.
    """
    merged = "weight" in ranked_k.columns
    return ranked_k.groupBy(*keys).agg(
        (F.sum("weight") if merged else F.count(F.lit(1))).alias("neighbor_count"),
        F.sum("label_sum" if merged else "neighbor_label").alias("label_sum"),
        F.max("dist").alias("kth_distance"),
    )


def predictions(
    test: DataFrame,
    ranked: DataFrame,
    ks: Sequence[tuple[int, int]],
    id_col: str = "id",
    label_col: str | None = "label",
    extra: Sequence[str] = (),
) -> DataFrame:
    """One row per (k_requested, test row): rounded actual and prediction, count, radius, error.

    Test rows with no neighbours (k = 0, or no scorable pair) keep a row with a
    null prediction and a zero count.
    """
    return summary_predictions(test, neighbor_summary(neighbors_for_ks(ranked, ks)), ks, id_col, label_col, extra)


def summary_predictions(
    test: DataFrame,
    summary: DataFrame,
    ks: Sequence[tuple[int, int]],
    id_col: str = "id",
    label_col: str | None = "label",
    extra: Sequence[str] = (),
) -> DataFrame:
    """The :func:`predictions` from a :func:`neighbor_summary` per (k_requested, query)."""
    base_cols = [F.col(id_col).alias("query_id")] + ([F.col(label_col).alias("_label")] if label_col else []) + [F.col(c) for c in extra]
    base = with_ks(test.select(*base_cols), ks)
    joined = base.join(summary, ["k_requested", "query_id"], "left")
    out = joined.select(
        "k_requested", "k", "query_id",
        *([to_cents_value(F.col("_label")).alias("actual")] if label_col else []),
        mean_prediction(F.col("label_sum"), F.col("neighbor_count")).alias("prediction"),
        F.coalesce(F.col("neighbor_count"), F.lit(0)).cast("long").alias("neighbor_count"),
        F.col("kth_distance"),
        *extra,
    )
    if label_col:
        out = out.withColumn("abs_error", F.abs(F.col("actual") - F.col("prediction")))
    return out


def plurality_vote(ranked_k: DataFrame, keys: Sequence[str], label: str = "neighbor_label") -> DataFrame:
    """Most common neighbour label per key; a tied vote goes to the smallest label."""
    return ranked_k.groupBy(*keys).agg(
        F.mode(label, deterministic=True).alias("predicted"),
        F.count(F.lit(1)).alias("neighbor_count"),
    )
