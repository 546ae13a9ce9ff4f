"""Exact k-nearest neighbours without scoring every pair: a grid search in two passes.

The distances used here are bounded below by their numeric part along any one
feature: ``dist(q, t) >= w * |q_g - t_g|`` (``w`` is the numeric weight). So a
training row can only be among a query's neighbours if it is close along every
grid feature, which turns exact kNN into equi-joins on grid cells:

* The grid covers the few numeric features with the widest spread. Cells are
  cubes whose side comes from robust percentiles of the training side, sized so
  that a cell holds about ``k`` training rows; cells shrink as the data grows.
* **Pass 1.** Each query meets every training row in its own cell and the
  adjacent cells (``3 ** D`` cells). Let ``d_k`` be the k-th smallest distance
  there and ``m`` the query's distance to the edge of that block of cells along
  the nearest grid feature. Any row outside the block is at least ``w * m`` away,
  so when ``d_k < w * m`` every row within ``d_k`` (ties included) is inside the
  block and the block's ranks are the exact global ranks. Most queries finish here.
* **Pass 2.** For the remaining queries ``d_k`` is still a valid radius (any k
  rows bound the k-th nearest distance); the query is expanded to every cell
  within ``d_k / w`` along each grid feature and joined again. A query whose
  block held fewer than k rows is expanded to all cells.

Per-query ranking uses ``rank() <= k``, which Spark trims with a partial
``WindowGroupLimit`` before the shuffle, so only about k pairs per query and
task move over the network. A crowded cell is an ordinary skewed join partition,
which adaptive execution splits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearfare.operators.neighbors import pair_distances, rank_neighbors
from nearfare.functions.distance import prefixed
from nearfare.session import materialize

# Relative and absolute slack on every bound, so float rounding of a distance
# can never move a true neighbour outside the searched cells.
_SLACK = 1e-6


def _side(df: DataFrame, prefix: str, id_col: str, label_col: str | None, columns: Sequence[str]) -> DataFrame:
    sel = [F.col(id_col).alias(f"{prefix}id")]
    if label_col is not None:
        sel.append(F.col(label_col).alias(f"{prefix}label"))
    return df.select(*sel, *[F.col(c).alias(f"{prefix}{c}") for c in columns])


def choose_grid(
    train: DataFrame, numeric: Sequence[str], k: int, train_rows: int, dims: int = 4
) -> list[tuple[str, float, float]]:
    """Grid features with origin and cell side, from one aggregation of the training side.

    Takes up to ``dims`` features with the widest 10th-90th percentile range (so
    a few far-off values, such as zero-filled gaps, do not widen the cells) and
    one cell side for all of them.
    """
    aggs = [F.percentile_approx(F.col(c).cast("double"), [0.1, 0.9], 1000).alias(f"p_{c}") for c in numeric]
    row = train.agg(*aggs).first()
    spread = []
    for c in numeric:
        p = row[f"p_{c}"]
        if p and p[0] is not None and p[1] is not None and math.isfinite(p[1] - p[0]) and p[1] > p[0]:
            spread.append((p[1] - p[0], c, p[0]))
    spread.sort(reverse=True)
    chosen = spread[:dims]
    if not chosen:
        return []
    # The distance weighs every feature alike, so cells are cubes: one side for all
    # features, sized so that the box spanned by the ranges holds about
    # train_rows / k cells.
    volume = math.prod(width for width, _, _ in chosen)
    cells = max(1.0, train_rows / max(k, 1))
    side = (volume / cells) ** (1.0 / len(chosen))
    return [(c, lo, side) for _, c, lo in chosen]


def _index(x: Column, origin: float, side: float) -> Column:
    return F.floor((x.cast("double") - F.lit(origin)) / F.lit(side)).cast("long")


def _cell_key(grid, bounds) -> Callable[[str], Column]:
    """A join key per cell: one exact 64-bit number when the index ranges allow it.

    Indices within the training range map one-to-one onto ``sum((i - min) * stride)``;
    if that range does not fit in 62 bits the key is the struct of indices.
    """
    strides, stride = {}, 1
    for g, *_ in grid:
        strides[g] = stride
        stride *= int(bounds[f"mx_{g}"]) - int(bounds[f"mn_{g}"]) + 1
    if stride >= 1 << 62:
        return lambda prefix: F.struct(*[F.col(f"{prefix}{g}").alias(g) for g, *_ in grid])

    def key(prefix: str) -> Column:
        total = F.lit(0).cast("long")
        for g, *_ in grid:
            total = total + (F.col(f"{prefix}{g}") - F.lit(int(bounds[f"mn_{g}"]))) * F.lit(strides[g])
        return total

    return key


def _within(prefix: str, grid, bounds) -> Column:
    cond = F.lit(True)
    for g, *_ in grid:
        c = F.col(f"{prefix}{g}")
        cond = cond & (c >= F.lit(int(bounds[f"mn_{g}"]))) & (c <= F.lit(int(bounds[f"mx_{g}"])))
    return cond


def pruned_neighbors(
    test: DataFrame,
    train: DataFrame,
    columns: Sequence[str],
    numeric: Sequence[str],
    distance,
    k_max: int,
    lower_bound_weight: float,
    id_col: str = "id",
    label_col: str | None = "label",
    train_rows: int | None = None,
    dims: int = 4,
    max_box_cells: int = 4096,
    broadcast_rows: int = 200_000,
    train_broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """Pairs ``(query_id, neighbor_id, actual, neighbor_label, dist, rank)`` with ``rank <= k_max``.

    The same rows as scoring every pair and keeping ``rank() <= k_max``.
    ``distance(q_side, n_side)`` must satisfy ``distance >= lower_bound_weight *
    |q_g - n_g|`` for every numeric feature.
    """
    n_train = train.count() if train_rows is None else train_rows
    grid = choose_grid(train, numeric, k_max, n_train, dims)
    if not grid:
        # Without a feature that tells rows apart there is nothing to prune by.
        return rank_neighbors(pair_distances(test, train, distance, columns, id_col, label_col, train_rows=n_train), k_max)
    q = _side(test, "q_", id_col, label_col, columns)
    n = _side(train, "n_", id_col, label_col, columns)
    q = q.withColumns({f"_qc_{g}": _index(F.col(f"q_{g}"), o, s) for g, o, s in grid})
    n = n.withColumns({f"_c_{g}": _index(F.col(f"n_{g}"), o, s) for g, o, s in grid})
    bounds = n.agg(*[a for g, *_ in grid for a in (F.min(f"_c_{g}").alias(f"mn_{g}"), F.max(f"_c_{g}").alias(f"mx_{g}"))]).first()
    if bounds[f"mn_{grid[0][0]}"] is None:
        return test.sparkSession.createDataFrame([], "query_id string, neighbor_id string, actual double, neighbor_label double, dist double, rank int")
    _cell = _cell_key(grid, bounds)
    n_cells = n.withColumn("_cell", _cell("_c_")).drop(*[f"_c_{g}" for g, *_ in grid])
    labels = [F.col("q_label").alias("actual"), F.col("n_label").alias("neighbor_label")] if label_col else []
    q_cols = [c for c in q.columns if not c.startswith("_")]

    def score(pairs: DataFrame) -> DataFrame:
        return pairs.select(
            F.col("q_id").alias("query_id"), F.col("n_id").alias("neighbor_id"), *labels,
            distance(prefixed("q_"), prefixed("n_")).alias("dist"),
        ).where(F.col("dist").isNotNull() & ~F.isnan("dist"))

    def ranked(scored: DataFrame) -> DataFrame:
        w = Window.partitionBy("query_id").orderBy("dist")
        return scored.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= F.lit(k_max))

    # Pass 1: own cell and the adjacent ones.
    block = q
    for g, *_ in grid:
        block = block.withColumn(f"_o_{g}", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
        block = block.withColumn(f"_b_{g}", F.col(f"_qc_{g}") + F.col(f"_o_{g}"))
    # Cells outside the training range hold no rows; dropping them keeps keys one-to-one.
    block = block.where(_within("_b_", grid, bounds)).withColumn("_cell", _cell("_b_"))
    local_rank = n_train <= train_broadcast_rows
    parts = 4 * test.sparkSession.sparkContext.defaultParallelism
    block_side = n_cells
    if local_rank:
        # Every query's block is the same size, so partitioning queries by id is
        # balanced; training cells go to every task and ranking each query's
        # candidates needs no exchange of pairs.
        block = block.repartition(parts, "q_id")
        block_side = F.broadcast(n_cells)
    # About k rows per query; written once because both the radius test and the
    # resolved answers read it.
    first = materialize(ranked(score(block.select(*q_cols, "_cell").join(block_side, "_cell"))))

    # Distance from each query to the edge of its 3**D block, along the nearest grid feature.
    margins = []
    for g, o, s in grid:
        x = F.col(f"q_{g}").cast("double")
        c = F.col(f"_qc_{g}").cast("double")
        margins.append(F.least(x - (F.lit(o) + (c - 1) * F.lit(s)), F.lit(o) + (c + 2) * F.lit(s) - x))
    margin = F.least(*margins) if len(margins) > 1 else margins[0]
    edge = q.select(F.col("q_id").alias("query_id"), (margin * F.lit(lower_bound_weight)).alias("_edge"))
    stats = first.groupBy("query_id").agg(F.count(F.lit(1)).alias("_n"), F.max("dist").alias("_dk"))
    status = edge.join(stats, "query_id", "left").withColumn(
        "_done",
        F.coalesce(
            (F.col("_n") >= F.lit(k_max)) & (F.col("_dk") * F.lit(1 + _SLACK) + F.lit(_SLACK) < F.col("_edge")),
            F.lit(False),
        ),
    )
    done_ids = status.where(F.col("_done")).select("query_id")
    open_q = status.where(~F.col("_done")).select(
        F.col("query_id").alias("q_id"), F.when(F.col("_n") >= F.lit(k_max), F.col("_dk")).alias("_radius")
    )
    resolved = first.join(done_ids, "query_id", "left_semi")

    # Pass 2: the remaining queries search every cell within their radius. A query
    # with no radius, or whose box would span too many cells, scores every
    # training row instead; such queries are few, so their side is the one broadcast.
    rest = q.join(open_q, "q_id")
    reach = F.col("_radius") / F.lit(lower_bound_weight) * F.lit(1 + _SLACK) + F.lit(_SLACK)
    cells = F.lit(1.0)
    for g, o, s in grid:
        lo_b, hi_b = bounds[f"mn_{g}"], bounds[f"mx_{g}"]
        x = F.col(f"q_{g}").cast("double")
        lo = F.greatest(F.lit(lo_b), F.floor((x - reach - F.lit(o)) / F.lit(s)).cast("long"))
        hi = F.least(F.lit(hi_b), F.floor((x + reach - F.lit(o)) / F.lit(s)).cast("long"))
        rest = rest.withColumns({f"_lo_{g}": lo, f"_hi_{g}": F.greatest(lo, hi)})
        cells = cells * (F.col(f"_hi_{g}") - F.col(f"_lo_{g}") + 1).cast("double")
    rest = rest.withColumn("_box", F.col("_radius").isNotNull() & (cells <= F.lit(float(max_box_cells))))
    boxed = rest.where(F.col("_box"))
    for g, *_ in grid:
        boxed = boxed.withColumn(f"_b_{g}", F.explode(F.sequence(F.col(f"_lo_{g}"), F.col(f"_hi_{g}"))))
    # Boxes differ in size, so the second pass is spread by cell, not by query.
    boxed = boxed.withColumn("_cell", _cell("_b_"))
    joined = boxed.select(*q_cols, "_radius", "_cell").join(n_cells, "_cell")
    within = joined.where(distance(prefixed("q_"), prefixed("n_")) <= F.col("_radius"))

    wide = rest.where(~F.col("_box")).select(*q_cols, "_radius")
    wide_rows = wide.count()
    wide = F.broadcast(wide) if wide_rows <= broadcast_rows else wide.hint("shuffle_replicate_nl")
    scanned = n_cells.drop("_cell").crossJoin(wide) if wide_rows else None
    parts = [ranked(score(within.drop("_cell", "_radius")))]
    if scanned is not None:
        keep = F.col("_radius").isNull() | (distance(prefixed("q_"), prefixed("n_")) <= F.col("_radius"))
        parts.append(ranked(score(scanned.where(keep))))
    out = resolved
    for p in parts:
        out = out.unionByName(p)
    return out


def approximate_neighbors(
    test: DataFrame,
    train: DataFrame,
    columns: Sequence[str],
    numeric: Sequence[str],
    distance,
    k: int,
    id_col: str = "id",
    label_col: str | None = "label",
    train_rows: int | None = None,
    dims: int = 4,
    broadcast_rows: int = 200_000,
) -> DataFrame:
    """At least k neighbours per query from its own and adjacent grid cells only.

    This is the first pass of :func:`pruned_neighbors` without the exactness
    check: rows just outside the block may be missed, which is the trade for
    scoring about ``3 ** D`` cells per query. A query whose block holds fewer
    than k rows is scored against every training row, so it always gets k.
    """
    n_train = train.count() if train_rows is None else train_rows
    grid = choose_grid(train, numeric, k, n_train, dims)
    q = _side(test, "q_", id_col, label_col, columns)
    n = _side(train, "n_", id_col, label_col, columns)
    labels = [F.col("q_label").alias("actual"), F.col("n_label").alias("neighbor_label")] if label_col else []

    def ranked(pairs: DataFrame) -> DataFrame:
        scored = pairs.select(
            F.col("q_id").alias("query_id"), F.col("n_id").alias("neighbor_id"), *labels,
            distance(prefixed("q_"), prefixed("n_")).alias("dist"),
        ).where(F.col("dist").isNotNull() & ~F.isnan("dist"))
        w = Window.partitionBy("query_id").orderBy("dist")
        return scored.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= F.lit(k))

    if not grid:
        return ranked(F.broadcast(q).crossJoin(n) if n_train > broadcast_rows else q.crossJoin(F.broadcast(n)))
    q = q.withColumns({f"_qc_{g}": _index(F.col(f"q_{g}"), o, s) for g, o, s in grid})
    n = n.withColumns({f"_c_{g}": _index(F.col(f"n_{g}"), o, s) for g, o, s in grid})
    bounds = n.agg(*[a for g, *_ in grid for a in (F.min(f"_c_{g}").alias(f"mn_{g}"), F.max(f"_c_{g}").alias(f"mx_{g}"))]).first()
    _cell = _cell_key(grid, bounds)
    n_cells = n.withColumn("_cell", _cell("_c_")).drop(*[f"_c_{g}" for g, *_ in grid])
    block = q
    for g, *_ in grid:
        block = block.withColumn(f"_o_{g}", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
        block = block.withColumn(f"_b_{g}", F.col(f"_qc_{g}") + F.col(f"_o_{g}"))
    q_cols = [c for c in q.columns if not c.startswith("_")]
    block = block.where(_within("_b_", grid, bounds)).select(*q_cols, _cell("_b_").alias("_cell"))
    near = ranked(block.join(n_cells, "_cell"))
    counts = near.groupBy("query_id").agg(F.count(F.lit(1)).alias("_n"))
    short = q.select(*q_cols).join(counts.withColumnRenamed("query_id", "q_id"), "q_id", "left").where(
        F.coalesce(F.col("_n"), F.lit(0)) < F.lit(k)
    ).drop("_n")
    enough = near.join(counts.where(F.col("_n") >= F.lit(k)), "query_id", "left_semi")
    short_rows = short.count()
    if short_rows == 0:
        return enough
    side = F.broadcast(short) if short_rows <= broadcast_rows else short.hint("shuffle_replicate_nl")
    return enough.unionByName(ranked(n_cells.drop("_cell").crossJoin(side)))
