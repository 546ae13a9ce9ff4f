"""Exact k nearest neighbours among weighted profiles, found with trees.

Training rows that agree in every feature have the same distance to any query, so they are
merged into one profile with its number of rows and the sums of their values. Profiles are
dealt to tasks by a kd-tree over the numeric features. Each task divides its own further, by
whichever numeric or text feature parts them most, into leaves of a few dozen. A leaf is
looked into only if its box may hold something nearer than what a query has found so far.
Queries that are alike search together, since most leaves are too far for all of them.

As rows are added, the neighbours of a query draw nearer and more rows share a profile, so
the number of profiles that it is compared with hardly grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from nearfare.functions.distance import FeatureSpec
from nearfare.operators.kd_tree import Tree, away
from nearfare.session import materialize

#: Profiles of a cell, about, and queries that search it in one task.
CELL_PROFILES, TASK_QUERIES = 1 << 17, 1 << 14
#: Profiles of a leaf, queries that search together, and leaves near them that they look into first.
LEAF_PROFILES, GROUP_QUERIES, FIRST_LEAVES = 48, 64, 32
#: The cells are fitted to about so many profiles; all profiles are searched.
SAMPLE_PROFILES = 1 << 15
#: Room for rounding where a distance is compared with a bound.
SLACK = 1e-6


class Profiles:
    """Rows of one task as arrays: numeric features in their own type, text features as codes in the order of the text."""

    def __init__(self, table: pa.Table, spec: FeatureSpec, codes: Sequence[np.ndarray], metric: str = "mixed") -> None:
        self.numbers = [table[name].to_numpy() for name in spec.numeric]
        self.codes = [pc.index_in(table[name], pa.array(known, table[name].type)).to_numpy() for name, known in zip(spec.categorical, codes, strict=True)]
        points = [x.astype(float) for x in self.numbers]
        if metric == "cosine":
            self.numbers, self.norms = points, np.sqrt(sum(x * x for x in points))
            points = [x / self.norms for x in points]
        self.columns = [*points, *(x.astype(float) for x in self.codes)]

    def divide(self, spec: FeatureSpec, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Runs of at most ``most`` rows that are alike, or more where rows are all equal: an order, and where each run starts."""
        waiting, leaves = [np.arange(len(self.columns[0]))], []
        while waiting:
            own = waiting.pop()
            if len(own) > most:
                spread, values = self._widest(own, spec)
                if spread > 0:
                    middle = np.partition(values, len(own) // 2)[len(own) // 2]
                    lower = values < middle if (values < middle).any() else values <= middle
                    waiting += [own[lower], own[~lower]]
                    continue
            leaves.append(own)
        return np.concatenate(leaves), np.cumsum([0, *map(len, leaves[:-1])])

    def _widest(self, own: np.ndarray, spec: FeatureSpec) -> tuple[float, np.ndarray]:
        """How far apart the feature that parts these rows most holds them, in units of the distance, and its values."""
        # Of many rows, some thousands tell well enough which feature parts them.
        some = own[:: max(1, len(own) // 4096)]
        numbers = self.columns[: len(spec.numeric)]
        spreads = list(spec.numeric_weight * np.stack([column[some] for column in numbers]).std(axis=1)) if numbers else []
        spreads += [(1 - np.bincount(codes[some]).max() / len(some)) / spec.total for codes in self.codes]
        widest = int(np.argmax(spreads))
        if len(some) < len(own) and not spreads[widest] > 0:
            widest = int(np.argmax([np.ptp(column[own]) for column in self.columns]))
            return float(np.ptp(self.columns[widest][own])), self.columns[widest][own]
        return spreads[widest], self.columns[widest][own]

    def boxes(self, order: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest value of every feature in each run of ``order``."""
        low = np.stack([np.minimum.reduceat(x[order], starts) for x in self.columns])
        return low, np.stack([np.maximum.reduceat(x[order], starts) for x in self.columns])


class Leaves:
    """A tree over the profiles of one task, kept as its leaves."""

    def __init__(self, profiles: Profiles, weights: np.ndarray, spec: FeatureSpec, metric: str) -> None:
        self.profiles, self.weights, self.spec, self.metric = profiles, weights, spec, metric
        self.compared = 0
        self.order, self.starts = profiles.divide(spec, LEAF_PROFILES)
        self.ends = np.append(self.starts[1:], len(self.order))
        self.low, self.high = profiles.boxes(self.order, self.starts)

    def nearest(self, queries: Profiles, bounds: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Query, profile and distance of all profiles within the bound that have rows of a weight below ``k`` strictly closer."""
        for group in self._groups(queries):
            yield self._search(queries, group, bounds[group], k)

    def reach(self, queries: Profiles, k: int) -> np.ndarray:
        """For each query a distance within which rows of a weight of ``k`` lie here, though not always the least; infinite with fewer rows."""
        reached = np.full(len(queries.columns[0]), np.inf)
        for group in self._groups(queries):
            bound = reached[group]
            self._search(queries, group, bound, k, roughly=True)
            reached[group] = bound
        return reached

    def _groups(self, queries: Profiles) -> Iterator[np.ndarray]:
        order, starts = queries.divide(self.spec, GROUP_QUERIES)
        for alike in np.split(order, starts[1:]):
            # More than a group only where queries are all equal.
            yield from (alike[at : at + GROUP_QUERIES] for at in range(0, len(alike), GROUP_QUERIES))

    def _least(self, low: Sequence[np.ndarray], high: Sequence[np.ndarray], leaves: np.ndarray | slice) -> np.ndarray:
        """The least distance that a profile of each leaf can have to anything between ``low`` and ``high``."""
        numeric, unequal = 0.0, 0.0
        for i, (least, most) in enumerate(zip(low, high, strict=True)):
            if i < len(self.spec.numeric):
                gap = np.fmax(np.fmax(self.low[i, leaves] - most, least - self.high[i, leaves]), 0)
                numeric = numeric + (gap if self.metric == "manhattan" else gap * gap)
            else:
                unequal = unequal + ((most < self.low[i, leaves]) | (least > self.high[i, leaves]))
        if self.metric == "cosine":
            numeric = numeric / 2
        elif self.metric != "manhattan":
            numeric = np.sqrt(numeric)
        return (numeric * self.spec.numeric_weight + unequal / self.spec.total) * (1 - SLACK) - SLACK

    def _search(self, queries: Profiles, group: np.ndarray, bound: np.ndarray, k: int, roughly: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look into the leaves near the group, then into others that can still hold something near enough; lowers ``bound``.

        ``roughly`` ends once every query has found ``k`` rows, nearer ones or not.
        """
        points = [column[group] for column in queries.columns]
        least = self._least([x.min() for x in points], [x.max() for x in points], slice(None))
        near = least <= np.partition(least, min(FIRST_LEAVES, len(least)) - 1)[min(FIRST_LEAVES, len(least)) - 1]
        found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        found = self._visit(queries, group, points, np.flatnonzero(near), bound, found, k)
        if not (roughly and np.isfinite(bound).all()):
            found = self._visit(queries, group, points, np.flatnonzero(~near & (least <= bound.max())), bound, found, k)
        query, rows, distances = found
        return group[query], rows, distances

    def _visit(self, queries: Profiles, group: np.ndarray, points: list[np.ndarray], leaves: np.ndarray, bound: np.ndarray, found: tuple, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``found`` with what each query finds in ``leaves``, nearest first; lowers ``bound`` to the distances reached."""
        own = [x[:, None] for x in points]
        least = self._least(own, own, leaves)
        order = np.argsort(least, axis=1)
        least, at, step = np.take_along_axis(least, order, axis=1), 0, 2
        while at < len(leaves):
            query, column = np.nonzero(least[:, at : at + step] <= bound[:, None])
            if not len(query):
                break
            own = leaves[order[query, at + column]]
            sizes = self.ends[own] - self.starts[own]
            rows = self.order[np.repeat(self.starts[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
            query = np.repeat(query, sizes)
            distances = self._distances(queries, group[query], rows)
            fresh = distances <= bound[query]
            query, rows, distances = (np.append(old, new[fresh]) for old, new in zip(found, (query, rows, distances), strict=True))
            by_distance = np.lexsort((distances, query))
            query, rows, distances = query[by_distance], rows[by_distance], distances[by_distance]
            # The first profile of each query with which its rows reach k.
            begins = np.searchsorted(query, np.arange(len(group) + 1))
            up_to = np.append(0, np.cumsum(self.weights[rows]))
            enough = np.searchsorted(up_to[1:], up_to[begins[:-1]] + k)
            full = enough < begins[1:]
            bound[full] = distances[enough[full]]
            near = distances <= bound[query]
            found = query[near], rows[near], distances[near]
            at, step = at + step, 2 * step
        return found

    def _distances(self, queries: Profiles, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """As the columns of :mod:`nearfare.functions.distance` compute them, bit by bit."""
        self.compared += len(rows)
        total, unequal = np.zeros(len(rows)), np.zeros(len(rows))
        for own, profiles in zip(queries.numbers, self.profiles.numbers, strict=True):
            if self.metric == "cosine":
                total += own[query] * profiles[rows]
                continue
            difference = (own[query] - profiles[rows]).astype(float)
            total += np.abs(difference) if self.metric == "manhattan" else difference * difference
        for own, profiles in zip(queries.codes, self.profiles.codes, strict=True):
            unequal += own[query] != profiles[rows]
        if self.metric == "cosine":
            total = 1.0 - total / (queries.norms[query] * self.profiles.norms[rows])
        elif self.metric != "manhattan":
            total = np.sqrt(total)
        return total * self.spec.numeric_weight + unequal / self.spec.total


def merge_profiles(train: DataFrame, spec: FeatureSpec, values: Sequence[str], metric: str = "mixed") -> DataFrame:
    """One row per distinct features: ``weight`` rows, and the sum of each of ``values`` as ``<value>_sum``.

    Rows with a numeric feature that is null or NaN have no distance to anything and are left out,
    for ``cosine`` also those whose numbers are all 0.
    """
    return _scorable(train, spec, metric).groupBy(*spec.columns).agg(F.count("*").alias("weight"), *(F.sum(v).alias(f"{v}_sum") for v in values))


def nearest_profiles(
    queries: DataFrame, train: DataFrame, spec: FeatureSpec, k: int, values: Sequence[str] = ("label",), id_col: str = "id", metric: str = "mixed"
) -> DataFrame:
    """For each query the profiles of ``train`` with less than ``k`` rows strictly closer, so that ties all count.

    Returns ``query_id, dist, rank`` (one more than the rows strictly closer), ``weight`` and the
    sums of ``values``. ``metric`` is ``mixed``, ``euclidean`` (the same), ``manhattan`` or ``cosine``. Text features must not be null.
    Queries with a numeric feature that is null or NaN have no neighbours, and so no rows.
    """
    names = ["dist", "weight", *(f"{v}_sum" for v in values)]
    lists = _nearest_lists(queries, train, spec, k, values, id_col, metric)
    found = lists.select("query_id", F.inline(F.arrays_zip(*names)))
    up_to = Window.partitionBy("query_id").orderBy("dist").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    closer = F.sum("weight").over(up_to) - F.sum("weight").over(Window.partitionBy("query_id", "dist"))
    return found.withColumn("rank", closer + 1).where(F.col("rank") <= k)


def neighbor_summaries(
    queries: DataFrame, train: DataFrame, spec: FeatureSpec, ks: Sequence[tuple[int, int]], value: str = "label", id_col: str = "id", metric: str = "mixed"
) -> DataFrame:
    """What :func:`nearfare.operators.neighbors.neighbor_summary` tells of the :func:`nearest_profiles`, for each (k_requested, k) of ``ks``.

    The neighbours of a query stay together as arrays, so that they needn't be sorted as rows of a table.
    """
    lists = _nearest_lists(queries, train, spec, max(k for _, k in ks), (value,), id_col, metric)
    near = lists.groupBy("query_id").agg(F.collect_list(F.struct("dist", "weight", F.col(f"{value}_sum").cast("array<double>").alias("total"))).alias("near"))

    @F.arrow_udf("array<struct<neighbor_count: long, label_sum: double, kth_distance: double>>")
    def summaries(dist: pa.Array, weight: pa.Array, total: pa.Array) -> pa.Array:
        return _summaries(dist, weight, total, [k for _, k in ks])

    found = near.select("query_id", summaries(*[F.flatten(f"near.{name}") for name in ("dist", "weight", "total")]).alias("found"))
    requested = F.array(*[F.lit(k) for k, _ in ks])
    return found.select("query_id", F.posexplode("found")).select(F.get(requested, F.col("pos")).alias("k_requested"), "query_id", "col.*")


def _summaries(dist: pa.Array, weight: pa.Array, total: pa.Array, ks: Sequence[int]) -> pa.Array:
    """For each list and k: the weight, total and greatest distance of the items with a weight below k strictly closer."""
    count = len(dist)
    query = np.repeat(np.arange(count), pc.list_value_length(dist).to_numpy(zero_copy_only=False))
    distances, weights, totals = dist.flatten().to_numpy(), weight.flatten().to_numpy(), total.flatten()
    order = np.lexsort((distances, query))
    distances, weights = distances[order], weights[order]
    known = totals.is_valid().to_numpy(zero_copy_only=False)[order]
    totals = totals.fill_null(0.0).to_numpy()[order]
    # Rows before each distance of each query, from the start of the query on.
    begins = np.searchsorted(query, np.arange(count))
    fresh = np.append(True, (np.diff(query) > 0) | (np.diff(distances) > 0))[: len(query)]
    before = np.append(0, np.cumsum(weights))
    closer = before[np.maximum.accumulate(np.where(fresh, np.arange(len(query)), 0))] - before[begins[query]]
    columns = []
    for k in ks:
        near = closer < k
        own = query[near]
        items = np.bincount(own, minlength=count)
        last = np.minimum(begins + items - 1, len(query) - 1)
        columns.append(pa.StructArray.from_arrays(
            [
                pa.array(np.bincount(own, weights[near], count).astype(np.int64), mask=items == 0),
                pa.array(np.bincount(own, totals[near], count), mask=np.bincount(own, known[near], count) == 0),
                pa.array(distances[last] if len(query) else np.zeros(count), mask=items == 0),
            ],
            ["neighbor_count", "label_sum", "kth_distance"],
        ))
    # From one column for each k to one list for each query.
    by_query = np.arange(count * len(ks)).reshape(len(ks), count).T.ravel()
    return pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * len(ks), pa.int32()), pa.concat_arrays(columns).take(pa.array(by_query)))


def _nearest_lists(queries: DataFrame, train: DataFrame, spec: FeatureSpec, k: int, values: Sequence[str], id_col: str, metric: str) -> DataFrame:
    """The profiles that may be among the ``k`` nearest of each query, as arrays: a row for each cell in which it finds any."""
    profiles = materialize(merge_profiles(train, spec, values, metric))
    count = profiles.count()
    depth = max(0, math.ceil(math.log2(max(1, count) / CELL_PROFILES))) if spec.numeric else 0
    numeric = _coordinates(spec, metric)
    points = np.zeros((0, max(1, len(numeric))))
    if depth:
        share = min(1.0, SAMPLE_PROFILES / count)
        sample = profiles.where(F.pmod(F.xxhash64(*spec.columns), F.lit(1 << 20)) < int(share * (1 << 20)))
        points = np.array(sample.select(*numeric).collect(), float).reshape(-1, len(numeric))
    tree = Tree.fit(points, depth)
    asked = _scorable(queries, spec, metric).select(F.col(id_col).alias("query_id"), *spec.columns, F.lit(float("inf")).alias("bound"))
    placed = materialize(_with_cells(profiles, numeric, tree, depth))
    sums = [f"{v}_sum" for v in values]
    search = _Search(placed, spec, tree, k, metric, sums, depth)
    if depth:
        # What a query finds in its own cell bounds how far it looks, there and in the others.
        asked = search.bounded(asked)
    return search.neighbors(asked)


def _norm(spec: FeatureSpec) -> Column:
    return F.sqrt(sum((F.col(name).cast("double") * F.col(name).cast("double") for name in spec.numeric), F.lit(0.0)))


def _coordinates(spec: FeatureSpec, metric: str) -> list[Column]:
    """What places a row in a cell: its numeric features, or for ``cosine`` their direction."""
    numbers = [F.col(name).cast("double") for name in spec.numeric]
    return [x / _norm(spec) for x in numbers] if metric == "cosine" else numbers


def _scorable(rows: DataFrame, spec: FeatureSpec, metric: str) -> DataFrame:
    for name in spec.numeric:
        rows = rows.where(F.col(name).isNotNull() & ~F.isnan(F.col(name).cast("double")))
    return rows.where(_norm(spec) != 0) if metric == "cosine" else rows


def _with_cells(rows: DataFrame, numeric: list[Column], tree: Tree, depth: int) -> DataFrame:
    """Rows with the ``cell`` of the tree that holds their numeric features."""
    if not depth:
        return rows.withColumn("cell", F.lit(0).cast("long"))

    @F.arrow_udf("long")
    def cell(*columns: pa.Array) -> pa.Array:
        return pa.array(tree.cell(np.stack([x.to_numpy(zero_copy_only=False) for x in columns], axis=1)))

    return rows.withColumn("cell", cell(*numeric))


def _prepared(rows: pa.Table, queries: pa.Table, spec: FeatureSpec, metric: str) -> tuple[Leaves, Profiles]:
    """The profiles of one task as a tree, and its queries."""
    queries = queries.rename_columns([name.removeprefix("asked_") for name in queries.column_names])
    codes = [np.array(sorted({x for t in (rows, queries) for x in pc.unique(t[name]).to_pylist()}), object) for name in spec.categorical]
    return Leaves(Profiles(rows, spec, codes, metric), rows["weight"].to_numpy(), spec, metric), Profiles(queries, spec, codes, metric)


class _Search:
    """Sends queries to the cells that they must search, each with as many copies of a cell as its queries need."""

    def __init__(self, placed: DataFrame, spec: FeatureSpec, tree: Tree, k: int, metric: str, sums: list[str], depth: int) -> None:
        self.placed, self.spec, self.tree, self.k, self.metric, self.sums, self.depth = placed, spec, tree, k, metric, sums, depth

    def bounded(self, asked: DataFrame) -> DataFrame:
        """The queries, each with the ``bound`` that its own cell gives."""
        spec, k, metric = self.spec, self.k, self.metric
        features = [f"asked_{name}" for name in spec.columns]

        def bound(rows: pa.Table, queries: pa.Table) -> pa.Table:
            reached = np.full(len(queries), np.inf)
            if len(rows) and len(queries):
                leaves, own = _prepared(rows, queries, spec, metric)
                reached = leaves.reach(own, k)
            return queries.select(["query_id", *features]).append_column("bound", pa.array(reached))

        types = dict(asked.dtypes)
        schema = f"query_id {types['query_id']}" + "".join(f", asked_{name} {types[name]}" for name in spec.columns) + ", bound double"
        found = self._cogrouped(_with_cells(asked, _coordinates(spec, metric), self.tree, self.depth)).applyInArrow(bound, schema)
        return found.select("query_id", *[F.col(f"asked_{name}").alias(name) for name in spec.columns], "bound")

    def neighbors(self, asked: DataFrame) -> DataFrame:
        """What each query finds within its bound in every cell that the bound meets."""
        spec, k, metric, sums = self.spec, self.k, self.metric, self.sums

        def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
            names = ["query_id", "dist", "weight", *sums]
            query, profile, distance = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
            if len(rows) and len(queries):
                leaves, own = _prepared(rows, queries, spec, metric)
                found = list(leaves.nearest(own, queries["bound"].to_numpy(), k))
                query, profile, distance = map(np.concatenate, zip(*found, strict=True))
            order = np.argsort(query, kind="stable")
            asked, sizes = np.unique(query, return_counts=True)
            ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
            near = rows.select(["weight", *sums]).take(pa.array(profile[order]))
            lists = [pa.ListArray.from_arrays(ends, x) for x in (pa.array(distance[order]), *(column.combine_chunks() for column in near.columns))]
            return pa.table([queries["query_id"].take(pa.array(asked)), *lists], names)

        types = dict(self.placed.dtypes)
        schema = f"query_id {dict(asked.dtypes)['query_id']}, dist array<double>, weight array<long>" + "".join(f", {x} array<{types[x]}>" for x in sums)
        sent = self._visits(asked) if self.depth else _with_cells(asked, [], self.tree, 0)
        return self._cogrouped(sent).applyInArrow(search, schema)

    def _cogrouped(self, sent: DataFrame) -> PandasCogroupedOps:
        """Each cell with the queries sent to it, in as many tasks as they need."""
        sent = materialize(sent)
        # A cell is a row of this table, and there are as many as the tree has.
        parallel = sent.sparkSession.sparkContext.defaultParallelism
        visits = dict(sent.groupBy("cell").count().collect())
        least = max(1, math.ceil(sum(visits.values()) / parallel))
        tasks = [x for cell, n in visits.items() for x in (F.lit(cell), F.lit(max(1, math.ceil(n / min(TASK_QUERIES, least)))))]
        if not tasks:
            tasks = [F.lit(0).cast("long"), F.lit(1)]
        count = F.element_at(F.create_map(*tasks), F.col("cell"))
        left = self.placed.withColumn("task", F.explode(F.sequence(F.lit(0), count - 1)))
        # Queries and profiles may stem from one table; under equal names Spark would take their features for the same columns.
        features = [F.col(name).alias(f"asked_{name}") for name in self.spec.columns]
        right = sent.select("query_id", *features, "bound", "cell", F.pmod(F.xxhash64("query_id"), count).cast("int").alias("task"))
        return left.groupBy("cell", "task").cogroup(right.groupBy("cell", "task"))

    def _visits(self, asked: DataFrame) -> DataFrame:
        tree, weight, metric = self.tree, self.spec.numeric_weight, self.metric

        @F.arrow_udf("array<long>")
        def cells(bound: pa.Array, *columns: pa.Array) -> pa.Array:
            points = np.stack([x.to_numpy(zero_copy_only=False) for x in columns], axis=1)
            reach = bound.to_numpy(zero_copy_only=False) / weight
            # Directions whose cosine distance is d are the root of 2 d apart.
            reach = (np.sqrt(2 * reach) if metric == "cosine" else reach) * (1 + SLACK) + SLACK
            # In blocks, so that memory doesn't grow with the number of cells times that of queries.
            return pa.array([np.flatnonzero(row).tolist() for i in range(0, len(points), 256) for row in away(points[i : i + 256], tree.low, tree.high) <= reach[i : i + 256, None] ** 2], pa.list_(pa.int64()))

        return asked.withColumn("cell", F.explode(cells("bound", *_coordinates(self.spec, metric))))
