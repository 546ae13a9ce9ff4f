"""Divide documents into shards of equal bytes with a k-d tree over their metadata.

Each of source, language and text size becomes a coordinate between 0 and 1: the share
of all bytes that sorts before the document. The tree halves the set at the weighted
median along the widest side of a node's box, until every leaf is one shard, so a shard
holds documents that are alike in their metadata.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearfare.llm.shared import workspace

#: A median is found in passes, each of which divides what is left of the range into so many bins.
BINS, PASSES = 1024, 3
#: Rows of a shard are numbered in so many groups at once.
SLOT_GROUPS = 256

#: What the tree divides by: source, language, and length in eighths of a doubling.
AXES = ("source", "lang", "floor(log2(size) * 8)")


@dataclass(frozen=True)
class Node:
    """A box of the tree that holds ``shards`` shards, the first of which is number ``first``."""

    first: int
    shards: int
    low: tuple[float, ...]
    high: tuple[float, ...]

    @property
    def axis(self) -> int:
        sides = [high - low for low, high in zip(self.low, self.high, strict=True)]
        return sides.index(max(sides))

    def split(self, cut: float) -> tuple[Node, Node]:
        def with_cut(side: tuple[float, ...]) -> tuple[float, ...]:
            return (*side[: self.axis], cut, *side[self.axis + 1 :])

        half = self.shards // 2
        return (
            replace(self, shards=half, high=with_cut(self.high)),
            replace(self, first=self.first + half, shards=self.shards - half, low=with_cut(self.low)),
        )


def shard_documents(documents: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30) -> DataFrame:
    """Give every row a ``shard`` and a ``slot`` (gapless from 0 within the shard).

    Returns ``doc_id, size, text_crc32, shard, slot``. The size is the text's UTF-8 bytes plus
    8; a null text counts as empty. Without ``shards`` there are enough for leaves of
    ``target_bytes``. Shards differ in size by little more than the documents at their
    edges. Nulls in source or language are values of their own; rows with one id and text stay
    together; an empty table gives no rows; further columns are ignored.
    """
    with workspace(documents.sparkSession) as space:
        text = F.coalesce("text", F.lit(""))
        sized = space.store(
            documents.select("doc_id", "source", "lang", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")),
            "sized",
        )
        total = sized.agg(F.sum("size")).first()[0] or 0
        shards = shards or max(1, -(-total // target_bytes))
        for number, axis in enumerate(AXES):
            sized = _with_coordinate(sized, f"at_{number}", F.expr(axis), total)
        placed = space.store(sized.select("doc_id", "size", "text_crc32", F.array(*[f"at_{i}" for i in range(len(AXES))]).alias("at"), F.lit(0).alias("node")), "level-0")

        nodes, level = [Node(0, shards, (0.0,) * len(AXES), (1.0,) * len(AXES))], 0
        while any(node.shards > 1 for node in nodes):
            cuts = _medians(placed, nodes)
            following, left = [], []
            for node, cut in zip(nodes, cuts, strict=True):
                left.append(len(following))
                following += node.split(cut) if node.shards > 1 else [node]
            right = F.col("at")[_by_node([node.axis for node in nodes])] >= _by_node(cuts)
            level += 1
            placed = space.store(placed.withColumn("node", _by_node(left) + right.cast("int")), f"level-{level}")
            space.drop(f"level-{level - 1}")
            nodes = following
        numbered = placed.select("doc_id", "size", "text_crc32", _by_node([node.first for node in nodes]).alias("shard"))
        return space.finish(_with_slots(numbered))


def _by_node(values: list) -> Column:
    """The value of each row's node; the tree has no more nodes than there are shards."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), F.col("node") + 1)


def _with_coordinate(rows: DataFrame, name: str, value: Column, total: int) -> DataFrame:
    """The share of all bytes before the row: a random place within the range of its value."""
    rows = rows.withColumn("value", value)
    order = Window.orderBy("value")
    ranges = (
        rows.groupBy("value")
        .agg(F.sum("size").alias("width"))
        .select(F.col("value").alias("of"), "width", (F.sum("width").over(order) - F.col("width")).alias("before"))
    )
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text_crc32", F.lit(name)), 11) / float(1 << 53)
    return (
        rows.join(ranges, F.col("value").eqNullSafe(F.col("of")))
        .withColumn(name, (F.col("before") + place * F.col("width")) / float(max(1, total)))
        .drop("value", "of", "width", "before")
    )


def _medians(placed: DataFrame, nodes: list[Node]) -> list[float]:
    """Where to cut each node, so that bytes divide as the shards of its two sides do."""
    low = [node.low[node.axis] for node in nodes]
    high = [node.high[node.axis] for node in nodes]
    cuts = [2.0] * len(nodes)  # beyond every coordinate: a node that is one shard stays whole
    for _ in range(PASSES):
        position = F.col("at")[_by_node([node.axis for node in nodes])]
        scaled = F.floor((position - _by_node(low)) / (_by_node(high) - _by_node(low)) * BINS)
        # Rows outside the range that is left count in its first or last bin.
        counted = placed.where(_by_node([node.shards > 1 for node in nodes])).select("node", "size", F.greatest(F.lit(-1), F.least(F.lit(BINS), scaled)).alias("bin"))
        order = Window.partitionBy("node").orderBy("bin")
        bins = counted.groupBy("node", "bin").agg(F.sum("size").alias("bytes"))
        halves = _by_node([node.shards // 2 / node.shards for node in nodes])
        found = (
            bins.withColumn("until", F.sum("bytes").over(order))
            .withColumn("goal", F.sum("bytes").over(Window.partitionBy("node")) * halves)
            .where("until >= goal")
            .groupBy("node")
            .agg(F.min(F.struct("bin", "until", "bytes", "goal")).alias("at"))
        )
        for node, at in found.collect():  # one row for each node
            width = (high[node] - low[node]) / BINS
            begin = low[node] + at["bin"] * width
            nearer_begin = at["goal"] - (at["until"] - at["bytes"]) < at["until"] - at["goal"]
            cuts[node] = begin if nearer_begin else begin + width
            low[node], high[node] = begin, begin + width
    return cuts


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard group by group, each group from where those before it end."""
    grouped = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOT_GROUPS)))
    starts = (
        grouped.groupBy("shard", "part")
        .count()
        .withColumn("start", F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count"))
        .drop("count")
    )
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return (
        grouped.withColumn("slot", F.row_number().over(within) - 1)
        .join(starts, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("start")).alias("slot"))
    )
