"""Near duplicates by exact Jaccard similarity of word n-grams, found through partitioned sets.

The universe of n-grams is hashed into segments. Two sets that differ in at most H
elements agree, by the pigeonhole principle, in some segment when there are more than
H of them; a segment that is also indexed with each one of its elements left out
tolerates one difference and counts for two. H follows from the set sizes, so sets
are handled in size bands, each set in its own band and in the next one up. Per band
the cheapest mix of plain and one-deletion segments is taken.

Sets that share a key are only candidates, and many share no more than a passage. Short
sketches, whose distance is at most that of the sets, part these first; without that they
would chain most documents together. Candidates that still hang together are gathered once
and compared exactly, in blocks of bounded size, and yield links enough to connect what is
linked. Pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearfare.llm.components import connected_components
from nearfare.llm.shared import Workspace, broadcast_checked, workspace
from nearfare.llm.words import mix, shingle_sets

#: Share of n-grams that unrelated documents have in common, for the cost of an index key.
COMMON_SHARE = 0.1
#: A block of candidates that are compared together has about so many n-grams and documents at most.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 1 << 20, 1024
#: Documents that share keys with the same first one are parted in blocks of about so many.
BLOCK_SKETCHES = 4096
#: Longer sets have sketches of so many bits too, which part them less well.
MOST_BITS = 1 << 16


@dataclass(frozen=True)
class Band:
    """How sets of sizes ``low`` to ``high`` are cut: ``tolerant`` segments allow one difference."""

    low: int
    high: int
    segments: int
    tolerant: int
    slack: int


def size_bands(percent: int, largest: int) -> list[tuple[int, int]]:
    """Ranges of set sizes such that linked sets lie in the same or in neighbouring ranges."""
    bands, low = [], 1
    while low <= largest:
        following = 100 * low // percent + 1
        bands.append((low, following - 1))
        low = following
    return bands


def allocate(low: int, high: int, smallest: int, percent: int, population: int) -> Band:
    """The cheapest cut of a band: keys to write plus unrelated documents expected to share them.

    ``slack`` spare segments make up for those that are empty in both sets, which are not indexed.
    """
    differences = 2 * high * (100 - percent) // (100 + percent)
    choices = []
    for tolerant in range((differences + 2) // 2 + 1):
        plain = max(0, differences + 1 - 2 * tolerant)
        empty = (plain + tolerant) * np.exp(-smallest / max(1, plain + tolerant))
        slack = int(np.ceil(empty + 2 * np.sqrt(empty))) if plain > 1 else 0
        segments = plain + tolerant + slack
        each = smallest / segments
        shared = population * COMMON_SHARE**each
        deleted = population * (COMMON_SHARE ** max(0.0, each - 1) + np.exp(-each))
        cost = (plain + slack) * (1 + shared) + tolerant * (1 + each) * (1 + deleted)
        choices.append((cost, tolerant, segments, slack))
    _, tolerant, segments, slack = min(choices)
    return Band(low, high, segments, tolerant, slack)


def index_keys(shingles: np.ndarray, number: int, band: Band) -> np.ndarray:
    """Keys of one set in one band; sets within the band's distance share at least one."""
    segment = ((shingles >> np.uint64(32)) * np.uint64(band.segments) >> np.uint64(32)).astype(np.int64)
    element = mix(shingles + np.uint64(0x51ED27))
    content = np.zeros(band.segments, np.uint64)
    np.add.at(content, segment, element)
    filled = np.bincount(segment, minlength=band.segments) > 0
    place = mix(np.arange(band.segments, dtype=np.uint64) + np.uint64(number << 32))
    wanted = filled.copy()
    wanted[: band.tolerant] = True
    if np.count_nonzero(~filled[band.tolerant :]) > band.slack:
        wanted[:] = True
    keys = mix(content ^ place)[wanted]
    if band.tolerant:
        inside = segment < band.tolerant
        keys = np.concatenate((keys, mix((content[segment[inside]] - element[inside]) ^ place[segment[inside]])))
    return keys


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Two to four bits for each element: whether an odd number of elements falls on the bit.

    An element that only one of two sets has changes one bit, so sketches differ in at most
    as many bits as the sets do in elements. Halves combined by XOR are the shorter sketch.
    """
    bits = min(MOST_BITS, max(64, 1 << (2 * len(shingles) - 1).bit_length()))
    place = (mix(shingles + np.uint64(0x2C1B3C)) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(place, minlength=bits) & 1).astype(np.uint8), bitorder="little").tobytes()


def close_forest(sketches: list[bytes], sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A forest over positions that connects all sets of the given similarity, and few others.

    A leader is joined with every set that may be linked to a set near the leader. Sets near
    it have then met all that they may be linked to and are done; the next leader is one of the rest.
    Only the first pair between two trees is returned, so there are fewer pairs than sets.
    """
    width = min(map(len, sketches)) // 8
    folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width)) for s in sketches])
    found, left, tree = [], np.arange(len(sketches)), np.arange(len(sketches))
    while len(left) > 1:
        leader, left = left[0], left[1:]
        distance = np.bitwise_count(folded[left] ^ folded[leader]).sum(axis=1, dtype=np.int64)
        own, its = sizes[left], sizes[leader]
        small, large = np.minimum(own, its), np.maximum(own, its)
        # Linked sets differ in at most (100 - percent) / (100 + percent) of their summed sizes; near is half of that.
        near = (100 * small >= percent * large) & (2 * (100 + percent) * distance <= (100 - percent) * (own + its))
        # By way of a set between them, which is at most 100 / percent times as large as either.
        reach = own + its / 2 + 1.5 * (100 * small / percent)
        joined = (10_000 * small >= percent**2 * large) & ((100 + percent) * distance <= (100 - percent) * reach)
        others, first = np.unique(tree[left[joined]], return_index=True)
        fresh = others != tree[leader]
        found += [(int(leader), int(x)) for x in left[joined][first[fresh]]]
        tree[np.isin(tree, others[fresh])] = tree[leader]
        left = left[~near]
    return found


def linked_forest(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect exactly what links of the given similarity connect."""
    n, sizes = len(sets), np.array([len(s) for s in sets], np.int64)
    owner, values = np.repeat(np.arange(n), sizes), np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    begins = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    counts = np.diff(np.append(begins, len(values)))
    common = np.zeros((n, n), np.float32)
    # N-grams of few sets add to their pairs one by one, those of many by matrix products.
    for times in range(2, 9):
        rows = owner[begins[counts == times][:, None] + np.arange(times)]
        for i in range(times):
            for j in range(i):
                np.add.at(common, (rows[:, i], rows[:, j]), 1)
                np.add.at(common, (rows[:, j], rows[:, i]), 1)
    frequent = np.flatnonzero(counts > 8)
    for at in range(0, len(frequent), 4096):
        part = frequent[at : at + 4096]
        column = np.repeat(np.arange(len(part)), counts[part])
        within = np.arange(len(column)) - np.repeat(np.cumsum(counts[part]) - counts[part], counts[part])
        member = np.zeros((n, len(part)), np.float32)
        member[owner[np.repeat(begins[part], counts[part]) + within], column] = 1
        common += member @ member.T
    union = sizes[:, None] + sizes[None, :] - common
    linked = 100 * common >= percent * union
    linked[np.diag_indices(n)] = False
    found, seen = [], np.zeros(n, bool)
    for root in range(n):
        if seen[root]:
            continue
        seen[root], queue = True, [root]
        while queue:
            at = queue.pop()
            fresh = np.flatnonzero(linked[at] & ~seen)
            seen[fresh] = True
            found += [(at, int(x)) for x in fresh]
            queue += fresh.tolist()
    return found


def near_duplicates(
    documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Two documents link when the Jaccard similarity of their sets of ``words``-word
    n-grams (A-Z lower-cased) is at least ``percent`` hundredths; ``component_id`` is the
    smallest id reachable by links. A text of fewer words is one n-gram; null, empty and
    blank texts have none and stay alone. Rows with one id are one document each for the
    size, but share a component. Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    with workspace(documents.sparkSession) as space:
        sets = space.store(_summaries(texts, words), "sets")
        # Copies, by equal sets, hang on the smallest id; only that one is searched.
        first = sets.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("first"))
        copies = space.store(
            sets.join(first, "content").where("doc_id <> first").select("doc_id", "first").distinct(), "copies"
        )
        single = texts.join(broadcast_checked(copies.select("doc_id"), 32), "doc_id", "left_anti")
        found = _links(space, single, sets.join(copies, "doc_id", "left_anti"), words, percent)
        links = found.union(copies.select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
        groups = connected_components(space, links, "groups")
        return space.finish(
            sets.join(groups, sets.doc_id == groups.node, "left").select(
                sets.doc_id.alias(id_column), "n_shingles", F.coalesce("component", sets.doc_id).alias("component_id")
            )
        )


def _summaries(texts: DataFrame, words: int) -> DataFrame:
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sketches = [], []
            for shingles in shingle_sets(batch["text"], words):
                found.append((len(shingles), int(mix(shingles).sum(dtype=np.uint64))))
                sketches.append(parity_sketch(shingles) if len(shingles) else None)
            columns = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch(
                [batch["doc_id"], pa.array(columns[:, 0].copy()), pa.array(columns[:, 1].copy()), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "content", "sketch"],
            )

    return texts.mapInArrow(summarize, "doc_id long, n_shingles long, content long, sketch binary")


def _close_pairs(space: Workspace, stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` that connect what may be linked among the documents ``b`` of each ``a`` and ``a`` itself."""
    large = space.store(
        stars.groupBy("a").agg(F.ceil(F.count("*") / BLOCK_SKETCHES).alias("blocks")).where("blocks > 1"), "large-stars"
    )
    members = (
        stars.union(stars.select("a", F.col("a").alias("b")).distinct())
        .join(broadcast_checked(large, 32), "a", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
        .withColumn("block", F.pmod(F.xxhash64("b"), "blocks"))
    )

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        pairs: list[tuple[int, int]] = []
        for _, group in groupby(rows, itemgetter(0, 1, 2)):
            *_, ids, sizes, sketches = zip(*group, strict=True)
            pairs += [(ids[a], ids[b]) for a, b in close_forest(sketches, np.array(sizes), percent)]
            if len(pairs) > 1 << 16:
                yield _pair_batch(pairs)
                pairs = []
        yield _pair_batch(pairs)

    return (
        members.join(sets.select("doc_id", "n_shingles", "sketch").dropDuplicates(["doc_id"]), F.col("b") == F.col("doc_id"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("a", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "b", "n_shingles", "sketch")
        .repartition("a", "left", "right")
        .sortWithinPartitions("a", "left", "right")
        .mapInArrow(part, "a long, b long")
    )


def _pair_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    columns = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.record_batch([pa.array(columns[:, 0].copy()), pa.array(columns[:, 1].copy())], ["a", "b"])


def _links(space: Workspace, texts: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect what is linked; ``sets`` has the sizes of ``texts``."""
    schema = "a long, b long"
    largest = sets.agg(F.max("n_shingles")).first()[0] or 0
    ranges = size_bands(percent, largest)
    lows = np.array([low for low, _ in ranges], np.int64)
    number = sum((F.col("n_shingles") >= int(low)).cast("int") for low in lows) - 1 if ranges else F.lit(-1)
    # One count for each band; there are as many bands as the logarithm of the largest set.
    population = dict(sets.where("n_shingles > 0").groupBy(number.alias("band")).count().collect())
    bands = [
        allocate(low, high, ranges[max(0, k - 1)][0], percent, population.get(k, 0) + population.get(k - 1, 0))
        for k, (low, high) in enumerate(ranges)
    ]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out, owners, pending = batch["doc_id"].to_numpy(zero_copy_only=False), [], [], 0
            for doc_id, shingles in zip(ids, shingle_sets(batch["text"], words), strict=True):
                own = int(np.searchsorted(lows, len(shingles), "right")) - 1
                for k in (own, own + 1) if len(shingles) else ():
                    # Sets that may differ in nothing are copies, which are known.
                    if k < len(bands) and 2 * bands[k].high * (100 - percent) >= 100 + percent:
                        out.append(index_keys(shingles, k, bands[k]))
                        owners.append((doc_id, len(out[-1])))
                        pending += len(out[-1])
                if pending > 1 << 18:
                    yield _key_batch(out, owners)
                    out, owners, pending = [], [], 0
            if out:
                yield _key_batch(out, owners)

    within = Window.partitionBy("key").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
    pairs = (
        texts.mapInArrow(keys, "key long, doc_id long")
        .select("doc_id", F.first("doc_id").over(within).alias("root"))
        .where("doc_id <> root")
        .select(F.col("root").alias("a"), F.col("doc_id").alias("b"))
    )
    stars = space.store(pairs.distinct(), "stars")
    groups = space.store(connected_components(space, _close_pairs(space, stars, sets, percent), "candidates"), "candidate-groups")
    sizes = groups.join(sets, groups.node == sets.doc_id).select("node", "component", "n_shingles")
    # Only groups of several blocks are listed, so the groups themselves needn't be shuffled by component.
    parts = space.store(
        sizes.groupBy("component")
        .agg(F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCUMENTS)).alias("blocks"))
        .where("blocks > 1"),
        "parts",
    )
    blocks = F.coalesce("blocks", F.lit(1)).alias("blocks")
    dealt = space.store(
        groups.join(broadcast_checked(parts, 32), "component", "left")
        .select("node", "component", blocks)
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks")),
        "dealt",
    )

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch["text"], words))
            ends = np.cumsum([0, *map(len, found)])
            for at in range(0, len(found), 256):
                part = found[at : at + 256]
                offsets = pa.array(ends[at : at + len(part) + 1] - ends[at], pa.int32())
                values = pa.array(np.concatenate(part).view(np.int64))
                yield pa.record_batch(
                    [*(batch[c].slice(at, len(part)) for c in ("doc_id", "component", "blocks", "block")), pa.ListArray.from_arrays(offsets, values)],
                    ["doc_id", "component", "blocks", "block", "shingles"],
                )

    def compare(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        found = linked_forest([np.asarray(x.values).view(np.uint64) for x in group["shingles"]], percent)
        at = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[at[:, 0]], "b": ids[at[:, 1]]})

    # A group of several blocks is compared block against block; each document goes to as many tasks as there are blocks.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return space.store(
        texts.join(broadcast_checked(dealt, 48), texts.doc_id == dealt.node)
        .select("doc_id", "text", "component", F.col("blocks").cast("long").alias("blocks"), F.col("block").cast("long").alias("block"))
        .mapInArrow(sets_of, "doc_id long, component long, blocks long, block long, shingles array<long>")
        .withColumn("other", other)
        .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
        .select("doc_id", "component", "left", "right", "shingles")
        .groupBy("component", "left", "right")
        .applyInArrow(compare, schema),
        "links",
    )


def _key_batch(keys: list[np.ndarray], owners: list[tuple[int, int]]) -> pa.RecordBatch:
    ids, counts = np.array(owners, np.int64).T
    return pa.record_batch([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(ids, counts))], ["key", "doc_id"])
