"""Phrases whose words keep company more often than they occur apart, per language.

Every position of a text points at the words that follow it. These suffixes are sent to tasks
by their leading word, or by more of them where one leads very many, and sorted there by one
word after the other, in three parts around a pivot. The part equal to the pivot is all
occurrences of a phrase, so its size is the count; parts that are too small are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearfare.llm.shared import Workspace, broadcast_checked, mark_keys, marked, workspace
from nearfare.llm.words import located_words, mix

#: Phrases have this many words at most; a suffix is no longer.
DEPTH = 4
COLUMNS = [f"w{i}" for i in range(1, DEPTH + 1)]
#: Suffixes that a task sorts, about.
TASK_SUFFIXES = 1 << 21
#: A phrase that leads one in so many suffixes, or more than this number, is divided among tasks by the word that follows.
HEAVY_SHARE, HEAVY_SUFFIXES = 200, 1 << 19
#: Suffixes that are put together before they are sent.
BLOCK_SUFFIXES = 1 << 21
#: Bits of the filter for words that may be frequent; its size doesn't depend on the texts.
FILTER_BITS = 1 << 24

_GAPS, _BREAKS = np.zeros(256, bool), np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\v\f\r")] = True
_GAPS[list(b" \t")] = True
_GAPS |= _BREAKS


def collocations(documents: DataFrame, least: int = 30, within: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words per language, by how firmly their words belong together.

    Texts are lower-cased (A-Z) and end phrases at ``.,;:!?`` and line breaks; null texts are empty,
    a null language is ``und``. ``a`` occurrences of a phrase, ``l`` and ``r`` of its two parts at the
    cut where ``score = floor(2000000 * a / (l + r))`` is lowest; ``n`` words in the language.
    Phrases with less than ``least`` occurrences don't count, nor do those that a longer phrase
    contains in ``within`` percent of their occurrences. Repeated rows count each time; an empty
    table gives no rows; further columns are ignored.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    with workspace(documents.sparkSession) as space:
        seed, vocabulary = _vocabulary(space, texts, least)
        frequent = space.store(vocabulary.where(F.col("n") >= least), "frequent")
        totals = space.store(vocabulary.groupBy("lang").agg(F.sum("n").alias("n")), "totals")
        space.drop(f"vocabulary-{seed}")
        suffixes = space.store(_suffixes(texts, seed, mark_keys(frequent, "code", FILTER_BITS)), "suffixes", "zstd")
        phrases = space.store(_count_phrases(space, suffixes, least), "phrases")
        single = frequent.select(F.col("code").alias("w1"), *(F.lit(0).cast("long").alias(c) for c in COLUMNS[1:]), "n")
        kept = space.store(_firm(phrases, phrases.union(single), within), "kept")
        return space.finish(_best(kept, frequent, totals, top))


def _vocabulary(space: Workspace, texts: DataFrame, least: int) -> tuple[int, DataFrame]:
    """``lang, word, code, n`` of every word, and the seed for which no frequent word shares its code."""
    seed = 0
    while True:

        def words(batches: Iterator[pa.RecordBatch], seed: int = seed) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, found in located_words(batch["text"], _GAPS, seed):
                    codes = _codes(batch["lang"], first, found.begins, found.hashes)
                    unique, at, counts = np.unique(codes, return_index=True, return_counts=True)
                    data, owner = found.data.tobytes(), first + np.searchsorted(found.begins, at, "right") - 1
                    own = [data[i:j].lower() for i, j in zip(found.starts[at].tolist(), found.ends[at].tolist(), strict=True)]
                    yield pa.record_batch(
                        [batch["lang"].take(pa.array(owner)), pa.array(own, pa.binary()).cast(pa.string()), pa.array(unique.view(np.int64)), pa.array(counts)],
                        ["lang", "word", "code", "n"],
                    )

        counted = texts.mapInArrow(words, "lang string, word string, code long, n long").groupBy("lang", "word", "code")
        stored = space.store(counted.agg(F.sum("n").alias("n")), f"vocabulary-{seed}")
        if stored.groupBy("code").agg(F.count("*").alias("words"), F.sum("n").alias("n")).where(f"words > 1 and n >= {least}").isEmpty():
            return seed, stored
        seed += 1


@lru_cache(maxsize=1024)
def _language(lang: str) -> int:
    return int.from_bytes(blake2b(lang.encode(), digest_size=8).digest())


def _codes(langs: pa.Array, first: int, begins: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Words of two languages differ; no code is 0, which marks the end of a suffix."""
    own = np.array([_language(lang.as_py()) for lang in langs.slice(first, len(begins) - 1)], np.uint64)
    return np.maximum(mix(hashes ^ np.repeat(own, np.diff(begins))), np.uint64(1))


def _suffixes(texts: DataFrame, seed: int, marks: np.ndarray) -> DataFrame:
    """Up to four words from each position as codes, with ``n``, how often they follow each other in some of the texts."""
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[np.ndarray] = []
        for batch in batches:
            for first, found in located_words(batch["text"], _GAPS, seed):
                codes = _codes(batch["lang"], first, found.begins, found.hashes)
                broken = np.concatenate(([0], np.cumsum(_BREAKS[found.data])))
                opens = np.ones(len(codes) + 1, bool)
                opens[1:-1] = broken[found.starts[1:]] > broken[found.ends[:-1]]
                opens[found.begins] = True
                usual = marked(shared.value, codes)
                rows, follows = np.zeros((DEPTH, len(codes)), np.uint64), usual
                for i in range(DEPTH):
                    rows[i, : len(follows)][follows] = codes[i:][follows]
                    follows = follows[:-1] & ~opens[i + 1 : -1] & usual[i + 1 :]
                pending.append(rows[:, rows[1] > 0])
                if sum(rows.shape[1] for rows in pending) >= BLOCK_SUFFIXES:
                    yield _put_together(pending)
                    pending = []
        if pending:
            yield _put_together(pending)

    return texts.mapInArrow(suffixes, ", ".join(f"{c} long" for c in [*COLUMNS, "n"]))


def _put_together(blocks: list[np.ndarray]) -> pa.RecordBatch:
    rows = np.concatenate(blocks, axis=1)
    rows = rows[:, np.lexsort(rows[::-1])]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, rows.shape[1]), bool), (rows[:, 1:] != rows[:, :-1]).any(axis=0))))
    counts = np.diff(np.append(first, rows.shape[1]))
    return pa.record_batch([*(pa.array(column[first].view(np.int64)) for column in rows), pa.array(counts)], [*COLUMNS, "n"])


def _count_phrases(space: Workspace, suffixes: DataFrame, least: int) -> DataFrame:
    """Phrases of two words or more with at least ``least`` occurrences ``n``; shorter ones have codes of 0 at their end."""
    # Suffixes are routed by their first word, and by one more for as long as what they have in common leads too many.
    routed, counted, count_all = suffixes.withColumn("led", F.lit(1)), [], suffixes.count()
    for depth in range(1, DEPTH):
        lead = COLUMNS[:depth]
        heavy = space.store(
            routed.where(f"led = {depth} and w{depth} <> 0").groupBy(*lead).agg(F.sum("n").alias("n"), F.count("*").alias("rows"))
            .where(F.col("rows") > min(HEAVY_SUFFIXES, count_all // HEAVY_SHARE)).select(*lead, "n"),
            f"heavy-{depth}",
        )
        if heavy.isEmpty():
            break
        counted += [heavy.select(*lead, *(F.lit(0).cast("long").alias(c) for c in COLUMNS[depth:]), "n")] if depth > 1 else []
        marked = broadcast_checked(heavy.select(*lead, F.lit(depth + 1).alias("longer")), 64)
        routed = routed.join(marked, lead, "left").withColumn("led", F.coalesce("longer", "led")).drop("longer")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[np.asarray(column) for column in batch.columns] for batch in batches]
        if sum(len(part[0]) for part in parts):
            *words, times, led = (np.concatenate(columns) for columns in zip(*parts, strict=True))
            yield from equal_parts(words, times, led, least)

    tasks = max(1, -(-count_all // TASK_SUFFIXES))
    route = F.xxhash64(*(F.when(F.col("led") > i, F.col(c)).otherwise(0) for i, c in enumerate(COLUMNS)))
    sent = routed.select(*COLUMNS, "n", "led").repartition(max(tasks, routed.sparkSession.sparkContext.defaultParallelism), route)
    found = sent.mapInArrow(count, ", ".join(f"{c} long" for c in [*COLUMNS, "n"]))
    return reduce(DataFrame.union, counted, found)


def equal_parts(words: list[np.ndarray], times: np.ndarray, led: np.ndarray, least: int) -> Iterator[pa.RecordBatch]:
    """Sort pointers to suffixes by word after word; parts of equal words that occur ``least`` times or more are returned.

    Those shorter than the words that led a suffix here are left out, as other tasks have some of their suffixes.
    """
    waiting, found = [(np.arange(len(times)), 0)], []
    while waiting:
        pointers, depth = waiting.pop()
        own, counts = words[depth][pointers], times[pointers]
        pivot = own[len(own) // 2]
        same = own == pivot
        for part in (own < pivot, own > pivot):
            if counts[part].sum() >= least:
                waiting.append((pointers[part], depth))
        total = int(counts[same].sum())
        if pivot != 0 and total >= least:
            pointers = pointers[same]
            if depth > 0 and depth + 1 >= led[pointers[0]]:
                found.append([*(words[i][pointers[0]] if i <= depth else 0 for i in range(DEPTH)), total])
            if depth + 1 < DEPTH:
                waiting.append((pointers, depth + 1))
        if len(found) >= 1 << 16 or not waiting:
            columns = np.array(found, np.int64).reshape(-1, DEPTH + 1).T
            yield pa.record_batch([pa.array(column.copy()) for column in columns], [*COLUMNS, "n"])
            found = []


def _part(start: int, size: int, names: list[str]) -> list[F.Column]:
    """Columns of a phrase's words from ``start`` on, as a phrase of their own."""
    return [(F.col(COLUMNS[start + i]) if i < size else F.lit(0).cast("long")).alias(name) for i, name in enumerate(names)]


def _firm(phrases: DataFrame, counts: DataFrame, within: int) -> DataFrame:
    """Phrases not mostly within a longer one, with the counts and the score of their weakest cut."""
    length = sum((F.col(c) != 0).cast("int") for c in COLUMNS)
    phrases = phrases.withColumn("length", length)
    inner, cuts = [], []
    for size in range(2, DEPTH + 1):
        own = phrases.where(F.col("length") == size)
        inner += [own.select(*_part(i, part, COLUMNS), "n") for part in range(2, size) for i in range(size - part + 1)]
        cuts += [
            own.select(*COLUMNS, F.col("n").alias("a"), F.lit(k).alias("k"), *_part(0, k, [f"l{c}" for c in COLUMNS]), *_part(k, size - k, [f"r{c}" for c in COLUMNS]))
            for k in range(1, size)
        ]
    longer = reduce(DataFrame.union, inner).groupBy(*COLUMNS).agg(F.max("n").alias("longer"))
    swallowed = phrases.join(longer, COLUMNS).where(F.col("longer").cast("decimal(20,0)") * 100 >= F.col("n").cast("decimal(20,0)") * within).select(*COLUMNS)
    sides = reduce(DataFrame.union, cuts).join(swallowed, COLUMNS, "left_anti")
    for side in ("l", "r"):
        sides = sides.join(counts.select(*(F.col(c).alias(side + c) for c in COLUMNS), F.col("n").alias(side)), [side + c for c in COLUMNS])
    score = F.expr("(cast(2000000 as decimal(7, 0)) * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return sides.groupBy(*COLUMNS, "a").agg(weakest).select(*COLUMNS, "a", "cut.l", "cut.r", "cut.score")


def _best(kept: DataFrame, frequent: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    words = broadcast_checked(frequent, 64)
    for c in COLUMNS:
        kept = kept.join(words.select(F.col("code").alias(c), F.col("word").alias(f"{c}_word"), *(["lang"] if c == "w1" else [])), c, "left")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        kept.withColumn("phrase", F.concat_ws(" ", *(f"{c}_word" for c in COLUMNS)))
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= top)
        .join(F.broadcast(totals), "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
