"""Remove passages of several lines that documents share.

A line is a sentence, or a part of a long one that ends where its words say so: text that is
put in or left out elsewhere in a document doesn't move its ends. Each smallest run of lines
that makes a passage is looked up in all documents. A longer passage is made of such runs,
which overlap, so it is found from its first line to its last wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfare.llm.shared import BROADCAST_BYTES, broadcast_checked, mark_keys, marked, workspace

#: Shorter runs of lines stay: they recur by chance.
LEAST_WORDS = 8
#: Sentences of more words are divided: after every eighth pair of words or so, as their hash says, and after MOST_WORDS at the latest.
LONG_SENTENCE, MOST_WORDS = 24, 16
#: Bytes of text that are divided at once; a longer document is divided alone.
SLICE = 1 << 20
#: Bits of the filter for runs that recur; its size doesn't depend on the texts.
FILTER_BITS = 1 << 27
#: Base of the hash of a run of bytes, modulo 2^64, and a factor that spreads it.
BASE, SPREAD = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.full(size, base, np.uint64)) for base in (BASE, pow(BASE, -1, 1 << 64)))


class Lines:
    """The lines of some texts: ``begin`` and ``end`` without white space around them, and the number of their text in ``owner``."""

    def __init__(self, texts: list[bytes]) -> None:
        data = np.frombuffer(b"".join(texts), np.uint8)
        self.bounds = np.cumsum([0, *map(len, texts)])
        powers, self._inverse = _powers(max(SLICE, 1 << len(data).bit_length()))
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers[: len(data)])))

        edge = np.zeros(len(data) + 1, bool)
        edge[self.bounds] = True
        gap = np.concatenate(([True], (data == 32) | (data >= 9) & (data <= 13), [True]))
        begin = np.flatnonzero(~gap[1:-1] & (gap[:-2] | edge[:-1]))
        end = np.flatnonzero(~gap[1:-1] & (gap[2:] | edge[1:])) + 1
        owner = np.searchsorted(self.bounds, begin, "right") - 1
        breaks = np.searchsorted(np.flatnonzero(data == 10), begin)
        stop, quote = np.isin(np.arange(256), list(b".!?")), np.isin(np.arange(256), list(b"\"')]"))
        closes = stop[data[end - 1]] | quote[data[end - 1]] & stop[data[np.maximum(end - 2, 0)]]
        opens = np.ones(len(begin), bool)
        opens[1:] = closes[:-1] | (np.diff(owner) > 0) | (np.diff(breaks) > 0)

        place, size = _places(opens)
        long = size > LONG_SENTENCE
        at = np.flatnonzero(long & (place > 1))
        opens[at[self.hashes(begin[at - 2], end[at - 1]) >> np.uint64(61) == 0]] = True
        opens |= long & (_places(opens)[0] % MOST_WORDS == 0)

        self.first = np.flatnonzero(opens)
        self.last = np.append(self.first[1:], len(begin))[: len(self.first)] - 1
        self.begin, self.end, self.owner = begin[self.first], end[self.last], owner[self.first]
        self._line = np.cumsum(opens) - 1

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Of the bytes from each ``begin`` to ``end``, wherever they stand."""
        value = (self._sums[end] - self._sums[begin]) * self._inverse[begin] * np.uint64(BASE)
        return (value ^ (value >> np.uint64(32))) * SPREAD

    def passages(self) -> tuple[np.ndarray, np.ndarray]:
        """First and last line of the least passages: runs of two lines and ``LEAST_WORDS`` words that end, or begin, as soon as they are that long.

        Every line of a longer run is in one of these that lies within that run.
        """
        count, words = len(self.first), len(self._line)
        if count < 2:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        line = np.arange(count)
        far = self.first + LEAST_WORDS - 1
        ahead = np.maximum(line + 1, self._line[np.minimum(far, words - 1)])
        fits = (far < words) & (ahead < count)
        fits &= self.owner[np.minimum(ahead, count - 1)] == self.owner
        far = self.last - LEAST_WORDS + 1
        back = np.minimum(line - 1, self._line[np.maximum(far, 0)])
        more = (far >= 0) & (back >= 0)
        more &= (self.owner[back] == self.owner) & (ahead[back] != line)
        return np.concatenate((line[fits], back[more])), np.concatenate((ahead[fits], line[more]))

    def next_begin(self, line: np.ndarray) -> np.ndarray:
        """Where the text goes on after a line and the white space that follows it."""
        return np.minimum(np.append(self.begin[1:], self.bounds[-1])[line], self.bounds[self.owner[line] + 1])


def _places(opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each word in its run, and the size of that run."""
    first = np.flatnonzero(opens)
    sizes = np.diff(np.append(first, len(opens)))
    return np.arange(len(opens)) - np.repeat(first, sizes), np.repeat(sizes, sizes)


def line_chunks(text: str) -> Iterator[tuple[int, int, int]]:
    """Begin, end (in bytes of UTF-8) and number of words of each line; together they are the whole text."""
    lines = Lines([text.encode()])
    begins = [0, *lines.begin[1:].tolist()]
    yield from zip(begins, [*begins[1:], len(text.encode())], (lines.last - lines.first + 1).tolist() or [0], strict=True)


def remove_repeated_chunks(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id, n_removed`` (characters) and ``text`` without repeated passages.

    A passage has two lines and ``LEAST_WORDS`` words or more. The occurrence in the smallest
    ``doc_id`` stays, and the first within a document. White space at the ends of a passage is
    not compared. A null text stays null; empty texts and texts of one short sentence stay as
    they are. Rows with one id are treated as copies of one document. Further columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    with workspace(documents.sparkSession) as space:
        keys = texts.select("text").mapInArrow(_keys, "key long")
        repeated = space.store(keys.groupBy("key").agg(F.count("*").alias("times")).where("times > 1").select("key"), "repeated")
        # Most other runs are left out where they are found; the counts below leave out the rest.
        marks = documents.sparkSession.sparkContext.broadcast(mark_keys(repeated, "key", FILTER_BITS))
        found = texts.mapInArrow(lambda batches: _passages(batches, marks.value), "key long, digest long, doc_id long, begin int, end int")
        occurrences = space.store(found, "occurrences")
        # Key and digest are independent and have 128 bits together, so passages that share them are equal.
        firsts = space.store(
            occurrences.groupBy("key", "digest")
            .agg(F.min(F.struct("doc_id", "begin", "end")).alias("first"), F.count("*").alias("times"))
            .where("times > 1").select("key", "digest", F.col("first.doc_id").alias("first_id"), F.col("first.begin").alias("first_begin"), F.col("first.end").alias("first_end")),
            "firsts",
        )
        # Where a passage overlaps its own first occurrence, as in a line said many times, that one stays whole.
        begin = F.when(F.col("doc_id") == F.col("first_id"), F.greatest("begin", "first_end")).otherwise(F.col("begin"))
        removed = space.store(
            occurrences.join(broadcast_checked(firsts, 64), ["key", "digest"])
            .where("doc_id != first_id or begin != first_begin")
            .select("doc_id", begin.alias("begin"), "end").where("begin < end")
            .groupBy(F.col("doc_id").alias("its_id")).agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans")),
            "removed",
        )
        size = removed.agg(F.sum(F.size("spans") * 40 + 80)).first()[0] or 0
        joined = texts.join(removed.hint("broadcast" if size <= BROADCAST_BYTES else "merge"), F.col("doc_id") == F.col("its_id"), "left")
        kept = space.store(
            joined.select("doc_id", F.when(F.col("spans").isNull(), F.col("text")).otherwise(_without("text", "spans")).alias("text"), F.char_length("text").alias("length")),
            "kept",
        )
        return space.keep(
            "kept", kept.select("doc_id", (F.coalesce("length", F.lit(0)) - F.coalesce(F.char_length("text"), F.lit(0))).cast("long").alias("n_removed"), "text")
        )


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Texts of about ``SLICE`` bytes together, with the number of the first."""
    own: list[bytes] = []
    size = 0
    for i, text in enumerate(texts.cast(pa.binary())):
        own.append(text.as_py() or b"")
        size += len(own[-1])
        if size >= SLICE or i == len(texts) - 1:
            yield i + 1 - len(own), own
            own, size = [], 0


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in _slices(batch["text"]):
            lines = Lines(texts)
            first, last = lines.passages()
            yield pa.record_batch([pa.array(lines.hashes(lines.begin[first], lines.end[last]).view(np.int64))], ["key"])


def _passages(batches: Iterator[pa.RecordBatch], marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"]
        for number, texts in _slices(batch["text"]):
            lines = Lines(texts)
            first, last = lines.passages()
            key = lines.hashes(lines.begin[first], lines.end[last])
            own = marked(marks, key)
            first, last, key = first[own], last[own], key[own]
            begin, end = lines.begin[first], lines.end[last]
            data = b"".join(texts)
            digests = b"".join([blake2b(data[b:e], digest_size=8).digest() for b, e in zip(begin.tolist(), end.tolist(), strict=True)])
            start = lines.bounds[lines.owner[first]]
            columns = [key.view(np.int64), np.frombuffer(digests, np.int64)]
            spans = [(begin - start).astype(np.int32), (lines.next_begin(last) - start).astype(np.int32)]
            yield pa.record_batch(
                [*map(pa.array, columns), ids.take(pa.array(number + lines.owner[first])), *map(pa.array, spans)], ["key", "digest", "doc_id", "begin", "end"]
            )


def _without(text: str, spans: str) -> F.Column:
    @F.arrow_udf("string")
    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        out = []
        for value, own in zip(texts.to_pylist(), removed.to_pylist(), strict=True):
            if value is not None and own:
                data, at, parts = value.encode(), 0, []
                for span in own:
                    parts.append(data[at : span["begin"]])
                    at = max(at, span["end"])
                value = b"".join([*parts, data[at:]]).decode()
            out.append(value)
        return pa.array(out, pa.string())

    return cut(F.col(text), F.col(spans))
