"""Find benchmark passages in documents with a positional inverted index.

The index stores, for every word that the benchmark uses, the documents and positions
where it stands, with a short hash of the word that follows. Each passage is looked up
by its rarest pair of neighbouring words; the lists of its other words, moved by their
offsets in the passage, must then meet in the same place of the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearfare.llm.shared import broadcast_checked, split_words, workspace

#: Every ASCII character but a-z and 0-9.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


def words_of(text: str) -> Column:
    """The words of a text with A-Z lower-cased, between two empty strings."""
    return split_words(F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), SEPARATORS)


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit, items`` (ids as sorted strings).

    A document word is hit when it lies in an occurrence of ``window`` consecutive words of a
    benchmark item; an item of fewer words must occur whole. Null and wordless texts have no
    words and hit nothing. Rows with one ``doc_id`` count as one text laid over another. Columns
    other than ``doc_id, text`` and ``item_id, text`` are ignored.
    """
    with workspace(documents.sparkSession) as space:
        items = space.store(
            benchmark.select("item_id", words_of("text").alias("words"))
            .select("item_id", "words", (F.size("words") - 2).alias("length"), F.posexplode("words").alias("offset", "word"))
            .where("word <> ''")
            .select("item_id", "offset", F.least("length", F.lit(window)).alias("needed"), *_posting(F.col("offset")))
            .distinct(),
            "items",
        )
        # Words count from 1; the empty word that ends every text tells how many there are.
        end = F.xxhash64(F.lit(""))
        used = space.store(items.select("word").union(documents.sparkSession.range(1).select(end)).distinct(), "used")
        postings = space.store(
            documents.select("doc_id", words_of("text").alias("words"))
            .select("doc_id", "words", F.posexplode("words").alias("position", "word"))
            .where("position > 0")
            .select("doc_id", "position", *_posting(F.col("position")))
            .join(broadcast_checked(used, 64), "word"),
            "postings",
        )
        lengths = postings.where(F.col("word") == end).select("doc_id", (F.col("position") - 1).alias("n_words"))

        anchors = broadcast_checked(space.store(_anchors(items, postings, window), "anchors"), 96)
        # A place is an item laid over a document, so that item offset and document position differ by ``shift``.
        places = space.store(
            postings.join(anchors, (postings.word == anchors.anchor) & F.coalesce(postings.following == anchors.after, F.lit(True)))
            .select("doc_id", "item_id", (F.col("position") - F.col("offset")).alias("shift"))
            .distinct(),
            "places",
        )
        candidates = space.store(places.select("doc_id").distinct(), "candidates")
        there = postings.join(broadcast_checked(candidates, 32), "doc_id", "left_semi")
        expected = places.join(broadcast_checked(items.drop("following"), 96), "item_id").withColumn("position", F.col("shift") + F.col("offset"))
        matched = expected.join(there, ["doc_id", "position", "word"]).select("doc_id", "item_id", "shift", "offset", "needed").distinct()
        # Consecutive offsets that match form a run; one that is long enough is made of passages.
        order = Window.partitionBy("doc_id", "item_id", "shift").orderBy("offset")
        runs = space.store(
            matched.withColumn("run", F.col("offset") - F.row_number().over(order))
            .groupBy("doc_id", "item_id", "shift", "run", "needed")
            .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
            .where("last - first + 1 >= needed")
            .select("doc_id", "item_id", (F.col("shift") + F.col("first")).alias("begin"), (F.col("shift") + F.col("last")).alias("end")),
            "runs",
        )
        hits = (
            runs.select("doc_id", "begin", "end").distinct()
            .select("doc_id", F.explode(F.sequence("begin", "end")).alias("position"))
            .distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
        )
        found = runs.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
        return space.finish(
            lengths.join(hits.join(found, "doc_id"), "doc_id", "left").select(
                "doc_id",
                F.col("n_words").cast("long").alias("n_words"),
                F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            )
        )


def _posting(position: Column) -> list[Column]:
    """The word there and 16 bits of the one after it."""
    following = F.xxhash64(F.get("words", position + 1)).bitwiseAND(F.lit(0xFFFF)) - 0x8000
    return [F.xxhash64("word").alias("word"), following.cast("short").alias("following")]


def _anchors(items: DataFrame, postings: DataFrame, window: int) -> DataFrame:
    """The rarest pair of neighbouring words of each passage; the word alone where a passage has but one."""
    pairs = items.select("word", "following").distinct()
    frequencies = postings.join(broadcast_checked(pairs, 32), ["word", "following"]).groupBy("word", "following").count()
    # A pair may begin at all but the last word of a passage.
    earliest = F.greatest(F.lit(1), F.col("offset") - F.greatest(F.lit(0), F.col("needed") - 2))
    rarest = Window.partitionBy("item_id", "start").orderBy("count", "offset")
    last = F.max("offset").over(Window.partitionBy("item_id"))
    return (
        items.join(frequencies, ["word", "following"], "left")
        .na.fill(0, ["count"])
        .withColumn("last", last)
        .where("offset < last or last = 1")
        .withColumn("start", F.explode(F.sequence(earliest, F.least("offset", F.col("last") - F.col("needed") + 1))))
        .withColumn("place", F.row_number().over(rarest))
        .where("place = 1")
        .select("item_id", "offset", F.col("word").alias("anchor"), F.when(F.col("needed") > 1, F.col("following")).alias("after"))
        .distinct()
    )
