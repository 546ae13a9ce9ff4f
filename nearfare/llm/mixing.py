"""Mix documents from several sources to target shares of words, by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearfare.llm.shared import broadcast_checked, word_count, workspace

#: Ranks are counted in so many equal steps; only the step that holds a source's cut is sorted.
STEPS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """Add ``target`` to ``source, source_size``: the words that each source gives to the mix.

    Sources in code point order (null last) take the weights in turn and share the sum of
    all sizes by them. No target exceeds ``most_copies`` times its source; what that leaves
    over is shared by weight among the others until none exceeds it.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ratio = F.col("most") / F.col("weight")
    # Sources fill up in the order of most / weight; each level is what a unit of weight gets once all before it are full.
    order = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1)))
        .withColumn("most", F.col("source_size") * most_copies)
        .withColumn("ratio", ratio)
        .withColumn("level", (F.sum("source_size").over(everything) - full_before) / weight_left)
        .withColumn("level", F.max(F.when(F.col("level") < F.col("ratio"), F.col("level"))).over(everything))
        .withColumn("target", F.least(F.col("most").cast("double"), F.coalesce(F.col("weight") * F.col("level"), F.col("most"))))
        .select("source", "source_size", "target")
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most_copies: int = 3,
    seed: int = 42,
    preference: Column | None = None,
) -> DataFrame:
    """How often each document enters the mix: ``doc_id, source, size, source_size, target, copies, taken``.

    Every document of a source first gets the whole copies that its target holds. The rest
    of the target is a sample of fixed size: documents are ranked by random odds over
    inclusion odds, and those in front fill it to the nearest document. Inclusion odds are
    those of the source's remaining share, times ``preference`` (positive; 1 by default).

    Random numbers come from ``doc_id`` and ``seed``, so reruns agree. Sizes are in words; a
    null or blank text has none and takes none. A null source is a source. Equal rows tie and
    may be taken differently. Further columns are ignored.
    """
    with workspace(documents.sparkSession) as space:
        sized = space.store(
            documents.select(
                "doc_id", "source", word_count("text").alias("size"), (F.lit(1.0) if preference is None else preference).alias("preference")
            ),
            "sized",
        )
        sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = space.store(
            source_targets(sizes, weights, most_copies)
            .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
            .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
            .withColumn("share", F.coalesce(F.try_divide("rest", "source_size"), F.lit(0.0))),
            "sources",
        )
        chance = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
        odds = F.col("share") / (1 - F.col("share")) * F.col("preference")
        rank = F.when(F.col("share") > 0, chance / (1 - chance) / odds).otherwise(F.lit(float("inf")))
        step = F.when(F.col("share") > 0, F.floor((1 - 1 / (1 + F.col("rank"))) * STEPS)).otherwise(STEPS)
        ranked = space.store(
            _with_source(sized, broadcast_checked(sources, 256)).withColumn("rank", rank).withColumn("step", step), "ranked"
        )
        # Words by step tell in which step each source's sample ends.
        by_step = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
        cuts = space.store(
            ranked.where("share > 0")
            .groupBy("source", "step", "rest")
            .agg(F.sum("size").alias("words"))
            .withColumn("until", F.sum("words").over(by_step))
            .where("until >= rest and until - words < rest")
            .groupBy("source")
            .agg(F.min("step").alias("cut"), F.min(F.col("until") - F.col("words")).alias("before")),
            "cuts",
        )
        with_cut = _with_source(ranked, broadcast_checked(cuts, 256))
        in_order = Window.partitionBy("source").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
        at_cut = (
            with_cut.where("step = cut")
            .withColumn("until", F.col("before") + F.sum("size").over(in_order))
            .withColumn("extra", (F.col("until") - F.col("size") / 2 <= F.col("rest")).cast("long"))
            .drop("until")
        )
        others = with_cut.where("step <> cut or cut is null").withColumn("extra", F.coalesce(F.col("step") < F.col("cut"), F.lit(False)).cast("long"))
        copies = F.col("whole") + F.col("extra")
        return space.finish(
            others.unionByName(at_cut).select(
                "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
            )
        )


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    found = sources.withColumnRenamed("source", "its_source")
    return rows.join(found, F.col("source").eqNullSafe(F.col("its_source")), "left").drop("its_source")
