"""Plurality-vote kNN classification of labelled vectors (array-valued features)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfare.operators import neighbors as NB
from nearfare.operators.vector_search import nearest_vectors
from nearfare.session import materialize
from nearfare.sources.tables import read_embeddings

DIMENSIONS = 64
COSINE_KS = (1, 5, 10, 25)


def usable_vectors(spark: SparkSession, folder: str, dims: int = DIMENSIONS) -> DataFrame:
    """Vectors with a label and exactly ``dims`` elements, none null or NaN."""
    e = read_embeddings(spark, folder)
    clean = F.forall(F.col("embedding"), lambda x: x.isNotNull() & ~F.isnan(x))
    return e.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") == dims) & clean)


def holdout_split(vectors: DataFrame, modulus: int = 5) -> tuple[DataFrame, DataFrame]:
    """Test: ``vec_id % modulus == 0``; train: the rest."""
    is_test = F.pmod(F.col("vec_id"), F.lit(modulus)) == 0
    return vectors.where(~is_test), vectors.where(is_test)


def _votes(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The most common label per key, the smallest of several, and how many neighbours voted."""
    counts = ranked.groupBy(*keys, "neighbor_label").agg(F.sum("copies").alias("votes"))
    return counts.groupBy(*keys).agg(
        F.max(F.struct("votes", (-F.col("neighbor_label").cast("long")).alias("least"))).alias("_most"), F.sum("votes").alias("neighbor_count"),
    ).select(*keys, (-F.col("_most.least")).alias("predicted"), "neighbor_count")


def knn_classify(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Predict each held-out vector's label by plurality of its k nearest (Euclidean), ties kept."""
    vectors = materialize(usable_vectors(spark, folder))
    train, test = holdout_split(vectors)
    n_train, n_test = train.count(), test.count()
    k_eff = min(k, n_train)
    ranked = nearest_vectors(test, train, "euclidean", max(k_eff, 1), n_train, n_test)
    votes = _votes(ranked.where(F.col("rank") <= F.lit(k_eff)), ["query_id"])
    t = test.select(F.col("vec_id"), F.col("label").alias("actual"))
    out = t.join(votes, t["vec_id"] == votes["query_id"], "left")
    return out.select(
        "vec_id", "actual", F.col("predicted").cast("int").alias("predicted"),
        F.coalesce(F.col("neighbor_count"), F.lit(0)).cast("long").alias("neighbor_count"),
    )


def knn_classify_cosine_accuracy(spark: SparkSession, folder: str, ks=COSINE_KS) -> DataFrame:
    """Accuracy of plurality kNN under cosine distance for several K from one ranking."""
    vectors = materialize(usable_vectors(spark, folder))
    train, test = holdout_split(vectors)
    n_train, n_test = train.count(), test.count()
    kk = NB.effective_ks(ks, n_train)
    ranked = nearest_vectors(test, train, "cosine", max(max(k for _, k in kk), 1), n_train, n_test)
    votes = _votes(NB.neighbors_for_ks(ranked, kk), ["k_requested", "query_id"])
    k_df = NB.k_table(spark, kk)
    t = NB.with_ks(test.select(F.col("vec_id").alias("query_id"), F.col("label").alias("actual")), kk)
    scored = t.join(votes, ["k_requested", "query_id"], "left")
    agg = scored.groupBy("k_requested", "k").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("predicted") == F.col("actual")).alias("correct"),
    )
    out = k_df.join(agg, ["k_requested", "k"], "left")
    return out.select(
        "k_requested", "k",
        F.coalesce("test_rows", F.lit(0)).cast("long").alias("test_rows"),
        F.coalesce("correct", F.lit(0)).cast("long").alias("correct"),
        F.when(F.col("test_rows") > 0, F.col("correct") / F.col("test_rows")).alias("accuracy"),
    )
