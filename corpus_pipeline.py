"""Turn the raw documents into a graded, deduplicated, decontaminated, mixed and sharded training set."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfare.llm.contamination import contamination
from nearfare.llm.mixing import mix_sources
from nearfare.llm.ngram_join import near_duplicates
from nearfare.llm.quality import fit_quality, quality_score
from nearfare.llm.shared import broadcast_checked, read_table, shared_folder
from nearfare.llm.sharding import shard_documents


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic or poor than good, as the labelled ones teach."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model)["good_chance"] >= 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` of each group of documents that are 80% alike in five-word shingles."""
    surplus = near_duplicates(docs, words=5, percent=80).where("doc_id <> component_id").select("doc_id")
    return docs.join(broadcast_checked(surplus, 32), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    hit = contamination(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0").select("doc_id")
    return docs.join(broadcast_checked(hit, 32), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their shares; a document comes as often as it is taken."""
    # Names with spaces, so that they don't meet a column of the documents.
    copies = mix_sources(docs).where("copies > 0").select("doc_id", F.col("copies").alias("copies in the mix"))
    repeated = docs.join(broadcast_checked(copies, 48), "doc_id")
    numbers = F.explode(F.sequence(F.lit(1).cast("long"), "copies in the mix"))
    return repeated.withColumn("number in the mix", numbers).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document of the mix goes: its shard of about equal bytes and its slot in there."""
    return shard_documents(docs, shards=24)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents; each stage is written to the shared folder and read by the next."""
    folder, docs = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}", read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
