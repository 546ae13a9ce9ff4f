"""The operators as jobs over a folder of tables: each takes (spark, folder) and returns one row per input row."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfare.llm.contamination import contamination
from nearfare.llm.line_chunks import remove_repeated_chunks
from nearfare.llm.mixing import mix_sources
from nearfare.llm.ngram_join import near_duplicates
from nearfare.llm.personal_data import personal_data
from nearfare.llm.phrases import collocations
from nearfare.llm.projected_search import nearest_vectors
from nearfare.llm.quality import fit_quality, grade_documents
from nearfare.llm.shared import read_table, shared_folder
from nearfare.llm.sharding import shard_documents
from nearfare.llm.token_alignment import alignment_summary
from nearfare.llm.top_scores import top_scores, whole_components
from nearfare.llm.warc import archived_pages, write_warc


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document gives to a mix of sources weighted 5, 2 and 1 in turn."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85% alike."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4, percent=85)


def grade_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to keep."""
    documents = read_table(spark, folder, "documents")
    return grade_documents(documents, fit_quality(documents, read_table(spark, folder, "labels")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat ten words or more of a benchmark item."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shard_document_table(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 24 shards of equal bytes."""
    return shard_documents(read_table(spark, folder, "documents"), shards=24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files in the shared folder, and describe each page as read back from them."""
    path = f"{shared_folder(spark)}/archive-{uuid.uuid4().hex}"
    write_warc(read_table(spark, folder, "pages"), path)
    return archived_pages(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", whole_components("embedding").alias("vector"))
    return top_scores(vectors, vectors.where("vec_id % 100 = 0"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data and credentials in every document, as text, with counts by kind."""
    fixed = ("email", "ip", "card", "phone")

    def written(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["begin"], x["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda x: x["kind"].isin(*fixed))
    return personal_data(read_table(spark, folder, "documents")).select(
        "doc_id", *map(count, fixed), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of several lines that an earlier one has."""
    return remove_repeated_chunks(read_table(spark, folder, "documents"))


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers divide every document, and how common the pairs of tokens are that stand for each other."""
    return alignment_summary(read_table(spark, folder, "documents"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The firmest phrases of two to four words in each language."""
    return collocations(read_table(spark, folder, "documents"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """About the ten nearest vectors, by Euclidean distance, of every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
