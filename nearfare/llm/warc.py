"""Write web pages as WARC archives and read them back, in pieces of bounded size.

A payload longer than a piece becomes several records, as the WARC standard provides: the
first segment, then ``continuation`` records with their number and the first one's id. So
neither writing, reading back nor hashing puts a payload together. Archives are written
and read with Spark's text format, whose line separator is what ends or begins a record.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfare.llm.shared import broadcast_checked, workspace

#: Characters of a payload that one record holds at most.
PIECE = 1 << 20
#: Payloads of fewer bytes are written again rather than referred to.
LEAST_SHARED = 100

_END = "\r\n\r\n"
_BEGIN = "WARC/1.0\r\n"


def payload_pieces(pages: DataFrame, piece: int = PIECE) -> DataFrame:
    """The chunk table: ``page_id, url, number`` (from 1), ``last`` and ``piece`` of each html; null is one empty piece.

    A piece never holds the version that begins a record: a payload with it is cut within.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.char_length("html")), F.lit(piece))
    cut = F.transform(starts, lambda at: F.substring("html", at, F.lit(piece)))
    # Neither part of a split version holds it, nor does it arise where the end of a record follows a piece.
    safe = F.flatten(F.transform(cut, lambda part: F.split(part, r"(?<=WARC/)(?=1\.0)")))
    return (
        pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
        .select("page_id", "url", F.when(F.col("html").contains(_BEGIN.strip()) | (F.char_length("html") > piece), safe).otherwise(F.array("html")).alias("parts"))
        .select("page_id", "url", F.size("parts").alias("pieces"), F.posexplode("parts").alias("at", "piece"))
        .select("page_id", "url", (F.col("at") + 1).alias("number"), (F.col("at") + 1 == F.col("pieces")).alias("last"), "piece")
    )


def payload_digests(pieces: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest`` (SHA-256) of payloads whose pieces follow each other in a partition.

    The running hash is carried from piece to piece, so a payload is never put together.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, size = hashlib.sha256(), 0
        for batch in batches:
            ids, sizes, digests = [], [], []
            for page_id, last, part in zip(batch["page_id"], batch["last"], batch["piece"].cast(pa.binary()), strict=True):
                state.update(part.as_buffer())
                size += len(part.as_buffer())
                if last.as_py():
                    ids.append(page_id.as_py())
                    sizes.append(size)
                    digests.append(state.hexdigest())
                    state, size = hashlib.sha256(), 0
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())], ["page_id", "payload_bytes", "payload_digest"])

    return pieces.select("page_id", "last", "piece").mapInArrow(digest, "page_id long, payload_bytes long, payload_digest string")


def record_kinds(digests: DataFrame) -> DataFrame:
    """Add ``refers_to``: of equal payloads of at least 100 bytes, the smallest page id, for all other pages."""
    first = (
        digests.where(F.col("payload_bytes") >= LEAST_SHARED)
        .groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("times"))
        .where("times > 1").drop("times")
    )
    return digests.join(first, "payload_digest", "left").select(
        "page_id", "payload_bytes", "payload_digest", F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to")
    )


def write_warc(pages: DataFrame, path: str, piece: int = PIECE) -> None:
    """Write gzipped WARC files of ``pages(page_id, url, html)`` to a new folder.

    Each page is a ``response`` record with its html in UTF-8 or, when a page with a smaller id
    has the same payload of at least 100 bytes, a ``revisit`` record without payload. Null html
    is an empty payload and a null url an empty address. Page ids must be unique and not null.
    """
    with workspace(pages.sparkSession) as space:
        kinds = space.store(record_kinds(space.store(payload_digests(payload_pieces(pages, piece)), "digests")), "kinds")
        known = broadcast_checked(kinds.withColumnRenamed("page_id", "its_page"), 160)
        pieces = payload_pieces(pages, piece).join(known, F.col("page_id") == F.col("its_page"))
        revisit = F.col("refers_to").isNotNull()
        records = pieces.where(~revisit | (F.col("number") == 1)).withColumn("piece", F.when(revisit, "").otherwise(F.col("piece")))
        records.select(_record(revisit)).write.option("lineSep", _END).option("compression", "gzip").text(path)


def _record(revisit: Column) -> Column:
    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value.cast("string"), F.lit("\r\n"))

    first, parted = F.col("number") == 1, ~revisit & ~(F.col("last") & (F.col("number") == 1))
    name = F.concat(F.lit("<urn:page:"), F.col("page_id"), F.when(first, "").otherwise(F.concat(F.lit(":"), F.col("number"))), F.lit(">"))
    return F.concat(
        F.lit(_BEGIN),
        line("WARC-Type", F.when(revisit, "revisit").when(first, "response").otherwise("continuation")),
        line("WARC-Record-ID", name),
        line("WARC-Date", "1970-01-01T00:00:00Z"),
        line("WARC-Target-URI", F.concat(F.lit("<"), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", ""), F.lit(">"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        F.when(revisit, line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to"), F.lit(">")))).otherwise(""),
        F.when(parted, line("WARC-Segment-Number", F.col("number"))).otherwise(""),
        F.when(parted & ~first, line("WARC-Segment-Origin-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">")))).otherwise(""),
        F.when(parted & F.col("last"), line("WARC-Segment-Total-Length", F.col("payload_bytes"))).otherwise(""),
        line("Content-Type", "text/html; charset=utf-8"),
        F.lit("Content-Length: "), F.octet_length("piece").cast("string"), F.lit(_END),
        F.col("piece"),
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of a folder of such archives: ``page_id, url, record_type, refers_to, stated_digest, number, last, piece``."""
    head = F.substring_index("value", _END, 1)

    def field(name: str, pattern: str) -> Column:
        found = F.regexp_extract("head", rf"(?:^|\n){name}: {pattern}", 1)
        return F.when(found != "", found)

    return (
        spark.read.option("lineSep", _BEGIN).text(path).where("value <> ''")
        .withColumn("head", head)
        .select(
            field("WARC-Record-ID", r"<urn:page:(-?\d+)").cast("long").alias("page_id"),
            F.regexp_extract("head", r"\nWARC-Target-URI: <([^\r\n]*)>", 1).alias("url"),
            field("WARC-Type", r"(\w+)").alias("record_type"),
            field("WARC-Refers-To", r"<urn:page:(-?\d+)").cast("long").alias("refers_to"),
            field("WARC-Payload-Digest", r"sha256:(\w+)").alias("stated_digest"),
            F.coalesce(field("WARC-Segment-Number", r"(\d+)").cast("int"), F.lit(1)).alias("number"),
            (field("WARC-Segment-Number", r"(\d+)").isNull() | field("WARC-Segment-Total-Length", r"(\d+)").isNotNull()).alias("last"),
            F.expr("substring(value, char_length(head) + 5, char_length(value) - char_length(head) - 8)").alias("piece"),
        )
    )


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Per page in the archives: size and digest of its full payload, computed anew, its record type and what it refers to.

    Payloads in one record are hashed where they are read. Only the pieces of larger ones are
    brought together, in order. A revisit has the payload of the page that it refers to.
    """
    records = read_warc(spark, path)
    whole = payload_digests(records.where("number = 1 and last and record_type = 'response'"))
    parted = payload_digests(
        records.where("number > 1 or not last").repartition("page_id").sortWithinPartitions("page_id", "number")
    )
    with workspace(spark) as space:
        payloads = space.store(whole.union(parted), "payloads")
        heads = records.where("number = 1").select("page_id", "url", "record_type", "refers_to")
        origin = payloads.withColumnRenamed("page_id", "origin")
        return space.finish(
            heads.join(origin, F.coalesce("refers_to", "page_id") == F.col("origin")).select(
                "page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"
            )
        )
