"""Align the tokens that two tokenizers make of the same texts, and count which tokens stand for which.

Each text is tokenised as a whole by both. Some texts are then aligned together, as one row of
bytes: every byte at which a token of either side begins also begins a link between two tokens,
and every byte at which tokens of both sides begin also begins a group.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfare.llm.shared import BROADCAST_BYTES, workspace

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: Texts of about so many tokens are aligned together.
SLICE = 1 << 18

SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, a array<int>, b array<int>, times array<int>"


@dataclass
class Alignment:
    """What some texts have in common with their tokens: counts and groups by text, distinct links of all texts in one row."""

    counts: np.ndarray
    groups: list[str]
    links: np.ndarray
    times: np.ndarray


class Pair:
    """The byte-level tokenizer A and the piece tokenizer B of a folder."""

    def __init__(self, folder: str) -> None:
        with open(os.path.join(folder, BYTE_VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bytes = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_VOCABULARY))
        self.token_a = [token for token, _ in sorted(ranks.items(), key=lambda x: x[1])]
        self.token_b = [self._piece(i) for i in range(self._pieces.get_piece_size())]
        self._sizes = [np.array([len(token) for token in tokens]) for tokens in (self.token_a, self.token_b)]
        names = [str(i) for i in range(max(len(self.token_a), len(self.token_b)))]
        #: Every id as text, followed by what can stand between it and the next.
        self._names = {mark: np.array([name + mark for name in names], object) for mark in ",|;"}

    def _piece(self, i: int) -> bytes:
        piece = self._pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both sides for a space and the text; none for null, empty, and texts that either side changes."""
        if text:
            a, b, whole = self._bytes.encode_ordinary(f" {text}"), self._pieces.encode(text, num_threads=1), f" {text}".encode()
            if b"".join([self.token_a[i] for i in a]) == whole == b"".join([self.token_b[i] for i in b]):
                return a, b
        return [], []

    def align_texts(self, encoded: list[tuple[list[int], list[int]]]) -> Alignment:
        """Groups and links of the texts, taken as one row of bytes."""
        n_a, n_b = (np.array([len(ids[side]) for ids in encoded], np.int64) for side in (0, 1))
        a, b = (np.fromiter(chain.from_iterable(ids[side] for ids in encoded), np.int64, n.sum()) for side, n in ((0, n_a), (1, n_b)))
        begins = []
        for ids, sizes in zip((a, b), self._sizes, strict=True):
            ends = np.cumsum(sizes[ids])
            begins.append(np.zeros(ends[-1] if len(ends) else 0, bool))
            begins[-1][ends - sizes[ids]] = True
        # Both sides begin every text, so that no group or link holds parts of two.
        either, both = begins[0] | begins[1], begins[0] & begins[1]
        of_a, of_b = (np.cumsum(side)[either] - 1 for side in begins)
        text_of_a = np.repeat(np.arange(len(encoded)), n_a)
        text_of = text_of_a[of_a]
        n_links = np.bincount(text_of, minlength=len(encoded))
        n_groups = np.bincount(text_of_a[np.cumsum(begins[0])[both] - 1], minlength=len(encoded))
        links, times = np.unique(text_of << 32 | a[of_a] << 16 | b[of_b], return_counts=True)
        return Alignment(np.array([n_a, n_b, n_groups, n_links]), self._groups(a, b, begins, both, n_a + n_b), links, times)

    def _groups(self, a: np.ndarray, b: np.ndarray, begins: list[np.ndarray], both: np.ndarray, sizes: np.ndarray) -> list[str]:
        """For each text its ids as text, group by group; ``sizes`` are its tokens of both sides."""
        group = np.cumsum(both)
        group_a, group_b = (group[side] - 1 for side in begins)
        per_a, per_b = (np.bincount(own, minlength=both.sum()) for own in (group_a, group_b))
        # A token comes after those of its side before it, and after those of the other side in earlier groups, for B also in its own.
        before_b = np.cumsum(per_b) - per_b
        place_a, place_b = np.arange(len(a)) + before_b[group_a], np.arange(len(b)) + np.cumsum(per_a)[group_b]
        row = np.empty(len(a) + len(b), object)
        for ids, places, own, mark in ((a, place_a, group_a, "|"), (b, place_b, group_b, ";")):
            row[places] = self._names[","][ids]
            last = np.append(own[1:] != own[:-1], True)[: len(ids)]
            row[places[last]] = self._names[mark][ids[last]]
        ends = np.cumsum(sizes)
        return ["".join(row[low:high].tolist())[:-1] for low, high in zip(ends - sizes, ends, strict=True)]


@lru_cache(maxsize=1)
def load_pair(folder: str) -> Pair:
    return Pair(folder)


def align_tokens(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Per row: ``doc_id``, token counts, and the aligned groups of token ids.

    ``groups`` reads ``a1,a2|b1;a3|b2``: byte-level ids, then piece ids, of each stretch that no
    shared end divides. ``a``, ``b`` and ``times`` list the distinct pairs of ids whose tokens
    overlap, ``n_links`` their sum. Null and empty texts have no tokens, nor have texts that a
    tokenizer doesn't give back byte by byte; their row holds zeros and empty values. Repeated
    rows are aligned each for itself, further columns are ignored, an empty table gives none.
    ``tokenizers`` is the folder of the vocabularies on every machine, by default ``TOKENIZER_DIR``.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load_pair(folder)
        for batch in batches:
            encoded, size, done = [], 0, 0
            for i, text in enumerate(batch["text"]):
                encoded.append(pair.encode(text.as_py()))
                size += len(encoded[-1][0])
                if size >= SLICE or i == len(batch) - 1:
                    yield _as_batch(batch["doc_id"].slice(done, len(encoded)), pair.align_texts(encoded))
                    encoded, size, done = [], 0, i + 1

    return documents.select("doc_id", "text").mapInArrow(align, SCHEMA)


def _as_batch(ids: pa.Array, found: Alignment) -> pa.RecordBatch:
    ends = pa.array(np.searchsorted(found.links >> 32, np.arange(len(ids) + 1)).astype(np.int32))
    values = [found.links >> 16 & 0xFFFF, found.links & 0xFFFF, found.times]
    lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in values]
    return pa.record_batch([ids, *map(pa.array, found.counts), pa.array(found.groups, pa.string()), *lists], [x.split()[0] for x in SCHEMA.split(", ")])


def link_counts(aligned: DataFrame) -> DataFrame:
    """For each pair of ids that overlap somewhere: ``n_docs`` that hold it, and whether none of its ``a`` is in more."""
    links = aligned.select(F.explode(F.arrays_zip("a", "b")).alias("link")).select("link.a", "link.b")
    counts = links.groupBy("a", "b").agg(F.count("*").alias("n_docs"))
    # There are no more highest counts than the byte-level vocabulary has ids.
    highest = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    return counts.join(F.broadcast(highest), "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def alignment_summary(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Per row: counts and digest of its aligned groups, and how common its links are in all documents.

    ``n_best`` is the number of links whose pair is in as many documents as any of its byte-level
    id, ``count_sum`` the sum of these document counts over all links. Rows without tokens have
    zeros and an empty digest.
    """
    with workspace(documents.sparkSession) as space:
        digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
        aligned = space.store(
            align_tokens(documents, tokenizers).select(
                F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "a", "b", "times"
            ),
            "aligned",
        )
        counts = space.store(link_counts(aligned), "counts")
        # Common pairs, few but in most documents, are looked up in memory; the rows of the others are shuffled.
        power = F.floor(F.log2("n_docs"))
        sizes = dict(counts.groupBy(power.alias("power")).count().collect())
        least = max(sizes, default=0) + 1
        while least > 0 and sum(n for p, n in sizes.items() if p >= least - 1) * 24 <= BROADCAST_BYTES:
            least -= 1
        common, rare = F.broadcast(counts.where(power >= least)), counts.where(power < least)
        links = aligned.select("row", F.explode(F.arrays_zip("a", "b", "times")).alias("link")).select("row", "link.*")
        found = links.join(common, ["a", "b"])
        if least > 0:
            found = found.union(links.join(common, ["a", "b"], "left_anti").join(rare, ["a", "b"]))
        scores = space.store(
            found.groupBy("row").agg(
                F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"),
            ),
            "scores",
        )
        return space.finish(
            aligned.join(scores, "row", "left").select(
                "doc_id", "n_a", "n_b", "n_groups", "n_links",
                F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
                F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"),
                "groups_sha256",
            )
        )
