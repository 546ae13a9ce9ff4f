"""Token alignment and phrases against brute force, on small made-up texts with nulls, repeats and odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from nearfare.llm.phrases import collocations
from nearfare.llm.token_alignment import align_tokens, alignment_summary

SCHEMA = "doc_id long, text string, lang string, a int, n string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TEXTS = [
    None, "", " ", "\n", "a", "The cat sat.", "The cat sat.", "  two  spaces\tand a tab \n", "naïve café — 日本語のテキスト 😀!",
    "<|endoftext|> and <s> are plain text", "x" * 3000, "1,234,567.89 don't you'll", "▁ looks like a space", "\u0000 odd", "ﬁne ligature", "unhyphenated " * 400,
]


def _aligned(text, first, second):
    """Ids, groups and links by byte offsets, without any windows."""
    if not text:
        return [], [], [], []
    ids_a = first.encode(f" {text}", add_special_tokens=False).ids
    ids_b = second.encode(text)
    chars = [*range(33, 127), *range(161, 173), *range(174, 256)]
    decode = {chr(c): c for c in chars} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in chars)}
    bytes_a = [bytes(decode[c] for c in first.id_to_token(i)) for i in ids_a]
    pieces = [second.id_to_piece(i) for i in ids_b]
    bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces]
    if b"".join(bytes_a) != f" {text}".encode() or b"".join(bytes_b) != f" {text}".encode():
        return [], [], [], []

    def spans(tokens):
        ends = [sum(map(len, tokens[: i + 1])) for i in range(len(tokens))]
        return list(zip([0, *ends], ends, strict=False))

    spans_a, spans_b = spans(bytes_a), spans(bytes_b)
    shared = sorted({end for _, end in spans_a} & {end for _, end in spans_b})
    groups = [
        "|".join(",".join(str(i) for i, (_, end) in zip(ids, own, strict=True) if low < end <= high) for ids, own in ((ids_a, spans_a), (ids_b, spans_b)))
        for low, high in zip([0, *shared], shared, strict=False)
    ]
    links = [(a, b) for a, (i, j) in zip(ids_a, spans_a, strict=True) for b, (k, m) in zip(ids_b, spans_b, strict=True) if i < m and k < j]
    return ids_a, ids_b, groups, links


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def test_alignment_equals_a_comparison_of_all_byte_ranges(spark, tokenizers):
    want = [_aligned(text, *tokenizers) for text in TEXTS]
    documents = Counter(pair for *_, links in want for pair in set(links))
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    expected = {}
    for i, (a, b, groups, links) in enumerate(want):
        best = sum(documents[pair] == highest[pair[0]] for pair in links)
        digest = sha256(";".join(groups).encode()).hexdigest() if a else ""
        expected[i] = (len(a), len(b), len(groups), len(links), best, sum(documents[pair] for pair in links), digest)
    rows = spark.createDataFrame([(i, text, "en", 0, "") for i, text in enumerate(TEXTS)], SCHEMA)
    got = {row.doc_id: tuple(row)[1:] for row in alignment_summary(rows).collect()}
    assert got == expected
    assert got[5][0] and not got[0][0]
    groups = {row.doc_id: row.groups for row in align_tokens(rows).collect()}
    assert groups == {i: ";".join(found[2]) for i, found in enumerate(want)}
    assert alignment_summary(rows.limit(0)).count() == 0


def _phrases(rows, least, within, top):
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, own in counts.items():
        frequent = {phrase: a for phrase, a in own.items() if len(phrase) > 1 and a >= least}
        inner = defaultdict(int)
        for phrase, a in frequent.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    inner[phrase[i : i + size]] = max(inner[phrase[i : i + size]], a)
        found = []
        for phrase, a in frequent.items():
            if 100 * inner[phrase] < within * a:
                score, _, left, right = min((2000000 * a // (own[phrase[:k]] + own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score) for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("heavy", [1 << 18, 20])
def test_phrases_equal_counts_of_all_runs_of_words(spark, monkeypatch, heavy):
    monkeypatch.setattr("nearfare.llm.phrases.HEAVY_SUFFIXES", heavy)
    draw = random.Random(4)
    words = "the The of a cat sat on mat é NEW york city".split()
    rows = [(i, " ".join(draw.choices(words, range(len(words), 0, -1), k=40)).replace("mat", draw.choice([",", "mat", "\n", "mat."])), draw.choice(["en", None, "de"]), i, "x") for i in range(300)]
    rows += [(300 + i, "new york city\tis , new york city", "en", 1, None) for i in range(40)] + [(900, None, "en", 0, ""), (901, "", None, 0, ""), (902, " .\n", "fr", 0, ""), rows[0]]
    got = collocations(spark.createDataFrame(rows, SCHEMA), least=8, top=50)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == _phrases(rows, 8, 80, 50)


def test_no_texts_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
