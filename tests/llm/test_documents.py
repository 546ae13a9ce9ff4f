"""Document operators against brute force, on small made-up texts with nulls, repeats and odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from nearfare.llm.contamination import contamination
from nearfare.llm.line_chunks import line_chunks, remove_repeated_chunks
from nearfare.llm.mixing import mix_sources
from nearfare.llm.ngram_join import close_forest, linked_forest, near_duplicates, parity_sketch
from nearfare.llm.quality import fit_quality, grade_documents
from nearfare.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, lang string, source string, value int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts() -> list[str | None]:
    """Made-up prose: random words, copies with a few words changed, and texts that are hard to handle."""
    draw = random.Random(3)
    words = [f"{a}{b}" for a in "ka lo mi Nu sé".split() for b in "ra te no vi x".split()]
    texts: list[str | None] = [" ".join(draw.choices(words, k=draw.choice([2, 5, 30, 200]))) for _ in range(60)]
    for text in texts[:30]:
        own = text.split(" ")
        for _ in range(draw.randint(0, 4)):
            own[draw.randrange(len(own))] = "changed"
        texts.append("\t".join(own).upper() if draw.random() < 0.2 else " ".join(own))
    return [*texts, None, "", " \n", "one", "ONE", "x " * 20_000, texts[0], texts[0]]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 4}", i) for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).cache()


def _shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (2, 60)])
def test_near_duplicates_are_those_of_all_pairs(documents, width, percent):
    sets = {row.doc_id: _shingles(row.text, width) for row in documents.collect()}
    component = {i: i for i in sets}
    for a in sets:
        for b in range(a + 1, len(sets)):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in near_duplicates(documents, width, percent).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in sets}
    assert len({c for c in component.values()}) < len(component) - 5


@pytest.mark.parametrize("size", [5, 40, 300])
def test_sketches_part_shared_passages_but_no_linked_sets(size):
    draw = np.random.default_rng(size)

    def fresh(n: int) -> np.ndarray:
        return draw.integers(0, 1 << 63, n, dtype=np.uint64)

    sets = [np.unique(fresh(size))]
    for _ in range(60):  # each a changed version of an earlier one
        kept = sets[draw.integers(len(sets))]
        kept = kept[draw.random(len(kept)) > 0.15 * draw.random()]
        sets.append(np.unique(np.concatenate((kept, fresh(1 + int(0.1 * size * draw.random()))))))
    versions = len(sets)
    sets += [np.unique(np.concatenate((sets[0][: size // 3], fresh(size - size // 3)))) for _ in range(20)]
    group = list(range(len(sets)))
    for a, b in close_forest([parity_sketch(s) for s in sets], np.array([len(s) for s in sets]), 80):
        group = [group[a] if g == group[b] else g for g in group]
    links = linked_forest(sets, 80)
    assert links and all(group[a] == group[b] for a, b in links)
    assert len(set(group[versions:])) >= 18


def test_many_near_copies_form_a_tree():
    draw = np.random.default_rng(5)
    first = draw.integers(0, 1 << 63, 300, dtype=np.uint64)
    copies = [np.unique(np.concatenate((first[draw.random(300) > 0.03], draw.integers(0, 1 << 63, 9, dtype=np.uint64)))) for _ in range(2000)]
    pairs = close_forest([parity_sketch(s) for s in copies], np.array([len(s) for s in copies]), 80)
    assert len(pairs) == 1999


def test_contamination_equals_a_search_for_every_window(spark, documents):
    texts = dict(documents.select("doc_id", "text").collect())
    items = [(1, " ".join(texts[3].split()[:12]) + "."), (2, "one"), (10, texts[50]), (11, None), (12, " "), (13, texts[50])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows: dict[tuple[str, ...], set[int]] = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(item)
    want = {}
    for doc, text in texts.items():
        own, hit, found = words(text), set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(own) - size + 1):
                if match := windows.get(tuple(own[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= match
        want[doc] = (len(own), len(hit), sorted(map(str, found)))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(documents, benchmark).collect()} == want


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, "w " * (1 + i % 5), "en", None if i % 4 == 3 else "abc"[i % 4], 0) for i in range(4000)] + [(9999, None, None, "b", 0)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA)).toPandas()
    sources = mixed.fillna({"source": "~"}).groupby("source").agg(target=("target", "first"), taken=("taken", "sum"), size=("source_size", "first"))
    # Weights 5, 2, 1 and 5 again for the null source, of about 12,000 words.
    assert [round(13 * t / sources["size"].sum(), 6) for t in sources.target] == [5, 2, 1, 5]
    assert ((sources.taken - sources.target).abs() <= 3).all()
    assert (mixed.taken <= 3 * mixed["size"]).all()
    again = mix_sources(spark.createDataFrame(rows[::-1], SCHEMA)).toPandas()
    assert dict(zip(mixed.doc_id, mixed.taken, strict=True)) == dict(zip(again.doc_id, again.taken, strict=True))


def test_small_source_stops_at_three_times_its_size(spark):
    rows = [(0, "a b", "en", "a", 0)] + [(i, "a b", "en", "b", 0) for i in range(1, 50)]
    mixed = {r.source: r for r in mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (mixed["a"].target, mixed["a"].taken, mixed["b"].target) == (6, 6, 94)


def test_shards_are_equal_and_slots_gapless(spark):
    rows = [(i, "x" * (i % 97), "en", None if i % 3 else "hot", 0) for i in range(6000)] + [(9000, None, None, None, 0)]
    shards = shard_documents(spark.createDataFrame(rows, SCHEMA), shards=24).toPandas()
    sizes = shards.groupby("shard")["size"].sum()
    assert len(shards) == 6001 and list(sizes.index) == list(range(24))
    assert sizes.max() - sizes.min() < 0.05 * sizes.mean()
    assert all(sorted(own) == list(range(len(own))) for _, own in shards.groupby("shard").slot)


def test_quality_learns_grades_of_held_out_documents(spark):
    draw = random.Random(1)
    plain = [f"w{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(900):
        words, kind = draw.choices(plain, k=40), i % 3
        if kind == 0:  # stands in for an insult
            words[draw.randrange(40)] = "vileword"
        if kind == 1:
            words = [f"{w}$$$" for w in words]
        rows.append((i, " ".join(words), "en", "a", 0))
        labels.append((i, int(kind == 2) if kind else 1, int(kind == 0)))
    documents = spark.createDataFrame([*rows, (1000, None, None, None, 0), (1001, "", None, None, 0)], SCHEMA)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    graded = grade_documents(documents, fit_quality(documents, known.where("doc_id < 600"))).toPandas().set_index("doc_id")
    held = graded.loc[600:899]
    assert sum(held.keep == (held.index % 3 == 2)) >= 0.97 * len(held)
    assert len(graded) == 902 and graded.expected_grade.between(0, 2).all()


def test_passage_of_several_lines_stays_once(spark):
    passage = "\n".join(f"This is line number {i} of the shared passage." for i in range(12))
    rows = [(i, f"Only document {i} begins so.\n{passage}\nAnd number {i} ends so.", "en", "a", 0) for i in range(5)]
    rows += [(10, None, None, None, 0), (11, "", None, None, 0), (12, "One line only, which is in two documents.", None, None, 0), (13, "One line only, which is in two documents.", None, None, 0)]
    kept = {r.doc_id: r for r in remove_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept[0].text == rows[0][1] and kept[0].n_removed == 0
    for i in range(1, 5):
        assert f"Only document {i}" in kept[i].text and f"number {i} ends" in kept[i].text
        assert kept[i].n_removed > 0.6 * len(passage)
    assert (kept[10].text, kept[11].text, kept[12].text, kept[13].text) == (None, "", rows[-1][1], rows[-1][1])
    for _, text, *_ in rows:
        assert "".join((text or "")[b:e] for b, e, _ in line_chunks(text or "")) == (text or "")


def _prose(draw: random.Random, words: int) -> str:
    return " ".join(f"{draw.choice('bdfgklm')}{draw.randrange(10**5)}" for _ in range(words))


def test_short_passages_go_from_first_to_last_line(spark):
    draw = random.Random(5)
    rows, want = [], {}
    for number in range(40):
        passage = " ".join(f"{_prose(draw, 10 + draw.randrange(3))}." for _ in range(5))
        for copy in range(2):
            before, after = (" ".join(f"{_prose(draw, 9)}." for _ in range(draw.randrange(1, 5))) for _ in range(2))
            rows.append((2 * number + copy, f"{before} {passage} {after}", "en", "a", 0))
            want[2 * number + copy] = f"{before} {after}" if copy else rows[-1][1]
    chorus = "Sing this line with all of us. And é this one too, my friends.\n"
    rows += [(100, chorus * 4, None, None, 0), (101, "Yes. No. Well. " + _prose(draw, 9) + ". Oh. Ah.", None, None, 0)]
    rows.append((102, "Else. " + rows[-1][1], None, None, 0))
    want |= {100: chorus, 101: rows[-2][1], 102: "Else. "}
    assert {r.doc_id: r.text for r in remove_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).collect()} == want


def test_long_sentence_that_recurs_goes(spark):
    draw = random.Random(6)
    rows, want = [], {}
    for number in range(30):
        passage = f"{_prose(draw, 25 + number)}."
        listed = " | ".join(_prose(draw, 2) for _ in range(30))
        for copy in range(2):
            rows.append((4 * number + copy, f"{_prose(draw, 9)}. {passage} {_prose(draw, 9)}.", "en", "a", 0))
            rows.append((4 * number + 2 + copy, listed, "en", "a", 0))
            want |= {4 * number + copy: len(passage) + 1 if copy else 0, 4 * number + 2 + copy: len(listed) if copy else 0}
    assert {r.doc_id: r.n_removed for r in remove_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).collect()} == want


def test_passage_within_unpunctuated_text_loses_its_middle(spark):
    draw = random.Random(7)
    passages = [_prose(draw, 55) for _ in range(40)]
    rows = [(40 * copy + i, f"{_prose(draw, 30 + i)} {text} {_prose(draw, 30)}", "en", "a", 0) for copy in range(2) for i, text in enumerate(passages)]
    removed = {r.doc_id: r.n_removed for r in remove_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not any(removed[i] for i in range(40))
    shares = [removed[40 + i] / len(text) for i, text in enumerate(passages)]
    assert min(shares) > 0.2 and sum(shares) / 40 > 0.6


def test_empty_tables_give_no_rows(spark):
    empty, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [near_duplicates(empty), contamination(empty, items), mix_sources(empty), shard_documents(empty, 4), remove_repeated_chunks(empty), grade_documents(empty, fit_quality(empty, labels))]
    assert [result.count() for result in results] == [0] * 6
