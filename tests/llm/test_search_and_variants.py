"""Lexical search, spelling variants and near-duplicate vectors against brute-force versions, on made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from eventide.llm import lexical_search, spelling_variants, vector_duplicates

SYLLABLES = ["ka", "mo", "ri", "ta", "sé", "lun", "der", "日本", "x1"]


def words_of(text: str | None) -> list[str]:
    found = re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", text or "")
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in found]


def best_by_brute_force(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(i, Counter(words_of(t))) for i, t in docs if words_of(t)]
    n, total = len(counts), sum(c.total() for _, c in counts)
    frequency = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in set(items):
        scored = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(words_of(text)) & set(c))
            if score:
                scored.append((-score, i is None, i or 0))
        out += [(item, rank, None if unnamed else i, -s) for rank, (s, unnamed, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("segment", [4096, 70])
def test_search_equals_brute_force(spark, monkeypatch, segment):
    monkeypatch.setattr(lexical_search, "SEGMENT", segment)
    rng = random.Random(segment)

    def text(n):
        return " ".join(rng.choice(SYLLABLES) + rng.choice(SYLLABLES[:rng.choice([2, 9])]) for _ in range(n))

    docs = [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(600)]
    docs += [(600, None), (601, ""), (602, "-- ;"), (None, "Kamo kamo rita"), (2**62 + 1, "kamo KAMO rita"), (2**62, "kamo kamo rita"), (5, docs[5][1]), (603, text(20_000))]
    items = [(i, text(12)) for i in range(25)] + [(30, None), (31, ""), (32, "kamo, rita"), (32, "kamo, rita"), (33, "unseen")]
    found = lexical_search.best_documents(
        spark.createDataFrame([(*d, 1, "clash") for d in docs], "doc_id long, text string, terms int, score string"),
        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int"), k=10)
    assert sorted(map(tuple, found.collect()), key=str) == best_by_brute_force(docs, items, 10)


def test_search_in_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "kamo")], "item_id long, text string")
    assert lexical_search.best_documents(none, one).count() == 0
    assert lexical_search.best_documents(one.withColumnRenamed("item_id", "doc_id"), one.where("false")).count() == 0


def test_search_in_several_passes(spark, monkeypatch):
    docs, items = [(i, f"kamo {i % 7} rita{i % 3}") for i in range(40)], [(i, f"rita{i % 4} {i}") for i in range(12)]
    monkeypatch.setattr(lexical_search, "CHARS_PER_PASS", 30)
    found = lexical_search.best_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == best_by_brute_force(docs, items, 10)


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_equal_brute_force(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.choice([1, 2, 3, 5, 7, 8, 9, 17, 33]))): rng.choice([2, 3, 20, 30, 200, 2000]) for _ in range(700)}
    words |= {"": 3, "q" * 3000: 50, "q" * 3001: 4}
    near = {a: [b for b in words if a and b and one_edit_apart(a, b)] for a in words}
    form = {a: min(near[a], key=lambda b: (-words[b], b), default=None) for a in words}
    form = {a: b if b and words[b] >= 10 * words[a] else None for a, b in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    table = spark.createDataFrame([(*w, "clash") for w in words.items()], "word string, n long, form string")
    found = {tuple(r) for r in spelling_variants.group_variants(table).collect()}
    assert found == {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert spelling_variants.group_variants(table.where("false")).count() == 0


def test_words_are_runs_of_letters(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "COUNTED_AT_ONCE", 2)
    texts = ["Straßen straßen; ÉCOLES écoles", None, "", "abcdefg日abcdefg abcdefg1", "short", "twelve" * 2000, "seventy once"]
    counted = spelling_variants.count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"))
    assert {tuple(r) for r in counted.collect()} == {("straßen", 2), ("abcdefg", 3)}


def groups_by_brute_force(ids: list, vectors: list, threshold: float) -> list[tuple]:
    usable = [bool(v) and None not in v and bool(np.isfinite(v).all()) and any(v) for v in vectors]
    units = np.zeros((len(ids), max(len(v or []) for v in vectors)))
    for k, v in enumerate(vectors):
        if usable[k]:
            units[k, :len(v)] = np.array(v) / np.abs(v).max()  # far from the ends of the range of doubles
            units[k] /= np.linalg.norm(units[k])
    linked = units @ units.T >= threshold
    np.fill_diagonal(linked, False)
    group = np.arange(len(ids))
    while ((least := np.array([min(group[linked[k]], default=len(ids)) for k in range(len(ids))])) < group).any():
        group = np.minimum(group, least)
    first = {g: min(ids[k] for k in np.flatnonzero(group == g)) for g in set(group.tolist())}
    return sorted((ids[k], int(linked[k].sum()), first[int(group[k])], ids[k] == first[int(group[k])]) for k in range(len(ids)))


@pytest.mark.parametrize("tile", [16_384, 12])
def test_vector_groups_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_duplicates, "TILE", tile)
    monkeypatch.setattr(vector_duplicates, "MOST_CELLS", 16)
    rng = np.random.default_rng(tile)
    centres = rng.normal(size=(40, 20))
    vectors = [(centres[i % 40] + rng.normal(size=20) * rng.choice([0, 0.1, 0.25, 0.32])).tolist() for i in range(500)]
    vectors += [None, [], [0.0] * 20, [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0], [1.0, 0.0], [2.0], [1e-200, 0.0], [1e200]]
    ids = rng.permutation(len(vectors)).tolist()
    table = spark.createDataFrame([(i, v, 1) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>, node int")
    assert sorted(map(tuple, vector_duplicates.link_vectors(table).collect())) == groups_by_brute_force(ids, vectors, 0.95)


def test_vectors_without_links(spark):
    table = spark.createDataFrame([(1, None), (None, None), (None, [1.0]), (3, [2.0])], "vec_id long, embedding array<float>")
    found = sorted(map(tuple, vector_duplicates.link_vectors(table).collect()), key=str)
    assert found == [(1, 0, 1, True), (3, 1, 3, True), (None, 0, None, True), (None, 1, 3, False)]
    assert vector_duplicates.link_vectors(table.where("vec_id = 1")).count() == 1
    assert vector_duplicates.link_vectors(table.where("false")).count() == 0
