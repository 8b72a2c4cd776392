"""Groups by shared shingles against all pairs, on texts made up for these tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from zoneflow.llm import shingle_join


def prose(chance: random.Random, n: int) -> list[str]:
    return ["".join(chance.choices("abcdefgh", k=chance.randint(1, 3))) for _ in range(n)]


def by_all_pairs(texts: list[tuple], width: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {doc: doc for doc in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while True:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return {doc: (len(sets[doc]), group[doc]) for doc in sets}


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Chains of ever more edits, texts around a common passage, copies, short texts and odd ones."""
    chance = random.Random(9)
    made, passage = [None, "", " \n", "one", "One", "one two", "TWO words", "Ünï cødé ÉÉ", "a b c", "a b c a b c"], prose(chance, 60)
    for size in (12, 25, 60, 150, 400):
        words = prose(chance, size)
        for i in range(25):
            made.append(" ".join(words))
            if i % 3:
                words = list(words)
                words[chance.randrange(size)] = "new" + str(i)
                words = words[:len(words) - (i % 5 == 0)] + ["end"] * (i % 7 == 0)
                size = len(words)
    made += [" ".join(prose(chance, 20) + passage) for _ in range(30)] + ["\t".join(passage + [str(i % 4)]) for i in range(20)]
    chance.shuffle(made)
    return [(7 * i + 3, text) for i, text in enumerate(made)]


@pytest.mark.parametrize("width, percent, tile", [(3, 90, 1 << 20), (5, 80, 900), (2, 60, 3000)])
def test_groups_equal_all_pairs(spark, monkeypatch, texts, width, percent, tile):
    monkeypatch.setattr(shingle_join, "TILE_SHINGLES", tile)
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, node int").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs, width, percent).collect()}
    assert found == by_all_pairs(texts, width, percent)


def test_repeated_rows_and_rows_without_id(spark):
    text = "the same words in a row"
    rows = [(5, text), (5, text), (5, "something else stands here"), (2, "something else stands here"), (None, text), (None, None), (9, text)]
    found = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(5, 2, 5), (5, 2, 5), (9, 2, 5), (5, 1, 2), (2, 1, 2), (None, 2, None), (None, 0, None)], key=str)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert shingle_join.similar_documents(none).count() == 0


def test_similar_sets_share_a_key():
    chance = np.random.default_rng(1)
    for percent in (60, 80, 90, 95):
        parts = shingle_join.Parts(percent)
        for _ in range(400):
            n = int(chance.integers(2, 300))
            a = np.unique(chance.integers(0, 1 << 63, n).astype(np.uint64))
            # As many shingles are lost and gained as the percentage just allows.
            gone = int(chance.integers(0, n * (100 - percent) // 100 + 1))
            new = max(0, (100 * (n - gone)) // percent - n)
            b = np.unique(np.concatenate((a[gone:], chance.integers(0, 1 << 63, new).astype(np.uint64))))
            assert 100 * (n - gone) >= percent * (n + new)
            assert np.array_equal(a, b) or np.intersect1d(parts.keys(a), parts.keys(b)).size
