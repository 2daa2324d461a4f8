"""Spelling variants, embedding groups and ranked search against brute-force versions, on rows the tests build."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from blotter.llm import embedding_duplicates, ranked_search, spelling

VECTORS = "vec_id long, embedding array<float>, label int, component string"
DOCS = "doc_id long, text string, score long, term string"


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


@pytest.mark.parametrize("crowded", [spelling.CROWDED, 2])
def test_near_words_equal_all_pairs(spark, monkeypatch, crowded):
    """Also when almost every gram counts as crowded."""
    monkeypatch.setattr(spelling, "CROWDED", crowded)
    rng = random.Random(8)
    words = {"".join(rng.choices("abé", k=rng.choice([2, 3, 6, 7]))) for _ in range(150)} | {"a" * 300, "a" * 301}
    got = spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    want = {(a, b) for a in words for b in words if a != b and one_edit_apart(a, b)}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_forms_are_followed_to_the_last(spark):
    counts = {"parallels": 500, "parallel": 100, "paralel": 20, "paralell": 20, "paralelo": 3, "straße": 5, "STRASSE": 9}
    rows = spelling.spelling_groups(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    got = {r["word"]: (r["form"], r["root"], r["n_near"], r["form_n"]) for r in rows}
    assert got == {
        "parallels": (None, "parallels", 1, None),
        "parallel": ("parallels", "parallels", 2, 500),
        "paralel": ("parallel", "parallels", 3, 100),
        "paralell": (None, "paralell", 2, None),
        "paralelo": ("paralel", "parallels", 2, 20),
        "straße": (None, "straße", 0, None),
        "STRASSE": (None, "STRASSE", 0, None),
    }
    assert spelling.spelling_groups(spark.createDataFrame([], "word string, n long")).collect() == []


def test_frequent_words_lower_only_ascii_letters(spark):
    texts = ["Étudier ÉTUDIER étudier word7word", None, "", "étudier " * 4, "x" * 100_000] + ["letters-letters"] * 3
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], DOCS)
    got = {r["word"]: r["n"] for r in spelling.frequent_words(docs, min_count=1).collect()}
    assert got == {"Étudier": 2, "étudier": 5, "x" * 100_000: 1, "letters": 6}


def brute_vectors(rows, cosine):
    """(links, smallest id reachable) of each row."""
    n = len(rows)
    links, low = [0] * n, list(range(n))
    usable = [v is not None and len(v) > 0 and all(x is not None and math.isfinite(x) for x in v) and any(v) for _, v, _, _ in rows]
    units = [np.array(v, float) / np.linalg.norm(np.array(v, float)) if ok else None for ok, (_, v, _, _) in zip(usable, rows)]
    pairs = [
        (i, j)
        for i in range(n)
        for j in range(i)
        if usable[i] and usable[j] and rows[i][2] is not None and rows[i][2] == rows[j][2] and len(units[i]) == len(units[j]) and units[i] @ units[j] >= cosine
    ]
    for i, j in pairs:
        links[i] += 1
        links[j] += 1
    for _ in range(n):
        for i, j in pairs:
            low[i] = low[j] = min(low[i], low[j])
    return {rows[i][0]: (links[i], rows[low[i]][0]) for i in range(n)}


@pytest.mark.parametrize("part", [embedding_duplicates.PART, 10])
def test_embedding_groups_equal_all_pairs(spark, monkeypatch, part):
    """Also when crowded buckets are compared part by part."""
    monkeypatch.setattr(embedding_duplicates, "PART", part)
    rng = np.random.default_rng(4)
    vectors = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 16, [1.0] * 8, [1e-30] * 16]
    for copies in (1, 2, 5, 60):
        base = rng.standard_normal(16)
        vectors += [(base + rng.standard_normal(16) * 0.02).astype("float32").tolist() for _ in range(copies)]
        vectors += [base.astype("float32").tolist()] * 3
    rows = [(i, v, label, "x") for i, (v, label) in enumerate((v, label) for v in vectors for label in (1, 2, None))]
    # Nearly certain to find every pair, so that the result can be compared exactly.
    got = embedding_duplicates.embedding_groups(spark.createDataFrame(rows, VECTORS), recall=1 - 1e-9).collect()
    want = brute_vectors(rows, 0.98)
    assert len(got) == len(rows)
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == want
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)


def test_no_embeddings_no_groups(spark):
    assert embedding_duplicates.embedding_groups(spark.createDataFrame([], VECTORS)).collect() == []
    rows = embedding_duplicates.embedding_groups(spark.createDataFrame([(None, [1.0], 1, "x"), (7, [2.0], 1, "x")], VECTORS)).collect()
    assert {(r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in rows} == {(None, 1, 7, False), (7, 1, 7, True)}


def brute_search(docs, items, top):
    def terms(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    counted = [(doc_id, Counter(terms(text))) for doc_id, text, _, _ in docs if terms(text)]
    n, length = len(counted), sum(c.total() for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    out = []
    for item, text in items:
        scored = []
        for doc_id, found in counted:
            m = 50 + 50 * found.total() * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 20 * m)) for t in set(terms(text)) if found[t]
            )
            scored += [(-score, doc_id)] if score else []
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("scan_terms", [ranked_search.SCAN_TERMS, 3])
def test_ranked_search_equals_scoring_every_document(spark, monkeypatch, scan_terms):
    """Over several blocks and bundles, and also when the query has too many terms to send to every task."""
    monkeypatch.setattr(ranked_search, "SCAN_TERMS", scan_terms)
    monkeypatch.setattr(ranked_search, "BUNDLE_ITEMS", 3)
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(60)] + ["Über", "ärger", "x2"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.choice([1, 5, 40]))) for _ in range(300)]
    texts += [None, "", "--- !", "W1_w1", *["w2 w3 w4"] * 20, "w5 " * 20_000]
    docs = [(i, text, 0, "x") for i, text in enumerate(texts)]
    items = [(i, " ".join(rng.choices(vocabulary, k=6)) + " unknown") for i in range(12)] + [(20, None), (21, ""), (22, "nowhere")]
    got = ranked_search.ranked_search(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, "item_id long, text string"), top=10)
    assert sorted(tuple(r) for r in got.collect()) == brute_search(docs, items, 10)


def test_ranked_search_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b", 0, "x"), (1, "a b", 0, "x"), (1, "a b", 0, "x"), (2, "c", 0, "x")], DOCS)
    items = spark.createDataFrame([(5, "a"), (5, "a"), (None, "c"), (6, None)], "item_id long, text string")
    got = [(r["item_id"], r["rank"], r["doc_id"]) for r in ranked_search.ranked_search(docs, items).collect()]
    assert sorted(got, key=str) == sorted([(5, 1, None), (5, 2, 1), (5, 3, 1), (None, 1, 2)], key=str)
    assert ranked_search.ranked_search(docs.limit(0), items).collect() == []
    assert ranked_search.ranked_search(docs, items.limit(0)).collect() == []
