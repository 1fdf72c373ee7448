"""Whitening, nearest vectors and spelling variants against plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from memberpulse.llm.neighbours import nearest_vectors
from memberpulse.llm.spelling import spelling_forms, vocabulary_of, words_in
from memberpulse.llm.whitening import fit_whitening, leading_eigenpairs, whitener

ODD_VECTORS = [None, [], [1.0, None, 0.0], [math.nan, 0.0, 0.0], [math.inf, 0.0, 0.0]]


def _table(spark, vectors, schema="vec_id bigint, v array<double>, found string"):
    return spark.createDataFrame([(i, v, "own column") for i, v in enumerate(vectors)], schema)


@pytest.mark.parametrize("size, rank", [(1, 1), (2, 2), (40, 40), (30, 2), (8, 0)])
def test_eigenpairs_equal_a_dense_solver(size, rank):
    half = np.random.default_rng(size).standard_normal((size, rank))
    matrix = half @ half.T
    values, vectors = leading_eigenpairs(matrix, 4)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], atol=1e-11)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_equal_eigenvalues_have_orthogonal_vectors():
    basis = np.linalg.qr(np.random.default_rng(3).standard_normal((20, 20)))[0]
    matrix = (basis * np.array([5, 5, 5, 5 - 1e-10] + [1] * 16)) @ basis.T
    vectors = leading_eigenpairs(matrix, 4)[1]
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)
    assert np.allclose(matrix @ vectors, 5 * vectors, atol=1e-8)


def test_whitening_counts_copies_once_and_skips_odd_vectors(spark):
    drawn = (np.random.default_rng(5).standard_normal((60, 3)) * [5, 2, 1] + 100).tolist()
    vectors = drawn + drawn[:1] * 40 + ODD_VECTORS + [[1.0, 2.0]]
    table = _table(spark, vectors)
    model = fit_whitening(table, "v")
    steps = np.floor(256 * np.array(drawn)).astype(int)
    assert model.n == 60 and model.sums.tolist() == steps.sum(axis=0).tolist()
    assert model.identity_error < 1e-10 and sum(model.explained) == pytest.approx(1)
    rows = {r.vec_id: r.f for r in table.select("vec_id", whitener(model)("v").alias("f")).collect()}
    assert all(rows[i] is None for i in range(100, len(vectors)))
    assert rows[60].whitened == rows[0].whitened
    whitened = np.array([rows[i].whitened for i in range(60)])
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(3), atol=1e-9)
    assert int(rows[7].deviation) == sum((60 * int(x) - int(s)) ** 2 for x, s in zip(steps[7], model.sums))


def test_whitening_without_variance_or_vectors(spark):
    assert fit_whitening(_table(spark, ODD_VECTORS), "v") is None
    model = fit_whitening(_table(spark, [[1.0, 2.0]] * 3), "v")
    assert model.n == 1 and model.projection.shape == (2, 0)
    found = _table(spark, [[1.0, 2.0]]).select(whitener(model)("v").alias("f")).first().f
    assert found.whitened == [] and found.deviation == 0


def _nearest(spark, vectors, is_query="true", k=5):
    found = {}
    for row in nearest_vectors(_table(spark, vectors), "vec_id", "v", is_query, k).orderBy("rank").collect():
        found.setdefault(row.query_id, []).append((row.id, row.score))
    return found


def test_nearest_vectors_have_high_recall(spark):
    rng = np.random.default_rng(11)
    vectors = rng.standard_normal((1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    found = _nearest(spark, vectors.tolist(), "vec_id % 20 = 0", 10)
    assert sorted(found) == list(range(0, 1500, 20))
    hits = 0
    for query, matches in found.items():
        products = vectors @ vectors[query]
        products[query] = -np.inf
        hits += len(set(np.argsort(-products)[:10]) & {i for i, _ in matches})
        assert all(score == pytest.approx(products[i], rel=1e-12) for i, score in matches)
        assert matches == sorted(matches, key=lambda m: (-m[1], m[0])) and len(matches) == 10
    assert hits / (10 * len(found)) >= 0.9


def test_no_near_vector_is_missed(spark):
    vectors = np.random.default_rng(1).standard_normal((3000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    found = _nearest(spark, vectors.tolist(), "vec_id % 20 = 0", 20)
    for query, matches in found.items():
        products = (vectors * vectors[query]).sum(axis=1)
        products[query] = -np.inf
        assert [i for i, _ in matches] == np.argsort(-products)[:20].tolist()


def test_copies_tie_and_odd_vectors_take_no_part(spark):
    vectors = [[0.6, 0.8, 0.1]] * 6 + ODD_VECTORS + [[0.0, 0.0, 0.0], [-1.0, 0.0, 0.0], [1.0, 2.0]]
    found = _nearest(spark, vectors, k=4)
    assert [i for i, _ in found[0]] == [1, 2, 3, 4]
    assert [i for i, _ in found[3]] == [0, 1, 2, 4]
    assert sorted(found) == [0, 1, 2, 3, 4, 5, 12]
    assert _nearest(spark, ODD_VECTORS) == {}
    assert len(_nearest(spark, vectors, k=50)[0]) == 6


def _one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _forms(words):
    near = {w: [v for v in words if _one_apart(w, v)] for w in words}
    best = {w: min(found, key=lambda v: (-words[v], v)) for w, found in near.items() if found}
    forms = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}
    expected = {}
    for word in words:
        root = word
        while root in forms:
            root = forms[root]
        expected[word] = (words[word], len(near[word]), forms.get(word), words.get(forms.get(word)), root)
    return expected


@pytest.mark.parametrize("indexed", [8192, 16])
def test_spelling_forms_equal_comparing_all_words(spark, monkeypatch, indexed):
    monkeypatch.setattr("memberpulse.llm.spelling.INDEXED", indexed)
    draw = random.Random(indexed)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 7))): draw.choice([3, 4, 9, 20, 70]) for _ in range(400)}
    words |= {"x" * 300: 3, "x" * 301: 9, "x" * 302: 50}
    table = spark.createDataFrame(list(words.items()), "word string, n bigint")
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_forms(table).collect()}
    assert found == _forms(words)


def test_words_are_counted_over_whole_texts(spark):
    # Made up: a misspelt name, accents, and letters outside the alphabet.
    texts = ["Harbour harbour-HARBOUR ÉCOLE1école", None, "", "harbor harbor harbor ab ab ab", "école École éÉcole"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    counts = {r.word: r.n for r in vocabulary_of(words_in(table)).collect()}
    assert counts == {"harbour": 3, "harbor": 3}
    assert spelling_forms(vocabulary_of(words_in(table.limit(0)))).count() == 0
