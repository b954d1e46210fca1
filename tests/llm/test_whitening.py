"""Whitened embeddings against numpy's own eigenvectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pressledger.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, component string"


def as_steps(vectors):
    return np.array([[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for v in vectors])


def test_whitening_equals_a_dense_solution(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12))).tolist()
    rows = [(i, v, "x") for i, v in enumerate(vectors + vectors[:50])]
    # odd vectors: none, empty, with gaps, not finite, of another length
    rows += [(1000, None, None), (1001, [], None), (1002, [None, *vectors[0][1:]], None), (1003, [float("nan")] * 12, None)]
    rows += [(1004, [float("-inf"), *vectors[0][1:]], None), (1005, [1.0, 2.0], None), (None, vectors[0], None)]
    found = whitening.whitened_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(5), 5).orderBy("vec_id", "component").collect()
    x = as_steps(vectors)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    expected = (x - sums / n) @ axes / np.sqrt(values)
    assert len(found) == 451 * 5
    assert {row.vec_id for row in found} == {None, *range(450)}
    for row in found:
        i = (row.vec_id or 0) % 400
        assert row.n == n and row.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
        assert abs(row.whitened) == pytest.approx(abs(expected[i, row.component - 1]), abs=1e-8)
        assert row.explained == pytest.approx(values[row.component - 1] / np.trace(np.cov(distinct.T, bias=True)), rel=1e-9)
        assert row.identity_error < 1e-9


def test_equal_and_missing_variances():
    values, vectors = whitening.leading_components(np.diag([5.0, 5, 5, 1, 1, 0]), 6)
    assert values == pytest.approx([5, 5, 5, 1, 1])
    assert vectors.T @ vectors == pytest.approx(np.eye(5), abs=1e-12)
    assert np.diag([5.0, 5, 5, 1, 1, 0]) @ vectors == pytest.approx(vectors * values, abs=1e-12)


def test_deviations_are_exact_beyond_64_bits():
    model = whitening.Whitening(10**10, np.array([10**16, 10**16]), np.ones(0), np.zeros((2, 0)), np.ones(0))
    assert model.deviation(np.array([[10**6 + 100, 10**6 - 3]])) == [10**24 + 9 * 10**20]


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)]])
def test_nothing_to_fit_gives_no_rows(spark, rows):
    found = whitening.whitened_embeddings(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert found.where(F.lit(True)).count() == 0
