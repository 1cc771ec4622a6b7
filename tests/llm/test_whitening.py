"""Whitened embeddings against plain numpy. All vectors are made up."""

import math

import numpy as np
import pytest

from slicewise.llm.whitening import bit_sliced_products, whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, n string, x string"


@pytest.mark.parametrize("top", [2, 1_000, 2**40])
def test_products_of_bits_are_exact(top):
    rows = np.random.default_rng(2).integers(0, top, (131, 6))
    rows[:, 3] = 0
    whole = rows.astype(object)
    assert (bit_sliced_products(rows).astype(object) == whole.T @ whole).all()


def test_whitening_equals_numpy(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(0, 1, (300, 20)) * np.arange(1, 21)).astype(np.float32).tolist()
    vectors += vectors[:1] * 200
    odd = [None, [], [1.0], [None] * 20, [math.nan] * 20, [math.inf] + [0.0] * 19]
    rows = [(i, vector, "x", "y") for i, vector in enumerate(vectors + odd)]
    got = whiten_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()

    steps = np.array([[math.floor(64 * entry) + 1_000_000 for entry in vector] for vector in vectors])
    fit = np.unique(steps, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    order = np.argsort(-values)[:16]
    white = (steps - sums / n) @ vectors[:, order] / np.sqrt(values[order])
    result = np.zeros(white.shape)
    for row in got:
        result[row.vec_id, row.component - 1] = row.whitened
        assert int(row.deviation) == sum(int(v) ** 2 for v in n * steps[row.vec_id] - sums)
        assert row.n == n == 300 and row.identity_error < 1e-9
        assert row.explained == pytest.approx(values[order][row.component - 1] / values.sum())
    assert len(got) == 500 * 16
    signs = np.sign((result * white).sum(axis=0))
    assert np.abs(result * signs - white).max() < 1e-8


def test_vectors_that_span_few_dimensions(spark):
    def table(vectors):
        return spark.createDataFrame([(i, v, "x", "y") for i, v in enumerate(vectors)], SCHEMA)

    flat = whiten_embeddings(table([[0.0, 0.0, 5.0], [1.0, 1.0, 5.0], [2.0, 2.0, 5.0]])).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 6)) for r in flat) \
        == [(0, 1, 1.224745), (1, 1, 0.0), (2, 1, 1.224745)]
    assert whiten_embeddings(table([[1.0, 2.0]] * 3)).count() == 0
    assert whiten_embeddings(table([None, []])).count() == 0
    # Next to entries this large, the variance of the second dimension is below rounding.
    assert whiten_embeddings(table([[1e30, 0.0], [-1e30, 1.0], [0.0, 2.0]])).count() == 3
