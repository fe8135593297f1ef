"""Whitening against a dense eigendecomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakehold.llm import queries, whitening

RNG = np.random.default_rng(4)
CASES = {
    "far from the origin": RNG.standard_normal((300, 20)) * 8 + 1e6,
    "uneven": RNG.standard_normal((300, 20)) * 0.5 ** np.arange(20),
    "three directions": RNG.standard_normal((100, 3)) @ RNG.standard_normal((3, 12)),
    "fewer rows than entries": RNG.standard_normal((5, 12)),
    "equal deviations": np.eye(12)[np.arange(120) % 12],
    "one entry": RNG.standard_normal((9, 1)),
}


@pytest.mark.parametrize("case", CASES)
def test_components_equal_a_dense_decomposition(spark, case):
    x = CASES[case]
    rows = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "id long, v array<double>")
    model = whitening.fit(rows, "v", components=10)
    covariance = np.cov(x.T, bias=True).reshape(x.shape[1], -1)
    values = np.linalg.eigvalsh(covariance)[::-1]
    k = min(10, int((values > 1e-10 * values[0]).sum()))
    assert len(model.deviations) == k
    assert np.allclose(model.deviations**2, values[:k], rtol=1e-9)
    assert np.allclose(covariance @ model.components, model.components * model.deviations**2, atol=1e-10 * values[0])
    assert np.allclose(model.components.T @ model.components, np.eye(k), atol=1e-12)
    assert np.isclose(model.total_variance, values.sum())
    assert whitening.identity_error(whitening.whitened(rows, "v", model), "whitened") < 1e-8


def test_unusable_vectors_are_left_out(spark):
    vectors = [None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 0.0], [1.0, 2.0, 3.0], [1.0, 2.0], [1.0, 2.0], [3.0, 5.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "id long, v array<float>").withColumn("whitened", F.lit("old"))
    usable = whitening.usable_vectors(rows, "v")
    assert sorted(r["id"] for r in usable.collect()) == [6, 7, 8]
    same = usable.where("id < 8")
    assert [r["whitened"] for r in whitening.whitened(same, "v", whitening.fit(same, "v")).collect()] == [[], []]
    assert whitening.fit(usable.limit(0), "v") is None


def test_embeddings_are_whitened_exactly(spark, tables_dir):
    given = queries.table(spark, tables_dir, "embeddings").toPandas()
    x = np.floor(np.stack(given["embedding"]).astype(float) * 64).astype(np.int64) + 1_000_000
    apart = dict(zip(given["vec_id"], ((len(x) * x - x.sum(0)) ** 2).sum(1), strict=True))
    got = queries.vector_whitening(spark, tables_dir).toPandas()
    assert len(got) == 32 * len(x) and (got["deviation"] == got["vec_id"].map(apart)).all()
    assert got["identity_error"].max() < 1e-10
    assert np.allclose(got.groupby("component")["whitened"].var(ddof=0), 1)
