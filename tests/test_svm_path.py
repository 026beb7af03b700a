"""The models along one fit against single fits that stop at a limit.  All rows are made up."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from acuity.operators.metrics import roc_auc
from acuity.operators.svm_path import svm_paths
from acuity.plans import models as ml

REG = 0.01


@pytest.fixture(scope="module")
def sample(spark):
    rng = np.random.default_rng(8)
    x = np.column_stack([rng.normal(size=(900, 5)) * [1, 20, 0.1, 3, 1] + [0, 50, 0, -4, 2], np.full(900, 7.0)])
    y = (x[:, 0] + x[:, 1] / 30 + 5 * x[:, 2] + rng.normal(size=900) > 2).astype(float)
    table = spark.createDataFrame([(float(b), a.tolist()) for a, b in zip(x, y)], "label double, x array<double>")
    return x, y, table.coalesce(2).persist()


def objective(x, y, weights, intercept):
    hinge = np.maximum(0, 1 - (2 * y - 1) * (x @ weights + intercept)).mean()
    return hinge + REG / 2 * ((weights * x.std(0, ddof=1)) ** 2).sum()


def auc(y, score):
    pairs = score[y == 1][:, None] - score[y == 0]
    return (pairs > 0).mean() + (pairs == 0).mean() / 2


def test_each_limit_equals_a_fit_of_its_own(sample):
    x, y, table = sample
    paths = svm_paths(table, "label", "x", {"all": range(6), "some": [0, 2]}, 100, REG)
    for name, held, limits in (("all", range(6), (20, 60)), ("some", [0, 2], (40, ))):
        inputs = F.array(*[F.col("x")[i] for i in held])
        for limit in limits:
            weights, intercept = paths[name][min(limit, len(paths[name]) - 1)]
            single = ml._svm(limit, REG).fit(table.withColumn("features", array_to_vector(inputs)))
            other = np.zeros(6)
            other[list(held)] = single.coefficients.toArray()
            assert set(np.flatnonzero(weights)) <= set(held) - {5}
            assert objective(x, y, weights, intercept) <= objective(x, y, other, single.intercept) * 1.005
            assert abs(auc(y, x @ weights) - auc(y, x @ other)) < 0.01
        values = [objective(x, y, *model) for model in paths[name]]
        assert all(b <= a + 1e-12 for a, b in zip(values, values[1:]))


def test_one_class_and_no_rows(spark, sample):
    _, _, table = sample
    (weights, intercept), = svm_paths(table.where("label > 5"), "label", "x", {"all": range(6)}, 9, REG)["all"]
    assert not weights.any() and intercept == 0
    ones = svm_paths(table.where("label = 1"), "label", "x", {"all": range(6)}, 9, REG)["all"]
    assert ones[-1][1] > 0.99 and np.abs(ones[-1][0]).max() < 0.1


def test_sweep_reports_every_limit(spark):
    """Made-up admissions whose outcome follows the first topic."""
    rng = np.random.default_rng(2)
    rows = []
    for i in range(400):
        share = rng.random()
        topics = [share] + [(1 - share) / 49] * 49
        rows.append((i, i, i % 3, float(share + rng.normal() / 5 > 0.6), i % 2, 10, 20 + i % 5, 3, 60.0, topics))
    table = spark.createDataFrame(rows, "subject_id long, hadm_id long, test int, label double, sex int, "
                                  "oasis_num int, sapsii_num int, sofa_num int, age double, topics array<double>")
    found = ml.svm_sweep(table, range(50, 61)).collect()
    assert len(found) == 33 and sum(r.is_best for r in found) == 3 and {r.n_valid for r in found} == {133}
    single = roc_auc(ml.svm_margins(table, 60), "margin", "label", by=["feature_set"]).collect()
    last = {r.feature_set: r.auc_margin for r in found if r.iterations == 60}
    assert all(abs(last[r.feature_set] - r.auc) < 0.02 for r in single) and last["all"] > 0.8
    nobody = ml.svm_sweep(table.where("test = 0"), range(50, 52)).collect()
    assert len(nobody) == 6 and all(r.n_valid == 0 and r.auc_margin is None for r in nobody)
