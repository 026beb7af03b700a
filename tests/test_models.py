"""Properties of the learned outputs (values are not fixed, shapes and ranges are)."""

import pytest
from pyspark.sql import functions as F

from acuity.plans.graph import QueryGraph
from acuity.sources.tables import SourceTables
from tests.compare import data_dir


@pytest.fixture(scope="module")
def graph(spark):
    return QueryGraph(SourceTables(spark, data_dir("sf0.01")))


def test_topic_distributions_sum_to_one(graph):
    sums = graph.topic_model.groupBy("topic").agg(F.sum("weight").alias("s")).collect()
    assert len(sums) == 50 and all(abs(r.s - 1) < 1e-6 for r in sums)


def test_mixture_per_document(graph):
    mix = graph.topic_mixture.collect()
    assert len(mix) == graph.admission_documents.count()
    for r in mix:
        assert len(r.topics) == 50 and all(x >= 0 for x in r.topics)
        assert abs(sum(r.topics) - 1) < 1e-6 or sum(r.topics) == 0


def test_logistic_outputs(graph):
    risk = graph.logistic_risk
    rows = risk.collect()
    assert {r.feature_set for r in rows} == {"all", "notes", "structured"}
    assert all(0 <= r.probability <= 1 for r in rows)
    auc = graph.logistic_auc.collect()
    assert len(auc) == 6 and all(r.auc is None or 0 <= r.auc <= 1 for r in auc)


def test_dominant_topics_cover_training_documents(graph):
    total = graph.dominant_topic_counts.agg(F.sum("documents")).first()[0]
    assert total == graph.topic_mixture.where("test = 0").count()


def test_logistic_recovers_planted_signal(spark):
    """Made-up examples where death follows topic 0 and sex; held-out AUC must be high."""
    import random

    from acuity.plans import models as ml

    rnd = random.Random(3)
    rows = []
    for i in range(600):
        t0 = rnd.random()
        topics = [t0] + [(1 - t0) / 49] * 49
        sex = rnd.randint(0, 1)
        z = 6 * t0 + 1.5 * sex - 4 + rnd.gauss(0, 0.5)
        rows.append((i, i, [0, 1, 2][i % 3], float(z > 0), sex, 10, 20, 3, 60.0, topics))
    table = spark.createDataFrame(rows, "subject_id long, hadm_id long, test int, label double, "
                                  "sex int, oasis_num int, sapsii_num int, sofa_num int, "
                                  "age double, topics array<double>")
    models = ml.logistic_models(table)
    auc = {(r.feature_set, r.group_name): r.auc
           for r in ml.compare_logistic(table, ml.logistic_risk(table, models)).collect()}
    assert auc[("all", "test")] > 0.9 and auc[("all", "holdout")] > 0.9
    assert auc[("notes", "test")] > 0.8


def test_model_fits_run_over_few_partitions(spark, monkeypatch):
    """Made-up rows in many partitions, each of which would be a task in every step of a fit."""
    from acuity.plans import models as ml

    table = spark.range(200, numPartitions=40).selectExpr(
        "id subject_id", "id hadm_id", "0 test", "double(id % 2) label", "1 sex", "10 oasis_num", "20 sapsii_num",
        "3 sofa_num", "60D age", "array_repeat(0.02D, 50) topics")
    monkeypatch.setattr(ml, "fit_logistic", lambda train, steps: train.rdd.getNumPartitions())
    assert ml.logistic_models(table) == {"all": 1, "notes": 1, "structured": 1}
