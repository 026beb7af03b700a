"""The topic fit against plain steps and against MLlib's own.  Documents are made up."""

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from acuity.operators import topic_fit


def test_fit_explains_documents_as_well_as_mllib(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(120):
        ids, counts = np.unique(i % 4 * 10 + rng.integers(0, 14, 60), return_counts=True)
        rows.append((Vectors.sparse(1_100, ids, counts) if i else Vectors.sparse(1_100, [], []), ))
    documents = spark.createDataFrame(rows, ["features"]).repartition(3).persist()
    own = topic_fit.fit_lda(documents, 1_100, 4, 10, 1.0, 0.01, 7)
    other = LDA(k=4, maxIter=10, docConcentration=[1.0], topicConcentration=0.01, seed=7, subsamplingRate=1.0,
                optimizeDocConcentration=False).fit(documents)
    assert own.logLikelihood(documents) > 1.02 * other.logLikelihood(documents)  # both are below zero
    assert own.topicsMatrix().toArray().shape == (1_100, 4) and own.getK() == 4


def test_topics_of_a_document_are_those_of_mllib_whatever_stands_beside_it(spark):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(60):
        ids, counts = np.unique(i % 4 * 10 + rng.integers(0, 14, 5 + 4 * i), return_counts=True)
        # one document is long enough for single precision to fall short of the tolerance
        rows.append((i, Vectors.sparse(60, ids, counts * (20_000 if i == 7 else 1)) if i else Vectors.sparse(60, [], [])))
    documents = spark.createDataFrame(rows, ["id", "features"]).repartition(2).persist()
    model = topic_fit.fit_lda(documents, 60, 4, 10, 1.0, 0.01, 7)
    found = {r["id"]: r["topics"] for r in topic_fit.topic_shares(model, documents).collect()}
    for r in model.transform(documents).collect():
        assert np.allclose(found[r["id"]], r["topicDistribution"].toArray(), atol=0.01)
    assert found[0] == [0.0] * 4 and len(found) == 60
    alone = topic_fit.topic_shares(model, documents.where("id in (7, 30)")).collect()
    assert {r["id"]: r["topics"] for r in alone} == {i: found[i] for i in (7, 30)}
