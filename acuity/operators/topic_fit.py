"""Latent Dirichlet allocation fitted by variational Bayes on full batches.

It is the method of MLlib's online optimizer with every document in every batch, and gives an MLlib
model.  Most of a fit goes into finding each document's topics under the current terms, a
fixed point that plain steps approach slowly.  Here steps are extrapolated (SQUAREM), which needs
about a tenth of them.  Most are taken in single precision and the last ones in double, and
documents of one padded length are worked on together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LocalLDAModel
from pyspark.mllib.common import _py2java
from pyspark.mllib.linalg import DenseMatrix, Vectors
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

#: Terms of the documents worked on together; they should stay in a processor's cache.
TOGETHER = 20_000
#: Terms whose sums travel as one row.
BLOCK = 1_000
#: A document is done when a plain step changes its topic weights by no more than this on average.
TOLERANCE = 1e-3
#: In single precision also a change by this share of the weights will do; double precision then goes on.
ROUGH = 1e-5
#: Extrapolated steps before only plain ones follow, which always converge.
STRETCHED = 200
#: Shape of the random start, and how fast later batches lose weight, as in MLlib.
START_SHAPE, OFFSET, DECAY = 100.0, 1024, 0.51


def digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of the log-gamma function for positive numbers."""
    y = x + 6
    f = 1 / (y * y)
    return (np.log(y) - 0.5 / y - f * (1 / 12 - f * (1 / 120 - f / 252))
            - (2 * x + 5) / (x * (x + 5)) - (2 * x + 5) / ((x + 1) * (x + 4)) - (2 * x + 5) / ((x + 2) * (x + 3)))


def expected(weights: np.ndarray) -> np.ndarray:
    """exp(E[log p]) for each row of Dirichlet weights."""
    return np.exp(digamma(weights) - digamma(weights.sum(1, keepdims=True)))


def document_topics(terms: np.ndarray, counts: np.ndarray, alpha: float | np.ndarray) -> np.ndarray:
    """Dirichlet weights of the topics of some documents.

    ``terms`` (document, place, topic) holds what each topic expects of the document's terms, and ``counts``
    (document, place) how often they occur, 0 where a document has no more terms.  Each term's
    expectations may be scaled by a number of its own.
    """
    start = alpha + np.repeat(counts.sum(1, keepdims=True) / terms.shape[2], terms.shape[2], axis=1)
    near = _settled(terms.astype(np.float32), counts.astype(np.float32), alpha, start, ROUGH)
    return _settled(terms, counts, alpha, near)


def _settled(terms: np.ndarray, counts: np.ndarray, alpha: float | np.ndarray, at: np.ndarray,
             rough: float = 0.0) -> np.ndarray:
    """The weights where steps from ``at`` in the precision of ``terms`` come to rest.  With ``rough``, a change by
    that share of the weights counts as rest, and so does the end of the extrapolated steps."""
    least = 1e8 * np.finfo(terms.dtype).tiny

    def step(weights: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        shares = expected(weights)
        found = np.matmul(terms, shares.astype(terms.dtype)[:, :, None])[:, :, 0]
        return shares * np.matmul((counts / np.maximum(found, least))[:, None, :], terms)[:, 0] + alpha

    found, open_ = at.copy(), np.arange(len(at))
    tried = 0
    while len(open_) and not (rough and tried == STRETCHED):
        first = step(at, terms, counts)
        second = step(first, terms, counts)
        found[open_] = second
        moved, bent = first - at, second - 2 * first + at
        going = np.abs(second - first).mean(1) > np.maximum(TOLERANCE, rough * second.mean(1))
        length = np.sqrt((moved**2).sum(1) / np.maximum((bent**2).sum(1), 1e-30))
        length = np.maximum(length, 1)[:, None] if tried < STRETCHED else 1
        at = np.maximum(at + 2 * length * moved + length**2 * bent, alpha)[going]
        if not going.all():
            open_, terms, counts = open_[going], terms[going], counts[going]
        tried += 1
    return found


def by_term(weights: np.ndarray) -> np.ndarray:
    """What each topic expects of each term (row), scaled so that the most is 1."""
    found = np.ascontiguousarray(expected(weights).T)
    return found / found.max(1, keepdims=True)


Group = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _alike(features: pa.StructArray) -> Iterator[Group]:
    """Groups of documents with terms: their rows, numbers of terms, and term ids and counts padded with 0.

    A document is padded by its own length alone, so its topics don't depend on those beside it.
    """
    ids, values = features.field("indices"), features.field("values")
    sizes = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    starts, ids, values = ids.offsets.to_numpy(), ids.values.to_numpy(), values.values.to_numpy()
    unit = 2 ** np.maximum(np.log2(np.maximum(sizes, 1)).astype(int) - 2, 4)
    widths = -(-sizes // unit) * unit
    for width in np.unique(widths[sizes > 0]):
        same, most = np.flatnonzero(widths == width), max(1, TOGETHER // width)
        for rows in (same[i:i + most] for i in range(0, len(same), most)):
            held = np.arange(width) < sizes[rows, None]
            places = np.where(held, starts[rows, None] + np.arange(width), 0)
            yield rows, sizes[rows], np.where(held, ids[places], 0), np.where(held, values[places], 0.0)


def _term_sums(batches: Iterator[pa.RecordBatch], expectations: np.ndarray, alpha: float) -> np.ndarray:
    """How often each term (row) is expected to come from each topic, over all documents of the batches,
    still to be multiplied by ``expectations``."""
    sums = np.zeros_like(expectations)
    for batch in batches:
        for _, sizes, ids, counts in _alike(batch.column("features")):
            terms = expectations[ids]
            shares = expected(document_topics(terms, counts, alpha))
            ratio = counts / (np.matmul(terms, shares[:, :, None])[:, :, 0] + 1e-100)
            for i, size in enumerate(sizes):
                sums[ids[i, :size]] += np.outer(ratio[i, :size], shares[i])
    return sums


def topic_shares(model: LocalLDAModel, documents: DataFrame) -> DataFrame:
    """``documents`` with the array ``topics``, their topic shares under the model, for the vector ``features``.

    A document without terms has all-zero shares.
    """
    alpha = model.estimatedDocConcentration().toArray()
    shared = documents.sparkSession.sparkContext.broadcast(by_term(model.topicsMatrix().toArray().T))
    kept = [field for field in documents.schema.fields if field.name != "features"]
    names = [field.name for field in kept]

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((batch.num_rows, len(alpha)))
            for rows, _, ids, counts in _alike(batch.column("features")):
                weights = document_topics(shared.value[ids], counts, alpha)
                found[rows] = weights / weights.sum(1, keepdims=True)
            topics = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * len(alpha), found.ravel())
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), topics], [*names, "topics"])

    return documents.mapInArrow(shares, StructType([*kept, StructField("topics", ArrayType(DoubleType()))]))


def fit_lda(documents: DataFrame, terms: int, k: int, max_iter: int, alpha: float, beta: float,
            seed: int) -> LocalLDAModel:
    """An LDA model of ``documents`` (features, a sparse vector of ``terms`` counts), which should be cached.

    In each iteration every task sums up its documents by term, and the sums of all tasks are
    added up in blocks of terms, so the driver receives one topic-term matrix, whatever the number of tasks.
    """
    context = documents.sparkSession.sparkContext
    weights = np.random.default_rng(seed).gamma(START_SHAPE, 1 / START_SHAPE, (k, terms))
    for i in range(1, max_iter + 1):
        expectations = by_term(weights)
        shared = context.broadcast(expectations)

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = _term_sums(batches, shared.value, alpha)
            for start in range(0, len(found), BLOCK):
                if (block := found[start:start + BLOCK]).any():
                    yield pa.RecordBatch.from_pydict({"start": pa.array([start], pa.int32()), "sums": [block.ravel()]})

        def total(blocks: pa.Table) -> pa.Table:
            added = np.sum([b.values.to_numpy() for b in blocks.column("sums")], axis=0)
            return pa.table({"start": blocks.column("start")[:1], "sums": [added]})

        kind = "start int, sums array<double>"
        seen = np.zeros_like(expectations)
        for row in documents.mapInArrow(sums, kind).groupBy("start").applyInArrow(total, kind).toArrow().to_batches():
            for start, block in zip(row.column("start").to_pylist(), row.column("sums")):
                seen[start:start + BLOCK] = block.values.to_numpy().reshape(-1, k)
        shared.destroy()
        rate = (OFFSET + i) ** -DECAY
        weights = (1 - rate) * weights + rate * ((seen * expectations).T + beta)
    return lda_model(documents, weights, alpha, beta, seed)


def lda_model(documents: DataFrame, weights: np.ndarray, alpha: float, beta: float, seed: int) -> LocalLDAModel:
    """The MLlib model with these topic (row) by term weights."""
    spark, (k, terms) = documents.sparkSession, weights.shape
    context, clustering = spark.sparkContext, spark._jvm.org.apache.spark
    matrix = _py2java(context, DenseMatrix(terms, k, weights.ravel()))
    inner = clustering.mllib.clustering.LocalLDAModel(
        matrix, _py2java(context, Vectors.dense([alpha] * k)), beta, START_SHAPE)
    model = LocalLDAModel(clustering.ml.clustering.LocalLDAModel(f"lda_{seed}", terms, inner, spark._jsparkSession))
    return model._set(k=k, seed=seed, docConcentration=[alpha], topicConcentration=beta, featuresCol="features")
