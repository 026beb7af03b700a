"""Topic model: LDA on TF-IDF document vectors, mixtures and reports.

Documents become vectors from their tokens, so one without an admission id
keeps its text.  The vocabulary, bounded by its size parameter, and the
topic-term matrix (vocabulary × topics doubles) live on the driver, as in
MLlib's LDA.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LocalLDAModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, RegexTokenizer, StopWordsRemover
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acuity.functions import codebook as cb
from acuity.operators.topic_fit import fit_lda, topic_shares

DOC_KEYS = ["subject_id", "hadm_id"]
#: Training documents in one partition of a topic fit, on average: few, so that all cores share the work, up to
#: ``FIT_PARTS`` partitions.  Each one shuffles a whole topic-term matrix in every iteration, so more follow only
#: where partitions would outgrow ``MOST_FITTED_AT_ONCE``.
FITTED_AT_ONCE = 100
FIT_PARTS = 48
MOST_FITTED_AT_ONCE = 20_000


def text_chain(idf: DataFrame) -> PipelineModel:
    """Turns ``tokens`` into term ``counts`` and TF-IDF ``features`` over the fitted terms."""
    rows = idf.orderBy("term_index").select("term", "idf").collect()
    return PipelineModel([
        CountVectorizerModel.from_vocabulary([r["term"] for r in rows], "tokens", "counts"),
        ElementwiseProduct(scalingVec=Vectors.dense([r["idf"] for r in rows]),
                           inputCol="counts", outputCol="features")])


def text_pipeline(idf: DataFrame, model: LocalLDAModel, stopwords: Sequence[str]) -> PipelineModel:
    """From a cleaned ``document`` to its ``topicDistribution``, as one object to save and load."""
    return PipelineModel([
        RegexTokenizer(inputCol="document", outputCol="words", pattern="[^a-zA-Z0-9_]"),
        StopWordsRemover(inputCol="words", outputCol="tokens", stopWords=sorted(stopwords), caseSensitive=True),
        *text_chain(idf).stages, model])


def document_vectors(tokens: DataFrame, idf: DataFrame) -> DataFrame:
    """TF-IDF vector of every document of ``tokens`` (empty without vocabulary terms)."""
    return text_chain(idf).transform(tokens).select(*DOC_KEYS, "test", "features")


def fit_partitions(documents: int) -> int:
    """Partitions of a topic fit.  They depend on the documents alone, as the fitted model does."""
    return max(min(1 + documents // FITTED_AT_ONCE, FIT_PARTS), 1 + documents // MOST_FITTED_AT_ONCE)


def fit_topics(train_vectors: DataFrame, k: int = cb.TOPICS,
               max_iter: int = cb.TOPIC_ITERATIONS, alpha: float = cb.DOC_CONCENTRATION,
               beta: float = cb.TOPIC_CONCENTRATION, seed: int = cb.TOPIC_SEED) -> LocalLDAModel:
    """Fit LDA (online variational Bayes on full batches) with a fixed seed.

    Documents are dealt to partitions by their keys and sorted there, so sums are rounded
    alike: the same documents give the same model in whatever order they arrive.
    """
    first = train_vectors.select("features").first()
    terms = first["features"].size if first else 0
    cached = (train_vectors.repartition(fit_partitions(train_vectors.count()), *DOC_KEYS).sortWithinPartitions(*DOC_KEYS)
              .select("features").persist())
    try:
        return fit_lda(cached, terms, k, max_iter, alpha, beta, seed)
    finally:
        cached.unpersist()


def topic_terms(model: LocalLDAModel) -> DataFrame:
    """One row per topic and vocabulary term: its probability in the topic."""
    size = model.vocabSize()
    d = model.describeTopics(maxTermsPerTopic=size)
    e = d.select("topic", F.arrays_zip("termIndices", "termWeights").alias("z"))
    return e.select(F.col("topic").cast("int"), F.explode("z").alias("x")).select(
        "topic", F.col("x.termIndices").cast("int").alias("term_index"),
        F.col("x.termWeights").cast("double").alias("weight"))


def topic_mixture(model: LocalLDAModel, vectors: DataFrame) -> DataFrame:
    """Topic proportions per document (all zeros for a document without terms)."""
    return topic_shares(model, vectors.select(*DOC_KEYS, "test", "features"))


def dominant_topic_counts(mixtures: DataFrame) -> DataFrame:
    """Training documents per most likely topic (ties to the lowest index)."""
    train = mixtures.where(F.col("test") == cb.GROUP_TRAIN)
    top = (F.array_position("topics", F.array_max("topics")) - 1).cast("int")
    return train.groupBy(F.coalesce(top, F.lit(0)).alias("topic")).agg(
        F.count(F.lit(1)).alias("documents"))


def topic_top_terms(terms: DataFrame, vocabulary: DataFrame, n: int = cb.TOP_TERMS
                    ) -> DataFrame:
    """The ``n`` heaviest words of each topic; ties to the lower term index."""
    w = Window.partitionBy("topic").orderBy(F.col("weight").desc(), F.col("term_index").asc())
    top = terms.withColumn("term_rank", F.row_number().over(w)).where(F.col("term_rank") <= n)
    vocab = F.broadcast(vocabulary.select("term_index", "term"))
    return top.join(vocab, "term_index").select(
        "topic", F.col("term_rank").cast("int"), "term_index", "term", "weight")


def empty_topic_terms(spark) -> DataFrame:
    """The topic-term table of an empty vocabulary: no rows."""
    return spark.createDataFrame([], "topic int, term_index int, weight double")


def zero_mixture(doc_index: DataFrame, k: int = cb.TOPICS, keep: Sequence[str] = ("test", )) -> DataFrame:
    """All-zero topic shares per document, for an empty vocabulary."""
    zeros = F.array_repeat(F.lit(0.0), k)
    return doc_index.select(*DOC_KEYS, *keep, zeros.alias("topics"))


def topic_mortality(table: DataFrame, top_terms: DataFrame, k: int = cb.TOPICS) -> DataFrame:
    """Share-weighted in-hospital death rate of each topic, with its top terms."""
    spark = table.sparkSession
    shares = table.select("label", F.posexplode("topics").alias("topic", "share"))
    rates = shares.groupBy("topic").agg(F.sum("share").alias("weight"),
                                        F.sum(F.col("share") * F.col("label")).alias("deaths"))
    terms = top_terms.groupBy("topic").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("term_rank", "term"))), lambda t: t["term"]).alias("terms"))
    topics = spark.range(k).select(F.col("id").cast("int").alias("topic"))
    return (topics.join(rates, "topic", "left").join(terms, "topic", "left")
            .select("topic", F.coalesce("weight", F.lit(0.0)).alias("weight"),
                    F.when(F.col("weight") > 0, F.least(F.col("deaths") / F.col("weight"), F.lit(1.0)))
                    .alias("death_rate"),
                    F.coalesce("terms", F.array().cast("array<string>")).alias("terms")))
