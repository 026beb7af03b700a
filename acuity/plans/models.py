"""Mortality models: logistic regression and linear SVM on three feature sets."""

from __future__ import annotations

from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acuity.functions import codebook as cb
from acuity.operators.metrics import roc_auc
from acuity.operators.svm_path import svm_paths
from acuity.session import materialize

FEATURE_SETS = ("all", "notes", "structured")
#: Training rows in one partition while models are fitted.
ROWS_AT_ONCE = 50_000
GROUP_NAMES = {cb.GROUP_TEST: "test", cb.GROUP_HOLDOUT: "holdout"}


def model_table(mixtures: DataFrame, structured: DataFrame) -> DataFrame:
    """Labelled examples: admissions with an eligible note, topic shares and structured inputs."""
    j = mixtures.join(structured, ["subject_id", "hadm_id"])
    return j.select("subject_id", "hadm_id", F.col("test").cast("int"),
                    F.col("hosp_death").cast("double").alias("label"),
                    *cb.STRUCTURED_COLUMNS, "topics")


def feature_values(feature_set: str) -> Column:
    """Topic shares then structured inputs, or one of the two, as an array."""
    structured = F.array(*[F.col(c).cast("double") for c in cb.STRUCTURED_COLUMNS])
    return {"all": F.concat(F.col("topics"), structured), "notes": F.col("topics"),
            "structured": structured}[feature_set]


def assemble(table: DataFrame, feature_set: str) -> DataFrame:
    """Add the feature set's values as the vector ``features``."""
    return table.withColumn("features", array_to_vector(feature_values(feature_set)))


def gathered(train: DataFrame) -> DataFrame:
    """Training rows, kept in few partitions: every step of a fit is a job over them, so its time
    would grow with the partitions."""
    return train.repartition(1 + train.count() // ROWS_AT_ONCE).persist()


def fit_logistic(train: DataFrame, max_iter: int = cb.LOGISTIC_MAX_ITER, reg: float = 0.0):
    return LogisticRegression(maxIter=max_iter, regParam=reg, featuresCol="features",
                              labelCol="label").fit(train)


def predict_risk(model, df: DataFrame) -> DataFrame:
    """Probability of death and predicted class."""
    scored = model.transform(df)
    p = vector_to_array("probability")[1]
    return scored.withColumn("probability", p).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))


def logistic_models(table: DataFrame, max_iter: int = cb.LOGISTIC_MAX_ITER) -> dict:
    """One fitted logistic model per feature set, on the training group."""
    train = gathered(table.where(F.col("test") == cb.GROUP_TRAIN))
    try:
        return {fs: fit_logistic(assemble(train, fs), max_iter) for fs in FEATURE_SETS}
    finally:
        train.unpersist()


def logistic_risk(table: DataFrame, models: dict) -> DataFrame:
    """Per feature set, predicted death probability for test and holdout admissions."""
    rows = table.where(F.col("test").isin(cb.GROUP_TEST, cb.GROUP_HOLDOUT))
    out = None
    for fs, m in models.items():
        part = predict_risk(m, assemble(rows, fs)).select(
            F.lit(fs).alias("feature_set"), "subject_id", "hadm_id", "test", "label",
            "probability", "prediction")
        out = part if out is None else out.unionByName(part)
    return out


def compare_logistic(table: DataFrame, risk: DataFrame) -> DataFrame:
    """AUC per feature set on test and holdout, with the group's model-table size."""
    spark = table.sparkSession
    grid = spark.createDataFrame(
        [(fs, g, name) for fs in FEATURE_SETS for g, name in GROUP_NAMES.items()],
        "feature_set string, test int, group_name string")
    sizes = table.groupBy("test").agg(F.count(F.lit(1)).alias("n_rows"))
    aucs = roc_auc(risk, "probability", "label", by=["feature_set", "test"])
    return (grid.join(sizes, "test", "left").join(aucs.select("feature_set", "test", "auc"),
                                                  ["feature_set", "test"], "left")
            .select("feature_set", "group_name",
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "auc"))


def _svm(max_iter: int, reg: float = cb.SVM_REG) -> LinearSVC:
    return LinearSVC(maxIter=max_iter, regParam=reg, fitIntercept=True, standardization=True,
                     featuresCol="features", labelCol="label")


def svm_margins(table: DataFrame, iterations: int = max(cb.SVM_ITERATIONS)) -> DataFrame:
    """Class and signed margin per validation admission, one SVM per feature set."""
    train = gathered(table.where(F.col("test") == cb.GROUP_TRAIN))
    valid = table.where(F.col("test") == cb.GROUP_TEST)
    out = None
    try:
        for fs in FEATURE_SETS:
            m = _svm(iterations).fit(assemble(train, fs))
            part = (m.transform(assemble(valid, fs))
                    .select(F.lit(fs).alias("feature_set"), "subject_id", "hadm_id", "label",
                            vector_to_array("rawPrediction")[1].alias("margin")))
            out = part if out is None else out.unionByName(part)
    finally:
        train.unpersist()
    return out.withColumn("prediction", F.when(F.col("margin") > 0, 1.0).otherwise(0.0))


def svm_sweep(table: DataFrame, iterations=cb.SVM_ITERATIONS) -> DataFrame:
    """AUC of label and margin per feature set and iteration count, and the best count.

    The model for a limit is the one after that many steps, so one fit for each feature set
    gives all of them.  A fit that ends earlier gives the same model for all later limits, and the
    validation rows are scored once for each different model: a model is its coefficients, so a
    margin is a sum of products.
    """
    spark = table.sparkSession
    train = gathered(table.where(F.col("test") == cb.GROUP_TRAIN).select("label", feature_values("all").alias("x")))
    valid = table.where(F.col("test") == cb.GROUP_TEST)
    every = range(cb.TOPICS + len(cb.STRUCTURED_COLUMNS))
    subsets = {"all": every, "notes": every[:cb.TOPICS], "structured": every[cb.TOPICS:]}
    try:
        paths = svm_paths(train, "label", "x", subsets, max(iterations), cb.SVM_REG)
    finally:
        train.unpersist()
    limits = spark.createDataFrame(
        [(fs, limit, min(limit, len(path) - 1)) for fs, path in paths.items() for limit in iterations],
        "feature_set string, iterations int, steps int")
    fits = [(fs, step, path[step][0][list(subsets[fs])].tolist(), path[step][1]) for fs, path in paths.items()
            for step in sorted({min(limit, len(path) - 1) for limit in iterations})]
    models = spark.createDataFrame(
        fits, "feature_set string, steps int, weights array<double>, intercept double")
    inputs = valid.select("label", F.explode(F.array(*[
        F.struct(F.lit(fs).alias("feature_set"), feature_values(fs).alias("x"))
        for fs in FEATURE_SETS])).alias("i")).select("label", "i.*")
    margin = F.col("intercept") + F.aggregate(
        F.zip_with("x", "weights", lambda x, w: x * w), F.lit(0.0), lambda total, v: total + v)
    scored = materialize(inputs.join(F.broadcast(models), "feature_set").select(
        "feature_set", "steps", "label", margin.alias("margin"),
        F.when(margin > 0, 1.0).otherwise(0.0).alias("prediction")))
    by = ["feature_set", "steps"]
    aucs = [roc_auc(scored, score, "label", by=by).select(*by, F.col("auc").alias(name))
            for score, name in (("prediction", "auc_label"), ("margin", "auc_margin"))]
    res = (limits.join(aucs[0], by, "left").join(aucs[1], by, "left")
           .withColumn("n_valid", F.lit(valid.count()).cast("bigint")))
    best = (res.groupBy("feature_set").agg(F.min(F.struct(
        F.coalesce(-F.col("auc_margin"), F.lit(float("inf"))).alias("neg_auc"),
        F.col("iterations"))).alias("b"))
        .select("feature_set", F.col("b.iterations").alias("_best")))
    return res.join(best, "feature_set").select(
        "feature_set", F.col("iterations").cast("int"), "n_valid", "auc_label",
        "auc_margin", (F.col("iterations") == F.col("_best")).alias("is_best"))
