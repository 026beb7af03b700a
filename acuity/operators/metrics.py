"""Exact ROC AUC as a distributed aggregation.

The area under the ROC curve equals the Mann-Whitney statistic: over all
(positive, negative) pairs, the share where the positive scores higher, ties
counting half.  It is computed without forming pairs and without a global
single-partition window: scores are first reduced to one row per distinct
score, then cut into range buckets whose bounds come from an approximate
quantile sketch; negatives below each score are a prefix sum in two levels
(per-bucket totals over earlier buckets, plus a running sum inside the
bucket).  Bucket bounds only balance the work; the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acuity.session import materialize


def roc_auc(df: DataFrame, score: str, label: str, by: Sequence[str] = (),
            buckets: int = 64) -> DataFrame:
    """Exact ROC AUC of ``score`` against a 0/1 ``label``, per group ``by``.

    Rows with a NULL score or label are left out.  Returns ``by`` columns,
    ``n`` (rows used), ``positives`` and ``auc`` (NULL when a class is empty).
    Groups without any usable row are absent.  The per-score table (one row
    per distinct score and group) is materialised once, since both the
    quantile sketch and the sums read it.
    """
    by = list(by)
    if not by:
        df = df.withColumn("_g", F.lit(0))
        keys = ["_g"]
    else:
        keys = by
    base = (df.select(*keys, F.col(score).cast("double").alias("_s"),
                      F.col(label).cast("int").alias("_y"))
            .where(F.col("_s").isNotNull() & F.col("_y").isNotNull()))
    per = base.groupBy(*keys, "_s").agg(
        F.count(F.lit(1)).alias("_c"),
        F.sum(F.when(F.col("_y") == 1, 1).otherwise(0)).alias("_pos"),
        F.sum(F.when(F.col("_y") == 0, 1).otherwise(0)).alias("_neg"))
    per = materialize(per)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted({b for b in per.approxQuantile("_s", probs, 1.0 / (4 * buckets))
                     if b == b})
    splits = [float("-inf")] + bounds + [float("inf")]
    if len(splits) < 3:
        splits = [float("-inf"), 0.0, float("inf")]
    b = Bucketizer(splits=splits, inputCol="_s", outputCol="_b",
                   handleInvalid="keep").transform(per)
    totals = b.groupBy(*keys, "_b").agg(F.sum("_neg").alias("_bneg"))
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, "_b", F.coalesce(F.sum("_bneg").over(wb), F.lit(0))
                           .alias("_neg_before"))
    wi = Window.partitionBy(*keys, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    rows = (b.withColumn("_neg_in", F.coalesce(F.sum("_neg").over(wi), F.lit(0)))
            .join(totals, [*keys, "_b"]))
    wins = F.col("_pos") * (F.col("_neg_before") + F.col("_neg_in") + 0.5 * F.col("_neg"))
    agg = rows.groupBy(*keys).agg(
        F.sum("_c").alias("n"), F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("_negatives"), F.sum(wins).alias("_u"))
    auc = F.when((F.col("positives") > 0) & (F.col("_negatives") > 0),
                 F.col("_u") / (F.col("positives") * F.col("_negatives")))
    out = agg.select(*keys, F.col("n").cast("bigint"), F.col("positives").cast("bigint"),
                     auc.cast("double").alias("auc"))
    return out.drop("_g") if not by else out
