"""Severity scores and score reports.

OASIS, SAPS II and SOFA apply the band lists of the code book to the
first-day feature tables: each feature table is one row per stay, so the
score plans are left joins of narrow per-stay tables to the stay spine
followed by column expressions, with no further shuffle of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acuity.functions import codebook as cb
from acuity.functions.expressions import band_score, band_value, sigmoid, total
from acuity.operators.metrics import roc_auc

IDS = ["subject_id", "hadm_id", "icustay_id"]


def _attach(spine: DataFrame, *tables: tuple[DataFrame, str, list[str]]) -> DataFrame:
    """Left-join narrow per-key tables (frame, key, columns) onto a spine."""
    out = spine
    for df, key, cols in tables:
        out = out.join(df.select(key, *cols), key, "left")
    return out


def oasis(demographics: DataFrame, death: DataFrame, gcs: DataFrame, vitals: DataFrame,
          urine: DataFrame, vent: DataFrame, elective: DataFrame,
          bands: dict = cb.OASIS_BANDS) -> DataFrame:
    """OASIS: ten components, their total and the probability of death, per stay.

    Stays without an admission or patient row are absent (``demographics``
    keeps only stays that have both).
    """
    vital_cols = [f"{n}_{e}" for n in ("heartrate", "meanbp", "resprate", "tempc")
                  for e in ("min", "max")]
    base = _attach(
        demographics.select(*IDS, "icustay_age_group", "age", "preiculos"),
        (death, "icustay_id", ["icustay_expire_flag", "hospital_expire_flag"]),
        (gcs.withColumnRenamed("mingcs", "gcs"), "icustay_id", ["gcs"]),
        (vitals, "icustay_id", vital_cols),
        (urine, "icustay_id", ["urineoutput"]),
        (vent, "icustay_id", ["mechvent"]),
        (elective, "icustay_id", ["electivesurgery"]),
    )
    scored = base.select("*", *[band_score(b).alias(name) for name, b in bands.items()])
    total_col = total(list(bands)).cast("int")
    prob = sigmoid(F.lit(cb.OASIS_INTERCEPT) + F.lit(cb.OASIS_SLOPE) * F.col("oasis"))
    shown = {n: band_value(bands[f"{n}_score"]).cast("double")
             for n in ("heartrate", "meanbp", "resprate")}
    shown["temp"] = band_value(bands["temp_score"]).cast("double")
    return scored.withColumn("oasis", total_col).select(
        *IDS, "icustay_age_group", "hospital_expire_flag", "icustay_expire_flag",
        "oasis", prob.alias("oasis_prob"),
        "age", "age_score", "preiculos", "preiculos_score", "gcs", "gcs_score",
        shown["heartrate"].alias("heartrate"), "heartrate_score",
        shown["meanbp"].alias("meanbp"), "meanbp_score",
        shown["resprate"].alias("resprate"), "resprate_score",
        shown["temp"].alias("temp"), "temp_score",
        "urineoutput", "urineoutput_score", "mechvent", "mechvent_score",
        "electivesurgery", "electivesurgery_score")


SAPSII_COMPONENTS = list(cb.SAPSII_BANDS)


def sapsii(icustays: DataFrame, demographics: DataFrame, vitals: DataFrame,
           pf_supported: DataFrame, urine: DataFrame, labs: DataFrame, gcs: DataFrame,
           comorbid: DataFrame, adm_class: DataFrame, bands: dict = cb.SAPSII_BANDS
           ) -> DataFrame:
    """SAPS II: fifteen components, their total and the probability of death.

    Every stay has a row; all scores are NULL when its admission or patient
    row is missing.
    """
    lab_cols = [f"{n}_{e}" for n in ("bun", "wbc", "potassium", "sodium", "bicarbonate",
                                      "bilirubin") for e in ("min", "max")]
    vital_cols = [f"{n}_{e}" for n in ("heartrate", "sysbp", "tempc") for e in ("min", "max")]
    base = _attach(
        demographics.select(*IDS, F.col("age_years").alias("age")),
        (vitals, "icustay_id", vital_cols),
        (pf_supported, "icustay_id", ["pao2fio2_vent_min"]),
        (urine, "icustay_id", ["urineoutput"]),
        (labs, "icustay_id", lab_cols),
        (gcs, "icustay_id", ["mingcs"]),
        (comorbid, "hadm_id", ["aids", "hem", "mets"]),
        (adm_class, "hadm_id", ["admissiontype"]),
    )
    scored = base.select("icustay_id", *[band_score(b).alias(n) for n, b in bands.items()])
    s = total(list(bands)).cast("int")
    scored = scored.withColumn("sapsii", s)
    z = (F.lit(cb.SAPSII_INTERCEPT) + F.lit(cb.SAPSII_LINEAR) * F.col("sapsii")
         + F.lit(cb.SAPSII_LOG) * F.log(F.col("sapsii") + 1))
    scored = scored.withColumn("sapsii_prob", sigmoid(z))
    return (icustays.select(*IDS).join(scored, "icustay_id", "left")
            .select(*IDS, "sapsii", "sapsii_prob", *bands))


def sofa(icustays: DataFrame, pf_by_vent: DataFrame, labs: DataFrame, vaso: DataFrame,
         vitals: DataFrame, gcs: DataFrame, urine: DataFrame, bands: dict = cb.SOFA_BANDS
         ) -> DataFrame:
    """SOFA: six organ scores and their total per stay (every stay)."""
    base = _attach(
        icustays.select(*IDS),
        (pf_by_vent, "icustay_id", ["pao2fio2_novent_min", "pao2fio2_vent_min"]),
        (labs, "icustay_id", ["platelet_min", "bilirubin_max", "creatinine_max"]),
        (vaso, "icustay_id", ["rate_norepinephrine", "rate_epinephrine", "rate_dopamine",
                              "rate_dobutamine"]),
        (vitals, "icustay_id", ["meanbp_min"]),
        (gcs, "icustay_id", ["mingcs"]),
        (urine, "icustay_id", ["urineoutput"]),
    )
    scored = base.select(*IDS, *[band_score(b).alias(n) for n, b in bands.items()])
    return scored.select(*IDS, total(list(bands)).cast("int").alias("sofa"), *bands)


SCORE_NAMES = ("oasis", "sapsii", "sofa")


def _labelled_scores(oasis_scores: DataFrame, sapsii_scores: DataFrame, sofa_scores: DataFrame,
                     admissions: DataFrame) -> DataFrame:
    """Every stay's three scores with the admission's in-hospital death."""
    label = admissions.select("hadm_id", F.col("hospital_expire_flag").alias("label"))
    scores = (F.col("oasis_prob"), F.col("sapsii_prob"), F.col("sofa").cast("double"))
    parts = [df.join(label, "hadm_id").select(
        "icustay_id", F.lit(name).alias("score_name"), score.alias("score"), "label")
        for name, df, score in zip(SCORE_NAMES, (oasis_scores, sapsii_scores, sofa_scores), scores)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def score_auc_by_careunit(icustays: DataFrame, oasis_scores: DataFrame, sapsii_scores: DataFrame,
                          sofa_scores: DataFrame, admissions: DataFrame) -> DataFrame:
    """Exact ROC AUC of each score within each first care unit; a missing unit is one of its own."""
    missing = F.col("careunit").isNull().alias("no_unit")
    unit = F.coalesce("careunit", F.lit("")).alias("unit")
    units = icustays.select("icustay_id", F.col("first_careunit").alias("careunit"))
    scored = (_labelled_scores(oasis_scores, sapsii_scores, sofa_scores, admissions)
              .join(units, "icustay_id").select("score_name", "score", "label", unit, missing))
    keys = ["unit", "no_unit", "score_name"]
    grid = units.select("careunit").distinct().select(
        "careunit", unit, missing, F.explode(F.array(*map(F.lit, SCORE_NAMES))).alias("score_name"))
    return (grid.join(roc_auc(scored, "score", "label", by=keys), keys, "left")
            .select("careunit", "score_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"), "auc"))


def score_auc(oasis_scores: DataFrame, sapsii_scores: DataFrame, sofa_scores: DataFrame,
              admissions: DataFrame) -> DataFrame:
    """Exact ROC AUC of each score against the admission's in-hospital death."""
    scored = _labelled_scores(oasis_scores, sapsii_scores, sofa_scores, admissions)
    aucs = roc_auc(scored, "score", "label", by=["score_name"])
    names = scored.sparkSession.createDataFrame([(n,) for n in SCORE_NAMES], "score_name string")
    return (names.join(aucs, "score_name", "left")
            .select("score_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"), "auc"))


def oasis_calibration(oasis_scores: DataFrame) -> DataFrame:
    """Predicted against observed death in ten OASIS probability bands."""
    rows = oasis_scores.where(F.col("oasis_prob").isNotNull()
                              & F.col("hospital_expire_flag").isNotNull())
    band = F.least(F.floor(F.col("oasis_prob") * 10), F.lit(9)).cast("int")
    return rows.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("stays"), F.avg("oasis_prob").alias("mean_prob"),
        F.avg(F.col("hospital_expire_flag").cast("double")).alias("death_rate"))


def careunit_score_summary(icustays: DataFrame, oasis_scores: DataFrame,
                           sapsii_scores: DataFrame, sofa_scores: DataFrame) -> DataFrame:
    """Mean severity, predicted and observed death rate per first care unit."""
    j = (icustays.select("icustay_id", F.col("first_careunit").alias("careunit"))
         .join(oasis_scores.select("icustay_id", "oasis", "oasis_prob", "hospital_expire_flag",
                                   F.lit(1).alias("_has_oasis")), "icustay_id", "left")
         .join(sapsii_scores.select("icustay_id", "sapsii", "sapsii_prob"), "icustay_id", "left")
         .join(sofa_scores.select("icustay_id", "sofa"), "icustay_id", "left"))
    death = F.when(F.col("_has_oasis") == 1, F.col("hospital_expire_flag").cast("double"))
    return j.groupBy("careunit").agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg(F.col("oasis").cast("double")).alias("mean_oasis"),
        F.avg(F.col("sapsii").cast("double")).alias("mean_sapsii"),
        F.avg(F.col("sofa").cast("double")).alias("mean_sofa"),
        F.avg("oasis_prob").alias("mean_oasis_prob"),
        F.avg("sapsii_prob").alias("mean_sapsii_prob"),
        F.avg(death).alias("death_rate"))
