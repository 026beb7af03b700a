"""Cohort: the patient split, first ICU stays, admission scores and model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acuity.functions import codebook as cb
from acuity.functions.expressions import epoch_seconds, shifted


def split_hash(key: F.Column, seed: int = cb.SPLIT_SEED) -> F.Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned number."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def patient_groups(patients: DataFrame, holdout: DataFrame, seed: int = cb.SPLIT_SEED,
                   train_percent: int = cb.TRAIN_PERCENT) -> DataFrame:
    """Tag each patient train (0), test (1) or holdout (2).

    The split depends only on the id (a seeded md5 rule), so every job and
    every partitioning gets the same groups.  Holdout ids are kept even when
    no patient row has them.
    """
    held = (holdout.where(F.col("subject_id").isNotNull()).select("subject_id").distinct()
            .withColumn("test", F.lit(cb.GROUP_HOLDOUT)))
    rest = (patients.where(F.col("subject_id").isNotNull()).select("subject_id").distinct()
            .join(held.select("subject_id"), "subject_id", "left_anti"))
    tagged = rest.withColumn("test", F.when(split_hash(F.col("subject_id"), seed) % 100
                                            < train_percent, F.lit(cb.GROUP_TRAIN))
                             .otherwise(F.lit(cb.GROUP_TEST)))
    return held.unionByName(tagged).select("subject_id", F.col("test").cast("int"))


def first_icu_stay(admissions: DataFrame, icustays: DataFrame) -> DataFrame:
    """Each admission's earliest stay, if it began within a day and there is chart data."""
    first = (icustays.groupBy("subject_id", "hadm_id")
             .agg(F.min(F.struct("intime", "icustay_id")).alias("f")))
    j = (admissions.select("subject_id", "hadm_id", "admittime", "has_chartevents_data")
         .join(first, ["subject_id", "hadm_id"], "left"))
    ok = (F.col("has_chartevents_data") == 1) & (F.col("f.intime") < shifted("admittime", 86400))
    return j.select("subject_id", "hadm_id", F.when(ok, F.col("f.icustay_id")).alias("icustay_id"))


def admission_scores(admissions: DataFrame, patients: DataFrame, first_stay: DataFrame,
                     oasis: DataFrame, sapsii: DataFrame, sofa: DataFrame) -> DataFrame:
    """Every admission with a patient row, its first stay's three scores, age and stay length."""
    adm = (admissions.select("subject_id", "hadm_id", "admittime", "dischtime",
                             "hospital_expire_flag")
           .join(patients.select("subject_id", "gender", "dob"), "subject_id"))
    j = (adm.join(first_stay.select("hadm_id", "icustay_id"), "hadm_id", "left")
         .join(oasis.select("icustay_id", "oasis"), "icustay_id", "left")
         .join(sapsii.select("icustay_id", "sapsii"), "icustay_id", "left")
         .join(sofa.select("icustay_id", "sofa"), "icustay_id", "left"))
    age = (epoch_seconds("admittime") - epoch_seconds("dob")) / F.lit(86400 * cb.MODEL_YEAR_DAYS)
    los = (epoch_seconds("dischtime") - epoch_seconds("admittime")) / F.lit(86400.0)
    return j.select("subject_id", "hadm_id", "hospital_expire_flag", "oasis", "sapsii", "sofa",
                    "gender", age.cast("double").alias("age"), los.cast("double").alias("los"))


def structured_features(scores: DataFrame, groups: DataFrame) -> DataFrame:
    """Five structured model inputs and the death label per admission of a grouped patient."""
    j = scores.join(groups.select("subject_id"), "subject_id", "left_semi")
    return j.select(
        "subject_id", "hadm_id",
        F.when(F.col("gender") == "M", 1).otherwise(0).cast("int").alias("sex"),
        F.coalesce("oasis", F.lit(0)).cast("int").alias("oasis_num"),
        F.coalesce("sapsii", F.lit(0)).cast("int").alias("sapsii_num"),
        F.coalesce("sofa", F.lit(0)).cast("int").alias("sofa_num"),
        "age", F.col("hospital_expire_flag").cast("int").alias("hosp_death"))
