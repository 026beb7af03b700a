"""Severity tables as ordered files and as tables for SQL."""

import csv

import pytest
from pyspark.sql import functions as F

from acuity.plans import jobs
from acuity.plans.graph import SAVED_TABLES
from tests.compare import data_dir


@pytest.fixture(scope="module")
def severity(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("severity"))
    jobs.severity_run(spark, data_dir("sf0.001"), out)
    return out


def test_each_severity_table_is_one_ordered_file(spark, severity, tmp_path):
    found = jobs.sorted_export_run(spark, severity, str(tmp_path)).collect()
    for name in SAVED_TABLES:
        (file,) = (tmp_path / name).glob("*.csv")
        rows = sorted((r for r in found if r.table_name == name), key=lambda r: r.line)
        assert [r.line for r in rows] == list(range(1, spark.read.parquet(f"{severity}/{name}").count() + 1))
        assert len(file.read_text().splitlines()) == len(rows) + 1
        keys = [[-1 if r[c] is None else r[c] for c in jobs.EXPORT_ORDER.get(name, ("icustay_id", )) if c.endswith("_id") and c != "row_id"]
                for r in rows]
        assert keys == sorted(keys)


def test_published_tables_answer_sql(spark, severity, tmp_path):
    root = data_dir("sf0.001")
    spark.sql("CREATE DATABASE IF NOT EXISTS published")
    for _ in range(2):  # publishing again replaces
        report = {r.table_name: r for r in jobs.sql_catalog_run(spark, root, severity, str(tmp_path), "published", 4).collect()}
    assert len(report) == 29 and report["d_items"].patients is None
    chart = spark.read.parquet(f"{root}/chartevents.parquet")
    assert tuple(report["chartevents"])[1:] == ("source", len(chart.columns), chart.count(),
                                                chart.agg(F.count_distinct("subject_id")).first()[0])
    saved = spark.read.parquet(f"{severity}/vent_episodes")
    assert spark.table("published.Vent_Episodes").exceptAll(saved).isEmpty() and report["vent_episodes"].rows == saved.count()
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        joined = spark.sql("SELECT O.ICUSTAY_ID, OASIS, SOFA FROM published.OASIS_SCORES O "
                           "JOIN published.SOFA_SCORES S ON O.ICUSTAY_ID = S.ICUSTAY_ID")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == report["oasis_scores"].rows
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
