"""Hand-made rows on and around the rules' edges (all rows are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from acuity.functions import codebook as cb
from acuity.operators.metrics import roc_auc
from acuity.plans import features as ft
from acuity.plans import text as tx
from acuity.sources.ingest import chart_ingest, note_ingest
from acuity.sources.schemas import schema

T0 = dt.datetime(2130, 1, 1, 0, 0, 0)


def at(hours=0.0, seconds=0):
    return T0 + dt.timedelta(hours=hours, seconds=seconds)


def stays(spark, n=1, dbsource="metavision"):
    rows = [(i, 100 + i, 1000 + i, 10000 + i, dbsource, "MICU", "MICU", 1, 1, T0,
             T0 + dt.timedelta(days=3), 3.0) for i in range(n)]
    return spark.createDataFrame(rows, schema("icustays"))


def chart(spark, rows):
    """rows: (icustay index, itemid, hours after intime, value text, valuenum text)."""
    full = [(k, 100 + i, 1000 + i, 10000 + i, item, at(h), at(h), 1, v, n, None, None, None,
             None, None) for k, (i, item, h, v, n) in enumerate(rows)]
    return chart_ingest(spark.createDataFrame(full, schema("chartevents")))


def test_number_parsing(spark):
    df = spark.createDataFrame(
        [(" 98.6",), ("",), (None,), ("NaN",), ("Infinity",), ("1e2",), ("-3",), ("12a",)],
        "valuenum string")
    from acuity.functions.expressions import parse_number

    got = [r[0] for r in df.select(parse_number("valuenum")).collect()]
    assert got == [98.6, None, None, None, None, 100.0, -3.0, None]


def test_urine_window_ends_included(spark):
    out = [(k, 100, 1000, 10000, at(h, s), 40055, 100.0, "ml", at(h, s), 1, None, None, None)
           for k, (h, s) in enumerate([(0, -1), (0, 0), (24, 0), (24, 1)])]
    o = spark.createDataFrame(out, schema("outputevents"))
    r = ft.urine_first_day(stays(spark), o).collect()
    assert [x.urineoutput for x in r] == [200.0]


def test_vitals_compare_numbers_not_text(spark):
    c = chart(spark, [(0, 220045, 1, "99", "99"), (0, 220045, 2, "120", "120"),
                      (0, 220045, 3, "300", "300")])
    r = ft.vitals_first_day(stays(spark), c).collect()[0]
    assert (r.heartrate_min, r.heartrate_max) == (99.0, 120.0)


def test_vent_episode_example(spark):
    rows = [(0, 220339, h, "5", "5") for h in (0, 8, 17)] + [
        (0, 640, 40, "Extubated", None), (0, 220339, 41, "5", "5")]
    eps = ft.vent_episodes(ft.vent_events(chart(spark, rows))).orderBy("ventnum").collect()
    got = [(e.ventnum, e.starttime, e.endtime) for e in eps]
    assert got == [(1, at(0), at(8)), (2, at(17), at(40)), (3, at(41), at(41))]


def test_speech_code_counts_for_events_not_first_day(spark):
    c = chart(spark, [(0, 648, 1, "Intubated/trach", None)])
    assert ft.vent_events(c).collect()[0].mechvent == 1
    assert ft.vent_first_day(stays(spark), c).collect()[0].mechvent == 0


def test_gcs_carry_forward(spark):
    base = [(0, 454, 0, "3", "3"), (0, 723, 0, "2", "2"), (0, 184, 0, "2", "2")]
    for later, want in ((5, 8.0), (6, 13.0)):
        c = chart(spark, base + [(0, 454, later, "4", "4")])
        s = ft.gcs_series(ft.gcs_components(stays(spark), c)).orderBy("charttime").collect()
        assert [x.gcs for x in s] == [7.0, want]


def test_gcs_tube(spark):
    c = chart(spark, [(0, 223900, 1, "No Response-ETT", None)])
    s = ft.gcs_series(ft.gcs_components(stays(spark), c)).collect()[0]
    assert (s.gcs, s.endotrachflag) == (15.0, 1)


def test_comorbidity_padding(spark):
    d = spark.createDataFrame([(1, 1, 7, 1, "042"), (2, 1, 7, 2, "2386"), (3, 1, 7, 3, "1960"),
                               (4, 1, 8, 1, None)], schema("diagnoses_icd"))
    r = {x.hadm_id: x for x in ft.comorbidities(d).collect()}
    assert (r[7].aids, r[7].hem, r[7].mets) == (1, 1, 1)
    assert (r[8].aids, r[8].hem, r[8].mets) == (None, None, None)


def test_flatten_and_clean(spark):
    notes = spark.createDataFrame(
        [(1, 1, 1, dt.date(2130, 1, 1), None, T0, "Nursing", None, 1, None, "a\n\nb"),
         (2, 1, 1, dt.date(2130, 1, 1), None, T0, "Nursing", None, 1, None, "Stable overnight"),
         (3, 1, 1, dt.date(2130, 1, 1), None, T0, "Nursing", None, 1, None, "Stable, overnight")],
        schema("noteevents"))
    flat = note_ingest(notes)
    assert flat.orderBy("row_id").first().text_flat == "a NEWLINE NEWLINE b"
    clean = {r.row_id: r.clean for r in tx.clean_notes(tx.eligible_notes(flat)).collect()}
    assert clean[2] == "" and clean[3] == "stable  overnight"


def test_roc_auc_with_ties(spark):
    df = spark.createDataFrame(list(zip([1.0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0], [1, 1, 0, 1, 0, 0, 0])),
                               "score double, label int")
    r = roc_auc(df, "score", "label").collect()[0]
    assert r.n == 7 and r.positives == 3 and r.auc == pytest.approx(17 / 24)


def test_roc_auc_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = [(float(rnd.randint(0, 40)), rnd.randint(0, 1), i % 3) for i in range(600)]
    df = spark.createDataFrame(rows, "score double, label int, g int")
    got = {r.g: r.auc for r in roc_auc(df, "score", "label", by=["g"], buckets=8).collect()}
    for g in range(3):
        pos = [s for s, y, k in rows if k == g and y == 1]
        neg = [s for s, y, k in rows if k == g and y == 0]
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert got[g] == pytest.approx(wins / (len(pos) * len(neg)))


def test_sessions_do_not_depend_on_partitioning(spark):
    from acuity.operators.temporal import gap_sessions

    times = [(1, at(h)) for h in (0, 1, 9.5, 10, 30, 30.5, 100)] + [(2, at(h)) for h in (0, 8)]
    df = spark.createDataFrame(times, "k long, t timestamp")
    a = sorted(gap_sessions(df, ["k"], "t", 8 * 3600).collect())
    b = sorted(gap_sessions(df.repartition(5), ["k"], "t", 8 * 3600).collect())
    assert a == b
    assert [r.session for r in sorted(a) if r.k == 1] == [1, 1, 2, 2, 3, 3, 4]
    assert [r.session for r in sorted(a) if r.k == 2] == [1, 1]


def test_split_is_stable(spark):
    from acuity.plans.cohort import patient_groups

    p = spark.createDataFrame([(i, i, "M", T0, None, None, None, 0) for i in range(200)],
                              schema("patients"))
    h = spark.createDataFrame([(5,), (5,), (999,)], "subject_id bigint")
    g = {r.subject_id: r.test for r in patient_groups(p, h).collect()}
    g2 = {r.subject_id: r.test for r in patient_groups(p.repartition(7), h).collect()}
    assert g == g2 and g[5] == 2 and g[999] == 2 and len(g) == 201
    assert 0.55 < sum(1 for v in g.values() if v == 0) / 200 < 0.85
