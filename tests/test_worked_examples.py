"""Scores and blood gases worked out by hand from made-up values, one stay each."""

import datetime as dt

import pytest

from acuity.plans import cohort, features, scores
from acuity.sources.ingest import note_ingest
from acuity.sources.schemas import schema

IDS = {"subject_id": 1, "hadm_id": 2, "icustay_id": 3}
T0 = dt.datetime(2130, 1, 1)


@pytest.fixture
def row(spark):
    def one(**values):
        types = {int: "bigint", float: "double", str: "string", dt.datetime: "timestamp", type(None): "double"}
        every = IDS | values
        return spark.createDataFrame([tuple(every.values())],
                                     ", ".join(f"{k} {types[type(v)]}" for k, v in every.items()))
    return one


def test_oasis(row):
    r = scores.oasis(
        row(icustay_age_group="adult", age=60, preiculos=600), row(icustay_expire_flag=0, hospital_expire_flag=0),
        row(mingcs=10.0), row(heartrate_min=80.0, heartrate_max=110.0, meanbp_min=55.0, meanbp_max=90.0,
                              resprate_min=14.0, resprate_max=25.0, tempc_min=36.5, tempc_max=37.0),
        row(urineoutput=1000.0), row(mechvent=1), row(electivesurgery=0)).first()
    parts = ("preiculos", "age", "gcs", "heartrate", "meanbp", "resprate", "temp", "urineoutput", "mechvent",
             "electivesurgery")
    assert [r[f"{p}_score"] for p in parts] == [5, 6, 4, 3, 2, 1, 2, 5, 9, 6]
    assert r["oasis"] == 43 and r["oasis_prob"] == pytest.approx(0.333566, abs=1e-6)
    assert (r["heartrate"], r["meanbp"], r["resprate"], r["temp"]) == (110, 55, 25, 37)


def test_sapsii(row):
    labs = dict(bun_min=20.0, bun_max=40.0, wbc_min=5.0, wbc_max=9.0, potassium_min=4.0, potassium_max=4.5,
                sodium_min=138.0, sodium_max=140.0, bicarbonate_min=18.0, bicarbonate_max=24.0,
                bilirubin_min=0.5, bilirubin_max=1.0)
    r = scores.sapsii(
        row(), row(age_years=65.0), row(heartrate_min=60.0, heartrate_max=100.0, sysbp_min=90.0, sysbp_max=150.0,
                                        tempc_min=36.5, tempc_max=37.0),
        row(pao2fio2_vent_min=150.0), row(urineoutput=2000.0), row(**labs), row(mingcs=12.0),
        row(aids=None, hem=None, mets=None), row(admissiontype="Medical")).first()
    assert list(r[5:]) == [12, 2, 5, 0, 9, 0, 6, 0, 0, 0, 3, 0, 5, 0, 6]
    assert r["sapsii"] == 48 and r["sapsii_prob"] == pytest.approx(0.414604, abs=1e-6)


def test_sofa(row):
    r = scores.sofa(
        row(), row(pao2fio2_novent_min=None, pao2fio2_vent_min=150.0),
        row(platelet_min=120.0, bilirubin_max=1.5, creatinine_max=2.5),
        row(rate_norepinephrine=None, rate_epinephrine=None, rate_dopamine=None, rate_dobutamine=None),
        row(meanbp_min=65.0), row(mingcs=14.0), row(urineoutput=1500.0)).first()
    assert list(r[3:]) == [9, 3, 1, 1, 1, 1, 2]


def test_arterial_blood_gas(row):
    values = dict.fromkeys(features.BLOOD_GAS_COLUMNS) | {"po2": 90.0, "pco2": 40.0, "fio2": 50.0}
    r = features.arterial_blood_gas(row(charttime=T0, specimen="ART", specimen_prob=0.1, spo2=None,
                                        fio2_chartevents=30.0, **values)).first()
    assert r["pao2fio2"] == pytest.approx(180) and r["aado2_calc"] == pytest.approx(216.5)


@pytest.mark.parametrize("seconds,found", [(86399, 3), (86400, None)])
def test_first_stay_begins_within_a_day(row, seconds, found):
    admission = row(admittime=T0, has_chartevents_data=1)
    assert cohort.first_icu_stay(admission, row(intime=T0 + dt.timedelta(seconds=seconds))).first()["icustay_id"] == found


def test_echo_date_without_leading_zeros(spark):
    text = "Date/Time: [**2150-8-4**] at 9:05\nStatus: Inpatient\n"
    note = spark.createDataFrame([(1, "Echo", text)], "row_id bigint, category string, text string")
    columns = [f"CAST({c.name if c.name in note.columns else 'NULL'} AS {c.dataType.simpleString()}) AS {c.name}"
               for c in schema("noteevents")]
    r = features.echo_reports(note_ingest(note.selectExpr(*columns))).first()
    assert r["charttime"] == dt.datetime(2150, 8, 4, 9, 5) and r["status"] == "Inpatient"
