"""First-day clinical feature tables, one function per table.

Every function takes source DataFrames (chart events already typed by
``chart_ingest``) and returns a DataFrame plan.  Code filters are literal
``isin`` lists, so they reach the Parquet scan; events are reduced to one row
per stay (or stay and time) before any join back to the stay table; and
joins of events to stays are equi-joins on ids with a time predicate, which
Spark runs as a broadcast or sort-merge join with adaptive skew splitting.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acuity.functions import codebook as cb
from acuity.functions.expressions import (
    epoch_seconds, first_match, in_range, parse_number, present, shifted, sigmoid, within,
)
from acuity.operators.temporal import asof_latest, flag_in_intervals, gap_sessions, with_previous

IDS = ["subject_id", "hadm_id", "icustay_id"]
DAY = cb.DAY_SECONDS


#: Charted items of each first-day feature.
CHART_FEATURES = {
    "vitals": tuple(code for c in cb.VITALS for code in c.codes),
    "gcs": cb.GCS_MOTOR_CODES + cb.GCS_VERBAL_CODES + cb.GCS_EYES_CODES,
    "vent": cb.VENT_SETTING_CODES + (cb.VENT_TYPE_CODE, cb.O2_DEVICE_CODE),
    "mask": cb.CPAP_CODES,
    "weight": cb.WEIGHT_KG_CODES + (cb.WEIGHT_LB_CODE, cb.WEIGHT_OZ_CODE),
}


def chart_moments(icustays: DataFrame, chart: DataFrame, features=tuple(CHART_FEATURES)) -> DataFrame:
    """What was charted at each time within a day of a stay's start: one row per stay and time, with
    the values that the named features need.

    One scan and one shuffle of the long chart table serve them all.  Rows are
    summed up by stay and time before the stay's start is joined, so even a stay with a large share of
    all rows has at most one row a second left, and it is split by time on the way there.  ``own``
    says whether the patient and admission of the rows are the stay's too.
    """
    item, value, v = F.col("itemid"), F.col("value"), F.col("valuenum")
    name, kept = _concept_value(cb.VITALS)
    tube = F.lit(False)
    for code, text in cb.GCS_VERBAL_TUBE:
        tube = tube | ((item == code) & (value == text))
    kg = first_match([(item.isin(*cb.WEIGHT_KG_CODES), v), (item == cb.WEIGHT_LB_CODE, v * cb.LB_TO_KG),
                      (item == cb.WEIGHT_OZ_CODE, v * cb.OZ_TO_KG)])
    charted = lambda feature: item.isin(*CHART_FEATURES[feature])
    weighed = F.when(charted("weight") & (v != 0), kg)
    pick = lambda n: F.when(F.col("concept") == n, F.col("kept"))
    sums = {
        "vitals": [F.max(charted("vitals")).alias("vitals")] + [
            f(pick(n)).alias(f"{n}_{end}") for n in cb.VITAL_NAMES for end, f in (("min", F.min), ("max", F.max))],
        "gcs": [F.max(charted("gcs")).alias("gcs"),
                F.max(F.when(item.isin(*cb.GCS_MOTOR_CODES), v)).alias("gcsmotor"),
                F.max(F.when(item.isin(*cb.GCS_VERBAL_CODES), F.when(tube, 0.0).otherwise(v))).alias("gcsverbal"),
                F.max(F.when(item.isin(*cb.GCS_EYES_CODES), v)).alias("gcseyes")],
        "vent": [F.max(present("value") & _mech_vent(include_speech=False)).alias("ventilated")],
        "mask": [F.max(charted("mask") & value.isin(*cb.CPAP_VALUES)).alias("masked")],
        "weight": [F.sum(weighed).alias("kg"), F.count(weighed).alias("weighed")],
    }
    codes = sorted({code for feature in features for code in CHART_FEATURES[feature]})
    rows = chart.where(item.isin(*codes)).select(*IDS, "charttime", "itemid", "value", "valuenum")
    if "vitals" in features:
        rows = rows.withColumns({"concept": name, "kept": kept})
    moments = rows.groupBy(*IDS, "charttime").agg(*[s for feature in features for s in sums[feature]])
    dates = F.sequence(F.to_date(shifted("intime", -DAY)), F.to_date(shifted("intime", DAY)))
    stays = icustays.select(*[F.col(c).alias(f"_{c}") for c in IDS], "intime", F.explode(dates).alias("_date"))
    return (moments.join(stays, (F.col("icustay_id") == F.col("_icustay_id")) & (F.to_date("charttime") == F.col("_date"))
                         & within("charttime", "intime", -DAY, DAY))
            .withColumn("own", (F.col("subject_id") == F.col("_subject_id")) & (F.col("hadm_id") == F.col("_hadm_id")))
            .drop("_date", *[f"_{c}" for c in IDS]))


def _moments(icustays: DataFrame, chart: DataFrame, feature: str) -> DataFrame:
    """``chart`` itself if it is a table of ``chart_moments``, else what it holds for one feature."""
    return chart if "own" in chart.columns else chart_moments(icustays, chart, (feature, ))


def _every_stay(icustays: DataFrame, per_stay: DataFrame, on: str | list[str] = "icustay_id"
                ) -> DataFrame:
    """Left join a per-stay result to every stay, ids first."""
    rest = [c for c in per_stay.columns if c not in IDS]
    return icustays.select(*IDS).join(per_stay, on, "left").select(*IDS, *rest)


# --------------------------------------------------------------------------
# Urine
# --------------------------------------------------------------------------

def urine_first_day(icustays: DataFrame, outputevents: DataFrame) -> DataFrame:
    """Day-1 urine volume per stay; stays without a urine row are absent."""
    out = (outputevents.where(F.col("itemid").isin(*cb.URINE_CODES))
           .select(*IDS, "charttime", "value"))
    j = (icustays.select(*IDS, "intime").join(out, IDS)
         .where(within("charttime", "intime", 0, DAY)))
    return j.groupBy(*IDS).agg(F.sum("value").alias("urineoutput"))


# --------------------------------------------------------------------------
# Ventilation
# --------------------------------------------------------------------------

def _mech_vent(include_speech: bool):
    item, value = F.col("itemid"), F.col("value")
    cond = (item.isin(*cb.VENT_SETTING_CODES)
            | ((item == cb.VENT_TYPE_CODE) & (value != cb.VENT_TYPE_EXCLUDED))
            | ((item == cb.O2_DEVICE_CODE) & (value == cb.O2_DEVICE_VENTILATOR)))
    if include_speech:
        cond = cond | ((item == cb.SPEECH_CODE) & (value == cb.SPEECH_INTUBATED))
    return cond


def vent_events(chart: DataFrame) -> DataFrame:
    """Ventilated, extubated and self-extubated flags per stay and chart time."""
    item, value = F.col("itemid"), F.col("value")
    rows = chart.where(F.col("icustay_id").isNotNull() & present("value")
                       & item.isin(*cb.VENT_EVENT_CODES))
    extubated = (item == cb.EXTUBATION_CODE) & value.isin(cb.EXTUBATED, cb.SELF_EXTUBATION)
    self_ext = (item == cb.EXTUBATION_CODE) & (value == cb.SELF_EXTUBATION)
    flag = lambda c: F.max(F.when(c, 1).otherwise(0)).cast("int")
    return rows.groupBy("icustay_id", "charttime").agg(
        flag(_mech_vent(include_speech=True)).alias("mechvent"),
        flag(extubated).alias("extubated"),
        flag(self_ext).alias("selfextubated"))


def vent_episodes(events: DataFrame) -> DataFrame:
    """Numbered ventilation episodes per stay from the ventilation events.

    An extubation row never starts an episode; any other row starts one when
    it is the stay's first, follows an extubation, or comes more than 8 h
    after the row before.  A leading extubation forms episode 0.
    """
    rows = (events.where((F.col("mechvent") == 1) | (F.col("extubated") == 1))
            .select("icustay_id", "charttime", "extubated"))
    numbered = gap_sessions(rows, ["icustay_id"], "charttime", cb.VENT_EPISODE_GAP_SECONDS,
                            may_start=F.col("extubated") == 0, breaks_after="extubated",
                            out="ventnum")
    return numbered.groupBy("icustay_id", "ventnum").agg(
        F.min("charttime").alias("starttime"), F.max("charttime").alias("endtime"))


def vent_duration_first_day(icustays: DataFrame, episodes: DataFrame) -> DataFrame:
    """Hours of ventilation inside [intime, intime + 24 h] per stay; 0 without an episode."""
    end = shifted("intime", DAY)
    inside = (epoch_seconds(F.least("endtime", end)) - epoch_seconds(F.greatest("starttime", "intime")))
    hours = (icustays.select("icustay_id", "intime").join(episodes, "icustay_id").where(inside > 0)
             .groupBy("icustay_id").agg((F.sum(inside) / 3600).alias("hours")))
    return (_every_stay(icustays, hours)
            .select(*IDS, F.coalesce("hours", F.lit(0.0)).cast("double").alias("vent_hours")))


def vent_first_day(icustays: DataFrame, chart: DataFrame) -> DataFrame:
    """Whether each stay was ventilated on day 1 (speech code 648 does not count)."""
    hits = (_moments(icustays, chart, "vent").where(F.col("ventilated") & within("charttime", "intime", 0, DAY))
            .groupBy("icustay_id").agg(F.lit(1).alias("mechvent")))
    return (_every_stay(icustays, hits)
            .select(*IDS, F.coalesce("mechvent", F.lit(0)).cast("int").alias("mechvent")))


# --------------------------------------------------------------------------
# Vital signs
# --------------------------------------------------------------------------

def _concept_value(concepts, v: str = "valuenum"):
    """Concept name by item code, and the kept (range-checked, converted) number."""
    item = F.col("itemid")
    name = first_match([(item.isin(*c.codes), c.name) for c in concepts])
    pairs = []
    for c in concepts:
        conv = F.expr(re.sub(r"\bv\b", f"`{v}`", c.convert)) if c.convert else F.col(v)
        pairs.append((item.isin(*c.codes) & in_range(F.col(v), c), conv))
    return name, first_match(pairs, F.lit(None).cast("double"))


def vital_values(icustays: DataFrame, chart: DataFrame) -> DataFrame:
    """Day-1 vital-sign rows of each stay: ids, concept and kept value (NULL if dropped)."""
    codes = [code for c in cb.VITALS for code in c.codes]
    rows = (chart.where(F.col("itemid").isin(*codes))
            .select(*IDS, "charttime", "itemid", "valuenum"))
    j = (icustays.select(*IDS, "intime").join(rows, IDS)
         .where(within("charttime", "intime", 0, DAY)))
    name, value = _concept_value(cb.VITALS)
    return j.select(*IDS, name.alias("concept"), value.alias("value"))


def vitals_first_day(icustays: DataFrame, chart: DataFrame) -> DataFrame:
    """Lowest and highest of eight vital signs on day 1, implausible values dropped."""
    rows = _moments(icustays, chart, "vitals").where(F.col("vitals") & F.col("own") & within("charttime", "intime", 0, DAY))
    return rows.groupBy(*IDS).agg(*[f(f"{n}_{end}").alias(f"{n}_{end}") for n in cb.VITAL_NAMES
                                    for end, f in (("min", F.min), ("max", F.max))])


# --------------------------------------------------------------------------
# Dialysis
# --------------------------------------------------------------------------

def rrt_evidence(chart: DataFrame, inputevents_mv: DataFrame,
                 procedureevents_mv: DataFrame) -> DataFrame:
    """Dialysis evidence rows: icustay_id, time, whether it needs a CareVue stay, and its kind."""
    item, value = F.col("itemid"), F.col("value")
    cv_only = ((item.isin(*cb.RRT_CV_PRESENT_CODES) & present("value"))
               | (item.isin(*cb.RRT_CV_LINE_CODES) & (value == cb.RRT_CV_LINE_VALUE))
               | ((item == cb.RRT_CV_EVENT_CODE) & value.isin(*cb.RRT_CV_EVENT_VALUES)))
    any_stay = item.isin(*cb.RRT_MV_CHART_CODES) & (F.col("valuenum") > 0)
    chart_codes = (cb.RRT_CV_PRESENT_CODES + cb.RRT_CV_LINE_CODES + (cb.RRT_CV_EVENT_CODE,)
                   + cb.RRT_MV_CHART_CODES)
    ch = (chart.where(item.isin(*chart_codes) & (cv_only | any_stay))
          .select("icustay_id", F.col("charttime").alias("t"),
                  F.coalesce(cv_only, F.lit(False)).alias("carevue_only"),
                  F.when(cv_only, "chart_cv").otherwise("chart_mv").alias("kind")))
    iv = (inputevents_mv.where(F.col("itemid").isin(*cb.RRT_MV_INPUT_CODES)
                               & (F.col("amount") > 0))
          .select("icustay_id", F.col("starttime").alias("t"), F.lit(False).alias("carevue_only"),
                  F.lit("input_mv").alias("kind")))
    pr = (procedureevents_mv.where(F.col("itemid").isin(*cb.RRT_MV_PROCEDURE_CODES))
          .select("icustay_id", F.col("starttime").alias("t"), F.lit(False).alias("carevue_only"),
                  F.lit("procedure_mv").alias("kind")))
    return ch.unionByName(iv).unionByName(pr)


def _rrt(icustays, chart, inputevents_mv, procedureevents_mv, first_day: bool) -> DataFrame:
    ev = rrt_evidence(chart, inputevents_mv, procedureevents_mv)
    j = icustays.select("icustay_id", "intime", "dbsource").join(ev, "icustay_id")
    cond = ~F.col("carevue_only") | (F.col("dbsource") == "carevue")
    if first_day:
        cond = cond & within("t", "intime", 0, DAY)
    hits = j.where(cond).groupBy("icustay_id").agg(F.lit(1).alias("rrt"))
    return (_every_stay(icustays, hits)
            .select(*IDS, F.coalesce("rrt", F.lit(0)).cast("int").alias("rrt")))


def rrt_first_day(icustays, chart, inputevents_mv, procedureevents_mv) -> DataFrame:
    """Whether each stay received dialysis on day 1, from chart, input and procedure evidence."""
    return _rrt(icustays, chart, inputevents_mv, procedureevents_mv, first_day=True)


def rrt_any_time(icustays, chart, inputevents_mv, procedureevents_mv) -> DataFrame:
    """Whether each stay ever received dialysis, from the same evidence."""
    return _rrt(icustays, chart, inputevents_mv, procedureevents_mv, first_day=False)


def dialysis_days(icustays, chart, inputevents_mv, procedureevents_mv, datetimeevents) -> DataFrame:
    """Days of each stay with dialysis evidence, and 1 or 0 for each of its five kinds.

    Day 1 begins with the stay.  A row exactly between two days counts for both; rows before the
    stay don't count.
    """
    dated = (datetimeevents.where(F.col("itemid").isin(*cb.RRT_MV_DATETIME_CODES))
             .select("icustay_id", F.col("charttime").alias("t"), F.lit(False).alias("carevue_only"),
                     F.lit("datetime_mv").alias("kind")))
    evidence = rrt_evidence(chart, inputevents_mv, procedureevents_mv).unionByName(dated)
    after = (F.unix_micros("t") - F.unix_micros("intime")) / (DAY * 1_000_000)
    days = F.sequence(F.greatest(F.ceil(after), F.lit(1)).cast("int"), (F.floor(after) + 1).cast("int"))
    rows = (icustays.select(*IDS, "intime", "dbsource").join(evidence, "icustay_id")
            .where((F.col("t") >= F.col("intime")) & (~F.col("carevue_only") | (F.col("dbsource") == "carevue")))
            .select(*IDS, "kind", F.explode(days).alias("day")))
    kinds = ("chart_cv", "chart_mv", "input_mv", "datetime_mv", "procedure_mv")
    return rows.groupBy(*IDS, "day").agg(*[F.max((F.col("kind") == k).cast("int")).alias(k) for k in kinds])


# --------------------------------------------------------------------------
# Laboratory values
# --------------------------------------------------------------------------

def labs_first_day(icustays: DataFrame, labevents: DataFrame) -> DataFrame:
    """Lowest and highest of 18 analytes in [intime - 6 h, intime + 24 h], every stay."""
    codes = [code for _, cs, _ in cb.LABS for code in cs]
    rows = (labevents.where(F.col("itemid").isin(*codes) & (F.col("valuenum") > 0))
            .select("subject_id", "hadm_id", "charttime", "itemid", "valuenum"))
    j = (icustays.select(*IDS, "intime").join(rows, ["subject_id", "hadm_id"])
         .where(within("charttime", "intime", -cb.LAB_BEFORE_SECONDS, DAY)))
    item, v = F.col("itemid"), F.col("valuenum")
    aggs = []
    for name, cs, cap in cb.LABS:
        pick = F.when(item.isin(*cs) & (v <= cap), v)
        aggs += [F.min(pick).alias(f"{name}_min"), F.max(pick).alias(f"{name}_max")]
    return _every_stay(icustays, j.groupBy("icustay_id").agg(*aggs))


# --------------------------------------------------------------------------
# Glasgow Coma Scale
# --------------------------------------------------------------------------

def gcs_components(icustays: DataFrame, chart: DataFrame) -> DataFrame:
    """Motor, verbal and eye parts and tube flag per stay and time on day 1."""
    parts = ("gcsmotor", "gcsverbal", "gcseyes")
    out = (_moments(icustays, chart, "gcs").where(F.col("gcs") & within("charttime", "intime", 0, DAY))
           .groupBy("icustay_id", "charttime").agg(*[F.max(c).alias(c) for c in parts]))
    return out.withColumn("endotrachflag",
                          F.when(F.col("gcsverbal") == 0, 1).otherwise(0).cast("int"))


def gcs_series(components: DataFrame) -> DataFrame:
    """Total GCS per stay and time, carrying the previous reading for under 6 h."""
    parts = ["gcsmotor", "gcsverbal", "gcseyes"]
    prev = with_previous(components, ["icustay_id"], "charttime", cb.GCS_CARRY_SECONDS, parts)
    recent = (epoch_seconds("charttime") - epoch_seconds("prev_charttime")) < cb.GCS_CARRY_SECONDS
    p = {c: F.when(recent, F.col("prev_" + c)) for c in parts}
    cur = {c: F.col(c) for c in parts}
    d = {c: F.lit(float(cb.GCS_DEFAULTS[c])) for c in parts}
    prev_tube = p["gcsverbal"] == 0
    gcs = first_match([
        ((cur["gcsverbal"] == 0) | (cur["gcsverbal"].isNull() & prev_tube),
         F.lit(float(cb.GCS_INTUBATED_TOTAL))),
        (prev_tube, sum((F.coalesce(cur[c], d[c]) for c in parts[1:]),
                        F.coalesce(cur["gcsmotor"], d["gcsmotor"]))),
    ], sum((F.coalesce(cur[c], p[c], d[c]) for c in parts[1:]),
           F.coalesce(cur["gcsmotor"], p["gcsmotor"], d["gcsmotor"])))
    return prev.select("icustay_id", "charttime", gcs.alias("gcs"),
                       *[F.coalesce(cur[c], p[c]).alias(c) for c in parts], "endotrachflag")


def gcs_first_day(icustays: DataFrame, series: DataFrame) -> DataFrame:
    """Lowest day-1 GCS per stay with the parts of that row; ties to the earliest time."""
    low = series.groupBy("icustay_id").agg(F.min(F.struct(
        "gcs", "charttime", "gcsmotor", "gcsverbal", "gcseyes", "endotrachflag")).alias("m"))
    per_stay = low.select("icustay_id", F.col("m.gcs").alias("mingcs"), "m.gcsmotor",
                          "m.gcsverbal", "m.gcseyes", "m.endotrachflag")
    return _every_stay(icustays, per_stay)


# --------------------------------------------------------------------------
# Echo reports
# --------------------------------------------------------------------------

def _field(label_regex: str) -> F.Column:
    return F.regexp_extract(F.col("text_flat"), f"(?s){label_regex}(.*?) NEWLINE", 1)


def _number_field(raw: F.Column) -> F.Column:
    return F.when(~raw.contains("*"), parse_number(raw))


def echo_reports(notes: DataFrame) -> DataFrame:
    """Typed header fields of each echocardiogram report (notes from ``note_ingest``)."""
    echo = notes.where(F.col("category") == cb.ECHO_CATEGORY)
    bp = _field(r"BP \(mm Hg\): ")
    bp_parts = r"^([0-9]+)/([0-9]+)$"
    bsa_raw = _field(r"BSA \(m2\): ")
    hr_raw = _field(r"HR \(bpm\): ")
    date = F.regexp_extract("text_flat", r"Date/Time: \[\*\*([0-9]+-[0-9]+-[0-9]+)\*\*\] at ", 1)
    time = F.regexp_extract(
        "text_flat", r"Date/Time: \[\*\*[0-9]+-[0-9]+-[0-9]+\*\*\] at ([0-9]{1,2}:[0-9]{2})", 1)
    charttime = F.when((date != "") & (time != ""),
                       F.try_to_timestamp(F.concat_ws(" ", date, time), F.lit("yyyy-M-d H:mm")))
    return echo.select(
        "row_id", "subject_id", "hadm_id", "chartdate",
        charttime.alias("charttime"),
        _field("Indication: ").alias("indication"),
        _number_field(_field(r"Height: \(in\) ")).alias("height"),
        _number_field(_field(r"Weight \(lb\): ")).alias("weight"),
        _number_field(F.when(bsa_raw.rlike(" m2"),
                             F.regexp_extract(bsa_raw, "^(.*?) m2", 1))).alias("bsa"),
        bp.alias("bp"),
        F.when(bp.rlike(bp_parts), F.regexp_extract(bp, bp_parts, 1).cast("double")).alias("bpsys"),
        F.when(bp.rlike(bp_parts), F.regexp_extract(bp, bp_parts, 2).cast("double")).alias("bpdias"),
        F.when(hr_raw.rlike("^[0-9]+$"), hr_raw.cast("double")).alias("hr"),
        _field("Status: ").alias("status"),
        _field("Test: ").alias("test"),
        _field("Doppler: ").alias("doppler"),
        _field("Contrast: ").alias("contrast"),
        _field("Technical Quality: ").alias("technicalquality"),
    )


# --------------------------------------------------------------------------
# Blood gases
# --------------------------------------------------------------------------

BLOOD_GAS_COLUMNS = [name for name, _ in cb.BLOOD_GAS]


def blood_gas_first_day(icustays: DataFrame, labevents: DataFrame) -> DataFrame:
    """Blood-gas panel per stay and sample time in [intime - 6 h, intime + 24 h].

    A stay without a sample gets one row with NULL time and values.
    """
    codes = ((cb.BLOOD_GAS_SPECIMEN_CODE,) + tuple(c for _, c in cb.BLOOD_GAS)
             + cb.BLOOD_GAS_EXTRA_CODES)
    rows = (labevents.where(F.col("itemid").isin(*codes))
            .select("subject_id", "hadm_id", "charttime", "itemid", "value", "valuenum"))
    j = (icustays.select(*IDS, "intime").join(rows, ["subject_id", "hadm_id"])
         .where(within("charttime", "intime", -cb.LAB_BEFORE_SECONDS, DAY)))
    item, v = F.col("itemid"), F.col("valuenum")
    aggs = [F.max(F.when(item == cb.BLOOD_GAS_SPECIMEN_CODE, F.col("value"))).alias("specimen")]
    for name, code in cb.BLOOD_GAS:
        ok = (v > 0) & (v <= cb.BLOOD_GAS_CAPS[name]) if name in cb.BLOOD_GAS_CAPS else (v > 0)
        aggs.append(F.max(F.when((item == code) & ok, v)).alias(name))
    panel = j.groupBy("icustay_id", "charttime").agg(*aggs)
    return icustays.select(*IDS).join(panel, "icustay_id", "left").select(
        *IDS, "charttime", "specimen", *BLOOD_GAS_COLUMNS)


def oxygen_series(chart: DataFrame) -> DataFrame:
    """Cleaned SpO2 and FiO2 series per ids and chart time (value NULL when none kept)."""
    item, v = F.col("itemid"), F.col("valuenum")
    rows = chart.where(item.isin(*(cb.SPO2_CODES + cb.FIO2_CODES)))
    series = F.when(item.isin(*cb.SPO2_CODES), F.lit("spo2")).otherwise(F.lit("fio2"))
    kept = first_match([
        (item.isin(*cb.SPO2_CODES) & (v > 0) & (v <= 100), v),
        ((item == 223835) & (v > 0) & (v <= 1), v * 100),
        ((item == 223835) & (v >= 21) & (v <= 100), v),
        (item.isin(3420, 3422), v),
        ((item == 190) & (v > 0.20) & (v < 1), v * 100),
    ], F.lit(None).cast("double"))
    return (rows.select(series.alias("series"), *IDS, "charttime", kept.alias("v"))
            .groupBy("series", *IDS, "charttime").agg(F.max("v").alias("value")))


def specimen_probability(gas: DataFrame, oxygen: DataFrame) -> DataFrame:
    """Latest SpO2 (2 h) and FiO2 (4 h) for each sample with a PO2, and the arterial chance."""
    samples = gas.where(F.col("po2").isNotNull())
    spo2 = oxygen.where(F.col("series") == "spo2").select("icustay_id", "charttime", "value")
    fio2 = oxygen.where(F.col("series") == "fio2").select("icustay_id", "charttime", "value")
    with_spo2 = asof_latest(samples, spo2, ["icustay_id"], "charttime", "charttime", "value",
                            cb.SPO2_LOOKBACK_SECONDS, "spo2")
    both = asof_latest(with_spo2, fio2, ["icustay_id"], "charttime", "charttime", "value",
                       cb.FIO2_LOOKBACK_SECONDS, "fio2_chartevents")
    z = F.lit(cb.SPECIMEN_INTERCEPT) + F.lit(cb.SPECIMEN_PO2_WEIGHT) * F.col("po2")
    for name, weight, mean, offset in cb.SPECIMEN_TERMS:
        z = z + F.coalesce(F.lit(weight) * F.col(name), F.lit(weight * mean + offset))
    return both.withColumn("specimen_prob", sigmoid(z))


def arterial_blood_gas(scored: DataFrame) -> DataFrame:
    """Arterial samples with computed A-a gradient and PaO2/FiO2 ratio."""
    art = scored.where((F.col("specimen") == "ART")
                       | (F.col("specimen_prob") > cb.ARTERIAL_PROBABILITY))
    f = F.coalesce(F.col("fio2"), F.col("fio2_chartevents"))
    aado2 = (f / 100 * cb.ALVEOLAR_PRESSURE - F.col("pco2") / cb.RESPIRATORY_QUOTIENT
             - F.col("po2"))
    pf = F.when(f != 0, 100 * F.col("po2") / f)
    spec_pred = F.coalesce(F.col("specimen"), F.lit("ART"))
    return art.select(*IDS, "charttime", "specimen", spec_pred.alias("specimen_pred"),
                      "specimen_prob", "spo2", "fio2_chartevents", aado2.alias("aado2_calc"),
                      pf.alias("pao2fio2"), *BLOOD_GAS_COLUMNS)


# --------------------------------------------------------------------------
# Stay and admission attributes
# --------------------------------------------------------------------------

def stay_demographics(icustays: DataFrame, admissions: DataFrame, patients: DataFrame
                      ) -> DataFrame:
    """Age at ICU admission, age group and seconds in hospital before the ICU."""
    j = (icustays.select(*IDS, "intime")
         .join(admissions.select("hadm_id", "admittime"), "hadm_id")
         .join(patients.select("subject_id", "dob"), "subject_id"))
    s = epoch_seconds("intime") - epoch_seconds("dob")
    years = s / F.lit(cb.SCORE_YEAR_DAYS * 86400)
    group = first_match([(s <= cb.NEONATE_DAYS * 86400, "neonate"),
                         (s <= cb.MIDDLE_DAYS * 86400, "middle")], "adult")
    return j.select(*IDS, F.floor(years).cast("int").alias("age"),
                    F.round(years, 2).alias("age_years"), group.alias("icustay_age_group"),
                    (epoch_seconds("intime") - epoch_seconds("admittime")).alias("preiculos"))


def _surgical(service: F.Column, orthopaedic_counts: bool) -> F.Column:
    cond = F.lower(service).contains("surg")
    if orthopaedic_counts:
        cond = cond | (service == "ORTHO")
    return cond


def elective_surgery(icustays: DataFrame, admissions: DataFrame, services: DataFrame
                     ) -> DataFrame:
    """Elective admission with a surgical service before the end of day 1."""
    stays = (icustays.select(*IDS, "intime")
             .join(admissions.select("hadm_id", "admission_type"), "hadm_id"))
    surg = (services.where(_surgical(F.col("curr_service"), orthopaedic_counts=True))
            .select("hadm_id", "transfertime"))
    hits = (stays.select("icustay_id", "hadm_id", "intime").join(surg, "hadm_id")
            .where(F.col("transfertime") < shifted("intime", DAY))
            .groupBy("icustay_id").agg(F.lit(1).alias("surgical")))
    out = stays.join(hits, "icustay_id", "left")
    flag = first_match([(F.col("admission_type").isNull(), F.lit(None).cast("int")),
                        ((F.col("admission_type") == "ELECTIVE")
                         & (F.col("surgical") == 1), 1)], 0)
    return out.select(*IDS, flag.cast("int").alias("electivesurgery"))


def icu_death_flag(icustays: DataFrame, admissions: DataFrame) -> DataFrame:
    """Whether the patient died during the ICU stay, and the admission outcome."""
    j = icustays.select(*IDS, "intime", "outtime").join(
        admissions.select("hadm_id", "deathtime", "dischtime", "discharge_location",
                          "hospital_expire_flag"), "hadm_id")
    d, i, o = F.col("deathtime"), F.col("intime"), F.col("outtime")
    died = (((d >= i) & (d <= o)) | (d <= i)
            | ((F.col("dischtime") <= o) & (F.col("discharge_location") == "DEAD/EXPIRED")))
    return j.select(*IDS, F.when(died, 1).otherwise(0).cast("int").alias("icustay_expire_flag"),
                    "hospital_expire_flag")


def admission_class(admissions: DataFrame, services: DataFrame) -> DataFrame:
    """Scheduled surgical, unscheduled surgical or medical, from the first service."""
    first = (services.groupBy("hadm_id")
             .agg(F.min(F.struct("transfertime", "row_id", "curr_service")).alias("f"))
             .select("hadm_id", F.col("f.curr_service").alias("first_service")))
    j = admissions.select("hadm_id", "admission_type").join(first, "hadm_id", "left")
    surgical = F.coalesce(_surgical(F.col("first_service"), orthopaedic_counts=False),
                          F.lit(False))
    t = F.col("admission_type")
    cls = first_match([(surgical & (t == "ELECTIVE"), "ScheduledSurgical"),
                       (surgical & t.isNotNull(), "UnscheduledSurgical")], "Medical")
    return j.select("hadm_id", cls.alias("admissiontype"))


def comorbidities(diagnoses_icd: DataFrame) -> DataFrame:
    """AIDS, blood cancer and metastasis flags per admission (1 or NULL)."""
    code = F.rpad(F.col("icd9_code"), 5, " ")
    aggs = []
    for name, ranges in cb.COMORBIDITY_RANGES.items():
        hit = F.lit(False)
        for lo, hi in ranges:
            hit = hit | ((code >= lo) & (code <= hi))
        aggs.append(F.max(F.when(hit, 1)).cast("int").alias(name))
    return diagnoses_icd.groupBy("hadm_id").agg(*aggs)


# --------------------------------------------------------------------------
# Breathing support, weight and vasopressors
# --------------------------------------------------------------------------

def cpap_window(icustays: DataFrame, chart: DataFrame) -> DataFrame:
    """Padded interval of day-1 mask ventilation (CPAP or BiPAP) per stay."""
    j = _moments(icustays, chart, "mask").where(F.col("masked") & within("charttime", "intime", 0, DAY))
    return j.groupBy("icustay_id").agg(
        shifted(F.min("charttime"), -cb.CPAP_PAD_BEFORE_SECONDS).alias("starttime"),
        shifted(F.max("charttime"), cb.CPAP_PAD_AFTER_SECONDS).alias("endtime"))


def _flag_supported(abg: DataFrame, episodes: DataFrame, cpap: DataFrame | None) -> DataFrame:
    gas = abg.select("icustay_id", "charttime", "pao2fio2")
    intervals = episodes.select("icustay_id", "starttime", "endtime")
    flagged = flag_in_intervals(gas, intervals, "icustay_id", "charttime", "starttime",
                                "endtime", "on_vent")
    if cpap is None:
        return flagged
    return flag_in_intervals(flagged, cpap.select("icustay_id", "starttime", "endtime"),
                             "icustay_id", "charttime", "starttime", "endtime", "on_mask")


def pf_ratio_supported(abg: DataFrame, episodes: DataFrame, cpap: DataFrame) -> DataFrame:
    """Lowest day-1 PaO2/FiO2 while on a ventilator or a mask (SAPS II)."""
    f = _flag_supported(abg, episodes, cpap)
    return (f.where(F.col("on_vent") | F.col("on_mask")).groupBy("icustay_id")
            .agg(F.min("pao2fio2").alias("pao2fio2_vent_min")))


def pf_ratio_by_vent(abg: DataFrame, episodes: DataFrame) -> DataFrame:
    """Lowest day-1 PaO2/FiO2 off and on the ventilator (SOFA)."""
    f = _flag_supported(abg, episodes, None)
    return f.groupBy("icustay_id").agg(
        F.min(F.when(~F.col("on_vent"), F.col("pao2fio2"))).alias("pao2fio2_novent_min"),
        F.min(F.when(F.col("on_vent"), F.col("pao2fio2"))).alias("pao2fio2_vent_min"))


def stay_weight(icustays: DataFrame, chart: DataFrame, echo: DataFrame) -> DataFrame:
    """Body weight in kg per stay: mean charted weight near admission, else echo weight."""
    charted = (_moments(icustays, chart, "weight").groupBy("icustay_id")
               .agg((F.sum("kg") / F.nullif(F.sum("weighed"), F.lit(0))).alias("weight_chart")))
    reports = echo.where(F.col("hadm_id").isNotNull()).select(
        "hadm_id", F.col("chartdate").cast("timestamp").alias("day"),
        (F.col("weight") * cb.LB_TO_KG).alias("kg"))
    echoed = (icustays.select("icustay_id", "hadm_id", "intime").join(reports, "hadm_id")
              .where((F.col("day") > shifted("intime", -cb.ECHO_WEIGHT_BEFORE_DAYS * DAY))
                     & (F.col("day") < shifted("intime", cb.ECHO_WEIGHT_AFTER_DAYS * DAY)))
              .groupBy("icustay_id").agg(F.avg("kg").alias("weight_echo")))
    out = (icustays.select("icustay_id").join(charted, "icustay_id", "left")
           .join(echoed, "icustay_id", "left"))
    return out.select("icustay_id", "weight_chart", "weight_echo",
                      F.coalesce("weight_chart", "weight_echo").alias("weight"))


def vasopressor_rates(icustays: DataFrame, inputevents_cv: DataFrame,
                      inputevents_mv: DataFrame, weight: DataFrame) -> DataFrame:
    """Highest day-1 rate of four vasopressors per stay; CareVue wins over MetaVision."""
    drugs = cb.VASOPRESSORS
    cv_codes = [c for d in drugs.values() for c in d["cv_per_weight"] + d["cv"]]
    mv_codes = [c for d in drugs.values() for c in d["mv"]]
    stays = icustays.select("icustay_id", "intime")
    cv = (inputevents_cv.where(F.col("itemid").isin(*cv_codes) & F.col("rate").isNotNull())
          .select("icustay_id", F.col("charttime").alias("t"), "itemid", "rate"))
    mv = (inputevents_mv.where(F.col("itemid").isin(*mv_codes) & F.col("rate").isNotNull()
                               & (F.col("statusdescription").isNull()
                                  | (F.col("statusdescription") != cb.MV_REWRITTEN)))
          .select("icustay_id", F.col("starttime").alias("t"), "itemid", "rate"))
    cv_j = (stays.join(cv, "icustay_id").where(within("t", "intime", 0, DAY))
            .join(weight.select("icustay_id", "weight"), "icustay_id", "left"))
    mv_j = stays.join(mv, "icustay_id").where(within("t", "intime", 0, DAY))
    item = F.col("itemid")
    per_kg = F.when(F.col("weight") != 0, F.col("rate") / F.col("weight"))
    cv_aggs, mv_aggs = [], []
    for name, d in drugs.items():
        cv_rate = first_match([(item.isin(*d["cv_per_weight"]), per_kg),
                               (item.isin(*d["cv"]), F.col("rate"))]) \
            if d["cv_per_weight"] else F.when(item.isin(*d["cv"]), F.col("rate"))
        cv_aggs.append(F.max(cv_rate).alias(f"cv_{name}"))
        mv_aggs.append(F.max(F.when(item.isin(*d["mv"]), F.col("rate"))).alias(f"mv_{name}"))
    cv_max = cv_j.groupBy("icustay_id").agg(*cv_aggs)
    mv_max = mv_j.groupBy("icustay_id").agg(*mv_aggs)
    out = (icustays.select("icustay_id").join(cv_max, "icustay_id", "left")
           .join(mv_max, "icustay_id", "left"))
    return out.select("icustay_id", *[
        F.coalesce(f"cv_{n}", f"mv_{n}").alias(f"rate_{n}") for n in drugs])
