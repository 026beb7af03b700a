"""SOFA for every day of a stay.

Each day is treated as a stay of its own that begins when the day does, so the first-day features
and the score apply to it as they are.  Its id is the pair (icustay_id, day).  Events are copied to
the days whose windows they can fall in, at most three for a single time; the features then apply
their exact windows.  Grouping by day also splits a stay that holds a large share of all events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acuity.functions import codebook as cb
from acuity.functions.expressions import epoch_seconds
from acuity.plans import features as ft
from acuity.plans import scores as sc
from acuity.session import materialize

DAY = cb.DAY_SECONDS


def _day_id() -> Column:
    return F.struct("icustay_id", "day")


def stay_days(icustays: DataFrame) -> DataFrame:
    """Each stay's ids with ``day`` from 1 and the time ``intime`` at which that day starts.

    Day 1 always exists, and a later day if it starts before ``outtime``.
    """
    length = (epoch_seconds("outtime") - epoch_seconds("intime")) / DAY
    return (icustays.select(*ft.IDS, "intime", F.explode(F.sequence(
        F.lit(1), F.greatest(F.lit(1), F.ceil(length).cast("int")))).alias("day"))
        .withColumn("intime", F.col("intime") + F.make_dt_interval(F.col("day") - 1)))


def to_days(events: DataFrame, days: DataFrame, on: list[str], replace: str, start: str, end: str,
            before: int = 0) -> DataFrame:
    """Copies events to the days they touch, with the day's id in place of column ``replace``.

    An event from ``start`` to ``end`` touches a day from ``before`` seconds ahead of its start to
    24 h after it, ends included.
    """
    stays = days.groupBy(*{*on, "icustay_id"}).agg(
        F.min(F.when(F.col("day") == 1, F.col("intime"))).alias("_first"),
        F.max(F.when(F.col("day") == 1, F.col("intime"))).alias("_last"), F.max("day").alias("_days"))
    low = F.greatest(F.lit(1), F.ceil((epoch_seconds(start) - epoch_seconds("_last")) / DAY))
    high = F.least("_days", F.floor((epoch_seconds(end) - epoch_seconds("_first") + before) / DAY) + 1)
    rest = [c for c in events.columns if c != replace]
    return (events.join(stays, on).where(low <= high)
            .select("*", F.explode(F.sequence(low.cast("int"), high.cast("int"))).alias("day"))
            .select(*rest, _day_id().alias(replace)))


def daily_sofa(icustays: DataFrame, chart: DataFrame, labevents: DataFrame, outputevents: DataFrame,
               inputevents_cv: DataFrame, inputevents_mv: DataFrame, weight: DataFrame,
               episodes: DataFrame) -> DataFrame:
    """SOFA per stay and day, as the first-day score would be if the stay began with that day.

    ``weight`` (``stay_weight``) and ``episodes`` (``vent_episodes``) belong to the whole stay.
    """
    calendar = stay_days(icustays)
    days = calendar.withColumn("icustay_id", _day_id()).drop("day")
    codes = [code for c in cb.VITALS for code in c.codes]
    codes += [*cb.GCS_MOTOR_CODES, *cb.GCS_VERBAL_CODES, *cb.GCS_EYES_CODES, *cb.SPO2_CODES, *cb.FIO2_CODES]
    gas_back = cb.LAB_BEFORE_SECONDS
    oxygen_back = gas_back + max(cb.SPO2_LOOKBACK_SECONDS, cb.FIO2_LOOKBACK_SECONDS)

    def by_stay(events: DataFrame, start: str, end: str | None = None, before: int = 0) -> DataFrame:
        return to_days(events, calendar, ["icustay_id"], "icustay_id", start, end or start, before)

    charted = materialize(by_stay(
        chart.where(F.col("itemid").isin(*codes)).select(*ft.IDS, "charttime", "itemid", "value", "valuenum"),
        "charttime", before=oxygen_back))
    # labs carry no stay id, so the day's id stands in their admission id
    labs = to_days(labevents.select("subject_id", "hadm_id", "charttime", "itemid", "value", "valuenum"),
                   calendar, ["subject_id", "hadm_id"], "hadm_id", "charttime", "charttime", gas_back)
    lab_days = days.withColumn("hadm_id", F.col("icustay_id"))
    gas = ft.arterial_blood_gas(ft.specimen_probability(ft.blood_gas_first_day(lab_days, labs),
                                                        ft.oxygen_series(charted)))
    weights = (calendar.select("icustay_id", "day").distinct().join(weight, "icustay_id")
               .select(_day_id().alias("icustay_id"), "weight"))
    scored = sc.sofa(
        days,
        ft.pf_ratio_by_vent(gas, by_stay(episodes, "starttime", "endtime", gas_back)),
        ft.labs_first_day(lab_days, labs),
        ft.vasopressor_rates(days, by_stay(inputevents_cv, "charttime"),
                             by_stay(inputevents_mv, "starttime"), weights),
        ft.vitals_first_day(days, charted),
        ft.gcs_first_day(days, ft.gcs_series(ft.gcs_components(days, charted))),
        ft.urine_first_day(days, by_stay(outputevents, "charttime")))
    return scored.select("subject_id", "hadm_id", "icustay_id.icustay_id", "icustay_id.day", "sofa",
                         *cb.SOFA_BANDS)
