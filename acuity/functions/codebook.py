"""The code book: item codes, plausible ranges, caps, unit rules and score bands.

Clinical constants live here as data, and the generic operators read them.
The item codes follow the two charting systems of the source: CareVue (small
codes) and MetaVision (22xxxx codes).  Score bands are lists of
``(condition, points)`` pairs written as Spark SQL conditions and read left to
right, the first match winning; a caller may pass other bands.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# --------------------------------------------------------------------------
# Time windows
# --------------------------------------------------------------------------

#: The first ICU day is the closed range [intime, intime + 24 h].
DAY_SECONDS = 24 * 3600
HOUR = 3600

# --------------------------------------------------------------------------
# Urine output (output events)
# --------------------------------------------------------------------------

#: Output-event codes counted as urine, both systems (227510 included as charted).
URINE_CODES = (
    40055, 43175, 40069, 40094, 40715, 40473, 40085, 40057, 40056, 40405, 40428, 40086,
    40096, 40651, 226559, 226560, 227510, 226561, 226584, 226563, 226564, 226565, 226567,
    226557, 226558,
)

# --------------------------------------------------------------------------
# Mechanical ventilation (chart events)
# --------------------------------------------------------------------------

#: Ventilator setting codes, grouped by what they record.
VENT_SETTING_GROUPS = {
    "minute_volume": (445, 448, 449, 450, 1340, 1486, 1600, 224687),
    "tidal_volume": (639, 654, 681, 682, 683, 684, 224685, 224684, 224686),
    "respiratory_pressure": (218, 436, 535, 444, 459, 224697, 224695, 224696, 224746, 224747),
    "inspiratory_pressure": (221, 1, 1211, 1655, 2000, 226873, 224738, 224419, 224750, 227187),
    "plateau_pressure": (543,),
    "pressure_relief": (3459,),
    "psv_level": (224701,),
    "aprv_pressure": (5865, 5866, 224707, 224709, 224705, 224706),
    "peep": (60, 437, 505, 506, 686, 220339, 224700),
    "pcv": (501, 502, 503, 224702),
    "tcpcv": (223, 667, 668, 669, 670, 671, 672),
    "endotracheal_tube": (157, 158, 1852, 3398, 3399, 3400, 3401, 3402, 3403, 3404, 8382,
                          227809, 227810),
}
VENT_SETTING_CODES = tuple(c for codes in VENT_SETTING_GROUPS.values() for c in codes)

VENT_TYPE_CODE = 720            # ventilation unless the value is 'Other/Remarks'
VENT_TYPE_EXCLUDED = "Other/Remarks"
O2_DEVICE_CODE = 467            # ventilation when the value is 'Ventilator'
O2_DEVICE_VENTILATOR = "Ventilator"
SPEECH_CODE = 648               # ventilation when 'Intubated/trach' (events only)
SPEECH_INTUBATED = "Intubated/trach"
EXTUBATION_CODE = 640
EXTUBATED = "Extubated"
SELF_EXTUBATION = "Self Extubation"

#: All codes that the ventilation event table reads.
VENT_EVENT_CODES = (EXTUBATION_CODE, SPEECH_CODE, VENT_TYPE_CODE, O2_DEVICE_CODE) + VENT_SETTING_CODES

#: A ventilated row more than this long after the previous one starts an episode.
VENT_EPISODE_GAP_SECONDS = 8 * 3600

# --------------------------------------------------------------------------
# Vital signs (chart events)
# --------------------------------------------------------------------------


@dataclass(frozen=True)
class Concept:
    """Item codes that record one quantity, with its plausible range.

    ``low``/``high`` bound the valid values; ``low_open``/``high_open`` say
    whether the bound itself is excluded.  ``convert`` is a Spark SQL
    expression over ``v`` applied after the range test.
    """

    name: str
    codes: tuple[int, ...]
    low: float | None = None
    high: float | None = None
    low_open: bool = True
    high_open: bool = True
    convert: str | None = None


#: Vital-sign concepts; Fahrenheit codes are range-checked raw, then converted.
VITALS = (
    Concept("heartrate", (211, 220045), 0, 300),
    Concept("sysbp", (51, 442, 455, 6701, 220179, 220050), 0, 400),
    Concept("diasbp", (8368, 8440, 8441, 8555, 220180, 220051), 0, 300),
    Concept("meanbp", (456, 52, 6702, 443, 220052, 220181, 225312), 0, 300),
    Concept("resprate", (615, 618, 220210, 224690), 0, 70),
    Concept("tempc", (223761, 678), 70, 120, convert="(v - 32) / 1.8"),
    Concept("tempc", (223762, 676), 10, 50),
    Concept("spo2", (646, 220277), 0, 100, high_open=False),
    Concept("glucose", (807, 811, 1529, 3745, 3744, 225664, 220621, 226537), 0, None),
)
VITAL_NAMES = ("heartrate", "sysbp", "diasbp", "meanbp", "resprate", "tempc", "spo2", "glucose")

# --------------------------------------------------------------------------
# Dialysis, renal replacement therapy
# --------------------------------------------------------------------------

#: CareVue chart codes (stays charted in CareVue only) that count when a value is present.
RRT_CV_PRESENT_CODES = (146, 147, 148, 149, 150, 151, 152)
#: CareVue chart codes that count with the value 'Dialysis Line'.
RRT_CV_LINE_CODES = (229, 235, 241, 247, 253, 259, 265, 271)
RRT_CV_LINE_VALUE = "Dialysis Line"
#: CareVue code 582 counts with one of these values.
RRT_CV_EVENT_CODE = 582
RRT_CV_EVENT_VALUES = ("CAVH Start", "CAVH D/C", "CVVHD Start", "CVVHD D/C",
                       "Hemodialysis st", "Hemodialysis end")
#: MetaVision chart codes (any stay) that count with a number above 0.
RRT_MV_CHART_CODES = (
    225126, 226118, 227357, 225725, 226499, 224154, 225810, 227639, 225183, 227438, 224191,
    225806, 225807, 228004, 228005, 228006, 224144, 224145, 224149, 224150, 224151, 224152,
    224153, 224404, 224406, 226457,
)
#: MetaVision input codes (dialysate additives) that count with an amount above 0.
RRT_MV_INPUT_CODES = (227536, 227525)
#: MetaVision datetime codes (dialysis catheter events); no condition.
RRT_MV_DATETIME_CODES = (225318, 225319, 225321, 225322, 225324)
#: MetaVision procedure codes; no condition.
RRT_MV_PROCEDURE_CODES = (225441, 225802, 225803, 225805, 224270, 225809, 225955, 225436)

# --------------------------------------------------------------------------
# Laboratory values
# --------------------------------------------------------------------------

#: Window of labs around the first day: [intime - 6 h, intime + 24 h].
LAB_BEFORE_SECONDS = 6 * 3600

#: Analytes of the first-day lab table: name, codes, cap (a value above it is dropped).
LABS = (
    ("aniongap", (50868,), 10000),
    ("albumin", (50862,), 10),
    ("bicarbonate", (50882,), 10000),
    ("bilirubin", (50885,), 150),
    ("creatinine", (50912,), 150),
    ("chloride", (50806, 50902), 10000),
    ("glucose", (50809, 50931), 10000),
    ("hematocrit", (50810, 51221), 100),
    ("hemoglobin", (50811, 51222), 50),
    ("lactate", (50813,), 50),
    ("platelet", (51265,), 10000),
    ("potassium", (50822, 50971), 30),
    ("ptt", (51275,), 150),
    ("inr", (51237,), 50),
    ("pt", (51274,), 150),
    ("sodium", (50824, 50983), 200),
    ("bun", (51006,), 300),
    ("wbc", (51300, 51301), 1000),
)

# --------------------------------------------------------------------------
# Glasgow Coma Scale
# --------------------------------------------------------------------------

GCS_MOTOR_CODES = (454, 223901)
GCS_VERBAL_CODES = (723, 223900)
GCS_EYES_CODES = (184, 220739)
#: Verbal rows that mean "intubated" and score verbal 0.
GCS_VERBAL_TUBE = ((723, "1.0 ET/Trach"), (223900, "No Response-ETT"))
#: Defaults of the parts when neither the current nor the previous reading has one.
GCS_DEFAULTS = {"gcsmotor": 6, "gcsverbal": 5, "gcseyes": 4}
#: The previous reading is carried forward only when less than this old.
GCS_CARRY_SECONDS = 6 * 3600
#: Total given to a sedated, intubated patient.
GCS_INTUBATED_TOTAL = 15

# --------------------------------------------------------------------------
# Blood gases
# --------------------------------------------------------------------------

BLOOD_GAS_SPECIMEN_CODE = 50800
#: Blood-gas columns and their codes.
BLOOD_GAS = (
    ("aado2", 50801), ("baseexcess", 50802), ("bicarbonate", 50803), ("totalco2", 50804),
    ("carboxyhemoglobin", 50805), ("chloride", 50806), ("calcium", 50808),
    ("glucose", 50809), ("hematocrit", 50810), ("hemoglobin", 50811), ("intubated", 50812),
    ("lactate", 50813), ("methemoglobin", 50814), ("o2flow", 50815), ("fio2", 50816),
    ("so2", 50817), ("pco2", 50818), ("peep", 50819), ("ph", 50820), ("po2", 50821),
    ("potassium", 50822), ("requiredo2", 50823), ("sodium", 50824), ("temperature", 50825),
    ("tidalvolume", 50826), ("ventilationrate", 50827), ("ventilator", 50828),
)
#: Codes that make a blood-gas row but fill no column.
BLOOD_GAS_EXTRA_CODES = (50807, 51545)
#: Caps of blood-gas values; every value must also be above 0.
BLOOD_GAS_CAPS = {"hematocrit": 100, "fio2": 100, "so2": 100, "o2flow": 70, "po2": 800}

SPO2_CODES = (646, 220277)
#: FiO2 chart codes: 223835 (fraction or percent), 3420 and 3422 (as charted), 190 (fraction).
FIO2_CODES = (223835, 3420, 3422, 190)
SPO2_LOOKBACK_SECONDS = 2 * 3600
FIO2_LOOKBACK_SECONDS = 4 * 3600

#: Model of the chance that a blood gas is arterial: intercept and PO2 weight.
SPECIMEN_INTERCEPT = -0.02544
SPECIMEN_PO2_WEIGHT = 0.04598
#: Terms of the model: input, weight, mean, offset used when the input is NULL.
SPECIMEN_TERMS = (
    ("spo2", -0.15356, 97.49420, 0.13429),
    ("fio2_chartevents", 0.00621, 51.49550, -0.24958),
    ("hemoglobin", 0.10559, 10.32307, 0.05954),
    ("so2", 0.13251, 93.66539, -0.23172),
    ("pco2", -0.01511, 42.08866, -0.01630),
    ("fio2", 0.01480, 63.97836, -0.31142),
    ("aado2", -0.00200, 442.21186, -0.01328),
    ("bicarbonate", -0.03220, 22.96894, -0.06535),
    ("totalco2", 0.05384, 24.72632, -0.01405),
    ("lactate", 0.08202, 3.06436, 0.06038),
    ("ph", 0.10956, 7.36233, -0.00617),
    ("o2flow", 0.00848, 7.59362, -0.35803),
)
#: A sample is taken as arterial when labelled 'ART' or modelled above this.
ARTERIAL_PROBABILITY = 0.75
#: Barometric minus water-vapour pressure (760 - 47 mm Hg) and respiratory quotient.
ALVEOLAR_PRESSURE = 713.0
RESPIRATORY_QUOTIENT = 0.8

# --------------------------------------------------------------------------
# Admission, stay and diagnosis attributes
# --------------------------------------------------------------------------

#: Days per year for score ages (365.242) and for model ages (365).
SCORE_YEAR_DAYS = 365.242
MODEL_YEAR_DAYS = 365.0
#: Age groups: neonate up to 12 days, middle up to 180 days, else adult.
NEONATE_DAYS = 12
MIDDLE_DAYS = 180

#: ICD-9 comorbidity ranges on codes right-padded to five characters, ends included.
COMORBIDITY_RANGES = {
    "aids": (("042  ", "0449 "),),
    "hem": (("20000", "20238"), ("20240", "20248"), ("20250", "20302"), ("20310", "20312"),
            ("20302", "20382"), ("20400", "20522"), ("20580", "20702"), ("20720", "20892"),
            ("2386 ", "2386 "), ("2733 ", "2733 ")),
    "mets": (("1960 ", "1991 "), ("20970", "20975"), ("20979", "20979"), ("78951", "78951")),
}

# --------------------------------------------------------------------------
# Breathing support, weight and vasopressors
# --------------------------------------------------------------------------

CPAP_CODES = (467, 469, 226732)
CPAP_VALUES = ("CPAP Mask", "Bipap Mask")
CPAP_PAD_BEFORE_SECONDS = 1 * 3600
CPAP_PAD_AFTER_SECONDS = 4 * 3600

#: Charted weights: kilogram codes, pound code and ounce code with their factors.
WEIGHT_KG_CODES = (762, 763, 3723, 3580, 226512)
WEIGHT_LB_CODE = 3581
WEIGHT_OZ_CODE = 3582
LB_TO_KG = 0.45359237
OZ_TO_KG = 0.0283495231
#: Echo weights count when the report date lies in (intime - 7 d, intime + 1 d).
ECHO_WEIGHT_BEFORE_DAYS = 7
ECHO_WEIGHT_AFTER_DAYS = 1

#: Vasopressor codes per drug: CareVue rate per weight, CareVue as is, MetaVision.
VASOPRESSORS = {
    "norepinephrine": {"cv_per_weight": (30047,), "cv": (30120,), "mv": (221906,)},
    "epinephrine": {"cv_per_weight": (30044,), "cv": (30119, 30309), "mv": (221289,)},
    "dopamine": {"cv_per_weight": (), "cv": (30043, 30307), "mv": (221662,)},
    "dobutamine": {"cv_per_weight": (), "cv": (30042, 30306), "mv": (221653,)},
}
MV_REWRITTEN = "Rewritten"

# --------------------------------------------------------------------------
# Score bands
# --------------------------------------------------------------------------


@dataclass(frozen=True)
class Band:
    """Points of one score component.

    ``null_when`` gives NULL; otherwise the first ``rules`` condition that
    holds gives its points (``None`` points give NULL); otherwise ``default``.
    ``shown`` optionally pairs each rule with the column it tests, so that the
    deciding value can be reported beside the points.
    """

    null_when: str | None
    rules: tuple[tuple[str, int | None], ...]
    default: int | None = 0
    shown: tuple[str, ...] = field(default_factory=tuple)
    shown_default: str | None = None


OASIS_BANDS = {
    "age_score": Band("age is null", (
        ("age < 24", 0), ("age <= 53", 3), ("age <= 77", 6), ("age <= 89", 9), ("age >= 90", 7))),
    "preiculos_score": Band("preiculos is null", (
        ("preiculos < 612", 5), ("preiculos < 17820", 3), ("preiculos < 86400", 0),
        ("preiculos < 1122480", 1)), default=2),
    "gcs_score": Band("gcs is null", (
        ("gcs <= 7", 10), ("gcs < 14", 4), ("gcs = 14", 3))),
    "heartrate_score": Band("heartrate_max is null", (
        ("heartrate_max > 125", 6), ("heartrate_min < 33", 4),
        ("heartrate_max >= 107 and heartrate_max <= 125", 3),
        ("heartrate_max >= 89 and heartrate_max <= 106", 1)),
        shown=("heartrate_max", "heartrate_min", "heartrate_max", "heartrate_max"),
        shown_default="(heartrate_min + heartrate_max) / 2"),
    "meanbp_score": Band("meanbp_min is null", (
        ("meanbp_min < 20.65", 4), ("meanbp_min < 51", 3), ("meanbp_max > 143.44", 3),
        ("meanbp_min >= 51 and meanbp_min < 61.33", 2)),
        shown=("meanbp_min", "meanbp_min", "meanbp_max", "meanbp_min"),
        shown_default="(meanbp_min + meanbp_max) / 2"),
    "resprate_score": Band("resprate_min is null", (
        ("resprate_min < 6", 10), ("resprate_max > 44", 9), ("resprate_max > 30", 6),
        ("resprate_max > 22", 1), ("resprate_min < 13", 1)),
        shown=("resprate_min", "resprate_max", "resprate_max", "resprate_max", "resprate_min"),
        shown_default="(resprate_min + resprate_max) / 2"),
    "temp_score": Band("tempc_max is null", (
        ("tempc_max > 39.88", 6), ("tempc_min >= 33.22 and tempc_min <= 35.93", 4),
        ("tempc_max >= 33.22 and tempc_max <= 35.93", 4), ("tempc_min < 33.22", 3),
        ("tempc_min > 35.93 and tempc_min <= 36.39", 2),
        ("tempc_max >= 36.89 and tempc_max <= 39.88", 2)),
        shown=("tempc_max", "tempc_min", "tempc_max", "tempc_min", "tempc_min", "tempc_max"),
        shown_default="(tempc_min + tempc_max) / 2"),
    "urineoutput_score": Band("urineoutput is null", (
        ("urineoutput < 671.09", 10), ("urineoutput > 6896.80", 8),
        ("urineoutput >= 671.09 and urineoutput <= 1426.99", 5),
        ("urineoutput >= 1427.00 and urineoutput <= 2544.14", 1))),
    "mechvent_score": Band("mechvent is null", (("mechvent = 1", 9),)),
    "electivesurgery_score": Band("electivesurgery is null", (("electivesurgery = 1", 0),),
                                  default=6),
}
#: OASIS probability of death: sigmoid(intercept + slope * oasis).
OASIS_INTERCEPT = -6.1746
OASIS_SLOPE = 0.1275

SAPSII_BANDS = {
    "age_score": Band("age is null", (
        ("age < 40", 0), ("age < 60", 7), ("age < 70", 12), ("age < 75", 15), ("age < 80", 16)),
        default=18),
    "hr_score": Band("heartrate_max is null", (
        ("heartrate_min < 40", 11), ("heartrate_max >= 160", 7), ("heartrate_max >= 120", 4),
        ("heartrate_min < 70", 2))),
    "sysbp_score": Band("sysbp_min is null", (
        ("sysbp_min < 70", 13), ("sysbp_min < 100", 5), ("sysbp_max >= 200", 2))),
    "temp_score": Band("tempc_max is null", (("tempc_min < 39.0", 0),), default=3),
    "pao2fio2_score": Band("pao2fio2_vent_min is null", (
        ("pao2fio2_vent_min < 100", 11), ("pao2fio2_vent_min < 200", 9)), default=6),
    "uo_score": Band("urineoutput is null", (
        ("urineoutput < 500.0", 11), ("urineoutput < 1000.0", 4))),
    "bun_score": Band("bun_max is null", (
        ("bun_max < 28.0", 0), ("bun_max < 83.0", 6), ("bun_max >= 84.0", 10)), default=None),
    "wbc_score": Band("wbc_max is null", (("wbc_min < 1.0", 12), ("wbc_max >= 20.0", 3))),
    "potassium_score": Band("potassium_max is null", (
        ("potassium_min < 3.0", 3), ("potassium_max >= 5.0", 3))),
    "sodium_score": Band("sodium_max is null", (("sodium_min < 125", 5), ("sodium_max >= 145", 1))),
    "bicarbonate_score": Band("bicarbonate_max is null", (
        ("bicarbonate_min < 15.0", 5), ("bicarbonate_min < 20.0", 3))),
    "bilirubin_score": Band("bilirubin_max is null", (
        ("bilirubin_max < 4.0", 0), ("bilirubin_max < 6.0", 4)), default=9),
    "gcs_score": Band("mingcs is null", (
        ("mingcs < 3", None), ("mingcs < 6", 26), ("mingcs < 9", 13), ("mingcs < 11", 7),
        ("mingcs < 14", 5), ("mingcs >= 14 and mingcs <= 15", 0)), default=None),
    "comorbidity_score": Band(None, (("aids = 1", 17), ("hem = 1", 10), ("mets = 1", 9))),
    "admissiontype_score": Band(None, (
        ("admissiontype = 'ScheduledSurgical'", 0), ("admissiontype = 'Medical'", 6),
        ("admissiontype = 'UnscheduledSurgical'", 8)), default=None),
}
#: SAPS II probability of death: sigmoid(intercept + a * s + b * ln(s + 1)).
SAPSII_INTERCEPT = -7.7631
SAPSII_LINEAR = 0.0737
SAPSII_LOG = 0.9971

SOFA_BANDS = {
    "respiration": Band("coalesce(pao2fio2_vent_min, pao2fio2_novent_min) is null", (
        ("pao2fio2_vent_min < 100", 4), ("pao2fio2_vent_min < 200", 3),
        ("pao2fio2_novent_min < 300", 2), ("pao2fio2_novent_min < 400", 1))),
    "coagulation": Band("platelet_min is null", (
        ("platelet_min < 20", 4), ("platelet_min < 50", 3), ("platelet_min < 100", 2),
        ("platelet_min < 150", 1))),
    "liver": Band("bilirubin_max is null", (
        ("bilirubin_max >= 12.0", 4), ("bilirubin_max >= 6.0", 3), ("bilirubin_max >= 2.0", 2),
        ("bilirubin_max >= 1.2", 1))),
    "cardiovascular": Band(
        "coalesce(meanbp_min, rate_dopamine, rate_dobutamine, rate_epinephrine, "
        "rate_norepinephrine) is null", (
            ("rate_dopamine > 15 or rate_epinephrine > 0.1 or rate_norepinephrine > 0.1", 4),
            ("rate_dopamine > 5 or rate_epinephrine <= 0.1 or rate_norepinephrine <= 0.1", 3),
            ("rate_dopamine > 0 or rate_dobutamine > 0", 2),
            ("meanbp_min < 70", 1))),
    "cns": Band("mingcs is null", (
        ("mingcs >= 13 and mingcs <= 14", 1), ("mingcs >= 10 and mingcs <= 12", 2),
        ("mingcs >= 6 and mingcs <= 9", 3), ("mingcs < 6", 4))),
    "renal": Band("coalesce(urineoutput, creatinine_max) is null", (
        ("creatinine_max >= 5.0", 4), ("urineoutput < 200", 4),
        ("creatinine_max >= 3.5 and creatinine_max < 5.0", 3), ("urineoutput < 500", 3),
        ("creatinine_max >= 2.0 and creatinine_max < 3.5", 2),
        ("creatinine_max >= 1.2 and creatinine_max < 2.0", 1))),
}

# --------------------------------------------------------------------------
# Cohort and text
# --------------------------------------------------------------------------

#: Patients are split train/test by md5 of "<seed>:<id>": train when the first
#: 8 hex digits, mod 100, fall below this percentage.
SPLIT_SEED = 8803
TRAIN_PERCENT = 70
GROUP_TRAIN, GROUP_TEST, GROUP_HOLDOUT = 0, 1, 2

DISCHARGE_SUMMARY = "Discharge summary"
ECHO_CATEGORY = "Echo"

#: Words added to a stop-word file by the note cleaner (units and the like).
EXTRA_STOPWORDS = ("ml", "dl", "mg", "kg", "pm")
#: A cleaned note with this many tokens or fewer becomes blank.
MIN_NOTE_TOKENS = 2

#: Vocabulary and topic model settings.
VOCAB_SIZE = 500000
MIN_DOC_FREQ = 20
TOPICS = 50
TOPIC_ITERATIONS = 25
DOC_CONCENTRATION = 1.0
TOPIC_CONCENTRATION = 0.01
TOPIC_SEED = 8803
TOP_TERMS = 10

#: Mortality model settings.
LOGISTIC_MAX_ITER = 10
SVM_REG = 0.01
SVM_ITERATIONS = tuple(range(50, 101))
STRUCTURED_COLUMNS = ("sex", "oasis_num", "sapsii_num", "sofa_num", "age")
