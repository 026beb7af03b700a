"""Declared schemas of the source tables.

Every field is nullable and no schema is ever inferred.  Ids are ``bigint``,
other integers ``int``.  ``chartevents.valuenum`` and ``noteevents.charttime``
are text in the source and are typed once at ingest (see ``ingest``).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

DDL = {
    "patients": (
        "row_id bigint, subject_id bigint, gender string, dob timestamp, dod timestamp, "
        "dod_hosp timestamp, dod_ssn timestamp, expire_flag int"
    ),
    "admissions": (
        "row_id bigint, subject_id bigint, hadm_id bigint, admittime timestamp, "
        "dischtime timestamp, deathtime timestamp, admission_type string, "
        "admission_location string, discharge_location string, insurance string, "
        "language string, religion string, marital_status string, ethnicity string, "
        "edregtime string, edouttime string, diagnosis string, hospital_expire_flag int, "
        "has_ioevents_data int, has_chartevents_data int"
    ),
    "icustays": (
        "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, dbsource string, "
        "first_careunit string, last_careunit string, first_wardid int, last_wardid int, "
        "intime timestamp, outtime timestamp, los double"
    ),
    "chartevents": (
        "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, itemid int, "
        "charttime timestamp, storetime timestamp, cgid int, value string, valuenum string, "
        "valueuom string, warning string, error string, resultstatus string, stopped string"
    ),
    "labevents": (
        "row_id bigint, subject_id bigint, hadm_id bigint, itemid int, charttime timestamp, "
        "value string, valuenum double, valueuom string, flag string"
    ),
    "outputevents": (
        "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, "
        "charttime timestamp, itemid int, value double, valueuom string, storetime timestamp, "
        "cgid int, stopped string, newbottle string, iserror int"
    ),
    "inputevents_cv": (
        "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, "
        "charttime timestamp, itemid int, amount double, amountuom string, rate double, "
        "rateuom string, storetime timestamp, cgid int, orderid bigint, linkorderid bigint, "
        "stopped string, newbottle string, originalamount double, originalamountuom string, "
        "originalroute string, originalrate double, originalrateuom string, originalsite string"
    ),
    "inputevents_mv": (
        "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, "
        "starttime timestamp, endtime timestamp, itemid int, amount double, amountuom string, "
        "rate double, rateuom string, storetime timestamp, cgid int, orderid bigint, "
        "linkorderid bigint, ordercategoryname string, secondaryordercategoryname string, "
        "ordercomponenttypedescription string, ordercategorydescription string, "
        "patientweight double, totalamount double, totalamountuom string, isopenbag int, "
        "continueinnextdept int, cancelreason int, statusdescription string, "
        "comments_editedby string, comments_canceledby string, comments_date timestamp, "
        "originalamount double, originalrate double"
    ),
    "procedureevents_mv": (
        "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, "
        "starttime timestamp, endtime timestamp, itemid int, value double, valueuom string, "
        "location string, locationcategory string, storetime timestamp, cgid int, "
        "orderid bigint, linkorderid bigint, ordercategoryname string, "
        "secondaryordercategoryname string, ordercategorydescription string, isopenbag int, "
        "continueinnextdept int, cancelreason int, statusdescription string, "
        "comments_editedby string, comments_canceledby string, comments_date timestamp"
    ),
    "datetimeevents": (
        "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, itemid int, "
        "charttime timestamp, storetime timestamp, cgid int, value timestamp, valueuom string, "
        "warning string, error string, resultstatus string, stopped string"
    ),
    "noteevents": (
        "row_id bigint, subject_id bigint, hadm_id bigint, chartdate date, charttime string, "
        "storetime timestamp, category string, description string, cgid int, iserror string, "
        "text string"
    ),
    "services": (
        "row_id bigint, subject_id bigint, hadm_id bigint, transfertime timestamp, "
        "prev_service string, curr_service string"
    ),
    "diagnoses_icd": (
        "row_id bigint, subject_id bigint, hadm_id bigint, seq_num int, icd9_code string"
    ),
    "holdout_patients": "subject_id bigint",
    "d_items": (
        "row_id bigint, itemid int, label string, abbreviation string, dbsource string, "
        "linksto string, category string, unitname string, param_type string, conceptid int"
    ),
}

#: Typed chart table written by chart ingest: valuenum is a double.
CHART_TYPED_DDL = (
    "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, itemid int, "
    "charttime timestamp, value string, valuenum double, valueuom string"
)


def schema(name: str) -> StructType:
    """The declared schema of source table ``name``."""
    return StructType.fromDDL(DDL[name])
