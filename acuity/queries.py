"""One function per named query: ``query(spark, root) -> DataFrame``.

``root`` is the folder (any Hadoop URI) holding the source tables as
``<table>.parquet``.  Each function reads only the tables it needs, builds
the plan and returns it unexecuted, with the columns and types its result
promises.  The batch jobs (``*_run``) execute and save their results, then
return a small report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity import __version__
from acuity.plans import features as ft
from acuity.plans.graph import DOCUMENTS, ONE_SCORE, SEVERAL_SCORES, TEXTS, QueryGraph
from acuity.sources.ingest import chart_ingest as _chart_ingest
from acuity.sources.ingest import note_ingest as _note_ingest
from acuity.session import shared_folder
from acuity.sources.tables import SourceTables, source_key


def _graph(spark: SparkSession, root: str) -> QueryGraph:
    return QueryGraph(SourceTables(spark, root))


def _scores(spark: SparkSession, root: str, kept: frozenset[str] = SEVERAL_SCORES) -> QueryGraph:
    """A graph that computes once what several scores or text products have in common."""
    return QueryGraph(SourceTables(spark, root), kept=kept)


# ----- ingest ---------------------------------------------------------------

def chart_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Chart events under the declared schema with valuenum read as a number."""
    return _chart_ingest(SourceTables(spark, root).chartevents)


def note_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Notes with one-line text (NEWLINE tokens) and typed chart time."""
    return _note_ingest(SourceTables(spark, root).noteevents)


# ----- first-day features ---------------------------------------------------

def urine_first_day(spark, root):
    """Day-1 urine output per ICU stay."""
    return _graph(spark, root).urine_first_day


def vent_events(spark, root):
    """Ventilation, extubation and self-extubation flags per stay and chart time."""
    return _graph(spark, root).vent_events


def vent_episodes(spark, root):
    """Numbered mechanical ventilation episodes per ICU stay."""
    return _graph(spark, root).vent_episodes


def vent_first_day(spark, root):
    """Whether each ICU stay was ventilated on its first day."""
    return _graph(spark, root).vent_first_day


def vent_duration_first_day(spark, root):
    """Hours of mechanical ventilation inside the first day of each ICU stay."""
    g = _graph(spark, root)
    return ft.vent_duration_first_day(g.t.icustays, g.vent_episodes)


def vitals_first_day(spark, root):
    """Day-1 minimum and maximum of eight vital signs per ICU stay."""
    return _graph(spark, root).vitals_first_day


def rrt_first_day(spark, root):
    """Whether each ICU stay received dialysis on its first day."""
    return _graph(spark, root).rrt_first_day


def rrt_any_time(spark, root):
    """Whether each ICU stay ever received dialysis."""
    return _graph(spark, root).rrt_any_time


def dialysis_days(spark, root):
    """Days of each ICU stay with recorded dialysis, and by which kinds of evidence."""
    t = SourceTables(spark, root)
    return ft.dialysis_days(t.icustays, t.chart, t.inputevents_mv, t.procedureevents_mv, t.datetimeevents)


def labs_first_day(spark, root):
    """Minimum and maximum of 18 lab values around the first day, per ICU stay."""
    return _graph(spark, root).labs_first_day


def gcs_components(spark, root):
    """GCS parts and tube flag per stay and chart time on the first day."""
    return _graph(spark, root).gcs_components


def gcs_series(spark, root):
    """Total GCS per stay and chart time with a 6-hour carry-forward."""
    return _graph(spark, root).gcs_series


def gcs_first_day(spark, root):
    """Lowest first-day GCS per ICU stay with its parts."""
    return _graph(spark, root).gcs_first_day


def echo_reports(spark, root):
    """Typed header fields of echocardiogram reports."""
    return _graph(spark, root).echo_reports


def blood_gas_first_day(spark, root):
    """Blood-gas panel per stay and sample time around the first day."""
    return _graph(spark, root).blood_gas_first_day


def oxygen_series(spark, root):
    """Cleaned SpO2 and FiO2 series per stay and chart time."""
    return _graph(spark, root).oxygen_series


def specimen_probability(spark, root):
    """Latest SpO2/FiO2 and modelled arterial chance per first-day blood gas."""
    return _graph(spark, root).specimen_probability.select(
        "icustay_id", "charttime", "specimen", "po2", "spo2", "fio2_chartevents",
        "specimen_prob")


def arterial_blood_gas(spark, root):
    """Arterial first-day blood gases with A-a gradient and PaO2/FiO2."""
    return _graph(spark, root).arterial_blood_gas


def stay_demographics(spark, root):
    """Age, age group and pre-ICU hospital time per ICU stay."""
    return _graph(spark, root).stay_demographics


def elective_surgery(spark, root):
    """Elective surgical admission flag per ICU stay."""
    return _graph(spark, root).elective_surgery


def icu_death_flag(spark, root):
    """Death during the ICU stay, with the admission outcome."""
    return _graph(spark, root).icu_death_flag


def admission_class(spark, root):
    """Scheduled surgical, unscheduled surgical or medical per admission."""
    return _graph(spark, root).admission_class


def comorbidities(spark, root):
    """AIDS, blood cancer and metastasis flags per admission."""
    return _graph(spark, root).comorbidities


def cpap_window(spark, root):
    """Padded first-day mask-ventilation interval per ICU stay."""
    return _graph(spark, root).cpap_window


def pf_ratio_supported(spark, root):
    """Lowest first-day PaO2/FiO2 on a ventilator or mask per ICU stay."""
    return _graph(spark, root).pf_ratio_supported


def pf_ratio_by_vent(spark, root):
    """Lowest first-day PaO2/FiO2 on and off the ventilator per ICU stay."""
    return _graph(spark, root).pf_ratio_by_vent


def stay_weight(spark, root):
    """Body weight in kg per ICU stay, charted or from echo reports."""
    return _graph(spark, root).stay_weight


def vasopressor_rates(spark, root):
    """Highest first-day rate of four vasopressors per ICU stay."""
    return _graph(spark, root).vasopressor_rates


# ----- scores ---------------------------------------------------------------

def oasis_scores(spark, root):
    """OASIS components, total and probability of death per ICU stay."""
    return _scores(spark, root, ONE_SCORE).oasis_scores


def sapsii_scores(spark, root):
    """SAPS II components, total and probability of death per ICU stay."""
    return _scores(spark, root, ONE_SCORE).sapsii_scores


def sofa_scores(spark, root):
    """SOFA organ scores and total per ICU stay."""
    return _scores(spark, root, ONE_SCORE).sofa_scores


def daily_sofa(spark, root):
    """SOFA per ICU stay and day of the stay."""
    return _graph(spark, root).daily_sofa


# ----- cohort ---------------------------------------------------------------

def patient_groups(spark, root):
    """Train (0), test (1) or holdout (2) per patient, by a fixed seeded rule."""
    return _graph(spark, root).patient_groups


def first_icu_stay(spark, root):
    """First ICU stay of each admission, when it began within a day."""
    return _graph(spark, root).first_icu_stay


def admission_scores(spark, root):
    """Admissions with their first stay's three scores, gender, age and length of stay."""
    return _scores(spark, root).admission_scores


def structured_features(spark, root):
    """Structured model inputs and death label per admission of a grouped patient."""
    return _scores(spark, root).structured_features


def feature_preview(spark, root):
    """The first twenty rows of the structured model inputs, by patient and admission."""
    return structured_features(spark, root).orderBy("subject_id", "hadm_id").limit(20)


# ----- text and topics ------------------------------------------------------

def eligible_notes(spark, root):
    """Notes that may feed the topic model."""
    return _graph(spark, root).eligible_notes


def clean_notes(spark, root):
    """Letters-only, lower-case, stop-word-free note text."""
    return _graph(spark, root).clean_notes


def admission_documents(spark, root):
    """One document per patient and admission, notes in time order."""
    return _graph(spark, root).admission_documents


def note_tokens(spark, root):
    """Token list of each admission document."""
    return _graph(spark, root).note_tokens


def corpus_terms(spark, root):
    """Distinct training words with document and total counts."""
    return _graph(spark, root).corpus_terms


def note_vocabulary(spark, root):
    """Fitted vocabulary with vector indices."""
    return _graph(spark, root).note_vocabulary


def term_counts(spark, root):
    """Term counts per document and vocabulary term."""
    return _graph(spark, root).term_counts


def idf_weights(spark, root):
    """Inverse document frequency per vocabulary term."""
    return _graph(spark, root).idf_weights


def tfidf_vectors(spark, root):
    """TF-IDF weight per document and vocabulary term."""
    return _scores(spark, root, TEXTS).tfidf_vectors


def topic_model(spark, root):
    """Term distribution of each of the 50 fitted topics."""
    return _scores(spark, root, DOCUMENTS).topic_model


def topic_mixture(spark, root):
    """Topic proportions of every admission document."""
    return _scores(spark, root, DOCUMENTS).topic_mixture


def dominant_topic_counts(spark, root):
    """Training documents per dominant topic."""
    return _scores(spark, root, DOCUMENTS).dominant_topic_counts


def topic_top_terms(spark, root):
    """The ten heaviest words of each topic."""
    return _scores(spark, root, DOCUMENTS).topic_top_terms


# ----- models ---------------------------------------------------------------

def model_table(spark, root):
    """Labelled examples for the mortality models."""
    return _scores(spark, root).model_table


def logistic_risk(spark, root):
    """Predicted death probability per test and holdout admission, three models."""
    return _scores(spark, root).logistic_risk


def svm_margins(spark, root):
    """SVM class and margin per validation admission, three feature sets."""
    return _scores(spark, root).svm_margins


def holdout_predictions(spark, root):
    """Death probabilities of holdout admissions from the all-features model."""
    risk = _scores(spark, root).logistic_risk
    return risk.where((F.col("feature_set") == "all") & (F.col("test") == 2)).select(
        F.col("subject_id").cast("bigint"), "probability")


# ----- score reports --------------------------------------------------------

def score_auc(spark, root):
    """Exact ROC AUC of OASIS, SAPS II and SOFA against in-hospital death."""
    from acuity.plans.scores import score_auc as auc

    g = _scores(spark, root)
    return auc(g.oasis_scores, g.sapsii_scores, g.sofa_scores, g.t.admissions)


def careunit_score_summary(spark, root):
    """Mean severity and observed death rate per first care unit."""
    from acuity.plans.scores import careunit_score_summary as summary

    g = _scores(spark, root)
    return summary(g.t.icustays, g.oasis_scores, g.sapsii_scores, g.sofa_scores)


def oasis_calibration(spark, root):
    """Predicted against observed death in ten OASIS probability bands."""
    from acuity.plans.scores import oasis_calibration as calibration

    return calibration(_scores(spark, root, ONE_SCORE).oasis_scores)


def score_auc_by_careunit(spark, root):
    """Exact ROC AUC of the three scores within each first care unit."""
    from acuity.plans.scores import score_auc_by_careunit as auc

    g = _scores(spark, root)
    return auc(g.t.icustays, g.oasis_scores, g.sapsii_scores, g.sofa_scores, g.t.admissions)


def topic_mortality(spark, root):
    """In-hospital death rate of each note topic, with its top words."""
    from acuity.plans.topics import topic_mortality as mortality

    g = _scores(spark, root)
    return mortality(g.model_table, g.topic_top_terms)


# ----- checks ---------------------------------------------------------------


# ----- batch jobs -----------------------------------------------------------

def output_root(spark: SparkSession, job: str, root: str) -> str:
    """Where a job saves its outputs: below the folder that driver and executors share, under a key
    of the job's library version and the source files.  A rerun on the same files resumes and never
    doubles rows; changed files or a new version start afresh."""
    return f"{shared_folder(spark)}/acuity/{job}/{__version__}-{source_key(spark, root)}"


def severity_run(spark, root):
    """Save the fourteen first-day feature and score tables; one row per table with its count."""
    from acuity.plans import jobs

    return jobs.severity_run(spark, root, output_root(spark, "severity_run", root))


def csv_export_run(spark, root):
    """Write the fourteen severity tables as CSV files; one row per table and column."""
    from acuity.plans import jobs

    saved = output_root(spark, "severity_run", root)
    jobs.severity_run(spark, root, saved)
    return jobs.csv_export_run(spark, saved, output_root(spark, "csv_export_run", root))


def sorted_export_run(spark, root):
    """Write each severity table as one CSV file in order; every record with its place in the file."""
    from acuity.plans import jobs

    saved = output_root(spark, "severity_run", root)
    jobs.severity_run(spark, root, saved)
    return jobs.sorted_export_run(spark, saved, output_root(spark, "sorted_export_run", root))


def sql_catalog_run(spark, root):
    """Publish source and severity tables by name for SQL; one row per table with its size."""
    from acuity.plans import jobs

    saved = output_root(spark, "severity_run", root)
    jobs.severity_run(spark, root, saved)
    return jobs.sql_catalog_run(spark, root, saved, output_root(spark, "sql_catalog_run", root))


def topic_model_run(spark, root):
    """Fit and save vocabulary, IDF and topic model on training text; top terms per topic."""
    from acuity.plans import jobs

    return jobs.topic_model_run(spark, root, output_root(spark, "topic_model_run", root))


def logistic_mortality_run(spark, root):
    """Fit three logistic models, export holdout predictions; AUC on test and holdout."""
    from acuity.plans import jobs

    topics_out = output_root(spark, "topic_model_run", root)
    jobs.topic_model_run(spark, root, topics_out)
    return jobs.logistic_mortality_run(spark, root, output_root(spark, "logistic_run", root), topics_out,
                                       output_root(spark, "severity_run", root))


def svm_mortality_run(spark, root):
    """Sweep SVM iteration counts 50..100 on three feature sets; AUC of each and the best."""
    from acuity.plans import jobs

    topics_out = output_root(spark, "topic_model_run", root)
    jobs.topic_model_run(spark, root, topics_out)
    return jobs.svm_mortality_run(spark, root, output_root(spark, "svm_run", root), topics_out,
                                  output_root(spark, "severity_run", root))


def note_scoring_run(spark, root):
    """Score notes with the saved text and mortality models; no model is fitted for them."""
    from acuity.plans import jobs

    logistic_mortality_run(spark, root)  # saves the models, or finds them saved
    return jobs.note_scoring_run(spark, SourceTables(spark, root).noteevents,
                                 output_root(spark, "topic_model_run", root),
                                 output_root(spark, "logistic_run", root))
