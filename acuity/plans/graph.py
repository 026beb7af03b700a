"""The query graph: every feature table, score, text product and model of one extract.

``QueryGraph`` builds each named product once per instance, lazily, from a
``SourceTables``; a table used by several consumers is the same DataFrame
object, so a job can persist or save it once and reuse it.  ``override``
lets a job replace any product by a saved copy, which cuts the plan there
(see ``jobs``).  Text settings (stop words, vocabulary limits) are
instance parameters.  The products named in ``kept`` are computed once and
kept, instead of once for each use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pyspark.sql import functions as F

from acuity.functions import codebook as cb
from acuity.plans import cohort as co
from acuity.plans import daily
from acuity.plans import features as ft
from acuity.plans import models as ml
from acuity.plans import scores as sc
from acuity.plans import text as tx
from acuity.plans import topics as tp
from acuity.session import materialize
from acuity.sources.tables import SourceTables


#: Read by several features of any one score.
ONE_SCORE = frozenset(("chart_moments", ))
#: Read by several steps of any text product.
TEXTS = frozenset(("clean_notes", ))
#: Read by every step of a topic model, which needs whole documents anyway.
DOCUMENTS = frozenset(("note_tokens", ))
#: Read by several scores, or by several features of one.
SEVERAL_SCORES = ONE_SCORE | DOCUMENTS | {"vitals_first_day", "labs_first_day", "gcs_first_day", "urine_first_day",
                                          "vent_episodes", "arterial_blood_gas"}


class QueryGraph:
    def __init__(self, tables: SourceTables, stopwords=tx.DEFAULT_STOPWORDS,
                 token_stopwords=tx.DEFAULT_TOKEN_STOPWORDS, min_df: int = cb.MIN_DOC_FREQ,
                 vocab_size: int = cb.VOCAB_SIZE, kept: frozenset[str] = frozenset()):
        self.t = tables
        self.stopwords = stopwords
        self.token_stopwords = token_stopwords
        self.min_df = min_df
        self.vocab_size = vocab_size
        self.kept = kept
        self._built: dict[str, object] = {}

    def override(self, name: str, df: DataFrame) -> None:
        self._built[name] = df

    def __getattr__(self, name: str):
        if name.startswith("_") or name not in _BUILDERS:
            raise AttributeError(name)
        if name not in self._built:
            built = _BUILDERS[name](self)
            self._built[name] = materialize(built) if name in self.kept else built
        return self._built[name]


_BUILDERS = {
    "urine_first_day": lambda g: ft.urine_first_day(g.t.icustays, g.t.outputevents),
    "vent_events": lambda g: ft.vent_events(g.t.chart),
    "vent_episodes": lambda g: ft.vent_episodes(g.vent_events),
    "chart_moments": lambda g: ft.chart_moments(g.t.icustays, g.t.chart),
    # without a kept table, a feature reads from the chart only what it needs itself
    "early_chart": lambda g: g.chart_moments if "chart_moments" in g.kept else g.t.chart,
    "vent_first_day": lambda g: ft.vent_first_day(g.t.icustays, g.early_chart),
    "vitals_first_day": lambda g: ft.vitals_first_day(g.t.icustays, g.early_chart),
    "rrt_first_day": lambda g: ft.rrt_first_day(g.t.icustays, g.t.chart, g.t.inputevents_mv,
                                                g.t.procedureevents_mv),
    "rrt_any_time": lambda g: ft.rrt_any_time(g.t.icustays, g.t.chart, g.t.inputevents_mv,
                                              g.t.procedureevents_mv),
    "labs_first_day": lambda g: ft.labs_first_day(g.t.icustays, g.t.labevents),
    "gcs_components": lambda g: ft.gcs_components(g.t.icustays, g.early_chart),
    "gcs_series": lambda g: ft.gcs_series(g.gcs_components),
    "gcs_first_day": lambda g: ft.gcs_first_day(g.t.icustays, g.gcs_series),
    "echo_reports": lambda g: ft.echo_reports(g.t.notes),
    "blood_gas_first_day": lambda g: ft.blood_gas_first_day(g.t.icustays, g.t.labevents),
    "oxygen_series": lambda g: ft.oxygen_series(g.t.chart),
    "specimen_probability": lambda g: ft.specimen_probability(g.blood_gas_first_day,
                                                              g.oxygen_series),
    "arterial_blood_gas": lambda g: ft.arterial_blood_gas(g.specimen_probability),
    "stay_demographics": lambda g: ft.stay_demographics(g.t.icustays, g.t.admissions,
                                                        g.t.patients),
    "elective_surgery": lambda g: ft.elective_surgery(g.t.icustays, g.t.admissions,
                                                      g.t.services),
    "icu_death_flag": lambda g: ft.icu_death_flag(g.t.icustays, g.t.admissions),
    "admission_class": lambda g: ft.admission_class(g.t.admissions, g.t.services),
    "comorbidities": lambda g: ft.comorbidities(g.t.diagnoses_icd),
    "cpap_window": lambda g: ft.cpap_window(g.t.icustays, g.early_chart),
    "pf_ratio_supported": lambda g: ft.pf_ratio_supported(g.arterial_blood_gas, g.vent_episodes,
                                                          g.cpap_window),
    "pf_ratio_by_vent": lambda g: ft.pf_ratio_by_vent(g.arterial_blood_gas, g.vent_episodes),
    "stay_weight": lambda g: ft.stay_weight(g.t.icustays, g.early_chart, g.echo_reports),
    "vasopressor_rates": lambda g: ft.vasopressor_rates(g.t.icustays, g.t.inputevents_cv,
                                                        g.t.inputevents_mv, g.stay_weight),
    "oasis_scores": lambda g: sc.oasis(g.stay_demographics, g.icu_death_flag, g.gcs_first_day,
                                       g.vitals_first_day, g.urine_first_day, g.vent_first_day,
                                       g.elective_surgery),
    "sapsii_scores": lambda g: sc.sapsii(g.t.icustays, g.stay_demographics, g.vitals_first_day,
                                         g.pf_ratio_supported, g.urine_first_day,
                                         g.labs_first_day, g.gcs_first_day, g.comorbidities,
                                         g.admission_class),
    "sofa_scores": lambda g: sc.sofa(g.t.icustays, g.pf_ratio_by_vent, g.labs_first_day,
                                     g.vasopressor_rates, g.vitals_first_day, g.gcs_first_day,
                                     g.urine_first_day),
    "daily_sofa": lambda g: daily.daily_sofa(g.t.icustays, g.t.chart, g.t.labevents, g.t.outputevents,
                                             g.t.inputevents_cv, g.t.inputevents_mv, g.stay_weight,
                                             g.vent_episodes),
}


def _vocab_size(g: QueryGraph) -> int:
    return g.note_vocabulary.count()


def _topic_model(g: QueryGraph):
    if g.vocabulary_size == 0:
        return None
    return tp.fit_topics(g.document_vectors.where(F.col("test") == cb.GROUP_TRAIN))


_BUILDERS.update({
    "patient_groups": lambda g: co.patient_groups(g.t.patients, g.t.holdout_patients),
    "first_icu_stay": lambda g: co.first_icu_stay(g.t.admissions, g.t.icustays),
    "admission_scores": lambda g: co.admission_scores(g.t.admissions, g.t.patients,
                                                      g.first_icu_stay, g.oasis_scores,
                                                      g.sapsii_scores, g.sofa_scores),
    "structured_features": lambda g: co.structured_features(g.admission_scores,
                                                            g.patient_groups),
    "eligible_notes": lambda g: tx.eligible_notes(g.t.notes),
    "clean_notes": lambda g: tx.clean_notes(g.eligible_notes, g.stopwords),
    "admission_documents": lambda g: tx.admission_documents(g.clean_notes, g.patient_groups),
    "note_tokens": lambda g: tx.note_tokens(g.admission_documents, g.token_stopwords),
    "document_terms": lambda g: tx.document_terms(g.clean_notes, g.patient_groups,
                                                  g.token_stopwords),
    # documents whose tokens are kept are not put together again from their notes and terms
    "document_index": lambda g: (g.note_tokens.select(*tx.DOC_KEYS, "test") if "note_tokens" in g.kept
                                 else tx.document_index(g.clean_notes, g.patient_groups)),
    "corpus_terms": lambda g: (tx.token_totals(g.note_tokens) if "note_tokens" in g.kept
                               else tx.corpus_terms(g.document_terms)),
    "note_vocabulary": lambda g: materialize(tx.note_vocabulary(g.corpus_terms, g.min_df,
                                                                g.vocab_size)),
    "vocabulary_size": _vocab_size,
    "term_counts": lambda g: tx.term_counts(g.document_terms, g.note_vocabulary),
    "idf_weights": lambda g: tx.idf_weights(g.document_index, g.note_vocabulary),
    "tfidf_vectors": lambda g: tx.tfidf_vectors(g.term_counts, g.idf_weights),
    "document_vectors": lambda g: materialize(tp.document_vectors(g.note_tokens, g.idf_weights)),
    "topic_lda": _topic_model,
    "topic_model": lambda g: (tp.topic_terms(g.topic_lda) if g.topic_lda is not None
                              else tp.empty_topic_terms(g.t.spark)),
    "topic_mixture": lambda g: (tp.topic_mixture(g.topic_lda, g.document_vectors)
                                if g.topic_lda is not None
                                else tp.zero_mixture(g.document_index)),
    "dominant_topic_counts": lambda g: tp.dominant_topic_counts(g.topic_mixture),
    "topic_top_terms": lambda g: tp.topic_top_terms(g.topic_model, g.note_vocabulary),
    "model_table": lambda g: materialize(ml.model_table(g.topic_mixture,
                                                        g.structured_features)),
    "logistic_models": lambda g: ml.logistic_models(g.model_table),
    "logistic_risk": lambda g: ml.logistic_risk(g.model_table, g.logistic_models),
    "logistic_auc": lambda g: ml.compare_logistic(g.model_table, g.logistic_risk),
    "svm_margins": lambda g: ml.svm_margins(g.model_table),
    "svm_sweep": lambda g: ml.svm_sweep(g.model_table),
})

#: The fourteen tables the severity job saves, in the order it saves them.
SAVED_TABLES = (
    "urine_first_day", "vent_episodes", "vent_first_day", "vitals_first_day", "rrt_first_day",
    "rrt_any_time", "labs_first_day", "echo_reports", "gcs_first_day", "blood_gas_first_day",
    "arterial_blood_gas", "oasis_scores", "sapsii_scores", "sofa_scores",
)
