"""Vocabulary and document counts from kept documents.  Notes are made up."""

from datetime import datetime

from acuity.plans.graph import DOCUMENTS, TEXTS, QueryGraph


def test_kept_documents_give_the_vocabulary_without_counting_terms_by_document(spark):
    notes = [(1, 1, 10, "lungs clear lungs"), (2, 1, 10, "clear they heart"), (3, 1, None, "heart"),
             (4, 2, 20, ""), (5, 3, 30, "lungs rhythm"), (6, None, 40, "lungs"), (7, 4, 50, "clear  heart heart")]
    clean = spark.createDataFrame([(r, s, h, datetime(2130, 1, r), text) for r, s, h, text in notes],
                                  "row_id long, subject_id long, hadm_id long, storetime timestamp, clean string")
    groups = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 0)], "subject_id long, test int")
    found = {}
    for kept in (DOCUMENTS, TEXTS):
        graph = QueryGraph(None, min_df=1, kept=kept)
        graph.override("clean_notes", clean)
        graph.override("patient_groups", groups)
        found[kept] = (sorted(map(tuple, graph.note_vocabulary.collect())), sorted(map(tuple, graph.idf_weights.collect())))
        assert ("document_terms" in graph._built) == (kept == TEXTS)
    assert found[DOCUMENTS] == found[TEXTS]
    assert found[DOCUMENTS][0] == [(0, "heart", 3, 4), (1, "clear", 2, 3), (2, "lungs", 1, 2)]
