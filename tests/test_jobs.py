"""Batch jobs and models: whole text, changed sources, half-saved models, sweeps and new notes.

Notes, admissions and model rows are made up for the tests.
"""

import os
import random
import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from acuity import queries as q
from acuity.plans import jobs, models, text, topics
from acuity.session import shared_folder
from acuity.sources.tables import SourceTables, source_key
from tests.compare import data_dir


@pytest.fixture(scope="module")
def tokens(spark):
    rng, words = random.Random(2), [f"word{i}" for i in range(40)]
    rows = [(i, None if i % 5 == 0 else i, 0, rng.choices(words[i % 4 * 10:][:10], k=30)) for i in range(80)]
    return spark.createDataFrame([*rows, (99, None, 0, ["unknown"]), (98, 7, 0, [])],
                                 "subject_id bigint, hadm_id bigint, test int, tokens array<string>")


@pytest.fixture(scope="module")
def vocabulary(spark):
    return spark.createDataFrame([(i, f"word{i}", 20, 60, 1.5) for i in range(40)],
                                 "term_index int, term string, df bigint, tf bigint, idf double")


def test_documents_without_an_admission_keep_their_text(tokens, vocabulary):
    vectors = topics.document_vectors(tokens, vocabulary)
    model = topics.fit_topics(vectors, k=4, max_iter=3)
    shares = {r["subject_id"]: sum(r["topics"]) for r in topics.topic_mixture(model, vectors).collect()}
    assert len(shares) == 82 and shares.pop(99) == 0 and shares.pop(98) == 0
    assert all(abs(s - 1) < 1e-6 for s in shares.values())


def test_topic_fit_does_not_depend_on_row_order(tokens, vocabulary):
    def fitted(column, order):
        rows = tokens.repartition(3, column).sortWithinPartitions(order)
        model = topics.fit_topics(topics.document_vectors(rows, vocabulary), k=4, max_iter=3)
        return model.topicsMatrix().toArray()

    assert abs(fitted("subject_id", "subject_id") - fitted("hadm_id", F.desc("subject_id"))).max() < 1e-6


def test_topic_fit_uses_many_cores_and_bounds_what_its_partitions_return():
    assert topics.fit_partitions(0) == 1
    assert topics.fit_partitions(4_500) >= 40
    assert topics.fit_partitions(300_000) <= 48
    assert topics.fit_partitions(3_000_000) > 100


def test_svm_sweep_finds_a_planted_signal(spark):
    rng, rows = random.Random(3), []
    for i in range(400):
        share, sex = rng.random(), rng.randint(0, 1)
        shares = [share] + [(1 - share) / 49] * 49
        rows.append((i, i, i % 2, float(share > 0.5), sex, 10, 20, 3, 60.0, shares))
    table = spark.createDataFrame(rows, "subject_id long, hadm_id long, test int, label double, sex int, "
                                  "oasis_num int, sapsii_num int, sofa_num int, age double, topics array<double>")
    swept = models.svm_sweep(table, iterations=(10, 20)).collect()
    assert len(swept) == 6 and sum(r["is_best"] for r in swept) == 3
    assert all(r["auc_margin"] > 0.95 and r["n_valid"] == 200 for r in swept if r["feature_set"] == "notes")
    margins = models.svm_margins(table).where("feature_set = 'notes'")
    assert margins.where("(margin > 0) != (prediction = 1)").count() == 0 and margins.count() == 200


def test_changed_sources_give_changed_tables(spark, tmp_path):
    root = str(tmp_path / "extract")
    os.makedirs(root)
    for file in os.scandir(data_dir("sf0.001")):  # contents only: the originals may be read-only
        shutil.copyfile(file.path, f"{root}/{file.name}")
    first = {r["table_name"]: r["rows"] for r in q.severity_run(spark, root).collect()}
    old = source_key(spark, root)
    spark.read.parquet(f"{data_dir('sf0.001')}/icustays.parquet").limit(3).write.mode("overwrite") \
        .parquet(f"{root}/icustays.parquet")
    assert source_key(spark, root) != old
    second = {r["table_name"]: r["rows"] for r in q.severity_run(spark, root).collect()}
    assert second["sofa_scores"] == 3 < first["sofa_scores"]
    with pytest.raises(ValueError, match="other source files"):
        out = str(tmp_path / "out")
        jobs.claim(spark, data_dir("sf0.001"), out)
        jobs.claim(spark, root, out)


def test_new_notes_are_scored_with_saved_models(spark):
    root = data_dir("sf0.01")
    everyone = {(r["subject_id"], r["hadm_id"]): r for r in q.note_scoring_run(spark, root).collect()}
    assert any(r["known_tokens"] for r in everyone.values())
    for r in everyone.values():
        assert 0 <= r["probability"] <= 1 and len(r["topics"]) == 50
        assert abs(sum(r["topics"]) - (r["known_tokens"] > 0)) < 1e-6
    notes = SourceTables(spark, root).noteevents.where("subject_id % 7 = 0").withColumn(
        "subject_id", F.col("subject_id") + 1_000_000)  # patients who were in no fit
    saved = [q.output_root(spark, job, root) for job in ("topic_model_run", "logistic_run")]
    assert jobs.model_is_complete(spark, f"{saved[0]}/lda") and not jobs.model_is_complete(spark, saved[0])
    apart = jobs.note_scoring_run(spark, notes, *saved).collect()
    assert apart
    for r in apart:
        same = everyone[r["subject_id"] - 1_000_000, r["hadm_id"]]
        assert r["known_tokens"] == same["known_tokens"] and abs(r["probability"] - same["probability"]) < 1e-6


def test_stop_words_are_taken_as_they_stand(spark, tmp_path):
    path = tmp_path / "stop.txt"
    path.write_text("patient\nthe\nPlan\npatient\nqqq\n")
    words = text.load_stopwords(spark, str(path))
    assert words == sorted({"patient", "the", "Plan", "qqq", "ml", "dl", "mg", "kg", "pm"})
    notes = spark.createDataFrame([(1, "The patient, the plan NEWLINE 5 mg"), (2, "the end"), (3, None)],
                                  "row_id bigint, text_flat string")
    found = {r["word"]: (r["notes"], r["occurrences"]) for r in text.stop_word_report(notes, words).collect()}
    assert found["the"] == (2, 3) and found["patient"] == found["mg"] == (1, 1) and found["Plan"] == (0, 0)
    assert len(found) == len(words)


def test_saved_tables_need_a_shared_folder_on_a_cluster():
    def session(master, **settings):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda folder: None)
        return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(
            get=lambda name, default=None: settings.get(name.split(".")[-2], default)))

    assert shared_folder(session("local[2]", warehouse="file:/disk/")) == "file:/disk"
    assert shared_folder(session("yarn", warehouse="hdfs://store/tables")) == "hdfs://store/tables"
    assert shared_folder(session("yarn", warehouse="file:/disk", checkpoint="hdfs://store/cut")) == "hdfs://store/cut"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(session("yarn", warehouse="file:/disk"))
