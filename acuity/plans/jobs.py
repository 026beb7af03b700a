"""Batch jobs: run a whole stage from source tables to saved outputs.

Each job saves every output with ``write_table`` (complete or absent) and,
on restart, skips outputs already complete and reads them back instead, so
a rerun after a stop or on unchanged input yields the same tables and
counts, never doubled rows.  Saved tables also cut the plan: later tables
read the saved copies rather than recomputing their inputs.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LocalLDAModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from acuity.functions import codebook as cb
from acuity.plans import models as ml
from acuity.plans import text as tx
from acuity.plans import topics as tp
from acuity.plans.checks import SOURCE_TABLE_NAMES
from acuity.plans.graph import SAVED_TABLES, SEVERAL_SCORES, QueryGraph
from acuity.session import materialize
from acuity.sources.ingest import chart_ingest_table, note_ingest, note_ingest_table
from acuity.sources.sinks import export_predictions, is_complete, write_sorted_csv, write_table, write_table_csv
from acuity.sources.tables import SourceTables, read_csv_in_order, read_typed_csv, source_key


#: Source tables that are published for SQL.
CATALOG_SOURCES = (*SOURCE_TABLE_NAMES, "datetimeevents", "d_items")


def claim(spark: SparkSession, root: str, out: str) -> None:
    """Ties an output folder to one state of the source tables.

    Raises if ``out`` holds the tables of other source files, so a job never
    returns old results for new data.
    """
    key = source_key(spark, root)
    marker = f"{out}/source_key"
    if is_complete(spark, marker):
        if (saved := spark.read.text(marker).first()[0]) != key:
            raise ValueError(f"{out} holds results of other source files ({saved}, now {key}); "
                             "name a new output folder")
    else:
        write_table(spark.createDataFrame([(key,)], "value string"), marker, fmt="text")


def model_is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a saved model has both its parts; Spark ML writes the metadata before the data."""
    return is_complete(spark, f"{path}/metadata") and is_complete(spark, f"{path}/data")


def _save_or_load(spark: SparkSession, df_fn, path: str) -> DataFrame:
    if not is_complete(spark, path):
        write_table(df_fn(), path)
    return spark.read.parquet(path)


def _flat_notes(spark: SparkSession, tables: SourceTables, out: str) -> DataFrame:
    """The job's own table of flattened notes, written once."""
    path = f"{out}/notes_flat"
    return spark.read.parquet(path) if is_complete(spark, path) else note_ingest_table(spark, tables.noteevents, path)


def severity_run(spark: SparkSession, root: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Source tables → typed chart table → fourteen saved feature and score tables.

    Returns one row per saved table with its row count.  The typed chart
    table is written once (clustered by item code) and every chart-based
    feature reads it; each saved table replaces its plan in the graph, so
    the scores read saved features.
    """
    claim(spark, root, out)
    tables = SourceTables(spark, root, fmt)
    chart_path = f"{out}/chart_typed"
    if not is_complete(spark, chart_path):
        chart_ingest_table(spark, tables.chartevents, chart_path)
    tables.override("chart", spark.read.parquet(chart_path))
    tables.override("notes", _flat_notes(spark, tables, out))
    g = QueryGraph(tables, kept=SEVERAL_SCORES)
    counts = []
    for name in SAVED_TABLES:
        path = f"{out}/{name}"
        saved = _save_or_load(spark, lambda n=name: getattr(g, n), path)
        g.override(name, saved)
        counts.append((name, saved.count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def column_report(table: DataFrame, name: str) -> DataFrame:
    """One row per column of a table: its place, the table's rows, values that are not NULL, and the
    characters of a text column (NULL for other types).  One pass over the table."""
    fields = table.schema.fields
    counted = table.agg(F.count(F.lit(1)).alias("rows"), *[
        F.struct(F.lit(f.name.lower()).alias("column_name"), F.lit(i).alias("position"),
                 F.count(F.col(f.name)).alias("filled"),
                 (F.coalesce(F.sum(F.length(f.name)), F.lit(0)) if f.dataType == StringType()
                  else F.lit(None)).cast("bigint").alias("chars")).alias(f"_{i}")
        for i, f in enumerate(fields, 1)])
    return (counted.select("rows", F.explode(F.array(*[f"_{i}" for i in range(1, len(fields) + 1)])).alias("c"))
            .select(F.lit(name).alias("table_name"), "c.column_name", "c.position", "rows", "c.filled", "c.chars"))


def csv_load_run(spark: SparkSession, root: str, out: str) -> DataFrame:
    """CSV extract → one typed Parquet table per source, and what arrived in every column.

    ``out`` then serves as the ``root`` of every other job.  Tables that an
    earlier run completed from the same files are kept.
    """
    claim(spark, root, out)
    source = SourceTables(spark, root, "csv")
    reports = [column_report(_save_or_load(spark, lambda n=name: source.table(n), f"{out}/{name}.parquet"), name)
               for name in SOURCE_TABLE_NAMES]
    return reduce(DataFrame.unionByName, reports).select("table_name", "column_name", "rows", "filled", "chars")


def csv_export_run(spark: SparkSession, severity_out: str, out: str) -> DataFrame:
    """Saved severity tables → CSV files with a header, and what reads back from every column.

    A rerun writes the files anew, so they always hold the tables' present rows.
    """
    reports = []
    for name in SAVED_TABLES:
        table = spark.read.parquet(f"{severity_out}/{name}")
        write_table_csv(table, f"{out}/{name}")
        reports.append(column_report(read_typed_csv(spark, f"{out}/{name}", table.schema, "null"), name))
    return reduce(DataFrame.unionByName, reports).select("table_name", "column_name", "position", "rows", "filled")


#: Order of the exported severity tables; the others are ordered by stay.
EXPORT_ORDER = {name: ("subject_id", "hadm_id", "icustay_id") for name in (
    "urine_first_day", "vent_first_day", "vitals_first_day", "labs_first_day")} | {
    "blood_gas_first_day": ("subject_id", "hadm_id", "icustay_id", "charttime"), "echo_reports": ("row_id", ),
    "vent_episodes": ("icustay_id", "ventnum"), "arterial_blood_gas": ("icustay_id", "charttime")}


def sorted_export_run(spark: SparkSession, severity_out: str, out: str) -> DataFrame:
    """Saved severity tables → one CSV file each with its rows in order.

    Returns every record as it stands in the files: its table, line, ids and time.
    """
    found = []
    for name in SAVED_TABLES:
        table = spark.read.parquet(f"{severity_out}/{name}")
        write_sorted_csv(table, f"{out}/{name}", EXPORT_ORDER.get(name, ("icustay_id", )), single_file=True)
        rows = read_csv_in_order(spark, f"{out}/{name}", table.schema, "null")
        time = next((c for c in ("charttime", "starttime") if c in table.columns), None)
        found.append(rows.select(
            F.lit(name).alias("table_name"), F.col("line").cast("bigint"),
            *[(F.col(c) if c in table.columns else F.lit(None)).cast("bigint").alias(c)
              for c in ("subject_id", "hadm_id", "icustay_id")],
            (F.col(time) if time else F.lit(None)).cast("timestamp").alias("time")))
    return reduce(DataFrame.unionByName, found)


def publish(table: DataFrame, name: str, path: str, buckets: int) -> None:
    """Saves a table under a name for SQL, replacing one of that name.

    Rows with a stay id are dealt to ``buckets`` by it, one file each, so that a join of two such tables
    on the stay reads matching buckets and shuffles nothing.
    """
    writer = table.write
    if "icustay_id" in table.columns:
        writer = (table.repartition(buckets, "icustay_id").write.bucketBy(buckets, "icustay_id").sortBy("icustay_id"))
    writer.mode("overwrite").option("path", path).saveAsTable(name)


def sql_catalog_run(spark: SparkSession, root: str, severity_out: str, out: str, database: str = "default",
                    buckets: int = 16) -> DataFrame:
    """Publishes source and severity tables in ``database``, each under its own name, for SQL.

    A source table is published where it lies and is not copied.  Returns each table's size as SQL over
    the names answers it.  Publishing again replaces a table.
    """
    for name in CATALOG_SOURCES:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.catalog.createTable(f"{database}.{name}", f"{root}/{name}.parquet", "parquet")
    for name in SAVED_TABLES:
        publish(spark.read.parquet(f"{severity_out}/{name}"), f"{database}.{name}", f"{out}/{name}", buckets)
    texts = []
    for name in (*CATALOG_SOURCES, *SAVED_TABLES):
        columns = [c.lower() for c in spark.table(f"{database}.{name}").columns]
        patients = "COUNT(DISTINCT SUBJECT_ID)" if "subject_id" in columns else "CAST(NULL AS BIGINT)"
        kind = "source" if name in CATALOG_SOURCES else "severity"
        texts.append(f"SELECT '{name}' AS table_name, '{kind}' AS kind, {len(columns)} AS columns, "
                     f"COUNT(*) AS rows, {patients} AS patients FROM {database}.{name.upper()}")
    return spark.sql(" UNION ALL ".join(texts))


def _text_graph(spark: SparkSession, root: str, severity_out: str | None, fmt: str = "parquet",
                stopwords=tx.DEFAULT_STOPWORDS) -> QueryGraph:
    g = QueryGraph(SourceTables(spark, root, fmt), stopwords=stopwords, kept=SEVERAL_SCORES)
    if severity_out:
        for name in ("oasis_scores", "sapsii_scores", "sofa_scores"):
            if is_complete(spark, f"{severity_out}/{name}"):
                g.override(name, spark.read.parquet(f"{severity_out}/{name}"))
    return g


def topic_model_run(spark: SparkSession, root: str, out: str, fmt: str = "parquet",
                    stopwords=tx.DEFAULT_STOPWORDS) -> DataFrame:
    """Split patients, fit vocabulary, IDF and the topic model on training text; save them.

    Saves ``vocabulary``, ``idf``, ``lda`` (the fitted model), ``text_pipeline`` (from cleaned
    text to topic shares, to load as one object), the flattened and the cleaned notes,
    ``topic_mixture``, ``dominant_topic_counts`` and ``topic_top_terms``
    under ``out`` and returns the top-terms report.
    """
    claim(spark, root, out)
    g = _text_graph(spark, root, None, fmt, stopwords)
    g.t.override("notes", _flat_notes(spark, g.t, out))
    # terms, documents and tokens all start from the cleaned notes
    g.override("clean_notes", _save_or_load(spark, lambda: g.clean_notes, f"{out}/clean_notes"))
    vocab = _save_or_load(spark, lambda: g.note_vocabulary, f"{out}/vocabulary")
    g.override("note_vocabulary", vocab)
    idf = _save_or_load(spark, lambda: g.idf_weights, f"{out}/idf")
    g.override("idf_weights", idf)
    lda_path = f"{out}/lda"
    if g.vocabulary_size > 0:
        if model_is_complete(spark, lda_path):
            g.override("topic_lda", LocalLDAModel.load(lda_path))
        else:
            g.topic_lda.write().overwrite().save(lda_path)
        # the mark comes last, so a stop while the parts are saved is noticed
        if not is_complete(spark, f"{out}/text_pipeline_saved"):
            tp.text_pipeline(idf, g.topic_lda, g.token_stopwords).write().overwrite().save(f"{out}/text_pipeline")
            write_table(spark.createDataFrame([("text_pipeline", )], "value string"), f"{out}/text_pipeline_saved", fmt="text")
    mix = _save_or_load(spark, lambda: g.topic_mixture, f"{out}/topic_mixture")
    g.override("topic_mixture", mix)
    _save_or_load(spark, lambda: g.dominant_topic_counts, f"{out}/dominant_topic_counts")
    top = _save_or_load(spark, lambda: g.topic_top_terms, f"{out}/topic_top_terms")
    return top.select("topic", "term_rank", "term", "weight")


def _model_table(spark: SparkSession, root: str, topics_out: str,
                 severity_out: str | None, fmt: str = "parquet") -> DataFrame:
    g = _text_graph(spark, root, severity_out, fmt)
    if is_complete(spark, f"{topics_out}/topic_mixture"):
        g.override("topic_mixture", spark.read.parquet(f"{topics_out}/topic_mixture"))
    return g.model_table


def logistic_mortality_run(spark: SparkSession, root: str, out: str, topics_out: str,
                           severity_out: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Fit logistic models on three feature sets, report AUC, export holdout predictions.

    Topic shares come from the saved topic job (``topics_out``); scores from
    the saved severity job when ``severity_out`` is given.
    """
    claim(spark, root, out)
    table = _model_table(spark, root, topics_out, severity_out, fmt)
    models = {}
    for fs in ml.FEATURE_SETS:
        path = f"{out}/models/{fs}"
        if model_is_complete(spark, path):
            models[fs] = LogisticRegressionModel.load(path)
        else:
            models[fs] = ml.fit_logistic(ml.assemble(table.where(F.col("test") == 0), fs))
            models[fs].write().overwrite().save(path)
    risk = ml.logistic_risk(table, models)
    pred_path = f"{out}/holdout_predictions"
    if not is_complete(spark, pred_path):
        export_predictions(risk.where((F.col("feature_set") == "all")
                                      & (F.col("test") == cb.GROUP_HOLDOUT)), pred_path)
    return _save_or_load(spark, lambda: ml.compare_logistic(table, risk), f"{out}/auc")


def svm_mortality_run(spark: SparkSession, root: str, out: str, topics_out: str,
                      severity_out: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Sweep SVM iteration counts 50..100 on three feature sets; AUC of each and the best."""
    claim(spark, root, out)
    table = _model_table(spark, root, topics_out, severity_out, fmt)
    return _save_or_load(spark, lambda: ml.svm_sweep(table), f"{out}/svm_sweep")


def note_scoring_run(spark: SparkSession, notes: DataFrame, topics_out: str,
                     logistic_out: str, stopwords=tx.DEFAULT_STOPWORDS) -> DataFrame:
    """Topic shares and probability of death for any notes, from saved models; nothing is fitted.

    ``notes`` has the columns of the source table.  One row per patient and
    admission with an eligible note, whether or not the patient was in the fit;
    notes without an admission id form a document of their own.  A document
    without a known word has all-zero shares.
    """
    clean = tx.clean_notes(tx.eligible_notes(note_ingest(notes)), stopwords)
    everyone = clean.select("subject_id").distinct().withColumn("test", F.lit(None).cast("int"))
    documents = tx.admission_documents(clean, everyone)
    vocabulary, keys = spark.read.parquet(f"{topics_out}/vocabulary"), ["subject_id", "hadm_id"]
    if vocabulary.isEmpty():
        tokens = materialize(tp.zero_mixture(tx.note_tokens(documents), keep=["tokens"]))
    else:
        tokens = materialize(PipelineModel.load(f"{topics_out}/text_pipeline").transform(documents).select(
            *keys, "tokens", vector_to_array("topicDistribution").alias("topics")))
    known = (tokens.select(*keys, F.explode("tokens").alias("term"))
             .join(F.broadcast(vocabulary.select("term")), "term")
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("known")))
    model = LogisticRegressionModel.load(f"{logistic_out}/models/notes")
    scored = ml.predict_risk(model, tokens.withColumn("features", array_to_vector("topics"))).alias("s")
    same = (F.col("s.subject_id").eqNullSafe(F.col("k.subject_id")) & F.col("s.hadm_id").eqNullSafe(F.col("k.hadm_id")))
    n_known = F.coalesce("k.known", F.lit(0)).cast("bigint")
    return scored.join(known.alias("k"), same, "left").select(
        "s.subject_id", "s.hadm_id", n_known.alias("known_tokens"),
        (F.size("s.tokens") - n_known).cast("bigint").alias("unknown_tokens"), "s.topics", "s.probability")


def describe(report: DataFrame) -> str:
    """A job report as JSON lines, for logs."""
    return "\n".join(json.dumps(r.asDict(), default=str) for r in report.collect())
