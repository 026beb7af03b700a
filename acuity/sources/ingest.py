"""Ingest steps: type the text columns of raw extracts once, for every job.

``chart_ingest`` turns the text ``valuenum`` of chart events into a double;
``note_ingest`` flattens note text onto one line (each line break becomes the
token ``NEWLINE``) and types the text chart time.  Both are plain projections,
so Spark fuses them into the scan stage; the ``*_table`` variants write the
typed result once, sorted within files by item code so that later code
filters skip whole row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.functions.expressions import flatten_text, parse_number
from acuity.sources.sinks import write_table

CHART_COLUMNS = ("row_id", "subject_id", "hadm_id", "icustay_id", "itemid", "charttime",
                 "value", "valuenum", "valueuom")


def chart_ingest(chartevents: DataFrame, keep_storetime: bool = False) -> DataFrame:
    """Chart events with ``valuenum`` read as a number; every row kept, repeats included.

    The number is the trimmed text when it is a plain decimal number, else
    NULL; ``value`` never fills a missing ``valuenum``.
    """
    cols = [F.col(c) if c != "valuenum" else parse_number("valuenum").alias("valuenum")
            for c in CHART_COLUMNS]
    if keep_storetime:
        cols.append(F.col("storetime"))
    return chartevents.select(*cols)


def note_ingest(noteevents: DataFrame) -> DataFrame:
    """Notes with ``text_flat`` (one line, ``NEWLINE`` tokens) and a typed ``charttime``."""
    chart_ts = F.when(F.col("charttime").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
                      F.try_to_timestamp(F.col("charttime"), F.lit("yyyy-MM-dd HH:mm:ss")))
    return noteevents.select(
        "row_id", "subject_id", "hadm_id", "chartdate", chart_ts.alias("charttime"),
        "storetime", "category", "iserror", flatten_text("text").alias("text_flat"))


def chart_ingest_table(spark: SparkSession, chartevents: DataFrame, path: str,
                       files_per_write: int | None = None) -> DataFrame:
    """Write the typed chart table once (whole or not at all) and return a reader of it.

    Rows are clustered by item code inside each file, so the code filters of
    the feature jobs prune row groups at the scan.
    """
    typed = chart_ingest(chartevents)
    if files_per_write:
        typed = typed.repartition(files_per_write, "icustay_id")
    typed = typed.sortWithinPartitions("itemid", "icustay_id", "charttime")
    write_table(typed, path)
    return spark.read.parquet(path)


def note_ingest_table(spark: SparkSession, noteevents: DataFrame, path: str) -> DataFrame:
    """Write the flattened notes once (whole or not at all) and return a reader of them."""
    write_table(note_ingest(noteevents), path)
    return spark.read.parquet(path)
