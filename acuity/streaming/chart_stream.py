"""Streaming ingest and first-day features over chart and output events.

Events arrive as files in storage order (late rows included).  Every job
keeps its progress in a checkpoint folder, so a restart resumes at the first
unfinished batch:

* ``stream_chart_ingest`` appends typed rows through the Parquet file sink,
  whose commit log makes each batch land exactly once.
* ``stream_vitals_first_day`` and ``stream_urine_first_day`` keep per-stay
  aggregates in Spark's state store (no watermark, so rows days late still
  count) and write each batch's changed stays to ``updates/batch=<id>``,
  overwriting on replay; the current table is the latest update per stay.
* ``stream_vent_episodes`` keeps ventilation rows in parts by a hash of the
  stay.  A batch reads only the parts of the stays it brings rows for and
  recomputes their episodes, so a late row can split or merge episodes; the
  current table takes each stay's latest recompute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from acuity.functions import codebook as cb
from acuity.plans import features as ft
from acuity.sources import schemas
from acuity.sources.ingest import chart_ingest

IDS = ft.IDS
#: Bytes of waiting files that one batch takes.  A batch costs a fixed time for its state and its commit, and
#: episodes read earlier rows again, so a backlog of many files is worked off in few batches.
BATCH_SIZE = 1_000_000_000


def _read(spark: SparkSession, table: str, source_dir: str, batch_size: int) -> DataFrame:
    return (spark.readStream.schema(schemas.schema(table))
            .option("maxBytesPerTrigger", batch_size)
            .option("recursiveFileLookup", "true")
            .parquet(source_dir))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_chart_ingest(spark: SparkSession, source_dir: str, table_dir: str,
                        checkpoint_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Append typed chart rows to ``table_dir`` exactly once; return the table."""
    typed = chart_ingest(_read(spark, "chartevents", source_dir, batch_size))
    q = (typed.writeStream.format("parquet").option("path", table_dir)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(table_dir)


def _upsert_log(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .parquet(f"{out_dir}/updates/batch={batch_id}"))
    return write


def current_rows(spark: SparkSession, out_dir: str, key: str, columns: list[str]) -> DataFrame:
    """The latest written row per key of an update log."""
    log = spark.read.option("basePath", f"{out_dir}/updates").parquet(f"{out_dir}/updates")
    latest = log.groupBy(key).agg(F.max_by(F.struct(*columns), F.col("batch")).alias("r"))
    return latest.select("r.*")


def _aggregate_stream(spark, agg: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    q = (agg.writeStream.outputMode("update").foreachBatch(_upsert_log(out_dir))
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    _run(q)


def stream_vitals_first_day(spark: SparkSession, icustays: DataFrame, source_dir: str,
                            out_dir: str, checkpoint_dir: str, batch_size: int = BATCH_SIZE
                            ) -> DataFrame:
    """Keep day-1 vital-sign extremes current as chart rows stream in."""
    chart = chart_ingest(_read(spark, "chartevents", source_dir, batch_size))
    v = ft.vital_values(icustays, chart)
    aggs = []
    for n in cb.VITAL_NAMES:
        pick = F.when(F.col("concept") == n, F.col("value"))
        aggs += [F.min(pick).alias(f"{n}_min"), F.max(pick).alias(f"{n}_max")]
    _aggregate_stream(spark, v.groupBy(*IDS).agg(*aggs), out_dir, checkpoint_dir)
    cols = IDS + [f"{n}_{e}" for n in cb.VITAL_NAMES for e in ("min", "max")]
    return current_rows(spark, out_dir, "icustay_id", cols)


def stream_urine_first_day(spark: SparkSession, icustays: DataFrame, source_dir: str,
                           out_dir: str, checkpoint_dir: str, batch_size: int = BATCH_SIZE
                           ) -> DataFrame:
    """Keep day-1 urine totals current as output rows stream in."""
    out = _read(spark, "outputevents", source_dir, batch_size)
    agg = ft.urine_first_day(icustays, out)
    _aggregate_stream(spark, agg, out_dir, checkpoint_dir)
    return current_rows(spark, out_dir, "icustay_id", IDS + ["urineoutput"])


def stream_vent_episodes(spark: SparkSession, source_dir: str, out_dir: str,
                         checkpoint_dir: str, batch_size: int = BATCH_SIZE, parts: int = 256) -> DataFrame:
    """Keep ventilation episodes current; a stay's episodes are recomputed when it gets rows.

    A batch that brings rows of ``n`` stays reads about ``n / parts`` of the
    earlier rows, so raise ``parts`` with the number of beds; an ``out_dir`` keeps the
    number it began with.
    """
    chart = chart_ingest(_read(spark, "chartevents", source_dir, batch_size))
    codes = cb.VENT_EVENT_CODES
    rows = chart.where(F.col("itemid").isin(*codes) & F.col("icustay_id").isNotNull()).select(
        "icustay_id", "itemid", "charttime", "value", F.pmod(F.hash("icustay_id"), F.lit(parts)).alias("part"))
    stored = StructType([*rows.schema.fields, StructField("batch", LongType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        bs = batch.sparkSession
        arrived = f"{out_dir}/rows/batch={batch_id}"
        batch.repartition("part").write.mode("overwrite").partitionBy("part").parquet(arrived)
        history = bs.read.schema(stored).option("basePath", f"{out_dir}/rows").parquet(f"{out_dir}/rows")
        new = history.where(F.col("batch") == batch_id)
        touched = new.select("icustay_id").distinct()
        # literal part numbers, at most ``parts`` of them, keep other folders from being read
        numbers = [r["part"] for r in new.select("part").distinct().collect()]
        affected = (history.where((F.col("batch") <= batch_id) & F.col("part").isin(numbers))
                    .join(touched, "icustay_id", "left_semi"))
        episodes = ft.vent_episodes(ft.vent_events(affected))
        full = touched.join(episodes, "icustay_id", "left")
        (full.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .parquet(f"{out_dir}/episodes/batch={batch_id}"))

    q = (rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    _run(q)
    return current_episodes(spark, out_dir)


def current_episodes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each stay's episodes from the latest batch that recomputed them."""
    log = spark.read.option("basePath", f"{out_dir}/episodes").parquet(f"{out_dir}/episodes")
    latest = log.groupBy("icustay_id").agg(F.max("batch").alias("batch"))
    return (log.join(latest, ["icustay_id", "batch"]).where(F.col("ventnum").isNotNull())
            .select("icustay_id", F.col("ventnum").cast("int"), "starttime", "endtime"))
