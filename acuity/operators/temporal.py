"""Time-aware operators on long event tables.

Spark has no native as-of join or sessions with a stop event, and a plain
``Window.partitionBy(entity)`` puts every row of an entity in one task.  The
operators here cut each entity's timeline into fixed buckets and copy each row
once into the following bucket as context, so an ordered window over
``(entity, bucket)`` still sees every predecessor within one bucket length.
An entity holding a third of all rows is then spread over many tasks, and no
pair of rows is ever materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acuity.functions.expressions import epoch_seconds

_BUCKET = "_bucket"
_CONTEXT = "_is_context"


def _bucketed_with_context(df: DataFrame, time: str, bucket_seconds: int) -> DataFrame:
    """Each row in its own time bucket, plus a context copy in the next bucket."""
    bucket = F.floor(epoch_seconds(time) / F.lit(bucket_seconds))
    copies = F.array(F.struct(bucket.alias("b"), F.lit(False).alias("c")),
                     F.struct((bucket + 1).alias("b"), F.lit(True).alias("c")))
    return (df.withColumn("_copy", F.explode(copies))
            .withColumns({_BUCKET: F.col("_copy.b"), _CONTEXT: F.col("_copy.c")}).drop("_copy"))


def with_previous(df: DataFrame, keys: Sequence[str], time: str, horizon_seconds: int,
                  cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Attach the row just before each row of the same entity, if within the horizon.

    Rows must be unique per ``keys`` and ``time``.  ``prev_<time>`` and
    ``prev_<col>`` hold the predecessor when it is at most ``horizon_seconds``
    older; an older predecessor may or may not be attached, so callers test the
    gap themselves whenever it can exceed the horizon.  The result keeps the
    internal bucket column, which ``running_count`` reuses.
    """
    u = _bucketed_with_context(df, time, horizon_seconds)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(time)
    prev = F.lag(F.struct(F.col(time).alias("t"), *[F.col(c) for c in cols])).over(w)
    out = u.withColumn("_prev", prev).where(~F.col(_CONTEXT))
    return out.select(
        *[c for c in df.columns], _BUCKET,
        F.col("_prev.t").alias(prefix + time),
        *[F.col(f"_prev.{c}").alias(prefix + c) for c in cols],
    )


def running_count(df: DataFrame, keys: Sequence[str], time: str, flag: str,
                  out: str) -> DataFrame:
    """Number of rows with ``flag = 1`` up to and including each row, per entity.

    ``df`` must carry the bucket column of ``with_previous``.  The count is a
    prefix sum in two levels: totals per bucket, summed over earlier buckets of
    the entity (a window over one row per bucket), plus a running sum inside
    the bucket.
    """
    per_bucket = (df.groupBy(*keys, _BUCKET)
                  .agg(F.sum(F.col(flag)).alias("_n")))
    wb = (Window.partitionBy(*keys).orderBy(_BUCKET)
          .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_bucket.select(*keys, _BUCKET,
                                F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_before"))
    wr = (Window.partitionBy(*keys, _BUCKET).orderBy(time)
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = df.withColumn("_inner", F.sum(F.col(flag)).over(wr))
    joined = inner.join(offsets, [*keys, _BUCKET], "inner")
    return (joined.withColumn(out, (F.col("_before") + F.col("_inner")).cast("int"))
            .drop("_before", "_inner"))


def gap_sessions(df: DataFrame, keys: Sequence[str], time: str, gap_seconds: int,
                 may_start: Column | None = None, breaks_after: str | None = None,
                 out: str = "session") -> DataFrame:
    """Number each entity's rows into sessions split by long gaps or stop rows.

    A row starts a session when ``may_start`` holds for it and it is the
    entity's first row, or follows the previous row by more than
    ``gap_seconds``, or the previous row has ``breaks_after = 1``.  ``out`` is
    the number of starts up to and including the row, so rows before the first
    start are in session 0.  Rows must be unique per ``keys`` and ``time``.
    """
    cols = [breaks_after] if breaks_after else []
    prev = with_previous(df, keys, time, gap_seconds, cols)
    gap = epoch_seconds(time) - epoch_seconds("prev_" + time)
    starts = F.col("prev_" + time).isNull() | (gap > gap_seconds)
    if breaks_after:
        starts = starts | (F.col("prev_" + breaks_after) == 1)
    if may_start is not None:
        starts = may_start & starts
    flagged = prev.withColumn("_start", F.when(starts, 1).otherwise(0))
    numbered = running_count(flagged, keys, time, "_start", out)
    drop = ["_start", _BUCKET, "prev_" + time] + ["prev_" + c for c in cols]
    return numbered.drop(*drop)


def asof_latest(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str,
                right_time: str, value: str, lookback_seconds: int, out: str) -> DataFrame:
    """For each left row, the value of the latest right row in [t - lookback, t].

    The latest row wins even when its value is NULL; with no right row in range
    the result is NULL.  Left rows are all kept, once.  Both sides are unioned
    and cut into buckets of ``lookback_seconds``, and a running ``last`` over each
    ``(entity, bucket)`` carries the latest right row.  Each left row also looks into
    the bucket before its own, and the later of the two rows found counts.  So every
    right row, of which there are usually many more, is shuffled once and without
    the left columns.
    """
    bucket = F.floor(epoch_seconds("_t") / F.lit(lookback_seconds))
    l = (left.select(*keys, F.col(left_time).alias("_t"), F.struct(*left.columns).alias("_row"),
                     F.explode(F.array(F.lit(0), F.lit(1))).alias("_back"))
         .select(*keys, "_t", F.lit(1).alias("_side"), F.lit(None).cast("struct<t:timestamp,v:double>").alias("_r"),
                 F.when(F.col("_back") == 0, F.col("_row")).alias("_row"), (bucket - F.col("_back")).alias(_BUCKET)))
    r = (right.select(*keys, F.col(right_time).alias("_t"), F.col(value).cast("double").alias("_v"))
         .select(*keys, "_t", F.lit(0).alias("_side"), F.struct(F.col("_t").alias("t"), F.col("_v").alias("v")).alias("_r"),
                 F.lit(None).cast(l.schema["_row"].dataType).alias("_row"), bucket.alias(_BUCKET)))
    w = (Window.partitionBy(*keys, _BUCKET).orderBy("_t", "_side", F.col("_r.v").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = l.unionByName(r).withColumn("_last", F.last("_r", ignorenulls=True).over(w)).where("_side = 1")
    found = (carried.withColumn("_last", F.max("_last").over(Window.partitionBy(*keys, "_t")))
             .where(F.col("_row").isNotNull()))
    in_range = (epoch_seconds("_t") - epoch_seconds("_last.t")) <= lookback_seconds
    return found.select("_row.*", F.when(in_range, F.col("_last.v")).alias(out))


def flag_in_intervals(points: DataFrame, intervals: DataFrame, key: str, time: str,
                      start: str, end: str, out: str,
                      bucket_seconds: int = 24 * 3600) -> DataFrame:
    """Add ``out``: whether a point's ``time`` lies in some closed interval of its key.

    Every point row is kept once.  Intervals are copied into each day bucket
    they cover (so the copy grows with their length, not with the number of
    points), unioned with the points, and a running maximum of interval ends
    over each ``(key, bucket)`` in time order tells whether an interval that
    started at or before the point is still open: no join and no pairs.
    """
    pcols = points.columns
    b = lambda c: F.floor(epoch_seconds(c) / F.lit(bucket_seconds))
    p = points.select(F.col(key).alias("_k"), F.col(time).alias("_t"), F.lit(1).alias("_side"),
                      F.lit(None).cast("timestamp").alias("_e"),
                      F.struct(*[F.col(c) for c in pcols]).alias("_p"),
                      b(time).alias(_BUCKET))
    iv = intervals.where(F.col(start).isNotNull() & F.col(end).isNotNull()).select(
        F.col(key).alias("_k"), F.col(start).alias("_t"), F.lit(0).alias("_side"),
        F.col(end).alias("_e"),
        F.lit(None).cast(p.schema["_p"].dataType).alias("_p"),
        F.explode(F.sequence(b(start), b(end))).alias(_BUCKET))
    w = (Window.partitionBy("_k", _BUCKET).orderBy("_t", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    u = p.unionByName(iv).withColumn("_open_until", F.max("_e").over(w)).where("_side = 1")
    return u.select("_p.*", F.coalesce(F.col("_open_until") >= F.col("_t"),
                                       F.lit(False)).alias(out))
