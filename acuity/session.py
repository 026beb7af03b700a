"""Spark session defaults for running the jobs from a shell or script."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app: str = "acuity", master: str | None = None,
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and no web UI.

    On a cluster, leave ``master`` unset and let the launcher choose; set
    ``shuffle_partitions`` to a few times the executor cores and let AQE
    coalesce or split partitions at run time.  ``checkpoint_dir`` is used only
    when the cluster does not already name one in ``spark.checkpoint.dir``.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # also where events are joined to stays and then grouped by stay, at the price of a shuffle
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str | None:
    """The shared checkpoint folder: the one the cluster names (``spark.checkpoint.dir``)
    if any, else ``fallback`` (set only where nothing is configured, as in tests)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if fallback:
        sc.setCheckpointDir(fallback)
        return fallback
    return None


def shared_folder(spark: SparkSession) -> str:
    """A folder that the driver and all executors see, for saved tables: the cluster's checkpoint
    folder, or else its warehouse.  A warehouse on a machine's own disk serves in local mode only."""
    if folder := ensure_checkpoint_dir(spark):
        return folder.rstrip("/")
    folder = spark.conf.get("spark.sql.warehouse.dir")
    if folder.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
        raise ValueError("Name a folder that all executors share in spark.checkpoint.dir.")
    return folder.rstrip("/")


def materialize(df):
    """Compute ``df`` once and cut its lineage for reuse.

    With a shared checkpoint folder (``spark.checkpoint.dir``) the rows are
    written there, so losing an executor does not recompute the upstream
    plan; without one they are persisted in memory and on disk.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    out = df.persist()
    out.count()
    return out
