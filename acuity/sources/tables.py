"""Loading the source tables under their declared schemas.

``SourceTables`` reads each table of a folder lazily, once per name, and hands
the jobs plain DataFrames.  Parquet is the working format; CSV with a header
(the format the raw extract ships in) is read under the same schemas.  Column
selection and filters written later reach the Parquet scan, so a job that needs
two columns of ``chartevents`` reads two columns.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from acuity.sources import schemas
from acuity.sources.csv_records import broken_lines, csv_records


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to the declared types.

    A declared column absent from ``df`` becomes a NULL column, so a table
    extracted without optional columns still fits every job.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            cols.append(F.col(src).alias(field.name))
        else:
            cols.append(F.col(src).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_typed_csv(spark: SparkSession, path: str, schema: StructType,
                   null_value: str | None = None, multi_line: bool | None = None) -> DataFrame:
    """Read CSV files with a header under a fixed schema; large files are read by many tasks.

    An embedded quote is written twice.  With ``multi_line`` quoted fields may
    span lines.  Left open, the files are scanned once to find out.  With
    ``null_value`` (e.g. ``"null"`` for saved result tables) that text reads as
    NULL and an empty quoted field as empty text; otherwise both are NULL.
    """
    options = {"escape": '"', "mode": "PERMISSIVE"} | ({} if null_value is None else {"nullValue": null_value})
    lines = broken_lines(spark, path) if multi_line in (None, True) else None
    if lines is None:
        rows = spark.read.options(header=True, lineSep="\n", **options).schema(schema).csv(path)
    else:
        declared = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        rows = csv_records(lines).where("value != ''").select(
            F.from_csv("value", declared, options | {"multiLine": "true"}).alias("r")).select("r.*")
    if null_value is not None:
        return rows
    return rows.select(*[F.nullif(f.name, F.lit("")).alias(f.name) if f.dataType == StringType()
                         else F.col(f.name) for f in schema.fields])


def read_csv_in_order(spark: SparkSession, path: str, schema: StructType, null_value: str) -> DataFrame:
    """The records of CSV files with ``line``, their place from 1 when the files are read by name.
    No record may hold a line break.  Places are counted in each range of a file that a task reads."""
    rows = spark.read.options(header=True, lineSep="\n", escape='"', nullValue=null_value).schema(schema).csv(path).select(
        "*", F.struct("_metadata.file_path", "_metadata.file_block_start").alias("_range"),
        F.monotonically_increasing_id().alias("_at"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy("_at"))
    return (rows.withColumn("_inside", inside).join(ranges, "_range")
            .withColumn("line", F.col("_before") + F.col("_inside")).drop("_range", "_at", "_inside", "_before"))


def source_key(spark: SparkSession, root: str) -> str:
    """A short key of an extract's files: their names, sizes and times of change.  It changes when
    any table is replaced, in every store that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    seen = []
    while files.hasNext():
        f = files.next()
        seen.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hashlib.md5(repr(sorted(seen)).encode()).hexdigest()[:16]


class SourceTables:
    """The source tables of one extract, read lazily under declared schemas.

    ``root`` is any Hadoop file-system URI holding ``<name>.parquet`` (or, with
    ``fmt="csv"``, ``<name>.csv`` or folders of CSV parts).
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            declared = schemas.schema(name)
            if self.fmt == "csv":
                df = read_typed_csv(self.spark, self.path(name), declared)
            else:
                df = conform(self.spark.read.parquet(self.path(name)), declared)
            self._cache[name] = df
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.DDL:
            return self.table(name)
        raise AttributeError(name)

    def override(self, name: str, df: DataFrame) -> None:
        """Use ``df`` for ``name`` (e.g. a saved typed chart table) from now on."""
        self._cache[name] = df

    @property
    def chart(self) -> DataFrame:
        """Chart events with ``valuenum`` typed as a double (chart ingest)."""
        from acuity.sources.ingest import chart_ingest

        if "chart" not in self._cache:
            self._cache["chart"] = chart_ingest(self.chartevents)
        return self._cache["chart"]

    @property
    def notes(self) -> DataFrame:
        """Notes with flattened text and typed chart time (note ingest)."""
        from acuity.sources.ingest import note_ingest

        if "notes" not in self._cache:
            self._cache["notes"] = note_ingest(self.noteevents)
        return self._cache["notes"]
