"""CSV records whose quoted fields hold line breaks, read by many tasks.

Spark splits a text file into ranges of whole lines.  Whether a range begins inside a quoted field
follows from the number of quotes before it: odd means inside, as an embedded quote is written
twice.  One pass counts the quotes of each range; the next joins the lines of each record, and only
records that cross from one range into another are put together from their parts.  The ranges depend
on the cores that the cluster has when a file is read, so both passes read lines that were saved once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from acuity.session import materialize

#: How much of a record one row holds.
WHOLE, BEGINS, GOES_ON = 0, 1, 2


def _lines(spark: SparkSession, path: str) -> DataFrame:
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        quotes.alias("quotes"))


def broken_lines(spark: SparkSession, path: str) -> DataFrame | None:
    """The lines of the CSV files with the range (file, start) they were read in, saved once; None if no
    record of the files holds a line break."""
    lines = _lines(spark, path)
    return None if lines.where("quotes % 2 = 1").isEmpty() else materialize(lines)


def quotes_before(lines: DataFrame) -> dict[tuple[str, int], int]:
    """For each range (file, start), whether an odd number of quotes stands before it (1) or not (0).
    One entry for each range that Spark read."""
    found = lines.groupBy("file", "start").agg(F.sum("quotes").alias("quotes")).collect()
    before, seen = {}, defaultdict(int)
    for r in sorted(found, key=lambda r: (r["file"], r["start"])):
        before[r["file"], r["start"]] = seen[r["file"]] % 2
        seen[r["file"]] += r["quotes"]
    return before


def _range_records(batches: Iterator[pa.RecordBatch], before: dict[tuple[str, int], int]) -> Iterator[pa.RecordBatch]:
    """(value, file, start, part): the records of each range, without the first one of a file."""
    at, inside, held, part, header = None, 0, [], WHOLE, False

    def rows(values, parts) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "value": pa.array(values, pa.string()), "file": [at[0]] * len(values), "start": [at[1]] * len(values),
            "part": pa.array(parts, pa.int32())})

    for batch in batches:
        files, starts = batch.column("file").dictionary_encode(), batch.column("start").to_numpy()
        codes = files.indices.to_numpy()
        changes = np.flatnonzero((np.diff(codes) != 0) | (np.diff(starts) != 0)) + 1 if len(codes) else []
        for low, high in zip([0, *changes], [*changes, len(codes)]):
            if high == low:
                continue
            here = files.dictionary[int(codes[low])].as_py(), int(starts[low])
            if here != at:
                if held:
                    yield rows(["\n".join(held)], [part])
                at, held, inside, header = here, [], before[here], here[1] == 0
                part = GOES_ON if inside else BEGINS
            values = batch.column("value").slice(low, high - low)
            open_after = (inside + np.cumsum(pc.count_substring(values, '"').to_numpy())) % 2
            inside, ends = int(open_after[-1]), np.flatnonzero(open_after == 0) + 1
            if len(ends):
                cuts = pa.array(np.concatenate([[0], ends]), pa.int32())
                joined = pc.binary_join(pa.ListArray.from_arrays(cuts, values), "\n").to_pylist()
                joined[0] = "\n".join([*held, joined[0]])
                parts = [part if part == GOES_ON else WHOLE] + [WHOLE] * (len(joined) - 1)
                yield rows(joined[header:], parts[header:])
                held, part, header = [], BEGINS, False
            held += values.slice(int(ends[-1]) if len(ends) else 0).to_pylist()
    if held:
        yield rows(["\n".join(held)], [part])


def csv_records(lines: DataFrame) -> DataFrame:
    """Each record of the CSV files as one text, without headers; ``lines`` is from ``broken_lines``.

    A header must not hold a line break.  A file whose quotes don't pair up ends in one long record,
    as with Spark's own reader.
    """
    before = quotes_before(lines)
    parts = lines.mapInArrow(lambda batches: _range_records(batches, before),
                             "value string, file string, start bigint, part int")
    order = Window.partitionBy("file").orderBy("start", F.col("part").desc())
    crossing = (parts.where(F.col("part") != WHOLE)
                .withColumn("record", F.sum((F.col("part") == BEGINS).cast("int")).over(order))
                .groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("start", "value"))).alias("p"))
                .select(F.array_join(F.transform("p", lambda p: p["value"]), "\n").alias("value")))
    return parts.where(F.col("part") == WHOLE).select("value").unionByName(crossing)
