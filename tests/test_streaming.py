"""Streams over many small files.  The rows are made up."""

import datetime as dt

from acuity.sources.schemas import schema
from acuity.streaming.chart_stream import stream_urine_first_day

IN = dt.datetime(2130, 1, 1)


def test_a_backlog_of_files_is_one_batch(spark, tmp_path):
    stays = spark.createDataFrame([(1, 1, 1, 1, IN)], "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, intime timestamp")
    out, source = tmp_path / "out", str(tmp_path / "source")

    def arrive(rows, files):
        full = [{"row_id": i, "subject_id": 1, "hadm_id": 1, "icustay_id": 1, "itemid": 40055, "value": 10.0,
                 "charttime": IN + dt.timedelta(hours=1)} for i in rows]
        spark.createDataFrame([{f: r.get(f) for f in schema("outputevents").names} for r in full],
                              schema("outputevents")).repartition(files).write.mode("append").parquet(source)
        return stream_urine_first_day(spark, stays, source, str(out), str(tmp_path / "checkpoint")).first()["urineoutput"]

    assert arrive(range(12), 6) == 120.0
    assert len(list(out.glob("updates/batch=*"))) == 1
    assert arrive(range(12, 15), 3) == 150.0
    assert len(list(out.glob("updates/batch=*"))) == 2
