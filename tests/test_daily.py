"""Daily SOFA against the first-day score of stays moved to begin on that day."""

import pytest
from pyspark.sql import functions as F

from acuity import queries as q
from acuity.plans.graph import QueryGraph
from acuity.sources.tables import SourceTables
from tests.compare import data_dir


@pytest.mark.parametrize("scale,days", [("sf0.01", (1, 3)), ("odd", (2,))])
def test_each_day_scores_like_a_stay_that_begins_then(spark, scale, days):
    root = data_dir(scale)
    scored = q.daily_sofa(spark, root).cache()
    for day in days:
        begins = F.col("intime") + F.expr(f"INTERVAL {24 * (day - 1)} HOURS")
        true = QueryGraph(SourceTables(spark, root))
        tables = SourceTables(spark, root)
        exists = F.lit(True) if day == 1 else begins < F.col("outtime")
        tables.override("icustays", tables.icustays.where(exists).withColumn("intime", begins))
        moved = QueryGraph(tables)
        moved.override("stay_weight", true.stay_weight)
        moved.override("vent_episodes", true.vent_episodes)
        want = sorted(map(repr, moved.sofa_scores.collect()))
        got = sorted(map(repr, scored.where(F.col("day") == day).drop("day").collect()))
        assert want and got == want
