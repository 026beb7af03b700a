"""As-of values over hand-made rows (all rows are made up for the tests)."""

import datetime as dt
import random

from acuity.operators.temporal import asof_latest

T0 = dt.datetime(2130, 1, 1)


def at(seconds):
    return None if seconds is None else T0 + dt.timedelta(seconds=seconds)


def plan(df):
    """The plan that ran."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_value_against_brute_force(spark):
    """Rows without a key, a time or a value, repeated rows, and times on both ends of the lookback."""
    rnd = random.Random(3)
    some = lambda n: [(rnd.choice([1, 2, None]), rnd.choice([None, *range(0, 2000, 50)])) for _ in range(n)]
    left = [(*row, str(i % 40)) for i, row in enumerate(some(80))]
    right = list(dict.fromkeys(some(60)))
    right = [(*row, rnd.choice([None, 1.0, 2.0, 3.0])) for row in right] * 2 + [(1, 100, 9.0)]
    got = asof_latest(spark.createDataFrame([(k, at(t), n) for k, t, n in left], "k long, t timestamp, n string"),
                      spark.createDataFrame([(k, at(t), v) for k, t, v in right], "k long, s timestamp, v double"),
                      ["k"], "t", "s", "v", 300, "found")
    assert got.columns == ["k", "t", "n", "found"]

    def latest(k, t):
        seen = [(s, v is not None, v) for j, s, v in right if j == k and None not in (s, t) and t - 300 <= s <= t]
        return max(seen)[2] if seen else None

    text = lambda rows: sorted(map(repr, rows))
    assert text(map(tuple, got.collect())) == text((k, at(t), n, latest(k, t)) for k, t, n in left)


def test_only_the_rows_that_ask_are_copied(spark):
    asks = spark.range(10).selectExpr("id AS k", "timestamp_seconds(id) AS t")
    values = spark.range(20).selectExpr("id AS k", "timestamp_seconds(id) AS s", "1D AS v")
    ran = plan(asof_latest(asks, values, ["k"], "t", "s", "v", 300, "found"))
    ran = ran.partition("Initial Plan")[0]
    assert ran.count("Generate explode") == 1
    assert ran.index("Generate explode") < ran.index("Range (0, 10") < ran.index("Range (0, 20")
