"""Connected components of a table of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from acuity.session import ensure_checkpoint_dir, materialize


def kept(df: DataFrame) -> DataFrame:
    """The rows computed once, in the cluster's shared checkpoint folder if it names one."""
    ensure_checkpoint_dir(df.sparkSession)
    return materialize(df)


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """(id, component): every id that occurs in the links (a, b) except the smallest one of its
    component, with that smallest id.

    Each round first ties every node's larger neighbours to its smallest one, then does the same
    with its smaller neighbours, until every node hangs on the smallest of its component.  The
    rounds grow with the logarithm of a component's size.  No node's neighbours are ever gathered:
    the smallest is an aggregate, and the rest is a join that Spark may split.  Links with a null
    or to the same id say nothing and are left out.
    """
    edges = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a > b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = _smallest(large)
        small = (large.join(least, "a").where("b > least")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = kept(small.unionByName(least.withColumnRenamed("least", "b")).distinct())
