"""Training corpus from raw documents: a chain of stages, each written and read by the next.

    1. quality          documents that the grade model rejects go
    2. near duplicates  one document of each group stays
    3. contamination    documents that hold a benchmark item go
    4. secrets          findings are masked in the text
    5. packing          what is left is tokenized and packed into training sequences

``run(spark, root)`` applies them to ``<root>/documents.parquet``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from acuity.llm import contamination, packing, quality, secrets, simhash
from acuity.session import shared_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that reach the highest quality grade with a probability of at least one half.
    The grades are learned from rated documents of the raw table."""
    rated = quality.fit_grades(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                               spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.grade(docs, rated)["tail"] >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.  Of repeated rows with that
    id one stays, and rows without an id all stay."""
    groups = simhash.near_duplicates(docs, words=3, distance=2)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return (docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id IS NULL")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item in them."""
    return contamination.uncontaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    return secrets.redacted(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The packed sequences' pieces with their token ids."""
    return packing.packed(docs)


STAGES = [("quality", keep_good), ("near duplicates", drop_near_duplicates),
          ("contamination", drop_contaminated), ("secrets", mask_secrets), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``.  Each result is written to a new folder that all
    executors share and read back, so a lost executor repeats one stage at most."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    base = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
