"""One job over the tables for each operator: ``job(spark, root) -> DataFrame``, where ``root``
holds <table>.parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from acuity.llm import (alignment, contamination, neighbours, packing, page_text, pair_grammar, quality, secrets,
                        sharding, simhash, toxicity)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(column: str = "doc_id"):
    """One document in five, by a hash of its id, is kept out of training."""
    return F.crc32(F.col(column).cast("string")) % 5 == 0


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = _table(spark, root, "documents")
    labels = _table(spark, root, "labels").where(~held_out())
    return (toxicity.toxic_documents(docs, labels)
            .select("doc_id", held_out().alias("held_out"), "score", "predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.page_texts(_table(spark, root, "pages"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents."""
    return contamination.contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    return (packing.packed(_table(spark, root, "documents"))
            .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                    "sequence_id", "offset"))


def graded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Expected quality grade of every document."""
    return quality.graded(_table(spark, root, "documents"), _table(spark, root, "labels"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.secret_report(_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents: SimHash of three-word shingles, two bits apart."""
    return simhash.near_duplicates(_table(spark, root, "documents"), words=3, distance=2)


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents, written as grammars and read back."""
    return pair_grammar.stored_ids(_table(spark, root, "documents"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt into 24 shards by a uniform shuffle, with a checksum of each text."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.sharded(_table(spark, root, "documents"), 24).select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, with a digest of the groups."""
    return alignment.aligned(_table(spark, root, "documents"), alignment.digests, alignment.DIGEST_COLUMNS).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.col("best").alias("n_best"), "count_sum", "groups_sha256")
