"""From raw documents to training tokens, in five stages over whole tables.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run`` writes every stage's result as Parquet to the
shared folder and starts the next stage from those files, so a lost executor costs at most its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import byte_bpe, mixing, near_duplicates, quality_rules, secret_scan
from paddock.llm.queries import documents
from paddock.session import fresh_dir


def reject_bad(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules learned from the labels."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced and their lengths counted anew."""
    table = secret_scan.train(secret_scan.labelled_samples(spark, docs))
    return docs.withColumn("text", secret_scan.redact(F.col("text"), table)).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in place of texts."""
    return byte_bpe.encode(docs)


STAGES = [
    ("quality rules", reject_bad),
    ("near-duplicates", drop_copies),
    ("secrets", hide_secrets),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of the ``documents`` table in ``data_dir`` after all stages."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus_pipeline")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
