"""Jobs ``job(spark, data_dir)`` that apply the corpus operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paddock.llm import (block_names, byte_bpe, mixing, near_duplicates, quality_model, quality_rules, secret_scan, surrogates,
                         token_alignment, token_files, vector_search)
from paddock.session import fresh_dir, ship_package


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder; the operators' Python code travels to the executors with the first one."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents")


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE token counts and digests of every document, and of what its ids decode to."""
    return byte_bpe.token_digests(documents(spark, data_dir))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum in token files written from the whole table."""
    path = fresh_dir(spark, "token_files")
    token_files.write_token_files(documents(spark, data_dir), path,
                                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.read_documents(spark, path)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near-duplicates and whether it is the one that stays."""
    return near_duplicates.near_duplicates(documents(spark, data_dir)).drop("doc_key", "component")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: fixed patterns and random strings, by models trained from the table itself."""
    docs = documents(spark, data_dir)
    table = secret_scan.train(secret_scan.labelled_samples(spark, docs))
    return secret_scan.span_digests(secret_scan.find_secrets(docs.select("doc_id", "text"), table))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document under rules learned from the labels."""
    return quality_rules.verdicts(documents(spark, data_dir), table(spark, data_dir, "labels"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixing.mix_sizes(documents(spark, data_dir))


def best_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best other vectors by inner product for every fiftieth vector."""
    vectors = vector_search.quantised(table(spark, data_dir, "embeddings"))
    return vector_search.top_k(vectors, "vec_id % 50 = 0", k=5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A calibrated quality score for every document."""
    return quality_model.quality_scores(documents(spark, data_dir), table(spark, data_dir, "labels"))


def private_data_surrogates(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with its personal data replaced under a secret key, by default that in ``spark.paddock.surrogateKey``."""
    key = key or spark.conf.get("spark.paddock.surrogateKey", "").encode()
    return surrogates.with_surrogates(documents(spark, data_dir).select("doc_id", "text"), key)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two tokenizers' tokens of every document aligned, and how common its pairs of ids are in the whole table."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.alignment_digests(documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.tiktoken"),
                                             os.path.join(folder, "piece_bpe_32k.model"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of equal texts and whether it is the one that stays."""
    return block_names.exact_duplicates(documents(spark, data_dir))
