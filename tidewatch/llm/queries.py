"""The preparation jobs over the tables of a folder: ``f(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import fingerprints, html_text, licenses, mixing, near_duplicates, packing, passages, top_products, toxicity, vectors
from tidewatch.sources.tables import read_table


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in documents, with their coverage and place."""
    return licenses.license_notices(read_table(spark, tables_dir, "documents"))


def fingerprint_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    return fingerprints.edit_report(read_table(spark, tables_dir, "documents"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors of one label that point almost the same way."""
    return vectors.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each that stays."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return passages.repeated_passages(read_table(spark, tables_dir, "documents"))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, with the labelled examples that speak for it."""
    return toxicity.toxicity_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.source_mix(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in sequences of 2048 token ids."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def nearest_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector by inner product, components in whole steps of 1/256."""
    known = read_table(spark, tables_dir, "embeddings").where(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    whole = known.select("vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("values"))
    return top_products.top_products(whole, F.col("vec_id") % 50 == 0)
