"""Offline corpus preparation: clean, label and hand off the corpus export.

The offline pipeline was three scripts passing CSV files; here it is one lazy
plan with no shuffle (every step is a per-row expression), and the CSV files
remain the hand-off format: cleaning -> labelling -> flagged rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions import entities as en
from tidewatch.functions import text as tx
from tidewatch.session import work_dir
from tidewatch.sources.csv_io import read_csv, write_csv
from tidewatch.sources.lexicon import Lexicons
from tidewatch.sources.tables import CORPUS_EXPORT, read_table

# The five corpus columns (the export adds only its row id).
CORPUS_COLUMNS = ("account", "retweet", "hash_tags", "user_mentions", "tweet")


def _export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_export")


def parse_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir).select(
        "export_row_id",
        en.parse_list_literal("hash_tags").alias("hash_tags"),
        en.parse_list_literal("user_mentions").alias("user_mentions"))


def distinct_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir).select(
        "export_row_id",
        en.distinct_joined(en.parse_list_literal("hash_tags")).alias("hash_tags"),
        en.distinct_joined(en.parse_list_literal("user_mentions")).alias("user_mentions"))


def clean_corpus_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir).select(
        "export_row_id", tx.clean_corpus_text("tweet").alias("cleaned"))


def cleaned_corpus(export: DataFrame) -> DataFrame:
    """Cleaned tweet text and pipe-joined distinct entities; no row dropped."""
    return export.select(
        "export_row_id", "account", "retweet",
        en.distinct_joined(en.parse_list_literal("hash_tags")).alias("hash_tags"),
        en.distinct_joined(en.parse_list_literal("user_mentions")).alias("user_mentions"),
        tx.clean_corpus_text("tweet").alias("tweet"))


def labelled_corpus(cleaned: DataFrame, label_keywords: list[str]) -> DataFrame:
    return cleaned.withColumn("contain_keywords",
                              tx.has_keyword_substring("tweet", label_keywords))


def corpus_clean_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the corpus export and write it as CSV with a header.

    Returns the written rows, read back with the declared schema.
    """
    out = out_dir or work_dir(spark, "corpus_clean")
    path = os.path.join(out, "tweet_processed")
    write_csv(cleaned_corpus(_export(spark, tables_dir)), path)
    return read_csv(spark, path, CORPUS_EXPORT)


def keyword_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    lex = Lexicons(spark, tables_dir)
    return _export(spark, tables_dir).select(
        "export_row_id",
        tx.has_keyword_substring(tx.clean_corpus_text("tweet"), lex.label_keywords)
        .alias("contain_keywords"))


def corpus_label_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     report: dict | None = None) -> DataFrame:
    """Label cleaned rows, report counts and write only the flagged rows as CSV.

    The numbers of ``rows`` and ``flagged`` rows are written as the one-row
    table ``report`` beside the CSV file, and into ``report`` when given; the
    flagged rows are written with a header and returned.
    """
    lex = Lexicons(spark, tables_dir)
    labelled = labelled_corpus(cleaned_corpus(_export(spark, tables_dir)), lex.label_keywords)
    counts = labelled.agg(F.count("*").alias("rows"),
                          F.count_if("contain_keywords").alias("flagged")).first()
    if report is not None:
        report.update(rows=counts["rows"], flagged=counts["flagged"])
    out = out_dir or work_dir(spark, "corpus_label")
    spark.createDataFrame([counts]).write.parquet(os.path.join(out, "report"))
    path = os.path.join(out, "tweet_filtered")
    flagged = labelled.where("contain_keywords")
    write_csv(flagged, path)
    schema = T.StructType(CORPUS_EXPORT.fields + [T.StructField("contain_keywords", T.BooleanType())])
    return read_csv(spark, path, schema)


def corpus_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, reposts and keyword rows of the corpus export."""
    lex = Lexicons(spark, tables_dir)
    e = _export(spark, tables_dir)
    flag = tx.has_keyword_substring(tx.clean_corpus_text("tweet"), lex.label_keywords)
    return e.agg(
        F.count("*").alias("rows"),
        F.lit(len(CORPUS_COLUMNS)).cast("int").alias("columns"),
        F.count_if(F.col("retweet")).alias("reposts"),
        F.count_if(flag).alias("keyword_rows"))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five rows and positions 10-19 in row-id order.

    Each section is a top-k (``TakeOrderedAndProject``), so no full sort.
    """
    e = _export(spark, tables_dir).select("export_row_id", "account", "tweet")
    head = e.orderBy("export_row_id").limit(5)
    first20 = e.orderBy("export_row_id").limit(20)
    # Positions over at most 20 rows left by the top-k above.
    w = Window.orderBy("export_row_id")
    head = head.withColumn("position", (F.row_number().over(w) - 1).cast("int")) \
        .withColumn("section", F.lit("head"))
    tail = (first20.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
            .where(F.col("position") >= 10).withColumn("section", F.lit("slice")))
    cols = ["section", "position", "export_row_id", "account", "tweet"]
    return head.select(*cols).unionByName(tail.select(*cols))


def corpus_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the corpus export as CSV with a header and read it back unchanged."""
    out = out_dir or work_dir(spark, "corpus_csv")
    path = os.path.join(out, "corpus")
    write_csv(_export(spark, tables_dir), path)
    return read_csv(spark, path, CORPUS_EXPORT)
