"""Lexicons: keywords, stop words and watched accounts, from their raw lines.

Each use applies its own cleaning rule to the same raw lines:

* ``stream_keywords``, ``stopwords``, ``accounts``: trimmed of characters up
  to U+0020 at both ends, case kept;
* ``label_keywords``: trimmed the same way, then lower-cased.

Lines empty after trimming are dropped. Lexicons are configuration, not data:
they do not grow with the feed, so jobs read them once on the driver and embed
them as literals (one regex that shares the beginnings of keywords, hash-set
membership). 100,000 keywords are fine.
``MAX_TERMS`` guards that assumption; a lexicon beyond it is refused rather
than silently broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.sources.tables import read_table

MAX_TERMS = 400_000

# lexicon name in the raw table -> uses built from it
USES = (
    ("stream_keywords", "keywords", False),
    ("stopwords", "stopwords", False),
    ("accounts", "accounts", False),
    ("label_keywords", "keywords", True),
)


def trim_controls(c: Column) -> Column:
    """Remove characters with code point up to U+0020 from both ends."""
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def lexicon_terms_from_lines(lines: DataFrame) -> DataFrame:
    """One row per use and distinct term, with the first line giving it and
    how many lines give it."""
    parts = []
    for use, lexicon, lower in USES:
        term = trim_controls(F.col("line"))
        if lower:
            term = F.lower(term)
        parts.append(
            lines.where(F.col("lexicon") == lexicon)
            .select(F.lit(use).alias("use"), term.alias("term"), "line_no")
        )
    allterms = parts[0]
    for p in parts[1:]:
        allterms = allterms.unionByName(p)
    return (
        allterms.where(F.length("term") > 0)
        .groupBy("use", "term")
        .agg(F.min("line_no").cast("int").alias("first_line"), F.count("*").alias("lines"))
    )


def lexicon_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query: the cleaned terms of every lexicon use."""
    return lexicon_terms_from_lines(read_table(spark, tables_dir, "lexicon_lines"))


class Lexicons:
    """Term lists of one table folder, read once and cached on the driver."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self._spark = spark
        self._dir = tables_dir
        self._terms: dict[str, list[str]] | None = None

    def _load(self) -> dict[str, list[str]]:
        if self._terms is None:
            df = lexicon_terms(self._spark, self._dir).select("use", "term")
            rows = df.limit(MAX_TERMS + 1).collect()
            if len(rows) > MAX_TERMS:
                raise ValueError(
                    f"lexicons hold more than {MAX_TERMS} terms; they are embedded "
                    "as literals and must stay small")
            terms: dict[str, list[str]] = {u: [] for u, _, _ in USES}
            for r in rows:
                terms[r.use].append(r.term)
            self._terms = {u: sorted(v) for u, v in terms.items()}
        return self._terms

    @property
    def stream_keywords(self) -> list[str]:
        return self._load()["stream_keywords"]

    @property
    def label_keywords(self) -> list[str]:
        return self._load()["label_keywords"]

    @property
    def stopwords(self) -> list[str]:
        return self._load()["stopwords"]

    @property
    def accounts(self) -> list[str]:
        return self._load()["accounts"]


def accounts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watched accounts as a one-column table, for semi-joins."""
    return (lexicon_terms(spark, tables_dir)
            .where(F.col("use") == "accounts")
            .select(F.col("term").alias("account")))


def lexicon_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query: lexicon lines that need attention, with their issues in order.

    blank: empty once trimmed; padded: trimming changes a non-blank line;
    duplicate: another line of the lexicon has the same trimmed text;
    case_clash: another line has a different trimmed text equal to it once
    both are lower-cased.
    """
    lines = read_table(spark, tables_dir, "lexicon_lines")
    t = lines.withColumn("trimmed", trim_controls(F.col("line")))
    t = t.withColumn("lowered", F.lower("trimmed"))
    same_text = (t.groupBy("lexicon", "trimmed").agg(F.count("*").alias("n_same")))
    same_lower = (t.groupBy("lexicon", "lowered")
                  .agg(F.count_distinct("trimmed").alias("n_variants")))
    j = (t.join(same_text, ["lexicon", "trimmed"], "left")
         .join(same_lower, ["lexicon", "lowered"], "left"))
    blank = F.length("trimmed") == 0
    issues = F.array_compact(F.array(
        F.when(blank, F.lit("blank")),
        F.when(~blank & (F.col("trimmed") != F.col("line")), F.lit("padded")),
        F.when(F.col("n_same") > 1, F.lit("duplicate")),
        F.when(F.col("n_variants") > 1, F.lit("case_clash")),
    ))
    return (j.select("line_id", "lexicon", "line_no", "line", issues.alias("issues"))
            .where(F.size("issues") > 0))
