"""Document fingerprints from closed syncmers over words, in Spark expressions.

Every run of four words is looked at through its three inner pairs of words.
If the pair with the smallest hash lies at an edge of the run, the run is a
closed syncmer. The choice depends on nothing outside the run, so an edit
changes only the syncmers that touch it, and texts can be matched at the places
of common ones. A text is framed by marks at both ends, which gives short and
empty texts syncmers as well. The fingerprint keeps the smallest hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEPT = 64
_FRAME = 3  # one word less than a run
#: Ranges of ids per shuffle partition, in which neighbours are found.
_RANGES = 3


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, also where ``use`` reads it for each element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def anchors(text: Column) -> Column:
    """Hashes of the closed syncmers of a text by place; null where the run at a place is none."""
    words = F.transform(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w))
    start, end = (F.array(*[F.lit(i).cast("long") for i in range(a, a + _FRAME)]) for a in (1, 1 + _FRAME))
    framed = F.concat(start, F.filter(words, lambda w: w != F.xxhash64(F.lit(""))), end)
    pairs = _let(framed, lambda w: F.transform(F.slice(w, 1, F.size(w) - 1), lambda x, i: F.xxhash64(x, F.get(w, i + 1))))
    return _let(pairs, lambda p: F.transform(F.slice(p, 1, F.size(p) - 2), lambda x, i: F.when(
        F.least(x, F.get(p, i + 2)) <= F.get(p, i + 1), F.shiftrightunsigned(F.xxhash64(x, F.get(p, i + 2)), 16))))


def fingerprint(text: Column) -> Column:
    """The smallest syncmer hashes of a text, as hexadecimal words in ascending order."""
    smallest = F.slice(F.sort_array(F.array_distinct(F.array_compact(anchors(text)))), 1, KEPT)
    return F.array_join(F.transform(smallest, lambda h: F.lpad(F.hex(h), 12, "0")), " ")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the syncmer sets behind two fingerprints, from 0 to 1."""
    both = lambda x, y: _let(F.slice(F.sort_array(F.array_union(x, y)), 1, KEPT), lambda u: F.size(F.array_intersect(u, F.array_intersect(x, y))) / F.size(u))
    return _let(F.split(a, " "), lambda x: _let(F.split(b, " "), lambda y: both(x, y)))


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``fingerprint`` of each row with those of the row that follows by ``doc_id``.

    The last row is followed by the first. Rows are dealt to ranges of ids;
    only the first row of each range is needed beyond it.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("double"), F.lit(float("inf"))).alias("place"))
    n = _RANGES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted({c for c in rows.approxQuantile("place", [i / n for i in range(1, n)], 1 / (4 * n)) if c < float("inf")})
    split = Bucketizer(splits=[-float("inf"), *(cuts or [0.0]), float("inf")], inputCol="place", outputCol="range")
    rows = split.transform(rows).drop("place")
    key = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text")
    firsts = rows.groupBy("range").agg(F.min(key).alias("first"))
    order, everything = Window.orderBy("range"), Window.partitionBy()
    firsts = firsts.select("range", F.coalesce(F.lead("first").over(order), F.min("first").over(everything))["text"].alias("after"))
    firsts = firsts.withColumn("after_fingerprint", fingerprint(F.col("after")))
    by_id = Window.partitionBy("range").orderBy(F.col("doc_id").asc_nulls_last(), "text")
    return (rows.withColumn("fingerprint", fingerprint(F.col("text")))
            .select("*", F.lead("text").over(by_id).alias("next_text"), F.lead("fingerprint").over(by_id).alias("next_fingerprint"))
            .join(firsts, "range")
            .select("doc_id", "text", "fingerprint", F.coalesce("next_text", "after").alias("next_text"),
                    F.coalesce("next_fingerprint", "after_fingerprint").alias("next_fingerprint")))


def edit_report(docs: DataFrame) -> DataFrame:
    """How far fingerprints tell an edited text from a different one.

    The edited text ends in the beginning of the next document (by ``doc_id``;
    the first follows the last) instead of its own last quarter. Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. Null texts count as
    empty; rows without ``doc_id`` come last, rows with equal ids in the order
    of their texts. Other columns are ignored; an empty table gives an empty result.
    """
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    return (with_next(docs).withColumn("edited", edited).withColumn("edited_fingerprint", fingerprint(F.col("edited")))
            .select("doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))
