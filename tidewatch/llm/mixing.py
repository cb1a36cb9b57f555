"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a share of all words by its weight, up to a number of
epochs over its documents; what a capped source cannot take is shared among
the others. Within a source, complete epochs come first. The rest of the target
is filled in the order of Efraimidis and Spirakis: a document draws a uniform
number u and is ranked by u ** (1 / quality), largest first, so that better
documents come earlier more often. The draw is a hash of the row, so runs agree.

No source is ever gathered in one place: sizes are summed in slices of the rank
value, only the slice in which a source's target ends is sorted, and what
reaches the documents is one rank value per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators.materialize import materialize

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 4096
#: A table of this many sources or fewer is sent to every executor; a larger one is joined.
MOST_SENT = 100_000


def letter_quality(text: Column) -> Column:
    """A quality weight from 1 to 4 that grows with the share of letters and white space in the text."""
    share = F.length(F.regexp_replace(text, r"[^\p{L}\p{M}\s]+", "")) / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(1 + 3 * share, F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_epochs: int) -> DataFrame:
    """Targets that share the sum of all sizes among sources (``source``, ``source_size``).

    Weights repeat over the sources in code point order, null last.
    """
    n = len(weights)
    everything, ranked = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    weighed = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                       (F.row_number().over(ranked) - 1) % n + 1))
               .withColumn("most", F.col("source_size") * float(most_epochs)))
    # Sources reach their cap in the order of cap / weight; the level is what the first that does not gets per weight.
    before = Window.orderBy(F.col("most") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    levels = weighed.withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                                / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    free = F.when(F.col("most") / F.col("weight") > F.col("level"), F.struct(F.col("most") / F.col("weight"), "level"))
    return (levels.withColumn("level", F.min(free).over(everything)["level"])
            .select("source", "source_size", F.coalesce(F.least("most", F.col("weight") * F.col("level")), F.lit(0.0)).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_epochs: int = 3,
                quality=letter_quality, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns ``row`` (the whole input row), ``size`` (words of ``text``),
    ``source_size``, ``target`` and ``copies``. A null or blank text has size 0
    and does not count towards a target. Null is a source of its own. Rows equal
    in id, source and text are taken together. Extra columns stay inside
    ``row``, whatever their names; an empty table gives an empty result.
    """
    draw = (F.xxhash64("doc_id", "source", "text", F.lit(seed)).bitwiseAND((1 << 53) - 1) + F.lit(0.5)) / float(1 << 53)
    ranked = docs.select(F.struct("*").alias("row"), F.col("source"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                         F.pow(draw, 1 / quality(F.col("text"))).alias("rank"))
    sizes = materialize(ranked.select("source", "size", "rank", F.floor(F.col("rank") * SLICES).alias("slice")), "mix_sizes")
    slices = materialize(sizes.groupBy("source", "slice").agg(F.sum("size").alias("size")), "mix_slices")
    targets = materialize(source_targets(slices.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_epochs)
                          .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
                          .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix_targets")
    if targets.count() <= MOST_SENT:
        targets = F.broadcast(targets)

    def joined(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
        right = right.select(*[F.col(c).alias(f"_{c}") if c in on else F.col(c) for c in right.columns])
        return left.join(right, [left[c].eqNullSafe(right[f"_{c}"]) for c in on], "left").drop(*[f"_{c}" for c in on])

    downwards = Window.partitionBy("source").orderBy(F.desc("slice"))
    last = (joined(slices.withColumn("above", F.sum("size").over(downwards) - F.col("size")), targets, "source")
            .where((F.col("above") < F.col("rest")) & (F.col("above") + F.col("size") >= F.col("rest")))
            .select("source", "slice", (F.col("rest") - F.col("above")).alias("room")))
    filled = F.sum("size").over(Window.partitionBy("source", "slice").orderBy(F.desc("rank")))
    # A document is taken if more than half of it fits; the first that is not ends the source's selection.
    ends = (joined(sizes, last, "source", "slice").where("room is not null")
            .withColumn("out", filled - F.col("size") / 2 > F.col("room"))
            .groupBy("source", "slice").agg(F.max(F.when(F.col("out"), F.col("rank"))).alias("end"))
            .select("source", F.coalesce("end", F.col("slice") / SLICES).alias("end")))
    plan = materialize(joined(targets, ends, "source").select("source", "source_size", "target", "epochs", "end"), "mix_plan")
    if plan.count() <= MOST_SENT:
        plan = F.broadcast(plan)
    return joined(ranked, plan, "source").select(
        "row", "size", "source_size", "target",
        (F.col("epochs") + F.coalesce(F.col("rank") > F.col("end"), F.lit(False)).cast("long")).alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their columns as they were."""
    return (mix_sources(docs, **options).where("copies > 0")
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*"))


def source_mix(docs: DataFrame, **options) -> DataFrame:
    """Per document the words that the mix takes, beside its source's size and target."""
    return mix_sources(docs.select("doc_id", "text", "source"), **options).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
