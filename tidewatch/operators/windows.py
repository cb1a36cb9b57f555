"""Epoch-aligned tumbling and sliding windows over arrival time.

A sliding window of length W and slide S (W a multiple of S) is a union of
W / S consecutive *panes* of length S. Aggregates are computed per pane
first and then expanded to the W / S windows that contain the pane, so the
W / S-fold expansion applies to partial aggregates instead of raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MICROS = 1_000_000


def floor_to(ts: Column | str, seconds: int) -> Column:
    """Timestamp floored to a multiple of ``seconds`` since the Unix epoch."""
    t = F.col(ts) if isinstance(ts, str) else ts
    step = seconds * MICROS
    return F.timestamp_micros(F.floor(F.unix_micros(t) / F.lit(step)).cast("long") * F.lit(step))


def panes_per_window(window_seconds: int, slide_seconds: int) -> int:
    if window_seconds % slide_seconds:
        raise ValueError("window length must be a multiple of the slide")
    return window_seconds // slide_seconds


def window_starts_of_pane(pane_start: Column | str, window_seconds: int, slide_seconds: int) -> Column:
    """The starts of the windows containing a pane, as an array."""
    p = F.col(pane_start) if isinstance(pane_start, str) else pane_start
    k = panes_per_window(window_seconds, slide_seconds)
    return F.array(*[p - F.make_interval(secs=F.lit(i * slide_seconds)) for i in range(k)])


def assign_windows(df: DataFrame, ts: str, window_seconds: int, slide_seconds: int) -> DataFrame:
    """One row per input row and containing window (``window_start``, ``window_end``)."""
    w = F.window(ts, f"{window_seconds} seconds", f"{slide_seconds} seconds")
    return (df.withColumn("_w", w)
            .withColumn("window_start", F.col("_w.start"))
            .withColumn("window_end", F.col("_w.end")).drop("_w"))


def expand_panes(pane_counts: DataFrame, pane_col: str, window_seconds: int,
                 slide_seconds: int) -> DataFrame:
    """Rows keyed by pane -> rows keyed by each containing window's start."""
    starts = window_starts_of_pane(pane_col, window_seconds, slide_seconds)
    out = pane_counts.withColumn("window_start", F.explode(starts)).drop(pane_col)
    return out.withColumn("window_end", F.col("window_start") + F.make_interval(secs=F.lit(window_seconds)))


def window_spine(spark: SparkSession, first_start, last_start, slide_seconds: int,
                 num_partitions: int | None = None) -> DataFrame:
    """Every window start from ``first_start`` to ``last_start`` (timestamps), distributed."""
    lo = int(first_start.timestamp() * MICROS) if hasattr(first_start, "timestamp") else int(first_start)
    hi = int(last_start.timestamp() * MICROS) if hasattr(last_start, "timestamp") else int(last_start)
    step = slide_seconds * MICROS
    return spark.range(lo, hi + 1, step, num_partitions).select(
        F.timestamp_micros("id").alias("window_start"))
