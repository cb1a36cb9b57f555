"""Online (mini-batch, decayed) k-means over sparse TF-IDF features.

Data stays distributed; only the model travels. The model is K centres of
dimension d (bounded by configuration, ``MAX_MODEL_VALUES``), so:

* assignment is a per-row expression: the centres enter the plan as one
  constant-folded literal and every post computes its K distances in place,
  with no join and no shuffle;
* an update step aggregates per-cluster counts and per-(cluster, bucket)
  sums, partially aggregated in every task (at most K x d rows leave a task),
  and applies the decayed update rule to the K x d model on the driver;
* representatives are an arg-min per cluster, again partially aggregated.

Update rule of one batch of N points (decay ``a``):

1. assign each point to its nearest old centre (ties to the lowest id);
2. multiply all weights by ``a ** N`` (unit ``points``) or ``a`` (``batches``);
3. for a cluster with m > 0 points of sum s: ``w += m``, ``l = m / w``,
   ``c = (1 - l) c + (l / m) s``;
4. if the least weight is below ``1e-8`` times the greatest, both get their
   mean weight; with c the heaviest centre and ``p = 1e-14 max(|c|, 1)``, the
   heaviest becomes ``c + p`` and the lightest ``c - p`` (lowest id on ties;
   at most one split).

An empty batch leaves the model unchanged.

Distances use the sparse form ``|c|^2 + sum_nz x (x - 2c)``, clamped at 0.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions.text import explode_computed
from tidewatch.sources.tables import read_table

MAX_MODEL_VALUES = 50_000_000
DYING_RATIO = 1e-8
SPLIT_OFFSET = 1e-14

MODEL_SCHEMA = T.StructType([
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("center", T.ArrayType(T.DoubleType())),
])


@dataclass
class KMeansModel:
    """K centres with their weights; ``cluster_ids`` ascending."""

    cluster_ids: np.ndarray
    weights: np.ndarray
    centers: np.ndarray
    split: np.ndarray = field(default=None)

    def __post_init__(self):
        self.cluster_ids = np.asarray(self.cluster_ids, dtype=np.int64)
        self.weights = np.asarray(self.weights, dtype=np.float64)
        self.centers = np.asarray(self.centers, dtype=np.float64)
        if self.split is None:
            self.split = np.zeros(len(self.cluster_ids), dtype=bool)
        if self.centers.size > MAX_MODEL_VALUES:
            raise ValueError("model larger than MAX_MODEL_VALUES")

    @property
    def k(self) -> int:
        return len(self.cluster_ids)

    @property
    def dim(self) -> int:
        return self.centers.shape[1]

    def copy(self) -> "KMeansModel":
        return KMeansModel(self.cluster_ids.copy(), self.weights.copy(),
                           self.centers.copy(), self.split.copy())

    def to_rows(self) -> list[tuple]:
        return [(int(c), float(w), [float(v) for v in row])
                for c, w, row in zip(self.cluster_ids, self.weights, self.centers)]

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.to_rows(), MODEL_SCHEMA)


def model_from_rows(rows) -> KMeansModel:
    rows = sorted(rows, key=lambda r: r["cluster_id"])
    if not rows:
        raise ValueError("empty model")
    return KMeansModel([r["cluster_id"] for r in rows], [r["weight"] for r in rows],
                       np.array([r["center"] for r in rows], dtype=np.float64))


def collect_model(df: DataFrame) -> KMeansModel:
    """Bring a stored model (cluster_id, weight, center) to the driver."""
    return model_from_rows([r.asDict() for r in df.select("cluster_id", "weight", "center").collect()])


def load_saved_model(spark: SparkSession, tables_dir: str, model_name: str) -> KMeansModel:
    """A named model of the ``model_centers`` table."""
    centres = read_table(spark, tables_dir, "model_centers").where(F.col("model_name") == model_name)
    model = collect_model(centres)
    if model.k == 0:
        raise ValueError(f"no model named {model_name}")
    return model


# --------------------------------------------------------------------------
# Model arithmetic (K x d, on the driver)
# --------------------------------------------------------------------------

def split_dying(model: KMeansModel) -> KMeansModel:
    """Split the heaviest cluster when the lightest is starved (at most once)."""
    out = model.copy()
    out.split = np.zeros(out.k, dtype=bool)
    w = out.weights
    largest = int(np.argmax(w))
    smallest = int(np.argmin(w))
    if w[smallest] < DYING_RATIO * w[largest]:
        mean = (w[largest] + w[smallest]) / 2.0
        w[largest] = mean
        w[smallest] = mean
        c = out.centers[largest].copy()
        p = SPLIT_OFFSET * np.maximum(np.abs(c), 1.0)
        out.centers[largest] = c + p
        out.centers[smallest] = c - p
        out.split[largest] = True
        out.split[smallest] = True
    return out


def apply_update(model: KMeansModel, counts: np.ndarray, sums: np.ndarray,
                 decay: float = 0.5, time_unit: str = "points") -> KMeansModel:
    """One decayed mini-batch step from per-cluster counts and vector sums."""
    n_points = int(counts.sum())
    if n_points == 0:
        return model.copy()
    if time_unit == "points":
        discount = decay ** n_points
    elif time_unit == "batches":
        discount = decay
    else:
        raise ValueError("time_unit must be 'points' or 'batches'")
    out = model.copy()
    out.weights = out.weights * discount
    for j in range(out.k):
        m = counts[j]
        if m > 0:
            w = out.weights[j] + m
            lam = m / max(w, 1e-16)
            out.weights[j] = w
            out.centers[j] = out.centers[j] * (1.0 - lam) + sums[j] * (lam / m)
    return split_dying(out)


# --------------------------------------------------------------------------
# Distributed parts
# --------------------------------------------------------------------------

def constant(value, spark_type: str) -> Column:
    """A constant of ``spark_type``; folded to a single literal by the optimizer."""
    return F.from_json(F.lit(json.dumps(value)), spark_type)


def assign(features: Column | str, model: KMeansModel, decimals: int | None = None) -> Column:
    """``struct(cluster_id, distance)`` of the nearest centre (ties to the lowest id).

    With ``decimals``, distances are rounded before they are compared."""
    f = F.col(features) if isinstance(features, str) else features
    centres = constant(model.centers.tolist(), "array<array<double>>")
    norms = constant([float(v) for v in (model.centers ** 2).sum(axis=1)], "array<double>")
    ids = constant([int(v) for v in model.cluster_ids], "array<int>")

    def distance(c: Column, j: Column) -> Column:
        partial = F.aggregate(f, F.lit(0.0), lambda acc, e: acc + e.getField("weight") * (
            e.getField("weight") - F.lit(2.0) * F.element_at(c, e.getField("bucket") + 1)))
        return F.greatest(F.element_at(norms, j + 1) + partial, F.lit(0.0))

    dists = F.transform(centres, distance)
    compared = dists if decimals is None else F.transform(dists, lambda d: F.floor(d * 10.0 ** decimals + 0.5))
    best = F.array_position(compared, F.array_min(compared)).cast("int")
    return F.struct(F.element_at(ids, best).alias("cluster_id"),
                    F.element_at(dists, best).alias("distance"))


def with_assignment(df: DataFrame, model: KMeansModel, features: str = "features",
                    decimals: int | None = None) -> DataFrame:
    a = assign(features, model, decimals)
    return (df.withColumn("_a", a)
            .withColumn("cluster_id", F.col("_a.cluster_id"))
            .withColumn("distance", F.col("_a.distance"))
            .drop("_a"))


def cluster_sums(assigned: DataFrame, model: KMeansModel, features: str = "features",
                 value: str = "weight", times: str | None = None):
    """Per-cluster point counts and sums of ``value`` (K and K x d), in one pass.

    A row counts as often as its column ``times`` says, once without it.

    Counts ride along as a further entry of each point in bucket -1, so every
    point is assigned once and all sums are one partial aggregate.
    Returns ``(counts, sums)``.
    """
    def entry(bucket: int, number: Column) -> Column:
        return F.struct(F.lit(bucket).alias("bucket"), number.alias("value"))

    often = F.lit(1.0) if times is None else F.col(times).cast("double")
    entries = F.concat(F.array(entry(-1, often)), F.transform(features, lambda e: F.struct(
        e["bucket"].alias("bucket"), (e[value].cast("double") * often).alias("value"))))
    rows = (assigned.select("cluster_id", explode_computed(entries).alias("e"))
            .groupBy("cluster_id", "e.bucket").agg(F.sum("e.value").alias("value")))
    index = {int(c): i for i, c in enumerate(model.cluster_ids)}
    n = np.zeros(model.k)
    s = np.zeros((model.k, model.dim))
    for r in rows.collect():
        j = index[int(r.cluster_id)]
        if r.bucket == -1:
            n[j] = r.value
        else:
            s[j, r.bucket] += r.value
    return n, s


def update(points: DataFrame, model: KMeansModel, decay: float = 0.5,
           time_unit: str = "points", features: str = "features") -> KMeansModel:
    """One step of the online model over a batch of points."""
    counts, sums = cluster_sums(with_assignment(points, model, features), model, features)
    return apply_update(model, counts, sums, decay, time_unit)


def representatives(scored: DataFrame, key: str = "message_id", payload: tuple[str, ...] = ("text",),
                    group: tuple[str, ...] = ()) -> DataFrame:
    """Per (group, cluster): the row with the least distance, ties to the least key."""
    best = F.min_by(F.struct(F.col(key), *[F.col(p) for p in payload], F.col("distance")),
                    F.struct(F.col("distance"), F.col(key)))
    return (scored.groupBy(*group, "cluster_id").agg(best.alias("r"))
            .select(*group, "cluster_id", f"r.{key}", *[f"r.{p}" for p in payload], "r.distance"))


def limit_per_group(reps: DataFrame, limit: int, group: tuple[str, ...] = ()) -> DataFrame:
    """Keep the ``limit`` lowest cluster ids per group."""
    from pyspark.sql import Window
    if not group:
        # A global top-k of at most K rows.
        return reps.orderBy("cluster_id").limit(limit)
    w = Window.partitionBy(*group).orderBy("cluster_id")
    return reps.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= limit).drop("_rn")


def random_centers(spark: SparkSession, k: int, dim: int, weight: float = 0.0,
                   seed: int = 0) -> KMeansModel:
    """K centres of ``dim`` standard-normal coordinates, all of weight ``weight``.

    Coordinates come from ``spark.range(k * dim)``: two uniforms per
    coordinate from seeded 64-bit hashes of its index and a Box-Muller
    transform, so the centres depend only on ``seed``, never on
    partitioning. The model (k x dim values) is then brought to the driver.
    """
    if k * dim > MAX_MODEL_VALUES:
        raise ValueError("model larger than MAX_MODEL_VALUES")
    two53 = float(1 << 53)

    def uniform(stream: int):
        h = F.xxhash64(F.lit(seed), F.lit(stream), F.col("id"))
        # 53 random bits in (0, 1]
        return (F.shiftrightunsigned(h, 11).cast("double") + 1.0) / F.lit(two53)

    z = F.sqrt(F.lit(-2.0) * F.log(uniform(0))) * F.cos(F.lit(2.0 * np.pi) * uniform(1))
    coords = spark.range(k * dim).select((F.col("id") / dim).cast("int").alias("cluster_id"),
                                         (F.col("id") % dim).cast("int").alias("j"), z.alias("z"))
    centres = (coords.groupBy("cluster_id")
               .agg(F.array_sort(F.collect_list(F.struct("j", "z"))).alias("c"))
               .select("cluster_id", F.lit(float(weight)).alias("weight"),
                       F.transform("c", lambda e: e.getField("z")).alias("center")))
    return collect_model(centres)
