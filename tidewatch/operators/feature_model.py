"""The feature steps as one Spark ML pipeline, to fit once, save, load and apply.

Buckets and weights equal those of ``operators.features``: the tokens of the
cleaned text are hashed to buckets, counted and weighted by the smoothed inverse
document frequency of the texts that the pipeline was fitted on.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, CountVectorizerModel, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.text import WS_CLASS
from tidewatch.operators.features import NUM_FEATURES


def feature_pipeline(text_col: str = "processed_text", num_features: int = NUM_FEATURES) -> Pipeline:
    """From cleaned text to the vector column ``tfidf``."""
    buckets = SQLTransformer(statement=(
        f"SELECT *, transform(split(lower({text_col}), r'{WS_CLASS}', -1), t -> string(pmod(hash(t), {num_features}))) AS buckets "
        "FROM __THIS__"))
    counts = CountVectorizerModel.from_vocabulary([str(b) for b in range(num_features)], inputCol="buckets", outputCol="counts")
    return Pipeline(stages=[buckets, counts, IDF(inputCol="counts", outputCol="tfidf")])


def with_features(applied: DataFrame) -> DataFrame:
    """The pipeline's output with sparse ``features`` as the k-means steps read them."""
    used = F.array_sort(F.array_distinct(F.col("buckets").cast("array<int>")))
    return (applied.withColumn("_used", used).withColumn("_weights", vector_to_array("tfidf"))
            .withColumn("features", F.transform("_used", lambda b: F.struct(
                b.alias("bucket"), F.element_at("_weights", b + 1).alias("weight"))))
            .drop("_used", "_weights", "buckets", "counts", "tfidf"))
