"""Write an intermediate result to the shared work folder and read it back.

Multi-pass jobs (a model step, then scoring with the new model) read their
input once and reuse the written table: the lineage is cut, a lost executor
does not force recomputation from the raw feed, and the second pass reads
only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewatch.session import work_dir


def materialize(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    spark = df.sparkSession
    path = work_dir(spark, name) + "/data"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # Declared schema: an empty result writes no data file.
    return spark.read.schema(df.schema).parquet(path)
