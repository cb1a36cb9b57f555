"""CSV hand-off between the offline steps.

The offline jobs pass the corpus to each other as CSV with a header. The
options below make that exact: quotes are escaped by doubling (so literal
backslash sequences in text survive), records may span lines, white space at
field edges is kept, and null is written as an empty unquoted field while ''
is written as a quoted empty field, so both read back as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    # The parser reports an unquoted empty field as the null marker and a
    # quoted empty field as '', so a marker other than '' keeps them apart.
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def serialise_arrays(df: DataFrame) -> DataFrame:
    """CSV has no list type: write ``array<string>`` columns as JSON text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV files with a header; lists become JSON text."""
    serialise_arrays(df).write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` with a declared schema."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
