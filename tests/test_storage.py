"""State on storage that only Spark's file systems can open."""

from pyspark.sql import Row

from tidewatch import storage
from tidewatch.functions.entities import parse_list_literal
from tidewatch.functions.text import keyword_tokens, split_tokens
from tidewatch.operators import versioned


def test_upserts_see_earlier_versions_on_a_mounted_url(spark, scratch):
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.tests.link./state", f"file://{scratch}")
    table = "viewfs://tests/state/table"

    def merge(new, old):
        return new if old is None else new.unionByName(old.join(new, "k", "left_anti"))

    versioned.upsert(spark, table, spark.createDataFrame([Row(k=1, v="a"), Row(k=2, v="b")]), merge)
    out = versioned.upsert(spark, table, spark.createDataFrame([Row(k=2, v="c")]), merge)
    assert sorted(map(tuple, out.collect())) == [(1, "a"), (2, "c")]
    assert versioned.complete_versions(table) == [0, 1]
    assert storage.children("viewfs://tests/state/none") == []


def test_list_literals_with_long_items_and_escapes(spark):
    cases = {"['" + "x" * 100_000 + "']": ["x" * 100_000], r"['\x41', 'it\'s', 'é']": ["A", "it's", "é"],
             r"['a\\x41']": [r"a\x41"], r"['\101\102!', '\U0001F600 \0470', '\\\101']": ["AB!", "\U0001F600 '0", "\\A"], r"['\\101']": [r"\101"], "['a', 'b": None, "[a]": None, "[]": []}
    rows = spark.createDataFrame([(k,) for k in cases], "s string").select("s", parse_list_literal("s").alias("p")).collect()
    assert {r.s: r.p for r in rows} == cases


def test_keyword_inside_a_phrase_counts_too(spark):
    found = spark.createDataFrame([("a data breach now",)], "t string").select(keyword_tokens("t", ["data breach", "breach", "now"]).alias("k")).first().k
    assert sorted(found) == ["breach", "data breach", "now"]


def test_edge_controls_stay_before_a_line_separator(spark):
    assert spark.createDataFrame([("a\t ",)], "t string").select(split_tokens("t").alias("k")).first().k == ["a\t "]
