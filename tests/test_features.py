"""Hashing and TF-IDF against a brute-force Python implementation."""

import math
import struct
import time

from pyspark.sql import functions as F

from tidewatch.operators import features as ft


def murmur3_spark(data: bytes, seed: int = 42) -> int:
    """Murmur3 x86 32-bit as Spark hashes strings: trailing bytes one by one."""
    c1, c2 = 0xCC9E2D51, 0x1B873593

    def mix_k(k):
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        return (k * c2) & 0xFFFFFFFF

    def mix_h(h, k):
        h ^= mix_k(k)
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        return (h * 5 + 0xE6546B64) & 0xFFFFFFFF

    h = seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        h = mix_h(h, struct.unpack("<I", data[i:i + 4])[0])
    for b in data[n:]:
        signed = b - 256 if b > 127 else b
        h = mix_h(h, signed & 0xFFFFFFFF)
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_bucket_check_values(spark):
    want = {"a": 170, "abc": 56, "malware": 69, "security": 134, "été": 72, "": 372}
    df = spark.createDataFrame([(k,) for k in want], "t string")
    got = {r.t: r.b for r in df.select("t", ft.bucket_of("t").alias("b")).collect()}
    assert got == want
    for k, b in want.items():
        assert murmur3_spark(k.encode()) % 500 == b


def test_buckets_match_reference_hash_on_feed_tokens(spark, sf001):
    from tidewatch.plans.digest import tokenize

    toks = tokenize(spark, sf001).select(F.explode("tokens").alias("t")).distinct()
    rows = toks.select("t", ft.bucket_of("t").alias("b")).collect()
    assert rows
    for r in rows:
        assert murmur3_spark(r.t.encode()) % 500 == r.b


def test_tfidf_worked_example(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a c c"), (3, "")], "id int, processed_text string")
    feats = ft.featurize(docs).select("id", "features").collect()
    weights = {}
    for r in feats:
        for e in r.features:
            weights[(r.id, e.bucket)] = e.weight
    b = {t: murmur3_spark(t.encode()) % 500 for t in ["a", "b", "c", ""]}
    assert math.isclose(weights[(1, b["a"])], math.log(4 / 3))
    assert math.isclose(weights[(1, b["b"])], math.log(2))
    assert math.isclose(weights[(2, b["c"])], 2 * math.log(2))
    assert math.isclose(weights[(3, b[""])], math.log(2))


def test_idf_covers_every_bucket(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a")], "id int, processed_text string")
    docs = ft.tokenize(docs).withColumn("tf_entries", ft.term_frequencies("tokens"))
    idf = {r.bucket: (r.df, r.idf) for r in ft.idf_table(docs).collect()}
    assert len(idf) == 500
    assert idf[170] == (2, math.log(3 / 3))
    unused = [b for b in range(500) if idf[b][0] == 0]
    assert unused and all(math.isclose(idf[b][1], math.log(3)) for b in unused)


def test_term_frequencies_brute_force(spark, sf001):
    from tidewatch.plans.digest import filtered_posts

    docs = ft.tokenize(filtered_posts(spark, sf001)).withColumn("tf_entries", ft.term_frequencies("tokens"))
    for r in docs.select("tokens", "tf_entries").collect():
        counts = {}
        for t in r.tokens:
            bk = murmur3_spark(t.encode()) % 500
            counts[bk] = counts.get(bk, 0) + 1
        assert [(e.bucket, e.tf) for e in r.tf_entries] == sorted((k, float(v)) for k, v in counts.items())


def test_dense_matches_sparse(spark):
    df = spark.createDataFrame([([(3, 1.5), (7, 2.0)],)], "f array<struct<bucket:int,weight:double>>")
    dense = df.select(ft.dense_from_sparse("f", 10)).first()[0]
    assert dense == [0.0, 0.0, 0.0, 1.5, 0.0, 0.0, 0.0, 2.0, 0.0, 0.0]


def test_dense_vectors_cost_little_more_with_many_buckets(spark):
    n = 1 << 20
    rows = [([(b + i, 1.0 + b) for b in range(0, n - 20, n // 500)],) for i in range(20)]
    df = spark.createDataFrame(rows, "f array<struct<bucket:int,weight:double>>")
    dense = df.select(ft.dense_from_sparse("f", n).alias("v"))
    start = time.monotonic()
    got = dense.select(F.array_position("v", 1.0).alias("first"), F.array_max("v").alias("most"), F.size("v").alias("n")).collect()
    assert time.monotonic() - start < 30
    assert [tuple(r) for r in got] == [(i + 1, rows[i][0][-1][1], n) for i in range(20)]


def test_long_texts_cost_as_much_as_their_tokens(spark):
    """Counting a text of many different tokens takes about as long as counting the same tokens in short texts."""
    def seconds(docs, tokens):
        df = spark.range(docs, numPartitions=1).select(F.transform(F.sequence(F.lit(1), F.lit(tokens)), lambda i: F.concat(
            F.lit("t"), (i + F.col("id") * tokens).cast("string"))).alias("tokens"))
        counted = ft.with_term_frequencies(df, num_features=100_000).select("tf_entries")
        times = []
        for _ in range(2):
            start = time.perf_counter()
            counted.write.format("noop").mode("overwrite").save()
            times.append(time.perf_counter() - start)
        return min(times)

    assert seconds(20, 4_000) < 5 * max(seconds(8_000, 10), 0.2)


def test_empty_and_missing_token_lists(spark):
    docs = spark.createDataFrame([(1, []), (2, None), (3, ["b", "a", "b"])], "id int, tokens array<string>")
    got = {r.id: r.tf_entries for r in ft.with_term_frequencies(docs).select("id", "tf_entries").collect()}
    assert got[1] == [] and got[2] is None and sorted(e.tf for e in got[3]) == [1.0, 2.0]
