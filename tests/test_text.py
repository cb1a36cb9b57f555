"""Cleaners, keyword rules, decoding and hashtags on hand-made rows."""

import random

from pyspark.sql import functions as F

from tidewatch.functions import entities as en
from tidewatch.functions import text as tx

STOP = ["a", "in", "the", "it", "again", "will", "now", "don", "t"]
KEYWORDS = ["alert", "attack", "breach", "malware", "patch", "Phishing"]
LABEL = [k.lower() for k in KEYWORDS]

# Made-up posts: input, stream cleaner, stream filter, offline cleaner, label
# ("\n" is a line feed).
CASES = [
    ("Patch NOW: 5%off", "patch 5 percentoff", False, "patch now 5 percent off", True),
    ("zero-day attack https://ex.co/Ab", "zero hyphen day attack slash slash exco slash ab", True,
     "zero hyphen day attack", True),
    ("#malware in the wild", "malware wild", False, "malware in the wild", True),
    ("a breach, again", "breach", False, "a breach again", True),
    ("dispatch it", "dispatch", False, "dispatch it", True),
    ("new\nbreach breach", "new breach breach", True, "new breach breach", True),
    ("x - y 3/4", "x hyphen y 3 slash 4", False, "x hyphen  y 3/4", False),
    ("alert\nhttps://ex.co", "alert slash slash exco", True, "", False),
    ("don't don’t", "don't don’t", False, "don't don’t", False),
]


def test_stream_and_offline_rules(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, text string")
    out = df.select(
        "i",
        tx.processed_text("text", STOP).alias("clean"),
        tx.has_keyword_token("text", KEYWORDS).alias("passes"),
        tx.clean_corpus_text("text").alias("offline"),
        tx.has_keyword_substring(tx.clean_corpus_text("text"), LABEL).alias("label"),
    ).orderBy("i").collect()
    for row, case in zip(out, CASES):
        assert row.clean == case[1], case[0]
        assert row.passes == case[2], case[0]
        assert row.offline == case[3], case[0]
        assert row.label == case[4], case[0]


def test_keyword_token_boundaries(spark):
    rows = [
        ("Breach", False), ("#breach", False), ("breach,", False), ("xbreach", False),
        ("breach", True), ("a\tbreach\x0b", True), ("\fbreach\r", True), ("patches", False),
        ("Phishing now", True), ("phishing", False), (None, False), ("", False),
    ]
    df = spark.createDataFrame(rows, "t string, want boolean")
    got = df.select("t", "want", tx.has_keyword_token("t", KEYWORDS).alias("got")).collect()
    for r in got:
        assert r.got == r.want, r.t
    carried = df.select(tx.keyword_tokens(F.lit("breach patch breach x patch,"), KEYWORDS).alias("k")).first().k
    assert sorted(carried) == ["breach", "patch"]


def test_many_keywords_follow_the_plain_rules(spark):
    # Made-up keywords, many of them beginnings of others, with characters that mean something in a regex.
    rng = random.Random(5)
    words = sorted({"".join(rng.choice("abc.*+é𝄞(\\\\-") for _ in range(rng.randint(1, 9))) for _ in range(200_000)})
    keywords = rng.sample(words, 100_000)
    assert len(keywords) == 100_000
    rare = [k for k in keywords if len(k) > 5]
    texts = [" ".join(rng.choice([rng.choice(words), rng.choice(words) + "x", "x" + "".join(rng.choices("abc.(", k=7))])
                      for _ in range(rng.randint(0, 4))) for _ in range(300)]
    known, long_ones = set(keywords), set(rare)
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = df.select("i", tx.has_keyword_token("t", keywords).alias("token"), tx.keyword_tokens("t", keywords).alias("tokens"),
                    tx.has_keyword_substring("t", rare).alias("inside")).collect()
    for r in got:
        t = texts[r.i]
        assert r.token == any(w in known for w in t.split(" ")), t
        assert set(r.tokens) == known.intersection(t.split(" ")), t
        assert r.inside == any(t[a:a + n] in long_ones for n in range(6, 10) for a in range(len(t) - n + 1)), t
    assert {r.inside for r in got} == {True, False}


def test_empty_keyword_list_matches_nothing(spark):
    df = spark.createDataFrame([("breach",)], "t string")
    assert df.select(tx.has_keyword_token("t", [])).first()[0] is False


def test_split_trims_control_characters(spark):
    df = spark.createDataFrame([("\ta\tb\r  c ",), (None,), ("   ",)], "t string")
    got = [r.x for r in df.select(tx.split_tokens("t").alias("x")).collect()]
    assert got == [["a\tb", "c"], None, []]


def test_lower_case_full_mapping(spark):
    df = spark.createDataFrame([("İX ΟΔΟΣ",)], "t string")
    assert df.select(tx.normalize_text("t")).first()[0] == "İX ΟΔΟΣ".lower()


def test_decode_replaces_maximal_subparts(spark):
    # Made-up byte strings, deliberately malformed for the test.
    cases = [b"ok", b"\xff", b"ab\xe2\x82", b"\xf0\x9f\x91", b"a\xc3(b", b"\xed\xa0\x80x",
             b"\xef\xbf\xbd", b"", None, b"caf\xe9"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, d binary")
    got = df.select("i", tx.decode_utf8("d").alias("t"), tx.is_valid_utf8("d").alias("v")).orderBy("i").collect()
    for r in got:
        raw = cases[r.i]
        assert r.t == (None if raw is None else raw.decode("utf-8", "replace"))
        if raw is None:
            assert r.v is None
        else:
            assert r.v == (raw.decode("utf-8", "replace") == raw.decode("utf-8", "ignore")
                           and "�" not in raw.decode("utf-8", "ignore") or raw == b"\xef\xbf\xbd")


def test_hashtags_start_after_white_space(spark):
    df = spark.createDataFrame([("#A1 x#no #b_2#c\t#A1 #été #",)], "t string")
    assert df.select(tx.text_hashtags("t")).first()[0] == ["A1", "b_2", "A1"]


def test_list_literals(spark):
    # Made-up literals, some deliberately truncated or malformed.
    rows = [
        ("['a', \"it's\", 'a']", ["a", "it's", "a"]),
        ("[]", []),
        ("['a', 'b'", None),
        ("['x', y]", None),
        ("['a\\'s']", ["a's"]),
        (None, None),
        ("['a',]", ["a"]),
    ]
    df = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "i int, s string")
    got = df.select("i", en.parse_list_literal("s").alias("p"),
                    en.distinct_joined(en.parse_list_literal("s")).alias("j")).orderBy("i").collect()
    for r in got:
        assert r.p == rows[r.i][1], rows[r.i][0]
    assert got[0].j == "a|it's"
    assert got[1].j == ""
    assert got[2].j is None
