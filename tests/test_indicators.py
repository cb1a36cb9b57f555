"""Leads from the feed against plain-Python versions of their rules."""

import collections
import datetime as dt
import math
import re

from pyspark.sql import functions as F
from test_queries_bruteforce import lex, posts

from tidewatch.functions import text as tx
from tidewatch.plans import indicators
from tidewatch.sources.lexicon import Lexicons


def test_link_hosts(spark):
    cases = {"see HTTPS://user@Bad.example.test:8080/x now": ["bad.example.test"], "http://a.test). http://A.test?q": ["a.test"],
             "xhttp://b.test/http://c.test": ["b.test"], "http:// https://...": [], "": [], None: None}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", indicators.link_hosts("t").alias("h")).collect()
    assert {r.t: r.h for r in rows} == cases


def test_shared_link_domains(spark, odd):
    known = lex(odd)["keywords"]
    want = collections.defaultdict(list)
    for r in posts(odd)[1].values():
        hosts = set()
        for link in re.findall(r"https?://([^ \t\n\x0b\x0c\r]*)", r["text"] or "", re.I):
            host = re.split("[/?#]", link)[0].split("@")[-1].split(":")[0].lower()
            while host and not host[-1].isalnum():
                host = host[:-1]
            hosts.add(host)
        for host in hosts - {""}:
            want[host].append((r["author"], bool(known & set(re.split(r"[ \t\n\x0b\x0c\r]", r["text"])))))
    got = indicators.shared_link_domains(spark, odd).collect()
    assert {r.host: (r.posts, r.matching, r.authors) for r in got} == {
        h: (len(p), sum(m for _, m in p), len({a for a, _ in p} - {None})) for h, p in want.items()} != {}


def test_author_burst_hours(spark, odd):
    rows, by_id = posts(odd)
    hour = lambda t: t.replace(minute=0, second=0, microsecond=0, tzinfo=None)
    begin = min(hour(r["publish_ts"]) for r in rows)
    hourly = collections.Counter((r["author"], hour(r["publish_ts"])) for r in by_id.values() if r["author"] is not None)
    want = set()
    for (author, at), n in hourly.items():
        h = (at - begin) // dt.timedelta(hours=1)
        p = sum(c for (a, t), c in hourly.items() if a == author and t < at)
        if h >= 1 and n >= 2 and n * h >= 3 * p:
            want.add((author, at, n, p / h))
    got = indicators.author_burst_hours(spark, odd, least_posts=2).withColumn("hour", F.date_format("hour", "yyyy-MM-dd HH")).collect()
    assert {tuple(r) for r in got} == {(a, t.strftime("%Y-%m-%d %H"), n, u) for a, t, n, u in want} != set()


def test_keyword_candidates(spark, sf001):
    lexicons = Lexicons(spark, sf001)
    texts = spark.createDataFrame([(t,) for t in {r["text"] for r in posts(sf001)[1].values()} - {None}], "t string").select(
        tx.has_keyword_token("t", lexicons.stream_keywords).alias("m"), tx.stream_tokens("t", lexicons.stopwords).alias("w")).collect()
    sizes, counts = collections.Counter(r.m for r in texts), collections.defaultdict(collections.Counter)
    for r in texts:
        for w in set(r.w) - {k.lower() for k in lex(sf001)["keywords"]}:
            counts[w][r.m] += 1
    total, want = len(texts), []
    for w, c in counts.items():
        if c[True] / sizes[True] > c[False] / sizes[False]:
            score = 0.0
            for m in (True, False):
                for n, column in ((c[m], sum(c.values())), (sizes[m] - c[m], total - sum(c.values()))):
                    score += 2 * n * math.log(n * total / (sizes[m] * column)) if n else 0
            want.append((-round(score, 6), w, c[True], c[False]))
    got = indicators.keyword_candidates(spark, sf001).collect()
    assert [(r.token, r.matching_texts, r.other_texts) for r in got] == [w[1:] for w in sorted(want)[:50]]
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
