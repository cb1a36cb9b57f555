"""Queries without reference SQL against plain-Python versions of their rules,
over the small tables with nulls, copies and repeated keys."""

import collections
import datetime as dt
import math
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidewatch.functions import text as tx
from tidewatch.operators import features as ft
from tidewatch.plans import corpus, digest, feed_stats, stream_text, timeline, windowed
from tidewatch.sources import lexicon

WS = " \t\n\x0b\x0c\r"


def trim(s):
    return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", s)


def lex(folder):
    t = pq.read_table(os.path.join(folder, "lexicon_lines.parquet")).to_pylist()
    out = collections.defaultdict(set)
    for r in t:
        v = trim(r["line"])
        if v:
            out[r["lexicon"]].add(v)
    return out


def posts(folder):
    rows = pq.read_table(os.path.join(folder, "feed_messages.parquet")).to_pylist()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["message_id"], r)
    for r in by_id.values():
        r["text"] = None if r["data"] is None else r["data"].decode("utf-8", "replace")
    return rows, by_id


def carries(text, kw):
    if text is None:
        return False
    for m in re.finditer(re.escape(kw), text):
        before = m.start() == 0 or text[m.start() - 1] in WS
        after = m.end() == len(text) or text[m.end()] in WS
        if before and after:
            return True
    return False


def stream_clean(text, stop):
    t = text.replace("\n", " ")
    t = re.sub(r"[@#.,!?:]", "", t)
    t = t.replace("%", " percent").replace("/", " slash ").replace("-", " hyphen ").lower()
    toks = [trim(x) for x in t.split(" ")]
    toks = [x for x in toks if x and not x.startswith("https") and x not in stop]
    return " ".join(toks)


def ts_us(v):
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    return round(v.timestamp() * 1_000_000)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_stream_clean_filter(spark, folder):
    lx = lex(folder)
    _, by_id = posts(folder)
    want = {}
    for mid, r in by_id.items():
        if any(carries(r["text"], k) for k in lx["keywords"]):
            want[mid] = stream_clean(r["text"], lx["stopwords"])
    got = {r.message_id: r.processed_text for r in stream_text.stream_clean_filter(spark, folder).collect()}
    assert got == want


def test_feed_volume_timeseries(spark, folder):
    lx = lex(folder)
    rows, by_id = posts(folder)
    want = collections.defaultdict(lambda: [0, set(), set(), set()])
    for r in rows:
        m = r["publish_ts"].replace(second=0, microsecond=0)
        want[m][0] += 1
        want[m][1].add(r["message_id"])
        if r["author"] is not None:
            want[m][3].add(r["author"])
    for mid, r in by_id.items():
        if any(carries(r["text"], k) for k in lx["keywords"]):
            want[r["publish_ts"].replace(second=0, microsecond=0)][2].add(mid)
    want = {ts_us(k): (v[0], len(v[1]), len(v[2]), len(v[3])) for k, v in want.items()}
    got = {ts_us(r.minute): (r.rows, r.posts, r.matching, r.authors)
           for r in feed_stats.feed_volume_timeseries(spark, folder).collect()}
    assert got == want


def test_author_post_counts(spark, folder):
    lx = lex(folder)
    _, by_id = posts(folder)
    groups = collections.defaultdict(list)
    for r in by_id.values():
        groups[r["author"]].append(r)
    total = len(by_id)
    want = {a: (len(rs), sum(any(carries(r["text"], k) for k in lx["keywords"]) for r in rs),
                len({r["text"] for r in rs if r["text"] is not None}), round(len(rs) / total, 12))
            for a, rs in groups.items()}
    got = {r.author: (r.posts, r.matching, r.distinct_texts, round(r.share, 12))
           for r in feed_stats.author_post_counts(spark, folder).collect()}
    assert got == want


def test_duplicate_post_groups(spark, folder):
    _, by_id = posts(folder)
    groups = collections.defaultdict(list)
    for r in by_id.values():
        if r["text"]:
            groups[r["text"]].append(r)
    want = {t: (len(rs), len({r["author"] for r in rs if r["author"] is not None}))
            for t, rs in groups.items() if len(rs) >= 2}
    got = {r.text: (r.posts, r.authors) for r in feed_stats.duplicate_post_groups(spark, folder).collect()}
    assert got == want


def test_keyword_daily_trend(spark, folder):
    lx = lex(folder)
    _, by_id = posts(folder)
    days = sorted({r["publish_ts"].date() for r in by_id.values()})
    counts = collections.Counter()
    for r in by_id.values():
        for k in lx["keywords"]:
            if carries(r["text"], k):
                counts[(r["publish_ts"].date(), k)] += 1
    want = {}
    for k in lx["keywords"]:
        for i, d in enumerate(days):
            p = counts[(d, k)]
            change = None if i == 0 else p - counts[(d - dt.timedelta(days=1), k)]
            want[(d, k)] = (p, change)
    got = {(r.day, r.keyword): (r.posts, r.change) for r in feed_stats.keyword_daily_trend(spark, folder).collect()}
    assert got == want


def test_approximate_queries_within_bounds(spark, folder):
    rows, by_id = posts(folder)
    exact = collections.defaultdict(set)
    for r in rows:
        if r["author"] is not None:
            exact[r["publish_ts"].replace(minute=0, second=0, microsecond=0)].add(r["author"])
    got = {ts_us(r.hour): r.distinct_authors
           for r in feed_stats.approx_distinct_authors_per_hour(spark, folder).collect()}
    for h, authors in exact.items():
        assert abs(got[ts_us(h)] - len(authors)) <= 0.05 * len(authors) + 1e-9
    tags = collections.Counter()
    for r in by_id.values():
        if r["text"]:
            for m in re.finditer(r"(?<![^ \t\n\x0b\x0c\r])#([A-Za-z0-9_]+)", r["text"]):
                tags[m.group(1)] += 1
    n = sum(tags.values())
    top = feed_stats.approx_top_hashtags(spark, folder).collect()
    for r in top:
        assert tags[r.hashtag] <= r.est <= tags[r.hashtag] + 0.001 * n
    listed = {r.hashtag for r in top}
    heavy = {h for h, c in tags.items() if c >= 0.01 * n}
    assert heavy <= listed and len(top) == max(len(heavy), min(20, len(tags)))


def test_every_frequent_hashtag_is_returned(spark, scratch):
    # Made-up posts: thirty hashtags used equally often, and rare ones.
    texts = [f"#tag{i:02d} text" for i in range(30)] * 5 + [f"#rare{i}" for i in range(40)]
    rows = [(i, bytearray(t, "utf-8")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "message_id long, data binary").write.parquet(os.path.join(scratch, "feed_messages.parquet"))
    top = feed_stats.approx_top_hashtags(spark, scratch).orderBy("rank").collect()
    assert [(r["rank"], r.hashtag, r.est) for r in top] == [(i + 1, f"#tag{i:02d}"[1:], 5) for i in range(30)]


def test_feed_ingest_validate(spark, folder, scratch):
    rows, by_id = posts(folder)
    copies = collections.Counter(r["message_id"] for r in rows)
    # Unicode White_Space code points.
    ws = set(WS) | {chr(c) for c in (0x85, 0xA0, 0x1680, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)} | {
        chr(c) for c in range(0x2000, 0x200B)}

    def reason(r):
        d = r["data"]
        if d is None:
            return "null_data"
        if len(d) == 0:
            return "empty_data"
        if "�" in r["text"] and d.decode("utf-8", "replace") != _strict(d):
            return "invalid_utf8"
        if all(c in ws for c in r["text"]):
            return "blank_text"
        return None

    want = {mid: (reason(r), copies[mid]) for mid, r in by_id.items()}
    got = {r.message_id: (r.reason, r.copies)
           for r in feed_stats.feed_ingest_validate(spark, folder, out_dir=scratch).collect()}
    assert got == want


def _strict(d):
    try:
        return d.decode("utf-8")
    except UnicodeDecodeError:
        return None


def test_empty_window_spine(spark, folder):
    lx = lex(folder)
    _, by_id = posts(folder)
    counts = collections.defaultdict(lambda: [0, 0])
    for r in by_id.values():
        us = ts_us(r["publish_ts"])
        pane = us // 20_000_000 * 20_000_000
        match = any(carries(r["text"], k) for k in lx["keywords"])
        for i in range(3):
            start = pane - i * 20_000_000
            counts[start][0] += 1
            counts[start][1] += int(match)
    lo, hi = min(counts), max(counts)
    want = {s: tuple(counts.get(s, (0, 0))) for s in range(lo, hi + 1, 20_000_000)}
    got = {ts_us(r.window_start): (r.posts, r.matching)
           for r in windowed.empty_window_spine(spark, folder).collect()}
    assert got == want


def test_lexicon_validation(spark, folder):
    lines = pq.read_table(os.path.join(folder, "lexicon_lines.parquet")).to_pylist()
    want = {}
    for r in lines:
        t = trim(r["line"])
        same = [o for o in lines if o["lexicon"] == r["lexicon"] and o["line_id"] != r["line_id"]]
        issues = []
        if not t:
            issues.append("blank")
        elif t != r["line"]:
            issues.append("padded")
        if any(trim(o["line"]) == t for o in same):
            issues.append("duplicate")
        if any(trim(o["line"]) != t and trim(o["line"]).lower() == t.lower() for o in same):
            issues.append("case_clash")
        if issues:
            want[r["line_id"]] = issues
    got = {r.line_id: r.issues for r in lexicon.lexicon_validation(spark, folder).collect()}
    assert got == want


def test_corpus_label_job(spark, folder, scratch):
    report = {}
    flagged = corpus.corpus_label_job(spark, folder, out_dir=scratch, report=report)
    cleaned = {r.export_row_id: r for r in corpus.corpus_clean_job(spark, folder, out_dir=scratch + "/c").collect()}
    lx = lex(folder)
    kws = {k.lower() for k in lx["keywords"]}
    want = {i for i, r in cleaned.items() if r.tweet is not None and any(k in r.tweet for k in kws)}
    assert {r.export_row_id for r in flagged.collect()} == want
    assert report == {"rows": len(cleaned), "flagged": len(want)}


def test_corpus_counts(spark, folder):
    rows = pq.read_table(os.path.join(folder, "corpus_export.parquet")).to_pylist()
    cleaned = [r.cleaned for r in corpus.clean_corpus_text(spark, folder).collect()]
    kws = {k.lower() for k in lex(folder)["keywords"]}
    got = corpus.corpus_counts(spark, folder).first()
    assert tuple(got) == (len(rows), 5, sum(r["retweet"] is True for r in rows),
                          sum(c is not None and any(k in c for k in kws) for c in cleaned))


def test_keyword_rule_disagreement(spark, folder):
    lx = lex(folder)
    _, by_id = posts(folder)
    texts = {m: r["text"] for m, r in by_id.items() if r["text"] is not None}
    frame = spark.createDataFrame(list(texts.items()), "m long, t string")
    offline = {r.m: r.c for r in frame.select("m", tx.clean_corpus_text("t").alias("c")).collect()}
    want = {}
    for m, t in texts.items():
        flags = any(carries(t, k) for k in lx["keywords"]), any(k.lower() in offline[m] for k in lx["keywords"])
        if flags[0] != flags[1]:
            want[m] = flags
    got = {r.message_id: (r.stream_match, r.label_match) for r in stream_text.keyword_rule_disagreement(spark, folder).collect()}
    assert got == want


def test_sliding_window(spark, folder):
    want = set()
    for r in stream_text.keyword_filter(spark, folder).collect():
        if r.publish_ts is not None:
            at = ts_us(r.publish_ts.replace(tzinfo=dt.timezone.utc)) // 1_000_000 // 20 * 20
            want |= {(r.message_id, s, s + 60) for s in (at - 40, at - 20, at)}
    rows = windowed.sliding_window(spark, folder).select(
        "message_id", F.unix_seconds("window_start"), F.unix_seconds("window_end")).collect()
    assert want and sorted(map(tuple, rows), key=str) == sorted(want, key=str)


def test_cluster_top_terms(spark, folder):
    tokens = {r.message_id: r.tokens for r in digest.tokenize(spark, folder).collect()}
    idf = {r.bucket: r.idf for r in digest.idf_fit(spark, folder).collect()}
    words = spark.createDataFrame([(t,) for t in {t for ts in tokens.values() for t in ts}], "t string")
    bucket = {r.t: r.b for r in words.select("t", ft.bucket_of("t").alias("b")).collect()}
    weights = collections.defaultdict(collections.Counter)
    for r in digest.kmeans_assign(spark, folder).collect():
        weights[r.cluster_id].update(t for t in tokens[r.message_id] if t)
    want = {}
    for c, n in weights.items():
        top = sorted(((-n[t] * idf[bucket[t]], t) for t in n))[:5]
        want |= {(c, i + 1): (t, pytest.approx(-w)) for i, (w, t) in enumerate(top)}
    assert {(r.cluster_id, r["rank"]): (r.token, r.weight) for r in digest.cluster_top_terms(spark, folder).collect()} == want


def test_limit_clusters_keeps_the_lowest_ids(spark, folder):
    every = digest.cluster_representatives(spark, folder, digest.WIDE_MODEL).collect()
    want = sorted((tuple(r) for r in every), key=lambda r: r[0])[:5]
    assert sorted(map(tuple, digest.limit_clusters(spark, folder).collect())) == want


def test_timeline_corpus_build(spark, folder, scratch):
    rows = pq.read_table(os.path.join(folder, "timeline_statuses.parquet")).to_pylist()
    watched = lex(folder)["accounts"]
    latest = {}
    for r in rows:
        cur = latest.get(r["status_id"])
        if cur is None or r["fetched_at"] > cur["fetched_at"]:
            latest[r["status_id"]] = r
    per = collections.defaultdict(list)
    for r in latest.values():
        if r["account"] in watched:
            per[r["account"]].append(r)
    want = {}
    for acct, rs in per.items():
        rs.sort(key=lambda r: (r["created_at"], r["status_id"]), reverse=True)
        for r in rs[:1000]:
            rt = r["retweeted_status"]
            is_rt = rt is not None and rt["full_text"] is not None
            want[r["status_id"]] = (is_rt, rt["full_text"] if is_rt else r["full_text"],
                                    [h["text"] for h in (r["entities"]["hashtags"] or [])])
    got = {r.status_id: (r.retweet, r.tweet, r.hash_tags)
           for r in timeline.timeline_corpus_build(spark, folder, out_dir=scratch).collect()}
    assert got == want


def test_hashtag_cooccurrence_and_activity(spark, folder):
    rows = pq.read_table(os.path.join(folder, "timeline_statuses.parquet")).to_pylist()
    latest = {}
    for r in rows:
        cur = latest.get(r["status_id"])
        if cur is None or r["fetched_at"] > cur["fetched_at"]:
            latest[r["status_id"]] = r
    pairs = collections.Counter()
    for r in latest.values():
        tags = sorted({h["text"].lower() for h in (r["entities"]["hashtags"] or []) if h["text"] is not None})
        for i in range(len(tags)):
            for j in range(i + 1, len(tags)):
                pairs[(tags[i], tags[j])] += 1
    want = {k: v for k, v in pairs.items() if v >= 2}
    got = {(r.tag_a, r.tag_b): r.statuses for r in timeline.hashtag_cooccurrence(spark, folder).collect()}
    assert got == want
    acc = collections.defaultdict(lambda: [0, 0, set(), set()])
    for r in latest.values():
        a = acc[r["account"]]
        a[0] += 1
        a[1] += r["retweeted_status"] is not None
        a[2] |= {h["text"].lower() for h in (r["entities"]["hashtags"] or []) if h["text"] is not None}
        a[3] |= {m["screen_name"].lower() for m in (r["entities"]["user_mentions"] or [])
                 if m["screen_name"] is not None}
    want = {k: (v[0], v[1], len(v[2]), len(v[3])) for k, v in acc.items()}
    got = {r.account: (r.statuses, r.reposts, r.distinct_hashtags, r.distinct_mentions)
           for r in timeline.account_activity_summary(spark, folder).collect()}
    assert got == want


def test_token_count_quantiles_within_bounds(spark, folder):
    lx = lex(folder)
    _, by_id = posts(folder)
    per_day = collections.defaultdict(list)
    for r in by_id.values():
        if any(carries(r["text"], k) for k in lx["keywords"]):
            c = stream_clean(r["text"], lx["stopwords"])
            per_day[r["publish_ts"].date()].append(0 if c == "" else len(c.split(" ")))

    def q_exact(vals, p):
        vals = sorted(vals)
        k = max(1, math.ceil(p * len(vals) - 1e-12))
        return vals[k - 1]

    for r in feed_stats.approx_token_count_quantiles(spark, folder).collect():
        vals = per_day[r.day]
        assert q_exact(vals, max(r.q - 0.01, 0)) <= r.value <= q_exact(vals, min(r.q + 0.01, 1.0))


def test_keyword_cooccurrence(spark, folder):
    lx = lex(folder)
    _, by_id = posts(folder)
    want = collections.Counter()
    for r in by_id.values():
        ks = sorted(k for k in lx["keywords"] if carries(r["text"], k))
        for i in range(len(ks)):
            for j in range(i + 1, len(ks)):
                want[(r["publish_ts"].date(), ks[i], ks[j])] += 1
    got = {(r.day, r.keyword_a, r.keyword_b): r.posts
           for r in feed_stats.keyword_cooccurrence(spark, folder).collect()}
    assert got == dict(want)


_NEAR_DUPLICATES = {}


def brute_force_near_duplicates(folder):
    """All pairs of qualifying texts with Jaccard >= 0.9, by direct comparison."""
    import itertools

    if folder in _NEAR_DUPLICATES:
        return _NEAR_DUPLICATES[folder]
    lx = lex(folder)
    _, by_id = posts(folder)
    sets = {}
    for r in by_id.values():
        if r["text"] is not None:
            toks = set(stream_clean(r["text"], lx["stopwords"]).split(" ")) - {""}
            if len(toks) >= 6:
                sets[r["text"]] = toks
    want = {}
    for (ta, a), (tb, b) in itertools.combinations(sets.items(), 2):
        j = len(a & b) / len(a | b)
        if j >= 0.9:
            want[(min(ta, tb), max(ta, tb))] = round(j, 12)
    _NEAR_DUPLICATES[folder] = want
    return want


def test_saved_models_are_measured_on_all_posts(spark, folder):
    import numpy as np

    from tidewatch.operators import kmeans as km
    from tidewatch.plans import digest, model_reuse

    got = {r.model_name: r for r in model_reuse.saved_model_comparison(spark, folder).collect()}
    rows = digest.filtered_features(spark, folder).select("features").collect()
    x = np.zeros((len(rows), 500))
    for i, r in enumerate(rows):
        for e in r.features:
            x[i, e.bucket] = e.weight
    for name in (digest.DIGEST_MODEL, digest.WIDE_MODEL):
        centres = km.load_saved_model(spark, folder, name).centers
        distances = ((x[:, None, :] - centres) ** 2).sum(axis=2)
        mean, spread = distances.min(axis=1).mean(), ((x - x.mean(axis=0)) ** 2).sum(axis=1).mean()
        assert np.allclose([got[name].mean_distance, got[name].explained], [mean, 1 - mean / spread])
        assert (got[name].buckets, got[name].clusters) == (500, len(centres))
        assert np.isclose(got[name].largest_share, np.bincount(distances.argmin(axis=1)).max() / len(x))
