"""Periodic runs against a search over every start and period."""

import random

import numpy as np

from tidewatch.llm import periodic_runs as pr


def _plain_runs(words, least=pr.LEAST_WORDS):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(least, 2 * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def _texts(rng):
    """Random words, some with stretches that repeat, nested and side by side."""
    for case in range(250):
        words = rng.choices("abcdefghij"[:rng.randrange(1, 10)], k=rng.randrange(0, 60))
        for _ in range(rng.randrange(4)):
            at, part = rng.randrange(len(words) + 1), rng.choices("abcxyz", k=rng.randrange(1, 15))
            words[at:at] = (part * 8)[:rng.randrange(1, 7 * len(part))]
        yield words


def test_common_extensions_equal_a_plain_comparison():
    rng = np.random.default_rng(1)
    for n, letters in ((1, 1), (40, 1), (300, 2), (900, 3)):
        words = np.concatenate([rng.integers(0, letters, n), [letters]])
        words = np.concatenate([words, words[n // 3:n // 2], words[:n // 2], [letters + 1]])
        a, b = rng.integers(0, len(words), (2, 400))
        a, b = a[a != b], b[a != b]
        want = [next(k for k in range(len(words)) if max(i, j) + k >= len(words) or words[i + k] != words[j + k]) for i, j in zip(a, b)]
        assert pr.CommonExtensions(words)(a, b).tolist() == want


def test_runs_equal_a_search_over_all_periods(spark):
    texts = list(_texts(random.Random(4)))
    rows = [(i, "\n ".join(t), "x") for i, t in enumerate(texts)] + [(None, None, None), (7, "", "x"), (7, "", "x"), (1000, "A a " * 5000, "x"), (1001, "one two  " * 12, "x")]
    got = pr.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)).collect()
    assert len(got) == len(rows)
    texts = {r[0]: (r[1] or "").encode().split() for r in rows if r[0] != 7 or r[1]} | {None: []}
    for row in got:
        if row.doc_id == 7 and not row.n_words:
            continue
        words = texts[row.doc_id]
        want = _plain_runs(words) if row.doc_id != 1000 else [(0, 10000, 2)]
        assert [tuple(r) for r in row.runs] == want and row.n_words == len(words)
        gone = {i for start, length, q in want for i in range(start + q, start + length)}
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    assert pr.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
