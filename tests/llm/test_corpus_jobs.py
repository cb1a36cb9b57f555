"""Each preparation job against a plain version of itself, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import re
import subprocess
import sys
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.llm import (fingerprints, html_text, licenses, mixing, near_duplicates, packing, passages, preferences,
                           toxicity, vectors)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _words(rng, n):
    return [rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [" ".join(_words(rng, rng.randrange(1, 300))) for _ in range(120)]
    shared = " ".join(_words(rng, 60))
    for i in range(30):  # near copies: two words changed
        w = texts[i].split(" ")
        for _ in range(2):
            w[rng.randrange(len(w))] = "changed"
        texts.append(" ".join(w))
    texts += [texts[0]] * 5 + [texts[i] + "\n" + shared + " " + texts[i + 1] for i in range(40, 46)]
    texts += [None, "", "   ", "one", "One", "naïve Ünïcode ☃ text", " ".join(_words(rng, 9000))]
    out = [(i, t, "en", [None, "a", "b", "c"][i % 4], len(t or ""), "x") for i, t in enumerate(texts)]
    return out + [out[3], (None, texts[5], None, None, None, None), (7, "another text under a known id", "en", "a", 1, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def _key(x):
    return tuple((v is None, v or 0) for v in x)


def test_near_duplicates_equal_all_pairs(docs, rows, none):
    sets = []
    for r in rows:
        w = WORD.findall((r[1] or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for r, g in zip(rows, group):
        if r[0] is not None:
            least[g] = min(r[0], least.get(g, r[0]))
    want = sorted(((r[0], len(s), least.get(g)) for r, s, g in zip(rows, sets, group)), key=_key)
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted(((g.doc_id, g.n_shingles, g.component_id) for g in got), key=_key) == want
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns and left.where("doc_id = 0").count() == 1 and left.where("doc_id = 3").count() == 1


def test_every_exact_repeat_is_covered(docs, rows, none):
    words = [(r[0] if r[0] is not None else 1 << 62, WORD.findall((r[1] or "").lower())) for r in rows]
    first, want = {}, set()
    for i, w in sorted(words, key=lambda x: x[0]):
        for a in range(len(w) - 49):
            if first.setdefault(tuple(w[a:a + 50]), i) < i:
                want |= {(i, k) for k in range(a, a + 50)}
    got = {(r.doc_id if r.doc_id is not None else 1 << 62, k) for r in passages.repeated_passages(docs).collect() for k in range(r.start_word, r.end_word)}
    assert want and want <= got
    assert passages.repeated_passages(none).count() == 0
    assert passages.without_repeats(docs).columns == docs.columns


def test_repeats_are_found_where_earlier_documents_hold_a_part(spark):
    rng, texts, want = random.Random(11), [], {}
    for _ in range(12):
        passage = _words(rng, 60)
        for i in range(20):
            at = rng.randrange(26)
            texts.append(_words(rng, 30) + passage[at:at + 35] + _words(rng, 30))
        texts += [_words(rng, 40) + passage + _words(rng, 20) for _ in range(2)]
        want[len(texts) - 1] = (len(texts) - 2, 40, 100)
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    got = passages.repeated_passages(docs).collect()
    assert {r.doc_id: (r.first_doc_id, r.start_word, r.end_word) for r in got} == want and len(got) == len(want)
    assert all(" ".join(texts[r.doc_id]).encode()[r.start_byte:r.end_byte].decode().split() == texts[r.doc_id][40:100] for r in got)


@pytest.mark.parametrize("quotes", [0, 5, 20])
def test_edited_repeats_are_found_where_earlier_documents_quote_a_part(spark, quotes):
    rng, texts, want = random.Random(13), [], set()
    for _ in range(60):
        passage = _words(rng, 60)
        for _ in range(quotes):
            at = rng.randrange(26)
            texts.append(_words(rng, 30) + passage[at:at + 35] + _words(rng, 30))
        at = rng.randrange(5, 55)
        texts += [_words(rng, 40) + passage + _words(rng, 20), _words(rng, 20) + passage[:at] + ["extra"] + passage[at:] + _words(rng, 40)]
        want.add((len(texts) - 1, len(texts) - 2))
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    got = {(r.doc_id, r.first_doc_id) for r in passages.repeated_passages(docs).collect()}
    assert got <= want and len(got) >= 57


def test_passages_with_inserted_or_deleted_words_are_found(spark):
    rng, texts = random.Random(12), []
    for i in range(200):
        passage = _words(rng, 52)
        at = rng.randrange(10, 42)
        edited = passage[:at] + ["extra"] + passage[at:] if i % 2 else passage[:at] + passage[at + 1:]
        texts += [_words(rng, 30) + passage + _words(rng, 30), _words(rng, 30) + edited + _words(rng, 30)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    got = {(r.doc_id, r.first_doc_id) for r in passages.repeated_passages(docs).collect()}
    assert got <= {(i + 1, i) for i in range(0, 400, 2)} and len(got) >= 196


def test_compact_windows_equal_the_definition():
    v, edges = np.random.default_rng(0).integers(1 << 40, 1 << 60, 90).astype(np.uint64), np.array([0, 60, 63, 90])
    want = set()
    for a, b in zip(edges, edges[1:]):
        for i in range(a, b - 6):
            for j in range(i + 7, b + 1):
                want.add((i, int(i + np.argmin(v[i:j])), j - 1))
    left, at, right = passages.compact_windows(v, edges, 7)
    got = {(i, int(c), j) for x, c, y in zip(left, at, right) for i in range(x, c + 1) for j in range(max(c, i + 6), y + 1)}
    assert got == want


def test_mix_meets_its_targets(docs, none):
    got = mixing.source_mix(docs).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.source_mix(docs.repartition(5)).collect()), key=str)
    assert sum({r.source_size: r.target for r in got}.values()) == pytest.approx(sum(r.size for r in got))
    for size in {r.source_size for r in got}:
        own = [r for r in got if r.source_size == size]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2 + 300
        assert all(r.taken <= 3 * r.size for r in own)
    assert mixing.source_mix(none).count() == 0 and mixing.mixed_documents(docs).columns == docs.columns


def test_pieces_hold_the_ids_and_fill_sequences(docs, rows, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, want = Tokenizer.from_file(path), []
    for r in rows:
        ids = np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(r[0], k, s, len(ids[s:s + 2048]), zlib.crc32(ids[s:s + 2048].tobytes())) for k, s in enumerate(range(0, len(ids), 2048))]
    got = packing.pack_documents(docs, path).collect()
    assert sorted((tuple(r[:5]) for r in got), key=_key) == sorted(want, key=_key)
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048 and len(ends) <= -(-sum(ends.values()) // 2048) + 1
    assert packing.pack_documents(none, path).count() == 0


def test_words_are_encoded_once_whatever_their_case():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Tide TIDE tide\nTide", "J\u030cA j\u030ca H\u0331 I\u0307 \u0130. \u0130 \u039f\u03a3 \u00c9t\u00e9, E\u0301te\u0301", "", "  It's  3rd... A1? x\u00b2 '\u017f s!?", "a\tb \u00a0C"]
    whole = [np.array(Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    packing._known.clear()
    assert packing.token_ids(texts[:1], path) == whole[:1] and set(packing._known[path]) == {"tide"}
    assert packing.token_ids(texts, path) == whole and [packing.token_ids([t], path)[0] for t in texts] == whole


def test_fingerprints_follow_edits(docs, rows, none):
    got = fingerprints.edit_report(docs).collect()
    order = sorted(((r[0] is None, r[0] or 0, r[1] or "") for r in rows))
    want = []
    for a, b in zip(order, order[1:] + order[:1]):
        q = len(a[2]) // 4
        want.append((None if a[0] else a[1], len(a[2]), hashlib.sha256((a[2][:len(a[2]) - q] + b[2][:q]).encode()).hexdigest()))
    assert sorted((tuple(r[:3]) for r in got), key=_key) == sorted(want, key=_key)
    long = [r for r in got if r.n_chars > 400]
    assert np.mean([r.near_edited for r in long]) > 0.5 and fingerprints.edit_report(none).count() == 0


def test_toxicity_learns_telling_words_and_finds_the_nearest(spark):
    rng = random.Random(1)  # the insults are made up for the test
    texts = [" ".join(_words(rng, 40) + (["glorpish", "snurfling"] if i % 5 == 0 else [])) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, None), (900, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    got = toxicity.toxicity_report(docs, labels).collect()
    assert all(r.predicted == int(r.doc_id is not None and r.doc_id < 400 and r.doc_id % 5 == 0) for r in got)
    assert all(r.score == 0.5 or 0 <= r.score <= 1 for r in toxicity.toxicity_report(docs, labels.limit(0)).collect())
    x = np.abs(np.random.default_rng(0).standard_normal((300, 20))) * (np.random.default_rng(1).random((300, 20)) < 0.2)
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)
    index = toxicity.Index([(np.flatnonzero(r).tolist(), r[r > 0].tolist()) for r in x], [0] * 300, list(range(300)), 20)
    for q in x[:40]:
        if q.any():
            assert np.allclose(index.nearest(np.flatnonzero(q), q[q > 0])[1], np.sort(x @ q)[::-1][:15][np.sort(x @ q)[::-1][:15] > 0])


def test_toxic_terms_weigh_by_all_documents(spark):
    rng = random.Random(2)  # the insult is made up for the test
    texts = [" ".join(_words(rng, 20) + ["glorpish"] * (i % 5 == 0 or i >= 400)) for i in range(700)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    idf = toxicity.fit(docs, labels)[0].idf
    assert len(idf) and np.allclose(idf, np.log(701 / 380))


def test_vectors_link_as_in_a_full_comparison(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((300, 16))
    x[100:160] = x[0] + 0.2 * rng.standard_normal((60, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)] + [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, 1), (403, x[0].tolist(), None)]
    got = {r.vec_id: r.n_links for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (u @ u.T >= 0.93) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    assert got == {**{i: int(near[i].sum()) - 1 for i in range(300)}, 400: 0, 401: 0, 402: 0, 403: 0}


def test_preference_pairs_share_their_beginning(spark):
    a, b, c = ("user", "hi"), ("assistant", "hello"), ("assistant", "go away")  # made-up turns
    schema = "row int, chosen array<struct<role string, text string>>, rejected array<struct<role string, text string>>"
    got = preferences.format_preferences(spark.createDataFrame([(1, [a, b], [a, c]), (2, [a, b], [a, b]), (3, None, [a]), (4, [], [])], schema)).collect()
    assert [r.prompt_turns for r in sorted(got, key=lambda r: r.row.row)] == [1, 2, 0, 0]
    first = min(got, key=lambda r: r.row.row)
    assert first.prompt == "<|user|>\nhi<|end|>\n" and [tuple(p) for p in first.rejected_pieces] == [("<|assistant|>\n", False), ("go away<|end|>\n", True)]


def test_article_blocks_are_kept_and_others_left_out(spark):
    word = lambda i: " ".join(_words(random.Random(i), 12)) + "."
    page = lambda i: (f"<html><head><title>t</title></head><body><nav><ul><li><a href=/>home</a></li></ul></nav><div class='ad'>{word(-i)}</div><article><h1>A &amp; {i}</h1>"
                      f"<p>{word(i)}\n <b>x</b><p>{word(i + 1)}</article><footer>&copy; us</footer></body></html>")
    pages = spark.createDataFrame([(i, "u", page(i)) for i in range(60)] + [(99, None, None), (None, "u", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert got[99] == "" and got[5] == f"A & 5\n\n{word(5)} x\n\n{word(6)}"


def test_pages_without_named_parts_lose_their_menus(spark):
    word = lambda i: " ".join(_words(random.Random(i), 14)) + "."
    page = lambda i: (f"<html><body><div><ul><li><a href=/>home</a><li><a href=/n>news</a></ul></div><div><h1>Title {i}</h1><p>{word(i)}<p>{word(i + 1)}"
                      f"<p>{word(i + 2)}</div><div>&copy; us</div></body></html>")
    pages = spark.createDataFrame([(i, "u", page(i), "x") for i in range(60)] * 2, "page_id long, url string, html string, text string")
    got = html_text.extract_text(pages).collect()
    assert len(got) == 120 and all(r.text == f"Title {r.page_id}\n\n" + "\n\n".join(word(r.page_id + k) for k in range(3)) for r in got)
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_tags_that_may_stay_open_end_at_the_next_one():
    paths = lambda page: [(p, t) for p, t, _ in html_text.leaf_blocks(page)]
    assert paths("<ul><li>a<ul><li>b<li>c</ul><li>d</ul>e") == [
        (("ul", "li"), "a"), (("ul", "li", "ul", "li"), "b"), (("ul", "li", "ul", "li"), "c"), (("ul", "li"), "d"), ((), "e")]
    assert paths("<table><tr><td>a<td>b<tr><th>c</table><dl><dt>d<dd>e</dl>") == [
        (("table", "tr", "td"), "a"), (("table", "tr", "td"), "b"), (("table", "tr", "th"), "c"), (("dl", "dt"), "d"), (("dl", "dd"), "e")]


@pytest.mark.parametrize("tag", ["li", "div"])
def test_very_long_pages_take_little_time_and_memory(tag):
    code = f"""
import resource, time
import pyarrow as pa
from tidewatch.llm import html_text
start = time.process_time()
page = "<ul>" + "".join(f"<{tag}>item {{i}}" for i in range(100_000))
batch = pa.RecordBatch.from_pydict({{"page_id": [1, 2], "url": ["u", "u"], "html": [page, "<p>short"]}})
assert sum(b.num_rows for b in html_text._text_batches(html_text.Labeller())([batch])) == 2
print(time.process_time() - start, resource.getrusage(resource.RUSAGE_SELF).ru_maxrss)
"""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True, cwd=root, env={**os.environ, "OMP_NUM_THREADS": "1"})
    seconds, kilobytes = map(float, done.stdout.split())
    assert seconds < 60 and kilobytes < 1_000_000, done.stdout


def test_license_notices_are_found_where_they_stand(docs, spark, none):
    text = "Some words first.\nReleased under the MIT licence, as is. " + "More text. " * 30 + "Licensed under CC BY-NC 4.0."
    got = licenses.license_notices(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")).collect()
    assert [(r.license, text[r.start_char:r.end_char]) for r in got] == [("MIT", "Released under the MIT"), ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0")]
    assert licenses.license_notices(none).count() == licenses.license_notices(docs).count() == 0


def _licenses(text):
    return [f[0] for f in licenses.find_notices(text, [licenses._Notice(k, t) for k, texts in licenses.NOTICES.items() for t in texts])]


def test_another_variant_or_version_is_not_taken_for_a_known_license():
    assert "CC-BY-4.0" not in _licenses("Licensed under CC BY-NC-ND 4.0")
    assert "Apache-2.0" not in _licenses("Licensed under the Apache License, Version 1.1")
    assert "GPL-3.0" not in _licenses("This work is licensed under the GNU General Public License, version 2")
    assert "GPL-3.0" not in _licenses("This work is licensed under the GNU Lesser General Public License, version 3")
    assert _licenses("This work was licensed under the GNU General Public License, version 3") == ["GPL-3.0"]


def test_common_licenses_are_told_apart():
    for name, texts in licenses.NOTICES.items():
        for text in texts:
            assert _licenses("Some words. " + re.sub("[{}]", "", text) + ". More words.") == [name]
    assert {"LGPL-3.0", "AGPL-3.0", "MPL-2.0", "ISC", "Unlicense", "CC0-1.0", "BSD-2-Clause", "CC-BY-NC-ND-4.0"} <= set(licenses.NOTICES)


def test_a_notice_without_its_last_words_is_found():
    assert _licenses("Permission is hereby granted, free of charge, to any person obtaining a copy of this software") == ["MIT"]


def test_alignment_anchors_on_unique_words():
    assert licenses.align("x a b c d y".split(), "a b z d".split()) == [(1, 0), (2, 1), (4, 3)]
