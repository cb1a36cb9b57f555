"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

Terms are words and their beginnings (4 to 8 bytes), so that inflected and
compound forms meet. The vocabulary holds terms that tell toxic from other
examples significantly. They are chosen one by one, each judged by the toxic
examples that few earlier terms explain; so the other words of a toxic text that
was copied many times don't count as toxic.

The examples form an inverted index cut into blocks. For each term and block
the index knows the largest weight, which bounds the cosine of every example in
the block; a block is opened only while its bound exceeds the worst of the
nearest examples so far, so the nearest are exact. They vote with weights that
grow as their distance shrinks, and their ids come along as evidence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.texts import NON_WORD, blocks
from tidewatch.operators.materialize import materialize
from tidewatch.session import ship_package

#: The classifier is fitted on at most so many labelled documents, the first by a hash of their id.
MOST_EXAMPLES = 8000
#: Terms considered for the vocabulary.
MOST_TERMS = 2048
#: Least likelihood-ratio statistic of a term (chance reaches it once in 300,000 terms or so) and least toxic examples with it.
LEAST_EVIDENCE, LEAST_TOXIC = 22.0, 3
#: A toxic example is explained by so many chosen terms.
EXPLAINED_BY = 3
BEGINNINGS = (4, 5, 6, 7, 8, None)
NEAREST, BLOCK = 15, 64


def _terms(b) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every term of a block of texts, repeats included."""
    rows = np.repeat(np.arange(len(b)), np.diff(b.bounds))
    lengths = b.ends - b.starts
    parts = [(b.hashes(n), rows) if n is None else (b.hashes(n)[lengths > n], rows[lengths > n]) for n in BEGINNINGS]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for b in blocks(batch.column("text"), NON_WORD):
            terms, rows = _terms(b)
            pairs = np.unique(np.stack([terms, rows.astype(np.uint64)]), axis=1) if len(terms) else np.zeros((2, 0), np.uint64)
            found, where, n = np.unique(pairs[0], return_inverse=True, return_counts=True)
            bad = np.bincount(where, toxic[b.first:][pairs[1].astype(np.int64)], len(found))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n), pa.array(bad.astype(np.int64))],
                                             names=["term", "n", "bad"])


class Vocabulary:
    def __init__(self, terms: np.ndarray, idf: np.ndarray):
        order = np.argsort(terms)
        self.terms, self.idf = terms[order], idf[order]
        self.some = np.zeros(1 << 16, bool)
        self.some[(self.terms & np.uint64(0xFFFF)).astype(np.int64)] = True

    def vectors(self, b) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Terms and weights of each text's unit vector; empty for a text without terms."""
        terms, rows = _terms(b)
        keep = self.some[(terms & np.uint64(0xFFFF)).astype(np.int64)]
        terms, rows = terms[keep], rows[keep]
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        keep = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        cells, n = np.unique(rows[keep] * len(self.terms) + at[keep], return_counts=True)
        edges = np.searchsorted(cells, np.arange(len(b) + 1) * len(self.terms)) if len(self.terms) else np.zeros(len(b) + 1, int)
        for i in range(len(b)):
            t = cells[edges[i]:edges[i + 1]] - i * len(self.terms)
            w = (1 + np.log(n[edges[i]:edges[i + 1]])) * self.idf[t]
            yield t, w / max(np.sqrt(w @ w), 1e-12)


class Index:
    """Postings by term, in the order of examples, with the largest weight per term and block."""

    def __init__(self, vectors: list[tuple[list[int], list[float]]], toxic: list[int], ids: list[int], terms: int):
        filled = [i for i, (t, _) in enumerate(vectors) if len(t)]
        none = [toxic[i] for i, (t, _) in enumerate(vectors) if not len(t)]
        self.base = (sum(none) + 0.02) / (len(none) + 1)
        # Examples with the same strongest term lie together, which makes the bounds of blocks tight.
        filled.sort(key=lambda i: (vectors[i][0][int(np.argmax(vectors[i][1]))], i))
        self.toxic = np.array([toxic[i] for i in filled], float)
        self.ids = np.array([ids[i] for i in filled], np.int64)
        self.blocks = -(-len(filled) // BLOCK)
        at = np.repeat(np.arange(len(filled)), [len(vectors[i][0]) for i in filled])
        term = np.concatenate([np.asarray(vectors[i][0], np.int64) for i in filled]) if filled else np.zeros(0, np.int64)
        weight = np.concatenate([np.asarray(vectors[i][1], float) for i in filled]) if filled else np.zeros(0)
        order = np.lexsort((at, term))
        self.example, self.weight = at[order], weight[order]
        cells = term[order] * self.blocks + self.example // BLOCK
        self.edges = np.searchsorted(cells, np.arange(terms * self.blocks + 1))
        self.most = np.zeros(terms * self.blocks)
        np.maximum.at(self.most, cells, self.weight)
        self.most = self.most.reshape(terms, self.blocks)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEAREST) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the largest cosine above 0, and their cosines."""
        bounds = weights @ self.most[terms]
        best, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) == k and bounds[block] <= cosines[-1]:
                break
            found = np.zeros(min(BLOCK, len(self.ids) - block * BLOCK))
            for t, w in zip(terms, weights):
                cell = t * self.blocks + block
                s = slice(self.edges[cell], self.edges[cell + 1])
                found[self.example[s] - block * BLOCK] += w * self.weight[s]
            best = np.concatenate([best, block * BLOCK + np.arange(len(found))])
            cosines = np.concatenate([cosines, found])
            order = np.lexsort((best, -cosines))[:k]
            order = order[cosines[order] > 0]
            best, cosines = best[order], cosines[order]
        return best, cosines

    def score(self, terms: np.ndarray, weights: np.ndarray) -> tuple[float, list[int]]:
        if not len(terms) or not self.blocks:
            return self.base, []
        best, cosines = self.nearest(terms, weights)
        votes = 1 / (1.05 - np.minimum(cosines, 1))
        return float((votes @ self.toxic[best] + self.base) / (votes.sum() + 1)), self.ids[best].tolist()


def _vector_batches(vocabulary: Vocabulary):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in blocks(batch.column("text"), NON_WORD):
                terms, weights = zip(*vocabulary.vectors(b))
                part = batch.slice(b.first, len(b))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("toxic"), pa.array([t.tolist() for t in terms], pa.list_(pa.int64())),
                                                  pa.array([w.tolist() for w in weights], pa.list_(pa.float64()))],
                                                 names=["doc_id", "toxic", "terms", "weights"])
    return run


def _frequency_batches(vocabulary: Vocabulary):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(vocabulary.terms) + 1, np.int64)  # the last one counts the texts
        for batch in batches:
            for b in blocks(batch.column("text"), NON_WORD):
                n[-1] += len(b)
                for terms, _ in vocabulary.vectors(b):
                    n[terms] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n))), pa.array(n)], names=["term", "n"])
    return run


def _score_batches(vocabulary: Vocabulary, index: Index):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0)
            for b in blocks(rows.field("text"), NON_WORD):
                scores, evidence = zip(*(index.score(*v) for v in vocabulary.vectors(b)))
                yield pa.RecordBatch.from_arrays([rows.slice(b.first, len(b)), pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))],
                                                 names=["row", "score", "evidence"])
    return run


def _ratio(bad, good, all_bad: float, all_good: float) -> np.ndarray:
    """Likelihood-ratio statistic of terms seen in so many toxic and other examples."""
    seen, out = np.stack([bad, good, all_bad - bad, all_good - good]).astype(float), 0.0
    n = np.array([all_bad, all_good, all_bad, all_good]) / (all_bad + all_good)
    rows = np.stack([seen[0] + seen[1]] * 2 + [seen[2] + seen[3]] * 2)
    for s, share, row in zip(seen, n, rows):
        out = out + 2 * s * np.log(np.maximum(s, 1e-9) / np.maximum(row * share, 1e-9))
    return out


def choose_terms(has: np.ndarray, toxic: np.ndarray) -> list[int]:
    """Columns of ``has`` (examples by terms) that explain the toxic examples, the most telling first."""
    good, open_, chosen = has[toxic == 0].sum(axis=0), has[toxic == 1], []
    seen = np.zeros(len(open_), int)
    while len(open_):
        bad = open_.sum(axis=0)
        told = np.where((bad >= LEAST_TOXIC) & (bad * (toxic == 0).sum() > good * len(open_)), _ratio(bad, good, len(open_), (toxic == 0).sum()), 0)
        best = int(np.argmax(told))
        if told[best] < LEAST_EVIDENCE:
            break
        chosen.append(best)
        seen += open_[:, best]
        open_[:, best] = False
        open_, seen = open_[seen < EXPLAINED_BY], seen[seen < EXPLAINED_BY]
    return chosen


def fit(docs: DataFrame, labels: DataFrame) -> tuple[Vocabulary, Index]:
    """Learn from labelled documents (``doc_id``, ``toxic`` 0 or 1), at most ``MOST_EXAMPLES`` of them."""
    ship_package(docs.sparkSession)
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_EXAMPLES))
    examples = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id"), "toxicity_examples")
    n, bad = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < bad < n:
        return Vocabulary(np.zeros(0, np.uint64), np.zeros(0)), Index([([], [])] * n, [int(bad > 0)] * n, [0] * n, 0)
    counted = examples.mapInArrow(_count_batches, "term long, n long, bad long").groupBy("term").agg(
        F.sum("n").cast("double").alias("n"), F.sum("bad").cast("double").alias("bad"))

    def part(seen, expected):
        return F.when(seen > 0, 2 * seen * F.ln(seen / expected)).otherwise(F.lit(0.0))

    share = bad / n
    good = F.col("n") - F.col("bad")
    told = (part(F.col("bad"), F.col("n") * share) + part(good, F.col("n") * (1 - share))
            + part(bad - F.col("bad"), (n - F.col("n")) * share + 1e-9) + part(n - bad - good, (n - F.col("n")) * (1 - share) + 1e-9))
    terms = (counted.where((F.col("bad") >= LEAST_TOXIC) & (F.col("bad") > 2 * share * F.col("n"))).withColumn("told", told)
             .where(F.col("told") >= LEAST_EVIDENCE).orderBy(F.desc("told"), "term").limit(MOST_TERMS).collect())
    hashes = np.array([t.term for t in terms], np.int64).view(np.uint64)
    idf = np.log((n + 1) / np.array([t.n for t in terms], float))
    vocabulary = Vocabulary(hashes, idf)
    found = examples.mapInArrow(_vector_batches(vocabulary), "doc_id long, toxic int, terms array<long>, weights array<double>").select("toxic", "terms").collect()
    has = np.zeros((len(found), len(terms)), bool)
    for i, r in enumerate(found):
        has[i, r.terms] = True
    chosen = choose_terms(has, np.array([r.toxic for r in found]))
    vocabulary = Vocabulary(vocabulary.terms[chosen], vocabulary.idf[chosen])
    if chosen:  # the weights follow all documents, not the examples alone
        counts = docs.select("text").mapInArrow(_frequency_batches(vocabulary), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        *seen, total = (r.n for r in sorted(counts.collect(), key=lambda r: r.term))
        vocabulary = Vocabulary(vocabulary.terms, np.log((total + 1) / np.array(seen, float)))
    rows = examples.mapInArrow(_vector_batches(vocabulary), "doc_id long, toxic int, terms array<long>, weights array<double>").collect()
    rows.sort(key=lambda r: (r.doc_id, r.terms, r.weights))
    return vocabulary, Index([(r.terms, r.weights) for r in rows], [r.toxic for r in rows], [r.doc_id for r in rows], len(chosen))


def toxicity_scores(docs: DataFrame, model: tuple[Vocabulary, Index]) -> DataFrame:
    """Each input row (as ``row``) with ``score`` from 0 to 1 and ``evidence``, the ids of the nearest examples.

    Only ``text`` is read. A text without telling terms, null and empty ones
    included, gets the share of toxic examples among those without such terms.
    Equal texts get equal scores. Columns of any name stay inside ``row``; an
    empty table gives an empty result.
    """
    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(_score_batches(*model), f"row {rows.schema['row'].dataType.simpleString()}, score double, evidence array<long>")


#: Rows for learning: three quarters of all ids; the others are held out.
LEARNT = "crc32(cast(doc_id as string)) % 4 != 2"
TOXIC_FROM = 0.3


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document after learning from the labels that are not held out."""
    scored = toxicity_scores(docs.select("doc_id", "text"), fit(docs, labels.where(LEARNT)))
    return scored.select("row.doc_id", F.coalesce(~F.expr(LEARNT.replace("doc_id", "row.doc_id")), F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")
