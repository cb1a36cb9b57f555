"""Main text of web pages, block by block, with a recurrent labeller.

A page is cut into its leaf blocks in page order. Each block is described by
the tags, classes and ids above it, by its words (both hashed into short
vectors) and by a few shape figures. A bidirectional LSTM reads the whole
sequence, so a block is judged in the context of all others, and marks those
that belong to the article.

The network learns from pages whose markup names its parts (``article``,
``nav``, ``footer``, a class ``ad`` and the like). During training, names are
swapped for others of the same kind or hidden, and further notices, menus and
comments are put in between, so that it also reads pages laid out otherwise.
Where no page of a table names its parts, it learns from the shape of the blocks:
sentences with few links, and what stands between them, are the article.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.texts import NON_WORD, blocks
from tidewatch.session import ship_package

#: Pages to learn from, the first by a hash of their id.
TRAINING_PAGES = 300
PATH_SIZE, WORD_SIZE, SHAPE_SIZE, HIDDEN = 96, 48, 5, 24
STEPS, BATCH, RATE = 160, 32, 0.01

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|select|svg|iframe|object)\b.*?(?:</\1\s*>|$)"
                    r"|</?[a-zA-Z](?:[^>\"']|\"[^\"]*\"|'[^']*')*>|<[!?][^>]*>|[^<]+|<", re.S | re.I)
_TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*)")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Tags that may stay open: a new one ends the open ones of the first group, unless one of the second lies in between.
LEFT_OPEN = {"li": ({"li"}, {"ul", "ol", "menu"}), "tr": ({"tr"}, {"table"}), "option": ({"option"}, {"datalist"}),
             **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})), **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
             **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot"}, {"table"}))}
#: Deeper tags count as neighbours, as in browsers.
DEEPEST = 512
#: Characters of html read at once, unless one page is longer, and blocks that the network reads at once, likewise.
CHARACTERS_AT_ONCE, BLOCKS_AT_ONCE = 1 << 21, 1 << 14
#: Names under which pages keep their article, and everything else.
ARTICLE_NAMES = (("article",), ("main",), ("div", "content"), ("div", "post"), ("div", "entry"), ("div", "article", "body"), ("section", "story"))
OTHER_NAMES = (("nav",), ("nav", "menu"), ("header",), ("footer",), ("aside",), ("div", "sidebar"), ("div", "ad"), ("div", "ads"), ("div", "advert"),
               ("div", "banner"), ("div", "promo"), ("div", "cookie", "notice"), ("div", "notice"), ("form",), ("div", "comments"), ("section", "comments"),
               ("div", "comment"), ("div", "newsletter"), ("div", "related"), ("div", "share"), ("head", "title"), ("div", "breadcrumb"), ("div", "login"))
_INSIDE = {n[-1] for n in ARTICLE_NAMES} - {"body"} | {"post", "article"}  # every page has a body
_OUTSIDE = {n[-1] for n in OTHER_NAMES} | {"cookie", "head"}

Path = tuple[str, ...]


def leaf_blocks(page: str) -> list[tuple[Path, str, float]]:
    """Each block's path of names, its text, and the share of the text in links."""
    found, stack, text, linked = [], [], [], 0

    def flush() -> None:
        nonlocal linked
        joined = re.sub(r"\s+", " ", html.unescape("".join(text))).strip()
        if joined:
            found.append((tuple(n for tag in stack if tag[0] not in INLINE for n in tag), joined, min(1.0, linked / len(joined))))
        text.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        t = token[0]
        if t[0] != "<" or t == "<":
            text.append(t)
            if any(tag[0] == "a" for tag in stack):
                linked += len(t)
            continue
        tag = _TAG.match(t)
        if not tag or token[1]:
            continue
        name = tag[2].lower()
        if name == "br":
            text.append(" ")
        if name not in INLINE:
            flush()
        if tag[1]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if at is not None:
                del stack[at:]
        elif name not in VOID:
            if name not in INLINE:  # an open paragraph, and what is open in it, ends before the next block
                at = next((i for i, tag in enumerate(stack) if tag[0] == "p"), None)
                if at is not None:
                    del stack[at:]
            ends, within = LEFT_OPEN.get(name, ((), ()))
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] in ends or stack[i][0] in within), None) if ends else None
            if at is not None and stack[at][0] in ends:
                del stack[at:]
            del stack[DEEPEST - 1:]
            names = " ".join("".join(m) for m in _NAMES.findall(t)).lower()
            stack.append((name, *re.findall(r"[a-z]+", names)))
    flush()
    return found


def named_part(path: Path) -> int | None:
    """1 for a block in a part named as the article, 0 in another named part, None if no name tells."""
    if any(n in _OUTSIDE for n in path):
        return 0
    return 1 if any(n in _INSIDE for n in path) else None


def shaped_part(page: list[tuple[Path, str, float]]) -> list[int]:
    """1 for each block that looks like a part of an article, or stands between two of them; 0 for the others."""
    prose = [len(t) >= 50 and links < 0.3 and t[-1] in ".!?:\"”…。" for _, t, links in page]
    near = [False, *prose, False]
    return [int(p or page[i][2] < 0.3 and near[i + 2] and (near[i] or page[i][0][-1:] in [(f"h{k}",) for k in range(1, 7)]))
            for i, p in enumerate(prose)]


def _path_vector(path: Path, known: dict) -> np.ndarray:
    if path not in known:
        v = np.zeros(PATH_SIZE, np.float32)
        for n in path[2:] if path[:1] == ("html",) else path:
            h = zlib.crc32(n.encode())
            v[h % PATH_SIZE] += 1
            v[(h >> 12) % PATH_SIZE] -= 1
        known[path] = np.clip(v, -2, 2)
    return known[path]


def block_vectors(page_blocks: list[tuple[Path, str, float]]) -> np.ndarray:
    """One row per block."""
    n, known = len(page_blocks), {}
    words = np.zeros((n, WORD_SIZE), np.float32)
    shape = np.zeros((n, SHAPE_SIZE), np.float32)
    for b in blocks(pa.array([t for _, t, _ in page_blocks], pa.string()), NON_WORD):
        rows = np.repeat(np.arange(len(b)), np.diff(b.bounds)) + b.first
        h = b.hashes()
        np.add.at(words, (rows, (h % np.uint64(WORD_SIZE)).astype(np.int64)), np.where(h >> np.uint64(63), 1, -1))
        shape[b.first:b.first + len(b), 0] = np.log1p(np.diff(b.bounds)) / 4
    words /= np.maximum(np.linalg.norm(words, axis=1, keepdims=True), 1)
    shape[:, 1] = [share for _, _, share in page_blocks]
    shape[:, 2] = [t[-1] in ".!?" for _, t, _ in page_blocks]
    shape[:, 3] = np.arange(n) / max(n, 1)
    shape[:, 4] = 1
    paths = np.stack([_path_vector(p, known) for p, _, _ in page_blocks]) if n else np.zeros((0, PATH_SIZE), np.float32)
    return np.concatenate([paths, words, shape], axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 0):
        rng, size = np.random.default_rng(seed), PATH_SIZE + WORD_SIZE + SHAPE_SIZE
        normal = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {"xf": normal(size, 4 * HIDDEN), "xb": normal(size, 4 * HIDDEN), "hf": normal(HIDDEN, 4 * HIDDEN),
                  "hb": normal(HIDDEN, 4 * HIDDEN), "out": normal(2 * HIDDEN, 1), "bias": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, way: str, learning: bool) -> tuple[np.ndarray, list]:
        """States after each step of ``x`` (steps, pages, features), and what learning needs."""
        z, states = x @ self.p["x" + way], []
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        out = np.zeros((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)):
            gates = z[t] + h @ self.p["h" + way]
            i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN] + np.repeat([0, 1, 0], HIDDEN).astype(np.float32)), 3, axis=1)
            g = np.tanh(gates[:, 3 * HIDDEN:])
            if learning:
                states.append((h, c, i, f, o, g))
            c = f * c + i * g
            h = out[t] = o * np.tanh(c)
        return out, states

    def _learn(self, x: np.ndarray, way: str, states: list, d_out: np.ndarray, grads: dict) -> None:
        dz = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
        dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g = states[t]
            tanh_c = np.tanh(f * c + i * g)
            dh = dh + d_out[t]
            dc = dc + dh * o * (1 - tanh_c ** 2)
            dz[t] = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * tanh_c * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
            grads["h" + way] += h.T @ dz[t]
            dh, dc = dz[t] @ self.p["h" + way].T, dc * f
        grads["x" + way] += np.tensordot(x, dz, ((0, 1), (0, 1)))

    @staticmethod
    def _arrange(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Blocks by step and page, both ways round, and the mapping between the two."""
        lengths, width = np.array([len(p) for p in pages]), pages[0].shape[1]
        x = np.zeros((lengths.max(), len(pages), width), np.float32)
        for i, p in enumerate(pages):
            x[:len(p), i] = p
        steps = np.arange(len(x))[:, None]
        back = np.where(steps < lengths, lengths - 1 - steps, steps)
        return x, np.take_along_axis(x, back[..., None], 0), back

    def _forward(self, pages: list[np.ndarray], learning: bool = False):
        x, turned, back = self._arrange(pages)
        (ahead, s1), (behind, s2) = self._read(x, "f", learning), self._read(turned, "b", learning)
        both = np.concatenate([ahead, np.take_along_axis(behind, back[..., None], 0)], axis=2)
        return _sigmoid((both @ self.p["out"])[..., 0] + self.p["bias"]), (x, turned, back, both, s1, s2)

    def predict(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of each block to belong to the article; pages of like length are read together."""
        out: list = [np.zeros(0, np.float32)] * len(pages)
        order = [i for i in np.argsort([len(p) for p in pages], kind="stable") if len(pages[i])]
        while order:  # the longest first, which all others of a batch are padded to
            part = order[-max(1, min(64, BLOCKS_AT_ONCE // len(pages[order[-1]]))):]
            del order[-len(part):]
            y, _ = self._forward([pages[i] for i in part])
            for k, i in enumerate(part):
                out[i] = y[:len(pages[i]), k]
        return out

    def fit(self, pages: list[tuple[list[tuple[Path, str, float]], list[int | None]]], seed: int = 0) -> "Labeller":
        """Learn from pages and the labels of their blocks: 1 for the article, 0 for the rest, None for unknown."""
        rng = np.random.default_rng(seed)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        for step in range(1, STEPS + 1 if pages else 1):
            chosen = [_varied(*pages[i], rng) for i in rng.integers(len(pages), size=BATCH)]
            vectors, labels = [block_vectors(b) for b, _ in chosen], [y for _, y in chosen]
            y, (x, turned, back, both, s1, s2) = self._forward(vectors, learning=True)
            d = np.zeros_like(y)
            for i, known in enumerate(labels):
                d[:len(known), i] = (y[:len(known), i] - known) / sum(map(len, labels))
            grads = {k: np.zeros_like(v) for k, v in self.p.items()}
            grads["out"], grads["bias"] = np.tensordot(both, d, ((0, 1), (0, 1)))[:, None], np.array([d.sum()])
            d_both = d[..., None] * self.p["out"][:, 0]
            self._learn(x, "f", s1, d_both[..., :HIDDEN], grads)
            self._learn(turned, "b", s2, np.take_along_axis(d_both[..., HIDDEN:], back[..., None], 0), grads)
            for k, g in grads.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                self.p[k] = (self.p[k] - RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return self


def _varied(page: list[tuple[Path, str, float]], known: list[int | None], rng: np.random.Generator) -> tuple[list[tuple[Path, str, float]], np.ndarray]:
    """A page with other names for its parts and further blocks outside the article, and its labels."""
    out, labels = [], []
    own, hidden = ARTICLE_NAMES[rng.integers(len(ARTICLE_NAMES))], rng.random() < 0.15
    renamed = rng.random() < 0.6
    for (path, text, links), inside in zip(page, known):
        if inside is None:
            continue
        if rng.random() < 0.15:
            names = OTHER_NAMES[rng.integers(len(OTHER_NAMES))]
            out.append((("html", "body", *(own if rng.random() < 0.3 else ()), *names, *(("p",) if rng.random() < 0.6 else ())),
                        " ".join(page[rng.integers(len(page))][1].split()[:rng.integers(1, 40)]) or "-", float(rng.random() < 0.3)))
            labels.append(0)
        if inside and renamed:
            path = ("html", "body", *(() if hidden else own), *path[-1:])
        out.append((path, text, links))
        labels.append(inside)
    return out or [(("p",), "-", 0.0)], np.array(labels or [0], np.float32)


def fit(pages: DataFrame, most: int = TRAINING_PAGES) -> Labeller:
    """Learn from at most ``most`` pages of a table, those that name their parts if there are any."""
    keyed = pages.where("html is not null").select(F.xxhash64("page_id", "html").alias("key"), "html")
    # The keys are chosen first, so that every task does not send its own choice of whole pages.
    keys = [r.key for r in keyed.select("key").orderBy("key").limit(most).collect()]
    chosen = keyed.where(F.col("key") <= keys[-1]).dropDuplicates(["key"]) if keys else keyed.limit(0)
    rows = sorted(chosen.collect(), key=lambda r: r.key)
    read = [b for b in (leaf_blocks(r.html) for r in rows) if b]
    named = [(b, [named_part(p) for p, _, _ in b]) for b in read]
    named = [(b, known) for b, known in named if 1 in known]
    return Labeller().fit(named or [(b, shaped_part(b)) for b in read])


def _page_groups(htmls: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of pages to read at once."""
    start = size = 0
    for i, page in enumerate(htmls):
        if i > start and (size + len(page) > CHARACTERS_AT_ONCE or i - start == 256):
            yield start, i
            start, size = i, 0
        size += len(page)
    if htmls:
        yield start, len(htmls)


def _text_batches(model: Labeller):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            htmls = [h or "" for h in batch.column("html").to_pylist()]
            for start, end in _page_groups(htmls):
                part = batch.slice(start, end - start)
                pages = [leaf_blocks(h) for h in htmls[start:end]]
                chosen = model.predict([block_vectors(p) for p in pages])
                texts = ["\n\n".join(t for (_, t, _), y in zip(p, c) if y >= 0.5) for p, c in zip(pages, chosen)]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                                  pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])
    return run


def extract_text(pages: DataFrame, model: Labeller | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each page.

    Blocks of the article are joined by an empty line, in page order. Inside a
    block, character references are decoded and white space is one space. A null
    or empty page, or one without an article, gives an empty text. Rows with null
    or repeated ids are treated like any other; other columns are ignored; an
    empty table gives an empty result.
    """
    ship_package(pages.sparkSession)
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        _text_batches(model or fit(pages)), "page_id long, url string, text string, n_chars long")
