"""Main text of web pages by a recurrent block labeller.

A page is a sequence of text blocks.  Each block is described by its tag path
(tags, classes and ids) and its words, hashed into vectors.  A bidirectional
LSTM reads the sequence both ways, so that every block is judged in the context
of the whole page.  It is trained on sampled articles set into many page
layouts, in which the place of the article is known.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import escape
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import ship_package

PATH_SIZE, WORD_SIZE, HIDDEN = 96, 16, 12
SIZE = PATH_SIZE + WORD_SIZE + 4
SAMPLE_PAGES, LAYOUTS, EPOCHS, BATCH = 100, 800, 8, 25
BLOCKS_AT_ONCE = 20_000

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
UNSEEN = {"script", "style", "template", "noscript", "title", "head", "iframe", "object", "svg", "select", "textarea", "button"}
HEAD_PARTS = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
# These can't stand in a button or a list of choices: one that is still open was never closed.
SECTIONS = {"article", "aside", "blockquote", "footer", "h1", "h2", "h3", "h4", "h5", "h6", "header", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
# A new one of these ends an open one that nobody closed.
ENDS = {"li": {"li"}, "p": {"p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
_SPACE = re.compile(r"\s+")
_NAME = re.compile(r"[a-z]+")


class _Blocks(HTMLParser):
    """Text blocks of a page with their tag paths and the characters that stand in links."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []
        self.text: list[str] = []
        self.linked = self.unseen = self.links = 0

    def flush(self) -> None:
        text = _SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            self.blocks.append((tuple(name for tag, names in self.open if tag not in INLINE for name in names), text, self.linked))
        self.text.clear()
        self.linked = 0

    def _pop(self) -> None:
        tag, _ = self.open.pop()
        self.unseen -= tag in UNSEEN
        self.links -= tag == "a"

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.flush()
        if tag in VOID:
            return
        if tag == "body":  # a head that was left open ends here
            while self.open and self.open[-1][0] != "html":
                self._pop()
        if self.open and self.open[-1][0] == "head" and tag not in HEAD_PARTS:
            self._pop()
        if tag in SECTIONS:
            at = next((i for i, (name, _) in enumerate(self.open) if name in ("button", "select")), len(self.open))
            while len(self.open) > at:
                self._pop()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in ENDS.get(tag, ()):
                while len(self.open) > i:
                    self._pop()
                break
            if self.open[i][0] not in INLINE:
                break
        words = [w for k, v in attrs if k in ("class", "id", "role") and v for w in _NAME.findall(v.lower())]
        self.open.append((tag, (f"<{tag}>", *words)))
        self.unseen += tag in UNSEEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        if any(t == tag for t, _ in self.open):
            while self.open[-1][0] != tag:
                self._pop()
            self._pop()

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.text.append(data)
            self.linked += len(data) * (self.links > 0)


def page_blocks(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    """(tag path, text, characters in links) of each block, in page order; scripts, styles and comments are left out."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


@lru_cache(maxsize=20_000)
def _place(word: str, size: int) -> tuple[int, float]:
    h = crc32(word.encode("utf-8", "replace"))
    return h % size, 1.0 if h & 0x80000000 else -1.0


@lru_cache(maxsize=5_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    out = np.zeros(PATH_SIZE, np.float32)
    for word in set(path):
        at, sign = _place(word, PATH_SIZE)
        out[at] += sign
    return out


def features(blocks: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
    out = np.zeros((len(blocks), SIZE), np.float32)
    for row, (path, text, linked) in zip(out, blocks, strict=True):
        row[:PATH_SIZE] = _path_vector(path)
        words = text.split(" ")
        # All different words; those of long blocks weigh less each, so that a block's words weigh about as much as those of a short one.
        places, signs = zip(*[_place(w, WORD_SIZE) for w in set(text.lower().split(" "))])
        row[PATH_SIZE : PATH_SIZE + WORD_SIZE] = np.bincount(places, signs, WORD_SIZE) * (0.4 / max(4, len(places) ** 0.5))
        row[-4:] = np.log1p(len(words)) / 4, linked / len(text), text[-1] in ".!?", 1
    return out


# Places of articles and of everything else, as (tag, class).
ARTICLE = [("article", ""), ("main", ""), ("div", "content"), ("div", "post-body"), ("section", "entry"), ("div", "article-text"), ("article", "post"), ("div", "story")]
OTHER = [
    ("nav", ""), ("ul", "menu"), ("header", ""), ("header", "site-header"), ("footer", ""), ("div", "footer"), ("aside", ""), ("div", "sidebar"), ("aside", "related"),
    ("div", "cookie-notice"), ("div", "banner consent"), ("div", "ad"), ("div", "ads sponsored"), ("div", "advert promo"), ("form", "newsletter"), ("form", ""), ("div", "comments"),
    ("section", "comments"), ("ol", "comment-list"), ("div", "share social"), ("div", "breadcrumb"), ("div", "popup modal"), ("div", "notice"), ("div", "login subscribe"),
]
AFTER = {"comments", "comment-list", "footer", "related", "newsletter"}


def lay_out(article: list[str], phrases: list[str], rng: np.random.Generator) -> tuple[str, str]:
    """A page around an article, and the article's text."""

    def short() -> str:
        return escape(phrases[rng.integers(len(phrases))])

    def other(tag: str, kind: str) -> str:
        n = int(rng.integers(1, 7))
        if tag in ("nav", "ul", "ol") or rng.random() < 0.2:
            inner = "".join(f"<li><a href='/'>{short().split(' ')[0]}</a></li>" if tag != "ol" else f"<li><p>{short()}</p></li>" for _ in range(n))
            inner = inner if tag in ("ul", "ol") else f"<ul>{inner}</ul>"
        elif tag == "form":
            inner = f"<label>{short()}</label><input name=q><p>{short()}</p>"
        elif rng.random() < 0.5:
            inner = short()
        else:
            inner = "".join(f"<p>{short()}</p>" for _ in range(n))
        return f"<{tag} class='{kind}'>{inner}</{tag}>" if kind else f"<{tag}>{inner}</{tag}>"

    chosen = [OTHER[i] for i in rng.choice(len(OTHER), int(rng.integers(2, 8)), replace=False)]
    late = [c for c in chosen if c[0] == "footer" or AFTER & set(c[1].split()) or rng.random() < 0.3]
    tag, kind = ARTICLE[rng.integers(len(ARTICLE))] if rng.random() < 0.7 else ARTICLE[0]
    parts = [f"<h1>{escape(article[0])}</h1>"]
    for text in article[1:]:
        style = rng.random()
        parts.append(f"<h2>{escape(text)}</h2>" if style < 0.05 else f"<ul><li>{escape(text)}</li></ul>" if style < 0.1 else f"<blockquote>{escape(text)}</blockquote>" if style < 0.13 else f"<p>{escape(text)}</p>")
    inside = [other(*c) for c in chosen if c not in late and rng.random() < 0.15]
    for block in inside:
        parts.insert(int(rng.integers(1, len(parts) + 1)), block)
    body = "".join(other(*c) for c in chosen if c not in late) + f"<{tag} class='{kind}'>{''.join(parts)}</{tag}>" + "".join(other(*c) for c in late)
    wrap = rng.random()
    return (f"<body><div class='page'>{body}</div></body>" if wrap < 0.3 else f"<body>{body}</body>"), "\n".join(article)


def _pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for p in pages])
    x = np.zeros((sizes.max(), len(pages), pages[0].shape[1]), np.float32)
    for i, p in enumerate(pages):
        x[: len(p), i] = p
    return x, sizes


def _turned(x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each page's blocks in reverse order; padding stays behind."""
    t = np.arange(len(x))[:, None]
    return x[np.where(t < sizes, sizes - 1 - t, t), np.arange(x.shape[1])]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(x: np.ndarray, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """Outputs of one LSTM direction, and what the backward pass needs."""
    drive = x @ w
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    out, kept = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
    for t in range(len(x)):
        z = drive[t] + h @ u
        gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
        i, f, o = np.split(gates, 3, axis=1)
        before, at = c, h
        c = f * c + i * new
        h = o * np.tanh(c)
        out[t] = h
        kept.append((i, f, o, new, before, c, at))
    return out, kept


def _back(x: np.ndarray, u: np.ndarray, kept: list, d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    dz = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
    du = np.zeros_like(u)
    dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
    for t in range(len(x) - 1, -1, -1):
        i, f, o, new, before, c, at = kept[t]
        dh = dh + d_out[t]
        squashed = np.tanh(c)
        dc = dc + dh * o * (1 - squashed**2)
        dz[t] = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)], axis=1)
        du += at.T @ dz[t]
        dh, dc = dz[t] @ u.T, dc * f
    return np.tensordot(x, dz, ((0, 1), (0, 1))), du


def predict(model: dict[str, np.ndarray], pages: list[np.ndarray]) -> list[np.ndarray]:
    """Probability of belonging to the article, for every block of every page."""
    x, sizes = _pad(pages)
    ahead, _ = _run(x, model["w0"], model["u0"])
    behind, _ = _run(_turned(x, sizes), model["w1"], model["u1"])
    p = _sigmoid(np.concatenate([ahead, _turned(behind, sizes), x], axis=2) @ model["v"])
    return [p[:n, i] for i, n in enumerate(sizes)]


def train(pages: list[tuple[np.ndarray, np.ndarray]], seed: int = 7) -> dict[str, np.ndarray]:
    """Fit the labeller to (features, labels) of pages, by Adam on the mean log loss of blocks."""
    rng = np.random.default_rng(seed)
    model = {f"{k}{i}": (rng.standard_normal((n, 4 * HIDDEN)) * 0.15).astype(np.float32) for i in (0, 1) for k, n in (("w", SIZE), ("u", HIDDEN))}
    model["v"] = np.zeros(2 * HIDDEN + SIZE, np.float32)
    first, second = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(pages))
        for at in range(0, len(order), BATCH):
            chosen = [pages[i] for i in order[at : at + BATCH]]
            x, sizes = _pad([c[0] for c in chosen])
            y, _ = _pad([c[1][:, None] for c in chosen])
            turned = _turned(x, sizes)
            ahead, kept0 = _run(x, model["w0"], model["u0"])
            behind, kept1 = _run(turned, model["w1"], model["u1"])
            top = np.concatenate([ahead, _turned(behind, sizes), x], axis=2)
            error = (_sigmoid(top @ model["v"]) - y[:, :, 0]) * (np.arange(len(x))[:, None] < sizes) / sizes.sum()
            d_top = error[:, :, None] * model["v"]
            grads = {"v": np.tensordot(error, top, ((0, 1), (0, 1)))}
            grads["w0"], grads["u0"] = _back(x, model["u0"], kept0, d_top[:, :, :HIDDEN])
            grads["w1"], grads["u1"] = _back(turned, model["u1"], kept1, _turned(d_top[:, :, HIDDEN : 2 * HIDDEN], sizes))
            step += 1
            for k, g in grads.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                model[k] = model[k] - 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def training_pages(articles: list[list[str]], layouts: int = LAYOUTS, seed: int = 7) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features and labels of articles in random layouts."""
    rng = np.random.default_rng(seed)
    phrases = [" ".join(t.split(" ")[:k]) for a in articles for t, k in zip(a, rng.integers(1, 25, len(a)), strict=True)] or ["Home"]
    out = []
    for _ in range(layouts):
        source = articles[rng.integers(len(articles))] if articles else ["Title", "Text."]
        take = int(rng.integers(1, min(len(source), 25) + 1))
        article = [f"{t} ␟" for t in source[:take]]  # a mark that tells the article's blocks from the others
        html, _ = lay_out(article, phrases, rng)
        blocks = page_blocks(html)
        labels = np.array([b[1].endswith("␟") for b in blocks], np.float32)
        out.append((features([(p, t.removesuffix(" ␟"), n) for p, t, n in blocks]), labels))
    return out


def sample_articles(pages: DataFrame, limit: int = SAMPLE_PAGES) -> list[list[str]]:
    """Text blocks of up to ``limit`` pages, those of the longest runs of paragraphs; only their wording is used."""
    rows = pages.filter("length(html) between 500 and 20000").select("html").limit(limit).collect()
    texts = [[t for p, t, _ in page_blocks(r.html) if "<p>" in p] for r in rows]
    return [t for t in texts if t]


def _extracted(batches: Iterator[pa.RecordBatch], model: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    def labelled(rows: list[tuple]) -> pa.RecordBatch:
        texts = [""] * len(rows)
        order = sorted((i for i, r in enumerate(rows) if r[2]), key=lambda i: len(rows[i][2]))
        for at in range(0, len(order), 64):
            part = order[at : at + 64]
            for i, p in zip(part, predict(model, [features(rows[i][2]) for i in part]), strict=True):
                texts[i] = " ".join(b[1] for b, q in zip(rows[i][2], p, strict=True) if q > 0.5)
        return pa.record_batch([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string()), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    rows, size = [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            page_id, url, html = (c[i].as_py() for c in batch.columns)
            rows.append((page_id, url, page_blocks(html or "")))
            size += len(rows[-1][2])
            if size >= BLOCKS_AT_ONCE:
                yield labelled(rows)
                rows, size = [], 0
    if rows:
        yield labelled(rows)


def extract_main_text(pages: DataFrame, model: dict[str, np.ndarray] | None = None) -> DataFrame:
    """The article of every page: page_id, url, text and n_chars (code points).

    Without a ``model``, one is trained on layouts around the wording of up to
    ``SAMPLE_PAGES`` pages.  Blocks are joined in page order by one blank.  Null
    and empty pages, and pages without an article, give an empty text.
    """
    ship_package(pages.sparkSession)
    model = model or train(training_pages(sample_articles(pages)))
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(lambda it: _extracted(it, model), "page_id long, url string, text string, n_chars long")
