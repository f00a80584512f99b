"""Extract the main text of web pages with a recurrent network that labels every block.

A page becomes its sequence of text blocks.  Each block is described by the tags
and class names above it, its hashed words and its size; a bidirectional LSTM
reads the whole sequence, so that a block is judged by what stands before and
after it.  The network is small and trained in seconds, on real pages whose
containers say what they hold and on pages composed from their blocks with other
layouts: other container names, notices, forms, side columns and comments.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.flat_text import SPACED_WORDS, flat_text, slices

# Pages, the first by a hash of their id, that the network is trained on, and layouts composed from them.
TRAINING_PAGES = 200
COMPOSED_PAGES = 1_500
# Longer pages are trained on in stretches of this many blocks.
TRAINED_BLOCKS = 200

# A quote opens a value only after "=".  It was never closed if the next one stands after "=", too, with a tag's end between them.
# Nothing here is read twice, so that broken markup takes no longer.
_VALUE = r"=(?:\s*+(?:\"(?:[^\">]*+\"|[^\"]*+(?<!=)\")|'(?:[^'>]*+'|[^']*+(?<!=)')))?+"
_OTHER_TOKENS = r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
_TOKEN = re.compile(rf"{_OTHER_TOKENS}|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|{_VALUE})*+)(>?)", re.S)
_UNQUOTED_TOKEN = re.compile(rf"{_OTHER_TOKENS}|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(>?)", re.S)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_PARTS = re.compile(r"[a-zA-Z]+")
# Their content is no markup and ends at their end tag alone.
_RAW = {"script", "style", "noscript", "title", "iframe", "textarea"}
# Hidden up to their end tag, if they have one.
_SKIPPED = {"template", "object"}
# Hidden, too, but hold no paragraphs or sections: one of those ends a control that was left open.
_CONTROLS = {"svg", "select", "button"}
_ENDS_CONTROLS = {"article", "aside", "body", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "main", "nav", "p", "section", "table"}
_INLINE = {*_CONTROLS, "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

# Container names that say what a part of a page is.
_MAIN_NAMES = ("article", "main", "content", "post", "entry", "story", "text")
_OTHER_NAMES = (
    *("nav", "menu", "navbar", "breadcrumb", "header", "masthead", "footer", "aside", "sidebar", "widget", "related", "share", "social", "toolbar"),
    *("ad", "ads", "advert", "advertisement", "sponsor", "promo", "banner", "cookie", "consent", "notice", "alert", "popup", "modal"),
    *("form", "subscribe", "newsletter", "signup", "login", "search", "comment", "comments", "reply", "respond", "discussion"),
)

_PATH, _WORDS, _HIDDEN_UNITS = 128, 32, 16
_INPUT = _PATH + _WORDS + 3


@lru_cache(100_000)
def _tag_names(tag: str, attributes: str) -> tuple[str, ...]:
    """The tag and the parts of its class, id and role, in lower case."""
    named = [part.lower() for groups in _NAMES.findall(attributes) for value in groups for part in _NAME_PARTS.findall(value)]
    return (tag, *named)


@dataclass
class Block:
    """A run of text without a block-level tag inside: its text, the names above it and its linked share."""

    text: str
    names: tuple[str, ...]
    linked: float


class _Page:
    """The open elements of a page while it is read, and its blocks so far."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.stack: list[tuple[str, tuple[str, ...]]] = []
        self.open: Counter[str] = Counter()
        self.above: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = 0
        # Where in the stack the outermost open control is.
        self.control: int | None = None

    def add(self, text: str) -> None:
        if self.control is None:
            self.parts.append(text)
            self.linked += len(text) * (self.open["a"] > 0)

    def finish(self) -> None:
        if self.parts:
            raw = "".join(self.parts)
            self.parts.clear()
            if text := " ".join(unescape(raw).split()):
                self.blocks.append(Block(text, tuple(self.above), min(1.0, self.linked / len(raw))))
        self.linked = 0

    def start(self, tag: str, names: tuple[str, ...]) -> None:
        if tag in _CONTROLS and self.control is None:
            self.control = len(self.stack)
        self.stack.append((tag, names))
        self.open[tag] += 1
        if tag not in _INLINE:
            self.above.update(names)

    def end(self, place: int) -> None:
        """Close all elements from ``place`` in the stack on."""
        if any(tag not in _INLINE for tag, _ in self.stack[place : self.control]):
            self.finish()
        for tag, names in self.stack[place:]:
            self.open[tag] -= 1
            for name in names if tag not in _INLINE else ():
                self.above[name] -= 1
                if not self.above[name]:
                    del self.above[name]
        del self.stack[place:]
        if self.control is not None and self.control >= place:
            self.control = None

    def end_last(self, tag: str, through: Callable[[str], bool] = lambda tag: True) -> None:
        """Close the innermost ``tag``, if it is open and only tags that ``through`` accepts are inside it."""
        if self.open[tag]:
            for place in range(len(self.stack) - 1, -1, -1):
                if self.stack[place][0] == tag:
                    self.end(place)
                    return
                if not through(self.stack[place][0]):
                    return


def page_blocks(html: str) -> list[Block]:
    """The visible text blocks of a page in page order, character references decoded and white space collapsed.

    Broken markup is read as browsers do, but a quote, control or object that is
    never closed hides no text after it."""
    page, at, token = _Page(), 0, _TOKEN
    never_closed: set[str] = set()
    html = html.replace("\0", "")
    while (match := token.search(html, at)) is not None:
        closing, tag, attributes, end = match.groups()
        if tag and not end and token is _TOKEN and ">" in attributes:
            # The quotes of this tag never come right: from here on tags end at the next ">".
            token = _UNQUOTED_TOKEN
            continue
        if match.start() > at:
            page.add(html[at : match.start()])
        at = match.end()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            page.end_last(tag)
        elif tag in _RAW or tag in _SKIPPED:
            closed = None if tag in never_closed else re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            if closed:
                at = closed.end()
            elif tag in _RAW:
                at = len(html)
            else:
                never_closed.add(tag)
        else:
            if page.control is not None and tag in _ENDS_CONTROLS:
                page.end(page.control)
            if tag == "br":
                page.add(" ")
            elif tag not in _INLINE and page.control is None:
                if tag in _CLOSED_BY_NEXT:
                    page.end_last(tag, _INLINE.__contains__)
                page.finish()
            if tag not in _EMPTY and not attributes.endswith("/"):
                page.start(tag, _tag_names(tag, attributes))
    page.add(html[at:])
    page.finish()
    return page.blocks


@lru_cache(100_000)
def _bin(name: str) -> int:
    return zlib.crc32(name.encode()) % _PATH


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row of network input for each block."""
    x = np.zeros((len(blocks), _INPUT), dtype=np.float32)
    for row, block in zip(x, blocks, strict=True):
        for name in block.names:
            row[_bin(name)] = 1
    flat = flat_text(pa.array([block.text for block in blocks], pa.large_string()))
    starts, ends = flat.spans(SPACED_WORDS[flat.data])
    counts = np.diff(flat.per_text(starts))
    owner = np.repeat(np.arange(len(blocks)), counts)
    words = (flat.hashes(starts, ends, lower=True) % np.uint64(_WORDS)).astype(np.int64)
    x[:, _PATH:-3] = np.bincount(owner * _WORDS + words, minlength=len(blocks) * _WORDS).reshape(-1, _WORDS) / np.maximum(counts, 1)[:, None]
    x[:, -3] = np.log1p(counts) / 5
    x[:, -2] = [block.linked for block in blocks]
    x[:, -1] = 1
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class BlockLabeller:
    """A bidirectional LSTM over block vectors with one output for each block."""

    def __init__(self, seed: int = 1):
        rng, h = np.random.default_rng(seed), _HIDDEN_UNITS
        self.weights = {}
        for side in ("forward", "backward"):
            self.weights[side, "input"] = rng.normal(0, 0.1, (_INPUT, 4 * h))
            self.weights[side, "state"] = rng.normal(0, 0.2, (h, 4 * h))
        self.weights["output"] = rng.normal(0, 0.2, 2 * h)
        self.weights["bias"] = np.zeros(1)
        self.weights = {name: weights.astype(np.float32) for name, weights in self.weights.items()}

    def _run(self, side: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """States of one direction for ``x`` of shape (steps, pages, inputs), and what the gradient needs."""
        h = _HIDDEN_UNITS
        drive = (x.reshape(-1, _INPUT) @ self.weights[side, "input"]).reshape(*x.shape[:2], 4 * h)
        state, cell = np.zeros((x.shape[1], h), x.dtype), np.zeros((x.shape[1], h), x.dtype)
        states, trace = np.zeros((*x.shape[:2], h), x.dtype), []
        steps = range(len(x)) if side == "forward" else range(len(x) - 1, -1, -1)
        for t in steps:
            gates = drive[t] + state @ self.weights[side, "state"]
            keep, put, out, new = _sigmoid(gates[:, :h] + 1), _sigmoid(gates[:, h : 2 * h]), _sigmoid(gates[:, 2 * h : 3 * h]), np.tanh(gates[:, 3 * h :])
            # Past the end of a page the state stays empty.
            after = (keep * cell + put * new) * mask[t][:, None]
            trace.append((t, state, cell, after, keep, put, out, new))
            cell, state = after, out * np.tanh(after)
            states[t] = state
        return states, trace

    def logits(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        sides = [self._run(side, x, mask) for side in ("forward", "backward")]
        states = np.concatenate([states for states, _ in sides], axis=2)
        return states @ self.weights["output"] + self.weights["bias"], states, [trace for _, trace in sides]

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict:
        """Of the mean cross-entropy over the blocks marked in ``mask``."""
        h = _HIDDEN_UNITS
        logits, states, traces = self.logits(x, mask)
        error = (_sigmoid(logits) - y) * mask / mask.sum()
        found = {"output": np.einsum("tb,tbh->h", error, states), "bias": np.array([error.sum()])}
        for k, side in enumerate(("forward", "backward")):
            above = error[:, :, None] * self.weights["output"][k * h : (k + 1) * h]
            weights = self.weights[side, "state"]
            drive, recurrent = np.zeros((*x.shape[:2], 4 * h), x.dtype), np.zeros_like(weights)
            d_state, d_cell = np.zeros((x.shape[1], h), x.dtype), np.zeros((x.shape[1], h), x.dtype)
            for t, state, cell, after, keep, put, out, new in reversed(traces[k]):
                d_state = d_state + above[t]
                squashed = np.tanh(after)
                d_cell = (d_cell + d_state * out * (1 - squashed**2)) * mask[t][:, None]
                gates = np.concatenate([d_cell * cell * keep * (1 - keep), d_cell * new * put * (1 - put), d_state * squashed * out * (1 - out), d_cell * put * (1 - new**2)], axis=1)
                drive[t] = gates
                recurrent += state.T @ gates
                d_state, d_cell = gates @ weights.T, d_cell * keep
            found[side, "input"] = x.reshape(-1, _INPUT).T @ drive.reshape(-1, 4 * h)
            found[side, "state"] = recurrent
        return found

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = 10, batch: int = 64, rate: float = 0.02, seed: int = 2) -> None:
        """Train on (block vectors, labels) by Adam."""
        rng, moments, step = np.random.default_rng(seed), {k: [np.zeros_like(w), np.zeros_like(w)] for k, w in self.weights.items()}, 0
        for epoch in range(epochs):
            order = rng.permutation(len(pages))
            for at in range(0, len(order), batch):
                x, mask, y = _padded([pages[k] for k in order[at : at + batch]])
                step += 1
                for k, g in self.gradients(x, mask, y).items():
                    m = moments[k]
                    m[0] += 0.1 * (g - m[0])
                    m[1] += 0.001 * (g * g - m[1])
                    self.weights[k] -= rate * (1 - epoch / epochs) * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)

    def is_main(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text."""
        found: list[np.ndarray] = [np.zeros(0, dtype=bool)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        at = 0
        while at < len(order):
            # Pages of like length run together; the longest ones alone.
            end = at + 1
            while end < len(order) and (end - at + 1) * len(pages[order[end]]) <= max(4096, len(pages[order[at]]) * 2):
                end += 1
            group = order[at:end]
            x, mask, _ = _padded([(pages[k], np.zeros(len(pages[k]))) for k in group])
            logits = self.logits(x, mask)[0]
            for column, k in enumerate(group):
                found[k] = logits[: len(pages[k]), column] > 0
            at = end
        return found


def _padded(pages: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    steps = max(len(x) for x, _ in pages)
    x, mask, y = np.zeros((steps, len(pages), _INPUT), np.float32), np.zeros((steps, len(pages)), np.float32), np.zeros((steps, len(pages)), np.float32)
    for k, (vectors, labels) in enumerate(pages):
        x[: len(vectors), k], mask[: len(vectors), k], y[: len(vectors), k] = vectors, 1, labels
    return x, mask, y


def _named_label(block: Block) -> int:
    """1 if the block stands in a container of main text and in none of another kind."""
    return int(not any(name in _OTHER_NAMES for name in block.names) and any(name in _MAIN_NAMES for name in block.names))


def _composed_page(rng: np.random.Generator, texts: list[str]) -> list[tuple[Block, int]]:
    """A page of a random layout: parts of other kinds around and between paragraphs of main text."""
    pick = lambda names: names[rng.integers(len(names))]
    any_text = lambda: texts[rng.integers(len(texts))]
    short = lambda: " ".join(any_text().split()[: rng.integers(1, 6)])
    wrap = lambda: ("div", *(["wrapper"] if rng.random() < 0.3 else []), *(["page"] if rng.random() < 0.3 else []))

    def other(above: tuple[str, ...]) -> list[tuple[Block, int]]:
        name = pick(_OTHER_NAMES)
        holder = (name,) if name in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.5 else (pick(("div", "section", "ul")), name)
        listed, made = rng.random() < 0.5, []
        for _ in range(rng.integers(1, 9 if listed else 4)):
            inner = ("ul", "li") if listed else pick((("p",), ("div",), ("h3",), ()))
            made.append((Block(short() if listed or rng.random() < 0.4 else any_text(), (*above, *holder, *inner), float(rng.random() < (0.8 if listed else 0.1))), 0))
        return made

    top = wrap() if rng.random() < 0.5 else ()
    name = pick(_MAIN_NAMES)
    main = (*top, name) if name in ("article", "main") else (*top, pick(("div", "section")), name)
    page = [block for _ in range(rng.integers(0, 5)) for block in other(top)]
    if rng.random() < 0.8:
        page.append((Block(short(), (*main, pick(("h1", "h2"))), 0.0), 1))
    for _ in range(rng.integers(1, 14)):
        inner = pick((("p",), ("p",), ("p",), ("div",), ("ul", "li"), ("blockquote", "p"), ("h2",), ("pre",), ("table", "tr", "td")))
        page.append((Block(short() if rng.random() < 0.2 else any_text(), (*main, *inner), float(rng.random() < 0.05)), 1))
        if rng.random() < 0.06:
            page += other(main)
    if rng.random() < 0.4:
        page += other(main)
    return page + [block for _ in range(rng.integers(0, 5)) for block in other(top)]


def learn_labeller(pages: DataFrame) -> BlockLabeller:
    """Train on the first ``TRAINING_PAGES`` pages by a hash of their id, and on layouts composed from them."""
    filled = pages.where(F.col("html").isNotNull() & F.col("page_id").isNotNull())
    order = F.xxhash64("page_id"), F.col("page_id")
    # The ids are chosen first, so that only the pages of the sample are sent to the driver.
    chosen = [row.page_id for row in filled.select("page_id").distinct().orderBy(*order).limit(TRAINING_PAGES).collect()]
    sample = [page_blocks(row.html) for row in filled.where(F.col("page_id").isin(chosen)).groupBy("page_id").agg(F.min("html").alias("html")).orderBy(*order).collect()]
    texts = [block.text for page in sample for block in page] or ["text"]
    rng = np.random.default_rng(3)
    made = [[(block, _named_label(block)) for block in page] for whole in sample for at in range(0, len(whole), TRAINED_BLOCKS) for page in [whole[at : at + TRAINED_BLOCKS]]]
    made += [_composed_page(rng, texts) for _ in range(COMPOSED_PAGES)]
    labeller = BlockLabeller()
    labeller.fit([(block_vectors([block for block, _ in page]), np.array([label for _, label in page])) for page in made])
    return labeller


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of ``html`` and its length ``n_chars``.

    Blocks are joined by an empty line.  A NULL or empty page, or one without main
    text, gives the empty string.  Repeated rows are each answered."""
    model = pages.sparkSession.sparkContext.broadcast(learn_labeller(pages))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = [page_blocks(html or "") for html in batch.column("html").to_pylist()]
            vectors = block_vectors([block for page in found for block in page])
            main = model.value.is_main(np.split(vectors, np.cumsum([len(page) for page in found])[:-1]))
            texts = ["\n\n".join(block.text for block, kept in zip(page, keep, strict=True) if kept) for page, keep in zip(found, main, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(text) for text in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
