"""Find benchmark passages in training documents with an FM-index per shard of text.

Every shard of documents is indexed by its words: a suffix array gives the
Burrows-Wheeler transform, a wavelet matrix answers rank queries on it, and
every eighth suffix position is kept.  All phrases are then searched together,
last word first; the occurrences are located by walking back to a kept
position, and those that overlap become one removal span.

Words that no phrase uses cannot take part in an occurrence.  The index leaves
them out, and with them every run of known words shorter than the shortest
phrase, so that its size follows the suspicious text and not the whole shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscope.llm.flat_text import PLAIN_WORDS, FlatText, flat_text, slices

# Consecutive words of an item that count as a leak; a shorter item counts whole.
WINDOW_WORDS = 10
# Benchmark text searched in one pass over the documents; more text takes more passes.
BLOCK_BYTES = 32 << 20
SHARD_BYTES = 4 << 20
_SAMPLE_EVERY = 8

FOUND = ("n_words", "n_hit", "items", "spans")
FINDINGS = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"


class WaveletMatrix:
    """Rank queries over a sequence of small integers, one bit level at a time."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (values >> bit) & 1
            rank = np.zeros(len(values) + 1, dtype=np.int32)
            np.cumsum(ones, out=rank[1:])
            zeros = len(values) - int(rank[-1])
            self.levels.append((bit, rank, zeros))
            values = np.concatenate([values[ones == 0], values[ones == 1]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before position ``at``, for arrays of both."""
        low = np.zeros_like(at)
        for bit, rank, zeros in self.levels:
            one = ((symbol >> bit) & 1).astype(bool)
            low = np.where(one, zeros + rank[low], low - rank[low])
            at = np.where(one, zeros + rank[at], at - rank[at])
        return at - low


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[: max(0, n - width)] = rank[width:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.zeros(n, dtype=np.int64)
        new[1:] = np.cumsum(np.diff(key[order]) != 0)
        rank[order] = new
        if n == 0 or new[-1] == n - 1:
            return order
        width *= 2


class FmIndex:
    """Counts and locates word sequences in a text of word numbers below ``2**bits``.

    The text ends with its only 0."""

    def __init__(self, text: np.ndarray, bits: int):
        order = suffix_array(text)
        self.last = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1 << bits))])
        self.wavelet = WaveletMatrix(self.last, bits)
        self.sampled = order % _SAMPLE_EVERY == 0
        self.sample_rank = np.concatenate([[0], np.cumsum(self.sampled)])
        self.samples = order[self.sampled]

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and text position of every occurrence.

        Row ``i`` of ``phrases`` holds its word numbers in the first ``lengths[i]`` columns."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.last), dtype=np.int64)
        live = np.arange(len(phrases))
        for step in range(phrases.shape[1]):
            going = live[lengths[live] > step]
            word = phrases[going, lengths[going] - 1 - step]
            low[going] = self.before[word] + self.wavelet.rank(word, low[going])
            high[going] = self.before[word] + self.wavelet.rank(word, high[going])
            live = live[high[live] > low[live]]
        counts = (high - low)[live]
        rows = np.repeat(low[live] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(live, counts), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        rows, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        todo = np.flatnonzero(~self.sampled[rows])
        while len(todo):
            word = self.last[rows[todo]]
            rows[todo] = self.before[word] + self.wavelet.rank(word, rows[todo])
            steps[todo] += 1
            todo = todo[~self.sampled[rows[todo]]]
        return self.samples[self.sample_rank[rows]] + steps


@dataclass
class Phrases:
    """The distinct windows of a block of items, as rows of word numbers from 2."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    owners: list[list[str]]


def phrase_windows(items: list[tuple[str, str]], width: int = WINDOW_WORDS) -> Phrases | None:
    """All runs of ``width`` words of each (id, text); None if no item has a word."""
    flat = flat_text(pa.array([text for _, text in items], type=pa.large_string()))
    starts, ends = flat.spans(PLAIN_WORDS[flat.data])
    if not len(starts):
        return None
    vocabulary, numbers = np.unique(flat.hashes(starts, ends, lower=True), return_inverse=True)
    edges = flat.per_text(starts)
    owners: dict[tuple[int, ...], set[str]] = {}
    for (item, _), at, end in zip(items, edges[:-1], edges[1:], strict=True):
        words = (numbers[at:end] + 2).tolist()
        for k in range(max(1, len(words) - width + 1) if words else 0):
            owners.setdefault(tuple(words[k : k + width]), set()).add(item)
    lengths = np.array([len(words) for words in owners])
    table = np.zeros((len(owners), lengths.max()), dtype=np.int64)
    for k, words in enumerate(owners):
        table[k, : len(words)] = words
    return Phrases(vocabulary, table, lengths, [sorted(ids) for ids in owners.values()])


def occurrences(flat: FlatText, starts: np.ndarray, ends: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Phrase number and first word of every occurrence in a shard whose words are given."""
    hashes = flat.hashes(starts, ends, lower=True)
    number = np.searchsorted(phrases.vocabulary, hashes)
    number[number == len(phrases.vocabulary)] = 0
    known = phrases.vocabulary[number] == hashes
    edge = np.zeros(len(starts) + 1, dtype=bool)
    edge[flat.per_text(starts)] = True
    first = np.flatnonzero(known & (edge[:-1] | ~np.concatenate([[False], known[:-1]])))
    last = np.flatnonzero(known & (edge[1:] | ~np.concatenate([known[1:], [False]])))
    length = last - first + 1
    first, length = first[length >= phrases.lengths.min()], length[length >= phrases.lengths.min()]
    if not len(first):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    # One text of all the runs, each followed by a 1 that no phrase holds, and a single 0 at the end.
    at = np.cumsum(length + 1) - (length + 1)
    source = np.arange(int((length + 1).sum())) + np.repeat(first - at, length + 1)
    text = np.append(np.append(number, 0)[source] + 2, 0)
    text[at + length] = 1
    index = FmIndex(text, int(len(phrases.vocabulary) + 1).bit_length())
    phrase, position = index.find(phrases.words, phrases.lengths)
    return phrase, source[position]


def _scan(batches: Iterator[pa.RecordBatch], phrases: Phrases | None, keep: list[str], earlier: bool):
    for batch in slices(batches, "text", SHARD_BYTES):
        flat = flat_text(batch.column("text"))
        starts, ends = flat.spans(PLAIN_WORDS[flat.data])
        edges = flat.per_text(starts)
        covered = np.zeros(len(starts) + 1, dtype=np.int64)
        items: list[set[str]] = [set() for _ in range(len(flat))]
        if phrases is not None and len(starts):
            phrase, word = occurrences(flat, starts, ends, phrases)
            np.add.at(covered, word, 1)
            np.add.at(covered, word + phrases.lengths[phrase], -1)
            text = np.searchsorted(edges, word, side="right") - 1
            for k, p in set(zip(text.tolist(), phrase.tolist(), strict=True)):
                items[k].update(phrases.owners[p])
        if earlier:
            for k, (found, spans) in enumerate(zip(batch.column("items").to_pylist(), batch.column("spans").to_pylist(), strict=True)):
                items[k].update(found)
                for span in spans:
                    at = np.searchsorted(starts, flat.bounds[k] + np.array([span["start"], span["end"]]))
                    covered[at] += (1, -1)
        hit = np.cumsum(covered)[:-1] > 0
        inside = FlatText(hit, edges)
        first, past = inside.spans(hit)
        owner = np.searchsorted(edges, first, side="right") - 1
        spans = pa.StructArray.from_arrays(
            [pa.array((starts[first] - flat.bounds[owner]).astype(np.int32)), pa.array((ends[past - 1] - flat.bounds[owner]).astype(np.int32))], ["start", "end"]
        )
        offsets = np.searchsorted(first, edges).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in keep), pa.array(np.diff(edges)), pa.array(inside.count(hit)), pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.ListArray.from_arrays(offsets, spans)],
            names=[*keep, "n_words", "n_hit", "items", "spans"],
        )


def item_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[str, str]]]:
    """The items as (id, text), in lists of about ``block_bytes`` of text; the driver holds one at a time."""
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((item or "", text or ""))
        size += len(text or "")
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_phrases(docs: DataFrame, benchmark: DataFrame, *, block_bytes: int = BLOCK_BYTES, keep_text: bool = True, finish: Callable | None = None, schema: StructType | None = None) -> DataFrame:
    """Add to each document the words and spans it shares with the ``benchmark`` items.

    ``n_words`` counts the document's words (ASCII letters, digits and characters
    beyond ASCII; A-Z as a-z), ``n_hit`` those inside a shared window of ten
    words, ``items`` lists the item ids and ``spans`` the byte ranges.  NULL and
    empty texts have no words; an item without words is never found, and a NULL
    item id counts as the empty one.  Repeated rows are each answered.  Columns
    of these names that ``docs`` has already are replaced.  ``finish`` may turn the
    record batches into others, of ``schema``, in the same worker."""
    docs = docs.drop(*FOUND)
    keep = docs.columns
    blocks = [phrase_windows(block) for block in item_blocks(benchmark, block_bytes)] or [None]
    for k, phrases in enumerate(blocks):
        shared = docs.sparkSession.sparkContext.broadcast(phrases)
        columns = keep if keep_text or k + 1 < len(blocks) else [c for c in keep if c != "text"]
        last = k + 1 == len(blocks)
        found = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in columns), FINDINGS])
        after = finish if finish and last else iter
        docs = docs.mapInArrow(lambda batches, shared=shared, columns=columns, k=k, after=after: after(_scan(batches, shared.value, columns, k > 0)), schema if finish and last else found)
    return docs


def items_digest(items: list[str]) -> str:
    return hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()


def remove_phrases(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with every span shared with the benchmark cut out of ``text``.

    Texts without such a span stay as they are, NULL included, and so do all other columns."""
    own = {name: f"own {name}" for name in FOUND if name in docs.columns}
    names, columns = docs.columns, [own.get(name, name) for name in docs.columns]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            hit = np.flatnonzero(np.asarray(batch.column("n_hit")) > 0)
            if len(hit):
                values = texts.to_pylist()
                for k in hit:
                    raw, at, parts = values[k].encode(), 0, []
                    for span in batch.column("spans")[k].as_py():
                        parts.append(raw[at : span["start"]])
                        at = span["end"]
                    values[k] = b"".join([*parts, raw[at:]]).decode()
                texts = pa.array(values, texts.type)
            yield pa.RecordBatch.from_arrays([texts if name == "text" else batch.column(name) for name in columns], names=names)

    return find_phrases(docs.withColumnsRenamed(own), benchmark, finish=cut, schema=docs.schema)
