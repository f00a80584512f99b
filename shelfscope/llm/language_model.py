"""Score documents with a word model whose counts live in a log-frequency Bloom filter.

A quantised count ``q`` is stored by adding the n-gram to the filter once for
each level up to ``q``; it is read back by probing level after level until one is
missing.  All n-grams go in, however rare, so the filter grows with the corpus.
It reaches the workers in blocks of bounded size, one pass over the texts each.

A word's probability is its share after the previous word, with the weight that the
previous word's history earns, and its share of all tokens for the rest.  The
probabilities of all words that can follow a word add up to 1, but for about one
unseen pair in 10,000 that the filter takes for a seen one.  An unknown word is
spelled out: its letters have probabilities of their own, learned from the
distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.flat_text import SPACED_WORDS, FlatText, flat_text, lower_strings, mix, slices, window_hashes
from shelfscope.sources import tables

# Every document whose id's crc32 has this remainder is held out of the counts.
HOLD_OUT = 10
# The part of the filter that a worker holds at once.
BLOCK_BYTES = 128 << 20
# Words whose exact counts every worker holds, 32 bytes each; other words have theirs in the filter.
FREQUENT_WORDS = 1_000_000
# Weight of a word's share of all tokens: so many times the number of different words seen after the previous one.
BACK_OFF = 3.0

_SEGMENT_BYTES = 1 << 16
# A first level that is wrongly found makes an unseen n-gram a seen one, so it is probed more often.
_FIRST_PROBES, _PROBES = 8, 3
_FILLED = 0.3
_COUNTED_BYTES = 4 << 20
_SCORED_BYTES = 2_000_000
_U64 = np.uint64
_PAIR, _WORD, _FOLLOWED, _FOLLOWERS = (_U64(x) for x in (0x51ED270B, 0x2545F491, 0x9E6C63D0, 0x3C6EF372))
_BLANKS = 3  # stand before a word's first letter; also the longest context of a letter
# Lengths in bytes of the contexts that predict a letter, and how far each is trusted.
_CONTEXTS = {_BLANKS: 0.7, 1: 0.3}
_LETTERS, _CONTEXT_ROWS = 256, 1 << 14

# The least count of each level; small counts are exact.
_STEP = 1.12
LEVELS = np.unique(np.ceil(_STEP ** np.arange(268)))[:255]
# The count that a level stands for: 0 for none, then the geometric middle of its range.
COUNT_OF_LEVEL = np.concatenate([[0], np.sqrt(LEVELS[:-1] * (LEVELS[1:] - 1)), LEVELS[-1:]])


def levels_of(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(LEVELS, counts, side="right")


class CountFilter:
    """Some segments of a Bloom filter of (n-gram, level) entries; one segment holds all bits of an n-gram.

    ``segments`` are those from number ``first`` on, of ``total``."""

    def __init__(self, segments: np.ndarray, first: int, total: int):
        self.segments, self.first, self.total = segments, first, total

    @staticmethod
    def segment(keys: np.ndarray, total: int) -> np.ndarray:
        return (keys % _U64(total)).astype(np.int64)

    @staticmethod
    def _bits(keys: np.ndarray, level: int) -> Iterator[np.ndarray]:
        entry = mix(keys + _U64(level * 0x9E3779B97F4A7C15 % 2**64))
        step = (entry >> _U64(32)) | _U64(1)
        for _ in range(_PROBES if level else _FIRST_PROBES):
            yield (entry & _U64(8 * _SEGMENT_BYTES - 1)).astype(np.int64)
            entry = entry + step

    @classmethod
    def fill(cls, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The bytes of the segment that holds ``keys``."""
        bits = np.zeros(8 * _SEGMENT_BYTES, dtype=bool)
        levels = levels_of(counts)
        for level in range(int(levels.max(initial=0))):
            for bit in cls._bits(keys[levels > level], level):
                bits[bit] = True
        return np.packbits(bits, bitorder="little")

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each n-gram's count; 0 for unseen ones, for those of other segments and for key 0."""
        found = np.zeros(len(keys), dtype=np.uint8)
        asked = np.flatnonzero(keys)
        kinds, kind = np.unique(keys[asked], return_inverse=True)
        segment = self.segment(kinds, self.total) - self.first
        live = np.flatnonzero((segment >= 0) & (segment < len(self.segments)))
        level_of_kind = np.zeros(len(kinds), dtype=np.uint8)
        for level in range(len(LEVELS)):
            hit = np.ones(len(live), dtype=bool)
            for bit in self._bits(kinds[live], level):
                hit &= (self.segments[segment[live], bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
            live = live[hit]
            if not len(live):
                break
            level_of_kind[live] = level + 1
        found[asked] = level_of_kind[kind]
        return found


def tokens(column: pa.Array) -> tuple[FlatText, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of each text, an empty word as its end, and their hashes.

    Returns the flat text, starts, ends, hashes, and the first token of each text."""
    flat = flat_text(column)
    starts, ends = flat.spans(SPACED_WORDS[flat.data])
    edges = flat.per_text(starts)
    starts, ends = (np.insert(x, edges[1:], flat.bounds[1:]) for x in (starts, ends))
    return flat, starts, ends, flat.hashes(starts, ends, lower=True), edges + np.arange(len(edges))


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often each lower-case word occurs; the empty word counts the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _COUNTED_BYTES):
            flat, starts, ends, hashes, _ = tokens(batch.column("text"))
            _, first, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([lower_strings(flat, starts[first], ends[first]), pa.array(n)], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _spelling(words: pa.Array) -> tuple[dict[int, np.ndarray], np.ndarray, np.ndarray]:
    """For each length of context, the table row of each letter's context; the letters; and the word of each.

    The end of a word counts as a letter, 0."""
    flat = flat_text(words)
    lengths = np.diff(flat.bounds)
    padded = lengths + _BLANKS + 1
    at = np.cumsum(padded) - padded
    letters = np.zeros(int(padded.sum()), dtype=np.uint8)
    letters[np.repeat(at + _BLANKS - flat.bounds[:-1], lengths) + np.arange(len(flat.data))] = flat.data
    steps = lengths + 1
    place = np.repeat(at - (np.cumsum(steps) - steps), steps) + np.arange(int(steps.sum())) + _BLANKS
    rows = {width: (window_hashes(letters.astype(_U64) + _U64(width << 8), width)[place - width] % _U64(_CONTEXT_ROWS)).astype(np.int64) for width in _CONTEXTS}
    return rows, letters[place].astype(np.int64), np.repeat(np.arange(len(flat)), steps)


def letter_counts(words: DataFrame) -> np.ndarray:
    """How often each letter follows each (hashed) context in the distinct words: a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "word"):
            rows, letters, _ = _spelling(batch.column("word"))
            cells, n = np.unique(np.concatenate([row * _LETTERS + letters for row in rows.values()]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], names=["cell", "n"])

    found = words.select("word").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.full(_CONTEXT_ROWS * _LETTERS, 1 / _LETTERS, dtype=np.float32)
    table[found.column("cell").to_numpy()] += found.column("n").to_numpy()
    table = table.reshape(_CONTEXT_ROWS, _LETTERS)
    return table / table.sum(axis=1, keepdims=True)


def _word_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        flat = flat_text(batch.column("word"))
        yield pa.RecordBatch.from_arrays([pa.array(flat.hashes(flat.bounds[:-1], flat.bounds[1:]).view(np.int64)), batch.column("n")], names=["key", "n"])


def _pairs(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Key of each token after the one before it; 0 for the first token of a text."""
    keys = np.zeros(len(hashes), dtype=_U64)
    keys[1:] = mix(hashes[:-1] * _U64(3) + hashes[1:]) ^ _PAIR
    keys[edges[:-1]] = 0
    return keys


def pair_counts(texts: DataFrame) -> DataFrame:
    """``key``, ``before`` (key of the first word) and ``n`` of each pair of neighbouring tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _COUNTED_BYTES):
            _, _, _, hashes, edges = tokens(batch.column("text"))
            keys, first, n = np.unique(_pairs(hashes, edges), return_index=True, return_counts=True)
            real = keys != 0
            columns = keys[real].view(np.int64), hashes[first[real] - 1].view(np.int64), n[real]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "before", "n"])

    return texts.select("text").mapInArrow(count, "key long, before long, n long").groupBy("key", "before").agg(F.sum("n").alias("n"))


def followers(pairs: DataFrame) -> DataFrame:
    """For each word (``key``) that others follow: the sum of its pairs' counts as the filter gives them, and the number of its pairs."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, word = np.unique(np.asarray(batch.column("before")), return_inverse=True)
            followed = np.bincount(word, weights=COUNT_OF_LEVEL[levels_of(np.asarray(batch.column("n")))], minlength=len(words))
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(followed), pa.array(np.bincount(word, minlength=len(words)))], names=["key", "followed", "followers"])

    return pairs.select("before", "n").mapInArrow(add, "key long, followed double, followers long").groupBy("key").agg(F.sum("followed").alias("followed"), F.sum("followers").alias("followers"))


def _member(ordered: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in a sorted array, and whether it is there."""
    if not len(ordered):
        return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
    at = np.searchsorted(ordered, keys)
    at[at == len(ordered)] = 0
    return at, ordered[at] == keys


def least_count(counted: DataFrame, room: int) -> int:
    """The smallest count ``c`` for which at most ``room`` rows have the count ``c`` or more.

    Counts are taken by level, so that the driver sees a row for each level only."""
    level = F.floor(F.log2("n") * 4)
    rows = counted.groupBy(level.alias("level")).agg(F.min("n").alias("least"), F.count("*").alias("size")).collect()
    total, least = 0, max((row.least for row in rows), default=0) + 1
    for row in sorted(rows, key=lambda row: -row.level):
        total += row["size"]
        if total > room:
            break
        least = row.least
    return least


def store_filter(counted: DataFrame, path: str) -> int:
    """Write the filter of an n-gram table (``key``, ``n``), one row for each segment; returns the number of segments."""
    bits = _FIRST_PROBES + _PROBES * F.least(F.col("n") - 1, F.log("n") / F.lit(float(np.log(_STEP))))
    filled = counted.agg(F.sum(bits)).first()[0] or 0
    total = 1 + int(filled / -np.log(1 - _FILLED) / (8 * _SEGMENT_BYTES))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column("key")).view(_U64)
            yield pa.RecordBatch.from_arrays([pa.array(CountFilter.segment(keys, total)), *batch.columns], names=["segment", "key", "n"])

    def fill(table: pa.Table) -> pa.Table:
        keys, counts = (table.column(c).to_numpy() for c in ("key", "n"))
        data = CountFilter.fill(keys.view(_U64), counts).tobytes()
        return pa.table({"segment": [table.column("segment")[0].as_py()], "bits": pa.array([data], pa.binary())})

    placed = counted.select("key", "n").mapInArrow(place, "segment long, key long, n long")
    tables.write_parquet(placed.groupBy("segment").applyInArrow(fill, "segment long, bits binary"), path)
    return total


def read_filter(stored: DataFrame, first: int, end: int, total: int) -> CountFilter:
    """The segments from ``first`` up to ``end``."""
    segments = np.zeros((min(end, total) - first, _SEGMENT_BYTES), dtype=np.uint8)
    for row in stored.where(F.col("segment").between(first, end - 1)).toLocalIterator():
        segments[row.segment - first] = np.frombuffer(row.bits, dtype=np.uint8)
    return CountFilter(segments, first, total)


@dataclass
class Model:
    """What a worker needs besides the filter; its size is bounded.

    ``words`` are the sorted keys of the frequent words; ``stats`` has their count,
    the sum of their pairs' counts and the number of their pairs."""

    words: np.ndarray
    stats: np.ndarray
    letters: np.ndarray
    n: int
    distinct: int
    unknown: float
    back_off: float = BACK_OFF

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.1) / (self.n + 0.1 * (self.distinct + 1)))

    def spelled(self, words: pa.Array) -> np.ndarray:
        """Probability of each unknown word among all unknown ones."""
        rows, letters, word = _spelling(words)
        step = sum(trust * self.letters[rows[width], letters] for width, trust in _CONTEXTS.items())
        return 10 ** np.maximum(np.bincount(word, weights=np.log10(step), minlength=len(words)), -290)

    def queries(self, hashes: np.ndarray, edges: np.ndarray, frequent: np.ndarray) -> np.ndarray:
        """What each token asks the filter: its pair and, for a rare word, its count, followed and followers."""
        keys = np.zeros((len(hashes), 4), dtype=_U64)
        keys[:, 0] = _pairs(hashes, edges)
        for k, salt in enumerate((_WORD, _FOLLOWED, _FOLLOWERS), 1):
            keys[~frequent, k] = hashes[~frequent] ^ salt
        return keys

    def probabilities(self, levels: np.ndarray, at: np.ndarray, frequent: np.ndarray, edges: np.ndarray, spell) -> np.ndarray:
        """Probability of each token after the one before it; ``spell`` gives those of unknown words, by their places."""
        found = COUNT_OF_LEVEL[levels]
        pair, stats = found[:, 0], found[:, 1:]
        stats[frequent] = self.stats[at[frequent]]
        alone = stats[:, 0] / max(self.n, 1) * (1 - self.unknown)
        new = np.flatnonzero(stats[:, 0] == 0)
        if len(new):
            alone[new] = self.unknown * spell(new)
        followed, rest = np.zeros(len(alone)), np.zeros(len(alone))
        followed[1:], rest[1:] = stats[:-1, 1], self.back_off * stats[:-1, 2]
        followed[edges[:-1]] = rest[edges[:-1]] = 0
        total = followed + rest
        return np.maximum(np.where(total > 0, (pair + rest * alone) / np.maximum(total, 1), alone), 1e-300)


def _score(batches: Iterator[pa.RecordBatch], model: Model, counts: CountFilter, last: bool) -> Iterator[pa.RecordBatch]:
    """Add what one block of the filter knows to ``levels``; with the last block, score the texts."""
    for batch in slices(batches, "text", _SCORED_BYTES):
        flat, starts, ends, hashes, edges = tokens(batch.column("text"))
        at, frequent = _member(model.words, hashes)
        levels = counts.levels(model.queries(hashes, edges, frequent).ravel())
        if counts.first:
            levels = np.maximum(levels, np.frombuffer(b"".join(batch.column("levels").to_pylist()), dtype=np.uint8))
        if not last:
            offsets = pa.py_buffer((4 * edges).astype(np.int32))
            known = pa.Array.from_buffers(pa.binary(), len(flat), [None, offsets, pa.py_buffer(levels)])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "held_out", "text")), known], names=["doc_id", "held_out", "text", "levels"])
            continue

        def spell(new: np.ndarray) -> np.ndarray:
            _, first, number = np.unique(hashes[new], return_index=True, return_inverse=True)
            return model.spelled(lower_strings(flat, starts[new[first]], ends[new[first]]))[number]

        probability = model.probabilities(levels.reshape(-1, 4), at, frequent, edges, spell)
        exact = np.zeros(len(hashes))
        exact[frequent] = model.base(model.stats[at[frequent], 0])
        rare = np.flatnonzero(~frequent)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("held_out"),
                pa.array(np.diff(edges)),
                pa.array(np.add.reduceat(frequent.astype(np.int64), edges[:-1])),
                pa.array(np.add.reduceat(exact, edges[:-1])),
                pa.array(np.add.reduceat(np.log10(probability), edges[:-1])),
                pa.ListArray.from_arrays(np.searchsorted(rare, edges).astype(np.int32), pa.array(hashes[rare].view(np.int64))),
            ],
            names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"],
        )


def held_out(doc_id: str, folds: int) -> Column:
    """Whether the crc32 of the id as text is divisible by ``folds``; a NULL id is not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


@dataclass
class Learned:
    """A model, its stored filter with the number of segments, and the stored statistics of all words."""

    model: Model
    segments: DataFrame
    total: int
    stats: DataFrame


def _stored(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    path = tables.fresh_output_path(df.sparkSession, name)
    tables.write_parquet(df, path)
    return tables.read_parquet(df.sparkSession, path), path


def learn(texts: DataFrame) -> Learned:
    """Count all words and all pairs of neighbouring words in ``text``."""
    spark = texts.sparkSession
    words, words_path = _stored(word_counts(texts), "word-counts")
    totals = words.agg(F.sum("n").alias("n"), F.count("*").alias("distinct"), F.sum((F.col("n") == 1).cast("long")).alias("once")).first()
    n = totals.n or 0
    pairs, pairs_path = _stored(pair_counts(texts), "pair-counts")
    keyed = words.mapInArrow(_word_keys, "key long, n long")
    stats, _ = _stored(keyed.join(followers(pairs), "key", "left").na.fill(0), "word-statistics")

    least = least_count(words, FREQUENT_WORDS)
    frequent = stats.where(F.col("n") >= least).toArrow()
    keys = frequent.column("key").to_numpy().view(_U64)
    order = np.argsort(keys)
    table = np.stack([frequent.column(c).to_numpy().astype(np.float64) for c in ("n", "followed", "followers")], axis=1)[order]
    unknown = min(0.5, max(1, totals.once or 0) / max(n, 2))
    model = Model(keys[order], table, letter_counts(words), n, totals.distinct, unknown)

    counted = pairs.select("key", "n")
    for salt, name in ((_WORD, "n"), (_FOLLOWED, "followed"), (_FOLLOWERS, "followers")):
        rare = stats.where((F.col("n") < least) & (F.col(name) > 0))
        counted = counted.unionByName(rare.select(F.col("key").bitwiseXOR(F.lit(int(salt))).alias("key"), F.round(name).cast("long").alias("n")))
    path = tables.fresh_output_path(spark, "count-filter")
    total = store_filter(counted, path)
    for path_done in (words_path, pairs_path):
        tables.remove_own_output(spark, path_done)
    return Learned(model, spark.read.schema("segment long, bits binary").parquet(path), total, stats)


def score_documents(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Learn from the documents that are not held out, and score all of them.

    Per row: ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under smoothed
    word shares, from exact counts) and ``score`` (the model's own).  NULL texts
    are empty.  With nothing to learn from, every token is unknown.  A filter larger than
    ``block_bytes`` is used block by block, with the same result."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", held_out("doc_id", HOLD_OUT).alias("held_out"), "text")
    learned = learn(docs.where(~F.col("held_out")))
    n, distinct, total = learned.model.n, learned.model.distinct, learned.total
    model = spark.sparkContext.broadcast(learned.model)

    kind = docs.schema["doc_id"].dataType.simpleString()
    known = f"doc_id {kind}, held_out boolean, text string, levels binary"
    result = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    step, before = max(1, block_bytes // _SEGMENT_BYTES), None
    for first in range(0, total, step):
        last = first + step >= total
        block = spark.sparkContext.broadcast(read_filter(learned.segments, first, first + step, total))
        passed = docs.mapInArrow(lambda batches, block=block, last=last: _score(batches, model.value, block.value, last), result if last else known)
        docs, path = _stored(passed.withColumn("row", F.monotonically_increasing_id()) if last else passed, "document-scores")
        block.unpersist()
        if before is not None:
            tables.remove_own_output(spark, before)
        before = path
    scored = docs
    rare = scored.select("row", F.explode("rare").alias("key")).groupBy("row", "key").agg(F.count("*").alias("times"))
    count = F.coalesce(F.col("n"), F.lit(0))
    exact = (
        rare.join(learned.stats, "key", "left")
        .groupBy("row")
        .agg(
            F.sum(F.col("times") * F.log10((count + 0.1) / F.lit(n + 0.1 * (distinct + 1)))).alias("rare_score"),
            F.sum(F.when(count > 0, F.col("times")).otherwise(0)).alias("rare_known"),
        )
    )
    return scored.join(exact, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        "score",
    )
