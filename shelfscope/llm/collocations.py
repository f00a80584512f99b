"""Mine the phrases whose words stand together far more often than apart.

All phrases of up to four words are counted in a suffix tree cut off at that depth.
The tree is too large for one machine, so it is partitioned by prefixes: the suffixes
that start with one word form a group, small groups are put together, and where a
word is so frequent that its suffixes pass the budget of a group, the prefix is made
longer by the next word, and so on.  Each group is built on its own from its sorted
suffixes, which are the leaves; the count of an inner node is the sum of its leaves.
Above the longer prefixes the tree is spread over several groups, and the counts of
these few nodes are added up at the end.

A word is known by a hash of its language and letters until the best phrases are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.flat_text import flat_text, lower_strings, mix, slices
from shelfscope.sources import tables

MAX_WORDS = 4
MIN_COUNT = 30
# A part of a longer phrase is dropped if the phrase makes up this percentage of it.
CONTAINED_PERCENT = 80
PER_LANGUAGE = 2000
# Suffixes that one group of prefixes holds, about: some 50 MB while it is built.
GROUP_SUFFIXES = 1 << 18
# A word more makes a prefix rarer by this factor at least, for all that is known before counting.
RARER_BY_WORD = 4

_SLICE_BYTES = 1 << 20
_U64 = np.uint64
_STEP = _U64(0x9E3779B97F4A7C15)
# Pieces of text end at these characters, words also at spaces and tabs.
_PIECE_END = np.zeros(256, dtype=bool)
_PIECE_END[np.frombuffer(b".,;:!?\n\x0b\x0c\r", dtype=np.uint8)] = True
_WORD = ~_PIECE_END
_WORD[[0x20, 0x09]] = False

_KEYS = [f"w{k}" for k in range(1, MAX_WORDS + 1)]
_LEAF = np.dtype([*((name, np.int64) for name in _KEYS), ("n", np.int64)])


class _Words:
    """The words of a slice of documents: their keys, and how many words follow each in its piece (3 at most)."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.flat = flat_text(batch.column("text"))
        self.starts, self.ends = self.flat.spans(_WORD[self.flat.data])
        counts = np.diff(self.flat.per_text(self.starts))
        languages = flat_text(batch.column("lang"))
        salt = np.repeat(languages.hashes(languages.bounds[:-1], languages.bounds[1:]), counts)
        self.owner = np.repeat(np.arange(len(counts)), counts)
        # A plain sum would give "es" in German and "de" in Spanish one key.
        self.keys = mix(self.flat.hashes(self.starts, self.ends, lower=True) + mix(salt ^ _STEP))
        self.keys[self.keys == 0] = 1

    def following(self) -> np.ndarray:
        breaks = np.concatenate([[0], np.cumsum(_PIECE_END[self.flat.data])])
        joined = np.zeros(len(self.keys) + MAX_WORDS, dtype=bool)
        joined[: max(len(self.keys) - 1, 0)] = (breaks[self.ends[:-1]] == breaks[self.starts[1:]]) & (self.owner[:-1] == self.owner[1:])
        room, open_end = np.zeros(len(self.keys), dtype=np.int64), np.ones(len(self.keys), dtype=bool)
        for k in range(MAX_WORDS - 1):
            open_end &= joined[k : k + len(self.keys)]
            room += open_end
        return room


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, its ``key`` and number ``n`` of occurrences.  ``docs`` has ``lang`` and ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            words = _Words(batch)
            keys, first, times = np.unique(words.keys, return_index=True, return_counts=True)
            langs = batch.column("lang").take(pa.array(words.owner[first]))
            texts = lower_strings(words.flat, words.starts[first], words.ends[first])
            yield pa.RecordBatch.from_arrays([langs, texts, pa.array(keys.view(np.int64)), pa.array(times.astype(np.int64))], names=["lang", "word", "key", "n"])

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, word string, key long, n long")
    return counted.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


class FrequentWords:
    """How far the prefixes that start with frequent words reach: a word of level k makes prefixes of up to k words longer."""

    def __init__(self, words: DataFrame, group_suffixes: int) -> None:
        # Fewer rows than there are groups.
        rows = sorted((row.key, row.n) for row in words.where(F.col("n") > group_suffixes).select("key", "n").collect())
        self.keys = np.array([key for key, _ in rows], dtype=np.int64)
        self.levels = np.array([1 + sum(n > group_suffixes * RARER_BY_WORD**k for k in range(1, MAX_WORDS)) for _, n in rows], dtype=np.int64)

    def level(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.levels[at], 0)


def _merged(leaves: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Leaves in the order of the tree, and for each depth where its nodes start."""
    leaves = leaves[np.lexsort([leaves[name] for name in reversed(_KEYS)])]
    new = np.zeros(len(leaves), dtype=bool)
    new[:1] = True
    starts = []
    for name in _KEYS:
        new[1:] |= leaves[name][1:] != leaves[name][:-1]
        starts.append(np.flatnonzero(new))
    return leaves, starts


def suffix_groups(docs: DataFrame, groups: int, frequent: FrequentWords) -> DataFrame:
    """The suffixes of all pieces, cut off at four words: ``part`` and the packed ``leaves`` of each slice in it.

    Suffixes of one word are left out, since words are counted already."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches, "text", _SLICE_BYTES)):
            words = _Words(batch)
            room = words.following()
            at = np.flatnonzero(room)
            if not len(at):
                continue
            padded = np.append(words.keys, np.zeros(MAX_WORDS, dtype=_U64))
            levels = np.append(frequent.level(words.keys.view(np.int64)), np.zeros(MAX_WORDS, dtype=np.int64))
            columns, prefix, whole, longer = [], np.zeros(len(at), dtype=_U64), np.zeros(len(at), dtype=_U64), np.ones(len(at), dtype=bool)
            level = np.full(len(at), MAX_WORDS)
            for k in range(MAX_WORDS):
                column = np.where(room[at] >= k, padded[at + k], _U64(0))
                whole = mix(whole * _STEP + column)
                prefix = np.where(longer, whole, prefix)
                level = np.minimum(level, np.where(room[at] >= k, levels[at + k], 0))
                longer = level > k
                columns.append(column)
            # Suffixes of very frequent words alone may go anywhere: none of their nodes is complete in one group.
            part = (prefix + longer * _U64(number)) % _U64(groups)
            order = np.lexsort((whole, part))
            part, whole = part[order], whole[order]
            first = np.flatnonzero(np.concatenate([[True], (whole[1:] != whole[:-1]) | (part[1:] != part[:-1])]))
            leaves = np.empty(len(first), dtype=_LEAF)
            for name, column in zip(_KEYS, columns, strict=True):
                leaves[name] = column[order[first]].view(np.int64)
            leaves["n"] = np.diff(np.append(first, len(order)))
            part = part[first]
            edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
            packed = [_pack(leaves[low:high]) for low, high in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(part[edges[:-1]].astype(np.int64)), pa.array(packed, pa.binary())], names=["part", "leaves"])

    return docs.select("lang", "text").mapInArrow(split, "part long, leaves binary")


def _pack(leaves: np.ndarray) -> bytes:
    """Column by column, which compresses better than row by row."""
    leaves = leaves[np.argsort(leaves["w1"], kind="stable")]
    return b"".join(np.ascontiguousarray(leaves[name]).tobytes() for name in _LEAF.names)


def _unpack(packed: bytes) -> np.ndarray:
    columns = np.frombuffer(packed, dtype=np.int64).reshape(len(_LEAF.names), -1)
    leaves = np.empty(columns.shape[1], dtype=_LEAF)
    for name, column in zip(_LEAF.names, columns, strict=True):
        leaves[name] = column
    return leaves


def phrase_counts(suffixes: DataFrame, frequent: FrequentWords, min_count: int = MIN_COUNT) -> DataFrame:
    """``w1`` to ``w4`` (0 beyond the phrase) and ``n`` of every phrase of two words or more with ``min_count`` occurrences."""

    def build(table: pa.Table) -> pa.Table:
        leaves, starts = _merged(np.concatenate([_unpack(packed.as_py()) for packed in table.column("leaves")]))
        nodes = []
        level = frequent.level(leaves["w1"])
        for depth in range(2, MAX_WORDS + 1):
            name, first = _KEYS[depth - 1], starts[depth - 1]
            level = np.minimum(level, frequent.level(leaves[name]))
            total = np.add.reduceat(leaves["n"], first)
            kept = (leaves[name][first] != 0) & ((total >= min_count) | (level[first] >= depth))
            node = leaves[first[kept]]
            node["n"] = total[kept]
            for deeper in _KEYS[depth:]:
                node[deeper] = 0
            nodes.append(node)
        found = np.concatenate(nodes)
        return pa.table({name: np.ascontiguousarray(found[name]) for name in _LEAF.names})

    nodes = suffixes.groupBy("part").applyInArrow(build, ", ".join(f"{name} long" for name in _LEAF.names))
    return nodes.groupBy(*_KEYS).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _part(first: int, last: int, cut: int, side: str) -> Column:
    """The words ``first`` to ``last`` of a phrase as a phrase of their own; ``cut`` is NULL for no side of a cut."""
    keys = [F.col(_KEYS[first + k]) if first + k < last else F.lit(0).cast("long") for k in range(MAX_WORDS)]
    return F.struct(*[key.alias(f"p{k + 1}") for k, key in enumerate(keys)], F.lit(cut).alias("cut"), F.lit(side).alias("side"))


def _parts() -> Column:
    """All parts of a phrase that a cut leaves, and the middle of four words."""
    by_length = []
    for length in range(2, MAX_WORDS + 1):
        parts = [part for cut in range(1, length) for part in (_part(0, cut, cut, "l"), _part(cut, length, cut, "r"))]
        inner = [_part(low, high, 0, "inner") for low in range(1, length) for high in range(low + 2, length)]
        by_length.append(F.array(*parts, *inner))
    return F.when(F.col("w3") == 0, by_length[0]).when(F.col("w4") == 0, by_length[1]).otherwise(by_length[2])


def score_phrases(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` with their ``lang``, the ``score`` of the weakest cut and its counts ``l`` and ``r``.

    Phrases that mostly occur inside a longer one are left out."""
    exploded = phrases.select(*_KEYS, "n", F.explode(_parts()).alias("part")).select(*_KEYS, "n", "part.*")
    part_keys = [f"p{k}" for k in range(1, MAX_WORDS + 1)]
    none = F.lit(0).cast("long")
    known = words.select(F.col("key").alias("p1"), none.alias("p2"), none.alias("p3"), none.alias("p4"), F.col("n").alias("part_n"), "lang").unionByName(
        phrases.select(*[F.col(key).alias(part) for key, part in zip(_KEYS, part_keys, strict=True)], F.col("n").alias("part_n"), F.lit(None).cast("string").alias("lang"))
    )
    cuts = exploded.where(F.col("cut") > 0).join(known, part_keys).groupBy(*_KEYS, "n", "cut").agg(
        F.max(F.when(F.col("side") == "l", F.col("part_n"))).alias("l"), F.max(F.when(F.col("side") == "r", F.col("part_n"))).alias("r"), F.max("lang").alias("lang")
    )
    score = F.expr("cast(n AS decimal(20, 0)) * 2000000 div cast(l + r AS decimal(20, 0))")
    weakest = cuts.groupBy(*_KEYS, "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"), F.max("lang").alias("lang"))
    longer = exploded.where(F.col("p2") != 0).groupBy(*part_keys).agg(F.max("n").alias("longer")).withColumnsRenamed(dict(zip(part_keys, _KEYS, strict=True)))
    inside = F.coalesce(F.col("longer").cast("decimal(20, 0)") * 100 >= F.col("n").cast("decimal(20, 0)") * CONTAINED_PERCENT, F.lit(False))
    return weakest.join(longer, _KEYS, "left").where(~inside).select(*_KEYS, "n", "lang", "weakest.score", "weakest.l", "weakest.r")


def mine_collocations(docs: DataFrame, min_count: int = MIN_COUNT, per_language: int = PER_LANGUAGE, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``docs`` has ``lang`` (NULL counts as ``und``) and ``text``.  ``a`` counts the phrase,
    ``l`` and ``r`` the two parts of the cut that holds it together least, and ``n`` all
    words of the language.  A-Z count as a-z.  Ties are ordered by count and then by the
    phrase itself.  NULL and empty texts have no words, repeated rows count each, and a
    language without a frequent phrase has no rows."""
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = tables.fresh_output_path(spark, name)
        tables.write_parquet(df, path)
        return tables.read_parquet(spark, path)

    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(count_words(docs), "words")
    groups = 1 + (words.agg(F.sum("n")).first()[0] or 0) // group_suffixes
    frequent = FrequentWords(words, group_suffixes)
    phrases = stored(phrase_counts(suffix_groups(docs, groups, frequent), frequent, min_count), "phrases")
    scored = stored(score_phrases(phrases, words.where(F.col("n") >= min_count)), "scored-phrases")

    # All phrases that may be among the best, ties included: first within shares of a language, then of all.
    order = [F.desc("score"), F.desc("n")]
    share = Window.partitionBy("lang", F.pmod(F.hash(*_KEYS), F.lit(64))).orderBy(*order)
    likely = scored.withColumn("place", F.rank().over(share)).where(F.col("place") <= per_language)
    likely = likely.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= per_language)
    spelled = likely.select("*", F.posexplode(F.array(*_KEYS)).alias("at", "key")).where(F.col("key") != 0)
    spelled = spelled.join(words.select("key", "word"), "key").groupBy("lang", *_KEYS, F.col("n").alias("a"), "l", "r", "score")
    phrase = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda word: word["word"]), " ")
    final = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.agg(phrase.alias("phrase")).withColumn("rank", F.row_number().over(final).cast("long")).where(F.col("rank") <= per_language)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
