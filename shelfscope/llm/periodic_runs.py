"""Find stretches of text that repeat with a period, and collapse them to one period.

A run is a stretch of words in which words one period apart are equal, at least two
periods long, and extended as far as it goes.  Every run holds a Lyndon word of one
period, the longest one starting at its place for one of the two orders of words.
So the longest Lyndon word at each place gives a candidate, which two suffix trees,
of the words and of their reversal, extend in both directions at once.

Most text has no runs.  Every word of a run lies in some short sequence of words that
occurs twice in it, so trees are built only for stretches made of such sequences.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfscope.llm.flat_text import SPACED_WORDS, flat_text, mix, slices, window_hashes
from shelfscope.llm.suffix_tree import SuffixTree

MIN_RUN_WORDS = 12
# Each pass leaves out words that repeat only outside their own stretch.
_NARROWING_PASSES = 4


def repeating_stretches(words: np.ndarray, owner: np.ndarray, min_words: int = MIN_RUN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretches of ``words`` (hashes) that can hold runs of ``min_words`` or more.

    ``owner`` names the text of each word, in ascending order.  Half of a run, rounded
    up, repeats one period later, so runs consist of sequences of half that length
    that occur twice."""
    half = (min_words + 1) // 2
    place = np.arange(len(words))
    stretch = owner.astype(np.int64)
    for _ in range(_NARROWING_PASSES):
        if len(place) < min_words:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        whole = np.flatnonzero(stretch[: len(stretch) - half + 1] == stretch[half - 1 :])
        keys = window_hashes(words[place], half)[whole] ^ mix(stretch[whole].astype(np.uint64))
        order = np.argsort(keys)
        same = np.diff(keys[order]) == 0
        again = whole[order[np.append(same, False) | np.append(False, same)]]
        depth = np.zeros(len(place) + 1, dtype=np.int64)
        np.add.at(depth, again, 1)
        np.add.at(depth, again + half, -1)
        covered = np.flatnonzero(np.cumsum(depth)[:-1] > 0)
        kept, within = place[covered], stretch[covered]
        parts = np.cumsum(np.append(False, (np.diff(kept) != 1) | (np.diff(within) != 0))[: len(kept)])
        long = np.bincount(parts, minlength=1)[parts] >= min_words
        done = long.all() and len(kept) == len(place)
        place, stretch = kept[long], parts[long]
        if done:
            break
    edges = np.flatnonzero(np.diff(stretch)) + 1
    if not len(place):
        return place, place
    return place[np.append(0, edges)], place[np.append(edges, len(place)) - 1] + 1


def _next_smaller(rank: list[int]) -> list[int]:
    """For each suffix the next one to its right that is smaller; the longest Lyndon word ends there."""
    following, stack = [0] * len(rank), [len(rank)]
    for k in range(len(rank) - 1, -1, -1):
        while len(stack) > 1 and rank[stack[-1]] > rank[k]:
            stack.pop()
        following[k] = stack[-1]
        stack.append(k)
    return following


def find_runs(words: Sequence[object], min_words: int = MIN_RUN_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs of at least ``min_words`` in ``words``, by start and then period."""
    n = len(words)
    if n < max(2, min_words):
        return []
    numbers: dict[object, int] = {}
    symbols = [numbers.setdefault(word, len(numbers) + 1) for word in words]
    ahead, back = SuffixTree(symbols), SuffixTree(symbols[::-1])
    rank = ahead.rank[:n]
    left = np.tile(np.arange(n), 2)
    right = np.array(_next_smaller(rank.tolist()) + _next_smaller((-rank).tolist()))
    starts = left - back.common(n - left, n - right)
    ends = right + ahead.common(left, right)
    period = right - left
    runs = np.flatnonzero(ends - starts >= np.maximum(2 * period, min_words))
    # A stretch may be found with multiples of its period, too.
    runs = runs[np.lexsort((period[runs], ends[runs], starts[runs]))]
    smallest = np.append(True, (np.diff(starts[runs]) != 0) | (np.diff(ends[runs]) != 0))[: len(runs)]
    found = zip(starts[runs[smallest]].tolist(), (ends - starts)[runs[smallest]].tolist(), period[runs[smallest]].tolist(), strict=True)
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: Sequence[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """``words`` joined by one space, without those after the first period of any run."""
    if runs:
        dropped = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            dropped[start + period] += 1
            dropped[start + length] -= 1
        words = [words[k] for k in np.flatnonzero(np.cumsum(dropped)[:-1] == 0).tolist()]
    return b" ".join(words)


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_ADDED = {"n_words": "long", "runs": "array<struct<start:long,length:long,period:long>>", "collapsed": "string"}


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` (start, length and period in words) and the ``collapsed`` text.

    Words end at ASCII white space, and every row is searched whole and on its own, so
    repeated rows get equal results.  NULL, empty and blank texts have no words, no runs
    and an empty collapsed text.  Time and memory rise in proportion to the length of
    a text.  Columns that already have the names of the added ones are replaced."""
    docs = docs.drop(*_ADDED)
    names = [*docs.columns, *_ADDED]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            flat = flat_text(batch.column("text"))
            starts, ends = flat.spans(SPACED_WORDS[flat.data])
            edges = flat.per_text(starts)
            owner = np.repeat(np.arange(len(flat)), np.diff(edges))
            raw, bounds = flat.data.tobytes(), flat.bounds.tolist()
            found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(flat))]
            for low, high in zip(*repeating_stretches(flat.hashes(starts, ends), owner, min_words), strict=True):
                text = owner[low]
                first = int(low - edges[text])
                stretch = raw[starts[low] : ends[high - 1]].split()
                found[text] += [(first + start, length, period) for start, length, period in find_runs(stretch, min_words)]
            collapsed = [collapse(raw[bounds[k] : bounds[k + 1]].split(), runs) for k, runs in enumerate(found)]
            rows = [[{"start": start, "length": length, "period": period} for start, length, period in runs] for runs in found]
            added = [pa.array(np.diff(edges).astype(np.int64)), pa.array(rows, pa.list_(_RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=names)

    kept = [f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema]
    return docs.mapInArrow(search, ", ".join([*kept, *(f"{name} {kind}" for name, kind in _ADDED.items())]))
