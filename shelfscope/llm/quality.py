"""Quality rules: in-document repetition, and lines that many documents of a host share.

Every line is hashed by its lower-case words.  For each host the job counts how
many different documents hold a line; lines above the limit are boilerplate.
They are cut out of the texts, and a document that keeps too few words without
them is rejected.

Copies must not make their own text look like boilerplate, so near-duplicates
count as one document.  Only documents with many words in lines that may be
boilerplate are compared for that: all others have enough text of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm import near_duplicates
from shelfscope.llm.flat_text import SPACED_WORDS, FlatText, flat_text, mix, slices, span_hashes, window_hashes
from shelfscope.sources import tables

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
# A line that more different documents of one host hold is boilerplate.
MAX_DOCUMENTS_PER_LINE = 20
# A document is depleted when boilerplate leaves it fewer words, or a smaller share of its words.
MIN_WORDS_LEFT = 10
MIN_SHARE_LEFT = 0.2
# Documents with a larger share of their words in lines that may be boilerplate are looked at for copies.
MAX_SHARE_UNCOMPARED = 0.2

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _owners(edges: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(edges) - 1), np.diff(edges))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Marks values that occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    at = np.searchsorted(twice, keys)
    at[at == len(twice)] = 0
    return twice[at] == keys


def _lines(flat: FlatText, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and past byte, first word and one past the last word of every line that has a word."""
    first, past = flat.spans(flat.data != 0x0A)
    low, high = np.searchsorted(starts, first), np.searchsorted(starts, past)
    filled = high > low
    return first[filled], past[filled], low[filled], high[filled]


def text_measures(column: pa.Array) -> tuple[dict[str, np.ndarray], pa.ListArray, pa.ListArray]:
    """Per text its counts, and the hashes and word counts of its different lines."""
    flat = flat_text(column)
    word_bytes = SPACED_WORDS[flat.data]
    starts, ends = flat.spans(word_bytes)
    edges = flat.per_text(starts)
    owner = _owners(edges)
    salt = mix(np.arange(1, len(flat) + 1, dtype=np.uint64))

    covered = np.zeros(len(starts), dtype=bool)
    windows = window_hashes(flat.hashes(starts, ends), REPEAT_WINDOW)
    whole = np.flatnonzero(owner[: len(windows)] == owner[REPEAT_WINDOW - 1 :])
    again = whole[_repeated(windows[whole] ^ salt[owner[whole]])]
    for k in range(REPEAT_WINDOW):
        covered[again + k] = True

    first, past, low, high = _lines(flat, starts, ends)
    line_owner = owner[low]
    kinds = np.unique(flat.hashes(first, past) ^ salt[line_owner], return_index=True)[1]
    n_lines = np.bincount(line_owner, minlength=len(flat))
    counts = {
        "n_words": np.diff(edges),
        "word_chars": flat.count(word_bytes & ((flat.data & 0xC0) != 0x80)),
        "n_symbols": flat.count(_SYMBOL[flat.data]),
        "n_dup_lines": n_lines - np.bincount(line_owner[kinds], minlength=len(flat)),
        "n_repeat_words": np.diff(np.concatenate([[0], np.cumsum(covered)])[edges]),
    }

    content = span_hashes(flat.hashes(starts, ends, lower=True), low, high)
    _, kinds, kind = np.unique(content ^ salt[line_owner], return_index=True, return_inverse=True)
    words = np.bincount(kind, weights=high - low, minlength=len(kinds))
    order = np.argsort(kinds)
    kinds, words = kinds[order], words[order]
    offsets = np.searchsorted(line_owner[kinds], np.arange(len(flat) + 1)).astype(np.int32)
    lines = pa.ListArray.from_arrays(offsets, pa.array(content[kinds].view(np.int64)))
    return counts, lines, pa.ListArray.from_arrays(offsets, pa.array(words.astype(np.int64)))


def measure_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text`` but with its counts and its different ``lines`` and their ``line_words``."""
    added = [*COUNTS, "lines", "line_words"]
    docs = docs.drop(*added)
    keep = [c for c in docs.columns if c != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, lines, words = text_measures(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *(pa.array(counts[c]) for c in COUNTS), lines, words], names=[*keep, *added])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in keep]
    return docs.mapInArrow(measure, ", ".join([*kept, *(f"{c} long" for c in COUNTS), "lines array<long>", "line_words array<long>"]))


def shared_lines(held: DataFrame, max_documents: int = MAX_DOCUMENTS_PER_LINE) -> DataFrame:
    """``host`` and ``line`` of every line that more than ``max_documents`` different values of ``document`` hold."""
    return held.groupBy("host", "line").agg(F.countDistinct("document").alias("documents")).where(F.col("documents") > max_documents).select("host", "line")


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = tables.fresh_output_path(df.sparkSession, name)
    tables.write_parquet(df, path)
    return tables.read_parquet(df.sparkSession, path)


def boilerplate_lines(measured: DataFrame, docs: DataFrame, max_documents: int = MAX_DOCUMENTS_PER_LINE) -> DataFrame:
    """``row``, ``line`` and ``words`` of each line of ``measured`` that is boilerplate on its host.

    Lines are first counted with only exact copies taken together.  Of the
    documents that hold many words in lines above the limit, near-duplicates are
    then found, and these lines are counted again with each class as one document."""
    lines = measured.select("row", "doc_id", "host", "n_words", F.xxhash64("lines").alias("document"), F.explode(F.arrays_zip("lines", "line_words")).alias("x"))
    lines = lines.select("row", "doc_id", "host", "n_words", "document", F.col("x.lines").alias("line"), F.col("x.line_words").alias("words"))
    held = _stored(lines.join(shared_lines(lines, max_documents), ["host", "line"], "left_semi"), "frequent-lines")
    doubtful = held.groupBy("row", "doc_id", "n_words").agg(F.sum("words").alias("words")).where(F.col("words") > MAX_SHARE_UNCOMPARED * F.col("n_words"))
    compared = _stored(doubtful.select("doc_id").distinct(), "compared-documents")
    classes = near_duplicates.duplicate_classes(docs.select("doc_id", "text").join(compared, "doc_id", "left_semi"))
    classes = _stored(classes.where(F.col("doc_id").isNotNull()).distinct(), "copied-documents")
    counted = held.join(classes, "doc_id", "left").withColumn("document", F.when(F.col("class_id").isNull(), F.col("document")).otherwise(F.xxhash64("class_id")))
    return held.join(shared_lines(counted, max_documents), ["host", "line"], "left_semi").select("row", "line", "words")


def _judged(docs: DataFrame, host: str, max_documents: int) -> DataFrame:
    """The columns of :func:`judge_documents`, and the hashes of each row's boilerplate lines as ``shared``."""
    named = docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text")
    measured = _stored(measure_documents(named).withColumn("row", F.monotonically_increasing_id()), "text-measures")
    lost = boilerplate_lines(measured, docs, max_documents).groupBy("row").agg(F.sum("words").alias("boilerplate_words"), F.collect_list("line").alias("shared"))
    left = F.col("n_words") - F.col("boilerplate_words")
    depleted = (F.col("boilerplate_words") > 0) & ((left < MIN_WORDS_LEFT) | (left < MIN_SHARE_LEFT * F.col("n_words")))
    return (
        measured.drop("lines", "line_words", "host")
        .join(lost, "row", "left")
        .fillna(0, ["boilerplate_words"])
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & ~depleted)
        .drop("row")
    )


def judge_documents(docs: DataFrame, *, host: str = "source", max_documents: int = MAX_DOCUMENTS_PER_LINE) -> DataFrame:
    """Each row's id with its counts, ``boilerplate_words``, ``base_failed`` and ``kept``.

    ``docs`` needs ``doc_id`` and ``text``; ``host`` names the column to count
    lines by, and rows without a host count as one host.  A NULL text has no
    words, and so fails.  Repeated rows are each judged, but count as one document.
    An empty table gives an empty result.  The counts are stored once in the shared
    work folder, since both the line count and the verdict read them."""
    return _judged(docs, host, max_documents).drop("shared")


def cut_lines(column: pa.Array, cut: pa.ListArray) -> pa.Array:
    """The texts without the lines whose hashes ``cut`` lists for them, each with the line break after it."""
    flat = flat_text(column)
    starts, ends = flat.spans(SPACED_WORDS[flat.data])
    first, past, low, high = _lines(flat, starts, ends)
    owner = _owners(flat.per_text(starts))[low]
    salt = mix(np.arange(1, len(flat) + 1, dtype=np.uint64))
    listed = cut.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    listed = listed ^ np.repeat(salt, np.asarray(cut.value_lengths().fill_null(0)))
    gone = np.isin(span_hashes(flat.hashes(starts, ends, lower=True), low, high) ^ salt[owner], listed)
    edges = np.zeros(len(flat.data) + 1, dtype=np.int8)
    edges[first[gone]] += 1
    edges[np.minimum(past[gone] + 1, flat.bounds[owner[gone] + 1])] -= 1
    stay = np.cumsum(edges[:-1], dtype=np.int8) == 0
    offsets = np.concatenate([[0], np.cumsum(stay)])[flat.bounds]
    texts = pa.LargeStringArray.from_buffers(len(flat), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(flat.data[stay]))
    return pc.if_else(column.is_valid(), texts, None).cast(column.type)


def keep_good_documents(docs: DataFrame, *, host: str = "source", max_documents: int = MAX_DOCUMENTS_PER_LINE) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, without their boilerplate lines.

    Rows that share an id, a NULL one included, go together and lose the same
    lines.  NULL and empty texts go.  What to drop or cut is stored first, so that
    Spark knows its size and need not shuffle the texts for a few of them."""
    judged = _judged(docs, host, max_documents).where(~F.col("kept") | F.col("shared").isNotNull())
    merged = judged.groupBy("doc_id").agg(F.max(~F.col("kept")).alias("bad"), F.array_distinct(F.flatten(F.collect_set("shared"))).alias("lines"))
    found = _stored(merged, "rejected-documents").toDF("judged id", "judged bad", "cut lines")
    names = docs.columns
    marked = docs.join(found, docs["doc_id"].eqNullSafe(found["judged id"]), "left").where(~F.coalesce("judged bad", F.lit(False))).select(*(docs[name] for name in names), "cut lines")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            lines = batch.column("cut lines")
            text = cut_lines(batch.column("text"), lines) if lines.null_count < len(lines) else batch.column("text")
            yield pa.RecordBatch.from_arrays([text if name == "text" else batch.column(name) for name in names], names=names)

    return marked.mapInArrow(cut, docs.schema)
