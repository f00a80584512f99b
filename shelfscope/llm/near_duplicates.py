"""Group near-duplicate documents by weighted MinHash signatures and exact verification.

A document is the multiset of its runs of five words.  Every run owns Poisson
processes over its weight axis, one for each dyadic block [0,1), [1,2), [2,4) and
so on; a document that holds the run w times sees the points below w.  Each
signature slot keeps the earliest point that falls on it, which two documents
share with a probability equal to their weighted Jaccard similarity.

Documents that agree on a band of slots meet in a bucket.  The exact similarity of
two texts decides whether they are linked, and connected links form a class.  Only
links between classes matter, so most pairs of a large bucket need no comparison:
first each document is compared with the bucket's first and last one.  Where a bucket
then still holds several classes, the documents outside its largest class are compared
with all of its documents, in blocks that bring each text to a task once, and not once
for each pair.  A task returns only as many links as it takes to join its classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.flat_text import PLAIN_WORDS, flat_text, mix, slices, span_hashes, window_hashes
from shelfscope.sources import tables

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 26
BAND_SLOTS = 5
# Documents of a bucket, and five-word runs in them, that one task compares with as many others, about.
BLOCK_DOCUMENTS = 1000
BLOCK_RUNS = 250_000

_SLICE_BYTES = 1 << 20
_U64 = np.uint64
_STEP, _PLACE = _U64(0x9E3779B97F4A7C15), _U64(0xC2B2AE3D27D4EB4F)


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The multiset of five-word runs of each text: run, text and multiplicity; and each text's whole hash.

    A text with fewer words is one run of all of them; without words it has none and hash 0."""
    flat = flat_text(column)
    starts, ends = flat.spans(PLAIN_WORDS[flat.data])
    words, edges = flat.hashes(starts, ends, lower=True), flat.per_text(starts)
    owner = np.repeat(np.arange(len(flat)), np.diff(edges))
    runs = window_hashes(words, SHINGLE_WORDS)
    whole = np.flatnonzero(owner[: len(runs)] == owner[SHINGLE_WORDS - 1 :]) if len(runs) else np.zeros(0, dtype=np.int64)
    sizes = np.diff(edges)
    content = np.where(sizes > 0, span_hashes(words, edges[:-1], edges[1:]), _U64(0))
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    runs, owner = np.concatenate([runs[whole], content[short]]), np.concatenate([owner[whole], short])
    _, first, times = np.unique(runs ^ mix(owner.astype(_U64) + _U64(1)), return_index=True, return_counts=True)
    return runs[first], owner[first], times, content


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> _U64(12)).astype(np.float64) + 0.5) * 2.0**-52


def signatures(runs: np.ndarray, owner: np.ndarray, times: np.ndarray, n: int, slots: int = BANDS * BAND_SLOTS) -> np.ndarray:
    """Per text the earliest point time of every slot; infinite for a text without runs."""
    # One source of points for each run and dyadic block of weights that it reaches.
    low, width, keys, limit = [np.zeros(len(runs))], [np.ones(len(runs))], [runs], [times]
    owners, block = [owner], 1
    while (more := times > block).any():
        runs, owner, times = runs[more], owner[more], times[more]
        keys.append(mix(runs + _U64(block)))
        low.append(np.full(len(runs), float(block)))
        width.append(np.full(len(runs), float(block)))
        limit.append(times)
        owners.append(owner)
        block *= 2
    key, owner, low, width, limit = (np.concatenate(x) for x in (keys, owners, low, width, limit))
    earliest = np.full(n * slots, np.inf)
    time = np.zeros(len(key))
    while len(key):
        key = mix(key + _STEP)
        time -= np.log(_uniform(key)) / (slots * width)
        place = mix(key ^ _PLACE)
        slot = ((place >> _U64(40)) * _U64(slots)) >> _U64(24)
        inside = low + width * ((place & _U64(0xFFFFFFFFFF)).astype(np.float64) * 2.0**-40) < limit
        np.minimum.at(earliest, (owner * slots + slot.astype(np.int64))[inside], time[inside])
        # A source whose points come after every slot's earliest is spent.
        live = time < earliest.reshape(n, slots).max(axis=1)[owner]
        key, owner, low, width, limit, time = key[live], owner[live], low[live], width[live], limit[live], time[live]
    return earliest.reshape(n, slots)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``content`` (a hash of the words; 0 without any), ``size`` (runs) and the ``bands`` of each text."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            runs, owner, times, content = shingles(batch.column("text"))
            n = batch.num_rows
            slots = signatures(runs, owner, times, n).view(_U64).reshape(n * BANDS, BAND_SLOTS)
            band = np.zeros(n * BANDS, dtype=_U64)
            for k in range(BAND_SLOTS):
                band = mix(band * _STEP + slots[:, k])
            bands = pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), pa.array(band.view(np.int64)))
            size = np.bincount(owner, weights=times, minlength=n).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(content.view(np.int64)), pa.array(size), bands], names=["doc_id", "content", "size", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, content long, size long, bands array<long>")


def candidate_links(sketches: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs ``a`` < ``b``: each document with the first and last of its buckets, if their sizes allow the similarity."""
    rows = sketches.select("doc_id", "size", F.posexplode("bands").alias("band", "key"))
    end = F.struct("doc_id", "size")
    buckets = rows.groupBy("band", "key").agg(F.min(end).alias("first"), F.max(end).alias("last")).where(F.col("first.doc_id") < F.col("last.doc_id"))
    # Stored, so that the join deals out both sides anew and can split a large bucket.
    path = tables.fresh_output_path(sketches.sparkSession, "buckets")
    tables.write_parquet(buckets, path)
    met = rows.join(tables.read_parquet(sketches.sparkSession, path), ["band", "key"])
    pairs = met.select(F.explode(F.array("first", "last")).alias("other"), F.struct("doc_id", "size").alias("own")).where(F.col("other.doc_id") != F.col("own.doc_id"))
    return _fitting(pairs, similarity)


def _fitting(pairs: DataFrame, similarity: float) -> DataFrame:
    """``a`` < ``b`` of the different pairs ``own`` and ``other`` whose sizes allow the similarity."""
    fits = F.least("other.size", "own.size") >= similarity * F.greatest("other.size", "own.size")
    return pairs.where(fits).select(F.least("other.doc_id", "own.doc_id").alias("a"), F.greatest("other.doc_id", "own.doc_id").alias("b")).distinct()


def divided_buckets(sketches: DataFrame, classes: DataFrame) -> DataFrame:
    """``band``, ``key``, ``doc_id``, ``size`` and ``class_id`` of each document in the buckets that hold several classes.

    Buckets of up to three documents are left out: there everyone has met the first and the last one."""
    spark = sketches.sparkSession
    owned = sketches.join(classes, sketches["doc_id"] == classes["id"], "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    rows = owned.select("doc_id", "size", "class_id", F.posexplode("bands").alias("band", "key"))
    crowds = rows.groupBy("band", "key").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"), F.count("*").alias("n"))
    path, members_path = (tables.fresh_output_path(spark, name) for name in ("divided-buckets", "bucket-members"))
    tables.write_parquet(crowds.where((F.col("low") < F.col("high")) & (F.col("n") > 3)).select("band", "key"), path)
    tables.write_parquet(rows.join(tables.read_parquet(spark, path), ["band", "key"], "left_semi"), members_path)
    return tables.read_parquet(spark, members_path)


def _blocks(documents: Column, runs: Column) -> Column:
    return F.greatest(F.ceil(documents / BLOCK_DOCUMENTS), F.ceil(runs / BLOCK_RUNS), F.lit(1)).cast("int")


def comparison_cells(members: DataFrame) -> DataFrame:
    """Deal the documents of each bucket into cells (``band``, ``key``, ``row``, ``column``) that compare ``outside`` ones with others.

    ``outside`` are the documents that are not in the bucket's largest class.  Each of
    their blocks meets each block of all documents in one cell."""
    spark = members.sparkSession
    path = tables.fresh_output_path(spark, "bucket-blocks")
    sizes = members.groupBy("band", "key", "class_id").agg(F.count("*").alias("n"), F.sum("size").alias("runs"))
    buckets = sizes.groupBy("band", "key").agg(F.max(F.struct("n", "class_id", "runs")).alias("largest"), F.sum("n").alias("n"), F.sum("runs").alias("runs"))
    rows = _blocks(F.col("n") - F.col("largest.n"), F.col("runs") - F.col("largest.runs"))
    tables.write_parquet(buckets.select("band", "key", "largest.class_id", rows.alias("rows"), _blocks(F.col("n"), F.col("runs")).alias("columns")).withColumnRenamed("class_id", "largest"), path)
    placed = members.join(tables.read_parquet(spark, path), ["band", "key"])
    own = F.hash("doc_id")
    outside = placed.where(F.col("class_id") != F.col("largest")).withColumn("row", F.pmod(own, "rows")).withColumn("column", F.explode(F.sequence(F.lit(0), F.col("columns") - 1)))
    everyone = placed.withColumn("column", F.pmod(own, "columns")).withColumn("row", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)))
    return outside.withColumn("outside", F.lit(True)).unionByName(everyone.withColumn("outside", F.lit(False))).drop("largest", "rows", "columns", "size")


def _counted_runs(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of each text, repeated ones numbered so that all differ, their text, and the number of runs of each text."""
    runs, owners, sizes, first = [], [], [], 0
    for batch in slices(iter(pa.table({"text": column}).to_batches()), "text", _SLICE_BYTES):
        run, owner, times, _ = shingles(batch.column("text"))
        number = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        runs.append(mix(np.repeat(run, times) + number.astype(_U64) * _STEP))
        owners.append(np.repeat(owner, times) + first)
        sizes.append(np.bincount(owner, weights=times, minlength=batch.num_rows))
        first += batch.num_rows
    return np.concatenate(runs), np.concatenate(owners), np.concatenate(sizes)


def similarities(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """The weighted Jaccard similarity of every text on the left with every text on the right."""
    (x, x_owner, x_size), (y, y_owner, y_size) = _counted_runs(left), _counted_runs(right)
    common = np.intersect1d(x, y)
    shared = np.zeros((len(x_size), len(y_size)), dtype=np.float32)
    sides = []
    for runs, owner in ((x, x_owner), (y, y_owner)):
        known = np.flatnonzero(np.isin(runs, common))
        place = np.searchsorted(common, runs[known])
        order = np.argsort(place)
        sides.append((place[order], owner[known][order]))
    for low in range(0, len(common), 2048):
        held = []
        for (place, owner), size in zip(sides, (x_size, y_size), strict=True):
            start, end = np.searchsorted(place, [low, low + 2048])
            marks = np.zeros((len(size), 2048), dtype=np.float32)
            marks[owner[start:end], place[start:end] - low] = 1
            held.append(marks)
        shared += held[0] @ held[1].T
    return shared / np.maximum(x_size[:, None] + y_size[None, :] - shared, 1)


def joining_links(alike: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Marked pairs (row, column) that join the classes ``left`` of the rows and ``right`` of the columns as far as all marks do."""
    names, classes = np.unique(np.concatenate([left, right]), return_inverse=True)
    own, other = classes[: len(left)], classes[len(left) :]
    root, links = np.arange(len(names)), []
    while True:
        open_pairs = alike & (root[own][:, None] != root[other][None, :])
        rows = np.flatnonzero(open_pairs.any(axis=1))
        if not len(rows):
            return links
        for row, column in zip(rows.tolist(), open_pairs[rows].argmax(axis=1).tolist(), strict=True):
            a, b = root[own[row]], root[other[column]]
            if a != b:
                root[root == max(a, b)] = min(a, b)
                links.append((row, column))


def links_between_classes(members: DataFrame, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs ``a`` < ``b`` of alike documents that join all classes which alike documents of one bucket can join."""
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    cells = comparison_cells(members).join(texts, F.col("doc_id") == F.col("id")).drop("id")

    def compare(cell: pa.Table) -> pa.Table:
        outside, everyone = cell.filter(cell.column("outside")), cell.filter(pa.compute.invert(cell.column("outside")))
        links = []
        if outside.num_rows and everyone.num_rows:
            alike = similarities(outside.column("text"), everyone.column("text")) >= similarity
            ids = [side.column("doc_id").to_numpy() for side in (outside, everyone)]
            links = [sorted((ids[0][row], ids[1][column])) for row, column in joining_links(alike, *(side.column("class_id").to_numpy() for side in (outside, everyone)))]
        pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return cells.groupBy("band", "key", "row", "column").applyInArrow(compare, "a long, b long")


def overlap(left: pa.Array, right: pa.Array) -> np.ndarray:
    """The weighted Jaccard similarity of the texts of each row; 0 if neither has words."""
    sides = []
    for column in (left, right):
        runs, owner, times, _ = shingles(column)
        sides.append((runs ^ mix(owner.astype(_U64) + _U64(1)), owner, times))
    (x, owner, nx), (y, _, ny) = sides
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = np.bincount(owner[i], weights=np.minimum(nx[i], ny[j]), minlength=len(left))
    total = sum(np.bincount(own, weights=n, minlength=len(left)) for _, own, n in sides)
    return shared / np.maximum(total - shared, 1)


def verify_links(links: DataFrame, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs of ``links`` whose texts are at least ``similarity`` alike."""
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    paired = links.join(texts, F.col("b") == F.col("id")).select("a", "b", F.col("text").alias("right"))
    paired = paired.join(texts, F.col("a") == F.col("id")).select("a", "b", F.col("text").alias("left"), "right")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "right"):
            alike = pa.array(overlap(batch.column("left"), batch.column("right")) >= similarity)
            yield batch.select(["a", "b"]).filter(alike)

    return paired.mapInArrow(verify, "a long, b long")


def connected_classes(links: DataFrame) -> DataFrame:
    """``id`` and ``class_id`` (the smallest id it is connected to) of every id in ``links`` but the smallest ones.

    Each pass points every node's larger neighbours, then its smaller ones, to the
    smallest id near it, until all links lead straight to their class."""
    spark = links.sparkSession

    def stored(edges: DataFrame) -> DataFrame:
        path = tables.fresh_output_path(spark, "links")
        tables.write_parquet(edges, path)
        return tables.read_parquet(spark, path)

    def pointed(edges: DataFrame) -> DataFrame:
        lowest = stored(edges.groupBy("node").agg(F.min("other").alias("low")))
        return edges.join(lowest, "node")

    edges = stored(links.select(F.col("b").alias("node"), F.col("a").alias("other")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        far = pointed(both).where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.least("low", "node").alias("other")).distinct()
        near = pointed(stored(far))
        edges = stored(near.select("node", F.col("low").alias("other")).union(near.where(F.col("other") != F.col("low")).select("other", "low")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("node").alias("id"), F.col("other").alias("class_id"))
        state = now


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row; the class of a document is the smallest id in it.

    Texts with the same words are one class at once, and only its first document
    is compared further.  Texts without words, NULL ones included, and rows with a
    NULL id stand alone.  Rows that share an id are one document."""
    spark = docs.sparkSession
    path = tables.fresh_output_path(spark, "sketches")
    tables.write_parquet(sketch_documents(docs), path)
    sketches = tables.read_parquet(spark, path)
    worded = sketches.where((F.col("size") > 0) & F.col("doc_id").isNotNull())
    first_path = tables.fresh_output_path(spark, "first-copies")
    tables.write_parquet(worded.groupBy("content", "size").agg(F.min("doc_id").alias("first_id")), first_path)
    firsts = tables.read_parquet(spark, first_path)
    distinct = worded.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    classes = connected_classes(verify_links(candidate_links(distinct, similarity), docs, similarity))
    links_path = tables.fresh_output_path(spark, "verified-links")
    tables.write_parquet(links_between_classes(divided_buckets(distinct, classes), docs, similarity), links_path)
    links = tables.read_parquet(spark, links_path)
    if not links.isEmpty():
        classes = connected_classes(links.unionByName(classes.select(F.col("class_id").alias("a"), F.col("id").alias("b"))))
    owned = firsts.join(classes, firsts["first_id"] == classes["id"], "left").select("content", "size", F.coalesce("class_id", "first_id").alias("class_id"))
    alone = F.when(F.col("size") > 0, F.col("class_id"))
    return sketches.select("doc_id", "content", "size").join(owned, ["content", "size"], "left").select("doc_id", F.coalesce(alone, "doc_id").alias("class_id"))


def keep_first_of_each_class(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the documents that nearly repeat one with a smaller id."""
    path = tables.fresh_output_path(docs.sparkSession, "repeated-documents")
    tables.write_parquet(duplicate_classes(docs, similarity).where(F.col("doc_id") != F.col("class_id")).select(F.col("doc_id").alias("repeated_id")).distinct(), path)
    repeated = tables.read_parquet(docs.sparkSession, path)
    return docs.join(repeated, docs["doc_id"] == repeated["repeated_id"], "left_anti")
