"""Score documents for toxicity by which of two zstandard dictionaries compresses their words better.

One dictionary is trained on ordinary text; the other also holds what toxic
documents say and ordinary ones don't.  Each word is compressed with both, in a
frame of ordinary text that lets even a short word be matched.  A document is
described by how many of its words the toxic dictionary saves one, two or more
bytes on.  What these counts say is calibrated on labelled documents that are not
held out, by logistic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.flat_text import PLAIN_WORDS, flat_text, lower_strings, mix, slices, window_hashes
from shelfscope.llm.language_model import held_out
from shelfscope.sources import tables

# Every document whose id's crc32 is divisible by this is held out of the training.
HOLD_OUT = 5
# Runs of ordinary text that the ordinary dictionary is trained on, and its size.
ORDINARY_SAMPLES = 20_000
ORDINARY_BYTES = 24_000
# Words, and beginnings of words, of the toxic dictionary: in so many different toxic documents at least, and so many times more common there.
# A share of all toxic documents would leave out the words of rarer languages.
TOXIC_DOCUMENTS = 5
TOXIC_RATIO = 5
# Savings in bytes whose words are counted.
MARGINS = tuple(range(1, 10))
# Labelled documents, the first by a hash of their id, that everything is learned from.
LABELLED_DOCUMENTS = 20_000

_SLICE_BYTES = 8 << 20
_RUN_WORDS = 10
_BEGINNING = 6
_FRAME = 32


@dataclass
class CompressionModel:
    """Two dictionaries, and the weights of what they tell about a document."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(MARGINS) + 2))

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        if not hasattr(self, "_made"):
            settings = zstandard.ZstdCompressionParameters(
                window_log=max(17, (2 * len(self.ordinary + self.toxic)).bit_length()), hash_log=16, chain_log=16, search_log=4, min_match=4, strategy=zstandard.STRATEGY_DFAST, write_content_size=0, write_dict_id=0, write_checksum=0
            )
            self._made = []
            for content in (self.ordinary, self.ordinary + self.toxic):
                dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                dictionary.precompute_compress(compression_params=settings)
                self._made.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings))
        return self._made

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_made"}

    def savings(self, words: list[bytes]) -> np.ndarray:
        """Bytes that the toxic dictionary saves on each word, against the ordinary one."""
        before, after = self.ordinary[:_FRAME] + b" ", b" " + self.ordinary[_FRAME : 2 * _FRAME]
        framed = [before + word + after for word in words]
        sizes = []
        for compressor in self._compressors():
            made = compressor.multi_compress_to_buffer(framed)
            sizes.append(np.fromiter((len(made[k]) for k in range(len(made))), dtype=np.int64, count=len(made)))
        return sizes[0] - sizes[1]

    def evidence(self, column: pa.Array) -> np.ndarray:
        """Per text a constant, the logarithm of its length, and of its words that save each margin."""
        flat = flat_text(column)
        starts, ends = flat.spans(PLAIN_WORDS[flat.data])
        edges = flat.per_text(starts)
        counts = np.zeros((len(flat), len(MARGINS)))
        if self.toxic and len(starts):
            _, first, number = np.unique(flat.hashes(starts, ends, lower=True), return_index=True, return_inverse=True)
            saved = self.savings(lower_strings(flat, starts[first], ends[first]).view(pa.binary()).to_pylist())[number]
            for k, margin in enumerate(MARGINS):
                counts[:, k] = np.diff(np.concatenate([[0], np.cumsum(saved >= margin)])[edges])
        return np.column_stack([np.ones(len(flat)), np.log1p(np.diff(edges)), np.log1p(counts)])

    def probability(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(column) @ self.weights, -30, 30)))


def logistic_weights(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps with a quadratic penalty."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps if len(x) else 0):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - y) + penalty * weights
        step = np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + penalty * np.eye(len(weights)), slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _toxic_words(labelled: DataFrame) -> list[bytes]:
    """Words and beginnings of words far more common in toxic documents, the most telling last.

    Copies of one document count once: they share their smallest run of five words.
    The empty word stands in every document, and so counts them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            flat = flat_text(batch.column("text"))
            starts, ends = flat.spans(PLAIN_WORDS[flat.data])
            owner = np.repeat(np.arange(len(flat)), np.diff(flat.per_text(starts)))
            hashes = flat.hashes(starts, ends, lower=True)
            runs = window_hashes(np.append(hashes, np.zeros(4, dtype=np.uint64)), 5)
            smallest = np.full(len(flat), np.iinfo(np.uint64).max)
            np.minimum.at(smallest, owner, runs)
            long = ends - starts > _BEGINNING
            starts, ends, owner = np.append(starts, starts[long]), np.append(ends, starts[long] + _BEGINNING), np.append(owner, owner[long])
            none = np.zeros(len(flat), dtype=starts.dtype)
            starts, ends, owner = np.append(starts, none), np.append(ends, none), np.append(owner, np.arange(len(flat)))
            # The last bit of a group tells whether it is toxic.
            group = (smallest & ~np.uint64(1)) | (np.asarray(batch.column("toxic")) == 1).astype(np.uint64)
            _, kept = np.unique(flat.hashes(starts, ends, lower=True) ^ mix(group[owner]), return_index=True)
            yield pa.RecordBatch.from_arrays([lower_strings(flat, starts[kept], ends[kept]).view(pa.binary()), pa.array(group[owner[kept]].view(np.int64))], names=["word", "group"])

    rows = labelled.select("text", "toxic").mapInArrow(count, "word binary, group long").distinct()
    toxic = F.col("group").bitwiseAND(F.lit(1))
    path = tables.fresh_output_path(labelled.sparkSession, "toxic-words")
    tables.write_parquet(rows.groupBy("word").agg(F.sum(toxic).alias("toxic"), F.sum(1 - toxic).alias("ordinary")).where(F.col("toxic") >= TOXIC_DOCUMENTS), path)
    words = tables.read_parquet(labelled.sparkSession, path)
    documents = words.where(F.length("word") == 0).first()
    if documents is None:
        return []
    ratio = (F.col("toxic") / documents.toxic) / ((F.col("ordinary") + 0.5) / max(1, documents.ordinary))
    telling = words.where((F.length("word") > 0) & (ratio >= TOXIC_RATIO)).orderBy(F.desc("toxic"), "word")
    return [bytes(row.word) for row in telling.collect()][::-1]


def _ordinary_dictionary(texts: DataFrame) -> bytes:
    """A dictionary trained on runs of ten words, drawn by hash from all of ``texts``."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            flat = flat_text(batch.column("text"))
            starts, ends = flat.spans(PLAIN_WORDS[flat.data])
            first = np.arange(0, max(0, len(starts) - _RUN_WORDS), _RUN_WORDS)
            order = flat.hashes(starts[first], ends[first + _RUN_WORDS - 1]).view(np.int64)
            # No more than this many of one batch can be among the first of all.
            chosen = np.argsort(order)[:ORDINARY_SAMPLES]
            samples = [flat.data[starts[k] : ends[k + _RUN_WORDS - 1]].tobytes().lower() for k in first[chosen]]
            yield pa.RecordBatch.from_arrays([pa.array(order[chosen]), pa.array(samples, pa.binary())], names=["place", "run"])

    found = texts.select("text").mapInArrow(runs, "place long, run binary").orderBy("place", "run").limit(ORDINARY_SAMPLES).collect()
    samples = [bytes(row.run) for row in found]
    try:
        return zstandard.train_dictionary(ORDINARY_BYTES, samples).as_bytes()[-ORDINARY_BYTES:]
    except zstandard.ZstdError:  # too little text to train on
        return (b" ".join(samples) + bytes(2 * _FRAME))[:ORDINARY_BYTES]


def learn_toxicity(labelled: DataFrame) -> CompressionModel:
    """Learn from ``text`` and ``toxic`` (0 or 1) of all rows; the driver gets eleven numbers for each."""
    ordinary = _ordinary_dictionary(labelled.where(F.col("toxic") == 0))
    model = CompressionModel(ordinary, b"".join(b" " + word for word in _toxic_words(labelled)))
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            evidence = shared.value.evidence(batch.column("text"))
            values = pa.ListArray.from_arrays(np.arange(0, evidence.size + 1, evidence.shape[1], dtype=np.int32), pa.array(evidence.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), values], names=["toxic", "evidence"])

    rows = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(weigh, "toxic int, evidence array<double>").toArrow()
    x = np.array(rows.column("evidence").to_pylist()).reshape(-1, len(model.weights))
    model.weights = logistic_weights(x, rows.column("toxic").to_numpy())
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs`` ``held_out``, ``score`` (0 to 1) and ``predicted``.

    Learns from at most ``LABELLED_DOCUMENTS`` labelled documents that are not held out; rows whose label or
    text is NULL teach nothing.  NULL and empty texts get the score of a text
    without words.  With nothing to learn from, every score is 0.5."""
    docs = docs.select("doc_id", held_out("doc_id", HOLD_OUT).alias("held_out"), "text")
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out("doc_id", HOLD_OUT)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCUMENTS)
    path = tables.fresh_output_path(docs.sparkSession, "labelled-documents")
    tables.write_parquet(docs.where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id").select("text", "toxic"), path)
    labelled = tables.read_parquet(docs.sparkSession, path)
    model = docs.sparkSession.sparkContext.broadcast(learn_toxicity(labelled))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            chance = model.value.probability(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))], names=["doc_id", "held_out", "score", "predicted"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(score, f"doc_id {kind}, held_out boolean, score double, predicted int")
