"""Token ids of a corpus in binary shard files, with constant-time access by document key.

A store is a folder.  Each shard is a pair of files: ``NAME.ids`` holds the ids
of its documents one after another as little-endian unsigned integers of 16 bits
(32 if the vocabulary needs them), and ``NAME.npz`` a minimal perfect hash over
its keys with, per key, a fingerprint and the place of its ids.  ``manifest`` is
a small Parquet table of the shards, in key order.

A task writes files under names of its own and a shard counts once the manifest
lists it, so a repeated or lost task leaves nothing that a reader would see.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.bpe import DocumentEncoder, WordBpe, byte_characters, default_tokenizer_file, distribute_file
from shelfscope.llm.flat_text import mix, slices
from shelfscope.sources import tables

END_OF_DOCUMENT = 1
# Stands for a NULL key in the files.
NULL_KEY = -(2**63)
_SPACE = 2  # bits for each key of a level; more are faster, fewer are smaller
_READ_IDS = 1 << 20
# The library merges word by word, so a worker that writes shards remembers more and looks at more text at once.
REMEMBERED_PIECES = 600_000
BATCH_BYTES = 4 << 20

MANIFEST = "shard long, name string, first_key long, documents long, ids long, id_bytes int"


class PerfectHash:
    """Numbers a fixed set of 64-bit keys from 0 without gaps, in about four bits a key.

    Each level hashes the keys that are left to a bit array; a key alone on its
    bit is settled, the others go on.  A key's number is the count of set bits
    before its own."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        self.words, self.sizes = words, sizes
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels, sizes = [], []
        while len(keys):
            size = -(-max(64, _SPACE * len(keys)) // 64) * 64
            at = cls._slots(keys, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            sizes.append(size)
            keys = keys[~alone[at]]
        bits = np.packbits(np.concatenate([*levels, np.zeros(0, dtype=bool)]), bitorder="little")
        return cls(bits.view("<u8"), np.array(sizes, dtype=np.int64))

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; a key outside the set gives -1 or any number."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left, first = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            bit = first + self._slots(keys[left], level, size)
            word, shift = self.words[bit >> 6], (bit & 63).astype(np.uint64)
            hit = (word >> shift) & np.uint64(1) == 1
            below = word[hit] & ((np.uint64(1) << shift[hit]) - np.uint64(1))
            found[left[hit]] = self._before[bit[hit] >> 6] + np.bitwise_count(below)
            left, first = left[~hit], first + size
        return found


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


class ShardIndex:
    """Where the ids of each key of a shard lie.

    ``keys`` lists the documents' keys in file order and ``ends`` where each one's
    ids end.  Documents of one key stand together, from ``first`` of its number on."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.keys, self.ends = arrays["keys"], arrays["ends"]
        self._hash = PerfectHash(arrays["words"], arrays["sizes"])
        self._marks, self._first = arrays["marks"], arrays["first"]

    @staticmethod
    def arrays(keys: np.ndarray, lengths: np.ndarray) -> dict[str, np.ndarray]:
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        distinct = keys[first].view(np.uint64)
        table = PerfectHash.of(distinct)
        number = table.numbers(distinct)
        marks, places = np.zeros(len(first), dtype=np.uint32), np.zeros(len(first), dtype=np.int64)
        marks[number], places[number] = _fingerprints(distinct), first
        return {"keys": keys, "ends": np.cumsum(lengths), "words": table.words, "sizes": table.sizes, "marks": marks, "first": places}

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of the first document of each key; -1 for keys that the shard lacks.

        A key it lacks passes for one it has in one of 2**32 cases."""
        keys = np.ascontiguousarray(keys, dtype=np.int64).view(np.uint64)
        number = self._hash.numbers(keys)
        known = number >= 0
        known[known] = self._marks[number[known]] == _fingerprints(keys[known])
        return np.where(known, self._first[np.where(known, number, 0)], -1)


def _open_folder(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if folder.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(folder)


_encoders: dict[str, DocumentEncoder] = {}


def _library_encoder(path: str) -> DocumentEncoder:
    """An encoder that has the ``tokenizers`` library merge each distinct word once."""
    if path not in _encoders:
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(path).model
        characters = dict(enumerate(byte_characters()))

        def merge(words: list[str]) -> list[bytes]:
            made = (model.tokenize(word if word.isalpha() and word.isascii() else word.encode().decode("latin-1").translate(characters)) for word in words)
            return [b"".join([token.id.to_bytes(4, "little") for token in tokens]) for tokens in made]

        _encoders[path] = DocumentEncoder(WordBpe(path), merge, REMEMBERED_PIECES)
    return _encoders[path]


def write_store(docs: DataFrame, folder: str, *, key: str = "doc_id", tokenizer_file: str | None = None, end_id: int = END_OF_DOCUMENT) -> None:
    """Encode every ``text`` and write the ids, ``end_id`` after each document, in ascending ``key`` order.

    ``folder`` must be new and shared by all executors.  NULL texts are empty
    documents.  Rows with a NULL key come first; rows of one key are ordered by
    a hash of their text and all kept.  An empty table gives an empty store."""
    path = tokenizer_file or default_tokenizer_file()
    name = distribute_file(docs, path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open_folder(folder)
        encoder = _library_encoder(SparkFiles.get(name))
        kind = np.dtype("<u2") if encoder.largest_id < 2**16 else np.dtype("<u4")
        end = np.array([end_id], dtype="<u4").tobytes()
        shard, keys, lengths = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}", [], []
        out = None
        for batch in slices(batches, "text", BATCH_BYTES):
            if out is None:
                files.create_dir(root, recursive=True)
                out = files.open_output_stream(f"{root}/{shard}.ids")
            raw = encoder.encode(batch.column("text").to_pylist())
            out.write(np.frombuffer(end.join([*raw, b""]), dtype="<u4").astype(kind).tobytes())
            keys.append(np.asarray(batch.column("key").fill_null(NULL_KEY)))
            lengths.append(np.array([len(x) // 4 + 1 for x in raw]))
        if out is None:
            return
        out.close()
        keys, lengths = np.concatenate(keys), np.concatenate(lengths)
        packed = io.BytesIO()
        np.savez(packed, **ShardIndex.arrays(keys, lengths))
        with files.open_output_stream(f"{root}/{shard}.npz") as index:
            index.write(packed.getbuffer())
        row = [TaskContext.get().partitionId(), shard, int(keys[0]), len(keys), int(lengths.sum()), kind.itemsize]
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int32()), strict=True)], names=["shard", "name", "first_key", "documents", "ids", "id_bytes"])

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.xxhash64("text").alias("tie"), "text").repartitionByRange("key", "tie").sortWithinPartitions("key", "tie")
    tables.write_parquet(ordered.select("key", "text").mapInArrow(write, MANIFEST), f"{folder}/manifest")


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a store: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    Each document is found through its shard's index.  The checksum covers its ids
    as little-endian unsigned 32-bit integers.  Only the manifest, a row for each
    shard, passes through the driver."""
    shards, start = [], 0
    for row in sorted(tables.read_parquet(spark, f"{folder}/manifest").collect(), key=lambda row: row.shard):
        shards.append((row.name, row.id_bytes, start))
        start += row.ids
    listed = spark.createDataFrame(shards, "name string, id_bytes int, start long").repartition(max(1, len(shards)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open_folder(folder)
        for batch in batches:
            for shard in batch.to_pylist():
                with files.open_input_file(f"{root}/{shard['name']}.npz") as file:
                    index = ShardIndex(dict(np.load(io.BytesIO(file.read()))))
                with files.open_input_file(f"{root}/{shard['name']}.ids") as file:
                    yield from _documents(index, file, shard)

    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _documents(index: ShardIndex, file: pa.NativeFile, shard: dict) -> Iterator[pa.RecordBatch]:
    size, n, at = shard["id_bytes"], len(index.keys), 0
    while at < n:
        before = int(index.ends[at - 1]) if at else 0
        past = max(at + 1, int(np.searchsorted(index.ends, before + _READ_IDS, side="right")))
        keys = index.keys[at:past]
        # Rows of one key follow its first; all others are where the index says.
        place = index.find(keys)
        place += np.arange(at, past) - np.searchsorted(index.keys, keys)
        ends = index.ends[place]
        starts = np.where(place > 0, index.ends[place - 1], 0)
        file.seek(before * size)
        ids = np.frombuffer(file.read((int(index.ends[past - 1]) - before) * size), dtype=f"<u{size}").astype("<u4")
        sums = [zlib.crc32(ids[a:b]) for a, b in zip((starts - before).tolist(), (ends - before).tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, mask=keys == NULL_KEY), pa.array(starts + shard["start"]), pa.array(ends - starts), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"]
        )
        at = past


def lookup(spark: SparkSession, folder: str, keys: list[int]) -> dict[int, np.ndarray]:
    """The ids of the first document of each key that the store has, read from its shard alone."""
    files, root = _open_folder(folder)
    shards = sorted(tables.read_parquet(spark, f"{folder}/manifest").collect(), key=lambda row: row.shard)
    first = np.array([row.first_key for row in shards], dtype=np.int64)
    found, opened = {}, {}
    for key in keys:
        # A key whose rows span shards begins in the shard before the first that starts with it.
        at = int(np.searchsorted(first, key))
        for k in (at - 1, at):
            if not 0 <= k < len(shards) or key in found:
                continue
            if k not in opened:
                with files.open_input_file(f"{root}/{shards[k].name}.npz") as file:
                    opened[k] = ShardIndex(dict(np.load(io.BytesIO(file.read()))))
            index, size = opened[k], shards[k].id_bytes
            if (place := int(index.find(np.array([key]))[0])) >= 0:
                start = int(index.ends[place - 1]) if place else 0
                with files.open_input_file(f"{root}/{shards[k].name}.ids") as file:
                    file.seek(start * size)
                    found[key] = np.frombuffer(file.read((int(index.ends[place]) - start) * size), dtype=f"<u{size}")
    return found
