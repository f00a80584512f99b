"""Name the language of a text with a Bloom filter that answers for all languages at once.

The filter is a table of bit masks with one bit per language.  An n-gram sets its
languages' bits in several slots; the bitwise AND of its slots gives every
language that has it.  A document's n-grams are counted per language, corrected
for the bits that are set by chance, and the language with the largest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.flat_text import flat_text, mix, slices, window_hashes
from shelfscope.llm.language_model import held_out

# Every document whose id's crc32 is divisible by this is held out of the training.
HOLD_OUT = 5
# Documents of each language, the first by a hash of their id, that the filter is learned from.
SAMPLE_DOCUMENTS = 2_000
GRAM_BYTES = 4
SLOTS = 1 << 20
PROBES = 2
# An n-gram counts as a language's own if it has this share of the language's text, and this part of its share where it is most common.
LEAST_SHARE = 2e-6
LEAST_PART = 0.3
UNDETERMINED = "und"

_U64 = np.uint64
# Letters of ASCII as lower case, bytes beyond ASCII as they are, all else blank.
_FOLDED = np.array([b if b >= 128 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256)], dtype=np.uint64)


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Key and text of every n-gram with a letter in second place; n-grams never join two texts."""
    flat = flat_text(column)
    folded = _FOLDED[flat.data]
    keys = window_hashes(folded, GRAM_BYTES)
    owner = np.repeat(np.arange(len(flat)), np.diff(flat.bounds))
    n = len(keys)
    kept = np.flatnonzero((folded[1 : n + 1] != 32) & (owner[:n] == owner[GRAM_BYTES - 1 :]))
    return keys[kept], owner[kept], len(flat)


def _slots(keys: np.ndarray) -> list[np.ndarray]:
    spread = mix(keys)
    return [((spread >> _U64(24 * k)) & _U64(SLOTS - 1)).astype(np.int64) for k in range(PROBES)]


@dataclass
class LanguageFilter:
    """``planes[p, slot]`` has the bits of languages 8p to 8p+7; ``chance`` is each one's rate of false hits."""

    languages: list[str]
    planes: np.ndarray
    chance: np.ndarray

    @classmethod
    def of(cls, languages: list[str], keys: np.ndarray, members: np.ndarray) -> LanguageFilter:
        """``members[i, l]`` tells whether language ``l`` has the n-gram ``keys[i]``."""
        masks = np.packbits(members, axis=1, bitorder="little")
        planes = np.zeros((masks.shape[1], SLOTS), dtype=np.uint8)
        for slot in _slots(keys):
            for plane, mask in zip(planes, masks.T, strict=True):
                np.bitwise_or.at(plane, slot, mask)
        filled = np.unpackbits(planes[:, :, None], axis=2, bitorder="little").mean(axis=1).reshape(-1)
        return cls(languages, planes, filled[: len(languages)] ** PROBES)

    def shares(self, column: pa.Array) -> np.ndarray:
        """Share of each text's n-grams that each language has, less what chance gives."""
        keys, owner, n = _grams(column)
        slots = _slots(keys)
        hits = []
        for plane in self.planes:
            mask = plane[slots[0]]
            for slot in slots[1:]:
                mask &= plane[slot]
            kinds = np.bincount(owner * 256 + mask, minlength=256 * n).reshape(n, 256)
            hits.append(kinds @ np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"))
        hits = np.concatenate(hits, axis=1)[:, : len(self.languages)]
        total = np.maximum(np.bincount(owner, minlength=n), 1)[:, None]
        return np.clip((hits / total - self.chance) / (1 - self.chance), 0, 1)


def learn_languages(docs: DataFrame, *, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageFilter:
    """Learn from ``text`` and ``lang`` of at most ``sample_documents`` documents a language.

    Each language's n-grams are counted in Spark; those too rare in every language are left out."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(first)).where(F.col("place") <= sample_documents).select("doc_id").distinct()
    sample = labelled.join(chosen, "doc_id", "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, owner, _ = _grams(batch.column("text"))
            languages = batch.column("lang").dictionary_encode()
            number = np.asarray(languages.indices)[owner]
            for k, language in enumerate(languages.dictionary.to_pylist()):
                found, n = np.unique(keys[number == k], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n)], names=["lang", "key", "n"])

    counted = sample.select("lang", "text").mapInArrow(count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    # At most 1 / LEAST_SHARE n-grams of a language pass, whatever the texts.
    table = counted.withColumn("share", share).where(F.col("share") >= LEAST_SHARE).select("lang", "key", "share").toArrow()
    languages, lang = np.unique(np.asarray(table.column("lang").to_pylist(), dtype=object).astype(str), return_inverse=True)
    keys, key = np.unique(table.column("key").to_numpy().view(_U64), return_inverse=True)
    shares = np.zeros((len(keys), len(languages)))
    shares[key, lang] = table.column("share").to_numpy()
    members = (shares > 0) & (shares >= LEAST_PART * shares.max(axis=1, initial=0)[:, None])
    return LanguageFilter.of(languages.tolist(), keys, members)


def identify_languages(docs: DataFrame, *, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Per row ``held_out``, ``lang_pred`` and ``score``, learned from the rows that are not held out.

    ``lang_pred`` is ``und`` with score 0 for a NULL text or one without a letter,
    and for all rows if no text has a language.  Ties go to the first language by name."""
    docs = docs.select("doc_id", held_out("doc_id", HOLD_OUT).alias("held_out"), "lang", "text")
    model = docs.sparkSession.sparkContext.broadcast(learn_languages(docs.where(~F.col("held_out")), sample_documents=sample_documents))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, languages = batch.column("text"), [*model.value.languages, UNDETERMINED]
            flat = flat_text(texts)
            lettered = flat.count(((flat.data | 32) >= 97) & ((flat.data | 32) < 123)) > 0
            for k in np.flatnonzero(~lettered):
                lettered[k] = any(map(str.isalpha, texts[int(k)].as_py() or ""))
            best, score = np.full(len(texts), len(languages) - 1), np.zeros(len(texts))
            if len(languages) > 1:
                shares = model.value.shares(texts)
                best, score = np.where(lettered, shares.argmax(axis=1), best), np.where(lettered, shares.max(axis=1), 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array([languages[k] for k in best]), pa.array(score)], names=["doc_id", "held_out", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "held_out", "text").mapInArrow(predict, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
