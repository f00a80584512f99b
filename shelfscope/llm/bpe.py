"""Byte-pair encoding of whole documents in batched numpy merge rounds, and decoding.

The tokenizer file names the vocabulary, the merges and how text is split into
words.  Texts repeat their words, so each distinct word is merged once per batch.
A round looks at all words together: their symbols lie in one flat array, the
rank of each neighbouring pair comes from a binary search over the sorted pair
keys, and every word merges its lowest-ranked pair.  Words without a known pair
leave the array.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from shelfscope.llm.flat_text import slices

WORD_END = "</w>"
# Pieces of text whose ids a worker remembers between batches; beyond it the memory starts afresh.
REMEMBERED_PIECES = 300_000
# Text whose new words are merged together.
BATCH_BYTES = 2 << 20
_NO_RANK = np.iinfo(np.int32).max


def default_tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordBpe:
    """A lower-casing byte-pair tokenizer whose words end in ``</w>``, read from a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        if model.get("end_of_word_suffix") != WORD_END or settings.get("decoder"):
            raise ValueError("not a vocabulary of words ending in </w>")
        vocabulary = model["vocab"] | {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self._special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")
        self._special_start = os.path.commonprefix(list(self.special))
        splits = [step for step in settings["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split"]
        self._word_pattern = regex.compile(splits[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        characters = byte_characters()
        self._inner = np.array([vocabulary[c] for c in characters], dtype=np.int64)
        self._final = np.array([vocabulary[c + WORD_END] for c in characters], dtype=np.int64)
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order.astype(np.int32)
        self._merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        self.largest_id = max(vocabulary.values())
        self._tokens = [b""] * (self.largest_id + 1)
        for token, number in vocabulary.items():
            self._tokens[number] = token.encode()

    def words(self, piece: str) -> list[str | int]:
        """The words of a text in the form they are merged in; special tokens as their ids."""
        if self._special_start in piece and self._special_pattern.search(piece):
            found, at = [], 0
            for match in self._special_pattern.finditer(piece):
                found += [*self.words(piece[at : match.start()]), self.special[match[0]]]
                at = match.end()
            return found + self.words(piece[at:])
        if not piece.isascii():
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
        piece = piece.lower()
        return [piece] if piece.isalpha() else self._word_pattern.findall(piece)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.searchsorted(self._keys, keys)
        at[at == len(self._keys)] = 0
        return np.where(self._keys[at] == keys, self._ranks[at], _NO_RANK)

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of each word, none of which is empty, as little-endian unsigned 32-bit integers."""
        raw = [word.encode() for word in words]
        ends = np.cumsum([len(word) for word in raw])
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        symbols = self._inner[data]
        symbols[ends - 1] = self._final[data[ends - 1]]
        word = np.repeat(np.arange(len(raw)), np.diff(ends, prepend=0))
        ranks = np.full(len(symbols), _NO_RANK, dtype=np.int32)
        inside = np.flatnonzero(word[:-1] == word[1:])
        ranks[inside] = self._pair_ranks(symbols[inside], symbols[inside + 1])
        done_words, done_symbols = [], []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            over = lowest == _NO_RANK
            if over.any():
                done_words.append(word[over])
                done_symbols.append(symbols[over])
                symbols, word, ranks, lowest = symbols[~over], word[~over], ranks[~over], lowest[~over]
                if not len(symbols):
                    break
            # Of pairs that overlap, as in "aaa", the leftmost goes first.
            at = np.flatnonzero(ranks == lowest)
            run = np.cumsum(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]
            symbols[at] = self._merged[ranks[at]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            new = place[at]
            changed = np.zeros(len(symbols) + 1, dtype=bool)
            changed[new] = changed[new - 1] = True
            pair = np.flatnonzero(changed[:-1])
            ranks[pair] = _NO_RANK
            pair = pair[pair + 1 < len(symbols)]
            pair = pair[word[pair] == word[pair + 1]]
            ranks[pair] = self._pair_ranks(symbols[pair], symbols[pair + 1])
        word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
        ids = symbols[np.argsort(word, kind="stable")].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(raw)))).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends, strict=False)]

    def decode(self, ids: Iterable[int]) -> bytes:
        """The tokens joined by spaces, as UTF-8: this kind of vocabulary has no other decoder."""
        return b" ".join(map(self._tokens.__getitem__, ids))


class DocumentEncoder:
    """Encodes texts piece by piece, remembering the ids of pieces between blanks.

    ``merge`` gives the ids of each of a list of distinct words."""

    def __init__(self, bpe: WordBpe, merge: Callable[[list[str]], list[bytes]], remembered: int = REMEMBERED_PIECES):
        self._bpe, self._merge, self._remembered = bpe, merge, remembered
        self._known: dict[str, bytes] = {}
        self.largest_id = bpe.largest_id

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; NULL counts as empty."""
        pieces = [(text or "").replace("\n", " ").split(" ") for text in texts]
        if len(self._known) > self._remembered:
            self._known = {}
        new = list(set().union(*pieces).difference(self._known))
        words = [self._bpe.words(piece) for piece in new]
        special = {number: number.to_bytes(4, "little") for number in self._bpe.special.values()}
        distinct = list(set().union(*words).difference(special))
        ids = special | dict(zip(distinct, self._merge(distinct) if distinct else [], strict=True))
        for piece, found in zip(new, words, strict=True):
            self._known[piece] = ids[found[0]] if len(found) == 1 else b"".join(map(ids.__getitem__, found))
        return [b"".join(map(self._known.__getitem__, split)) for split in pieces]


_encoders: dict[str, tuple[WordBpe, DocumentEncoder]] = {}


def worker_encoder(name: str) -> tuple[WordBpe, DocumentEncoder]:
    """This worker's tokenizer and encoder for a tokenizer file that the job has distributed."""
    path = SparkFiles.get(name)
    if path not in _encoders:
        bpe = WordBpe(path)
        _encoders[path] = bpe, DocumentEncoder(bpe, bpe.merge)
    return _encoders[path]


def distribute_file(docs: DataFrame, path: str) -> str:
    """Send a small file to every executor; returns the name to ask for there."""
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``docs`` with ``ids``, the token ids of ``text``, and ``n_tokens``.

    NULL and empty texts have no ids.  Special tokens written in a text count as
    such.  Columns of these names are replaced."""
    docs = docs.drop("ids", "n_tokens")
    name = distribute_file(docs, tokenizer_file or default_tokenizer_file())
    columns = docs.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, encoder = worker_encoder(name)
        for batch in slices(batches, "text", BATCH_BYTES):
            raw = encoder.encode(batch.column("text").to_pylist())
            counts = np.array([len(x) // 4 for x in raw])
            flat = pa.array(np.frombuffer(b"".join(raw), dtype="<i4"))
            ids = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), flat)
            yield pa.RecordBatch.from_arrays([*batch.columns, ids, pa.array(counts)], names=[*columns, "ids", "n_tokens"])
        # Other steps of a job run in the same worker and need the memory.
        _encoders.clear()

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(encode, ", ".join([*kept, "ids array<int>", "n_tokens long"]))


def round_trip_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Per row the digests of its ids and of the text decoded from them, to compare encoders by.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded text as UTF-8.  NULL counts as empty."""
    name = distribute_file(docs, tokenizer_file or default_tokenizer_file())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, encoder = worker_encoder(name)
        for batch in slices(batches, "text", BATCH_BYTES):
            raw = encoder.encode(batch.column("text").to_pylist())
            decoded = [bpe.decode(np.frombuffer(x, dtype="<u4").tolist()) for x in raw]
            columns = [pa.array([len(x) // 4 for x in raw], pa.int64()), *(pa.array([hashlib.sha256(x).hexdigest() for x in made]) for made in (raw, decoded))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
