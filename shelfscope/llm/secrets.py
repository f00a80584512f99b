"""Find credentials in documents by their form and by the entropy of their characters.

Three fixed forms are always reported: values assigned to a name such as
``password``, access keys and long hexadecimal strings.  On top of them, every
other long unbroken string is read through a sliding window per character
class; a window whose Shannon entropy is as high as that of random characters
marks a secret.  Strings on the allow list (addresses, identifiers, words) are
not reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfscope.llm.flat_text import FlatText, flat_text, slices

KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ASSIGN_NAMES = re.compile(rb"(?i:pass(?:word|wd)|secret|token|api_?key)[\"' :=]")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX_LENGTH, _ACCESS_LENGTH, _ASSIGN_LENGTH = 16, 18, 12

# Candidate strings have this many characters at least, which is also the width of the sliding window.
WINDOW = 24
# Least bits per character in a window, for strings of hexadecimal digits and of any letters, digits and signs.
HEX_BITS = 3.0
MIXED_BITS = 4.0

# Longer strings are read in stretches of this many windows at once.
STRETCH = 4096

# Strings that look random but are no secrets: UUIDs, numbers with signs, and examples.
ALLOWED = re.compile(rb"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9.+/_=-]+|.*example.*)")
# What may stand around such strings, up to white space, quotes or brackets: web addresses without a password, and content hashes with a name.
ALLOWED_AROUND = re.compile(
    rb"(?i:(?:.*[^a-z0-9])?(?:(?:https?|ftp)://(?![^/]*:[^/]*@).*|(?:sha\d+|md5)[-:=][a-z0-9+/=_-]+)|(?:[a-z0-9-]+\.)+(?:com|org|net|html?|png|jpe?g|gif|css|js|pdf)(?:[/?#].*)?)[.,;:!?]*",
    re.S,
)

_PATH = re.compile(rb"(?i:/?(?:[a-z_.-]+/)+[a-z0-9_.-]*)")


def _table(letters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(letters)] = True
    return table


_DIGITS, _LOWER, _UPPER = b"0123456789", bytes(range(97, 123)), bytes(range(65, 91))
_HEX = _table(_DIGITS + b"abcdef")
_ANY_HEX = _table(_DIGITS + b"abcdefABCDEF")
_MIXED = _table(_DIGITS + _LOWER + _UPPER + b"+/_=-")
_UNBROKEN = ~_table(b" \t\n\v\f\r\"'`<>()[]{}|")


def window_entropy(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """The highest Shannon entropy, in bits, of any ``width`` bytes in a row of each span.

    Long spans are cut into stretches that share no window and miss none.  All
    stretches advance together by one byte a step.  Each keeps the counts of the
    bytes in its window; a step adds one byte, removes one and corrects the sum of
    ``count * log2(count)`` for those two."""
    best = np.zeros(len(starts))
    pieces = np.maximum(1, -(-(ends - starts - width + 1) // STRETCH))
    owner = np.repeat(np.arange(len(starts)), pieces)
    starts = starts[owner] + STRETCH * (np.arange(len(owner)) - (np.cumsum(pieces) - pieces)[owner])
    ends = np.minimum(ends[owner], starts + STRETCH + width - 1)
    order = np.argsort(starts - ends, kind="stable")
    starts, lengths = starts[order], (ends - starts)[order]
    weight = np.arange(width + 2, dtype=float)
    weight[1:] *= np.log2(weight[1:])
    counts = np.zeros((len(starts), 256), dtype=np.int16)
    total, peak = np.zeros(len(starts)), np.zeros(len(starts))
    for step in range(int(lengths[0]) if len(lengths) else 0):
        n = int(np.searchsorted(-lengths, -step))
        row = np.arange(n)
        if step >= width:
            old = data[starts[:n] + step - width]
            c = counts[row, old]
            total[:n] += weight[c - 1] - weight[c]
            counts[row, old] = c - 1
        new = data[starts[:n] + step]
        c = counts[row, new]
        total[:n] += weight[c + 1] - weight[c]
        counts[row, new] = c + 1
        if step >= width - 1:
            np.maximum(peak[:n], np.log2(width) - total[:n] / width, out=peak[:n])
    np.maximum.at(best, owner[order], peak)
    return best


def is_path(string: bytes, bits: float) -> bool:
    """Whether ``string`` reads as a file path: its parts have the form of names, and none looks random by itself.

    A random key with slashes can have this form, too."""
    if not _PATH.fullmatch(string):
        return False
    data = np.frombuffer(string, dtype=np.uint8)
    slashes = np.flatnonzero(data == ord("/"))
    return bool((window_entropy(data, np.append(0, slashes + 1), np.append(slashes, len(data))) < bits).all())


def _random_strings(flat: FlatText) -> tuple[np.ndarray, np.ndarray]:
    """Spans of long strings with letters and digits whose characters look random."""
    data = flat.data
    starts, ends = flat.spans(_MIXED[data])
    long = ends - starts >= WINDOW
    starts, ends = starts[long], ends[long]
    if not len(starts):
        return starts, ends
    classes = [np.concatenate([[0], np.cumsum(_table(letters)[data])]) for letters in (_DIGITS, _LOWER + _UPPER)]
    both = np.all([total[ends] > total[starts] for total in classes], axis=0)
    starts, ends = starts[both], ends[both]
    other = np.concatenate([[0], np.cumsum(~_ANY_HEX[data])])
    bits = np.where(other[ends] == other[starts], HEX_BITS, MIXED_BITS)
    random = np.flatnonzero(window_entropy(data, starts, ends) >= bits)
    first, past = flat.spans(_UNBROKEN[data])
    around = np.searchsorted(first, starts[random], side="right") - 1
    allowed = {k for k in np.unique(around).tolist() if ALLOWED_AROUND.fullmatch(data[first[k] : past[k]].tobytes())}
    strings = {k: data[starts[k] : ends[k]].tobytes() for k, whole in zip(random.tolist(), around.tolist(), strict=True) if whole not in allowed}
    keep = [k for k, string in strings.items() if not (ALLOWED.fullmatch(string) or is_path(string, bits[k]))]
    return starts[keep], ends[keep]


def find_spans(flat: FlatText) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and kind of all secrets in the bytes of ``flat``, by start and then kind.

    An entropy span that overlaps one of a fixed form is left out."""
    data, found = flat.data, []
    starts, ends = flat.spans(_HEX[data])
    long = ends - starts >= _HEX_LENGTH
    found.append((starts[long], ends[long], np.full(long.sum(), 2)))
    raw = data.tobytes()
    edges = flat.bounds
    for name, pattern, shortest, kind in (("AKIA", _ACCESS, _ACCESS_LENGTH, 1), (_ASSIGN_NAMES, _ASSIGN, _ASSIGN_LENGTH, 0)):
        at = [m.start() for m in (re.finditer(name.encode(), raw) if isinstance(name, str) else name.finditer(raw))]
        spans = []
        for k in np.unique(np.searchsorted(edges, at, side="right") - 1).tolist():
            text, first = raw[edges[k] : edges[k + 1]], int(edges[k])
            for m in pattern.finditer(text):
                value = m.end() - m.start(1) if kind == 0 else m.end() - m.start()
                if value >= shortest:
                    spans.append((first + m.start(), first + m.end()))
        pairs = np.array(spans, dtype=np.int64).reshape(-1, 2)
        found.append((pairs[:, 0], pairs[:, 1], np.full(len(pairs), kind)))
    starts, ends, kinds = (np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True))
    more, past = _random_strings(flat)
    taken = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(taken, starts, 1)
    np.add.at(taken, ends, -1)
    taken = np.concatenate([[0], np.cumsum(np.cumsum(taken) > 0)])
    free = taken[past] == taken[more]
    starts, ends, kinds = np.append(starts, more[free]), np.append(ends, past[free]), np.append(kinds, np.full(free.sum(), 3))
    order = np.lexsort((kinds, starts))
    return starts[order], ends[order], kinds[order]


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (in characters, end exclusive) of each secret in ``text``.

    They are ordered by start, then kind.  NULL and empty texts have none.  A
    column ``secrets`` that is there already is replaced."""
    docs = docs.drop("secrets")
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(_with_secrets, ", ".join([*kept, "secrets array<struct<kind:string,start:int,end:int>>"]))


def _with_secrets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        flat = flat_text(batch.column("text"))
        starts, ends, kinds = find_spans(flat)
        character = np.concatenate([[0], np.cumsum((flat.data & 0xC0) != 0x80)])
        owner = np.searchsorted(flat.bounds, starts, side="right") - 1
        before = character[flat.bounds[owner]]
        spans = pa.StructArray.from_arrays(
            [pa.array([KINDS[k] for k in kinds], pa.string()), pa.array((character[starts] - before).astype(np.int32)), pa.array((character[ends] - before).astype(np.int32))],
            ["kind", "start", "end"],
        )
        offsets = np.searchsorted(owner, np.arange(len(flat) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, spans)], names=[*batch.schema.names, "secrets"])


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all rows and other columns stay."""
    own = {"secrets": "own secrets"} if "secrets" in docs.columns else {}
    names, columns = docs.columns, [own.get(name, name) for name in docs.columns]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _with_secrets(batches):
            found = batch.column("secrets")
            texts = batch.column("text")
            hit = np.flatnonzero(np.asarray(found.value_lengths()) > 0)
            if len(hit):
                values = texts.to_pylist()
                for k in hit:
                    text, at, parts = values[k], 0, []
                    for span in found[k].as_py():
                        if span["end"] > at:
                            parts += [text[at : span["start"]], mask] if span["start"] >= at else []
                            at = span["end"]
                    values[k] = "".join([*parts, text[at:]])
                texts = pa.array(values, texts.type)
            yield pa.RecordBatch.from_arrays([texts if name == "text" else batch.column(name) for name in columns], names=names)

    return docs.withColumnsRenamed(own).mapInArrow(replace, docs.schema)
