"""Token ids, their binary store and the round trip, against the tokenizers library."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfscope.llm import bpe, token_store

from .conftest import ODD_TEXTS


@given(text=st.text(st.sampled_from("aabcthein'sS ΣéÉßİ0½中😀.,!<|>\n\t ́"), max_size=60))
@settings(max_examples=300, deadline=None)
def test_ids_equal_the_library(tokenizer_file, text):
    library, own = _encoders(tokenizer_file)
    ids = library.encode(text, add_special_tokens=False).ids
    found = np.frombuffer(own[1].encode([text])[0], dtype="<u4").tolist()
    assert found == ids
    assert own[0].decode(found).decode() == library.decode(ids, skip_special_tokens=False)


_made = {}


def _encoders(path):
    if path not in _made:
        tokenizer = bpe.WordBpe(path)
        _made[path] = Tokenizer.from_file(path), (tokenizer, bpe.DocumentEncoder(tokenizer, tokenizer.merge))
    return _made[path]


def test_store_round_trip(spark, documents, tokenizer_file, tmp_path):
    folder = str(tmp_path / "store")
    token_store.write_store(documents(ODD_TEXTS), folder, tokenizer_file=tokenizer_file)
    library, start = Tokenizer.from_file(tokenizer_file), 0
    rows = {row.doc_id: row for row in token_store.read_store(spark, folder).collect()}
    for k, text in enumerate(ODD_TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert (rows[k].start, rows[k].n_tokens, rows[k].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        assert token_store.lookup(spark, folder, [k])[k].tolist() == ids.tolist()
        start += len(ids)
    assert token_store.lookup(spark, folder, [10_000]) == {}


def test_empty_table(spark, documents, tokenizer_file, tmp_path):
    none = documents(["a"]).limit(0)
    token_store.write_store(none, str(tmp_path / "none"), tokenizer_file=tokenizer_file)
    assert token_store.read_store(spark, str(tmp_path / "none")).count() == 0
    assert bpe.encode_documents(none, tokenizer_file).count() == 0


@pytest.mark.parametrize("n", [1, 2, 1000])
def test_perfect_hash_numbers_all_keys(n):
    keys = np.random.default_rng(n).integers(0, 2**63, n).astype(np.uint64)
    assert sorted(token_store.PerfectHash.of(keys).numbers(keys).tolist()) == list(range(n))
