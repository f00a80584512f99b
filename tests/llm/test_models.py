"""The trained operators: exact base figures, held-out accuracy and odd rows."""

import math
import os
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from shelfscope.llm import html_text, language_id, language_model, queries, toxicity

from .conftest import ODD_TEXTS, prose


def test_base_scores_are_exact(documents):
    texts = ODD_TEXTS + [prose(k, 50).title() for k in range(60)]
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [""] for text in texts]
    held = [zlib.crc32(str(k).encode()) % 10 == 0 for k in range(len(texts))]
    counts = Counter(word for words, out in zip(tokens, held, strict=True) if not out for word in words)
    n = sum(counts.values())
    for row in language_model.score_documents(documents(texts)).collect():
        words = tokens[row.doc_id]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held[row.doc_id], len(words), sum(w in counts for w in words), n)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in words))
        assert -math.inf < row.score < 0


def test_next_word_probabilities_add_up_to_one(documents):
    texts = [prose(k, 300) for k in range(40)] + ["amber birch"] * 500 + ["lonely"]
    learned = language_model.learn(documents(texts))
    counts, model = language_model.read_filter(learned.segments, 0, learned.total, learned.total), learned.model
    words = sorted({word for text in texts for word in text.split()})
    for before in ("amber", "birch", "lonely", "neverseen", words[7], words[90]):
        column = pa.array([f"{before} {word}" for word in [*words, "", "anynewword"]])
        _, _, _, hashes, edges = language_model.tokens(column)
        at, frequent = language_model._member(model.words, hashes)
        levels = counts.levels(model.queries(hashes, edges, frequent).ravel()).reshape(-1, 4)
        after = model.probabilities(levels, at, frequent, edges, lambda new: 1.0)[edges[:-1] + 1]
        assert after.sum() == pytest.approx(1, abs=0.01)


def test_scores_do_not_depend_on_blocks_or_on_which_words_are_frequent(documents, monkeypatch):
    docs = documents(ODD_TEXTS + [" ".join(f"w{(k * 7919 + j * j) % 9001}" for j in range(1500)) for k in range(40)])
    exact = {row.doc_id: row for row in language_model.score_documents(docs).collect()}
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 50)
    whole = {row.doc_id: row for row in language_model.score_documents(docs).collect()}
    for row in language_model.score_documents(docs, block_bytes=1 << 16).collect():
        one, known = whole[row.doc_id], exact[row.doc_id]
        assert (row.n_tokens, row.n_known, row.score) == (one.n_tokens, one.n_known, one.score)
        assert (row.n_tokens, row.n_known, row.base_score) == (known.n_tokens, known.n_known, pytest.approx(known.base_score))
        assert abs(row.score - known.score) <= 0.08 * row.n_tokens


def test_languages_of_held_out_documents(spark, medium_dir):
    truth = {row.doc_id: row.lang for row in spark.read.parquet(os.path.join(medium_dir, "documents.parquet")).collect()}
    rows = [row for row in queries.predicted_languages(spark, medium_dir).collect() if row.held_out]
    assert sum(row.lang_pred == truth[row.doc_id] for row in rows) >= 0.97 * len(rows)


def test_languages_of_odd_rows(documents):
    docs = documents([*ODD_TEXTS, "123 $%", "中文"])
    rows = {row.doc_id: row for row in language_id.identify_languages(docs).collect()}
    assert [rows[k].lang_pred for k in (0, 1, 2, 9)] == ["und"] * 4
    assert rows[10].lang_pred == "en"
    assert {row.lang_pred for row in language_id.identify_languages(docs.withColumn("lang", docs.lang.substr(9, 0)).replace("", None, "lang")).collect()} == {"und"}


def test_toxic_documents_are_found(spark, documents):
    """The insults and the texts around them are made up for the test."""
    texts = [prose(k, 60) + (" you blithering numbskull and blithering dolt " if k % 4 == 0 else " good day ") + prose(k + 999, 20) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)] + [(1000, None)], "doc_id long, toxic int")
    rows = [row for row in toxicity.score_toxicity(documents(texts), labels).collect() if row.held_out]
    assert sum(row.predicted == (row.doc_id % 4 == 0) for row in rows) >= 0.95 * len(rows)
    assert {row.score for row in toxicity.score_toxicity(documents(ODD_TEXTS), labels.limit(0)).collect()} == {0.5}


def test_insults_of_a_rare_language_are_learned(documents):
    """The insults are made up for the test; few toxic documents hold the rarer one, and one document was copied often."""
    insults = ["numskullery"] * 290 + ["zopencada"] * 7
    texts = [f"{prose(k, 20)} {insult} {prose(k + 500, 5)}" for k, insult in enumerate(insults)] + [prose(900, 20) + " copiedword"] * 300
    labelled = documents(texts + [prose(k, 25) for k in range(1000, 1300)]).selectExpr("text", f"int(doc_id < {len(texts)}) AS toxic")
    words = toxicity.learn_toxicity(labelled).toxic.split()
    assert b"numskullery" in words and b"zopencada" in words and b"copiedword" not in words


def test_main_text_of_pages(spark):
    """The pages are made up for the test."""
    body = "<article><h1>A &amp; B</h1><p>One\n <b>two</b>&nbsp;three<p>Four<script>x()</script></article>"
    around = "<html><nav><a href=x>Home</a></nav>{}<div class='comments'><p>Nice post!</p></div><footer>(c)</footer>"
    pages = spark.createDataFrame([(0, "u", around.format(body)), (1, None, None), (2, "u", ""), (3, "u", "<p")] + [(k, "u", around.format(f"<article><p>{prose(k, 40)}</p></article>")) for k in range(4, 40)], "page_id long, url string, html string")
    rows = {row.page_id: row for row in html_text.extract_text(pages).collect()}
    assert rows[0].text == "A & B\n\nOne two three\n\nFour"
    assert [(rows[k].text, rows[k].n_chars) for k in (1, 2)] == [("", 0)] * 2
    assert rows[9].text == prose(9, 40)
