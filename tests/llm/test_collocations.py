"""Phrases against plain counts, with frequent prefixes spread over many groups, and odd rows."""

import re
from collections import Counter

import pytest

from shelfscope.llm import collocations

from .conftest import ODD_TEXTS


def plain_phrases(rows, min_count, per_language):
    counts = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[k : k + n]) for n in range(1, 5) for k in range(len(words) - n + 1))
    result = []
    for lang, own in counts.items():
        n = sum(count for phrase, count in own.items() if len(phrase) == 1)
        candidates = {phrase: a for phrase, a in own.items() if len(phrase) > 1 and a >= min_count}
        inside = set()
        for longer, count in candidates.items():
            for low in range(len(longer)):
                for high in range(low + 2, len(longer) + 1):
                    if high - low < len(longer) and 100 * count >= 80 * own[longer[low:high]]:
                        inside.add(longer[low:high])
        scored = []
        for phrase, a in candidates.items():
            if phrase not in inside:
                score, cut = min((2_000_000 * a // (own[phrase[:k]] + own[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), own[phrase[:cut]], own[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:per_language], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(result)


def rows_of(spark):
    state, rows = 12345, []
    words = ["the", "of", "Red", "é", "fox", "new", "york", "city", "hall", "a", "b2"] + [f"w{k}" for k in range(30)]
    for k in range(150):
        text = []
        for _ in range(60):
            state = (state * 1103515245 + 12345) % 2**31
            draw = (state >> 12) % 1000
            text.append("new york City hall" if draw < 60 else "the  red\tfox" if draw < 110 else words[draw % 2] if draw < 500 else words[draw % len(words)])
            text.append([" ", ", ", "\n", " "][draw % 4])
        rows.append((k, "".join(text), ["en", "fr", None][k % 3]))
    rows += [(k, text, "en") for k, text in enumerate(ODD_TEXTS)] + rows[:5] + [(7, "a b a b a b " * 40, "und"), (8, "?!", "xx")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)


@pytest.mark.parametrize("group_suffixes", [10, 100, 1 << 20])
def test_phrases_equal_plain_counts(spark, monkeypatch, group_suffixes):
    monkeypatch.setattr(collocations, "_SLICE_BYTES", 5000)
    rows, docs = rows_of(spark)
    for min_count, per_language in ((30, 2000), (4, 25)):
        found = collocations.mine_collocations(docs, min_count, per_language, group_suffixes).collect()
        expected = plain_phrases([(lang, text) for _, text, lang in rows], min_count, per_language)
        assert len(expected) > 20
        assert sorted(tuple(row) for row in found) == expected


def test_no_phrases(spark):
    docs = spark.createDataFrame([(1, "one two", "en"), (2, None, None)], "doc_id long, text string, lang string")
    assert collocations.mine_collocations(docs).count() == 0
    assert collocations.mine_collocations(docs.limit(0)).count() == 0


def test_words_named_like_languages(spark):
    # "es" is a German word and "de" a Spanish one, while "de" and "es" also name the languages.
    rows = [(k, text, lang) for k in range(40) for text, lang in (("gibt es viel, wenn es geht", "de"), ("casa de campo, cerca de aqui", "es"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = collocations.mine_collocations(docs).collect()
    assert sorted(tuple(row) for row in found) == plain_phrases([(lang, text) for _, text, lang in rows], 30, 2000)
