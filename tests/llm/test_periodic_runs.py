"""Periodic runs against trying every period, and odd rows."""

import random

from shelfscope.llm import periodic_runs, queries

from .conftest import ODD_TEXTS, prose


def runs_by_trying(words, min_words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(min_words, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_of_random_words():
    """Few different words, so that runs overlap, nest and touch both ends."""
    rng = random.Random(5)
    for _ in range(1500):
        words = [rng.randint(0, rng.choice([0, 1, 3])) for _ in range(rng.randint(0, 40))]
        if rng.random() < 0.5:
            words = words[:9] + words[:5] * rng.randint(0, 6) + words[3:12]
        for min_words in (2, 5, 12):
            assert periodic_runs.find_runs(words, min_words) == runs_by_trying(words, min_words)


def test_whole_documents(documents):
    rng = random.Random(6)
    texts = list(ODD_TEXTS)
    for k in range(40):
        words = prose(k, 60).split()
        for _ in range(rng.randint(0, 3)):
            at, period = rng.randint(0, 50), rng.randint(1, 20)
            words[at:at] = words[at : at + period] * rng.randint(1, 8)
        texts.append("\n ".join(words))
    texts.append(" ".join(prose(3, 4000).split() * 3))
    docs = documents(texts)
    found = periodic_runs.find_periodic_runs(docs)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_words", "runs", "collapsed"]
    some = 0
    for row in found.collect():
        words = (texts[row.doc_id] or "").split()
        runs = runs_by_trying(words, 12) if len(words) < 5000 else [(0, 12000, 4000)] if len(words) == 12000 else []
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert (row.n_words, [tuple(run) for run in row.runs]) == (len(words), runs)
        assert row.collapsed == " ".join(word for k, word in enumerate(words) if k not in dropped)
        some += len(runs) > 1
    assert some > 5
    report = {row.doc_id: row for row in queries.periodic_run_report(docs).collect()}
    assert (report[0].n_runs, report[0].start, report[0].exponent_milli) == (0, None, None)
    assert (report[len(texts) - 1].length, report[len(texts) - 1].exponent_milli) == (12000, 3000)
    assert periodic_runs.find_periodic_runs(docs.limit(0)).count() == 0
