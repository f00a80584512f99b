"""The mix against a plain count of targets, its course over time, and odd rows."""

import pytest

from shelfscope.llm import queries, source_mix

from .conftest import ODD_TEXTS, prose


def plain_targets(sizes, weights):
    """Share all words by weight; what is too much for a source goes to the others, until none has too much."""
    total, full = sum(sizes.values()), {}
    while True:
        free = {s: w for s, w in weights.items() if s not in full}
        left = total - sum(full.values())
        targets = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = [s for s, t in targets.items() if t > 3 * sizes[s]]
        if not over:
            return full | targets
        full |= {s: 3 * sizes[s] for s in over}


def corpus(spark, sources):
    rows = [(100 * k + i, source, prose(100 * k + i, length), "x") for k, (source, lengths) in enumerate(sources) for i, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, taken string")


def test_sources_meet_their_targets(spark):
    docs = corpus(spark, [("a", [30] * 20), ("b", [50, 7] * 40), ("c", [400] * 12), (None, [5, 90] * 30), ("é", [10] * 3), ("z", [])])
    rows = queries.source_mix.mix_documents(docs, queries.source_curriculum(docs)).collect()
    assert len(rows) == docs.count()
    sizes = {row.source: row.source_size for row in rows}
    assert sizes == {"a": 600, "b": 2280, "c": 4800, None: 2850, "é": 30}
    expected = plain_targets(sizes, {"a": 5, "b": 2, "c": 1, "é": 5, None: 2})
    for source, target in expected.items():
        own = [row for row in rows if row.source == source]
        assert [row.target for row in own] == pytest.approx([target] * len(own))
        assert abs(sum(row.taken for row in own) - target) <= max(row.size for row in own) / 2
        assert all(row.taken == row.size * len(row.positions) and len(row.positions) <= 3 for row in own)
    again = source_mix.mix_documents(docs.repartition(7), queries.source_curriculum(docs)).collect()
    assert rows == again


def test_the_mix_follows_its_schedule(spark):
    """One source fades from three quarters of the words to a quarter, the other one grows."""
    docs = corpus(spark, [("fades", [10] * 90), ("grows", [10] * 90)])
    weights = spark.createDataFrame([("fades", 3.0, 1.0), ("grows", 1.0, 3.0)], "source string, start_weight double, end_weight double")
    mixed = source_mix.mix_documents(docs, weights)
    ordered = source_mix.training_order(docs, mixed).collect()
    assert len(ordered) == 180 and [row.position for row in ordered] == sorted(row.position for row in ordered)
    for low, share in ((0.0, 0.7), (0.4, 0.5), (0.8, 0.3)):
        part = [row.source for row in ordered if low <= row.position < low + 0.2]
        assert part.count("fades") / len(part) == pytest.approx(share, abs=0.05)


def test_odd_rows(spark, documents):
    docs = documents(ODD_TEXTS)
    docs = docs.union(docs).select("doc_id", "source", "text")
    rows = source_mix.mix_documents(docs, queries.source_curriculum(docs)).collect()
    assert len(rows) == 2 * len(ODD_TEXTS)
    assert {row["size"] for row in rows if row.doc_id < 3} == {0}
    empty = docs.limit(0)
    assert source_mix.mix_documents(empty, queries.source_curriculum(empty)).count() == 0
    blank = docs.where("doc_id < 3")
    assert {row.taken for row in source_mix.mix_documents(blank, queries.source_curriculum(blank)).collect()} == {0}
    idle = spark.createDataFrame([("host", 0.0, 0.0)], "source string, start_weight double, end_weight double")
    assert {row.taken for row in source_mix.mix_documents(docs, idle).collect()} == {0}
