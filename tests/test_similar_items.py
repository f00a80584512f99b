"""Similar items against comparing all pairs."""

import random

import numpy as np

from shelfscope.plans import recommendations
from shelfscope.sources.tables import fresh_output_path, table_path, write_parquet


def item_folder(spark):
    """Items made up in families of similar texts, some with several records and some without any word."""
    rng, rows = random.Random(9), [("blank", ""), ("blank", None), ("None", "lamp shade brass"), ("none", "lamp shade brass"), (None, "lamp")]
    for family in range(8):
        base = [f"w{rng.randint(0, 300)}" for _ in range(12)]
        for k in range(rng.randint(1, 14)):
            words = [word if rng.random() < 0.75 else f"w{rng.randint(0, 300)}" for word in base]
            rows += [(f"item{family}-{k}", " ".join(words))] * rng.randint(1, 2) + [(f"item{family}-{k}", " ".join(base))] * (k == 3)
    names = ["average_rating", "rating_number", "price", "store", "categories", "features", "description"]
    items = spark.createDataFrame(rows, "parent_asin string, title string").selectExpr("*", *[f"CAST(NULL AS STRING) AS {name}" for name in names])
    folder = fresh_output_path(spark, "made-up-items")
    write_parquet(items, table_path(folder, "item_landed"))
    write_parquet(spark.createDataFrame([("the",)], "word string"), table_path(folder, "stop_words"))
    return folder


def test_similar_items_equal_all_pairs(spark, small_dir):
    for folder in (small_dir, item_folder(spark)):
        vectors = {}
        for row in recommendations.item_weights(spark, folder)[0].select("doc_id", "parent_asin", "bucket", "weight").collect():
            vectors.setdefault((row.doc_id, row.parent_asin), {})[row.bucket] = row.weight
        dense = np.zeros((len(vectors), 10_000))
        for k, entries in enumerate(vectors.values()):
            dense[k, list(entries)] = list(entries.values())
        lengths = np.linalg.norm(dense, axis=1)
        names = np.array([name for _, name in vectors])[lengths > 0]
        dense = dense[lengths > 0] / lengths[lengths > 0, None]
        distance = np.sqrt(np.maximum(2 - 2 * dense @ dense.T, 0))
        nearest = {}
        for i, j in zip(*np.nonzero(distance < 1 - 1e-9), strict=True):
            if names[i] != names[j]:
                key = (str(names[i]), str(names[j]))
                nearest[key] = min(nearest.get(key, 2), round(float(distance[i, j]), 6))
        lists = {}
        for (item, other), d in nearest.items():
            lists.setdefault(item, []).append((d, other))
        expected = {(item, rank, other): d for item, found in lists.items() for rank, (d, other) in enumerate(sorted(found)[:10], 1)}
        found = {(row.parent_asin, row.rank, row.similar_item): row.distance for row in recommendations.similar_items(spark, folder).collect()}
        assert found.keys() == expected.keys()
        assert all(abs(found[key] - expected[key]) < 2e-6 for key in found)
    assert len(found) > 100 and any(rank == 10 for _, rank, _ in found) and ("None", 1, "none") in found


def test_only_term_counts_and_idf_are_stored_besides_the_lists(spark, small_dir, monkeypatch):
    stored, write = [], recommendations._materialized
    monkeypatch.setattr(recommendations, "_materialized", lambda df, name: stored.append(name) or write(df, name))
    recommendations.similar_items(spark, small_dir)
    assert stored == ["item_terms", "item_terms"]
