"""The true core, items reviewed together and predicted ratings against plain Python or SQL."""

import math
import os
import random
from collections import Counter

import duckdb
import pytest

from shelfscope.operators import cooccurrence, core

SCHEMA = "user_id string, item_id string, rating double, timestamp long"


def core_by_loops(rows, limit):
    while True:
        users, items = Counter(row[0] for row in rows), Counter(row[1] for row in rows)
        kept = [row for row in rows if users[row[0]] >= limit and items[row[1]] >= limit]
        if len(kept) == len(rows):
            return sorted(rows)
        rows = kept


def chain(n):
    """Each user keeps the next item alive: removing the first one removes all, one after another."""
    rows = []
    for k in range(n):
        rows += [(f"u{k}", f"i{k}", 1.0, 0), (f"u{k}", f"i{k + 1}", 1.0, 0)]
    return rows


def random_rows(seed, n):
    rng = random.Random(seed)
    return [(f"u{int(rng.paretovariate(1.0))}", f"i{int(rng.paretovariate(0.9))}", float(rng.randint(1, 5)), rng.randint(0, 9)) for _ in range(n)]


@pytest.mark.parametrize(("rows", "limit"), [
    (chain(12), 2),
    ([*chain(8), ("u0", "i8", 1.0, 0)], 2),
    (random_rows(1, 900), 5),
    (random_rows(2, 300) * 2, 4),
    ([("u", "i", 3.0, 1)] * 5, 5),
    ([("u", "i", 3.0, 1)] * 4, 5),
])
def test_core_equals_repeated_filtering(spark, rows, limit):
    found = core.k_core(spark.createDataFrame(rows, SCHEMA), limit, limit)
    assert sorted(tuple(row) for row in found.collect()) == core_by_loops(rows, limit)


def test_core_of_odd_rows(spark):
    df = spark.createDataFrame([(None, "i", 1.0, 1)] * 6 + [("u", None, 1.0, 1)] * 6, SCHEMA)
    assert core.k_core(df).count() == 0
    assert core.k_core(df.limit(0)).count() == 0


@pytest.mark.parametrize("block_items", [2, 7, 200])
def test_shared_users_with_very_active_users(spark, block_items):
    rng = random.Random(3)
    pairs = [(f"u{u}", f"i{rng.randint(0, 40)}") for u in range(60) for _ in range(30 if u < 3 else 4)] + [("u0", None), (None, "i1")]
    owned = {}
    for user, item in pairs:
        if user and item:
            owned.setdefault(user, set()).add(item)
    expected = Counter((a, b) for items in owned.values() for a in items for b in items if a < b)
    found = cooccurrence.shared_user_counts(spark.createDataFrame(pairs, "user string, item string"), block_items)
    assert {(row.low, row.high): row.shared_users for row in found.collect()} == expected


@pytest.mark.parametrize("heavy_items", [3, 12, 500])
def test_best_partners_without_pairs_of_heavy_users(spark, heavy_items):
    rng = random.Random(5)
    pairs = [(f"u{u}", f"i{rng.randint(0, 60):02}") for u in range(50) for _ in range(40 if u < 4 else 3)] + [("u0", None), (None, "i01"), ("u0", "i01"), ("u0", "i01")]
    pairs += [("u0", f"only{i}") for i in range(15)]
    owners = {}
    for user, item in pairs:
        if user and item:
            owners.setdefault(item, set()).add(user)
    expected = set()
    for item, users in owners.items():
        shared = sorted((-len(users & others), other) for other, others in owners.items() if other != item and users & others)
        expected |= {(item, rank, other, -n) for rank, (n, other) in enumerate(shared[:4], 1)}
    found = cooccurrence.best_partners(spark.createDataFrame(pairs, "user string, item string"), 4, heavy_items)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
