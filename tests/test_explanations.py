"""Reasons for recommendations against plain Python, and ratings predicted from words."""

import math
from collections import defaultdict

import pytest

from shelfscope.operators import text_ratings
from shelfscope.plans import recommendations


def test_reasons_equal_a_plain_count(spark, small_dir):
    weights, vectors = defaultdict(lambda: defaultdict(float)), defaultdict(lambda: defaultdict(dict))
    for row in recommendations.item_weights(spark, small_dir)[0].collect():
        weights[row.parent_asin][row.bucket] += row.weight
        vectors[row.parent_asin][row.doc_id][row.bucket] = row.weight
    rated = defaultdict(lambda: defaultdict(float))
    for row in recommendations.clean_review_table(spark, small_dir).collect():
        rated[row.user_id][row.parent_asin] += row.rating
    rows = recommendations.explain_recommendations(spark, small_dir).collect()
    lists = recommendations.recommend_exact_top10(spark, small_dir).collect()
    assert sorted((row.user_id, row.item) for row in rows) == sorted((row.user_id, e.item) for row in lists for e in row.top_10_recommendations)
    for row in rows:
        def shares(vector):
            parts = {item: total * sum(vector.get(b, 0) * w for b, w in weights[item].items()) for item, total in rated[row.user_id].items()}
            return {item: part / sum(parts.values()) for item, part in parts.items()}

        def nearness(vector):
            dot = sum(total * sum(vector.get(b, 0) * w for b, w in weights[item].items()) for item, total in rated[row.user_id].items())
            return dot / math.sqrt(sum(w * w for w in vector.values()))

        expected = shares(max((v for v in vectors[row.item].values() if any(v.values())), key=nearness))
        assert row.own_share == pytest.approx(expected.pop(row.item, 0))
        best = min(((-round(share, 6), item) for item, share in expected.items() if round(share, 6) > 0), default=(None, None))[1]
        assert row.because_of == best
        assert row.share == (pytest.approx(expected[best]) if best else None)


def predictions(spark, rows):
    reviews = spark.createDataFrame(rows, "title string, text string, rating float")
    return text_ratings.predict_ratings(text_ratings.writings(reviews)).collect()


def error(rows, guess):
    return math.sqrt(sum((row.rating - guess(row)) ** 2 for row in rows) / len(rows))


@pytest.mark.parametrize(("telling", "limit"), [(True, 0.5), (False, 1.1)])
def test_ratings_from_words(spark, telling, limit):
    """The reviews are made up for the test: fifty words each, of which one may tell the rating."""
    signs = ["awful", "poor", "fair", "good", "superb"]
    rows = []
    for k in range(1500):
        stars = k * 7919 % 5 + 1
        words = [f"w{(k * 31 + j * j * 17) % 400}" for j in range(50)]
        rows.append((f"review {k}", " ".join([*words, signs[stars - 1] if telling else "thing"]), float(stars)))
    held = predictions(spark, rows + rows[:50])
    assert abs(len(held) - 300) <= 3 * math.sqrt(1500 * 0.2 * 0.8)
    assert all(1 <= row.prediction <= 5 for row in held)
    assert error(held, lambda row: row.prediction) <= limit * error(held, lambda row: 3)


def test_ratings_of_odd_texts(spark):
    assert predictions(spark, []) == []
    rows = predictions(spark, [("", "", 2.0), ("", "", 4.0)] + [(f"{k}", "!?", 5.0) for k in range(40)])
    assert rows and all(row.prediction == pytest.approx(5, abs=0.5) for row in rows)
    alone = spark.createDataFrame([("only", "", 3.0)], "title string, text string, rating float")
    assert text_ratings.predict_ratings(text_ratings.writings(alone, fraction=1.0)).first().prediction is None
