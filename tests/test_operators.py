import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscope.operators import cleaning, features, interactions, joins, profiling, vectors
from shelfscope.plans import recommendations


def test_tfidf_small_example(spark):
    docs = features.number_documents(
        spark.createDataFrame([("A", "red drill drill"), ("B", "red saw"), ("C", "red")], "parent_asin string, text string")
    )
    weights, idf = features.tfidf(docs, ["doc_id", "parent_asin"], "text", [])
    got = {(r.parent_asin, r.bucket): r.weight for r in weights.collect()}
    assert got[("A", 52)] == 0.0 and got[("C", 52)] == 0.0
    assert got[("A", 3536)] == pytest.approx(2 * math.log(2))
    assert got[("B", 3975)] == pytest.approx(math.log(2))
    assert {r.bucket: r.df for r in idf.collect()} == {52: 3, 3536: 1, 3975: 1}


def test_profile_is_rating_weighted_sum(spark):
    reviews = spark.createDataFrame([("u", "i1", 2.0), ("u", "i2", 3.0)], "user_id string, parent_asin string, rating double")
    weights = spark.createDataFrame(
        [("i1", 0, 1.0), ("i1", 1, 2.0), ("i2", 1, 1.0), ("i2", 0, 0.0)], "parent_asin string, bucket int, weight double"
    )
    got = {r.bucket: r.value for r in vectors.user_profiles(reviews, weights).collect()}
    assert got == {0: 2.0, 1: 7.0}


def test_repeated_reviews_and_item_rows_each_count(spark):
    reviews = spark.createDataFrame([("u", "i", 1.0), ("u", "i", 1.0)], "user_id string, parent_asin string, rating double")
    weights = spark.createDataFrame([("i", 0, 1.0), ("i", 0, 1.0)], "parent_asin string, bucket int, weight double")
    assert vectors.user_profiles(reviews, weights).first().value == 4.0
    assert vectors.scale_by_rating(reviews, weights).count() == 4


def test_profiles_of_term_counts_equal_those_of_weights(spark):
    reviews = spark.createDataFrame([("u", "i", 2.0), ("u", "j", 3.0), ("v", "j", 1.5)], "user_id string, parent_asin string, rating double")
    rows = [("i", 0, 2.0, 0.7), ("i", 1, 1.0, 0.0), ("j", 0, 1.0, 0.7), ("j", 2, 4.0, 1.3), ("j", 2, 1.0, 1.3)]
    weights = spark.createDataFrame(rows, "parent_asin string, bucket int, tf double, idf double").withColumn("weight", F.col("tf") * F.col("idf"))
    plain = {(r.user_id, r.bucket): r.value for r in vectors.user_profiles(reviews, weights.drop("tf", "idf")).collect()}
    counted = {(r.user_id, r.bucket): r.value for r in vectors.user_profiles(reviews, weights).collect()}
    assert len(plain) == 5 and counted == pytest.approx(plain)


def _vectors(spark, rows, id_cols):
    long_df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in id_cols) + ", bucket int, weight double, idf double")
    return vectors.assemble(long_df, id_cols, "bucket", "weight", "idf")


def _brute(users, docs, max_distance):
    out = {}
    for u, uv in users.items():
        for (d, item), dv in docs.items():
            nu, nd = np.linalg.norm(uv), np.linalg.norm(dv)
            if nu == 0 or nd == 0:
                continue
            dist = math.sqrt(max(0.0, 2 - 2 * float(uv @ dv) / (nu * nd)))
            if dist < max_distance:
                out[(u, item)] = min(out.get((u, item), 9.0), dist)
    return out


def test_lsh_buckets_are_deterministic_and_unit_range(spark):
    rows = [(f"u{i}", b, float((i * 7 + b) % 5 + 1), 1.0) for i in range(20) for b in range(i % 4, 9)]
    unit = vectors.unit_vectors(_vectors(spark, rows, ["user_id"]))
    a = {r.user_id: r.lsh_bucket for r in vectors.with_lsh_bucket(unit, ["user_id"]).collect()}
    b = {r.user_id: r.lsh_bucket for r in vectors.with_lsh_bucket(unit.repartition(3), ["user_id"]).collect()}
    assert a == b and set(a.values()) <= {-1, 0, 1}


def test_support_filter_is_one_pass(spark):
    # item i has five reviews, one by user x who has no others
    rows = [(f"u{n}", "i", 5.0, 1) for n in range(4)] + [("x", "i", 5.0, 1)]
    rows += [(f"u{n}", f"j{k}", 4.0, 2) for n in range(4) for k in range(4)]
    rows += [(f"u{n}", f"j{k}", 4.0, 2) for n in range(4, 5) for k in range(4)]
    rows += [(None, "i", 1.0, 3), ("u0", "i", float("nan"), 4)]
    df = spark.createDataFrame(rows, "user_id string, parent_asin string, rating double, timestamp bigint")
    out = interactions.support_filter(df)
    assert out.columns == ["user_id", "item_id", "rating", "timestamp"]
    assert out.filter(F.col("item_id") == "i").count() == 4
    assert out.filter(F.col("user_id") == "x").count() == 0


def test_sample_depends_on_key_only(spark):
    df = spark.createDataFrame([(f"user{n}",) for n in range(2000)], "user_id string")
    a = {r.user_id for r in interactions.sample_keys(df, "user_id").collect()}
    b = {r.user_id for r in interactions.sample_keys(df.repartition(7), "user_id").collect()}
    assert a == b
    assert abs(len(a) - 400) < 3 * math.sqrt(2000 * 0.16)


def test_clean_reviews_types_and_drops(spark):
    rows = [
        ("u1", "p1", "A", " 5.0", "t", None, "3.0", "True", "1588687728923.0", "[]", "Garden_Tools"),
        ("u2", "p1", "A", "nan", "t", "x", "1", "true", "1", "[]", "Garden_Tools"),
        ("u3", None, "A", "4", "t", "x", "1", "yes", "1", "[]", "Garden_Tools"),
        ("None", "p2", "A", "1e0", None, "x", "4.6", None, "None", "[]", "Garden_Tools"),
        ("u5", "p3", "A", "five", "t", "x", "1", "True", "1", "[]", "Garden_Tools"),
    ]
    schema = ", ".join(f"{c} string" for c in ["user_id", "parent_asin", "asin", "rating", "title", "text", "helpful_vote", "verified_purchase", "timestamp", "images", "category"])
    out = cleaning.clean_reviews(spark.createDataFrame(rows, schema)).orderBy("user_id").collect()
    assert [r.user_id for r in out] == ["None", "u1"]
    none_row, u1 = out
    assert none_row.rating == 1.0 and none_row.helpful_vote == 4 and none_row.verified_purchase is False
    assert none_row.timestamp is None and none_row.title == ""
    assert u1.helpful_vote == 3 and u1.text == "" and u1.verified_purchase is True


def test_clean_items_columns(spark):
    rows = [("Q0A", "4.5", "12.6", "$12.50", "S", "<b>T</b>", "['a', \"b's\"]", "[" + "x" * 600 + "]", None, "c")]
    schema = "parent_asin string, average_rating string, rating_number string, price string, store string, title string, categories string, features string, description string, category string"
    r = cleaning.clean_items(spark.createDataFrame(rows, schema)).first()
    assert list(r.asDict()) == list(cleaning.CLEAN_ITEM_COLUMNS)
    assert r.rating_number == 13 and r.price is None and r.clean_categories == "a, bs"
    assert len(r.clean_features) == 500 and r.clean_description == ""
    assert r.combined_text == "<b>T</b> a, bs " + "x" * 500 + " "


def test_missing_rates_and_errors(spark):
    df = spark.createDataFrame([(None, "", None), ("b", "t", ["x"])], "brand string, title string, description array<string>")
    r = profiling.missing_rates(df).first()
    assert (r.brand_missing_pct, r.title_missing_pct, r.description_missing_pct) == (50.0, 0.0, 50.0)
    empty = profiling.missing_rates(df.limit(0)).first()
    assert empty.brand_missing_pct is None
    with pytest.raises(ValueError, match="brand"):
        profiling.missing_rates(df.drop("brand"))


def test_null_profile_any_type(spark):
    df = spark.createDataFrame([(None, [], None), ("None", None, {"a": 1})], "a string, b array<int>, c map<string,int>")
    got = [(r.position, r.column_name, r.null_pct) for r in profiling.null_profile(df).collect()]
    assert got == [(1, "a", 50.0), (2, "b", 50.0), (3, "c", 50.0)]


def test_top_values_null_first_on_ties(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "b", None, "a", "c", "c"]], "v string")
    got = [(r.rank, r.v, r["count"]) for r in profiling.top_values(df, "v", 3).collect()]
    assert got == [(1, "b", 2), (2, "c", 2), (3, None, 1)]


def test_duplicate_keys_count_distinct_rows(spark):
    df = spark.createDataFrame(
        [("k", 1.0, ["x"]), ("k", 1.0, ["x"]), ("k", 2.0, None), ("m", 1.0, None), (None, 1.0, None), (None, 1.0, None)],
        "parent_asin string, price double, tags array<string>",
    )
    got = [(r.parent_asin, r.records, r.distinct_records) for r in profiling.duplicate_keys(df, "parent_asin").collect()]
    assert got == [("k", 3, 2)]


def test_project_and_fill(spark):
    df = spark.createDataFrame([("u", ("b",), None)], "user_id string, details struct<brand:string>, title string")
    out = cleaning.project_columns(df, {"who": "user_id", "brand": "details.brand", "title": "title"})
    assert out.columns == ["who", "brand", "title"]
    assert cleaning.fill_defaults(out, {"title": ""}).first().title == ""


def test_one_pass_unit_hashed_equals_stepwise(spark):
    rows = [(f"u{i}", b, float((i * 7 + b) % 5), 1.0 + b / 10) for i in range(30) for b in range(i % 4, 9)]
    long_df = spark.createDataFrame(rows, "user_id string, bucket int, weight double, idf double")
    stepwise = vectors.with_lsh_bucket(
        vectors.unit_vectors(vectors.assemble(long_df, ["user_id"], "bucket", "weight", "idf")), ["user_id"]
    )
    one_pass = vectors.assemble_unit_hashed(long_df, ["user_id"], "bucket", "weight", "idf")
    a = {r.user_id: (r.lsh_bucket, [(e["index"], round(e["value"], 12)) for e in r.entries]) for r in stepwise.collect()}
    b = {r.user_id: (r.lsh_bucket, [(e["index"], round(e["value"], 12)) for e in r.entries]) for r in one_pass.collect()}
    assert a == b


def test_skew_aware_join_equals_plain_join(spark):
    from shelfscope.operators.joins import hot_keys, skew_aware_join

    # one key holds a third of the rows; NULL keys never match
    big = spark.createDataFrame(
        [("hot", i) for i in range(300)] + [(f"k{i % 50}", i) for i in range(600)] + [(None, 1)], "k string, v int"
    )
    small = spark.createDataFrame([("hot", 1), ("hot", 2)] + [(f"k{i}", 3) for i in range(0, 50, 2)] + [(None, 9)], "k string, w int")
    assert {r.k for r in hot_keys(big, "k", 0.05).collect()} == {"hot"}
    for how in ("inner", "left_semi"):
        got = sorted(map(tuple, skew_aware_join(big, small, "k", how, 0.05).collect()))
        want = sorted(map(tuple, big.join(small, "k", how).collect()))
        assert got == want


def test_joins_with_a_hot_key_equal_plain_joins_in_one_read(spark):
    # half of all rows hold one key; some keys are NULL or have no partner
    rows = [("hot" if i % 2 else f"k{i % 50}" if i % 7 else None, i) for i in range(2000)]
    big = spark.createDataFrame(rows, "k string, v int")
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("k4", 3), ("zz", 4), (None, 5)], "k string, w int")
    for how in ("inner", "left_semi"):
        got = joins.skew_aware_join(big, small, "k", how)
        want = big.join(small, "k", how)
        assert got.columns == want.columns
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    kept = interactions.keep_frequent(big, "k", 30)
    counts = {k: sum(1 for r in rows if r[0] == k) for k, _ in rows if k is not None}
    assert sorted(map(tuple, kept.collect())) == sorted(r for r in rows if r[0] is not None and counts[r[0]] >= 30)


def test_search_with_several_tables_finds_most_pairs(spark, medium_dir):
    exact = {(r.user_id, r.item): r.distance for r in recommendations.similarity_pairs_exact(spark, medium_dir).collect()}
    found = {(r.user_id, r.item): r.distance for r in recommendations.similarity_pairs_many_tables(spark, medium_dir).collect()}
    assert set(found) <= set(exact) and len(found) >= 0.6 * len(exact)
    assert all(abs(exact[p] - d) < 1e-6 for p, d in found.items())
