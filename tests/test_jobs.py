"""Jobs over the stored tables, compared with their plain-SQL statements and brute force."""

import math
import os

import duckdb
import numpy as np
import pytest

from shelfscope.plans import interaction_jobs, recommendations, reports, text_jobs
from shelfscope.sources.tables import SOURCE_TABLES

SQL_CHECKS = [
    (reports.count_rows_per_table, reports.ROWS_PER_TABLE_SQL),
    (reports.reviews_per_item, reports.REVIEWS_PER_ITEM_SQL),
    (reports.reviews_per_user, reports.REVIEWS_PER_USER_SQL),
    (reports.items_per_main_category, reports.ITEMS_PER_MAIN_CATEGORY_SQL),
    (reports.missing_rates_core, reports.MISSING_RATES_CORE_SQL),
    (reports.top_main_categories, reports.TOP_MAIN_CATEGORIES_SQL),
    (reports.most_reviewed_items, reports.MOST_REVIEWED_ITEMS_SQL),
    (reports.preview_rows, reports.PREVIEW_ROWS_SQL),
    (reports.duplicate_item_keys, reports.DUPLICATE_ITEM_KEYS_SQL),
    (reports.landing_partition_counts, reports.LANDING_PARTITION_COUNTS_SQL),
    (reports.epoch_unit_report, reports.EPOCH_UNIT_REPORT_SQL),
    (text_jobs.strip_html_tags, text_jobs.STRIP_HTML_TAGS_SQL),
    (text_jobs.parse_verified_flag, text_jobs.PARSE_VERIFIED_FLAG_SQL),
    (text_jobs.clean_reviews, text_jobs.CLEAN_REVIEWS_SQL),
    (text_jobs.clean_items, text_jobs.CLEAN_ITEMS_SQL),
    (text_jobs.review_time_from_epoch, text_jobs.REVIEW_TIME_FROM_EPOCH_SQL),
    (text_jobs.keep_alphanumeric, text_jobs.KEEP_ALPHANUMERIC_SQL),
    (text_jobs.collapse_whitespace, text_jobs.COLLAPSE_WHITESPACE_SQL),
    (reports.null_profile_report, reports.NULL_PROFILE_REPORT_SQL),
    (reports.profile_item_table, reports.PROFILE_ITEM_TABLE_SQL),
    (text_jobs.strip_list_syntax, text_jobs.STRIP_LIST_SYNTAX_SQL),
    (text_jobs.truncate_item_text, text_jobs.TRUNCATE_ITEM_TEXT_SQL),
    (text_jobs.drop_incomplete_reviews, text_jobs.DROP_INCOMPLETE_REVIEWS_SQL),
    (interaction_jobs.frequent_items, interaction_jobs.FREQUENT_ITEMS_SQL),
    (interaction_jobs.frequent_users, interaction_jobs.FREQUENT_USERS_SQL),
    (interaction_jobs.distinct_reviewers, interaction_jobs.DISTINCT_REVIEWERS_SQL),
    (interaction_jobs.sample_users, interaction_jobs.SAMPLE_USERS_SQL),
    (interaction_jobs.reviews_of_sampled_users, interaction_jobs.REVIEWS_OF_SAMPLED_USERS_SQL),
    (text_jobs.parse_lenient_float, text_jobs.PARSE_LENIENT_FLOAT_SQL),
    (text_jobs.parse_lenient_int, text_jobs.PARSE_LENIENT_INT_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted(repr(_norm(tuple(r))) for r in rows)


@pytest.fixture(scope="module")
def duck(medium_dir):
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(medium_dir, t)}.parquet'")
    return con


@pytest.mark.parametrize("job,sql", SQL_CHECKS, ids=[j.__name__ for j, _ in SQL_CHECKS])
def test_job_matches_sql(spark, medium_dir, duck, job, sql):
    assert _rows(job(spark, medium_dir).collect()) == _rows(duck.sql(sql).fetchall())


def test_exact_recommendations_match_brute_force(spark, small_dir):
    from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer

    items = recommendations.clean_item_table(spark, small_dir).select("parent_asin", "combined_text")
    words = recommendations.load_stop_words(spark, small_dir)
    tokens = Tokenizer(inputCol="combined_text", outputCol="t").transform(items)
    kept = StopWordsRemover(inputCol="t", outputCol="f", stopWords=words, caseSensitive=False).transform(tokens)
    tf = HashingTF(inputCol="f", outputCol="tf", numFeatures=10000).transform(kept)
    docs = IDF(inputCol="tf", outputCol="v").fit(tf).transform(tf).select("parent_asin", "v").collect()
    matrix = np.array([r.v.toArray() for r in docs])
    keys = [r.parent_asin for r in docs]
    reviews = recommendations.clean_review_table(spark, small_dir).select("user_id", "parent_asin", "rating").collect()
    users = sorted({r.user_id for r in reviews})
    index = {u: i for i, u in enumerate(users)}
    profiles = np.zeros((len(users), 10000))
    for r in reviews:
        for i, k in enumerate(keys):
            if k == r.parent_asin:
                profiles[index[r.user_id]] += float(r.rating) * matrix[i]
    un, dn = np.linalg.norm(profiles, axis=1), np.linalg.norm(matrix, axis=1)
    expected = {}
    for ui, u in enumerate(users):
        best = {}
        for di, k in enumerate(keys):
            if un[ui] == 0 or dn[di] == 0:
                continue
            dist = math.sqrt(max(0.0, 2 - 2 * profiles[ui] @ matrix[di] / (un[ui] * dn[di])))
            if dist < 1.0:
                best[k] = min(best.get(k, 9.0), dist)
        if best:
            expected[u] = sorted(best.items(), key=lambda kv: (round(kv[1], 9), kv[0]))[:10]
    got = {
        r.user_id: [(e.item, e.distance) for e in r.top_10_recommendations]
        for r in recommendations.recommend_exact_top10(spark, small_dir).collect()
    }
    assert set(got) == set(expected)
    for u, lst in expected.items():
        assert [k for k, _ in got[u]] == [k for k, _ in lst]
        assert [d for _, d in got[u]] == pytest.approx([d for _, d in lst], abs=1e-6)


def test_hashed_recommendations_are_exact_pairs(spark, small_dir):
    exact = {(r.user_id, r.item): r.distance for r in recommendations.similarity_pairs_exact(spark, small_dir).collect()}
    hashed = recommendations.similarity_pairs_lsh(spark, small_dir).collect()
    assert len({(r.user_id, r.item) for r in hashed}) == len(hashed)
    for r in hashed:
        assert exact[(r.user_id, r.item)] == pytest.approx(r.distance, abs=1e-9)
    assert len(hashed) >= 0.6 * len(exact)


def test_chain_rerun_replaces_and_matches_exact_lists(spark, small_dir):
    from shelfscope.sources.tables import fresh_output_path

    root = fresh_output_path(spark, "recommendation_run_test")
    first = {r.user_id: r.top_10_recommendations for r in recommendations.run_recommendation_chain(spark, small_dir, root).collect()}
    second = {r.user_id: r.top_10_recommendations for r in recommendations.run_recommendation_chain(spark, small_dir, root).collect()}
    assert first == second
    exact = {r.user_id: r.top_10_recommendations for r in recommendations.recommend_exact_top10(spark, small_dir).collect()}
    assert first and set(first) <= set(exact)
    for user, recs in first.items():
        assert [e.item for e in recs] == [e.item for e in exact[user]]


def test_written_ml_vectors_match_long_form(spark, small_dir):
    from shelfscope.sources.tables import fresh_output_path

    path = fresh_output_path(spark, "vectors_test")
    recommendations.write_item_vectors(spark, small_dir, path)
    rows = spark.read.parquet(path).collect()
    assert rows
    for r in rows:
        v = r.features
        assert v.size == 10000
        assert list(v.indices) == [e["index"] for e in r.entries]
        assert list(v.values) == pytest.approx([e["value"] for e in r.entries])


_DECIMAL = __import__("re").compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _number(text):
    if text is None:
        return None
    s = text.strip()
    if _DECIMAL.fullmatch(s):
        return float(s)
    return float("nan") if s.lower() == "nan" else None


def _float32(x):
    import struct

    if x is None:
        return None
    return "nan" if math.isnan(x) else struct.unpack("f", struct.pack("f", x))[0]


def test_clean_reviews_match_plain_python(spark, small_dir):
    from collections import Counter

    from pyspark.sql import functions as F

    expected = Counter()
    for r in spark.read.parquet(os.path.join(small_dir, "review_landed.parquet")).collect():
        rating = _number(r.rating)
        if r.user_id is None or r.parent_asin is None or rating is None or math.isnan(rating):
            continue
        votes = _number(r.helpful_vote)
        votes = int(votes) if votes is not None and not math.isnan(votes) and abs(votes) < 2**31 else None
        ms = _number(r.timestamp)
        seconds = math.floor(ms / 1000) if ms is not None and not math.isnan(ms) else None
        expected[(r.user_id, r.parent_asin, r.asin, _float32(rating), r.title or "", r.text or "", votes,
                  r.verified_purchase in ("TRUE", "true", "True"), seconds, r.images, r.category)] += 1
    got = Counter(
        tuple(r)
        for r in recommendations.clean_review_table(spark, small_dir)
        .withColumn("timestamp", F.unix_timestamp("timestamp"))
        .collect()
    )
    assert got == expected


def test_clean_items_match_plain_python(spark, small_dir):
    from collections import Counter

    def strip(t):
        return (t or "").translate(str.maketrans("", "", "[]'\""))

    def rounded(x):
        if x is None or math.isnan(x):
            return None
        v = math.floor(abs(x) + 0.5) * (1 if x >= 0 else -1)
        return int(v) if -(2**31) <= v < 2**31 else None

    expected = Counter()
    for r in spark.read.parquet(os.path.join(small_dir, "item_landed.parquet")).collect():
        if r.parent_asin is None:
            continue
        t, c, f, d = strip(r.title), strip(r.categories), strip(r.features)[:500], strip(r.description)[:1000]
        expected[(r.parent_asin, _float32(_number(r.average_rating)), rounded(_number(r.rating_number)),
                  _float32(_number(r.price)), r.store, t, c, f, d, " ".join([t, c, f, d]))] += 1
    got = Counter(
        tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r)
        for r in recommendations.clean_item_table(spark, small_dir).collect()
    )
    assert got == expected
