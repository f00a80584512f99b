"""Physical-plan properties the jobs rely on at scale."""

import re

import pytest

from shelfscope.operators import cleaning, vectors
from shelfscope.plans import recommendations, reports, text_jobs
from shelfscope.sources.tables import fresh_output_path, read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [text_jobs.clean_titles, text_jobs.tokenize_text, text_jobs.hashed_term_buckets, reports.profile_item_table,
     recommendations.user_profiles_all, recommendations.idf_weights],
)
def test_no_python_in_plans(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("clean,table", [
    (cleaning.clean_reviews, "review_landed"), (cleaning.clean_items, "item_landed"), (cleaning.clean_titles, "item_raw"),
])
def test_cleaning_does_not_shuffle(spark, small_dir, clean, table):
    assert "Exchange" not in _plan(clean(read_table(spark, small_dir, table)))


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(read_table(spark, small_dir, "item_landed").transform(cleaning.clean_items))
    assert "PushedFilters: [IsNotNull(parent_asin)]" in plan
    assert "main_category" not in plan.split("ReadSchema:")[1].split("\n")[0]


def _profiles(spark):
    reviews = spark.createDataFrame([("u", "a", 5.0), ("u", "b", 2.0)], "user_id string, parent_asin string, rating double")
    weights = spark.createDataFrame([(1, "a", 3, 0.5, 1.0), (2, "b", 3, 0.5, 2.0)], "doc_id long, parent_asin string, bucket int, idf double, weight double")
    return vectors.user_profiles(reviews, weights), weights


def test_item_vectors_reach_users_packed(spark):
    profiles, _ = _profiles(spark)
    assert [tuple(row) for row in profiles.collect()] == [("u", 3, 9.0)]
    assert not re.search(r"hashpartitioning\(user_id#\d+, bucket#", _plan(profiles))


def test_item_vectors_are_shuffled_as_term_counts(spark):
    weights = spark.createDataFrame([(1, "a", 3, 2.0, 0.5, 1.0), (1, "a", 7, 1.0, 0.25, 0.25)], "doc_id long, parent_asin string, bucket int, tf double, idf double, weight double")
    _, docs = recommendations.unit_vector_tables(weights, None)
    assert sorted(map(tuple, docs.first().entries)) == [(3, 1.0), (7, 0.25)]
    assert "collect_list(tf#" in _plan(docs)


def test_user_vectors_need_no_second_shuffle(spark):
    profiles, weights = _profiles(spark)
    users, _ = recommendations.unit_vector_tables(weights, profiles)
    assert len(re.findall(r"hashpartitioning\(user_id#\d+, \d+\)", _plan(users))) == 1
    assert len(users.first().entries) == 1
