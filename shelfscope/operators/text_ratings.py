"""Predicting a review's rating from its words.

Every word is a witness: the ratings of the training reviews that hold it have a
mean and a spread.  A word whose ratings spread less than all ratings do tells
something, and counts by how much narrower its spread is; a word like "the"
spreads like all ratings and counts for nearly nothing.  The prediction is the
weighted mean of the words' means and of the overall mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.interactions import SAMPLE_FRACTION, SAMPLE_SEED, sampled
from shelfscope.operators.joins import skew_aware_join

# A word's figures start as if it had been in this many reviews with ordinary ratings.
PRIOR_REVIEWS = 5.0
# Least spread of ratings, so that equal ratings don't divide by zero.
_LEAST_VARIANCE = 1e-6


def writings(reviews: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """One row for each different pair of title and text: ``writing`` (its key), ``held_out``, and its ratings summed up.

    The choice follows from title and text alone, so copies are never on both sides."""
    key = F.sha2(F.concat(F.length("title").cast("string"), F.lit(":"), "title", "text"), 256)
    rating = F.col("rating").cast("double")
    summed = reviews.groupBy("title", "text").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum(rating).alias("total"), F.sum(rating * rating).alias("squares"),
        F.min(rating).alias("least"), F.max(rating).alias("most"),
    )
    return summed.withColumn("writing", key).withColumn("held_out", sampled(F.col("writing"), fraction, seed))


def _words(rows: DataFrame, *keep: str) -> DataFrame:
    """One row for each different word of a writing: lower-case runs of letters and digits."""
    found = F.regexp_extract_all(F.lower(F.concat_ws(" ", "title", "text")), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1))
    return rows.select(*keep, F.explode(F.array_distinct(found)).alias("word"))


def predict_ratings(written: DataFrame, prior: float = PRIOR_REVIEWS) -> DataFrame:
    """``title, text, reviews, rating, prediction`` of each held-out writing of :func:`writings`.

    Texts without a known word get the mean training rating; without training
    reviews ``prediction`` is NULL.  It stays within the range of the training ratings."""
    training, held = written.where(~F.col("held_out")), written.where("held_out")
    overall = training.agg(F.sum("reviews").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"), F.min("least").alias("least"), F.max("most").alias("most")).first()
    result = held.select("writing", "title", "text", "reviews", (F.col("total") / F.col("reviews")).alias("rating"))
    if not overall.n:
        return result.drop("writing").withColumn("prediction", F.lit(None).cast("double"))
    mean = overall.total / overall.n
    variance = max(overall.squares / overall.n - mean * mean, _LEAST_VARIANCE)

    n = F.col("n") + prior
    word_mean = (F.col("total") + prior * mean) / n
    spread = (F.col("squares") + prior * (variance + mean * mean)) / n - word_mean * word_mean
    witnesses = (
        _words(training, "reviews", "total", "squares")
        .groupBy("word")
        .agg(F.sum("reviews").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"))
        .select("word", word_mean.alias("mean"), (1 / F.greatest(spread, F.lit(_LEAST_VARIANCE)) - 1 / variance).alias("weight"))
        .where("weight > 0")
    )
    heard = (
        skew_aware_join(_words(held, "writing"), witnesses, "word")
        .groupBy("writing")
        .agg(F.sum("weight").alias("weight"), F.sum(F.col("weight") * F.col("mean")).alias("weighted"))
    )
    told = (F.coalesce("weighted", F.lit(0.0)) + mean / variance) / (F.coalesce("weight", F.lit(0.0)) + 1 / variance)
    within = F.least(F.greatest(told, F.lit(overall.least)), F.lit(overall.most))
    return result.join(heard, "writing", "left").select("title", "text", "reviews", "rating", within.alias("prediction"))
