"""Hashed TF-IDF features for item texts.

Terms come from a plain tokenizer (lower-case, split at each ASCII
white-space character) minus a stop list; each term falls into one of
``num_features`` buckets by MurmurHash3.  Term frequencies are counted inside
each row by ``HashingTF`` (no shuffle), the document frequency table is a
partial-then-final aggregate with at most ``num_features`` rows, and applying
the IDF weights is a join against that small table, so no step
moves whole documents through one task or the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.hashing import DEFAULT_NUM_FEATURES, with_hashed_counts
from shelfscope.functions.text import tokenize


def number_documents(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Give every row its own document id; repeated rows stay separate documents.

    The id is ``monotonically_increasing_id``: unique, and stable when a lost
    partition is recomputed from the same input split."""
    return df.withColumn(id_col, F.monotonically_increasing_id())


def without_stop_words(df: DataFrame, tokens: str, stop_words: list[str], out: str) -> DataFrame:
    """Add ``out``: ``tokens`` without stop words, ignoring case; order, repeats and ``""`` stay.

    Spark ML's ``StopWordsRemover`` does the lookup in a JVM hash set."""
    remover = StopWordsRemover(
        inputCol=tokens, outputCol=out, stopWords=list(stop_words), caseSensitive=False, locale="en_US"
    )
    return remover.transform(df)


def with_terms(df: DataFrame, text_col: str, stop_words: list[str], out: str = "terms") -> DataFrame:
    """Add the token list of ``text_col`` without stop words (NULL text reads as ``""``)."""
    tokens = f"__tokens_{out}"
    with_tokens = df.withColumn(tokens, tokenize(F.col(text_col)))
    return without_stop_words(with_tokens, tokens, stop_words, out).drop(tokens)


def term_counts(
    docs: DataFrame,
    id_cols: list[str],
    terms_col: str = "terms",
    num_features: int = DEFAULT_NUM_FEATURES,
) -> DataFrame:
    """Long-form term frequencies: one row per document and bucket with ``tf > 0``."""
    counted = with_hashed_counts(docs.select(*id_cols, terms_col), terms_col, "tf_vec", num_features)
    zipped = F.arrays_zip(
        F.col("tf_vec.indices").alias("bucket"), F.col("tf_vec.values").alias("tf")
    )
    return counted.select(*id_cols, F.inline(zipped))


def idf_table(tf: DataFrame, docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Document frequency and IDF per bucket with ``df > 0``.

    ``idf = ln((N + 1) / (df + 1))`` with ``N`` the number of documents,
    including documents without any term.  ``N`` is a scalar subquery, so
    the table stays lazy and needs no join."""
    n_docs = docs.select(F.count(F.lit(1)).cast("double")).scalar()
    return (
        tf.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("df"))
        .withColumn("idf", F.log((n_docs + F.lit(1.0)) / (F.col("df") + F.lit(1.0))))
    )


def apply_idf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """``weight = tf * idf`` per document and bucket; keeps ``idf`` for later ordering.

    The IDF table is broadcast: it has at most ``num_features`` rows."""
    return tf.join(F.broadcast(idf.select("bucket", "idf")), "bucket").withColumn(
        "weight", F.col("tf") * F.col("idf")
    )


def tfidf(
    docs: DataFrame,
    id_cols: list[str],
    text_col: str,
    stop_words: list[str],
    num_features: int = DEFAULT_NUM_FEATURES,
    doc_id: str = "doc_id",
    materialize=None,
) -> tuple[DataFrame, DataFrame]:
    """TF-IDF of numbered documents: ``(long-form weights, idf table)``.

    ``docs`` must carry ``doc_id`` (see :func:`number_documents`); ``id_cols``
    lists the columns carried into every weight row, ``doc_id`` among them.
    Fitting the IDF and applying it both read the term counts; pass
    ``materialize`` (a function that writes a DataFrame and returns it read
    back) so they and the IDF table are computed once.  The weights then cost no
    more than reading the term counts, and need not be written."""
    with_t = with_terms(docs, text_col, stop_words)
    tf = term_counts(with_t, id_cols, "terms", num_features)
    if materialize is not None:
        tf = materialize(tf)
    idf = idf_table(tf, docs, doc_id)
    if materialize is not None:
        idf = materialize(idf)
    return apply_idf(tf, idf), idf
