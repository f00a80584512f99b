import math
from datetime import datetime, timezone

from pyspark.sql import functions as F

from shelfscope.functions import parsing, text
from shelfscope.functions.hashing import with_term_bucket


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r.out for r in df.select(expr(F.col("v")).alias("out")).collect()]


def test_lenient_float(spark):
    got = _one(spark, ["4.5", "None", "$9.99", "nan", " 3.0", "1e0", "five", "", "12.50 - 18.75", "—", "Infinity", None],
               parsing.lenient_float)
    assert got[0] == 4.5 and got[1] is None and got[2] is None and math.isnan(got[3])
    assert got[4] == 3.0 and got[5] == 1.0
    assert got[6:] == [None] * 6


def test_truncated_and_rounded_int(spark):
    values = ["4.0", "4.6", "-2.5", "2.5", "12.6", "nan", "3e9", "x", None]
    assert _one(spark, values, parsing.truncated_int) == [4, 4, -2, 2, 12, None, None, None, None]
    assert _one(spark, values, parsing.rounded_int) == [4, 5, -3, 3, 13, None, None, None, None]


def test_flag_only_three_spellings(spark):
    got = _one(spark, ["True", "true", "TRUE", "tRUE", "1", "yes", " True", None], parsing.parse_flag)
    assert got == [True, True, True, False, False, False, False, False]


def test_epoch_ms_drops_milliseconds(spark):
    got = _one(spark, ["1588687728923", "1588687728923.0", "nan", "None"], parsing.epoch_ms_seconds)
    assert got == [1588687728, 1588687728, None, None]
    ts = _one(spark, ["1588687728923"], parsing.epoch_ms_to_timestamp)[0]
    assert ts.replace(tzinfo=timezone.utc) == datetime(2020, 5, 5, 14, 8, 48, tzinfo=timezone.utc)


def test_strip_list_syntax_keeps_commas(spark):
    got = _one(spark, ["['Tools', \"Men's\"]", None, "[]", "[a, b]"], text.strip_list_syntax)
    assert got == ["Tools, Mens", "", "", "a, b"]


def test_combine_text_keeps_empty_fields(spark):
    df = spark.createDataFrame([("a", "", "b")], "x string, y string, z string")
    assert df.select(text.combine_text(F.col("x"), F.col("y"), F.col("z"))).first()[0] == "a  b"


def test_clean_title_order_of_steps(spark):
    got = _one(spark, ["<b>Café</b> 20V&amp;Drill", "***", "a < b and c > d", "İx"], text.clean_title)
    assert got == ["caf 20v amp drill", "", "a d", "i x"]


def test_strip_html_and_keep_alphanumeric(spark):
    assert _one(spark, ["a < b and c > d", "<>", "x <y"], text.strip_html) == ["a   d", "<>", "x <y"]
    kept = _one(spark, ["Ab c-d é😀"], text.keep_alphanumeric)[0]
    assert kept == " b c d   "


def test_collapse_whitespace_unicode(spark):
    assert _one(spark, ["  a  b\t\r\nc  "], text.collapse_whitespace) == ["a b c"]


def test_tokenize_like_a_whitespace_tokenizer(spark):
    got = _one(spark, [" A  b,\nc  ", "", "   ", None, "x y"], text.tokenize)
    assert got == [["", "a", "", "b,", "c"], [""], [], [""], ["x y"]]


def test_remove_words_keeps_order_and_empty(spark):
    df = spark.createDataFrame([(["the", "dont", "", "saw", "The", "don't"],)], "t array<string>")
    out = df.select(text.remove_words(F.col("t"), ["the", "don't"])).first()[0]
    assert out == ["dont", "", "saw"]


def test_split_tokens(spark):
    assert _one(spark, ["", "a  b"], text.split_tokens) == [[""], ["a", "", "b"]]


def test_term_buckets_match_hashing_tf(spark):
    df = spark.createDataFrame([(t,) for t in ["", "bolt", "drill", "saw", "red"]], "term string")
    got = [r.bucket for r in with_term_bucket(df, "term", "bucket").collect()]
    assert got == [3372, 7090, 3536, 3975, 52]
