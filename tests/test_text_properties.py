"""Spark text functions against plain Python statements of the same rules, on random text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfscope.functions import parsing, text

# Letters, digits, ASCII and Unicode white space, markup, quotes, accents,
# a dotted capital I and an emoji.  (U+001C..U+001F are left out: Python counts
# them as white space, Unicode's White_Space property does not.)
ALPHABET = list("aZz09 \t\n\r\x0b\x0c<>/'\"[],.-$eE+") + [" ", " ", "é", "ß", "İ", "😀", "&"]
texts = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=40)

ASCII_WS = "[ \t\n\x0b\x0c\r]"


def py_tokenize(s):
    s = s.lower()
    if not re.search(ASCII_WS, s):
        return [s]
    parts = re.split(ASCII_WS, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def py_keep_alphanumeric(s):
    return "".join(c if ("a" <= c <= "z" or "0" <= c <= "9" or c.isspace()) else " " for c in s)


def py_lenient_double(s):
    t = s.strip()
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    return "nan" if t.lower() == "nan" else None


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r.out for r in df.select(fn(F.col("v")).alias("out")).collect()]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(texts)
def test_text_rules_match_python(spark, values):
    assert _apply(spark, values, text.tokenize) == [py_tokenize(v) for v in values]
    assert _apply(spark, values, text.strip_html) == [re.sub(r"<[^>]+>", " ", v) for v in values]
    assert _apply(spark, values, text.keep_alphanumeric) == [py_keep_alphanumeric(v) for v in values]
    assert _apply(spark, values, text.collapse_whitespace) == [re.sub(r"\s+", " ", v).strip(" ") for v in values]
    assert _apply(spark, values, text.strip_list_syntax) == [v.translate(str.maketrans("", "", "[]'\"")) for v in values]
    assert _apply(spark, values, text.lowercase) == [v.lower() for v in values]
    got = ["nan" if isinstance(x, float) and x != x else x for x in _apply(spark, values, parsing.lenient_double)]
    assert got == [py_lenient_double(v) for v in values]
