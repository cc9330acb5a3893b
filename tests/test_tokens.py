"""Tokenisation rules, one case per rule."""

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import post_text, tokens

CASES = [
    ("Don't re-use it", ["dont", "reuse"]),
    ("end.Start", ["endstart"]),
    ("http://a.org/x", ["httpaorgx"]),
    ("abc1 foo_bar the", ["the"]),
    ("abc\xb2 abc", ["abc"]),
    ("one\ttwo\nsix", ["one", "two", "six"]),
    ("one\xa0two\x1fsix", ["one", "two", "six"]),
    ("one​two", ["onetwo"]),
    ("Café STRASSE straße", ["café", "strasse", "straße"]),
    ("café", ["cafe"]),
    ("ПРИВЕТ мир", ["привет", "мир"]),
    ("İstanbul", []),
    ("ΟΔΟΣ", ["οδος"]),
    ("", []),
    ("ab  abc\r\n", ["abc"]),
    ("x yyy　zzz", ["yyy", "zzz"]),
    ("emoji🙂smile", ["emojismile"]),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_token_rules(spark, text, expected):
    got = spark.range(1).select(tokens(F.lit(text)).alias("t")).first().t
    assert got == expected


def test_final_sigma_is_lower_final_form(spark):
    got = spark.range(1).select(tokens(F.lit("ΟΔΟΣ")).alias("t")).first().t
    assert got == ["οδος"]


def test_post_text_reads_null_as_empty(spark):
    df = spark.createDataFrame([(None, None), ("a", None), (None, "b")], "title string, body string")
    assert [r.t for r in df.select(post_text().alias("t")).collect()] == [" ", "a ", " b"]
