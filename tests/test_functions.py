"""Column functions on hand-made edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linetally.functions import (
    content_lines,
    equals_ignore_case,
    first_word_upper,
    format_person,
    format_word_csv,
    format_word_equals,
    format_word_paren,
    hash_bucket,
    java_string_hash,
    space_tokens,
    whitespace_tokens,
    word_key,
)

TOKEN_CASES = [
    ("", [""], [""]),
    (" ", [], []),
    (" a", ["", "a"], ["", "a"]),
    ("a ", ["a"], ["a"]),
    ("a  b", ["a", "", "b"], ["a", "b"]),
    ("a\tb", ["a\tb"], ["a", "b"]),
    ("\t", ["\t"], []),
    ("Hi, hi", ["Hi,", "hi"], ["Hi,", "hi"]),
    ("a b", ["a b"], ["a b"]),
    ("a\u000bb", ["a\u000bb"], ["a", "b"]),
    ("a \t b\r", ["a", "\t", "b\r"], ["a", "b"]),
    (" \t a", ["", "\t", "a"], ["", "a"]),
]


def test_tokenizers(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(TOKEN_CASES)] + [(99, None)], "i INT, line STRING")
    rows = {r.i: r for r in df.select("i", space_tokens("line").alias("sp"), whitespace_tokens("line").alias("ws")).collect()}
    for i, (_, sp, ws) in enumerate(TOKEN_CASES):
        assert rows[i].sp == sp, TOKEN_CASES[i]
        assert rows[i].ws == ws, TOKEN_CASES[i]
    assert rows[99].sp is None and rows[99].ws is None


def test_java_string_hash_and_bucket(spark):
    cases = {
        "hello": (99162322, 0),
        "spark": (109638365, 1),
        "counting": (-372017037, -1),
        "": (0, 0),
        "\U0001f600x": (54959989, 1),
        "polygenelubricants": (-2147483648, 0),
        "exit": (3127582, 0),
        "after": (92734940, 0),
    }
    df = spark.createDataFrame([(w,) for w in cases], "w STRING")
    got = {r.w: (r.h, r.b) for r in df.select("w", java_string_hash("w").alias("h")).withColumn("b", hash_bucket("h")).collect()}
    assert got == cases


def _java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i : i + 2], "big")) % 2**32
    return h - 2**32 if h >= 2**31 else h


def test_java_string_hash_matches_definition(spark):
    words = ["i̇stanbul", "σας", "straße", "ǆ", "ʼn", "\U0001f600\U0001f600", "a" * 300, "ﬁ"]
    got = dict(spark.createDataFrame([(w,) for w in words], "w STRING").select("w", java_string_hash("w")).collect())
    assert got == {w: _java_hash(w) for w in words}


def test_first_word_upper(spark):
    cases = [("a b", "A"), (" a", ""), ("", ""), ("straße x", "STRASSE"), ("a\tb c", "A\tB"), (None, None), ("ﬁne day", "FINE")]
    df = spark.createDataFrame(cases, "line STRING, want STRING")
    for r in df.select("want", first_word_upper("line").alias("got")).collect():
        assert r.got == r.want


def test_equals_ignore_case(spark):
    # Case variants that match 'exit' character by character, and near misses that do not.
    cases = {"exit": True, "ExIt": True, "EXİT": True, "exıt": True, "EXIT": True, "exit.": False,
             "exits": False, "éxit": False, "'exit'": False, "": False}
    df = spark.createDataFrame([(w,) for w in cases], "w STRING")
    got = dict(df.select("w", equals_ignore_case("w", "exit")).collect())
    assert got == cases


def test_equals_ignore_case_quotes_the_target(spark):
    df = spark.createDataFrame([("a.c", "a.c"), ("abc", "a.c"), ("x\\Ey", "X\\EY"), ("x", None)], "w STRING, t STRING")
    got = [r[0] for r in df.select(equals_ignore_case("w", F.col("t"))).collect()]
    assert got == [True, False, True, False]


def test_word_key_full_lower(spark):
    df = spark.createDataFrame([("İSTANBUL",), ("ΣΑΣ",), ("Hello",)], "w STRING")
    assert [r[0] for r in df.select(word_key("w")).collect()] == ["i̇stanbul", "σας", "hello"]


@pytest.mark.parametrize(
    "content,lines",
    [
        ("", []),
        ("\n", [""]),
        ("a", ["a"]),
        ("a\n", ["a"]),
        ("a\r\nb\r\n", ["a", "b"]),
        ("a\n\nb", ["a", "", "b"]),
        ("﻿a\rb\n c ", ["﻿a\rb", " c "]),
        ("a\n\n", ["a", ""]),
    ],
)
def test_content_lines(spark, content, lines):
    df = spark.createDataFrame([(content,)], "c STRING")
    assert df.select(content_lines("c")).collect()[0][0] == lines


def test_formats(spark):
    df = spark.createDataFrame([("a,", 1, "Fred", 35), ("", 2, None, 2)], "w STRING, n BIGINT, name STRING, age INT")
    rows = df.select(
        format_word_csv("w", "n"), format_word_equals("w", "n"), format_word_paren("w", "n"), format_person("name", "age")
    ).collect()
    assert tuple(rows[0]) == ("a,,1", "a,=1", "(a,,1)", "Fred: age 35")
    assert tuple(rows[1]) == (",2", "=2", "(,2)", None)
