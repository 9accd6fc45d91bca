"""Tests for column expressions, checked against plain Python and hand-computed values."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linemill.functions import buckets, numbers, paths, text, urls


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn("value")).collect()]


def all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def test_tokens_drops_only_trailing_empty_tokens(spark):
    def expected_tokens(line):
        tokens = line.split(" ")
        while line and tokens and not tokens[-1]:
            tokens.pop()
        return tokens

    lines = all_strings("a \t", 5)
    assert evaluate(spark, text.tokens, [None, *lines]) == [
        [],
        *map(expected_tokens, lines),
    ]


def test_separators_are_literal(spark):
    assert evaluate(spark, lambda line: text.split_fields(line, "|"), ["a|.||b||"]) == [
        ["a", ".", "", "b"]
    ]
    assert evaluate(spark, lambda line: text.split_literal(line, ".*"), ["a.*b.c"]) == [
        ["a", "b.c"]
    ]


def test_split_lines_splits_only_on_lf_crlf_or_cr(spark):
    texts = all_strings("a\r\n\x85", 5)[1:]
    expected = [
        [line.decode() for line in value.encode().splitlines()] for value in texts
    ]
    assert evaluate(spark, text.split_lines, texts) == expected


def test_ascii_lower_preserves_non_ascii_letters(spark):
    assert evaluate(spark, text.ascii_lower, ["ÄBç", "ok", None]) == ["Äbç", "ok", None]


def test_integers_are_parsed_strictly(spark):
    valid = {
        "+5": 5,
        "-0": 0,
        "0" * 30 + "7": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [None, "", "-", " 5", "5 ", "5\n", "1.5", "1e3", "5L", "٥", str(2**63)]
    assert evaluate(spark, numbers.parse_integer, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checked_sum_raises_on_overflow(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(Exception, match="overflows 64 bits"):
        spark.range(2**62, 2**62 + 3).agg(numbers.checked_sum("id")).collect()


def test_integer_divide_is_exact_beyond_double_precision(spark):
    assert evaluate(
        spark, lambda n: numbers.integer_divide(F.col(n), 3), [2**62], "bigint"
    ) == [2**62 // 3]


def test_key_hash_matches_known_values(spark):
    assert evaluate(spark, buckets.key_hash, ["", "a", "hello", None]) == [
        1,
        128,
        127791473,
        None,
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(), min_size=20, max_size=40))
def test_key_hash_matches_hadoop_text_hash_code(spark, keys):
    expected = [
        spark._jvm.org.apache.hadoop.io.Text(key.encode()).hashCode() & 0x7FFFFFFF
        for key in keys
    ]
    assert evaluate(spark, buckets.key_hash, keys) == expected


def test_prefix_bucket(spark):
    def assign_bucket(key):
        return buckets.prefix_bucket(key, {"ab": 0, "cd": 1}, default=2, width=2)

    assert evaluate(spark, assign_bucket, ["ab", "cde", "AB", " ab"]) == [0, 1, 2, 2]
    with pytest.raises(Exception, match="fewer than 2 characters"):
        evaluate(spark, assign_bucket, ["a"])


@pytest.mark.parametrize("value", [None, -1.0, 3.0, 1.5])
def test_checked_bucket_rejects_invalid_bucket_id(spark, value):
    with pytest.raises(Exception, match="not one of 0 to 2"):
        evaluate(
            spark, lambda bucket: buckets.checked_bucket(bucket, 3), [value], "double"
        )


def test_first_route_uses_first_matching_rule(spark):
    rules = [("dots", "."), ("letters", "a")]
    routes = evaluate(
        spark, lambda line: buckets.first_route(line, rules, "rest"), ["a.", "a", "A"]
    )
    assert routes == ["dots", "letters", "rest"]
    assert evaluate(
        spark, lambda line: buckets.first_route(line, [], "rest"), ["a"]
    ) == ["rest"]


def test_paths(spark):
    assert evaluate(spark, paths.parent_path, ["/a/名/f", "/f", "f"]) == [
        "/a/名",
        "",
        "",
    ]
    assert evaluate(spark, paths.path_and_ancestors, ["a/b", "/a"]) == [
        ["a", "a/b"],
        ["", "/a"],
    ]
    assert evaluate(spark, paths.is_hidden, ["_a/b", "a/.b", "a_/b.c"]) == [
        True,
        True,
        False,
    ]
    assert evaluate(spark, paths.unescape_path, ["a+b%20c%2541", "a+b"]) == [
        "a+b c%41",
        "a+b",
    ]


def test_url_host(spark):
    # The username and password are dummy values.
    hosts = {
        "HTTP://u:p@A.example:80/x@y": "a.example",
        "a.example?q=/": "a.example",
        "/x": "",
        "a:b": "a:b",
    }
    assert evaluate(spark, urls.url_host, list(hosts)) == list(hosts.values())
