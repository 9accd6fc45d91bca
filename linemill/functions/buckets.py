"""Bucketing and routing expressions that assign each row to an output."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemill.functions.columns import ColumnLike, as_column

# Key hash parameters: the initial value, the multiplier and a mask for the low 31 bits.
HASH_START = 1
HASH_MULTIPLIER = 31
HASH_MASK = 0x7FFFFFFF


def key_hash(key: ColumnLike) -> Column:
    """Compute the polynomial hash of a key's signed UTF-8 bytes.

    Unlike Spark's ``hash``, this matches the hash MapReduce uses to partition text keys, so bucketed outputs are
    compatible with existing datasets. It is evaluated byte by byte, so apply it after aggregating.
    """
    key = as_column(key)
    byte_chars = F.split(F.decode(key.cast("binary"), "ISO-8859-1"), "")

    def update_hash(acc: Column, char: Column) -> Column:
        signed_byte = F.ascii(char).bitwiseXOR(128) - 128
        return (acc * HASH_MULTIPLIER + signed_byte).bitwiseAND(HASH_MASK)

    initial_hash = F.lit(HASH_START).cast("bigint")
    return F.when(key == "", initial_hash).otherwise(
        F.aggregate(byte_chars, initial_hash, update_hash)
    )


def hash_bucket(key: ColumnLike, n_buckets: int) -> Column:
    """Return a bucket from 0 to ``n_buckets - 1`` that depends only on the key."""
    if n_buckets < 1:
        raise ValueError("There must be at least one bucket")
    return (key_hash(key) % n_buckets).cast("int")


def prefix_bucket(
    key: ColumnLike, prefix_to_bucket: Mapping[str, int], default: int, width: int = 3
) -> Column:
    """Look up the bucket for the key's first ``width`` characters. A shorter key fails the job."""
    key = as_column(key)
    key_prefix = F.substring(key, 1, width)
    short_key_error = F.raise_error(
        F.concat(F.lit(f"Key has fewer than {width} characters: "), key)
    )
    cases = [(F.length(key_prefix) < width, short_key_error)]
    cases += [
        (key_prefix == prefix, F.lit(bucket))
        for prefix, bucket in prefix_to_bucket.items()
    ]
    return _build_case_when(cases, F.lit(default))


def checked_bucket(bucket: ColumnLike, n_buckets: int) -> Column:
    """Return a caller-supplied bucket, failing the job unless it is an integer from 0 to ``n_buckets - 1``."""
    bucket = as_column(bucket)
    is_valid = bucket.between(0, n_buckets - 1) & (bucket == F.floor(bucket))
    message = F.format_string(
        f"Bucket %s is not one of 0 to {n_buckets - 1}", bucket.cast("string")
    )
    return F.when(is_valid, bucket.cast("int")).otherwise(F.raise_error(message))


def first_route(
    text: ColumnLike, rules: Iterable[tuple[str, str]], default: str
) -> Column:
    """Return the route of the first ``(route, fragment)`` rule whose fragment is a literal substring of the text."""
    text = as_column(text)
    return _build_case_when(
        [(text.contains(fragment), F.lit(route)) for route, fragment in rules],
        F.lit(default),
    )


def _build_case_when(cases: list[tuple[Column, Column]], default: Column) -> Column:
    if not cases:
        return default
    return reduce(
        lambda acc, case: acc.when(*case), cases[1:], F.when(*cases[0])
    ).otherwise(default)
