"""Tests for market basket analysis, checked against brute-force results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from linemill.operators.joins import pairs_within
from linemill.plans.baskets import find_frequent_itemsets, find_product_pairs
from linemill.session import HOT_KEY_ROWS_CONF


def make_items_df(spark, baskets):
    rows = [
        (str(order_id), product)
        for order_id, basket in enumerate(baskets)
        for product in basket
    ]
    return (
        spark.createDataFrame(rows, "order_id string, product_id string")
        .coalesce(2)
        .checkpoint()
    )


def generate_baskets():
    rng = random.Random(0)
    return [sorted(rng.sample("abcdefghij", rng.randrange(1, 8))) for _ in range(40)]


@pytest.mark.parametrize(
    "min_orders, hot_key_rows", [(1, 4), (7, 50_000), (7, 4), (3, 30)]
)
def test_pair_counts_include_largest_baskets(
    spark, configure, min_orders, hot_key_rows
):
    configure(HOT_KEY_ROWS_CONF, hot_key_rows)
    counts = Counter(
        pair for basket in generate_baskets() for pair in combinations(basket, 2)
    )
    pairs = find_product_pairs(
        make_items_df(spark, generate_baskets()), min_orders
    ).collect()
    actual = {(row.product_a, row.product_b): row.n_orders for row in pairs}
    assert actual == {
        pair: count for pair, count in counts.items() if count >= min_orders
    }


def test_large_baskets_are_not_expanded_into_pairs(spark, monkeypatch):
    pair_counts = []

    def spy_pairs_within(*args):
        pairs_df = pairs_within(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr("linemill.plans.baskets.pairs_within", spy_pairs_within)
    large_baskets = [[f"{basket}-{i}" for i in range(3000)] for basket in "abc"]
    singletons = [[product] for basket in large_baskets for product in basket] * 2
    pairs_df = find_product_pairs(
        make_items_df(
            spark, [*large_baskets, *singletons, *[["a-1", "a-2", "b-1"]] * 2]
        ),
        min_orders=3,
    )
    assert [row[:3] for row in pairs_df.collect()] == [("a-1", "a-2", 3)]
    assert pair_counts == [6]


def test_finds_frequent_itemsets_of_every_size(spark):
    baskets = generate_baskets()
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 8)
        for subset in combinations(basket, size)
    )
    itemsets = find_frequent_itemsets(
        make_items_df(spark, baskets), min_orders=2, min_share=Fraction(1, 15)
    ).collect()
    assert {tuple(products): n for products, n in itemsets} == {
        subset: n for subset, n in counts.items() if n >= 3
    }


def test_basket_with_all_frequent_products_avoids_combinatorial_explosion(spark):
    products = [f"{i:03d}" for i in range(600)]
    items_df = make_items_df(
        spark, [products, *[[product] for product in products], products[:3]]
    )
    assert (
        find_frequent_itemsets(items_df, min_orders=2, min_share=Fraction(0)).count()
        == 600 + 3 + 1
    )
