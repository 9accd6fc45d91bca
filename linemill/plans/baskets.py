"""Market basket analysis. A basket is the set of distinct products in one order."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.operators.joins import lookup_join, pairs_within
from linemill.operators.ranking import top_per_group
from linemill.scratch import checkpoint
from linemill.session import hot_key_rows

PRODUCTS_PER_CHUNK = 64

_ITEM_COLUMNS = ["order_id", "product"]
_PAIR_COLUMNS = ["product_a", "product_b"]


def distinct_basket_items(order_lines: DataFrame) -> DataFrame:
    """Return the distinct ``(order_id, product_id)`` rows in which neither column is null."""
    non_null_lines = order_lines.filter(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
    )
    return non_null_lines.select("order_id", "product_id").distinct()


def find_product_pairs(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return the pairs ``product_a < product_b`` that co-occur in at least ``min_orders`` baskets.

    Each pair has ``n_orders``, the per-product basket counts ``n_a`` and ``n_b``, and ``lift``, the ratio of
    ``n_orders`` to the count expected by chance. ``items`` is read several times.

    Uses prefix filtering: the smallest basket shared by a qualifying pair cannot be among the ``min_orders - 1``
    largest baskets of either product. Candidate generation therefore skips those baskets for that product if they
    are large, and they are only probed for candidate pairs generated from other baskets.
    """
    items = items.select("order_id", F.col("product_id").alias("product"))
    basket_sizes = checkpoint(items.groupBy("order_id").count())
    product_counts = checkpoint(
        items.groupBy("product")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_orders)
    )
    eligible_items = lookup_join(items, product_counts.select("product"), ["product"])
    large_baskets = basket_sizes.filter(
        F.col("count") ** 2 > hot_key_rows(items.sparkSession)
    )
    if min_orders == 1 or large_baskets.isEmpty():
        pairs = _count_pairs(eligible_items)
    else:
        large_basket_items = checkpoint(
            lookup_join(eligible_items, large_baskets, ["order_id"])
        )
        skipped_items = checkpoint(
            top_per_group(
                large_basket_items,
                ["product"],
                [F.desc("count"), "order_id"],
                min_orders - 1,
            )
        )
        candidate_pairs = checkpoint(
            _count_pairs(
                checkpoint(
                    eligible_items.join(skipped_items, _ITEM_COLUMNS, "left_anti")
                )
            )
        )
        pairs = _add_skipped_basket_counts(
            candidate_pairs,
            skipped_items,
            large_basket_items.select(_ITEM_COLUMNS),
            min_orders,
        )

    pairs = checkpoint(pairs.filter(F.col("n_orders") >= min_orders))
    for side in "ab":
        pairs = lookup_join(
            pairs,
            product_counts.toDF(f"product_{side}", f"n_{side}"),
            [f"product_{side}"],
        )
    expected_count = F.col("n_a").cast("double") * F.col("n_b") / basket_sizes.count()
    return pairs.select(
        *_PAIR_COLUMNS,
        "n_orders",
        "n_a",
        "n_b",
        (F.col("n_orders") / expected_count).alias("lift"),
    )


def find_frequent_itemsets(
    items: DataFrame, min_orders: int = 5, min_share: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Return every itemset that occurs in at least ``min_orders`` baskets and at least ``min_share`` of all baskets.

    The result has ``products``, a sorted array, and ``n_orders``. ``items`` is read several times.

    Each iteration extends the frequent itemsets by one product. An *occurrence* is a frequent itemset together with
    its ``tail``, the later products in the basket that could extend it. Each iteration prunes the tails to the
    frequent extensions and checkpoints them. MLlib's FP-growth is not used because a single basket with a few
    hundred frequent products causes a stack overflow.
    """
    n_baskets = items.select("order_id").distinct().count()
    is_frequent = F.col("n_orders") >= max(min_orders, math.ceil(n_baskets * min_share))
    frequent_products = checkpoint(
        items.groupBy("product_id")
        .agg(F.count("*").alias("n_orders"))
        .filter(is_frequent)
    )
    itemsets_by_size = [
        frequent_products.select(F.array("product_id").alias("products"), "n_orders")
    ]
    # Tail length is bounded by the number of frequent products, at most the mean basket size divided by ``min_share``.
    pruned_occurrences = (
        lookup_join(items, frequent_products.select("product_id"), ["product_id"])
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list("product_id")).alias("tail"))
        .withColumns({"products": F.array().cast("array<string>"), "n_alike": F.lit(1)})
    )
    while True:
        occurrences = _extend_itemsets(pruned_occurrences)
        grouped_candidates = occurrences.withColumn(
            "product_id", F.explode("tail")
        ).groupBy("products", "product_id")
        frequent_itemsets = checkpoint(
            grouped_candidates.agg(F.sum("n_alike").alias("n_orders")).filter(
                is_frequent
            )
        )
        if frequent_itemsets.isEmpty():
            return reduce(DataFrame.union, itemsets_by_size)
        itemsets_by_size.append(
            frequent_itemsets.select(
                F.concat("products", F.array("product_id")), "n_orders"
            )
        )
        extensions = frequent_itemsets.groupBy("products").agg(
            F.collect_list("product_id").alias("extensions")
        )
        pruned_tail = F.array_intersect("tail", "extensions")
        pruned_occurrences = lookup_join(
            occurrences, extensions, ["products"]
        ).withColumn("tail", pruned_tail)


def _count_pairs(items: DataFrame) -> DataFrame:
    return (
        pairs_within(items, "order_id", "product")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("n_orders"))
    )


def _add_skipped_basket_counts(
    pairs: DataFrame, skipped_items: DataFrame, items: DataFrame, min_orders: int
) -> DataFrame:
    """Add to ``n_orders`` the baskets that contain both products but were skipped for either one."""
    skipped_baskets = checkpoint(
        skipped_items.groupBy("product").agg(F.collect_list("order_id").alias("spared"))
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            skipped_baskets.toDF(f"product_{side}", f"spared_{side}"),
            [f"product_{side}"],
            "left",
        )
    skipped_a, skipped_b = (F.coalesce(f"spared_{side}", F.array()) for side in "ab")
    candidates = checkpoint(
        pairs.filter(
            F.col("n_orders") + F.size(F.array_union(skipped_a, skipped_b))
            >= min_orders
        )
    )

    def build_lookup_keys(order_ids: Column, product_column: str) -> Column:
        return F.transform(
            order_ids,
            lambda order_id: F.struct(
                order_id.alias("order_id"), F.col(product_column).alias("product")
            ),
        )

    lookup_keys = F.concat(
        build_lookup_keys(skipped_a, "product_b"),
        build_lookup_keys(F.array_except(skipped_b, skipped_a), "product_a"),
    )
    matches = lookup_join(
        candidates.select(*_PAIR_COLUMNS, F.inline(lookup_keys)), items, _ITEM_COLUMNS
    ).select(*_PAIR_COLUMNS, F.lit(1))
    return (
        candidates.select(*_PAIR_COLUMNS, "n_orders")
        .union(matches)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("n_orders").alias("n_orders"))
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Merge and checkpoint duplicate occurrences, then extend each itemset by every tail product except the last.

    A long tail is stored once per chunk of its products, so that several tasks can process it in parallel.
    """
    chunk_offsets = F.sequence(F.lit(0), F.size("tail") - 2, F.lit(PRODUCTS_PER_CHUNK))
    chunks = occurrences.filter(F.size("tail") > 1).withColumn(
        "start", F.explode(chunk_offsets)
    )
    chunks = chunks.groupBy(
        "products", F.slice("tail", F.col("start") + 1, F.size("tail")).alias("tail")
    )
    chunk_products = F.slice(
        "tail", 1, F.least(F.size("tail") - 1, F.lit(PRODUCTS_PER_CHUNK))
    )
    return (
        checkpoint(chunks.agg(F.sum("n_alike").alias("n_alike")))
        .select("*", F.posexplode(chunk_products).alias("place", "product_id"))
        .select(
            F.concat("products", F.array("product_id")).alias("products"),
            F.slice("tail", F.col("place") + 2, F.size("tail")).alias("tail"),
            "n_alike",
        )
    )
