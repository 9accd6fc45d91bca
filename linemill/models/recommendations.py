"""Product recommendations for basket completion.

The model has no hyperparameters to tune: every threshold is derived from the training baskets.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.operators.joins import grid_join, salted_join
from linemill.operators.ordered import descending_key, add_row_numbers
from linemill.operators.ranking import join_top_ranked, top_per_group
from linemill.plans.baskets import find_product_pairs
from linemill.scratch import checkpoint

ITEM_COLUMNS = ["order_id", "product_id"]


def hold_out_last_product(items: DataFrame, min_products: int = 3) -> DataFrame:
    """Flag the highest product id as ``hidden`` in each basket with at least ``min_products``, for evaluation."""
    baskets = items.groupBy("order_id").agg(
        F.when(F.count("*") >= min_products, F.max("product_id")).alias("last_product")
    )
    is_held_out = F.col("product_id").eqNullSafe(F.col("last_product"))
    return salted_join(items, baskets, ["order_id"]).select(
        *ITEM_COLUMNS, is_held_out.alias("hidden")
    )


def learn_association_rules(
    items: DataFrame, n_products: int, min_score: float
) -> DataFrame:
    """Return ``(given, product_id, chance, gain)``: a product's baseline probability and its uplift from ``given``.

    A pair's count must exceed its expected count by more standard deviations than the maximum expected among
    ``n_products`` independent products, which corrects for multiple comparisons. The gain is reduced by one standard
    error and must raise the product's score to at least ``min_score``.
    """
    expected_count = F.col("n_orders") / F.col("lift")
    excess_count = F.col("n_orders") - expected_count
    significant_pairs = find_product_pairs(items).filter(
        excess_count >= F.sqrt(2 * math.log(max(n_products, 2)) * expected_count)
    )
    directed_rules = [
        F.struct(
            F.col(f"product_{antecedent}").alias("given"),
            F.col(f"product_{consequent}").alias("product_id"),
            (expected_count / F.col(f"n_{antecedent}")).alias("chance"),
            ((excess_count - F.sqrt("n_orders")) / F.col(f"n_{antecedent}")).alias(
                "gain"
            ),
        )
        for antecedent, consequent in ("ab", "ba")
    ]
    meets_threshold = (F.col("gain") > 0) & (
        F.col("chance") + F.col("gain") >= min_score
    )
    rules = significant_pairs.select(F.inline(F.array(*directed_rules))).filter(
        meets_threshold
    )
    # Decimal sums are order-independent, which keeps ties, and therefore the result, deterministic.
    return rules.withColumn("gain", F.col("gain").cast("decimal(8,7)"))


def recommend_products(items: DataFrame, orders: DataFrame, k: int = 5) -> DataFrame:
    """For each ``order_id`` in ``orders``, return the top ``k`` products not already in its basket in ``items``.

    A product's score is its baseline probability plus the gains from the products in the basket. Products with no
    matching rule differ only in popularity, so only the most popular of them need to be scored. Ties are broken by
    hash, since the order of product ids is not meaningful.
    """
    tiebreaker = F.xxhash64("product_id")
    n_baskets = items.select("order_id").distinct().count()
    baskets = checkpoint(
        salted_join(items, orders.select("order_id"), ["order_id"], "left_semi")
    )

    product_counts = checkpoint(items.groupBy("product_id").count())
    popularity_ranks = checkpoint(
        add_row_numbers(product_counts, [], [descending_key("count"), tiebreaker])
    )
    candidate_limits = checkpoint(
        baskets.groupBy("order_id").agg((F.count("*") + k).alias("depth"))
    )
    popular_candidates = join_top_ranked(
        candidate_limits, popularity_ranks, [], "depth"
    ).select(*ITEM_COLUMNS, (F.col("count") / n_baskets).alias("chance"))

    # Keep only rules that score their product at least as high as one of the top ``k`` best sellers.
    min_score = (
        popularity_ranks.filter(F.col("position") <= k)
        .agg(F.min("count") / max(n_baskets, 1))
        .first()[0]
        or 0.0
    )
    rules = checkpoint(
        learn_association_rules(items, product_counts.count(), min_score)
    )
    rule_candidates = grid_join(
        baskets.withColumnRenamed("product_id", "given"), rules, ["given"]
    ).drop("given")

    total_gain = F.coalesce(F.sum("gain"), F.lit(0))
    scored_candidates = (
        rule_candidates.unionByName(popular_candidates, allowMissingColumns=True)
        .unionByName(baskets.withColumn("owned", F.lit(True)), allowMissingColumns=True)
        .groupBy(*ITEM_COLUMNS)
        .agg(
            (F.max("chance") + total_gain).alias("score"),
            F.bool_or("owned").alias("owned"),
        )
        .filter(F.col("owned").isNull())
    )
    top_products = top_per_group(
        scored_candidates, ["order_id"], [F.desc("score"), tiebreaker], k
    )
    return top_products.select("order_id", "position", "product_id")
