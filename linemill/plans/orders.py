"""Order and product transformations. IDs match as exact strings, including zeros and spaces; nulls never match."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.operators.joins import fits_broadcast, grid_join, lookup_join
from linemill.operators.ordered import nulls_last_keys, add_window_sums
from linemill.operators.ranking import rank_descending, top_per_group
from linemill.scratch import checkpoint

UNKNOWN_PRODUCT = "unknown"

SORTED_LINES_SCHEMA = "order_id string, position bigint, product_id string, price decimal(18,2), order_total decimal(28,2)"


def join_products(
    orders: DataFrame,
    products: DataFrame,
    strategy: Literal["auto", "shuffle"] = "auto",
) -> DataFrame:
    """Inner join orders to products on ``product_id``, returning one row per match.

    ``auto`` uses a broadcast join if the products table is small enough. Otherwise, or with ``shuffle``,
    both sides are shuffled, and join keys that are skewed on either side are spread across tasks.
    """
    if strategy not in ("auto", "shuffle"):
        raise ValueError(f"Unknown join strategy {strategy!r}")
    if strategy == "auto" and fits_broadcast(products):
        return orders.join(F.broadcast(products), "product_id").select(
            *_columns_with_product_name(orders)
        )
    return grid_join(orders, products, ["product_id"]).select(
        *_columns_with_product_name(orders)
    )


def deduplicate_product_names(products: DataFrame) -> DataFrame:
    """Return one row per non-null product ID, keeping the lexicographically smallest name."""
    valid_products = products.filter(F.col("product_id").isNotNull())
    return valid_products.groupBy("product_id").agg(
        F.min("product_name").alias("product_name")
    )


def look_up_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Left join product names onto orders without duplicating rows. Unmatched orders get a null name."""
    return lookup_join(
        orders, deduplicate_product_names(products), ["product_id"], "left"
    ).select(*_columns_with_product_name(orders))


def aggregate_orders_by_product(orders: DataFrame) -> DataFrame:
    """Compute ``n_orders`` and ``total_amount`` per product ID. Aggregating before a join removes skew."""
    return orders.groupBy("product_id").agg(
        F.count("*").alias("n_orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("total_amount"),
    )


def aggregate_orders_by_name(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute ``n_orders`` and ``total_amount`` per product name, grouping missing names under ``unknown``."""
    return (
        aggregate_orders_by_product(orders)
        .join(deduplicate_product_names(products), "product_id", "left")
        .groupBy(
            F.coalesce("product_name", F.lit(UNKNOWN_PRODUCT)).alias("product_name")
        )
        .agg(
            F.sum("n_orders").alias("n_orders"),
            F.sum("total_amount").alias("total_amount"),
        )
    )


def rank_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return order totals and ``amount_rank`` (by units ordered) for all products, including those with no orders."""
    totals = (
        deduplicate_product_names(products)
        .join(aggregate_orders_by_product(orders), "product_id", "left")
        .fillna(0)
    )
    return rank_descending(checkpoint(totals), "total_amount", "amount_rank")


def find_unmatched_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Find product IDs whose orders an inner join would drop (``missing``, ``unknown``) or duplicate (``repeated``)."""
    match_counts = products.groupBy("product_id").agg(F.count("*").alias("n_matches"))
    problem = (
        F.when(F.col("product_id").isNull(), "missing")
        .when(F.col("n_matches").isNull(), "unknown")
        .when(F.col("n_matches") > 1, "repeated")
    )
    return (
        aggregate_orders_by_product(orders)
        .join(match_counts, "product_id", "left")
        .select("product_id", problem.alias("problem"), "n_orders", "n_matches")
        .filter(F.col("problem").isNotNull())
        .fillna({"product_id": "", "n_matches": 0})
    )


def dearest_lines(order_lines: DataFrame, k: int = 1) -> DataFrame:
    """Return the ``k`` highest-priced lines per order, skipping null prices. Ties go to the smallest product ID."""
    priced_lines = order_lines.filter(
        F.col("order_id").isNotNull() & F.col("price").isNotNull()
    )
    top_lines = top_per_group(
        priced_lines, ["order_id"], [F.desc("price"), F.asc_nulls_last("product_id")], k
    )
    return top_lines.select("order_id", "position", "product_id", "price")


def sort_order_lines(order_lines: DataFrame) -> DataFrame:
    """Sort lines by order ID and descending price, adding ``position`` and ``order_total``."""
    # copy_no lets a range boundary fall between duplicate lines. It is nondeterministic, so checkpoint it.
    lines = order_lines.filter(F.col("order_id").isNotNull())
    lines = checkpoint(lines.withColumn("copy_no", F.monotonically_increasing_id()))
    ranked_lines = add_window_sums(
        lines,
        keys=["order_id"],
        order=[
            *nulls_last_keys(-F.col("price")),
            *nulls_last_keys("product_id"),
            "copy_no",
        ],
        running={"position": F.lit(1)},
        totals={"order_total": F.col("price")},
    )
    result = ranked_lines.select(
        "order_id", "position", "product_id", "price", "order_total"
    )
    return result.sortWithinPartitions("order_id", "position")


def _columns_with_product_name(orders: DataFrame) -> list[str]:
    """Return the column names of ``orders`` with ``product_name`` inserted after ``product_id``."""
    insert_index = orders.columns.index("product_id") + 1
    return [
        *orders.columns[:insert_index],
        "product_name",
        *orders.columns[insert_index:],
    ]
