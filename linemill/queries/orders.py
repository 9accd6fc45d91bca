"""Queries on ``product_orders``, ``order_lines`` and ``products``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.jobs.datasets import export_tsv, write_bucketed
from linemill.models.recommendations import hold_out_last_product, recommend_products
from linemill.plans import baskets, orders
from linemill.scratch import checkpoint, new_scratch_path
from linemill.sources.sinks import write_rows
from linemill.sources.tables import SCHEMAS, load_table
from linemill.sources.tsv import read_output

ORDER_PRODUCT_JOIN_SQL = """
    SELECT order_id, product_id, product_name, amount FROM product_orders JOIN products USING (product_id)
"""


def order_product_join(spark: SparkSession, tables: str) -> DataFrame:
    """Inner join orders to products, broadcasting the products table if it is small enough."""
    return orders.join_products(*_load_orders_and_products(spark, tables))


def join_shuffle(spark: SparkSession, tables: str) -> DataFrame:
    """Inner join orders to products, forcing the shuffle join that two large inputs would require."""
    return orders.join_products(
        *_load_orders_and_products(spark, tables), strategy="shuffle"
    )


LINE_PRODUCT_JOIN_SQL = """
    SELECT order_id, product_id, product_name, price FROM order_lines JOIN products USING (product_id)
"""


def join_broadcast(spark: SparkSession, tables: str) -> DataFrame:
    """Inner join order lines to products, broadcasting the products table to avoid a shuffle if it is small enough."""
    return orders.join_products(
        load_table(spark, tables, "order_lines"), load_table(spark, tables, "products")
    )


PRODUCT_NAMES_SQL = """
    SELECT product_id, min(product_name) AS product_name FROM products WHERE product_id IS NOT NULL GROUP BY ALL
"""
ORDER_PRODUCT_LOOKUP_SQL = f"""
    SELECT order_id, product_id, product_name, amount
    FROM product_orders LEFT JOIN ({PRODUCT_NAMES_SQL}) USING (product_id)
"""


def order_product_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Left join deduplicated product names onto orders, returning each order exactly once."""
    return orders.look_up_products(*_load_orders_and_products(spark, tables))


PRODUCT_TOTALS_SQL = f"""
    SELECT *, rank() OVER (ORDER BY total_amount DESC) AS amount_rank
    FROM (SELECT p.product_id, product_name, count(o.product_id) AS n_orders,
                 CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_amount
          FROM ({PRODUCT_NAMES_SQL}) p LEFT JOIN product_orders o ON o.product_id = p.product_id GROUP BY ALL)
"""


def product_order_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all products by units ordered, including those with no orders."""
    return orders.rank_products(*_load_orders_and_products(spark, tables))


UNMATCHED_ORDERS_SQL = """
    SELECT coalesce(id, '') AS product_id,
           CASE WHEN id IS NULL THEN 'missing' WHEN n_matches = 0 THEN 'unknown' ELSE 'repeated' END AS problem,
           n_orders, n_matches
    FROM (SELECT *, (SELECT count(*) FROM products WHERE product_id = id) AS n_matches
          FROM (SELECT product_id AS id, count(*) AS n_orders FROM product_orders GROUP BY ALL))
    WHERE n_matches <> 1
"""


def orders_unmatched(spark: SparkSession, tables: str) -> DataFrame:
    """Find product IDs whose orders would be dropped or duplicated by an inner join with ``products``."""
    return orders.find_unmatched_orders(*_load_orders_and_products(spark, tables))


BUCKETED_ORDERS_SQL = """
    SELECT coalesce(TRY_CAST(regexp_extract(product_id, '[0-9]$') AS INT) % 3, 3) AS bucket, *
    FROM product_orders
"""


def custom_partition(spark: SparkSession, tables: str) -> DataFrame:
    """Partition orders by the product ID's last digit modulo 3. IDs not ending in a digit go to a fourth bucket."""
    last_char = F.substring("product_id", -1, 1)
    bucket_expr = F.when(
        last_char.between("0", "9"), last_char.cast("int") % 3
    ).otherwise(3)
    product_orders = load_table(spark, tables, "product_orders")
    output_path = new_scratch_path(spark, "order-buckets")
    write_bucketed(
        product_orders, output_path, bucket_expr, n_outputs=4, keys=["product_id"]
    )
    bucketed_orders = spark.read.schema(
        f"{SCHEMAS['product_orders']}, bucket int"
    ).parquet(output_path)
    return bucketed_orders.select("bucket", *product_orders.columns)


LINES_RANKED_BY_PRICE_SQL = """
    SELECT order_id,
           CAST(row_number() OVER (PARTITION BY order_id ORDER BY price DESC, product_id NULLS LAST) AS INT)
               AS position,
           product_id, price
    FROM order_lines WHERE order_id IS NOT NULL AND price IS NOT NULL QUALIFY position <= 3
"""


def top_per_group(spark: SparkSession, tables: str) -> DataFrame:
    """Return the three highest-priced lines per order."""
    return orders.dearest_lines(load_table(spark, tables, "order_lines"), k=3)


TOP_PRICED_LINE_SQL = f"SELECT order_id, product_id, price FROM ({LINES_RANKED_BY_PRICE_SQL}) WHERE position = 1"


def order_top_item(spark: SparkSession, tables: str) -> DataFrame:
    """Return the highest-priced line per order."""
    return orders.dearest_lines(load_table(spark, tables, "order_lines"), k=1).drop(
        "position"
    )


SORTED_ORDER_LINES_SQL = """
    SELECT order_id,
           row_number() OVER (PARTITION BY order_id ORDER BY price DESC NULLS LAST, product_id NULLS LAST)
               AS position,
           product_id, price, CAST(sum(price) OVER (PARTITION BY order_id) AS DECIMAL(28, 2)) AS order_total
    FROM order_lines WHERE order_id IS NOT NULL
"""


def order_lines_secondary_sort(spark: SparkSession, tables: str) -> DataFrame:
    """Write order lines sorted by order ID and descending price, then read them back."""
    output_path = new_scratch_path(spark, "sorted-lines")
    write_rows(
        orders.sort_order_lines(load_table(spark, tables, "order_lines")),
        output_path,
        "parquet",
    )
    return spark.read.schema(orders.SORTED_LINES_SCHEMA).parquet(output_path)


EXPORTED_LINES_SQL = "SELECT concat(order_id, chr(9), product_id, chr(9), price) AS line FROM order_lines"


def dataset_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export ``order_lines`` as TSV and return the exported text lines."""
    output_path = new_scratch_path(spark, "export")
    export_tsv(load_table(spark, tables, "order_lines"), output_path)
    return read_output(spark, output_path, "line string")


BASKET_ITEMS_SQL = """
    SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
"""
PRODUCT_PAIRS_SQL = f"""
    WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM ({BASKET_ITEMS_SQL}))
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders,
           count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.n * b.n) AS lift
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.n, b.n HAVING count(*) >= 3
"""


def products_bought_together(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the co-occurrence count and lift for product pairs that appear together in at least three orders."""
    return baskets.find_product_pairs(
        _load_basket_items(spark, tables), min_orders=3
    ).drop("n_a", "n_b")


FREQUENT_ITEMSETS_SQL = f"""
    WITH RECURSIVE items AS ({BASKET_ITEMS_SQL}),
    needed AS (SELECT greatest(5, count(DISTINCT order_id) / 200) FROM items),
    found AS (
        SELECT order_id, [product_id] AS products FROM items
        QUALIFY count(*) OVER (PARTITION BY product_id) >= (FROM needed)
        UNION ALL
        SELECT order_id, list_append(products, product_id) FROM found JOIN items USING (order_id)
        WHERE product_id > products[-1]
        QUALIFY count(*) OVER (PARTITION BY products, product_id) >= (FROM needed))
    SELECT array_to_string(products, ',') AS product_ids, CAST(len(products) AS INT) AS n_products,
           count(*) AS n_orders
    FROM found GROUP BY products
"""


def frequent_product_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Find frequent itemsets that appear in at least five baskets and have at least 0.5% support."""
    return baskets.find_frequent_itemsets(_load_basket_items(spark, tables)).select(
        F.array_join("products", ",").alias("product_ids"),
        F.size("products").alias("n_products"),
        "n_orders",
    )


def order_product_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Recommend five products for each basket of three or more items, holding out one item per basket."""
    items = checkpoint(hold_out_last_product(_load_basket_items(spark, tables)))
    return recommend_products(
        items.filter(~F.col("hidden")).drop("hidden"), items.filter("hidden"), k=5
    )


def _load_orders_and_products(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, tables, "product_orders"), load_table(
        spark, tables, "products"
    )


def _load_basket_items(spark: SparkSession, tables: str) -> DataFrame:
    return checkpoint(
        baskets.distinct_basket_items(load_table(spark, tables, "order_lines"))
    )
