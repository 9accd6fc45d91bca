"""Reports on orders and products stored as headerless tab-separated files. An invalid line fails the job."""

from pyspark.sql import SparkSession

from linemill.plans.orders import dearest_lines, join_products, sort_order_lines
from linemill.sources.folders import atomic_output_folder
from linemill.sources.sinks import write_rows, write_sorted
from linemill.sources.tables import SCHEMAS
from linemill.sources.tsv import read_tsv


def name_orders(spark: SparkSession, orders: str, products: str, output: str) -> None:
    """Write order id, product id, product name and amount for each order with a matching product."""
    with atomic_output_folder(spark, output) as staging_dir:
        orders_df = read_tsv(spark, orders, SCHEMAS["product_orders"])
        write_rows(
            join_products(orders_df, read_tsv(spark, products, SCHEMAS["products"])),
            staging_dir,
        )


def find_top_priced_lines(
    spark: SparkSession, source: str, output: str, k: int = 1
) -> None:
    """Write order id, position, product id and price for the ``k`` highest-priced lines of each order."""
    with atomic_output_folder(spark, output) as staging_dir:
        top_lines = dearest_lines(read_tsv(spark, source, SCHEMAS["order_lines"]), k)
        write_sorted(top_lines, staging_dir, ["order_id", "position"])


def sort_orders(spark: SparkSession, source: str, output: str) -> None:
    """Write all order lines grouped by order and sorted by descending price, with their position and order total."""
    with atomic_output_folder(spark, output) as staging_dir:
        write_rows(
            sort_order_lines(read_tsv(spark, source, SCHEMAS["order_lines"])),
            staging_dir,
        )
