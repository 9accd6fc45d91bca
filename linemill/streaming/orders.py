"""Streaming order aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linemill.plans.orders import aggregate_orders_by_name
from linemill.sources.versions import UpsertTable, Versions
from linemill.streaming.sinks import upsert_stream


def order_totals_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table that ``start_order_totals_stream`` maintains."""

    def merge_totals(partial_totals: DataFrame) -> DataFrame:
        return partial_totals.groupBy("product_name").agg(
            *[F.sum(name).alias(name) for name in ("n_orders", "total_amount")]
        )

    schema = "product_name string, n_orders bigint, total_amount bigint"
    return UpsertTable(
        Versions(spark, path), schema, ("product_name",), add_up=merge_totals
    )


def start_order_totals_stream(
    orders: DataFrame, products: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the order count and total units per product name.

    Each micro-batch is pre-aggregated by product, so the join is robust to hot keys and a large products table.
    The stored totals are the only state, and each micro-batch adds its deltas without reading them.
    """
    table = order_totals_table(orders.sparkSession, path)
    return upsert_stream(
        orders,
        table,
        interval,
        prepare=lambda batch, _: aggregate_orders_by_name(batch, products),
    )
