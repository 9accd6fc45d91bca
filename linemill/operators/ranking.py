"""Top-k selection and ranking."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions.columns import ColumnLike, row_salt
from linemill.operators.joins import grid_join, lookup_join
from linemill.operators.ordered import descending_key, add_window_sums
from linemill.scratch import checkpoint
from linemill.session import get_shuffle_partitions

GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
TOP_K_MERGE_FAN_IN = 32


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], k: int = 1
) -> DataFrame:
    """Return the top ``k`` rows of each group, or of the table if there are no keys, with their ``position``.

    Spark keeps only the top ``k`` rows per group in each input partition before the shuffle, which limits skew
    from hot groups. That optimization applies only up to a configured ``k``. Above it, each group is salted into
    buckets whose top ``k`` rows are merged into progressively fewer buckets, which also bounds the rows per task.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")

    def filter_top_k(candidates: DataFrame, *bucket_columns: str) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*keys, *bucket_columns).orderBy(*order)
        )
        return candidates.withColumn("_position", position).filter(
            F.col("_position") <= k
        )

    if k > int(df.sparkSession.conf.get(GROUP_LIMIT_CONF)):
        n_buckets = get_shuffle_partitions(df.sparkSession)
        df = df.withColumn("_heat", row_salt(df.columns))
        while n_buckets > 1:
            df = filter_top_k(
                df.withColumn("_heat", F.pmod("_heat", F.lit(n_buckets))), "_heat"
            ).drop("_position")
            n_buckets = math.ceil(n_buckets / TOP_K_MERGE_FAN_IN)
    return (
        filter_top_k(df)
        .withColumn("position", F.col("_position"))
        .drop("_position", "_heat")
    )


def rank_descending(df: DataFrame, value_column: str, output_column: str) -> DataFrame:
    """Add a 1-based descending rank by ``value_column``, a non-null integer. Ties share a rank and leave gaps."""
    value_counts = checkpoint(
        df.groupBy(value_column).agg(F.count("*").alias("n_tied"))
    )
    running_counts = add_window_sums(
        value_counts,
        [],
        [descending_key(value_column)],
        {"n_at_least": F.col("n_tied")},
    )
    ranks = running_counts.select(
        value_column, (F.col("n_at_least") - F.col("n_tied") + 1).alias(output_column)
    )
    return lookup_join(df, checkpoint(ranks), [value_column]).select(
        *df.columns, output_column
    )


def join_top_ranked(
    df: DataFrame, ranking: DataFrame, on: Sequence[str], limit_column: str
) -> DataFrame:
    """Join each row with the entries of ``ranking`` whose ``position`` is at most the row's ``limit_column``.

    Positions are bucketed into tiers of doubling size. This turns the range join into an equi-join in which a
    row matches fewer than twice as many entries as it keeps, regardless of the length of the ranking.
    """

    def get_tier(position_column: str) -> Column:
        return F.length(F.bin(position_column))

    tiered_df = df.withColumn(
        "_tier", F.explode(F.sequence(F.lit(1), get_tier(limit_column)))
    )
    joined_df = grid_join(
        tiered_df, ranking.withColumn("_tier", get_tier("position")), [*on, "_tier"]
    )
    return joined_df.filter(F.col("position") <= F.col(limit_column)).drop("_tier")
