"""Parse mobile gateway logs and aggregate traffic by phone, region and host.

Each line has tab-separated ID, phone, IP, host, upload bytes, download bytes and status fields. A missing host
produces two empty fields instead of one, so the numeric fields are indexed from the end of the line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.buckets import hash_bucket, prefix_bucket
from linemill.functions.columns import ColumnLike, as_column
from linemill.functions.numbers import checked_add, checked_sum, parse_integer
from linemill.functions.text import ascii_lower, split_fields
from linemill.operators.joins import lookup_join
from linemill.operators.ordered import descending_key, add_row_numbers
from linemill.operators.ranking import top_per_group
from linemill.operators.validation import (
    VERDICT_OK,
    filter_valid_rows,
    add_columns_without_pushdown,
    is_valid_row,
)
from linemill.scratch import checkpoint

# Region buckets: one per phone prefix listed here, plus a default bucket for all other phones.
REGION_BY_PREFIX = {"136": 0, "137": 1, "138": 2, "139": 3}
OTHER_REGION = 4
N_REGIONS = 5
PREFIX_LENGTH = 3

# A line with fewer fields can still be valid, but its IP and host are ambiguous and are set to null.
FULL_RECORD_FIELDS = 7
SUCCESS_STATUS = 200
UNKNOWN_PROVINCE = "unknown"

SUMMARY_SCHEMA = "phone string, up_flow bigint, down_flow bigint, sum_flow bigint"


def validate_traffic(lines: DataFrame, min_phone_length: int = 0) -> DataFrame:
    """Parse the ``line`` column and append the typed fields and a validation ``verdict``.

    The fields are ``record_id``, ``phone``, ``ip``, ``host``, the three flow columns and ``status``.
    The verdict is the first match among ``null_line``, ``too_few_fields``, ``bad_up``, ``bad_down``,
    ``short_phone`` and ``ok``.
    """
    split = F.col("_split")
    parsed = add_columns_without_pushdown(
        lines.withColumn("_split", split_fields("line", "\t")),
        split.alias("_fields"),
        parse_integer(F.try_element_at(split, F.lit(-3))).alias("up_flow"),
        parse_integer(F.try_element_at(split, F.lit(-2))).alias("down_flow"),
    )
    fields = F.col("_fields")
    phone = F.get(fields, 1)
    status = F.try_element_at(fields, F.lit(-1))
    verdict = (
        F.when(F.col("line").isNull(), "null_line")
        .when(F.size(fields) < 3, "too_few_fields")
        .when(F.col("up_flow").isNull(), "bad_up")
        .when(F.col("down_flow").isNull(), "bad_down")
        .when(F.length(phone) < min_phone_length, "short_phone")
        .otherwise(VERDICT_OK)
    )

    def get_optional_field(index: int) -> Column:
        return F.when(
            F.size(fields) >= FULL_RECORD_FIELDS,
            F.nullif(F.get(fields, index), F.lit("")),
        )

    return parsed.withColumn("verdict", verdict).select(
        *lines.columns,
        F.trim(F.get(fields, 0)).alias("record_id"),
        phone.alias("phone"),
        get_optional_field(2).alias("ip"),
        get_optional_field(3).alias("host"),
        "up_flow",
        "down_flow",
        F.when(is_valid_row(), checked_add("up_flow", "down_flow")).alias("sum_flow"),
        F.when(status.rlike(r"\A[0-9]{3}\z"), status.cast("int")).alias("status"),
        "verdict",
    )


def parse_traffic(
    lines: DataFrame, strict: bool = False, min_phone_length: int = 0
) -> DataFrame:
    """Replace ``line`` with its typed fields. Invalid lines are dropped, or fail the job in strict mode."""
    return filter_valid_rows(validate_traffic(lines, min_phone_length), strict)


def parse_regional_records(lines: DataFrame) -> DataFrame:
    """Parse traffic lines, keeping records whose phone number is long enough to have a region prefix."""
    return parse_traffic(lines, min_phone_length=PREFIX_LENGTH)


def region_bucket(phone: ColumnLike = "phone") -> Column:
    """Map a phone number to its region bucket by prefix."""
    return prefix_bucket(phone, REGION_BY_PREFIX, OTHER_REGION, PREFIX_LENGTH)


def normalized_host() -> Column:
    """Normalize ``host`` for comparison by lowercasing it and replacing null with an empty string."""
    return F.coalesce(ascii_lower("host"), F.lit(""))


def is_failed_request() -> Column:
    """Return true for any status other than ``SUCCESS_STATUS``, including an unparseable (null) status."""
    return ~F.col("status").eqNullSafe(SUCCESS_STATUS)


def flow_struct(up: ColumnLike, down: ColumnLike) -> Column:
    """Build a struct of ``up_flow``, ``down_flow`` and their total, ``sum_flow``."""
    up, down = as_column(up), as_column(down)
    return F.struct(
        up.alias("up_flow"),
        down.alias("down_flow"),
        checked_add(up, down).alias("sum_flow"),
    )


def flow_aggregates() -> list[Column]:
    """Return the ``up_flow``, ``down_flow`` and ``sum_flow`` aggregates. A 64-bit overflow fails the job."""
    totals = flow_struct(checked_sum("up_flow"), checked_sum("down_flow"))
    return [totals[name].alias(name) for name in ("up_flow", "down_flow", "sum_flow")]


def traffic_summary(records: DataFrame) -> DataFrame:
    """Sum upload, download and total bytes per phone, regardless of status. Supports batch and streaming input."""
    return records.groupBy("phone").agg(*flow_aggregates())


def summarize_with_bad_lines(
    validated: DataFrame, *source_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Return the summary and invalid lines in one pass. ``n_lines`` counts duplicate invalid lines per source."""
    measures = {
        name: F.when(is_valid_row(), F.col(name)).otherwise(0)
        for name in ("up_flow", "down_flow")
    }
    bad_line = F.when(~is_valid_row(), F.struct(*source_cols, "verdict", "line")).alias(
        "bad"
    )
    aggregated = checkpoint(
        validated.withColumns(measures)
        .groupBy("phone", bad_line)
        .agg(*flow_aggregates(), F.count("*").alias("n_lines"))
    )
    is_bad = F.col("bad").isNotNull()
    return aggregated.filter(~is_bad).drop("bad", "n_lines"), aggregated.filter(
        is_bad
    ).select("bad.*", "n_lines")


def rank_by_total(summary: DataFrame) -> DataFrame:
    """Rank the phones in a materialized summary by descending ``sum_flow`` and sort by that ``position``."""
    return add_row_numbers(
        summary, [], [descending_key("sum_flow"), "phone"]
    ).sortWithinPartitions("position")


def top_phones_per_region(records: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` phones by total traffic in each region ``bucket``."""
    phone_totals = traffic_summary(records).select(
        region_bucket().alias("bucket"), "phone", "sum_flow"
    )
    top_phones = top_per_group(
        phone_totals, ["bucket"], [F.desc("sum_flow"), "phone"], k
    )
    return top_phones.select("bucket", "position", "phone", "sum_flow")


def with_province(phones: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``province`` to distinct ``phone`` rows by longest prefix match, defaulting to ``unknown``.

    Each phone is truncated to every prefix length in the lookup table, turning the prefix match into an equi-join.
    """
    prefix_lengths = prefixes.agg(F.collect_set(F.length("phone_prefix"))).scalar()
    candidates = phones.withColumn("lengths", prefix_lengths).withColumn(
        "length", F.explode_outer("lengths")
    )
    candidates = candidates.select(
        *phones.columns, F.left("phone", "length").alias("phone_prefix")
    )
    matched_length = F.when(F.col("province").isNotNull(), F.length("phone_prefix"))
    return (
        lookup_join(candidates, prefixes, ["phone_prefix"], "left")
        .groupBy(*phones.columns)
        .agg(
            F.coalesce(
                F.max_by("province", matched_length), F.lit(UNKNOWN_PROVINCE)
            ).alias("province")
        )
    )


def traffic_by_host(records: DataFrame) -> DataFrame:
    """Aggregate requests, distinct phones, bytes and failed requests per host."""
    return records.groupBy(normalized_host().alias("host")).agg(
        F.count("*").alias("n_records"),
        F.count_distinct("phone").alias("n_phones"),
        checked_sum("up_flow").alias("up_flow"),
        checked_sum("down_flow").alias("down_flow"),
        F.count_if(is_failed_request()).alias("n_failed"),
    )


def partition_balance(records: DataFrame) -> DataFrame:
    """Compare how ``prefix`` and ``hash`` partitioning distribute phones and records across the region buckets."""
    phone_counts = records.groupBy("phone").agg(F.count("*").alias("n_records"))

    def explode_schemes(by_prefix: Column, by_hash: Column) -> Column:
        schemes = F.create_map(F.lit("prefix"), by_prefix, F.lit("hash"), by_hash)
        return F.explode(schemes).alias("scheme", "bucket")

    assignments = phone_counts.select(
        explode_schemes(region_bucket(), hash_bucket("phone", N_REGIONS)), "n_records"
    )
    bucket_id = F.col("id").cast("int")
    all_buckets = records.sparkSession.range(N_REGIONS, numPartitions=1).select(
        explode_schemes(bucket_id, bucket_id)
    )
    return (
        assignments.unionByName(all_buckets, allowMissingColumns=True)
        .groupBy("scheme", "bucket")
        .agg(
            F.count("n_records").alias("n_phones"),
            F.sum("n_records").alias("n_records"),
            F.max("n_records").alias("largest_phone_records"),
        )
        .fillna(0)
    )
