"""Per-phone and per-host queries on ``traffic_log``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.numbers import checked_add
from linemill.jobs.traffic import audit_traffic_log, rank_traffic, split_by_province
from linemill.models.failures import fit_failure_model, score_failures
from linemill.models.segments import segment_phones
from linemill.operators.custom import reduce_groups
from linemill.plans import traffic
from linemill.scratch import new_scratch_path
from linemill.sources.sinks import write_partitioned, write_rows
from linemill.sources.tables import load_table
from linemill.sources.tsv import read_output

VALIDATED_LINES_SQL = """
    SELECT *, fields[2] AS phone,
           CASE WHEN regexp_full_match(fields[-3], '[+-]?[0-9]+') THEN TRY_CAST(fields[-3] AS BIGINT) END
               AS up_flow,
           CASE WHEN regexp_full_match(fields[-2], '[+-]?[0-9]+') THEN TRY_CAST(fields[-2] AS BIGINT) END
               AS down_flow
    FROM (SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS fields FROM traffic_log)
"""
RECORDS_SQL = f"""
    SELECT *, up_flow + down_flow AS sum_flow
    FROM ({VALIDATED_LINES_SQL}) WHERE up_flow IS NOT NULL AND down_flow IS NOT NULL
"""
REGIONAL_RECORDS_SQL = f"""
    SELECT *, coalesce(list_position(['136', '137', '138', '139'], left(phone, 3)) - 1, 4) AS bucket
    FROM ({RECORDS_SQL}) WHERE length(phone) >= 3
"""
FLOW_AGGREGATES_SQL = """
    CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow,
    CAST(sum(sum_flow) AS BIGINT) AS sum_flow
"""

PARSED_TRAFFIC_SQL = (
    f"SELECT file_name, line_no, phone, up_flow, down_flow FROM ({RECORDS_SQL})"
)


def traffic_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the phone number and the upload and download bytes from each valid log line."""
    return _load_records(spark, tables).select(
        "file_name", "line_no", "phone", "up_flow", "down_flow"
    )


FLOW_RECORDS_SQL = f"SELECT file_name, line_no, phone, up_flow, down_flow, sum_flow FROM ({RECORDS_SQL})"


def traffic_record(spark: SparkSession, tables: str) -> DataFrame:
    """Return each record with its struct of upload, download and total bytes flattened into columns."""
    flow_df = traffic_parse(spark, tables).withColumn(
        "flow", traffic.flow_struct("up_flow", "down_flow")
    )
    return flow_df.select("file_name", "line_no", "phone", "flow.*")


TRAFFIC_SUMMARY_SQL = (
    f"SELECT phone, {FLOW_AGGREGATES_SQL} FROM ({RECORDS_SQL}) GROUP BY phone"
)


def traffic_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Sum upload, download and total bytes per phone."""
    return traffic.traffic_summary(_load_records(spark, tables))


def tsv_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Write the per-phone summary as unquoted TSV and read it back."""
    return read_output(
        spark, _write_traffic_summary(spark, tables), traffic.SUMMARY_SCHEMA
    )


REGIONAL_SUMMARY_SQL = f"SELECT phone, bucket, {FLOW_AGGREGATES_SQL} FROM ({REGIONAL_RECORDS_SQL}) GROUP BY ALL"


def regional_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return each phone's traffic totals and regional bucket."""
    summary_df = traffic.traffic_summary(_load_regional_records(spark, tables))
    return summary_df.select(
        "phone",
        traffic.region_bucket().alias("bucket"),
        "up_flow",
        "down_flow",
        "sum_flow",
    )


SORTED_REGIONS_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY phone) AS position FROM ({REGIONAL_SUMMARY_SQL})
"""


def sorted_within_partitions(spark: SparkSession, tables: str) -> DataFrame:
    """Write the regional summary as one sorted partition per bucket and read it back with row positions."""
    summary_df = regional_summary(spark, tables)
    output_path = new_scratch_path(spark, "regions")
    write_partitioned(summary_df, output_path, "bucket", ["phone"])
    output_df = read_output(
        spark,
        output_path,
        traffic.SUMMARY_SCHEMA,
        partition="bucket int",
        numbered=True,
    )
    return output_df.select(*summary_df.columns, "position")


RANKED_PHONES_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY sum_flow DESC, phone) AS position FROM ({TRAFFIC_SUMMARY_SQL})
"""


def traffic_ranked_by_total(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all phones by descending total traffic, in a second job that reads the written summary."""
    output_path = new_scratch_path(spark, "ranking")
    rank_traffic(spark, _write_traffic_summary(spark, tables), output_path)
    return read_output(spark, output_path, f"{traffic.SUMMARY_SCHEMA}, position bigint")


TOP_PHONES_SQL = f"""
    SELECT bucket, CAST(row_number() OVER (PARTITION BY bucket ORDER BY sum_flow DESC, phone) AS INT) AS position,
           phone, sum_flow
    FROM ({REGIONAL_SUMMARY_SQL}) QUALIFY position <= 10
"""


def traffic_top_phones_per_bucket(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten phones by total traffic in each regional bucket."""
    return traffic.top_phones_per_region(_load_regional_records(spark, tables), k=10)


PROVINCE_TRAFFIC_SQL = f"""
    SELECT phone, coalesce(arg_max(province, length(phone_prefix)), 'unknown') AS province,
           up_flow, down_flow, sum_flow
    FROM ({TRAFFIC_SUMMARY_SQL}) LEFT JOIN phone_prefixes ON starts_with(phone, phone_prefix)
    GROUP BY ALL
"""


def traffic_by_province(spark: SparkSession, tables: str) -> DataFrame:
    """Write the per-phone summary partitioned by home province and read it back."""
    output_path = new_scratch_path(spark, "provinces")
    split_by_province(
        traffic_summary(spark, tables),
        load_table(spark, tables, "phone_prefixes"),
        output_path,
    )
    output_df = read_output(
        spark, output_path, traffic.SUMMARY_SCHEMA, partition="province string"
    )
    return output_df.select("phone", "province", "up_flow", "down_flow", "sum_flow")


HOST_TRAFFIC_SQL = f"""
    SELECT translate(if(len(fields) >= 7, fields[4], ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           count(*) AS n_records, count(DISTINCT phone) AS n_phones,
           CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow,
           count(*) FILTER (fields[-1] <> '200') AS n_failed
    FROM ({RECORDS_SQL}) GROUP BY host
"""


def traffic_by_host(spark: SparkSession, tables: str) -> DataFrame:
    """Count requests, distinct phones, bytes and failures per visited host."""
    return traffic.traffic_by_host(_load_records(spark, tables))


LOG_QUALITY_SQL = f"""
    SELECT file_name,
           CASE WHEN line IS NULL THEN 'null_line' WHEN len(fields) < 3 THEN 'too_few_fields'
                WHEN up_flow IS NULL THEN 'bad_up' WHEN down_flow IS NULL THEN 'bad_down'
                WHEN length(phone) < 3 THEN 'short_phone' ELSE 'ok' END AS verdict,
           count(*) AS n_lines, min(line_no) AS first_line_no
    FROM ({VALIDATED_LINES_SQL}) GROUP BY ALL
"""


def traffic_log_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Count lines by log file and validation result, and quarantine the invalid lines."""
    return audit_traffic_log(
        load_table(spark, tables, "traffic_log"), new_scratch_path(spark, "quarantine")
    )


KEY_HASH_SQL = """
    list_reduce(
        list_transform(regexp_extract_all(hex({key}), '..'), lambda x: (('0x' || x)::BIGINT + 128) % 256 - 128),
        lambda so_far, byte: (so_far * 31 + byte + 2147483648) % 2147483648, 1::BIGINT)
"""
PARTITION_BALANCE_SQL = f"""
    WITH phones AS (SELECT phone, bucket, count(*) AS n FROM ({REGIONAL_RECORDS_SQL}) GROUP BY ALL),
    placed AS (
        SELECT 'prefix' AS scheme, bucket, n FROM phones
        UNION ALL SELECT 'hash', {KEY_HASH_SQL.format(key="phone")} % 5, n FROM phones
        UNION ALL SELECT unnest(['prefix', 'hash']), range, NULL FROM range(5))
    SELECT scheme, CAST(bucket AS INT) AS bucket, count(n) AS n_phones,
           CAST(coalesce(sum(n), 0) AS BIGINT) AS n_records, coalesce(max(n), 0) AS largest_phone_records
    FROM placed GROUP BY ALL
"""


def partition_balance_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compare how evenly prefix and hash partitioning distribute phones and records across five partitions."""
    return traffic.partition_balance(_load_regional_records(spark, tables))


AGGREGATED_TRAFFIC_SQL = f"""
    SELECT phone, count(*) AS n_records, {FLOW_AGGREGATES_SQL}, max(sum_flow) AS max_flow
    FROM ({RECORDS_SQL}) GROUP BY phone
"""


def custom_reduce(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each phone's record count, sums and largest record with a custom reduce of aggregate expressions."""
    return reduce_groups(
        _load_records(spark, tables),
        keys=["phone"],
        fold=[
            F.count("*"),
            *traffic.flow_aggregates(),
            F.max(checked_add("up_flow", "down_flow")),
        ],
        schema="n_records bigint, up_flow bigint, down_flow bigint, sum_flow bigint, max_flow bigint",
    )


def phone_usage_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster phones into four segments by typical upload and download volume."""
    return segment_phones(_load_records(spark, tables), n_segments=4)


def traffic_failure_model(spark: SparkSession, tables: str) -> DataFrame:
    """Hold out every fifth line and predict its failure probability with a model trained on the rest."""
    records_df = _load_records(spark, tables)
    is_holdout = F.col("line_no") % 5 == 0
    scored_df = score_failures(
        fit_failure_model(records_df.filter(~is_holdout)), records_df.filter(is_holdout)
    )
    return scored_df.select(
        "file_name", "line_no", traffic.is_failed_request().alias("failed"), "score"
    )


def _load_records(spark: SparkSession, tables: str) -> DataFrame:
    return traffic.parse_traffic(load_table(spark, tables, "traffic_log"))


def _load_regional_records(spark: SparkSession, tables: str) -> DataFrame:
    return traffic.parse_regional_records(load_table(spark, tables, "traffic_log"))


def _write_traffic_summary(spark: SparkSession, tables: str) -> str:
    path = new_scratch_path(spark, "summary")
    write_rows(traffic_summary(spark, tables), path)
    return path
