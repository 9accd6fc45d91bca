"""Parse headerless TSV files into typed rows. Quotes, backslashes and spaces are treated as literal characters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

from linemill.functions.numbers import parse_integer
from linemill.functions.paths import unescape_path
from linemill.functions.text import split_literal
from linemill.operators.validation import (
    VERDICT_OK,
    filter_valid_rows,
    add_columns_without_pushdown,
    filter_rejected_rows,
)
from linemill.sources.folders import atomic_output_folder, require_complete
from linemill.sources.text import read_lines, read_numbered_lines

# The directory name that Spark uses for an empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def validate_tsv(lines: DataFrame, schema: str) -> DataFrame:
    """Parse lines into the ``schema`` columns and add a ``verdict``: ``ok``, ``wrong_field_count`` or ``bad_<column>``.

    Empty fields become null. Integers must be ASCII digits with an optional sign, within the range of their type.
    Other types accept any value that Spark can cast.
    """
    fields = StructType.fromDDL(schema).fields
    if conflicts := {field.name for field in fields} & {*lines.columns, "verdict"}:
        raise ValueError(
            f"The schema must not use the column names {sorted(conflicts)}"
        )
    raw_values = [
        F.nullif(F.get("_fields", index), F.lit("")) for index in range(len(fields))
    ]
    values = [
        _parse_field(raw_value, field.dataType).alias(field.name)
        for raw_value, field in zip(raw_values, fields)
    ]
    verdict = F.when(
        ~F.array_size("_fields").eqNullSafe(len(fields)), "wrong_field_count"
    )
    for raw_value, field in zip(raw_values, fields):
        verdict = verdict.when(
            raw_value.isNotNull() & F.col(field.name).isNull(), f"bad_{field.name}"
        )
    split_df = add_columns_without_pushdown(
        lines, split_literal("line", "\t").alias("_fields")
    )
    return (
        add_columns_without_pushdown(split_df, *values)
        .withColumn("verdict", verdict.otherwise(VERDICT_OK))
        .drop("_fields")
    )


def read_tsv(
    spark: SparkSession, path: str, schema: str, quarantine: str | None = None
) -> DataFrame:
    """Read TSV files and validate them against ``schema``.

    A malformed line fails the job unless ``quarantine`` specifies a new directory. In that case, malformed lines
    are written there with their file path and verdict, and excluded from the result.
    """
    validated = validate_tsv(read_lines(spark, path), schema)
    if quarantine is not None:
        with atomic_output_folder(spark, quarantine) as temp_path:
            filter_rejected_rows(validated, "file_path").write.parquet(temp_path)
    return filter_valid_rows(validated, strict=quarantine is None).drop("file_path")


def read_output(
    spark: SparkSession,
    path: str,
    schema: str,
    partition: str | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Read the text output of a completed job.

    Fields are parsed from the end of the line, so the first field may contain tabs. Empty strings are preserved.
    ``partition`` declares the output's partition column, such as ``"bucket int"``. ``numbered`` adds
    ``position``, the line number within each output directory.
    """
    require_complete(spark, path)
    first, *rest = StructType.fromDDL(schema).fields
    raw_values = split_literal("line", "\t")
    first_value = (
        F.array_join(F.slice(raw_values, 1, F.size(raw_values) - len(rest)), "\t")
        if rest
        else F.col("line")
    )
    columns = [first_value.cast(first.dataType).alias(first.name)]
    for index, field in enumerate(rest, start=-len(rest)):
        columns.append(
            F.element_at(raw_values, index).cast(field.dataType).alias(field.name)
        )
    if partition is not None:
        columns.append(extract_partition_value(partition))
    if numbered:
        return read_numbered_lines(spark, path).select(*columns, "position")
    return read_lines(spark, path).select(*columns)


def extract_partition_value(column_ddl: str) -> Column:
    """Parse a partition column, such as ``"bucket int"``, from the leading ``<name>=<value>`` in ``file_path``."""
    (field,) = StructType.fromDDL(column_ddl).fields
    escaped = F.substring_index(F.substring_index("file_path", "/", 1), "=", -1)
    value = F.when(escaped == HIVE_DEFAULT_PARTITION, "").otherwise(
        unescape_path(escaped)
    )
    return value.cast(field.dataType).alias(field.name)


def _parse_field(raw_value: Column, data_type: DataType) -> Column:
    return (
        parse_integer(raw_value, data_type)
        if isinstance(data_type, IntegralType)
        else raw_value.try_cast(data_type)
    )
