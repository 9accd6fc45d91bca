"""Apply a Python function to a text column as an Arrow UDF, with bounded memory use."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from linemill.functions.columns import ColumnLike
from linemill.llm.corpus import text_or_empty

TEXT_BATCH_SIZE = 256
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 1024**2


def apply_text_udf(
    func: Callable[[str], Any], return_type: str, text: ColumnLike = "text"
) -> Column:
    """Return a column of ``func(text)`` with the SQL type ``return_type``.

    Null text is passed as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD. Only a small batch of
    texts and results is held as Python objects at a time. Any model captured by ``func`` is serialised with it, and
    Spark broadcasts it once per executor.

    Each Arrow batch is copied several times off-heap, and Spark's default batch size is tuned for narrow rows. This
    function therefore lowers the session's ``spark.sql.execution.arrow.maxBytesPerBatch``, unless it is already set.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for start in range(0, len(texts), TEXT_BATCH_SIZE):
            batch = texts.slice(start, TEXT_BATCH_SIZE).to_pylist()
            results.append(pa.array([func(value) for value in batch], arrow_type))
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so the optimizer does not inline it into a later filter and evaluate it twice.
    return F.arrow_udf(apply, spark_type).asNondeterministic()(
        F.make_valid_utf8(text_or_empty(text))
    )
