"""Extension points for user-defined map, reduce and partition logic. Errors in user code fail the job.

Three forms are supported, from fastest to most flexible: column expressions, which run in the JVM; vectorized
functions over Arrow batches; and row-at-a-time functions, which receive each row as a dict.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from typing import Any, Generic, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from linemill.functions.buckets import checked_bucket

ROWS_PER_BATCH = 10_000
MAX_OPEN_STATES = 100_000

Record = dict[str, Any]
State = TypeVar("State")


@dataclass(frozen=True)
class Fold(Generic[State]):
    """A user-defined aggregation that supports partial aggregation.

    ``start`` creates an empty state, ``add`` updates a state with one row, ``merge`` combines two states, and
    ``finish`` converts the final state to the output values. Rows and states arrive in no particular order,
    and states must be picklable.
    """

    start: Callable[[], State]
    add: Callable[[State, Record], State]
    merge: Callable[[State, State], State]
    finish: Callable[[State], Sequence[Any]]


@dataclass(frozen=True)
class BatchMap:
    """A vectorized ``function`` that maps an Arrow batch to a table or batch with any number of rows."""

    function: Callable[[pa.RecordBatch], pa.Table | pa.RecordBatch]


@dataclass(frozen=True)
class BatchFold:
    """An aggregation with a vectorized map-side combine step.

    ``combine`` pre-aggregates one batch into rows of ``partial_schema``, which includes the keys. ``merge`` holds the
    aggregate expressions that compute the output values from each key's partial rows.
    """

    combine: Callable[[pa.RecordBatch], pa.Table | pa.RecordBatch]
    partial_schema: StructType | str
    merge: Sequence[Column]


MapLogic = Column | BatchMap | Callable[[Record], Iterable[Sequence[Any]]]
ReduceLogic = Sequence[Column] | BatchFold | Fold


def flat_map(df: DataFrame, mapper: MapLogic, schema: StructType | str) -> DataFrame:
    """Map each row to zero or more rows, whose values are matched to the columns of ``schema`` by position.

    ``mapper`` is an array-of-structs expression, a ``BatchMap``, or a function from a row to tuples.
    """
    schema = _to_struct_type(schema)
    if isinstance(mapper, Column):
        return _conform_to_schema(df.select(F.inline(mapper)), schema.fields)
    if isinstance(mapper, BatchMap):
        return _map_batches(df, mapper.function, schema)
    return _map_records(
        df,
        lambda records: (out for record in records for out in mapper(record)),
        schema,
    )


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    fold: ReduceLogic,
    schema: StructType | str,
    max_open_states: int = MAX_OPEN_STATES,
) -> DataFrame:
    """Aggregate to one row per key, with the key columns followed by the columns of ``schema``.

    ``fold`` is one aggregate expression per column, a ``BatchFold`` or a ``Fold``. Every form combines rows map-side
    and shuffles only partial states, so a heavily skewed key costs no more than any other.
    """
    if isinstance(fold, Fold):
        return _fold_records(df, keys, fold, schema, max_open_states)
    if isinstance(fold, BatchFold):
        df = flat_map(df, BatchMap(fold.combine), fold.partial_schema)
        fold = fold.merge
    return _conform_to_schema(
        df.groupBy(*keys).agg(*fold),
        [*df.select(*keys).schema, *_to_struct_type(schema)],
    )


def assign_buckets(df: DataFrame, bucket_expr: Column, n_buckets: int) -> DataFrame:
    """Add ``bucket`` from ``bucket_expr``, an expression or Pandas UDF with values from 0 to ``n_buckets - 1``."""
    return df.withColumn("bucket", checked_bucket(bucket_expr, n_buckets))


def _fold_records(
    df: DataFrame,
    keys: Sequence[str],
    fold: Fold,
    schema: StructType | str,
    max_open_states: int,
) -> DataFrame:
    """Aggregate rows with ``fold``, flushing a task's partial states whenever it holds ``max_open_states`` keys.

    Keys are compared in Python, so they must be scalars other than NaN.
    """
    key_fields = df.select(*keys).schema.fields

    def get_key(record: Record) -> tuple:
        return tuple(map(record.get, keys))

    def combine_records(records: Iterator[Record]) -> Iterator[tuple]:
        states = {}
        for record in records:
            key = get_key(record)
            states[key] = fold.add(
                states[key] if key in states else fold.start(), record
            )
            if len(states) >= max_open_states:
                yield from _serialize_states(states)
                states = {}
        yield from _serialize_states(states)

    def merge_states(records: Iterator[Record]) -> Iterator[tuple]:
        for key, partials in groupby(records, get_key):
            state = reduce(
                fold.merge, (pickle.loads(partial["_state"]) for partial in partials)
            )
            yield *key, *fold.finish(state)

    partial_states = _map_records(
        df,
        combine_records,
        StructType([*key_fields, StructField("_state", BinaryType())]),
    )
    sorted_states = partial_states.repartition(*keys).sortWithinPartitions(*keys)
    return _map_records(
        sorted_states,
        merge_states,
        StructType([*key_fields, *_to_struct_type(schema).fields]),
    )


def _conform_to_schema(df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    return df.toDF(*[field.name for field in fields]).to(StructType(list(fields)))


def _map_batches(df: DataFrame, func: Callable, schema: StructType) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = pa.table(func(batch)).rename_columns(arrow_schema.names)
            yield from result.cast(arrow_schema).to_batches(ROWS_PER_BATCH)

    return df.mapInArrow(map_partition, schema)


def _serialize_states(states: dict[tuple, Any]) -> Iterator[tuple]:
    return ((*key, pickle.dumps(state)) for key, state in states.items())


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _iter_records(batch: pa.RecordBatch) -> Iterator[Record]:
    names = batch.schema.names
    return (
        dict(zip(names, values))
        for values in zip(*map(_to_python_values, batch.columns))
    )


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list, going through NumPy where that is lossless, as it is several times faster."""
    if pa.types.is_string(column.type) or (
        pa.types.is_integer(column.type) and not column.null_count
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _map_records(
    df: DataFrame,
    func: Callable[[Iterator[Record]], Iterator[Sequence[Any]]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition through ``func``, holding one input batch and one output batch in memory at a time."""
    schema = _to_struct_type(schema)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(record for batch in batches for record in _iter_records(batch))
        while chunk := list(islice(results, ROWS_PER_BATCH)):
            columns = [list(column) for column in zip(*chunk, strict=True)]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)
