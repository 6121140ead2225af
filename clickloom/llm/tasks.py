"""Helpers for passing texts and models to Python workers and processing them in bounded-size batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.llm.arrays import lengths_to_offsets, runs
from clickloom.llm.documents import to_utf8_bytes
from clickloom.session import ship_library_with_tasks

# Bytes of text processed at a time in Python. Arrays derived from a slice this size still fit the CPU cache reasonably well.
SLICE_BYTES = 2 << 20


def with_text_results(
    docs: DataFrame,
    compute_fn: Callable[..., Mapping[str, Any]],
    schema: str,
    *extra_inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed from the full texts by an Arrow UDF, without a shuffle.

    ``compute_fn`` receives about ``slice_bytes`` of texts as a list of bytes, followed by one Arrow array per
    extra input, and returns one array per output column. No other column of ``docs`` leaves the JVM.
    """
    ship_library_with_tasks()
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    @F.arrow_udf(result_type)
    def text_results(*columns: pa.Array) -> pa.Array:
        results = []
        for start, length in iter_slices(columns[0], slice_bytes):
            texts, *extra_arrays = (column.slice(start, length) for column in columns)
            result_batch = pa.record_batch(
                dict(compute_fn(texts.to_pylist(), *extra_arrays))
            )
            results.append(
                result_batch.select(arrow_schema.names)
                .cast(arrow_schema)
                .to_struct_array()
            )
        _release_freed_memory()
        return pa.concat_arrays(results)

    # explode() blocks predicate pushdown, so a downstream filter cannot cause the UDF to be evaluated twice.
    struct_col = _unique_column_name(docs, "results")
    result_df = docs.withColumn(
        struct_col, F.explode(F.array(text_results(to_utf8_bytes(), *extra_inputs)))
    )
    return (
        result_df.drop(*result_type.names)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )


def share[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a bounded-size value, including its class's code, and return a getter for tasks to call."""
    ship_library_with_tasks()
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    cache = []

    def get_value() -> T:
        if not cache:
            cache.append(pickle.loads(broadcast.value))
        return cache[0]

    return get_value


def iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[tuple[int, int]]:
    """Yield (first row, row count) for each run of texts that start in the same ``slice_bytes``-byte range."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return zip(*(values.tolist() for values in runs(starts // slice_bytes)))


def drop_consecutive_duplicates(batch: pa.RecordBatch, *columns: str) -> pa.RecordBatch:
    """Drop rows that equal the previous row in ``columns``. These columns must not contain nulls."""
    is_changed = reduce(
        pc.or_,
        (pc.not_equal(batch[column][1:], batch[column][:-1]) for column in columns),
    )
    return (
        batch.filter(pa.concat_arrays([pa.array([True]), is_changed]))
        if is_changed.false_count
        else batch
    )


def whole_groups(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` to about ``target_bytes`` per batch, never splitting a key across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        group_starts, _ = runs(keys)
        split_indices, _ = runs(
            group_starts * (4 * batch.nbytes) // (len(batch) * target_bytes)
        )
        for start, length in zip(
            group_starts[split_indices],
            np.diff(group_starts[split_indices], append=len(batch)),
        ):
            if (
                sum(chunk.nbytes for chunk in buffered) >= target_bytes
                and buffered[-1][key][-1].as_py() != keys[start]
            ):
                yield pa.concat_batches(buffered)
                buffered = []
            buffered.append(batch.slice(start, length))
    if buffered:
        yield pa.concat_batches(buffered)


def _release_freed_memory() -> None:
    """Release unused pool memory. Workers are reused across tasks and would otherwise hold memory other stages need."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
