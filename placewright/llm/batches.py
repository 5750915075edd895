"""Helpers for applying vectorized functions to a column's Arrow batches in slices of bounded size."""

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from placewright.session import pickle_modules_by_value

BatchFunction = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]

SLICE_SIZE = 1 << 20


def register_pickle_by_value() -> None:
    """Serialize this package's code with each task, so it does not need to be installed on executors."""
    pickle_modules_by_value(sys.modules[__package__])


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def with_batch_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    make_batch_func: Callable[[], BatchFunction],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in `schema`, computed from a string or array column without a shuffle.

    Each task calls `make_batch_func` once to get a function that maps a slice of the input to one array per new
    column. Only `input_col` is sent to the Python workers.
    """
    register_pickle_by_value()
    result_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_func = None
        for batch in batches:
            batch_func = batch_func or make_batch_func()
            for values in iter_slices(batch, slice_size):
                yield pa.StructArray.from_arrays(
                    batch_func(values), result_type.names
                ).cast(pa.struct(arrow_fields))

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with releasing_memory():
            yield from process_batches(batches)

    # The UDF is marked nondeterministic only to stop Catalyst from inlining it into later filters and recomputing it.
    return with_struct_fields(
        df, F.arrow_udf(compute_columns, result_type).asNondeterministic()(input_col)
    )


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Release freed memory to the OS after the block. Long-lived workers would otherwise stay at peak memory usage."""
    yield
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield slices of whole strings or lists, each with at most `slice_size` bytes or elements after its first value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // slice_size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    ):
        yield values[start:end]


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and zero-based offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices_and_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within its run, given the run lengths."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
