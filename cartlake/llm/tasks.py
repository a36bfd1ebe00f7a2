"""Helpers for running NumPy and Arrow code on size-bounded chunks inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlake.session import set_defaults

# Lower Spark's 64 MB default, since each task holds several copies of a batch across the JVM and Python.
_ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "12m"}
CHUNK_BYTES = 2 * 2**20
_ROW_BYTES = 16
_BLOCK_LENGTH = 2**13
# Above this many tasks, arrays are summed with a two-stage aggregation.
FAN_IN = 1024

Columns = Mapping[str, object]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], by: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks whose string or list column ``by`` exceeds ``size`` bytes by at most one row."""
    for batch in filter(len, batches):
        column = batch[by]
        if pa.types.is_nested(column.type):
            sizes = 8 * pc.list_value_length(column).fill_null(0).to_numpy().astype(
                np.int64
            )
        else:
            sizes = pc.binary_length(column).fill_null(0).to_numpy()
        starts = np.unique(
            sizes_to_offsets(sizes + _ROW_BYTES)[:-1] // size, return_index=True
        )[1]
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    by: str = "text",
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of ``df`` to the columns returned by ``func``, which may have any number of rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, by, size):
            yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)

    set_defaults(df.sparkSession, _ARROW_DEFAULTS)
    return df.mapInArrow(process_batches, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    added_schema: str,
    by: str = "text",
) -> DataFrame:
    """Replace text column ``by`` with the ``added_schema`` columns, row for row. Nulls are passed as empty strings."""
    passthrough_fields = [field for field in df.schema if field.name != by]

    def add_columns(chunk: pa.RecordBatch) -> Columns:
        return {field.name: chunk[field.name] for field in passthrough_fields} | dict(
            func(chunk[by].fill_null(""))
        )

    return map_chunks(
        df,
        add_columns,
        StructType([*passthrough_fields, *StructType.fromDDL(added_schema)]),
        by,
    )


def sum_over_tasks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of a fixed ``shape`` that ``func`` computes from each task's text chunks.

    The arrays are split into blocks and summed through a shuffle, so the driver collects only one array.
    """
    schema = "block long, numbers binary"

    def serialize_block(offset: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {"block": [offset], "numbers": [values.astype(np.float32).tobytes()]}
        )

    def compute_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = func(iter_chunks(batches)).ravel()
        for offset in range(0, len(values), _BLOCK_LENGTH):
            if (block := values[offset : offset + _BLOCK_LENGTH]).any():
                yield serialize_block(offset, block)

    def sum_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for offset, values in zip(batch["block"].to_pylist(), batch["numbers"]):
                sums[offset] = sums.get(offset, np.float64(0)) + np.frombuffer(
                    values.as_buffer(), np.float32
                )
        return (serialize_block(offset, values) for offset, values in sums.items())

    set_defaults(df.sparkSession, _ARROW_DEFAULTS)
    blocks = df.mapInArrow(compute_blocks, schema)
    total = np.zeros(shape, np.float32)
    if df.rdd.getNumPartitions() > FAN_IN:
        grouped = blocks.withColumn("tasks", floor(spark_partition_id() / FAN_IN))
        blocks = grouped.repartition("block", "tasks").mapInArrow(sum_blocks, schema)
    for offset, values in (
        blocks.repartition("block").mapInArrow(sum_blocks, schema).collect()
    ):
        total.reshape(-1)[offset : offset + _BLOCK_LENGTH] = np.frombuffer(
            values, np.float32
        )
    return total


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``start, ..., start + size - 1`` into flat arrays of range indices and values."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return range_indices, np.arange(len(range_indices)) + np.repeat(
        starts - sizes_to_offsets(sizes)[:-1], sizes
    )


def build_list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists. The values must already be sorted by parent index."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(parent_indices, minlength=num_lists)), values
    )
