"""Helpers for running NumPy and Arrow code in Spark tasks on bounded-size chunks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from importlib import resources
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywatch.llm.kernels.ragged import (
    Ragged,
    batches_by_weight,
    run_offsets,
    as_signed,
)
from tallywatch.sources import scratch_folder
from tallywatch.sources.files import FileSystem

# Output data keyed by column name. Omitted schema columns are filled with nulls.
Columns = Mapping[str, np.ndarray | pa.Array | list]

# Intermediate arrays take tens of times as much memory as their input text.
CHUNK_BYTES = 1 << 20

# Per-row overhead added to the text size, which caps the row count in chunks of short texts.
_ROW_BYTES = 512

# With Spark's 64 MB default, each task holds several times that amount off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * CHUNK_BYTES

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SLICES_SCHEMA = "slice int, addends binary"
_SLICE_LENGTH = 1 << 11

_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``func`` once per partition with an iterator over its record batches."""
    to_batch = _prepare_session(df.sparkSession, schema)
    return df.mapInArrow(lambda batches: map(to_batch, func(batches)), schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``, whose rows must have a ``text`` value."""
    return map_batches(df, lambda batches: map(func, iter_text_chunks(batches)), schema)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of up to ``CHUNK_BYTES`` of text; a longer text gets its own."""
    # Freeing a block this large makes the C allocator reuse memory across chunks.
    np.empty(30 << 20, np.uint8)
    for batch in batches:
        weights = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        yield from (batch[rows] for rows in batches_by_weight(weights, CHUNK_BYTES))


def pack(buckets: np.ndarray, **fields: np.ndarray) -> Columns:
    """Pack records into one row per ``bucket``, serializing each field as a binary column.

    Shuffles have a per-row overhead, so packing makes small records much cheaper to shuffle.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(buckets[order])
    packed = {
        n: Ragged(v.take(order, axis=0), offsets).to_bytes() for n, v in fields.items()
    }
    return {"bucket": buckets[order[offsets[:-1]]], **packed}


def unpack(column: pa.ChunkedArray, dtype) -> np.ndarray:
    """Deserialize a binary column produced by :func:`pack` into a single array."""
    parts = [Ragged.from_bytes(chunk, dtype).values for chunk in column.chunks]
    return np.concatenate([np.empty(0, dtype), *parts])


def map_buckets(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    beside: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func`` to each ``bucket`` as an Arrow table, cogrouped with ``beside`` if given.

    The caller must use enough buckets for each one to fit in memory.
    """
    to_batch = _prepare_session(df.sparkSession, schema)
    grouped = df.groupBy("bucket")
    if beside is None:
        return grouped.applyInArrow(
            lambda table: pa.table(to_batch(func(table))), schema
        )
    cogrouped = grouped.cogroup(beside.groupBy("bucket"))
    return cogrouped.applyInArrow(
        lambda left, right: pa.table(to_batch(func(left, right))), schema
    )


def as_slices(partial_sum: np.ndarray) -> Columns:
    """Split a task's partial sum into rows for :func:`sum_slices`, skipping all-zero slices."""
    flat = partial_sum.reshape(-1)
    slices = Ragged(flat, np.append(np.arange(0, len(flat), _SLICE_LENGTH), len(flat)))
    nonzero_ids = np.flatnonzero([part.any() for part in slices])
    return {"slice": nonzero_ids, "addends": slices.to_bytes().take(nonzero_ids)}


def sum_slices(
    slices: DataFrame,
    shape: int | tuple[int, ...],
    dtype,
    finalize: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Sum per-task arrays of ``dtype`` in 64-bit precision, collecting only the total.

    ``finalize`` must be element-wise. It is applied to the sum on the executors.
    """
    zero = np.zeros(1, np.float64 if np.issubdtype(dtype, np.floating) else np.int64)

    def sum_partition(batches):
        sums = {}
        for batch in batches:
            addends = Ragged.from_bytes(batch["addends"], dtype)
            for slice_id, part in zip(batch["slice"].to_pylist(), addends):
                sums[slice_id] = sums.get(slice_id, zero) + part
        yield {
            "slice": list(sums),
            "addends": [finalize(part).tobytes() for part in sums.values()],
        }

    partial_sums = (
        slices.select("slice", "addends")
        .where("slice IS NOT NULL")
        .repartition("slice")
    )
    total = np.full(shape, finalize(zero))
    for slice_id, part in map_batches(
        partial_sums, sum_partition, SLICES_SCHEMA
    ).collect():
        start = slice_id * _SLICE_LENGTH
        total.reshape(-1)[start : start + _SLICE_LENGTH] = np.frombuffer(
            part, total.dtype
        )
    return total


def sum_over_texts(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape,
    dtype,
) -> np.ndarray:
    """Aggregate ``df`` into a fixed-size array, calling ``accumulate(array, chunk)`` per chunk."""

    def aggregate_partition(batches):
        total = np.zeros(shape, dtype)
        for chunk in iter_text_chunks(batches):
            accumulate(total, chunk)
        yield as_slices(total)

    return sum_slices(map_batches(df, aggregate_partition, SLICES_SCHEMA), shape, dtype)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each write in this context as soon as the write completes.

    Otherwise they remain until the next JVM garbage collection, which may be 30 minutes away.
    """
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous)


def _prepare_session(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    """Configure the session, ship this package to executors and return an output batch builder."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    if spark.sparkContext not in _initialized_contexts:
        path = f"{scratch_folder(spark, 'code')}.zip"
        FileSystem(spark, path).create_bytes(path, _zip_library())
        spark.sparkContext.addPyFile(path)
        _initialized_contexts.add(spark.sparkContext)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def to_batch(columns: Columns) -> pa.RecordBatch:
        nulls = pa.nulls(len(next(iter(columns.values()))))
        arrays = [
            _to_arrow_array(columns.get(field.name, nulls), field.type)
            for field in fields
        ]
        return pa.record_batch(arrays, fields)

    return to_batch


def _to_arrow_array(
    values: np.ndarray | pa.Array | list, dtype: pa.DataType
) -> pa.Array:
    if isinstance(values, list):
        return pa.array(values, dtype)
    return (
        pa.array(as_signed(values)) if isinstance(values, np.ndarray) else values
    ).cast(dtype)


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    folders = [("tallywatch", resources.files("tallywatch"))]
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{path}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
    return buffer.getvalue()
