"""Helpers for running NumPy and Arrow code in Spark tasks on size-limited batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.columns import text_or_empty
from spokeflow.sources.folders import write_bytes
from spokeflow.sources.scratch import scratch_path

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
SLICE_BYTES = 3 << 20
BYTES_PER_ROW = 64

_contexts_with_library = WeakSet()
_distribution_lock = Lock()


def _distribute_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application.

    Skipped if the library was loaded from an archive, since spark-submit has already distributed it.
    """
    package_dir = Path(__file__).parents[1]
    with _distribution_lock:
        if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{scratch_path(spark, package_dir.name)}.zip"
        write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _contexts_with_library.add(spark.sparkContext)


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session to run this library's Python tasks.

    Caps the Arrow batch size unless the session already sets a limit. By default a batch holds up to 64 MB of text,
    and the JVM and Python keep several off-heap copies of it.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _distribute_library(spark)


def _with_memory_cleanup[T](results: Iterable[T]) -> Iterator[T]:
    """Yield `results`, then release unused Arrow memory so reused workers don't retain earlier tasks' peak usage."""
    yield from results
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return one or more consecutive slices, each with a total size below `limit` excluding its first item."""
    split_indices = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices.tolist(), len(sizes)])
    )


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Return slices of whole texts, sized to limit the memory used by per-word arrays."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy() + BYTES_PER_ROW, SLICE_BYTES
    )


def apply_text_udf(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    input_col: Column | None = None,
) -> Column:
    """Return a column that applies `func` to slices of the text in `docs`, or of the non-null `input_col` if given."""
    prepare_workers(docs.sparkSession)

    @F.arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _with_memory_cleanup(
            func(texts[row_slice])
            for texts in batches
            for row_slice in slice_texts(texts)
        )

    return apply_to_slices(text_or_empty() if input_col is None else input_col)


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `transform` with `mapInArrow`, handling worker setup and memory cleanup."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: _with_memory_cleanup(transform(batches)), schema
    )


def group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal `keys`, which must be non-null integer columns."""
    key_changes = [
        column[1:] != column[:-1] for column in (batch[key].to_numpy() for key in keys)
    ]
    return np.flatnonzero(np.r_[True, np.logical_or.reduce(key_changes)])


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    batch_rows: int,
) -> DataFrame:
    """Repartition `df` by `keys` and apply `transform` to complete groups, about `batch_rows` rows at a time.

    Unlike a grouped map, this has no per-group overhead. The caller must ensure that each group fits in memory.
    """

    def transform_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in filter(len, batches):
            buffered.append(batch)
            if sum(map(len, buffered)) >= batch_rows:
                combined = pa.concat_batches(buffered)
                last_group_start = int(group_starts(combined, keys)[-1])
                buffered = [combined[last_group_start:]]
                if last_group_start:
                    yield from transform(combined[:last_group_start])
        if buffered:
            yield from transform(pa.concat_batches(buffered))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), transform_groups, schema
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data bytes and value offsets. The inverse of `unpack_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
