"""Helpers for ragged arrays and for running Python UDFs on text in size-limited batches."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Words are delimited by ASCII whitespace, consistent with `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BATCH_BYTES = 5 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Model = TypeVar("Model")


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return make_valid_utf8(coalesce(column, lit("")))


def make_batch_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on batches of a few megabytes of text.

    The first column holds the texts, which are never split; any other columns are passed alongside
    it. The UDF is marked nondeterministic only to stop the optimizer from duplicating it in a
    filter and evaluating it twice.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        batch_slices = bounded_slices(
            pc.binary_length(columns[0]).to_numpy(), BATCH_BYTES
        )
        result = pa.concat_arrays(
            [
                func(*(column[batch_slice] for column in columns))
                for batch_slice in batch_slices
            ]
        )
        # Workers are reused across jobs and would otherwise retain this job's peak memory.
        pa.default_memory_pool().release_unused()
        return result

    _limit_arrow_batch_bytes(SparkSession.active())
    apply.__name__ = func.__name__
    return arrow_udf(apply, result_type).asNondeterministic()


def make_row_udf(func: Callable, result_type: str) -> Callable[..., Column]:
    """Create a UDF with `make_batch_udf` that calls `func` on each row's Python values."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *(column.to_pylist() for column in columns)), arrow_type
        )

    apply.__name__ = func.__name__
    return make_batch_udf(apply, result_type)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Flat-map `func` over the Arrow record batches of `df`, a few megabytes at a time."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(batch)
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_bytes(df.sparkSession)
    apply.__name__ = func.__name__
    return df.mapInArrow(apply, schema)


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a model of bounded size and return a getter for the worker-local copy.

    cloudpickle serialises the model's class too; a plain broadcast needs it installed on workers.
    """
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(model)})

    def get_model() -> Model:
        if "packed" in broadcast.value:
            broadcast.value["model"] = cloudpickle.loads(broadcast.value.pop("packed"))
        return broadcast.value["model"]

    return get_model


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to fit within BATCH_BYTES, unless the session already sets a limit.

    With the 64 MB default, several copies of each batch are held in Python and off-heap memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES * 4 // 5)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`; oversized items get their own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment of `values`; segments may be empty."""
    return np.diff(sizes_to_offsets(values)[offsets])


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the segment offsets into `lists.flatten()`."""
    return sizes_to_offsets(lists.value_lengths().to_numpy())


class ChunkCache:
    """Caches a function's results for short strings, since most words in a corpus repeat."""

    def __init__(
        self,
        compute: Callable[[list[str]], pa.Array],
        capacity_bytes: int = 8 << 20,
        step_bytes: int = 1 << 17,
    ):
        self._compute = compute
        self._capacity_bytes = capacity_bytes
        self._step_bytes = step_bytes
        self._known = pa.array([], pa.large_string())
        self._results = compute([])

    def __call__(self, chunks: pa.Array) -> pa.Array:
        """Return the result for each chunk, computing only cache misses."""
        encoded = chunks.dictionary_encode()
        unique_chunks = encoded.dictionary.cast(self._known.type)
        cache_indices = self._places_of(unique_chunks)
        misses = unique_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        batch_slices = bounded_slices(
            pc.binary_length(misses).to_numpy(), self._step_bytes
        )
        computed = [
            self._compute(misses[batch_slice].to_numpy(False).tolist())
            for batch_slice in batch_slices
        ]
        results = pa.concat_arrays([self._results, *computed])
        if self._known.nbytes + misses.nbytes <= self._capacity_bytes:
            self._known, self._results = (
                pa.concat_arrays([self._known, misses]),
                results,
            )
        return results.take(cache_indices).take(encoded.indices)

    def _places_of(self, unique_chunks: pa.Array) -> np.ndarray:
        """Return each chunk's cache index, or -1. The hash table is built on the smaller side."""
        chunk_indices = pc.index_in(self._known, unique_chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_chunks), -1)
        cache_indices[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
            chunk_indices >= 0
        )
        return cache_indices
