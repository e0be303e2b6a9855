"""Running NumPy code over a column of texts, a bounded number of bytes at a time."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Tasks carry this package's code with them, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

MAX_BATCH_BYTES = 4 << 20


def _split_oversized_batch(
    columns: tuple[pa.Array, ...],
) -> Iterator[tuple[pa.Array, ...]]:
    rows = len(columns[0])
    if rows <= 1 or columns[0].nbytes <= MAX_BATCH_BYTES:
        yield columns
    else:
        yield from _split_oversized_batch(
            tuple(column[: rows // 2] for column in columns)
        )
        yield from _split_oversized_batch(
            tuple(column[rows // 2 :] for column in columns)
        )


def make_arrow_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Turn a function of Arrow arrays into one of columns. It gets `MAX_BATCH_BYTES` at most, or a single row."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(*part) for part in _split_oversized_batch(columns)]
        )

    apply.__name__ = function.__name__
    return arrow_udf(apply, return_type)


def to_binary_array(texts: pa.Array) -> pa.Array:
    """The texts as UTF-8 bytes, with null as empty."""
    return texts.cast(pa.binary()).fill_null(b"")


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the bounds: text i is `data[bounds[i]:bounds[i + 1]]`."""
    texts = to_binary_array(texts)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`, without copying the bytes."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """0 followed by the running total."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of every range, given by start and length, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    numbers = np.repeat(starts - bounds[:-1], lengths)
    numbers += np.arange(bounds[-1])
    return numbers
