"""Executor-side helpers for rebatching Arrow data and converting it to and from NumPy."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_numpy_arrays(columns: Iterable[pa.Array]) -> list[np.ndarray]:
    """Convert numeric Arrow columns to NumPy arrays, mapping null to NaN."""
    return [column.to_numpy(zero_copy_only=False) for column in columns]


def to_numpy_matrix(column: pa.Array, names: Sequence[str]) -> np.ndarray:
    """Convert a list or map column to a matrix of shape ``(len(names), len(column))``.

    Lists are read by position and maps by key. Nulls and missing keys become NaN; keys not in ``names`` are ignored.
    """
    if not pa.types.is_map(column.type):
        return (
            column.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(column), len(names))
            .T
        )
    offsets = column.offsets.to_numpy()
    keys, items = (
        entries[offsets[0] : offsets[-1]] for entries in (column.keys, column.items)
    )
    positions = (
        pc.index_in(keys, pa.array(names, keys.type)).fill_null(len(names)).to_numpy()
    )
    matrix = np.full((len(names) + 1, len(column)), np.nan)
    matrix[positions, np.arange(len(column)).repeat(np.diff(offsets))] = items.to_numpy(
        zero_copy_only=False
    )
    return matrix[:-1]


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per matrix column."""
    list_size, num_rows = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * list_size, matrix.T.ravel()
    )


def buffer_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int, convert: Callable
) -> Iterator[list]:
    """Yield lists of converted batches totalling at most ``max_rows`` rows. The same list is cleared and reused."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            chunk = batch.slice(start, max_rows)
            if buffered_rows + len(chunk) > max_rows:
                yield buffer
                buffer.clear()
                buffered_rows = 0
            buffer.append(convert(chunk))
            buffered_rows += len(chunk)
    if buffer:
        yield buffer


def rebatch(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of up to ``max_rows``. Spark's batches are too small for NumPy to be efficient."""
    return map(
        pa.concat_batches, buffer_batches(batches, max_rows, lambda chunk: chunk)
    )
