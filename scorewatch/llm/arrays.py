"""What the corpus operators share inside a task: slices of bounded size, runs of equal values, and hash mixing."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Arrays made from this much text stay in a core's cache.
SLICE_BYTES = 1 << 16
# 2**64 divided by the golden ratio, the usual odd multiplier for hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers, as unsigned ones."""
    values = values.view(np.uint64)
    values = (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(29))


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of every run of rows that are equal in all ``columns``."""
    first = np.zeros(len(columns[0]), bool)
    first[:1] = True
    for column in columns:
        first[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(first)
    return starts, np.diff(starts, append=len(first))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of every range, one range after the other."""
    return np.arange(lengths.sum()) + (starts - (lengths.cumsum() - lengths)).repeat(
        lengths
    )


def merge_spans(spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """The maximal half-open spans that ``spans`` cover, in order."""
    result: list[tuple[int, int]] = []
    for start, end in sorted(map(tuple, spans)):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(end, result[-1][1]))
        else:
            result.append((start, end))
    return result


def remove_spans(text: str | bytes, spans: Sequence[tuple[int, int]]) -> str | bytes:
    """``text`` less the ordered, disjoint ``spans``."""
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return text[:0].join(
        text[start:end] for start, end in zip(edges[::2], edges[1::2], strict=True)
    )


def _slice_boundaries(
    payload: pa.Array, allowed: np.ndarray, max_bytes: int
) -> np.ndarray:
    """Those of the ``allowed`` row numbers that part ``payload`` into slices of about ``max_bytes``."""
    sizes = pc.binary_length(payload).fill_null(0).to_numpy().astype(np.int64) + 1
    return allowed[find_runs((sizes.cumsum() - sizes)[allowed] // max_bytes)[0]]


def text_udf(
    function: Callable[..., Sequence], returns: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """An Arrow UDF that calls ``function`` with lists of values, about ``max_bytes`` of its first column at a time.

    It is marked non-deterministic only so that a filter on its result does not make Spark run it twice.
    """
    kind = to_arrow_type(DataType.fromDDL(returns))

    def in_slices(*columns: pa.Array) -> pa.Array:
        count = len(columns[0])
        edges = [*_slice_boundaries(columns[0], np.arange(count), max_bytes), count]
        results = (
            function(*(column[start:end].to_pylist() for column in columns))
            for start, end in pairwise(edges)
        )
        return pa.chunked_array(
            [pa.array(result, kind) for result in results], kind
        ).combine_chunks()

    in_slices.__name__ = getattr(function, "func", function).__name__
    return F.arrow_udf(in_slices, returns).asNondeterministic()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], payload: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rows that arrive sorted by ``keys``, in batches of about ``max_bytes`` of ``payload`` that split no group."""
    rest = None
    for arrived in filter(len, batches):
        batch = arrived if rest is None else pa.concat_batches([rest, arrived])
        cuts = _slice_boundaries(
            batch[payload],
            find_runs(*(batch[key].to_numpy() for key in keys))[0],
            max_bytes,
        )
        yield from (batch[start:end] for start, end in pairwise(cuts))
        rest = batch[cuts[-1] :]
    if rest is not None:
        yield rest
