"""Distributed sorting of finite feature values, for statistics that need exact ranks.

Unpivoting the features and ordering them with window functions shuffles one row per value, twice. Instead,
each task sorts its rows per feature and run-length encodes them, so a frequent value is sent only once.
The sorted runs are range-partitioned into slices of bounded size and shuffled once, as arrays. A small table
of counts gives the number of values before and after each slice.

Cut points are estimated from a sample. They only affect load balancing, never the results.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorewatch.batches import to_numpy_arrays, to_numpy_matrix, buffer_batches
from scorewatch.functions.columns import (
    is_finite,
    aliased_columns,
    double_array_literal,
    over,
    string_array_literal,
)
from scorewatch.operators.ordering import MAX_SLICES, CUMULATIVE_FRAME
from scorewatch.operators.sums import packed, unpacked
from scorewatch.schema import has_feature_map
from scorewatch.session import materialize

# Target number of rows per slice, small enough for one task to merge in memory.
SLICE_ROWS = 1_000_000
SAMPLED_ROWS_PER_SLICE = 200
# Maximum number of values a task sorts at a time, across all features.
VALUES_IN_MEMORY = 2**23
# An exact run of this many rows amortizes the cost of a shuffled row, so tasks do not buffer for longer runs.
RUN_ROWS = 10_000
# A measure function allocates dozens of arrays as long as its tallies, so cap the values per owner in each call.
MAX_VALUES_PER_SLICE = 2**15

_RUN_FIELDS = ("owner", "feature_no", "slice_no", "size", "values", "counts")
_RUN_BASE_SCHEMA = "owner bigint, feature_no bigint, slice_no bigint, size bigint, values array<double>"
# Counts in a task's run never exceed VALUES_IN_MEMORY, so only merged runs need bigint counts.
_RUN_SCHEMA = f"{_RUN_BASE_SCHEMA}, counts array<int>"

# Schema of merged, persisted runs. ``cut`` is the upper bound of the run's slice.
PRESORTED_SCHEMA = f"{_RUN_BASE_SCHEMA}, counts array<bigint>, cut double"

# Transforms a batch's ``features`` column into arrays of the values to sort.
ArrayTransform = Callable[[pa.Array], pa.Array]


class Tally(NamedTuple):
    """One owner's sorted distinct values and counts within a slice, with its rank offset and overall total."""

    values: np.ndarray = np.zeros(0)
    counts: np.ndarray = np.zeros(0, np.int64)
    before: int = 0
    total: int = 0

    def ranks(self) -> np.ndarray:
        """Return the number of values below each distinct value, then the cumulative count at the slice's end."""
        return self.before + np.append(0, self.counts.cumsum())

    def split(self, cuts: np.ndarray) -> Iterator["Tally"]:
        """Split into zero-copy tallies: one below the first cut point and one starting at each cut point."""
        rank_offset = self.before
        for start, end in pairwise(
            [0, *self.values.searchsorted(cuts), len(self.values)]
        ):
            yield Tally(
                self.values[start:end], self.counts[start:end], rank_offset, self.total
            )
            rank_offset += int(self.counts[start:end].sum())


class Slice(NamedTuple):
    """A feature's values from ``low`` to ``high``, by owner. An owner with no values has an empty tally."""

    low: float
    high: float
    tallies: Mapping[int, Tally]


def _compress_run(
    values: np.ndarray, counts: np.ndarray, marks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the values at the quantile markers set by ``marks``, and collapse those in between to their mean.

    Markers are denser at both ends, which preserves long tails. No collapsed bin holds more than
    pi / (2 * marks) of the run, which bounds the error in the cumulative distribution.
    """
    ranks = counts.cumsum()
    marker_idx = ranks.searchsorted(
        ranks[-1] * np.sin(np.linspace(0, math.pi / 2, marks + 1)) ** 2
    )
    bounds = np.union1d(marker_idx, marker_idx + 1)
    first_idx, last_idx = bounds[:-1], bounds[1:] - 1
    sizes = np.add.reduceat(counts, first_idx)
    return (np.add.reduceat(values * counts, first_idx) / sizes).clip(
        values[first_idx], values[last_idx]
    ), sizes


def _build_run_batch(
    owner: int, feature_no: int, column: np.ndarray, cuts: np.ndarray, marks: int | None
) -> pa.RecordBatch:
    values, counts = np.unique(column[np.isfinite(column)] + 0.0, return_counts=True)
    if marks and len(values) > marks:
        values, counts = _compress_run(values, counts, marks)
    bounds = np.concatenate([[0], values.searchsorted(cuts), [len(values)]])
    nonempty = np.flatnonzero(np.diff(bounds))
    offsets = np.append(bounds[nonempty], len(values)).astype(np.int32)
    key_cols = (np.full(len(nonempty), key, np.int64) for key in (owner, feature_no))
    list_cols = (
        pa.ListArray.from_arrays(offsets, items)
        for items in (values, counts.astype(np.int32))
    )
    return pa.record_batch(
        [*key_cols, nonempty, np.add.reduceat(counts, offsets[:-1]), *list_cols],
        names=_RUN_FIELDS,
    )


def _iter_sorted_runs(
    batches: Iterator[pa.RecordBatch],
    features: Sequence[str],
    cuts: np.ndarray,
    marks: int | None,
    derive: ArrayTransform | None = None,
    owner_count: int = 1,
) -> Iterator[pa.RecordBatch]:
    def group_by_owner(batch: pa.RecordBatch) -> dict[int, Sequence]:
        (owners,) = to_numpy_arrays([batch["owner"]])
        matrix = to_numpy_matrix(
            derive(batch["features"]) if derive else batch["features"], features
        )
        # These are copies. A view would keep the entire batch in memory, including all its map keys.
        chunks = {owner: matrix[:, owners == owner] for owner in np.unique(owners)}
        return (
            {owner: list(map(packed, chunk)) for owner, chunk in chunks.items()}
            if marks
            else chunks
        )

    def concat_column(buffered: list[dict], owner: int, feature_no: int) -> np.ndarray:
        chunks = [batch[owner][feature_no] for batch in buffered if owner in batch]
        return np.concatenate(list(map(unpacked, chunks)) if marks else chunks)

    # Compressed runs have a fixed size, so more rows per run means less shuffle data. Those rows are buffered packed.
    target_rows = (
        math.inf if marks else RUN_ROWS * max(owner_count, 1) * (cuts.shape[1] + 1)
    )
    for buffered in buffer_batches(
        batches,
        min(target_rows, VALUES_IN_MEMORY // (len(features) + 1)),
        group_by_owner,
    ):
        owners = sorted(set().union(*buffered))
        for i in range(len(features)):
            yield pa.concat_batches(
                [
                    _build_run_batch(
                        owner, i, concat_column(buffered, owner, i), cuts[i], marks
                    )
                    for owner in owners
                ]
            )


def _merge_runs(
    values: Sequence[np.ndarray], counts: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs into their sorted distinct values and summed counts."""
    distinct = np.concatenate([np.zeros(0), *values])
    distinct.sort()
    is_first = np.ones(len(distinct), bool)
    is_first[1:] = distinct[1:] != distinct[:-1]
    distinct = distinct[is_first]
    merged_counts = np.zeros(len(distinct), np.int64)
    for run_values, run_counts in zip(values, counts, strict=True):
        np.add.at(
            merged_counts,
            distinct.searchsorted(run_values),
            run_counts.astype(np.int64, copy=False),
        )
    return distinct, merged_counts


def _merge_runs_by_owner(runs: pa.Table) -> Iterator[tuple[int, Tally]]:
    """Merge each owner's runs into a tally, reading the input arrays without copying them."""
    owners, before, after = to_numpy_arrays(
        runs[name] for name in ("owner", "before", "after")
    )
    values, counts = (
        [run.values for run in runs[name]] for name in ("values", "counts")
    )
    for owner in np.unique(owners):
        owner_idx = np.flatnonzero(owners == owner)
        non_null = [i for i in owner_idx if values[i] is not None]
        distinct, merged_counts = _merge_runs(
            *(to_numpy_arrays(col[i] for i in non_null) for col in (values, counts))
        )
        offset = int(before[owner_idx].sum())
        yield int(owner), Tally(
            distinct,
            merged_counts,
            offset,
            offset + int(merged_counts.sum() + after[owner_idx].sum()),
        )


def _slice(runs: pa.Table, edges: np.ndarray) -> Slice:
    """Build a slice from its runs and cut points. A side with no cut point ends at the outermost value."""
    tallies = defaultdict(Tally, _merge_runs_by_owner(runs))
    bounds = [
        *edges,
        *(
            bound
            for tally in tallies.values()
            for bound in (*tally.values[:1], *tally.values[-1:])
        ),
    ]
    return Slice(min(bounds, default=0.0), max(bounds, default=0.0), tallies)


def _split_slice(whole: Slice) -> Iterator[Slice]:
    """Split a slice into contiguous subslices with at most ``MAX_VALUES_PER_SLICE`` values per owner."""
    owner_cuts = (
        tally.values[MAX_VALUES_PER_SLICE::MAX_VALUES_PER_SLICE]
        for tally in whole.tallies.values()
    )
    cuts = np.unique(np.concatenate([np.zeros(0), *owner_cuts]))
    splits = {owner: tally.split(cuts) for owner, tally in whole.tallies.items()}
    for low, high in pairwise([whole.low, *cuts, whole.high]):
        yield Slice(
            low,
            high,
            defaultdict(
                Tally, {owner: next(tallies) for owner, tallies in splits.items()}
            ),
        )


def _compute_cut_points(
    sources: Sequence[DataFrame],
    features: Sequence[str],
    derive: ArrayTransform | None = None,
) -> np.ndarray:
    """Estimate the same number of cut points for each feature, or none if all rows fit in one slice."""
    row_count = reduce(DataFrame.union, (df.select("owner") for df in sources)).count()
    num_slices = max(1, min(math.ceil(row_count / SLICE_ROWS), MAX_SLICES))
    if num_slices == 1:
        return np.zeros((len(features), 0))

    def sample_values(rows: DataFrame) -> DataFrame:
        map_expr = (
            "features"
            if has_feature_map(rows)
            else f"map_from_arrays({string_array_literal(features)}, features)"
        )
        sample = rows.sample(
            min(1.0, SAMPLED_ROWS_PER_SLICE * num_slices / row_count), seed=0
        )
        if derive:
            sample = sample.withColumn(
                "features", F.arrow_udf(derive, "array<double>")("features")
            )
        return sample.selectExpr(f"explode({map_expr}) AS (feature, value)")

    values = reduce(DataFrame.union, map(sample_values, sources)).where(
        is_finite("value")
    )
    quantiles = aliased_columns(
        cuts=f"percentile_approx(value, {double_array_literal(i / num_slices for i in range(1, num_slices))}, {4 * num_slices})"
    )
    cuts = dict(
        values.where(values.feature.isin(*features))
        .groupBy("feature")
        .agg(*quantiles)
        .collect()
    )
    return np.array([cuts.get(name, [0.0] * (num_slices - 1)) for name in features])


def _count_outside_slices(runs: DataFrame, num_slices: int) -> DataFrame:
    """Count the values before and after each slice, with one row per owner, feature and slice."""
    keys = ["owner", "feature_no"]
    all_slices = (
        runs.select(*keys)
        .distinct()
        .selectExpr("*", f"explode(sequence(0L, {num_slices - 1}L))", "0L")
    )
    sizes = runs.select(*keys, "slice_no", "size").union(all_slices)
    sizes = sizes.groupBy(*keys, "slice_no").agg(*aliased_columns(size="sum(size)"))
    running_total = f"sum(size) {over(keys, 'slice_no', CUMULATIVE_FRAME)}"
    return sizes.selectExpr(
        *keys,
        "slice_no",
        f"{running_total} - size AS before",
        f"sum(size) {over(keys)} - {running_total} AS after",
    )


def to_slice_source(rows: DataFrame, owner: str, features: Sequence[str]) -> DataFrame:
    """Convert rows with a feature map or feature columns to a slice source. ``owner`` is an integer expression."""
    values = (
        "features"
        if has_feature_map(rows)
        else f"array({', '.join(f'double({name})' for name in features)})"
    )
    return rows.select(*aliased_columns(owner=f"bigint({owner})", features=values))


def _build_runs(
    sources: Sequence[DataFrame],
    features: Sequence[str],
    cuts: np.ndarray,
    marks: int | None,
    derive: ArrayTransform | None = None,
    owner_count: int = 1,
) -> DataFrame:
    sort_fn = partial(
        _iter_sorted_runs,
        features=features,
        cuts=cuts,
        marks=marks,
        derive=derive,
        owner_count=owner_count,
    )
    return reduce(
        DataFrame.union, (df.mapInArrow(sort_fn, _RUN_SCHEMA) for df in sources)
    )


def _group_by_slice(runs: DataFrame, features: int, min_slices: int) -> GroupedData:
    """Group runs by feature and slice. The first ``min_slices`` groups of each feature exist even if empty."""
    placeholders = runs.sparkSession.range(
        features * min_slices, numPartitions=1
    ).select(
        *aliased_columns(
            owner="0L",
            feature_no=f"id div {min_slices}",
            slice_no=f"id % {min_slices}",
            before="0L",
            after="0L",
        )
    )
    runs = (
        runs.unionByName(placeholders, allowMissingColumns=True)
        .drop("size")
        .fillna(0, ["before", "after"])
    )
    return runs.groupBy("feature_no", "slice_no")


def presort_features(rows: DataFrame, owner: int, features: Sequence[str]) -> DataFrame:
    """Sort one owner's values into one merged run per feature and slice, to persist and reuse across measurements."""
    sources = [to_slice_source(rows, str(owner), features)]
    cuts = _compute_cut_points(sources, features)

    def merge_group(key: tuple[pa.Scalar, ...], slice_runs: pa.Table) -> pa.Table:
        feature_no, slice_no = (scalar.as_py() for scalar in key)
        tally = dict(_merge_runs_by_owner(slice_runs)).get(owner, Tally())
        cut = cuts[feature_no, slice_no] if slice_no < cuts.shape[1] else math.inf
        fields = (
            owner,
            feature_no,
            slice_no,
            tally.total,
            tally.values,
            tally.counts,
            cut,
        )
        return pa.table([[field] for field in fields], names=(*_RUN_FIELDS, "cut"))

    grouped = _group_by_slice(
        _build_runs(sources, features, cuts, None), len(features), cuts.shape[1] + 1
    )
    return grouped.applyInArrow(merge_group, PRESORTED_SCHEMA)


def measure_slices(
    sources: Sequence[DataFrame],
    features: Sequence[str],
    measure_fn: Callable[[Slice], Iterable[dict]],
    schema: str,
    marks: int | None = None,
    presorted_runs: DataFrame | None = None,
    derive: ArrayTransform | None = None,
    owner_count: int = 1,
) -> DataFrame:
    """Apply ``measure_fn`` to each slice and return its records, with the given schema plus a ``feature`` column.

    Each source has two columns: ``owner``, a bigint that identifies the sets of values to compare, and
    ``features``, doubles in a map by name or in an array by position. Every feature has at least one slice,
    even if it has no values. ``owner_count`` is the approximate number of owners per source, and determines how
    many rows a task sorts at a time.

    If ``marks`` is set, the result is approximate: every row is still counted, but each run is compressed to at
    most about ``2 * marks`` values before the shuffle.

    ``presorted_runs`` adds an owner from the output of ``presort_features``. Its cut points are then used for all
    owners, so the sources should have no more rows than fit in one slice.

    ``derive`` computes the values to sort from ``features``. It runs in the Python worker that sorts them,
    whereas a UDF in the source would need a second worker per task.
    """
    if presorted_runs is None:
        cuts = _compute_cut_points(sources, features, derive)
    else:
        upper_bounds = [
            row.cut
            for row in sorted(
                presorted_runs.select("feature_no", "slice_no", "cut").collect()
            )
        ]
        cuts = np.reshape(upper_bounds, (len(features), -1))[:, :-1]
    runs = _build_runs(sources, features, cuts, marks, derive, owner_count)
    if cuts.size:
        runs = materialize(runs)
    if presorted_runs is not None:
        runs = runs.union(presorted_runs.drop("cut"))
    if cuts.size:
        runs = runs.unionByName(
            _count_outside_slices(runs, cuts.shape[1] + 1), allowMissingColumns=True
        )

    output_schema = StructType.fromDDL(f"feature string, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def measure_group(key: tuple[pa.Scalar, ...], slice_runs: pa.Table) -> pa.Table:
        feature_no, slice_no = (scalar.as_py() for scalar in key)
        full_slice = _slice(
            slice_runs, cuts[feature_no, max(slice_no - 1, 0) : slice_no + 1]
        )
        records = (
            record
            for subslice in _split_slice(full_slice)
            for record in measure_fn(subslice)
        )
        return pa.Table.from_pylist(
            [{"feature": features[feature_no], **record} for record in records],
            arrow_schema,
        )

    return _group_by_slice(runs, len(features), 1).applyInArrow(
        measure_group, output_schema
    )
