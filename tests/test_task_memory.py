"""A task holds little beside the batch that it works on. All rows here are made up for the tests."""

import tracemalloc
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pytest

from scorewatch.batches import to_numpy_arrays, to_list_array
from scorewatch.models.trees import Node, Tree, add_trees
from scorewatch.operators import distributions, sketches, slices
from scorewatch.schema import FEATURES
from scorewatch.sources import uploads
from tests.support import cdf_distances

BATCH_ROWS = 10_000


def measure_peak_bytes(results: Iterable) -> int:
    """The most that Python and numpy held while the results were made, plus the most that Arrow held at any."""
    before, in_arrow = pa.total_allocated_bytes(), 0
    tracemalloc.start()
    try:
        for _ in results:
            in_arrow = max(in_arrow, pa.total_allocated_bytes() - before)
        return tracemalloc.get_traced_memory()[1] + in_arrow
    finally:
        tracemalloc.stop()


def simulate_input_batches(
    batch: pa.RecordBatch, times: int
) -> Iterable[pa.RecordBatch]:
    """Copies of a batch as a task gets them: all columns of one copy lie in one piece of memory."""
    return (
        pa.ipc.read_record_batch(batch.serialize(), batch.schema) for _ in range(times)
    )


def make_random_values() -> np.ndarray:
    return np.random.default_rng(1).random((len(FEATURES), BATCH_ROWS))


def test_sorting_holds_its_values_once():
    batch = pa.record_batch(
        {
            "owner": np.zeros(BATCH_ROWS, np.int64),
            "features": to_list_array(make_random_values()),
        }
    )
    runs = slices._iter_sorted_runs(
        simulate_input_batches(batch, 60), FEATURES, np.zeros((len(FEATURES), 0)), None
    )
    assert measure_peak_bytes(runs) < 1.5 * 8 * slices.VALUES_IN_MEMORY


def test_upload_bodies_become_python_objects_a_few_at_a_time():
    batch = pa.record_batch(
        {"upload_id": range(BATCH_ROWS), "body": ["x" * 2000] * BATCH_ROWS}
    )
    assert measure_peak_bytes(uploads._as_dicts(batch)) < batch.nbytes / 10
    assert list(uploads._as_dicts(batch)) == batch.to_pylist()


def test_a_full_slice_is_measured_in_narrow_parts_that_add_up():
    sides = np.sort(np.random.default_rng(2).random((2, slices.SLICE_ROWS // 2)))
    tallies = (
        slices.Tally(values, np.ones(len(values), np.int64), 0, len(values))
        for values in sides
    )
    whole = slices.Slice(
        0.0,
        1.0,
        dict(zip((distributions._REFERENCE_GROUP_ID, 0), tallies, strict=True)),
    )
    parts = []
    measured = (
        parts.extend(distributions._slice_parts([0], piece))
        for piece in slices._split_slice(whole)
    )
    assert measure_peak_bytes(measured) < 2 * sides.nbytes
    found = max(part["largest_gap"] for part in parts), sum(
        part["area"] for part in parts
    )
    assert found == pytest.approx(cdf_distances(*sides), rel=1e-10)


def test_pooling_captures_holds_their_values_once_and_not_their_keys():
    lists = to_list_array(make_random_values())
    maps = pa.MapArray.from_arrays(
        lists.offsets, pa.array(list(FEATURES) * BATCH_ROWS), lists.values
    )
    batch = pa.record_batch({"owner": np.zeros(BATCH_ROWS, np.int64), "features": maps})
    runs = slices._iter_sorted_runs(
        simulate_input_batches(batch, 30),
        FEATURES,
        np.zeros((len(FEATURES), 0)),
        sketches.NUM_RANK_MARKERS,
    )
    assert measure_peak_bytes(runs) < 1.5 * 8 * slices.VALUES_IN_MEMORY


def test_merging_a_slice_takes_little_more_than_its_result():
    values = np.sort(np.random.default_rng(3).random((10, slices.SLICE_ROWS // 10))).T
    labels = dict.fromkeys(("owner", "before", "after"), np.zeros(10, np.int64))
    runs = pa.table(
        {
            **labels,
            "values": to_list_array(values),
            "counts": to_list_array(np.ones(values.shape, np.int64)),
        }
    )
    assert measure_peak_bytes(slices._merge_runs_by_owner(runs)) < 1.5 * runs.nbytes


def make_random_tree(seed: int, leaves: int) -> Tree:
    random = np.random.default_rng(seed)
    nodes = {i: Node(random.normal(), 10) for i in range(leaves - 1, 2 * leaves - 1)}
    for i in reversed(range(leaves - 1)):
        cover = nodes[2 * i + 1].cover + nodes[2 * i + 2].cover
        nodes[i] = Node(
            0.0,
            cover,
            int(random.integers(len(FEATURES))),
            random.random(),
            False,
            2 * i + 1,
            2 * i + 2,
        )
    return [nodes[i] for i in sorted(nodes)]


def test_scoring_lets_go_of_each_batch():
    batch = pa.record_batch(list(make_random_values()), names=FEATURES)
    trees = [make_random_tree(i, 31) for i in range(3)]
    margins = (
        add_trees(0.0, trees, to_numpy_arrays(own.columns))
        for own in simulate_input_batches(batch, 60)
    )
    assert measure_peak_bytes(margins) < 3 * batch.nbytes


def make_labelled_batch(values: np.ndarray) -> pa.RecordBatch:
    labels = np.zeros(BATCH_ROWS, np.int32), np.arange(BATCH_ROWS, dtype=np.int32) % 2
    return pa.record_batch([*labels, *values], names=["share", "target", *FEATURES])


def test_exact_runs_leave_as_soon_as_they_are_long_enough():
    batch = pa.record_batch(
        {
            "owner": np.zeros(BATCH_ROWS, np.int64),
            "features": to_list_array(make_random_values()),
        }
    )
    runs = slices._iter_sorted_runs(
        simulate_input_batches(batch, 61),
        FEATURES,
        np.full((len(FEATURES), 1), 0.5),
        None,
    )
    sizes = []
    assert (
        measure_peak_bytes(sizes.extend(run["size"].to_pylist()) for run in runs)
        < 5 * batch.nbytes
    )
    assert sum(sizes) == 61 * BATCH_ROWS * len(FEATURES)


def test_values_that_wait_to_be_pooled_are_packed_without_loss():
    values = make_random_values()
    values = np.select(
        [values < 0.1, values < 0.8], [np.nan, (values * 10).round()], values
    )
    batch = pa.record_batch(
        {"owner": np.zeros(BATCH_ROWS, np.int64), "features": to_list_array(values)}
    )
    cuts, found = np.zeros((len(FEATURES), 0)), []
    runs = slices._iter_sorted_runs(
        simulate_input_batches(batch, 24), FEATURES, cuts, sketches.NUM_RANK_MARKERS
    )
    assert measure_peak_bytes(map(found.append, runs)) < 24 * values.nbytes / 2
    assert found == [
        slices._build_run_batch(
            0, i, np.tile(own, 24), cuts[i], sketches.NUM_RANK_MARKERS
        )
        for i, own in enumerate(values)
    ]


def test_runs_travel_with_short_counts_that_merge_into_long_ones():
    values = make_random_values().ravel()
    run = slices._build_run_batch(0, 0, values, np.zeros(0), None)
    assert run.nbytes < 1.6 * values.nbytes
    largest = np.iinfo(np.int32).max
    assert slices.VALUES_IN_MEMORY <= largest
    assert slices._merge_runs([np.zeros(1)] * 3, [np.full(1, largest, np.int32)] * 3)[
        1
    ].tolist() == [3 * largest]
