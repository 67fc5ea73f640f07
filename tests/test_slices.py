"""Tests that statistics over sorted slices are exact for any slice size and that slice sizes stay bounded."""

import numpy as np
import pyarrow as pa
import pytest

from scorewatch.batches import to_list_array
from scorewatch.jobs import JOBS
from scorewatch.operators import correlations, slices
from scorewatch.operators.distributions import compare, compare_groups
from scorewatch.operators.separation import auc_by_position
from scorewatch.operators.sketches import approx_distances
from scorewatch.session import create_local_df
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    collect_by_key,
    cdf_distances,
    sorted_finite_values,
    expected_rows,
    pairwise_auc,
    collect_rows,
)

FEATURE_NAMES = (
    "smooth",
    "crowded",
    "long_tailed",
    "constant",
    "apart",
    "one_sided",
    "absent",
)


def make_synthetic_rows(seed: int, num_rows: int, shift: float) -> list[dict]:
    rng = np.random.default_rng(seed)
    return [
        {
            "day": min(i % 40, 2),
            "smooth": (
                (None, NAN, INF, -INF)[i % 4]
                if i % 9 == 0
                else rng.normal(shift, 1 + shift)
            ),
            "crowded": (0.0, -0.0, float(rng.integers(-3, 4)))[i % 3],
            "long_tailed": rng.lognormal(15, 3),
            "constant": 0.1,
            "apart": rng.random() + 100 * shift,
            "one_sided": rng.random() if shift else None,
            "absent": None,
        }
        for i in range(num_rows)
    ]


def make_df(spark, rows: list[dict]):
    schema = f"day int, {', '.join(f'{name} double' for name in FEATURE_NAMES)}"
    return create_local_df(spark, [row.values() for row in rows], schema)


@pytest.fixture
def fine_slices(monkeypatch):
    monkeypatch.setattr(slices, "SLICE_ROWS", 150)
    monkeypatch.setattr(slices, "VALUES_IN_MEMORY", 2000)


@pytest.mark.parametrize("slice_rows", [40, 10_000])
def test_distances_and_summaries_match_brute_force(monkeypatch, spark, slice_rows):
    monkeypatch.setattr(slices, "SLICE_ROWS", slice_rows)
    reference = make_synthetic_rows(1, 500, 0)
    current = make_synthetic_rows(2, 400, 0.2)
    comparison_df = compare_groups(
        make_df(spark, reference),
        make_df(spark, current),
        "day",
        range(4),
        FEATURE_NAMES,
    )
    actual = collect_by_key(comparison_df, "day", "feature")
    assert len(actual) == 4 * len(FEATURE_NAMES)
    for (day, feature), row in actual.items():
        ref_values = sorted_finite_values(reference, feature)
        cur_values = sorted_finite_values(
            [r for r in current if r["day"] == day], feature
        )
        assert (row["reference_count"], row["current_count"]) == (
            len(ref_values),
            len(cur_values),
        )
        assert row["distinct_values"] == len(np.union1d(ref_values, cur_values))
        expected_distances = (
            pytest.approx(cdf_distances(ref_values, cur_values), rel=1e-10)
            if len(ref_values) and len(cur_values)
            else (None, None)
        )
        assert (row["largest_gap"], row["area"]) == expected_distances
        if len(cur_values):
            summary = [
                row[f"cur_{stat}"]
                for stat in ("mean", "std", "min", "p25", "p50", "p75", "max")
            ]
            expected_summary = [
                cur_values.mean(),
                cur_values.std(ddof=1),
                *np.quantile(cur_values, [0, 0.25, 0.5, 0.75, 1]),
            ]
            assert summary == pytest.approx(expected_summary, rel=1e-10)


def test_identical_distributions_have_exactly_zero_distance(fine_slices, spark):
    df = make_df(spark, make_synthetic_rows(3, 300, 1))
    for row in collect_rows(compare(df, df.union(df).union(df), FEATURE_NAMES[:-1])):
        assert (
            row["largest_gap"],
            row["area"],
            row["divergence"],
            row["chi_square"],
        ) == (0, 0, 0, 0)


def test_slice_size_is_bounded_on_skewed_data(monkeypatch, spark):
    monkeypatch.setattr(slices, "SLICE_ROWS", 3000)
    skewed_df = spark.range(60_000).selectExpr("if(id % 3 = 0, sin(id), 0.5D) AS x")
    sizes_df = slices.measure_slices(
        [slices.to_slice_source(skewed_df, "0", ["x"])],
        ["x"],
        lambda value_slice: [
            {
                "held": len(value_slice.tallies[0].values),
                "counted": value_slice.tallies[0].counts.sum(),
            }
        ],
        "held bigint, counted bigint",
    )
    max_slice_size, total_count = sizes_df.selectExpr(
        "max(held)", "sum(counted)"
    ).first()
    assert max_slice_size < 2 * 3000 and total_count == 60_000


def test_approx_distances_are_within_tolerance_with_ties_and_long_tails(spark):
    def make_table(seed: int, scale: float) -> pa.Table:
        rng = np.random.default_rng(seed)
        smooth = rng.normal(0, scale, 300_000)
        tied = np.where(rng.random(len(smooth)) < 0.3, 0.1, smooth)
        return pa.table(
            {"smooth": smooth, "tied": tied, "long_tailed": np.exp(3 * smooth)}
        )

    reference = make_table(5, 1)
    current = make_table(6, 1.05)
    dfs = (spark.createDataFrame(table).coalesce(2) for table in (reference, current))
    for feature, row in collect_by_key(
        approx_distances(*dfs, reference.column_names), "feature"
    ).items():
        ref_values = reference[feature].to_numpy()
        cur_values = current[feature].to_numpy()
        ks_statistic, wasserstein = cdf_distances(ref_values, cur_values)
        assert (row["reference_count"], row["current_count"]) == (
            len(ref_values),
            len(cur_values),
        )
        assert row["ks_statistic"] == pytest.approx(ks_statistic, abs=0.0015)
        assert row["normed_distance"] == pytest.approx(
            wasserstein / ref_values.std(), rel=0.0025, abs=0.001
        )


def test_auc_by_position_matches_pairwise_auc(fine_slices, spark):
    rng = np.random.default_rng(4)
    targets = rng.integers(0, 2, 700)
    continuous_scores = rng.random(700) + 0.3 * targets
    scores = np.column_stack(
        [continuous_scores, continuous_scores.round(1), np.full(700, 0.5), targets]
    )
    df = create_local_df(
        spark,
        zip(targets.tolist(), scores.tolist(), strict=True),
        "target int, scores array<double>",
    )
    actual = collect_by_key(auc_by_position(df, 4), "position")
    assert [actual[i]["auc"] for i in range(4)] == pytest.approx(
        [pairwise_auc(s, targets) for s in scores.T], rel=1e-12
    )


def test_auc_of_derived_scores_matches_pairwise_auc(fine_slices, spark):
    def compute_powers(inputs: pa.Array) -> pa.Array:
        return to_list_array(inputs.flatten().to_numpy() ** [[1], [2]])

    rng = np.random.default_rng(7)
    targets = rng.integers(0, 2, 700)
    values = rng.integers(-200, 200, 700) + 50.0 * targets
    records = zip(targets.tolist(), values[:, None].tolist(), strict=True)
    actual = collect_by_key(
        auc_by_position(
            create_local_df(spark, records, "target int, inputs array<double>"),
            2,
            compute_powers,
        ),
        "position",
    )
    expected = [pairwise_auc(scores, targets) for scores in (values, values**2)]
    assert [actual[i]["auc"] for i in range(2)] == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize(
    "name",
    ["drift_by_feature", "drift_chi_square", "drift_jensen_shannon", "daily_drift"],
)
def test_drift_results_are_independent_of_slice_size(fine_slices, spark, odd_dir, name):
    assert_same_rows(JOBS[name](spark, odd_dir), expected_rows(odd_dir, name))


def test_correlations_are_independent_of_batch_size(monkeypatch, spark, odd_dir):
    monkeypatch.setattr(correlations, "BATCH_ROWS", 37)
    assert_same_rows(
        JOBS["feature_correlations"](spark, odd_dir),
        expected_rows(odd_dir, "feature_correlations"),
    )


def test_correlations_are_unchanged_with_very_small_batches(
    monkeypatch, spark, odd_dir
):
    monkeypatch.setattr(correlations, "BATCH_ROWS", 7)
    assert_same_rows(
        JOBS["feature_correlations"](spark, odd_dir),
        expected_rows(odd_dir, "feature_correlations"),
    )
