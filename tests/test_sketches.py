"""Tests that approximate jobs stay within their documented error bounds on edge-case and provided datasets."""

import itertools
import math

import numpy as np
import pytest

from scorewatch.plans import campaign, evaluation, monitoring
from scorewatch.schema import FEATURES, NUMERIC_FEATURES
from tests.support import (
    collect_by_key,
    read_captured_rows,
    cdf_distances,
    sorted_finite_values,
    expected_rows,
    collect_rows,
    read_split_rows,
    read_rows,
)


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def scores_by_model(data_dir: str) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    usable_rows = sorted(
        (row["model_name"], row["score"], row["target"])
        for row in read_rows(data_dir, "model_scores")
        if row["target"] in (0, 1)
        and row["score"] is not None
        and math.isfinite(row["score"])
    )
    groups = itertools.groupby(usable_rows, lambda row: row[0])
    return {name: tuple(np.array([row[1:] for row in rows]).T) for name, rows in groups}


def is_near_rank(sorted_values: np.ndarray, value: float, quantile: float) -> bool:
    min_rank = np.searchsorted(sorted_values, value) + 1
    max_rank = np.searchsorted(sorted_values, value, "right")
    tolerance = 0.001 * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def assert_density_matches(
    points: list[dict], grid_column: str, values: np.ndarray
) -> None:
    points = sorted(points, key=lambda point: point["point_no"])
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
    density = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
    assert [point[grid_column] for point in points] == pytest.approx(grid)
    assert [point["density"] for point in points] == pytest.approx(
        density, abs=0.001 * density.max()
    )


def test_approx_auc_and_ks_are_within_tolerance(spark, data_dir):
    actual = collect_by_key(evaluation.auc_ks_approx(spark, data_dir), "model_name")
    expected = expected_rows(data_dir, "compare_models")
    assert len(actual) == len(expected)
    for model in expected:
        row = actual[model["model_name"]]
        assert row["positives"] + row["negatives"] == model["row_count"]
        assert (row["auc"], row["ks"]) == pytest.approx(
            (model["auc"], model["ks"]), abs=0.0015
        )


def test_decile_edges_are_within_tolerance_and_counts_are_exact(spark, data_dir):
    actual = sorted(
        collect_rows(evaluation.decile_table_approx(spark, data_dir)),
        key=lambda row: row["decile"],
    )
    for name, (scores, targets) in scores_by_model(data_dir).items():
        deciles = [row for row in actual if row["model_name"] == name]
        edges = [row["upper_edge"] for row in deciles]
        assert edges == sorted(set(edges)) and edges[-1] == scores.max()
        assert all(
            any(is_near_rank(scores, edge, i / 10) for edge in edges)
            for i in range(1, 10)
        )
        bin_indices = np.searchsorted(edges, scores)
        assert [row["total"] for row in deciles] == list(np.bincount(bin_indices))
        assert [row["positives"] for row in deciles] == list(
            np.bincount(bin_indices, targets)
        )


def test_score_density_matches_exact_kde(spark, data_dir):
    actual = collect_rows(evaluation.score_density(spark, data_dir))
    for (name, (scores, targets)), target in itertools.product(
        scores_by_model(data_dir).items(), (0, 1)
    ):
        points = [
            row
            for row in actual
            if (row["model_name"], row["target"]) == (name, target)
        ]
        if len(set(scores[targets == target])) < 2:
            assert not points
        else:
            assert_density_matches(points, "grid_score", scores[targets == target])


def test_top_cohort_age_density_matches_exact_kde(spark, data_dir):
    ages = sorted_finite_values(expected_rows(data_dir, "top_customers"), "age")
    assert_density_matches(
        collect_rows(campaign.top_cohort_age_density(spark, data_dir)),
        "grid_value",
        ages,
    )


def test_approx_column_summaries_are_within_tolerance(spark, data_dir):
    rows_by_origin = {
        "reference": read_split_rows(data_dir, "valid"),
        "current": read_captured_rows(data_dir),
    }
    actual = collect_by_key(
        monitoring.column_summary_approx(spark, data_dir), "origin", "feature"
    )
    assert set(actual) == set(itertools.product(rows_by_origin, FEATURES))
    for (origin, feature), row in actual.items():
        values = sorted_finite_values(rows_by_origin[origin], feature)
        assert row["value_count"] == len(values)
        assert row["distinct_values"] == pytest.approx(len(set(values)), rel=0.03)
        assert (row["min_value"], row["max_value"]) == (
            min(values, default=None),
            max(values, default=None),
        )
        for name, quantile in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert (
                is_near_rank(values, row[name], quantile)
                if len(values)
                else row[name] is None
            )


def test_approx_drift_distances_are_within_tolerance(spark, data_dir):
    valid_rows = read_split_rows(data_dir, "valid")
    captured_rows = read_captured_rows(data_dir)
    actual = collect_by_key(
        monitoring.drift_distances_approx(spark, data_dir), "feature"
    )
    assert set(actual) == set(NUMERIC_FEATURES)
    for feature, row in actual.items():
        ref_values = sorted_finite_values(valid_rows, feature)
        cur_values = sorted_finite_values(captured_rows, feature)
        assert (row["reference_count"], row["current_count"]) == (
            len(ref_values),
            len(cur_values),
        )
        if not (len(ref_values) and len(cur_values)):
            assert (row["ks_statistic"], row["normed_distance"], row["drifted"]) == (
                None,
                None,
                None,
            )
            continue
        ks_statistic, wasserstein = cdf_distances(ref_values, cur_values)
        normed_distance = wasserstein / max(ref_values.std(), 0.001)
        assert row["ks_statistic"] == pytest.approx(ks_statistic, abs=0.0015)
        assert row["normed_distance"] == pytest.approx(
            normed_distance, abs=0.005 + 0.0025 * normed_distance
        )
