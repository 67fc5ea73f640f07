"""Check feature attributions against reference implementations of their definitions."""

import itertools
import math
import random

import numpy as np
import pytest

from scorewatch.plans import scoring
from scorewatch.schema import FEATURES
from tests.odd_tables import random_tree
from tests.support import (
    collect_by_key,
    pairwise_auc,
    read_split_rows,
    read_rows,
    expected_margin,
    write_tables,
)


def serving_version(data_dir: str) -> dict:
    registry = read_rows(data_dir, "model_registry")
    production_versions = [
        row
        for row in registry
        if (row["model_name"], row["stage"]) == ("card_uptake", "Production")
    ]
    return max(production_versions, key=lambda row: row["version_no"])


def used_features(version: dict) -> list[str]:
    return sorted({node["feature"] for node in version["nodes"] if node.get("feature")})


def shapley_values(version: dict, row: dict) -> dict[str, float]:
    """Compute exact Shapley values by enumerating all feature subsets."""
    features = used_features(version)
    subsets = (
        frozenset(s)
        for size in range(len(features) + 1)
        for s in itertools.combinations(features, size)
    )
    margins = {subset: expected_margin(version, row, subset) for subset in subsets}
    return {
        name: sum(
            (margins[subset | {name}] - margins[subset])
            / (len(features) * math.comb(len(features) - 1, len(subset)))
            for subset in margins
            if name not in subset
        )
        for name in features
    }


def make_chain_tree(features) -> list[dict]:
    """Build a tree whose deepest leaves depend on all the given features."""
    nodes = [
        {"tree_no": 0, "node_no": 2 * len(features), "leaf_value": 3.0, "cover": 10}
    ]
    for i, name in reversed(list(enumerate(features))):
        split = {
            "feature": name,
            "threshold": 0.2,
            "missing_left": i % 3 == 0,
            "cover": nodes[-1]["cover"] + 3,
        }
        nodes.append(
            {"tree_no": 0, "node_no": 2 * i + 1, "leaf_value": i % 4 - 1.5, "cover": 3}
        )
        nodes.append(
            {
                "tree_no": 0,
                "node_no": 2 * i,
                "left_no": 2 * i + 1,
                "right_no": 2 * i + 2,
                **split,
            }
        )
    return nodes


@pytest.mark.parametrize(
    "nodes",
    [
        [
            node
            for i, depth in enumerate([4, 0, 6])
            for node in random_tree(random.Random(i), i, depth, FEATURES[:6])
        ],
        make_chain_tree(FEATURES[2:12]),
    ],
    ids=["repeated features", "long paths"],
)
def test_contributions_are_exact_shapley_values(spark, odd_dir, tmp_path, nodes):
    version = serving_version(odd_dir) | {"nodes": nodes}
    validation_rows = read_split_rows(odd_dir, "valid")[:40]
    data_dir = write_tables(
        tmp_path, card_features=validation_rows, model_registry=[version]
    )
    expected = {
        row["customer_id"]: shapley_values(version, row) for row in validation_rows
    }

    contributions = collect_by_key(
        scoring.customer_contributions(spark, data_dir), "customer_id", "feature"
    )
    assert len(contributions) == len(validation_rows) * len(used_features(version))
    for row, name in itertools.product(validation_rows, used_features(version)):
        actual = contributions[row["customer_id"], name]
        assert actual["contribution"] == pytest.approx(
            expected[row["customer_id"]][name], abs=1e-12
        )
        assert actual["feature_value"] == (
            row[name] if row[name] is not None and math.isfinite(row[name]) else None
        )

    ranking = collect_by_key(scoring.tree_attributions(spark, data_dir), "feature")
    for name in FEATURES:
        values = np.array(
            [attributions.get(name, 0.0) for attributions in expected.values()]
        )
        assert ranking[name]["explained_rows"] == len(validation_rows)
        assert ranking[name]["mean_abs_contribution"] == pytest.approx(
            np.abs(values).mean()
        )
        assert ranking[name]["mean_contribution"] == pytest.approx(values.mean())
    ranked_features = sorted(
        FEATURES, key=lambda name: (-ranking[name]["mean_abs_contribution"], name)
    )
    assert [ranking[name]["importance_rank"] for name in ranked_features] == list(
        range(1, len(FEATURES) + 1)
    )


def test_permutation_importance_matches_random_shuffles(spark, odd_dir, tmp_path):
    version = serving_version(odd_dir) | {"nodes": make_chain_tree(FEATURES[2:5])}
    rows = [
        row | {"customer_id": i}
        for i, row in enumerate(read_split_rows(odd_dir, "valid") * 15)
    ]
    rows = [row | {"target": int(expected_margin(version, row) > 0)} for row in rows]
    data_dir = write_tables(tmp_path, card_features=rows, model_registry=[version])
    targets = [row["target"] for row in rows]
    rng = random.Random(1)

    def compute_shuffled_auc(name: str) -> float:
        permuted_rows = (
            row | {name: other[name]}
            for row, other in zip(rows, rng.sample(rows, len(rows)), strict=True)
        )
        return pairwise_auc(
            [expected_margin(version, row) for row in permuted_rows], targets
        )

    importances = collect_by_key(
        scoring.permutation_importance(spark, data_dir), "feature"
    )
    assert set(importances) == set(FEATURES)
    for name, row in importances.items():
        assert row["base_auc"] == 1
        if name in used_features(version):
            assert row["shuffled_auc"] == pytest.approx(
                np.mean([compute_shuffled_auc(name) for _ in range(8)]), abs=0.04
            )
        else:
            assert row["auc_drop"] == 0


@pytest.mark.parametrize(
    "job",
    [
        scoring.tree_attributions,
        scoring.customer_contributions,
        scoring.permutation_importance,
    ],
)
def test_returns_no_rows_without_serving_model(spark, odd_dir, tmp_path, job):
    assert job(spark, write_tables(tmp_path, odd_dir, model_registry=[])).count() == 0
