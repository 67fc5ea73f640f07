"""Check training, registration, rollback and retraining using held-out metrics and persisted state."""

import math

import pytest
from scorewatch.plans import campaign
from scorewatch.schema import MAIN_MODEL
from scorewatch.sources.workspace import Workspace
from tests.support import collect_by_key, pairwise_auc, collect_rows, read_rows


def expected_auc(rows) -> float:
    labelled_rows = [row for row in rows if row["target"] in (0, 1)]
    return pairwise_auc(
        [row["propensity_score"] for row in labelled_rows],
        [row["target"] for row in labelled_rows],
    )


def get_production_versions(workspace: Workspace) -> list[int]:
    production_df = workspace.registry().filter(
        f"model_name = '{MAIN_MODEL}' AND stage = 'Production'"
    )
    return sorted(
        row.version_no for row in production_df.select("version_no").collect()
    )


def fail(*arguments):
    raise RuntimeError("made to fail")


def test_campaign_resumes_after_last_completed_stage(
    monkeypatch, spark, small_dir, out_dir
):
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made to fail"
    ):
        patch.setattr(campaign, "held_out_quality", fail)
        campaign.campaign_from_raw(spark, small_dir, out_dir)
    for completed_stage in ("derive_features", "fit_on_splits"):
        monkeypatch.setattr(campaign, completed_stage, fail)

    customers = collect_rows(campaign.campaign_from_raw(spark, small_dir, out_dir))
    assert len(customers) == len(
        {row["customer_id"] for row in read_rows(small_dir, "card_customers")}
    )
    assert all(
        (row["split_name"] == "unlabelled") == (row["target"] not in (0, 1))
        for row in customers
    )
    customers.sort(key=lambda row: (-row["propensity_score"], row["customer_id"]))
    assert [row["in_campaign"] for row in customers] == [
        i < len(customers) // 10 for i in range(len(customers))
    ]
    assert expected_auc(row for row in customers if row["split_name"] == "test") > 0.7
