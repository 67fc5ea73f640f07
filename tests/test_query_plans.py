"""Tests for the physical plan properties that jobs rely on to scale to large tables."""

import re

import pytest

from scorewatch.jobs import JOBS
from scorewatch.operators import lookups, registry, separation
from scorewatch.operators.captures import latest_captures
from scorewatch.session import setting
from scorewatch.sources.tables import read_table

BOTTLENECK_PATTERN = "SinglePartition|CartesianProduct|NestedLoop"
PYTHON_OPERATOR_PATTERN = r"\w*(?:Python|Pandas|Arrow)\w*"


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def test_tree_attributions_pushes_down_split_filter_and_prunes_columns(
    plan_of, spark, odd_dir
):
    plan = plan_of(JOBS["tree_attributions"](spark, odd_dir))
    assert "EqualTo(split_name,valid)" in plan
    assert "loan_gap" not in re.search("ReadSchema: .*", plan).group()


def test_tree_attributions_evaluates_contributions_udf_once(plan_of, spark, odd_dir):
    plan = plan_of(JOBS["tree_attributions"](spark, odd_dir))
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1


def test_latest_captures_pushes_down_time_filter(plan_of, spark, odd_dir):
    plan = plan_of(latest_captures(read_table(spark, odd_dir, "captures"), 100))
    assert "GreaterThanOrEqual(received_at" in plan and "TakeOrderedAndProject" in plan


def test_stage_transitions_do_not_shuffle_by_model_name(plan_of, spark, tiny_dir):
    versions_df, run_log_df = (
        read_table(spark, tiny_dir, name) for name in ("model_registry", "run_log")
    )
    for result_df in (
        registry.promote_latest_versions(versions_df),
        registry.evaluate_rollbacks(versions_df, run_log_df),
    ):
        assert "hashpartitioning(model_name" not in plan_of(result_df)


@pytest.fixture
def plans_of_job(monkeypatch, plan_of, spark, tiny_dir):
    """Return a function that captures the plans of a job's result and every DataFrame it checkpoints."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or original_checkpoint(df),
    )
    return lambda name: plan_of(JOBS[name](spark, tiny_dir)) + "".join(plans)


def test_validation_scoring_and_sorting_share_a_python_worker(plans_of_job):
    assert set(
        re.findall(PYTHON_OPERATOR_PATTERN, plans_of_job("early_stopping_curve"))
    ) == {"MapInArrow", "FlatMapGroupsInArrow"}


@pytest.mark.parametrize(
    "name",
    [
        *(
            "model_auc",
            "model_lift",
            "roc_curve",
            "ks_curve",
            "counter_rate",
            "error_rate_filled",
        ),
        *(
            "drift_chi_square",
            "drift_jensen_shannon",
            "drift_proportion_z",
            "drift_distributions",
        ),
    ],
)
def test_counting_jobs_avoid_single_partitions_cross_joins_and_python_udfs(
    plans_of_job, name
):
    assert not re.search(
        f"{BOTTLENECK_PATTERN}|{PYTHON_OPERATOR_PATTERN}", plans_of_job(name)
    )


def test_drift_ks_uses_only_arrow_python_operators(plans_of_job):
    plans = plans_of_job("drift_ks")
    assert set(re.findall(PYTHON_OPERATOR_PATTERN, plans)) == {
        "MapInArrow",
        "FlatMapGroupsInArrow",
    }
    assert not re.search(BOTTLENECK_PATTERN, plans)


def test_model_quality_ranks_only_ties_at_top_decile_cutoff(monkeypatch, spark):
    row_counts = []
    original_ranked = separation.ranked
    monkeypatch.setattr(
        separation,
        "ranked",
        lambda df, *args: row_counts.append(df.count()) or original_ranked(df, *args),
    )
    scores_df = spark.range(1000).selectExpr(
        "'m' AS model", "id", "-double(id div 30) AS score", "int(id % 4 = 0) AS target"
    )
    assert separation.model_quality(scores_df, ["model"], "id").first().lift10 == 1.0
    assert row_counts == [30]


@pytest.mark.parametrize("name", ["score_scorecard"])
def test_row_wise_jobs_do_not_shuffle(plan_of, spark, tiny_dir, name):
    assert not re.search(
        f"Exchange|{PYTHON_OPERATOR_PATTERN}", plan_of(JOBS[name](spark, tiny_dir))
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (9, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    monkeypatch, plan_of, spark, limit, is_broadcast
):
    monkeypatch.setattr(lookups, "BROADCAST_ROW_LIMIT", limit)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined_df = lookups.join_lookup(spark.range(100), spark.range(10), ["id"])
        assert ("BroadcastHashJoin" in plan_of(joined_df)) == is_broadcast
        assert joined_df.count() == 10
