"""Model registry and run log operators: serving versions, run metrics and stage transitions.

The registry has one row per registered version, so window partitions stay small. Stored models are excluded
from windows and the results are joined back by model name, so the trees are not shuffled for them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scorewatch.functions.columns import (
    finite_or_null,
    is_true,
    is_finite,
    aliased_columns,
    number,
    over,
    inline_rows,
    text,
    string_array_literal,
)
from scorewatch.operators.lookups import join_lookup
from scorewatch.operators.separation import TARGETS, auc, meets_targets
from scorewatch.operators.service import IS_PREDICTION
from scorewatch.schema import FEATURES, IS_LABELLED

UNSTAGED = "None"
PRODUCTION = "Production"
ARCHIVED = "Archived"
COMPARED_METRICS = ("valid_auc", "valid_ks", "valid_lift10")
# Retraining is needed when live AUC falls below validation AUC by more than this fraction.
MAX_AUC_DROP = 0.05

_PER_MODEL = over(["model_name"])


def _latest_log_entry(kind: str, key: str) -> str:
    """Build an aggregate expression for a run's latest value of a key, with no fallback to earlier entries."""
    sort_key = f"if(kind = {text(kind)} AND entry_key = {text(key)}, struct(logged_at, entry_id), NULL)"
    return f"max_by({finite_or_null('metric_value') if kind == 'metric' else 'param_value'}, {sort_key})"


def with_run_metrics(
    registry: DataFrame, run_log: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Add the named metrics of each version's training run, null where there is no finite value."""
    metric_entries = run_log.filter(
        run_log.entry_key.isin(*metrics) & (run_log.kind == "metric")
    )
    run_metrics = metric_entries.groupBy("run_id").agg(
        *aliased_columns(**{key: _latest_log_entry("metric", key) for key in metrics})
    )
    return registry.join(run_metrics, "run_id", "left").select(
        *registry.columns, *metrics
    )


def runs_above(run_log: DataFrame, min_auc: float = TARGETS["auc"]) -> DataFrame:
    """Return the runs whose validation AUC exceeds ``min_auc``, ranked within their experiment."""
    runs = run_log.groupBy("experiment", "run_id").agg(
        *aliased_columns(started_at="min(logged_at)"),
        *aliased_columns(
            **{
                key: _latest_log_entry("param", key)
                for key in ("learning_rate", "num_leaves")
            }
        ),
        *aliased_columns(
            **{
                key: _latest_log_entry("metric", key)
                for key in (*COMPARED_METRICS, "test_auc")
            }
        ),
    )
    return runs.filter(f"valid_auc > {number(min_auc)}").selectExpr(
        "*",
        f"{meets_targets(ks='valid_ks', lift10='valid_lift10')} AS meets_targets",
        f"row_number() {over(['experiment'], 'valid_auc DESC, run_id')} AS auc_rank",
    )


def version_changes(registry: DataFrame, run_log: DataFrame) -> DataFrame:
    """Compare each version's validation metrics with those of the previous version."""
    versions = with_run_metrics(
        registry.select("model_name", "version_no", "run_id"), run_log, COMPARED_METRICS
    )
    version_window = over(["model_name"], "version_no")
    version_pairs = versions.selectExpr(
        "*",
        f"lag(version_no) {version_window} AS previous_version",
        *(
            f"lag({metric}) {version_window} AS old_{metric}"
            for metric in COMPARED_METRICS
        ),
    )
    changes = (
        {
            "metric": text(metric),
            "previous_version": "previous_version",
            "new_value": metric,
            "old_value": f"old_{metric}",
            "difference": f"{metric} - old_{metric}",
            "not_worse": f"{metric} >= old_{metric}",
        }
        for metric in COMPARED_METRICS
    )
    return version_pairs.filter("previous_version IS NOT NULL").selectExpr(
        "model_name", "version_no", inline_rows(*changes)
    )


def latest_version_by_stage(registry: DataFrame) -> DataFrame:
    """Return the highest version of each model in each stage, flagging the Production version as serving."""
    return registry.groupBy("model_name", "stage").agg(
        *aliased_columns(
            versions="count(*)",
            version_no="max(version_no)",
            run_id="max_by(run_id, version_no)",
            created_at="max_by(created_at, version_no)",
            is_serving=f"stage = {text(PRODUCTION)}",
        )
    )


def _max_version_where(condition: str) -> str:
    return f"max(if({condition}, version_no, NULL)) {_PER_MODEL}"


def _stage_after_promotion(target_version: str) -> str:
    """Build a stage expression promoting ``target_version`` and archiving other Production versions (no-op if null)."""
    return (
        f"CASE WHEN version_no = {target_version} THEN {text(PRODUCTION)} "
        f"WHEN {target_version} IS NOT NULL AND stage = {text(PRODUCTION)} THEN {text(ARCHIVED)} ELSE stage END"
    )


def promote_latest_versions(registry: DataFrame) -> DataFrame:
    """Promote each model's latest unstaged version to Production, adding ``stage_after`` and ``outcome``."""
    latest_unstaged = aliased_columns(
        candidate=f"max(if(stage = {text(UNSTAGED)}, version_no, NULL))"
    )
    return join_lookup(
        registry, registry.groupBy("model_name").agg(*latest_unstaged), ["model_name"]
    ).selectExpr(
        *registry.columns,
        f"{_stage_after_promotion('candidate')} AS stage_after",
        "if(candidate IS NULL, 'no_unstaged_version', 'promoted') AS outcome",
    )


def promote_named_version(
    registry: DataFrame, model_name: str, version_no: int
) -> DataFrame:
    """Promote the given version, adding ``stage_after`` and ``outcome``. An unknown version changes no stages."""
    model_filter = f"model_name = {text(model_name)}"
    version_exists = not registry.filter(
        f"{model_filter} AND version_no = {int(version_no)}"
    ).isEmpty()
    stage = (
        _stage_after_promotion(f"if({model_filter}, {int(version_no)}, NULL)")
        if version_exists
        else "stage"
    )
    outcome = text("rolled_back" if version_exists else "unknown_version")
    return registry.select("*", *aliased_columns(stage_after=stage, outcome=outcome))


def evaluate_rollbacks(registry: DataFrame, run_log: DataFrame) -> DataFrame:
    """Add ``valid_auc``, ``stage_after`` and ``decision``, rolling back to the previous archived version
    when the serving version has a lower validation AUC.
    """
    versions = with_run_metrics(registry, run_log, ["valid_auc"])
    decision = (
        "CASE WHEN serving IS NULL THEN 'no_production' WHEN previous IS NULL THEN 'no_previous' "
        "WHEN new_auc >= old_auc THEN 'accepted' WHEN new_auc < old_auc THEN 'rolled_back' ELSE 'unknown' END"
    )
    auc_by_model = (
        versions.select("model_name", "version_no", "stage", "valid_auc")
        .selectExpr(
            "*", f"{_max_version_where(f'stage = {text(PRODUCTION)}')} AS serving"
        )
        .selectExpr(
            "*",
            f"{_max_version_where(f'stage = {text(ARCHIVED)} AND version_no < serving')} AS previous",
        )
        .groupBy("model_name", "serving", "previous")
        .agg(
            *aliased_columns(
                new_auc="max(if(version_no = serving, valid_auc, NULL))",
                old_auc="max(if(version_no = previous, valid_auc, NULL))",
            )
        )
    )
    return join_lookup(versions, auc_by_model, ["model_name"]).selectExpr(
        *versions.columns,
        f"{_stage_after_promotion('if(new_auc < old_auc, previous, NULL)')} AS stage_after",
        f"{decision} AS decision",
    )


def split_gains(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute feature importance for each tree model: split count, total gain, share of gain and rank."""
    tree_models = models.filter("size(nodes) > 0")
    splits = tree_models.selectExpr(*keys, "inline(nodes)").selectExpr(
        *keys, "feature", "1 AS splits", "gain"
    )
    feature_defaults = tree_models.selectExpr(
        *keys,
        f"explode({string_array_literal(FEATURES)}) AS feature",
        "0 AS splits",
        "0D AS gain",
    )
    totals = (
        splits.filter(splits.feature.isin(*FEATURES))
        .union(feature_defaults)
        .groupBy(*keys, "feature")
        .agg(*aliased_columns(splits="sum(splits)", importance="sum(gain)"))
    )
    return totals.selectExpr(
        "*",
        f"try_divide(importance, sum(importance) {over(keys)}) AS importance_share",
        f"row_number() {over(keys, 'importance DESC, feature')} AS importance_rank",
    )
