"""Scoring and explainability jobs for registered models.

Jobs use the highest Production version of the named model, and return no rows if there is none.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from scorewatch.functions.columns import text
from scorewatch.models import explain, serving
from scorewatch.models.evaluation import judge, learning_curve
from scorewatch.models.stored import (
    Model,
    Weight,
    production_model,
    registered_models,
    will_open_card,
)
from scorewatch.operators.ordering import running_totals
from scorewatch.operators.registry import split_gains
from scorewatch.operators.separation import build_leaderboard
from scorewatch.schema import FEATURES, MAIN_MODEL, SCORECARD_MODEL
from scorewatch.session import materialize
from scorewatch.sources.workspace import DEFAULT_FEATURE_TABLE, Workspace

PROGRESS_INTERVAL = 50

# Applied to an empty DataFrame when the model is missing, so the result still has the expected schema.
_PLACEHOLDER_MODEL = Model(
    0.0, weights=[Weight(FEATURES[0], 0.0, 1.0, 0.0)], version_no=0
)


def load_model_and_features(
    workspace: Workspace,
    model_name: str,
    split_name: str | None = None,
    feature_table: str = DEFAULT_FEATURE_TABLE,
) -> tuple[Model, DataFrame]:
    """Return the Production model and the features to score, or a placeholder and no rows if there is no model."""
    model = production_model(workspace.registry(), model_name)
    features_df = workspace.features(feature_table)
    if split_name:
        features_df = features_df.filter(features_df.split_name == split_name)
    return (model, features_df) if model else (_PLACEHOLDER_MODEL, features_df.limit(0))


def batch_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_name: str = MAIN_MODEL,
    feature_table: str = DEFAULT_FEATURE_TABLE,
) -> DataFrame:
    """Score the whole feature table with the Production model and write the result to ``scores``."""
    workspace = Workspace(spark, data_dir, out_dir)
    model, features_df = load_model_and_features(
        workspace, model_name, feature_table=feature_table
    )
    scores = model.score(features_df).selectExpr(
        "customer_id",
        "split_name",
        f"{model.version_no} AS version_no",
        "propensity_score",
        f"{will_open_card('propensity_score')} AS will_open_card",
    )
    return workspace.snapshot("scores").write(scores)


def score_scorecard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_name: str = SCORECARD_MODEL,
) -> DataFrame:
    """Score every customer with the linear scorecard, returning both the margin and the score."""
    model, features_df = load_model_and_features(
        Workspace(spark, data_dir, out_dir), model_name
    )
    return model.score(features_df).selectExpr(
        "customer_id",
        f"{model.version_no} AS version_no",
        "margin",
        "propensity_score",
        f"{will_open_card('propensity_score')} AS will_open_card",
    )


def _score_requests(workspace: Workspace, model_name: str) -> DataFrame:
    requests = workspace.delivered("predict_requests").dropDuplicates(["request_id"])
    return serving.answer(requests, production_model(workspace.registry(), model_name))


def serve_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_name: str = MAIN_MODEL,
) -> DataFrame:
    """Deduplicate scoring requests and return a score and decision, or a rejection reason, for each.

    Writes ``serving/responses``, ``serving/refusals`` and ``serving/counts``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    responses = materialize(_score_requests(workspace, model_name))
    outputs = workspace.publish(
        "serving",
        responses=lambda: responses.drop("received_at", "features", "feature_names"),
        refusals=lambda: serving.refusals(responses),
        counts=lambda: serving.answer_counts(responses),
    )
    return outputs["responses"]


def serving_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: int = PROGRESS_INTERVAL,
) -> DataFrame:
    """Compute the running success count, error count and mean score over requests in arrival order.

    Returns a row at intervals of ``every`` requests and after the last request.
    """
    outcomes = _score_requests(
        Workspace(spark, data_dir, out_dir), MAIN_MODEL
    ).selectExpr(
        "request_id",
        "unix_micros(received_at) AS micros",
        "1 AS requests",
        f"int({serving.ANSWERED}) AS successes",
        "coalesce(propensity_score, 0D) AS scores",
    )
    totals = running_totals(
        materialize(outcomes),
        [],
        "micros",
        ["requests", "successes", "scores"],
        tie_break="request_id",
    )
    return totals.filter(
        f"cum_requests % {int(every)} = 0 OR cum_requests = all_requests"
    ).selectExpr(
        "cum_requests AS requests",
        "timestamp_micros(micros) AS received_at",
        "cum_successes AS successes",
        "cum_requests - cum_successes AS errors",
        "try_divide(cum_scores, cum_successes) AS mean_score",
    )


def backtest_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_name: str = MAIN_MODEL,
) -> DataFrame:
    """Evaluate every registered version of a model on the test split, to choose one for promotion or rollback."""
    workspace = Workspace(spark, data_dir, out_dir)
    registry = workspace.registry()
    test_df = workspace.delivered("card_features").filter("split_name = 'test'")
    batch_metrics = [
        materialize(judge({str(model.version_no): model for model in models}, test_df))
        for models in registered_models(registry, model_name)
    ]
    metrics = reduce(
        DataFrame.union,
        batch_metrics or [judge({"0": _PLACEHOLDER_MODEL}, test_df.limit(0))],
    )
    versions = (
        registry.filter(f"model_name = {text(model_name)}")
        .join(metrics.selectExpr("int(model) AS version_no", "*"), "version_no", "left")
        .selectExpr(
            "version_no",
            "stage",
            "coalesce(row_count, 0) AS test_rows",
            "auc",
            "ks",
            "lift10",
        )
    )
    return build_leaderboard(versions, "version_no DESC")


def early_stopping_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_name: str = MAIN_MODEL,
) -> DataFrame:
    """Compute the Production model's validation AUC after each tree, to show how many trees it needs."""
    return learning_curve(
        *load_model_and_features(
            Workspace(spark, data_dir, out_dir), model_name, "valid"
        )
    )


def gain_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the features of every registered tree model by the total gain of their splits."""
    return split_gains(
        Workspace(spark, data_dir, out_dir).registry(), ["model_name", "version_no"]
    )


def tree_attributions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_name: str = MAIN_MODEL,
) -> DataFrame:
    """Compute the Production tree model's feature importance from exact SHAP values on the validation split."""
    return explain.tree_importance(
        *load_model_and_features(
            Workspace(spark, data_dir, out_dir), model_name, "valid"
        )
    )


def customer_contributions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_name: str = MAIN_MODEL,
) -> DataFrame:
    """Return the SHAP value and feature value for each customer and feature in the validation split.

    These are the points of a SHAP summary plot, which shows the direction of each feature's effect on the score.
    """
    model, features_df = load_model_and_features(
        Workspace(spark, data_dir, out_dir), model_name, "valid"
    )
    return explain.contributions_by_customer(model, features_df)


def linear_contributions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_name: str = SCORECARD_MODEL,
) -> DataFrame:
    """Compute each feature's mean absolute contribution to the linear scorecard on the validation split."""
    return explain.linear_importance(
        *load_model_and_features(
            Workspace(spark, data_dir, out_dir), model_name, "valid"
        )
    )


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_name: str = MAIN_MODEL,
) -> DataFrame:
    """Measure the drop in the Production model's validation AUC when a feature is permuted across customers."""
    return explain.shuffle_importance(
        *load_model_and_features(
            Workspace(spark, data_dir, out_dir), model_name, "valid"
        )
    )
