"""Per-model evaluation of the hold-out scores in ``model_scores``.

Unless stated otherwise, jobs use the rows with a finite score and a known label. Rows are not
deduplicated, so a customer who was scored twice counts twice.
"""

from pyspark.sql import DataFrame, SparkSession

from scorewatch.functions.columns import is_finite
from scorewatch.operators import deciles, separation
from scorewatch.operators.histograms import kernel_density
from scorewatch.operators.sketches import approx_auc_ks
from scorewatch.sources.tables import read_table
from scorewatch.sources.workspace import Workspace

MODEL_KEYS = ["model_name"]


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return separation.filter_labelled(read_table(spark, data_dir, "model_scores"))


def model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve; tied scores get half credit."""
    return separation.auc(_read_labelled_scores(spark, data_dir), MODEL_KEYS)


def model_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's KS statistic and the score cut-off at which it occurs."""
    return separation.ks_cutoff(_read_labelled_scores(spark, data_dir), MODEL_KEYS)


def model_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's top-decile lift over its overall response rate."""
    return separation.top_lift(
        _read_labelled_scores(spark, data_dir), MODEL_KEYS, "score_id"
    )


def compare_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the models by AUC, with KS, lift and the acceptance targets, and write ``model_comparison``."""
    metrics = separation.model_quality(
        _read_labelled_scores(spark, data_dir), MODEL_KEYS, "score_id"
    )
    leaderboard = separation.build_leaderboard(
        metrics, "model_name"
    ).sortWithinPartitions("auc_rank")
    return (
        Workspace(spark, data_dir, out_dir)
        .snapshot("model_comparison")
        .write(leaderboard)
    )


def decile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's decile table: response rate, lift and cumulative gains per score decile."""
    return deciles.decile_table(_read_labelled_scores(spark, data_dir), MODEL_KEYS)


def gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative gains curve: the share of responders reached in the top deciles."""
    return deciles.gain_points(decile_table(spark, data_dir), MODEL_KEYS)


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every finite score, labelled or not, to a decile within its model."""
    scores = read_table(spark, data_dir, "model_scores").filter(is_finite("score"))
    return deciles.with_decile(
        scores.select("score_id", "customer_id", "model_name", "score"), MODEL_KEYS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve, with one point per distinct score."""
    return separation.roc_points(_read_labelled_scores(spark, data_dir), MODEL_KEYS)


def ks_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-row cumulative shares of positives and negatives, by descending score."""
    return separation.ks_points(
        _read_labelled_scores(spark, data_dir), MODEL_KEYS, "score_id"
    )


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all of each model's scores, and its binary predictions at the serving threshold."""
    return separation.decision_summary(
        read_table(spark, data_dir, "model_scores"), MODEL_KEYS
    )


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of the scores per model and target class, on a 200-point grid."""
    density = kernel_density(
        _read_labelled_scores(spark, data_dir), [*MODEL_KEYS, "target"], "score"
    )
    return density.withColumnRenamed("grid_value", "grid_score")


def auc_ks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC and KS to within 0.0015, in a single scan and without sorting."""
    return approx_auc_ks(_read_labelled_scores(spark, data_dir), MODEL_KEYS)


def decile_table_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build decile tables without sorting, using approximate cut points and exact counts per bin."""
    return deciles.sketched_decile_table(
        _read_labelled_scores(spark, data_dir), MODEL_KEYS
    )
