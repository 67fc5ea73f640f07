"""Card campaign targeting: select and profile the top decile of customers by score."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scorewatch.functions.columns import is_finite
from scorewatch.models.boosting import CHAMPION
from scorewatch.models.stored import Model, will_open_card
from scorewatch.operators import cohorts, quality
from scorewatch.operators.features import derive_features, with_split
from scorewatch.operators.histograms import kernel_density
from scorewatch.operators.separation import decision_summary
from scorewatch.plans.scoring import load_model_and_features
from scorewatch.plans.training import (
    fit_on_splits,
    held_out_quality,
    load_model,
    save_model,
)
from scorewatch.schema import MAIN_MODEL
from scorewatch.session import run_concurrently, materialize
from scorewatch.sources.workspace import DEFAULT_FEATURE_TABLE, Workspace

log = logging.getLogger(__name__)

COMPARED_MODELS = ("baseline", "challenger", "champion")
PROFILED_COLUMNS = (
    "age",
    "gender",
    "avg_casa_this_m",
    "avg_loan_lmt",
    "max_loan_dsbr_amt",
)


def _get_champion_cohort(workspace: Workspace, *columns: str) -> DataFrame:
    """Return the top decile by latest stored champion score, with the given raw columns."""
    scores = cohorts.latest_scores(
        workspace.delivered("model_scores"), {"propensity_score": "champion"}
    )
    return cohorts.top_cohort(
        cohorts.scored_population(workspace.customers(), scores, columns)
    )


def _write_campaign(
    workspace: Workspace, folder: str, scores: DataFrame, version: int | None = None
) -> dict:
    """Select the top cohort and write its customer list and profile."""
    customers = workspace.customers()
    population = cohorts.scored_population(customers, scores, PROFILED_COLUMNS)
    cohort = materialize(cohorts.top_cohort(population))
    return workspace.publish(
        folder,
        version,
        top_customers=lambda: cohorts.campaign_list(customers, cohort),
        categories=lambda: cohorts.cohort_categories(cohort),
        histograms=lambda: cohorts.cohort_histograms(cohort),
        score_summary=lambda: decision_summary(
            population.selectExpr("propensity_score AS score"), []
        ),
        profile=lambda: cohorts.cohort_profile(population, cohort),
    )


def attach_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each model's latest score to the customers on ``customer_id``, and add the champion's decision.

    Writes ``scored_customers``. Customers without a score are retained.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    score_cols = {f"{model}_score": model for model in COMPARED_MODELS}
    customers = cohorts.unique_customers(workspace.customers()).select(
        "customer_id", "age", "gender"
    )
    scored = customers.join(
        cohorts.latest_scores(workspace.delivered("model_scores"), score_cols),
        "customer_id",
        "left",
    )
    with_decision = scored.selectExpr(
        "*", f"{will_open_card('champion_score')} AS will_open_card"
    )
    return workspace.snapshot("scored_customers").write(with_decision)


def top_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the top decile of customers by champion score, with all their raw columns.

    Writes the list to ``top_customers`` as CSV with a header.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    members = materialize(
        cohorts.campaign_list(workspace.customers(), _get_champion_cohort(workspace))
    )
    workspace.snapshot("top_customers", "csv").write(
        members.sortWithinPartitions("score_rank")
    )
    return members


def top_cohort_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count top-decile customers by gender and by number of active loans."""
    workspace = Workspace(spark, data_dir, out_dir)
    return cohorts.cohort_categories(
        _get_champion_cohort(workspace, "gender", "max_loan_dsbr_amt", "avg_loan_lmt")
    )


def top_cohort_histograms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the age and account-balance histograms of top-decile customers."""
    cohort = _get_champion_cohort(
        Workspace(spark, data_dir, out_dir), *cohorts.HISTOGRAM_BINS
    )
    return cohorts.cohort_histograms(materialize(cohort))


def top_cohort_age_density(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute a kernel density estimate of age for the top decile, to overlay on its age histogram."""
    cohort = _get_champion_cohort(Workspace(spark, data_dir, out_dir), "age")
    ages = materialize(
        cohort.filter(is_finite("age")).selectExpr(
            "'age' AS attribute", "double(age) AS age"
        )
    )
    return kernel_density(ages, ["attribute"], "age")


def score_and_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_name: str = MAIN_MODEL,
    feature_table: str = DEFAULT_FEATURE_TABLE,
) -> DataFrame:
    """Score the validation split with the Production model and profile the top decile against the population.

    Returns mean age, male share, balance, loan limit and score for both groups. Writes that profile, the list
    with all raw columns, the cohort's distributions and the mean and maximum score under ``campaign``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    model, features = load_model_and_features(
        workspace, model_name, "valid", feature_table
    )
    return _write_campaign(workspace, "campaign", model.score(features))["profile"]


def campaign_from_raw(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a campaign list from raw customers: derive features, run quality checks, train and score.

    Each stage writes under ``raw_campaign``, versioned by run number. If the workspace has an incomplete
    run, it resumes after its last completed stage.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    output_table = workspace.snapshot("raw_campaign/customers")
    last_version = output_table.version()
    version = 0 if last_version is None else last_version + 1

    def run_stage(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        table = workspace.snapshot(f"raw_campaign/{name}")
        return (
            table.read(version=version)
            if table.has(version)
            else table.write(build(), version)
        )

    features = run_stage(
        "features", lambda: with_split(derive_features(workspace.customers()))
    )
    labelled = features.filter("split_name != 'unlabelled'")

    def run_checks(name: str, build_report: Callable[[DataFrame], DataFrame]) -> None:
        failed = (
            run_stage(name, lambda: build_report(labelled)).filter("NOT passed").count()
        )
        log.log(
            logging.WARNING if failed else logging.INFO,
            "%d of the %s failed",
            failed,
            name.replace("_", " "),
        )

    def load_or_train_champion() -> Model:
        if workspace.snapshot("raw_campaign/model").has(version):
            return load_model(workspace, "raw_campaign/model", version)
        return save_model(
            workspace, "raw_campaign/model", fit_on_splits(features, CHAMPION), version
        )

    # Failed checks are reported but non-blocking, so training can run concurrently with them.
    *_, model = run_concurrently(
        spark,
        lambda: run_checks("table_checks", quality.table_checks),
        lambda: run_checks("rule_checks", quality.rule_violations),
        load_or_train_champion,
    )
    scored = model.score(features).select(
        "customer_id", "target", "split_name", "propensity_score"
    )
    scores, _ = run_concurrently(
        spark,
        lambda: run_stage("scores", lambda: scored),
        lambda: run_stage("metrics", lambda: held_out_quality(model, features)),
    )

    members = _write_campaign(workspace, "raw_campaign", scores, version)[
        "top_customers"
    ]
    ranked = scores.join(
        members.select("customer_id", "score_rank"), "customer_id", "left"
    )
    return output_table.write(
        ranked.selectExpr(*scores.columns, "score_rank IS NOT NULL AS in_campaign"),
        version,
    )
