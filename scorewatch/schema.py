"""Column names, data types and schema helpers shared by all jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import MapType

# Model inputs in canonical order. Scoring requests pass them by position, so the order must not change.
BASE_FEATURES = (
    "age",
    "gender",
    "tenure_to_bank",
    "avg_casa_this_m",
    "avg_bal_amt_6mtd_fcy_casa",
    "avg_bal_amt_ytd_fcy_casa",
    "cr_amt_mtd_fcy_casa",
    "dr_amt_mtd_fcy_casa",
    "cr_amt_qtd_fcy_casa",
    "dr_amt_qtd_fcy_casa",
    "avg_loan_lmt",
    "max_loan_lmt",
    "max_loan_dsbr_amt",
    "avg_loan_duration",
    "avg_td_last_2m",
    "sum_td_this_m",
)
DERIVED_FEATURES = (
    "debit_credit_ratio",
    "cash_pressure",
    "pressure_score",
    "spend_velocity",
    "txn_velocity",
    "momentum_score",
    "casa_trend",
    "balance_change_ratio",
    "utilization_ratio",
    "loan_gap",
    "loan_pressure_ratio",
    "tenure_x_util",
    "age_x_spend",
)
FLAGS = ("eligible_by_age", "high_spend_flag", "low_balance_flag", "active_txn_flag")

FEATURES = BASE_FEATURES + DERIVED_FEATURES + FLAGS
BINARY_FEATURES = ("gender", *FLAGS)
INTEGER_FEATURES = ("age", *BINARY_FEATURES)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in BINARY_FEATURES)

FEATURE_TYPES = {
    name: "bigint" if name in INTEGER_FEATURES else "double" for name in FEATURES
}
CUSTOMER_TYPES = {
    "customer_id": "bigint",
    **{
        name: "string" if name == "gender" else FEATURE_TYPES[name]
        for name in BASE_FEATURES
    },
    "target": "int",
}

NODES_TYPE = (
    "array<struct<tree_no: int, node_no: int, feature: string, threshold: double, missing_left: boolean, "
    "left_no: int, right_no: int, leaf_value: double, gain: double, cover: bigint>>"
)
WEIGHTS_TYPE = (
    "array<struct<feature: string, center: double, spread: double, weight: double>>"
)

MAIN_MODEL = "card_uptake"
SCORECARD_MODEL = "card_uptake_linear"
DECISION_THRESHOLD = 0.5

IS_LABELLED = "target IN (0, 1)"


class SchemaError(ValueError):
    """Raised when a table does not have the columns or types that a job requires."""


def to_ddl(column_types: dict[str, str]) -> str:
    """Build a Spark DDL schema string from column names and types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def has_feature_map(df: DataFrame) -> bool:
    """Return whether features are stored in one map column, as in captures, instead of separate columns."""
    return "features" in df.columns and isinstance(
        df.schema["features"].dataType, MapType
    )


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Fail fast with a ``SchemaError`` listing any required columns missing from ``df``."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise SchemaError(
            f"{dataset_name} lacks the columns {', '.join(missing_columns)}"
        )
