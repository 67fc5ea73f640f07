"""Derive the model's 33 features from raw customer records and transform the feature table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.functions.columns import (
    finite_or_null,
    finite_columns,
    is_true,
    aliased_columns,
    number,
    text,
)
from scorewatch.operators.cohorts import unique_customers
from scorewatch.operators.distributions import feature_values
from scorewatch.operators.ordering import running_totals
from scorewatch.schema import (
    CUSTOMER_TYPES,
    FEATURE_TYPES,
    FEATURES,
    IS_LABELLED,
    NUMERIC_FEATURES,
    require_columns,
)

SEED = 42

GENDER_CODE = "CASE WHEN gender IN ('1', 'Male') THEN 1L WHEN gender IN ('0', 'Female') THEN 0L END"

# A null operand or a zero divisor gives null. Later formulas may use earlier ones.
FORMULAS = {
    "debit_credit_ratio": "try_divide(dr_amt_mtd_fcy_casa, cr_amt_mtd_fcy_casa)",
    "cash_pressure": "try_divide(dr_amt_mtd_fcy_casa, avg_casa_this_m + avg_td_last_2m)",
    "pressure_score": "dr_amt_qtd_fcy_casa - cr_amt_qtd_fcy_casa",
    "spend_velocity": "try_divide(dr_amt_mtd_fcy_casa, dr_amt_qtd_fcy_casa)",
    "txn_velocity": "try_divide(cr_amt_mtd_fcy_casa, cr_amt_qtd_fcy_casa)",
    "momentum_score": "(spend_velocity + txn_velocity) / 2",
    "casa_trend": "try_divide(avg_casa_this_m, avg_bal_amt_6mtd_fcy_casa)",
    "balance_change_ratio": "try_divide(avg_bal_amt_ytd_fcy_casa, avg_bal_amt_6mtd_fcy_casa)",
    "utilization_ratio": "try_divide(dr_amt_mtd_fcy_casa, avg_bal_amt_ytd_fcy_casa)",
    "loan_gap": "max_loan_lmt - avg_loan_lmt",
    "loan_pressure_ratio": "try_divide(max_loan_dsbr_amt, avg_loan_lmt)",
    "tenure_x_util": "tenure_to_bank * utilization_ratio",
    "age_x_spend": "age * spend_velocity",
}
# A flag is 1 if its condition is true and 0 if it is false or null.
FLAG_CONDITIONS = {
    "eligible_by_age": "age BETWEEN 22 AND 60",
    "high_spend_flag": "dr_amt_mtd_fcy_casa > cr_amt_mtd_fcy_casa",
    "low_balance_flag": "avg_casa_this_m < 0.5D * avg_bal_amt_6mtd_fcy_casa",
    "active_txn_flag": "cr_amt_mtd_fcy_casa > 0 OR dr_amt_mtd_fcy_casa > 0",
}

# Train and validation split sizes, in tenths of the labelled customers; the rest is the test split.
TRAIN_TENTHS, VALID_TENTHS = 6, 2

SHIFTED_FEATURES = NUMERIC_FEATURES[:10]
SHIFT_STRENGTH = 2.5


def derive_features(customers: DataFrame) -> DataFrame:
    """Return one row per customer with ``customer_id``, the 33 features in canonical order and ``target``."""
    require_columns(customers, CUSTOMER_TYPES, "the customer table")
    # Encoding gender first makes every column fixed-width, so deduplication uses a hash aggregate instead of a sort.
    deduped_df = unique_customers(customers.withColumn("gender", F.expr(GENDER_CODE)))
    flags = {
        name: f"bigint({is_true(condition)})"
        for name, condition in FLAG_CONDITIONS.items()
    }
    features_df = deduped_df.selectExpr(*finite_columns(CUSTOMER_TYPES)).select(
        "*", *aliased_columns(**FORMULAS, **flags)
    )
    return features_df.select("customer_id", *FEATURES, "target")


def with_split(features: DataFrame) -> DataFrame:
    """Add ``split_name`` based on a hash of ``customer_id``, so split assignments are stable across runs."""
    hash_bucket = f"pmod(xxhash64(customer_id, 'split', {SEED}), 10)"
    split_name = (
        f"CASE WHEN NOT {is_true(IS_LABELLED)} THEN 'unlabelled' WHEN {hash_bucket} < {TRAIN_TENTHS} THEN 'train' "
        f"WHEN {hash_bucket} < {TRAIN_TENTHS + VALID_TENTHS} THEN 'valid' ELSE 'test' END"
    )
    return features.selectExpr(
        "customer_id", f"{split_name} AS split_name", *FEATURES, "target"
    )


def finite_features(features: Sequence[str] = FEATURES) -> list[str]:
    """Build expressions that cast features to double, replacing NaN and infinities with null."""
    return [f"double({finite_or_null(name)}) AS {name}" for name in features]


def feature_moments(
    df: DataFrame, stddev_fn: str = "stddev_pop", features: Sequence[str] = FEATURES
) -> dict[str, tuple[float | None, float | None]]:
    """Compute each feature's mean and standard deviation over its finite values.

    Merging partial moments introduces floating-point error, so constant features are detected by min = max.
    """
    is_constant = "min(value) = max(value)"
    aggregates = aliased_columns(
        mean=f"if({is_constant}, min(value), avg(value))",
        spread=f"if({is_constant}, 0D, {stddev_fn}(value))",
    )
    moments_df = feature_values(df, features).groupBy("feature").agg(*aggregates)
    return dict.fromkeys(features, (None, None)) | {
        name: (mean, stddev) for name, mean, stddev in moments_df.collect()
    }


def standardize_features(
    df: DataFrame, moments: dict[str, tuple[float | None, float | None]]
) -> DataFrame:
    """Replace each feature with its z-score. A zero standard deviation is treated as 1; a missing mean gives null."""

    def z_score_expr(name: str) -> str:
        mean, stddev = moments[name]
        scaled = (
            "NULL"
            if mean is None
            else f"({finite_or_null(name)} - {number(mean)}) / {number(stddev or 1)}"
        )
        return f"double({scaled}) AS {name}"

    return df.selectExpr(
        *(z_score_expr(name) if name in moments else name for name in df.columns)
    )


def _deterministic_uniform(*hash_inputs: str) -> str:
    """Build an expression that hashes the inputs to a uniform value in (0, 1), so retries are deterministic."""
    return f"((shiftrightunsigned(xxhash64({', '.join(hash_inputs)}), 12) + 0.5D) / {number(2**52)})"


def shifted_features(
    df: DataFrame, strength: float = SHIFT_STRENGTH, seed: int = SEED
) -> DataFrame:
    """Simulate drift: scale the first ten numeric features and add Gaussian noise with each feature's stddev."""
    moments = feature_moments(df, "stddev_samp", SHIFTED_FEATURES)

    def shift_expr(name: str) -> str:
        radius, angle = (
            _deterministic_uniform("customer_id", text(name), str(seed), salt)
            for salt in ("1", "2")
        )
        noise = f"sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle})"
        return f"{number(strength)} * {name} + {number(moments[name][1] or 0)} * {noise} AS {name}"

    return df.selectExpr(
        *(shift_expr(name) if name in moments else name for name in df.columns)
    )


def sample_customers(
    features: DataFrame, sample_size: int, seed: int = SEED
) -> DataFrame:
    """Sample ``sample_size`` customers without replacement. The result is independent of input row order."""
    sample_df = features.orderBy(
        F.xxhash64("customer_id", F.lit(seed)), "customer_id"
    ).limit(sample_size)
    return sample_df.selectExpr("customer_id", *finite_columns(FEATURE_TYPES))


def sample_with_replacement(
    features: DataFrame, sample_size: int | None = None, seed: int = SEED
) -> DataFrame:
    """Sample ``sample_size`` customers (default: the input row count) with replacement, numbered by ``draw_no``.

    Each draw is hashed to a consecutive customer index, so the result is independent of input row order.
    """
    row_count = features.count()
    ids_df = features.selectExpr("customer_id", "1L AS n")
    indexed_df = running_totals(ids_df, [], "customer_id", ["n"]).selectExpr(
        "customer_id", "cum_n - 1 AS pick"
    )
    draws_df = features.sparkSession.range(
        row_count if sample_size is None else sample_size
    ).selectExpr(
        "id + 1 AS draw_no",
        f"pmod(xxhash64(id, {int(seed)}), {max(row_count, 1)}L) AS pick",
    )
    return (
        draws_df.join(indexed_df, "pick")
        .join(features, "customer_id")
        .select("draw_no", *features.columns)
    )
