"""Validation and profiling of the training table before model fitting."""

from pyspark.sql import DataFrame, SparkSession

from scorewatch.operators import correlations, quality
from scorewatch.sources.tables import read_split, read_table


def validate_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data-quality suite on every split: missing values, domains, ranges, class balance, duplicates.

    Failed checks are returned as rows. An empty table, or one with the wrong columns, raises an error.
    """
    return quality.table_checks(read_table(spark, data_dir, "card_features"))


def validate_engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each split that violate the range and consistency rules for derived features."""
    return quality.rule_violations(read_table(spark, data_dir, "card_features"))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's size, target rate, class balance and consistency with the train split."""
    return quality.split_rates(read_table(spark, data_dir, "card_features"))


def duplicate_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List groups of duplicate training rows. A group that spans several splits indicates data leakage."""
    return quality.duplicate_groups(read_table(spark, data_dir, "card_features"))


def feature_shape_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the constant, extremely skewed and all-zero columns of the train split."""
    return quality.shape_checks(read_split(spark, data_dir, "train"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations on the train split to identify redundant features."""
    return correlations.correlation_matrix(read_split(spark, data_dir, "train"))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with the target, per split."""
    return correlations.correlations_with_target(
        read_table(spark, data_dir, "card_features"), ["split_name"]
    )


def flag_target_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target rate by gender and by each flag, per split."""
    return quality.flag_rates(read_table(spark, data_dir, "card_features"))
