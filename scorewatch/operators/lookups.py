"""Lookup joins that attach per-group results to their source rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.functions.columns import string_array_literal
from scorewatch.session import materialize

BROADCAST_ROW_LIMIT = 200_000


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a narrow lookup table with one row per key, choosing the join strategy by its row count.

    Small lookups are broadcast, which avoids shuffling ``rows`` and is unaffected by key skew. Large lookups
    use a shuffle join and rely on adaptive query execution to split skewed partitions.
    """
    materialized_df = materialize(lookup_df)
    should_broadcast = materialized_df.count() <= BROADCAST_ROW_LIMIT
    return rows.join(
        F.broadcast(materialized_df) if should_broadcast else materialized_df,
        list(keys),
        how,
    )


def names_to_dataframe(
    spark: SparkSession, names: Sequence[str], column: str = "feature"
) -> DataFrame:
    """Return one row per name, for use as the left side of a join so reports include features without values."""
    return spark.sql(f"SELECT explode({string_array_literal(names)}) AS {column}")
