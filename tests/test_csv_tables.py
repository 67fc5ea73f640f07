"""Tests for reading source tables from CSV files in the format pandas writes."""

import pandas as pd
import pytest

from scorewatch.plans import scoring
from scorewatch.schema import SchemaError
from scorewatch.sources.tables import read_table
from tests.support import assert_same_rows, expected_rows, read_rows, write_tables


def test_batch_score_on_partitioned_csv_matches_parquet(spark, odd_dir, tmp_path):
    data_dir = write_tables(
        tmp_path, model_registry=read_rows(odd_dir, "model_registry")
    )
    features_pdf = pd.read_parquet(
        f"{odd_dir}/card_features.parquet", dtype_backend="pyarrow"
    )
    for split_name, split_pdf in features_pdf.groupby("split_name"):
        partition_dir = tmp_path / "card_features.csv" / f"split_name={split_name}"
        partition_dir.mkdir(parents=True)
        split_pdf.drop(columns="split_name").iloc[:, ::-1].to_csv(
            partition_dir / "rows.csv", index=False
        )
    assert_same_rows(
        scoring.batch_score(spark, data_dir), expected_rows(odd_dir, "batch_score")
    )


def test_raises_on_missing_columns_and_malformed_values(spark, tmp_path):
    csv_path = tmp_path / "model_scores.csv"
    csv_path.write_text("score_id,customer_id,model_name,score\n1,1,champion,0.5\n")
    with pytest.raises(SchemaError, match="target"):
        read_table(spark, str(tmp_path), "model_scores")

    # The malformed score is synthetic test data.
    csv_path.write_text(
        "score_id,customer_id,model_name,score,target\n1,1,champion,high,0\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        read_table(spark, str(tmp_path), "model_scores").collect()
