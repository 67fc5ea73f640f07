"""Tests for the command-line interface."""

import pytest

from scorewatch import cli
from scorewatch.sources.workspace import Workspace
from tests.support import assert_same_rows, expected_rows


@pytest.fixture(autouse=True)
def shared_session(monkeypatch, spark):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.mark.parametrize("words", [["unknown", "--data", "tables"], ["model_auc"]])
def test_rejects_invalid_arguments(words):
    with pytest.raises(SystemExit):
        cli.main(words)


def test_prints_and_writes_result(capsys, spark, tiny_dir, out_dir):
    assert cli.main(["split_summary", "--data", tiny_dir, "--out", out_dir]) == 0
    assert "train" in capsys.readouterr().out
    output_df = (
        Workspace(spark, tiny_dir, out_dir).snapshot("results/split_summary").read()
    )
    assert_same_rows(output_df, expected_rows(tiny_dir, "split_summary"))
