"""Check that query results written by the CLI match the reference SQL, for queries expressible in SQL."""

import duckdb
import pytest

from scorewatch.llm import __main__ as command_line
from scorewatch.llm import queries
from tests.llm.corpus import make_df, to_sorted_tuples


@pytest.fixture(scope="module")
def data_dir(spark, small_dir, tmp_path_factory):
    """Return a directory containing the provided documents and benchmark tables with edge-case rows appended."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    edge_case_rows = [
        (-1, None),
        (-2, ""),
        (-3, " \n"),
        (-4, "Two WORDS"),
        (-5, "two\twords"),
        (-6, "É, two-words!"),
    ]
    for table, id_col in [("documents", "doc_id"), ("benchmark", "item_id")]:
        df = queries.read(spark, small_dir, table).select(id_col, "text")
        df.union(make_df(spark, edge_case_rows)).write.parquet(
            f"{corpus_dir}/{table}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "quality_verdicts", "near_duplicate_classes"]
)
def test_query_matches_reference_sql(monkeypatch, spark, data_dir, out_dir, name):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main([name, "--data", data_dir, "--out", out_dir])
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.sql(
            f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet/*.parquet'"
        )
    result_df = spark.read.parquet(out_dir)
    expected = connection.sql(queries.reference_sql(name))
    assert result_df.columns == expected.columns
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        expected.fetchall()
    )
