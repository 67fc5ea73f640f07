"""Helpers for building small test tables and comparing results."""

import math
import shutil
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorewatch.sources.tables import TABLES, table_schema
from scorewatch.sql_checks import load_check_statements

NAN, INF = math.nan, math.inf


def write_tables(
    output_dir: Path, base_dir: str | None = None, **tables: list[dict]
) -> str:
    """Write the given tables as Parquet, copy the rest from ``base_dir`` if set, and return the output path.

    Requires an active SparkSession to parse the schemas.
    """
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        if name in tables:
            schema = to_arrow_schema(StructType.fromDDL(table_schema(name)))
            pq.write_table(
                pa.Table.from_pylist(tables[name], schema),
                output_dir / f"{name}.parquet",
            )
        elif base_dir:
            shutil.copyfile(
                f"{base_dir}/{name}.parquet", output_dir / f"{name}.parquet"
            )
    return str(output_dir)


def split_into_files(data_dir: str, output_dir: Path, num_files: int) -> str:
    """Copy a data directory, distributing each table's rows round-robin across ``num_files`` files."""
    for source in Path(data_dir).glob("*.parquet"):
        table = pq.read_table(source)
        (output_dir / source.name).mkdir(parents=True)
        for part in range(num_files):
            pq.write_table(
                table.take(np.arange(part, len(table), num_files)),
                output_dir / source.name / f"{part}.parquet",
            )
    return str(output_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that each key is unique."""
    rows = collect_rows(df)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def query_duckdb(data_dir: str, statement: str) -> list[dict]:
    """Register the tables in ``data_dir`` as DuckDB views, run the statement and return its rows."""
    connection = duckdb.connect(config={"autoinstall_known_extensions": False})
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(f"{data_dir}/{name}.parquet")
        if path.exists():
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection.sql(statement).to_arrow_table().to_pylist()


def expected_rows(data_dir: str, job_name: str) -> list[dict]:
    return query_duckdb(data_dir, load_check_statements()[job_name])


def _sort_key(row: dict) -> tuple:
    exact_values, rounded_values = [], []
    for name in sorted(row):
        value = row[name]
        if isinstance(value, float):
            rounded_values.append(f"{value + 0:.7e}")
        elif isinstance(value, datetime):
            exact_values.append(str(value.timestamp()))
        elif value is not None:
            exact_values.append(str(value))
    return exact_values, rounded_values


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            actual != actual and expected != expected
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_rows(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    if actual:
        assert list(actual[0]) == list(expected[0])
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    expected = [
        {
            k: float(v) if k in float_columns and v is not None else v
            for k, v in row.items()
        }
        for row in expected
    ]
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def filter_finite(values) -> np.ndarray:
    array = np.array([NAN if value is None else value for value in values], dtype=float)
    return array[np.isfinite(array)]


def read_split_rows(data_dir: str, split_name: str) -> list[dict]:
    return [
        row
        for row in read_rows(data_dir, "card_features")
        if row["split_name"] == split_name
    ]


def read_captured_rows(data_dir: str) -> list[dict]:
    """Return the captures in arrival order, with their features flattened into each row."""
    captures = sorted(
        read_rows(data_dir, "captures"),
        key=lambda row: (row["received_at"], row["capture_id"]),
    )
    return [row | dict(row["features"]) for row in captures]


def sorted_finite_values(rows: list[dict], column: str) -> np.ndarray:
    """Return a column's finite values in ascending order."""
    return np.sort(filter_finite(row.get(column) for row in rows))


def expected_margin(version: dict, row: dict, known_features=None) -> float:
    """Compute a registered model's margin by traversing its trees.

    If ``known_features`` is given, splits on other features use the cover-weighted average of both branches.
    """
    nodes = {(node["tree_no"], node["node_no"]): node for node in version["nodes"]}

    def evaluate_node(node: dict) -> float:
        if node.get("feature") is None:
            return node["leaf_value"]
        left, right = (
            nodes[node["tree_no"], node[side]] for side in ("left_no", "right_no")
        )
        if known_features is not None and node["feature"] not in known_features:
            return (
                left["cover"] * evaluate_node(left)
                + right["cover"] * evaluate_node(right)
            ) / node["cover"]
        x = row[node["feature"]]
        goes_left = (
            node["missing_left"]
            if x is None or not math.isfinite(x)
            else x <= node["threshold"]
        )
        return evaluate_node(left if goes_left else right)

    return version["intercept"] + sum(
        evaluate_node(node) for node in version["nodes"] if node["node_no"] == 0
    )


def pairwise_auc(scores, targets) -> float:
    scores = np.asarray(scores)
    targets = np.asarray(targets)
    differences = scores[targets == 1, None] - scores[targets == 0]
    return float(np.mean((differences > 0) + (differences == 0) / 2))


def cdf_distances(sample_a: np.ndarray, sample_b: np.ndarray) -> tuple[float, float]:
    """Return the Kolmogorov-Smirnov statistic and the Wasserstein-1 distance between two samples."""
    grid = np.union1d(sample_a, sample_b)
    cdfs = [
        np.searchsorted(np.sort(sample), grid, side="right") / len(sample)
        for sample in (sample_a, sample_b)
    ]
    abs_diffs = np.abs(cdfs[0] - cdfs[1])
    return float(abs_diffs.max()), float(abs_diffs[:-1] @ np.diff(grid))
