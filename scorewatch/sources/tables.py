"""Source table schemas and readers.

Each table is a file or directory in the data directory, named ``NAME.parquet`` or, as a fallback, ``NAME.csv``.
"""

from pyspark.sql import DataFrame, SparkSession

from scorewatch.schema import (
    CUSTOMER_TYPES,
    FEATURE_TYPES,
    NODES_TYPE,
    WEIGHTS_TYPE,
    to_ddl,
    require_columns,
)
from scorewatch.session import set_codegen_method_limit
from scorewatch.sources.storage import Folder

_TRAINING_TYPES = {
    "customer_id": "bigint",
    "split_name": "string",
    **FEATURE_TYPES,
    "target": "int",
}

TABLES = {
    "card_features": _TRAINING_TYPES,
    "feature_exports": {
        "row_id": "bigint",
        "exported_at": "timestamp",
        **_TRAINING_TYPES,
    },
    "card_customers": CUSTOMER_TYPES,
    "extract_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    "account_postings": {
        "posting_id": "bigint",
        "customer_id": "bigint",
        "posted_at": "timestamp",
        "direction": "string",
        "amount": "double",
        "balance_after": "double",
    },
    "model_scores": {
        "score_id": "bigint",
        "customer_id": "bigint",
        "model_name": "string",
        "score": "double",
        "target": "int",
    },
    "predict_requests": {
        "request_id": "bigint",
        "received_at": "timestamp",
        "customer_id": "bigint",
        "features": "array<double>",
        "feature_names": "array<string>",
    },
    "api_calls": {
        "call_id": "bigint",
        "called_at": "timestamp",
        "logged_at": "timestamp",
        "http_method": "string",
        "endpoint": "string",
        "status": "int",
        "latency_seconds": "double",
        "customer_id": "bigint",
        "model_name": "string",
        "model_version": "string",
        "prediction_seconds": "double",
        "propensity_score": "double",
    },
    "captures": {
        "capture_id": "bigint",
        "received_at": "timestamp",
        "features": "map<string, double>",
        "prediction": "double",
        "propensity_score": "double",
        "client_time": "string",
        "model_version": "string",
    },
    "monitor_uploads": {
        "upload_id": "bigint",
        "received_at": "timestamp",
        "endpoint": "string",
        "body": "string",
    },
    "metric_samples": {
        "metric": "string",
        "instance_name": "string",
        "label_text": "string",
        "scraped_at": "timestamp",
        "sample_value": "double",
    },
    "model_registry": {
        "version_id": "bigint",
        "model_name": "string",
        "version_no": "int",
        "stage": "string",
        "run_id": "string",
        "created_at": "timestamp",
        "intercept": "double",
        "nodes": NODES_TYPE,
        "weights": WEIGHTS_TYPE,
    },
    "run_log": {
        "entry_id": "bigint",
        "run_id": "string",
        "experiment": "string",
        "logged_at": "timestamp",
        "kind": "string",
        "entry_key": "string",
        "param_value": "string",
        "metric_value": "double",
    },
}


def table_schema(name: str) -> str:
    """Return the declared schema of a source table as a DDL string."""
    return to_ddl(TABLES[name])


def _read_csv(
    spark: SparkSession, path: str, column_types: dict[str, str]
) -> DataFrame:
    """Read CSV files with a header and columns in any order. A value that does not match its type fails the job."""
    columns = spark.read.csv(path, header=True).columns
    schema = to_ddl({f"`{name}`": column_types.get(name, "string") for name in columns})
    reader = spark.read.options(nanValue="nan", positiveInf="inf", negativeInf="-inf")
    return reader.csv(path, schema, header=True, enforceSchema=False, mode="FAILFAST")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return bool(Folder(spark, data_dir).matches(f"{name}.{{parquet,csv}}"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table and validate its stored columns, since imposing a schema would mask missing ones as nulls."""
    set_codegen_method_limit(spark)
    folder = Folder(spark, data_dir)
    if folder.matches(f"{name}.csv") and not folder.matches(f"{name}.parquet"):
        df = _read_csv(spark, f"{data_dir}/{name}.csv", TABLES[name])
    else:
        df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    require_columns(df, TABLES[name], name)
    return df


def read_split(spark: SparkSession, data_dir: str, split_name: str) -> DataFrame:
    """Read one split of the training table."""
    features = read_table(spark, data_dir, "card_features")
    return features.filter(features.split_name == split_name)


def get_export_at(exports: DataFrame, exported_at_micros: int) -> DataFrame:
    """Return the export in ``feature_exports`` with the given timestamp. Each export is a full training table."""
    return exports.filter(
        f"exported_at = timestamp_micros({exported_at_micros}L)"
    ).select(*_TRAINING_TYPES)


def get_latest_export(exports: DataFrame) -> DataFrame:
    return get_export_at(
        exports,
        exports.selectExpr("coalesce(unix_micros(max(exported_at)), 0)").first()[0],
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a file stream with its declared schema."""
    set_codegen_method_limit(spark)
    # By default Spark ignores new files over a week older than the latest one. Raise the limit so none are skipped.
    reader = spark.readStream.schema(table_schema(name)).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The braces make the path a glob, so the table can be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
