"""Ingestion of monitor uploads: prediction batches and new drift references."""

import logging

from pyspark.sql import DataFrame, SparkSession

from scorewatch.operators.captures import (
    PRODUCTION_SCHEMA,
    UPLOADED,
    to_production_schema,
)
from scorewatch.operators.features import SEED, sample_customers
from scorewatch.schema import FEATURES
from scorewatch.session import run_concurrently, materialize, create_local_df
from scorewatch.sources import uploads
from scorewatch.sources.reference import describe_reference, store_reference
from scorewatch.sources.tables import read_split
from scorewatch.sources.workspace import Workspace

log = logging.getLogger(__name__)

REFERENCE_SAMPLE_ROWS = 500


def _quarantine_rejected_uploads(
    workspace: Workspace, name: str, parsed: DataFrame
) -> None:
    rejected = parsed.filter("refusal IS NOT NULL").select(
        "upload_id", "received_at", "refusal", "body"
    )
    workspace.snapshot(f"refused_uploads/{name}").write(rejected)


def capture_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the batches of JSON records posted to the monitor and append them to ``production``.

    Each upload is accepted or rejected as a whole, and uploads already in the table are not appended again.
    Rejected bodies go to ``refused_uploads/batches``, and the added and total row counts to ``capture_totals``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    parsed, raw_records = uploads.parse_uploads(
        workspace.delivered("monitor_uploads"), uploads.BATCH_ENDPOINT
    )
    records, _ = run_concurrently(
        spark,
        lambda: materialize(uploads.parse_typed_records(raw_records)),
        lambda: _quarantine_rejected_uploads(workspace, "batches", parsed),
    )

    production = workspace.journal("production")
    existing_ids = (
        production.read(PRODUCTION_SCHEMA).filter("record_no = 1").select("upload_id")
    )
    new_records = (
        records.join(existing_ids, "upload_id", "left_anti")
        if production.exists()
        else records
    )
    totals = (
        production.append(to_production_schema(new_records, UPLOADED)).count(),
        production.read(PRODUCTION_SCHEMA).count(),
    )
    log.info("added %d records; the production table holds %d", *totals)
    workspace.snapshot("capture_totals").write(
        create_local_df(spark, [totals], "added bigint, total bigint")
    )
    return records.select(
        "upload_id",
        "record_no",
        "added",
        "record_time",
        "propensity_score",
        "model_version",
        *FEATURES,
    )


def replace_reference(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the latest valid reference upload as the drift reference, and return the status of every upload.

    Invalid and empty uploads are rejected. If all are rejected, the existing reference is retained. The snapshot
    stores each full record as JSON in ``record``, plus a column for each feature and for the score.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    parsed, records = uploads.parse_uploads(
        workspace.delivered("monitor_uploads"), uploads.REFERENCE_ENDPOINT
    )
    statuses, _ = run_concurrently(
        spark,
        lambda: workspace.snapshot("reference/uploads").write(
            uploads.reference_statuses(parsed, records)
        ),
        lambda: _quarantine_rejected_uploads(workspace, "references", parsed),
    )
    for current in statuses.filter("status = 'current'").toArrow().to_pylist():
        typed = uploads.parse_typed_records(
            records.filter(records.upload_id == current["upload_id"]), whole=True
        )
        store_reference(
            workspace,
            typed.select("record_no", "record", *FEATURES, "propensity_score"),
            current["description"],
            current["features"],
            column_names=current["keys"] or [],
            upload_id=current["upload_id"],
            uploaded_at=current["received_at"],
        )
    info = describe_reference(workspace).first()
    log.info(
        "reference loaded: %s, with %s rows and the columns %s",
        info.loaded,
        info.samples,
        info.column_names,
    )
    return statuses.drop("keys")


def sample_reference(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    size: int = REFERENCE_SAMPLE_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Draw a reproducible sample of the validation split and store it as a small drift reference.

    With at most 1000 reference rows, the monitor uses significance tests instead of distance metrics. An empty
    sample is not stored.
    """
    sample = sample_customers(read_split(spark, data_dir, "valid"), size, seed)
    return store_reference(
        Workspace(spark, data_dir, out_dir),
        sample,
        f"Sample of the valid split, seed {seed}",
    )


def reference_info(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Describe the loaded drift reference: its row count, the columns present in its records, and its metadata.

    If the workspace has no reference yet, any reference uploads are first ingested with ``replace_reference``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    if workspace.reference_version() is None and workspace.has_delivered(
        "monitor_uploads"
    ):
        replace_reference(spark, data_dir, workspace.root)
    info = describe_reference(workspace)
    return info.select(
        "loaded",
        "upload_id",
        "uploaded_at",
        "samples",
        "column_names",
        "description",
        "features",
    )
