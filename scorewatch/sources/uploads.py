"""Parse JSON bodies posted to the monitor: ``{"data": [record, ...]}`` with free-form records.

Spark's JSON functions stop at the first value and cannot distinguish a malformed body from one that exceeds their
size limits. Python's parser is strict and has no such limits, so it validates each body and splits it into records.
The records are then repartitioned before type conversion, so that one large upload does not cause task skew.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorewatch.functions.columns import aliased_columns
from scorewatch.operators.captures import record_time
from scorewatch.schema import FEATURES
from scorewatch.session import materialize

BATCH_ENDPOINT = "/capture/batch"
REFERENCE_ENDPOINT = "/reference"

_ROWS_PER_BATCH = 2000
_CHUNK_BYTES = 2**18
_NUMERIC_COLUMNS = ("propensity_score", *FEATURES)
_RECORD_METADATA_SCHEMA = (
    "upload_id bigint, received_at timestamp, record_no int, added int"
)
_PARSED_UPLOAD_SCHEMA = f"{_RECORD_METADATA_SCHEMA}, record string, refusal string, body string, description string, feature_names array<string>"
_TYPED_RECORD_SCHEMA = f"{_RECORD_METADATA_SCHEMA}, sent string, model_version string, {', '.join(f'{name} double' for name in _NUMERIC_COLUMNS)}"


def _reject_json_constant(word: str) -> None:
    raise ValueError(f"{word} is not JSON")


def _parse_int(digits: str) -> int | float:
    """Parse a JSON integer, reading very long ones as floats to avoid an overflow error on later conversion."""
    return int(digits) if len(digits) < 300 else float(digits)


def _decode_json(document: str):
    return json.loads(
        document, parse_constant=_reject_json_constant, parse_int=_parse_int
    )


def _as_string(value) -> str | None:
    """Return a string with lone surrogates replaced (UTF-8 cannot encode them), or None for other types."""
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def _as_float(value) -> float | None:
    return float(value) if type(value) in (int, float) else None


def _as_dicts(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield rows as dicts, converting in chunks because Python objects use several times the batch's memory."""
    chunk_size = max(1, len(batch) * _CHUNK_BYTES // max(batch.nbytes, 1))
    for offset in range(0, len(batch), chunk_size):
        yield from batch.slice(offset, chunk_size).to_pylist()


def _flat_map(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def parse_json(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in _as_dicts(batch)
            for result in func(row)
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(parse_json, schema)


def _explode_upload(upload: dict) -> Iterator[dict]:
    try:
        document = _decode_json(upload["body"] or "")
    except (ValueError, RecursionError) as error:
        yield upload | {
            "refusal": (
                "nested_too_deeply"
                if isinstance(error, RecursionError)
                else "malformed"
            )
        }
        return
    records = document.get("data") if isinstance(document, dict) else None
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        yield upload | {"refusal": "no_array_of_records"}
        return

    feature_names = document.get("feature_names")
    feature_names = (
        [_as_string(name) for name in feature_names]
        if isinstance(feature_names, list)
        else []
    )
    accepted_upload = upload | {"body": None, "added": len(records)}
    yield accepted_upload | {
        "description": _as_string(document.get("description")) or None,
        "feature_names": (
            feature_names if feature_names and None not in feature_names else None
        ),
    }
    for record_no, record in enumerate(records, start=1):
        yield accepted_upload | {
            "record_no": record_no,
            "record": json.dumps(record, separators=(",", ":")),
        }


def parse_uploads(uploads: DataFrame, endpoint: str) -> tuple[DataFrame, DataFrame]:
    """Parse the uploads to one endpoint and return ``(uploads, records)``.

    An upload is accepted if its body is exactly one JSON object whose ``data`` is an array of objects. Accepted
    uploads have ``added``, ``description`` and ``feature_names``, and each of their records is returned as a full
    JSON string in ``record``. Rejected uploads have a ``refusal`` reason and retain their ``body``. For duplicate
    JSON keys, the last value is used.
    """
    bodies = uploads.where(uploads.endpoint == endpoint).select(
        "upload_id", "received_at", "body"
    )
    parsed = materialize(_flat_map(bodies, _explode_upload, _PARSED_UPLOAD_SCHEMA))
    records = parsed.where("record_no IS NOT NULL").select(
        "upload_id", "received_at", "record_no", "added", "record"
    )
    return parsed.where("record_no IS NULL").drop(
        "record_no", "record"
    ), records.repartition("upload_id", "record_no")


def _parse_typed_record(row: dict) -> Iterator[dict]:
    record = json.loads(row["record"])
    version = record.get("model_version")
    text_fields = {
        "sent": record.get("timestamp"),
        "model_version": str(version) if type(version) is int else version,
    }
    numeric_fields = {key: _as_float(record.get(key)) for key in _NUMERIC_COLUMNS}
    yield row | numeric_fields | {
        name: _as_string(value) for name, value in text_fields.items()
    }


def parse_typed_records(records: DataFrame, *, whole: bool = False) -> DataFrame:
    """Parse records into one column per feature. Feature values that are not JSON numbers become null.

    If ``whole`` is set, also retain the raw ``record`` column.
    """
    typed = _flat_map(
        records,
        _parse_typed_record,
        f"{_TYPED_RECORD_SCHEMA}, record string" if whole else _TYPED_RECORD_SCHEMA,
    )
    return typed.select("*", *aliased_columns(record_time=record_time("sent"))).drop(
        "sent"
    )


def _parse_keyed_record(row: dict) -> Iterator[dict]:
    record = {
        _as_string(key): value for key, value in json.loads(row["record"]).items()
    }
    features = {key: _as_float(value) for key, value in record.items()}
    non_numeric_keys = [
        key
        for key, value in record.items()
        if value is not None and features[key] is None
    ]
    yield row | {"features": features, "non_numeric": non_numeric_keys}


def parse_keyed_records(records: DataFrame) -> DataFrame:
    """Parse all record keys into a ``features`` map. ``non_numeric`` lists those with non-null, non-numeric values."""
    return _flat_map(
        records,
        _parse_keyed_record,
        f"{_RECORD_METADATA_SCHEMA}, features map<string, double>, non_numeric array<string>",
    )


def get_latest_upload_id(uploads: DataFrame) -> int | None:
    """Return the ID of the latest accepted, non-empty upload, or None if there is none."""
    return (
        uploads.where("added > 0")
        .selectExpr("max_by(upload_id, struct(received_at, upload_id))")
        .first()[0]
    )


def record_keys(records: DataFrame) -> DataFrame:
    """Return the sorted, distinct top-level record ``keys`` per upload, omitting uploads that have none."""
    keys = parse_keyed_records(records).selectExpr(
        "upload_id", "explode(map_keys(features)) AS key"
    )
    return keys.groupBy("upload_id").agg(
        *aliased_columns(keys="array_sort(collect_set(key))")
    )


def reference_statuses(uploads: DataFrame, records: DataFrame) -> DataFrame:
    """Return each reference upload's status and, if usable, its size, description, features and observed ``keys``."""
    latest_id = get_latest_upload_id(uploads)
    status_expr = (
        "CASE WHEN added IS NULL THEN 'invalid' WHEN added = 0 THEN 'empty' "
        f"WHEN upload_id = {'NULL' if latest_id is None else f'{latest_id}L'} THEN 'current' ELSE 'superseded' END"
    )
    return uploads.join(record_keys(records), "upload_id", "left").selectExpr(
        "upload_id",
        "received_at",
        f"{status_expr} AS status",
        "bigint(nullif(added, 0)) AS samples",
        "if(added > 0, description, NULL) AS description",
        "if(added > 0, coalesce(feature_names, keys, array()), NULL) AS features",
        "keys",
    )
