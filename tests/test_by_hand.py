"""One small test per job family, with hand-computed expected values. All rows are synthetic."""

import math

import pytest

from scorewatch.jobs import JOBS
from scorewatch.schema import MAIN_MODEL
from tests.odd_tables import timestamp_at
from tests.support import INF, NAN, collect_by_key, write_tables

SECONDS_PER_DAY = 86_400
# One customer's 16 base feature values and the 17 features derived from them.
BASE_VALUES = [
    40,
    1,
    5.0,
    300.0,
    800.0,
    400.0,
    100.0,
    200.0,
    250.0,
    1000.0,
    50.0,
    80.0,
    25.0,
    12.0,
    100.0,
    0.0,
]
DERIVED_VALUES = [
    2,
    0.5,
    750,
    0.2,
    0.4,
    0.3,
    0.375,
    0.5,
    0.5,
    30,
    0.5,
    2.5,
    8,
    1,
    1,
    1,
    1,
]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, **tables):
        return JOBS[name](spark, write_tables(tmp_path, **tables))

    return run_job


def values(row: dict, *columns: str) -> list:
    return [row[column] for column in columns]


def version(version_no: int, stage: str, **overrides) -> dict:
    id_fields = {
        "version_id": version_no,
        "model_name": MAIN_MODEL,
        "version_no": version_no,
        "run_id": f"run{version_no}",
    }
    return (
        id_fields
        | {
            "stage": stage,
            "created_at": timestamp_at(0),
            "intercept": 0.0,
            "nodes": [],
            "weights": [],
        }
        | overrides
    )


def test_model_metrics(run):
    # AUC: of the 4 x 6 positive-negative pairs, 6 + 5 + 4 + 1 are concordant and 1 is tied.
    # KS: TPR - FPR peaks at threshold 0.6, where TPR = 3/4 and FPR = 2/6.
    outcomes = [
        (0.9, 1),
        (0.8, 1),
        (0.8, 0),
        (0.7, 0),
        (0.6, 1),
        (0.5, 0),
        (0.4, 0),
        (0.3, 0),
        (0.2, 1),
        (0.1, 0),
    ]
    scores = [
        {
            "score_id": i,
            "customer_id": i,
            "model_name": "champion",
            "score": score,
            "target": target,
        }
        for i, (score, target) in enumerate([*outcomes, (NAN, 1)])
    ]
    metrics = collect_by_key(run("compare_models", model_scores=scores), "model_name")[
        "champion"
    ]
    assert values(metrics, "row_count", "auc", "ks", "lift10") == pytest.approx(
        [10, 16.5 / 24, 5 / 12, 2.5]
    )
    assert run("model_ks").first().cut_score == 0.6
    customers = [{"customer_id": i} for i in range(11)]
    assert [
        row[:3] for row in run("top_customers", card_customers=customers).collect()
    ] == [(0, 1, 0.9)]


def test_serving(run):
    model = version(
        1,
        "Production",
        weights=[
            {"feature": "age", "center": 40.0, "spread": 2.0, "weight": math.log(3)}
        ],
    )
    other_features = [float(value) for value in [*BASE_VALUES, *DERIVED_VALUES][1:]]
    vectors = [
        [40.5, *other_features],
        [41.5, *other_features],
        [38.0, *other_features],
        [1.0, 2.0, 3.0],
        [],
        [INF, *other_features],
    ]
    requests = [
        {"request_id": i, "received_at": timestamp_at(i), "features": vector}
        for i, vector in enumerate(vectors)
    ]
    responses_df = run(
        "serve_requests", predict_requests=requests, model_registry=[model]
    ).orderBy("request_id")
    assert responses_df.select(
        "status", "propensity_score", "will_open_card"
    ).collect() == [
        (200, 0.5, True),
        (200, 0.75, True),
        (200, 0.25, False),
        (400, None, None),
        (400, None, None),
        (500, None, None),
    ]
    assert {
        row.status
        for row in run(
            "serve_requests", model_registry=[version(1, "Staging")]
        ).collect()
    } == {503}


def test_drift_statistics(run):
    validation_rows = [
        {
            "customer_id": i,
            "split_name": "valid",
            "age": 30 + i % 2 * 4,
            "gender": i % 2,
        }
        for i in range(40)
    ]
    captured_features = [
        [("age", 33.0 + i % 2 * 4), ("gender", float(i < 70))] for i in range(100)
    ]
    captures = [
        {"capture_id": i, "received_at": timestamp_at(i), "features": features}
        for i, features in enumerate(captured_features)
    ]
    age_drift = collect_by_key(
        run("drift_wasserstein", card_features=validation_rows, captures=captures),
        "feature",
    )["age"]
    assert values(
        age_drift, "distance", "reference_std", "normed_distance"
    ) == pytest.approx([3, 2, 1.5])
    assert collect_by_key(run("drift_ks"), "feature")["age"]["statistic"] == 0.5
    gender_drift = collect_by_key(run("drift_chi_square"), "feature")["gender"]
    assert values(gender_drift, "statistic", "p_value") == pytest.approx(
        [16, math.erfc(4 / math.sqrt(2))]
    )


def test_counters(run):
    series = {"metric": "api_requests_total", "instance_name": "a", "label_text": ""}
    samples = [
        series | {"scraped_at": timestamp_at(10 * i), "sample_value": value}
        for i, value in enumerate([40, 43, 48, 4])
    ]
    rates = run("counter_rate", metric_samples=samples).orderBy("scraped_at").collect()
    assert [row.per_second for row in rates] == [None, 0.3, 0.4, 0.4]
    assert run("counter_increase").first()[-4:] == (4, 1, 12, 0.04)


def test_streaming_latency_quantiles(run):
    base_call = {
        "http_method": "POST",
        "endpoint": "/predict",
        "status": 200,
        "called_at": timestamp_at(1),
        "logged_at": timestamp_at(2),
    }
    calls = [
        base_call | {"call_id": i, "prediction_seconds": 0.003 if i < 8 else 0.02}
        for i in range(10)
    ]
    (window,) = run("stream_latency_quantiles", api_calls=calls * 2).collect()
    assert window[1:] == pytest.approx((10, 0.0035, 0.04, 0.048))
