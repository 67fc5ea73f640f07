"""Small synthetic versions of all tables, built to exercise edge cases.

They cover hot keys, frequent ties, duplicates, nulls, NaN, infinities, negative zero, single-class groups,
and timestamps on window boundaries and across a daylight saving transition. The malformed CSV lines and
JSON bodies are intentional.
"""

import json
import random
from datetime import datetime, timedelta, timezone

from scorewatch.schema import (
    BASE_FEATURES,
    BINARY_FEATURES,
    CUSTOMER_TYPES,
    FEATURES,
    INTEGER_FEATURES,
)
from tests.support import INF, NAN

START = datetime(2025, 11, 1, tzinfo=timezone.utc)
NUM_CUSTOMERS = 420


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def maybe_corrupt(
    rng: random.Random,
    value,
    probability: float = 0.08,
    junk=(None, NAN, INF, -INF, 0.0, -0.0),
):
    return rng.choice(junk) if rng.random() < probability else value


def shuffle_with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Return the rows shuffled, with a sample duplicated and the first row repeated many times."""
    rows = rows + rng.sample(rows, len(rows) // 8) + rows[:1] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def random_feature_values(rng: random.Random, shift: float = 0.0) -> dict:
    values = {
        name: maybe_corrupt(rng, round(rng.gauss(1 + shift * (i % 2), 1), 1 + i % 3))
        for i, name in enumerate(FEATURES)
    }
    values |= {
        name: maybe_corrupt(rng, rng.randint(0, 1), junk=(None, 2))
        for name in BINARY_FEATURES
    }
    values["age"] = maybe_corrupt(rng, rng.randint(15, 105), junk=(None, -1))
    values["active_txn_flag"] = 1
    values["low_balance_flag"] = int(rng.random() < 0.2 + shift / 4)
    values["loan_gap"] = 7.1
    values["cash_pressure"] = float(rng.randint(0, 3))
    values["txn_velocity"] = float(rng.randint(0, 4 if shift else 2))
    values["age_x_spend"] = rng.choice([0.0, -0.0, None])
    values["sum_td_this_m"] = rng.choice([None, NAN])
    values["pressure_score"] = 1e6 + rng.random()
    return values


def card_features(rng: random.Random) -> list[dict]:
    rows = [
        {
            "customer_id": i - 5,
            "split_name": rng.choice(["train", "train", "valid", "valid", "test"]),
            **random_feature_values(rng),
            "target": maybe_corrupt(rng, int(rng.random() < 0.3), junk=(None, -1, 2)),
        }
        for i in range(NUM_CUSTOMERS)
    ]
    duplicates = [
        {
            **rows[i % 3],
            "customer_id": 2**62 + i,
            "split_name": ("train", "test")[i % 2],
        }
        for i in range(40)
    ]
    return rows + duplicates + [{"customer_id": 9000, "split_name": "Train"}]


def feature_exports(rng: random.Random) -> list[dict]:
    return [
        row | {"row_id": i, "exported_at": timestamp_at(5.1 * 86400)}
        for i, row in enumerate(card_features(rng)[:300])
    ]


def card_customers(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(NUM_CUSTOMERS - 20):
        values = {
            name: maybe_corrupt(rng, float(rng.randint(-2, 9)), 0.15)
            for name in BASE_FEATURES
        }
        values["age"] = maybe_corrupt(
            rng, rng.choice([21, 22, 40, 60, 61]), junk=(None,)
        )
        values["gender"] = rng.choice(
            ["0", "1", "Male", "Female", "male", " 1", "", "Autre é", None]
        )
        rows.append(
            {"customer_id": i, **values, "target": rng.choice([0, 0, 1, None, 2])}
        )
    return shuffle_with_duplicates(rng, rows)


def extract_lines(rng: random.Random) -> list[dict]:
    header = ",".join(CUSTOMER_TYPES)
    edge_case_fields = ["", "NA", "NaN", " NA", "na", " 7 ", "+7", "-0"]
    edge_case_fields += ["1.", ".5", "1e3", "1.5E-2", "1d", "Infinity", "٣", "7\t"]
    edge_case_fields += [
        "7\n",
        "9223372036854775807",
        "9223372036854775808",
        "2147483648",
        "1 000",
        "0x1F",
        "007",
        "x" * 5000,
    ]

    def make_line() -> str:
        fields = [
            str(rng.randint(380, 440)),
            "30",
            rng.choice(["Male", " F "]),
            *["1.25"] * 14,
            "1",
        ]
        if rng.random() < 0.7:
            fields[rng.choice([0, 1, 2, 3, 16, 17])] = rng.choice(edge_case_fields)
        return rng.choice(
            [",".join(fields)] * 9
            + ["", ",".join(fields[:-1]), ",".join(fields) + ",", "," * 17]
        )

    files = {
        "a.csv": [header, *(make_line() for _ in range(200))],
        "é.csv": [header, *(make_line() for _ in range(40))],
        "Z.csv": [header, *(make_line() for _ in range(40))],
        "only_header.csv": [header],
        "empty_header.csv": ["", make_line()],
        "no_header.csv": [None, make_line(), make_line()],
        "shouting.csv": [header.upper(), make_line()],
        "twice.csv": [header + ",age,,note", make_line()],
        "swapped.csv": [header.replace("age,gender", "gender,age"), make_line()],
    }
    lines = [
        (name, i + 1, text)
        for name, texts in files.items()
        for i, text in enumerate(texts)
        if text is not None
    ]
    rng.shuffle(lines)
    return [
        {"line_id": i, "file_name": f, "line_no": n, "line_text": text}
        for i, (f, n, text) in enumerate(lines)
    ]


def account_postings(rng: random.Random) -> list[dict]:
    rows = [
        {
            "posting_id": i,
            "customer_id": rng.choice(
                [1, 1, 1, None, rng.randint(2, 40), rng.randint(2, 40)]
            ),
            "posted_at": timestamp_at(
                86400 * rng.randint(-330, 100) + rng.choice([0, 0, 3600, 86399.5])
            ),
            "direction": rng.choice(["CR", "DR", " cr ", "Dr", "ADJ", "", None]),
            "amount": maybe_corrupt(rng, rng.randint(-50, 900) / 4),
            "balance_after": maybe_corrupt(rng, rng.randint(-500, 9000) / 4),
        }
        for i in range(600)
    ]
    return shuffle_with_duplicates(rng, rows)


def model_scores(rng: random.Random) -> list[dict]:
    models = {
        "champion": (
            900,
            lambda: rng.choice([0.9, 0.9, round(rng.random() * 0.93, 2)]),
            (0, 0, 1, None, -1),
        ),
        "Champion": (7, rng.random, (0, 1)),
        "baseline": (301, lambda: maybe_corrupt(rng, round(rng.random(), 4)), (0, 1)),
        "challenger": (101, lambda: rng.choice([0.0, -0.0, 0.5, 1.0]), (0, 1)),
        "flat": (50, lambda: 0.25, (0, 1)),
        "no_takers": (30, lambda: round(rng.random(), 3), (0,)),
        "all_takers": (21, lambda: round(rng.random(), 1), (1,)),
        "single": (1, lambda: 0.5, (1,)),
        "pair": (2, lambda: round(rng.random(), 3), (0, 1)),
        "unscored": (5, lambda: NAN, (0, 1)),
    }
    rows = [
        {
            "customer_id": rng.randrange(NUM_CUSTOMERS),
            "model_name": name,
            "score": score_fn(),
            "target": rng.choice(targets),
        }
        for name, (count, score_fn, targets) in models.items()
        for _ in range(count)
    ]
    rng.shuffle(rows)
    return [{"score_id": 2**60 + i, **row} for i, row in enumerate(rows)]


def predict_requests(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(260):
        values = random_feature_values(rng, 1.0)
        values |= {
            name: rng.choice([0.5, 1.5, 2.5, 1.0, 40.5, NAN, -0.4])
            for name in INTEGER_FEATURES
        }
        vector = [
            NAN if values[name] is None else float(values[name]) for name in FEATURES
        ]
        vector = rng.choice(
            [vector] * 12
            + [
                None,
                [],
                vector[:-1],
                vector * 3,
                [None, *vector[1:]],
                [INF, *vector[1:]],
            ]
        )
        feature_names = rng.choice(
            [
                None,
                None,
                [],
                list(FEATURES),
                ["age", "age", None, "Âge "],
                [*reversed(FEATURES), "x"],
            ]
        )
        customer_id = rng.choice([None, i])
        rows.append(
            {
                "request_id": i,
                "received_at": timestamp_at(i // 2 * 3600),
                "customer_id": customer_id,
                "features": vector,
                "feature_names": feature_names,
            }
        )
    return shuffle_with_duplicates(rng, rows)


def api_calls(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(900):
        seconds = rng.choice([0, 86400, 102000]) + rng.choice(
            [30 * rng.randint(0, 40), round(rng.uniform(0, 1200), 6)]
        )
        rows.append(
            {
                "call_id": i,
                "called_at": timestamp_at(seconds),
                "logged_at": timestamp_at(
                    seconds + rng.choice([0.25, 600, 600.000001, -5, 100000])
                ),
                "http_method": rng.choice(["POST"] * 6 + ["GET", "post"]),
                "endpoint": rng.choice(
                    ["/predict"] * 7 + ["/model/reload", "/predict/", "/santé|x"]
                ),
                "status": rng.choice([200] * 9 + [400, 422, 500, 503]),
                "latency_seconds": maybe_corrupt(
                    rng, rng.choice([0.01, 0.05, 1.0, 12.0, rng.random()])
                ),
                "customer_id": rng.choice(
                    [
                        7,
                        None,
                        rng.randrange(NUM_CUSTOMERS),
                        rng.randrange(NUM_CUSTOMERS),
                    ]
                ),
                "model_name": rng.choice(["card_uptake"] * 4 + ["Card_uptake"]),
                "model_version": rng.choice(["10", "10", "2", "010", "unknown", None]),
                "prediction_seconds": maybe_corrupt(
                    rng, rng.choice([0.001, 0.005, 2.0, rng.random() / 10])
                ),
                "propensity_score": maybe_corrupt(
                    rng, rng.choice([0.1, 0.3, 0.7, 1.0, round(rng.random(), 2)])
                ),
            }
        )
    return shuffle_with_duplicates(rng, rows)


def captures(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(800):
        day = rng.choice([0, 1, 1, 1, 2, 2, 2, 5, 5, 5])
        values = {
            name: x if x is None else float(x)
            for name, x in random_feature_values(rng, float(day > 1)).items()
        }
        values = {
            name: x
            for name, x in values.items()
            if rng.random() > 0.03 and (name, day) != ("age", 2)
        }
        rows.append(
            {
                "capture_id": rng.randrange(10**6) * 1000 + i,
                "received_at": timestamp_at(
                    day * 86400 + rng.choice([0, 7200, 7199.999999, 19800.25, 86399])
                ),
                "features": list(
                    rng.choice(
                        [values] * 20 + [{}, {**values, "Age": 1.0, "âge ": None}]
                    ).items()
                ),
                "prediction": maybe_corrupt(rng, 1.0),
                "propensity_score": maybe_corrupt(rng, rng.random()),
                "client_time": rng.choice(
                    [None, "", " ", "yesterday", "2025-11-01T00:00:00"]
                ),
                "model_version": rng.choice([None, "10"]),
            }
        )
    return rows


def monitor_uploads(rng: random.Random) -> list[dict]:
    edge_case_values = [
        None,
        "7",
        "",
        True,
        {"age": 1},
        [1],
        1e300,
        -0.0,
        10**18,
        2.5e-9,
        7,
        7.0,
        "NaN",
    ]

    def make_record() -> dict:
        keys = rng.sample(
            [
                *FEATURES[:6],
                "propensity_score",
                "timestamp",
                "model_version",
                "Age",
                "é",
            ],
            rng.randint(0, 9),
        )
        return {key: rng.choice(edge_case_values) for key in keys}

    extra_fields = [
        {},
        {"description": "", "feature_names": []},
        {"description": 5, "feature_names": ["b", 1]},
        {"description": "für später", "feature_names": ["b", "a", "b"]},
        {"feature_names": ["a", None]},
        {"feature_names": "age"},
    ]
    bodies = [
        json.dumps({"data": [make_record() for _ in range(rng.randint(1, 9))], **extra})
        for extra in extra_fields * 3
    ]
    bodies += [
        None,
        "",
        "null",
        "[]",
        "{}",
        '{"data": null}',
        '{"data": {}}',
        '{"data": "[{}]"}',
        '{"data": []}',
    ]
    bodies += [
        '{"data": [{}]}',
        '{"data": [{}, 1]}',
        '{"data": [null]}',
        '{"data": [[]]}',
        '{"Data": [{}]}',
    ]
    bodies += [
        '[{"data": [{}]}]',
        '{"data": [{"age": 1}]',
        '{"data": [{}]} trailing',
        '{"data": [{}]}{"data": [{}]}',
    ]
    bodies += [
        "{'data': [{}]}",
        ' {"data" : [ {"age": 1E2} ] }\n',
        '{"data": [{}]}, "mark": 1}',
    ]
    uploads = [
        (endpoint, body)
        for endpoint in ("/capture/batch", "/reference", "/reference/")
        for body in bodies
    ]
    rng.shuffle(uploads)
    return [
        {
            "upload_id": i,
            "received_at": timestamp_at(102600.25 + rng.randint(0, 3)),
            "endpoint": endpoint,
            "body": body,
        }
        for i, (endpoint, body) in enumerate(uploads)
    ]


def metric_samples(rng: random.Random) -> list[dict]:
    bucket_metric = "model_prediction_latency_seconds_bucket"
    counters = [
        (bucket_metric, f'le="{le}",model_name="m"')
        for le in ("0.01", "0.5", "1", "1.0", "+Inf", "many")
    ]
    counters += [
        (bucket_metric, 'model_name="m",scale="2"'),
        ("model_propensity_score_bucket", 'le="0.5"'),
    ]
    counters += [
        (name, 'model_name="m"')
        for name in ("model_propensity_score_sum", "model_propensity_score_count")
    ]
    counters += [
        (name, "")
        for name in (
            "api_requests_total",
            "model_predictions_total",
            "monitor_analyses_total",
        )
    ]
    counters += [
        ("model_prediction_errors_total", 'error_type="é"'),
        ("apixtotal", ""),
        ("other_count", ""),
    ]
    gauges = {
        ("monitor_drift_score", ""): [0.05, 0.1, 0.2, 0.2, 0.3, 0.6, 0.6],
        ("monitor_drift_score", 'shard="b"'): [0.4] * 30 + [0.0],
        ("monitor_drifted_features", ""): [3.0, 5.0, 6.0, 8.0],
        ("monitor_drift_detected", ""): [0.0, 1.0, 2.0],
        ("monitor_feature_drift", 'feature_name="age"'): [0.0, 1.0],
        ("monitor_feature_drift", 'feature_name="Âge",zone="x"'): [1.0],
        ("monitor_feature_drift", ""): [1.0],
        ("model_version_info", 'version="9"'): [9.0],
        ("model_version_info", 'version="10"'): [10.0, NAN],
        ("never_valued", ""): [NAN, None],
    }
    scrape_offsets = [
        *range(3300, 3900, 10),
        *range(7100, 7300, 30),
        14400,
        14400.5,
        18001,
        -30 * 86400 + 18001,
        -31 * 86400,
    ]
    rows = []
    for instance in ("a", "B"):
        for series in (*counters, *gauges):
            total = 0.0
            for seconds in sorted(
                rng.sample(scrape_offsets, 50)
                + ([] if instance == "a" else [10800.001])
            ):
                total = (
                    rng.randint(0, 3)
                    if rng.random() < 0.05
                    else total + rng.randint(0, 40) / 2
                )
                value = maybe_corrupt(
                    rng,
                    rng.choice(gauges[series]) if series in gauges else float(total),
                    junk=(None, NAN, INF),
                )
                rows.append(
                    {
                        "metric": series[0],
                        "instance_name": instance,
                        "label_text": series[1],
                        "scraped_at": timestamp_at(seconds),
                        "sample_value": value,
                    }
                )
    return shuffle_with_duplicates(rng, rows)


def random_tree(
    rng: random.Random,
    tree_no: int,
    max_depth: int,
    features=FEATURES[:8],
    split_probability: float = 0.8,
) -> list[dict]:
    """Generate an unbalanced tree with non-contiguous node IDs that may split on a feature more than once."""
    nodes = []
    node_ids = iter([0, *rng.sample(range(1, 9000), 8000)])

    def build_subtree(remaining_depth: int) -> dict:
        node = {"tree_no": tree_no, "node_no": next(node_ids)}
        nodes.append(node)
        if remaining_depth == 0 or (
            remaining_depth < max_depth and rng.random() > split_probability
        ):
            node |= {
                "leaf_value": rng.randint(-64, 64) / 128,
                "cover": rng.randint(1, 99),
            }
        else:
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            node |= {
                "feature": rng.choice(features),
                "threshold": rng.choice([0.0, 0.5, 1.0, 1.5, 40.0]),
            }
            node |= {
                "missing_left": rng.random() < 0.5,
                "left_no": left["node_no"],
                "right_no": right["node_no"],
            }
            node |= {
                "gain": rng.randint(0, 3) / 2,
                "cover": left["cover"] + right["cover"],
            }
        return node

    build_subtree(max_depth)
    rng.shuffle(nodes)
    return nodes


VERSIONS = {
    "card_uptake": {
        2: "Production",
        9: "Archived",
        10: "Production",
        11: "Staging",
        12: "None",
        13: "None",
    },
    "Card_uptake": {2: "Archived", 10: "Production"},
    "card_uptake_linear": {1: "Production", 2: "Archived"},
    "equal": {1: "Archived", 2: "Production"},
    "unlogged": {1: "Archived", 3: "Production", 4: "none"},
    "unreleased": {1: "Staging"},
}


def model_registry(rng: random.Random) -> list[dict]:
    rows = []
    for name, stages in VERSIONS.items():
        for version_no, stage in stages.items():
            is_linear = name == "card_uptake_linear"
            weights = [
                {
                    "feature": f,
                    "center": 1.0,
                    "spread": 0.5,
                    "weight": 0.0 if f == "pressure_score" else rng.gauss(0, 0.05),
                }
                for f in FEATURES
            ]
            depths = [0] if version_no == 13 else [3, 0, 5, 2, 4]
            rows.append(
                {
                    "version_id": len(rows),
                    "model_name": name,
                    "version_no": version_no,
                    "stage": stage,
                    "run_id": (
                        None
                        if (name, version_no) == ("unlogged", 3)
                        else f"{name}-{version_no}"
                    ),
                    "created_at": timestamp_at(-version_no * 3 * 86400),
                    "intercept": -0.25,
                    "nodes": (
                        []
                        if is_linear
                        else [
                            n
                            for t, depth in enumerate(depths)
                            for n in random_tree(rng, t, depth)
                        ]
                    ),
                    "weights": weights if is_linear else [],
                }
            )
    return rows


def run_log(rng: random.Random) -> list[dict]:
    entries = []
    for name, stages in VERSIONS.items():
        for version_no in (*stages, 50, 51, 52):
            run = {"run_id": f"{name}-{version_no}", "experiment": name}
            for key in rng.choices(
                ["valid_ks", "valid_lift10", "test_auc", "learning_rate", "num_leaves"],
                k=9,
            ):
                entry = {
                    "param_value": rng.choice(["0.050", None, "31"]),
                    "metric_value": maybe_corrupt(rng, rng.choice([0.35, 2.5])),
                }
                entries.append(
                    {
                        **run,
                        "logged_at": timestamp_at(rng.randint(0, 1)),
                        "kind": rng.choice(["param", "metric"]),
                        "entry_key": key,
                        **entry,
                    }
                )
            final_auc = (
                0.8
                if name == "equal"
                else NAN if version_no == 52 else 0.86 - version_no % 50 / 100
            )
            for seconds, value in ((0, 0.99), (1, 0.1), (1, final_auc)):
                entries.append(
                    {
                        **run,
                        "logged_at": timestamp_at(seconds),
                        "kind": "metric",
                        "entry_key": "valid_auc",
                        "metric_value": value,
                    }
                )
    rows = [{"entry_id": i, **entry} for i, entry in enumerate(entries)]
    rng.shuffle(rows)
    return rows


BUILDERS = {
    builder.__name__: builder
    for builder in (
        card_features,
        feature_exports,
        card_customers,
        extract_lines,
        account_postings,
        model_scores,
        predict_requests,
        api_calls,
        captures,
        monitor_uploads,
        metric_samples,
        model_registry,
        run_log,
    )
}


def build_tables(seed: int = 1) -> dict[str, list[dict]]:
    return {name: builder(random.Random(seed)) for name, builder in BUILDERS.items()}
