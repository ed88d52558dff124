"""Small synthetic test tables with far more edge cases and invalid values than real data."""

import json
import math
import random

from stridemill.schemas import CHANNELS, MODEL_NAMES
from tests.support import HEADER, add_rows, at, csv_text

MAX_LONG = 2**63 - 1


def write_all(data_dir):
    """Write each table as three Parquet files, randomly distributing rows and duplicates."""
    rng = random.Random(7)
    tables = {
        "sensor_readings": _with_duplicates(_readings(rng), rng),
        "subject_files": _generate_uploads(rng),
        "feature_windows": _windows(rng),
        "window_predictions": _with_duplicates(_generate_predictions(rng), rng),
        "tracking_runs": _generate_runs(rng),
        "run_entries": _with_duplicates(_generate_entries(rng), rng),
        "result_files": _generate_documents(),
        "saved_models": _generate_models(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for start in range(3):
            add_rows(data_dir, name, rows[start::3])
    return str(data_dir)


def _with_duplicates(rows, rng):
    return rows + rng.choices(rows, k=len(rows) // 5) + [rows[3]] * (len(rows) // 2)


def _generate_channels(rng):
    edge_case_values = [None, math.nan, math.inf, -0.0, 8.0]
    return [
        rng.choice(edge_case_values) if rng.random() < 0.03 else rng.uniform(-2, 2)
        for _ in CHANNELS
    ]


def _generate_labels(rng, count):
    labels = []
    while len(labels) < count:
        label = rng.choice([1, 1, 6, 6, 7, 7, 8, 12, 0, -3, None])
        labels += [label] * rng.choice(
            [1, 1, 10, 10, 45] if label is not None else [1, 2, 25]
        )
    return labels[:count]


def _readings(rng):
    seq_nos_by_subject = {
        -4: range(-130, 90),
        501: [*range(16_000, 16_900), *range(5 * 2**14 - 30, 5 * 2**14 + 300)],
        502: range(7),
        503: range(0, 90 * 10**6, 10**6),
        504: range(MAX_LONG - 70, MAX_LONG + 1),
        505: range(3),
        MAX_LONG: range(400),
    }
    rows = []
    for subject_id, seq_nos in seq_nos_by_subject.items():
        event_seconds = rng.choice([0, 66_500, 86_300])
        labels = (
            [None] * 3 if subject_id == 505 else _generate_labels(rng, len(seq_nos))
        )
        for seq_no, label in zip(seq_nos, labels, strict=True):
            event_seconds += (
                rng.choice([60, 60.5, -200, 0, 4000]) if rng.random() < 0.05 else 0.5
            )
            recorded_at = None if rng.random() < 0.03 else at(event_seconds)
            values = (
                [None] * len(CHANNELS)
                if 100 <= seq_no < 150
                else _generate_channels(rng)
            )
            received_at = at(event_seconds + rng.choice([1, 60, 61, 170_000]))
            if rng.random() > 0.01:
                rows.append(
                    (subject_id, seq_no, recorded_at, *values, label, received_at)
                )
    return rows


def _generate_uploads(rng):
    valid_line = "0,1,2,3,4,5,6,1"
    edge_case_cells = [
        "6.0",
        "6e0",
        "+.6e1",
        "6.",
        "6.5",
        "2147483648",
        "-2147483648",
        "1e999",
        "-0",
    ]
    edge_case_cells += [
        " 6",
        "6 ",
        "6 6",
        "6d",
        "0x6p0",
        "nan",
        "6e",
        ".",
        "-",
        "+-6",
        "6:0",
        "6..0",
    ]
    texts = [
        None,
        "",
        "\ufeff\r\n\n",
        HEADER,
        f"\ufeff\n\n{HEADER}\r\n\r\n{valid_line}\r\n,,,,,,,\n1,2\nNaN,NaN,1e-3,-.5,+2.,1E2,0,NaN\n",
        f"{HEADER}\n{valid_line}\n0,x,2,3,4,5,6,1\n{valid_line},\n",
        f"{HEADER}\n{valid_line}\n{HEADER}\n{valid_line}",
        f"{HEADER}\n{valid_line}\r",
        f"{HEADER}\n0,Infinity,2,3,4,5,6,1",
        f'{HEADER}\n0,"1",2,3,4,5,6,1',
        "label,remark,back_x,label,Back_y\n7,strap moved,0.25,word,word",
        ",,\n1,2,3\n \n",
        *(f"{HEADER}\n0,1,2,3,4,5,6,{cell}" for cell in edge_case_cells),
        csv_text(_generate_labels(rng, 4096)),
        csv_text(_generate_labels(rng, 8193), value=-1.25),
    ]
    rows = [(100 + i, 600 + i, at(0), text) for i, text in enumerate(texts)]
    for file_id in range(40):
        text = rng.choice(
            [csv_text(_generate_labels(rng, 70), file_id), rng.choice(texts[:8])]
        )
        rows.append(
            (file_id, rng.choice([501, 501, 502, 503, 504, 505]), at(file_id % 3), text)
        )
    return rows


def _windows(rng):
    labels = enumerate(_generate_labels(rng, 400))
    rows = [
        (3 * i - 50, rng.choice([None, 501]), *_generate_channels(rng), label)
        for i, label in labels
    ]
    extremes = [5e-324, 1.7976931348623157e308, -math.inf, 0.1 + 0.2, 1e-7, 2e23]
    return [
        *rows,
        (MAX_LONG, *[None] * 8),
        (-MAX_LONG, *[None] * 8),
        (5000, 1, *extremes, 1),
    ]


def _generate_predictions(rng):
    model_names = [*MODEL_NAMES, "best", "SVM", "svm ", 'a "quoted"\nname']
    model_names += ["größe", "\uff5e", "\U0001f332"]
    rows = []
    for eval_id in range(-1, 14):
        window_nos = (
            range(-70, 200)
            if eval_id == 1
            else rng.sample(range(10**9), rng.choice([1, 4]))
        )
        true_labels = {
            window_no: rng.choice([1, 6, 7, 12, None]) for window_no in window_nos
        }
        for model_name in rng.sample(model_names, rng.randint(1, 6)):
            for window_no, label in true_labels.items():
                logged_label = label if rng.random() < 0.95 else 8
                prediction = rng.choice([label, label, label, 1, -2, None])
                subject_id = rng.choice([501, 501, 502, 500 + eval_id, None])
                scored_at = at(rng.randrange(12) * 10_800)
                if rng.random() < 0.95:
                    rows.append(
                        (
                            eval_id,
                            model_name,
                            window_no,
                            subject_id,
                            logged_label,
                            prediction,
                            scored_at,
                        )
                    )
    return rows


def _generate_runs(rng):
    return [
        (
            run_id,
            rng.choice(
                ["baseline", "baseline", "baseline", "Baseline", "baseline ", "übung"]
            ),
            rng.choice(["training_svm", "training_svm", "model_evaluation", None]),
            rng.choice(["FINISHED", "FINISHED", "FINISHED", "finished", "FAILED"]),
            at(rng.randrange(20)),
            rng.choice([None, at(rng.uniform(0, 99))]),
        )
        for run_id in range(-5, 115)
    ]


def _generate_entries(rng):
    return [
        (
            entry_id,
            rng.choice([rng.randrange(100), rng.randrange(100), 7, 10**12]),
            rng.choice(["metric", "metric", "param", "param", "artifact", "Metric"]),
            rng.choice(
                [
                    "accuracy",
                    "accuracy",
                    "model_type",
                    "test_size",
                    "Accuracy",
                    "kernel",
                ]
            ),
            rng.choice([0.5, 0.75, 0.75, rng.random(), None, math.nan, math.inf]),
            rng.choice(["svm", "True", "true", "", 'two\n"lines"', None]),
            at(rng.randrange(4)),
        )
        for entry_id in range(3000)
    ]


def _generate_documents():
    entry = {
        "precision": 1,
        "recall": "0.5",
        "f1-score": 0.25,
        "support": None,
        "other": 2,
    }
    report = {"6": entry, "accuracy": 0.5, "macro avg": entry, "list": [entry]}
    payloads = [
        {},
        [{"svm": {"accuracy": 1}}],
        {"z": {"accuracy": 0.5}, "a": {"accuracy": 0.5}, "m": {"accuracy": 0.25}},
        {
            "text": {"accuracy": "0.9"},
            "flag": {"accuracy": True},
            "bare": 0.9,
            "none": None,
        },
        {"größe.1": {"classification_report": report}, "": {"accuracy": -1e-3}},
        {
            "inner": '{"accuracy": 1}',
            "svm": {"accuracy": 0, "classification_report": [report]},
        },
    ]
    texts = [
        json.dumps(payload, indent=1).replace("\n", "\r\n") for payload in payloads
    ]
    texts += [
        None,
        "",
        "null",
        texts[2][:-4],
        f"{texts[2]} and more",
        "{'svm': {'accuracy': 1}}",
    ]
    return [(i, at(0), text) for i, text in enumerate([*texts, texts[2]])]


def _generate_models(rng):
    classes = [-3, 1, 7, 12]

    def make_linear_model_json(n_scores):
        weights = [[rng.uniform(-1, 1) for _ in CHANNELS] for _ in range(n_scores)]
        return json.dumps(
            {"classes": classes, "weights": weights, "intercepts": [0] * n_scores}
        )

    def make_tree_node(node_index):
        if node_index > 8 or rng.random() < 0.15:
            return {"vote": rng.choice(classes)}
        left, right = rng.choices(range(node_index + 1, 14), k=2)
        threshold = rng.uniform(-0.3, 0.3)
        return {
            "feature": rng.randrange(6),
            "threshold": threshold,
            "left": left,
            "right": right,
        }

    trees = [[make_tree_node(node_index) for node_index in range(14)] for _ in range(6)]
    forest_json = json.dumps({"classes": classes, "trees": trees})
    return [
        (9, "random_forest", at(1), forest_json),
        (8, "random_forest", at(2), forest_json[:-1]),
        (7, "svm", at(1), make_linear_model_json(6)),
        (6, "svm", at(1), make_linear_model_json(6)),
        (5, "logistic_regression", at(1), make_linear_model_json(4)),
        (4, "logistic_regression", at(2), make_linear_model_json(4)),
        (3, "logistic_regression", at(3), None),
    ]
