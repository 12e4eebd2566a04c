"""Build copies of the test tables with synthetic edge-case rows appended."""

from datetime import datetime
from itertools import count, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import INF, NAN, read_arrow
from trialworks.vocabulary import RUN_METRICS

FIXED_TABLES = ("attribute_lines", "linear_models", "tree_nodes")

CATEGORY_LEVELS = [
    *[
        "",
        " ",
        "Web",
        "it's",
        'say "hi"',
        "back\\slash",
        "${x}",
        "__unknown",
        "ｚ",
        "😀",
    ],
    *["\ufffeweb", None],
]
NUMERIC_STRINGS = [
    *["1e3", "-1.5E-2", "+.5", "5.", " 7 ", "007", "-0", "1" * 19, "1e-999", ""],
    *[
        "1e999",
        ".",
        "-",
        "1e",
        "1d",
        "0x1p3",
        "NaN",
        "Inf",
        " ",
        "\t1",
        "1 2",
        "１",
        "1\n",
    ],
    "9" * 400,
]
# This local time falls in the daylight saving time gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)

_FIRST_ID = 9_000_000_000


def write_awkward_tables(source: str, target: Path) -> str:
    builders = {
        "connections": _make_connections,
        "new_connections": _make_new_connections,
        "connection_lines": _make_csv_lines,
        "attribute_lines": lambda _: [],
        "train_lines": _make_csv_lines,
        "test_lines": lambda sample: _make_csv_lines(sample)[::2],
        "linear_models": _make_linear_models,
        "tree_nodes": _make_tree_nodes,
        "predictions": _make_predictions,
        "run_metrics": _make_run_metrics,
        "report_lines": _make_report_lines,
    }
    for name, build_rows in builders.items():
        table = read_arrow(source, name)
        sample = next(iter(table.drop_null().to_pylist()), {})
        edge_cases = pa.Table.from_pylist(build_rows(sample), table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target / f"{name}.parquet"
        )
    return str(target)


def write_empty_tables(source: str, target: Path) -> str:
    """Write empty copies of the tables, keeping the schema file and saved models intact."""
    for path in Path(source).glob("*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem in FIXED_TABLES else table[:0], target / path.name
        )
    return str(target)


def _make_connections(sample: dict) -> list[dict]:
    overrides = [
        *[{"service": level, "flag": level} for level in CATEGORY_LEVELS],
        *[
            {"duration": value, "count": value}
            for value in (NAN, INF, -INF, None, -0.0, -3e4)
        ],
        *[{"label": label} for label in ("Attack", "", None)],
        dict.fromkeys(sample),
    ]
    return [
        sample | override | {"conn_id": _FIRST_ID + i}
        for i, override in enumerate(overrides)
    ]


def _make_new_connections(sample: dict) -> list[dict]:
    known = _make_connections(sample | {"seen_at": DST_GAP_TIMESTAMP})
    unseen = sample | {
        "conn_id": -1,
        "seen_at": None,
        "service": "web ",
        "is_host_login": "2",
    }
    return [*known, *known[::2], unseen, unseen]


def _make_csv_lines(sample: dict) -> list[dict]:
    def make_line(**overrides: str) -> str:
        fields = dict(enumerate(["0", "tcp", "web", "ok", *["0"] * 37, "attack"]))
        return ",".join(
            (fields | {int(key[1:]): text for key, text in overrides.items()}).values()
        )

    lines = [
        *[make_line(f0=text, f40=text) for text in NUMERIC_STRINGS],
        *[
            make_line(f2=level, f41=level)
            for level in CATEGORY_LEVELS
            if level is not None
        ],
        *[
            make_line(f1='"open', f3='shut"'),
            make_line(f1="\0nul"),
            make_line(f2="two\nlines"),
            make_line(f3="#"),
        ],
        *[
            make_line(f24="?"),
            make_line(f24=""),
            make_line(f4="1e3", f9="x"),
            make_line() + ",",
            "," * 41,
            "",
            "a",
        ],
    ]
    return [
        sample | {"line_id": _FIRST_ID + i, "line": text}
        for i, text in enumerate(lines)
    ]


def _make_linear_models(_: dict) -> list[dict]:
    terms = [
        *[("service", level, 0.25 * i) for i, level in enumerate(CATEGORY_LEVELS)],
        *[("count", None, 0.5), ("count", "ignored", -0.25), ("hot", None, None)],
        *[("label", "attack", 9.0), ("no_such", None, 9.0), (None, None, 9.0)],
    ]
    term_dicts = [
        dict(zip(("attribute", "level", "weight"), term, strict=True)) for term in terms
    ]
    return [
        {"model_id": -1, "intercept": -1.3, "terms": term_dicts},
        {"model_id": _FIRST_ID, "intercept": -800.0, "terms": []},
    ]


def _make_tree_nodes(_: dict) -> list[dict]:
    def make_node(number: int, model_id: int, **fields: object) -> dict:
        counts = {"n_normal": number % 3, "n_attack": number % 2}
        return (
            {"node_id": -number, "model_id": model_id, "is_root": False}
            | counts
            | fields
        )

    chain = [
        make_node(
            i,
            -1,
            is_root=i == 100,
            attribute="count",
            threshold=i - 100.0,
            right_id=-i - 1,
        )
        for i in range(100, 140)
    ]
    return [
        *chain,
        make_node(140, -1),
        make_node(6, -2, is_root=True),
        make_node(
            1,
            -3,
            is_root=True,
            attribute="service",
            level="it's",
            left_id=-2,
            right_id=-3,
        ),
        make_node(2, -3),
        make_node(3, -3, attribute="flag", left_id=-4, right_id=-5),
        make_node(4, -3),
        make_node(5, -3),
        make_node(7, -3),
    ]


def _make_predictions(_: dict) -> list[dict]:
    scores = (0.0, -0.0, 0.5, 1.0, 2.0, 5e-324, NAN, INF, None)
    cases = list(product((0, 1, 2, None), (0, 1, None), scores))
    groups = {
        (-1, "LR", "train"): cases,
        (-1, "LR", "test"): cases[::2] * 2,
        (-1, "DT", "test"): cases[::3],
        (-1, "other", "holdout"): cases[::5],
        (-2, "LR", "train"): [(1, 0, 0.5)],
        (-3, "DT", "test"): [(None, None, None)],
    }
    return [
        {
            "experiment_id": experiment_id,
            "trial": 1,
            "model": model,
            "split": split,
            "conn_id": _FIRST_ID + cases.index((label, prediction, score)),
            "label": label,
            "prediction": prediction,
            "probability": score,
            "raw_score": score and -score,
        }
        for (experiment_id, model, split), rows in groups.items()
        for label, prediction, score in rows
    ]


def _make_run_metrics(_: dict) -> list[dict]:
    """Build experiments with one pair, equal values, ties and zeros, withdrawals or many trials."""
    values_by_experiment = {
        -1: [(0.9, 0.8)],
        -2: [(0.1, 0.1)] * 3,
        -3: [(0.5, 0.25), (0.25, 0.5), (0.75, 0.5), (0.5, 0.5), (9.0, 0.5)],
        -4: [(NAN, 0.5), (0.5, None), (INF, -INF)],
        -5: [(0.5 + i / 1024, 0.5 - i * i / 65536) for i in range(1, 120)],
    }
    entry_ids = count(_FIRST_ID)
    entries = [
        {
            "entry_id": next(entry_ids),
            "experiment_id": experiment_id,
            "trial": 3 * trial - 4,
            "model": model,
            "metric": metric,
            "value": value if is_correction else 0.123,
            "logged_at": DST_GAP_TIMESTAMP,
        }
        for is_correction in (False, True)
        for experiment_id, pairs in values_by_experiment.items()
        for trial, pair in enumerate(pairs)
        for model, value in zip(("DT", "LR"), pair, strict=True)
        for metric in (*RUN_METRICS[:2], "Test_f1")
    ]
    return [*reversed(entries), *entries[:9]]


def _make_report_lines(_: dict) -> list[dict]:
    vectors = [
        *[
            "(3,[0,2],[1.5,-2e0])",
            "(3,[0,1],[0.0,1])",
            "(3,[],[])",
            "[0,.5]",
            "[]",
            "[1,]",
        ],
        *[
            "(3,[2,0],[1,1])",
            "(3,[1,1],[1,1])",
            "(3,[3],[1])",
            "(3,[0],[1,2])",
            "(3,[0,],[1,1])",
        ],
        *["(3,[0],[1e999])", "(3,[0],[1-])", "(3, [0],[1])", "(3,[0000000001],[1])"],
        *["(3,[0],[1])x", "(0,[],[])", "(1234567890,[0],[1])"],
    ]
    lines = [
        *["test_f1: 0.1", "test_f1 - min: 0.1", f"model_coefficients: {vectors[0]}"],
        *["SEED 007 - LOGISTIC", *[f"test_f1:{text}" for text in NUMERIC_STRINGS]],
        *[f"model_coefficients: {vector}" for vector in vectors],
        *[
            "SEED",
            "SEED x",
            " SEED 8",
            "SEEDS 8",
            "test_recall: 0.3: note",
            "test_recall::0.4",
        ],
        *[
            "SEED 7: 0.5",
            "test_f1: 0.2",
            " test_f1: 9",
            "TEST_F1: 9",
            "test_f1",
            "test_f1 : 9",
        ],
        *[
            "DT SUMMARY",
            "test_f1 - std: 0",
            "train_f1 - max: 1",
            "test_f1 - sum: 1",
            "",
        ],
        *["test_f1 - avg: 2: note", "LR SUMMARY ", "test_f1 - min: x", "test_f1: 0.25"],
        *[
            "PCA",
            "test_acc: 0.5",
            "test_accuracy: x",
            "",
            "test_acc: 0.9",
            "NORMALISED",
            "PCA",
        ],
        *[
            "runtime: 2",
            "DECISION TREE RESULTS",
            "test_accuracy: 0.5",
            "runtime_sec: 1",
        ],
    ]
    # Large gaps between line numbers put most lines in a different block from their heading.
    numbered_lines = zip(count(1, 40_000), lines)
    return [
        {"experiment_id": -1, "line_no": line_no, "line": line}
        for line_no, line in numbered_lines
    ]
