"""Small hand-computed cases for queries whose results are otherwise only checked against reference SQL."""

import json

import pytest

from lesionlake.queries import evaluation, exports, metadata, runs, training_set
from tests.compare import assert_same_rows
from tests.samples import day, write_dataset


def prediction(run_id: str, image_id: str, *leading_scores: float) -> tuple:
    return (
        run_id,
        image_id,
        [*leading_scores, *[0.0] * (7 - len(leading_scores))],
        day(0),
    )


def make_record(
    row_id: int,
    image_id: str,
    dx: str,
    sex: str | None,
    localization: str | None,
    day_offset: int,
) -> tuple:
    return (
        row_id,
        None,
        image_id,
        dx,
        None,
        None,
        sex,
        localization,
        None,
        day(day_offset),
    )


def make_run_objects(
    run_id: str, day_offset: int, class_mapping: dict, **metrics
) -> list[tuple]:
    artifacts = {
        "metrics": {"precision": 0.5, "class_labels": ["x", "y"], **metrics},
        "class_mapping": class_mapping,
    }
    return [
        (f"models/{run_id}/{name}.json", day(day_offset), json.dumps(body))
        for name, body in artifacts.items()
    ]


TABLES = {
    "reviewed_images": [("a", 0), ("b", 0), ("c", 1)],
    "predictions": [
        prediction("base", "a", 0.75, 0.25),
        prediction("base", "b", 0.25, 0.75),
        prediction("base", "c", 0.25, 0.75),
        prediction("next", "b", 1.0),
        prediction("next", "c", 0.5, 0.5),
        prediction("next", "unreviewed", 1.0),
    ],
    "raw_metadata": [
        make_record(1, "a", "cyst", "f", "arm", 0),
        make_record(2, "b", "wart", "f", None, 300),
        make_record(3, "d", "wart", None, None, 300),
        make_record(4, "d", "mole", None, None, 0),
    ],
    "model_objects": [
        *make_run_objects(
            "old",
            1,
            {"x": 0, "y": 1},
            accuracy=0.75,
            recall=0.5,
            f1_score=0.5,
            confusion_matrix=[[2, 1], [0, 1]],
            per_class_metrics={"support": [3, 1]},
            classification_report={
                "x": {"precision": 1, "f1-score": 0.8, "support": 3},
                "accuracy": 0.75,
            },
        ),
        *make_run_objects(
            "new",
            5,
            {"x": 1, "y": 0},
            accuracy=1,
            f1_score=0.75,
            confusion_matrix=[[1, None, 2], [0, 1, 0]],
        ),
    ],
    "pointer_writes": list(
        zip(
            range(1, 6),
            map(day, [0, 2, 3, 6, 7]),
            ["old", " old\n", "new", "new", "old"],
        )
    ),
    "epoch_log": [
        (epoch, "new", epoch, *[None] * 3, loss, None, None, day(0))
        for epoch, loss in enumerate([0.9, 0.4, 0.4], 1)
    ],
    "raw_objects": [
        ("raw/a.csv", day(0), b"n,big,x,flag\n1,1,1,true\n-2,2147483648,NaN\n"),
        ("raw/b.csv", day(0), b"n,big,x,flag\n,3,1e3,0\n"),
    ],
    "training_files": [
        *(
            (f"train/0/{name}.png", day(0), b"")
            for name in ("right", "wrong", "disputed", "unknown")
        ),
        (
            "csv/table.csv",
            day(0),
            b"image_id,dx_label\nright,0.0\nwrong,1\ndisputed,0\ndisputed,2\n",
        ),
    ],
}

EXPECTED = {
    # In run "base", classes 0 and 1 each have one correctly ranked positive/negative pair and one tie.
    evaluation.class_roc_auc: [
        *[
            ("base", 0, 2, 1, 0.75),
            ("base", 1, 1, 2, 0.75),
            ("next", 0, 1, 1, 1.0),
            ("next", 1, 1, 1, 1.0),
        ],
        *(
            (run_id, class_index, 0, n_pairs, None)
            for run_id, n_pairs in [("base", 3), ("next", 2)]
            for class_index in range(2, 7)
        ),
    ],
    # The tie on image c resolves to class 0, so run "next" corrects b and regresses on c.
    evaluation.compare_runs: [("next", "base", 2, 0, 1, 1, 0)],
    evaluation.confidence_bands: [
        ("base", 7, 3, 0.75, 2 / 3),
        ("next", 9, 1, 1.0, 1.0),
        ("next", 5, 1, 0.5, 0.0),
    ],
    evaluation.metrics_by_subgroup: [
        ("base", "sex", "f", 2, 1, 0.5),
        ("base", "sex", "unknown", 1, 1, 1.0),
        ("base", "localization", "arm", 1, 1, 1.0),
        ("base", "localization", "unknown", 2, 1, 0.5),
        ("next", "sex", "f", 1, 1, 1.0),
        ("next", "sex", "unknown", 1, 0, 0.0),
        ("next", "localization", "unknown", 2, 1, 0.5),
    ],
    # The first and third pointer writes occur before their run's artifacts exist.
    runs.reload_history: [
        (1, "old", False, None, None),
        (2, "old", True, "old", 0.75),
        (3, "new", False, "old", 0.75),
        (4, "new", True, "new", 1.0),
        (5, "old", True, "old", 0.75),
    ],
    runs.run_leaderboard: [
        ("new", 1, 0.75, 1.0, 2, 0.4, False, 0.25),
        ("old", 2, 0.5, 0.75, None, None, True, 0.0),
    ],
    runs.flatten_run_reports: [
        ("old", "x", 1.0, None, 0.8, 3.0, None),
        ("old", "accuracy", *[None] * 4, 0.75),
    ],
    runs.audit_run_reports: [
        ("new", "missing_metric"),
        ("new", "mapping_differs_from_labels"),
        ("new", "support_differs_from_matrix"),
        ("new", "accuracy_differs_from_matrix"),
    ],
    exports.infer_csv_schema: [
        ("n,big,x,flag", 0, "n", 2, 3, 1, "int"),
        ("n,big,x,flag", 1, "big", 2, 3, 0, "bigint"),
        ("n,big,x,flag", 2, "x", 2, 3, 0, "double"),
        ("n,big,x,flag", 3, "flag", 2, 3, 1, "string"),
    ],
    # Image d was labelled "mole" until its late-arriving record with a lower row ID took precedence.
    metadata.label_renumbering: [
        ("cyst", 0, 1, 1, 1, "renumbered"),
        ("mole", 1, None, 1, 0, "removed"),
        ("wart", None, 0, 0, 2, "added"),
    ],
    training_set.audit_class_folders: [("0", 4, 1, 1, 1, 1)],
}


@pytest.fixture(scope="module")
def worked(tiny, tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("worked"), tiny, keep_base=False, **TABLES
    )


@pytest.fixture(scope="module")
def results(spark, worked, side_by_side):
    return side_by_side(
        test_query_gives_the_rows_worked_out_by_hand,
        lambda query: query(spark, worked).collect(),
    )


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_gives_the_rows_worked_out_by_hand(results, query):
    assert_same_rows(results[query.__name__].result(), EXPECTED[query])


def test_confusion_row_preserves_null_cell_position(spark, tiny, tmp_path):
    dataset_dir = write_dataset(
        tmp_path,
        tiny,
        keep_base=False,
        **TABLES | {"pointer_writes": [(1, day(9), "new")]},
    )
    assert_same_rows(
        runs.model_stats(spark, dataset_dir).select("confusion_row"),
        [("1,null,2",), ("0,1,0",)],
    )
