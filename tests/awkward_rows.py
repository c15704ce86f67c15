"""Edge-case rows for every rule. All test data, including the malformed text, is synthetic."""

import json
import math

from tests.samples import HEADER, day

NAN, INF = math.nan, math.inf
BOM = b"\xef\xbb\xbf"

_RECORDS = [
    ("L", "lost", None, "biopsy", 30.0, "male", "arm", None, 1),
    ("L", "lost", "nevus", "biopsy", 30.0, "male", "arm", None, 2),
    (None, None, "nevus", None, None, None, None, None, 3),
    (None, None, None, None, None, None, None, None, 3),
    (None, "", "nevus", None, 1.0, None, None, None, 3),
    ("", " ", "", "", NAN, "", "", "", 4),
    (
        "L",
        "twin",
        "B",
        "unknown",
        -0.0,
        "unknown",
        "unknown",
        ' a "quoted", text\\ ',
        5,
    ),
    ("L", "twin", "a", None, 7.0, None, None, None, 4),
    ("L", "Twin", "a", None, INF, None, None, "one\r\ntwo\rthree\n", 6),
    ("#L", "é", "\uff5e", None, 0.1 + 0.2, "NaN", "null", '\\"', 7),
    ("L", "#é", "\U0001f600", None, 1e-320, "\t", "${spark.app.name}", '""', 8),
    ("L", "cr", "it's", None, -INF, "\ufeff", "a\0b", "ends in\r", -400.5),
    ("L", "late winner", "only new", "new type", None, None, None, '"', 273),
    ("L", "late winner", "only old", None, None, None, None, None, 272.999),
]

_METRICS = {
    "accuracy": NAN,
    "precision": 1,
    "f1_score": 0.5,
    "confusion_matrix": [[1, 0], [2, 3]],
    "class_labels": ["a,b", "é", "third"],
    "per_class_metrics": {"precision": [0.25, NAN], "recall": [], "support": [1, 5]},
    "classification_report": {
        "a.b": {"precision": NAN, "f1-score": 1},
        "accuracy": 1,
        "text": "0.5",
        "none": None,
    },
}
_DOCUMENTS = {
    "it's {odd}/metrics.json": json.dumps(_METRICS, indent=2),
    "it's {odd}/class_mapping.json": '{"b": 0, "a": 1, "B": 2, "b": 3, "a=": 4}',
    "it's {odd}/metadata_summary.json": '{"total_samples": 3} trailing',
    "bare/metrics.json": " {}\n",
    "bare/class_mapping.json": "{}",
    "bare/metadata_summary.json": '{"age_statistics": {}}',
    "repeats/metrics.json": '{"f1_score": 0.5, "classification_report": {"x": 1, "x": {"support": 2}, "list": [1]}}',
    "repeats/class_mapping.json": "{}",
    "nan/metrics.json": '{"f1_score": NaN, "classification_report": {"accuracy": NaN}, "class_labels": []}',
    "nan/class_mapping.json": "{}",
    "array/metrics.json": '[{"accuracy": 1}]',
    "array/class_mapping.json": "null",
    "cut/metrics.json": '{"accuracy": 0.5, "class_labels": ["a"',
    "cut/class_mapping.json": None,
    "no mapping/metrics.json": '{"accuracy": 0.5, "classification_report": [], "per_class_metrics": {"support": []}}',
    "no mapping/Class_mapping.json": "{}",
    "/metrics.json": "{}",
    "a/b/metrics.json": "{}",
    "newline/metrics.json\n": "{}",
}
_POINTERS = [
    (-5, "bare"),
    (400, "\u3000bare\u00a0\x85"),
    (401, None),
    (401, "cut"),
    (402, " "),
    (403, "repeats"),
]

_LOSSES = {
    "never improves": [NAN, INF, NAN, NAN, NAN, 0.1, 0.05],
    "ties": [1.0] * 14,
    "tiny gains": [1 - 0.00004 * epoch for epoch in range(14)],
    "gaps": [1.0, None, 2.0, None, 2.0, 2.0, 2.0, None, 0.5, -INF, -INF],
    "only nulls": [None, None],
    "": [0.0, -0.0],
}
_LOG_LINES = [
    (run, 3 * epoch - 4, loss)
    for run, losses in _LOSSES.items()
    for epoch, loss in enumerate(losses)
]
_LOG_LINES += [
    ("ties", 2, None),
    ("ties", 5, 0.5),
    *(("far", 100_000 * step, 1.0 + step) for step in range(7)),
]

_SCORES = [
    [0.0] * 7,
    [1.0] * 7,
    [-0.0, 0.0, 0.5, 0.5, 0.1, 0.3, 0.7],
    [1e-40, 0.9, 0.9, 0, 0, 0, 0],
    [0.1] * 6,
    [0.1] * 8,
    [0.1] * 6 + [None],
    [0.1] * 6 + [NAN],
    [0.1] * 6 + [1.5],
    [-0.1] + [0.1] * 6,
    [],
    None,
]

TABLES = {
    "raw_metadata": [
        (10_000 + index, *record[:-1], day(record[-1]))
        for index, record in enumerate(_RECORDS)
    ],
    "upload_files": [
        ("img/a/same.png", day(5), None),
        ("img/b/same.png", day(1), b""),
        ("img/c/same.png", day(2), b"c"),
        ("img/B/same.png", day(2), b"B"),
        ("img", day(1), b"a file named like the folder"),
        ("/img/rooted.png", day(1), b"r"),
        ("other/..", day(1), b"dots"),
        (" img/ spaced .png ", day(1), b"s"),
    ],
    "raw_objects": [
        ("raw/", day(0), b""),
        ("raw/img/twin.jpg/", day(0), b""),
        ("raw/img/0/twin.jpg", day(1), None),
        ("raw/img/1/twin.jpg", day(300), b"late winner"),
        ("raw/img/twin.jpg", day(1), b"early loser"),
        ("raw/img/twin.v2.BmP", day(181), b""),
        ("raw/img/lost.png", day(1), b"x"),
        ("raw/img/.png", day(1), b"x"),
        ("raw/img/ .png", day(180.999), b"x"),
        ("raw/img/twin.jpg\n", day(1), b"x"),
        ("raw/img/same.png", day(1), None),
        ("raw/rooted.png", day(1), b"r"),
        ("raw/img\\twin.jpg", day(1), b"x"),
        ("RAW/img/twin.png", day(1), b"x"),
        (
            "raw/_quotes.csv",
            day(1),
            BOM
            + HEADER
            + b'\r\n\r\n"",twin,"a,""b""",\\, 5,,"""",x,surplus\r\n,,,\n \nshort',
        ),
        (
            "raw/ages.csv",
            day(1),
            b"\n" + HEADER + b"\n,i,d,,+.5e1\n,i,d,,NaN\n,k,d,,5.\n",
        ),
        ("raw/not ages.csv", day(1), HEADER + b"\n,j,d,,nan\n,l,d,,1d\n,l,,,inf\n"),
        (
            "raw/types.csv",
            day(1),
            f'a,b,c,"d,e",a,\n+1,{2**31},{2**63},TRUE,1\n-{2**31},1,1,false,true'.encode(),
        ),
        ("raw/header only.csv", day(1), b"x,y"),
        ("raw/blank.csv", day(1), BOM + b"\r\n\n"),
        ("raw/surrogate.csv", day(1), HEADER + b"\n,\xed\xa0\x80,d\n"),
        ("raw/.csv", day(1), HEADER + b" \n,m,d\n"),
    ],
    "training_files": [
        ("train/empty class/", day(1), b""),
        ("train/B/notes.txt", day(1), b""),
        ("train//no class.png", day(1), b""),
        ("train/-1/a.PNG", day(1), None),
        *((f"train/é/{folder}/same.png", day(1), b"") for folder in "edcbaB"),
        (
            "csv/q.csv",
            day(1),
            BOM
            + b'\r\nnotes,dx,dx,"a\nb",age\r\n"1\r\n\r\n""2"",",x,y,,1e1\r\n\r\n""\n,,,,NaN',
        ),
        (
            "csv/deep/_mapping.csv",
            day(1),
            b"dx_label,dx_name\n-1.0,minus\n1.5,half\n1e1,Ten\n10,\n1e400,huge\n",
        ),
        (
            "csv/labels.csv",
            day(1),
            b"image_id,dx_label\na,-1\na,2\nsame,3\nsame,3.0\nsame,3.5\n,1\n",
        ),
        ("csv/open.csv", day(1), b'dx,only_in_open\n"never closed,1\n2,3\n'),
        ("csv/open at end.csv", day(1), b'dx\n"a""'),
        ("csv/long.csv", day(1), b"dx,only_in_long\na,b,\n"),
        ("csv/inch.csv", day(1), b'notes,sex\n5" wide,female\n'),
        ("csv/header.csv", day(1), b"only_a_header"),
        ("csv/blank.csv", day(1), b"\n\r\n"),
    ],
    "bitmaps": [
        ("dot", 1, 1, b"\xff\x80\x00"),
        ("tall", 300, 1, bytes(range(225)) * 4),
        ("negative", -1, -1, b"abc"),
        ("overflow", 2**31 - 1, 2**31 - 1, b"abc"),
        ("zero", 0, 5, b""),
    ],
    "feature_maps": [
        ("single", -3, 1, 1, [float(channel) for channel in range(16)]),
        ("hole", 0, 1, 1, [1.0] * 15 + [None]),
        ("nan", 0, 1, 1, [NAN] + [1.0] * 15),
        ("minus infinity", 0, 1, 1, [1.0] * 15 + [-INF]),
        ("negative", 0, -1, -1, [1.0] * 16),
        ("overflow", 0, 2**31 - 1, 2**31 - 1, [1.0] * 16),
    ],
    "reviewed_images": [("twin", 1), ("lost", 6), ("", 0), ("high", 7), ("low", -1)],
    "predictions": [
        *(
            ("odd", image, row, day(9))
            for image in ("twin", "lost", "", "high", "low", "Twin")
            for row in _SCORES
        ),
        *(
            (run, "twin", _SCORES[3], day(500))
            for run in ("", "..", "a/b", " padded ", "latest.txt", "z" * 300)
        ),
    ],
    "epoch_log": [
        (10_000 + index, run, epoch, None, None, None, loss, None, None, day(-index))
        for index, (run, epoch, loss) in enumerate(_LOG_LINES)
    ],
    "model_objects": [
        (f"models/{key}", day(index), body)
        for index, (key, body) in enumerate(_DOCUMENTS.items())
    ],
    "pointer_writes": [
        (10_000 + index, day(offset), body)
        for index, (offset, body) in enumerate([*_POINTERS, (403, "it's {odd}\r\n")])
    ],
}
