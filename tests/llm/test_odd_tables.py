"""Every operator handles nulls, edge-case texts, duplicate rows, conflicting column names and empty tables."""

import pytest

from lesionlake.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    pii,
    quality,
    queries,
    sharding,
    toxicity,
)
from lesionlake.llm import url_filter, warc
from lesionlake.llm.bpe import BytePairCodec
from lesionlake.llm.toxicity_model import NetworkSettings
from lesionlake.plans.scratch import scratch_folder
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose
from tests.samples import make_dataframe

CONFLICTING_COLUMNS = [
    "key",
    "_key",
    "_found",
    "_range",
    "_0",
    "words",
    "lines",
    "marks",
    "count",
    "digest",
    "terms",
    "`a.b`",
]
SCHEMA = "doc_id bigint, page_id bigint, " + ", ".join(
    f"{name} string" for name in ["text", "url", "lang", *CONFLICTING_COLUMNS]
)
# The email address is synthetic.
TWO_LINES = (
    f"{generate_prose(1, 30)}\nWrite to someone@example.org. {generate_prose(2, 30)}"
)
IDS_AND_TEXTS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, None),
    (None, "no id"),
    (20, TWO_LINES),
    (20, TWO_LINES),
    (20, "other"),
]
ROWS = [
    (key, key, text, text, None, *CONFLICTING_COLUMNS) for key, text in IDS_AND_TEXTS
]


def score(spark, rows):
    labels_df = make_dataframe(
        spark,
        [(None, 1), (0, None), (1, 7), (3, 0), (20, 0), (20, 1)],
        "doc_id bigint, toxic int",
    )
    model = toxicity.fit(
        toxicity.sample_examples(rows, labels_df), NetworkSettings(steps_per_round=3)
    )
    return toxicity.with_toxicity(rows, model)


def flag(spark, rows):
    benchmark_items = [
        (None, None),
        (1, ""),
        (None, generate_prose(1, 30)),
        (2, generate_prose(2, 30)),
        (2, generate_prose(2, 30)),
    ]
    return decontamination.flag_contaminated(
        rows, make_dataframe(spark, benchmark_items, "item_id bigint, text string")
    )


def archive(spark, rows):
    warc.write_archives(
        rows, archive_dir := scratch_folder(spark, "test"), payload="text"
    )
    return warc.resolve_revisits(
        warc.read_records(warc.list_archives(spark, archive_dir))
    )


COLUMN_ADDING_TRANSFORMS = {
    "lines": lambda _, rows: line_dedup.remove_repeated_chunks(rows),
    "urls": lambda spark, rows: url_filter.classify_urls(
        rows, url_filter.build_rule_table(spark, queries.URL_RULES)
    ),
    "toxicity": score,
    "quality": lambda _, rows: quality.evaluate_quality(rows),
    "shards": lambda _, rows: sharding.assign_shards(rows, 4),
    "leaks": flag,
    "pii": lambda _, rows: pii.sanitise(rows),
}
FIXED_SCHEMA_TRANSFORMS = {
    "jaccard": lambda _, rows: jaccard_join.near_duplicate_groups(rows),
    "bpe": lambda spark, rows: BytePairCodec(spark).encode(rows, with_decoded=True),
    "warc": archive,
}


@pytest.fixture(scope="module")
def outcomes(spark, side_by_side):
    def check_transform(name, rows):
        result = (COLUMN_ADDING_TRANSFORMS | FIXED_SCHEMA_TRANSFORMS)[name](
            spark, make_dataframe(spark, rows, SCHEMA)
        ).collect()
        n_preserved_cols = len(ROWS[0]) if name in COLUMN_ADDING_TRANSFORMS else 1
        assert_same_rows(
            [row[:n_preserved_cols] for row in result],
            [row[:n_preserved_cols] for row in rows],
        )
        distinct_rows_for_id = {repr(row) for row in result if row[0] == 20}
        assert len(distinct_rows_for_id) == (
            0 if not rows else 3 if name == "shards" else 2
        )

    return side_by_side(
        test_each_row_gets_one_result_and_keeps_its_columns, check_transform
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", FIXED_SCHEMA_TRANSFORMS | COLUMN_ADDING_TRANSFORMS)
def test_each_row_gets_one_result_and_keeps_its_columns(outcomes, name, rows):
    outcomes[f"{name}-{'odd' if rows else 'empty'}"].result()
