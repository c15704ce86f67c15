"""Tests that each pipeline stage is applied, retains clean documents and preserves input columns.

The toxic examples are synthetic.
"""

import pytest

import corpus_pipeline
from lesionlake.llm import workspace
from tests.compare import assert_same_rows
from tests.llm.texts import generate_prose
from tests.samples import make_dataframe, local_path

DOCUMENTS_SCHEMA = "doc_id bigint, text string, n_chars bigint, score string, n_removed_lines string, contaminated string"


def write_tables(spark, data_dir, texts, labels=(), benchmark_items=()) -> str:
    tables = {
        "documents": make_dataframe(
            spark,
            [(doc_id, text, len(text or ""), "a", "b", None) for doc_id, text in texts],
            DOCUMENTS_SCHEMA,
        ),
        "labels": make_dataframe(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": make_dataframe(
            spark, benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_filters_expected_documents(spark, tmp_path, monkeypatch):
    footer = f"{generate_prose(500, 10)}\n{generate_prose(501, 10)}"
    clean = [(doc_id, generate_prose(doc_id, 120)) for doc_id in range(150)] + [
        (150, f"{generate_prose(150, 40)}\n{footer}")
    ]
    edge_cases = [
        (None, generate_prose(151, 30)),
        (152, None),
        (153, ""),
        (154, ""),
        (155, generate_prose(155, 20)),
    ]
    toxic = [
        (
            doc_id,
            f"{generate_prose(doc_id, 20)} grubwit {generate_prose(doc_id + 1000, 20)}",
        )
        for doc_id in range(200, 250)
    ]
    dirty = [
        (300, f"{generate_prose(300, 40)}\n{footer}"),
        (301, clean[1][1]),
        (302, clean[2][1] + " Thanks."),
        edge_cases[-1],
        (303, f"{generate_prose(303, 50)} {generate_prose(600, 20).upper()}"),
        (
            304,
            " ".join(
                "edited" if pos in (40, 80) else word
                for pos, word in enumerate(clean[3][1].split())
            ),
        ),
        (
            305,
            f"{generate_prose(305, 20)} {generate_prose(4, 60)} {generate_prose(306, 20)}",
        ),
    ]
    labels = [(doc_id, 0) for doc_id, _ in clean[:120]] + [
        (doc_id, 1) for doc_id, _ in toxic[:40]
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        clean + edge_cases + toxic + dirty,
        labels,
        [(1, generate_prose(600, 20))],
    )
    stage_inputs = []

    def spy_on(stage):
        return lambda spark, docs, data_dir: stage_inputs.append(
            docs.collect()
        ) or stage(spark, docs, data_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    result = corpus_pipeline.run(spark, data_dir)
    deduplicated = [
        (300, generate_prose(300, 40)),
        (305, f"{generate_prose(305, 20)} {generate_prose(306, 20)}"),
    ]
    expected = [
        (doc_id, text or "") for doc_id, text in [*clean, *edge_cases, *deduplicated]
    ]
    assert_same_rows(result.select("doc_id", "text"), expected)
    assert list(map(len, stage_inputs)) == [213, 163, 161, 159, 158]
    assert all(
        row[2:] == (len(row.text or ""), "a", "b", None)
        for rows in stage_inputs
        for row in rows
    )


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []


def test_workspace_deletes_files_and_restores_config_on_error(spark):
    original_conf = [spark.conf.get(key) for key in workspace.STORAGE_SETTINGS]
    with pytest.raises(InterruptedError), workspace.workspace(
        spark, "test"
    ) as materialize:
        file_path = local_path(materialize(spark.range(3)).inputFiles()[0])
        assert file_path.exists()
        raise InterruptedError
    assert not file_path.parents[1].exists() and file_path.parents[2].exists()
    assert [spark.conf.get(key) for key in workspace.STORAGE_SETTINGS] == original_conf
