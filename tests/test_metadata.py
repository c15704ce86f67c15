"""Tests for cleaning, encoding, approximate aggregation and batching behaviour not covered by the reference SQL."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer

from lesionlake.operators import encoding, profiling, splits
from lesionlake.plans import joins, ordering
from lesionlake.queries import metadata, training_set
from tests.compare import assert_matches_sql, assert_same_rows, run_duckdb_query
from tests.samples import make_dataframe, read_rows


def is_known(age: float | None) -> bool:
    return age is not None and not math.isnan(age)


def ages_near_quantile(ages: list[float], quantile: float) -> list[float | None]:
    """Return the ages within 1% rank error of the given quantile."""
    min_rank = max(1, math.floor((quantile - 0.01) * len(ages)))
    return sorted(ages)[min_rank - 1 : math.ceil((quantile + 0.01) * len(ages))] or [
        None
    ]


@pytest.mark.parametrize(
    ("ages", "median"),
    [
        ([10, 20, 30, 40, None, math.nan], 20),
        ([3, 1, 1, 3, 3], 3),
        ([None, math.nan], None),
    ],
)
def test_median_is_not_interpolated(spark, ages, median):
    df = make_dataframe(spark, [(age,) for age in ages], "age double")
    assert profiling.lower_median(df, "age") == median
    assert profiling.approximate_median(df, "age").first()["median"] == median


def test_category_codes_match_string_indexer(spark):
    df = make_dataframe(spark, [(value,) for value in "baBccé"], "dx string")
    labels = StringIndexer(inputCol="dx", outputCol="code").fit(df).labels
    assert labels == ["c", "B", "a", "b", "é"]
    assert_same_rows(
        encoding.fit_codes(df, ("dx",)).select("code", "value"), enumerate(labels)
    )


def test_cleaning_is_idempotent(spark, awkward):
    cleaned_df = metadata.clean_metadata(spark, awkward)
    assert_same_rows(encoding.fill_and_encode(cleaned_df), cleaned_df)


def test_cleaning_matches_sql_without_small_vocabulary_optimisations(
    spark, awkward, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(ordering, "UNSLICED_ROWS", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_matches_sql(
        metadata.clean_metadata(spark, awkward), awkward, metadata.CLEAN_METADATA_SQL
    )


def test_approx_median_age_is_within_one_percent_rank_error(spark, small):
    ages = run_duckdb_query(small, metadata.KEPT_SQL)["age"].to_pylist()
    known_ages = [age for age in ages if is_known(age)]
    estimate = metadata.approx_median_age(spark, small).first()
    assert (estimate.n_ages, estimate.n_to_fill) == (len(known_ages), ages.count(None))
    assert estimate.median_age in ages_near_quantile(known_ages, 0.5)


@pytest.mark.parametrize("dataset", ["small", "awkward"])
def test_approx_diagnosis_profile_is_within_error_bounds(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    records_by_dx = defaultdict(list)
    for record in read_rows(data_dir, "raw_metadata"):
        records_by_dx[record["dx"]].append(record)
    profile = metadata.approx_diagnosis_profile(spark, data_dir).collect()
    assert sorted(row.dx for row in profile) == sorted(records_by_dx.keys() - {None})
    for row in profile:
        ages = [
            record["age"] for record in records_by_dx[row.dx] if is_known(record["age"])
        ]
        assert (row.n_rows, row.n_ages) == (len(records_by_dx[row.dx]), len(ages))
        for estimate, column in [
            (row.approx_images, "image_id"),
            (row.approx_lesions, "lesion_id"),
        ]:
            distinct_count = len(
                {record[column] for record in records_by_dx[row.dx]} - {None}
            )
            assert estimate == pytest.approx(distinct_count, rel=0.05, abs=2)
        assert all(
            row[f"age_p{percentile}"] in ages_near_quantile(ages, percentile / 100)
            for percentile in (25, 50, 75)
        )


def test_validation_size_is_truncated_in_double_precision(spark):
    split_df = splits.with_split(
        spark.range(100).selectExpr("id", "0 AS label"), "label", ["id"], share=0.29
    )
    assert_same_rows(
        split_df.where("split = 'validation'").select("id"),
        [(i,) for i in range(int(0.29 * 100))],
    )
    with pytest.raises(ValueError, match="share"):
        splits.validation_size("n", 1.0)


def test_batches_include_each_image_once_per_epoch_and_shuffle_only_training_split(
    spark, small
):
    images_pdf = run_duckdb_query(small, training_set.STRATIFIED_SPLIT_SQL).to_pandas()
    batches_pdf = training_set.epoch_batches(spark, small).toPandas()
    assert batches_pdf.slot.between(0, 31).all()
    batches_pdf["position"] = batches_pdf.batch_no * 32 + batches_pdf.slot

    positions = {}
    for split, expected_pdf in images_pdf.groupby("split"):
        pivot_pdf = positions[split] = batches_pdf[batches_pdf.split == split].pivot(
            index="path", columns="epoch", values="position"
        )
        assert list(pivot_pdf.index) == sorted(expected_pdf.path) and list(
            pivot_pdf.columns
        ) == list(range(1, 16))
        assert (np.sort(pivot_pdf, axis=0).T == np.arange(len(expected_pdf))).all()
    ordered_paths = (
        images_pdf[images_pdf.split == "validation"]
        .sort_values(["class_name", "place"])
        .path
    )
    assert (
        positions["validation"].loc[ordered_paths].to_numpy().T
        == np.arange(len(ordered_paths))
    ).all()
    permutations_pdf = positions["training"].assign(
        by_path=range(len(positions["training"]))
    )
    assert np.abs(permutations_pdf.corr().to_numpy() - np.eye(16)).max() < 0.5


def test_batch_assignment_is_independent_of_partitioning(spark, awkward, monkeypatch):
    images_df = training_set.stratified_split(spark, awkward)
    expected_df = splits.assign_batches(images_df, epochs=2, batch_size=4)
    monkeypatch.setattr(ordering, "UNSLICED_ROWS", 0)
    assert_same_rows(
        splits.assign_batches(images_df.repartition(5), epochs=2, batch_size=4),
        expected_df,
    )
