"""Each query returns the same rows as its reference SQL on tables that include edge cases."""

import pytest

from lesionlake.queries import (
    evaluation,
    exports,
    landing,
    metadata,
    models,
    runs,
    streams,
    training_set,
)
from tests.compare import assert_matches_sql

EXPECTED = {
    metadata.clean_metadata: metadata.CLEAN_METADATA_SQL,
    metadata.export_cleaned_csv: metadata.EXPORT_CLEANED_CSV_SQL,
    metadata.dedup_by_key: metadata.DEDUP_BY_KEY_SQL,
    metadata.rejected_metadata: metadata.REJECTED_METADATA_SQL,
    metadata.stage_audit: metadata.STAGE_AUDIT_SQL,
    metadata.label_vocabularies: metadata.LABEL_VOCABULARIES_SQL,
    metadata.encode_with_saved_vocabulary: metadata.ENCODE_WITH_SAVED_VOCABULARY_SQL,
    metadata.label_renumbering: metadata.LABEL_RENUMBERING_SQL,
    metadata.value_counts: metadata.VALUE_COUNTS_SQL,
    metadata.age_statistics: metadata.AGE_STATISTICS_SQL,
    metadata.preview_head: metadata.PREVIEW_HEAD_SQL,
    landing.scan_file_manifest: landing.FILE_MANIFEST_SQL,
    landing.rebase_paths: landing.REBASE_PATHS_SQL,
    landing.ingest_landing: landing.INGEST_LANDING_SQL,
    landing.sync_landing: landing.SYNC_LANDING_SQL,
    landing.sort_images_by_label: landing.SORT_IMAGES_BY_LABEL_SQL,
    landing.resume_image_sort: landing.RESUME_IMAGE_SORT_SQL,
    landing.purge_raw: landing.PURGE_RAW_SQL,
    landing.transfer_tally: landing.TRANSFER_TALLY_SQL,
    landing.reconcile_images_labels: landing.RECONCILE_IMAGES_LABELS_SQL,
    landing.usable_images_by_diagnosis: landing.USABLE_IMAGES_BY_DIAGNOSIS_SQL,
    exports.scan_raw_csv: exports.RAW_CSV_SQL,
    exports.infer_csv_schema: exports.CSV_SCHEMAS_SQL,
    exports.upsert_metadata: exports.UPSERT_METADATA_SQL,
    exports.clean_raw_bucket: exports.CLEAN_RAW_BUCKET_SQL,
    exports.clean_mixed_sheets: exports.MIXED_SHEETS_SQL,
    exports.reclean_bucket: exports.RECLEANED_BUCKET_SQL,
    training_set.scan_class_folders: training_set.CLASS_FOLDERS_SQL,
    training_set.stratified_split: training_set.STRATIFIED_SPLIT_SQL,
    training_set.one_hot_targets: training_set.ONE_HOT_TARGETS_SQL,
    training_set.scan_csv_tree: training_set.CSV_TREE_SQL,
    training_set.metadata_summary: training_set.METADATA_SUMMARY_SQL,
    training_set.split_counts: training_set.SPLIT_COUNTS_SQL,
    training_set.audit_class_folders: training_set.CLASS_FOLDER_AUDIT_SQL,
    models.global_avg_pool: models.GLOBAL_AVG_POOL_SQL,
    models.standardize_features: models.STANDARDIZE_FEATURES_SQL,
    evaluation.join_predictions_truth: evaluation.PREDICTIONS_WITH_TRUTH_SQL,
    evaluation.confusion_matrix: evaluation.CONFUSION_MATRIX_SQL,
    evaluation.weighted_metrics: evaluation.WEIGHTED_METRICS_SQL,
    evaluation.classification_report: evaluation.CLASSIFICATION_REPORT_SQL,
    evaluation.log_loss: evaluation.LOG_LOSS_SQL,
    evaluation.roc_auc: evaluation.ROC_AUC_SQL,
    evaluation.class_roc_auc: evaluation.CLASS_ROC_AUC_SQL,
    evaluation.metrics_by_subgroup: evaluation.METRICS_BY_SUBGROUP_SQL,
    evaluation.confident_errors: evaluation.CONFIDENT_ERRORS_SQL,
    evaluation.confidence_bands: evaluation.CONFIDENCE_BANDS_SQL,
    evaluation.compare_runs: evaluation.COMPARE_RUNS_SQL,
    runs.early_stopping: runs.EARLY_STOPPING_SQL,
    runs.plateau_schedule: runs.PLATEAU_SCHEDULE_SQL,
    runs.publish_runs: runs.PUBLISHED_RUNS_SQL,
    runs.model_stats: runs.MODEL_STATS_SQL,
    runs.model_info: runs.MODEL_INFO_SQL,
    runs.run_status: runs.RUN_STATUS_SQL,
    runs.reload_history: runs.RELOAD_HISTORY_SQL,
    runs.scan_run_artifacts: runs.RUN_ARTIFACTS_SQL,
    runs.flatten_run_reports: runs.RUN_REPORTS_SQL,
    runs.audit_run_reports: runs.INCONSISTENT_RUNS_SQL,
    runs.run_leaderboard: runs.RUN_LEADERBOARD_SQL,
    streams.stream_ingest_landing: streams.LANDED_FILES_SQL,
    streams.stream_clean_metadata: streams.CURRENT_METADATA_SQL,
    streams.stream_match_images: streams.MATCHED_IMAGES_SQL,
    streams.stream_daily_intake: streams.DAILY_INTAKE_SQL,
    streams.stream_run_metrics: streams.DAILY_METRICS_SQL,
    streams.stream_early_stopping: streams.STOP_SIGNALS_SQL,
    streams.stream_run_registry: streams.RUN_REGISTRY_SQL,
}


@pytest.fixture(scope="module")
def comparisons(spark, awkward, side_by_side):
    def compare_with_sql(query):
        assert_matches_sql(query(spark, awkward), awkward, EXPECTED[query])

    return side_by_side(test_query_matches_its_sql, compare_with_sql)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_its_sql(comparisons, query):
    comparisons[query.__name__].result()
