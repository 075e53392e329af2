"""DuckDB reference SQL for each query whose result can be expressed in SQL."""

from bidloom.plans import (
    bidding,
    bidding_sql,
    drift,
    drift_sql,
    feature_store,
    feature_store_sql,
    features,
    features_sql,
    profiles,
    profiles_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
    traffic,
    traffic_sql,
)

REFERENCE_SQL = {
    features.load_daily_features: features_sql.DAILY_FEATURES,
    features.training_matrix: features_sql.TRAINING_MATRIX,
    features.backfill_historical_ctr: features_sql.PRIOR_CLICK_RATES,
    features.impute_from_training_period: features_sql.IMPUTED_FROM_TRAINING_PERIOD,
    feature_store.feature_view_history: feature_store_sql.FEATURE_VIEW_HISTORY,
    feature_store.materialize_online_features: feature_store_sql.MERGED_ONLINE_STORE,
    feature_store.online_snapshot: feature_store_sql.ONLINE_SNAPSHOT,
    feature_store.online_feature_lookups: feature_store_sql.ONLINE_FEATURE_LOOKUPS,
    feature_store.point_in_time_features: feature_store_sql.POINT_IN_TIME_FEATURES,
    feature_store.point_in_time_training_set: feature_store_sql.POINT_IN_TIME_TRAINING_SET,
    feature_store.feature_coverage_by_day: feature_store_sql.FEATURE_COVERAGE_BY_DAY,
    traffic.segment_peak_report: traffic_sql.SEGMENT_PEAK_REPORT,
    traffic.ctr_by_slice: traffic_sql.CTR_BY_SLICE,
    traffic.median_price_by_slice: traffic_sql.MEDIAN_PRICE_BY_SLICE,
    traffic.impression_quality_by_day: traffic_sql.IMPRESSION_QUALITY_BY_DAY,
    profiles.tag_request_intents: profiles_sql.REQUEST_INTENTS,
    profiles.user_profiles: profiles_sql.USER_PROFILES,
    profiles.running_profiles: profiles_sql.RUNNING_PROFILES,
    profiles.lookup_profiles: profiles_sql.SAVED_PROFILE_LOOKUPS,
    profiles.upsert_profiles: profiles_sql.UPSERTED_PROFILES,
    profiles.daily_audience_sizes: profiles_sql.DAILY_AUDIENCE_SIZES,
    profiles.category_switches: profiles_sql.CATEGORY_SWITCHES,
    profiles.profile_saturation: profiles_sql.PROFILE_SATURATION,
    profiles.keyword_rule_audit: profiles_sql.KEYWORD_RULE_AUDIT,
    bidding.validate_bid_payloads: bidding_sql.VALIDATED_PAYLOADS,
    bidding.serving_features: bidding_sql.SERVING_FEATURES,
    bidding.serve_bids: bidding_sql.SERVED_BIDS,
    bidding.serve_bids_from_saved_profiles: bidding_sql.BIDS_FROM_SAVED_PROFILES,
    bidding.bid_changes_between_models: bidding_sql.BID_CHANGES_BETWEEN_MODELS,
    bidding.decide_and_price_bids: bidding_sql.BID_RESPONSES,
    bidding.bid_dashboard: bidding_sql.BID_DASHBOARD,
    bidding.daily_bid_summary: bidding_sql.DAILY_BID_SUMMARY,
    bidding.bid_threshold_sweep: bidding_sql.BID_THRESHOLD_SWEEP,
    quality.latest_finished_runs: quality_sql.LATEST_FINISHED_RUNS,
    quality.score_with_latest_model: quality_sql.LATEST_MODEL_SCORES,
    quality.evaluate_stored_models: quality_sql.STORED_MODEL_QUALITY,
    quality.log_loss_by_tree_count: quality_sql.LOG_LOSS_BY_TREE_COUNT,
    quality.classification_metrics: quality_sql.CLASSIFICATION_METRICS,
    quality.roc_auc_by_run: quality_sql.ROC_AUC_BY_RUN,
    quality.roc_curve: quality_sql.ROC_CURVE,
    quality.daily_log_loss: quality_sql.DAILY_LOG_LOSS,
    quality.calibration_by_decile: quality_sql.CALIBRATION_BY_DECILE,
    drift.drift_report: drift_sql.DRIFT_REPORT,
    drift.monitor_all_columns: drift_sql.DRIFT_OF_ALL_COLUMNS,
    drift.numeric_drift_tests: drift_sql.NUMERIC_DRIFT_TESTS,
    drift.categorical_drift_tests: drift_sql.CATEGORICAL_DRIFT_TESTS,
    drift.drift_histograms: drift_sql.DRIFT_HISTOGRAMS,
    drift.daily_drift_summary: drift_sql.DAILY_DRIFT_SUMMARY,
    drift.price_drift_by_slice: drift_sql.PRICE_DRIFT_BY_SLICE,
    drift.training_serving_skew: drift_sql.TRAINING_SERVING_SKEW,
    drift.daily_score_drift: drift_sql.DAILY_SCORE_DRIFT,
    streams.stream_serve_bids: streams_sql.PAYLOAD_DECISIONS,
    streams.bid_with_shared_profiles: streams_sql.DECISIONS_ON_SHARED_PROFILES,
    streams.stream_running_profiles: streams_sql.PROFILES_IN_ARRIVAL_ORDER,
    streams.stream_profile_store: streams_sql.CURRENT_PROFILES,
    streams.stream_bid_summary: streams_sql.BID_COUNTERS,
    streams.stream_recent_decisions: streams_sql.NEWEST_DECISIONS,
    streams.stream_build_features: streams_sql.IMPRESSION_FEATURES,
    streams.stream_online_features: streams_sql.ONLINE_FEATURES,
    streams.stream_hourly_ctr: streams_sql.HOURLY_CTR,
    streams.stream_price_drift: streams_sql.PRICE_ALERTS,
}
