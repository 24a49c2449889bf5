"""Each report against SQL that states the same result in DuckDB, on the smallest
tables and on the table copy with nulls, repeated rows and repeated keys."""

import pytest

from support import duck, normalise
from staysort.plans import context, datasets, evaluation, operators, preparation, profiles, streams

CASES = {
    "quarantine_bad_impressions": (profiles.quarantine_bad_impressions, profiles.QUARANTINE_SQL),
    "duplicate_impressions_audit": (profiles.duplicate_impressions_audit, profiles.DUPLICATE_AUDIT_SQL),
    "dedupe_impressions": (profiles.dedupe_impressions, profiles.DEDUPE_SQL),
    "clean_impressions": (preparation.clean_impressions, preparation.CLEAN_IMPRESSIONS_SQL),
    "cleaning_statistics": (preparation.cleaning_statistics, preparation.CLEANING_STATISTICS_SQL),
    "filter_segment": (preparation.filter_segment, preparation.FILTER_SEGMENT_SQL),
    "prepare_train_table": (preparation.prepare_train_table, preparation.PREPARE_TRAIN_TABLE_SQL),
    "prepare_holdout_table": (preparation.prepare_holdout_table, preparation.PREPARE_HOLDOUT_TABLE_SQL),
    "feature_matrix": (preparation.feature_matrix, preparation.FEATURE_MATRIX_SQL),
    "finite_check": (preparation.finite_check, preparation.FINITE_CHECK_SQL),
    "top_hotels_per_search": (preparation.top_hotels_per_search, preparation.TOP_HOTELS_PER_SEARCH_SQL),
    "value_counts": (profiles.value_counts, profiles.VALUE_COUNTS_SQL),
    "search_totals": (profiles.search_totals, profiles.SEARCH_TOTALS_SQL),
    "search_total_distribution": (profiles.search_total_distribution, profiles.SEARCH_TOTAL_DISTRIBUTION_SQL),
    "item_rates": (profiles.item_rates, profiles.ITEM_RATES_SQL),
    "position_counts": (profiles.position_counts, profiles.POSITION_COUNTS_SQL),
    "list_length_distribution": (profiles.list_length_distribution, profiles.LIST_LENGTH_DISTRIBUTION_SQL),
    "monthly_search_profile": (profiles.monthly_search_profile, profiles.MONTHLY_SEARCH_PROFILE_SQL),
    "click_rate_by_position": (profiles.click_rate_by_position, profiles.CLICK_RATE_BY_POSITION_SQL),
    "booking_rate_by_segment": (profiles.booking_rate_by_segment, profiles.BOOKING_RATE_BY_SEGMENT_SQL),
    "hotel_key_overlap": (profiles.hotel_key_overlap, profiles.HOTEL_KEY_OVERLAP_SQL),
    "hotel_rates_drift": (profiles.hotel_rates_drift, profiles.HOTEL_RATES_DRIFT_SQL),
    "store_hotel_rates": (profiles.store_hotel_rates, profiles.STORE_HOTEL_RATES_SQL),
    "refresh_hotel_rates": (profiles.refresh_hotel_rates, profiles.REFRESH_HOTEL_RATES_SQL),
    "null_audit": (profiles.null_audit, profiles.NULL_AUDIT_SQL),
    "column_stats": (profiles.column_stats, profiles.COLUMN_STATS_SQL),
    "box_stats": (profiles.box_stats, profiles.BOX_STATS_SQL),
    "price_histogram": (profiles.price_histogram, profiles.PRICE_HISTOGRAM_SQL),
    "segment_histograms": (profiles.segment_histograms, profiles.SEGMENT_HISTOGRAMS_SQL),
    "correlation_matrix": (profiles.correlation_matrix, profiles.CORRELATION_MATRIX_SQL),
    "head_rows": (profiles.head_rows, profiles.HEAD_ROWS_SQL),
    "alignment_check": (profiles.alignment_check, profiles.ALIGNMENT_CHECK_SQL),
    "ndcg_at_k": (evaluation.ndcg_at_k, evaluation.NDCG_AT_K_SQL),
    "ndcg_random": (evaluation.ndcg_random, evaluation.NDCG_RANDOM_SQL),
    "ndcg_by_random_bool": (evaluation.ndcg_by_random_bool, evaluation.NDCG_BY_RANDOM_BOOL_SQL),
    "blended_labels": (evaluation.blended_labels, evaluation.BLENDED_LABELS_SQL),
    "label_scheme_ndcg": (evaluation.label_scheme_ndcg, evaluation.LABEL_SCHEME_NDCG_SQL),
    "split_ranking_dataset": (datasets.split_ranking_dataset, datasets.SPLIT_RANKING_DATASET_SQL),
    "write_score_file": (datasets.write_score_file, datasets.WRITE_SCORE_FILE_SQL),
    "rank_saved_scores": (datasets.rank_saved_scores, datasets.RANK_SAVED_SCORES_SQL),
    "stream_hotel_rates": (streams.stream_hotel_rates, streams.STREAM_HOTEL_RATES_SQL),
    "stream_daily_activity": (streams.stream_daily_activity, streams.STREAM_DAILY_ACTIVITY_SQL),
    "stream_dedupe_impressions": (streams.stream_dedupe_impressions, profiles.DEDUPE_SQL),
    "quarantine_reason_counts": (profiles.quarantine_reason_counts, profiles.QUARANTINE_REASON_COUNTS_SQL),
    "click_rate_by_price_rank": (profiles.click_rate_by_price_rank, profiles.CLICK_RATE_BY_PRICE_RANK_SQL),
    "site_price_basis": (profiles.site_price_basis, profiles.SITE_PRICE_BASIS_SQL),
    "project_columns": (operators.project_columns, operators.PROJECT_COLUMNS_SQL),
    "drop_outliers": (operators.drop_outliers, operators.DROP_OUTLIERS_SQL),
    "fill_constant": (operators.fill_constant, operators.FILL_CONSTANT_SQL),
    "fill_median": (operators.fill_median, operators.FILL_MEDIAN_SQL),
    "fill_quantile": (operators.fill_quantile, operators.FILL_QUANTILE_SQL),
    "sanitize_nonfinite": (operators.sanitize_nonfinite, operators.SANITIZE_NONFINITE_SQL),
    "starrating_diff": (operators.starrating_diff, operators.STARRATING_DIFF_SQL),
    "usd_diff": (operators.usd_diff, operators.USD_DIFF_SQL),
    "ad_vs_real": (operators.ad_vs_real, operators.AD_VS_REAL_SQL),
    "avg_comp_rate": (operators.avg_comp_rate, operators.AVG_COMP_RATE_SQL),
    "search_month": (operators.search_month, operators.SEARCH_MONTH_SQL),
    "composite_features": (operators.composite_features, operators.COMPOSITE_FEATURES_SQL),
    "same_country": (operators.same_country, operators.SAME_COUNTRY_SQL),
    "relevance_label": (operators.relevance_labels, operators.RELEVANCE_LABEL_SQL),
    "position_grade": (operators.position_grades, operators.POSITION_GRADE_SQL),
    "blended_label": (operators.blended, operators.BLENDED_LABEL_SQL),
    "attach_rates_train": (operators.attach_rates_train, operators.ATTACH_RATES_TRAIN_SQL),
    "attach_rates_test": (operators.attach_rates_test, operators.ATTACH_RATES_TEST_SQL),
    "keep_searches": (operators.keep_searches, operators.KEEP_SEARCHES_SQL),
    "union_all": (operators.union_all, operators.UNION_ALL_SQL),
    "rank_within_search": (operators.rank_within_search, operators.RANK_WITHIN_SEARCH_SQL),
    "list_relative_features": (context.list_relative_features, context.LIST_RELATIVE_FEATURES_SQL),
    "hotel_rates_as_of_search": (context.hotel_rates_as_of_search, context.HOTEL_RATES_AS_OF_SEARCH_SQL),
    "position_adjusted_hotel_rates": (context.position_adjusted_hotel_rates, context.POSITION_ADJUSTED_HOTEL_RATES_SQL),
    "feature_skew": (context.feature_skew, context.FEATURE_SKEW_SQL),
    "add_features": (operators.add_features, operators.ADD_FEATURES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    query, sql = CASES[name]
    got = query(spark, data_dir)
    expected = duck(data_dir).sql(sql)
    assert got.columns == expected.columns
    assert normalise(got.collect()) == normalise(expected.fetchall())
