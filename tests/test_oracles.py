"""Every batch job with reference SQL equals that SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from feedlake.plans import curation, markets, messaging, records, reports, settlements, silver_changes, silver_jobs, timelines
from oracle import assert_same

CASES = [
    (records.normalize_updates, records.NORMALIZE_UPDATES_SQL),
    (records.cast_columns, records.CAST_COLUMNS_SQL),
    (records.coerce_timestamps, records.COERCE_TIMESTAMPS_SQL),
    (records.fill_missing_columns, records.FILL_MISSING_COLUMNS_SQL),
    (records.clean_labels, records.CLEAN_LABELS_SQL),
    (records.drop_incomplete, records.DROP_INCOMPLETE_SQL),
    (records.clamp_window, records.CLAMP_WINDOW_SQL),
    (records.add_time_partitions, records.ADD_TIME_PARTITIONS_SQL),
    (records.first_non_null, records.FIRST_NON_NULL_SQL),
    (records.conform_versions, records.CONFORM_VERSIONS_SQL),
    (records.keep_latest_by_uid, records.KEEP_LATEST_BY_UID_SQL),
    (records.keep_latest_by_business_key, records.KEEP_LATEST_BY_BUSINESS_KEY_SQL),
    (records.curate_frame, records.CURATE_FRAME_SQL),
    (curation.scan_window_job, curation.SCAN_WINDOW_SQL),
    (curation.backfill_silver_full, curation.BACKFILL_SILVER_FULL_SQL),
    (silver_jobs.curate_hourly, silver_jobs.CURATE_HOURLY_SQL),
    (silver_jobs.curate_day_rebuild, silver_jobs.CURATE_DAY_REBUILD_SQL),
    (silver_jobs.merge_latest_into_silver, silver_jobs.MERGE_LATEST_INTO_SILVER_SQL),
    (silver_jobs.overwrite_partitions, silver_jobs.OVERWRITE_PARTITIONS_SQL),
    (silver_jobs.compact_partitions, silver_jobs.COMPACT_PARTITIONS_SQL),
    (silver_jobs.register_silver_table, silver_jobs.REGISTER_SILVER_TABLE_SQL),
    (silver_jobs.stream_merge_latest, silver_jobs.STREAM_MERGE_LATEST_SQL),
    (silver_changes.silver_change_feed, silver_changes.SILVER_CHANGE_FEED_SQL),
    (silver_changes.withdraw_model_version, silver_changes.WITHDRAW_MODEL_VERSION_SQL),
    (messaging.decode_records, messaging.DECODE_RECORDS_SQL),
    (messaging.split_dead_letters, messaging.SPLIT_DEAD_LETTERS_SQL),
    (messaging.key_by_game, messaging.KEY_BY_GAME_SQL),
    (messaging.add_headers, messaging.ADD_HEADERS_SQL),
    (messaging.route_topics, messaging.ROUTE_TOPICS_SQL),
    (messaging.drop_tombstones, messaging.DROP_TOMBSTONES_SQL),
    (messaging.read_topics_pattern, messaging.READ_TOPICS_PATTERN_SQL),
    (messaging.dead_letter_summary, messaging.DEAD_LETTER_SUMMARY_SQL),
    (messaging.redelivery_report, messaging.REDELIVERY_REPORT_SQL),
    (messaging.vendor_event_type_mix, messaging.VENDOR_EVENT_TYPE_MIX_SQL),
    (messaging.vendor_schema_profile, messaging.VENDOR_SCHEMA_PROFILE_SQL),
    (messaging.partition_skew_report, messaging.PARTITION_SKEW_REPORT_SQL),
    (messaging.consumer_lag, messaging.CONSUMER_LAG_SQL),
    (markets.implied_probability_job, markets.IMPLIED_PROBABILITY_SQL),
    (markets.line_movement, markets.LINE_MOVEMENT_SQL),
    (markets.steam_moves, markets.STEAM_MOVES_SQL),
    (markets.market_overround, markets.MARKET_OVERROUND_SQL),
    (markets.biggest_movers, markets.BIGGEST_MOVERS_SQL),
    (markets.stale_lines, markets.STALE_LINES_SQL),
    (markets.opening_closing_lines, markets.OPENING_CLOSING_LINES_SQL),
    (markets.point_in_time_board, markets.POINT_IN_TIME_BOARD_SQL),
    (markets.enrich_with_reference, markets.ENRICH_WITH_REFERENCE_SQL),
    (markets.read_reference_tables, markets.READ_REFERENCE_TABLES_SQL),
    (markets.roster_asof_enrich, markets.ROSTER_ASOF_ENRICH_SQL),
    (markets.orphan_reference_report, markets.ORPHAN_REFERENCE_REPORT_SQL),
    (markets.closing_line_calibration, markets.CLOSING_LINE_CALIBRATION_SQL),
    (markets.model_version_scorecard, markets.MODEL_VERSION_SCORECARD_SQL),
    (markets.top_games_by_updates, markets.TOP_GAMES_BY_UPDATES_SQL),
    (markets.model_version_rollout, markets.MODEL_VERSION_ROLLOUT_SQL),
    (reports.latency_report, reports.LATENCY_REPORT_SQL),
    (reports.late_landing_report, reports.LATE_LANDING_REPORT_SQL),
    (reports.validation_report, reports.VALIDATION_REPORT_SQL),
    (reports.quarantine_bad_rows, reports.QUARANTINE_BAD_ROWS_SQL),
    (reports.silver_bronze_reconciliation, reports.SILVER_BRONZE_RECONCILIATION_SQL),
    (reports.revision_stats, reports.REVISION_STATS_SQL),
    (messaging.retention_loss_report, messaging.RETENTION_LOSS_REPORT_SQL),
    (settlements.settlement_latency_report, settlements.SETTLEMENT_LATENCY_REPORT_SQL),
    (settlements.two_sided_settlement_audit, settlements.TWO_SIDED_SETTLEMENT_AUDIT_SQL),
    (settlements.price_calibration_map, settlements.PRICE_CALIBRATION_MAP_SQL),
    (timelines.price_history_intervals, timelines.PRICE_HISTORY_INTERVALS_SQL),
    (timelines.event_price_impact, timelines.EVENT_PRICE_IMPACT_SQL),
    (timelines.arbitrage_windows, timelines.ARBITRAGE_WINDOWS_SQL),
    (timelines.hourly_price_bars, timelines.HOURLY_PRICE_BARS_SQL),
    (settlements.combined_bet_correlation, settlements.COMBINED_BET_CORRELATION_SQL),
]

IDS = [fn.__name__ for fn, _ in CASES]


@pytest.mark.parametrize(("job", "sql"), CASES, ids=IDS)
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


ODD_CASES = CASES


@pytest.mark.parametrize(("job", "sql"), ODD_CASES, ids=[fn.__name__ for fn, _ in ODD_CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
