"""Queries paired with the reference SQL that states what they return."""

from restledger.plans import (
    as_reported,
    audit,
    coverage,
    history,
    payloads,
    planning,
    recordings,
    retention,
    sync,
    windows,
    writes,
)
from restledger.streaming import ingest

CASES = {
    "night_gaps": (coverage.night_gaps, coverage.NIGHT_GAPS_SQL),
    "resolve_settings": (windows.resolved_settings, windows.RESOLVE_SETTINGS_SQL),
    "has_today": (windows.has_today, windows.HAS_TODAY_SQL),
    "select_dataset": (windows.select_dataset, windows.SELECT_DATASET_SQL),
    "window_bounds": (windows.window_bounds, windows.WINDOW_BOUNDS_SQL),
    "window_nights": (windows.window_nights, windows.WINDOW_NIGHTS_SQL),
    "drop_empty_today": (windows.drop_empty_today, windows.DROP_EMPTY_TODAY_SQL),
    "window_stats": (windows.window_stats, windows.WINDOW_STATS_SQL),
    "window_coverage": (windows.window_coverage, windows.WINDOW_COVERAGE_SQL),
    "total_debt": (windows.total_debt, windows.TOTAL_DEBT_SQL),
    "real_days": (windows.real_days, windows.REAL_DAYS_SQL),
    "example_coverage": (windows.example_coverage, windows.EXAMPLE_COVERAGE_SQL),
    "daily_debt": (windows.daily_debt, windows.DAILY_DEBT_SQL),
    "target_attainment": (windows.target_attainment, windows.TARGET_ATTAINMENT_SQL),
    "debt_trend": (windows.debt_trend, windows.DEBT_TREND_SQL),
    "debt_ledger": (windows.debt_ledger, windows.DEBT_LEDGER_SQL),
    "recent_nights": (windows.recent_nights, windows.RECENT_NIGHTS_SQL),
    "latest_night": (windows.latest_night, windows.LATEST_NIGHT_SQL),
    "debt_direction": (windows.debt_direction, windows.DEBT_DIRECTION_SQL),
    "debt_zone": (windows.debt_zone, windows.DEBT_ZONE_SQL),
    "debt_gauge": (windows.debt_gauge, windows.DEBT_GAUGE_SQL),
    "quality_flags": (windows.quality_flags, windows.QUALITY_FLAGS_SQL),
    "duration_labels": (windows.duration_labels, windows.DURATION_LABELS_SQL),
    "target_parts": (windows.target_parts, windows.TARGET_PARTS_SQL),
    "date_labels": (windows.date_labels, windows.DATE_LABELS_SQL),
    "auto_sync_worklist": (coverage.auto_sync_worklist, coverage.AUTO_SYNC_WORKLIST_SQL),
    "backfill_plan": (coverage.backfill_plan, coverage.BACKFILL_PLAN_SQL),
    "sync_labels": (coverage.sync_labels, coverage.SYNC_LABELS_SQL),
    "stale_subjects": (coverage.stale_subjects, coverage.STALE_SUBJECTS_SQL),
    "daily_coverage": (coverage.daily_coverage, coverage.DAILY_COVERAGE_SQL),
    "dataset_overlap": (coverage.dataset_overlap, coverage.DATASET_OVERLAP_SQL),
    "read_payloads": (payloads.read_payloads, payloads.READ_PAYLOADS_SQL),
    "direct_duration": (payloads.direct_duration, payloads.DIRECT_DURATION_SQL),
    "interval_duration": (payloads.interval_duration, payloads.INTERVAL_DURATION_SQL),
    "span_duration": (payloads.span_duration, payloads.SPAN_DURATION_SQL),
    "normalize_payloads": (payloads.normalize_payloads, payloads.NORMALIZE_PAYLOADS_SQL),
    "payload_rejects": (payloads.payload_rejects, payloads.PAYLOAD_REJECTS_SQL),
    "payload_key_profile": (payloads.payload_key_profile, payloads.PAYLOAD_KEY_PROFILE_SQL),
    "night_revisions": (payloads.night_revisions, payloads.NIGHT_REVISIONS_SQL),
    "late_payloads": (payloads.late_payloads, payloads.LATE_PAYLOADS_SQL),
    "reject_daily_summary": (payloads.reject_daily_summary, payloads.REJECT_DAILY_SUMMARY_SQL),
    "upsert_nights": (writes.upsert_nights, payloads.UPSERT_NIGHTS_SQL),
    "stream_ingest": (ingest.stream_ingest, payloads.UPSERT_NIGHTS_SQL),
    "stream_status": (ingest.stream_status, payloads.STREAM_STATUS_SQL),
    "record_sync": (writes.record_sync, payloads.RECORD_SYNC_SQL),
    "poll_today": (sync.poll_today, payloads.POLL_TODAY_SQL),
    "seed_settings": (writes.seed_settings, writes.SEED_SETTINGS_SQL),
    "duplicate_landings": (payloads.duplicate_landings, payloads.DUPLICATE_LANDINGS_SQL),
    "heavy_payload_subjects": (payloads.heavy_payload_subjects, payloads.HEAVY_PAYLOAD_SUBJECTS_SQL),
    "validate_settings": (writes.validate_settings, writes.VALIDATE_SETTINGS_SQL),
    "upsert_settings": (writes.upsert_settings, writes.UPSERT_SETTINGS_SQL),
    "restate_target": (writes.restate_target, writes.RESTATE_TARGET_SQL),
    "purge_nights": (writes.purge_nights, writes.PURGE_NIGHTS_SQL),
    "debt_models": (history.debt_models, history.DEBT_MODELS_SQL),
    "target_streaks": (history.target_streaks, history.TARGET_STREAKS_SQL),
    "weekly_report": (history.weekly_report, history.WEEKLY_REPORT_SQL),
    "wear_retention": (history.wear_retention, history.WEAR_RETENTION_SQL),
    "unusual_nights": (history.unusual_nights, history.UNUSUAL_NIGHTS_SQL),
    "bedtime_regularity": (recordings.bedtime_regularity, recordings.BEDTIME_REGULARITY_SQL),
    "sleep_stages": (recordings.sleep_stages, recordings.SLEEP_STAGES_SQL),
    "reported_vs_final": (as_reported.reported_vs_final, as_reported.REPORTED_VS_FINAL_SQL),
    "audit_tables": (audit.audit_tables, audit.AUDIT_TABLES_SQL),
    "expire_payloads": (retention.expire_payloads, retention.EXPIRE_PAYLOADS_SQL),
    "retract_fetches": (retention.retract_fetches, retention.RETRACT_FETCHES_SQL),
    "fetch_schedule": (planning.fetch_schedule, planning.FETCH_SCHEDULE_SQL),
    "recovery_plan": (planning.recovery_plan, planning.RECOVERY_PLAN_SQL),
}
