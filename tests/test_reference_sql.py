"""Every job with reference SQL gives the same rows as DuckDB running that SQL on the same tables."""

from __future__ import annotations

import pytest

from compare import data_dir, diff, duck, rows_of_spark, rows_of_sql
from orderlake.operators.quality import ChecksFailed
from orderlake.plans import jobs
from orderlake.plans import reference_sql as R

PAIRS = {
    "silver_current_orders": R.CURRENT_ORDERS_SQL,
    "gold_daily_revenue": R.DAILY_REVENUE_SQL,
    "silver_checks": R.SILVER_CHECKS_SQL,
    "orders_end_to_end": R.ORDERS_END_TO_END_SQL,
    "silver_upsert": R.CURRENT_ORDERS_SQL,
    "incremental_gold": R.DAILY_REVENUE_SQL,
    "gold_backfill": R.GOLD_BACKFILL_SQL,
    "erase_subjects": R.ERASE_SUBJECTS_SQL,
    "erase_landing_lines": R.ERASE_LANDING_LINES_SQL,
    "erasure_audit": R.ERASURE_AUDIT_SQL,
    "retain_batches": R.RETAIN_BATCHES_SQL,
    "drop_personal_columns": R.DROP_PERSONAL_COLUMNS_SQL,
    "quarantine": R.QUARANTINE_SQL,
    "quarantine_summary": R.QUARANTINE_SUMMARY_SQL,
    "quality_gate": R.QUALITY_GATE_SQL,
    "cast_failures": R.CAST_FAILURES_SQL,
    "pii_leak_check": R.PII_LEAK_CHECK_SQL,
    "category_variants": R.CATEGORY_VARIANTS_SQL,
    "run_log_latest": R.RUN_LOG_LATEST_SQL,
    "rows_moved": R.ROWS_MOVED_SQL,
    "run_health": R.RUN_HEALTH_SQL,
    "retried_steps": R.RETRIED_STEPS_SQL,
    "gold_reconciliation": R.GOLD_RECONCILIATION_SQL,
    "batch_range_scan": R.BATCH_RANGE_SCAN_SQL,
    "file_row_counts": R.FILE_ROW_COUNTS_SQL,
    "safe_casts": R.SAFE_CASTS_SQL,
    "batch_calendar": R.BATCH_CALENDAR_SQL,
    "latest_batch": R.LATEST_BATCH_SQL,
    "json_corrupt_lines": R.JSON_CORRUPT_LINES_SQL,
    "undeclared_fields": R.UNDECLARED_FIELDS_SQL,
    "type_mismatch_fields": R.TYPE_MISMATCH_FIELDS_SQL,
    "shared_cards": R.SHARED_CARDS_SQL,
    "refund_abuse": R.REFUND_ABUSE_SQL,
    "card_velocity": R.CARD_VELOCITY_SQL,
    "customer_velocity": R.CUSTOMER_VELOCITY_SQL,
    "fraud_signals": R.FRAUD_SIGNALS_SQL,
    "revenue_cube": R.REVENUE_CUBE_SQL,
    "gold_restatements": R.GOLD_RESTATEMENTS_SQL,
    "rank_versions": R.RANK_VERSIONS_SQL,
    "duplicate_order_keys": R.DUPLICATE_ORDER_KEYS_SQL,
    "open_orders": R.OPEN_ORDERS_SQL,
    "resend_profile": R.RESEND_PROFILE_SQL,
    "status_transitions": R.STATUS_TRANSITIONS_SQL,
    "late_arrivals": R.LATE_ARRIVALS_SQL,
    "version_conflicts": R.VERSION_CONFLICTS_SQL,
    "order_history": R.ORDER_HISTORY_SQL,
    "never_completed": R.NEVER_COMPLETED_SQL,
    "landing_lag_profile": R.LANDING_LAG_PROFILE_SQL,
    "refund_latency": R.REFUND_LATENCY_SQL,
    "publish_catalog": R.PUBLISH_CATALOG_SQL,
    "courier_zone_load": R.COURIER_ZONE_LOAD_SQL,
    "gold_history": R.GOLD_HISTORY_SQL,
    "fraud_rings": R.FRAUD_RINGS_SQL,
    "withdraw_batch": R.WITHDRAW_BATCH_SQL,
    "zone_conformed_revenue": R.ZONE_CONFORMED_REVENUE_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    want = rows_of_sql(con, PAIRS[name])
    if name == "quality_gate" and not want[0][-1]:
        # A gate that does not pass fails the run instead of returning its row.
        with pytest.raises(ChecksFailed):
            getattr(jobs, name)(spark, folder)
        return
    got = rows_of_spark(getattr(jobs, name)(spark, folder))
    assert not diff(got, want), diff(got, want)
