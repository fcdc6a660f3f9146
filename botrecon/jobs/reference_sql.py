"""Reference SQL (DuckDB dialect) stating what the audit queries return.

The statements are kept as ``.sql`` files beside the jobs.  A statement is
assembled from shared parts: typed inputs, the stages of one profile, and the
query itself, evaluated over views named after the input tables.  The test
suite runs them on DuckDB and compares the rows with the Spark jobs.
"""

from __future__ import annotations

import re
from importlib.resources import files

from botrecon.jobs.evidence import ARCHIVE, ARCHIVE_PERIODS

RECORDS = ("audit_inputs", "records_stages")
BUNDLING = ("audit_inputs", "bundling_stages")

PARTS: dict[str, tuple[str, ...]] = {
    "records_work_items": (*RECORDS, "records_work_items"),
    "bundling_work_items": (*BUNDLING, "bundling_work_items"),
    "artifact_counts": (*RECORDS, "artifact_counts"),
    "prepared_bot_runs": (*RECORDS, "prepared_bot_runs"),
    "prepared_postings": (*RECORDS, "prepared_postings"),
    "reconcile_window": (*RECORDS, "reconcile_window"),
    "reconcile_invoice": (*RECORDS, "reconcile_invoice"),
    "reconcile_same_day": (*BUNDLING, "reconcile_same_day"),
    "reconcile_code_family": (*BUNDLING, "reconcile_code_family"),
    "normalized_invoice_keys": ("normalized_invoice_keys",),
    "work_file_dates": ("audit_inputs", "work_file_dates"),
    "bot_run_times": ("audit_inputs", "bot_run_times"),
    "posting_dates": ("audit_inputs", "posting_dates"),
    "artifact_path_fields": ("audit_inputs", "artifact_path_fields"),
    "artifact_listing_scan": (*RECORDS, "artifact_listing_scan"),
    "work_file_scan": ("audit_inputs", "work_file_scan"),
    "training_scan": ("training_scan",),
    "denied_lines": ("denied_lines",),
    "denied_code_lists": ("audit_inputs", "denied_code_lists"),
    "denied_list_lines": ("audit_inputs", "denied_list_lines"),
    "union_work_layouts": ("union_work_layouts",),
    "process_key_strip": ("process_key_strip",),
    "quarantine_bad_rows": ("audit_inputs", "quarantine_bad_rows"),
    "payer_lookup_check": ("payer_lookup_check",),
    "invoice_key_conflicts": ("invoice_key_conflicts",),
    "duplicate_run_rows": ("duplicate_run_rows",),
    "unknown_payers": ("audit_inputs", "unknown_payers"),
    "misrouted_work_lines": ("audit_inputs", "misrouted_work_lines"),
    "undescribed_posted_codes": ("audit_inputs", "undescribed_posted_codes"),
    "training_label_conflicts": ("training_label_conflicts",),
    "evidence_coverage": (*RECORDS, "evidence_coverage",),
    "items_missing_run": (*RECORDS, "items_missing_run",),
    "items_missing_artifacts": (*RECORDS, "items_missing_artifacts",),
    "orphan_artifacts": (*RECORDS, "orphan_artifacts",),
    "orphan_bot_runs": (*RECORDS, "orphan_bot_runs",),
    "postings_outside_runs": (*RECORDS, "postings_outside_runs",),
    "run_turnaround_stats": ("run_turnaround_stats",),
    "denied_cpt_frequency": ("audit_inputs", "denied_cpt_frequency",),
    "artifact_type_mix": ("audit_inputs", "artifact_type_mix",),
    "bot_daily_workload": ("bot_daily_workload",),
    "multi_payer_invoices": ("audit_inputs", "multi_payer_invoices",),
    "run_fanout_items": (*RECORDS, "run_fanout_items",),
    "cross_profile_invoices": (*RECORDS, "cross_profile_invoices",),
    "items_by_period": ("audit_inputs", "items_by_period",),
    "approx_top_denied_codes": ("approx_top_denied_codes",),
    "fit_vocabularies": ("fit_vocabularies",),
    "encode_features": (*RECORDS, "encode_features"),
    "score_cascade_strict": (*RECORDS, "score_cascade_strict"),
    "item_outcomes": (*RECORDS, "item_outcomes"),
    "month_end_postings": ("audit_inputs", "month_end_postings"),
    "requeued_invoices": ("audit_inputs", "requeued_invoices"),
}


def _read(name: str) -> str:
    text = files("botrecon.jobs").joinpath(f"{name}.sql").read_text()
    return "\n".join(l for l in text.splitlines() if not l.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for a query name."""
    *shared, last = PARTS[name]
    body = _read(last)
    ctes = [_read(p) for p in shared]
    if not ctes:
        return "WITH\n" + body if not re.match(r"(?is)^\s*select\b", body) else body
    if re.match(r"(?is)^\s*select\b", body):
        return "WITH\n" + ",\n".join(ctes) + "\n" + body
    return "WITH\n" + ",\n".join(ctes) + ",\n" + body


def for_period(sql: str, period: str) -> str:
    """A statement written for 2022-12 rewritten for another ``yyyy-MM`` period."""
    year, month = (int(x) for x in period.split("-"))
    nyear, nmonth = year + (month == 12), month % 12 + 1
    return (
        sql.replace("DATE '2022-12-01'", f"DATE '{year:04d}-{month:02d}-01'")
        .replace("DATE '2023-01-01'", f"DATE '{nyear:04d}-{nmonth:02d}-01'")
        .replace("'2022/12 2022/'", f"'{year:04d}/{month:02d} {year:04d}/'")
    )


def evidence_backfill_sql(periods: list[str]) -> str:
    parts = [
        f"SELECT '{p}' AS period, * FROM ({for_period(reference_sql('reconcile_window'), p)})" for p in periods
    ]
    return "\nUNION ALL\n".join(parts)


def over_archive(sql: str) -> str:
    """A statement over the monthly inputs rewritten for the archived ones."""
    for name, archived in ARCHIVE.items():
        sql = re.sub(rf"\b(FROM|JOIN) {name}\b", rf"\1 {archived}", sql)
    return sql


def reference_queries() -> dict[str, str]:
    out = {n: reference_sql(n) for n in PARTS}
    out["empty_period_audit"] = for_period(reference_sql("reconcile_window"), "2023-02")
    out["evidence_backfill"] = evidence_backfill_sql(["2022-10", "2022-11", "2022-12"])
    out["evidence_backfill_long"] = over_archive(evidence_backfill_sql(ARCHIVE_PERIODS))
    out["reconcile_rerun_periods"] = evidence_backfill_sql(["2022-11", "2022-12"])
    return out
