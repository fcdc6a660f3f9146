"""Plan properties that matter at scale: filters reach the scans, columns are pruned, no pairwise joins."""

from botrecon.jobs.common import RECORDS_PROFILE, Audit
from botrecon.plans.artifacts import artifact_counts
from botrecon.plans.items import records_items
from botrecon.plans.postings import allowed_codes, prepare_postings
from botrecon.plans.reconcile import reconcile
from botrecon.plans.runs import prepare_bot_runs
from tests.helpers import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def audit(spark):
    return Audit(spark, data_dir("sf0.001"))


def test_config_filters_reach_the_scans(spark):
    a = audit(spark)
    p = a.profile(RECORDS_PROFILE)
    assert "PushedFilters: [In(bot_name, [" in plan_of(prepare_bot_runs(a.table("bot_runs"), p, "2022-12"))
    assert "In(work_folder" in plan_of(records_items(a.table("work_lines"), p, "2022-12"))
    allowed = allowed_codes(a.table("profile_codes"), RECORDS_PROFILE)
    assert "In(code" in plan_of(prepare_postings(a.table("postings"), a.table("codes"), allowed, "2022-12"))


def test_scans_read_only_needed_columns(spark):
    a = audit(spark)
    plan = plan_of(artifact_counts(a.table("artifacts"), a.profile(RECORDS_PROFILE), "2022-12"))
    assert "ReadSchema: struct<path:string>" in plan


def test_evidence_plan_has_no_pairwise_join(spark):
    a = audit(spark)
    p = a.profile(RECORDS_PROFILE)
    items = records_items(a.table("work_lines"), p, "2022-12")
    runs = prepare_bot_runs(a.table("bot_runs"), p, "2022-12")
    allowed = allowed_codes(a.table("profile_codes"), RECORDS_PROFILE)
    posts = prepare_postings(a.table("postings"), a.table("codes"), allowed, "2022-12")
    counts = artifact_counts(a.table("artifacts"), p, "2022-12")
    plan = plan_of(reconcile(items, runs, posts, counts, "window"))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "explode(sequence(request_date" in plan
