"""Plan checks: no Python UDF, cartesian product or nested-loop join in any report plan."""

from __future__ import annotations

from itertools import takewhile

import pytest

from paceline.operators.backlog import Landing
from paceline.plans import jobs
from paceline.schemas import RESPONSES

READ_ONLY = [
    "activity_extract", "activity_ids", "approx_backlog", "approx_distinct_keys", "backlog_by_account",
    "body_field_inventory", "budget_carry", "budget_take", "dead_keys", "dedupe_rows", "detail_coverage",
    "effort_detail_flatten", "effort_explode", "effort_view", "fetch_status_summary", "incomplete_efforts",
    "joint_key", "joint_key_collisions", "keep_keys", "keyed_fetch", "ledger_gaps", "listing_scan",
    "missing_keys", "missing_pages", "next_effort_rows", "payload_guard", "pending_activities",
    "pending_efforts", "placeholder_rows", "pr_on_activity_day", "quota_slots", "referential_check",
    "request_urls", "retry_worklist", "row_counts", "run_history", "sort_desc", "stale_placeholders",
    "stored_duplicates", "top_speed_in_segment", "trial_sample", "upstream_changes",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_slow_operators(spark, sf001, name):
    text = plan_text(getattr(jobs, f"{name}_job")(spark, sf001))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans a {op}"


def test_filters_reach_the_scan(spark, sf001):
    text = plan_text(jobs.effort_detail_flatten_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(endpoint), EqualTo(endpoint,effort)" in text


def test_global_budget_is_a_top_k(spark, sf001):
    text = plan_text(jobs.next_effort_rows_job(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_documents_join_only_taken_keys(spark, sf001):
    lines = plan_text(jobs.next_effort_rows_job(spark, sf001)).splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    take = next(i for i, line in enumerate(lines) if "TakeOrderedAndProject" in line)
    below = list(takewhile(lambda line: depth(line) > depth(lines[take]), lines[take + 1 :]))
    assert below and not any("payload" in line for line in below)
    assert any("payload" in line for line in lines)


def test_per_account_budget_limits_before_the_shuffle(spark, sf001):
    text = plan_text(jobs.budget_take_job(spark, sf001))
    assert "WindowGroupLimit" in text


def test_rows_are_narrow_when_they_are_grouped_by_key(spark):
    responses = spark.createDataFrame([], RESPONSES)
    landing = Landing.of(responses, added=jobs.ADDED_FIELDS)
    for state in (landing.activity_docs, landing.effort_docs):
        grouping = [line for line in plan_text(state).splitlines() if "Aggregate(" in line]
        assert grouping and not any("body" in line or "members" in line for line in grouping)
