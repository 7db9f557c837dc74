"""Backlog reports: what each stage still has to do, per account, and how to pace it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.keys import request_url
from paceline.operators.backlog import (
    Landing,
    effort_activity,
    failed_keys,
    pending_activities_by_account,
    pending_activity_ids,
    pending_effort_ids,
    pending_efforts_by_account,
)
from paceline.operators.ranking import number_within, take_smallest
from paceline.schemas import DEFAULT_BUDGET, QUOTA_PER_DAY, QUOTA_PER_WINDOW


def _key_summary(state: DataFrame, key: str) -> DataFrame:
    return state.select(
        F.col("request_key").alias(key),
        "landings",
        F.col("last.status").alias("latest_status"),
        "has_valid",
        "failed",
    )


def _failed_flags(state: DataFrame, key: str) -> DataFrame:
    return state.select(F.col("request_key").alias(key), "failed")


def _with_summary(pending: DataFrame, state: DataFrame, key: str) -> DataFrame:
    return pending.join(_key_summary(state, key), key, "left").select(
        *pending.columns,
        F.coalesce(F.col("landings"), F.lit(0)).cast("bigint").alias("landings"),
        "latest_status",
        F.coalesce(F.col("has_valid"), F.lit(False)).alias("has_valid"),
        F.coalesce(F.col("failed"), F.lit(False)).alias("failed"),
    )


def pending_activities(landing: Landing, ledger: DataFrame, efforts: DataFrame) -> DataFrame:
    """Stored activities still waiting for efforts, with the state of their documents.

    ``landing`` must be built ``with_landings=True``.
    """
    pending = pending_activity_ids(ledger, efforts).join(landing.accounts(), "activity_id", "left")
    out = _with_summary(pending, landing.activity_docs, "activity_id")
    return out.select("account_id", "activity_id", "landings", "latest_status", "has_valid", "failed")


def pending_efforts(landing: Landing, efforts: DataFrame, details: DataFrame) -> DataFrame:
    """Stored effort ids still waiting for details, with the state of their documents."""
    owners = effort_activity(efforts).join(landing.accounts(), "activity_id", "left")
    pending = pending_effort_ids(efforts, details).join(owners, "effort_id", "left")
    out = _with_summary(pending, landing.effort_docs, "effort_id")
    return out.select(
        "account_id", "effort_id", "activity_id", "landings", "latest_status", "has_valid", "failed"
    )


def _count_by_account(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("account_id").agg(F.count(F.lit(1)).alias(name))


def _outer(frames: list[DataFrame]) -> DataFrame:
    """Full outer join of per-account count frames, NULL account matching NULL."""
    out = frames[0]
    for f in frames[1:]:
        o, g = out.alias("o"), f.alias("g")
        joined = o.join(g, o["account_id"].eqNullSafe(g["account_id"]), "full_outer")
        cols = [c for c in out.columns if c != "account_id"] + [c for c in f.columns if c != "account_id"]
        out = joined.select(
            F.coalesce(F.col("o.account_id"), F.col("g.account_id")).alias("account_id"), *cols
        )
    return out


def backlog_by_account(
    landing: Landing,
    ledger: DataFrame,
    activities: DataFrame,
    efforts: DataFrame,
    details: DataFrame,
) -> DataFrame:
    """Per account: listed ids, unsynced ids, pending activities and efforts, failed ids."""
    listed = landing.listed.select("activity_id", "account_id")
    in_led = ledger.select("activity_id").distinct()
    in_act = activities.select("activity_id").distinct()
    unsynced = listed.join(in_led, "activity_id", "left_anti").unionByName(
        listed.join(in_act, "activity_id", "left_anti")
    ).distinct()
    acts = pending_activities_by_account(ledger, efforts, landing, exclude_failed=False)
    acts = acts.join(_failed_flags(landing.activity_docs, "activity_id"), "activity_id", "left")
    effs = pending_efforts_by_account(efforts, details, landing, exclude_failed=False)
    effs = effs.join(_failed_flags(landing.effort_docs, "effort_id"), "effort_id", "left")
    failed = F.coalesce(F.col("failed"), F.lit(False))
    out = _outer(
        [
            _count_by_account(listed, "listed"),
            _count_by_account(unsynced, "unsynced"),
            _count_by_account(acts.filter(~failed), "activities_pending"),
            _count_by_account(effs.filter(~failed), "efforts_pending"),
            _count_by_account(
                acts.filter(failed).select("account_id").unionByName(effs.filter(failed).select("account_id")),
                "failed",
            ),
        ]
    )
    return out.select(
        "account_id",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("listed", "unsynced", "activities_pending", "efforts_pending", "failed")
        ],
    )


def approx_backlog(
    landing: Landing, ledger: DataFrame, efforts: DataFrame, details: DataFrame,
    rsd: float = 0.01, exact_below: int = 100,
) -> DataFrame:
    """Estimated pending activities and efforts per account; exact for small counts.

    The pending keys come from anti joins without a final distinct; their
    number per account is estimated with HyperLogLog++ and recounted exactly
    only where the estimate is small.
    """
    acts = (
        ledger.select("activity_id")
        .join(efforts.select("activity_id"), "activity_id", "left_anti")
        .join(failed_keys(landing.activity_docs, "activity_id"), "activity_id", "left_anti")
        .join(landing.accounts(), "activity_id", "left")
        .select("account_id", F.col("activity_id").alias("k"), F.lit("a").alias("kind"))
    )
    owners = effort_activity(efforts).join(landing.accounts(), "activity_id", "left")
    effs = (
        efforts.select("effort_id")
        .filter(F.col("effort_id").isNotNull())
        .join(details.select("effort_id"), "effort_id", "left_anti")
        .join(failed_keys(landing.effort_docs, "effort_id"), "effort_id", "left_anti")
        .join(owners.select("effort_id", "account_id"), "effort_id", "left")
        .select("account_id", F.col("effort_id").alias("k"), F.lit("e").alias("kind"))
    )
    keys = acts.unionByName(effs)
    est = keys.groupBy("account_id", "kind").agg(F.approx_count_distinct("k", rsd).alias("_est"))
    margin = int(exact_below * 1.5) + 10
    small = est.filter(F.col("_est") < margin).select("account_id", "kind")
    k, s = keys.alias("k"), small.alias("s")
    small_rows = k.join(
        s, k["account_id"].eqNullSafe(s["account_id"]) & (k["kind"] == s["kind"]), "left_semi"
    )
    exact = small_rows.groupBy("account_id", "kind").agg(F.count_distinct("k").alias("_exact"))
    e, x = est.alias("e"), exact.alias("x")
    value = e.join(
        x, e["account_id"].eqNullSafe(x["account_id"]) & (e["kind"] == x["kind"]), "left"
    ).select(
        F.col("e.account_id").alias("account_id"),
        F.col("e.kind").alias("kind"),
        F.coalesce(F.col("x._exact"), F.col("e._est")).cast("double").alias("v"),
    )
    out = value.groupBy("account_id").agg(
        F.coalesce(F.max(F.when(F.col("kind") == "a", F.col("v"))), F.lit(0.0)).alias(
            "approx_activities_pending"
        ),
        F.coalesce(F.max(F.when(F.col("kind") == "e", F.col("v"))), F.lit(0.0)).alias(
            "approx_efforts_pending"
        ),
    )
    return out.filter((F.col("approx_activities_pending") > 0) | (F.col("approx_efforts_pending") > 0))


def budget_take(
    landing: Landing, ledger: DataFrame, efforts: DataFrame, n: int | None = DEFAULT_BUDGET
) -> DataFrame:
    """Per account, the ``n`` smallest pending activity ids with their rank."""
    pending = pending_activities_by_account(ledger, efforts, landing)
    return take_smallest(pending, "activity_id", n, by=["account_id"], rank="rank").select(
        "account_id", "activity_id", F.col("rank").cast("bigint").alias("rank")
    )


def budget_carry(
    landing: Landing, ledger: DataFrame, efforts: DataFrame, details: DataFrame,
    budget: int = DEFAULT_BUDGET,
) -> DataFrame:
    """Per account, the budget the effort stage leaves to the detail stage."""
    if budget is None or budget < 0:
        raise ValueError("budget must be a non-negative integer")
    acts = _count_by_account(pending_activities_by_account(ledger, efforts, landing), "activities_pending")
    effs = _count_by_account(pending_efforts_by_account(efforts, details, landing), "efforts_pending")
    out = _outer([acts, effs])
    a = F.coalesce(F.col("activities_pending"), F.lit(0)).cast("bigint")
    e = F.coalesce(F.col("efforts_pending"), F.lit(0)).cast("bigint")
    b = F.lit(budget).cast("bigint")
    taken = F.least(a, b)
    left = F.greatest(b - taken, F.lit(0).cast("bigint"))
    return out.select(
        "account_id",
        a.alias("activities_pending"),
        taken.alias("activities_taken"),
        left.alias("details_budget"),
        e.alias("efforts_pending"),
        F.least(e, left).alias("efforts_taken"),
    )


def quota_slots(
    landing: Landing, efforts: DataFrame, details: DataFrame,
    per_window: int = QUOTA_PER_WINDOW, per_day: int = QUOTA_PER_DAY,
) -> DataFrame:
    """Place every pending effort request in a (day, 15-minute window) slot per account.

    The per-account numbering is skew-safe (``number_within``): one account
    with a large share of the backlog is spread over many tasks.
    """
    if per_window <= 0 or per_day <= 0:
        raise ValueError("quota sizes must be positive")
    pending = pending_efforts_by_account(efforts, details, landing)
    numbered = number_within(pending, ["account_id"], [F.col("effort_id")], out="r")
    return numbered.select(
        "account_id",
        "effort_id",
        F.floor(F.col("r") / per_day).cast("bigint").alias("day"),
        F.floor((F.col("r") % per_day) / per_window).cast("int").alias("slot"),
    )


def request_urls(
    landing: Landing, ledger: DataFrame, efforts: DataFrame, details: DataFrame, base: str
) -> DataFrame:
    """One request per pending key that has no valid landing yet."""
    base = base.rstrip("/")
    acts = pending_activities_by_account(ledger, efforts, landing).select(
        F.lit("activity").alias("endpoint"), F.col("activity_id").alias("request_key"), "account_id"
    )
    effs = pending_efforts_by_account(efforts, details, landing).select(
        F.lit("effort").alias("endpoint"), F.col("effort_id").alias("request_key"), "account_id"
    )
    valid = landing.activity_docs.filter(F.col("has_valid")).select(
        F.lit("activity").alias("endpoint"), "request_key"
    ).unionByName(
        landing.effort_docs.filter(F.col("has_valid")).select(F.lit("effort").alias("endpoint"), "request_key")
    )
    keys = acts.unionByName(effs).join(valid, ["endpoint", "request_key"], "left_anti")
    return keys.select(
        "endpoint", "request_key", "account_id",
        request_url(F.col("endpoint"), F.col("request_key"), base).alias("url"),
    )
