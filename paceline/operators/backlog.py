"""Work still to do: pending keys of each stage and the account each key belongs to."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.operators.landing import key_state, latest_listed, permanently_failed
from paceline.schemas import ACTIVITIES, ACTIVITY, DETAILS, EFFORT, EFFORTS, AddedField


@dataclass(frozen=True)
class Landing:
    """Per-key summaries of the landing zone that every sync stage reads.

    ``listed``: one row per listed activity id (latest valid listing version).
    ``activity_docs`` / ``effort_docs``: ``key_state`` of the keyed endpoints.
    They depend only on the landed responses, so a job that runs the sync
    several times over the same landing zone stages them once
    (``materialise``) instead of re-parsing every body on every run.
    """

    listed: DataFrame
    activity_docs: DataFrame
    effort_docs: DataFrame
    added: Mapping[str, Sequence[AddedField]] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        responses: DataFrame,
        with_landings: bool = False,
        added: Mapping[str, Sequence[AddedField]] | None = None,
    ) -> "Landing":
        """Summarise responses; ``added`` names further fields to carry for each stored table."""
        more = dict(added or {})
        state = lambda endpoint, table: key_state(
            responses, endpoint, with_landings=with_landings, added=more.get(table, ())
        )
        return cls(
            listed=latest_listed(responses, added=more.get(ACTIVITIES, ())),
            activity_docs=state(ACTIVITY, EFFORTS),
            effort_docs=state(EFFORT, DETAILS),
            added=more,
        )

    def added_names(self, table: str) -> list[str]:
        """The columns that ``table`` gets besides its fixed ones."""
        return [f.name for f in self.added.get(table, ())]

    def materialise(self, spark: SparkSession) -> "Landing":
        from paceline.sources.tables import stage

        return replace(
            self,
            listed=stage(spark, self.listed, "listed"),
            activity_docs=stage(spark, self.activity_docs, "activity-docs"),
            effort_docs=stage(spark, self.effort_docs, "effort-docs"),
        )

    def merge(self, *others: "Landing") -> "Landing":
        """Combine the summaries of several sets of landings (e.g. stored state and a new batch).

        Latest-of-latest is associative, so summarising only newly landed
        responses and merging them into the stored summaries gives the same
        result as summarising everything again, at the cost of the new bodies
        and the per-key rows instead of every body ever landed.
        """
        if not others:
            return self
        every = [self, *others]
        return Landing(
            listed=_merge_listed([x.listed for x in every]),
            activity_docs=_merge_state([x.activity_docs for x in every]),
            effort_docs=_merge_state([x.effort_docs for x in every]),
        )

    def accounts(self) -> DataFrame:
        """activity_id -> account_id of its latest listing landing."""
        return self.listed.select("activity_id", "account_id")


def _merge_listed(parts: list[DataFrame]) -> DataFrame:
    cols = ["account_id", "fetched_at", "response_id", "el"]
    rows = reduce(DataFrame.unionByName, [p.select("activity_id", *cols) for p in parts])
    picked = rows.groupBy("activity_id").agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "response_id")).alias("v")
    )
    return picked.select("activity_id", *[F.col(f"v.{c}").alias(c) for c in cols])


def _merge_state(parts: list[DataFrame]) -> DataFrame:
    cols = ["request_key", "has_valid", "last", "doc"]
    rows = reduce(DataFrame.unionByName, [p.select(*cols) for p in parts])
    merged = rows.groupBy("request_key").agg(
        F.bool_or("has_valid").alias("has_valid"),
        F.max_by("last", F.struct("last.fetched_at", "last.response_id")).alias("last"),
        F.max_by("doc", F.struct("doc.fetched_at", "doc.response_id")).alias("doc"),
    )
    return merged.withColumn("failed", permanently_failed())


def pending_activity_ids(ledger: DataFrame, efforts: DataFrame) -> DataFrame:
    """Distinct ledger ids with no activity_efforts row (placeholders count as rows)."""
    return (
        ledger.select("activity_id")
        .join(efforts.select("activity_id"), "activity_id", "left_anti")
        .distinct()
    )


def pending_effort_ids(efforts: DataFrame, details: DataFrame) -> DataFrame:
    """Distinct non-NULL stored effort ids with no effort_details row."""
    return (
        efforts.select("effort_id")
        .filter(F.col("effort_id").isNotNull())
        .join(details.select("effort_id"), "effort_id", "left_anti")
        .distinct()
    )


def failed_keys(state: DataFrame, key: str) -> DataFrame:
    """Keys that failed permanently, named ``key``."""
    return state.filter(F.col("failed")).select(F.col("request_key").alias(key))


def valid_documents(state: DataFrame, key: str) -> DataFrame:
    """The latest valid document of each key, named ``key``.

    Joined to keys already taken, so that no other document moves.
    """
    return state.filter(F.col("has_valid")).select(
        F.col("request_key").alias(key), F.col("doc.payload").alias("payload")
    )


def effort_activity(efforts: DataFrame) -> DataFrame:
    """effort_id -> its stored activity_id (the smallest when several)."""
    return (
        efforts.filter(F.col("effort_id").isNotNull())
        .groupBy("effort_id")
        .agg(F.min("activity_id").alias("activity_id"))
    )


def effort_accounts(efforts: DataFrame, accounts: DataFrame) -> DataFrame:
    """effort_id -> activity_id, account_id (NULL when the activity was never listed)."""
    return effort_activity(efforts).join(accounts, "activity_id", "left")


def pending_activities_by_account(
    ledger: DataFrame, efforts: DataFrame, landing: Landing, exclude_failed: bool = True
) -> DataFrame:
    """Pending activity ids with their account: activity_id, account_id."""
    pending = pending_activity_ids(ledger, efforts)
    if exclude_failed:
        pending = pending.join(failed_keys(landing.activity_docs, "activity_id"), "activity_id", "left_anti")
    return pending.join(landing.accounts(), "activity_id", "left")


def pending_efforts_by_account(
    efforts: DataFrame, details: DataFrame, landing: Landing, exclude_failed: bool = True
) -> DataFrame:
    """Pending effort ids with their account: effort_id, account_id."""
    pending = pending_effort_ids(efforts, details)
    if exclude_failed:
        pending = pending.join(failed_keys(landing.effort_docs, "effort_id"), "effort_id", "left_anti")
    owners = effort_accounts(efforts, landing.accounts()).select("effort_id", "account_id")
    return pending.join(owners, "effort_id", "left")
