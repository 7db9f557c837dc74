"""What the next scheduled run would append, computed without writing anything."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.operators.backlog import Landing
from paceline.plans.sync import EFFORT_COLUMNS, plan_effort_batch


def next_effort_rows(
    landing: Landing,
    ledger: DataFrame,
    efforts: DataFrame,
    budget: int | None,
    run_ts: dt.datetime,
) -> DataFrame:
    """The activity_efforts rows the next run would append.

    The ledger is taken as the next run's activities stage would leave it
    (stored ids plus every validly listed id it lacks); the effort stage is
    then planned on it with ``budget``. Nothing is written: the result is a
    lazy plan of anti joins, a top-k, a lookup join and an explode.
    """
    next_ledger = ledger.select("activity_id").unionByName(landing.listed.select("activity_id"))
    batch = plan_effort_batch(landing, next_ledger, efforts, budget, run_ts)
    return batch.filter(F.col("has_row")).select(*EFFORT_COLUMNS)
