"""Builders of small landed-response tables for tests.

All ids, names and bodies built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from paceline.schemas import RESPONSES

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def listing_element(aid: int, name: str = "run", **extra) -> dict:
    el = {
        "id": aid, "name": name, "distance": 1000.0 + aid, "moving_time": 600, "elapsed_time": 660,
        "sport_type": "Run", "total_elevation_gain": 5.0, "start_date": "2024-03-02T07:15:00Z",
        "athlete": {"id": 1},
    }
    el.update(extra)
    return el


def activity_doc(aid: int, efforts: list[int] | None) -> str:
    segs = None if efforts is None else [{"id": e, "activity": {"id": aid}} for e in efforts]
    return json.dumps({"id": aid, "name": "run", "segment_efforts": segs})


def effort_doc(eid: int, aid: int, pr: bool = True) -> str:
    stats = {"pr_date": "2024-03-02", "pr_elapsed_time": 250} if pr else {"pr_date": None, "pr_elapsed_time": None}
    return json.dumps({
        "id": eid, "name": f"segment {eid}",
        "activity": {"id": aid, "name": "run", "type": "Run", "max_speed": 5.5, "average_speed": 3.0,
                     "start_date": "2024-03-02T07:15:00Z"},
        "segment": {"id": 7, "elevation_high": 120.0, "elevation_low": 100.0, "distance": 800.0},
        "athlete_segment_stats": stats,
    })


class Landings:
    """Accumulates landed responses with increasing ids and times."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []

    def add(self, endpoint: str, key: int, body: str | None, status: int | None = 200,
            account: int = 1, minute: int | None = None, response_id: int | None = None) -> "Landings":
        rid = response_id if response_id is not None else len(self.rows) + 1
        when = at(minute if minute is not None else len(self.rows))
        self.rows.append((rid, account, endpoint, key, status, body, when))
        return self

    def listing(self, page: int, elements: list[dict], **kw) -> "Landings":
        return self.add("listing", page, json.dumps(elements), **kw)

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, RESPONSES)
