"""Athletes' reports and listing gaps on small made-up landings."""

from __future__ import annotations

import json

from paceline.operators.landing import listing_elements
from paceline.plans.training import effort_pace_trend, segment_leaderboard, training_weeks
from tests.payloads import Landings, effort_doc, listing_element


def timed(eid: int, seconds, start: str) -> str:
    return json.dumps({**json.loads(effort_doc(eid, 1)), "elapsed_time": seconds, "start_date": start})


def efforts() -> Landings:
    lz = Landings()
    lz.add("effort", 1, timed(1, 999, "2024-03-02T07:00:00Z"), account=1)
    lz.add("effort", 1, timed(1, 300, "2024-03-02T07:00:00Z"), account=1)  # landed again, corrected
    lz.add("effort", 2, timed(2, 280, "2024-03-01T07:00:00+02"), account=1)
    lz.add("effort", 3, timed(3, 280, "2024-03-01T07:00:00Z"), account=2)
    lz.add("effort", 4, timed(4, 400, "2024-03-01T07:00:00Z"), account=3)
    lz.add("effort", 5, timed(5, None, "2024-03-01T07:00:00Z"), account=3)
    return lz


def test_pace_trend(spark):
    rows = effort_pace_trend(efforts().frame(spark)).filter("account_id = 1").orderBy("attempt").collect()
    assert [(r.effort_id, r.attempt, r.change) for r in rows] == [(2, 1, None), (1, 2, 20)]


def test_leaderboard_shares_positions(spark):
    rows = segment_leaderboard(efforts().frame(spark)).collect()
    got = {r.account_id: (r.position, r.best_time, r.effort_id, r.efforts) for r in rows}
    assert got == {1: (1, 280, 2, 2), 2: (1, 280, 3, 1), 3: (3, 400, 4, 1)}


def test_training_weeks_start_on_monday(spark):
    lz = Landings()
    lz.listing(1, [listing_element(1), listing_element(2, start_date="2024-03-03T23:59:59Z", distance=None),
                   listing_element(3, start_date="2024-03-04T00:00:00Z"), listing_element(4, start_date=None)])
    got = {str(r.week_start): (r.activities, r.distance) for r in training_weeks(lz.frame(spark)).collect()}
    assert got == {"2024-02-26": (2, 1001.0), "2024-03-04": (1, 1003.0), "None": (1, 1004.0)}


def test_one_odd_element_does_not_cost_the_page(spark):
    lz = Landings()
    lz.add("listing", 1, '[7, {"id": 2}, null]')
    rows = listing_elements(lz.frame(spark)).orderBy("position").collect()
    assert [r.el.id if r.el else None for r in rows] == [None, 2, None]
