"""Flattening listings and documents: latest versions, placeholders, keys, typed NULLs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paceline.operators.flatten import (
    activity_extract,
    effort_detail_flatten,
    effort_explode,
    joint_key_rows,
    placeholder_rows,
)
from tests.payloads import Landings, activity_doc, effort_doc, listing_element

RUN = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def test_latest_listed_version_wins_and_text_is_kept(spark):
    lz = Landings()
    lz.listing(1, [listing_element(5, name="old")], minute=1)
    lz.listing(1, [listing_element(5, name="  NEW  ", distance=None)], minute=2)
    lz.listing(2, [listing_element(5, name="other page, earlier")], minute=0)
    lz.add("listing", 1, '[{"id": 5, "name": "cut', minute=9)
    row = activity_extract(lz.frame(spark), RUN).collect()[0]
    assert row.activity_name == "  NEW  "
    assert row.distance is None
    assert row.start_date == dt.datetime(2024, 3, 2, 7, 15)
    assert row.ingested_at == dt.datetime(2027, 1, 1)


def test_offsets_parse_to_utc_and_garbage_to_null(spark):
    lz = Landings()
    lz.listing(1, [
        listing_element(1, start_date="2024-03-02T09:15:00+02:00"),
        listing_element(2, start_date="yesterday"),
        listing_element(3, start_date=None),
    ])
    got = {r.activity_id: r.start_date for r in activity_extract(lz.frame(spark), RUN).collect()}
    assert got == {1: dt.datetime(2024, 3, 2, 7, 15), 2: None, 3: None}


def test_placeholders_only_for_valid_empty_documents(spark):
    lz = Landings()
    lz.add("activity", 1, activity_doc(1, [10, 11, 11]))
    lz.add("activity", 2, activity_doc(2, []))
    lz.add("activity", 3, '{"message": "Record Not Found"}', status=404)
    lz.add("activity", 4, activity_doc(4, None))
    lz.add("activity", 5, '{"id": 5, "segment_efforts": [')
    rows = sorted((r.activity_id, r.effort_id) for r in placeholder_rows(lz.frame(spark)).collect())
    assert rows == [(1, 10), (1, 11), (2, None)]
    assert effort_explode(lz.frame(spark)).count() == 2


def test_all_empty_batch_gives_placeholders(spark):
    lz = Landings()
    for a in (1, 2, 3):
        lz.add("activity", a, activity_doc(a, []))
    rows = placeholder_rows(lz.frame(spark)).collect()
    assert sorted(r.activity_id for r in rows) == [1, 2, 3]
    assert all(r.effort_id is None for r in rows)


def test_joint_key_keeps_every_digit_and_is_ambiguous(spark):
    lz = Landings()
    lz.add("activity", 345, '{"segment_efforts": [{"id": 12, "activity": {"id": 345}}]}')
    lz.add("activity", 45, '{"segment_efforts": [{"id": 123, "activity": {"id": 45}}]}')
    lz.add("activity", 9000000001, '{"segment_efforts": [{"id": 3100000000000521230, "activity": {"id": 9000000001}}]}')
    lz.add("activity", 77, activity_doc(77, []))
    keys = {(r.effort_id, r.activity_id): r.effort_key for r in joint_key_rows(lz.frame(spark)).collect()}
    assert keys[(12, 345)] == keys[(123, 45)] == "12345"
    assert keys[(3100000000000521230, 9000000001)] == "31000000000005212309000000001"
    assert keys[(None, 77)] == "77"
    sep = {r.effort_key for r in joint_key_rows(lz.frame(spark), sep="-").collect()}
    assert "12-345" in sep and "77" in sep


def test_detail_nulls_stay_null(spark):
    lz = Landings()
    lz.add("effort", 1, effort_doc(1, 9, pr=False))
    lz.add("effort", 2, '{"id": 2, "name": null, "activity": {"id": 9}, "segment": {}, "athlete_segment_stats": null}')
    rows = {r.effort_id: r for r in effort_detail_flatten(lz.frame(spark)).collect()}
    assert rows[1].segment_pr_date is None and rows[1].segment_pr_time is None
    assert rows[2].segment_name is None and rows[2].segment_distance is None
    df = effort_detail_flatten(lz.frame(spark))
    assert dict(df.dtypes)["segment_pr_time"] == "bigint"
    assert dict(df.dtypes)["segment_pr_date"] == "date"
    assert df.filter(F.isnan("segment_distance")).count() == 0
