"""Validation of landed responses: every reject reason, and valid shapes."""

from __future__ import annotations

from paceline.operators.guard import payload_guard
from tests.payloads import Landings, activity_doc, effort_doc


def reasons(spark, landings: Landings) -> dict[int, str | None]:
    rows = payload_guard(landings.frame(spark)).collect()
    return {r.response_id: r.reject_reason for r in rows}


def test_reasons_in_order(spark):
    lz = Landings()
    lz.add("activity", 1, None, status=None)                      # 1 no response
    lz.add("activity", 1, '{"message": "x"}', status=429)         # 2 rate limited
    lz.add("effort", 1, "<html>bad gateway</html>")               # 3 not JSON
    lz.add("activity", 1, '{"id": 1, "segment_efforts": [{"id": 2, "act')  # 4 cut off
    lz.add("activity", 1, '{"message": "Authorization Error", "errors": []}')  # 5 wrong shape
    lz.add("activity", 1, '{"id": 1, "segment_efforts": null}')   # 6 null member
    lz.add("activity", 1, activity_doc(1, []))                    # 7 valid, empty
    lz.add("activity", 1, activity_doc(1, [5, 6]))                # 8 valid
    lz.add("listing", 1, '{"message": "x"}')                      # 9 listing must be an array
    lz.add("listing", 1, "[]")                                    # 10 valid empty page
    lz.add("listing", 1, '[{"id": 1}, {"id": 2')                  # 11 cut off array
    lz.add("effort", 2, '{"id": 2, "activity": {"id": 1}}')       # 12 no segment
    lz.add("effort", 2, '{"id": 2, "activity": null, "segment": {}}')  # 13 null activity
    lz.add("effort", 2, '{"id": 2, "activity": {"name": "a"}, "segment": {}}')  # 14 activity without id
    lz.add("effort", 2, effort_doc(2, 1))                         # 15 valid
    lz.add("activity", 1, '[{"id": 1}]')                          # 16 array where an object is needed
    lz.add("effort", 2, None)                                     # 17 200 with no body
    lz.add("activity", 1, '{"id": 1, "segment_efforts": "none"}')  # 18 not an array
    got = reasons(spark, lz)
    assert got == {
        1: "no_response", 2: "bad_status", 3: "bad_json", 4: "bad_json", 5: "wrong_shape",
        6: "null_member", 7: None, 8: None, 9: "wrong_shape", 10: None, 11: "bad_json",
        12: "wrong_shape", 13: "null_member", 14: "null_member", 15: None, 16: "wrong_shape",
        17: "bad_json", 18: "wrong_shape",
    }


def test_repeated_delivery_counts_once(spark):
    lz = Landings()
    lz.add("effort", 2, effort_doc(2, 1), response_id=7)
    lz.add("effort", 2, effort_doc(2, 1), response_id=7, minute=0)
    rows = payload_guard(lz.frame(spark)).collect()
    assert len(rows) == 1 and rows[0].reject_reason is None


def test_only_complete_json_is_valid(spark):
    good = effort_doc(2, 1)
    bodies = {
        good: None, good + "xyz": "bad_json", good + good: "bad_json", good.replace('"', "'"): "bad_json",
        good[:-1] + ', "x": NaN}': "bad_json", f" \n{good}\n ": None, "null": "wrong_shape", '"[1]"': "wrong_shape",
        "": "bad_json", '{"id": 2,}': "bad_json",
    }
    lz = Landings()
    for body in bodies:
        lz.add("effort", 2, body)
    assert reasons(spark, lz) == dict(enumerate(bodies.values(), 1))


def test_listing_and_efforts_must_be_arrays(spark):
    lz = Landings()
    lz.add("listing", 1, "[1] trailing")
    lz.add("listing", 1, '"[1]"')
    lz.add("activity", 1, '{"segment_efforts": "[x"}')
    lz.add("Activity", 1, "{}")
    lz.add("Activity", 1, "{")
    assert reasons(spark, lz) == {1: "bad_json", 2: "wrong_shape", 3: "wrong_shape", 4: None, 5: "bad_json"}
