"""Validation of landed responses: one reject reason per response, or NULL.

The reasons, first that applies:

* ``no_response`` - no HTTP status was recorded (the request never completed);
* ``bad_status``  - any status other than 200;
* ``bad_json``    - the body is NULL or not complete, valid JSON (cut off, HTML);
* ``wrong_shape`` - valid JSON without what the endpoint needs: a listing must
  be an array; an activity an object whose ``segment_efforts`` is an array or
  null; an effort an object with ``id``, ``activity`` and ``segment``;
* ``null_member`` - such a member is present but JSON null, or the effort's
  ``activity`` has no id.

Everything is a built-in expression, so validation runs inside whole-stage
code generation next to the scan. The body is parsed once into a map of its
top-level members (``from_json`` to ``map<string,string>``): an absent member
is a missing map key, a JSON null is a present key with a NULL value, and
nested objects stay raw text that later steps parse with small schemas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from paceline.schemas import ACTIVITY, EFFORT, LISTING

MEMBERS = MapType(StringType(), StringType())

NO_RESPONSE = "no_response"
BAD_STATUS = "bad_status"
BAD_JSON = "bad_json"
WRONG_SHAPE = "wrong_shape"
NULL_MEMBER = "null_member"


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def members(body: Column) -> Column:
    """Top-level members of a JSON object as raw text; NULL for anything else."""
    return F.from_json(body, MEMBERS, STRICT)


def is_json(body: Column) -> Column:
    """Whether the text is one complete JSON value and nothing else.

    The parser stops at the end of the first value. As a member of an object,
    with another one after it, the text must end where its value ends.
    """
    wrapped = F.from_json(F.concat(F.lit('{"v":'), body, F.lit(',"z":1}')), MEMBERS, STRICT)
    return F.coalesce(F.size(wrapped) == 2, F.lit(False))


def _has(m: Column, key: str) -> Column:
    return F.map_contains_key(m, F.lit(key))


def reject_reason(
    endpoint: Column, status: Column, body: Column, m: Column | None = None
) -> Column:
    """The reject reason of one response (NULL when usable for its endpoint).

    ``m`` may pass an already computed ``members(body)`` column so the body is
    parsed once for both validation and extraction.
    """
    if m is None:
        m = members(body)
    listing = (
        F.when(~body.rlike(r"^\s*\["), F.lit(WRONG_SHAPE))
    )
    activity = (
        F.when(m.isNull(), F.lit(WRONG_SHAPE))
        .when(~_has(m, "segment_efforts"), F.lit(WRONG_SHAPE))
        .when(m["segment_efforts"].isNull(), F.lit(NULL_MEMBER))
        .when(F.json_array_length(m["segment_efforts"]).isNull(), F.lit(WRONG_SHAPE))
    )
    effort = (
        F.when(m.isNull(), F.lit(WRONG_SHAPE))
        .when(
            ~(_has(m, "id") & _has(m, "activity") & _has(m, "segment")),
            F.lit(WRONG_SHAPE),
        )
        .when(
            m["id"].isNull() | m["activity"].isNull() | m["segment"].isNull(),
            F.lit(NULL_MEMBER),
        )
        .when(F.get_json_object(m["activity"], "$.id").isNull(), F.lit(NULL_MEMBER))
    )
    return (
        F.when(status.isNull(), F.lit(NO_RESPONSE))
        .when(status != F.lit(200), F.lit(BAD_STATUS))
        .when(body.isNull() | ~is_json(body), F.lit(BAD_JSON))
        .when(endpoint == F.lit(LISTING), listing)
        .when(endpoint == F.lit(ACTIVITY), activity)
        .when(endpoint == F.lit(EFFORT), effort)
    )


def guarded(responses: DataFrame) -> DataFrame:
    """Add ``members`` (parsed top-level members of object bodies) and ``reject_reason``.

    Listing bodies are arrays, so they get no member map.
    """
    endpoint, status, body = F.col("endpoint"), F.col("status"), F.col("body")
    m = F.when(
        endpoint.isin(ACTIVITY, EFFORT) & (status == F.lit(200)), members(body)
    )
    return responses.withColumn("members", m).withColumn(
        "reject_reason", reject_reason(endpoint, status, body, F.col("members"))
    )


def payload_guard(responses: DataFrame) -> DataFrame:
    """One row per distinct response_id with its reject reason.

    The reason is computed next to the scan; only the narrow result columns are
    shuffled to remove repeated deliveries of the same response.
    """
    return (
        guarded(responses)
        .select("response_id", "endpoint", "request_key", "status", "reject_reason")
        .dropDuplicates(["response_id"])
    )
