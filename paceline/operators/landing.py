"""Per-key views of the landing zone: listed activities and keyed documents.

A key may be landed many times (retries after 429, re-fetches, pages landed
again later). "Latest" always means greatest ``fetched_at``, then greatest
``response_id``; within a listing page, the last position. Latest-per-key is a
``max_by`` aggregation: Spark combines it map-side, so only one candidate per
key and partition is shuffled, and the parse happens before the shuffle so the
shuffled rows carry a few typed fields instead of raw bodies.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from paceline.functions.timeparse import iso_date, iso_timestamp
from paceline.operators.guard import guarded
from paceline.schemas import (
    ACTIVITY,
    EFFORT,
    EFFORT_ACTIVITY,
    EFFORT_REF,
    EFFORT_REFS,
    EFFORT_SEGMENT,
    LISTING,
    LISTING_ELEMENT,
    PERMANENT_REASONS,
    PERMANENT_STATUSES,
    SEGMENT_STATS,
    AddedField,
)

_LANDING_ORDER = ("fetched_at", "response_id")


def landing_order(*extra: str) -> Column:
    return F.struct(*[F.col(c) for c in (*_LANDING_ORDER, *extra)])


# --- listings --------------------------------------------------------------


def with_added(value: Column, text: Column, added: Iterable[AddedField]) -> Column:
    """A struct parsed from a JSON object, with the added fields read from the same text."""
    for field in added:
        value = value.withField(field.name, F.get_json_object(text, field.path).try_cast(field.type))
    return value


def listing_elements(
    responses: DataFrame,
    element: StructType = LISTING_ELEMENT,
    valid_only: bool = True,
    added: Iterable[AddedField] = (),
) -> DataFrame:
    """One row per element of every valid listing landing (all pages, all landings).

    Columns: response_id, account_id, page, position, fetched_at, el (struct).
    Repeated deliveries of one response give repeated rows; callers that need
    one row per (response_id, position) deduplicate the narrow result.
    """
    listings = responses.filter(F.col("endpoint") == F.lit(LISTING))
    if valid_only:
        listings = guarded(listings).filter(F.col("reject_reason").isNull())
    # Elements are parsed one by one: one of another kind must not cost the page.
    return listings.select(
        "response_id",
        "account_id",
        F.col("request_key").alias("page"),
        "fetched_at",
        F.posexplode(F.from_json("body", ArrayType(StringType()))).alias("position", "text"),
    ).select(
        "response_id", "account_id", "page", "fetched_at", "position",
        with_added(F.from_json("text", element), F.col("text"), added).alias("el"),
    )


def latest_listed(
    responses: DataFrame, element: StructType = LISTING_ELEMENT, added: Iterable[AddedField] = ()
) -> DataFrame:
    """Each listed activity id once, from its latest valid listing landing.

    Columns: activity_id, account_id, fetched_at, response_id, el.
    Elements with a NULL id are dropped.
    """
    els = listing_elements(responses, element, added=added).filter(F.col("el.id").isNotNull())
    picked = els.groupBy(F.col("el.id").alias("activity_id")).agg(
        F.max_by(
            F.struct("account_id", "fetched_at", "response_id", "el"),
            landing_order("position"),
        ).alias("v")
    )
    return picked.select("activity_id", "v.account_id", "v.fetched_at", "v.response_id", "v.el")


def activity_accounts(responses: DataFrame) -> DataFrame:
    """activity_id -> account_id of the activity's latest listing landing."""
    return latest_listed(responses).select("activity_id", "account_id")


# --- keyed documents -------------------------------------------------------


def efforts_payload(m: Column, body: Column, added: Iterable[AddedField] = ()) -> Column:
    """(effort id, activity id) pairs of an activity document's segment_efforts.

    One element of another kind makes the parser give up the array. Its elements
    are then parsed one by one, so that the odd one costs only itself; an array
    without any object gives NULL, never an empty array.
    """
    texts = F.filter(F.from_json(m["segment_efforts"], ArrayType(StringType())), lambda x: x.startswith("{"))
    parse = lambda x: with_added(F.from_json(x, EFFORT_REF), x, added)
    single = F.transform(texts, parse)
    if added:
        return F.when((F.size(single) > 0) | (F.json_array_length(m["segment_efforts"]) == 0), single)
    return F.coalesce(F.from_json(m["segment_efforts"], EFFORT_REFS), F.when(F.size(texts) > 0, single))


def detail_payload(m: Column, body: Column, added: Iterable[AddedField] = ()) -> Column:
    """The thirteen stored detail fields of one effort document."""
    act = F.from_json(m["activity"], EFFORT_ACTIVITY)
    seg = F.from_json(m["segment"], EFFORT_SEGMENT)
    stats = F.from_json(m["athlete_segment_stats"], SEGMENT_STATS)
    fields = F.struct(
        m["id"].try_cast("bigint").alias("effort_id"),
        m["name"].alias("segment_name"),
        act["id"].alias("activity_id"),
        act["name"].alias("activity_name"),
        act["type"].alias("activity_type"),
        seg["elevation_high"].alias("segment_elevation_high"),
        seg["elevation_low"].alias("segment_elevation_low"),
        seg["distance"].alias("segment_distance"),
        act["max_speed"].alias("activity_max_speed"),
        act["average_speed"].alias("activity_avg_speed"),
        iso_timestamp(act["start_date"]).alias("activity_start_date"),
        iso_date(stats["pr_date"]).alias("segment_pr_date"),
        stats["pr_elapsed_time"].alias("segment_pr_time"),
    )
    return with_added(fields, body, added)


_PAYLOADS = {ACTIVITY: efforts_payload, EFFORT: detail_payload}


def key_state(
    responses: DataFrame,
    endpoint: str,
    with_doc: bool = True,
    with_landings: bool = False,
    added: Iterable[AddedField] = (),
) -> DataFrame:
    """One row per request_key of ``endpoint`` summarising all its landings.

    Columns:
      request_key, has_valid, last (struct of the latest landing, any status:
      status, reject_reason, fetched_at, response_id, account_id),
      failed (permanently failed: no valid landing and the latest landing is a
      404 or a wrong-shape / null-member body), and when asked:
      doc (struct of the latest valid landing: response_id, fetched_at,
      account_id, payload) and landings (distinct response_id).
    Keys are taken over every account.
    """
    g = guarded(responses.filter(F.col("endpoint") == F.lit(endpoint)))
    valid = F.col("reject_reason").isNull()
    # Selected before they are grouped: Spark sorts the rows it groups, and bodies would fill its memory.
    last = F.struct("status", "reject_reason", "fetched_at", "response_id", "account_id")
    columns = ["request_key", valid.alias("valid"), last.alias("last")]
    aggs = [
        F.bool_or("valid").alias("has_valid"),
        F.max_by("last", F.struct("last.fetched_at", "last.response_id")).alias("last"),
    ]
    if with_doc:
        payload = _PAYLOADS[endpoint](F.col("members"), F.col("body"), added)
        doc = F.struct("response_id", "fetched_at", "account_id", payload.alias("payload"))
        columns.append(F.when(valid, doc).alias("doc"))
        aggs.append(
            F.max_by("doc", F.when(F.col("valid"), F.struct("last.fetched_at", "last.response_id"))).alias("doc")
        )
    if with_landings:
        aggs.append(F.count_distinct("last.response_id").alias("landings"))
    state = g.select(*columns).groupBy("request_key").agg(*aggs)
    return state.withColumn("failed", permanently_failed())


def permanently_failed(
    has_valid: Column | None = None, last: Column | None = None
) -> Column:
    has_valid = F.col("has_valid") if has_valid is None else has_valid
    last = F.col("last") if last is None else last
    return ~has_valid & (
        last["status"].isin(*PERMANENT_STATUSES)
        | F.coalesce(last["reject_reason"].isin(*PERMANENT_REASONS), F.lit(False))
    )


def latest_documents(responses: DataFrame, endpoint: str) -> DataFrame:
    """The latest valid document of each key: request_key, response_id, fetched_at, account_id, payload."""
    state = key_state(responses, endpoint, with_doc=True)
    return state.filter(F.col("has_valid")).select("request_key", "doc.*")
