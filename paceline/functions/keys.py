"""Stored keys and request URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def joint_key(effort_id: Column, activity_id: Column, sep: str = "") -> Column:
    """The stored effort key: effort id digits, ``sep``, activity id digits.

    A placeholder (NULL effort id) gets the activity id digits alone, because
    ``concat_ws`` skips NULL arguments. Both ids are rendered from ``bigint``
    as plain decimal text, so 19-digit ids keep every digit. With the default
    empty separator the key is ambiguous ((12, 345) and (123, 45) both give
    ``12345``); it is stored for compatibility, never used to join.
    """
    return F.concat_ws(sep, effort_id.cast("string"), activity_id.cast("string"))


def request_url(endpoint: Column, key: Column, base: str) -> Column:
    """URL a downloader fetches for one keyed request; carries no credential."""
    digits = key.cast("string")
    return (
        F.when(
            endpoint == F.lit("activity"),
            F.concat(F.lit(base + "/activities/"), digits, F.lit("?include_all_efforts=true")),
        )
        .when(endpoint == F.lit("effort"), F.concat(F.lit(base + "/segment_efforts/"), digits))
    )
