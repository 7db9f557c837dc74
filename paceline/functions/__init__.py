"""Column expressions built only from Spark's built-in functions."""

from paceline.functions.keys import joint_key, request_url
from paceline.functions.stamps import audit_stamp
from paceline.functions.timeparse import iso_date, iso_timestamp, utc_date

__all__ = ["audit_stamp", "iso_date", "iso_timestamp", "joint_key", "request_url", "utc_date"]
