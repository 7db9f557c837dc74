"""Audit stamps written with every stored row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audit_stamp(df: DataFrame, label: str, run_ts: dt.datetime) -> DataFrame:
    """Set ``ingest_file_name`` to ``label`` and ``ingested_at`` to ``run_ts``.

    ``run_ts`` is a literal taken once per run (see ``session.run_timestamp``),
    never ``current_timestamp()``, so several writes of one run, or a plan
    evaluated twice, all carry the same value. Existing stamp columns are
    replaced in place.
    """
    return df.withColumns(
        {
            "ingest_file_name": F.lit(label),
            "ingested_at": F.lit(run_ts).cast("timestamp"),
        }
    )
