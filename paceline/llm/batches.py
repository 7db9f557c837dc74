"""Work through Arrow batches in small slices, so that results never pile up in a task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

ROWS = 500
# Characters, bytes or list elements of a slice; a single longer row is a slice of its own.
SIZE = 2_000_000


def send_small_batches(spark: SparkSession) -> None:
    """From now on, send Python workers of this session at most ``ROWS`` rows at once; a smaller setting stays."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    current = int(spark.conf.get(setting))
    if not 0 < current <= ROWS:  # 0 and below mean no limit
        spark.conf.set(setting, ROWS)


def sizes(column: Any) -> np.ndarray:
    """Length of every text, binary or list in a column; 0 for nulls and for other types."""
    if isinstance(column, pd.Series):
        return np.array([len(x) if hasattr(x, "__len__") else 0 for x in column], np.int64)
    kind = column.type
    if pa.types.is_string(kind) or pa.types.is_binary(kind):
        lengths = pc.binary_length(column)
    elif pa.types.is_list(kind):
        lengths = pc.list_value_length(column)
    else:
        return np.zeros(len(column), np.int64)
    return lengths.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def slices(batches: Iterator[Any]) -> Iterator[Any]:
    """The rows of every batch (record batch, series, frame or tuple of series), a few at a time."""
    for batch in batches:
        if isinstance(batch, tuple):
            columns = batch
        elif isinstance(batch, pa.RecordBatch):
            columns = batch.columns
        else:
            columns = [batch] if isinstance(batch, pd.Series) else [batch[c] for c in batch]
        total = np.cumsum(sum(sizes(c) for c in columns))
        at = 0
        while at < len(total):
            full = np.searchsorted(total, (total[at - 1] if at else 0) + SIZE, "right")
            end = min(at + ROWS, max(at + 1, int(full)))
            if isinstance(batch, tuple):
                yield tuple(column.iloc[at:end] for column in batch)
            else:
                yield batch.iloc[at:end] if hasattr(batch, "iloc") else batch.slice(at, end - at)
            at = end
