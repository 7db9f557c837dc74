"""Key-set operations the sync is built from: set difference, membership, dedupe, union."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_keys(first: DataFrame, second: DataFrame, key: str) -> DataFrame:
    """Rows of ``second`` whose ``key`` equals no value of ``first``; NULL equals NULL.

    Repeats in ``second`` are kept and repeats in ``first`` do not matter: a
    left anti join with a null-safe condition. An empty ``first`` returns
    ``second`` unchanged.
    """
    keys = first.select(F.col(key).alias("_k")).distinct()
    return second.join(keys, second[key].eqNullSafe(keys["_k"]), "left_anti")


def keep_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``keys``; NULL never matches.

    A left semi join: repeats in ``keys`` do not multiply rows, and an empty
    key set keeps nothing.
    """
    k = keys.select(F.col(key).alias("_k"))
    return df.join(k, df[key] == k["_k"], "left_semi")


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct values of ``key``, NULL included once."""
    return df.select(key).distinct()


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not NULL (placeholders removed), repeats kept."""
    return df.filter(F.col(key).isNotNull())


def union_aligned(left: DataFrame, right: DataFrame) -> DataFrame:
    """UNION ALL of ``right`` onto ``left``'s column names, order and types.

    Columns missing on the right become typed NULLs; columns of another type
    are cast to the left's type (a bigint key cast to string keeps every
    digit). Columns only the right has are dropped.
    """
    have = set(right.columns)
    aligned = right.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in left.schema.fields
        ]
    )
    return left.unionByName(aligned)
