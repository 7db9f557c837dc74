"""The four stored tables: typed reads, checked appends, staged overwrites.

Tables live at paths, in any file format Spark can read and write (Parquet by
default; the format is always passed explicitly so the session's default
format never matters). File formats without a transaction log allow one writer
per table; every write here is a single Spark write job of a batch that was
staged first, so a retried task never half-writes a batch twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from paceline.schemas import ACTIVITIES, DETAILS, EFFORTS, LEDGER, TABLE_SCHEMAS, AddedField
from paceline.session import scratch_path

# Error conditions that mean "nothing is stored at this path yet": no folder, or one without data.
_NO_PATH = ("PATH_NOT_FOUND",)
_MISSING = (*_NO_PATH, "UNABLE_TO_INFER_SCHEMA")
# Folders staged inside the current ``passing_tables`` block; None outside of any.
_PASSING: ContextVar[list[str] | None] = ContextVar("passing", default=None)


class SchemaConflict(ValueError):
    """A batch's column type differs from the stored column of the same name."""


def _is_missing(err: AnalysisException, conditions: tuple[str, ...] = _MISSING) -> bool:
    cond = err.getCondition() if hasattr(err, "getCondition") else err.getErrorClass()
    return cond in conditions


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    merge_schema: bool = False,
) -> DataFrame:
    """Read a stored table; a path that does not exist reads as an empty table.

    With ``schema`` the read uses it (no inference pass over file footers) and
    the missing-path case returns it empty. Any other error - a corrupt file, a
    conflicting type - propagates. The error is raised at analysis, so this
    check costs no job.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    try:
        return reader.load(path)
    except AnalysisException as err:
        if _is_missing(err) and schema is not None:
            return empty_table(spark, schema)
        raise


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    try:
        spark.read.format(fmt).load(path)
        return True
    except AnalysisException as err:
        if _is_missing(err):
            return False
        raise


def table_scan(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None
) -> DataFrame:
    """Every stored row, with stored names and types; evolved files merge by name.

    A missing path gives an empty table with ``schema`` (when given); other
    read errors are raised.
    """
    try:
        return spark.read.format(fmt).option("mergeSchema", "true").load(path)
    except AnalysisException as err:
        if _is_missing(err) and schema is not None:
            return empty_table(spark, schema)
        raise


def check_append_schema(batch: StructType, stored: StructType) -> None:
    """Refuse a batch whose column types conflict with the stored ones.

    New columns are allowed (older rows read NULL in them); a column whose
    name matches but whose type differs is refused before anything is written.
    """
    have = {f.name: f.dataType for f in stored.fields}
    bad = [
        f"{f.name}: stored {have[f.name].simpleString()}, batch {f.dataType.simpleString()}"
        for f in batch.fields
        if f.name in have and have[f.name] != f.dataType
    ]
    if bad:
        raise SchemaConflict("conflicting column types: " + "; ".join(bad))


def append_evolve(
    spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet"
) -> None:
    """Append ``df`` to the table at ``path``, allowing new columns.

    The batch schema is checked against the stored one first; a type conflict
    raises and nothing is written. Reads with schema merge then see NULL in
    the new columns for older rows.
    """
    if table_exists(spark, path, fmt):
        stored = spark.read.format(fmt).option("mergeSchema", "true").load(path).schema
        check_append_schema(df.schema, stored)
    df.write.format(fmt).mode("append").option("mergeSchema", "true").save(path)


def stage(spark: SparkSession, df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Materialise ``df`` once in the shared scratch folder and read it back.

    The staged copy is a snapshot: writing its rows to a table the plan read
    from no longer changes it, and counting it costs no recomputation. It is
    written to the cluster's shared folder, so it survives executor loss.
    """
    path = scratch_path(spark, name)
    passing = _PASSING.get()
    if passing is not None:
        passing.append(path)
    df.write.format(fmt).mode("overwrite").save(path)
    return spark.read.format(fmt).schema(df.schema).load(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Remove what is staged inside the block at its end, but for tables staged by the function it gives.

    Results that leave the block must come from that function, as others would
    read removed files. Blocks may be nested: the outer one removes what an
    inner one has kept.
    """
    made: list[str] = []
    outer = _PASSING.get()
    _PASSING.set(made)

    def keep(df: DataFrame, name: str) -> DataFrame:
        _PASSING.set(outer)
        try:
            return stage(spark, df, name)
        finally:
            _PASSING.set(made)

    try:
        yield keep
    finally:
        _PASSING.set(outer)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def overwrite_replace(
    spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet"
) -> DataFrame:
    """Replace the data and schema of the table at ``path`` with ``df``.

    ``df`` may be computed from the table it replaces: it is staged first, so
    the overwrite never deletes the files its own input is read from.
    Returns the new table read back.
    """
    staged = stage(spark, df, "overwrite")
    staged.write.format(fmt).mode("overwrite").option("overwriteSchema", "true").save(path)
    return spark.read.format(fmt).load(path)


def read_or_bootstrap(
    spark: SparkSession, path: str, seed: DataFrame, fmt: str = "parquet"
) -> DataFrame:
    """Return the table at ``path``; when the path does not exist, write ``seed`` there first.

    Only a missing path triggers the write, and the seed is written to and
    read from the same path. Any other read error (a corrupt table, a folder
    without data) propagates and nothing is written.
    """
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as err:
        if not _is_missing(err, _NO_PATH):
            raise
    seed.write.format(fmt).mode("append").save(path)
    return spark.read.format(fmt).load(path)


@dataclass(frozen=True)
class SyncTables:
    """Paths of the four stored tables and their file format."""

    ledger: str
    activities: str
    efforts: str
    details: str
    fmt: str = "parquet"

    @classmethod
    def under(cls, root: str, fmt: str = "parquet", suffix: str = "") -> "SyncTables":
        """Tables named after their role under one folder, e.g. ``root/activities``."""
        root = root.rstrip("/")
        return cls(
            ledger=f"{root}/{LEDGER}{suffix}",
            activities=f"{root}/{ACTIVITIES}{suffix}",
            efforts=f"{root}/{EFFORTS}{suffix}",
            details=f"{root}/{DETAILS}{suffix}",
            fmt=fmt,
        )

    def path(self, name: str) -> str:
        return {
            LEDGER: self.ledger,
            ACTIVITIES: self.activities,
            EFFORTS: self.efforts,
            DETAILS: self.details,
        }[name]

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """The stored table with its fixed schema; a missing table reads as empty."""
        return read_table(spark, self.path(name), self.fmt, TABLE_SCHEMAS[name])

    def read_whole(self, spark: SparkSession, name: str) -> DataFrame:
        """The stored table with all columns that runs have added to it."""
        fixed = TABLE_SCHEMAS[name]
        stored = table_scan(spark, self.path(name), self.fmt, fixed).schema
        added = [f for f in stored.fields if f.name not in fixed.fieldNames()]
        return read_table(spark, self.path(name), self.fmt, StructType(fixed.fields + added))

    def check_added(self, spark: SparkSession, added: Mapping[str, Sequence[AddedField]]) -> None:
        """Refuse added columns whose type conflicts with a stored column of any of the tables."""
        for name, fields in added.items():
            batch = StructType([StructField(f.name, DataType.fromDDL(f.type)) for f in fields])
            check_append_schema(batch, self.read_whole(spark, name).schema)

    def append(self, name: str, df: DataFrame) -> None:
        """Append an already staged batch: the table's fixed columns, then those the batch adds."""
        fixed = TABLE_SCHEMAS[name]
        columns = [F.col(f.name).cast(f.dataType) for f in fixed.fields]
        columns += [F.col(c) for c in df.columns if c not in fixed.fieldNames()]
        df.select(*columns).write.format(self.fmt).mode("append").option("mergeSchema", "true").save(self.path(name))

    def replace(self, name: str, staged: DataFrame) -> None:
        """Replace the table's data and columns with rows that were staged elsewhere."""
        staged.write.format(self.fmt).mode("overwrite").option("overwriteSchema", "true").save(self.path(name))

    def create_missing(self, spark: SparkSession) -> None:
        """Create every missing table empty, with its fixed schema."""
        for name, schema in TABLE_SCHEMAS.items():
            if not table_exists(spark, self.path(name), self.fmt):
                empty_table(spark, schema).write.format(self.fmt).mode("append").save(
                    self.path(name)
                )

    def copy_to(self, spark: SparkSession, target: "SyncTables") -> "SyncTables":
        """Copy every existing table to ``target`` (a working copy of the stored state)."""
        for name in TABLE_SCHEMAS:
            src = self.read_whole(spark, name)
            src.write.format(target.fmt).mode("overwrite").save(target.path(name))
        return target
