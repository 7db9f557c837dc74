"""The landing zone: raw API responses, one row per landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceline.schemas import RESPONSES


def read_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed responses with their fixed schema (no inference pass).

    Filters on ``endpoint`` and ``request_key`` reach the scan as pushed
    filters, and partition pruning applies when the landing zone is laid out
    by endpoint.

    Parsing bodies is the dominant cost, and a scan has one task per file split:
    land files, or row groups, in a size that keeps all cores busy.
    """
    return spark.read.format(fmt).schema(RESPONSES).load(path)


def stream_responses(
    spark: SparkSession, folder: str, fmt: str = "parquet", glob: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Read the landing folder as a stream of newly landed files.

    ``folder`` may end in a pattern in braces, such as ``data/{responses.parquet}``,
    which finds a single file as well as a folder of files.
    """
    reader = spark.readStream.format(fmt).schema(RESPONSES)
    root, pattern, _ = folder.partition("/{")
    if pattern:
        # Partition columns are looked for in all folders below this one.
        reader = reader.option("basePath", root)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)
