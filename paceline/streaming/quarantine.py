"""Validation of landed responses, as a batch job and as a stream.

Valid responses go to a clean table and the rest, with their reason, to a
quarantine table. A rejected response never reaches the sync, so an error body
can never be mistaken for an activity without efforts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paceline.operators.guard import guarded
from paceline.sources.responses import stream_responses
from paceline.sources.tables import read_table

QUARANTINE_COLUMNS = [
    "response_id", "account_id", "endpoint", "request_key", "status", "fetched_at", "reject_reason",
]
CLEAN_COLUMNS = [
    "response_id", "account_id", "endpoint", "request_key", "status", "body", "fetched_at",
]


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_with_state_on_disk(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream whose state, such as the response ids seen so far, is kept on disk and not in memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        return writer.start()
    finally:
        if before:
            spark.conf.set(STATE_STORE, before)
        else:
            spark.conf.unset(STATE_STORE)


class RejectedResponses(RuntimeError):
    """Raised in fail mode when any landed response is rejected."""


def verdicts(responses: DataFrame) -> DataFrame:
    """Responses with their reject reason (NULL = valid), without the parse helpers."""
    return guarded(responses).drop("members")


def response_quarantine(
    spark: SparkSession,
    responses: DataFrame,
    clean_path: str,
    quarantine_path: str,
    mode: str = "quarantine",
    fmt: str = "parquet",
) -> DataFrame:
    """Split distinct responses into a clean and a quarantine table; return the quarantined rows.

    ``mode='fail'`` raises before any write when any response is rejected.
    Repeated deliveries are removed after validation, so the shuffle that
    removes them carries each response once per delivery, not once per parse.
    """
    if mode not in ("quarantine", "fail"):
        raise ValueError("mode must be 'quarantine' or 'fail'")
    v = verdicts(responses).dropDuplicates(["response_id"])
    from paceline.sources.tables import stage

    v = stage(spark, v, "verdicts")
    rejected = v.filter(F.col("reject_reason").isNotNull())
    if mode == "fail":
        n = rejected.count()
        if n:
            raise RejectedResponses(f"{n} landed responses were rejected; nothing was written")
    v.filter(F.col("reject_reason").isNull()).select(*CLEAN_COLUMNS).write.format(fmt).mode(
        "append"
    ).save(clean_path)
    rejected.select(*QUARANTINE_COLUMNS).write.format(fmt).mode("append").save(quarantine_path)
    return spark.read.format(fmt).load(quarantine_path).select(*QUARANTINE_COLUMNS)


def _write_batch(df: DataFrame, path: str, batch_id: int, fmt: str) -> None:
    # One folder per micro-batch, overwritten when the batch is replayed, so a
    # replay after a failure never duplicates rows.
    df.write.format(fmt).mode("overwrite").save(f"{path}/batch_id={batch_id}")


def stream_quarantine(
    spark: SparkSession,
    landing_folder: str,
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Validate newly landed responses as they arrive, processing everything available.

    Repeated deliveries are removed across micro-batches by the stream's
    stateful ``dropDuplicates`` on response_id (kept in the checkpoint), and
    each micro-batch writes its own folder in both tables, so replays are
    harmless. Returns the quarantine table once the available input is done;
    it is empty when nothing has landed yet.
    """
    stream = stream_responses(spark, landing_folder, glob=glob, max_files_per_trigger=max_files_per_trigger)
    checked = verdicts(stream.dropDuplicates(["response_id"]))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _write_batch(batch.filter(F.col("reject_reason").isNull()).select(*CLEAN_COLUMNS), clean_path, batch_id, fmt)
            _write_batch(
                batch.filter(F.col("reject_reason").isNotNull()).select(*QUARANTINE_COLUMNS),
                quarantine_path, batch_id, fmt,
            )
        finally:
            batch.unpersist()

    writer = checked.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    query = start_with_state_on_disk(spark, writer.trigger(availableNow=True))
    query.awaitTermination()
    schema = checked.select(*QUARANTINE_COLUMNS).schema
    return read_table(spark, quarantine_path, fmt, schema).select(*QUARANTINE_COLUMNS)


def stream_status_counts(
    spark: SparkSession,
    landing_folder: str,
    counts_path: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Running count of distinct responses per (account, endpoint, status), kept in a table.

    The aggregation state (one row per group) lives in the checkpoint; each
    micro-batch rewrites the counts table with the complete, updated counts.
    """
    stream = stream_responses(spark, landing_folder, glob=glob, max_files_per_trigger=max_files_per_trigger)
    counts = (
        stream.dropDuplicates(["response_id"])
        .groupBy("account_id", "endpoint", "status")
        .agg(F.count(F.lit(1)).alias("responses"), F.max("fetched_at").alias("last_fetched_at"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.format(fmt).mode("overwrite").save(counts_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    query = start_with_state_on_disk(spark, writer.trigger(availableNow=True))
    query.awaitTermination()
    return read_table(spark, counts_path, fmt, counts.schema)
