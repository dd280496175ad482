"""The ingest run as a stream over export folders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digestline import schemas
from digestline.functions.codec import decode_body
from digestline.operators import activities as act
from digestline.operators.batching import assign_batches
from digestline.plans.common import DEFAULT_RUN_TS, MAX_BATCH_BYTES, MAX_EVENT_BYTES
from digestline.plans.ingest import TO_TOUCHPOINTS_SQL
from digestline.sources.exports import read_exports_stream
from digestline.sources.workspace import run_folder
from digestline.streaming.common import read_batches, run_available_now, write_batch

# Batch numbers of one micro-batch occupy their own range.
BATCH_RANGE = 1 << 32


def ingest_stream(
    activities: DataFrame,
    root: str,
    run_ts: datetime = DEFAULT_RUN_TS,
    max_event_bytes: int = MAX_EVENT_BYTES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    shards: int = 8,
    processing_time: str | None = None,
):
    """Publish each micro-batch of new export rows; quarantine and count per batch.

    Topic, quarantine and counts are written per micro-batch id, so a
    restart that replays the last batch finds its output committed and
    publishes nothing twice.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        classified = act.classify_activities(batch, run_ts, min(max_event_bytes, max_batch_bytes)).persist()
        try:
            write_batch(act.rejected_rows(classified), f"{root}/quarantine", batch_id)
            events = assign_batches(
                act.published_events(classified),
                key="key",
                size="bytes",
                order=["key", "activity_type", "value"],
                shards=shards,
                max_batch_bytes=max_batch_bytes,
            ).withColumn("batch_no", F.col("batch_no") + F.lit(batch_id * BATCH_RANGE))
            write_batch(events.select("key", "value", "shard", "batch_no", "activity_type", "bytes"), f"{root}/topic", batch_id)
            counts = classified.groupBy("activity_type").agg(
                F.count(F.lit(1)).alias("n_read"),
                F.count_if(F.col("reject_reason").isNull()).alias("n_published"),
                F.count_if(F.col("reject_reason").isNotNull()).alias("n_rejected"),
            )
            write_batch(counts, f"{root}/counts", batch_id)
        finally:
            classified.unpersist()

    return run_available_now(activities.writeStream.foreachBatch(sink), f"{root}/checkpoint", processing_time)


def stream_ingest_activities(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = DEFAULT_RUN_TS,
    max_event_bytes: int = MAX_EVENT_BYTES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    root: str | None = None,
) -> DataFrame:
    """Stream the export folders through the ingest; every published event, decoded."""
    root = root or run_folder(spark, "stream_ingest")
    ingest_stream(read_exports_stream(spark, data_dir), root, run_ts, max_event_bytes, max_batch_bytes)
    topic = read_batches(spark, f"{root}/topic", ["key", "value", "activity_type"])
    body = decode_body(F.col("value"), schemas.TOUCHPOINT_BODY)
    return topic.select("key", "activity_type", *[body[f].alias(f) for f in schemas.TOUCHPOINT_BODY_FIELDS])


def _ingest_sql() -> str:
    return f"""SELECT activityid AS key, activity_type, "entryTime", "customerId", regarding, subject, description
FROM ({TO_TOUCHPOINTS_SQL})"""


STREAM_INGEST_ACTIVITIES_SQL = _ingest_sql()
