"""Dropping republished copies from topic 1, however late or out of order they arrive.

Events are ordered by (enqueued_time, partition, offset). An event is a
copy when an earlier event has the same key and byte-identical body and
arrived at most ``horizon`` before it; the earlier one may itself be a
copy. Bodies are compared by SHA-256.

Every micro-batch judges anew the events that it can have an effect on: those of
the (key, body) pairs it touches, up to a horizon after it. For that it reads a
narrow log of keys, hashes and times, stored by day, of which it needs no more
than its own days and a horizon on either side, however long the stream has run.
A late event can thus correct an earlier verdict.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from digestline import schemas
from digestline.functions.times import utc_day
from digestline.operators import events as ev
from digestline.sources.sinks import read_or_empty
from digestline.sources.tables import read_table, read_table_stream
from digestline.sources.workspace import run_folder
from digestline.streaming.common import read_batches, run_on_new_events, write_batch

HORIZON_DAYS = 30
LOG_COLUMNS = ["key", "value", "partition", "offset", "enqueued_time"]  # the value's hash in place of the value
LOG = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("enqueued_time", T.TimestampType()),
        T.StructField("day", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
VERDICTS = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("dropped", T.BooleanType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def read_log(spark: SparkSession, root: str, low: datetime, high: datetime) -> DataFrame:
    """The logged events from ``low`` to ``high``; folders of other days are not opened."""
    days = F.col("day").between(utc_day(F.lit(low)), utc_day(F.lit(high)))
    return read_or_empty(spark, f"{root}/log", LOG).where(days & F.col("enqueued_time").between(F.lit(low), F.lit(high)))


def judge_republished(events: DataFrame, root: str, horizon_days: int = HORIZON_DAYS, processing_time: str | None = None):
    """Keep ``root/events`` and the current verdicts in ``root/verdicts`` for a topic-1 stream."""
    horizon = timedelta(days=horizon_days)

    def write(new: DataFrame, batch_id: int) -> None:
        spark = new.sparkSession
        write_batch(new.select(*schemas.CAPTURED_EVENT.fieldNames()), f"{root}/events", batch_id)
        keyed = new.where(F.col("key").isNotNull() & F.col("value").isNotNull())
        hashed = keyed.withColumn("value", F.sha2("value", 256)).select(*LOG_COLUMNS, utc_day(F.col("enqueued_time")).alias("day"))
        write_batch(hashed, f"{root}/log", batch_id, partition_by=["day"])
        span = keyed.agg(F.min("enqueued_time").alias("low"), F.max("enqueued_time").alias("high")).first()
        if span.low is None:
            return
        near = read_log(spark, root, span.low - horizon, span.high + horizon).where(F.col("batch_id") <= batch_id)
        touched = hashed.select("key", "value").distinct()
        judged = ev.republished_copies(near.join(touched, ["key", "value"], "left_semi"), horizon_days * 86_400)
        # What an event before the micro-batch follows may not have been read; its verdict stands.
        judged = judged.where(F.col("enqueued_time") >= F.lit(span.low))
        write_batch(judged.select("partition", "offset", "dropped"), f"{root}/verdicts", batch_id)

    return run_on_new_events(events, root, write, processing_time)


def read_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """The events that are no copies by the latest verdicts; those without key or body always stay."""
    events = read_batches(spark, f"{root}/events", schemas.CAPTURED_EVENT.fieldNames(), schemas.CAPTURED_EVENT)
    verdicts = read_batches(spark, f"{root}/verdicts", VERDICTS.fieldNames(), VERDICTS)
    latest = verdicts.groupBy(*ev.POSITION).agg(F.max_by("dropped", "batch_id").alias("dropped"))
    return events.join(latest.where("dropped"), ev.POSITION, "left_anti").select(*schemas.CAPTURED_EVENT.fieldNames())


def dedupe_touchpoint_stream(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS, root: str | None = None
) -> DataFrame:
    """Topic 1 with redelivered and republished copies dropped."""
    root = root or run_folder(spark, "dedupe_touchpoint_stream")
    judge_republished(read_table_stream(spark, data_dir, "touchpoint_stream"), root, horizon_days)
    return read_deduplicated(spark, root)


def dedupe_touchpoints_batch(spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """The same rows computed in batch, for comparison with the stream."""
    events = read_table(spark, data_dir, "touchpoint_stream")
    marked = ev.republished_copies(events, horizon_days * 86_400)
    return marked.where(~F.col("dropped")).select(*schemas.CAPTURED_EVENT.fieldNames())


DEDUPE_TOUCHPOINT_STREAM_SQL = """
WITH p AS (SELECT DISTINCT ON (partition, "offset") * FROM touchpoint_stream),
o AS (SELECT *, lag(enqueued_time) OVER (PARTITION BY key, value ORDER BY enqueued_time, partition, "offset") AS prev FROM p)
SELECT key, value, partition, "offset", enqueued_time FROM o
WHERE key IS NULL OR value IS NULL OR prev IS NULL OR enqueued_time - prev > INTERVAL 30 DAY
"""
