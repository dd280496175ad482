"""Streaming aggregates: partial results per micro-batch, merged when read.

Each micro-batch aggregates only the events at positions not seen before.
Counts add up and maxima combine in any order, so an event that arrives
weeks late still reaches its window, day or name, and no state has to stay
in memory between micro-batches.

Windowed counts have a watermark: the latest enqueue time seen, less an allowed
delay. It closes the windows that end before it. What a closed window has counted
is final and can be passed on; events that come later still are counted apart, so
that the totals stay complete.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from digestline import schemas
from digestline.functions.times import utc_day
from digestline.operators import events as ev
from digestline.plans.common import sql_decoded_events
from digestline.sources.tables import read_table_stream
from digestline.sources.workspace import run_folder
from digestline.streaming.common import read_batches, run_on_new_events, write_batch


def volume_windows(events: DataFrame) -> DataFrame:
    """Events and bytes per tumbling UTC hour of enqueue time."""
    agg = events.groupBy(F.window("enqueued_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("key").isNotNull()).alias("n_keyed"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("n_bytes"),
    )
    return agg.select(F.col("w.start").alias("window_start"), "n_events", "n_keyed", "n_bytes")


def daily_customer_activity(events: DataFrame) -> DataFrame:
    """Topic-1 events per body customer id and UTC day of arrival."""
    landed = ev.landed_touchpoints(events).where(F.col("customerId").isNotNull())
    return landed.groupBy(utc_day(F.col("enqueued_time")).alias("day"), "customerId").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if(F.col("activityid").isNotNull()).alias("n_keyed")
    )


def rollup(events: DataFrame) -> DataFrame:
    """The per-name rollup of topic-1 events."""
    return ev.landed_touchpoints(events).groupBy("regarding").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.max("description").alias("description"),
        F.max("customerId").alias("customerId"),
    )


@dataclass(frozen=True)
class Windows:
    """Tumbling event-time windows of ``seconds``, aligned to UTC; ``start`` names their column in the result."""

    seconds: int
    start: str
    delay: timedelta = timedelta(days=2)

    def end_of(self, time: Column) -> Column:
        return F.timestamp_seconds((F.floor(F.unix_seconds(time) / self.seconds) + 1) * self.seconds)


HOURS, DAYS = Windows(3_600, "window_start"), Windows(86_400, "day")
WATERMARK = T.StructType([T.StructField("latest", T.TimestampType()), T.StructField("batch_id", T.LongType())])


def watermark(spark: SparkSession, root: str, windows: Windows, before: int | None = None) -> datetime | None:
    """The time before which windows are closed, after all micro-batches or those before one of them."""
    seen = read_batches(spark, f"{root}/watermark", WATERMARK.fieldNames(), WATERMARK)
    latest = (seen if before is None else seen.where(F.col("batch_id") < before)).agg(F.max("latest")).first()[0]
    return latest - windows.delay if latest else None


def keep_aggregate(
    events: DataFrame,
    root: str,
    aggregate: Callable[[DataFrame], DataFrame],
    processing_time: str | None = None,
    windows: Windows | None = None,
):
    """Write ``aggregate`` of each micro-batch's new events to ``root/partials``.

    With ``windows``, events of windows that were closed before their micro-batch are
    aggregated apart and marked ``late``.
    """

    def write(new: DataFrame, batch_id: int) -> None:
        late = F.lit(False)
        if windows:
            closed = watermark(new.sparkSession, root, windows, batch_id)
            late = F.coalesce(windows.end_of(F.col("enqueued_time")) <= F.lit(closed), late) if closed else late
            write_batch(new.agg(F.max("enqueued_time").alias("latest")), f"{root}/watermark", batch_id)
        parts = [aggregate(new.where(late == flag)).withColumn("late", F.lit(flag)) for flag in ((False, True) if windows else (False,))]
        write_batch(reduce(DataFrame.union, parts), f"{root}/partials", batch_id)

    return run_on_new_events(events, root, write, processing_time)


def _merged(spark: SparkSession, root: str, aggregate: Callable[[DataFrame], DataFrame], keys: list[str], late: bool) -> DataFrame:
    schema = aggregate(spark.createDataFrame([], schemas.CAPTURED_EVENT)).schema
    stored = T.StructType([*schema.fields, T.StructField("late", T.BooleanType())])
    partials = read_batches(spark, f"{root}/partials", stored.names, stored)
    partials = partials if late else partials.where(~F.col("late"))
    merge = lambda f: F.max(f.name) if f.dataType.typeName() == "string" else F.sum(f.name)
    merged = partials.groupBy(*keys).agg(*[merge(f).alias(f.name) for f in schema if f.name not in keys])
    return merged.select(*schema.names)


def read_aggregate(
    spark: SparkSession, root: str, aggregate: Callable[[DataFrame], DataFrame], keys: list[str]
) -> DataFrame:
    """The aggregate over all events so far: whole numbers add up, of texts the greatest stays."""
    return _merged(spark, root, aggregate, keys, late=True)


def read_closed_windows(
    spark: SparkSession, root: str, aggregate: Callable[[DataFrame], DataFrame], keys: list[str], windows: Windows
) -> DataFrame:
    """The windows that the watermark has closed, without late events: rows that will not change any more."""
    closed = watermark(spark, root, windows)
    rows = _merged(spark, root, aggregate, keys, late=False)
    start = F.col(windows.start)
    if rows.schema[windows.start].dataType == T.DateType():
        start = F.timestamp_seconds(F.unix_date(start) * 86_400)  # a UTC day, whatever the session's time zone
    return rows.where(windows.end_of(start) <= F.lit(closed)) if closed else rows.limit(0)


def _run(spark: SparkSession, data_dir: str, root: str, aggregate, keys: list[str], windows: Windows | None = None) -> DataFrame:
    keep_aggregate(read_table_stream(spark, data_dir, "touchpoint_stream"), root, aggregate, windows=windows)
    return read_aggregate(spark, root, aggregate, keys)


def touchpoint_volume_windows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Topic-1 events and bytes per tumbling UTC hour of enqueue time."""
    root = root or run_folder(spark, "touchpoint_volume_windows")
    return _run(spark, data_dir, root, volume_windows, ["window_start"], HOURS)


def daily_customer_activity_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Topic-1 events per body customer id and UTC day of arrival."""
    root = root or run_folder(spark, "daily_customer_activity")
    return _run(spark, data_dir, root, daily_customer_activity, ["day", "customerId"], DAYS)


def stream_customer_rollup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-name rollup of topic-1 events, kept current instead of recomputed."""
    return _run(spark, data_dir, root or run_folder(spark, "stream_customer_rollup"), rollup, ["regarding"])


_POSITIONS = 'SELECT DISTINCT ON (partition, "offset") * FROM touchpoint_stream'

TOUCHPOINT_VOLUME_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, enqueued_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       count(*)::BIGINT AS n_events, count(key)::BIGINT AS n_keyed,
       coalesce(sum(coalesce(octet_length(value), 0)), 0)::BIGINT AS n_bytes
FROM ({_POSITIONS}) GROUP BY 1
"""


def _decoded() -> str:
    return sql_decoded_events("touchpoint_stream", ["entryTime", "customerId", "regarding", "subject", "description"])


DAILY_CUSTOMER_ACTIVITY_STREAM_SQL = f"""
WITH {_decoded()}
SELECT (enqueued_time AT TIME ZONE 'UTC')::DATE AS day, "customerId", count(*)::BIGINT AS n_events,
       count(key)::BIGINT AS n_keyed
FROM ev WHERE ok AND "customerId" IS NOT NULL GROUP BY 1, 2
"""

STREAM_CUSTOMER_ROLLUP_SQL = f"""
WITH {_decoded()}
SELECT regarding, count(*)::BIGINT AS n_events, max(description) AS description, max("customerId") AS "customerId"
FROM ev WHERE ok GROUP BY regarding
"""
