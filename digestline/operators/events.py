"""Operators over captured topic events ``(key, value, partition, offset, enqueued_time)``.

A position (partition, offset) is one event: redelivered copies repeat the
whole row, so collapsing by position is exact. Republished events repeat
key and body at a new position and are distinct events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from digestline import schemas
from digestline.functions.codec import parse_body, parsed_fields, parsed_ok
from digestline.functions.times import parse_entry_time, utc_day

POSITION = ["partition", "offset"]


def distinct_positions(events: DataFrame) -> DataFrame:
    """One row per (partition, offset)."""
    return events.dropDuplicates(POSITION)


def decode_events(events: DataFrame, body: T.StructType) -> DataFrame:
    """Events with ``ok`` (decodable) and the body's fields as columns (one JSON parse)."""
    parsed = events.withColumn("_p", parse_body(F.col("value"), body))
    ok = parsed_ok(F.col("_p"))
    return parsed.select(
        *events.columns, ok.alias("ok"), *[F.when(ok, parsed_fields(F.col("_p"))[f.name]).alias(f.name) for f in body.fields]
    )


def landed_from_decoded(decoded: DataFrame, topic: str) -> DataFrame:
    """Landed rows from events already decoded with ``decode_events``."""
    ok = decoded.where("ok")
    if topic == "feedback":
        return ok.select("partition", "offset", "enqueued_time", *schemas.FEEDBACK_FIELDS)
    return ok.select(F.col("key").alias("activityid"), "partition", "offset", "enqueued_time", *schemas.TOUCHPOINT_BODY_FIELDS)


def malformed_from_decoded(decoded: DataFrame) -> DataFrame:
    """Quarantine rows (the captured columns and ``reject_reason``) from decoded events."""
    return (
        decoded.where(~F.col("ok"))
        .select(*schemas.CAPTURED_EVENT.fieldNames())
        .withColumn("reject_reason", F.lit(schemas.MALFORMED_JSON))
    )


def landed_touchpoints(events: DataFrame) -> DataFrame:
    """Decodable topic-1 events as landed rows; ``activityid`` is the event key."""
    return landed_from_decoded(decode_events(events, schemas.TOUCHPOINT_BODY), "touchpoints")


def landed_feedback(events: DataFrame) -> DataFrame:
    """Decodable topic-2 events as landed rows."""
    return landed_from_decoded(decode_events(events, schemas.FEEDBACK_BODY), "feedback")


def malformed_events(events: DataFrame, body: T.StructType = schemas.TOUCHPOINT_BODY) -> DataFrame:
    """Undecodable events for the quarantine."""
    return (
        decode_events(events, body)
        .where(~F.col("ok"))
        .select(*events.columns)
        .withColumn("reject_reason", F.lit(schemas.MALFORMED_JSON))
    )


def event_status(events: DataFrame, topic: str) -> DataFrame:
    """Validation outcome per event: malformed, missing id, missing URL or ok."""
    body = schemas.FEEDBACK_BODY if topic == "feedback" else schemas.TOUCHPOINT_BODY
    decoded = decode_events(events, body)
    status = F.when(~F.col("ok"), F.lit(schemas.MALFORMED_JSON)).when(
        F.col("customerId").isNull(), F.lit(schemas.MISSING_CUSTOMER_ID)
    )
    if topic == "feedback":
        status = status.when(F.col("imageUrl").isNull() | (F.col("imageUrl") == ""), F.lit(schemas.MISSING_IMAGE_URL))
    return decoded.select(F.lit(topic).alias("topic"), status.otherwise(F.lit("ok")).alias("status"))


def event_validation_report(touchpoint_events: DataFrame, feedback_events: DataFrame) -> DataFrame:
    statuses = event_status(distinct_positions(touchpoint_events), "touchpoints").unionByName(
        event_status(distinct_positions(feedback_events), "feedback")
    )
    return statuses.groupBy("topic", "status").agg(F.count(F.lit(1)).alias("n_events"))


def _redelivery(events: DataFrame, topic: str) -> DataFrame:
    per_partition = events.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("offset").alias("n_events")
    )
    keyed = (
        distinct_positions(events)
        .where(F.col("key").isNotNull() & F.col("value").isNotNull())
        .select("key", F.sha2(F.col("value"), 256).alias("body_hash"), "enqueued_time", "partition", "offset")
    )
    # Copies of one republished event share key and body (compared by
    # SHA-256, so only narrow columns are shuffled); all but the earliest
    # are extra. Groups are the copies of a single event, so the window
    # partitions stay small whatever the key distribution.
    first = Window.partitionBy("key", "body_hash").orderBy("enqueued_time", "partition", "offset")
    extra = (
        keyed.withColumn("_rn", F.row_number().over(first))
        .where(F.col("_rn") > 1)
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("n_republished"))
    )
    out = per_partition.join(extra, "partition", "left")
    return out.select(
        F.lit(topic).alias("topic"),
        "partition",
        "n_rows",
        "n_events",
        (F.col("n_rows") - F.col("n_events")).alias("n_redelivered"),
        F.coalesce("n_republished", F.lit(0)).cast("long").alias("n_republished"),
    )


def event_redelivery_report(touchpoint_events: DataFrame, feedback_events: DataFrame) -> DataFrame:
    return _redelivery(touchpoint_events, "touchpoints").unionByName(_redelivery(feedback_events, "feedback"))


def entry_lag_stats(touchpoint_events: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per UTC day of arrival: broker lag after the entry time, late and negative counts."""
    landed = landed_touchpoints(distinct_positions(touchpoint_events))
    ts = parse_entry_time(F.col("entryTime"))
    lag_micros = F.unix_micros("enqueued_time") - F.unix_micros(ts)
    # Whole seconds, fractions dropped toward zero.
    lag = F.when(lag_micros >= 0, F.floor(lag_micros / F.lit(1_000_000))).otherwise(-F.floor(-lag_micros / F.lit(1_000_000)))
    with_lag = landed.where(ts.isNotNull()).select(utc_day(F.col("enqueued_time")).alias("day"), lag.cast("long").alias("lag"))
    return with_lag.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("lag") > late_seconds).alias("n_late"),
        F.max("lag").alias("max_lag_seconds"),
        F.count_if(F.col("lag") < 0).alias("n_negative"),
    )


def stale_feedback_customers(touchpoint_events: DataFrame, feedback_events: DataFrame) -> DataFrame:
    """Customer ids whose latest activity event is newer than their latest feedback."""
    act = (
        landed_touchpoints(distinct_positions(touchpoint_events))
        .where(F.col("customerId").isNotNull())
        .groupBy("customerId")
        .agg(F.max("enqueued_time").alias("last_activity_at"))
    )
    fb = (
        landed_feedback(distinct_positions(feedback_events))
        .where(F.col("customerId").isNotNull())
        .groupBy("customerId")
        .agg(F.max("enqueued_time").alias("last_feedback_at"))
    )
    out = act.join(fb, "customerId", "left")
    return out.where(F.col("last_feedback_at").isNull() | (F.col("last_feedback_at") < F.col("last_activity_at")))


def touchpoint_reconciliation(touchpoints: DataFrame, touchpoint_events: DataFrame) -> DataFrame:
    """Activity ids present only in the landed table or only on the topic."""
    table = (
        touchpoints.where(F.col("activityid").isNotNull())
        .groupBy("activityid")
        .agg(F.count(F.lit(1)).alias("n_table_rows"))
    )
    stream = (
        distinct_positions(touchpoint_events)
        .where(F.col("key").isNotNull())
        .groupBy(F.col("key").alias("activityid"))
        .agg(F.count(F.lit(1)).alias("n_stream_events"))
    )
    both = table.join(stream, "activityid", "full_outer")
    out = both.select(
        "activityid",
        F.col("n_table_rows").isNotNull().alias("in_table"),
        F.col("n_stream_events").isNotNull().alias("in_stream"),
        F.coalesce("n_table_rows", F.lit(0)).cast("long").alias("n_table_rows"),
        F.coalesce("n_stream_events", F.lit(0)).cast("long").alias("n_stream_events"),
    )
    return out.where(F.col("in_table") != F.col("in_stream"))


def republished_copies(events: DataFrame, horizon_seconds: int) -> DataFrame:
    """Events with ``dropped``: an earlier event shares key and body within the horizon.

    Events are ordered by (enqueued_time, partition, offset). The earlier
    twin may itself be dropped, so an event is compared with its direct
    predecessor among the copies of the same (key, body).
    """
    positions = distinct_positions(events)
    keyed = F.col("key").isNotNull() & F.col("value").isNotNull()
    order = Window.partitionBy("key", "value").orderBy("enqueued_time", "partition", "offset")
    prev = F.lag("enqueued_time").over(order)
    gap_ok = (F.unix_micros("enqueued_time") - F.unix_micros(prev)) <= F.lit(horizon_seconds * 1_000_000)
    with_prev = positions.withColumn("dropped", F.when(keyed, F.coalesce(gap_ok, F.lit(False))).otherwise(F.lit(False)))
    return with_prev
