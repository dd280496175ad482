"""Ingest jobs: CRM exports to touchpoint events, quarantines and reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digestline import schemas
from digestline.functions.codec import decode_body, encode_body
from digestline.functions.times import format_run_ts
from digestline.operators import activities as act
from digestline.operators.batching import assign_batches
from digestline.operators.sketches import length_quantiles
from digestline.plans.common import DEFAULT_RUN_TS, DEFAULT_SINCE, MAX_BATCH_BYTES, MAX_EVENT_BYTES
from digestline.sources import sinks
from digestline.sources.exports import read_exports
from digestline.sources.tables import read_table
from digestline.sources.tables import EXPORT_TABLES
from digestline.sources.workspace import run_folder

# Union of the three exports with their activity type, as DuckDB sees them.
_ACTIVITIES_CTE = """
activities AS (
  SELECT activityid, subject, description, regardingobjectid, createdon, modifiedon, statecode, 'email' AS activity_type FROM crm_email
  UNION ALL
  SELECT activityid, subject, description, regardingobjectid, createdon, modifiedon, statecode, 'task' FROM crm_task
  UNION ALL
  SELECT activityid, subject, description, regardingobjectid, createdon, modifiedon, statecode, 'phonecall' FROM crm_phonecall
)"""

_TAG = "'<[^>\\n]*>'"


def to_touchpoints(
    spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS, entry_style: str = "iso"
) -> DataFrame:
    """Linked activities of all three exports as touchpoint rows, written as the touchpoint table.

    ``entry_style`` 'us' stamps entryTime in the older loader's US local style.
    """
    tp = act.to_touchpoints(read_exports(spark, data_dir), run_ts, entry_style)
    out = run_folder(spark, "touchpoints")
    return sinks.write_then_read(tp, out)


TO_TOUCHPOINTS_SQL = f"""
WITH {_ACTIVITIES_CTE}
SELECT activityid, activity_type, '2024-02-01T00:00:00Z' AS "entryTime",
       regardingobjectid.Id AS "customerId", regardingobjectid.Name AS regarding, subject,
       regexp_replace(coalesce(description, ''), {_TAG}, '', 'g') AS description
FROM activities WHERE regardingobjectid IS NOT NULL
"""


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions of every export row with tags removed as the ingest removes them."""
    return act.strip_descriptions(read_exports(spark, data_dir))


STRIP_HTML_SQL = f"""
WITH {_ACTIVITIES_CTE}
SELECT activityid, activity_type, regexp_replace(description, {_TAG}, '', 'g') AS description FROM activities
"""


def reject_rows(
    spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS, max_event_bytes: int = MAX_EVENT_BYTES
) -> DataFrame:
    """Export rows the ingest cannot publish, written to a quarantine with their reason."""
    classified = act.classify_activities(read_exports(spark, data_dir), run_ts, max_event_bytes)
    out = run_folder(spark, "ingest_quarantine")
    return sinks.write_then_read(act.rejected_rows(classified), out).select("activityid", "activity_type", "reject_reason")


REJECT_ROWS_SQL = f"""
WITH {_ACTIVITIES_CTE},
bodies AS (
  SELECT activityid, activity_type, regardingobjectid,
         CASE WHEN regardingobjectid IS NOT NULL THEN strlen(to_json(struct_pack(
           "entryTime" := '2024-02-01T00:00:00Z', "customerId" := regardingobjectid.Id,
           regarding := regardingobjectid.Name, subject := subject,
           description := regexp_replace(coalesce(description, ''), {_TAG}, '', 'g')))) END AS n_bytes
  FROM activities)
SELECT activityid, activity_type,
       CASE WHEN regardingobjectid IS NULL THEN 'unlinked' ELSE 'oversized' END AS reject_reason
FROM bodies WHERE regardingobjectid IS NULL OR n_bytes > 1048576
"""


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read per activity type and in total, linked and unlinked."""
    return act.activity_counts(read_exports(spark, data_dir))


ACTIVITY_COUNTS_SQL = f"""
WITH {_ACTIVITIES_CTE}
SELECT coalesce(activity_type, 'all') AS activity_type, count(*)::BIGINT AS n_read,
       count(*) FILTER (WHERE regardingobjectid IS NOT NULL)::BIGINT AS n_linked,
       count(*) FILTER (WHERE regardingobjectid IS NULL)::BIGINT AS n_unlinked
FROM activities GROUP BY ROLLUP (activity_type)
"""


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed touchpoint rows serialised as UTF-8 JSON bodies in published field order."""
    tp = read_table(spark, data_dir, "activity_touchpoints")
    body = encode_body(*schemas.TOUCHPOINT_BODY_FIELDS)
    return tp.select("activityid", body.alias("body")).withColumn("body_bytes", F.octet_length("body"))


ENCODE_EVENTS_SQL = """
SELECT activityid, to_json(struct_pack("entryTime" := "entryTime", "customerId" := "customerId",
         regarding := regarding, subject := subject, description := description))::VARCHAR AS body,
       strlen(to_json(struct_pack("entryTime" := "entryTime", "customerId" := "customerId",
         regarding := regarding, subject := subject, description := description)))::INTEGER AS body_bytes
FROM activity_touchpoints
"""


def run_ingest(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = DEFAULT_RUN_TS,
    max_event_bytes: int = MAX_EVENT_BYTES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    shards: int = 8,
) -> tuple[DataFrame, DataFrame]:
    """One ingest run: quarantine, topic and per-type counts, each written once.

    Returns the published topic rows and the counts, both read back from
    what was written.
    """
    root = run_folder(spark, "ingest")
    # One scan and one JSON encoding feed both the quarantine and the topic.
    # An event must also fit into a batch of its own.
    largest = min(max_event_bytes, max_batch_bytes)
    with sinks.cached(act.classify_activities(read_exports(spark, data_dir), run_ts, largest)) as classified:
        read = sinks.write_then_read(classified.groupBy("activity_type").agg(F.count(F.lit(1)).alias("n_read")), f"{root}/read")
        rejected = sinks.write_then_read(act.rejected_rows(classified), f"{root}/quarantine")
        events = assign_batches(
            act.published_events(classified),
            key="key",
            size="bytes",
            order=["key", "activity_type", "value"],
            shards=shards,
            max_batch_bytes=max_batch_bytes,
        )
        published = sinks.publish_then_read(events, sinks.Topic(path=f"{root}/topic"), extra_columns=["activity_type", "bytes"])
    report = sinks.write_then_read(ingest_report_rows(read, published, rejected), f"{root}/counts")
    return published, report


def ingest_activities(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = DEFAULT_RUN_TS,
    max_event_bytes: int = MAX_EVENT_BYTES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    shards: int = 8,
) -> DataFrame:
    """Publish linked activities as touchpoint events in size-limited batches.

    Rejected rows go to a quarantine with their reason; per-type counts of
    read, published and rejected rows are written beside the topic. Returns
    one row per published event with its decoded body.
    """
    published, _ = run_ingest(spark, data_dir, run_ts, max_event_bytes, max_batch_bytes, shards)
    body = decode_body(F.col("value"), schemas.TOUCHPOINT_BODY)
    return published.select(
        "key", "activity_type", *[body[f].alias(f) for f in schemas.TOUCHPOINT_BODY_FIELDS], "shard", "batch_no"
    )


def ingest_report(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = DEFAULT_RUN_TS,
    max_event_bytes: int = MAX_EVENT_BYTES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Per activity type: rows read, published and rejected by one ingest run, from its outputs."""
    _, report = run_ingest(spark, data_dir, run_ts, max_event_bytes, max_batch_bytes)
    return report


def ingest_report_rows(read: DataFrame, published: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per type: rows read, and rows published and rejected as counted from what was written."""
    pub = published.groupBy("activity_type").agg(F.count(F.lit(1)).alias("n_published"))
    rej = rejected.groupBy("activity_type").agg(
        F.count(F.lit(1)).alias("n_rejected"),
        F.count_if(F.col("reject_reason") == schemas.UNLINKED).alias("n_unlinked"),
        F.count_if(F.col("reject_reason") == schemas.OVERSIZED).alias("n_oversized"),
    )
    both = read.join(pub, "activity_type", "left").join(rej, "activity_type", "left").na.fill(0, ["n_published", "n_rejected", "n_unlinked", "n_oversized"])
    return both.select(
        "activity_type",
        "n_read",
        "n_published",
        "n_rejected",
        "n_unlinked",
        "n_oversized",
    )


INGEST_REPORT_SQL = f"""
WITH {_ACTIVITIES_CTE},
b AS (SELECT activity_type, regardingobjectid IS NOT NULL AS linked,
             CASE WHEN regardingobjectid IS NOT NULL THEN strlen(to_json(struct_pack(
               "entryTime" := '2024-02-01T00:00:00Z', "customerId" := regardingobjectid.Id,
               regarding := regardingobjectid.Name, subject := subject,
               description := regexp_replace(coalesce(description, ''), {_TAG}, '', 'g')))) END AS n_bytes
      FROM activities)
SELECT activity_type, count(*)::BIGINT AS n_read,
       count(*) FILTER (WHERE linked AND n_bytes <= 1048576)::BIGINT AS n_published,
       count(*) FILTER (WHERE NOT linked OR n_bytes > 1048576)::BIGINT AS n_rejected,
       count(*) FILTER (WHERE NOT linked)::BIGINT AS n_unlinked,
       count(*) FILTER (WHERE linked AND n_bytes > 1048576)::BIGINT AS n_oversized
FROM b GROUP BY activity_type
"""


def latest_activity_versions(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Current version of every activity, merged into a current-state table.

    The state is two tables: ``current`` (one row per activity) and
    ``versions`` (the distinct (activity_type, activityid, modifiedon) keys
    seen). ``state_path`` names an earlier state to merge with; the merged
    state is written to a new run folder, and merging the same exports
    again changes nothing.
    """
    rows = read_exports(spark, data_dir)
    key = ["activity_type", "activityid"]
    versions = rows.select(*key, "modifiedon").distinct()
    current = act.latest_versions(rows).drop("n_versions")
    if state_path:
        versions = versions.unionByName(spark.read.parquet(f"{state_path}/versions")).distinct()
        current = merge_current(spark.read.parquet(f"{state_path}/current").drop("n_versions"), current)
    out = run_folder(spark, "activity_state")
    versions = sinks.write_then_read(versions, f"{out}/versions")
    counts = versions.groupBy(*key).agg(F.count(F.lit(1)).alias("n_versions"))
    return sinks.write_then_read(current.join(counts, key), f"{out}/current")


def merge_current(state: DataFrame, update: DataFrame) -> DataFrame:
    """Per activity, the row with the later ``modifiedon`` of the two tables."""
    key = ["activity_type", "activityid"]
    rest = [c for c in state.columns if c not in key]
    merged = state.unionByName(update).groupBy(*key).agg(F.max_by(F.struct(*rest), "modifiedon").alias("v"))
    return merged.select(*key, *[F.col(f"v.{c}").alias(c) for c in rest])


LATEST_ACTIVITY_VERSIONS_SQL = f"""
WITH {_ACTIVITIES_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY activity_type, activityid ORDER BY modifiedon DESC) AS rn,
         count(DISTINCT modifiedon) OVER (PARTITION BY activity_type, activityid) AS nv
  FROM activities)
SELECT activity_type, activityid, modifiedon, statecode, subject, description,
       regardingobjectid.Id AS "customerId", regardingobjectid.Name AS regarding, nv::BIGINT AS n_versions
FROM ranked WHERE rn = 1
"""


# Microseconds kept, so the next run starts exactly after the last change seen.
SINCE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def incremental_ingest_activities(
    spark: SparkSession,
    data_dir: str,
    since: datetime = DEFAULT_SINCE,
    run_ts: datetime = DEFAULT_RUN_TS,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    shards: int = 8,
    since_path: str | None = None,
) -> DataFrame:
    """Publish one event per activity changed since ``since``, its latest version only.

    Unlinked latest versions go to the quarantine; the greatest
    ``modifiedon`` seen is written to ``<run>/next_since``. Passing that
    folder as ``since_path`` starts the next run where this one ended.
    """
    if since_path:
        recorded = spark.read.schema("next_since timestamp").option("timestampFormat", SINCE_FORMAT).json(since_path).first()
        if recorded is not None and recorded.next_since is not None:
            since = recorded.next_since
    root = run_folder(spark, "incremental_ingest")
    rows = read_exports(spark, data_dir).where(F.col("modifiedon") > F.lit(since))
    latest = rows.groupBy("activity_type", "activityid").agg(F.max_by(F.struct("*"), "modifiedon").alias("r")).select("r.*")
    with sinks.cached(act.classify_activities(latest, run_ts, max_event_bytes=2**31 - 1)) as classified:
        sinks.write_quarantine(act.rejected_rows(classified), f"{root}/quarantine")
        events = act.published_events(classified, extra=("modifiedon",))
        events = assign_batches(events, key="key", size="bytes", order=["key", "activity_type"], shards=shards, max_batch_bytes=max_batch_bytes)
        published = sinks.publish_then_read(events, sinks.Topic(path=f"{root}/topic"), extra_columns=["activity_type", "modifiedon"])
    watermark = rows.agg(F.coalesce(F.max("modifiedon"), F.lit(since).cast("timestamp")).alias("next_since"))
    watermark.write.option("timestampFormat", SINCE_FORMAT).json(f"{root}/next_since")
    body = decode_body(F.col("value"), schemas.TOUCHPOINT_BODY)
    return published.select(
        "key", "activity_type", "modifiedon", *[body[f].alias(f) for f in schemas.TOUCHPOINT_BODY_FIELDS]
    )


INCREMENTAL_INGEST_ACTIVITIES_SQL = f"""
WITH {_ACTIVITIES_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY activity_type, activityid ORDER BY modifiedon DESC) AS rn
  FROM activities WHERE modifiedon > TIMESTAMPTZ '2024-01-01 00:00:00+00')
SELECT activityid AS key, activity_type, modifiedon, '2024-02-01T00:00:00Z' AS "entryTime",
       regardingobjectid.Id AS "customerId", regardingobjectid.Name AS regarding, subject,
       regexp_replace(coalesce(description, ''), {_TAG}, '', 'g') AS description
FROM ranked WHERE rn = 1 AND regardingobjectid IS NOT NULL
"""


def validate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type: repeats, extra versions, missing links and text, bad dates."""
    return act.validate_exports(read_exports(spark, data_dir))


VALIDATE_EXPORTS_SQL = f"""
WITH {_ACTIVITIES_CTE}
SELECT activity_type, count(*)::BIGINT AS n_rows, count(DISTINCT activityid)::BIGINT AS n_activities,
       (count(*) - count(DISTINCT (activityid, modifiedon)))::BIGINT AS n_exact_repeats,
       (count(DISTINCT (activityid, modifiedon)) - count(DISTINCT activityid))::BIGINT AS n_versions_extra,
       count(*) FILTER (WHERE regardingobjectid IS NULL)::BIGINT AS n_unlinked,
       count(*) FILTER (WHERE regardingobjectid IS NOT NULL AND regardingobjectid.Name IS NULL)::BIGINT AS n_unnamed,
       count(*) FILTER (WHERE subject IS NULL)::BIGINT AS n_null_subject,
       count(*) FILTER (WHERE description IS NULL)::BIGINT AS n_null_description,
       count(*) FILTER (WHERE modifiedon < createdon)::BIGINT AS n_bad_dates
FROM activities GROUP BY activity_type
"""


def link_target_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What kind of record each activity row links to, per export."""
    return act.link_target_report(read_exports(spark, data_dir))


LINK_TARGET_REPORT_SQL = f"""
WITH {_ACTIVITIES_CTE}
SELECT activity_type,
       CASE WHEN regardingobjectid IS NULL THEN 'unlinked'
            WHEN regardingobjectid.LogicalName IS NULL THEN 'unknown'
            ELSE regardingobjectid.LogicalName END AS target,
       count(*)::BIGINT AS n_rows, count(DISTINCT regardingobjectid.Id)::BIGINT AS n_ids
FROM activities GROUP BY ALL
"""


def activity_mix_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct emails, tasks and calls per linked customer id, with creation span."""
    return act.activity_mix_by_customer(read_exports(spark, data_dir))


ACTIVITY_MIX_BY_CUSTOMER_SQL = f"""
WITH {_ACTIVITIES_CTE}
SELECT regardingobjectid.Id AS "customerId",
       count(DISTINCT activityid) FILTER (WHERE activity_type = 'email')::BIGINT AS n_email,
       count(DISTINCT activityid) FILTER (WHERE activity_type = 'task')::BIGINT AS n_task,
       count(DISTINCT activityid) FILTER (WHERE activity_type = 'phonecall')::BIGINT AS n_phonecall,
       min(createdon) AS first_created, max(createdon) AS last_created
FROM activities WHERE regardingobjectid IS NOT NULL AND regardingobjectid.Id IS NOT NULL
GROUP BY 1
"""


def monthly_activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct activities per UTC month of first creation and type, linked or not."""
    return act.monthly_activity_trend(read_exports(spark, data_dir))


MONTHLY_ACTIVITY_TREND_SQL = f"""
WITH {_ACTIVITIES_CTE},
per AS (
  SELECT activity_type, activityid, min(createdon) AS created, bool_or(regardingobjectid IS NOT NULL) AS linked
  FROM activities GROUP BY 1, 2)
SELECT date_trunc('month', (created AT TIME ZONE 'UTC'))::DATE AS month, activity_type,
       count(*)::BIGINT AS n_activities, count(*) FILTER (WHERE linked)::BIGINT AS n_linked
FROM per GROUP BY 1, 2
"""


def description_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of raw description length per export."""
    return length_quantiles(read_exports(spark, data_dir), "activity_type", "description")


def scan_activities(spark: SparkSession, data_dir: str, activity_type: str = "email") -> DataFrame:
    """Every row and column of one activity export, read with its declared schema."""
    return read_table(spark, data_dir, EXPORT_TABLES[activity_type]).withColumn("activity_type", F.lit(activity_type))


SCAN_ACTIVITIES_SQL = "SELECT *, 'email' AS activity_type FROM crm_email"


def union_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three exports unioned by name; columns an export lacks are NULL, repeats kept."""
    return read_exports(spark, data_dir)


UNION_ACTIVITIES_SQL = """
SELECT * FROM (SELECT *, 'email' AS activity_type FROM crm_email)
UNION ALL BY NAME SELECT * FROM (SELECT *, 'task' AS activity_type FROM crm_task)
UNION ALL BY NAME SELECT * FROM (SELECT *, 'phonecall' AS activity_type FROM crm_phonecall)
"""


def linked_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows of all three exports that link to a customer record, all columns."""
    return act.linked_activities(read_exports(spark, data_dir))


LINKED_ACTIVITIES_SQL = f"SELECT * FROM ({UNION_ACTIVITIES_SQL}) WHERE regardingobjectid IS NOT NULL"


def stamp_entry_time(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The run stamp as each loader wrote it: ISO-8601 UTC and the US local style."""
    return read_exports(spark, data_dir).select(
        "activityid",
        "activity_type",
        F.lit(format_run_ts(run_ts, "iso")).alias("entryTime"),
        F.lit(format_run_ts(run_ts, "us")).alias("entryTime_us"),
    )


STAMP_ENTRY_TIME_SQL = f"""
WITH {_ACTIVITIES_CTE}
SELECT activityid, activity_type, strftime(TIMESTAMP '2024-02-01 00:00:00', '%Y-%m-%dT%H:%M:%SZ') AS "entryTime",
       strftime(TIMESTAMP '2024-02-01 00:00:00', '%-m/%-d/%Y %-I:%M:%S %p') AS "entryTime_us"
FROM activities
"""


def ingest_pipeline(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = DEFAULT_RUN_TS,
    max_event_bytes: int = MAX_EVENT_BYTES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """The whole ingest: scan, union, link filter and quarantine, touchpoint rows, encode,
    batch and publish, with the run's counts; returns the published events decoded."""
    return ingest_activities(spark, data_dir, run_ts, max_event_bytes, max_batch_bytes)


def call_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone-call volume, minutes and direction per customer id, one row per current call."""
    return act.call_duration_stats(read_table(spark, data_dir, "crm_phonecall"))


_LATEST_CALLS = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY activityid ORDER BY modifiedon DESC) AS rn
                  FROM crm_phonecall) WHERE rn = 1)"""

CALL_DURATION_STATS_SQL = f"""
SELECT regardingobjectid.Id AS "customerId", count(*)::BIGINT AS n_calls,
       count(*) FILTER (WHERE actualdurationminutes IS NULL OR actualdurationminutes = -1)::BIGINT AS n_unknown_duration,
       sum(actualdurationminutes) FILTER (WHERE actualdurationminutes <> -1)::BIGINT AS total_minutes,
       avg(actualdurationminutes) FILTER (WHERE actualdurationminutes <> -1) AS avg_minutes,
       max(actualdurationminutes) FILTER (WHERE actualdurationminutes <> -1) AS max_minutes,
       count(*) FILTER (WHERE directioncode = false)::BIGINT AS n_inbound,
       count(*) FILTER (WHERE directioncode = true)::BIGINT AS n_outbound
FROM {_LATEST_CALLS} WHERE regardingobjectid IS NOT NULL AND regardingobjectid.Id IS NOT NULL
GROUP BY 1
"""


def task_completion_report(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Task outcomes per priority over the current version of every task, overdue as of ``as_of``."""
    return act.task_completion_report(read_table(spark, data_dir, "crm_task"), as_of)


TASK_COMPLETION_REPORT_SQL = """
SELECT prioritycode, count(*)::BIGINT AS n_tasks,
       count(*) FILTER (WHERE statecode = 1)::BIGINT AS n_completed,
       count(*) FILTER (WHERE statecode = 2)::BIGINT AS n_cancelled,
       count(*) FILTER (WHERE statecode = 0)::BIGINT AS n_open,
       count(*) FILTER (WHERE statecode = 0 AND scheduledend < TIMESTAMPTZ '2024-02-01 00:00:00+00')::BIGINT AS n_overdue,
       avg(percentcomplete) AS avg_percent_complete
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY activityid ORDER BY modifiedon DESC) AS rn FROM crm_task) WHERE rn = 1)
GROUP BY prioritycode
"""


def email_response_times(spark: SparkSession, data_dir: str, bucket_seconds: int = 86_400) -> DataFrame:
    """For every incoming customer email, when the first outgoing email to that customer followed it."""
    return act.email_response_times(read_table(spark, data_dir, "crm_email"), bucket_seconds)


EMAIL_RESPONSE_TIMES_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY activityid ORDER BY modifiedon DESC) AS rn FROM crm_email)
           WHERE rn = 1 AND regardingobjectid IS NOT NULL AND regardingobjectid.Id IS NOT NULL),
i AS (SELECT activityid, regardingobjectid.Id AS cid, createdon AS received_at FROM l WHERE directioncode = false),
o AS (SELECT regardingobjectid.Id AS cid, createdon AS sent_at FROM l WHERE directioncode = true),
m AS (SELECT i.activityid, min(o.sent_at) AS first_reply_at FROM i JOIN o ON o.cid = i.cid AND o.sent_at > i.received_at GROUP BY 1)
SELECT i.activityid, i.cid AS "customerId", i.received_at, m.first_reply_at,
       (epoch_us(m.first_reply_at) - epoch_us(i.received_at)) / 60000000.0 AS response_minutes
FROM i LEFT JOIN m ON m.activityid = i.activityid
"""


def contact_episodes(spark: SparkSession, data_dir: str, gap_days: int = 7) -> DataFrame:
    """Each customer's emails, tasks and calls in episodes, to see how much contact one matter takes and what is open."""
    return act.contact_episodes({kind: read_table(spark, data_dir, f"crm_{kind}") for kind in schemas.ACTIVITY_TYPES}, gap_days)


CONTACT_EPISODES_SQL = """
WITH a AS (
  SELECT 'email' AS kind, activityid, modifiedon, createdon, statecode, regardingobjectid.Id AS cid FROM crm_email
  UNION ALL SELECT 'task', activityid, modifiedon, createdon, statecode, regardingobjectid.Id FROM crm_task
  UNION ALL SELECT 'phonecall', activityid, modifiedon, createdon, statecode, regardingobjectid.Id FROM crm_phonecall),
l AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY kind, activityid ORDER BY modifiedon DESC) = 1),
s AS (SELECT *, CASE WHEN createdon - lag(createdon) OVER (PARTITION BY cid ORDER BY createdon) <= INTERVAL 168 HOUR THEN 0 ELSE 1 END AS first
      FROM l WHERE cid IS NOT NULL),
e AS (SELECT *, sum(first) OVER (PARTITION BY cid ORDER BY createdon RANGE UNBOUNDED PRECEDING) AS n FROM s)
SELECT cid AS "customerId", n::BIGINT AS episode_no, min(createdon) AS started_at, max(createdon) AS ended_at,
       count(*) FILTER (WHERE kind = 'email')::BIGINT AS n_email, count(*) FILTER (WHERE kind = 'task')::BIGINT AS n_task,
       count(*) FILTER (WHERE kind = 'phonecall')::BIGINT AS n_phonecall, count(*) FILTER (WHERE statecode = 0)::BIGINT AS n_open
FROM e GROUP BY 1, 2
"""


def customer_master(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Writes the customer table, built from the activities that link to each customer, and returns it."""
    exports = {kind: read_table(spark, data_dir, f"crm_{kind}") for kind in schemas.ACTIVITY_TYPES}
    return sinks.write_then_read(act.customer_master(exports), table_path or run_folder(spark, "customer_master"))


CUSTOMER_MASTER_SQL = """
WITH a AS (
  SELECT 'email' AS kind, activityid, modifiedon, createdon, regardingobjectid AS r,
         CASE WHEN NOT directioncode THEN translate(trim(sender, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS email,
         NULL AS phone FROM crm_email
  UNION ALL SELECT 'task', activityid, modifiedon, createdon, regardingobjectid, NULL, NULL FROM crm_task
  UNION ALL SELECT 'phonecall', activityid, modifiedon, createdon, regardingobjectid, NULL, regexp_replace(phonenumber, '[^0-9]', '', 'g')
  FROM crm_phonecall),
l AS (SELECT *, r.Id AS id, r.Name AS name FROM a QUALIFY row_number() OVER (PARTITION BY kind, activityid ORDER BY modifiedon DESC) = 1),
n AS (SELECT id, name FROM l WHERE id IS NOT NULL AND name IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY modifiedon DESC, name) = 1)
SELECT l.id AS "customerId", any_value(n.name) AS name,
       coalesce(list_sort(list(DISTINCT l.name) FILTER (WHERE l.name <> '' AND l.name <> n.name)), []) AS other_names,
       coalesce(list_sort(list(DISTINCT email) FILTER (WHERE email <> '')), []) AS emails,
       coalesce(list_sort(list(DISTINCT phone) FILTER (WHERE phone <> '')), []) AS phones,
       min(createdon) AS first_contact, max(createdon) AS last_contact
FROM l LEFT JOIN n ON l.id = n.id WHERE l.id IS NOT NULL GROUP BY 1
"""


def activity_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities created on each day and those still open when it ended, by type."""
    return act.activity_backlog_daily(read_exports(spark, data_dir))


ACTIVITY_BACKLOG_DAILY_SQL = """
WITH a AS (
  SELECT 'email' AS kind, activityid, createdon, modifiedon, statecode FROM crm_email
  UNION ALL SELECT 'task', activityid, createdon, modifiedon, statecode FROM crm_task
  UNION ALL SELECT 'phonecall', activityid, createdon, modifiedon, statecode FROM crm_phonecall),
d AS (SELECT unnest(generate_series(min(createdon)::TIMESTAMP::DATE, greatest(max(createdon), max(modifiedon))::TIMESTAMP::DATE, INTERVAL 1 DAY))::DATE AS day FROM a),
k AS (SELECT unnest(['email', 'task', 'phonecall']) AS kind),
c AS (SELECT kind, activityid, min(createdon)::TIMESTAMP AS made FROM a GROUP BY 1, 2),
v AS (SELECT DISTINCT kind, activityid, modifiedon::TIMESTAMP AS since, statecode,
             lead(modifiedon::TIMESTAMP) OVER (PARTITION BY kind, activityid ORDER BY modifiedon) AS until
      FROM (SELECT DISTINCT kind, activityid, modifiedon, statecode FROM a)),
shut AS (SELECT d.day, v.kind, count(*) AS n FROM d JOIN v ON v.since < d.day + INTERVAL 1 DAY AND (v.until IS NULL OR v.until >= d.day + INTERVAL 1 DAY)
         JOIN c ON c.kind = v.kind AND c.activityid = v.activityid AND c.made < d.day + INTERVAL 1 DAY WHERE v.statecode <> 0 GROUP BY 1, 2),
born AS (SELECT made::DATE AS day, kind, count(*) AS n FROM c GROUP BY 1, 2)
SELECT k.kind AS activity_type, d.day, coalesce(born.n, 0)::BIGINT AS n_created,
       (coalesce(sum(born.n) OVER (PARTITION BY k.kind ORDER BY d.day), 0) - coalesce(shut.n, 0))::BIGINT AS n_open
FROM d CROSS JOIN k LEFT JOIN born ON born.day = d.day AND born.kind = k.kind LEFT JOIN shut ON shut.day = d.day AND shut.kind = k.kind
"""
