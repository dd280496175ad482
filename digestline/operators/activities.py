"""Ingest-side operators over the unioned CRM activities.

Input is the union of the exports with an ``activity_type`` column and the
link struct ``regardingobjectid{Id, Name, LogicalName}``.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from digestline import schemas
from digestline.functions.codec import encode_body
from digestline.functions.text import fill_missing_text, strip_html
from digestline.functions.times import format_run_ts, utc_day, utc_month
from digestline.operators.timelines import first_after

LINK = "regardingobjectid"


def is_linked(link: str = LINK) -> Column:
    return F.col(link).isNotNull()


def linked_activities(activities: DataFrame) -> DataFrame:
    """Activities with a customer link; the link's type is not checked."""
    return activities.where(is_linked())


def clean_description(description: Column) -> Column:
    """Description as published: '' for NULL, else with tags removed."""
    return strip_html(fill_missing_text(description))


def touchpoint_columns(run_ts: datetime | None = None, style: str = "iso") -> list[Column]:
    """Touchpoint fields of one activity row, in published order."""
    return [
        F.lit(format_run_ts(run_ts, style)).alias("entryTime"),
        F.col(f"{LINK}.Id").alias("customerId"),
        F.col(f"{LINK}.Name").alias("regarding"),
        F.col("subject"),
        clean_description(F.col("description")).alias("description"),
    ]


def to_touchpoints(activities: DataFrame, run_ts: datetime | None = None, style: str = "iso") -> DataFrame:
    """One touchpoint row per linked activity row, repeats kept."""
    return linked_activities(activities).select(
        "activityid", "activity_type", *touchpoint_columns(run_ts, style)
    )


def classify_activities(
    activities: DataFrame, run_ts: datetime | None = None, max_event_bytes: int = 1_048_576, style: str = "iso"
) -> DataFrame:
    """Every activity row with its event body and a ``reject_reason``.

    The reason is 'unlinked' without a link, 'oversized' when the body is
    larger than ``max_event_bytes``, else NULL (the row is published).
    """
    body = encode_body(*touchpoint_columns(run_ts, style))
    out = activities.withColumn("body", F.when(is_linked(), body)).withColumn("body_bytes", F.octet_length("body"))
    reason = F.when(~is_linked(), F.lit(schemas.UNLINKED)).when(
        F.col("body_bytes") > F.lit(max_event_bytes), F.lit(schemas.OVERSIZED)
    )
    return out.withColumn("reject_reason", reason)


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Quarantine rows: the input columns plus ``reject_reason``."""
    return classified.where(F.col("reject_reason").isNotNull()).drop("body", "body_bytes")


def published_events(classified: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Events to publish: key = activityid, UTF-8 body, size, type."""
    return classified.where(F.col("reject_reason").isNull()).select(
        F.col("activityid").alias("key"),
        F.encode(F.col("body"), "UTF-8").alias("value"),
        F.col("body_bytes").alias("bytes"),
        "activity_type",
        *extra,
    )


def strip_descriptions(activities: DataFrame) -> DataFrame:
    """Descriptions with tags removed; NULL stays NULL."""
    return activities.select("activityid", "activity_type", strip_html(F.col("description")).alias("description"))


def activity_counts(activities: DataFrame) -> DataFrame:
    """Rows read per type, linked and unlinked, plus an 'all' total row."""
    per_type = activities.groupBy("activity_type").agg(
        F.count(F.lit(1)).alias("n_read"),
        F.count_if(is_linked()).alias("n_linked"),
        F.count_if(~is_linked()).alias("n_unlinked"),
    )
    numbers = ["n_read", "n_linked", "n_unlinked"]
    total = per_type.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in numbers])  # one row, also without activities
    return per_type.unionByName(total.select(F.lit("all").alias("activity_type"), *numbers))


def validate_exports(activities: DataFrame) -> DataFrame:
    """Per type: repeats, extra versions, missing links and text, bad dates.

    Rows equal in (activityid, modifiedon) are copies of one another, so
    whole-row repeats are counted on those two columns instead of hashing
    every column. One scan feeds one aggregation per version key that
    carries only counts and flags, never the text itself.
    """
    per_version = activities.groupBy("activity_type", "activityid", "modifiedon").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~is_linked()).alias("unlinked"),
        F.count_if(is_linked() & F.col(f"{LINK}.Name").isNull()).alias("unnamed"),
        F.count_if(F.col("subject").isNull()).alias("null_subject"),
        F.count_if(F.col("description").isNull()).alias("null_description"),
        F.count_if(F.col("modifiedon") < F.col("createdon")).alias("bad_dates"),
    )
    per_type = per_version.groupBy("activity_type").agg(
        F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.count_distinct("activityid").alias("n_activities"),
        F.sum("unlinked").alias("n_unlinked"),
        F.sum("unnamed").alias("n_unnamed"),
        F.sum("null_subject").alias("n_null_subject"),
        F.sum("null_description").alias("n_null_description"),
        F.sum("bad_dates").alias("n_bad_dates"),
    )
    types = activities.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, schemas.ACTIVITY_TYPES))).alias("activity_type"))
    return types.join(per_type, "activity_type", "left").na.fill(0).select(
        "activity_type",
        F.col("n_rows").cast("long").alias("n_rows"),
        "n_activities",
        (F.col("n_rows") - F.col("n_versions")).cast("long").alias("n_exact_repeats"),
        (F.col("n_versions") - F.col("n_activities")).cast("long").alias("n_versions_extra"),
        *[F.col(c).cast("long").alias(c) for c in ("n_unlinked", "n_unnamed", "n_null_subject", "n_null_description", "n_bad_dates")],
    )


def link_target_report(activities: DataFrame) -> DataFrame:
    """What each activity links to: LogicalName, 'unlinked' or 'unknown'."""
    target = (
        F.when(~is_linked(), F.lit("unlinked"))
        .when(F.col(f"{LINK}.LogicalName").isNull(), F.lit("unknown"))
        .otherwise(F.col(f"{LINK}.LogicalName"))
    )
    return (
        activities.withColumn("target", target)
        .groupBy("activity_type", "target")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.col(f"{LINK}.Id")).alias("n_ids"))
    )


def activity_mix_by_customer(activities: DataFrame) -> DataFrame:
    """Distinct activities per type and creation span for each linked customer id.

    Distinct activities are found first on (customer, type, activity), which
    spreads a heavy customer over many keys, then counted per customer.
    """
    linked = activities.where(is_linked() & F.col(f"{LINK}.Id").isNotNull()).select(
        F.col(f"{LINK}.Id").alias("customerId"), "activity_type", "activityid", "createdon"
    )
    per_activity = linked.groupBy("customerId", "activity_type", "activityid").agg(
        F.min("createdon").alias("first_created"), F.max("createdon").alias("last_created")
    )
    return per_activity.groupBy("customerId").agg(
        F.count_if(F.col("activity_type") == "email").alias("n_email"),
        F.count_if(F.col("activity_type") == "task").alias("n_task"),
        F.count_if(F.col("activity_type") == "phonecall").alias("n_phonecall"),
        F.min("first_created").alias("first_created"),
        F.max("last_created").alias("last_created"),
    )


def monthly_activity_trend(activities: DataFrame) -> DataFrame:
    """Distinct activities per UTC month of first creation and type."""
    per_activity = activities.groupBy("activity_type", "activityid").agg(
        F.min("createdon").alias("created"), F.max(is_linked().cast("int")).alias("linked")
    )
    return (
        per_activity.withColumn("month", utc_month(F.col("created")))
        .groupBy("month", "activity_type")
        .agg(F.count(F.lit(1)).alias("n_activities"), F.count_if(F.col("linked") == 1).alias("n_linked"))
    )


def latest_versions(activities: DataFrame) -> DataFrame:
    """Current version of each (activity_type, activityid) and its version count.

    The latest is picked with a partial aggregate (``max_by``), which a
    heavily edited activity cannot skew; copies share (activityid,
    modifiedon), so versions are counted on the key columns alone.
    """
    content = F.struct(
        F.col("modifiedon"),
        F.col("statecode"),
        F.col("subject"),
        F.col("description"),
        F.col(f"{LINK}.Id").alias("customerId"),
        F.col(f"{LINK}.Name").alias("regarding"),
    )
    key = ["activity_type", "activityid"]
    latest = activities.groupBy(*key).agg(F.max_by(content, "modifiedon").alias("v"))
    # Version counts need only the key columns; both sides come out
    # partitioned by the key, so the join adds no shuffle of the content.
    n_versions = (
        activities.select(*key, "modifiedon").distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("n_versions"))
    )
    return latest.join(n_versions, key).select(
        "activity_type",
        "activityid",
        "v.modifiedon",
        "v.statecode",
        "v.subject",
        "v.description",
        "v.customerId",
        "v.regarding",
        "n_versions",
    )


def latest_export_rows(export: DataFrame, *columns: str) -> DataFrame:
    """The named columns of the latest version (greatest ``modifiedon``) of each activity of one export."""
    return export.groupBy("activityid").agg(F.max_by(F.struct(*columns), "modifiedon").alias("_r")).select("activityid", "_r.*")


def contact_episodes(exports: dict[str, DataFrame], gap_days: int = 7) -> DataFrame:
    """Each customer's activities grouped into episodes: a pause longer than ``gap_days`` starts a new one.

    Activities in one stretch of ``gap_days`` always share an episode, so they
    are added up first. Only one row per customer and stretch is then put in
    order, however many activities a customer has.
    """
    parts = [
        latest_export_rows(export, LINK, "createdon", "statecode").where(F.col(f"{LINK}.Id").isNotNull()).select(
            F.col(f"{LINK}.Id").alias("customerId"), "createdon", "statecode", F.lit(kind).alias("kind")
        )
        for kind, export in exports.items()
    ]
    gap = F.lit(gap_days * 86_400_000_000)
    counts = [F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in exports]
    stretches = reduce(DataFrame.unionByName, parts).groupBy("customerId", F.floor(F.unix_micros("createdon") / gap).alias("stretch")).agg(
        F.min("createdon").alias("started_at"), F.max("createdon").alias("ended_at"), *counts, F.count_if(F.col("statecode") == 0).alias("n_open")
    )
    in_order = Window.partitionBy("customerId").orderBy("stretch")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    starts = stretches.withColumn("starts", F.coalesce((pause > gap).cast("long"), F.lit(1).cast("long")))
    numbered = starts.withColumn("episode_no", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    totals = [F.sum(name).alias(name) for name in (*(f"n_{kind}" for kind in exports), "n_open")]
    return numbered.groupBy("customerId", "episode_no").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *totals
    )


UNKNOWN_DURATION = -1


def call_duration_stats(phonecalls: DataFrame) -> DataFrame:
    """Per linked customer id: calls, unknown durations, minutes and direction, latest versions only.

    A duration of -1 (or NULL) means unknown and is left out of the minutes.
    """
    calls = latest_export_rows(phonecalls, LINK, "actualdurationminutes", "directioncode").where(is_linked() & F.col(f"{LINK}.Id").isNotNull())
    minutes = F.col("actualdurationminutes")
    known = minutes.isNotNull() & (minutes != F.lit(UNKNOWN_DURATION))
    return calls.groupBy(F.col(f"{LINK}.Id").alias("customerId")).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(~known).alias("n_unknown_duration"),
        F.sum(F.when(known, minutes)).cast("long").alias("total_minutes"),
        F.avg(F.when(known, minutes)).alias("avg_minutes"),
        F.max(F.when(known, minutes)).alias("max_minutes"),
        F.count_if(F.col("directioncode") == F.lit(False)).alias("n_inbound"),
        F.count_if(F.col("directioncode") == F.lit(True)).alias("n_outbound"),
    )


def task_completion_report(tasks: DataFrame, as_of) -> DataFrame:
    """Per task priority: completed, cancelled and open tasks, and open tasks past due at ``as_of``."""
    latest = latest_export_rows(tasks, "prioritycode", "statecode", "scheduledend", "percentcomplete")
    as_of_c = F.lit(as_of).cast("timestamp")
    return latest.groupBy("prioritycode").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.count_if(F.col("statecode") == 1).alias("n_completed"),
        F.count_if(F.col("statecode") == 2).alias("n_cancelled"),
        F.count_if(F.col("statecode") == 0).alias("n_open"),
        F.count_if((F.col("statecode") == 0) & (F.col("scheduledend") < as_of_c)).alias("n_overdue"),
        F.avg("percentcomplete").alias("avg_percent_complete"),
    )


def email_response_times(emails: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Per incoming email (current version, linked): the first outgoing email to the same customer after it."""
    latest = latest_export_rows(emails, LINK, "createdon", "directioncode").where(is_linked() & F.col(f"{LINK}.Id").isNotNull()).select(
        "activityid", F.col(f"{LINK}.Id").alias("customerId"), "createdon", "directioncode"
    )
    incoming = latest.where(F.col("directioncode") == F.lit(False)).select("activityid", "customerId", F.col("createdon").alias("received_at"))
    outgoing = latest.where(F.col("directioncode") == F.lit(True)).select("customerId", F.col("createdon").alias("sent_at"))
    answered = first_after(
        incoming, outgoing, key="customerId", row_id="activityid", row_time="received_at", event_time="sent_at",
        bucket_seconds=bucket_seconds,
    )
    return answered.select(
        "activityid",
        "customerId",
        "received_at",
        F.col("first_after").alias("first_reply_at"),
        ((F.unix_micros("first_after") - F.unix_micros("received_at")) / F.lit(60_000_000)).alias("response_minutes"),
    )


def customer_master(exports: dict[str, DataFrame]) -> DataFrame:
    """One row per linked customer id: current and other names, email addresses, phone numbers, first and last contact.

    Only the latest version of each activity counts. The current name is that
    of the latest activity with a name. Addresses are the senders of incoming
    emails, numbers those of phone calls, reduced to their digits.
    """
    none = F.lit(None).cast("string")
    sender = F.translate(F.trim("sender"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    contact = {
        "email": (["sender", "directioncode"], F.when(~F.col("directioncode"), sender), none),
        "phonecall": (["phonenumber"], none, F.regexp_replace("phonenumber", "[^0-9]", "")),
    }
    parts = []
    for kind, export in exports.items():
        columns, email, phone = contact.get(kind, ([], none, none))
        rows = latest_export_rows(export, LINK, "createdon", F.col("modifiedon").alias("changed"), *columns)
        parts.append(
            rows.where(F.col(f"{LINK}.Id").isNotNull()).select(
                F.col(f"{LINK}.Id").alias("customerId"), F.col(f"{LINK}.Name").alias("name"), "createdon", "changed",
                email.alias("email"), phone.alias("phone"),
            )
        )
    newest_name = F.min(F.when(F.col("name").isNotNull(), F.struct(-F.unix_micros("changed"), "name")))
    values = {c: F.array_sort(F.collect_set(F.when(F.col(c) != "", F.col(c)))) for c in ("name", "email", "phone")}
    per_customer = reduce(DataFrame.unionByName, parts).groupBy("customerId").agg(
        newest_name["name"].alias("name"),
        values["name"].alias("names"),
        values["email"].alias("emails"),
        values["phone"].alias("phones"),
        F.min("createdon").alias("first_contact"),
        F.max("createdon").alias("last_contact"),
    )
    others = F.filter("names", lambda n: n != F.col("name"))
    return per_customer.select("customerId", "name", others.alias("other_names"), "emails", "phones", "first_contact", "last_contact")


def activity_backlog_daily(activities: DataFrame) -> DataFrame:
    """Per activity type and UTC date: activities created, and those open when the day ended.

    An activity is open from its first creation until a version says
    otherwise. Versions are reduced to one per activity and day, then to
    changes of the number of open activities, which are added up by date.
    """
    key = ["activity_type", "activityid"]
    daily = activities.groupBy(*key, utc_day(F.col("modifiedon")).alias("changed")).agg(
        F.max_by(F.col("statecode") == 0, "modifiedon").alias("open"), F.min("createdon").alias("createdon")
    )
    same = Window.partitionBy(*key)
    by_day = same.orderBy("changed")
    daily = daily.withColumn("created", utc_day(F.min("createdon").over(same)))
    # A version from before the creation takes effect on the day of creation.
    daily = daily.withColumn("day", F.greatest("changed", "created"))
    last_of_day = daily.withColumn("next", F.lead("day").over(by_day)).where(F.col("next").isNull() | (F.col("next") > F.col("day")))
    was_open = F.lag("open").over(by_day)
    changes = last_of_day.select(
        "activity_type", "day", "created", was_open.isNull().alias("first"),
        (F.col("open").cast("long") - F.coalesce(was_open, F.lit(True)).cast("long")).alias("change"),
    )
    born = F.struct(F.col("created").alias("day"), F.lit(1).cast("long").alias("n_created"), F.lit(1).cast("long").alias("change"))
    changed = F.struct(F.col("day"), F.lit(0).cast("long").alias("n_created"), F.col("change"))
    moves = changes.select("activity_type", F.explode(F.when(F.col("first"), F.array(born, changed)).otherwise(F.array(changed))).alias("m"))
    per_day = moves.groupBy("activity_type", "m.day").agg(F.sum("m.n_created").alias("n_created"), F.sum("m.change").alias("change"))
    span = activities.agg(F.min("createdon").alias("low"), F.greatest(F.max("createdon"), F.max("modifiedon")).alias("high"))
    dates = span.where(F.col("low").isNotNull()).select(F.explode(F.sequence(utc_day(F.col("low")), utc_day(F.col("high")))).alias("day"))
    calendar = dates.select(F.explode(F.array(*map(F.lit, schemas.ACTIVITY_TYPES))).alias("activity_type"), "day")
    so_far = Window.partitionBy("activity_type").orderBy("day")
    return calendar.join(per_day, ["activity_type", "day"], "left").select(
        "activity_type",
        "day",
        F.coalesce("n_created", F.lit(0)).cast("long").alias("n_created"),
        F.coalesce(F.sum("change").over(so_far), F.lit(0)).cast("long").alias("n_open"),
    )
