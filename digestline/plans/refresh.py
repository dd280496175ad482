"""The whole service in one run, and the upkeep of what it serves."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from digestline import schemas
from digestline.functions.times import ISO_PATTERN, ISO_SHAPE, format_run_ts
from digestline.operators import activities as act
from digestline.operators import inference, prompts
from digestline.plans.common import DEFAULT_RUN_TS
from digestline.plans.enrich import IMAGE_MODEL, model_store, summarize_prompts
from digestline.sources.exports import read_exports
from digestline.sources.sinks import run_once, write_once
from digestline.sources.tables import read_table
from digestline.sources.workspace import run_folder

DEFAULT_NOW = datetime(2024, 2, 15, tzinfo=timezone.utc)
FEEDBACK = ["Customer", "customerId", "n_messages", "GeneratedText", "imageUrl"]


def current_touchpoints(exports: DataFrame, run_ts: datetime) -> DataFrame:
    """The latest version of every activity as a touchpoint row, with ``reject_reason`` where it has no named customer."""
    latest = exports.groupBy("activity_type", "activityid").agg(
        F.max_by(F.struct(act.LINK, "subject", "description"), "modifiedon").alias("v")
    )
    link = F.col(f"v.{act.LINK}")
    reason = F.when(link.isNull(), F.lit(schemas.UNLINKED)).when(link["Name"].isNull(), F.lit(schemas.UNNAMED))
    return latest.select(
        "activity_type",
        F.lit(format_run_ts(run_ts)).alias("entryTime"),
        link["Id"].alias("customerId"),
        link["Name"].alias("regarding"),
        F.col("v.subject").alias("subject"),
        act.clean_description(F.col("v.description")).alias("description"),
        "activityid",
        reason.alias("reject_reason"),
    )


def refresh_feedback(
    exports: DataFrame,
    root: str,
    *,
    chat_factory: Callable[[], inference.ChatClient],
    image_factory: Callable[[], inference.ImageClient],
    store_root: str,
    run_ts: datetime = DEFAULT_RUN_TS,
    threads: int = 4,
) -> DataFrame:
    """From CRM exports to served feedback; ``root`` is the run's manifest.

    Stages in order, each a folder that is written once and skipped when it is
    there: ``activities``, ``touchpoints``, ``rejected_activities``, ``report``
    (read, used and rejected per type), ``prompts``, ``summaries``, ``images``,
    ``failed_names`` and ``feedback``, the served table that is returned. A run that
    was stopped goes on after its last finished stage, and answers that a stopped
    stage had already stored in ``store_root`` are not asked for again.
    """
    spark = exports.sparkSession
    rows = write_once(current_touchpoints(exports, run_ts), f"{root}/activities")
    used = rows.where("reject_reason IS NULL")
    touchpoints = write_once(used.select(*schemas.TOUCHPOINT_TABLE.fieldNames()), f"{root}/touchpoints")
    write_once(rows.where("reject_reason IS NOT NULL"), f"{root}/rejected_activities")
    read = exports.groupBy("activity_type").agg(F.count(F.lit(1)).alias("n_read"))
    counts = rows.groupBy("activity_type").agg(
        F.count_if(F.col("reject_reason").isNull()).alias("n_used"), F.count_if(F.col("reject_reason").isNotNull()).alias("n_rejected")
    )
    write_once(read.join(counts, "activity_type"), f"{root}/report")

    built = write_once(prompts.build_prompts(touchpoints), f"{root}/prompts")
    summaries = run_once(
        spark, f"{root}/summaries", lambda: summarize_prompts(built, chat_factory=chat_factory, store_root=store_root, threads=threads).drop("prompt")
    )
    illustrated = lambda: inference.illustrate(
        summaries.where("error IS NULL"), store_path=f"{store_root}/images", client_factory=image_factory, model=IMAGE_MODEL, threads=threads
    )
    images = run_once(spark, f"{root}/images", lambda: illustrated().select(*FEEDBACK, "error"))
    reason = lambda failed: failed.select("Customer", "customerId", F.col("error").alias("reject_reason"))
    empty = summaries.where("error IS NULL AND GeneratedText = ''").withColumn("error", F.lit(schemas.EMPTY_SUMMARY))
    failed = reason(summaries.where("error IS NOT NULL")).union(reason(empty)).union(reason(images.where("error IS NOT NULL")))
    write_once(failed, f"{root}/failed_names")
    return write_once(images.where("error IS NULL").select(*FEEDBACK), f"{root}/feedback")


def refresh_feedback_from_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    chat_factory: Callable[[], inference.ChatClient],
    image_factory: Callable[[], inference.ImageClient],
    store_root: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """A summary and an image for every customer name in the three CRM exports."""
    return refresh_feedback(
        read_exports(spark, data_dir),
        root or run_folder(spark, "refresh_feedback"),
        chat_factory=chat_factory,
        image_factory=image_factory,
        store_root=store_root or model_store(spark),
    )


def link_expired(url: Column, now: datetime) -> Column:
    """True when a signed link's ``se`` parameter names a time at or before ``now``; a link without one never expires."""
    stamp = F.try_url_decode(F.regexp_extract(url, "[?&]se=([^&#]*)", 1))
    ends = F.when(stamp.rlike(ISO_SHAPE), F.try_to_timestamp(stamp, F.lit(ISO_PATTERN)))
    return F.coalesce(ends <= F.lit(now), F.lit(False))


def renew_images(
    feedback: DataFrame,
    root: str,
    *,
    image_factory: Callable[[], inference.ImageClient],
    store_root: str,
    now: datetime = DEFAULT_NOW,
    threads: int = 4,
) -> DataFrame:
    """Served feedback with new images where the link is missing or expired; written to ``root`` and returned.

    Every row stays, in ``old_url`` with the link it had; ``due`` tells which needed
    a new one. Each distinct summary is sent once. An image in the store whose own
    link has expired is generated again, so a rerun calls only for what is due then.
    """
    renew = lambda: _renewed(feedback, image_factory, store_root, now, threads)
    return run_once(feedback.sparkSession, f"{root}/feedback", renew)


def _renewed(feedback: DataFrame, image_factory: Callable[[], inference.ImageClient], store_root: str, now: datetime, threads: int) -> DataFrame:
    missing = F.coalesce(F.col("imageUrl") == "", F.lit(True))
    has_text = F.coalesce(F.col("GeneratedText") != "", F.lit(False))
    rows = feedback.select(
        "Customer", "customerId", "GeneratedText", F.col("imageUrl").alias("old_url"), (has_text & (missing | link_expired(F.col("imageUrl"), now))).alias("due")
    )
    renewed = inference.illustrate(
        rows.where("due").select("GeneratedText").distinct(),
        store_path=f"{store_root}/images", client_factory=image_factory, model=IMAGE_MODEL, threads=threads,
        usable=~link_expired(F.col("imageUrl"), now),
    ).select("GeneratedText", F.struct(F.when(F.col("error").isNull(), F.col("imageUrl")).alias("url"), "error").alias("new"), F.lit(True).alias("due"))
    out = rows.join(renewed, ["GeneratedText", "due"], "left")
    out = out.select("Customer", "customerId", "GeneratedText", "old_url", "due", F.coalesce("new.url", "old_url").alias("imageUrl"), F.col("new.error").alias("error"))
    return out


def renew_expired_images(
    spark: SparkSession,
    data_dir: str,
    *,
    image_factory: Callable[[], inference.ImageClient],
    now: datetime = DEFAULT_NOW,
    store_root: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """The served feedback table with every due image generated anew."""
    root, store_root = root or run_folder(spark, "renew_images"), store_root or model_store(spark)
    return renew_images(read_table(spark, data_dir, "generated_text"), root, image_factory=image_factory, store_root=store_root, now=now)
