"""Enrichment jobs: summaries, illustrations and the feedback they publish.

The model clients come from the caller as zero-argument factories that
each task calls once; ``HttpChatClient`` and ``HttpImageClient`` in
``digestline.operators.inference`` speak the OpenAI-compatible HTTP API.
Answers are stored under ``store_root`` keyed by request hash, so a rerun
with the same store calls only for prompts without a stored success.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digestline import schemas
from digestline.functions.codec import decode_body, encode_body
from digestline.operators import inference, parts, prompts
from digestline.operators.batching import assign_batches
from digestline.plans.common import MAX_BATCH_BYTES, MAX_EVENT_BYTES
from digestline.sources import sinks
from digestline.sources.tables import read_table
from digestline.sources.workspace import checkpoint_root, run_folder

CHAT_MODEL = "gpt-35-turbo"
IMAGE_MODEL = "dall-e-3"
MAX_PROMPT_CHARS = 12_000
SUMMARY_COLUMNS = ["regarding", "Customer", "customerId", "n_messages", "GeneratedText", "error"]


def model_store(spark: SparkSession) -> str:
    """Where answers are kept by default: one folder for all runs, so that none is asked for twice."""
    return f"{checkpoint_root(spark)}/digestline/model_store"


def summarize_prompts(
    prompt_rows: DataFrame,
    *,
    chat_factory: Callable[[], inference.ChatClient],
    store_root: str,
    model: str = CHAT_MODEL,
    max_tokens: int = 100,
    partitions: int | None = None,
    threads: int = 4,
) -> DataFrame:
    return inference.summarize(
        prompt_rows,
        store_path=f"{store_root}/summaries",
        client_factory=chat_factory,
        model=model,
        max_tokens=max_tokens,
        partitions=partitions,
        threads=threads,
    )


def summarize(
    spark: SparkSession,
    data_dir: str,
    *,
    chat_factory: Callable[[], inference.ChatClient],
    store_root: str | None = None,
    model: str = CHAT_MODEL,
    max_tokens: int = 100,
    partitions: int | None = None,
    threads: int = 4,
) -> DataFrame:
    """One chat call per display-name prompt; per-row ``error`` instead of job failure."""
    store_root = store_root or model_store(spark)
    built = prompts.build_prompts(read_table(spark, data_dir, "activity_touchpoints"))
    built = sinks.write_then_read(built, f"{run_folder(spark, 'summarize')}/prompts")
    out = summarize_prompts(
        built, chat_factory=chat_factory, store_root=store_root, model=model, max_tokens=max_tokens,
        partitions=partitions, threads=threads,
    )
    return out.select(*SUMMARY_COLUMNS)


def summarize_in_parts(
    spark: SparkSession,
    data_dir: str,
    *,
    chat_factory: Callable[[], inference.ChatClient],
    store_root: str | None = None,
    root: str | None = None,
    max_chars: int = MAX_PROMPT_CHARS,
    model: str = CHAT_MODEL,
    max_tokens: int = 100,
    threads: int = 4,
) -> DataFrame:
    """One summary per display name; histories over ``max_chars`` are summarised in parts first.

    Rerun with the same ``root``, a run that was stopped goes on after its last
    finished stage; answers are kept in ``store_root`` for every run.
    """
    store_root = store_root or model_store(spark)
    table = read_table(spark, data_dir, "activity_touchpoints").where(F.col("regarding").isNotNull())
    messages = table.select("regarding", F.col("activityid").alias("id"), F.coalesce("description", F.lit("")).alias("text"))
    found = parts.summarize_in_parts(
        messages,
        root or run_folder(spark, "summarize_in_parts"),
        max_chars=max_chars,
        summarize=lambda prompts: summarize_prompts(
            prompts, chat_factory=chat_factory, store_root=store_root, model=model, max_tokens=max_tokens, threads=threads
        ),
    )
    return prompts.name_groups(table).join(found, "regarding").select(
        "regarding", "customerId", "n_messages", "n_parts", "GeneratedText", "error"
    )


def illustrate(
    spark: SparkSession,
    data_dir: str,
    *,
    image_factory: Callable[[], inference.ImageClient],
    store_root: str | None = None,
    model: str = IMAGE_MODEL,
    size: str = "1024x1024",
    partitions: int | None = None,
    threads: int = 4,
) -> DataFrame:
    """One image per stored summary with text; the first URL or a per-row error."""
    store_root = store_root or model_store(spark)
    table = read_table(spark, data_dir, "generated_text")
    out = inference.illustrate(
        table, store_path=f"{store_root}/images", client_factory=image_factory, model=model, size=size,
        partitions=partitions, threads=threads,
    )
    return out.select("Customer", "customerId", "GeneratedText", "imageUrl", "error")


def feedback_events(
    summaries_with_images: DataFrame, root: str, max_event_bytes: int, max_batch_bytes: int, shards: int = 8
) -> DataFrame:
    """Encode feedback rows as topic-2 events, batch and publish them; returns what was published."""
    limit = min(max_event_bytes, max_batch_bytes)  # an event must also fit into a batch of its own
    body = encode_body(*schemas.FEEDBACK_FIELDS)
    rows = summaries_with_images.withColumn("_body", body).withColumn("bytes", F.octet_length("_body"))
    oversized = rows.where(F.col("bytes") > limit).drop("_body", "bytes").withColumn(
        "reject_reason", F.lit(schemas.OVERSIZED)
    )
    sinks.write_once(oversized, f"{root}/oversized")
    events = rows.where(F.col("bytes") <= limit).select(
        F.col("_group").alias("key"), F.encode("_body", "UTF-8").alias("value"), "bytes"
    )
    events = assign_batches(events, key="key", size="bytes", order=["key", "value"], shards=shards, max_batch_bytes=max_batch_bytes)
    topic = f"{root}/topic"
    if not sinks.committed(events.sparkSession, topic):
        sinks.publish_events(events, sinks.Topic(path=topic))
    published = events.sparkSession.read.schema(events.select(*sinks.EVENT_COLUMNS).schema).parquet(topic)
    decoded = decode_body(F.col("value"), schemas.FEEDBACK_BODY)
    return published.select(*[decoded[f].alias(f) for f in schemas.FEEDBACK_FIELDS])


def enrich_prompts(
    built: DataFrame,
    root: str,
    *,
    chat_factory: Callable[[], inference.ChatClient],
    image_factory: Callable[[], inference.ImageClient],
    store_root: str,
    chat_model: str = CHAT_MODEL,
    image_model: str = IMAGE_MODEL,
    max_tokens: int = 100,
    max_event_bytes: int = MAX_EVENT_BYTES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    partitions: int | None = None,
    threads: int = 4,
) -> DataFrame:
    """Summarise, illustrate and publish; failed or empty groups go to a quarantine.

    Every stage is written once below ``root``: a second run with the same
    ``root`` goes on after the last stage that was finished.
    """
    spark = built.sparkSession
    # The prompts are built once; every later step reads the written rows.
    built = sinks.write_once(built, f"{root}/prompts")
    # Each stage is read back from what it wrote, so later actions never
    # repeat a model call.
    summaries = sinks.run_once(spark, f"{root}/summaries", lambda: summarize_prompts(
        built, chat_factory=chat_factory, store_root=store_root, model=chat_model, max_tokens=max_tokens,
        partitions=partitions, threads=threads,
    ))
    failed_text = summaries.where(F.col("error").isNotNull()).select(
        "regarding", "Customer", "customerId", "n_messages", F.col("error").alias("reject_reason")
    )
    ok = summaries.where(F.col("error").isNull()).drop("error")
    images = sinks.run_once(spark, f"{root}/images", lambda: inference.illustrate(
        ok, store_path=f"{store_root}/images", client_factory=image_factory, model=image_model,
        partitions=partitions, threads=threads,
    ))
    failed_image = images.where(F.col("error").isNotNull()).select(
        "regarding", "Customer", "customerId", "n_messages", F.col("error").alias("reject_reason")
    )
    sinks.write_once(failed_text.unionByName(failed_image), f"{root}/quarantine")
    good = images.where(F.col("error").isNull()).select(
        F.coalesce("regarding", F.lit("")).alias("_group"), *schemas.FEEDBACK_FIELDS
    )
    return feedback_events(good, root, max_event_bytes, max_batch_bytes)


def enrich_feedback(
    spark: SparkSession,
    data_dir: str,
    *,
    chat_factory: Callable[[], inference.ChatClient],
    image_factory: Callable[[], inference.ImageClient],
    store_root: str | None = None,
    max_event_bytes: int = MAX_EVENT_BYTES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    partitions: int | None = None,
    threads: int = 4,
) -> DataFrame:
    """Summaries and images for every display-name group, published as feedback events."""
    root = run_folder(spark, "enrich_feedback")
    store_root = store_root or model_store(spark)
    built = prompts.build_prompts(read_table(spark, data_dir, "activity_touchpoints"))
    return enrich_prompts(
        built, root, chat_factory=chat_factory, image_factory=image_factory, store_root=store_root,
        max_event_bytes=max_event_bytes, max_batch_bytes=max_batch_bytes,
        partitions=partitions, threads=threads,
    )


def feedback_pipeline(
    spark: SparkSession,
    data_dir: str,
    *,
    chat_factory: Callable[[], inference.ChatClient],
    image_factory: Callable[[], inference.ImageClient],
    store_root: str | None = None,
) -> DataFrame:
    """The whole enrichment: read the touchpoint table, roll up and build prompts,
    summarise, illustrate, shape, encode, batch and publish the feedback events."""
    return enrich_feedback(spark, data_dir, chat_factory=chat_factory, image_factory=image_factory, store_root=store_root)
