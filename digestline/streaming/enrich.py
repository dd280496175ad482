"""Re-enriching customers as their new topic-1 events arrive.

Every micro-batch lands its decodable events, finds the display names they
touch, rebuilds those names' prompts from the touchpoint table plus all
events landed so far, and runs them through the model stages. Prompts that
did not change hit the answer store and cost no call.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digestline import schemas
from digestline.operators import events as ev
from digestline.operators import inference
from digestline.operators.prompts import build_prompts
from digestline.plans.enrich import enrich_prompts
from digestline.sources.tables import read_table, read_table_stream
from digestline.sources.workspace import run_folder
from digestline.streaming.common import batch_folder, read_batches, run_on_new_events, write_batch

TOUCHPOINT_COLUMNS = schemas.TOUCHPOINT_BODY_FIELDS + ["activityid"]


def stream_enrich(
    events: DataFrame,
    table: DataFrame,
    root: str,
    *,
    chat_factory: Callable[[], inference.ChatClient],
    image_factory: Callable[[], inference.ImageClient],
    processing_time: str | None = None,
):
    """Run the re-enrichment over a topic-1 stream; see the module docstring.

    A micro-batch that failed goes on from its last finished stage.
    """
    spark = table.sparkSession

    def write(new: DataFrame, batch_id: int) -> None:
        write_batch(ev.landed_touchpoints(new).select(*TOUCHPOINT_COLUMNS), f"{root}/landed", batch_id)
        landed = spark.read.schema(schemas.TOUCHPOINT_TABLE).parquet(batch_folder(f"{root}/landed", batch_id))
        touched = landed.where(F.col("regarding").isNotNull()).select("regarding").distinct()
        so_far = spark.read.schema(schemas.TOUCHPOINT_TABLE).parquet(f"{root}/landed").select(*TOUCHPOINT_COLUMNS)
        history = table.select(*TOUCHPOINT_COLUMNS).unionByName(so_far).join(touched, "regarding", "left_semi")
        published = enrich_prompts(
            build_prompts(history), batch_folder(f"{root}/runs", batch_id), chat_factory=chat_factory,
            image_factory=image_factory, store_root=f"{root}/store",
        )
        write_batch(published, f"{root}/feedback", batch_id)

    return run_on_new_events(events, root, write, processing_time)


def stream_enrich_feedback(
    spark: SparkSession,
    data_dir: str,
    *,
    chat_factory: Callable[[], inference.ChatClient],
    image_factory: Callable[[], inference.ImageClient],
    root: str | None = None,
) -> DataFrame:
    """Fresh feedback for every name that received topic-1 events, per micro-batch."""
    root = root or run_folder(spark, "stream_enrich_feedback")
    stream_enrich(
        read_table_stream(spark, data_dir, "touchpoint_stream"),
        read_table(spark, data_dir, "activity_touchpoints"),
        root,
        chat_factory=chat_factory,
        image_factory=image_factory,
    )
    return read_batches(spark, f"{root}/feedback", schemas.FEEDBACK_FIELDS, schemas.FEEDBACK_TABLE)
