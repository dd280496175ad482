"""Answering feedback requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digestline import schemas
from digestline.operators import feedback as fb
from digestline.plans.feedback_jobs import LOOKUP_BUCKETS, LOOKUP_FEEDBACK_SQL, feedback_table, read_lookup_table, write_lookup_table
from digestline.sources.sinks import committed
from digestline.sources.tables import read_table_stream
from digestline.sources.workspace import run_folder
from digestline.streaming.common import read_batches, run_available_now, write_batch

ANSWER_COLUMNS = ["request_id", "customerId", "found", "Customer", "GeneratedText", "imageUrl"]


def answer_stream(
    requests: DataFrame, table_path: str, root: str, buckets: int = LOOKUP_BUCKETS, processing_time: str | None = None
):
    """Answers by-id requests from the lookup table stored at ``table_path``.

    A micro-batch reads only the buckets that its ids fall into. Its answers
    are written once, also when it is replayed after a failure.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        asked = fb.by_id_requests(batch)
        needed = asked.select(fb.lookup_bucket(F.col("customerId"), buckets).alias("bucket")).distinct().collect()
        stored = read_lookup_table(batch.sparkSession, table_path).where(F.col("bucket").isin([row.bucket for row in needed]))
        write_batch(fb.answer_requests(asked, stored), f"{root}/answers", batch_id)

    return run_available_now(requests.writeStream.foreachBatch(sink), f"{root}/checkpoint", processing_time)


def stream_lookup_feedback(spark: SparkSession, data_dir: str, root: str | None = None, table_path: str | None = None) -> DataFrame:
    """Answers to by-id requests from the stored lookup table, which is written first where there is none."""
    root = root or run_folder(spark, "stream_lookup_feedback")
    table_path = table_path or f"{root}/lookup"
    if not committed(spark, table_path):
        write_lookup_table(fb.first_feedback(feedback_table(spark, data_dir)).drop("n_rows"), table_path, mode="append")
    answer_stream(read_table_stream(spark, data_dir, "feedback_requests"), table_path, root)
    return read_batches(spark, f"{root}/answers", ANSWER_COLUMNS, schemas.FEEDBACK_ANSWER)


STREAM_LOOKUP_FEEDBACK_SQL = LOOKUP_FEEDBACK_SQL
