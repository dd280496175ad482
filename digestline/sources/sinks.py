"""Sinks: tables, quarantines, topic folders and JSON-lines exports."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_quarantine(rejects: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Rejected rows keep all their input columns plus ``reject_reason``."""
    if "reject_reason" not in rejects.columns:
        raise ValueError("quarantine rows need a reject_reason column")
    write_table(rejects, path, mode)


@dataclass(frozen=True)
class Topic:
    """Where events go: a folder of Parquet files, or a Kafka topic.

    A folder topic stores ``key``, ``value`` and the batch columns. A Kafka
    topic needs the connector on the classpath and takes its options
    (``kafka.bootstrap.servers``, ``topic`` and any security settings) from
    the caller.
    """

    path: str | None = None
    kafka_options: dict[str, str] = field(default_factory=dict)


EVENT_COLUMNS = ["key", "value", "shard", "batch_no"]


def publish_events(events: DataFrame, topic: Topic, extra_columns: list[str] | None = None) -> None:
    """Append encoded events (``key`` STRING, ``value`` BINARY) to a topic."""
    if topic.kafka_options:
        events.select("key", "value").write.format("kafka").options(**topic.kafka_options).save()
        return
    if topic.path is None:
        raise ValueError("topic needs a path or Kafka options")
    cols = EVENT_COLUMNS + list(extra_columns or [])
    events.select(*cols).write.mode("append").partitionBy("shard").parquet(topic.path)


def publish_then_read(events: DataFrame, topic: Topic, extra_columns: list[str] | None = None) -> DataFrame:
    """Publish to a folder topic and return the published rows as written."""
    cols = EVENT_COLUMNS + list(extra_columns or [])
    publish_events(events, topic, extra_columns)
    return events.sparkSession.read.schema(events.select(*cols).schema).parquet(topic.path)



def write_json_lines(df: DataFrame, path: str) -> None:
    """UTF-8 JSON lines with every field written, NULLs included."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("encoding", "UTF-8").json(path)


def _found(error: AnalysisException) -> bool:
    """False when the error says that the path does not exist."""
    return error.getCondition() != "PATH_NOT_FOUND"


def committed(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException as error:
        if _found(error):
            raise
        return False


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows written to ``path``, or none before the first write.

    Any other failure is raised: what cannot be read was not necessarily never written.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if _found(error):
            raise
        return spark.createDataFrame([], schema)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` unless an earlier attempt committed, and return the written rows.

    A failed attempt leaves no visible files, so a later one can use the same path.
    """
    if not committed(df.sparkSession, path):
        df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The rows of a stage that an earlier run wrote to ``path``, else those of ``make``, written there.

    For stages that act when they are built, such as model calls.
    """
    return spark.read.parquet(path) if committed(spark, path) else write_once(make(), path)


def write_then_read(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` once and return the written rows, read with ``df``'s schema.

    Later actions read the files instead of recomputing the lineage, and an
    empty result still has its schema.
    """
    write_table(df, path, mode)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame):
    """Keep ``df`` in memory and on local disk while two outputs read it.

    A lost block is recomputed from the lineage, so this is a cache, not a
    source of truth.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()
