"""Named tables inside a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from digestline import schemas

# Declared schemas of the tables the jobs read.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "crm_email": schemas.EXPORT_SCHEMAS["email"],
    "crm_task": schemas.EXPORT_SCHEMAS["task"],
    "crm_phonecall": schemas.EXPORT_SCHEMAS["phonecall"],
    "touchpoint_stream": schemas.CAPTURED_EVENT,
    "feedback_stream": schemas.CAPTURED_EVENT,
    "activity_touchpoints": schemas.TOUCHPOINT_TABLE,
    "generated_text": schemas.FEEDBACK_TABLE,
    "feedback_requests": schemas.FEEDBACK_REQUEST,
    "feedback_log": schemas.IMAGE_LOG,
}

EXPORT_TABLES = {"email": "crm_email", "task": "crm_task", "phonecall": "crm_phonecall"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of a named table with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """File-stream read of a named table: files and folders named ``<name>*.parquet``.

    Files that arrive later (``<name>-0002.parquet``, ...) become new
    micro-batches; each file is processed once per checkpoint.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")


def read_warehouse_table(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a warehouse table over JDBC, split into ``num_partitions`` range reads.

    Filters and projections placed on the result are pushed into the SQL
    each partition sends. Credentials come in ``properties``.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )


def read_topic_stream(spark: SparkSession, kafka_options: dict[str, str]) -> DataFrame:
    """A Kafka topic as a stream of captured events ``(key, value, partition, offset, enqueued_time)``.

    ``kafka_options`` carries ``kafka.bootstrap.servers``, ``subscribe`` and
    any security settings. The result has the shape of the topic captures,
    so the landing, dedupe and windowed jobs' building blocks accept it.
    Needs the Kafka connector on the classpath.
    """
    raw = spark.readStream.format("kafka").options(**kafka_options).load()
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("timestamp").alias("enqueued_time"),
    )
