"""CRM activity exports: one source per activity type, unioned by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digestline import schemas
from digestline.sources.tables import EXPORT_TABLES, read_table, read_table_stream


def read_export(spark: SparkSession, path: str, activity_type: str, fmt: str = "parquet") -> DataFrame:
    """Read one export with its declared schema; absent attributes are NULL.

    The whole export is read (no paging); filters placed later are pushed
    into the scan by Catalyst.
    """
    schema = schemas.EXPORT_SCHEMAS[activity_type]
    return spark.read.schema(schema).format(fmt).load(path)


def union_activities(exports: Mapping[str, DataFrame]) -> DataFrame:
    """UNION ALL of the exports with an ``activity_type`` column.

    Columns one export lacks are NULL-filled; repeated rows are kept.
    """
    frames = [df.withColumn("activity_type", F.lit(kind)) for kind, df in exports.items()]
    if not frames:
        raise ValueError("no exports given")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three exports of a data folder as one activity DataFrame."""
    return union_activities({kind: read_table(spark, data_dir, name) for kind, name in EXPORT_TABLES.items()})


def read_exports_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The three exports as one file stream; each new export file is picked up once."""
    return union_activities(
        {kind: read_table_stream(spark, data_dir, name, max_files_per_trigger) for kind, name in EXPORT_TABLES.items()}
    )
