"""Forward as-of lookups: for each row, the first later event of the same key.

Time is cut into buckets. Within (key, bucket) a running minimum over the
rows that follow finds the first later event; for rows whose bucket holds
none, a range window over one row per (key, bucket) carries the earliest
event of all later buckets. No step pairs all rows with all events of a
key, so a key holding a large share of the data stays spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def first_after(
    rows: DataFrame,
    events: DataFrame,
    *,
    key: str,
    row_id: str,
    row_time: str,
    event_time: str,
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """``rows`` with ``first_after``: the least ``event_time`` strictly after ``row_time`` for the same key."""
    width = F.lit(bucket_seconds * 1_000_000)
    ev = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        F.col(key).alias("_k"), F.col(event_time).alias("_t")
    ).withColumn("_b", F.floor(F.unix_micros("_t") / width))
    rq = rows.select(F.col(row_id).alias("_id"), F.col(key).alias("_k"), F.col(row_time).alias("_t")).withColumn(
        "_b", F.floor(F.unix_micros("_t") / width)
    )
    # Events sort before rows at the same instant, so "strictly after" excludes them.
    timeline = ev.select("_k", "_b", "_t", F.lit(0).alias("_kind"), F.lit(None).cast(rq.schema["_id"].dataType).alias("_id")).unionByName(
        rq.select("_k", "_b", "_t", F.lit(1).alias("_kind"), "_id")
    )
    following = Window.partitionBy("_k", "_b").orderBy("_t", "_kind").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    same = (
        timeline.withColumn("_next", F.min(F.when(F.col("_kind") == 0, F.col("_t"))).over(following))
        .where(F.col("_kind") == 1)
        .select("_id", "_next")
    )
    per_bucket = ev.groupBy("_k", "_b").agg(F.min("_t").alias("_first"))
    row_buckets = rq.select("_k", "_b").distinct().withColumn("_first", F.lit(None).cast("timestamp"))
    later = Window.partitionBy("_k").orderBy("_b").rangeBetween(1, Window.unboundedFollowing)
    carried = (
        per_bucket.unionByName(row_buckets)
        .withColumn("_later", F.min("_first").over(later))
        .groupBy("_k", "_b")
        .agg(F.min("_later").alias("_later"))
    )
    found = rq.join(same, "_id", "left").join(carried, ["_k", "_b"], "left").select(
        "_id", F.coalesce("_next", "_later").alias("first_after")
    )
    return rows.join(found.withColumnRenamed("_id", row_id), row_id, "left")
