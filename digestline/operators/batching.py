"""Packing events into size-limited batches.

``assign_batches`` numbers batches without a sequential loop: events are
spread over (shard, sub-bucket) groups, a running byte sum within each
group sets a start offset, and a batch is the set of events whose start
offset falls into one window of ``max_batch_bytes - m + 1`` bytes, ``m``
being the group's largest event. The last event of a window ends at most
``m - 1`` bytes past it, so no batch exceeds ``max_batch_bytes``.

Equal keys share a shard. Sub-buckets hash the event position, so a key
holding a large share of events still spreads over many tasks.

``greedy_single_batch`` reproduces the legacy one-batch publishing, an
inherently order-dependent scan, with a few distributed passes: each pass
takes the longest prefix that fits, then drops every remaining event too
large for the room left. Bytes per slice of time show where the batch
fills, so only the events of that slice are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from digestline.functions.keys import shard_of

#: Slices of the topic's time range, of which one is sorted per pass.
SLICES = 1_000


def assign_batches(
    events: DataFrame,
    *,
    key: str,
    size: str,
    order: Sequence[str],
    shards: int = 8,
    max_batch_bytes: int = 1_048_576,
    sub_buckets: int | None = None,
) -> DataFrame:
    """Add ``shard`` (int) and ``batch_no`` (bigint) to events of known size.

    Events larger than ``max_batch_bytes`` fit no batch and get NULL shard
    and batch number; callers reject them before this step. ``order`` must
    identify an event.
    ``sub_buckets`` defaults to the session's shuffle partition count, so
    the running sums split into more, smaller sorts as the cluster grows.
    """
    if sub_buckets is None:
        sub_buckets = max(1, int(events.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    order_cols = [F.col(c) for c in order]
    shard = shard_of(F.col(key), shards, F.struct(*order_cols))
    sub = F.pmod(F.xxhash64(*order_cols, F.lit("sub")), F.lit(sub_buckets)).cast("int")
    with_group = events.withColumn("shard", shard).withColumn("_sub", sub)
    group = Window.partitionBy("shard", "_sub")
    running = group.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # An event larger than a whole batch fits nowhere: it stays unbatched and
    # takes no room in its group's running sum or width.
    fits = F.col(size) <= F.lit(max_batch_bytes)
    fitting = F.when(fits, F.col(size))
    start = F.coalesce(F.sum(fitting).over(running), F.lit(0)) - F.coalesce(fitting, F.lit(0))
    width = F.lit(max_batch_bytes) - F.max(fitting).over(group) + F.lit(1)
    local = F.floor(start / width)
    numbered = with_group.withColumn("batch_no", (local * F.lit(sub_buckets) + F.col("_sub")).cast("long")).drop("_sub")
    return numbered.withColumn("shard", F.when(fits, F.col("shard"))).withColumn("batch_no", F.when(fits, F.col("batch_no")))


def _running_sums(frame: DataFrame, order: Sequence[str], size: str, parts: int) -> DataFrame:
    """Global inclusive running sum of ``size`` in ``order``, computed distributed.

    Rows are range-partitioned and sorted; each task sums its own range and
    tags rows with its partition index; partition totals (one row per
    partition) are turned into offsets and broadcast back.
    """
    ordered = frame.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    schema = T.StructType(frame.schema.fields + [T.StructField("_pid", T.IntegerType()), T.StructField("_local", T.LongType())])

    def local_sums(batches):
        pid = TaskContext.get().partitionId()
        carry = 0
        for pdf in batches:
            sums = pdf[size].astype("int64").cumsum() + carry
            if len(sums):
                carry = int(sums.iloc[-1])
            yield pdf.assign(_pid=pid, _local=sums)

    tagged = ordered.mapInPandas(local_sums, schema).checkpoint()
    totals = tagged.groupBy("_pid").agg(F.max("_local").alias("_total"))
    # One row per range partition: the prefix over partitions is tiny.
    offsets = totals.select(
        "_pid",
        (F.sum("_total").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_total")).alias("_offset"),
    )
    return tagged.join(F.broadcast(offsets), "_pid").withColumn("_cum", F.col("_local") + F.col("_offset")).drop("_local", "_offset")


def greedy_single_batch(
    events: DataFrame,
    *,
    size: str,
    order: Sequence[str],
    max_batch_bytes: int,
    parts: int | None = None,
    slices: int = SLICES,
) -> DataFrame:
    """``sent`` per event: added in ``order`` to one batch when it still fits.

    Rows with a NULL ``size`` are never sent. Each distributed pass sends the
    longest prefix that fits and leaves out the event after it; only events no
    larger than the room left go on to the next pass. ``order`` starts with a
    number or time. ``parts`` defaults to the session's shuffle partition
    count. Pass only the columns needed: the events are checkpointed.
    """
    if parts is None:
        parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    # Identical copies share the order key; number them so each copy is
    # tried on its own.
    copy_no = F.row_number().over(Window.partitionBy(*order).orderBy(size))
    order_cols = list(order) + ["_copy"]
    at = F.col(order[0]).cast("double")
    span = events.agg(F.min(at).alias("low"), F.max(at).alias("high")).first()
    width = ((span.high - span.low) / slices if span.low is not None else 0) or 1.0
    time_slice = F.floor((at - F.lit(span.low)) / F.lit(width))
    events = events.withColumn("_copy", copy_no).withColumn("_slice", time_slice).checkpoint()
    room = max_batch_bytes
    sent, open_to = F.lit(False), F.lit(True)
    while True:
        fits = open_to & (F.col(size) <= F.lit(room))
        filling, before = _filling_slice(events.where(fits), size, room)
        if filling is None:
            sent = sent | fits
            break
        summed = _running_sums(events.where(fits & (F.col("_slice") == filling)).select(*order_cols, size), order_cols, size, parts)
        over = summed.where(F.col("_cum") > F.lit(room - before)).agg(F.min(F.struct(*order_cols, "_cum", size)).alias("o")).first()["o"]
        first_over = tuple(over[c] for c in order_cols)
        earlier = _before(order_cols, first_over)
        sent = sent | (fits & earlier)
        room -= before + int(over["_cum"]) - int(over[size])
        open_to = ~earlier & ~_equals(order_cols, first_over)
    return events.withColumn("sent", F.coalesce(sent, F.lit(False))).drop("_copy", "_slice")


def _filling_slice(events: DataFrame, size: str, room: int) -> tuple[int | None, int]:
    """The time slice in which the events' bytes exceed ``room``, None if they never do, and the bytes before it."""
    before = 0
    for row in events.groupBy("_slice").agg(F.sum(size).alias("bytes")).orderBy("_slice").collect():
        if before + row.bytes > room:
            return row["_slice"], before
        before += row.bytes
    return None, before


def _before(cols: Sequence[str], point: tuple) -> Column:
    """Lexicographic ``(cols) < point``."""
    cond = None
    for i in range(len(cols) - 1, -1, -1):
        lt = F.col(cols[i]) < F.lit(point[i])
        cond = lt if cond is None else (lt | ((F.col(cols[i]) == F.lit(point[i])) & cond))
    return cond


def _equals(cols: Sequence[str], point: tuple) -> Column:
    cond = F.lit(True)
    for c, v in zip(cols, point):
        cond = cond & (F.col(c) == F.lit(v))
    return cond
