import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from digestline.operators import events as ev
from digestline.sources.tables import read_table
from digestline.streaming import dedupe

T0 = dt.datetime(2023, 5, 1, tzinfo=dt.timezone.utc)


def _write_capture(folder, rows, name="touchpoint_stream.parquet"):
    # Made-up captured events written as one file of a topic capture.
    table = pa.table(
        {
            "key": pa.array([r[0] for r in rows], pa.string()),
            "value": pa.array([r[1] for r in rows], pa.binary()),
            "partition": pa.array([r[2] for r in rows], pa.int32()),
            "offset": pa.array([r[3] for r in rows], pa.int64()),
            "enqueued_time": pa.array([r[4] for r in rows], pa.timestamp("us", tz="UTC")),
        }
    )
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))


def _body(i):
    return ('{"entryTime":"2023-05-01T00:00:00Z","customerId":"c%d","regarding":"N","subject":"s","description":"d"}' % i).encode()


def test_stream_dedupe_equals_batch(spark, sf001, scratch):
    streamed = dedupe.dedupe_touchpoint_stream(spark, sf001, root=os.path.join(scratch, "dd"))
    batch = dedupe.dedupe_touchpoints_batch(spark, sf001)
    def key(r):
        return (r.partition, r.offset)

    assert sorted(map(key, streamed.collect())) == sorted(map(key, batch.collect()))
    positions = ev.distinct_positions(read_table(spark, sf001, "touchpoint_stream")).count()
    assert streamed.count() <= positions


def test_stream_dedupe_chains_across_micro_batches(spark, scratch):
    src = os.path.join(scratch, "topic")
    root = os.path.join(scratch, "dd")
    day = dt.timedelta(days=1)
    body = _body(1)
    _write_capture(src, [("k", body, 0, 1, T0), ("k", body, 0, 2, T0 + 20 * day), (None, body, 0, 3, T0)])
    first = {r.offset for r in dedupe.dedupe_touchpoint_stream(spark, src, root=root).collect()}
    assert first == {1, 3}
    # A later file: a copy 20 days after a dropped copy is still dropped; one 80 days later is kept.
    _write_capture(src, [("k", body, 0, 4, T0 + 40 * day), ("k", body, 1, 5, T0 + 80 * day)], name="touchpoint_stream-0002.parquet")
    second = {r.offset for r in dedupe.dedupe_touchpoint_stream(spark, src, root=root).collect()}
    assert second == {1, 3, 5}


def test_stream_ingest_restart_publishes_nothing_twice(spark, sf0001, scratch):
    import shutil

    from digestline.streaming import ingest as stream_ingest

    src = os.path.join(scratch, "exports")
    os.makedirs(src)
    for name in ("crm_email", "crm_task", "crm_phonecall"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), os.path.join(src, f"{name}.parquet"))
    root = os.path.join(scratch, "ingest")
    first = stream_ingest.stream_ingest_activities(spark, src, root=root).count()
    again = stream_ingest.stream_ingest_activities(spark, src, root=root).count()
    assert first == again > 0
    # A later export file of one type arrives; only its rows are added.
    shutil.copy(os.path.join(sf0001, "crm_task.parquet"), os.path.join(src, "crm_task-0002.parquet"))
    linked_tasks = spark.read.parquet(os.path.join(sf0001, "crm_task.parquet")).where("regardingobjectid IS NOT NULL").count()
    assert stream_ingest.stream_ingest_activities(spark, src, root=root).count() == first + linked_tasks
    counts = spark.read.parquet(os.path.join(root, "counts")).collect()
    assert all(r.n_read == r.n_published + r.n_rejected for r in counts)


def test_late_event_corrects_the_verdict_of_a_copy(spark, scratch):
    src, root = os.path.join(scratch, "topic"), os.path.join(scratch, "dd")
    day = dt.timedelta(days=1)
    _write_capture(src, [("k", _body(1), 0, 1, T0 + 40 * day)])
    assert {r.offset for r in dedupe.dedupe_touchpoint_stream(spark, src, root=root).collect()} == {1}
    _write_capture(src, [("k", _body(1), 0, 2, T0 + 20 * day)], name="touchpoint_stream-0002.parquet")
    assert {r.offset for r in dedupe.dedupe_touchpoint_stream(spark, src, root=root).collect()} == {2}


def test_watermark_closes_windows_and_late_events_still_count(spark, scratch):
    from digestline.streaming import aggregates as agg

    src, root = os.path.join(scratch, "topic"), os.path.join(scratch, "w")
    hour, day = dt.timedelta(hours=1), dt.timedelta(days=1)
    run = lambda: {r.window_start: r.n_events for r in agg.touchpoint_volume_windows(spark, src, root=root).collect()}
    closed = lambda: {r.window_start: r.n_events for r in agg.read_closed_windows(spark, root, agg.volume_windows, ["window_start"], agg.HOURS).collect()}
    _write_capture(src, [("a", _body(1), 0, 1, T0), ("b", _body(2), 0, 2, T0 + hour), ("c", _body(3), 0, 3, T0 + 3 * day)])
    assert sorted(run().values()) == [1, 1, 1]
    final = closed()
    assert sorted(final.values()) == [1, 1]
    # One event for a window that is closed, one for an open one.
    _write_capture(src, [("d", _body(4), 0, 4, T0), ("e", _body(5), 0, 5, T0 + 3 * day)], name="touchpoint_stream-0002.parquet")
    assert sorted(run().values()) == [1, 2, 2]
    assert closed() == final
    daily = os.path.join(scratch, "d")
    assert agg.daily_customer_activity_stream(spark, src, root=daily).count() > 0
    days = agg.read_closed_windows(spark, daily, agg.daily_customer_activity, ["day", "customerId"], agg.DAYS)
    assert {r.day for r in days.collect()} == {T0.date()}


def test_dedupe_reads_no_more_than_the_horizon(spark, scratch):
    src, root = os.path.join(scratch, "topic"), os.path.join(scratch, "dd")
    day = dt.timedelta(days=1)
    for n in range(4):  # the same event again every 25 days
        _write_capture(src, [("k", _body(1), 0, n, T0 + 25 * n * day), (f"k{n}", _body(1), 1, n, T0 + 25 * n * day)], name=f"touchpoint_stream-{n:04}.parquet")
        assert {r.offset for r in dedupe.dedupe_touchpoint_stream(spark, src, root=root).collect() if r.partition == 0} == {0}
    near = dedupe.read_log(spark, root, T0 + 45 * day, T0 + 80 * day)
    assert near.count() == 4 and len(near.inputFiles()) >= 4
    plan = near._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    _write_capture(src, [("k", _body(1), 0, 9, T0 - 100 * day)], name="touchpoint_stream-0009.parquet")
    assert {r.offset for r in dedupe.dedupe_touchpoint_stream(spark, src, root=root).collect() if r.partition == 0} == {0, 9}
