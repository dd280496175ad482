import random

import pytest

from digestline.operators import batching
from digestline.operators.batching import assign_batches, greedy_single_batch


def _events(spark, sizes, keys=None):
    keys = keys or [f"k{i}" for i in range(len(sizes))]
    rows = [(k, i, s) for i, (k, s) in enumerate(zip(keys, sizes))]
    return spark.createDataFrame(rows, "key string, pos long, bytes int")


def _check_laws(rows, limit):
    per_batch = {}
    for r in rows:
        per_batch.setdefault((r.shard, r.batch_no), 0)
        per_batch[(r.shard, r.batch_no)] += r.bytes
    assert all(v <= limit for v in per_batch.values())


def test_small_case_fits_limits(spark):
    ev = _events(spark, [40, 40, 40, 40])
    out = assign_batches(ev, key="key", size="bytes", order=["pos"], shards=1, max_batch_bytes=100, sub_buckets=1).collect()
    _check_laws(out, 100)
    assert len({r.batch_no for r in out}) == 2


def test_batches_respect_limit_and_keys_share_shard(spark):
    rnd = random.Random(3)
    sizes = [rnd.randint(1, 1024) for _ in range(3000)]
    keys = [rnd.choice(["hot"] * 5 + [f"k{i}" for i in range(200)]) for _ in sizes]
    ev = _events(spark, sizes, keys)
    out = assign_batches(ev, key="key", size="bytes", order=["pos"], shards=8, max_batch_bytes=16384).collect()
    _check_laws(out, 16384)
    shards = {}
    for r in out:
        shards.setdefault(r.key, set()).add(r.shard)
    assert all(len(s) == 1 for s in shards.values())
    again = assign_batches(ev.repartition(7), key="key", size="bytes", order=["pos"], shards=8, max_batch_bytes=16384)
    assert sorted((r.pos, r.shard, r.batch_no) for r in again.collect()) == sorted((r.pos, r.shard, r.batch_no) for r in out)


def _greedy(sizes, limit):
    total, sent = 0, []
    for s in sizes:
        ok = s is not None and total + s <= limit
        if ok:
            total += s
        sent.append(ok)
    return sent


def test_greedy_single_batch_matches_sequential_scan(spark):
    rnd = random.Random(11)
    for limit, n in [(500, 120), (2000, 300), (10**6, 50)]:
        sizes = [None if rnd.random() < 0.05 else rnd.choice([1, 5, 30, 80, 200, 400]) for _ in range(n)]
        rows = [(i // 3, i % 3, s) for i, s in enumerate(sizes)]
        df = spark.createDataFrame(rows, "t long, p int, bytes int")
        out = greedy_single_batch(df, size="bytes", order=["t", "p"], max_batch_bytes=limit, parts=4)
        got = [r.sent for r in out.orderBy("t", "p").collect()]
        assert got == _greedy(sizes, limit)


def test_only_the_time_slice_in_which_the_batch_fills_is_sorted(spark, monkeypatch):
    sorted_rows = []

    def watched(frame, *args):
        sorted_rows.append(frame.count())
        return _running_sums(frame, *args)

    _running_sums = batching._running_sums
    monkeypatch.setattr(batching, "_running_sums", watched)
    sizes = [10 + i % 7 for i in range(5000)]
    df = spark.createDataFrame(list(enumerate(sizes)), "t long, bytes int")
    out = greedy_single_batch(df, size="bytes", order=["t"], max_batch_bytes=20_005, parts=4, slices=100)
    assert [r.sent for r in out.orderBy("t").collect()] == _greedy(sizes, 20_005)
    assert sorted_rows and max(sorted_rows) <= 51


def test_greedy_counts_identical_copies_separately(spark):
    rows = [(1, 0, 60), (1, 0, 60), (2, 0, 30)]
    df = spark.createDataFrame(rows, "t long, p int, bytes int")
    out = greedy_single_batch(df, size="bytes", order=["t", "p"], max_batch_bytes=100, parts=2)
    assert sorted(r.sent for r in out.collect()) == [False, True, True]


def test_events_larger_than_a_batch_stay_unbatched(spark):
    ev = _events(spark, [10, 500, 20, 60, 30], keys=["k"] * 5)
    rows = assign_batches(ev, key="key", size="bytes", order=["pos"], shards=1, max_batch_bytes=100, sub_buckets=1).collect()
    out = {r.pos: (r.shard, r.batch_no) for r in rows}
    assert out[1] == (None, None)
    assert all(b is not None and b >= 0 for p, (_, b) in out.items() if p != 1)
    _check_laws([r for r in rows if r.batch_no is not None], 100)
