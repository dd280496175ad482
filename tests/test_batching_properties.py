from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from digestline.operators.batching import assign_batches, greedy_single_batch

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(
    sizes=st.lists(st.integers(min_value=0, max_value=400), min_size=0, max_size=120),
    limit=st.integers(min_value=1, max_value=1000),
    shards=st.integers(min_value=1, max_value=5),
    sub_buckets=st.integers(min_value=1, max_value=4),
    parts=st.integers(min_value=1, max_value=6),
)
def test_batches_never_exceed_the_limit(spark, sizes, limit, shards, sub_buckets, parts):
    rows = [(f"k{i % 7}", i, s) for i, s in enumerate(sizes)]
    df = spark.createDataFrame(rows, "key string, pos long, bytes int").repartition(parts)
    out = assign_batches(df, key="key", size="bytes", order=["pos"], shards=shards, max_batch_bytes=limit, sub_buckets=sub_buckets).collect()
    totals, shard_of_key = {}, {}
    for r in out:
        if r.bytes > limit:
            assert r.shard is None and r.batch_no is None
            continue
        assert 0 <= r.shard < shards and r.batch_no >= 0
        totals[(r.shard, r.batch_no)] = totals.get((r.shard, r.batch_no), 0) + r.bytes
        assert shard_of_key.setdefault(r.key, r.shard) == r.shard
    assert all(v <= limit for v in totals.values())
    assert len(out) == len(rows)


@SETTINGS
@given(
    sizes=st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=300)), min_size=0, max_size=80),
    limit=st.integers(min_value=0, max_value=1500),
)
def test_greedy_batch_equals_a_sequential_scan(spark, sizes, limit):
    total, expected = 0, []
    for s in sizes:
        ok = s is not None and total + s <= limit
        total += s if ok else 0
        expected.append(ok)
    df = spark.createDataFrame([(i, 0, s) for i, s in enumerate(sizes)], "t long, p int, bytes int")
    out = greedy_single_batch(df, size="bytes", order=["t", "p"], max_batch_bytes=limit, parts=3)
    assert [r.sent for r in out.orderBy("t").collect()] == expected
