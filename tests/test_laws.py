"""Laws of the jobs whose exact rows are open: counts, limits and round trips."""

from pyspark.sql import functions as F
from digestline.plans import feedback_jobs as fj
from digestline.plans import ingest as ig
from digestline.sources.exports import read_exports
from digestline.sources.tables import read_table


def test_ingest_read_equals_published_plus_rejected(spark, sf001):
    published = ig.ingest_activities(spark, sf001, max_event_bytes=2048, max_batch_bytes=16384)
    rejected = ig.reject_rows(spark, sf001, max_event_bytes=2048)
    read = read_exports(spark, sf001).count()
    assert published.count() + rejected.count() == read
    assert rejected.where("reject_reason = 'oversized'").count() > 0
    assert set(published.columns) == {"key", "activity_type", "entryTime", "customerId", "regarding", "subject", "description", "shard", "batch_no"}


def test_republish_feedback_round_trip(spark, sf001):
    out = fj.republish_feedback(spark, sf001, max_event_bytes=300, max_batch_bytes=4096)
    listed = fj.list_feedback(spark, sf001)
    enc = F.octet_length(F.to_json(F.struct("Customer", "customerId", "GeneratedText", "imageUrl")))
    small = listed.where(enc <= 300)
    assert sorted(map(tuple, out.select("Customer", "customerId", "GeneratedText", "imageUrl").collect()), key=repr) == sorted(
        map(tuple, small.collect()), key=repr
    )
    sized = out.withColumn("b", enc)
    assert sized.groupBy("shard", "batch_no").agg(F.sum("b").alias("s")).agg(F.max("s")).first()[0] <= 4096


def test_encode_events_decodes_back(spark, sf001):
    from digestline import schemas
    from digestline.functions.codec import decode_body

    enc = ig.encode_events(spark, sf001)
    back = enc.select(decode_body(F.encode("body", "UTF-8"), schemas.TOUCHPOINT_BODY).alias("b")).select("b.*")
    table = read_table(spark, sf001, "activity_touchpoints").select(*schemas.TOUCHPOINT_BODY_FIELDS)
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_activity_state_merge_is_exact_and_idempotent(spark, sf001, scratch):
    import os

    first = ig.latest_activity_versions(spark, sf001)
    state = os.path.dirname(first.inputFiles()[0].replace("file:", "")).rsplit("/current", 1)[0]
    again = ig.latest_activity_versions(spark, sf001, state_path=state)
    def key(r):
        return (r.activity_type, r.activityid, r.n_versions, str(r.modifiedon))

    assert sorted(map(key, again.collect())) == sorted(map(key, first.collect()))


def test_description_quantiles_on_exports(spark, sf001):
    rows = read_exports(spark, sf001).where("description IS NOT NULL").select("activity_type", F.char_length("description").alias("n")).collect()
    by_type = {}
    for r in rows:
        by_type.setdefault(r.activity_type, []).append(r.n)
    for r in ig.description_length_quantiles(spark, sf001).collect():
        lens = sorted(by_type[r.activity_type])
        n = len(lens)
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in lens
            lo, hi = sum(1 for x in lens if x < v), sum(1 for x in lens if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_incremental_ingest_resumes_from_recorded_since(spark, sf001):
    import glob

    first = ig.incremental_ingest_activities(spark, sf001)
    assert first.count() > 0
    root = spark.conf.get("spark.checkpoint.dir").replace("file:", "")
    recorded = sorted(glob.glob(f"{root}/digestline/incremental_ingest/*/next_since"), key=lambda p: __import__("os").path.getmtime(p))[-1]
    again = ig.incremental_ingest_activities(spark, sf001, since_path=recorded)
    assert again.count() == 0
    assert first.groupBy("activity_type", "key").count().where("count > 1").count() == 0


def test_rollup_by_id_and_as_of_bucket_size(spark, sf001):
    from digestline.plans import touchpoint_jobs as tp

    by_id = tp.customer_rollup(spark, sf001, key="customerId")
    assert by_id.columns == ["customerId", "description", "regarding"]
    assert by_id.count() == read_table(spark, sf001, "activity_touchpoints").select("customerId").distinct().count()
    hourly = fj.feedback_as_of_request(spark, sf001, bucket_seconds=3600)
    daily = fj.feedback_as_of_request(spark, sf001)
    assert hourly.exceptAll(daily).count() == 0 and daily.exceptAll(hourly).count() == 0
