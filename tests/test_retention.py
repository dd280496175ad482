"""Deleting customers without recent contact."""

from digestline.functions.keys import plain_id
from digestline.plans import retention
from digestline.sources.tables import read_table


def test_purged_customers_leave_no_spelling_behind(spark, sf001, scratch):
    purged = retention.purge_inactive_customers(spark, sf001, root=scratch)
    gone = {r.customerId: r for r in purged.collect()}
    assert gone
    removed = {"activity_touchpoints": "n_touchpoints", "generated_text": "n_feedback", "feedback_requests": "n_requests"}
    for name, count in removed.items():
        before, after = read_table(spark, sf001, name), read_table(spark, scratch, name)
        ids = {r.id for r in after.select(plain_id(after["customerId"]).alias("id")).distinct().collect()}
        assert not ids & set(gone)
        assert before.count() - after.count() == sum(r[count] for r in gone.values())
        assert after.exceptAll(before).isEmpty()
    kept = {r.imageUrl for r in read_table(spark, scratch, "generated_text").collect()}
    before = {r.imageUrl for r in read_table(spark, sf001, "generated_text").collect()}
    assert {r.imageUrl for r in spark.read.parquet(f"{scratch}/orphaned_images").collect()} == before - kept
    assert retention.purge_inactive_customers(spark, scratch).isEmpty()


def test_a_customer_with_an_unreadable_time_stays(spark):
    rows = [("1/5/2023 1:00:00 PM", "a"), ("2023-02-01T00:00:00Z", "{A}"), ("2023-01-01T00:00:00Z", "b"), ("soon", "B "),
            ("2023-08-01T00:00:00Z", "c"), ("2023-01-01T00:00:00Z", None), ("2023-01-01T00:00:00Z", "{}")]
    table = spark.createDataFrame(rows, "entryTime string, customerId string")
    out = retention.retention.inactive_customers(table, retention.CUTOFF).collect()
    assert [(r.customerId, r.n_touchpoints, r.last_activity_at.month) for r in out] == [("a", 2, 2)]
