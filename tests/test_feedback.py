import datetime as dt
import random

from digestline import schemas
from digestline.operators import feedback as fb

T0 = dt.datetime(2023, 5, 1, tzinfo=dt.timezone.utc)


def _table(spark, rows):
    return spark.createDataFrame(rows, schemas.FEEDBACK_TABLE)


def test_list_rejects_missing_id_or_url(spark):
    t = _table(spark, [("A", "1", "t1", "u1"), (None, "2", None, None), ("C", "3", "t3", "u3"), ("D", None, "t", None)])
    assert sorted(tuple(r) for r in fb.list_feedback(t).collect()) == [("A", "1", "t1", "u1"), ("C", "3", "t3", "u3")]
    reasons = {(r.customerId, r.reject_reason) for r in fb.rejected_feedback(t).collect()}
    assert reasons == {(None, "missing_customer_id"), ("2", "missing_image_url")}


def test_lookup_answers_one_whole_row_or_not_found(spark):
    t = _table(spark, [("A", "1", "zeta", "u1"), ("A2", "1", "alpha", None), ("B", "2", None, "u2")])
    reqs = spark.createDataFrame(
        [(1, "feedback/{id}", "1", T0), (2, "feedback/{id}", " 1", T0), (3, "feedback/{id}", None, T0), (4, "feedback", None, T0), (5, "feedback/{id}", "2", T0)],
        schemas.FEEDBACK_REQUEST,
    )
    out = {r.request_id: r for r in fb.lookup_feedback(reqs, t).collect()}
    assert set(out) == {1, 2, 3, 5}
    assert (out[1].found, out[1].Customer, out[1].GeneratedText, out[1].imageUrl) == (True, "A2", "alpha", None)
    assert out[2].found is False and out[2].Customer is None
    assert out[3].found is False
    assert (out[5].GeneratedText, out[5].imageUrl) == (None, "u2")


def test_as_of_matches_brute_force(spark):
    rnd = random.Random(5)
    ids = ["h"] * 6 + ["a", "b", "c"]
    events = []
    for off in range(400):
        t = T0 + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 10))
        events.append((rnd.choice(ids), t, rnd.randint(0, 2), off, f"g{off}", f"u{off}"))
    reqs = []
    for rid in range(300):
        t = T0 + dt.timedelta(minutes=rnd.randint(-600, 60 * 24 * 11))
        reqs.append((rid, "feedback/{id}", rnd.choice(ids + ["zz", None]), t))
    # Same-instant ties between an event and a request count as published.
    reqs.append((999, "feedback/{id}", events[0][0], events[0][1]))
    ev_df = spark.createDataFrame(events, "customerId string, enqueued_time timestamp, partition int, offset long, GeneratedText string, imageUrl string")
    rq_df = spark.createDataFrame(reqs, schemas.FEEDBACK_REQUEST)
    got = {r.request_id: (r.GeneratedText, r.feedback_at) for r in fb.feedback_as_of(rq_df, ev_df, bucket_seconds=6 * 3600).collect()}
    for rid, _, cid, t in reqs:
        cands = [e for e in events if e[0] == cid and e[1] <= t]
        best = max(cands, key=lambda e: (e[1], e[2], e[3])) if cands else None
        exp = (best[4], best[1]) if best else (None, None)
        g = got[rid]
        g = (g[0], g[1].replace(tzinfo=dt.timezone.utc) if g[1] is not None and g[1].tzinfo is None else g[1])
        if g[1] is not None:
            g = (g[0], g[1].astimezone(dt.timezone.utc))
        assert g == exp, rid


def test_first_feedback_triple_comes_from_one_row(spark):
    rows = [("A", "1", None, "u1"), (None, "1", "b", "u2"), ("C", "1", "a", None)]
    r = fb.first_feedback(_table(spark, rows)).first()
    assert (r.Customer, r.GeneratedText, r.imageUrl, r.n_rows) == ("C", "a", None, 3)


def test_word_audit_statuses(spark):
    t = _table(spark, [("A", "1", " ".join(["w"] * 31), "u"), ("B", "2", "  ", "u"), ("C", "3", None, "u"), ("D", "4", "ok text", "u")])
    got = [(r.customerId, r.n_words, r.status) for r in fb.summary_word_audit(t).collect()]
    assert sorted(got, key=repr) == [("1", 31, "over_limit"), ("2", 0, "missing"), ("3", None, "missing"), ("4", 2, "ok")]
