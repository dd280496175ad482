import datetime as dt

from digestline import schemas
from digestline.operators import events as ev

T0 = dt.datetime(2023, 5, 1, tzinfo=dt.timezone.utc)


def _stream(spark, rows):
    return spark.createDataFrame(rows, schemas.CAPTURED_EVENT)


def test_landing_drops_redeliveries_and_quarantines_bad_bodies(spark):
    # Made-up captured events: a redelivered copy, bad bodies, a republish.
    good = b'{"entryTime":"2023-05-01T13:04:05Z","customerId":"c1","regarding":"Ann","subject":null,"description":"x","channel":"web"}'
    rows = [
        ("a1", good, 0, 1, T0),
        ("a1", good, 0, 1, T0),
        ("a1", good, 1, 7, T0 + dt.timedelta(days=3)),
        (None, b"{bad", 0, 2, T0),
        (None, b"", 0, 3, T0),
        (None, None, 0, 4, T0),
    ]
    s = ev.distinct_positions(_stream(spark, rows))
    landed = ev.landed_touchpoints(s).collect()
    assert sorted((r.partition, r.offset) for r in landed) == [(0, 1), (1, 7)]
    assert landed[0].subject is None and landed[0].customerId == "c1"
    bad = ev.malformed_events(s).collect()
    assert sorted(r.offset for r in bad) == [2, 3, 4]
    assert {r.reject_reason for r in bad} == {"malformed_json"}


def test_republished_copies_chain_within_horizon(spark):
    body = b'{"customerId":"c"}'
    day = dt.timedelta(days=1)
    rows = [
        ("k", body, 0, 1, T0),
        ("k", body, 0, 2, T0 + 20 * day),
        ("k", body, 0, 3, T0 + 40 * day),
        ("k", body, 0, 4, T0 + 80 * day),
        ("k", b'{"customerId":"d"}', 0, 5, T0 + day),
        (None, body, 0, 6, T0 + day),
        (None, body, 0, 7, T0 + 2 * day),
    ]
    marked = ev.republished_copies(_stream(spark, rows), 30 * 86400).collect()
    dropped = sorted(r.offset for r in marked if r.dropped)
    assert dropped == [2, 3]


def test_validation_report_statuses(spark):
    # Made-up feedback events; the last body is truncated on purpose.
    fb = [
        (None, b'{"Customer":"A","customerId":"1","GeneratedText":"t","imageUrl":"u"}', 0, 1, T0),
        (None, b'{"Customer":"A","customerId":"1","GeneratedText":"t","imageUrl":""}', 0, 2, T0),
        (None, b'{"Customer":"A","GeneratedText":"t"}', 0, 3, T0),
        (None, b'{"Customer":"A","customerId":"1","GeneratedText":"t", "imageUrl"', 0, 4, T0),
    ]
    tp = [(None, b'{"customerId":"c"}', 0, 1, T0)]
    rep = {(r.topic, r.status): r.n_events for r in ev.event_validation_report(_stream(spark, tp), _stream(spark, fb)).collect()}
    assert rep == {
        ("touchpoints", "ok"): 1,
        ("feedback", "ok"): 1,
        ("feedback", "missing_image_url"): 1,
        ("feedback", "missing_customer_id"): 1,
        ("feedback", "malformed_json"): 1,
    }
