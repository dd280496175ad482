import datetime as dt
import random

from digestline.operators.timelines import first_after

T0 = dt.datetime(2023, 5, 1, tzinfo=dt.timezone.utc)


def test_first_after_matches_brute_force(spark):
    rnd = random.Random(9)
    keys = ["hot"] * 8 + ["a", "b", None]
    events = [(rnd.choice(keys), T0 + dt.timedelta(minutes=rnd.randint(0, 5000))) for _ in range(300)]
    rows = [(i, rnd.choice(keys + ["zz"]), T0 + dt.timedelta(minutes=rnd.randint(-100, 5200))) for i in range(250)]
    rows.append((999, events[0][0] or "hot", events[0][1]))  # same instant as an event: that event is not "after"
    ev = spark.createDataFrame(events, "k string, t timestamp")
    rq = spark.createDataFrame(rows, "id long, k string, t timestamp")
    got = {r.id: r.first_after for r in first_after(rq, ev, key="k", row_id="id", row_time="t", event_time="t", bucket_seconds=3600).collect()}
    for i, k, t in rows:
        later = [e for ek, e in events if ek == k and k is not None and e > t]
        exp = min(later) if later else None
        g = got[i]
        if g is not None:
            g = g.replace(tzinfo=dt.timezone.utc)
        assert g == exp, i
