"""The customer table and the daily backlog, on small made-up activities."""

import datetime as dt

from digestline.operators import activities as act

LINKED = "regardingobjectid struct<Id:string,Name:string,LogicalName:string>, createdon timestamp, modifiedon timestamp, statecode int"


def _day(n, hour=12):
    return dt.datetime(2023, 5, n, hour, tzinfo=dt.timezone.utc)


def test_customer_master(spark):
    emails = [
        ("e1", ("1", "Old Ann", "account"), _day(1), _day(1), 0, " Ann@Site.org ", False),
        ("e1", ("1", "Ann", "account"), _day(1), _day(2), 1, " Ann@Site.org ", False),  # the edited version counts
        ("e2", ("1", "ann", "account"), _day(3), _day(3), 0, "centre@site.org", True),
        ("e3", ("2", None, "account"), _day(4), _day(4), 0, None, False),
        ("e4", None, _day(4), _day(9), 0, "x@y.org", False),
    ]
    calls = [
        ("c1", ("1", "Ann B", "account"), _day(6), _day(3), 0, "+1 (20) 55"),
        ("c2", ("1", None, "account"), _day(2), _day(8), 0, "12055"),
        ("c3", ("1", "", "account"), _day(2), _day(1), 0, "n/a"),
    ]
    exports = {
        "email": spark.createDataFrame(emails, f"activityid string, {LINKED}, sender string, directioncode boolean"),
        "task": spark.createDataFrame([], f"activityid string, {LINKED}"),
        "phonecall": spark.createDataFrame(calls, f"activityid string, {LINKED}, phonenumber string"),
    }
    ann, nameless = act.customer_master(exports).orderBy("customerId").collect()
    # "Ann B" and "ann" were changed at the same time: the lesser name is the current one.
    assert (ann.name, ann.other_names, ann.emails, ann.phones) == ("Ann B", ["Ann", "ann"], ["ann@site.org"], ["12055"])
    assert (ann.first_contact.day, ann.last_contact.day) == (1, 6)
    assert (nameless.name, nameless.other_names, nameless.emails, nameless.phones) == (None, [], [], [])


def test_backlog_follows_closing_and_reopening(spark):
    rows = [
        ("email", "a", _day(2), _day(2), 0),
        ("email", "a", _day(2), _day(3), 1),
        ("email", "a", _day(2), _day(3), 1),  # a copy
        ("email", "a", _day(2), _day(5, 9), 0),
        ("email", "a", _day(2), _day(6), 2),
        ("email", "b", _day(4), _day(1), 1),  # imported closed, changed before it was created
        ("task", "a", _day(3), _day(3, 9), 1),
        ("task", "a", _day(3), _day(3, 15), 0),  # closed and reopened on one day
    ]
    table = spark.createDataFrame(rows, "activity_type string, activityid string, createdon timestamp, modifiedon timestamp, statecode int")
    out = {(r.activity_type, r.day.day): (r.n_created, r.n_open) for r in act.activity_backlog_daily(table).collect()}
    assert len(out) == 3 * 5
    assert [out["email", d] for d in range(2, 7)] == [(1, 1), (0, 0), (1, 0), (0, 1), (0, 0)]
    assert [out["task", d] for d in range(2, 7)] == [(0, 0), (1, 1), (0, 1), (0, 1), (0, 1)]
    assert {out["phonecall", d] for d in range(2, 7)} == {(0, 0)}
