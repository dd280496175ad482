from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from digestline import schemas
from digestline.functions import codec, times

STRIP_CASES = [
    ("<p>Hi <b>Ann</b></p>", "Hi Ann"),
    ("<p>a</p><p>b</p>", "ab"),
    ("a &amp; b&nbsp;", "a &amp; b&nbsp;"),
    ("<style>p{margin:0}</style>x", "p{margin:0}x"),
    ("1 < 2 and 3 > 2", "1  2"),
    ('<a\nhref="x">y</a>', '<a\nhref="x">y'),
    ('<a\rhref="x">y</a>', "y"),
    ('<a title="a>b">c</a>', 'b">c'),
    ("a <b", "a <b"),
    ("<<b>>", ">"),
    ("", ""),
    (None, None),
    ("Übergabe <i>naïve</i> 注文", "Übergabe naïve 注文"),
]


def _strip_by_scan(s):
    """Left-to-right scan: '<' opens a tag closed by the first later '>' with no line feed between."""
    if s is None:
        return None
    out, i = [], 0
    while i < len(s):
        if s[i] == "<":
            j = s.find(">", i + 1)
            if j != -1 and "\n" not in s[i:j]:
                i = j + 1
                continue
        out.append(s[i])
        i += 1
    return "".join(out)


@pytest.mark.parametrize(
    "raw, ts, fmt",
    [
        ("2023-05-01T13:04:05Z", datetime(2023, 5, 1, 13, 4, 5), "iso"),
        ("5/1/2023 1:04:05 PM", datetime(2023, 5, 1, 13, 4, 5), "us"),
        ("05/01/2023 01:04:05 PM", datetime(2023, 5, 1, 13, 4, 5), "us"),
        ("12/31/2023 12:00:00 AM", datetime(2023, 12, 31, 0, 0, 0), "us"),
        ("12/31/2023 12:30:00 PM", datetime(2023, 12, 31, 12, 30, 0), "us"),
        (" 5/1/2023 1:04:05 PM", None, "unparsed"),
        ("2023-05-01T13:04:05Z ", None, "unparsed"),
        ("2/30/2023 1:00:00 PM", None, "unparsed"),
        ("5/1/2023 13:04:05 PM", None, "unparsed"),
        ("5/1/2023 1:04:05 pm", None, "unparsed"),
        ("2023-05-01 13:04:05", None, "unparsed"),
        (None, None, "unparsed"),
    ],
)
def test_parse_entry_time(spark, raw, ts, fmt):
    df = spark.createDataFrame([(raw,)], "s string")
    row = df.select(
        F.unix_seconds(times.parse_entry_time(F.col("s"))).alias("u"), times.entry_format(F.col("s")).alias("f")
    ).first()
    expected = None if ts is None else int(ts.replace(tzinfo=timezone.utc).timestamp())
    assert (row.u, row.f) == (expected, fmt)


def test_parse_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("5/1/2023 1:04:05 PM",), ("2023-05-01T13:04:05Z",)], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        la = [r[0] for r in df.select(F.unix_seconds(times.parse_entry_time(F.col("s")))).collect()]
        day = df.select(times.utc_day(times.parse_entry_time(F.col("s")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert la == [1682946245, 1682946245]
    assert str(day) == "2023-05-01"


def test_format_run_ts():
    ts = datetime(2024, 2, 1, 15, 4, 5, tzinfo=timezone.utc)
    assert times.format_run_ts(ts) == "2024-02-01T15:04:05Z"
    assert times.format_run_ts(ts, "us") == "2/1/2024 3:04:05 PM"


def test_encode_decode_round_trip_keeps_nulls_and_text(spark):
    rows = [
        ("2024-02-01T00:00:00Z", "9", "Ann", None, ""),
        ("x", None, 'O\'Neil "q"', "line\nbreak\r\n", "注文 Über   \\ /"),
    ]
    df = spark.createDataFrame(rows, schemas.TOUCHPOINT_BODY)
    enc = df.select(F.encode(codec.encode_body(*schemas.TOUCHPOINT_BODY_FIELDS), "UTF-8").alias("value"))
    body = enc.select(F.col("value").cast("string")).first()[0]
    assert body.startswith('{"entryTime":"2024-02-01T00:00:00Z","customerId":"9","regarding":"Ann","subject":null,"description":""}')
    back = enc.select(codec.decode_body(F.col("value"), schemas.TOUCHPOINT_BODY).alias("b")).select("b.*")
    assert [tuple(r) for r in back.collect()] == rows


def test_decodable_bodies(spark):
    # Made-up bodies covering the damage seen on the topics.
    cases = [
        (b'{"customerId":"c1","subject":12345,"extra":1}', True),
        ("﻿".encode() + b'{"customerId":"c2"}', True),
        (b"{bad", False),
        (b"", False),
        (None, False),
        (b"[1,2]", False),
        (b'"just text"', False),
        (b"\xff\xfe{}", False),
        (b'{"customerId":null}', True),
        (b"{'customerId':'c1'}", False),
        (b'{"customerId":NaN}', False),
        (b'{"customerId":"c1"} tail', False),
        (b'{"customerId":"c1"},{"customerId":"c2"}', False),
        (b'{}],"x":[{}', False),
        (b'{}],"body":[{}', False),
        (b'{}],"end":[1', False),
        (b'{"subject": "[a], b]", "x": [1, {"y": []}]}', True),
    ]
    df = spark.createDataFrame(cases, "value binary, expected boolean")
    got = df.select(codec.is_decodable(F.col("value")).alias("ok"), "expected", codec.decode_body(F.col("value"), schemas.TOUCHPOINT_BODY).alias("b")).collect()
    assert [r.ok for r in got] == [r.expected for r in got]
    assert got[0].b.subject == "12345"
    assert got[1].b.customerId == "c2"
    assert got[2].b is None and got[3].b is None and got[4].b is None
