from pyspark.sql import functions as F

from digestline import schemas
from digestline.operators import activities as act
from digestline.operators import prompts
from digestline.sources.exports import union_activities

H = prompts.HEADER_PREFIX + "{}" + prompts.HEADER_SUFFIX


def B(x):
    return "Email:\n" + x + "\n"


def _activities(spark):
    # Made-up activities: namesakes, a NULL name, an unlinked row, HTML.
    email = spark.createDataFrame(
        [
            ("a1", "Order", "<p>late</p>", ("9", "Ann", "account")),
            ("a4", "Hi", "thanks", ("3", "O'Neil", "contact")),
            ("a5", "Spam", "offer", None),
        ],
        "activityid string, subject string, description string, regardingobjectid struct<Id:string,Name:string,LogicalName:string>",
    )
    task = spark.createDataFrame(
        [("a2", None, None, ("9", "Ann", "account")), ("a6", "Note", "orphan", ("4", None, "account"))],
        "activityid string, subject string, description string, regardingobjectid struct<Id:string,Name:string,LogicalName:string>",
    )
    call = spark.createDataFrame(
        [("a3", "Call", "refund", ("10", "Ann", "incident"))],
        "activityid string, subject string, description string, regardingobjectid struct<Id:string,Name:string,LogicalName:string>",
    )
    return union_activities({"email": email, "task": task, "phonecall": call})


def test_touchpoints_and_rejects(spark):
    acts = _activities(spark)
    tp = act.to_touchpoints(acts)
    assert tp.count() == 5
    classified = act.classify_activities(acts)
    rejects = act.rejected_rows(classified).collect()
    assert [(r.activityid, r.reject_reason) for r in rejects] == [("a5", "unlinked")]
    a1 = tp.where("activityid = 'a1'").first()
    assert (a1.customerId, a1.regarding, a1.description) == ("9", "Ann", "late")
    a2 = tp.where("activityid = 'a2'").first()
    assert a2.subject is None and a2.description == ""


def test_rollup_and_prompts(spark):
    tp = act.to_touchpoints(_activities(spark))
    rollup = {r.regarding: (r.description, r.customerId) for r in prompts.customer_rollup(tp).collect()}
    assert rollup == {"Ann": ("refund", "9"), "O'Neil": ("thanks", "3"), None: ("orphan", "4")}
    built = {r.regarding: r for r in prompts.build_prompts(tp).collect()}
    assert built["Ann"].n_messages == 3
    assert built["Ann"].prompt == H.format("Ann") + B("late") + B("") + B("refund")
    assert built["O'Neil"].prompt == H.format("O'Neil") + B("thanks")
    assert (built[None].Customer, built[None].n_messages, built[None].prompt) == ("", 0, H.format(""))
    as_written = {r.regarding: r for r in prompts.build_prompts_max_only(tp).collect()}
    assert as_written["Ann"].prompt == H.format("Ann") + B("refund") * 3
    assert as_written[None].n_messages == 0


def test_history_keeps_null_group_unmatched(spark):
    rows = [("Ann", "9", "d1", "x1"), ("", "7", "blank", "x2"), (None, "4", "orphan", "x3")]
    tp = spark.createDataFrame(rows, "regarding string, customerId string, description string, activityid string")
    hist = sorted((r.regarding, r.customerId, r.description) for r in prompts.customer_history(tp).collect() if r.regarding is not None)
    assert hist == [("", "7", "blank"), ("Ann", "9", "d1")]
    null_rows = [r for r in prompts.customer_history(tp).collect() if r.regarding is None]
    assert [(r.customerId, r.description, r.activityid) for r in null_rows] == [("4", None, None)]
    as_written = {r.regarding: r.n_messages for r in prompts.build_prompts_max_only(
        tp.withColumn("entryTime", F.lit(None).cast("string")))
        .collect()}
    assert as_written[None] == 1  # the NULL group counts the rows named ''


def test_prompt_order_does_not_depend_on_partitioning(spark):
    rows = [(f"id{i:03d}" if i % 7 else None, f"d{i % 5}", "Big", "c1") for i in range(300)]
    tp = spark.createDataFrame(rows, "activityid string, description string, regarding string, customerId string")
    one = prompts.build_prompts(tp.repartition(1)).first().prompt
    many = prompts.build_prompts(tp.repartition(13)).first().prompt
    ordered = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1]))
    assert one == many == H.format("Big") + "".join(B(r[1]) for r in ordered)


def test_capped_prompts_keep_latest(spark):
    rows = [(f"2023-01-{d:02d}T00:00:00Z", "c", "N", "s", f"d{d}", f"a{d:02d}") for d in range(1, 11)]
    rows.append(("garbage", "c", "N", "s", "old", "a99"))
    tp = spark.createDataFrame(rows, schemas.TOUCHPOINT_TABLE)
    r = prompts.build_prompts_capped(tp, max_messages=3).first()
    assert (r.n_messages, r.n_used) == (11, 3)
    assert r.prompt == H.format("N") + B("d8") + B("d9") + B("d10")


def test_prompt_size_report_matches_built_prompt(spark, sf0001):
    from digestline.sources.tables import read_table

    tp = read_table(spark, sf0001, "activity_touchpoints")
    sizes = {r.regarding: r for r in prompts.prompt_size_report(tp).collect()}
    for r in prompts.build_prompts(tp).collect():
        s = sizes[r.regarding]
        assert s.prompt_chars == len(r.prompt)
        assert s.prompt_bytes == len(r.prompt.encode("utf-8"))
        assert s.n_messages == r.n_messages


def test_empty_input_keeps_schema(spark):
    tp = spark.createDataFrame([], schemas.TOUCHPOINT_TABLE)
    out = prompts.build_prompts(tp)
    assert out.count() == 0
    assert out.columns == ["regarding", "Customer", "customerId", "n_messages", "prompt"]


def test_entry_style_us(spark):
    from datetime import datetime, timezone

    tp = act.to_touchpoints(_activities(spark), datetime(2024, 2, 1, 13, 5, 9, tzinfo=timezone.utc), "us")
    assert {r.entryTime for r in tp.collect()} == {"2/1/2024 1:05:09 PM"}


def test_large_groups_are_cut_whatever_their_ids_look_like(spark):
    # Half of one customer's rows are the same legacy row; all other ids share a long prefix.
    ids = [f"00000000-0000-0000-0000-{i:08d}" for i in range(3000)]
    rows = [(i, "same start of every text " + i[-2:], "Big", "c1") for i in ids] + [(None, "", "Big", "c2")] * 3000
    rows += [("x", "small", "Small", "c3"), ("y", None, None, "c4"), (None, None, "Big", "c1")]
    tp = spark.createDataFrame(rows, "activityid string, description string, regarding string, customerId string").repartition(5)
    pieces = prompts.with_pieces(tp, "regarding", piece_rows=400).groupBy("regarding", "piece").count().collect()
    own = [r["count"] for r in pieces if r.regarding == "Big" and not r.piece.copies]
    assert len(own) > 5 and max(own) < 1500
    assert [r["count"] for r in pieces if r.regarding == "Small"] == [1]
    named = F.col("regarding").isNotNull()
    got = {r.regarding: r for r in prompts.assemble_blocks(tp, "regarding", named, greatest="customerId", piece_rows=400).collect()}
    ordered = sorted((r for r in rows if r[2] == "Big"), key=lambda r: (r[0] is None, r[0] or "", r[1] or ""))
    assert got["Big"].body == "".join(B(r[1] or "") for r in ordered)
    assert (got["Big"].n_blocks, got["Big"].customerId) == (6001, "c2")
    assert (got["Small"].body, got[None].body, got[None].n_blocks) == (B("small"), None, 0)
