"""The whole service in one run, and renewed images. Activities, summaries and links are made up for the tests."""

import os
import re
import sys
import uuid
from datetime import datetime, timezone

import pytest
from pyspark import cloudpickle

from digestline import schemas
from digestline.plans import refresh
from digestline.sources.exports import union_activities

NOW = datetime(2024, 2, 15, tzinfo=timezone.utc)


class Model:
    """Test double for both models: notes each call in a folder and fails where told to."""

    def __init__(self, log_dir, kind, down=False):
        if down:
            raise RuntimeError("the endpoint is down")
        self.log_dir, self.kind = log_dir, kind

    def _answer(self, prompt):
        open(os.path.join(self.log_dir, f"{self.kind}-{uuid.uuid4().hex}"), "w").close()
        if f"FAIL {self.kind}" in prompt:
            raise RuntimeError("refused")

    def complete(self, messages, max_tokens, model):
        self._answer(messages[0]["content"])
        return messages[0]["content"].split("\n", 3)[3]

    def generate(self, prompt, size, model):
        self._answer(prompt)
        return f"https://images.invalid/{len(prompt)}?se=2030-01-01T00%3A00%3A00Z"


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _exports(spark):
    at = lambda day: datetime(2024, 1, day)
    link = lambda i, name: (i, name, "contact")
    rows = {
        "email": [
            ("e1", "<p>old</p>", link("1", "Ann"), at(1)), ("e1", "<b>new</b> &amp;", link("1", "Ann"), at(2)), ("e1", "<b>new</b> &amp;", link("1", "Ann"), at(2)),
            ("e2", None, link("9", "Ann"), at(1)), ("e3", "x", None, at(1)), ("e4", "x", link("4", None), at(1)), ("e5", "FAIL chat", link("5", "Bo"), at(1)),
        ],
        "task": [("e1", "a task", link("1", "Ann"), at(1)), ("t1", "FAIL image", link(None, "Cy"), at(1)), ("t2", "moved", link("2", "Di"), at(1)), ("t2", "moved", None, at(3))],
        "phonecall": [("p1", "", link("7", ""), at(1))],
    }
    make = lambda r: spark.createDataFrame(r, "activityid string, description string, regardingobjectid struct<Id string, Name string, LogicalName string>, modifiedon timestamp")
    return union_activities({kind: make(r).selectExpr("*", "'s' AS subject") for kind, r in rows.items()})


def test_a_stopped_run_goes_on_without_repeating_a_call(spark, scratch):
    log, exports = os.path.join(scratch, "calls"), _exports(spark)
    os.makedirs(log)
    calls = lambda kind: sum(f.startswith(kind) for f in os.listdir(log))

    def run(chat_down=False, image_down=False):
        chat, image = (lambda: Model(log, "chat", chat_down)), (lambda: Model(log, "image", image_down))
        return refresh.refresh_feedback(exports, f"{scratch}/run", chat_factory=chat, image_factory=image, store_root=f"{scratch}/store")

    with pytest.raises(Exception, match="the endpoint is down"):
        run(chat_down=True)
    assert calls("chat") == 0
    with pytest.raises(Exception, match="the endpoint is down"):
        run(image_down=True)
    chats = calls("chat")
    assert chats == 3 + 4  # Ann, Cy and '' once; Bo with three retries
    found = {r.Customer: r for r in run().collect()}
    assert calls("chat") == chats and calls("image") == 2 + 4
    assert {k: (r.customerId, r.n_messages) for k, r in found.items()} == {"Ann": ("9", 3), "": ("7", 1)}
    assert found["Ann"].GeneratedText == "Email:\na task\nEmail:\nnew &amp;\nEmail:\n\n" and found["Ann"].imageUrl.startswith("https://images.invalid/")
    assert run().count() == 2 and calls("image") == 6  # everything is there
    read = lambda name: spark.read.parquet(f"{scratch}/run/{name}")
    assert {(r.activityid, r.reject_reason) for r in read("rejected_activities").collect()} == {("e3", schemas.UNLINKED), ("e4", schemas.UNNAMED), ("t2", schemas.UNLINKED)}
    assert {(r.activity_type, r.n_read, r.n_used, r.n_rejected) for r in read("report").collect()} == {("email", 7, 3, 2), ("task", 4, 2, 1), ("phonecall", 1, 1, 0)}
    assert {r.Customer for r in read("failed_names").collect()} == {"Bo", "Cy"} and read("touchpoints").count() == 6


def test_only_due_images_are_renewed(spark, scratch):
    log = os.path.join(scratch, "calls")
    os.makedirs(log)
    link = lambda se: f"https://x.invalid/a.png?sp=r&se={se}&sig=1"
    late, soon = link("2024-02-15T00%3A00%3A00Z"), link("2024-02-15T00%3A00%3A01Z")
    rows = [  # summary, link, due
        ("same", late, True), ("same", soon, False), ("same", None, True), ("same", "", True), ("", None, False), (None, late, False), ("no stamp", "https://x.invalid/", False),
        ("odd", link("soon"), False), ("odd2", link("%zz"), False), ("plain", link("2024-01-01T00:00:00Z"), True), ("FAIL image", late, True), ("FAIL image", late, True),
    ]
    table = spark.createDataFrame([("c", str(i), text, url) for i, (text, url, _) in enumerate(rows)], "Customer string, customerId string, GeneratedText string, imageUrl string")

    def run(folder, now=NOW):
        out = refresh.renew_images(table, f"{scratch}/{folder}", image_factory=lambda: Model(log, "image"), store_root=f"{scratch}/store", now=now)
        return {int(r.customerId): r for r in out.collect()}

    found = run("one")
    assert len(found) == len(rows) and len(os.listdir(log)) == 2 + 4  # each distinct summary once; the refused one with three retries
    for i, (text, url, due) in enumerate(rows):
        r = found[i]
        assert (r.GeneratedText, r.old_url, r.due) == (text, url, due)
        renewed = due and text != "FAIL image"
        assert (re.match("https://images.invalid/", r.imageUrl or "") is not None) == renewed and (renewed or r.imageUrl == url)
        assert (r.error is not None) == (text == "FAIL image")
    run("two")
    assert len(os.listdir(log)) == 6 + 4  # only the refused one is tried again
    run("three", now=datetime(2031, 1, 1, tzinfo=timezone.utc))
    assert len(os.listdir(log)) > 12  # by then the stored images have expired as well
