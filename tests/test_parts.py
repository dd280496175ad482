"""Summaries of long histories: what the prompts hold, how they are combined, and what a rerun calls."""

import os
import random
import re
import sys
import uuid
from collections import defaultdict

from pyspark import cloudpickle

from digestline.operators import inference, parts, prompts
from digestline.plans import enrich

HEADER = 3  # lines


class Shortener:
    """Test double: answers with the first letters of what it was sent, and keeps the prompt."""

    def __init__(self, log_dir):
        self.log_dir = log_dir

    def complete(self, messages, max_tokens, model):
        prompt = messages[0]["content"]
        with open(os.path.join(self.log_dir, uuid.uuid4().hex), "w", newline="") as log:
            log.write(prompt)
        if "FAIL" in prompt:
            raise RuntimeError("refused")
        return prompt.split("\n", HEADER)[HEADER].replace("Email:\n", "").strip()[:40]


class Parrot:
    """Test double: repeats all that it was sent."""

    def complete(self, messages, max_tokens, model):
        return messages[0]["content"].split("\n", HEADER)[HEADER]


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _rows():
    rnd = random.Random(4)
    text = lambda n: "".join(rnd.choice("abcdé fgh") for _ in range(n))  # never holds the label
    rows = [("Ann", f"id{i:03}", text(rnd.choice([0, 1, 7, 90, 900, 5000]))) for i in range(60)]
    rows += [("Ann", None, text(50)), ("Ann", None, ""), ("Ann", None, ""), ("Bo", "x", ""), ("Cy", "x", text(9)), ("Cy", "a", text(30))]
    return rows + [("Di", "1", "q" * 1500), ("Di", "2", "FAIL"), ("N" * 1200, "1", text(900)), ("", "1", text(2000))]


def test_every_character_is_sent_once_and_no_prompt_is_too_long(spark, scratch):
    rows = _rows()
    messages = spark.createDataFrame(rows, "regarding string, id string, text string").repartition(5)
    found = parts.cut_into_parts(messages, 1000, f"{scratch}/m").collect()
    sent, history = defaultdict(dict), defaultdict(str)
    for r in found:
        sent[r.regarding][r.part] = r.prompt
    for name, _, text in sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or "", r[2])):
        history[name] += text
    assert sent.pop("N" * 1200) == {0: None}
    for name, by_part in sent.items():
        head = f'{prompts.HEADER_PREFIX}{name}{prompts.HEADER_SUFFIX}'
        assert sorted(by_part) == list(range(len(by_part)))
        assert all(p.startswith(head) and len(p) <= 1000 for p in by_part.values())
        bodies = [re.sub("\nEmail:\n", "", "\n" + by_part[k][len(head) :])[:-1] for k in sorted(by_part)]
        assert "".join(bodies).replace("\n", "") == history[name]
    assert len(sent["Cy"]) == len(sent["Bo"]) == 1 < len(sent["Di"]) and {r.n_parts for r in found if r.regarding == "Ann"} == {len(sent["Ann"])}


def test_long_histories_end_in_one_summary_and_reruns_call_nothing(spark, scratch):
    log = os.path.join(scratch, "calls")
    os.makedirs(log)
    os.makedirs(f"{scratch}/data")
    rows = [("1/1/2024", f"c{i % 3}", name, None, text, i_d) for i, (name, i_d, text) in enumerate(_rows())]
    table = spark.createDataFrame([*rows, (None, "c", None, None, "no name", "9")], "entryTime string, customerId string, regarding string, subject string, description string, activityid string")
    table.write.parquet(f"{scratch}/data/activity_touchpoints.parquet")

    def run(**more):
        out = enrich.summarize_in_parts(spark, f"{scratch}/data", chat_factory=lambda: Shortener(log), store_root=f"{scratch}/store", max_chars=1000, **more)
        return {r.regarding: r for r in out.collect()}

    found = run()
    assert set(found) == {"Ann", "Bo", "Cy", "Di", "", "N" * 1200}
    assert found["Ann"].n_messages == 63 and found["Ann"].n_parts > 9 and found["Ann"].error is None
    assert found["Ann"].GeneratedText and found["Cy"].n_parts == 1
    assert found["Di"].GeneratedText is None and "refused" in found["Di"].error
    assert found["N" * 1200].error == parts.NO_ROOM
    calls = [open(os.path.join(log, f), newline="").read() for f in os.listdir(log)]
    assert max(map(len, calls)) <= 1000 and len({c for c in calls if "FAIL" not in c}) == len([c for c in calls if "FAIL" not in c])
    assert run() == found
    again = len(os.listdir(log)) - len(calls)
    assert 0 < again == sum("FAIL" in c for c in calls)  # only the failed part is tried again


def test_summaries_that_do_not_get_shorter_end(spark, scratch):
    messages = spark.createDataFrame([("Ann", "1", "x" * 3000), ("Bo", "1", "y")], "regarding string, id string, text string")
    ask = lambda p: inference.summarize(p, store_path=f"{scratch}/s", client_factory=Parrot, model="m")
    found = {r.regarding: r.error for r in parts.summarize_in_parts(messages, f"{scratch}/r", max_chars=1000, summarize=ask).collect()}
    assert found == {"Ann": parts.NOT_SHORTER, "Bo": None}
