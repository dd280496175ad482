import json
import os
import sys
import uuid

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F

from digestline.operators import inference


class CountingChat:
    """Test double: echoes the prompt's last line; refuses prompts containing 'FAIL'."""

    def __init__(self, log_dir):
        self.log_dir = log_dir

    def complete(self, messages, max_tokens, model):
        open(os.path.join(self.log_dir, uuid.uuid4().hex), "w").close()
        prompt = messages[0]["content"]
        assert messages[0]["role"] == "system" and max_tokens == 100
        if "FAIL" in prompt:
            raise RuntimeError("refused")
        return prompt.splitlines()[-1]


# Workers cannot import this test module; ship its doubles by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _prompts(spark, rows):
    return spark.createDataFrame(rows, "regarding string, Customer string, customerId string, n_messages long, prompt string")


def test_failures_stay_per_row_and_reruns_call_only_missing(spark, scratch):
    log = os.path.join(scratch, "calls")
    os.makedirs(log)
    store = os.path.join(scratch, "store")
    rows = [("A", "A", "1", 1, "h\nalpha"), ("B", "B", "2", 1, "h\nFAIL"), (None, "", "3", 0, "h\n"), ("C", "C", "4", 2, "h\ngamma")]
    def factory():
        return CountingChat(log)

    out = {r.Customer: r for r in inference.summarize(_prompts(spark, rows), store_path=store, client_factory=factory, model="m", retries=1, threads=2, partitions=2).collect()}
    assert out["A"].GeneratedText == "alpha" and out["A"].error is None
    assert out["B"].GeneratedText is None and "refused" in out["B"].error
    assert out[""].error == "no_messages"
    first_calls = len(os.listdir(log))
    assert first_calls == 2 + 2  # A, C once; B twice (one retry)
    again = {r.Customer: r for r in inference.summarize(_prompts(spark, rows), store_path=store, client_factory=factory, model="m", retries=0).collect()}
    assert len(os.listdir(log)) == first_calls + 1  # only B is tried again
    assert again["C"].GeneratedText == "gamma"


def test_illustrate_skips_empty_text(spark, scratch):
    class Img:
        def generate(self, prompt, size, model):
            assert size == "1024x1024"
            return "https://images.invalid/" + str(len(prompt)) + ".png"

    df = spark.createDataFrame([("A", "1", "abc", "old"), ("B", "2", "", None), ("C", "3", None, None)], "Customer string, customerId string, GeneratedText string, imageUrl string")
    out = inference.illustrate(df, store_path=os.path.join(scratch, "img"), client_factory=Img, model="m").collect()
    assert [(r.Customer, r.imageUrl, r.error) for r in out] == [("A", "https://images.invalid/3.png", None)]


def test_long_prompts_reach_the_client_in_pieces(spark, scratch):
    class Chat:
        def complete(self, messages, max_tokens, model):
            pieces = list(messages[0]["content"])
            return f"{max(map(len, pieces))} {sum(map(len, pieces))} {pieces[-1][-1]}"

    text = "a" + "\u20ac" * 1_000_000 + "z"  # three bytes each, so that pieces end inside characters
    out = inference.summarize(_prompts(spark, [("A", "A", "1", 1, text)]), store_path=scratch + "/store", client_factory=Chat, model="m", retries=0).first()
    longest, total, last = out.GeneratedText.split()
    assert int(longest) <= inference.PIECE_BYTES and int(total) == len(text) and last == "z"


def test_a_task_never_holds_a_long_prompt_whole(spark, scratch):
    def held():
        with open("/proc/self/status") as status:
            return next(int(line.split()[1]) * 1024 for line in status if line.startswith("RssAnon"))

    class Chat:
        def __init__(self):
            self.before = held()

        def complete(self, messages, max_tokens, model):
            return f"{sum(map(len, messages[0]['content']))} {held() - self.before}"

    rows = _prompts(spark, [("A", "A", "1", 1, "0123456789")]).withColumn("prompt", F.repeat("prompt", F.lit(20_000_000)))
    out = inference.summarize(rows, store_path=scratch + "/store", client_factory=Chat, model="m", retries=0).first()
    length, grown = map(int, out.GeneratedText.split())
    assert length == 200_000_000 and grown < length


def test_reading_a_long_prompt_takes_no_memory_for_its_whole_length(spark, scratch):
    def resident():  # with the pages of mapped files
        with open("/proc/self/status") as status:
            return next(int(line.split()[1]) * 1024 for line in status if line.startswith("VmRSS"))

    class Chat:
        def complete(self, messages, max_tokens, model):
            before = resident()
            return f"{sum(map(len, messages[0]['content']))} {resident() - before}"

    rows = _prompts(spark, [("A", "A", "1", 1, "0123456789")]).withColumn("prompt", F.repeat("prompt", F.lit(5_000_000)))
    out = inference.summarize(rows, store_path=scratch + "/store", client_factory=Chat, model="m", retries=0).first()
    length, grown = map(int, out.GeneratedText.split())
    assert length == 50_000_000 and grown < length / 2


def test_long_text_is_sent_as_one_json_string():
    text = 'say "\u20ac"\n' * 200_000
    body = inference._json_body({"messages": [{"content": inference.LongText(pa.py_buffer(text.encode()))}], "n": 1})
    assert json.loads(b"".join(body)) == {"messages": [{"content": text}], "n": 1}
