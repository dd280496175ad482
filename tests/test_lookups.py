"""By-id requests answered from the stored lookup table."""

import datetime as dt
import glob

from digestline import schemas
from digestline.operators import feedback as fb
from digestline.plans import feedback_jobs
from digestline.streaming import lookups

T0 = dt.datetime(2023, 5, 1, tzinfo=dt.timezone.utc)
BY_ID = "feedback/{id}"


def _requests(spark, ids):
    return spark.createDataFrame([(n, BY_ID, i, T0) for n, i in enumerate(ids)], schemas.FEEDBACK_REQUEST)


def test_other_spellings_of_an_id_are_matched(spark):
    # Made-up ids; "b1" is stored in two spellings, the newer one under "{B1}".
    rows = [("a1", "A", "t", "u", T0), ("b1 ", "B", "old", "u", T0), ("{B1}", "B", "new", "u", T0 + dt.timedelta(1)), ("", "E", "e", "u", None)]
    stored = spark.createDataFrame(rows, "customerId string, Customer string, GeneratedText string, imageUrl string, generated_at timestamp")
    asked = ["a1", " {A1} ", "b1", "b1 ", "{{a1}}", "{}", "", None, "zz", "{ a1}"]
    got = [(r.match, r.stored_id, r.GeneratedText) for r in fb.match_requests(_requests(spark, asked), stored).orderBy("request_id").collect()]
    none = ("none", None, None)
    assert got == [("exact", "a1", "t"), ("alike", "a1", "t"), ("alike", "{B1}", "new"), ("exact", "b1 ", "old"), none, none, ("exact", "", "e"), none, none, none]


def test_a_stream_reads_only_the_buckets_it_needs_and_answers_once(spark, scratch):
    feedback = spark.createDataFrame([(f"N{i}", f"id{i}", f"t{i}", "u") for i in range(200)], schemas.FEEDBACK_TABLE)
    table, source, root = f"{scratch}/table", f"{scratch}/in", f"{scratch}/run"
    feedback_jobs.write_lookup_table(feedback, table)
    assert len(glob.glob(f"{table}/bucket=*")) == feedback_jobs.LOOKUP_BUCKETS
    # A bucket that no request needs holds a file that cannot be read.
    needed = {r.b for r in _requests(spark, ["id7", None]).select(fb.lookup_bucket(fb.F.col("customerId"), feedback_jobs.LOOKUP_BUCKETS).alias("b")).collect()}
    spare = next(b for b in range(feedback_jobs.LOOKUP_BUCKETS) if b not in needed)
    with open(f"{table}/bucket={spare}/broken.parquet", "wb") as f:
        f.write(b"not a table")
    _requests(spark, ["id7", None]).write.parquet(source)
    for _ in range(2):
        lookups.answer_stream(spark.readStream.schema(schemas.FEEDBACK_REQUEST).parquet(source), table, root)
    answers = spark.read.parquet(f"{root}/answers").orderBy("request_id").collect()
    assert [(r.request_id, r.found, r.GeneratedText) for r in answers] == [(0, True, "t7"), (1, False, None)]
