"""Jobs over the served feedback table and the feedback requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digestline import schemas
from digestline.functions.codec import decode_body, encode_body
from digestline.operators import feedback as fb
from digestline.operators.batching import assign_batches
from digestline.operators.events import distinct_positions, landed_feedback
from digestline.operators.prompts import name_groups
from digestline.plans.common import MAX_BATCH_BYTES, MAX_EVENT_BYTES, sql_decoded_events, sql_entry_ts
from digestline.sources import sinks
from digestline.sources.tables import read_table
from digestline.sources.workspace import run_folder

#: Folders of the stored lookup table.
LOOKUP_BUCKETS = 16


def feedback_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "generated_text")


def requests_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feedback_requests")


def list_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listable feedback row in four columns; the rest go to a quarantine."""
    table = feedback_table(spark, data_dir)
    sinks.write_quarantine(fb.rejected_feedback(table), run_folder(spark, "feedback_quarantine"))
    return fb.list_feedback(table)


LIST_FEEDBACK_SQL = """
SELECT coalesce("Customer", '') AS "Customer", "customerId", coalesce("GeneratedText", '') AS "GeneratedText", "imageUrl"
FROM generated_text WHERE "customerId" IS NOT NULL AND "imageUrl" IS NOT NULL
"""


def first_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored feedback row per customer id, the table behind by-id lookups."""
    return fb.first_feedback(feedback_table(spark, data_dir))


FIRST_FEEDBACK_SQL = """
SELECT "customerId", "Customer", "GeneratedText", "imageUrl", n_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY "customerId" ORDER BY "GeneratedText" ASC NULLS LAST,
            "Customer" ASC NULLS LAST, "imageUrl" ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY "customerId")::BIGINT AS n_rows
  FROM generated_text WHERE "customerId" IS NOT NULL) WHERE rn = 1
"""


def lookup_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every by-id request with one stored row or ``found = false``."""
    return fb.lookup_feedback(requests_table(spark, data_dir), feedback_table(spark, data_dir))


LOOKUP_FEEDBACK_SQL = f"""
WITH f AS ({FIRST_FEEDBACK_SQL})
SELECT r.request_id, r."customerId", f."customerId" IS NOT NULL AS found, f."Customer", f."GeneratedText", f."imageUrl"
FROM feedback_requests r LEFT JOIN f ON r."customerId" = f."customerId"
WHERE r.route = 'feedback/{{id}}'
"""


def lookup_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per day and route, with hits and misses of by-id lookups."""
    return fb.lookup_hit_rate(requests_table(spark, data_dir), feedback_table(spark, data_dir))


LOOKUP_HIT_RATE_SQL = """
WITH ids AS (SELECT DISTINCT "customerId" FROM generated_text WHERE "customerId" IS NOT NULL),
r AS (SELECT q.*, ids."customerId" IS NOT NULL AS hit FROM feedback_requests q LEFT JOIN ids ON q."customerId" = ids."customerId")
SELECT (requested_at AT TIME ZONE 'UTC')::DATE AS day, route, count(*)::BIGINT AS n_requests,
       CASE WHEN route = 'feedback/{id}' THEN count(*) FILTER (WHERE hit) END::BIGINT AS n_found,
       CASE WHEN route = 'feedback/{id}' THEN count(*) FILTER (WHERE NOT hit) END::BIGINT AS n_not_found
FROM r GROUP BY 1, 2
"""


def top_requested_ids(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The customer ids most often requested by id."""
    return fb.top_requested_ids(requests_table(spark, data_dir), k)


TOP_REQUESTED_IDS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, "customerId")::INTEGER AS rank, "customerId",
       count(*)::BIGINT AS n_requests
FROM feedback_requests WHERE route = 'feedback/{id}' AND "customerId" IS NOT NULL
GROUP BY "customerId" ORDER BY n_requests DESC, "customerId" LIMIT 20
"""


def duplicate_feedback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids with several stored feedback rows."""
    return fb.duplicate_feedback_report(feedback_table(spark, data_dir))


DUPLICATE_FEEDBACK_REPORT_SQL = """
SELECT "customerId", count(*)::BIGINT AS n_rows, count(DISTINCT "GeneratedText")::BIGINT AS n_texts,
       count(DISTINCT "imageUrl")::BIGINT AS n_urls, count(DISTINCT "Customer")::BIGINT AS n_names
FROM generated_text WHERE "customerId" IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""


def summary_word_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored summaries checked against the requested 30-word limit."""
    return fb.summary_word_audit(feedback_table(spark, data_dir))


SUMMARY_WORD_AUDIT_SQL = """
WITH w AS (SELECT "Customer", "customerId", "GeneratedText" AS t,
                  len(regexp_extract_all("GeneratedText", '[^ \\t\\r\\n]+'))::INTEGER AS n FROM generated_text)
SELECT "Customer", "customerId", n AS n_words,
       CASE WHEN t IS NULL OR n = 0 THEN 'missing' WHEN n > 30 THEN 'over_limit' ELSE 'ok' END AS status
FROM w
"""


def pending_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name groups with activity but no usable stored feedback."""
    groups = name_groups(read_table(spark, data_dir, "activity_touchpoints"))
    return fb.pending_summaries(groups, feedback_table(spark, data_dir))


PENDING_SUMMARIES_SQL = """
WITH g AS (SELECT regarding, max("customerId") AS "customerId", count(*)::BIGINT AS n_messages
           FROM activity_touchpoints WHERE regarding IS NOT NULL GROUP BY regarding),
u AS (SELECT DISTINCT "customerId" FROM generated_text
      WHERE coalesce("customerId", '') <> '' AND coalesce("GeneratedText", '') <> '' AND coalesce("imageUrl", '') <> '')
SELECT regarding, "customerId", n_messages FROM g
WHERE "customerId" IS NULL OR "customerId" NOT IN (SELECT "customerId" FROM u)
"""


def customer_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One digest row per customer id: activity volume, recency and a stored summary."""
    return fb.customer_digest(read_table(spark, data_dir, "activity_touchpoints"), feedback_table(spark, data_dir))


CUSTOMER_DIGEST_SQL = """
WITH a AS (SELECT "customerId", count(*)::BIGINT AS n_messages, max(ENTRY_TS) AS last_entry
           FROM activity_touchpoints WHERE "customerId" IS NOT NULL GROUP BY 1),
f AS (SELECT "customerId", "GeneratedText", "imageUrl" FROM (
        SELECT *, row_number() OVER (PARTITION BY "customerId" ORDER BY "GeneratedText" ASC NULLS LAST, "imageUrl" ASC NULLS LAST) AS rn
        FROM generated_text WHERE "customerId" IS NOT NULL AND coalesce("GeneratedText", '') <> '') WHERE rn = 1)
SELECT a."customerId", n_messages, last_entry, f."customerId" IS NOT NULL AS has_feedback, f."GeneratedText", f."imageUrl"
FROM a LEFT JOIN f ON a."customerId" = f."customerId"
""".replace("ENTRY_TS", sql_entry_ts('"entryTime"'))


def export_feedback_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listable feedback rows written as JSON lines, returned as read back."""
    out = run_folder(spark, "feedback_json")
    sinks.write_json_lines(fb.list_feedback(feedback_table(spark, data_dir)), out)
    return sinks.read_json_lines(spark, out, schemas.FEEDBACK_TABLE)


EXPORT_FEEDBACK_JSON_SQL = LIST_FEEDBACK_SQL


def feedback_as_of_request(spark: SparkSession, data_dir: str, bucket_seconds: int = 86_400) -> DataFrame:
    """For each by-id request, the feedback published for that id by request time.

    ``bucket_seconds`` sets the time buckets of the as-of search; smaller
    buckets spread a customer with very many events over more tasks.
    """
    events = landed_feedback(distinct_positions(read_table(spark, data_dir, "feedback_stream")))
    events = events.where(F.col("customerId").isNotNull())
    return fb.feedback_as_of(requests_table(spark, data_dir), events, bucket_seconds)


FEEDBACK_AS_OF_REQUEST_SQL = f"""
WITH {sql_decoded_events("feedback_stream", schemas.FEEDBACK_FIELDS)},
e AS (SELECT * FROM ev WHERE ok AND "customerId" IS NOT NULL),
r AS (SELECT * FROM feedback_requests WHERE route = 'feedback/{{id}}'),
m AS (SELECT r.request_id, e."GeneratedText", e."imageUrl", e.enqueued_time,
             row_number() OVER (PARTITION BY r.request_id ORDER BY e.enqueued_time DESC, e.partition DESC, e."offset" DESC) AS rn
      FROM r JOIN e ON e."customerId" = r."customerId" AND e.enqueued_time <= r.requested_at)
SELECT r.request_id, r."customerId", m."GeneratedText", m."imageUrl", m.enqueued_time AS feedback_at
FROM r LEFT JOIN (SELECT * FROM m WHERE rn = 1) m ON m.request_id = r.request_id
"""


def republish_feedback(
    spark: SparkSession,
    data_dir: str,
    max_event_bytes: int = MAX_EVENT_BYTES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    shards: int = 8,
) -> DataFrame:
    """Backfill topic 2 from the served table in size-limited batches."""
    root = run_folder(spark, "republish_feedback")
    table = feedback_table(spark, data_dir)
    body = encode_body(
        F.coalesce("Customer", F.lit("")).alias("Customer"),
        "customerId",
        F.coalesce("GeneratedText", F.lit("")).alias("GeneratedText"),
        "imageUrl",
    )
    rows = fb.feedback_with_reason(table).withColumn("_body", body).withColumn("bytes", F.octet_length("_body"))
    rows = rows.withColumn(
        "reject_reason",
        F.coalesce(F.col("reject_reason"), F.when(F.col("bytes") > min(max_event_bytes, max_batch_bytes), F.lit(schemas.OVERSIZED))),
    )
    with sinks.cached(rows) as rows:
        sinks.write_quarantine(rows.where(F.col("reject_reason").isNotNull()).drop("_body", "bytes"), f"{root}/quarantine")
        events = rows.where(F.col("reject_reason").isNull()).select(
            F.col("customerId").alias("key"), F.encode("_body", "UTF-8").alias("value"), "bytes"
        )
        events = assign_batches(events, key="key", size="bytes", order=["key", "value"], shards=shards, max_batch_bytes=max_batch_bytes)
        published = sinks.publish_then_read(events, sinks.Topic(path=f"{root}/topic"), extra_columns=["bytes"])
    decoded = decode_body(F.col("value"), schemas.FEEDBACK_BODY)
    return published.select("key", *[decoded[f].alias(f) for f in schemas.FEEDBACK_FIELDS], "shard", "batch_no")


def image_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feedback_log")


def write_lookup_table(rows: DataFrame, path: str, buckets: int = LOOKUP_BUCKETS, mode: str = "errorifexists") -> None:
    """Writes one row per customer id in folders by the id's bucket, so that a lookup reads only the buckets it needs.

    Choose ``buckets`` so that a task can write one of them; readers need the same number.
    """
    bucketed = rows.withColumn("bucket", fb.lookup_bucket(F.col("customerId"), buckets))
    sinks.write_table(bucketed.repartition("bucket"), path, mode, partition_by=["bucket"])


def read_lookup_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LOOKUP_TABLE).parquet(path)


def feedback_lookup_table(
    spark: SparkSession, data_dir: str, table_path: str | None = None, buckets: int = LOOKUP_BUCKETS
) -> DataFrame:
    """Writes the table that by-id lookups read, each customer id's newest feedback, and returns it."""
    newest = fb.newest_feedback(feedback_table(spark, data_dir), image_log(spark, data_dir))
    table_path = table_path or run_folder(spark, "feedback_lookup")
    write_lookup_table(newest, table_path, buckets)
    return read_lookup_table(spark, table_path).select(*newest.columns)


def answer_requests(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Answers by-id requests from a table that ``feedback_lookup_table`` wrote, without reading the served feedback."""
    return fb.answer_requests(requests_table(spark, data_dir), read_lookup_table(spark, table_path))


def answer_requests_from_lookup_table(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Writes the lookup table and answers all by-id requests from it, also ids sent in capitals, braces or spaces."""
    return fb.match_requests(requests_table(spark, data_dir), feedback_lookup_table(spark, data_dir, table_path))


_SQL_IMAGE_TIMES = 'SELECT "imageUrl" AS url, min(generated_at) AS made FROM feedback_log GROUP BY 1'

FEEDBACK_LOOKUP_TABLE_SQL = f"""
SELECT "customerId", "Customer", "GeneratedText", "imageUrl", made AS generated_at
FROM generated_text LEFT JOIN ({_SQL_IMAGE_TIMES}) ON "imageUrl" = url WHERE "customerId" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "customerId" ORDER BY made DESC NULLS LAST, "GeneratedText" NULLS LAST, "Customer" NULLS LAST,
                           "imageUrl" NULLS LAST) = 1
"""


SQL_PLAIN_ID = (
    "nullif(translate(regexp_replace(trim({0}, ' '), '^\\{{(.*)\\}}$', '\\1', 's'), "
    "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')"
)

ANSWER_REQUESTS_FROM_LOOKUP_TABLE_SQL = f"""
WITH t AS ({FEEDBACK_LOOKUP_TABLE_SQL}),
c AS (SELECT r.request_id, r."customerId", t."customerId" AS stored_id, t."Customer", t."GeneratedText", t."imageUrl", t.generated_at
      FROM feedback_requests r LEFT JOIN t
        ON r."customerId" = t."customerId" OR {SQL_PLAIN_ID.format('r."customerId"')} = {SQL_PLAIN_ID.format('t."customerId"')}
      WHERE r.route = 'feedback/{{id}}')
SELECT request_id, "customerId", CASE WHEN stored_id IS NULL THEN 'none' WHEN stored_id = "customerId" THEN 'exact' ELSE 'alike' END AS match,
       stored_id, "Customer", "GeneratedText", "imageUrl", generated_at
FROM c QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY coalesce(stored_id = "customerId", false) DESC, generated_at DESC NULLS LAST,
                                  "GeneratedText" NULLS LAST, "Customer" NULLS LAST, "imageUrl" NULLS LAST, stored_id) = 1
"""


def feedback_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each customer's served feedback lags behind the latest activity."""
    touchpoints = read_table(spark, data_dir, "activity_touchpoints")
    return fb.feedback_freshness(touchpoints, feedback_table(spark, data_dir), image_log(spark, data_dir))


FEEDBACK_FRESHNESS_SQL = f"""
WITH a AS (SELECT "customerId" AS cid, max({sql_entry_ts('"entryTime"')}) AS last FROM activity_touchpoints WHERE cid IS NOT NULL GROUP BY 1),
f AS (SELECT "customerId" AS fid, max(made) AS made FROM generated_text LEFT JOIN ({_SQL_IMAGE_TIMES}) ON "imageUrl" = url
      WHERE fid IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(cid, fid) AS id, fid, last, made, floor((epoch_us(last) - epoch_us(made)) / 1000000)::BIGINT AS behind
      FROM a FULL JOIN f ON cid = fid)
SELECT id AS "customerId", last AS last_activity_at, made AS feedback_at, behind AS seconds_behind,
       CASE WHEN fid IS NULL THEN 'no_feedback' WHEN behind IS NULL THEN 'unknown' WHEN last > made THEN 'stale' ELSE 'current' END AS status
FROM j
"""


def summary_support_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each summary's words that the customer's own messages contain, to find invented summaries."""
    return fb.summary_support(feedback_table(spark, data_dir), read_table(spark, data_dir, "activity_touchpoints"))


_SQL_WORDS = (
    "list_distinct(regexp_extract_all(translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[\\p{{L}}\\p{{Nd}}]+'))"
)

SUMMARY_SUPPORT_AUDIT_SQL = f"""
WITH t AS (SELECT "customerId" AS id, count(*) AS n, list_distinct(flatten(list({_SQL_WORDS.format('coalesce(description, chr(32))')}))) AS used
           FROM activity_touchpoints WHERE "customerId" IS NOT NULL GROUP BY 1),
w AS (SELECT *, coalesce({_SQL_WORDS.format('"GeneratedText"')}, []) AS said FROM generated_text LEFT JOIN t ON "customerId" = id),
c AS (SELECT *, len(said)::BIGINT AS n_words, coalesce(len(list_intersect(said, used)), 0)::BIGINT AS n_supported FROM w)
SELECT "Customer", "customerId", "GeneratedText", coalesce(n, 0)::BIGINT AS n_messages, n_words, n_supported,
       CASE WHEN n_words > 0 THEN n_supported / n_words END AS support FROM c
"""
