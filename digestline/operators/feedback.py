"""Served-feedback operators: list, per-id lookups, audits and the digest.

Ids compare exactly: case, braces and spaces matter and NULL never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from digestline import schemas
from digestline.functions.keys import plain_id
from digestline.functions.text import distinct_words, word_count
from digestline.functions.times import parse_entry_time, utc_day

BY_ID_ROUTE = "feedback/{id}"
LIST_ROUTE = "feedback"


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def feedback_with_reason(feedback: DataFrame) -> DataFrame:
    """Each row with the reason it cannot be listed (NULL when listable)."""
    reason = F.when(F.col("customerId").isNull(), F.lit(schemas.MISSING_CUSTOMER_ID)).when(
        F.col("imageUrl").isNull(), F.lit(schemas.MISSING_IMAGE_URL)
    )
    return feedback.withColumn("reject_reason", reason)


def to_feedback(summaries: DataFrame) -> DataFrame:
    """Summary rows in the published feedback shape: Customer, customerId, GeneratedText, imageUrl.

    No row is filtered: a NULL name, id or URL stays NULL.
    """
    return summaries.select("Customer", "customerId", "GeneratedText", "imageUrl")


def list_feedback(feedback: DataFrame) -> DataFrame:
    """Listable rows in the four published columns; NULL name or text as ''."""
    return feedback.where(F.col("customerId").isNotNull() & F.col("imageUrl").isNotNull()).select(
        F.coalesce("Customer", F.lit("")).alias("Customer"),
        "customerId",
        F.coalesce("GeneratedText", F.lit("")).alias("GeneratedText"),
        "imageUrl",
    )


def rejected_feedback(feedback: DataFrame) -> DataFrame:
    return feedback_with_reason(feedback).where(F.col("reject_reason").isNotNull())


def _pick_order(*cols: str) -> Column:
    """Struct ordering the given columns ascending with NULLs last."""
    fields = []
    for c in cols:
        fields += [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]
    return F.struct(*fields)


def first_feedback(feedback: DataFrame, order: tuple[str, ...] = ("GeneratedText", "Customer", "imageUrl")) -> DataFrame:
    """One row per non-NULL customer id: the first row in ``order`` and the row count.

    The pick is a ``min`` over a struct, a partial aggregate, so customers
    with many stored rows are reduced map-side instead of sorted in one task.
    """
    picked = feedback.where(F.col("customerId").isNotNull()).groupBy("customerId").agg(
        F.min(_pick_order(*order)).alias("p"), F.count(F.lit(1)).alias("n_rows")
    )
    return picked.select("customerId", "p.Customer", "p.GeneratedText", "p.imageUrl", "n_rows")


def by_id_requests(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("route") == F.lit(BY_ID_ROUTE))


def image_times(log: DataFrame) -> DataFrame:
    """When each logged image was first generated: ``imageUrl`` and ``generated_at``."""
    return log.where(F.col("imageUrl").isNotNull()).groupBy("imageUrl").agg(F.min("generated_at").alias("generated_at"))


def _newest_first(*last: str) -> Column:
    """Struct ordering feedback by its image's time, latest first and undated last, then by its values and ``last``."""
    return F.struct(
        F.col("generated_at").isNull().alias("undated"),
        (-F.unix_micros("generated_at")).alias("age"),
        _pick_order("GeneratedText", "Customer", "imageUrl", *last).alias("row"),
        "generated_at",
    )


def newest_feedback(feedback: DataFrame, log: DataFrame) -> DataFrame:
    """Each customer id's feedback row with the latest image, the table that by-id lookups read.

    Rows without a logged image come last; ties go to the first row by text,
    name and URL.
    """
    dated = feedback.where(F.col("customerId").isNotNull()).join(image_times(log), "imageUrl", "left")
    picked = dated.groupBy("customerId").agg(F.min(_newest_first()).alias("p"))
    return picked.select("customerId", "p.row.Customer", "p.row.GeneratedText", "p.row.imageUrl", "p.generated_at")


def feedback_freshness(touchpoints: DataFrame, feedback: DataFrame, log: DataFrame) -> DataFrame:
    """Per customer id: how many seconds the served feedback lags behind the latest activity.

    ``status`` is ``no_feedback``, ``unknown`` (either time is missing),
    ``stale`` or ``current``.
    """
    active = touchpoints.where(F.col("customerId").isNotNull()).groupBy("customerId").agg(
        F.max(parse_entry_time(F.col("entryTime"))).alias("last_activity_at")
    )
    served = feedback.where(F.col("customerId").isNotNull()).join(image_times(log), "imageUrl", "left")
    served = served.groupBy("customerId").agg(F.max("generated_at").alias("feedback_at"), F.lit(True).alias("served"))
    behind = F.floor((F.unix_micros("last_activity_at") - F.unix_micros("feedback_at")) / F.lit(1_000_000))
    status = (
        F.when(F.col("served").isNull(), "no_feedback")
        .when(behind.isNull(), "unknown")
        .when(F.col("last_activity_at") > F.col("feedback_at"), "stale")
        .otherwise("current")
    )
    return active.join(served, "customerId", "full").select(
        "customerId", "last_activity_at", "feedback_at", behind.alias("seconds_behind"), status.alias("status")
    )


def summary_support(feedback: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """How many of each summary's distinct words the customer's own messages contain.

    Words are compared as pairs of customer id and word, so a customer with
    very many messages is spread over tasks by word. Each word of a summary
    carries a digest of its text, not the text. Spark takes exploded words to be
    as small as the texts they come from, so the join is told not to broadcast them.
    """
    ids = touchpoints.where(F.col("customerId").isNotNull())
    messages = ids.groupBy("customerId").agg(F.count(F.lit(1)).alias("n_messages"))
    used = ids.select("customerId", F.explode(distinct_words(F.col("description"))).alias("word")).distinct()
    digest = F.unhex(F.sha2("GeneratedText", 256)).alias("digest")
    summaries = feedback.select("customerId", "GeneratedText").distinct()
    said = summaries.select("customerId", digest, F.explode(distinct_words(F.col("GeneratedText"))).alias("word"))
    supported = said.join(used.hint("merge"), ["customerId", "word"]).groupBy("customerId", "digest").agg(F.count(F.lit(1)).alias("n_supported"))
    rows = feedback.withColumn("n_words", F.coalesce(F.size(distinct_words(F.col("GeneratedText"))), F.lit(0)).cast("long"))
    n_supported = F.coalesce("n_supported", F.lit(0).cast("long"))
    return rows.select("*", digest).join(messages, "customerId", "left").join(supported, ["customerId", "digest"], "left").select(
        "Customer",
        "customerId",
        "GeneratedText",
        F.coalesce("n_messages", F.lit(0).cast("long")).alias("n_messages"),
        "n_words",
        n_supported.alias("n_supported"),
        F.when(F.col("n_words") > 0, n_supported / F.col("n_words")).alias("support"),
    )


def lookup_feedback(requests: DataFrame, feedback: DataFrame) -> DataFrame:
    """One answer per by-id request: a whole stored row, or ``found = false``."""
    return answer_requests(requests, first_feedback(feedback))


def answer_requests(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Answers by-id requests from a stored table with one row per customer id."""
    table = stored.select(
        F.col("customerId").alias("_cid"), "Customer", "GeneratedText", "imageUrl"
    )
    reqs = by_id_requests(requests).select("request_id", "customerId")
    joined = reqs.join(table, reqs["customerId"] == table["_cid"], "left")
    return joined.select(
        "request_id",
        "customerId",
        F.col("_cid").isNotNull().alias("found"),
        "Customer",
        "GeneratedText",
        "imageUrl",
    )


def lookup_bucket(customer_id: Column, buckets: int) -> Column:
    """Bucket of the stored lookup table that holds an id, in any spelling."""
    return F.pmod(F.xxhash64(plain_id(customer_id)), F.lit(buckets)).cast("int")


def match_requests(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Answers by-id requests from stored rows with exactly the sent id, else with the same id in another spelling.

    ``stored`` has one row per exact customer id. Of several spellings the
    newest feedback answers. ``match`` is ``exact``, ``alike`` or ``none``.
    """
    table = stored.withColumnRenamed("customerId", "stored_id")
    row = _newest_first("stored_id")
    exact = table.select(F.col("stored_id").alias("_id"), row.alias("_exact"))
    alike = table.groupBy(plain_id(F.col("stored_id")).alias("_plain")).agg(F.min(row).alias("_alike"))
    asked = by_id_requests(requests).select("request_id", "customerId", plain_id(F.col("customerId")).alias("_asked"))
    found = asked.join(exact, F.col("customerId") == F.col("_id"), "left").join(alike, F.col("_asked") == F.col("_plain"), "left")
    match = F.when(F.col("_exact").isNotNull(), "exact").when(F.col("_alike").isNotNull(), "alike").otherwise("none")
    return found.select("request_id", "customerId", match.alias("match"), F.coalesce("_exact", "_alike").alias("a")).select(
        "request_id", "customerId", "match", "a.row.stored_id", "a.row.Customer", "a.row.GeneratedText", "a.row.imageUrl", "a.generated_at"
    )


def lookup_hit_rate(requests: DataFrame, feedback: DataFrame) -> DataFrame:
    """Requests per UTC day and route, with found and not-found counts for by-id."""
    ids = feedback.where(F.col("customerId").isNotNull()).select(F.col("customerId").alias("_cid")).distinct()
    joined = requests.join(ids, requests["customerId"] == ids["_cid"], "left")
    by_id = F.col("route") == F.lit(BY_ID_ROUTE)
    found = F.col("_cid").isNotNull()
    agg = joined.groupBy(utc_day(F.col("requested_at")).alias("day"), "route").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(by_id & found).alias("_found"),
        F.count_if(by_id & ~found).alias("_not_found"),
    )
    return agg.select(
        "day",
        "route",
        "n_requests",
        F.when(F.col("route") == F.lit(BY_ID_ROUTE), F.col("_found")).alias("n_found"),
        F.when(F.col("route") == F.lit(BY_ID_ROUTE), F.col("_not_found")).alias("n_not_found"),
    )


def top_requested_ids(requests: DataFrame, k: int = 20) -> DataFrame:
    """The k ids most requested by id; ties by id ascending.

    The ordering runs as a distributed top-k; the final numbering sees only
    the k surviving rows.
    """
    counts = (
        by_id_requests(requests)
        .where(F.col("customerId").isNotNull())
        .groupBy("customerId")
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )
    top = counts.orderBy(F.col("n_requests").desc(), F.col("customerId").asc()).limit(k)
    w = Window.orderBy(F.col("n_requests").desc(), F.col("customerId").asc())
    return top.select(F.row_number().over(w).alias("rank"), "customerId", "n_requests")


def duplicate_feedback_report(feedback: DataFrame) -> DataFrame:
    """Customer ids with several stored rows, and how much those rows differ."""
    return (
        feedback.where(F.col("customerId").isNotNull())
        .groupBy("customerId")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("GeneratedText").alias("n_texts"),
            F.count_distinct("imageUrl").alias("n_urls"),
            F.count_distinct("Customer").alias("n_names"),
        )
        .where(F.col("n_rows") > 1)
    )


def summary_word_audit(feedback: DataFrame, limit: int = 30) -> DataFrame:
    """Words per stored summary against the requested limit."""
    n = word_count(F.col("GeneratedText"))
    status = F.when(F.col("GeneratedText").isNull() | (n == 0), F.lit("missing")).when(n > limit, F.lit("over_limit")).otherwise(F.lit("ok"))
    return feedback.select("Customer", "customerId", n.cast("int").alias("n_words"), status.alias("status"))


def usable_feedback_ids(feedback: DataFrame) -> DataFrame:
    """Distinct ids having a row with id, text and URL all present."""
    usable = _present(F.col("customerId")) & _present(F.col("GeneratedText")) & _present(F.col("imageUrl"))
    return feedback.where(usable).select("customerId").distinct()


def pending_summaries(name_groups: DataFrame, feedback: DataFrame) -> DataFrame:
    """Name groups whose id has no usable stored feedback (NULL ids included)."""
    done = usable_feedback_ids(feedback)
    return name_groups.join(done, "customerId", "left_anti").select("regarding", "customerId", "n_messages")


def customer_digest(touchpoints: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per exact customer id: activity volume, recency and one stored summary."""
    activity = (
        touchpoints.where(F.col("customerId").isNotNull())
        .groupBy("customerId")
        .agg(F.count(F.lit(1)).alias("n_messages"), F.max(parse_entry_time(F.col("entryTime"))).alias("last_entry"))
    )
    summaries = (
        feedback.where(F.col("customerId").isNotNull() & _present(F.col("GeneratedText")))
        .groupBy("customerId")
        .agg(F.min(_pick_order("GeneratedText", "imageUrl")).alias("p"))
    )
    out = activity.join(summaries, "customerId", "left")
    return out.select(
        "customerId",
        "n_messages",
        "last_entry",
        F.col("p").isNotNull().alias("has_feedback"),
        F.col("p.GeneratedText").alias("GeneratedText"),
        F.col("p.imageUrl").alias("imageUrl"),
    )


def feedback_as_of(requests: DataFrame, events: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """For each by-id request, the latest feedback event for its id at request time.

    ``events`` holds customerId, enqueued_time, partition, offset,
    GeneratedText and imageUrl. Time is cut into buckets: the latest event
    per (id, bucket) is a partial aggregate, and each request looks at its
    own bucket and, failing that, the latest earlier bucket. No step holds
    all of one customer's events, however many there are.
    """
    ev = events.select(
        "customerId",
        F.floor(F.unix_micros("enqueued_time") / F.lit(bucket_seconds * 1_000_000)).alias("bucket"),
        F.struct("enqueued_time", "partition", "offset", "GeneratedText", "imageUrl").alias("e"),
    )
    reqs = by_id_requests(requests).select(
        "request_id",
        "customerId",
        "requested_at",
        F.floor(F.unix_micros("requested_at") / F.lit(bucket_seconds * 1_000_000)).alias("bucket"),
    )
    # Same bucket: requests and events of one (id, bucket) in time order;
    # events sort before a request at the same instant, and the running
    # maximum of the event struct is the latest event at or before it.
    e_type = ev.schema["e"].dataType
    timeline = ev.select(
        "customerId", "bucket", F.col("e.enqueued_time").alias("t"), F.lit(0).alias("kind"),
        F.lit(None).cast("long").alias("request_id"), "e",
    ).unionByName(
        reqs.select(
            "customerId", "bucket", F.col("requested_at").alias("t"), F.lit(1).alias("kind"),
            "request_id", F.lit(None).cast(e_type).alias("e"),
        )
    )
    upto = Window.partitionBy("customerId", "bucket").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same = (
        timeline.withColumn("same", F.max("e").over(upto))
        .where(F.col("kind") == 1)
        .select("request_id", "same")
    )
    # Earlier buckets: the latest event of each (id, bucket); a range window
    # over that small table (one row per id and bucket, never per event)
    # carries the latest event of all strictly earlier buckets.
    per_bucket = ev.groupBy("customerId", "bucket").agg(F.max("e").alias("last"))
    req_buckets = reqs.select("customerId", "bucket").distinct().withColumn("last", F.lit(None).cast(per_bucket.schema["last"].dataType))
    earlier = Window.partitionBy("customerId").orderBy("bucket").rangeBetween(Window.unboundedPreceding, -1)
    prior = (
        per_bucket.unionByName(req_buckets)
        .withColumn("prior", F.max("last").over(earlier))
        .groupBy("customerId", "bucket")
        .agg(F.max("prior").alias("prior"))
    )
    out = reqs.join(same, "request_id", "left").join(prior, ["customerId", "bucket"], "left")
    pick = F.coalesce(F.col("same"), F.col("prior"))
    return out.select(
        "request_id",
        "customerId",
        pick["GeneratedText"].alias("GeneratedText"),
        pick["imageUrl"].alias("imageUrl"),
        pick["enqueued_time"].alias("feedback_at"),
    )
