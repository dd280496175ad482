"""Per-customer rollups and summarisation prompts over the touchpoint table.

Groups are display names (``regarding``) by default, so namesakes share a
summary; all NULL names form one group that matches no rows. Strings
compare by code point, so case, accents and trailing spaces matter.

Prompts are concatenated in two levels: first per (group, piece), then per
group over its ordered pieces. A group with a large share of all rows is cut
into pieces at sort keys taken from a sample, whatever its ids and texts
look like, so its blocks are sorted and joined by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from digestline.functions.keys import request_key
from digestline.functions.text import estimated_tokens
from digestline.functions.times import parse_entry_time

# Header and block label of the summarisation prompt (the text the model is sent).
HEADER_PREFIX = "This is the email which the customer "
HEADER_SUFFIX = 'has sent:\n".\n Please very briefly summarize this customer emails in a paragraph of 30 words or less.\n'
BLOCK_LABEL = "Email:\n"

#: Rows that one task sorts at ease; smaller tables are not cut.
PIECE_ROWS = 50_000
#: Sampled rows per piece: enough to keep pieces within a small factor of each other.
PIECE_SAMPLES = 40


def header(name: Column, prefix: str = HEADER_PREFIX, suffix: str = HEADER_SUFFIX) -> Column:
    """Prompt header with the customer name filled in ('' for NULL)."""
    return F.concat(F.lit(prefix), F.coalesce(name, F.lit("")), F.lit(suffix))


def block(description: Column, label: str = BLOCK_LABEL) -> Column:
    """One labelled block per activity; NULL description as ''."""
    return F.concat(F.lit(label), F.coalesce(description, F.lit("")), F.lit("\n"))


def customer_rollup(touchpoints: DataFrame, key: str = "regarding") -> DataFrame:
    """One row per group with the independent string maxima of description and id."""
    other = "customerId" if key == "regarding" else "regarding"
    return touchpoints.groupBy(key).agg(
        F.max("description").alias("description"), F.max(other).alias(other)
    ).select(key, "description", other)


def customer_history(touchpoints: DataFrame) -> DataFrame:
    """Each rolled-up name with its own rows' descriptions and activity ids.

    Named rows are joined to the one-row-per-name rollup (rows on the
    streamed side, so a heavy name can be split by adaptive skew handling);
    the NULL-name group matches nothing and yields one empty row.
    """
    ids = touchpoints.groupBy("regarding").agg(F.max("customerId").alias("customerId"))
    rows = touchpoints.where(F.col("regarding").isNotNull()).select("regarding", "description", "activityid")
    matched = rows.join(ids.where(F.col("regarding").isNotNull()), "regarding", "inner").select(
        "regarding", "customerId", "description", "activityid"
    )
    unmatched = ids.where(F.col("regarding").isNull()).select(
        "regarding", "customerId", F.lit(None).cast("string").alias("description"), F.lit(None).cast("string").alias("activityid")
    )
    return matched.unionByName(unmatched)


def _sort_key(activityid: Column, description: Column) -> Column:
    """Block order: activityid ascending with NULL last, then description ('' for NULL)."""
    return F.struct(
        activityid.isNull().alias("id_null"),
        F.coalesce(activityid, F.lit("")).alias("id"),
        F.coalesce(description, F.lit("")).alias("desc"),
    )


def with_pieces(rows: DataFrame, key: str, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Rows with ``piece``: the ordered stretch of their group's blocks that they belong to.

    ``piece.place`` numbers the stretches between two cuts. Rows that equal
    a cut have ``piece.copies`` set and are all alike, so they need counting
    only, however many they are. There are at most two pieces per shuffle
    partition over all groups, which bounds the cuts that are broadcast.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    total = rows.count()
    pieces = min(2 * partitions, total // piece_rows)
    if pieces < 2:
        return rows.withColumn("piece", F.struct(F.lit(0).alias("place"), F.lit(False).alias("copies")))
    order = _sort_key(F.col("activityid"), F.col("description"))
    sampled = rows.where(F.col(key).isNotNull()).sample(min(1.0, PIECE_SAMPLES * pieces / total), seed=1)
    groups = sampled.groupBy(key).agg(F.array_sort(F.collect_list(order)).alias("sample"))
    every = F.filter("sample", lambda _, i: i % PIECE_SAMPLES == PIECE_SAMPLES - 1)
    cuts = groups.where(F.size("sample") >= PIECE_SAMPLES).select(key, F.array_distinct(every).alias("cuts"))
    place = F.coalesce(F.size(F.filter("cuts", lambda cut: cut < order)), F.lit(0))
    piece = F.struct(
        F.when(F.col("cuts").isNull(), 0).otherwise(place).alias("place"),
        F.coalesce(F.array_contains("cuts", order), F.lit(False)).alias("copies"),
    )
    return rows.join(F.broadcast(cuts), key, "left").withColumn("piece", piece).drop("cuts")


def assemble_blocks(
    rows: DataFrame, key: str, use: Column, label: str = BLOCK_LABEL, greatest: str | None = None, piece_rows: int = PIECE_ROWS
) -> DataFrame:
    """Per ``key``: the ordered concatenation of blocks of rows where ``use`` holds.

    Returns ``key``, ``body`` (NULL when no blocks), ``n_blocks`` and, when
    ``greatest`` names a column, its maximum over all rows of the group as
    ``greatest`` (computed in the same two aggregation levels).
    """
    # Items carry the description once, inside the sort key; blocks are
    # built after sorting.
    copies = F.col("piece.copies")
    item = F.when(use & ~copies, _sort_key(F.col("activityid"), F.col("description")))
    extra1 = [F.max(greatest).alias("_g")] if greatest else []
    level1 = with_pieces(rows, key, piece_rows).groupBy(key, "piece").agg(
        F.array_sort(F.collect_list(item)).alias("items"),
        F.max(F.when(use & copies, F.coalesce("description", F.lit("")))).alias("copied"),
        F.count_if(use).alias("n"),
        *extra1,
    )
    joined = F.array_join(F.transform("items", lambda x: block(x["desc"], label)), "")
    level1 = level1.select(
        key,
        "piece",
        F.when(copies, F.repeat(block(F.col("copied"), label), F.col("n").cast("int"))).otherwise(joined).alias("part"),
        "n",
        *(["_g"] if greatest else []),
    )
    extra2 = [F.max("_g").alias(greatest)] if greatest else []
    level2 = level1.groupBy(key).agg(
        F.array_sort(F.collect_list(F.when(F.col("n") > 0, F.struct("piece", "part")))).alias("parts"),
        F.sum("n").alias("n_blocks"),
        *extra2,
    )
    return level2.select(
        key,
        F.when(F.col("n_blocks") > 0, F.array_join(F.transform("parts", lambda x: x["part"]), "")).alias("body"),
        F.col("n_blocks").cast("long").alias("n_blocks"),
        *([greatest] if greatest else []),
    )


def build_prompts(touchpoints: DataFrame, label: str = BLOCK_LABEL) -> DataFrame:
    """Prompt per display name: header plus one block per row of that name.

    The NULL-name group gets the header alone and ``n_messages`` 0. One
    scan and two aggregation levels produce prompt, count and id together.
    """
    rows = touchpoints.select("regarding", "customerId", "activityid", "description")
    blocks = assemble_blocks(rows, "regarding", F.col("regarding").isNotNull(), label, greatest="customerId")
    return blocks.select(
        "regarding",
        F.coalesce("regarding", F.lit("")).alias("Customer"),
        "customerId",
        F.col("n_blocks").alias("n_messages"),
        F.concat(header(F.col("regarding")), F.coalesce("body", F.lit(""))).alias("prompt"),
    )


def prompts_by_customer_id(touchpoints: DataFrame, label: str = BLOCK_LABEL) -> DataFrame:
    """Prompt per exact customer id, so namesakes stay apart; NULL ids left out."""
    rows = touchpoints.where(F.col("customerId").isNotNull()).select("regarding", "customerId", "activityid", "description")
    blocks = assemble_blocks(rows, "customerId", F.lit(True), label, greatest="regarding")
    return blocks.select(
        "customerId",
        F.coalesce("regarding", F.lit("")).alias("Customer"),
        F.col("n_blocks").alias("n_messages"),
        F.concat(header(F.col("regarding")), F.coalesce("body", F.lit(""))).alias("prompt"),
    )


def build_prompts_max_only(touchpoints: DataFrame, label: str = BLOCK_LABEL) -> DataFrame:
    """Prompts as the legacy builder made them: the group's largest description
    repeated once per row whose name equals the group's Customer text.

    The NULL group's Customer is '', so it counts the rows named ''.
    """
    agg = touchpoints.groupBy("regarding").agg(
        F.max("customerId").alias("customerId"),
        F.max("description").alias("d"),
        F.count(F.lit(1)).alias("n"),
    )
    counts = agg.where(F.col("regarding").isNotNull()).select(F.col("regarding").alias("_name"), F.col("n").alias("_n"))
    out = agg.join(counts, F.coalesce(agg["regarding"], F.lit("")) == counts["_name"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return out.select(
        "regarding",
        F.coalesce("regarding", F.lit("")).alias("Customer"),
        "customerId",
        n.alias("n_messages"),
        F.concat(header(F.col("regarding")), F.repeat(block(F.col("d"), label), n.cast("int"))).alias("prompt"),
    )


def build_prompts_capped(touchpoints: DataFrame, max_messages: int = 50, label: str = BLOCK_LABEL) -> DataFrame:
    """Per-name prompts from only the ``max_messages`` latest rows, oldest first.

    Unparsable entry times rank oldest. The per-name limit is planned as a
    window group limit, so each map task forwards at most ``max_messages``
    rows per name before the shuffle.
    """
    rows = touchpoints.select(
        "regarding", "customerId", "activityid", "description", parse_entry_time(F.col("entryTime")).alias("ts")
    )
    named = rows.where(F.col("regarding").isNotNull())
    latest_first = Window.partitionBy("regarding").orderBy(
        F.col("ts").desc_nulls_last(),
        F.col("activityid").asc_nulls_last(),
        F.coalesce(F.col("description"), F.lit("")).asc(),
    )
    kept = named.withColumn("_rn", F.row_number().over(latest_first)).where(F.col("_rn") <= max_messages)
    item = F.struct(
        F.col("ts").isNotNull().alias("parsed"),
        F.col("ts").alias("ts"),
        F.col("activityid").isNull().alias("id_null"),
        F.col("activityid").alias("id"),
        F.coalesce(F.col("description"), F.lit("")).alias("desc"),
    )
    bodies = kept.groupBy("regarding").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(item)), lambda x: block(x["desc"], label)), "").alias("body"),
        F.count(F.lit(1)).alias("n_used"),
    )
    totals = rows.groupBy("regarding").agg(F.max("customerId").alias("customerId"), F.count_if(F.col("regarding").isNotNull()).alias("n_messages"))
    out = totals.join(bodies, totals["regarding"].eqNullSafe(bodies["regarding"]), "left")
    return out.select(
        totals["regarding"],
        F.coalesce(totals["regarding"], F.lit("")).alias("Customer"),
        "customerId",
        F.col("n_messages").cast("long").alias("n_messages"),
        F.coalesce("n_used", F.lit(0)).cast("long").alias("n_used"),
        F.concat(header(totals["regarding"]), F.coalesce("body", F.lit(""))).alias("prompt"),
    )


def prompt_size_report(touchpoints: DataFrame, label: str = BLOCK_LABEL) -> DataFrame:
    """Prompt size per name, summed from block sizes without building prompts."""
    named = F.col("regarding").isNotNull()
    b = block(F.col("description"), label)
    per_name = touchpoints.groupBy("regarding").agg(
        F.count_if(named).alias("n_messages"),
        F.sum(F.when(named, F.char_length(b))).alias("block_chars"),
        F.sum(F.when(named, F.octet_length(b))).alias("block_bytes"),
        F.max(F.when(named, F.char_length(b))).alias("largest"),
    )
    h = header(F.col("regarding"))
    return per_name.select(
        "regarding",
        F.col("n_messages").cast("long").alias("n_messages"),
        (F.char_length(h) + F.coalesce("block_chars", F.lit(0))).cast("long").alias("prompt_chars"),
        (F.octet_length(h) + F.coalesce("block_bytes", F.lit(0))).cast("long").alias("prompt_bytes"),
        F.coalesce("largest", F.lit(0)).cast("long").alias("largest_block_chars"),
    )


def summary_request_keys(prompts: DataFrame, model: str = "gpt-35-turbo", max_tokens: int = 100) -> DataFrame:
    """Stable cache key per prompt that would be sent (groups with messages)."""
    return prompts.where(F.col("n_messages") > 0).select(
        "regarding", "customerId", request_key(model, max_tokens, F.col("prompt")).alias("request_key")
    )


def name_groups(touchpoints: DataFrame) -> DataFrame:
    """Non-NULL names with their row count and greatest customer id."""
    return (
        touchpoints.where(F.col("regarding").isNotNull())
        .groupBy("regarding")
        .agg(F.count(F.lit(1)).alias("n_messages"), F.max("customerId").alias("customerId"))
    )


def customers_with_new_activity(touchpoints: DataFrame, since) -> DataFrame:
    """Names with at least one row entered at or after ``since``."""
    ts = parse_entry_time(F.col("entryTime"))
    since_c = F.lit(since).cast("timestamp") if not isinstance(since, Column) else since
    per_name = (
        touchpoints.where(F.col("regarding").isNotNull())
        .groupBy("regarding")
        .agg(
            F.count_if(ts >= since_c).alias("n_new"),
            F.count(F.lit(1)).alias("n_messages"),
            F.max(ts).alias("last_entry"),
        )
    )
    return per_name.where(F.col("n_new") > 0)


def namesake_report(touchpoints: DataFrame) -> DataFrame:
    """Names shared by two or more exact customer ids."""
    both = touchpoints.where(F.col("regarding").isNotNull() & F.col("customerId").isNotNull())
    pairs = both.groupBy("regarding", "customerId").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.groupBy("regarding")
        .agg(F.count(F.lit(1)).alias("n_ids"), F.sum("n").cast("long").alias("n_rows"))
        .where(F.col("n_ids") >= 2)
    )


def renamed_customers(touchpoints: DataFrame) -> DataFrame:
    """Customer ids seen under two or more display names, names sorted."""
    both = touchpoints.where(F.col("regarding").isNotNull() & F.col("customerId").isNotNull())
    pairs = both.select("customerId", "regarding").distinct()
    return (
        pairs.groupBy("customerId")
        .agg(F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list("regarding")).alias("names"))
        .where(F.col("n_names") >= 2)
    )


def prompt_token_estimate(touchpoints: DataFrame, context_tokens: int = 4_096, reply_tokens: int = 100) -> DataFrame:
    """Per display name: messages, estimated tokens of its prompt, and whether prompt and reply exceed the context.

    Line feeds end every block, so the estimates of header and blocks add up
    to that of the whole prompt, which is never built.
    """
    named = F.col("regarding").isNotNull()
    groups = touchpoints.groupBy("regarding").agg(
        F.count_if(named).alias("n_messages"),
        F.coalesce(F.sum(F.when(named, estimated_tokens(block(F.col("description"))))), F.lit(0)).alias("blocks"),
    )
    tokens = (F.col("blocks") + estimated_tokens(header(F.col("regarding")))).cast("long")
    return groups.select("regarding", "n_messages", tokens.alias("est_tokens"), (tokens + reply_tokens > context_tokens).alias("over_limit"))
