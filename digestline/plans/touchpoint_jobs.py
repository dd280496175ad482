"""Jobs over the landed touchpoint table: rollups, prompts and quality reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from digestline import schemas
from digestline.functions.text import fill_missing_text as fill
from digestline.functions.times import entry_format, parse_entry_time
from digestline.operators import merges, prompts
from digestline.operators.identity import identity_groups
from digestline.operators.profile import BLANK_PATTERN, null_profile
from digestline.operators.sketches import heavy_hitters
from digestline.plans.common import DEFAULT_SINCE, sql_entry_ts
from digestline.sources import sinks
from digestline.sources.tables import read_table
from digestline.sources.workspace import run_folder

TOUCHPOINTS = "activity_touchpoints"

# DuckDB spellings of the shared expressions.
_NL = "chr(10)"


def _sql_header(name: str) -> str:
    prefix = prompts.HEADER_PREFIX.replace("'", "''")
    suffix = prompts.HEADER_SUFFIX.replace("'", "''").split("\n")
    parts = f" || {_NL} || ".join(f"'{p}'" for p in suffix)
    return f"'{prefix}' || coalesce({name}, '') || {parts}"


def _sql_block(desc: str) -> str:
    return f"'Email:' || {_NL} || coalesce({desc}, '') || {_NL}"


def touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TOUCHPOINTS)


def customer_rollup(spark: SparkSession, data_dir: str, key: str = "regarding") -> DataFrame:
    """One row per display name with its greatest description and customer id.

    ``key="customerId"`` rolls up per id instead, keeping namesakes apart.
    """
    return prompts.customer_rollup(touchpoints(spark, data_dir), key)


CUSTOMER_ROLLUP_SQL = """
SELECT regarding, max(description) AS description, max("customerId") AS "customerId"
FROM activity_touchpoints GROUP BY regarding
"""


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rolled-up name with the descriptions of its own touchpoint rows."""
    return prompts.customer_history(touchpoints(spark, data_dir))


CUSTOMER_HISTORY_SQL = """
WITH g AS (SELECT regarding, max("customerId") AS cid FROM activity_touchpoints GROUP BY regarding)
SELECT g.regarding, g.cid AS "customerId", t.description, t.activityid
FROM g LEFT JOIN activity_touchpoints t ON t.regarding = g.regarding
"""


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarisation prompt per display name."""
    return prompts.build_prompts(touchpoints(spark, data_dir))


_PROMPTS_CTE = f"""
g AS (SELECT regarding, max("customerId") AS cid FROM activity_touchpoints GROUP BY regarding),
b AS (SELECT regarding, count(*) AS n,
             string_agg({_sql_block('description')}, '' ORDER BY activityid ASC NULLS LAST, coalesce(description, '')) AS body
      FROM activity_touchpoints WHERE regarding IS NOT NULL GROUP BY regarding),
p AS (SELECT g.regarding, coalesce(g.regarding, '') AS "Customer", g.cid AS "customerId",
             coalesce(b.n, 0)::BIGINT AS n_messages, {_sql_header('g.regarding')} || coalesce(b.body, '') AS prompt
      FROM g LEFT JOIN b ON g.regarding = b.regarding)"""

BUILD_PROMPTS_SQL = f"WITH {_PROMPTS_CTE} SELECT * FROM p"


def build_prompts_max_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prompts as the legacy prompt builder made them."""
    return prompts.build_prompts_max_only(touchpoints(spark, data_dir))


BUILD_PROMPTS_MAX_ONLY_SQL = f"""
WITH a AS (SELECT regarding, max("customerId") AS cid, max(description) AS d, count(*) AS n
           FROM activity_touchpoints GROUP BY regarding)
SELECT a.regarding, coalesce(a.regarding, '') AS "Customer", a.cid AS "customerId",
       coalesce(b.n, 0)::BIGINT AS n_messages,
       {_sql_header('a.regarding')} || repeat({_sql_block('a.d')}, coalesce(b.n, 0)::BIGINT) AS prompt
FROM a LEFT JOIN a AS b ON coalesce(a.regarding, '') = b.regarding
"""


def prompts_by_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prompt per exact customer id."""
    return prompts.prompts_by_customer_id(touchpoints(spark, data_dir))


PROMPTS_BY_CUSTOMER_ID_SQL = f"""
SELECT "customerId", coalesce(max(regarding), '') AS "Customer", count(*)::BIGINT AS n_messages,
       {_sql_header('max(regarding)')} ||
       string_agg({_sql_block('description')}, '' ORDER BY activityid ASC NULLS LAST, coalesce(description, '')) AS prompt
FROM activity_touchpoints WHERE "customerId" IS NOT NULL GROUP BY "customerId"
"""


def build_prompts_capped(spark: SparkSession, data_dir: str, max_messages: int = 50) -> DataFrame:
    """Per-name prompts from the latest ``max_messages`` rows only."""
    return prompts.build_prompts_capped(touchpoints(spark, data_dir), max_messages)


BUILD_PROMPTS_CAPPED_SQL = f"""
WITH t AS (SELECT *, {sql_entry_ts('"entryTime"')} AS ts FROM activity_touchpoints),
r AS (SELECT *, row_number() OVER (PARTITION BY regarding ORDER BY ts DESC NULLS LAST, activityid ASC NULLS LAST,
                                   coalesce(description, '') ASC) AS rn
      FROM t WHERE regarding IS NOT NULL),
k AS (SELECT regarding, count(*) AS n_used,
             string_agg({_sql_block('description')}, '' ORDER BY ts ASC NULLS FIRST, activityid ASC NULLS LAST,
                        coalesce(description, '') ASC) AS body
      FROM r WHERE rn <= 50 GROUP BY regarding),
g AS (SELECT regarding, max("customerId") AS cid, count(regarding) AS n FROM activity_touchpoints GROUP BY regarding)
SELECT g.regarding, coalesce(g.regarding, '') AS "Customer", g.cid AS "customerId", g.n::BIGINT AS n_messages,
       coalesce(k.n_used, 0)::BIGINT AS n_used, {_sql_header('g.regarding')} || coalesce(k.body, '') AS prompt
FROM g LEFT JOIN k ON g.regarding = k.regarding
"""


def prompt_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prompt size per name in code points and bytes, and the largest block."""
    return prompts.prompt_size_report(touchpoints(spark, data_dir))


PROMPT_SIZE_REPORT_SQL = f"""
WITH b AS (SELECT regarding, {_sql_block('description')} AS blk FROM activity_touchpoints),
a AS (SELECT regarding, count(regarding) AS n,
             sum(length(blk)) FILTER (WHERE regarding IS NOT NULL) AS c,
             sum(strlen(blk)) FILTER (WHERE regarding IS NOT NULL) AS y,
             max(length(blk)) FILTER (WHERE regarding IS NOT NULL) AS m
      FROM b GROUP BY regarding)
SELECT regarding, n::BIGINT AS n_messages,
       (length({_sql_header('regarding')}) + coalesce(c, 0))::BIGINT AS prompt_chars,
       (strlen({_sql_header('regarding')}) + coalesce(y, 0))::BIGINT AS prompt_bytes,
       coalesce(m, 0)::BIGINT AS largest_block_chars
FROM a
"""


def summary_request_keys(
    spark: SparkSession, data_dir: str, model: str = "gpt-35-turbo", max_tokens: int = 100
) -> DataFrame:
    """Cache key per prompt that would be sent to the chat model."""
    return prompts.summary_request_keys(prompts.build_prompts(touchpoints(spark, data_dir)), model, max_tokens)


SUMMARY_REQUEST_KEYS_SQL = f"""
WITH {_PROMPTS_CTE}
SELECT regarding, "customerId", sha256('gpt-35-turbo' || {_NL} || '100' || {_NL} || prompt) AS request_key
FROM p WHERE n_messages > 0
"""


def customers_with_new_activity(spark: SparkSession, data_dir: str, since: datetime = DEFAULT_SINCE) -> DataFrame:
    """Names with activity entered since the last enrichment run."""
    return prompts.customers_with_new_activity(touchpoints(spark, data_dir), since)


CUSTOMERS_WITH_NEW_ACTIVITY_SQL = f"""
WITH t AS (SELECT regarding, {sql_entry_ts('"entryTime"')} AS ts FROM activity_touchpoints WHERE regarding IS NOT NULL)
SELECT regarding, count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00')::BIGINT AS n_new,
       count(*)::BIGINT AS n_messages, max(ts) AS last_entry
FROM t GROUP BY regarding
HAVING count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00') > 0
"""


def namesake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display names shared by several customer ids."""
    return prompts.namesake_report(touchpoints(spark, data_dir))


NAMESAKE_REPORT_SQL = """
SELECT regarding, count(DISTINCT "customerId")::BIGINT AS n_ids, count(*)::BIGINT AS n_rows
FROM activity_touchpoints WHERE regarding IS NOT NULL AND "customerId" IS NOT NULL
GROUP BY regarding HAVING count(DISTINCT "customerId") >= 2
"""


def renamed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids that appear under several display names."""
    return prompts.renamed_customers(touchpoints(spark, data_dir))


RENAMED_CUSTOMERS_SQL = """
SELECT "customerId", count(DISTINCT regarding)::BIGINT AS n_names, list_sort(list(DISTINCT regarding)) AS names
FROM activity_touchpoints WHERE regarding IS NOT NULL AND "customerId" IS NOT NULL
GROUP BY "customerId" HAVING count(DISTINCT regarding) >= 2
"""


def touchpoint_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, empty and blank values per column of the touchpoint table."""
    return null_profile(touchpoints(spark, data_dir), schemas.TOUCHPOINT_BODY_FIELDS + ["activityid"])


TOUCHPOINT_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE "{c}" IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE "{c}" = '')::BIGINT AS n_empty,
       count(*) FILTER (WHERE regexp_matches("{c}", '{BLANK_PATTERN}'))::BIGINT AS n_blank
FROM activity_touchpoints"""
    for c in schemas.TOUCHPOINT_BODY_FIELDS + ["activityid"]
)


def parse_entry_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry times of both loader formats parsed to UTC timestamps."""
    tp = touchpoints(spark, data_dir)
    return tp.select(
        "activityid",
        "entryTime",
        parse_entry_time(F.col("entryTime")).alias("entry_ts"),
        entry_format(F.col("entryTime")).alias("entry_format"),
    )


PARSE_ENTRY_TIME_SQL = f"""
SELECT activityid, "entryTime", {sql_entry_ts('"entryTime"')} AS entry_ts,
       CASE WHEN regexp_full_match("entryTime", '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z')
                 AND try_strptime("entryTime", '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL THEN 'iso'
            WHEN regexp_full_match("entryTime", '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}:\\d{{2}} (AM|PM)')
                 AND try_strptime("entryTime", '%m/%d/%Y %I:%M:%S %p') IS NOT NULL THEN 'us'
            ELSE 'unparsed' END AS entry_format
FROM activity_touchpoints
"""


def dedupe_touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Touchpoint table with rerun duplicates collapsed, written as a new table."""
    out = run_folder(spark, "touchpoints_deduped")
    return sinks.write_then_read(merges.dedupe_touchpoints(touchpoints(spark, data_dir)), out)


DEDUPE_TOUCHPOINTS_SQL = f"""
WITH t AS (SELECT *, {sql_entry_ts('"entryTime"')} AS ts FROM activity_touchpoints),
k AS (SELECT *, row_number() OVER (PARTITION BY activityid ORDER BY ts ASC NULLS LAST, "entryTime" ASC NULLS FIRST,
              "customerId" ASC NULLS FIRST, regarding ASC NULLS FIRST, subject ASC NULLS FIRST, description ASC NULLS FIRST) AS rn,
              count(*) OVER (PARTITION BY activityid) AS c
      FROM t WHERE activityid IS NOT NULL)
SELECT "entryTime", "customerId", regarding, subject, description, activityid, c::BIGINT AS n_copies FROM k WHERE rn = 1
UNION ALL
SELECT "entryTime", "customerId", regarding, subject, description, activityid, count(*)::BIGINT
FROM activity_touchpoints WHERE activityid IS NULL GROUP BY ALL
"""


def top_customers_by_activity(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k customer ids with the most touchpoints and their share of all rows."""
    tp = touchpoints(spark, data_dir)
    counts = tp.where(F.col("customerId").isNotNull()).groupBy("customerId").agg(F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.col("n_rows").desc(), F.col("customerId").asc()).limit(k)
    # The numbering runs over the k rows left after the distributed top-k.
    w = Window.orderBy(F.col("n_rows").desc(), F.col("customerId").asc())
    # The table's row count is one number, computed first and used as a literal.
    total = tp.count()
    return top.select(
        F.row_number().over(w).alias("rank"), "customerId", "n_rows", (F.col("n_rows") / F.lit(total)).alias("share")
    )


TOP_CUSTOMERS_BY_ACTIVITY_SQL = """
WITH c AS (SELECT "customerId", count(*) AS n FROM activity_touchpoints WHERE "customerId" IS NOT NULL GROUP BY 1),
a AS (SELECT count(*) AS total FROM activity_touchpoints)
SELECT row_number() OVER (ORDER BY n DESC, "customerId")::INTEGER AS rank, "customerId", n::BIGINT AS n_rows,
       n / total AS share
FROM c, a ORDER BY n DESC, "customerId" LIMIT 10
"""


def heavy_hitter_customers_approx(spark: SparkSession, data_dir: str, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Customer ids holding at least ``phi`` of the touchpoints, from bounded summaries."""
    return heavy_hitters(touchpoints(spark, data_dir), "customerId", phi, eps)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of customer ids and display names that co-occur."""
    return identity_groups(touchpoints(spark, data_dir))


CUSTOMER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT "customerId" AS i, regarding AS n FROM activity_touchpoints
                     WHERE "customerId" IS NOT NULL AND regarding IS NOT NULL),
reach(i, j) AS (
  SELECT DISTINCT i, i FROM e
  UNION
  SELECT r.i, e2.i FROM reach r JOIN e e1 ON e1.i = r.j JOIN e e2 ON e2.n = e1.n),
lab AS (SELECT i, min(j) AS g FROM reach GROUP BY i),
ids AS (SELECT DISTINCT "customerId" AS i FROM activity_touchpoints WHERE "customerId" IS NOT NULL),
sizes AS (SELECT g, count(*) AS k FROM lab GROUP BY g),
names AS (SELECT l.g, count(DISTINCT e.n) AS k FROM lab l JOIN e ON e.i = l.i GROUP BY l.g)
SELECT ids.i AS "customerId", coalesce(lab.g, ids.i) AS group_id, coalesce(sizes.k, 1)::BIGINT AS group_ids,
       coalesce(names.k, 0)::BIGINT AS group_names
FROM ids LEFT JOIN lab ON lab.i = ids.i LEFT JOIN sizes ON sizes.g = lab.g LEFT JOIN names ON names.g = lab.g
"""


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed touchpoint table with its declared schema, as the enrichment reads it."""
    return touchpoints(spark, data_dir)


SCAN_TABLE_SQL = "SELECT * FROM activity_touchpoints"


def fill_missing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Touchpoint text columns with NULL turned into ''."""
    tp = touchpoints(spark, data_dir)
    return tp.select("activityid", *[fill(F.col(c)).alias(c) for c in ("regarding", "subject", "description")])


FILL_MISSING_TEXT_SQL = """
SELECT activityid, coalesce(regarding, '') AS regarding, coalesce(subject, '') AS subject,
       coalesce(description, '') AS description
FROM activity_touchpoints
"""


def prompt_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per display name, the header of its summarisation prompt ('' for the NULL group)."""
    names = touchpoints(spark, data_dir).select("regarding").distinct()
    return names.select("regarding", prompts.header(F.col("regarding")).alias("header"))


PROMPT_HEADER_SQL = f"SELECT DISTINCT regarding, {_sql_header('regarding')} AS header FROM activity_touchpoints"


def prompt_token_estimate(spark: SparkSession, data_dir: str, context_tokens: int = 4_096, reply_tokens: int = 100) -> DataFrame:
    """Estimated tokens of each name's prompt, to find histories that must be split before the model is called."""
    return prompts.prompt_token_estimate(touchpoints(spark, data_dir), context_tokens, reply_tokens)


PROMPT_TOKEN_ESTIMATE_SQL = f"""
WITH p AS (SELECT regarding, count(regarding)::BIGINT AS n_messages,
                  {_sql_header('regarding')} || coalesce(string_agg({_sql_block('description')}, '') FILTER (WHERE regarding IS NOT NULL), '') AS prompt
           FROM activity_touchpoints GROUP BY regarding),
t AS (SELECT regarding, n_messages,
             (coalesce(list_sum(list_transform(regexp_extract_all(prompt, '[A-Za-z0-9]+'), lambda w: (length(w) + 3) // 4)), 0)
              + strlen(regexp_replace(prompt, '[A-Za-z0-9 ]', '', 'g')))::BIGINT AS est_tokens FROM p)
SELECT regarding, n_messages, est_tokens, est_tokens + 100 > 4096 AS over_limit FROM t
"""
