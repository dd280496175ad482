"""The retention job: tables without customers whose last contact is too long ago."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from digestline.operators import retention
from digestline.plans.common import sql_entry_ts
from digestline.plans.feedback_jobs import SQL_PLAIN_ID
from digestline.sources import sinks
from digestline.sources.tables import read_table, table_path
from digestline.sources.workspace import run_folder

CUTOFF = "2023-08-01T00:00:00Z"


def purge_inactive_customers(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, root: str | None = None) -> DataFrame:
    """One row per purged customer: last activity, and the rows removed from each table.

    Writes the touchpoint, feedback and request tables without their rows
    below ``root``, under their own names, and ``orphaned_images``: the
    image URLs to delete from the image store.
    """
    root = root or run_folder(spark, "purge_inactive_customers")
    touchpoints, feedback, requests = (
        read_table(spark, data_dir, name) for name in ("activity_touchpoints", "generated_text", "feedback_requests")
    )
    purged = retention.inactive_customers(touchpoints, cutoff)
    purged = retention.with_row_counts(purged, feedback, "n_feedback")
    purged = sinks.write_then_read(retention.with_row_counts(purged, requests, "n_requests"), f"{root}/purged")
    sinks.write_table(retention.rows_of(touchpoints, purged, "left_anti"), table_path(root, "activity_touchpoints"))
    sinks.write_table(retention.rows_of(requests, purged, "left_anti"), table_path(root, "feedback_requests"))
    kept = sinks.write_then_read(retention.rows_of(feedback, purged, "left_anti"), table_path(root, "generated_text"))
    sinks.write_table(retention.orphaned_images(retention.rows_of(feedback, purged, "left_semi"), kept), f"{root}/orphaned_images")
    return purged


_SQL_ID = SQL_PLAIN_ID.format('"customerId"')

PURGE_INACTIVE_CUSTOMERS_SQL = f"""
WITH t AS (SELECT {_SQL_ID} AS id, {sql_entry_ts('"entryTime"')} AS entered FROM activity_touchpoints),
p AS (SELECT id, max(entered) AS last, count(*) AS n FROM t WHERE id IS NOT NULL GROUP BY 1
      HAVING count(*) = count(entered) AND max(entered) < TIMESTAMPTZ '2023-08-01 00:00:00+00'),
f AS (SELECT {_SQL_ID} AS id, count(*) AS n FROM generated_text GROUP BY 1),
r AS (SELECT {_SQL_ID} AS id, count(*) AS n FROM feedback_requests GROUP BY 1)
SELECT p.id AS "customerId", p.last AS last_activity_at, p.n::BIGINT AS n_touchpoints, coalesce(f.n, 0)::BIGINT AS n_feedback,
       coalesce(r.n, 0)::BIGINT AS n_requests
FROM p LEFT JOIN f USING (id) LEFT JOIN r USING (id)
"""
