"""Shared job parameters."""

from __future__ import annotations

from datetime import datetime, timezone

# Stamp used by the jobs when no run_ts is given, so that a rerun over the
# same tables gives the same rows. Pass run_ts to stamp a live run.
DEFAULT_RUN_TS = datetime(2024, 2, 1, tzinfo=timezone.utc)

DEFAULT_SINCE = datetime(2024, 1, 1, tzinfo=timezone.utc)

MAX_EVENT_BYTES = 1_048_576
MAX_BATCH_BYTES = 1_048_576


def sql_entry_ts(col: str) -> str:
    """DuckDB: the entry time of either loader format as a UTC timestamp, else NULL."""
    return (
        f"coalesce(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z') "
        f"THEN timezone('UTC', try_strptime({col}, '%Y-%m-%dT%H:%M:%SZ')) END, "
        f"CASE WHEN regexp_full_match({col}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}:\\d{{2}} (AM|PM)') "
        f"THEN timezone('UTC', try_strptime({col}, '%m/%d/%Y %I:%M:%S %p')) END)"
    )


def sql_decoded_events(table: str, fields: list[str], name: str = "ev") -> str:
    """DuckDB: one row per position of a captured topic with ``ok`` and the body fields."""
    cols = ", ".join(f"CASE WHEN ok THEN json_extract_string(s, '$.{f}') END AS \"{f}\"" for f in fields)
    return f"""
{name}_d AS (SELECT DISTINCT ON (partition, "offset") * FROM {table}),
{name}_t AS (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS s0 FROM {name}_d),
{name}_s AS (SELECT *, CASE WHEN starts_with(s0, chr(65279)) THEN substr(s0, 2) ELSE s0 END AS s FROM {name}_t),
{name}_o AS (SELECT *, coalesce(CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' END, false) AS ok FROM {name}_s),
{name} AS (SELECT key, value, partition, "offset", enqueued_time, ok, {cols} FROM {name}_o)"""
