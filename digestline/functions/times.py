"""Entry-time stamping and parsing.

Two loaders wrote ``entryTime``: the older one in US local style
(``5/1/2023 1:04:05 PM``, no zone), the newer one in ISO-8601 UTC. Both are
read as UTC wall time. Parsing names the zone inside the pattern, so the
result does not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
US_SHAPE = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} (AM|PM)$"
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"
US_PATTERN = "M/d/yyyy h:mm:ss a VV"

US_TEXT_FORMAT = "%-m/%-d/%Y %-I:%M:%S %p"


def format_run_ts(run_ts: datetime | None = None, style: str = "iso") -> str:
    """One stamp per run, in UTC: ISO-8601 by default, or the US form."""
    ts = run_ts or datetime.now(timezone.utc)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    ts = ts.astimezone(timezone.utc)
    if style == "iso":
        return ts.strftime("%Y-%m-%dT%H:%M:%SZ")
    if style == "us":
        return ts.strftime(US_TEXT_FORMAT)
    raise ValueError(f"unknown entry time style {style!r}")


def _iso(text: Column) -> Column:
    return F.when(text.rlike(ISO_SHAPE), F.try_to_timestamp(text, F.lit(ISO_PATTERN)))


def _us(text: Column) -> Column:
    return F.when(
        text.rlike(US_SHAPE),
        F.try_to_timestamp(F.concat(text, F.lit(" UTC")), F.lit(US_PATTERN)),
    )


def parse_entry_time(text: Column) -> Column:
    """Timestamp of an ISO or US-style entry time; NULL for other text."""
    return F.coalesce(_iso(text), _us(text))


def entry_format(text: Column) -> Column:
    """'iso', 'us' or 'unparsed', by which loader format parses."""
    return (
        F.when(_iso(text).isNotNull(), F.lit("iso"))
        .when(_us(text).isNotNull(), F.lit("us"))
        .otherwise(F.lit("unparsed"))
    )


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_day(ts), "month")
