"""Column expressions: every function takes and returns a ``Column``.

They are built from Spark's built-in expressions only, so they stay inside
whole-stage code generation and push nothing through Python.
"""

from digestline.functions.codec import decode_body, encode_body, strip_bom
from digestline.functions.keys import request_key, shard_of
from digestline.functions.times import (
    format_run_ts,
    parse_entry_time,
    entry_format,
    utc_day,
)

__all__ = [
    "decode_body",
    "encode_body",
    "entry_format",
    "format_run_ts",
    "parse_entry_time",
    "request_key",
    "shard_of",
    "strip_bom",
    "utc_day",
]
