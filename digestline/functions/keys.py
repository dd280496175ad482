"""Stable keys: model-request cache keys, event shards and customer ids as people type them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def request_key(model: str | Column, max_tokens: int | Column, prompt: Column) -> Column:
    """Lower-case hex SHA-256 of model, max_tokens and prompt, one per line.

    Equal requests share a key, so stored answers can be reused on a rerun.
    """
    model_c = F.lit(model) if isinstance(model, str) else model
    tokens_c = F.lit(str(max_tokens)) if isinstance(max_tokens, int) else max_tokens.cast("string")
    return F.sha2(F.concat_ws("\n", model_c, tokens_c, prompt), 256)


def shard_of(key: Column, shards: int, fallback: Column | None = None) -> Column:
    """Shard in 0..shards-1; equal non-NULL keys always share a shard.

    Rows with a NULL key are spread by ``fallback`` (e.g. their position).
    """
    by_key = F.pmod(F.xxhash64(key), F.lit(shards))
    if fallback is None:
        return by_key.cast("int")
    return F.when(key.isNotNull(), by_key).otherwise(F.pmod(F.xxhash64(fallback), F.lit(shards))).cast("int")


def plain_id(sent: Column) -> Column:
    """An id without the spaces and braces around it and with A-Z in lower case; NULL when nothing is left."""
    bare = F.regexp_replace(F.trim(sent), r"(?s)\A\{(.*)\}\z", "$1")
    plain = F.translate(bare, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(plain != "", plain)
