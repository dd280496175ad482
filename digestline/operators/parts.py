"""Summaries of histories that are too long for one prompt.

A customer's messages, in order, are laid end to end and cut into stretches that
each fit one prompt. The summaries of the parts are messages of the next level,
until one summary is left.

The order comes from one range partitioning of all messages, so a customer with
very many of them is spread over tasks: each adds up the lengths in its own range,
and the ranges' totals give every message its place in the whole history.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from digestline.operators.prompts import block, header
from digestline.sources.sinks import run_once, write_once

#: Characters of a text that place it among others without an id; what they share stays in one task.
ORDER_CHARS = 200
#: A prompt must have room for so much text at least.
LEAST_ROOM = 100
NO_ROOM = "the name leaves no room for messages in the prompt"
NOT_SHORTER = "the summaries of the parts do not get shorter"


def in_order(messages: DataFrame, folder: str) -> DataFrame:
    """``messages`` with ``start``, the characters of their customer's blocks before them, and ``size``.

    Messages are ordered by ``id`` with NULL last, then by ``text``.
    """
    order = [F.col("regarding"), F.col("id").isNull(), F.col("id")]
    ranged = messages.repartitionByRange(*order, F.substring("text", 1, ORDER_CHARS)).withColumn("task", F.spark_partition_id())
    ranged = write_once(ranged.withColumn("size", F.char_length(block(F.col("text")))), folder)
    before = Window.partitionBy("task", "regarding").orderBy(F.col("id").isNull(), "id", "text").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    totals = ranged.groupBy("regarding", "task").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("regarding").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("regarding", "task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    return placed.join(totals, ["regarding", "task"]).withColumn("start", F.col("start") + F.col("offset")).drop("task", "offset")


def cut_into_parts(messages: DataFrame, max_chars: int, folder: str) -> DataFrame:
    """The prompts of each customer's messages: one if they fit, else several, numbered in order.

    ``messages`` has ``regarding``, ``id`` and ``text``. Returns ``regarding``,
    ``part``, ``n_parts`` and ``prompt``. A message too long for what is left of a
    part goes on in the next, under a label of its own. Every character is sent
    once, and no prompt exceeds ``max_chars``. Where the name leaves no room,
    ``prompt`` is NULL.
    """
    placed = in_order(messages, folder)
    whole = placed.groupBy("regarding").agg(F.sum("size").alias("total"))
    label = F.char_length(block(F.lit("")))
    room = F.lit(max_chars) - F.char_length(header(F.col("regarding")))
    # A part may begin with a label for a message that goes on, and end with a label that has no text.
    stretch = F.when(F.col("total") <= room, F.col("total") + 1).when(room >= LEAST_ROOM, room - 2 * label)
    whole = whole.withColumn("stretch", stretch)
    rows = placed.join(whole.where("stretch IS NOT NULL"), "regarding")
    text_start = F.col("start") + label
    first = F.floor(F.when(F.col("text") == "", F.col("start")).otherwise(text_start) / F.col("stretch"))
    last = F.greatest(first, F.floor((text_start + F.char_length("text") - 1) / F.col("stretch")))
    pieces = rows.select("regarding", "start", "text", "stretch", F.explode(F.sequence(first, last)).alias("part"))
    low = F.greatest(F.col("part") * F.col("stretch") - text_start, F.lit(0))
    high = (F.col("part") + 1) * F.col("stretch") - text_start
    piece = F.substring("text", (low + 1).cast("int"), (high - low).cast("int"))
    parts = pieces.select("regarding", "part", F.struct("start", piece.alias("piece")).alias("at")).groupBy("regarding", "part").agg(
        F.array_sort(F.collect_list("at")).alias("pieces")
    )
    body = F.array_join(F.transform("pieces", lambda p: block(p.piece)), "")
    counts = parts.groupBy("regarding").agg(F.count(F.lit(1)).alias("n_parts"))
    prompts = parts.join(counts, "regarding").select("regarding", "part", "n_parts", F.concat(header(F.col("regarding")), body).alias("prompt"))
    unsent = whole.where("stretch IS NULL")
    return prompts.union(unsent.select("regarding", F.lit(0).cast("long"), F.lit(1).cast("long"), F.lit(None).cast("string")))


def summarize_in_parts(
    messages: DataFrame, root: str, *, max_chars: int, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """One summary for each ``regarding`` of ``messages`` (``regarding``, ``id``, ``text``), however long its history.

    ``summarize`` adds ``GeneratedText`` and ``error`` to rows with a ``prompt`` and
    keeps the answers, so that none is asked for twice. Every level's prompts and
    summaries are written once below ``root``; a run that was stopped goes on from
    there. Returns ``regarding``, ``n_parts`` of the messages themselves,
    ``GeneratedText`` and ``error``; a failed part fails its customer only. A
    customer whose summaries do not get shorter gets an error too.
    """
    level, ended, first_parts = 0, [], None
    while True:
        folder = f"{root}/level_{level}"
        parts = write_once(cut_into_parts(messages, max_chars, f"{folder}/messages"), f"{folder}/prompts")
        if first_parts is None:
            first_parts = parts.select("regarding", "n_parts").distinct()
            stuck = parts.select("regarding").limit(0)
        else:
            before = answers.select("regarding", F.col("n_parts").alias("before")).distinct()
            stuck = parts.where("n_parts > 1").join(before, "regarding").where("n_parts >= before").select("regarding").distinct()
        sent = parts.where("prompt IS NOT NULL").join(stuck, "regarding", "left_anti").withColumn("n_messages", F.lit(1))
        answers = run_once(
            parts.sparkSession, f"{folder}/summaries", lambda: summarize(sent).select("regarding", "part", "n_parts", "GeneratedText", "error")
        )
        failed = answers.where("error IS NOT NULL").groupBy("regarding").agg(F.min_by("error", "part").alias("error"))
        failed = failed.union(parts.where("prompt IS NULL").select("regarding", F.lit(NO_ROOM)))
        failed = failed.union(stuck.select("regarding", F.lit(NOT_SHORTER)))
        ended.append(failed.select("regarding", F.lit(None).cast("string").alias("GeneratedText"), "error"))
        ended.append(answers.where("n_parts = 1 AND error IS NULL").select("regarding", "GeneratedText", "error"))
        more = answers.where("n_parts > 1").join(failed, "regarding", "left_anti")
        if more.isEmpty():
            return reduce(DataFrame.union, ended).join(first_parts, "regarding").select("regarding", "n_parts", "GeneratedText", "error")
        messages = more.select("regarding", F.lpad(F.col("part").cast("string"), 19, "0").alias("id"), F.col("GeneratedText").alias("text"))
        level += 1
