"""Distributed model calls with a caller-supplied client.

Calls run inside ``mapInArrow``: one client per task, a bounded thread
pool per task, bounded retries with back-off, and a per-row ``error``
instead of a failed job. Concurrency is running tasks x threads.

Spark recomputes lineage on every action, and a recomputed model call
costs money, so each stage is written once (``persist_calls``) and later
steps read the written rows. Results are keyed by a hash of model,
parameters and prompt; a rerun calls only for keys without a stored
success. Task retries can still repeat a call (at-least-once).

A customer with very many messages has a very long prompt. Spark sends it to
the task in pieces, which are kept in a temporary file until the last one has
come. It reaches the client as a ``LongText``, which is read from that file, so
a task's memory does not depend on the length of a prompt. The file is not
mapped: pages of a mapped file count as memory of the process that reads them.
"""

from __future__ import annotations

import codecs
import json
import tempfile
import time
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import IO, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from digestline.functions.keys import request_key
from digestline.sources.sinks import read_or_empty

NO_MESSAGES = "no_messages"
#: Bytes up to which a text is handed to a client as a plain string, and of the pieces of a longer one.
PIECE_BYTES = 1_000_000


class LongText:
    """A text too long to hold as a string: iterating gives its pieces in order, ``str`` the whole."""

    def __init__(self, data: pa.Buffer | IO[bytes]):
        self.data = pa.input_stream(data)

    def __iter__(self) -> Iterator[str]:
        decode = codecs.getincrementaldecoder("utf-8")().decode  # a character may lie across two pieces
        for at in range(0, self.data.size(), PIECE_BYTES):
            yield decode(self.data.read_at(PIECE_BYTES, at))

    def __str__(self) -> str:
        return "".join(self)


class ChatClient(Protocol):
    """``content`` of a message is a string, or a ``LongText`` above ``PIECE_BYTES``."""

    def complete(self, messages: list[dict], max_tokens: int, model: str) -> str: ...


class ImageClient(Protocol):
    def generate(self, prompt: str, size: str, model: str) -> str: ...


class HttpChatClient:
    """Chat-completions client for an OpenAI-compatible HTTP endpoint.

    ``url`` is the full completions URL and ``headers`` carries the
    caller's credentials.
    """

    def __init__(self, url: str, headers: dict[str, str], timeout: float = 60.0):
        self.url, self.headers, self.timeout = url, headers, timeout

    def complete(self, messages: list[dict], max_tokens: int, model: str) -> str:
        payload = {"model": model, "messages": messages, "max_tokens": max_tokens}
        reply = _post_json(self.url, payload, self.headers, self.timeout)
        return reply["choices"][0]["message"]["content"]


class HttpImageClient:
    """Image-generation client for an OpenAI-compatible HTTP endpoint; keeps the first URL."""

    def __init__(self, url: str, headers: dict[str, str], timeout: float = 120.0):
        self.url, self.headers, self.timeout = url, headers, timeout

    def generate(self, prompt: str, size: str, model: str) -> str:
        payload = {"model": model, "prompt": prompt, "size": size, "n": 1}
        reply = _post_json(self.url, payload, self.headers, self.timeout)
        return reply["data"][0]["url"]


def _post_json(url: str, payload: dict, headers: dict[str, str], timeout: float) -> dict:
    req = urllib.request.Request(url, data=_json_body(payload), headers={"Content-Type": "application/json", **headers})
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        return json.loads(resp.read().decode("utf-8"))


def _json_body(payload: dict) -> bytes | Iterator[bytes]:
    """``payload`` as JSON. With a ``LongText`` in it, which becomes an ordinary JSON string, it is sent as it is made."""
    long_texts, mark = [], uuid.uuid4().hex

    def hold_place(text: LongText) -> str:
        long_texts.append(text)
        return mark

    first, *others = json.dumps(payload, default=hold_place).encode("utf-8").split(mark.encode())

    def pieces() -> Iterator[bytes]:
        yield first
        for text, rest in zip(long_texts, others):
            for piece in text:
                yield json.dumps(piece)[1:-1].encode("utf-8")
            yield rest

    return pieces() if long_texts else first


def in_pieces(df: DataFrame, text_col: str) -> DataFrame:
    """``df`` with a row for each ``PIECE_BYTES`` of ``text_col``, in order; ``_last`` marks the end of a text.

    The pieces are bytes and may end inside a character: characters would have
    to be counted from the start of the text for each of them.
    """
    last = F.floor((F.greatest(F.octet_length(text_col), F.lit(1)) - 1) / PIECE_BYTES)
    rows = df.withColumns({text_col: F.col(text_col).cast("binary"), "_end": last})
    rows = rows.withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), "_end")))
    piece = F.substring(text_col, (F.col("_piece") * PIECE_BYTES + 1).cast("int"), F.lit(PIECE_BYTES))
    return rows.withColumns({text_col: piece, "_last": F.col("_piece") == F.col("_end")}).drop("_piece", "_end")


def call_rows(
    df: DataFrame,
    *,
    input_col: str,
    output_col: str,
    client_factory: Callable[[], object],
    call: Callable[[object, str | LongText], str],
    threads: int = 4,
    retries: int = 3,
    backoff_seconds: float = 0.5,
    skip_col: str | None = None,
    skip_reason: str = NO_MESSAGES,
) -> DataFrame:
    """``output_col`` and ``error`` by calling ``call(client, text)`` per row, beside the other columns.

    Rows where ``skip_col`` is true are not sent and get ``skip_reason``. The
    text itself is not returned, so that long prompts pass to Python only once,
    and there in pieces.
    """
    kept = [c for c in df.columns if c not in (input_col, skip_col)]
    schema = T.StructType(
        [df.schema[c] for c in kept] + [T.StructField(output_col, T.StringType()), T.StructField("error", T.StringType())]
    )

    def one(client, text):
        last = None
        for attempt in range(retries + 1):
            try:
                out = call(client, text)
                if out is None:
                    raise ValueError("empty model reply")
                return str(out), None
            except Exception as exc:
                last = f"{type(exc).__name__}: {exc}" or "call failed"
                if attempt < retries:
                    time.sleep(backoff_seconds * (2**attempt))
        return None, last

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()

        def answer(text: pa.Scalar | LongText, skip: pa.Scalar | None):
            if skip is not None and skip.as_py():
                return None, skip_reason
            return one(client, text if isinstance(text, LongText) else text.cast(pa.string()).as_py())

        file = None  # of a long text whose last piece has not come yet
        with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
            for batch in batches:
                texts = []
                for piece, last in zip(batch.column(input_col), batch.column("_last").to_pylist()):
                    if file or not last:
                        file = file or tempfile.TemporaryFile()
                        file.write(piece.as_buffer())
                    if last:
                        texts.append(LongText(file) if file else piece)
                        file = None
                rows = batch.drop_columns([input_col]).filter(batch.column("_last"))
                skips = rows.column(skip_col) if skip_col else [None] * rows.num_rows
                answers = list(pool.map(answer, texts, skips))
                found = [pa.array([a[i] for a in answers], pa.string()) for i in range(2)]
                yield pa.RecordBatch.from_arrays([*map(rows.column, kept), *found], [*kept, output_col, "error"])

    return in_pieces(df, input_col).mapInArrow(run, schema)


def chat_call(model: str, max_tokens: int, role: str = "system") -> Callable[[ChatClient, str | LongText], str]:
    def call(client: ChatClient, prompt: str | LongText) -> str:
        return client.complete([{"role": role, "content": prompt}], max_tokens, model)

    return call


def image_call(model: str, size: str = "1024x1024") -> Callable[[ImageClient, str | LongText], str]:
    def call(client: ImageClient, prompt: str | LongText) -> str:
        return client.generate(str(prompt), size, model)

    return call


def persist_calls(
    requests: DataFrame,
    *,
    store_path: str,
    key_col: str,
    input_col: str,
    output_col: str,
    client_factory: Callable[[], object],
    call: Callable[[object, str | LongText], str],
    partitions: int | None = None,
    threads: int = 4,
    retries: int = 3,
    skip_col: str | None = None,
    usable: Column | None = None,
) -> DataFrame:
    """Call the model for requests without a stored success and append the answers.

    Returns ``requests`` with ``output_col`` and ``error`` from the store:
    the stored success when there is one, else the latest failure. The
    store holds ``key_col``, ``output_col``, ``error`` and ``attempted_at``.
    ``partitions`` defaults to the session's shuffle partition count: many small
    tasks, so that a lost one repeats few calls. Calls in flight are bounded by
    the executors' cores times ``threads``. A stored answer for which ``usable`` is
    false is asked for again.
    """
    good = F.col("error").isNull() & F.coalesce(F.lit(True) if usable is None else usable, F.lit(False))
    spark = requests.sparkSession
    store_schema = T.StructType(
        [
            T.StructField(key_col, T.StringType()),
            T.StructField(output_col, T.StringType()),
            T.StructField("error", T.StringType()),
            T.StructField("attempted_at", T.TimestampType()),
        ]
    )
    stored = read_or_empty(spark, store_path, store_schema)
    done = stored.where(good).select(key_col).distinct()
    distinct_requests = requests.select(key_col, input_col, *([skip_col] if skip_col else [])).dropDuplicates([key_col])
    tasks = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    todo = distinct_requests.join(done, key_col, "left_anti").repartition(tasks, key_col)
    answered = call_rows(
        todo,
        input_col=input_col,
        output_col=output_col,
        client_factory=client_factory,
        call=call,
        threads=threads,
        retries=retries,
        skip_col=skip_col,
    )
    answered.select(key_col, output_col, "error", F.current_timestamp().alias("attempted_at")).write.mode(
        "append"
    ).parquet(store_path)
    stored = read_or_empty(spark, store_path, store_schema)
    best = stored.groupBy(key_col).agg(
        F.max_by(
            F.struct(output_col, "error"), F.struct(good.alias("ok"), F.col("attempted_at"))
        ).alias("_r")
    )
    return requests.join(best, key_col, "left").select(
        *requests.columns, F.col(f"_r.{output_col}").alias(output_col), F.col("_r.error").alias("error")
    )


def summarize(
    prompts: DataFrame,
    *,
    store_path: str,
    client_factory: Callable[[], ChatClient],
    model: str,
    max_tokens: int = 100,
    role: str = "system",
    partitions: int | None = None,
    threads: int = 4,
    retries: int = 3,
) -> DataFrame:
    """One chat call per prompt with messages; ``GeneratedText`` and ``error`` per row.

    Prompts without messages are not sent and get ``error = 'no_messages'``.
    """
    keyed = prompts.withColumn("request_key", request_key(model, max_tokens, F.col("prompt"))).withColumn(
        "_skip", F.col("n_messages") == 0
    )
    out = persist_calls(
        keyed,
        store_path=store_path,
        key_col="request_key",
        input_col="prompt",
        output_col="GeneratedText",
        client_factory=client_factory,
        call=chat_call(model, max_tokens, role),
        partitions=partitions,
        threads=threads,
        retries=retries,
        skip_col="_skip",
    )
    return out.drop("_skip")


def illustrate(
    summaries: DataFrame,
    *,
    store_path: str,
    client_factory: Callable[[], ImageClient],
    model: str,
    size: str = "1024x1024",
    partitions: int | None = None,
    threads: int = 4,
    retries: int = 3,
    usable: Column | None = None,
) -> DataFrame:
    """One image call per non-empty summary; ``imageUrl`` and ``error`` per row.

    A stored image for which ``usable`` is false is generated again.
    """
    sendable = summaries.drop("imageUrl", "error").where(F.col("GeneratedText").isNotNull() & (F.col("GeneratedText") != ""))
    keyed = sendable.withColumn("image_key", request_key(model, F.lit(size), F.col("GeneratedText")))
    out = persist_calls(
        keyed,
        store_path=store_path,
        key_col="image_key",
        input_col="GeneratedText",
        output_col="imageUrl",
        client_factory=client_factory,
        call=image_call(model, size),
        partitions=partitions,
        threads=threads,
        retries=retries,
        usable=usable,
    )
    return out
