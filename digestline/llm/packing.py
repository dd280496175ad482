"""Packing documents into training sequences of a fixed number of tokens.

Best-fit decreasing: a document longer than a sequence is first cut into full
sequences and a rest; the rests are placed from the longest to the shortest,
each into the open sequence whose free room is the tightest that still holds
it. A segment tree over the amounts of free room finds that sequence.

Every task packs the documents of its own partition in blocks of bounded size
and keeps its open sequences from block to block, so nothing is shuffled and a
lost task is simply repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digestline.llm.byte_bpe import text_slices, tokenizer_json, word_encoder

#: Tokens of a block that are sorted and placed together.
BLOCK_TOKENS = 4_000_000
#: What the encoder's words may take; packing itself needs little.
WORD_BYTES = 220_000_000
#: A sequence id is the task's number shifted by so many bits, plus a counter.
TASK_SHIFT = 40


class OpenSequences:
    """Sequences with free room, found by the tightest fit."""

    def __init__(self, window: int, first_id: int):
        self.window, self.next_id = window, first_id
        self.leaves = 1 << window.bit_length()
        self.open = [0] * (2 * self.leaves)  # open sequences below each node; a leaf is an amount of free room
        self.by_room: dict[int, list[int]] = {}

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def _tightest(self, size: int) -> int | None:
        """The least free room of at least ``size`` that an open sequence has."""
        node = size + self.leaves
        if self.open[node]:
            return size
        while node > 1 and (node & 1 or not self.open[node + 1]):  # up to the next subtree on the right that has one
            node >>= 1
        if node <= 1:
            return None
        node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves

    def place(self, size: int) -> tuple[int, int]:
        """Sequence id and offset for a piece of ``size`` tokens."""
        room = self._tightest(size) if size < self.window else None
        if room is None:
            room, sequence = self.window, self.next_id
            self.next_id += 1
        else:
            sequence = self.by_room[room].pop()
            self._count(room, -1)
        if left := room - size:
            self.by_room.setdefault(left, []).append(sequence)
            self._count(left, 1)
        return sequence, self.window - room


def pack_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", window: int = 2048, end_id: int = 1
) -> DataFrame:
    """The pieces of all documents, placed in sequences of at most ``window`` tokens.

    A document is its text's ids and then ``end_id``; a null or empty text is
    ``end_id`` alone. Returns a row for each piece: ``id_col``, ``start`` (its
    document's tokens before it), ``length``, ``ids`` (little-endian unsigned
    32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that
    sequence. Sequences have no gaps; what is missing at their end is padding.
    Repeated rows are packed each on their own, an empty table gives no rows,
    and other columns of ``docs`` are left out.
    """
    tokenizer = tokenizer_json(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()
    size = 4 * window

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, WORD_BYTES)
        sequences = OpenSequences(window, TaskContext.get().partitionId() << TASK_SHIFT)

        def placed(keys: list, ids: list[bytes]) -> pa.RecordBatch:
            pieces = [(min(size, len(x) - at), doc, at) for doc, x in enumerate(ids) for at in range(0, len(x), size)]
            pieces.sort(key=lambda p: -p[0])
            places = [sequences.place(n // 4) for n, _, _ in pieces]
            return pa.RecordBatch.from_pydict(
                {
                    "key": pa.array([keys[doc] for _, doc, _ in pieces], key_type),
                    "start": pa.array([at // 4 for _, _, at in pieces], pa.int64()),
                    "length": pa.array([n // 4 for n, _, _ in pieces], pa.int64()),
                    "ids": pa.array([ids[doc][at : at + n] for n, doc, at in pieces], pa.binary()),
                    "doc_tokens": pa.array([len(ids[doc]) // 4 for _, doc, _ in pieces], pa.int64()),
                    "sequence_id": pa.array([s for s, _ in places], pa.int64()),
                    "offset": pa.array([o for _, o in places], pa.int64()),
                }
            )

        keys, ids, held, key_type = [], [], 0, None
        for batch in batches:
            key_type = batch.schema.field("key").type
            for part, texts in text_slices(batch, "text"):
                keys += part.column("key").to_pylist()
                ids += (new := [x + end for x in encoder.encode(texts)])
                held += sum(map(len, new))
                if held > 4 * BLOCK_TOKENS:
                    yield placed(keys, ids)
                    keys, ids, held = [], [], 0
        if ids:
            yield placed(keys, ids)

    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    key = rows.schema["key"].dataType.simpleString()
    out = rows.mapInArrow(
        pack, f"key {key}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
    return out.withColumnRenamed("key", id_col)
