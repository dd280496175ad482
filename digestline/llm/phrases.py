"""Removing passages that recur anywhere in a corpus, word by word.

A passage recurs when the same WINDOW words stand in two places. Candidates are
found by anchors: of the short phrases in a window, the one with the least hash.
Equal windows have equal anchors, so only windows whose anchor occurs twice can
recur. Those are dealt out by anchor with the words around them, and each shard

1. confirms the passages that recur word for word,
2. compiles them into an Aho-Corasick automaton, and
3. streams its texts through the automaton to locate every occurrence.

Anchors so frequent that one shard could not hold their surroundings are handled
by counting the hashes of their windows instead, which splits over all tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 35
#: Words of the phrases that serve as anchors.
PHRASE = 8
#: Bits of the filter that tells which anchors recur. It has this size for any corpus; a fuller filter lets more
#: candidates through to the shards, which drop them.
FILTER_BITS = 1 << 27
#: Bits of one row of the filter, as Spark's bitmap functions build it.
BITMAP_BITS = 32_768
#: Occurrences up to which an anchor's surroundings are handled in one shard.
SHARD_ROWS = 100_000
#: Texts that a shard compiles and streams at once, if no anchor has more.
BLOCK_ROWS = 20_000
#: Low bits of a phrase's rank that hold its position, so that the first of equal phrases is the least.
PLACE_BITS = 30
RANGES = "array<struct<start:int,end:int>>"

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20).integers(1, 1 << 64, 256, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, b, np.uint64)]) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


class Windows:
    """A text's words, the hashes of its phrases, and the anchor of each window."""

    def __init__(self, text: bytes):
        words = text.split()
        self.n = max(0, len(words) - WINDOW + 1)
        if not self.n:
            return
        self.text = b" ".join(words)
        data = np.frombuffer(self.text, np.uint8)
        self.starts = np.r_[0, np.flatnonzero(data == 32) + 1, len(data) + 1]
        power, self.inverse = _powers(1 << max(20, len(data).bit_length()))
        self.sums = np.r_[np.uint64(0), np.cumsum(_BYTES[data] * power[: len(data)])]
        phrases = self.hashes(PHRASE)
        low = np.uint64((1 << PLACE_BITS) - 1)
        least, width, wanted = (phrases & ~low) | np.arange(len(phrases), dtype=np.uint64), 1, WINDOW - PHRASE + 1
        while width < wanted:  # the least of 1, 2, 4, ... phrases from each one on
            step = min(width, wanted - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        place = (least & low).astype(np.int64)
        #: First window of each run of windows that share an anchor, the end of the run, and the anchor's hash.
        self.first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        self.end = np.r_[self.first[1:], self.n]
        self.anchors = phrases[place[self.first]]

    def hashes(self, words: int) -> np.ndarray:
        """A hash of the ``words`` words from each word on."""
        at, end = self.starts[: -words], self.starts[words:] - 1
        return mixed((self.sums[end] - self.sums[at]) * self.inverse[at])


def anchor_counts(rows: DataFrame) -> DataFrame:
    """How often each ``anchor`` occurs in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [w.anchors for text in batch.column("text") if (w := Windows(text.as_py().encode())).n]
            anchors, n = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(n)], ["anchor", "n"])

    return rows.select("text").mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))


def anchor_filters(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Two bitmaps over hashed anchors: those that recur, and those too frequent for one shard."""
    place = F.pmod(F.col("anchor"), F.lit(FILTER_BITS)) + 1
    bit = F.bitmap_bit_position(place)
    frequent = F.bitmap_construct_agg(F.when(F.col("n") > SHARD_ROWS, bit))
    rows = counts.where("n > 1").groupBy(F.bitmap_bucket_number(place).alias("row")).agg(
        F.bitmap_construct_agg(bit).alias("recurs"), F.when(F.max("n") > SHARD_ROWS, frequent).alias("frequent")
    )
    recurs, frequent = (np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8) for _ in range(2))
    for row in rows.toLocalIterator():
        recurs[row["row"] - 1] = np.frombuffer(row["recurs"], np.uint8)
        if row["frequent"] is not None:
            frequent[row["row"] - 1] = np.frombuffer(row["frequent"], np.uint8)
    return recurs.ravel(), frequent.ravel()


def _has(bitmap: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    place = anchors & np.uint64(FILTER_BITS - 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _rows_of(batch: pa.RecordBatch, chosen) -> Iterator[tuple[object, Windows, np.ndarray]]:
    for key, text in zip(batch.column("key"), batch.column("text")):
        windows = Windows(text.as_py().encode())
        if windows.n and len(runs := np.flatnonzero(chosen(windows.anchors))):
            yield key.as_py(), windows, runs


def located_in_shards(rows: DataFrame, recurs: np.ndarray, frequent: np.ndarray) -> DataFrame:
    """Word ranges that recurring passages cover, as ``key``, ``start`` and ``end``."""

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, keys, starts, passages = [np.empty(0, np.uint64)], [], [np.empty(0, np.int64)], []
            for key, w, runs in _rows_of(batch, lambda a: _has(recurs, a) & ~_has(frequent, a)):
                anchors.append(w.anchors[runs])
                starts.append(w.first[runs])
                keys += [key] * len(runs)
                ends = w.starts[w.end[runs] + WINDOW - 1] - 1
                passages += [w.text[a:b] for a, b in zip(w.starts[w.first[runs]].tolist(), ends.tolist())]
            columns = [pa.array(np.concatenate(anchors).view(np.int64)), pa.array(keys, pa.binary()), pa.array(np.concatenate(starts).astype(np.int32)), pa.array(passages, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "key", "first", "passage"])

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held else rows
            if held.num_rows >= BLOCK_ROWS:
                anchors = held.column("anchor").to_numpy()
                whole = int(np.argmax(anchors == anchors[-1]))  # rows before the last anchor, which may go on
                if whole:
                    yield _located(held.slice(0, whole))
                    held = held.slice(whole)
        if held:
            yield _located(held)

    found = rows.mapInArrow(surroundings, "anchor long, key binary, first int, passage binary")
    dealt = found.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(locate, "key binary, start int, end int")


def _located(rows: pa.Table) -> pa.RecordBatch:
    passages = rows.column("passage").to_pylist()
    ranges = recurring_ranges(Counter(passages))
    keys, starts, ends = [], [], []
    for key, first, passage in zip(rows.column("key").to_pylist(), rows.column("first").to_pylist(), passages):
        for start, end in ranges.get(passage, ()):
            keys.append(key)
            starts.append(first + start)
            ends.append(first + end)
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], ["key", "start", "end"])


def recurring_ranges(passages: Counter) -> dict[bytes, list[tuple[int, int]]]:
    """Word ranges of each distinct passage that stand in another place too.

    ``passages`` counts how often each occurs; all that could share a window are
    among them.
    """
    numbers: dict[bytes, int] = {}
    texts = {p: tuple([numbers.setdefault(w, len(numbers)) for w in p.split()]) for p in passages}
    seen: Counter = Counter()
    for passage, words in texts.items():
        for i in range(len(words) - WINDOW + 1):
            seen[words[i : i + WINDOW]] += passages[passage]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    for words in texts.values():
        recurs = [seen[words[i : i + WINDOW]] > 1 for i in range(len(words) - WINDOW + 1)]
        for first in (i for i, r in enumerate(recurs) if r and not (i and recurs[i - 1])):
            last = next((i for i in range(first, len(recurs)) if not recurs[i]), len(recurs)) - 1
            automaton.add_word(words[first : last + WINDOW])
    if not len(automaton):
        return {}
    automaton.make_automaton()
    found = {}
    for passage, words in texts.items():
        ranges: list[tuple[int, int]] = []
        for last, length in automaton.iter(words):
            start = last + 1 - length
            while ranges and ranges[-1][1] >= start:
                start = min(start, ranges.pop()[0])
            ranges.append((start, last + 1))
        if ranges:
            found[passage] = ranges
    return found


def located_by_hash(rows: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The same ranges for windows with very frequent anchors, by the hash of each window."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places, hashes = [], [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
            for key, w, runs in _rows_of(batch, lambda a: _has(frequent, a)):
                at = np.concatenate([np.arange(w.first[r], w.end[r]) for r in runs])
                places.append(at)
                hashes.append(w.hashes(WINDOW)[at])
                keys += [key] * len(at)
            columns = [pa.array(keys, pa.binary()), pa.array(np.concatenate(places).astype(np.int32)), pa.array(np.concatenate(hashes).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "start", "window"])

    windows = rows.mapInArrow(hashed, "key binary, start int, window long")
    recurring = windows.groupBy("window").count().where("count > 1").select("window")
    return windows.join(recurring, "window", "left_semi").select("key", "start", (F.col("start") + WINDOW).alias("end"))


def text_key(text: Column) -> Column:
    return F.unhex(F.md5(text))


def remove_recurring(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without the passages that occur elsewhere in its texts, or twice in one.

    Returns ``row`` (the input row), ``text`` (what is left of it), ``n_words``
    (before) and ``n_removed``. A word goes when any window of WINDOW words that
    covers it stands in a second place; windows are judged on the texts as given,
    and repeated rows count as places of their own. White space between words
    that stay is kept. A null or empty text has no words and stays empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(text_key(text).alias("key"), text.alias("text"))
    recurs, frequent = anchor_filters(anchor_counts(rows))
    found = located_in_shards(rows, recurs, frequent)
    if frequent.any():
        found = found.union(located_by_hash(rows, frequent))
    ranges = found.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("ranges"))

    whole = docs.select(F.struct("*").alias("row"), text.alias("text"), text_key(text).alias("key"))
    joined = whole.join(ranges, "key", "left").select("row", "text", "ranges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [without(t.as_py(), r.as_py() or []) for t, r in zip(batch.column("text"), batch.column("ranges"))]
            texts, words, removed = zip(*kept) if kept else ((), (), ())
            columns = [batch.column("row"), pa.array(texts, pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "text", "n_words", "n_removed"])

    row = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(cut, f"row {row}, text string, n_words long, n_removed long")


def without(text: str, ranges: list[dict[str, int]]) -> tuple[str, int, int]:
    """What is left of a text without the words in ``ranges``, its words before, and how many went."""
    data = text.encode()
    if not ranges:
        return text, len(data.split()), 0
    space = np.isin(np.frombuffer(data, np.uint8), np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8))
    starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
    bounds = np.r_[starts, len(data)]
    left, at, removed = [], 0, 0
    for r in ranges:  # by start
        if r["end"] > at:
            left.append(data[bounds[at] if at else 0 : bounds[max(at, r["start"])]])
            removed += r["end"] - max(at, r["start"])
            at = r["end"]
    left.append(data[bounds[at] :])
    return b"".join(left).decode(), len(starts), removed
