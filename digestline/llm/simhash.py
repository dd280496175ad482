"""Near-duplicate texts by SimHash fingerprints and BK-trees.

A fingerprint has one bit for each bit position of the shingles' hashes, set
when most hashes have it set, so similar texts differ in few bits. Distinct
fingerprints are dealt to shards in such a way that any two within the radius
meet in one: the 64 bits are cut into blocks, and close fingerprints agree on
some choice of SHARED blocks. Each shard is a BK-tree, whose children are keyed
by their distance to the parent; a search follows only the edges within the
radius of its own distance. Links of all shards then form components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from digestline.operators.components import component_labels
from digestline.sources.sinks import write_then_read
from digestline.sources.workspace import run_folder

SEED = 42
#: Blocks on which two fingerprints of one shard agree.
SHARED = 3
#: Shingles whose bits are counted at once, and searches that go down the trees together.
SLICE, SEARCHES = 65_536, 100_000


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of the word shingles of a text, repeats included; a text without words has 0.

    A to Z count as lower case. A text with fewer words is a single shingle.
    """
    words = text.encode().lower().split()  # bytes: only ASCII letters and spaces
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*[words[i:] for i in range(shingle_words)]))) or [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles))
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SLICE):
        part = hashes[at : at + SLICE].astype(">u8").view(np.uint8)
        votes += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int, text_col: str) -> DataFrame:
    """``docs`` with ``fingerprint`` (long) in place of its text."""
    rows = docs.withColumn(text_col, F.coalesce(text_col, F.lit("")))
    kept = [c for c in docs.columns if c != text_col]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column(text_col)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(found, pa.int64())], [*kept, "fingerprint"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return rows.mapInArrow(digest, f"{schema}, fingerprint long")


class BKTrees:
    """One BK-tree for each group of fingerprints, all built and searched together."""

    def __init__(self, values: np.ndarray, groups: np.ndarray):
        """``groups``: each fingerprint's group; equal ones stand together."""
        self.values = values
        _, first, member = np.unique(groups, return_index=True, return_inverse=True)
        self.root = first[member]
        left = np.setdiff1d(np.arange(len(values)), first)
        at, edges, nodes = self.root[left], [], []
        while len(left):  # one level of all trees at a time
            edge = at * 65 + np.bitwise_count(values[left] ^ values[at])
            edge_of_level, child, way = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(edge_of_level)
            nodes.append(left[child])
            stay = np.ones(len(left), bool)
            stay[child] = False
            at, left = left[child][way][stay], left[stay]
        edges, nodes = np.concatenate([np.empty(0, np.int64), *edges]), np.concatenate([np.empty(0, np.int64), *nodes])
        order = np.argsort(edges)
        self.edges, self.nodes = edges[order], nodes[order]

    def within(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions whose fingerprints differ in at most ``radius`` bits, block by block."""
        for start in range(0, len(self.values), SEARCHES):
            sought = np.arange(start, min(start + SEARCHES, len(self.values)))
            node = self.root[sought]
            while len(sought):
                distance = np.bitwise_count(self.values[sought] ^ self.values[node]).astype(np.int64)
                near = (distance <= radius) & (node < sought)
                yield sought[near], node[near]
                low = np.searchsorted(self.edges, node * 65 + np.maximum(distance - radius, 0))
                high = np.searchsorted(self.edges, node * 65 + np.minimum(distance + radius, 64), "right")
                count = high - low
                sought = np.repeat(sought, count)
                node = self.nodes[np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(sought))]


def shard_links(values: np.ndarray, groups: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the position of one that stands for all it is linked to in its group."""
    label = np.arange(len(values))
    for a, b in BKTrees(values, groups).within(radius):
        while len(a):
            a, b = label[a], label[b]
            apart = a != b
            a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
            np.minimum.at(label, a, b)
            while (further := label[label] != label).any():
                label[further] = label[label[further]]
    return label


def link_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct ``fingerprint`` values within the radius."""
    blocks = np.array_split(np.arange(64), radius + SHARED)
    masks = [sum(1 << int(bit) for block in chosen for bit in block) for chosen in combinations(blocks, SHARED)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    value = F.col("fingerprint")
    shards = F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), value.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)]))
    dealt = distinct.select("fingerprint", shards.alias("shard")).select("shard.choice", "shard.bits", "fingerprint")
    dealt = dealt.repartition("choice", "bits").sortWithinPartitions("choice", "bits")

    def linked(rows: pa.Table) -> pa.RecordBatch:
        choice, bits, values = (rows.column(i).to_numpy() for i in range(3))
        group = np.cumsum(np.r_[0, (choice[1:] != choice[:-1]) | (bits[1:] != bits[:-1])])
        several = np.bincount(group)[group] > 1
        values, group = values[several], group[several]
        label = shard_links(values.view(np.uint64), group, radius)
        moved = label != np.arange(len(label))
        return pa.RecordBatch.from_arrays([pa.array(values[moved]), pa.array(values[label[moved]])], ["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held else rows
            last = held.slice(held.num_rows - 1)
            same = pa.compute.and_(*[pa.compute.equal(held.column(i), last.column(i)[0]) for i in range(2)])
            whole = held.num_rows - pa.compute.sum(same).as_py()  # rows of groups that have ended
            if whole:
                yield linked(held.slice(0, whole))
                held = held.slice(whole)
        if held:
            yield linked(held)

    return dealt.mapInArrow(link, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The fingerprint and group of each row of ``docs``.

    Returns ``row_key`` (a digest of id and text), ``id_col``, ``fingerprint``,
    ``component_id`` (the least id that links of at most ``radius`` bits reach,
    its own included) and ``kept_key``, the row of the group to keep. Null texts
    are empty, and all texts without words have fingerprint 0. Null ids come
    last; a group with no other has a null ``component_id``. Repeated rows stay.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(row_key(id_col, text_col).alias("row_key"), F.col(id_col).alias("id"), text.alias("text"))
    rows = write_then_read(fingerprints(rows, shingle_words, "text"), run_folder(spark, "simhash"))
    least = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row_key"))
    distinct = write_then_read(rows.groupBy("fingerprint").agg(least.alias("least")), run_folder(spark, "simhash"))
    labels = component_labels(link_fingerprints(distinct.select("fingerprint"), radius))
    grouped = distinct.join(labels, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    first = grouped.groupBy("component").agg(F.min("least").alias("first"))
    groups = grouped.join(first, "component").select("fingerprint", "first")
    return rows.join(groups, "fingerprint").select(
        "row_key", F.col("id").alias(id_col), "fingerprint", F.col("first.id").alias("component_id"), F.col("first.row_key").alias("kept_key")
    )


def row_key(id_col: str, text_col: str) -> Column:
    """Equal for rows with equal id and text only."""
    return F.md5(F.concat_ws("\n", F.coalesce(F.col(id_col).cast("string"), F.lit("null")), F.col(text_col)))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the least id, and all its columns."""
    kept = near_duplicates(docs, shingle_words, radius, id_col, text_col).select(F.col("kept_key").alias("key")).distinct()
    rows = docs.select(row_key(id_col, text_col).alias("key"), F.struct("*").alias("row"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
