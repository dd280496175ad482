"""Hard negatives: for each anchor and positive, rows of other labels that score almost as high.

All rows are scored against the anchors in blocks. Each task keeps, of the
scores it has computed, those that can still matter: first the highest of the
anchor's own label, which are its positives; then, within the window below each
positive, the highest of other labels. What is kept is shuffled under packed
keys that sort by anchor, descending score and id, and a single pass over the
sorted keys opens a window at each positive and emits the negatives that follow,
holding no more than the open windows of one anchor.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from digestline.sources.sinks import write_then_read
from digestline.sources.workspace import run_folder

#: Rows of a block, anchors of a block, and anchors that are scored at once.
ROWS, ANCHORS, SLICE = 4_096, 4_096, 256
#: Integers up to here are exact as doubles.
EXACT = 1 << 53
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
KEY, _HIGH = ">QQBQ", 1 << 63


def pack_key(anchor: int, score: int, negative: bool, other: int) -> bytes:
    """A key whose bytes sort by anchor, then descending score, positives first, then id."""
    return struct.pack(KEY, anchor + _HIGH, _HIGH - 1 - score, negative, other + _HIGH)


def unpack_key(key: bytes) -> tuple[int, int, bool, int]:
    anchor, score, negative, other = struct.unpack(KEY, key)
    return anchor - _HIGH, _HIGH - 1 - score, bool(negative), other - _HIGH


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of one width; missing components count as 0."""
    vectors = vectors.combine_chunks()
    lengths = pa.compute.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _scores(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
    """Integer inner products of a slice of anchors with all rows, slice after slice."""
    width = max((pa.compute.max(pa.compute.list_value_length(t["vector"])).as_py() or 0 for t in (anchors, rows)), default=0)
    left, right = _matrix(anchors["vector"], width), _matrix(rows["vector"], width).T
    top = lambda m: max(-int(m.min(initial=0)), int(m.max(initial=0)))
    if top(left) * top(right) * max(width, 1) < EXACT:  # doubles are exact too, and much faster
        left, right = left.astype(np.float64), right.astype(np.float64)
    for at in range(0, len(left), SLICE):
        part = slice(at, at + SLICE)
        yield part, (left[part] @ right).astype(np.int64)


def _highest(scores: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each row of ``scores`` the positions of its ``most`` highest allowed ones; of equal ones the first."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    low = np.iinfo(np.int64).min
    left = np.where(allowed, scores, low)
    line = np.arange(len(scores))
    for _ in range(min(most, scores.shape[1])):
        best = left.argmax(axis=1)
        real = allowed[line, best] & (left[line, best] > low)
        found.append((line[real], best[real]))
        left[line, best] = low
    return tuple(map(np.concatenate, zip(*found)))


def _found(anchors: pa.Table, rows: pa.Table, anchor: list[np.ndarray], other: list[np.ndarray], score: list[np.ndarray]) -> pa.Table:
    ids = lambda table, at: table["id"].combine_chunks().take(pa.array(np.concatenate([*at, np.empty(0, np.int64)])))
    return pa.table({"anchor": ids(anchors, anchor), "id": ids(rows, other), "score": pa.array(np.concatenate([*score, np.empty(0, np.int64)]))})


def _meet(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], score, columns: str) -> DataFrame:
    """``score`` of every block of anchors with every block of rows."""
    across, down = blocks
    own_block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")  # of the same type as the blocks it meets
    spread = lambda df, own, n, other, m: df.withColumn(own, own_block(n)).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
    left = spread(anchors, "a", across, "r", down).groupBy("a", "r")
    return left.cogroup(spread(rows, "r", down, "a", across).groupBy("a", "r")).applyInArrow(score, columns)


def mine_hard_negatives(vectors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """The first ``negatives`` rows of another label in the window below each of an anchor's ``positives``.

    ``vectors`` has ``id`` (long), ``label``, ``vector`` (array of long) and
    ``is_anchor``; other columns are ignored. A score is the inner product of two
    vectors; higher ones come first, ties by smaller id. An anchor's positives are
    its first other rows of the same label. A negative's score lies between
    ``low`` and ``high`` percent of the positive's. Returns one row for each, with
    its ``rank`` from 1.

    Rows with a null id, label, vector or component take no part. Rows that repeat
    an id count as one, the least of them. In vectors of different lengths missing
    components count as 0. Scores must fit into 64 bits. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    whole = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    rows = vectors.where(whole).groupBy("id").agg(F.min(F.struct("label", "vector", F.coalesce("is_anchor", F.lit(False)).alias("is_anchor"))).alias("v")).select("id", "v.*")
    folder = run_folder(spark, "hard_negatives")
    rows = write_then_read(rows, folder)
    sizes = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_anchor").alias("anchors")).first()
    blocks = -(-sizes.anchors // ANCHORS) or 1, -(-sizes.n // ROWS) or 1
    read = lambda: spark.read.schema(rows.schema).parquet(folder)  # anew for each side, so that their columns differ
    anchors = read().where("is_anchor").drop("is_anchor")

    def own_label(some: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        ids, labels = block["id"].to_numpy(), pa.compute.index_in(block["label"], pa.compute.unique(block["label"])).to_numpy()
        own, anchor_ids = pa.compute.index_in(some["label"], pa.compute.unique(block["label"])).fill_null(-1).to_numpy(), some["id"].to_numpy()
        anchor, other, score = [], [], []
        for part, scores in _scores(some, block):
            line, best = _highest(scores, (own[part, None] == labels) & (anchor_ids[part, None] != ids), positives)
            anchor.append(line + part.start), other.append(best), score.append(scores[line, best])
        return _found(some, block, anchor, other, score)

    def other_labels(some: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        kinds = pa.compute.unique(block["label"])
        labels = pa.compute.index_in(block["label"], kinds).to_numpy()
        own = pa.compute.index_in(some["label"], kinds).fill_null(-1).to_numpy()
        # The whole scores of each window, computed without leaving 64 bits.
        hundreds, rest = np.divmod(_matrix(some["tops"], positives), 100)
        lowest, highest = low * hundreds - (-low * rest) // 100, high * hundreds + high * rest // 100
        known = pa.compute.list_value_length(some["tops"]).to_numpy()
        anchor, other, score = [], [], []
        for part, scores in _scores(some, block):
            differs, picked = own[part, None] != labels, np.zeros(scores.shape, bool)
            for k in range(positives):
                inside = differs & (known[part, None] > k) & (scores >= lowest[part, k, None]) & (scores <= highest[part, k, None])
                some_lines = np.flatnonzero(inside.any(axis=1))
                line, best = _highest(scores[some_lines], inside[some_lines], negatives)
                picked[some_lines[line], best] = True
            line, best = np.nonzero(picked)
            anchor.append(line + part.start), other.append(best), score.append(scores[line, best])
        return _found(some, block, anchor, other, score)

    columns = "anchor long, id long, score long"
    first = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    near = _meet(anchors, read().drop("is_anchor"), blocks, own_label, columns).withColumn("k", F.row_number().over(first)).where(F.col("k") <= positives)
    tops = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("k", "id", "score"))).alias("near")).checkpoint()
    windows = anchors.join(tops, F.col("id") == F.col("anchor")).select("id", "label", "vector", F.col("near.score").alias("tops"))
    far = _meet(windows, read().drop("is_anchor"), blocks, other_labels, columns)
    keys = tops.select("anchor", F.inline("near")).select("anchor", "score", F.lit(False).alias("negative"), "id").union(
        far.select("anchor", "score", F.lit(True), "id")
    )

    def emit(keys: Iterator[tuple[bytes, None]]) -> Iterator[tuple]:
        current, windows = None, []
        for key, _ in keys:
            anchor, score, negative, other = unpack_key(key)
            if anchor != current:
                current, windows = anchor, []
            if not negative:
                windows.append([other, score, 0])
                continue
            for window in windows:
                positive, top, emitted = window
                if emitted < negatives and low * top <= 100 * score <= high * top:
                    window[2] += 1
                    yield anchor, positive, emitted + 1, other, top, score

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = keys.rdd.map(lambda k: (pack_key(*k), None))
    ordered = packed.repartitionAndSortWithinPartitions(tasks, lambda key: zlib.crc32(key[:8]))
    return spark.createDataFrame(ordered.mapPartitions(emit), MINED)
