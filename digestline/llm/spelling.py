"""Spelling variants: words that differ from a much more frequent word by one letter.

Two words within one edit share their first or their last half, so each word
joins the lists of the words that have the same half. A list is sorted, and the
edit matrices of its words are filled row by row from the letters that follow
the shared half. Rows that neighbours in the list have in common, as far as
their common prefix goes, are filled once for both; of each row only the three
cells around the diagonal matter. Where all three exceed one edit, the whole
range of words with that prefix is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from digestline.llm.columns import let, lower_ascii
from digestline.sources.sinks import write_then_read
from digestline.sources.workspace import run_folder

LETTERS = "a-z\\u00C0-\\u00FF"
#: A cell of more than one edit.
FAR = 2
#: Words of one list that a task takes at once; longer lists are cut into blocks, which meet in pairs.
BLOCK = 50_000
#: Letters, padding included, and searches that are worked on at once.
CELLS, SEARCHES = 4_000_000, 20_000
NEAR = "word string, n_near long, best_n long, best string"


def text_words(docs: DataFrame, text_col: str = "text", min_letters: int = 6) -> DataFrame:
    """One row for each word of ``min_letters`` or more in the texts, as ``word`` beside the other columns.

    Words are maximal runs of Latin letters, with A to Z in lower case. A null
    text has none. A column of ``docs`` named ``word`` is replaced.
    """
    runs = F.regexp_extract_all(lower_ascii(F.col(text_col)), F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    kept = [c for c in docs.columns if c not in (text_col, "word")]
    return docs.select(*[F.col(f"`{c}`") for c in kept], F.explode(runs).alias("word"))


def _halves(word: Column, shortest: int) -> Column:
    """The lists that ``word`` joins: for pairs whose shorter word has ``m`` letters, by first and by last half."""

    def lists(m: Column) -> Column:
        cut = F.floor(m / 2).cast("int")
        one = lambda side, text, at: F.struct(
            m.alias("m"), F.lit(side).alias("side"), F.substring(text, F.lit(1), at).alias("half"), F.substring(text, at + 1, F.length(word)).alias("rest")
        )
        return F.array(one(0, word, cut), one(1, F.reverse(word), m - cut))

    length = F.length(word)
    return F.flatten(F.transform(F.filter(F.array(length, length - 1), lambda m: m >= shortest), lists))


def _letters(texts: list[str]) -> np.ndarray:
    """A row of code points for each text, padded with zeros by two columns at least."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    table = np.zeros((len(texts), int(lengths.max()) + 2), np.uint32)
    table[np.arange(table.shape[1]) < lengths[:, None]] = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return table


def near_pairs(table: np.ndarray, groups: np.ndarray, searches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of texts at exactly one edit: a search and the text it found.

    ``table`` holds the letters of the texts, sorted within ``groups``, whose
    numbers ascend; a search, given by its position, looks through its own group.
    """
    lengths = np.count_nonzero(table, axis=1)
    same = np.cumprod(table[1:] == table[:-1], axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64)
    shared = np.concatenate([[-1], np.where(groups[1:] == groups[:-1], same, -1)])  # letters in common with the text before
    first = np.flatnonzero(shared < 0)
    range_of = first[np.searchsorted(first, searches, "right") - 1]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    search, left, here, right = searches, np.full(len(searches), FAR, np.int8), np.zeros(len(searches), np.int8), np.ones(len(searches), np.int8)
    for depth in range(table.shape[1] - 2):
        # A range of texts with one prefix falls into ranges by its next letter.
        borders = np.append(np.flatnonzero(shared < depth), len(table)) if depth else np.append(first, len(table))
        ends = borders[np.searchsorted(borders, range_of, "right")]
        parts = np.flatnonzero((shared <= depth) & (lengths > depth))
        low, high = np.searchsorted(parts, range_of), np.searchsorted(parts, ends)
        counts = high - low
        at = np.repeat(np.arange(len(search)), counts)
        range_of = parts[np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts) + low[at]]
        search, left, here, right = search[at], left[at], here[at], right[at]
        # The next row of the edit matrix, for each range and each search that is still near.
        letter = table[range_of, depth]
        before = np.minimum(left + (table[search, depth - 1] != letter), here + 1) if depth else here + 1
        on = np.minimum(np.minimum(here + (table[search, depth] != letter), right + 1), before + 1)
        after = np.minimum(right + (table[search, depth + 1] != letter), on + 1)
        near = np.minimum(np.minimum(before, on), after) < FAR
        range_of, search, left, here, right = range_of[near], search[near], before[near], on[near], after[near]
        longer = lengths[search] - depth - 1
        edits = np.select([longer == 0, longer == -1, longer == 1], [here, left, right], FAR)
        hit = (lengths[range_of] == depth + 1) & (edits == 1)
        found.append((search[hit], range_of[hit]))
        if not len(search):
            break
    return tuple(map(np.concatenate, zip(*found))) if found else (searches[:0], searches[:0])


def _summaries(rows: pa.Table) -> pa.RecordBatch:
    """For each word of some whole lists: how many near words it has there, and the one with the largest count."""
    rows = rows.combine_chunks()
    m, side, n, listed, searched = (rows[c].to_numpy() for c in ("m", "side", "n", "listed", "searched"))
    words, rests, lists = rows["word"].to_pylist(), rows["rest"].to_pylist(), rows["list"].chunk(0)
    groups = np.cumsum(np.append(False, pa.compute.not_equal(lists[1:], lists[:-1]).to_numpy(zero_copy_only=False)))
    lengths, table = np.fromiter(map(len, words), np.int64, len(words)), _letters(rests)
    searches = np.flatnonzero((lengths == m) & searched)
    pairs = [(searches[:0], searches[:0])]
    for at in range(0, len(searches), SEARCHES):
        one, other = near_pairs(table, groups, searches[at : at + SEARCHES])
        # A pair that also shares its first half is left to that list.
        longer = lengths[other] > m[one]
        again = np.flatnonzero((side[one] == 1) & longer)
        keep = listed[other]
        keep[again] &= (table[other[again], 1:] != table[one[again], :-1]).any(axis=1)
        one, other, longer = one[keep], other[keep], longer[keep]
        pairs += [(one, other), (other[longer], one[longer])]  # words of equal length find each other
    word, near = map(np.concatenate, zip(*pairs))
    rank = np.empty(len(words), np.int64)
    rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort([rank[near], -n[near], word])
    word, near = word[order], near[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    best, texts = near[first], rows["word"].chunk(0)
    columns = [texts.take(pa.array(word[first])), pa.array(np.diff(first, append=len(word))), pa.array(n[best]), texts.take(pa.array(best))]
    return pa.RecordBatch.from_arrays(columns, ["word", "n_near", "best_n", "best"])


def _search_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Works on some whole lists at a time, which arrive sorted and one after the other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) * (max(pa.compute.max(b.column("m")).as_py() for b in held) + 3) > CELLS:
            rows = pa.Table.from_batches(held)
            end = pa.compute.index(rows["list"], rows["list"][-1]).as_py()
            if end:
                yield _summaries(rows[:end])
                held = rows[end:].to_batches()
    if held:
        yield _summaries(pa.Table.from_batches(held))


def near_words(counts: DataFrame, min_letters: int) -> DataFrame:
    """Per word with near ones: ``n_near`` and the most frequent of them as ``form`` with its count ``form_n``.

    ``counts`` has distinct ``word`` values of ``min_letters`` or more, and ``n``.
    Of equally frequent ones the first by code points counts.
    """
    keys = ["m", "side", "half"]
    entries = counts.select("word", "n", F.explode(_halves(F.col("word"), min_letters)).alias("of")).select("word", "n", "of.*")
    # One row for each BLOCK words at most, so this side is small enough to broadcast.
    long = entries.groupBy(keys).count().where(F.col("count") > BLOCK).select(*keys, F.ceil(F.col("count") / BLOCK).alias("blocks"))
    entries = entries.join(F.broadcast(long), keys, "left")
    blocks = F.coalesce("blocks", F.lit(1))
    place = lambda i, j, listed, searched: F.struct(i.alias("i"), j.alias("j"), listed.alias("listed"), searched.alias("searched"))
    spread = lambda own: F.concat(
        F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: place(own, k, F.lit(True), k == own)),
        F.transform(F.filter(F.sequence(F.lit(0), blocks - 1), lambda k: k != own), lambda k: place(k, own, F.lit(False), F.lit(True))),
    )
    entries = entries.select("*", F.explode(let(F.pmod(F.xxhash64("word"), blocks), spread)).alias("at"))
    entries = entries.select(
        F.concat_ws(":", "m", "side", "at.i", "at.j", "half").alias("list"), "m", "side", "rest", "word", "n", "at.listed", "at.searched"
    )
    found = entries.repartition("list").sortWithinPartitions("list", "rest").mapInArrow(_search_lists, NEAR)
    best = F.min(F.struct(-F.col("best_n"), F.col("best")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", F.col("b.best").alias("form"), (-F.col("b.col1")).alias("form_n")
    )


def last_forms(forms: DataFrame, folder: str) -> DataFrame:
    """For each ``word`` the last of the forms that lead on from its ``form``, as ``root``.

    A link always leads to a more frequent word, so no chain comes back. Each
    round, written below ``folder``, doubles the links that are followed.
    """
    links, step = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), 0
    while step == 0 or links.where("moved").head(1):
        on = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        links, step = write_then_read(links, f"{folder}/{step}"), step + 1
    return links.select("word", "root")


def spelling_variants(words: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Frequent words, each with the form that it is probably a variant of.

    ``words`` has one row per occurrence in the column ``word``; other columns
    are ignored, and so are nulls, words under ``min_letters`` and those with
    fewer than ``min_count`` occurrences. A word's ``form`` is the most frequent
    word at exactly one inserted, deleted or replaced letter (the first by code
    points, if several are), if it occurs ``ratio`` (2 or more) times as often;
    ``root`` is where the forms lead in the end, or the word itself. ``n`` and
    ``form_n`` count occurrences, ``n_near`` the words at one edit. An empty
    table gives no rows.
    """
    folder = run_folder(words.sparkSession, "spelling")
    counts = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    counts = write_then_read(counts, f"{folder}/counts")
    found = counts.join(near_words(counts, min_letters), "word", "left")
    is_form = F.col("form_n") >= ratio * F.col("n")
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(is_form, F.col(c)).alias(c) for c in ("form", "form_n")])
    found = write_then_read(found, f"{folder}/forms")
    roots = last_forms(found.where("form IS NOT NULL"), f"{folder}/roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
