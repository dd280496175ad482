"""Fingerprints of documents that notice the order of words: Order MinHash.

Runs of PHRASE words are numbered by occurrence, so a repeated run counts again.
Their hashes fall into BINS; the two least of each bin are put back in text order
and hashed as a pair. Texts share a pair when they share both runs in the same
order, so the share of equal pairs follows the edit distance and not only the
common vocabulary. Words of more than LONG_WORD characters count as one word per
character, so texts written without spaces are compared by runs of characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from digestline.llm.columns import let, run_hashes, words

PHRASE = 3
LONG_WORD = 24
#: A power of two.
BINS = 64
BIN_BITS = BINS.bit_length() - 1
#: Low bits of a hashed run that hold its place in the text.
PLACE_BITS = 24
PAIR_BITS = 16
#: Rows whose order is settled in one task when documents are lined up by id, and the most ranges of ids.
RANGE_ROWS, MAX_RANGES = 1_000, 10_000


def _units(text_words: Column) -> Column:
    """The words, with long ones taken apart into characters."""
    is_long = lambda w: F.length(w) > LONG_WORD
    apart = F.flatten(F.transform(text_words, lambda w: F.when(is_long(w), F.split(w, "")).otherwise(F.array(w))))
    return F.when(F.exists(text_words, is_long), apart).otherwise(text_words)


def _run(x: Column) -> Column:
    """A hashed run without its place."""
    return F.shiftright(x, PLACE_BITS)


def _placed(hashed: Column, place: Column) -> Column:
    last = F.lit((1 << PLACE_BITS) - 1)  # shared by all later places
    return F.shiftleft(_run(hashed), PLACE_BITS).bitwiseOR(F.least(place.cast("long"), last))


def _numbered(runs: Column) -> Column:
    """Sorted runs, where the second and later occurrences of a run have hashes of their own."""

    def number(x: Column, i: Column) -> Column:
        earlier = lambda at, step: F.when((at >= step) & (_run(F.get(runs, at - step)) == _run(x)), at - step).otherwise(at)
        steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(PLACE_BITS))])
        first = F.aggregate(steps, i, earlier)  # equal runs are neighbours: back to the first in strides
        later = _placed(F.xxhash64(_run(x), i - first), x.bitwiseAND((1 << PLACE_BITS) - 1))
        return F.when(_run(F.get(runs, i - 1)) == _run(x), later).otherwise(x)

    numbered = F.transform(runs, number)
    return let(F.size(F.array_distinct(F.transform(runs, _run))) == F.size(runs), lambda once: F.when(once, runs).otherwise(F.array_sort(numbered)))


def signature(text: Column) -> Column:
    """The pairs of a text, each with the number of its bin above PAIR_BITS bits of hash.

    A text of fewer words than a run counts as one run; a null text is empty.
    """

    def runs(w: Column) -> Column:
        return F.array_sort(F.transform(run_hashes(w, PHRASE), _placed))

    bin_of = lambda x: F.shiftrightunsigned(x, 64 - BIN_BITS)
    place = lambda x: x.bitwiseAND((1 << PLACE_BITS) - 1)

    def pairs(s: Column) -> Column:
        def pair(x: Column, i: Column) -> Column:
            after = F.get(s, i + 1)
            in_order = F.when(bin_of(after) != bin_of(x), F.xxhash64(_run(x)))
            in_order = in_order.when(place(x) < place(after), F.xxhash64(_run(x), _run(after)))
            in_order = F.coalesce(in_order.otherwise(F.xxhash64(_run(after), _run(x))), F.xxhash64(_run(x)))
            kept = F.shiftleft(bin_of(x), PAIR_BITS).bitwiseOR(in_order.bitwiseAND((1 << PAIR_BITS) - 1)).cast("int")
            return F.when((i == 0) | (bin_of(F.get(s, i - 1)) != bin_of(x)), kept)

        return F.array_compact(F.transform(s, pair))

    return let(let(let(let(words(text), _units), runs), _numbered), pairs)


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins that either text fills in which both have the same pair."""
    bins = lambda s: F.transform(s, lambda x: F.shiftright(x, PAIR_BITS))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(bins(a), bins(b)))


def fingerprint(s: Column) -> Column:
    """A signature as hexadecimal text, equal for equal texts."""
    return F.array_join(F.transform(s, lambda x: F.lower(F.lpad(F.hex(x), 6, "0"))), "")


def with_next(rows: DataFrame, id_col: str, columns: dict[str, str]) -> DataFrame:
    """``rows`` with columns of the row that follows by descending id; the first one follows the last.

    ``columns`` names the new column for each existing one; the first of them
    orders rows with equal ids. Null ids come last. Ids are cut into ranges of
    about RANGE_ROWS rows, each ordered by itself with the head of the range
    below it appended, so the rows move once and no task sees all of them.
    """
    ids = rows.select(F.col(id_col).alias("id"))
    n = ids.count()
    ranges = min(MAX_RANGES, n // RANGE_ROWS + 1)
    cuts = ids.agg(F.percentile_approx("id", [i / ranges for i in range(1, ranges)] or [0.5], 10 * ranges)).first()[0] or []
    bounds = F.array(*map(F.lit, sorted(set(cuts)))) if cuts else F.array().cast("array<long>")
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(MAX_RANGES.bit_length()))])
    range_of = lambda x: F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) < x, at + step).otherwise(at))

    heads = ids.groupBy(range_of(F.col("id")).alias("range")).agg(F.max("id").alias("head"))
    down = Window.orderBy(F.desc("range"))  # one row for each range
    top = F.first("head").over(down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    below = F.lead(F.struct("head")).over(down)
    heads = heads.select("range", F.coalesce(below, F.struct(top.alias("head"))).alias("next"))
    heads = F.broadcast(heads.select(F.col("range").alias("_range"), F.col("next.head").alias("_head")))

    own = rows.select("*", range_of(F.col(id_col)).alias("_range"), F.lit(False).alias("_extra"))
    extra = rows.join(heads, F.col(id_col).eqNullSafe(F.col("_head"))).select(*rows.columns, "_range", F.lit(True).alias("_extra"))
    order = Window.partitionBy("_range").orderBy("_extra", F.desc_nulls_last(id_col), F.desc(next(iter(columns))))
    following = own.union(extra).withColumns({new: F.lead(old).over(order) for old, new in columns.items()})
    return following.where("NOT _extra").drop("_range", "_extra")
