"""Quality rules for documents, and for the hosts they come from.

A document fails by its own text when it has too few words or repeats itself
too much. Failures are then added up for each host. Rates of small hosts say
little, so every rate is drawn towards the corpus by a beta prior fitted to all
hosts; a host whose shrunk rate is too high loses all its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from digestline.llm.columns import SPACES, let, run_hashes, words
from digestline.sources.sinks import write_then_read
from digestline.sources.workspace import run_folder

#: Words of a window that counts as repeated when the text holds it twice.
WINDOW = 5
SYMBOLS = "#*$%&|<>"
#: Fewest words of a document, and the most of them, in percent, that may lie in repeated windows.
MIN_WORDS, MAX_REPEATED = 10, 20
#: Failure rate, after shrinking, above which a host is rejected.
MAX_HOST_RATE = 0.5
#: Weight of the prior, in documents, when too few hosts have several to show how much hosts vary: that of a uniform one.
UNKNOWN_WEIGHT = 2.0


def repeated_words(text_words: Column) -> Column:
    """How many of the words lie in a window of WINDOW words that the text holds more than once."""

    def covered(windows: Column) -> Column:
        # Equal windows are neighbours once sorted by hash; their positions, in text order, give the covered words.
        in_order = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        found = let(
            in_order,
            lambda s: F.transform(
                s, lambda x, i: F.when((x.h == F.get(s, i - 1).h) | (x.h == F.get(s, i + 1).h), x.i)
            ),
        )
        step = lambda seen, at: F.struct(at.alias("last"), (seen.n + F.least(at - seen.last, F.lit(WINDOW))).alias("n"))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(F.array_sort(F.array_compact(found)), start, step, lambda seen: seen.n)

    return let(
        run_hashes(text_words, WINDOW),
        lambda windows: F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered(windows)),
    )


def text_failed(n_words: Column, n_repeated: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED * n_words)


def word_measures(text: Column) -> Column:
    """``n_words`` and ``n_repeat_words`` of a text; a null text has no words."""
    return let(words(text), lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words")))


def text_measures(text: Column) -> dict[str, Column]:
    """The other measures, each a whole number."""
    text = F.coalesce(text, F.lit(""))
    without = lambda chars: F.length(F.translate(text, chars, ""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.translate(line, SPACES, "") != "")
    found = {
        "word_chars": without(SPACES),
        "n_symbols": F.length(text) - without(SYMBOLS),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
    }
    return {name: value.cast("long") for name, value in found.items()}


def host_verdicts(judged: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """For each ``host`` of rows with ``failed``: documents, failures, the shrunk rate and whether it stays.

    The prior's mean is the corpus rate; its weight follows from how much the
    hosts themselves vary (method of moments): the variance of their rates less
    what chance adds to it in hosts of few documents. Hosts of one document do not
    tell the two apart and are left out of it. Hosts that all behave alike are
    drawn to the corpus rate entirely. A null host counts as a host of its own.
    """
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n")
    several = F.when(F.col("n") > 1, rate)
    by_chance = F.when(F.col("n") > 1, rate * (1 - rate) / (F.col("n") - 1))  # unbiased for the variance of a rate
    prior = hosts.agg(
        (F.sum("n_failed") / F.sum("n")).alias("mean"),
        F.avg(rate).alias("host_mean"),
        F.when(F.count(several) > 1, F.var_samp(several) - F.avg(by_chance)).alias("spread"),
    )
    weight = F.greatest(F.col("host_mean") * (1 - F.col("host_mean")) / F.greatest("spread", F.lit(1e-9)) - 1, F.lit(0.0))
    weight = F.when(F.col("spread").isNull(), UNKNOWN_WEIGHT).otherwise(weight)
    shrunk = (F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    return (
        hosts.join(F.broadcast(prior.select("mean", weight.alias("weight"))))  # one row
        .withColumn("rate", shrunk)
        .select("host", "n", "n_failed", "rate", (F.col("rate") <= max_rate).alias("host_kept"))
    )


def judge_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", max_rate: float = MAX_HOST_RATE
) -> DataFrame:
    """Measures and verdicts, one row for each row of ``docs``.

    Returns ``id_col``, the measures, ``base_failed`` (the text's own failure)
    and ``kept``. Repeated rows each get their verdict, an empty table gives no
    rows, and other columns of ``docs`` are left out.
    """
    text = F.col(text_col)
    measured = docs.select(
        F.col(id_col).alias("id"),
        F.col(host_col).alias("host"),
        F.explode(F.array(word_measures(text))).alias("words"),  # computed once for all that use it below
        *[v.alias(k) for k, v in text_measures(text).items()],
    )
    judged = measured.select("*", "words.*", text_failed(F.col("words.n_words"), F.col("words.n_repeat_words")).alias("failed"))
    judged = write_then_read(judged, run_folder(docs.sparkSession, "host_rules"))
    hosts = host_verdicts(judged, max_rate).select(F.col("host").alias("of"), "host_kept")
    return judged.join(hosts, F.col("host").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col),
        F.col("n_words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.col("n_repeat_words").cast("long").alias("n_repeat_words"),
        F.col("failed").alias("base_failed"),
        (~F.col("failed") & F.col("host_kept")).alias("kept"),
    )


def keep_good_documents(
    docs: DataFrame, text_col: str = "text", host_col: str = "source", max_rate: float = MAX_HOST_RATE
) -> DataFrame:
    """The rows of ``docs`` that pass both the text's and the host's verdict, with all their columns.

    The hosts that stay are written first. Spark then knows how few they are and
    does not shuffle whole documents to meet them.
    """
    text = F.col(text_col)
    failed = let(word_measures(text), lambda m: text_failed(m.n_words, m.n_repeat_words))
    judged = docs.select(F.struct("*").alias("row"), F.col(host_col).alias("host"), failed.alias("failed"))
    hosts = host_verdicts(judged.select("host", "failed"), max_rate)
    good = write_then_read(hosts.where("host_kept").select(F.col("host").alias("of")), run_folder(docs.sparkSession, "host_rules"))
    return judged.where("NOT failed").join(good, F.col("host").eqNullSafe(F.col("of")), "left_semi").select("row.*")
