"""URL filters: many pattern rules, few regular expressions run on each URL.

Each rule is indexed by that word of its pattern which the URLs hold least
often. A URL's own words fetch the rules that could match, and only those run
their regular expressions. Among the rules that match, the highest rank wins.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from digestline.llm.columns import lower_ascii

_NOT_WORD = "[^A-Za-z0-9]+"
#: Rules up to this number are broadcast; more are joined by their words.
BROADCAST_RULES = 100_000


@dataclass(frozen=True)
class UrlRule:
    """A regular expression over host and path, joined, with words that every match must hold."""

    verdict: str
    pattern: str
    words: tuple[str, ...]
    rank: int = 0
    name: str | None = None


def prefix_rule(verdict: str, address: str) -> UrlRule:
    """A rule for a host with its subdomains and for all paths that start alike; longer ones win."""
    # A last word that no other character follows may go on in the URL.
    words = re.findall("([A-Za-z0-9]+)(?=[^A-Za-z0-9])", address)
    return UrlRule(verdict, rf"^(?:[^/]*\.)?\Q{address}\E", tuple(words), len(address), address)


def host_word_rule(word: str) -> UrlRule:
    """Blocks hosts with a label that holds ``word`` on its own or between hyphens."""
    return UrlRule("block", rf"^(?:[^/]*[.-])?{word}[.-]", (word,))


ADDRESS_RULES = (
    prefix_rule("allow", "org/"),
    prefix_rule("block", "example.org/es/"),
    prefix_rule("block", "example.org/en/1"),
    prefix_rule("allow", "com/fr/"),
    prefix_rule("block", "com/de/"),
)
#: Words in host names that mark gambling, drug sales, adult content, advertising and spam.
BLOCKED_HOST_WORDS = ("ads", "bets", "betting", "casino", "escort", "pills", "poker", "porn", "slots", "spam", "tracker", "viagra", "xxx")
RULES = ADDRESS_RULES + tuple(map(host_word_rule, BLOCKED_HOST_WORDS))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path; both empty for a null URL or one without ``://``."""
    part = lambda i: F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", i)
    return lower_ascii(part(1)), part(2)


def _rule_table(spark: SparkSession, rules: tuple[UrlRule, ...]) -> DataFrame:
    rows = [(i, r.verdict, r.pattern, list(r.words), r.rank, r.name) for i, r in enumerate(rules)]
    table = spark.createDataFrame(rows, "id int, verdict string, pattern string, words array<string>, rank int, name string")
    return F.broadcast(table) if len(rules) <= BROADCAST_RULES else table


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """The rows of ``pages`` as ``row``, with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the name of the rule that decided; it is null when that rule has
    no name or none matched, in which case the verdict is ``otherwise``. Each
    distinct address is judged once. A rule without words is tried on all URLs.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col(url_col))
    rows = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    addresses = rows.select("host", "path").distinct()
    url_words = F.array_distinct(F.split(F.concat("host", "path"), _NOT_WORD))  # "" is there for rules without words
    held = addresses.select("host", "path", F.explode(F.array_union(url_words, F.array(F.lit("")))).alias("word"))

    table = _rule_table(spark, rules)
    rule_words = table.select("id", F.explode(F.when(F.size("words") > 0, F.col("words")).otherwise(F.array(F.lit("")))).alias("word"))
    counts = held.join(F.broadcast(rule_words.select("word").distinct()) if len(rules) <= BROADCAST_RULES else rule_words.select("word").distinct(), "word").groupBy("word").count()
    rarest = rule_words.join(counts, "word", "left").groupBy("id").agg(
        F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word")
    )
    index = rarest.join(table, "id").select("word", "verdict", "pattern", "rank", "name")
    index = F.broadcast(index) if len(rules) <= BROADCAST_RULES else index

    matched = held.join(index, "word").where(F.regexp_like(F.concat("host", "path"), F.col("pattern")))
    best = matched.groupBy("host", "path").agg(F.max(F.struct("rank", "verdict", "name")).alias("best"))
    return rows.join(best, ["host", "path"], "left").select(
        "row", "host", "path", F.col("best.name").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
