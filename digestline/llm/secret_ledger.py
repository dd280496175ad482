"""Secret scans that read each text once for each version of each rule.

Texts are addressed by their content: a ledger keeps, for every pair of text
digest and rule version, the spans found. A scan looks only at pairs that the
ledger lacks, adds them, and then joins the findings back to every document
that holds the text. Copies and unchanged texts cost nothing on the next scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from digestline.llm.columns import let
from digestline.sources.workspace import run_folder

LEDGER_SCHEMA = "blob string, rule string, version int, spans array<struct<start:int,end:int>>"
SPANS = "array<struct<start:int,end:int>>"
REDACTED = "[secret]"


@dataclass(frozen=True)
class SecretRule:
    """Leftmost matches that do not overlap count when their ``group`` has ``least`` characters.

    Raise ``version`` with every change, so that texts are scanned anew.
    """

    name: str
    pattern: str
    group: int = 0
    least: int = 0
    version: int = 1


#: In the order in which findings that start together are listed.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)


def find_spans(text: Column, rule: SecretRule) -> Column:
    """Character spans of a rule's matches, end exclusive, in text order."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("secret"),
    )

    def step(seen: Column, part: Column) -> Column:
        start = seen.at + F.length(part.gap)
        end = start + F.length(part.match)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        counts = F.length(part.secret) >= rule.least
        return F.struct(end.alias("at"), F.when(counts, F.concat(seen.spans, span)).otherwise(seen.spans).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    found = F.aggregate(F.filter(parts, lambda p: p.match.isNotNull()), start, step, lambda seen: seen.spans)
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(SPANS))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger's rows; none before the first scan."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def update_ledger(docs: DataFrame, ledger_path: str, rules: tuple[SecretRule, ...] = RULES, text_col: str = "text") -> None:
    """Scans the texts and rule versions that the ledger lacks, and adds their findings."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    blobs = docs.select(F.sha2(text, 256).alias("blob"), text.alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    pair = F.concat_ws(":", "rule", "version")
    known = read_ledger(docs.sparkSession, ledger_path).groupBy("blob").agg(F.collect_set(pair).alias("known"))
    unseen = lambda r: ~F.coalesce(F.array_contains("known", f"{r.name}:{r.version}"), F.lit(False))
    results = [
        F.when(
            unseen(r),
            F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version"), find_spans(F.col("text"), r).alias("spans")),
        )
        for r in rules
    ]
    found = blobs.join(known, "blob", "left").select("blob", F.explode(F.array_compact(F.array(*results))).alias("found"))
    found.select("blob", "found.*").write.mode("append").parquet(ledger_path)


def scan_secrets(
    docs: DataFrame, ledger_path: str | None = None, rules: tuple[SecretRule, ...] = RULES, text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs``, all columns, with the secrets found in their whole texts.

    Returns ``row`` (the input row) and ``findings``, an array of ``kind``,
    ``start`` and ``end`` in characters, by start and then in the rules' order.
    A null text is empty; texts without findings have an empty array. Without a
    ``ledger_path`` the scan starts from an empty ledger in the checkpoint folder.
    """
    ledger_path = ledger_path or run_folder(docs.sparkSession, "secret_ledger")
    update_ledger(docs, ledger_path, rules, text_col)
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (f"{r.name}:{r.version}", i)])
    found = read_ledger(docs.sparkSession, ledger_path).withColumn("rank", order[F.concat_ws(":", "rule", "version")])
    found = found.where("rank IS NOT NULL AND size(spans) > 0").dropDuplicates(["blob", "rule"])
    spans = F.transform("spans", lambda s: F.struct(s.start.alias("start"), F.col("rank"), F.col("rule").alias("kind"), s.end.alias("end")))
    findings = F.array_sort(F.flatten(F.collect_list(spans)))
    listed = F.transform(findings, lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")))
    by_blob = found.groupBy("blob").agg(listed.alias("findings"))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    rows = docs.select(F.struct("*").alias("row"), F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("blob"))
    return rows.join(by_blob, "blob", "left").select("row", F.coalesce("findings", none).alias("findings"))


def redact(text: Column, findings: Column, mark: str = REDACTED) -> Column:
    """``text`` with each run of overlapping findings replaced by ``mark``."""

    def step(seen: Column, span: Column) -> Column:
        gap = F.concat(F.substring(text, seen.at + 1, span.start - seen.at), F.lit(mark))
        added = F.when(span.start >= seen.at, F.concat(seen.out, gap)).otherwise(seen.out)
        return F.struct(F.greatest(seen.at, span.end).alias("at"), added.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda seen: F.concat(seen.out, F.substring(text, seen.at + 1, F.length(text)))
    return F.when(F.size(findings) == 0, text).otherwise(F.aggregate(findings, start, step, rest))
