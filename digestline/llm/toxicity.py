"""Toxicity by a weighted finite-state grammar of clauses.

Each token becomes a symbol: an insult, a threatening verb, someone aimed at, a
negation, a reporting verb, an ordinary word or the end of a clause. Small
transducers then rewrite the symbols, each reading what the one before it wrote:
insults near a target are aimed, threatening verbs need a target, and what is
denied or only reported counts for little. What is left of a clause has weights.

Insults are learned from labelled texts as word stems that stand in many more
contexts of toxic texts than of others; how much weight makes a text toxic is
learned too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digestline.llm.columns import let
from digestline.sources.sinks import write_then_read
from digestline.sources.workspace import run_folder

TOKEN = re.compile(r'[^\W\d_]+|[.!?;\n]|["“”„«»]')
WORD, INSULT, THREAT, TARGET, NEGATION, REPORT, END = "wikynr."
AIMED, THREATENED, DENIED, REPORTED = "IKdp"
#: Words of the fixed classes, in English, German, French and Spanish.
CLASSES = {
    THREAT: "kill murder hurt destroy crush töten umbringen vernichten tuer détruire matar destruir",
    TARGET: "you your he she they them him her dich dir euch ihr sie er tu te vous toi il elle ils tú ti usted ustedes él ella ellos",
    NEGATION: "not no never don doesn didn isn aren wasn won nicht kein keine nie pas jamais aucun nunca ningún",
    REPORT: 'said says wrote called claims quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó " “ ” „ « »',
    END: ". ! ? ; \n",
}
#: Insults known before anything is learned, in the same languages, and the weight of each.
INSULTS, KNOWN = "idiot moron stupid scum dummkopf arschloch imbécile crétin connard idiota imbécil estúpido", 3.0
#: What a match counts for, times the weight of its insult; a threat has the weight of a known insult.
WEIGHTS = {INSULT: 1.0, AIMED: 1.5, THREATENED: 2.0, DENIED: 0.1, REPORTED: 0.3}
#: Letters of a stem; contexts that it must have in toxic texts; how many times as common it must be there, after two standard errors.
SHORTEST, LONGEST, CONTEXTS, TIMES = 3, 12, 5, 3.0
#: Intercept and coefficients before anything is learned: of the weight, and of the weight per 100 words.
UNTRAINED = (-3.0, 0.5, 1.0)
#: Distinct words that a task remembers.
REMEMBERED = 1_000_000


@dataclass(frozen=True)
class Transducer:
    """After ``opens``, rewrites symbols among the next ``reach`` of the clause."""

    opens: str
    reach: int
    rewrites: dict[str, str]

    def step(self, left: int, symbol: str) -> tuple[int, str]:
        out = self.rewrites.get(symbol, symbol) if left else symbol
        return (0 if symbol == END else self.reach if symbol == self.opens else max(left - 1, 0)), out


GRAMMAR = (
    Transducer(TARGET, 4, {INSULT: AIMED}),
    Transducer(THREAT, 3, {TARGET: THREATENED}),
    Transducer(NEGATION, 4, {INSULT: DENIED, AIMED: DENIED, THREATENED: DENIED}),
    Transducer(REPORT, 1_000, {INSULT: REPORTED, AIMED: REPORTED, THREATENED: REPORTED}),
)


def composed(grammar: tuple[Transducer, ...] = GRAMMAR):
    """One transducer that does what the others do in turn; its steps are worked out when first needed."""

    @cache
    def step(state: tuple[int, ...], symbol: str) -> tuple[tuple[int, ...], str]:
        after = []
        for part, left in zip(grammar, state):
            left, symbol = part.step(left, symbol)
            after.append(left)
        return tuple(after), symbol

    return step


class Lexicon(dict):
    """Symbols of tokens, looked up once; ``weights`` has those of the insults met."""

    def __init__(self, stems: dict[str, float]):
        self.fixed = {w: kind for kind, words in CLASSES.items() for w in re.split(" ", words)}
        self.stems, self.weights = stems, {}
        self.lengths = sorted({len(s) for s in stems}, reverse=True)

    def __missing__(self, token: str) -> str:
        kind = self.fixed.get(token, WORD)
        if kind == WORD:
            stem = next((token[:n] for n in self.lengths if token[:n] in self.stems), None)
            if stem:
                kind, self.weights[token] = INSULT, self.stems[stem]
        if len(self) >= REMEMBERED:
            self.clear()
        self[token] = kind
        return kind


def clause_weight(text: str, lexicon: Lexicon, step) -> tuple[float, int]:
    """The weight of all matched clauses of a text, and its number of tokens."""
    tokens = TOKEN.findall(text.lower())
    symbols = "".join([lexicon[t] for t in tokens])
    total, at = 0.0, 0
    for clause in symbols.split(END):
        if INSULT in clause or THREAT in clause:
            state = (0,) * len(GRAMMAR)
            for i, symbol in enumerate(clause, at):
                state, out = step(state, symbol)
                total += WEIGHTS.get(out, 0.0) * lexicon.weights.get(tokens[i], KNOWN)
        at += len(clause) + 1
    return total, len(tokens)


def measure_clauses(docs: DataFrame, stems: dict[str, float], text_col: str = "text") -> DataFrame:
    """``docs`` with ``weight`` of its matched clauses and ``density`` per 100 words (both logarithmic) for the text."""
    kept = [c for c in docs.columns if c not in (text_col, "weight", "density")]
    schema = docs.select(*[f"`{c}`" for c in kept]).schema.add("weight", "double").add("density", "double")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, step = Lexicon(stems), composed()
        for batch in batches:
            found = [clause_weight(t.as_py() or "", lexicon, step) for t in batch.column(text_col)]
            weight = pa.array([math.log1p(w) for w, _ in found], pa.float64())
            density = pa.array([math.log1p(100 * w / max(n, 1)) for w, n in found], pa.float64())
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), weight, density], [*kept, "weight", "density"])

    return docs.select(*[f"`{c}`" for c in [*kept, text_col]]).mapInArrow(measure, schema)


def learn_insults(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> dict[str, float]:
    """Word stems that are much more common in toxic texts, with the logarithm of how many times.

    Distinct pairs of a word and the word before it are counted, so that copies of
    a text add nothing. A stem stands for all words that start with it.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text_col, F.lit(""))), "[^\\p{L}]+"), "")
    with_previous = lambda w: F.transform(w, lambda x, i: F.struct(x.alias("word"), F.xxhash64(F.get(w, i - 1)).alias("before")))
    pairs = labelled.select((F.col(label_col) == 1).alias("toxic"), F.inline(let(words, with_previous)))
    pairs = pairs.where(F.length("word") >= SHORTEST).distinct()
    per_word = pairs.groupBy("word").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other"))
    per_word = write_then_read(per_word, run_folder(labelled.sparkSession, "insults"))
    lengths = F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST)))
    stems = per_word.select(F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))).alias("stem"), "toxic", "other")
    stems = stems.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    totals = per_word.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum("other"), F.lit(0))).first()
    common = (F.col("toxic") >= CONTEXTS) & (F.col("toxic") * (totals[1] + 1) >= TIMES * F.col("other") * (totals[0] + 1))
    return pick_stems({r.stem: (r.toxic, r.other) for r in stems.where(common).collect()}, *totals)


def pick_stems(counts: dict[str, tuple[int, int]], all_toxic: int, all_other: int) -> dict[str, float]:
    """The stems that tell toxic texts best, one after the other; each takes its words away from shorter stems.

    Stems are ranked by the log-likelihood ratio of their counts, equal ones by length.
    """
    share = (all_toxic + 1) / (all_toxic + all_other + 2)

    def evidence(toxic: int, other: int) -> float:
        parts = (toxic, (toxic + other) * share), (other, (toxic + other) * (1 - share))
        return 2 * sum(n * math.log(n / expected) for n, expected in parts if n)

    left, picked = dict(counts), {}
    queue = [(-evidence(*n), -len(stem), stem) for stem, n in left.items()]
    heapify(queue)
    while queue:
        before, _, stem = heappop(queue)
        toxic, other = left[stem]
        times = math.log((toxic + 0.5) / (all_toxic + 1)) - math.log((other + 0.5) / (all_other + 1))
        chance = 2 * math.sqrt(1 / (toxic + 0.5) + 1 / (other + 0.5))
        if toxic < CONTEXTS or times - chance < math.log(TIMES) or any(stem[:n] in picked for n in range(SHORTEST, len(stem))):
            continue
        if (now := -evidence(toxic, other)) != before:  # a longer stem has taken words since
            heappush(queue, (now, -len(stem), stem))
            continue
        picked[stem] = times
        for n in range(SHORTEST, len(stem)):
            if stem[:n] in left:
                left[stem[:n]] = left[stem[:n]][0] - toxic, left[stem[:n]][1] - other
    return picked


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 20_000) -> DataFrame:
    """``docs`` without its text and with ``score``, from 0 to 1: how likely its label is 1.

    ``labels`` has ``id_col`` and ``toxic`` (0, 1 or null for unknown). Insults are
    learned from about ``sample_rows`` labelled texts, chosen by a hash of their
    id; the rest is learned from all. Without texts of both labels, the built-in
    insults and coefficients are used. A null text counts as empty. Rows that
    repeat are scored alike; an empty table gives no rows. Columns of ``docs``
    named ``weight``, ``density`` or ``score`` are replaced.
    """
    spark = docs.sparkSession
    labels = labels.where(F.col("toxic").isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max("toxic").alias("toxic"))
    n = labels.count()
    chosen = labels.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < (1 << 30) * min(1.0, sample_rows / max(n, 1)))
    # About sample_rows ids, so small enough to broadcast.
    stems = dict.fromkeys(INSULTS.split(" "), KNOWN) | learn_insults(docs.select(id_col, text_col).join(F.broadcast(chosen), id_col), text_col)
    measured = write_then_read(measure_clauses(docs.drop("score"), stems, text_col), run_folder(spark, "toxicity"))
    examples = measured.select(id_col, "weight", "density").join(labels, id_col)
    intercept, *slopes = UNTRAINED
    if examples.agg(F.count_distinct("toxic")).first()[0] == 2:
        rows = VectorAssembler(inputCols=["weight", "density"], outputCol="features").transform(examples).select("features", "toxic").checkpoint()
        model = LogisticRegression(labelCol="toxic", regParam=1e-3, maxIter=50).fit(rows)
        intercept, slopes = model.intercept, list(map(float, model.coefficients))
    odds = F.lit(float(intercept)) + slopes[0] * F.col("weight") + slopes[1] * F.col("density")
    return measured.withColumn("score", 1 / (1 + F.exp(-odds))).drop("weight", "density")
