"""From raw documents to packed training sequences, stage by stage.

``STAGES`` names the steps in order; each takes the documents that its
predecessor left. ``run`` writes every stage's result below the checkpoint
folder and reads it again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from digestline.llm import host_rules, packing, phrases, secret_ledger, simhash
from digestline.llm.jobs import tokenizer_file
from digestline.sources.sinks import write_then_read
from digestline.sources.tables import read_table
from digestline.sources.workspace import run_folder


def with_text(found: DataFrame, text: Column) -> DataFrame:
    """The columns inside ``row``, with a new text and its length; a null text stays null."""
    text = F.when(F.col("row.text").isNotNull(), text)
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    names = found.schema["row"].dataType.names
    return found.select(*[new.get(name, F.col(f"row.`{name}`")).alias(name) for name in names])


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that are too short or repeat themselves, and hosts where most do."""
    return host_rules.keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def recurring_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that stand in more than one place."""
    return with_text(phrases.remove_recurring(docs), F.col("text"))


def secret_scans(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Masks passwords, access keys and long hexadecimal tokens."""
    found = secret_ledger.scan_secrets(docs)
    return with_text(found, secret_ledger.redact(F.col("row.text"), F.col("findings")))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2,048."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("recurring passages", recurring_passages),
    ("secret scans", secret_scans),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = write_then_read(stage(spark, docs, data_dir), run_folder(spark, "corpus_pipeline"))
    return docs
