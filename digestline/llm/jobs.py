"""The operators of this package applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digestline.llm import (
    byte_bpe,
    host_rules,
    packing,
    phrases,
    secret_ledger,
    simhash,
    surrogates,
    tag_paths,
    toxicity,
    url_rules,
)
from digestline.llm.columns import words
from digestline.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens, with a checksum of its ids."""
    path = tokenizer_path or tokenizer_file("byte_bpe_50k.json")
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token count of each document and digests of its ids, of their character spans and of the text decoded from them."""
    path = tokenizer_path or tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_texts(read_table(spark, data_dir, "documents"), path)
    joined = lambda column: F.array_join(F.col(column).cast("array<string>"), ",")
    encoded = encoded.select("doc_id", "ids", F.sha2(F.concat_ws(";", joined("starts"), joined("ends")), 256).alias("spans_sha256"))
    return byte_bpe.decode_ids(encoded, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(joined("ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "spans_sha256",
    )


def document_secrets(spark: SparkSession, data_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Secrets in each document: how many of each kind, and where."""
    found = secret_ledger.scan_secrets(read_table(spark, data_dir, "documents"), ledger_path)
    count = lambda kind: F.size(F.filter("findings", lambda f: f.kind == kind)).cast("long").alias(f"n_{kind}")
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        *[count(rule.name) for rule in secret_ledger.RULES],
        F.sha2(spans, 256).alias("base_sha256"),
        spans.alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document's text and whether it and its source are good enough to keep."""
    return host_rules.judge_documents(read_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages")).select("row.page_id", "host", "path", "rule", "verdict")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash of 3-word shingles and the group it is linked to by at most 2 bits."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def unique_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, how many lie in passages that recur, and a digest of the others."""
    found = phrases.remove_recurring(read_table(spark, data_dir, "documents"))
    kept = F.array_join(words(F.col("text")), " ")
    return found.select(F.col("row.doc_id").alias("doc_id"), "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page and its length."""
    found = tag_paths.extract_main_text(read_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def documents_without_personal_data(spark: SparkSession, data_dir: str, key: str = "digestline") -> DataFrame:
    """Each document's text with keyed surrogates in place of personal data."""
    found = surrogates.replace_personal_data(read_table(spark, data_dir, "documents"), key)
    return found.select(F.col("row.doc_id").alias("doc_id"), "text", "n_replaced")


def document_toxicity(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """How likely each document is toxic, by a grammar learned from the labels of all but one fold.

    ``held_out`` marks the documents of that fold, on which the scores can be tested.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, labels).select("doc_id", held_out.alias("held_out"), "score", predicted)
