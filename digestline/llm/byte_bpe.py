"""Byte-level BPE: token ids with character offsets, and the way back to bytes.

Byte-level vocabularies write each byte as one printable character, so a token
may hold part of a character. Offsets come from a byte-to-character map of the
text: a token that holds only some bytes of a character gets that whole
character's span. Decoding turns the printable characters back into bytes and
joins them, which also restores characters split between tokens.

The `tokenizers` library encodes each distinct word once per task: pieces never
cross a space that is followed by a non-space character, so a text's ids are
the ids of its space-separated words, one after another.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, models, pre_tokenizers

#: A space that begins a word, and one that does not.
_WORD_START, _LOOSE_SPACE = re.compile(r" (?=\S)"), re.compile(r" (?!\S)")
#: An encoder forgets its words when they take more than this, unless told otherwise; an entry costs about so much besides its text and ids.
MEMORY_BYTES, ENTRY_BYTES = 50_000_000, 200
#: Words that are encoded together.
RUN_WORDS = 20_000
#: Text handled at once by a task.
SLICE_CHARS = 2_000_000


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 token, space, id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_from_ranks(ranks: dict[bytes, int]) -> Tokenizer:
    """A `tokenizers` tokenizer that merges like the ranks say.

    Every way to cut a token into two known tokens is a merge with that token's
    priority, and a piece that is itself a token is taken whole.
    """
    shown = byte_alphabet()
    name = {token: "".join(shown[b] for b in token) for token in ranks}
    merges = [
        (name[token[:cut]], name[token[cut:]])
        for token in sorted(ranks, key=ranks.__getitem__)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(vocab={name[t]: i for t, i in ranks.items()}, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer


@lru_cache(maxsize=16)
def tokenizer_json(path: str) -> str:
    """The tokenizer of a `.json` or `.tiktoken` file as JSON, to be shipped to tasks."""
    if path.endswith(".tiktoken"):
        return tokenizer_from_ranks(read_ranks(path)).to_str()
    with open(path, encoding="utf-8") as text:
        return text.read()


class WordEncoder:
    """Whole texts to ids, packed as little-endian unsigned 32-bit numbers."""

    def __init__(self, tokenizer: Tokenizer, memory_bytes: int = MEMORY_BYTES):
        self.memory_bytes = memory_bytes
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.tokenizer = tokenizer
        vocabulary, space = tokenizer.get_vocab(), byte_alphabet()[0x20]
        self.after_space = np.zeros(max(vocabulary.values(), default=-1) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith(space)]] = True
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.asarray(e.ids, "<u4").tobytes() for e in found]

    def _word_ids(self, words: set[str]) -> Iterator[tuple[str, bytes]]:
        """The ids of each word and the space before it.

        Words are encoded in runs, which is quicker than one by one. Only a
        word's first token begins with a space, so there the run is cut; words
        that hold further spaces are encoded on their own.
        """
        spaced = [w for w in words if " " in w]
        yield from zip(spaced, self._ids([" " + w for w in spaced]))
        plain = [w for w in words if " " not in w]
        for at in range(0, len(plain), RUN_WORDS):
            run = plain[at : at + RUN_WORDS]
            ids = self._ids([" " + " ".join(run)])[0]
            starts = 4 * np.flatnonzero(self.after_space[np.frombuffer(ids, "<u4")])
            yield from zip(run, map(ids.__getitem__, map(slice, starts.tolist(), [*starts[1:].tolist(), len(ids)])), strict=True)

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.held > self.memory_bytes:
            self.known, self.held = {}, 0
        known, cut, new = self.known, [], set()
        for text in texts:
            words = _WORD_START.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")  # the latter is quicker
            cut.append(words)
            new.update(words[1:])
        for word, ids in self._word_ids(new.difference(known)):
            known[word] = ids
            self.held += len(word) + len(ids) + ENTRY_BYTES
        heads = self._ids([words[0] for words in cut])
        return [head + b"".join(map(known.__getitem__, words[1:])) for head, words in zip(heads, cut)]


@lru_cache(maxsize=2)
def word_encoder(tokenizer: str, memory_bytes: int = MEMORY_BYTES) -> WordEncoder:
    """One encoder for each Python worker, which keeps its words between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(Tokenizer.from_str(tokenizer), memory_bytes)


@lru_cache(maxsize=2)
def token_bytes(tokenizer: str) -> list[bytes]:
    """The bytes of each id; ids the vocabulary lacks have none."""
    byte = {char: b for b, char in byte_alphabet().items()}
    vocabulary = Tokenizer.from_str(tokenizer).get_vocab()
    table = [b""] * (max(vocabulary.values(), default=-1) + 1)
    for token, i in vocabulary.items():
        table[i] = bytes(byte[char] for char in token) if all(char in byte for char in token) else token.encode()
    return table


def text_slices(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Runs of rows with up to about SLICE_CHARS of text each; null texts are empty."""
    column = batch.column(text)
    sizes = np.cumsum(np.nan_to_num(pa.compute.binary_length(column).to_numpy(zero_copy_only=False).astype(float)))
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + SLICE_CHARS, "right")))
        part = batch.slice(start, end - start)
        yield part, [t or "" for t in part.column(text).to_pylist()]
        start = end


def character_spans(text: str, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character and the one after the last, for tokens of so many bytes each."""
    data = np.frombuffer(text.encode(), np.uint8)
    char_of = np.cumsum((data & 0xC0) != 0x80) - 1
    ends = np.cumsum(lengths)
    return char_of[ends - lengths].astype(np.int32), (char_of[ends - 1] + 1).astype(np.int32)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *parts]).astype(np.int32))


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", offsets: bool = True) -> DataFrame:
    """Token ids of every whole text, one row for each row of ``docs``.

    Returns ``id_col``, ``ids`` (array of int) and, with ``offsets``, ``starts``
    and ``ends``: the character span of each token. A null or empty text has no
    ids. Repeated rows stay; other columns of ``docs`` are left out, so their
    names cannot clash.
    """
    tokenizer = tokenizer_json(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        lengths = np.array([len(t) for t in token_bytes(tokenizer)]) if offsets else None
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                ids = [np.frombuffer(x, "<u4") for x in encoder.encode(texts)]
                columns = {"key": part.column("key"), "ids": _lists(ids)}
                if offsets:
                    spans = [character_spans(t, lengths[i]) for t, i in zip(texts, ids)]
                    columns |= {"starts": _lists([s for s, _ in spans]), "ends": _lists([e for _, e in spans])}
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    spans = ", starts array<int>, ends array<int>" if offsets else ""
    out = rows.mapInArrow(encode, f"key {rows.schema['key'].dataType.simpleString()}, ids array<int>{spans}")
    return out.withColumnRenamed("key", id_col)


def decode_ids(encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes its ids stand for.

    Any run of ids can be decoded, also one that starts or ends inside a
    character: the bytes are exact, and runs joined in order give the whole
    text. ``readable`` turns such bytes into a string. Null ids give no bytes.
    """
    tokenizer = tokenizer_json(tokenizer_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(tokenizer)
        for batch in batches:
            ids = batch.column(ids_col)
            decoded = [b"".join([table[i] for i in x.values.to_numpy()]) if x.is_valid else b"" for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"])

    encoded = encoded.drop("decoded")
    schema = T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())])
    return encoded.mapInArrow(decode, schema)


def readable(data: bytes) -> str:
    """Decoded bytes as text, without the parts of characters cut off at either end."""
    start = next((i for i, b in enumerate(data[:3]) if b & 0xC0 != 0x80), min(len(data), 3))
    return data[start:].decode("utf-8", errors="ignore")
