"""Byte-pair encoding and decoding with a tokenizer file, split at forced boundaries.

A pair of neighbouring bytes that no vocabulary token holds can't be merged across, so a word is cut
there for certain. Its fragments are encoded on their own and joined; distinct words only once.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from collections.abc import Iterator
from itertools import pairwise
from operator import add
from unicodedata import normalize

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

from stratus.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
UNSETTLED = regex.compile(r"[^\x00-\u036f\u2000-\u206f]")  # beyond these, letter classes differ between Unicode versions
CACHED_BYTES = 12_000_000  # of words and ids; a task forgets its words and starts again beyond this
CACHED_CHARS = 100  # longer words are worked out each time
ROWS_AT_ONCE = 500


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1 characters
    for themselves, the others in order from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class _Words(dict):
    """Packed ids of words, worked out when first asked for."""

    def __init__(self, encode):
        self.encode, self.held = encode, 0

    def __missing__(self, word: str) -> bytes:
        ids = packed(self.encode(word))
        if len(word) <= CACHED_CHARS:
            self.held += 100 + len(word) + len(ids)  # with what Python itself needs for both
            if self.held > CACHED_BYTES:
                self.clear()
                self.held = 0
            self[word] = ids
        return ids


class Encoder:
    """Encodes like the tokenizer that the text of a tokenizer file describes."""

    def __init__(self, spec_text: str):
        spec = json.loads(spec_text)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        end = model["end_of_word_suffix"] or ""
        self.before, self.last = self._merges(model | {"end_of_word_suffix": None}), self._merges(model)  # for fragments inside and at the end of a word
        self.letters = _byte_letters()
        self.inside = {a + b for token in self.vocab for a, b in pairwise(token.removesuffix(end))}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        split, _ = spec["pre_tokenizer"]["pretokenizers"]
        self.word = regex.compile(split["pattern"]["Regex"])
        self.exact_words = pre_tokenizers.Split(Regex(split["pattern"]["Regex"]), "removed", invert=True)
        # Normal forms come from the library, so its Unicode tables decide.
        self.normalizer = Tokenizer.from_str(json.dumps(spec | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}})).normalizer
        self.words = _Words(self.encode_word)

    @staticmethod
    def _merges(model: dict):
        """The merge rules alone, without what a tokenizer does to a text before and after."""
        return Tokenizer.from_str(json.dumps({"version": "1.0", "added_tokens": [], "model": model})).model

    def encode_word(self, word: str) -> list[int]:
        """Ids of the fragments between forced boundaries, each encoded without its neighbours."""
        text = "".join(map(self.letters.__getitem__, word.encode()))
        held = list(map(self.inside.__contains__, map(add, text, text[1:])))
        if all(held):
            return [token.id for token in self.last.tokenize(text)]
        cuts = [0, *(k for k, inside in enumerate(held, 1) if not inside)]
        return [token.id for start, stop in pairwise(cuts) for token in self.before.tokenize(text[start:stop])] + [token.id for token in self.last.tokenize(text[cuts[-1]:])]

    def split(self, text: str) -> list[str]:
        """Words of a text without special tokens, by the library itself where Unicode tables matter."""
        if text.isascii():
            return self.word.findall(text.lower())
        composed = normalize("NFC", text)
        if not UNSETTLED.search(composed):
            return self.word.findall(composed.lower())
        return [w for w, _ in self.exact_words.pre_tokenize_str(self.normalizer.normalize_str(text))]

    def encode(self, text: str) -> bytes:
        """Packed token ids; special tokens written out in the text count as such."""
        parts = self.specials.split(text) if self.specials else [text]
        return b"".join(packed([self.special[part]]) if part in self.special else b"".join(map(self.words.__getitem__, self.split(part))) for part in parts)

def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that a task holds few texts beside their ids."""
    for batch in batches:
        yield from (batch.slice(k, ROWS_AT_ONCE) for k in range(0, batch.num_rows, ROWS_AT_ONCE))


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    ids = array("I", ids)
    if sys.byteorder == "big":
        ids.byteswap()
    return ids.tobytes()


def unpacked(data: bytes) -> array:
    ids = array("I", data)
    if sys.byteorder == "big":
        ids.byteswap()
    return ids


def _file_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with ``ids_col`` (packed token ids, see ``packed``) in place of ``text_col`` and of any column of
    that name. A null text gives no ids; other columns and repeated rows stay as they are."""
    docs = docs.drop(ids_col) if ids_col != text_col else docs
    shared, at = docs.sparkSession.sparkContext.broadcast(_file_text(tokenizer_file)), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in _parts(batches):
            ids = pa.array([encoder.encode(t or "") for t in batch.column(at).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([ids if k == at else c for k, c in enumerate(batch.columns)], schema.names)

    schema = docs.withColumn(text_col, F.lit(b"")).withColumnRenamed(text_col, ids_col).schema
    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, tokenizer_file: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` and a last column ``text_col``, in place of any of that name, with the tokens and a blank between
    them, as the library decodes by a file without a decoder; null ids give an empty text."""
    spec = json.loads(_file_text(tokenizer_file))
    names = {i: t for t, i in [*spec["model"]["vocab"].items(), *((t["content"], t["id"]) for t in spec["added_tokens"])]}
    encoded = encoded.drop(text_col)
    shared, at = encoded.sparkSession.sparkContext.broadcast(names), encoded.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = shared.value.__getitem__
        for batch in _parts(batches):
            texts = pa.array([" ".join(map(name, unpacked(i or b""))) for i in batch.column(at).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], schema.names)

    schema = encoded.withColumn(text_col, F.lit("")).schema
    return encoded.mapInArrow(run, schema)


def run_encode_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    both = decode(encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), path), path)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
