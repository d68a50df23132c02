"""Spelling variants: words one letter apart, each with the more common spelling as its form.

Every deletion and replacement of a letter is looked up in Bloom filters of the vocabulary, one for each
word length, which all tasks hold. Only edits that may be words are shuffled, to a join with the
vocabulary that removes the false ones. An insertion is the deletion seen from the longer word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.storage import stored

MIN_LETTERS = 5
MIN_COUNT = 3
WORD = re.compile("[A-Za-zÀ-ÿ]+")
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)  # of words in lower case
COUNTED_WORDS = 200_000  # a task sends its counts on and starts again beyond this
LENGTHS = 64  # filters; the last one is for all longer words
MAX_BLOCKS = 1 << 22  # of 64 bits over all filters: 32 MB, however large the vocabulary is
WORDS_PER_BLOCK = 4
PROBES_AT_ONCE = 1 << 18


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: runs of Latin letters, A to Z in lower case, with enough letters and occurrences."""

    def counted(words: Counter) -> pa.RecordBatch:
        lower = [w.encode("latin-1").lower().decode("latin-1") for w in words]  # on bytes, this leaves accented letters
        return pa.RecordBatch.from_arrays([pa.array(lower, pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                words.update(w for w in WORD.findall(text.as_py() or "") if len(w) >= min_letters)
                if len(words) > COUNTED_WORDS:
                    yield counted(words)
                    words.clear()
        yield counted(words)

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _hashes(place: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each letter at its place; a word's hash is their exclusive or, so that of an edit
    follows from the word's in one step."""
    x = (place.astype(np.uint64) << np.uint64(8) | letter) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return x ^ x >> np.uint64(31)


class Filters:
    """Blocked Bloom filters, one after the other in ``bits``; that of a length has ``sizes[length]`` blocks."""

    def __init__(self, words_of_length: dict[int, int]):
        total = sum(words_of_length.values())
        share = min(1 / WORDS_PER_BLOCK, (MAX_BLOCKS - LENGTHS) / max(1, total))
        self.sizes = np.array([int(words_of_length.get(k, 0) * share) + (k in words_of_length) for k in range(LENGTHS + 1)], np.uint64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bits = np.zeros(int(self.sizes.sum()), np.uint64)

    def places(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Block and mask of four bits for each hash of a word of ``length`` letters."""
        length, one, mask = min(length, LENGTHS), np.uint64(1), np.uint64(0)
        for shift in (0, 6, 12, 18):
            mask = mask | one << (hashes >> np.uint64(shift) & np.uint64(63))
        return self.starts[length] + ((hashes >> np.uint64(32)) * self.sizes[length] >> np.uint64(32)), mask

    def may_hold(self, hashes: np.ndarray, length: int) -> np.ndarray:
        if not self.sizes[min(length, LENGTHS)]:
            return np.zeros(hashes.shape, bool)
        blocks, mask = self.places(hashes, length)
        return self.bits[blocks] & mask == mask


def _by_length(words: list[str]) -> Iterator[np.ndarray]:
    """Words of equal length as the rows of a matrix of letters."""
    for length, same in groupby(sorted(words, key=len), len):
        yield np.frombuffer("".join(same).encode("latin-1"), np.uint8).reshape(-1, length)


def _texts(words: np.ndarray) -> list[str]:
    return [w.tobytes().decode("latin-1") for w in words]


def vocabulary_filters(vocabulary: DataFrame) -> Filters:
    """Filters of all words; their bits are gathered over the cluster, block by block."""
    lengths = vocabulary.groupBy(F.least(F.length("word"), F.lit(LENGTHS)).alias("length")).count().collect()
    filters = Filters({r["length"]: r["count"] for r in lengths})
    empty = vars(filters) | {"bits": None}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = object.__new__(Filters)
        vars(own).update(empty)
        for batch in batches:
            for words in _by_length(batch.column(0).to_pylist()):
                hashes = np.bitwise_xor.reduce(_hashes(np.arange(words.shape[1]), words), axis=1)
                blocks, mask = own.places(hashes, words.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(blocks.astype(np.int32)), pa.array(mask.view(np.int64))], ["block", "mask"])

    blocks = vocabulary.select("word").mapInArrow(run, "block int, mask long").groupBy("block").agg(F.bit_or("mask").alias("mask")).toArrow()
    filters.bits[blocks["block"].to_numpy()] = blocks["mask"].to_numpy().view(np.uint64)
    return filters


def likely_edits(words: np.ndarray, filters: Filters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of words and edits that ``filters`` may hold: each letter deleted, and each replaced by all letters
    after it, which finds every pair of words once."""
    n, length = words.shape
    own = _hashes(np.arange(length), words)
    whole = np.bitwise_xor.reduce(own, axis=1)[:, None]
    before = np.bitwise_xor.accumulate(own, axis=1) ^ own
    moved = _hashes(np.arange(length) - 1, words)  # as they count once a letter before them has gone
    after = np.bitwise_xor.accumulate(moved[:, ::-1], axis=1)[:, ::-1] ^ moved
    new = np.ones(words.shape, bool)
    new[:, 1:] = words[:, 1:] != words[:, :-1]  # deleting either of two equal letters is the same
    row, place = np.nonzero(new & filters.may_hold(before ^ after, length - 1))
    if row.size:
        keep = np.arange(length) != place[:, None]
        yield words[row], words[row][keep].reshape(-1, length - 1)
    step = max(1, PROBES_AT_ONCE // (n * LETTERS.size))
    for start in range(0, length, step):
        at = np.arange(start, min(start + step, length))
        hashes = (whole ^ own[:, at])[:, :, None] ^ _hashes(at[:, None], LETTERS)
        row, place, letter = np.nonzero(filters.may_hold(hashes, length) & (LETTERS > words[:, at, None]))
        if row.size:
            edits = words[row]
            edits[np.arange(row.size), at[place]] = LETTERS[letter]
            yield words[row], edits


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, near, n)`` for all ordered pairs of words of ``vocabulary(word, n)`` one letter apart; ``n`` is that of ``near``."""
    shared = vocabulary.sparkSession.sparkContext.broadcast(vars(vocabulary_filters(vocabulary)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = object.__new__(Filters)
        vars(filters).update(shared.value)
        for batch in batches:
            counts = dict(zip(*(c.to_pylist() for c in batch.columns)))
            for words in _by_length(list(counts)):
                for part in np.array_split(words, 1 + len(words) // 512):
                    for own, edits in likely_edits(part, filters) if len(part) else ():
                        texts = _texts(own)
                        yield pa.RecordBatch.from_arrays([pa.array(texts), pa.array([counts[w] for w in texts], pa.int64()), pa.array(_texts(edits))], ["a", "a_n", "b"])

    likely = vocabulary.select("word", "n").mapInArrow(run, "a string, a_n long, b string")
    pairs = likely.join(vocabulary.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
    side = lambda x, y: F.struct(F.col(x).alias("word"), F.col(y).alias("near"), F.col(f"{y}_n").alias("n"))
    return pairs.select(F.explode(F.array(side("a", "b"), side("b", "a"))).alias("p")).select("p.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for words with a form. Each round doubles how far a word sees; as a form is at least
    twice as common as its word, a handful of rounds reach every end."""
    up = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = up.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(up.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_roots")
        if moved.filter("moved").isEmpty():
            return up
        up = moved.drop("moved")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word with ``min_letters`` and ``min_count`` occurrences.

    ``form`` is the most common of the ``n_near`` words one letter apart, the first by code points on a tie, if
    it is at least twice as common; else null. ``root`` is where a chain of forms ends. Null and empty
    texts have no words, repeated rows count each time, and an empty table gives no words. Other columns
    are ignored. Words of any length are compared in full.
    """
    vocabulary = stored(word_counts(docs, text_col, min_letters, min_count), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best"))
    close = -F.col("best.less") >= 2 * F.col("n")
    words = stored(vocabulary.join(best, "word", "left").select(
        "word", F.when(close, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(close, -F.col("best.less")).alias("form_n")), "spelling_forms")
    return words.join(_roots(words.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
