"""Token counts that follow edits: a segment tree per document over blocks of pre-tokens.

Each leaf knows the characters and tokens of a block. An edit is found by walking down the tree. Only the
blocks that it touches, with the context in which pre-tokens can change, are split and encoded again,
until a new boundary meets an old one; then the sums above them are brought up to date.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CONTEXT = 2  # characters after a pre-token that can decide where it ends
BLOCK = 64  # pre-tokens in a leaf
CACHED_WORDS = 300_000
EDITS = "array<struct<start:int,end:int,text:string>>"
BLOCKS = "array<struct<chars:int,tokens:int>>"


class Counter:
    """Splits text into pre-tokens and counts the tokens of each, once per distinct one."""

    def __init__(self, ranks_text: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_text.splitlines())}
        self.encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pattern, self.known = regex.compile(PATTERN), {}

    def tokens(self, word: str) -> int:
        if (n := self.known.get(word)) is None:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            n = self.known[word] = len(self.encoding.encode_ordinary(word))
        return n

    def blocks(self, text: str) -> list[tuple[int, int]]:
        """Characters and tokens of each ``BLOCK`` pre-tokens."""
        return self.counted(self.pattern.findall(text))

    def counted(self, words: list[str]) -> list[tuple[int, int]]:
        return [(sum(map(len, part)), sum(map(self.tokens, part))) for k in range(0, len(words), BLOCK) if (part := words[k:k + BLOCK])]


class CountTree:
    """Sums of characters and tokens over a document's blocks."""

    def __init__(self, blocks: list[tuple[int, int]]):
        self.width = 1 << max(0, len(blocks) - 1).bit_length()
        empty = [(0, 0)] * self.width
        self.sums = empty + blocks + empty[len(blocks):]
        for node in range(self.width - 1, 0, -1):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        (a, b), (c, d) = self.sums[2 * node], self.sums[2 * node + 1]
        self.sums[node] = (a + c, b + d)

    @property
    def total(self) -> int:
        return self.sums[1][1]

    @property
    def blocks(self) -> list[tuple[int, int]]:
        return [b for b in self.sums[self.width:] if b[0]]

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds character ``place``, or the last one before it, and where the leaf begins."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place >= start + self.sums[node][0] and self.sums[node + 1][0]:
                start += self.sums[node][0]
                node += 1
        return node - self.width, start

    def put(self, leaf: int, block: tuple[int, int]) -> None:
        node = leaf + self.width
        self.sums[node] = block
        while node := node // 2:
            self._add_up(node)

    def edit(self, counter: Counter, text: str, start: int, end: int, new: str) -> tuple[str, int]:
        """``text`` with characters ``start`` to ``end`` replaced by ``new``, and the characters encoded again."""
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        edited, moved = text[:start] + new + text[end:], len(new) - (end - start)
        leaf, begin = self.find(max(0, start - CONTEXT))
        last, stop = leaf, begin + self.sums[leaf + self.width][0]
        at, words = begin, []
        while at < len(edited):
            while stop < end or stop + moved < at:  # the next old boundary that new ones can meet
                last += 1
                stop += self.sums[last + self.width][0]
            if at == stop + moved and at >= start + len(new) and at > begin:
                break
            words.append(counter.pattern.match(edited, at)[0])
            at += len(words[-1])
        else:
            last = self.width - 1
        new = counter.counted(words)
        if len(new) > last + 1 - leaf:  # a long insertion needs more leaves; the counts of the others stay
            leaves = self.sums[self.width:]
            self.__init__([b for b in [*leaves[:leaf], *new, *leaves[last + 1:]] if b[0]])
            return edited, at - begin
        for k, block in enumerate([*new, *[(0, 0)] * (last + 1 - leaf - len(new))], leaf):
            if self.sums[k + self.width] != block:
                self.put(k, block)
        return edited, at - begin


def _shared_file(docs: DataFrame, path: str):
    with open(path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def count_tokens(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, n_tokens, blocks)``: token counts with the leaves from which their trees are built.
    A null text counts as empty."""
    shared = _shared_file(docs, ranks_file)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(shared.value)
        for batch in batches:
            blocks = [counter.blocks(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([sum(t for _, t in b) for b in blocks], pa.int64()), _leaves(blocks)],
                                             ["id", "text", "n_tokens", "blocks"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string, n_tokens long, blocks {BLOCKS}")


def _leaves(blocks: list[list[tuple[int, int]]]) -> pa.Array:
    return pa.array([[{"chars": c, "tokens": t} for c, t in b] for b in blocks], pa.list_(pa.struct([("chars", pa.int32()), ("tokens", pa.int32())])))


def apply_edits(counted: DataFrame, ranks_file: str) -> DataFrame:
    """Texts and counts after edits, for rows of ``count_tokens`` with a column ``edits``, and a last column
    ``n_recounted``, the characters encoded again.

    Edits are applied in order, each to the text that the one before left; places beyond the text mean its
    end. Null edits change nothing, and a null new text deletes. The result can take edits again.
    """
    shared = _shared_file(counted, ranks_file)
    rows = counted.select("id", "text", "n_tokens", "blocks", F.col("edits").cast(EDITS).alias("edits"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(shared.value)
        for batch in batches:
            texts, totals, leaves, again = [], [], [], []
            for text, blocks, edits in zip(*(batch.column(k).to_pylist() for k in (1, 3, 4))):
                tree, n = CountTree([(b["chars"], b["tokens"]) for b in blocks]), 0
                for e in edits or []:
                    if e is not None:
                        text, more = tree.edit(counter, text, e["start"] or 0, e["end"] or 0, e["text"] or "")
                        n += more
                texts.append(text)
                totals.append(tree.total)
                leaves.append(tree.blocks)
                again.append(n)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), _leaves(leaves), pa.array(again, pa.int64())],
                                             ["id", "text", "n_tokens", "blocks", "n_recounted"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string, n_tokens long, blocks {BLOCKS}, n_recounted long")
