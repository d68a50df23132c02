"""Passages of test items inside training documents, found by a generalised suffix automaton.

The automaton holds every run of words of the test items. A document's words stream through it
once; at each word it knows the longest run ending there that some item also has.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.sources.tables import read_table

WINDOW_WORDS = 10
MAX_COVERAGE = 0.5
CHARS_PER_AUTOMATON = 1_000_000  # bounds the memory of an automaton; more items mean more automata
BYTES_AT_ONCE = 1 << 25  # texts that stream through one automaton before the next is built

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_AS_WORDS = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() and b < 0x80 else 32 for b in range(256))


def normal(text: bytes) -> bytes:
    """ASCII letters in lower case and every other ASCII character but digits as a blank; offsets stay."""
    return text.translate(_AS_WORDS)


class SuffixAutomaton:
    """All word runs of several items. ``windows[s]`` lists, shortest first, the windows that end
    where state ``s`` does: their length and the items that hold them."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], width: int = WINDOW_WORDS):
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        own: list[dict[int, set[str]]] = [{} for _ in self.step]
        for name, words in items:
            size, state = min(width, len(words)), 0
            for at, word in enumerate(words, 1):
                state = self.step[state][word]
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                if at >= size:
                    own[state].setdefault(size, set()).add(name)
        self.windows: list[tuple[tuple[int, tuple[str, ...]], ...]] = [()] * len(own)
        for state in sorted(range(1, len(own)), key=self.length.__getitem__):
            self.windows[state] = self.windows[self.link[state]] + tuple((n, tuple(sorted(own[state][n]))) for n in sorted(own[state]))

    def _copy(self, state: int, word: bytes, shared: int) -> int:
        """A state of its own for the shorter runs of ``shared``, which now also end elsewhere."""
        self.step.append(dict(self.step[shared]))
        self.link.append(self.link[shared])
        self.length.append(self.length[state] + 1)
        copy = self.link[shared] = len(self.step) - 1
        while state >= 0 and self.step[state].get(word) == shared:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if (known := self.step[last].get(word)) is not None:
            return known if self.length[known] == self.length[last] + 1 else self._copy(last, word, known)
        self.step.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        new, state = len(self.step) - 1, last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            known = self.step[state][word]
            self.link[new] = known if self.length[known] == self.length[state] + 1 else self._copy(state, word, known)
        return new

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans covered by windows, merged and in order, and the items that hold the windows."""
        step, link, length, windows = self.step, self.link, self.length, self.windows
        spans: list[tuple[int, int]] = []
        seen: set[tuple[str, ...]] = set()
        state = run = 0
        for at, word in enumerate(words, 1):
            to = step[state].get(word)
            while to is None and state:
                state = link[state]
                run = length[state]
                to = step[state].get(word)
            if to is None:
                continue
            state, run = to, run + 1
            for size, names in windows[state]:
                if size > run:
                    break
                seen.add(names)
                start = at - size
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at))
        return spans, set().union(*seen)


def _blocks(tests: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, bytes]]]:
    """Ids and normal texts of the items, in blocks of bounded size."""
    tests = tests.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).filter("text is not null")
    blocks = 1 + (tests.agg(F.sum(F.length("text"))).first()[0] or 0) // CHARS_PER_AUTOMATON
    for block in range(blocks):
        rows = tests.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        yield [(r.id or "", normal(r.text.encode())) for r in rows]


def _automata(docs: DataFrame, tests: DataFrame, id_col: str, width: int) -> Callable[[], Callable[[], Iterable[SuffixAutomaton]]]:
    """To be called once in a task: a function that gives the automata of all items, one at a time.

    Workers get the items' normal texts and build the automata themselves. Of several, only one is held at
    any moment; a single one is built once and kept.
    """
    blocks = [docs.sparkSession.sparkContext.broadcast(items) for items in _blocks(tests, id_col, "text")]

    def built(block) -> SuffixAutomaton:
        return SuffixAutomaton(((name, text.split()) for name, text in block.value), width)

    def in_task() -> Callable[[], Iterable[SuffixAutomaton]]:
        kept = [built(blocks[0])] if len(blocks) == 1 else None
        return lambda: kept or map(built, blocks)

    return in_task


def _together(batches: Iterable[pa.RecordBatch], at: int) -> Iterator[pa.RecordBatch]:
    """``batches`` joined until column ``at`` holds ``BYTES_AT_ONCE``, so that each automaton is built less often."""
    group, held = [], 0
    for batch in batches:
        group.append(batch)
        held += batch.column(at).nbytes
        if held >= BYTES_AT_ONCE:
            yield pa.concat_batches(group)
            group, held = [], 0
    if group:
        yield pa.concat_batches(group)


def matched(texts: dict[int, bytes], automata: Iterable[SuffixAutomaton]) -> dict[int, tuple[int, list[tuple[int, int]], set[str]]]:
    """For each text its number of words, the spans of words that any automaton matches, and the items there."""
    found = {k: (0, [], set()) for k in texts}
    for automaton in automata:
        for k, text in texts.items():
            words = normal(text).split()
            spans, names = automaton.matches(words)
            found[k] = len(words), merged(found[k][1] + spans), found[k][2] | names
    return found


def find_passages(docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text", test_id_col: str = "item_id",
                  width: int = WINDOW_WORDS) -> DataFrame:
    """``(id, n_words, spans, items)`` per document: word spans that lie in a window of a test item, and
    the ids, as text, of the items with such windows.

    A window is ``width`` consecutive words of an item, or the whole of a shorter one. Null texts have
    no words, null item ids count as an empty id, repeated items as one, and without items nothing is
    found. Documents are read once for any number of items.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    automata = _automata(docs, tests, test_id_col, width)
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = automata()
        for batch in _together(batches, 1):
            texts = {k: t.as_buffer().to_pybytes() for k, t in enumerate(batch.column(1).cast(pa.binary())) if t.is_valid}
            found = matched(texts, every())
            found = [found.get(k, (0, [], set())) for k in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([n for n, _, _ in found], pa.int64()), pa.array([[{"start": a, "end": b} for a, b in s] for _, s, _ in found], spans),
                pa.array([sorted(names) for _, _, names in found], pa.list_(pa.string()))], ["id", "n_words", "spans", "items"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, spans array<struct<start:int,end:int>>, items array<string>")


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def cut(texts: list[str | None], automata: Callable[[], Iterable[SuffixAutomaton]], max_coverage: float = MAX_COVERAGE) -> list[str | None]:
    """``texts`` without the spans that any of the automata match, or None where those cover more than
    ``max_coverage`` of a text's words. What a cut brings together is looked at again by all of them,
    until nothing is found. ``automata`` gives them anew for each look, so one at a time is enough."""
    texts, left = list(texts), {k: t.encode() for k, t in enumerate(texts) if t is not None}
    total, gone = {}, Counter()
    while left:
        for k, (n_words, spans, _) in matched(left, automata()).items():
            data = left.pop(k)
            total.setdefault(k, n_words)
            gone[k] += sum(b - a for a, b in spans)
            if spans and gone[k] <= max_coverage * total[k]:
                left[k] = _without(data, spans)
            elif gone[k]:
                texts[k] = None if spans else data.decode()
    return texts


def _without(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``data`` without the words in ``spans`` and what stands between them."""
    places, keep, at = [m.span() for m in WORD.finditer(normal(data))], [], 0
    for a, b in spans:
        keep.append(data[at:places[a][0]])
        at = places[b - 1][1]
    return b"".join([*keep, data[at:]])


def remove_passages(docs: DataFrame, tests: DataFrame, text_col: str = "text", width: int = WINDOW_WORDS, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` with test passages cut out of their texts. A document with more than ``max_coverage`` of
    its words in them goes; null texts and all other columns stay as they are.

    The result is the same for any number of automata.
    """
    at, automata = docs.columns.index(text_col), _automata(docs, tests, "item_id", width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = automata()
        for batch in _together(batches, at):
            texts = cut(batch.column(at).to_pylist(), every, max_coverage)
            stays = pa.array([t is not None or not old.is_valid for t, old in zip(texts, batch.column(at))], pa.bool_())
            columns = [pa.array(texts, batch.schema[k].type) if k == at else c for k, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names).filter(stays)

    return docs.mapInArrow(run, docs.schema)


def run_benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark items, and which items those are."""
    found = find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select(F.col("id").alias("doc_id"), "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
