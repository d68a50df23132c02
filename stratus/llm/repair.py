"""Repair of a conversation's structure by the cheapest edits, found with block tables.

Each turn becomes one of nine symbols. What it would cost to finish from each of four states (nothing yet,
after system, user or assistant) is a vector; less its least entry, only a few different ones exist. So a
table tells for every vector and every block of symbols which vector stands before the block, and what it
adds. Blocks are looked up from the last to the first. Then each is opened again in turn, and among equally
cheap edits the first by letter is taken, which only what comes later could rule out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.storage import stored

KEEP, CHANGE_ROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
INITIALS = "sua"
ROLES = {"u": "user", "a": "assistant"}
WHITE = " \t\n\v\f\r"
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})  # state after each initial that may follow
NEEDED = "uuau"  # the role that an inserted or changed turn has in each state
AT_END = (0, 2 * INSERT, INSERT, 0)
FAULTS = ("", "blank", "duplicate", "truncated")
GONE = 8  # the symbol of all turns that must go; others are initial + 4 if truncated
BLOCK = 4
PIECE_TURNS = 4096


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cost to finish from each state before ``symbol``, given that after it."""
    costs = [DELETE + a for a in after]
    if symbol != GONE:
        extra = TRUNCATED * (symbol >= 4)
        for state, follow in enumerate(NEXT):
            costs[state] = min(costs[state], CHANGE_ROLE + extra + after[follow[NEEDED[state]]])
            if (initial := "sua?"[symbol % 4]) in follow:
                costs[state] = min(costs[state], KEEP + extra + after[follow[initial]])
    for _ in NEXT:
        costs = [min(c, INSERT + costs[NEXT[state][NEEDED[state]]]) for state, c in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=1)
def _tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray, list[list[int]], list[list[int]]]:
    """All vectors, that of the end first; and for each of them and each symbol, then each block, the vector
    before it and the cost it adds."""
    vectors, single = [AT_END], []
    for vector in vectors:  # grows while it is read
        row = []
        for symbol in range(GONE + 1):
            costs = _before(symbol, vector)
            normal = tuple(c - min(costs) for c in costs)
            if normal not in vectors:
                vectors.append(normal)
            row.append((vectors.index(normal), min(costs)))
        single.append(row)
    to, cost = np.array(single).transpose(2, 0, 1)
    many_to, many_cost = to, cost
    for _ in range(BLOCK - 1):  # one more symbol in front
        many_to, many_cost = to[many_to].swapaxes(1, 2).reshape(len(to), -1), (cost[many_to] + many_cost[:, :, None]).swapaxes(1, 2).reshape(len(to), -1)
    return vectors, to, cost, many_to.tolist(), many_cost.tolist()


@lru_cache(maxsize=None)
def _step(state: int, symbol: int, after: int) -> tuple[str, int]:
    """Edits at one turn, the first by letter among the cheapest, and the state they lead to."""
    later, edits = _tables()[0][after], []
    costs, extra = _before(symbol, later), TRUNCATED * (4 <= symbol < GONE)
    while True:
        needed = NEEDED[state]
        if costs[state] == DELETE + later[state]:
            return " ".join([*edits, "D"]), state
        if costs[state] == INSERT + costs[NEXT[state][needed]]:
            edits.append("I" + needed)
            state = NEXT[state][needed]
            continue
        initial = "sua?"[symbol % 4]
        if initial in NEXT[state] and costs[state] == KEEP + extra + later[NEXT[state][initial]]:
            return " ".join([*edits, "K"]), NEXT[state][initial]
        return " ".join([*edits, "R" + needed]), NEXT[state][needed]


def cheapest_edits(symbols: bytes) -> tuple[int, list[str]]:
    """Cost and edits of each turn. ``D``, ``K``, ``Ru`` and ``Ra`` delete it, keep it or change its role;
    ``Iu`` and ``Ia`` insert a turn before it or, at the end, after it."""
    _, to, cost, many_to, many_cost = _tables()
    digits = np.frombuffer(symbols, np.uint8).astype(np.int64)
    head, total, vector, ends = len(digits) % BLOCK, 0, 0, []
    for block in reversed((digits[head:].reshape(-1, BLOCK) @ (GONE + 1) ** np.arange(BLOCK - 1, -1, -1)).tolist()):
        ends.append(vector)
        total += many_cost[vector][block]
        vector = many_to[vector][block]
    edits, state = [], 0
    parts = [(symbols[k:k + BLOCK], end) for k, end in zip(range(head, len(symbols), BLOCK), reversed(ends))]
    if head:
        parts.insert(0, (symbols[:head], vector))
    for part, end in parts:
        after = [end]
        for symbol in part[:0:-1]:
            after.append(int(to[after[-1], symbol]))
        for symbol, follow in zip(part, reversed(after)):
            edit, state = _step(state, symbol, follow)
            edits.append(edit)
    for symbol in symbols[:head][::-1]:
        total += int(cost[vector, symbol])
        vector = int(to[vector, symbol])
    if edits:
        edits[-1] += ("", " Iu Ia", " Ia", "")[state]
    return total + _tables()[0][vector][0], edits


def _placed(turns: DataFrame) -> DataFrame:
    """Turns with their place, ``piece`` and ``at``, and a mark: the initial and the first fault as one letter."""
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_piece = Window.partitionBy("conv_id", "piece").orderBy("turn", "role", "text")
    rows = stored(clean.withColumn("piece", F.floor(F.col("turn") / PIECE_TURNS)).withColumn("at", F.row_number().over(in_piece))
                  .withColumn("said", F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)), "chat_turns")
    first = rows.groupBy("conv_id", "said").agg(F.min(F.struct("piece", "at")).alias("first"), F.count("*").alias("copies")).filter("copies > 1").drop("copies")
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(last == "", 1).when(F.struct("piece", "at") != F.col("first"), 2).when(~last.isin(".", "!", "?"), 3).otherwise(0)
    initial = F.coalesce(F.nullif(F.instr(F.lit(INITIALS), F.left("role", F.lit(1))) * F.sign(F.length("role")), F.lit(0)), F.lit(4)) - 1
    return rows.join(first, ["conv_id", "said"], "left").withColumn("mark", F.char((65 + 4 * fault + initial).cast("int"))).drop("said", "first")


def _judged(marks: str) -> tuple[list[int], int, list[str]]:
    """Blank, duplicate, truncated and illegal turns; the cost; and the edits of each turn."""
    codes = [ord(m) - 65 for m in marks]
    counts = [sum(c // 4 == fault for c in codes) for fault in (1, 2, 3)]
    illegal = sum((a % 4, b % 4) not in ((0, 1), (1, 2), (2, 1)) for a, b in zip(codes, codes[1:]))
    return [*counts, illegal], *cheapest_edits(bytes(GONE if c // 4 in (1, 2) else c % 4 + 4 * (c // 4 == 3) for c in codes))


def audits(placed: DataFrame) -> DataFrame:
    """One row per conversation with its faults, the edits' ``cost`` and initials (``audit``), and ``edits`` by piece.

    Only a letter for each turn is brought together, first by piece and then by conversation.
    """
    pieces = placed.groupBy("conv_id", "piece").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "mark"))), lambda x: x.mark), "").alias("marks"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns"))
    chats = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("piece", "marks"))).alias("pieces"),
                                          F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"))
    names = ["blank", "duplicate", "truncated", "illegal", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, letters, edits = [], [], []
            for pieces in batch.column(1).to_pylist():
                counts, cost, found = _judged("".join(p["marks"] for p in pieces))
                numbers.append([*counts, cost])
                letters.append("".join(e[0] for turn in found for e in turn.split(" ")))
                ends = np.cumsum([len(p["marks"]) for p in pieces])
                edits.append([{"piece": p["piece"], "turns": found[end - len(p["marks"]):end]} for p, end in zip(pieces, ends)])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *(pa.array(n, pa.int64()) for n in zip(*numbers)), pa.array(letters, pa.string()),
                                              pa.array(edits, pa.list_(pa.struct([("piece", pa.int64()), ("turns", pa.list_(pa.string()))])))],
                                             ["conv_id", "gaps", *names, "audit", "edits"])

    return chats.mapInArrow(run, f"conv_id {placed.schema['conv_id'].dataType.simpleString()}, gaps long, {', '.join(f'{n} long' for n in names)}, audit string, "
                                 "edits array<struct<piece:long,turns:array<string>>>")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired turns ``(conv_id, place, edit, role, text)`` and the audit of each conversation.

    The roles of ``turns(conv_id, turn, role, text)`` are made to follow ``(s?(ua)+)?`` at least cost: a system
    turn at most, then users and assistants in turn. Blank turns and repeats go, and truncated ones cost
    more to keep. Null roles and texts count as empty, null turns come first, and rows with the same turn
    are ordered by role and text. Sorting ``place`` gives the order in a conversation. One that loses all its turns
    has an audit only, and an empty table gives empty results. Other columns are ignored.
    """
    placed = stored(_placed(turns), "chat_marks")
    found = stored(audits(placed), "chat_audits")
    edits = found.select("conv_id", F.explode("edits").alias("e")).select(F.col("conv_id").alias("chat"), "e.*").withColumnRenamed("piece", "part")
    both = placed.join(edits, (F.col("conv_id") == F.col("chat")) & F.col("piece").eqNullSafe(F.col("part")))
    each = both.select("conv_id", "piece", "at", "role", "text", F.posexplode(F.split(F.get("turns", F.col("at") - 1), " ")).alias("n", "edit")).filter("edit <> 'D'")
    role = F.coalesce(*(F.when(F.endswith("edit", F.lit(k)), v) for k, v in ROLES.items()), F.col("role"))
    return each.select("conv_id", F.struct("piece", "at", "n").alias("place"), F.left("edit", F.lit(1)).alias("edit"), role.alias("role"),
                       F.when(F.startswith("edit", F.lit("I")), "").otherwise(F.col("text")).alias("text")), found.drop("edits")


def transcript_digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, digest)``: SHA-256 of each conversation's lines ``role:text``, by ``place``. Sorted turns
    stream through the hash, so no conversation has to fit into memory."""
    lines = turns.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"), "place").repartition("conv_id").sortWithinPartitions("conv_id", "place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([name], kind), pa.array([digest.hexdigest()])], ["conv_id", "digest"])

        name, digest, kind = None, None, None
        for batch in batches:
            for own, line in zip(batch.column(0).to_pylist(), batch.column(1)):
                if digest is None or own != name:
                    if digest is not None:
                        yield row()
                    name, digest, kind = own, hashlib.sha256(), batch.schema[0].type
                else:
                    digest.update(b"\n")
                digest.update(line.as_py().encode())
        if digest is not None:
            yield row()

    return lines.select("conv_id", "line").mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, digest string")


def repair_report(turns: DataFrame, chats: DataFrame) -> DataFrame:
    """The audit and the digest of the repaired transcript for every ``conv_id`` of ``chats``, also where ``turns`` has none."""
    repaired, found = repair(turns)
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return (chats.select("conv_id").distinct().join(found, "conv_id", "left").join(transcript_digests(repaired), "conv_id", "left")
            .select("conv_id", *map(zero, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]), F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
