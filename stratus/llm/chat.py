"""Chat transcripts as training text, in windows under a token budget, with column expressions only.

A turn is written ``### role: text </turn>``. These marks can't occur inside a text: a backslash there
becomes ``\\b``, ``###`` becomes ``\\h`` and ``</turn>`` becomes ``\\l``, which can be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY = 512
TOKEN = r"[\p{L}\p{M}]+|\p{N}|[^\s\p{L}\p{M}\p{N}]"  # what counts as a token: a word, a digit or a mark
END = " </turn>\n"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("###"), F.lit("\\h")), F.lit("</turn>"), F.lit("\\l"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("\\l"), F.lit("</turn>")), F.lit("\\h"), F.lit("###")), F.lit("\\b"), F.lit("\\"))


def _head(role: Column) -> Column:
    return F.concat(F.lit("### "), F.replace(escaped(role), F.lit(":"), F.lit("\\c")), F.lit(": "))


def format_chats(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """``(conv_id, window, text, n_repeated, loss)`` from rows ``(conv_id, turn, role, text)``.

    Prefix sums of the turns' tokens cut a conversation between turns, so that a window holds at most
    ``budget`` tokens: the system turn, up to ``history`` tokens of the turns before, and new turns.
    A single turn beyond the budget has a window of its own and stays whole. ``n_repeated`` turns at
    the start of ``text`` are known from earlier windows. ``loss`` lists start and length of the
    assistant texts to learn, each in one window only. Null roles and texts count as empty, null
    turns come first, and rows with the same turn are ordered by role and text, repeats included.
    """
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    summed = (clean.withColumn("tokens", F.regexp_count("text", F.lit(TOKEN)).cast("long"))
              .withColumn("upto", F.sum("tokens").over(order)).withColumn("at", F.count("*").over(order)))
    chats = summed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "upto", "tokens", "role", "text"))).alias("t"))
    chats = chats.withColumn("fixed", (F.col("t")[0].role == "system").cast("int"))
    room = F.greatest(F.lit(1), F.lit(budget - history) - F.when(F.col("fixed") == 1, F.col("t")[0].tokens).otherwise(0))

    def next_turn(state: Column, turn: Column) -> Column:
        start = (turn.upto - state.base > F.col("room")) & (turn.at - 1 > F.element_at(state.starts, -1))
        return F.when(start, F.struct(F.array_append(state.starts, (turn.at - 1).cast("int")).alias("starts"), (turn.upto - turn.tokens).alias("base"))).otherwise(state)

    first = F.struct(F.array(F.col("fixed")).alias("starts"), F.when(F.col("fixed") == 1, F.col("t")[0].tokens).otherwise(F.lit(0)).cast("long").alias("base"))
    spans = F.aggregate(F.expr("slice(t, fixed + 1, size(t))"), first, next_turn).starts

    def told_again(start: Column) -> Column:
        before = F.get("t", start - 1).upto
        return F.size(F.filter(F.slice("t", F.col("fixed") + 1, start - F.col("fixed")), lambda x: before - x.upto + x.tokens <= history))

    def window(start: Column, at: Column) -> Column:
        end = F.coalesce(F.get("starts", at + 1), F.size("t"))
        return F.struct(at.alias("window"), start.alias("start"), told_again(start).alias("n_history"), end.alias("end"))

    # Only its own turns go into a window's row, never the whole conversation.
    cut = chats.withColumn("room", room).withColumn("starts", spans).withColumn("cuts", F.transform("starts", window))
    shown = F.transform("cuts", lambda w: F.struct(
        w.window.alias("window"), w.start.alias("start"), w.n_history.alias("n_history"), F.col("fixed").alias("fixed"),
        F.concat(F.slice("t", F.lit(1), F.col("fixed")), F.slice("t", w.start - w.n_history + 1, w.end - w.start + w.n_history)).alias("shown")))
    # There is a window at least; the plain explode would work everything out twice to make sure.
    windows = cut.select("conv_id", shown.alias("windows")).select("conv_id", F.explode_outer("windows").alias("w")).select("conv_id", "w.*")
    pieces = F.transform("shown", lambda x: F.struct(x.at.alias("at"), x.role.alias("role"), _head(x.role).alias("head"), escaped(x.text).alias("body")))
    windows = windows.withColumn("pieces", pieces)

    def place(state: Column, x: Column) -> Column:
        start, size = state.next + F.length(x.head), F.length(x.body)
        learn = (x.role == "assistant") & (x.at > F.col("start"))
        return F.struct((start + size + len(END)).alias("next"), F.when(learn, F.array_append(state.loss, F.struct(start.alias("start"), size.alias("length")))).otherwise(state.loss).alias("loss"))

    none = F.struct(F.lit(0).alias("next"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("loss"))
    return windows.select(
        "conv_id", "window", F.array_join(F.transform("pieces", lambda x: F.concat(x.head, x.body, F.lit(END))), "").alias("text"),
        F.when(F.col("window") == 0, 0).otherwise(F.col("fixed") + F.col("n_history")).alias("n_repeated"),
        F.aggregate("pieces", none, place).loss.alias("loss"))


def read_chats(windows: DataFrame) -> DataFrame:
    """``(conv_id, turns, learned, formatted_chars)``: every turn once, as ``(role, text)``, and the text
    under the loss mask, both read from the formatted windows."""
    parts = F.expr(f"slice(split(text, '{END.strip()}\n'), n_repeated + 1, size(split(text, '{END.strip()}\n')) - 1 - n_repeated)")
    head = lambda x: F.substring_index(x, ": ", 1)
    turn = lambda x: F.struct(unescaped(F.replace(F.substr(head(x), F.lit(5)), F.lit("\\c"), F.lit(":"))).alias("role"),
                              unescaped(_body(x, head(x))).alias("text"))
    learned = F.array_join(F.transform("loss", lambda s: unescaped(F.substring("text", s.start + 1, s.length))), "")
    read = windows.select("conv_id", "window", F.transform(parts, turn).alias("turns"), learned.alias("learned"), F.length("text").cast("long").alias("chars"))
    rows = read.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("window", "turns", "learned"))).alias("w"), F.sum("chars").alias("formatted_chars"))
    return rows.select("conv_id", F.flatten("w.turns").alias("turns"), F.array_join("w.learned", "").alias("learned"), "formatted_chars")


def _body(part: Column, head: Column) -> Column:
    """What follows the head and its colon, without the blank before the end mark."""
    return F.substr(part, F.length(head) + 3, F.length(part) - F.length(head) - 3)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations hold, to compare with their source."""
    read = read_chats(format_chats(turns))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
