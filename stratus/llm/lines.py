"""Repeated runs of lines, found over a suffix order of line ids built by prefix doubling.

Lines become ranks. In each round, the ranks of two neighbouring runs of 1, 2, 4, ... lines are ranked
together, which orders all suffixes by twice as many lines. Suffixes that share more lines than that
form an interval of the order, and whatever has no second copy leaves the work at once. A repeated
run that holds enough words is covered by runs that only just do, from each of its lines forward and
backward, so those alone are looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.storage import free_name, stored
from stratus.sources.tables import read_table

MIN_WORDS = 50


def runs_with(counts: list[int], min_words: int) -> list[list[int]]:
    """For each line, the lengths of the runs from it that hold ``min_words`` words and wouldn't without
    their last or first line; ``counts`` are the lines' words."""
    total, lengths, last = [0, *accumulate(counts)], [[] for _ in counts], 0
    for first in range(len(counts)):  # shortest run from each line
        while last < len(counts) and total[last] - total[first] < min_words:
            last += 1
        if total[last] - total[first] >= min_words:
            lengths[first].append(last - first)
    first = 0
    for last in range(1, len(counts) + 1):  # shortest run up to each line
        while total[last] - total[first + 1] >= min_words and first + 1 < last:
            first += 1
        if total[last] - total[first] >= min_words and last - first not in lengths[first]:
            lengths[first].append(last - first)
    return lengths


def line_ids(docs: DataFrame, min_words: int) -> DataFrame:
    """A row per line with a word: place in its document, 128-bit hash, and the runs to look up from it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                lines = [x for x in (text.as_py() or b"").split(b"\n") if x.strip()]
                digests = [xxhash.xxh3_128_digest(x.strip()) for x in lines]
                yield pa.RecordBatch.from_arrays([
                    pa.array([name.as_py()] * len(lines), batch.schema[0].type), pa.array(range(len(lines)), pa.int32()), pa.array(digests, pa.binary()),
                    pa.array(runs_with([len(x.split()) for x in lines], min_words), pa.list_(pa.int32()))], ["id", "at", "line", "lengths"])

    return docs.mapInArrow(run, f"id {docs.schema[0].dataType.simpleString()}, at int, line binary, lengths array<int>")


def _ranked(rows: DataFrame, by: list[str]) -> DataFrame:
    """``rows`` with ``rank``, the order of their values in ``by``; rows whose values occur once go."""
    ranks = stored(rows.groupBy(*by).count().filter("count > 1").drop("count").orderBy(*by)
                   .select(*by, F.monotonically_increasing_id().alias("rank")), "line_ranks")
    return rows.join(ranks, by).drop(*by)


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(id, at, length)``: runs of lines of ``docs(id, text)`` with ``min_words`` words or more that occur
    earlier, by id and line. ``at`` counts lines with a word."""
    places = stored(_ranked(line_ids(docs, min_words), ["line"]).distinct(), "line_places")
    size, found = 1, []
    while True:
        runs = (places.select("id", "at", "rank", F.explode("lengths").alias("length")).filter(F.col("length").between(size, 2 * size - 1)))
        ends = places.select("id", F.col("at").alias("end"), F.col("rank").alias("end_rank"))
        runs = runs.withColumn("end", F.col("at") + F.col("length") - size).join(ends, ["id", "end"]).drop("end")
        key = ["length", "rank", "end_rank"]
        first = runs.groupBy(*key).agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
        found.append(runs.join(first, key).filter(F.struct("id", "at") != F.col("first")).select("id", "at", "length"))
        if places.filter(F.exists("lengths", lambda n: n >= 2 * size)).isEmpty():
            break
        follow = places.select("id", (F.col("at") - size).alias("at"), F.col("rank").alias("next"))
        places = stored(_ranked(places.withColumnRenamed("rank", "own").join(follow, ["id", "at"]), ["own", "next"]), "line_places")
        size *= 2
    copies = found[0]
    for more in found[1:]:
        copies = copies.unionAll(more)
    return copies


def without_later_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with all but the first copy of every repeated run of lines that holds ``min_words`` words or
    more deleted, and a last column ``n_removed_lines``, in place of any of that name.

    Shorter runs stay however often they occur, so that clean documents keep short lines they share.
    Lines are compared without the white space around them; those without a word stay and don't
    break a run. Null and empty texts and rows without an id stay as they are; rows that share an id
    lose lines together. Every line's text stays somewhere.
    """
    copies = later_copies(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), min_words)
    docs = docs.drop("n_removed_lines")
    cut_id, cut = free_name("cut_id", docs.columns), free_name("cut", docs.columns)
    cuts = copies.groupBy("id").agg(F.collect_set(F.struct("at", "length")).alias(cut)).withColumnRenamed("id", cut_id)
    joined = docs.join(cuts, F.col(id_col) == F.col(cut_id), "left").drop(cut_id)
    at, names = docs.columns.index(text_col), [*docs.columns, "n_removed_lines"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, gone = batch.column(at).to_pylist(), [0] * batch.num_rows
            for k, cut in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                if cut and texts[k] is not None:
                    texts[k], gone[k] = without(texts[k], {c["at"] + n for c in cut for n in range(c["length"])})
            columns = [pa.array(texts, batch.schema[k].type) if k == at else c for k, c in enumerate(batch.columns[:-1])]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(gone, pa.int32())], names)

    return joined.mapInArrow(run, docs.withColumn("n_removed_lines", F.lit(0)).schema)


def without(text: str, drop: set[int]) -> tuple[str, int]:
    """``text`` without the lines in ``drop``, counted among lines with a word; how many went."""
    kept, at, gone = [], -1, 0
    for line in text.split("\n"):
        at += bool(line.encode().strip())
        if line.encode().strip() and at in drop:
            gone += 1
        else:
            kept.append(line)
    return "\n".join(kept), gone


def run_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without later copies of repeated line runs of ``MIN_WORDS`` words or more."""
    return without_later_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
