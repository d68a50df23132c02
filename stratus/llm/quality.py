"""Quality rules for documents, run as a short-circuit cascade of native column expressions.

Rules are timed and counted on a random sample, then ordered by rejected rows per second of cost.
The order only decides how early a bad document is dropped; the verdict is the same in any order.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.storage import stored
from stratus.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3
SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 1000  # about as many texts, drawn from the whole table, are used to time and count rules


@dataclass(frozen=True)
class Rule:
    """A document is rejected when ``rejects`` is true; null counts as false."""

    name: str
    rejects: Column


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Words between ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")


def letters_in(word_list: Column) -> Column:
    return F.length(F.array_join(word_list, "")).cast("long")


def count_of(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), f"[^{characters}]+", "")).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.rlike(line, F.lit(r"\S")))
    return _let(lines, lambda found: (F.size(found) - F.size(F.array_distinct(found))).cast("long"))


def repeated_words(word_list: Column, width: int = WINDOW_WORDS) -> Column:
    """Words inside a window of ``width`` words that the text holds more than once.

    Windows are told apart by a 64-bit hash. Only a text that has an equal pair sorts them, with their
    positions, so that equal ones are neighbours.
    """
    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(width))))

    def covered(s: Column) -> Column:
        same = F.filter(F.transform(s, lambda x, k: F.when((x.h == F.get(s, k - 1).h) | (x.h == F.get(s, k + 1).h), x.i)), lambda i: i.isNotNull())
        return F.size(F.array_distinct(F.flatten(F.transform(same, lambda i: F.array(*(i + k for k in range(width)))))))

    def repeated(h: Column) -> Column:
        placed = F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(h)) < F.size(h), _let(F.sort_array(placed), covered)).otherwise(0)

    def counted(w: Column) -> Column:
        return F.when(F.size(w) > width, _let(hashes(w), repeated)).otherwise(0).cast("long")

    return _let(word_list, counted)


def statistics(text: Column) -> Column:
    """The counts that the rules judge, as one struct; all 0 for a null text."""
    return _let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), letters_in(w).alias("word_chars"), count_of(text, SYMBOLS).alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"), repeated_words(w).alias("n_repeat_words")))


def base_rules(n_words: Column, n_repeat_words: Column) -> list[Rule]:
    """Too short, or mostly the same few words again."""
    return [Rule("few_words", n_words < MIN_WORDS), Rule("repeated_words", 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)]


def further_rules(text: Column, n_words: Column, word_chars: Column, n_symbols: Column) -> list[Rule]:
    """Marks of markup, tables, shouting and encoded data rather than prose."""
    return [Rule("symbols", 10 * n_symbols > n_words),
            Rule("exclamations", 10 * count_of(text, "!") > n_words),
            Rule("capitals", 2 * count_of(text, r"\p{Lu}") > word_chars),
            Rule("long_words", word_chars > 25 * n_words)]


def all_rules(text: Column, word_list: Column) -> list[Rule]:
    """Every rule, with its counts taken from the text when, and only when, it is asked."""
    n_words = F.size(word_list).cast("long")
    return base_rules(n_words, repeated_words(word_list)) + further_rules(text, n_words, letters_in(word_list), count_of(text, SYMBOLS))


def order_of_yield(docs: DataFrame, text_col: str = "text", sample_rows: int = SAMPLE_ROWS, seed: int = 1) -> list[str]:
    """Names of the rules, those first that reject most per second on a sample.

    Every row has the same chance to be in the sample, which holds about ``sample_rows`` of them
    whatever the size of the table.
    """
    text = F.col("text")
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = stored(docs.select(F.col(text_col).alias("text")).sample(share, seed).repartition(1), "rule_sample")

    def run(rejects: Column) -> tuple[float, int]:
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        return time.perf_counter() - start, rejected

    idle = min(run(F.size(words(text)) < 0)[0] for _ in range(2))

    def yields(rule: Rule) -> float:
        seconds, rejected = run(rule.rejects)
        return rejected / max(seconds - idle, 0.001)

    return [rule.name for rule in sorted(all_rules(text, words(text)), key=yields, reverse=True)]


def passes(rules: list[Rule], order: list[str]) -> Column:
    """True for rows that no rule rejects; the first rule that does, in ``order``, ends the work on a row."""
    return reduce(Column.__and__, [~F.coalesce(rule.rejects, F.lit(False)) for rule in sorted(rules, key=lambda r: order.index(r.name))])


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that a rule rejects. A text is split into words once; other counts are
    worked out only as far as the cascade needs them. Null and blank texts have no words and go;
    other columns and repeats don't matter."""
    text, order = F.col(text_col), order_of_yield(docs, text_col)
    return docs.filter(_let(words(text), lambda w: passes(all_rules(text, w), order)))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, <statistics>, base_failed, kept)`` for every row; ``kept`` is false where a rule rejects."""
    text, order = F.col("text"), order_of_yield(docs, text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = rows.withColumn("stats", statistics(text))
    good = passes(base_rules(F.col("stats.n_words"), F.col("stats.n_repeat_words")), order)
    more = further_rules(text, F.col("stats.n_words"), F.col("stats.word_chars"), F.col("stats.n_symbols"))
    return counted.select("id", "stats.*", (~good).alias("base_failed"), (good & passes(more, order)).alias("kept"))


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")
