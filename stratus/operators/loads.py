"""Loading landed NDJSON lines: bad lines, the per-load budget, and the types of fields.

One value of the wrong JSON type makes a bad line. A new field gets the narrowest type that holds all kinds of
values found in it. Kinds are bits, so tasks combine them before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stratus import schemas
from stratus.feeds import Feed
from stratus.functions import json as js
from stratus.session import checkpoint_root

BAD_LINE_BUDGET = 200
MAX_NEW_FIELDS = 10_000  # a table can't take more columns; beyond this a load fails before it writes

BOOLEAN, INTEGER, NUMBER, TIME, TEXT = 1, 2, 4, 8, 16
NESTED = BOOLEAN | TEXT  # objects and arrays fit no column
KINDS = {"VOID": 0, "BOOLEAN": BOOLEAN, "BIGINT": INTEGER, "DECIMAL": NUMBER, "DOUBLE": NUMBER, "FLOAT": NUMBER, "STRING": TEXT}
TIME_TEXT = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?$"


def kind_of(value: Column) -> Column:
    """The kind of a JSON value; 0 for null and for a key that isn't there."""
    name = F.substring_index(F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "(", 1)
    kinds = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])
    text = F.try_variant_get(value, "$", "string")
    is_time = text.rlike(TIME_TEXT) & text.try_cast("timestamp").isNotNull()
    return F.coalesce(F.try_element_at(kinds, name), F.lit(NESTED)) - F.when(is_time, TEXT - TIME).otherwise(0)


def narrowest(kinds: Column) -> Column:
    """SQL type that holds all values of the given kinds; null when there are none."""
    return (F.when(kinds == 0, None).when(kinds == BOOLEAN, "BOOLEAN").when(kinds == INTEGER, "BIGINT")
            .when(kinds.isin(NUMBER, INTEGER | NUMBER), "DOUBLE").when(kinds == TIME, "TIMESTAMP").otherwise("STRING"))


def classify_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Adds ``row`` (the typed fact struct), ``bad`` and ``new_keys`` (unknown top-level keys of a good line).

    A line is bad when it is not one JSON object or a known column holds a value of the wrong JSON type. The JSON
    reader finds mistyped numbers itself. It takes any value for text and numbers for times, so both are read as
    they are and judged here, and infinite numbers can only come from text.
    """
    columns = {f.name: f.dataType.simpleString() for f in schemas.struct(feed.fact_ddl).fields}
    as_they_are = ", ".join(f"{name} {'variant' if kind in ('string', 'timestamp') else kind}" for name, kind in columns.items())
    read = F.col("_read")

    def some(kind: str, wrong: Callable[[Column], Column]) -> Column:
        return F.coalesce(F.exists(F.array(*[read[name] for name, own in columns.items() if own == kind]), wrong), F.lit(False))

    mistyped = (read[js.CORRUPT].isNotNull() | some("double", lambda x: F.isnan(x) | (F.abs(x) == float("inf")))
                | some("string", lambda x: ~F.coalesce(F.schema_of_variant(x), F.lit("VOID")).isin("STRING", "VOID")) | some("timestamp", lambda x: ~kind_of(x).isin(0, TIME)))
    row = F.struct(*[(F.try_variant_get(read[name], "$", kind) if kind in ("string", "timestamp") else read[name]).alias(name) for name, kind in columns.items()])
    known = F.array(*map(F.lit, columns))
    return (lines.withColumn("_read", js.parse(F.col("line"), f"{as_they_are}, {js.CORRUPT} string")).withColumn("row", row)
            .withColumn("bad", ~js.is_json_object(F.col("line")) | mistyped).drop("_read")
            .withColumn("new_keys", F.when(~F.col("bad"), F.array_except(F.json_object_keys("line"), known))))


def load_verdicts(classified: DataFrame, budget: int = BAD_LINE_BUDGET) -> DataFrame:
    """Per load: object path, line counts, whether it is within budget, and new field names.

    New field names are made distinct per (load, name) first, a map-side partial aggregate, so a
    load of any size only gathers its few distinct names.
    """
    counts = classified.groupBy("run_id").agg(
        F.first("feed").alias("feed"),
        F.first("object_path").alias("object_path"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("bad").cast("bigint")).alias("bad_lines"),
    )
    names = (classified.select("run_id", F.explode("new_keys").alias("k")).distinct()
             .groupBy("run_id").agg(F.array_sort(F.collect_list("k")).alias("new_fields")))
    return (counts.join(names, "run_id", "left")
            .withColumn("new_fields", F.coalesce(F.col("new_fields"), F.array().cast("array<string>")))
            .withColumn("loaded", F.col("bad_lines") <= budget))


def classified_once(lines: DataFrame, feed: Feed) -> DataFrame:
    """``classify_lines`` kept in the checkpoint folder, for work that reads its result more than once."""
    checkpoint_root(lines.sparkSession)
    return classify_lines(lines.filter(F.col("feed") == feed.name), feed).drop("row").checkpoint()


def bad_record_report(lines: DataFrame, feeds: dict[str, Feed]) -> DataFrame:
    """One row per landed object: lines, bad lines, whether it loads, and new field names."""
    parts = [load_verdicts(classified_once(lines, feed)) for feed in feeds.values()]
    return reduce(DataFrame.unionByName, parts).select("run_id", "feed", "object_path", "lines", "bad_lines", "loaded", "new_fields")


def within_budget(classified: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Good lines of the loads that ``verdicts`` lets pass."""
    return classified.filter(~F.col("bad")).join(verdicts.filter("loaded").select("run_id"), "run_id", "left_semi")


def field_kinds(good: DataFrame) -> DataFrame:
    """``(run_id, field, kinds, filled)``: each top-level key of each load, the kinds of its values, and how many
    lines have one."""
    value = F.try_variant_get(js.as_only_element(F.col("line")), "$[0]", "variant")
    rows = good.select("run_id", value.alias("doc"))
    each = rows.lateralJoin(rows.sparkSession.tvf.variant_explode(F.col("doc").outer())).select("run_id", F.col("key").alias("field"), kind_of(F.col("value")).alias("kind"))
    return each.groupBy("run_id", "field").agg(F.bit_or("kind").alias("kinds"), F.count(F.when(F.col("kind") != 0, 1)).alias("filled"))


def lake_schema(lines: DataFrame, feeds: dict[str, Feed]) -> DataFrame:
    """Per feed and field of the loads within budget: whether a fact column has its name, the narrowest type of
    its values over all loads and for each alone, the loads that have it, and the lines that fill it."""
    parts = []
    for feed in feeds.values():
        classified = classified_once(lines, feed)
        kinds = field_kinds(within_budget(classified, load_verdicts(classified)))
        parts.append(kinds.groupBy(F.lit(feed.name).alias("feed"), "field").agg(
            F.first(F.col("field").isin(feed.fact_columns())).alias("known"),
            narrowest(F.bit_or("kinds")).alias("type"),
            F.array_sort(F.collect_set(narrowest(F.col("kinds")))).alias("load_types"),
            F.count(F.lit(1)).alias("loads"), F.sum("filled").alias("filled")))
    return reduce(DataFrame.unionByName, parts)


def new_columns(good: DataFrame, feed: Feed) -> dict[str, list[StructField]]:
    """Columns that the table needs for fields it lacks, by lower-case name: one for each spelling of a key.

    Tables don't tell names apart by case. Spellings of a new field share a column, and a key that differs from a
    fact column in case alone has none of its own.
    """
    taken = {c.lower() for c in [*feed.fact_columns(), *schemas.column_names(feed.optional_fields)]}
    fresh = field_kinds(good).filter(~F.lower("field").isin(list(taken)))
    found = fresh.groupBy("field").agg(F.bit_or("kinds").alias("kinds")).withColumn("type", narrowest(F.bit_or("kinds").over(Window.partitionBy(F.lower("field"))))).limit(MAX_NEW_FIELDS + 1).collect()
    if len(found) > MAX_NEW_FIELDS:
        raise ValueError(f"the {feed.name} objects hold more than {MAX_NEW_FIELDS} new fields")
    columns = {f.name: [f] for f in schemas.struct(feed.optional_fields).fields}
    for r in sorted(found, key=lambda r: r.field):
        columns.setdefault(r.field.lower(), []).append(StructField(r.field, schemas.struct(f"t {r.type or 'STRING'}").fields[0].dataType))
    return columns


def loadable_rows(good: DataFrame, feed: Feed, extras: dict[str, list[StructField]]) -> DataFrame:
    """Good lines as typed rows: ``run_id``, the fact columns, then one column for each of ``extras``."""
    rows = good
    for k in range(max(map(len, extras.values()), default=0)):  # names in a struct must differ in more than case
        spellings = StructType([fields[k] for fields in extras.values() if len(fields) > k])
        rows = rows.withColumn(f"_more{k}", F.when(F.size("new_keys") > 0, F.from_json("line", spellings, {"mode": "PERMISSIVE"})))
    return rows.select("run_id", *[F.col("row")[c].alias(c) for c in feed.fact_columns()],
                       *[F.coalesce(*[F.col(f"_more{k}").getField(f.name) for k, f in enumerate(fields)]).alias(fields[0].name) for fields in extras.values()])


def lake_inventory(lines: DataFrame, feeds: dict[str, Feed], budget: int = BAD_LINE_BUDGET) -> DataFrame:
    """Per feed and lake date (the date folder of each object's path): objects, loads, lines, bad
    lines, and loads rejected for going over the bad-line budget.  Built from the per-load
    verdicts, one row per load, so the second aggregation is small."""
    per_load = bad_record_report(lines, feeds)
    date = F.try_to_date(F.regexp_extract("object_path", r"(\d{4}-\d{2}-\d{2})/", 1), "yyyy-MM-dd")
    return per_load.groupBy("feed", date.alias("lake_date")).agg(
        F.count_distinct("object_path").alias("objects"),
        F.count(F.lit(1)).alias("loads"),
        F.sum("lines").alias("lines"),
        F.sum("bad_lines").alias("bad_lines"),
        F.count(F.when(~F.col("loaded"), 1)).alias("rejected_loads"),
    )
