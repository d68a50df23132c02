import datetime as dt
import re

import pytest
from oracle import assert_matches
from pyspark.sql import functions as F

from stratus.operators import reports
from stratus.plans import reconcile
from stratus.plans import reports as jobs
from stratus.sources.catalog import Workspace


def test_forecast_daily_matches_sql(spark, sf01):
    df = jobs.run_forecast_daily(spark, sf01)
    assert_matches(df, sf01, reports.FORECAST_DAILY_SQL)


def test_forecast_vs_current_matches_sql(spark, sf01):
    df = jobs.run_forecast_vs_current(spark, sf01)
    assert_matches(df, sf01, reports.FORECAST_VS_CURRENT_SQL)


def test_daypart_gap_matches_sql(spark, sf01):
    assert_matches(jobs.run_daypart_gap(spark, sf01), sf01, reports.DAYPART_GAP_SQL)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_comparison_gaps_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches(jobs.run_comparison_gaps(spark, tables), tables, reports.COMPARISON_GAPS_SQL)


def test_comparison_gaps_of_shared_and_missing_names(spark):
    day = lambda d: dt.date(2025, 6, d)
    noon = lambda d: dt.datetime(2025, 6, d, 12)
    cities = spark.createDataFrame([("A", 1.5, 2.5), ("A", 1.5, 2.5), ("A", 3.5, 4.5), (None, 5.5, 6.5), ("C", 7.5, 8.5)], "Name string, Latitude double, Longitude double")
    seen = [(1.5, 2.5, noon(1), 20.0), (1.5, 2.5, noon(4), 20.0), (1.5, 2.5, noon(4), 21.0), (1.5, 2.5, noon(3), None), (3.5, 4.5, noon(1), 9.0), (5.5, 6.5, noon(2), 9.0), (None, 2.5, noon(2), 9.0)]
    current = spark.createDataFrame(seen, "latitude double, longitude double, date_unix timestamp, main_temp double")
    told = [("1.5, 2.5", "A", day(1), "day", 20.0), ("1.5, 2.5", "A", day(1), "night", 9.0), ("1.5, 2.5", "A", day(2), "day", None), ("1.5, 2.5", "A", day(4), "day", 20.0), ("5.5, 6.5", None, day(2), "day", 9.0)]
    daily = spark.createDataFrame(told, "city_coord string, name string, date date, part_of_day string, average_temp double")
    gaps = reports.comparison_gaps(cities, current, daily)
    assert {tuple(r) for r in gaps.collect()} == {
        ("A", "1.5, 2.5", day(2), day(3), 2, False, False),
        ("A", "3.5, 4.5", day(2), day(3), 2, False, False), ("A", "3.5, 4.5", day(4), day(4), 1, False, True),
        (None, "5.5, 6.5", day(1), day(1), 1, False, False), (None, "5.5, 6.5", day(2), day(2), 1, True, False), (None, "5.5, 6.5", day(3), day(4), 2, False, False),
        ("C", "7.5, 8.5", day(1), day(4), 4, False, False)}
    assert reports.comparison_gaps(cities, current, daily.limit(0)).count() == 0


def test_comparison_gaps_deal_out_the_dates_of_locations_once(spark, sf01):
    cities, current, forecast = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("target_cities", "current_weather", "forecast_weather"))
    key, daily = "spark.sql.autoBroadcastJoinThreshold", reports.forecast_daily(cities, forecast)
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # as for tables of any size
    try:
        plan = reports.comparison_gaps(cities, current, daily)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert not re.search(r"hashpartitioning\(name#\d+, city_coord#\d+, date#", plan)


def test_changes_lead_from_the_old_report_to_the_new(spark):
    day = dt.date(2025, 6, 3)
    old = [("1, 2", None, day, "day", 20.0, 5.0), ("1, 2", "A", day, "day", 20.0, None), ("1, 2", "A", day, "night", 9.0, 1.0), ("3, 4", "B", day, "day", None, None)]
    new = [("1, 2", None, day, "day", 21.0, 5.0), ("1, 2", "A", day, "day", 20.0, None), ("3, 4", "B", day, "day", None, 0.0), ("3, 4", "C", day, "day", 7.0, 7.0)]
    frame = lambda rows: spark.createDataFrame(rows, "city_coord string, name string, date date, part_of_day string, average_temp double, avg_precipitation_probability double")
    report = {r[:4]: r[4:] for r in old}
    found = reports.changes(frame(old), frame(new)).collect()
    for r in found:
        before, after = (r.old_average_temp, r.old_avg_precipitation_probability), (r.new_average_temp, r.new_avg_precipitation_probability)
        assert report.pop(r[:4], (None, None)) == before
        if r.change != "removed":
            report[r[:4]] = after
    assert report == {r[:4]: r[4:] for r in new} and sorted(r.change for r in found) == ["added", "changed", "changed", "removed"]
    assert reports.changes(frame(new), frame(new)).count() == 0


def test_freshness_of_reports(spark, sf01):
    cities, current, forecast = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("target_cities", "current_weather", "forecast_weather"))
    ws = Workspace.create(spark, "test_freshness")
    early = forecast.filter("date_text < timestamp'2025-07-01'")
    jobs.refresh_reports(ws, cities, current, early)
    latest = lambda table: ws.table(table).agg(F.max("date")).first()[0]
    facts = [d for df, c in ((forecast, "date_text"), (current, "date_unix")) for d in df.agg(F.max(F.to_date(c))).first()]
    want = {t: (latest(t), allowed, (allowed - latest(t)).days) for t, allowed in ((jobs.DAILY_TABLE, facts[0]), (jobs.COMPARISON_TABLE, min(facts)))}
    assert {r.report_table: tuple(r)[1:] for r in jobs.freshness(ws, current, forecast).collect()} == want
    assert {r.facts_date for r in jobs.freshness(ws, current.limit(0), forecast).collect()} == {facts[0], None}


def test_a_fact_table_is_mended_once(spark):
    """Made-up facts: one date doubled, one half lost, one right, one that the lake doesn't know."""
    rows = lambda some: spark.createDataFrame([(x, dt.datetime(2025, 6, d, 23)) for x, d in some], "x int, datetime_extracted timestamp")
    landed = rows([(1, 1), (1, 1), (None, 1), (2, 2), (3, 2), (4, 3)])
    ws = Workspace.create(spark, "test_reconcile")
    stored = rows([(1, 1), (1, 1), (1, 1), (None, 1), (None, 1), (2, 2), (4, 3), (9, 4)])
    ws.overwrite(stored.withColumn("date", reconcile.extraction_date()), "facts", ["date"])
    counts = lambda: {r.date.day: tuple(r)[1:] for r in reconcile.reconcile(ws, "facts", landed).collect()}
    assert counts() == {1: (3, 5, 0, 2), 2: (2, 1, 1, 0), 3: (1, 1, 0, 0), 4: (0, 1, 0, 1)}
    assert counts() == {1: (3, 3, 0, 0), 2: (2, 2, 0, 0), 3: (1, 1, 0, 0)}
