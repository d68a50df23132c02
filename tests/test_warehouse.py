"""The lasting warehouse: nothing is loaded twice, whoever runs the job again, and reports follow the facts."""

from stratus.feeds import FEEDS
from stratus.operators import reports
from stratus.plans import  warehouse
from stratus.sources.catalog import Workspace
from stratus.sources.tables import read_table


def _rows(df):
    return sorted(map(repr, df.collect()))


def _comparison(spark, tables, current, forecast):
    cities = read_table(spark, tables, "target_cities")
    return _rows(reports.forecast_vs_current(cities, current, reports.forecast_daily(cities, forecast)))


def test_a_load_that_broke_off_replaces_its_rows(spark, scratch):
    ws = Workspace.open(spark, "broken", scratch)
    rows = spark.createDataFrame([(1, 5), (2, 5), (3, 6)], "x int, run_id bigint")
    for _ in range(2):  # the second time as if the first had not been remembered
        ws.append_parts(rows, "facts", ["run_id"])
    ws.append_parts(rows.filter("run_id = 6").withColumn("y", rows.x * 1.5), "facts", ["run_id"])
    assert _rows(ws.table("facts").select("x", "y", "run_id")) == _rows(spark.createDataFrame([(1, None, 5), (2, None, 5), (3, 4.5, 6)], "x int, y double, run_id bigint"))
    ws.clear_part("facts", "run_id", 5)
    assert [r.x for r in ws.table("facts").collect()] == [3]
    assert [r.x for r in Workspace.open(spark, "broken", scratch, database="broken_later").table("facts").collect()] == [3]
