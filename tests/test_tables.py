"""Daily partitioning of a fact table and the guarded swap under its name."""

import pytest
from pyspark.sql import functions as F

from stratus.plans import tables
from stratus.sources.catalog import Workspace


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_partition_swap_keeps_every_row(spark, request, folder):
    d = request.getfixturevalue(folder)
    out = tables.run_current_partition_swap(spark, d)
    src = spark.read.parquet(f"{d}/current_weather.parquet")
    assert out.columns == src.columns + ["event_date"]
    assert out.count() == src.count()
    assert out.drop("event_date").exceptAll(src).count() == 0
    assert src.exceptAll(out.drop("event_date")).count() == 0
    mismatched = out.filter(~F.col("event_date").eqNullSafe(F.to_date("date_unix")))
    assert mismatched.count() == 0


def test_swap_keeps_the_original_when_counts_differ(spark):
    ws = Workspace.create(spark, "test_swap_guard")
    rows = spark.createDataFrame([(i, f"r{i}") for i in range(10)], "k bigint, v string")
    ws.overwrite(rows, "facts")
    ws.overwrite(rows.filter("k < 7"), "facts__copy")
    with pytest.raises(RuntimeError):
        ws.swap_in("facts__copy", "facts")
    assert ws.table("facts").count() == 10
    assert ws.table("facts__copy").count() == 7
