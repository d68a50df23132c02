"""Reconcile a stored fact table with what the lake asks for, and mend it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.time import utc_date
from stratus.session import checkpoint_root
from stratus.sources.catalog import Workspace, align_to

PART = "date"  # the stored table's partitions: UTC dates of extraction


def extraction_date() -> F.Column:
    return utc_date("datetime_extracted")


def reconcile(ws: Workspace, table: str, landed: DataFrame) -> DataFrame:
    """Per date, how ``table`` differed from the fact rows ``landed``, as counts of copies; afterwards it holds exactly these.

    Rows are equal when all columns are, nulls included. Only dates that differ are written again, so a
    second call changes nothing.
    """
    stored = ws.table(table)
    landed = align_to(landed.withColumn(PART, extraction_date()), stored.schema)
    sides = landed.withColumn("_landed", F.lit(1)).unionByName(stored.withColumn("_landed", F.lit(0)))
    copies = sides.groupBy(*stored.columns).agg(F.sum("_landed").alias("l"), F.sum(1 - F.col("_landed")).alias("s"))
    checkpoint_root(ws.spark)
    report = copies.groupBy(PART).agg(
        F.sum("l").alias("landed_rows"), F.sum("s").alias("stored_rows"),
        F.sum(F.greatest(F.col("l") - F.col("s"), F.lit(0))).alias("missing_rows"), F.sum(F.greatest(F.col("s") - F.col("l"), F.lit(0))).alias("surplus_rows")).checkpoint()
    wrong = report.filter("missing_rows + surplus_rows > 0")
    ws.append_parts(landed.join(wrong.select(F.col(PART).alias("_wrong")), F.col(PART).eqNullSafe(F.col("_wrong")), "left_semi"), table, [PART])
    for r in wrong.filter("landed_rows = 0").collect():
        ws.clear_part(table, PART, r[PART])
    return report
