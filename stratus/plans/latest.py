"""The per-city latest-observation table, built once and then kept current by merging batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.session import checkpoint_root, ensure_utc
from stratus.sources.catalog import Workspace
from stratus.streaming.jobs import LatestObservation


def latest_conditions_upsert(spark: SparkSession, target_rows: DataFrame, batch: DataFrame,
                             ws: Workspace | None = None) -> DataFrame:
    """Build the latest-observation table from ``target_rows``, then merge ``batch`` into it.

    New ids are inserted; an id already present is replaced only when the batch's latest row
    wins under the table's ordering, so an older late row never replaces a newer one.  Only the
    id buckets the batch touches are rewritten, and merging the same batch again changes nothing.
    """
    ensure_utc(spark)
    checkpoint_root(spark)
    ws = ws or Workspace.create(spark, "latest_conditions_upsert")
    table = LatestObservation(spark, ws, "latest_conditions")
    table.merge(target_rows)
    table.merge(batch)
    return table.output()
