"""Approximate and sampled views of the current fact table, cheap at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions import time as tm
from stratus.operators.polls import keyed, polls


def approx_distinct_cities_daily(current: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Distinct city ids per UTC date from a theta sketch: exact up to ``2**log2_entries`` ids, and above
    that with a relative error of about ``2**(-log2_entries / 2)``."""
    sketch = F.theta_sketch_agg("id", log2_entries)
    return keyed(current).groupBy(tm.utc_date("date_unix").alias("date")).agg(F.theta_sketch_estimate(sketch).alias("cities"))


def approx_temp_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th percentile of temperature per id; rank error at most 1/accuracy."""
    p = polls(current).filter(F.col("main_temp").isNotNull())
    q = F.percentile_approx("main_temp", [0.1, 0.5, 0.9], accuracy)
    return p.groupBy("id").agg(F.count(F.lit(1)).alias("polls"), q.alias("_q")).select(
        "id", "polls", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def heavy_cities(current: DataFrame, share: float = 0.01) -> DataFrame:
    """Ids holding more than ``share`` of the rows with an id.

    Counting per id is one partial aggregate whose output has one row per id, so the counts are
    exact; the total is a single number computed from that small result.
    """
    counts = current.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = counts.agg(F.sum("approx_rows")).first()[0] or 0
    return counts.filter(F.col("approx_rows") > F.lit(share * total))


def audit_sample(current: DataFrame, rate: float = 0.01, seed: int = 20250601) -> DataFrame:
    """A repeatable Bernoulli sample of polls: each poll is kept when a seeded hash of all its
    columns falls below ``rate``, so the same seed and table give the same sample on any cluster
    layout."""
    p = polls(current)
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in p.columns]), F.lit(1_000_000_007)) / 1_000_000_007
    return p.filter(u < rate).select("id", "date_unix", "datetime_extracted")
