"""The fetch job: call the weather service for every valid location and store what came back.

Responses are stored raw, in one table partitioned by feed and run, before anything parses
them; the ingest jobs read that table.  The service address and key come from the session:
``spark.stratus.weather.baseUrl`` and ``spark.stratus.weather.apiKey``.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import fetch as ft
from stratus.operators import locations as loc
from stratus.session import ensure_utc
from stratus.sources.catalog import Workspace
from stratus.sources.tables import read_table

BASE_URL_CONF = "spark.stratus.weather.baseUrl"
API_KEY_CONF = "spark.stratus.weather.apiKey"


Service = Callable[[DataFrame], DataFrame]  # requests (feed, request_id, run_id, Name, url) to responses


def recorded_service(answers: DataFrame) -> Service:
    """A service that gives recorded answers, to run a poll again without the network."""
    return lambda requests: ft.replay(requests, answers)


def fetch_and_store(spark: SparkSession, cities: DataFrame, ws: Workspace, transport: ft.Transport | None = None,
                    run_id: int | None = None, service: Service | None = None) -> DataFrame:
    """Fetch both feeds for every valid city row and append the raw responses to ``responses``. The weather
    service is called over ``transport`` unless another ``service`` is given.

    The fetch runs once, inside the single write; this run's rows are then read back, so nothing
    downstream can call the service a second time or see an earlier run.
    """
    run_id = run_id if run_id is not None else int(time.time() * 1000)
    base_url = spark.conf.get(BASE_URL_CONF, loc.DEFAULT_BASE_URL)
    key = spark.conf.get(API_KEY_CONF, None) or None
    requests = ft.request_ids(loc.request_urls(cities, base_url), run_id)
    responses = service(requests) if service else ft.fetch(requests, transport=transport, api_key=key)
    ws.append(responses, "responses", ["feed", "run_id"])
    return ws.table("responses").filter(F.col("run_id") == run_id)


def run_distributed_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current and forecast responses for every valid target city, as the service answered when it was recorded."""
    ensure_utc(spark)
    ws = Workspace.create(spark, "distributed_fetch")
    stored = fetch_and_store(spark, read_table(spark, tables_dir, "target_cities"), ws, service=recorded_service(read_table(spark, tables_dir, "service_answers")))
    return stored.select(*[f.name for f in ft.RESPONSE_SCHEMA.fields])
