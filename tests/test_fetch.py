"""The fetch job with a stand-in transport: retries, stored raw answers, and no key kept."""

import json

from pyspark.sql import functions as F
from stratus.plans.fetch import API_KEY_CONF, fetch_and_store
from stratus.sources.catalog import Workspace


def _flaky_service():
    """A made-up service for the test: each URL's first call raises, later calls answer; the
    city at longitude 31.1331064 gets HTTP 500, and a call without the key gets 401."""
    seen = {}

    def get(url):
        if "appid=test-secret" not in url:
            return 401, '{"cod":401}'
        seen[url] = seen.get(url, 0) + 1
        if seen[url] == 1:
            raise ConnectionError(f"reset while calling {url}")
        if "lon=31.1331064" in url:
            return 500, "oops"
        return 200, json.dumps({"url_seen": url.split("?")[0]})
    return get


def test_fetch_retries_stores_raw_answers_and_never_the_key(spark, sf01):
    cities = spark.read.parquet(f"{sf01}/target_cities.parquet")
    ws = Workspace.create(spark, "test_fetch")
    spark.conf.set(API_KEY_CONF, "test-secret")
    try:
        stored = fetch_and_store(spark, cities, ws, transport=_flaky_service(), run_id=42)
    finally:
        spark.conf.unset(API_KEY_CONF)
    rows = stored.collect()
    valid = cities.filter(F.col("Latitude").between(-90, 90) & F.col("Longitude").between(-180, 180)
                          & ~F.isnan("Latitude") & ~F.isnan("Longitude")).select("Name", "Latitude", "Longitude").distinct()
    assert len(rows) == 2 * valid.count()
    assert {r.feed for r in rows} == {"weather", "forecast"}
    assert len({(r.feed, r.request_id) for r in rows}) == len(rows)
    assert all(r.run_id == 42 and r.attempts == 2 for r in rows)
    assert all("secret" not in (r.url + (r.error or "") + (r.body or "")) for r in rows)
    failed = [r for r in rows if r.status != 200]
    assert failed and all(r.status == 500 and r.body == "oops" and "lon=31.1331064" in r.url for r in failed)
