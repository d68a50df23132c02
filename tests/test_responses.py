"""Response triage and the leaked-key scan, against plain Python over the stored responses."""

import pytest
from pyspark.sql import functions as F

import brute
from stratus.feeds import CURRENT, FORECAST
from stratus.functions import json

FEEDS = {"weather": (CURRENT, "current_responses", ("weather",)),
         "forecast": (FORECAST, "forecast_responses", ("list", "city"))}


def redact(url):
    """The url without its appid parameters, or None when it has none."""
    base, sep, rest = url.partition("?")
    if not sep:
        return None
    query, hash_sep, fragment = rest.partition("#")
    parts = query.split("&")
    keep = [p for p in parts if p.split("=", 1)[0].lower() != "appid" or "=" not in p]
    if len(keep) == len(parts):
        return None
    return base + "?" + "&".join(keep) + hash_sep + fragment


def test_redaction_of_made_up_urls(spark):
    # Made-up URLs with fake keys, for the test only.
    urls = ["https://wx.example.invalid/weather?appid=k1&lat=1&lon=2",
            "https://wx.example.invalid/weather?lat=1&APPID=k2&lon=2",
            "https://wx.example.invalid/weather?lat=1&lon=2&appId=k3",
            "https://wx.example.invalid/weather?appid=k4",
            "https://wx.example.invalid/weather?lat=1&appid=k5&appid=k6&units=metric"]
    from stratus.functions import json as js
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [r.r for r in df.select(js.redact_url(F.col("url")).alias("r")).collect()]
    assert got == [redact(u) for u in urls]


def test_only_a_single_json_object_is_one(spark):
    """Made-up bodies around one small object."""
    bodies = {'{"a": 1}': True, ' \n{"a": {"b": [1]}} ': True, "{}": True, '{"a": 1} junk': False, '{"a": 1}{"a": 2}': False, '{"a": 1}, null': False,
              "{'a': 1}": False, '{"a": NaN}': False, "[1]": False, "7": False, "": False, "{": False, None: False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.ok for r in rows.select("body", json.is_json_object(F.col("body")).alias("ok")).collect()} == bodies
