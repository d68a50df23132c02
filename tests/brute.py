"""Plain-Python restatements of ingest and load rules, used as independent checks."""

from __future__ import annotations

import json
import math
from datetime import datetime, timezone

import pandas as pd

LONG, DOUBLE, STRING = "long", "double", "string"


def typed(v, kind):
    if v is None:
        return None
    if kind == LONG:
        return v if isinstance(v, int) and not isinstance(v, bool) else None
    if kind == DOUBLE:
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    return v if isinstance(v, str) else None


def path(doc, *keys):
    for k in keys:
        if not isinstance(doc, dict):
            return None
        doc = doc.get(k)
    return doc


def ts(v):
    v = typed(v, LONG)
    return None if v is None else datetime.fromtimestamp(v, timezone.utc).replace(tzinfo=None)


def parse_object(body):
    if body is None:
        return None
    try:
        d = json.loads(body)
    except ValueError:
        return None
    return d if isinstance(d, dict) else None


def unique_requests(tables_dir, name):
    df = pd.read_parquet(f"{tables_dir}/{name}.parquet")
    return df.drop_duplicates("request_id")


def outcome(row, required):
    if pd.isna(row.status):
        return "transport_error", None
    if row.status != 200:
        return "http_error", None
    d = parse_object(row.body)
    if d is None:
        return "bad_body", None
    for key in required:
        v = d.get(key)
        if v is None or (key in ("weather", "list") and not isinstance(v, list)) or (
                key == "city" and not isinstance(v, dict)):
            return "missing_array", d
    return "ok", d


CURRENT_FIELDS = [
    ("base", ("base",), STRING), ("visibility", ("visibility",), LONG), ("date_unix", ("dt",), "ts"),
    ("timezone", ("timezone",), LONG), ("id", ("id",), LONG), ("name", ("name",), STRING),
    ("cod", ("cod",), LONG), ("longitude", ("coord", "lon"), DOUBLE), ("latitude", ("coord", "lat"), DOUBLE),
    ("main_temp", ("main", "temp"), DOUBLE), ("main_feels_like", ("main", "feels_like"), DOUBLE),
    ("main_temp_min", ("main", "temp_min"), DOUBLE), ("main_temp_max", ("main", "temp_max"), DOUBLE),
    ("main_pressure", ("main", "pressure"), LONG), ("main_humidity", ("main", "humidity"), LONG),
    ("wind_speed", ("wind", "speed"), DOUBLE), ("wind_direction", ("wind", "deg"), LONG),
    ("wind_gust", ("wind", "gust"), DOUBLE), ("clouds_all", ("clouds", "all"), LONG),
    ("sys_type", ("sys", "type"), LONG), ("sys_id", ("sys", "id"), LONG),
    ("country", ("sys", "country"), STRING), ("sunrise", ("sys", "sunrise"), "ts"),
    ("sunset", ("sys", "sunset"), "ts"),
]


def value(doc, keys, kind):
    v = path(doc, *keys)
    return ts(v) if kind == "ts" else typed(v, kind)


def condition(w):
    w = w if isinstance(w, dict) else {}
    return [typed(w.get("id"), LONG), typed(w.get("main"), STRING),
            typed(w.get("description"), STRING), typed(w.get("icon"), STRING)]


def current_ingest(tables_dir):
    df = unique_requests(tables_dir, "current_responses")
    results = [(r, *outcome(r, ("weather",))) for r in df.itertuples()]
    bad_runs = {r.run_id for r, o, _ in results if o != "ok"}
    rows = []
    for r, o, d in results:
        if r.run_id in bad_runs:
            continue
        parent = [value(d, k, t) for _, k, t in CURRENT_FIELDS]
        for w in d["weather"]:
            rows.append(tuple(condition(w) + parent + [r.datetime_extracted.tz_convert(None).to_pydatetime()]))
    return rows


def norm(rows):
    def n(v):
        if isinstance(v, float) and math.isnan(v):
            return "NaN"
        if v is not None and not isinstance(v, (str, int, float, datetime)) and pd.isna(v):
            return None
        return v
    return sorted((tuple(n(v) for v in r) for r in rows), key=repr)


def text_ts(v):
    """A 'YYYY-MM-DD HH:MM:SS' text read as UTC; anything else gives None."""
    if not isinstance(v, str):
        return None
    try:
        return datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


SLOT_FIELDS = [
    ("date_unix", ("dt",), "ts"), ("date_text", ("dt_txt",), "text_ts"),
    ("visibility", ("visibility",), LONG), ("main_temp", ("main", "temp"), DOUBLE),
    ("main_feels_like", ("main", "feels_like"), DOUBLE), ("main_temp_min", ("main", "temp_min"), DOUBLE),
    ("main_temp_max", ("main", "temp_max"), DOUBLE), ("main_pressure", ("main", "pressure"), LONG),
    ("sea_level_pressure", ("main", "sea_level"), LONG), ("ground_level_pressure", ("main", "grnd_level"), LONG),
    ("main_humidity", ("main", "humidity"), LONG), ("main_temp_kf", ("main", "temp_kf"), DOUBLE),
    ("precipitation_probability", ("pop",), DOUBLE), ("clouds_all", ("clouds", "all"), LONG),
    ("rain_3h", ("rain", "3h"), DOUBLE), ("part_of_day", ("sys", "pod"), STRING),
    ("wind_speed", ("wind", "speed"), DOUBLE), ("wind_direction", ("wind", "deg"), LONG),
    ("wind_gust", ("wind", "gust"), DOUBLE),
]

CITY_FIELDS = [
    ("city", ("name",), STRING), ("latitude", ("coord", "lat"), DOUBLE), ("longitude", ("coord", "lon"), DOUBLE),
    ("country", ("country",), STRING), ("timezone", ("timezone",), LONG), ("sunrise", ("sunrise",), "ts"),
    ("sunset", ("sunset",), "ts"),
]


def forecast_ingest(tables_dir):
    df = unique_requests(tables_dir, "forecast_responses")
    results = [(r, *outcome(r, ("list", "city"))) for r in df.itertuples()]
    bad_runs = {r.run_id for r, o, _ in results if o != "ok"}
    rows = []
    for r, o, d in results:
        if r.run_id in bad_runs:
            continue
        city = [value(d["city"], k, t) for _, k, t in CITY_FIELDS]
        extracted = r.datetime_extracted.tz_convert(None).to_pydatetime()
        for slot in d["list"]:
            slot = slot if isinstance(slot, dict) else {}
            conditions = slot.get("weather")
            if not isinstance(conditions, list):
                continue
            fields = [text_ts(path(slot, *k)) if t == "text_ts" else value(slot, k, t) for _, k, t in SLOT_FIELDS]
            for w in conditions:
                rows.append(tuple(condition(w) + fields + city + [extracted]))
    return rows
