"""Loading landed NDJSON: bad lines, the per-load budget and new fields, against plain Python."""

import json
import os
from datetime import datetime

import pytest

from stratus import schemas
from stratus.feeds import CURRENT, FEEDS
from stratus.operators import loads
from stratus.sources.catalog import SchemaConflict, Workspace

TS_FORMATS = ("%Y-%m-%dT%H:%M:%S.%f", "%Y-%m-%d %H:%M:%S")


def _ts(v):
    for f in TS_FORMATS:
        try:
            return datetime.strptime(v, f)
        except ValueError:
            pass
    return None


def _fits(v, kind):
    if kind == "bigint":
        return isinstance(v, int) and not isinstance(v, bool)
    if kind == "double":
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    if kind == "string":
        return isinstance(v, str)
    return isinstance(v, str) and _ts(v) is not None


def classify_line(line, feed):
    """(bad, new keys, typed row) for one line under the feed's fact columns."""
    fields = [(f.name, f.dataType.simpleString()) for f in schemas.struct(feed.fact_ddl).fields]
    try:
        doc = json.loads(line)
    except ValueError:
        return True, [], None
    if not isinstance(doc, dict):
        return True, [], None
    if any(doc.get(n) is not None and not _fits(doc[n], k) for n, k in fields):
        return True, [], None
    row = []
    for n, k in fields:
        v = doc.get(n)
        row.append(None if v is None else _ts(v) if k == "timestamp" else float(v) if k == "double" else v)
    known = {n for n, _ in fields}
    return False, sorted(k for k in doc if k not in known), row


def _lines(spark, tables_dir):
    return spark.read.parquet(os.path.join(tables_dir, "landed_lines.parquet"))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_bad_record_report_matches_plain_python(spark, request, folder):
    lines = _lines(spark, request.getfixturevalue(folder))
    got = {r.run_id: r for r in loads.bad_record_report(lines, FEEDS).collect()}
    want = {}
    for r in lines.collect():
        bad, keys, _ = classify_line(r.line, FEEDS[r.feed])
        w = want.setdefault(r.run_id, {"feed": r.feed, "lines": 0, "bad": 0, "new": set()})
        w["lines"] += 1
        w["bad"] += bad
        w["new"].update(keys)
    assert set(got) == set(want)
    for run, w in want.items():
        g = got[run]
        assert (g.feed, g.lines, g.bad_lines, g.loaded, list(g.new_fields)) == (
            w["feed"], w["lines"], w["bad"], w["bad"] <= 200, sorted(w["new"])), run


def _made_up_load(spark, run_id, good, bad):
    """Made-up landed lines for the test: ``good`` well-typed lines and ``bad`` lines with text in a
    numeric column, one extra field on the good lines."""
    ok = json.dumps({"id": 1, "name": "Test City", "main_temp": 20, "date_unix": "2025-06-03 04:00:00",
                     "datetime_extracted": "2025-06-03T04:10:00.000", "snow_3h": 0.5})
    broken = json.dumps({"id": "one", "main_temp": 20})
    rows = [(run_id, "current", f"data/current/{run_id}.json", i, ok) for i in range(good)]
    rows += [(run_id, "current", f"data/current/{run_id}.json", good + i, broken) for i in range(bad)]
    return spark.createDataFrame(rows, "run_id bigint, feed string, object_path string, line_no bigint, line string")


def test_append_never_changes_a_column_type(spark):
    ws = Workspace.create(spark, "test_schema_conflict")
    ws.append(spark.createDataFrame([(1, 2.0)], "id bigint, t double"), "facts")
    with pytest.raises(SchemaConflict):
        ws.append(spark.createDataFrame([("x", 2.0)], "id string, t double"), "facts")
    widened = ws.append(spark.createDataFrame([(2, 3.0, 1.5)], "id bigint, t double, extra double"), "facts")
    assert widened.dtypes == [("id", "bigint"), ("t", "double"), ("extra", "double")]
    assert sorted(tuple(r) for r in widened.collect()) == [(1, 2.0, None), (2, 3.0, 1.5)]


def _lines_of(spark, loads_):
    """Made-up loads of current objects: the lines of each run."""
    rows = [(run, "current", f"data/current/2025-06-03/{run}.json", line) for run, lines in loads_.items() for line in lines]
    return spark.createDataFrame(rows, "run_id bigint, feed string, object_path string, line string")


MISTYPED = ['{"name": 7}', '{"name": true}', '{"name": {"a": 1}}', '{"name": ["x"]}', '{"date_unix": 1748900000}', '{"date_unix": "soon"}', '{"date_unix": "2025-13-03 04:00:00"}',
            '{"main_temp": "NaN"}', '{"main_temp": "5"}', '{"visibility": "5"}', '{"visibility": 5.5}', '{"name": "a"} x', "{'name': 'a'}", '["name"]', "", "null"]
FINE = ['{"name": "7", "main_temp": 5}', '{"name": null}', "{}", '{"date_unix": "2025-06-03T04:00:00.000", "sunset": "2025-06-03 04:00:00"}']


def test_values_of_the_wrong_json_type_make_a_line_bad(spark):
    found = loads.classify_lines(_lines_of(spark, {1: MISTYPED + FINE}), CURRENT).select("line", "bad").collect()
    assert {r.line for r in found if r.bad} == set(MISTYPED) and {r.line for r in found if not r.bad} == set(FINE)
