"""Streaming and incremental jobs: files arrive in several batches, out of time order, the job is
stopped and resumed, and the final result must equal the batch result over the whole tables."""

import glob
import os
import shutil

import pytest
from oracle import assert_matches
from pyspark.sql import functions as F

from stratus.feeds import CURRENT
from stratus.operators import reports, skill_sql
from stratus.session import checkpoint_root
from stratus.sources.catalog import Workspace
from stratus.sources.tables import read_stream_folder
from stratus.streaming import jobs as J
from stratus.streaming import streaming_sql as S
from stratus.streaming.store import BatchStore

FILES = 5  # files each streamed table is cut into
FIRST = 2  # files present before the first stop


def _cut(spark, src_dir, name, staging):
    """Write a table as FILES files with rows spread at random, so copies and late rows land in
    different files, and return the file paths in arrival order."""
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    df = df.withColumn("_f", (F.rand(11) * FILES).cast("int")).cache()
    paths = []
    for i in range(FILES):
        out = os.path.join(staging, name, str(i))
        df.filter(F.col("_f") == i).drop("_f").coalesce(1).write.parquet(out)
        paths.append(glob.glob(os.path.join(out, "part-*.parquet"))[0])
    df.unpersist()
    return paths


def _stream_dir(spark, src_dir, streamed, scratch):
    """A tables folder whose streamed tables are folders holding the first FIRST files; the
    returned callable releases the rest."""
    tables = os.path.join(scratch, "tables")
    os.makedirs(tables)
    pending = []
    for path in glob.glob(os.path.join(src_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        if name in streamed:
            files = _cut(spark, src_dir, name, os.path.join(scratch, "staging"))
            folder = os.path.join(tables, f"{name}.parquet")
            os.makedirs(folder)
            for i, f in enumerate(files):
                target = os.path.join(folder, f"part-{i:03d}.parquet")
                if i < FIRST:
                    shutil.copy(f, target)
                else:
                    pending.append((f, target))
        elif name in ("target_cities",):
            shutil.copy(path, os.path.join(tables, os.path.basename(path)))

    def release():
        for f, target in pending:
            shutil.copy(f, target)
    return tables, release


SQL_CASES = {
    "daily_observed": (J.run_streaming_daily_observed, ["current_weather"], S.DAILY_OBSERVED_SQL),
    "hourly_windows": (J.run_streaming_hourly_windows, ["current_weather"], S.HOURLY_WINDOWS_SQL),
    "sliding_mean": (J.run_streaming_sliding_mean, ["forecast_weather"], S.SLIDING_MEAN_SQL),
    "response_monitor": (J.run_streaming_response_monitor, ["current_responses", "forecast_responses"],
                         S.RESPONSE_MONITOR_SQL),
    "dedup_responses": (J.run_streaming_dedup_responses, ["current_responses", "forecast_responses"],
                        S.DEDUP_RESPONSES_SQL),
    "latest_observation": (J.run_streaming_latest_observation, ["current_weather"], S.LATEST_OBSERVATION_SQL),
    "rain_onsets": (J.run_streaming_rain_onsets, ["current_weather"], S.RAIN_ONSETS_SQL),
    "forecast_error": (J.run_streaming_forecast_error, ["forecast_weather", "current_weather"],
                       skill_sql.FORECAST_ERROR_BY_LEAD_SQL),
    "incremental_forecast_daily": (J.run_incremental_forecast_daily, ["forecast_weather"],
                                   reports.FORECAST_DAILY_SQL),
    "incremental_forecast_vs_current": (J.run_incremental_forecast_vs_current,
                                        ["forecast_weather", "current_weather"], reports.FORECAST_VS_CURRENT_SQL),
}


@pytest.mark.parametrize("case", sorted(SQL_CASES))
def test_stream_with_restart_equals_batch_sql(spark, odd, scratch, case):
    job, streamed, sql = SQL_CASES[case]
    tables, release = _stream_dir(spark, odd, streamed, scratch)
    ws = Workspace.create(spark, f"test_{case}")
    job(spark, tables, ws)
    release()
    assert_matches(job(spark, tables, ws), odd, sql)


def test_replayed_batches_change_nothing(spark, odd, scratch):
    rows = spark.read.parquet(os.path.join(odd, "current_weather.parquet"))
    first, second = rows.randomSplit([0.5, 0.5], seed=5)
    ws = Workspace.create(spark, "test_replay")
    daily = J._daily_observed(spark, ws)
    latest = J.LatestObservation(spark, ws)
    for batch_id, batch in [(0, first), (1, second), (1, second), (0, first)]:
        daily.handle(batch, batch_id)
        latest.handle(batch, batch_id)
    assert_matches(daily.output().select("id", "date", "rows", "mean_temp"), odd, S.DAILY_OBSERVED_SQL)
    assert_matches(latest.output(), odd, S.LATEST_OBSERVATION_SQL)


def test_file_stream_reads_a_folder_in_arrival_order(spark, odd, scratch):
    tables, release = _stream_dir(spark, odd, ["current_weather"], scratch)
    schema = spark.read.parquet(os.path.join(odd, "current_weather.parquet")).schema
    release()
    stream = read_stream_folder(spark, os.path.join(tables, "current_weather.parquet"), schema)
    seen = []
    q = stream.writeStream.foreachBatch(lambda b, i: seen.append((i, b.count()))).trigger(availableNow=True).option(
        "checkpointLocation", os.path.join(scratch, "ck")).start()
    q.awaitTermination()
    assert len(seen) == FILES
    assert sum(n for _, n in seen) == rows_of(spark, odd, "current_weather")


def rows_of(spark, d, name):
    return spark.read.parquet(os.path.join(d, f"{name}.parquet")).count()


BACKLOG_CASES = {
    "forecast_error": (J.run_streaming_forecast_error, ["forecast_weather", "current_weather"]),
    "rain_onsets": (J.run_streaming_rain_onsets, ["current_weather"]),
    "dedup_responses": (J.run_streaming_dedup_responses, ["current_responses", "forecast_responses"]),
    "incremental_forecast_daily": (J.run_incremental_forecast_daily, ["forecast_weather"]),
    "hourly_windows": (J.run_streaming_hourly_windows, ["current_weather"]),
    "daily_observed": (J.run_streaming_daily_observed, ["current_weather"]),
}


@pytest.mark.parametrize("case", BACKLOG_CASES)
def test_backlog_refreshes_results_once(spark, odd, scratch, case):
    job, streamed = BACKLOG_CASES[case]
    tables, release = _stream_dir(spark, odd, streamed, scratch)
    release()
    ws = Workspace.create(spark, f"test_backlog_{case}")
    job(spark, tables, ws)
    batches = glob.glob(f"{checkpoint_root(spark)}/streams/{ws.database}/*/*/commits/*".removeprefix("file:"))
    assert len(batches) == len(streamed)


def test_sliding_windows_store_a_row_once_and_reach_over_midnight(spark):
    """Made-up forecasts of one point, in two batches: each row is in six windows, the first of them the day before."""
    def batch(*rows):
        return spark.createDataFrame(rows, "latitude double, longitude double, time string, main_temp double").withColumn(
            "date_unix", F.to_timestamp("time"))
    job = J.SlidingMean(spark, Workspace.create(spark, "test_sliding"))
    late = batch((1.0, 2.0, "2025-06-01 23:30:00", 30.0))
    for batch_id, b in [(0, batch((1.0, 2.0, "2025-06-02 00:10:00", 10.0), (1.0, 2.0, "2025-06-02 00:50:00", None))), (1, late), (1, late)]:
        job.handle(b, batch_id)
    assert job.hours.read().count() == 2
    got = {r.window_start.isoformat(" ", "hours"): (r.rows, r.mean_temp) for r in job.output().withColumn(
        "window_start", F.col("window_start").cast("timestamp_ntz")).collect()}
    both = {f"2025-06-01 {h}": (3, 20.0) for h in range(19, 24)}
    assert got == {"2025-06-01 18": (1, 30.0), **both, "2025-06-02 00": (2, 10.0)}


def test_a_stored_bucket_has_few_files(spark, scratch):
    """Rows of two dates, made up and spread over 16 tasks, don't leave a file from every task for each date."""
    rows = spark.range(0, 1600, 1, 16).select("id", F.date_add(F.lit("2025-06-01").cast("date"), (F.col("id") % 2).cast("int")).alias("date"))
    store = BatchStore(spark, os.path.join(scratch, "store"), "date")
    store.write(rows, 0)
    assert store.read().count() == 1600
    assert len(glob.glob(os.path.join(scratch, "store", "date=*", "batch_id=*", "part-*.parquet"))) == 2


def test_many_small_runs_make_few_files_and_only_failed_ones_are_held(spark):
    """Made-up responses of 200 runs, one each; every 50th run fails, and a later response makes run 7 fail too."""
    def batch(runs, first, status):
        return runs.select(
            (F.col("id") + first).alias("request_id"), F.col("id").alias("run_id"), F.lit("Town").alias("Name"), F.lit("u").alias("url"),
            F.to_timestamp(F.lit("2025-06-01 00:00:00")).alias("datetime_extracted"), status.cast("int").alias("status"),
            F.lit('{"weather":[{"id":500,"main":"Rain"}],"dt":1748736000,"id":1,"name":"Town"}').alias("body"),
            F.lit(None).cast("string").alias("error"), F.lit(1).alias("attempts"))
    ws = Workspace.create(spark, "test_many_runs")
    job = J.IncrementalIngest(spark, ws, CURRENT)
    job.handle(batch(spark.range(200), 0, F.when(F.col("id") % 50 == 0, 500).otherwise(200)), 0)
    assert job.output().count() == 196
    assert len(glob.glob(f"{job.responses.path}/**/part-*.parquet".removeprefix("file:"), recursive=True)) <= J.ID_BUCKETS
    assert len(glob.glob(f"{job.quarantine.path}/run_id=*".removeprefix("file:"))) == 4
    late = batch(spark.range(7, 9), 1000, F.when(F.col("id") == 7, 500).otherwise(200))
    for _ in range(2):
        job.handle(late, 1)
        assert job.output().count() == 196  # run 7 is withdrawn, run 8 has a second row
        assert sorted(r.run_id for r in job.quarantine.read().select("run_id").collect()) == [0, 7, 7, 50, 100, 150]
