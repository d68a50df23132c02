"""Incremental versions of the ingest, the reports and the streaming analytics.

Every job follows one pattern.  A micro-batch is first stored, partitioned by a bucket (a UTC
date, or a hash bucket of the city id) and its batch id, so a replayed batch overwrites its own
earlier files.  Then the result is recomputed for exactly the buckets the batch touched, from
everything stored so far, and those buckets of the result are replaced.  No streaming state
expires, so late rows of any age count, and the final result equals a full recompute.

Each ``run_*`` job processes what has arrived and stops.  Called again with the same workspace
it resumes from its checkpoints and takes only the files that arrived since.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schemas
from stratus.feeds import CURRENT, FORECAST, Feed
from stratus.functions import json as js
from stratus.functions.time import is_rain, utc_date
from stratus.operators import reports, responses as rsp, sequences as seq, skill
from stratus.plans.load import append_facts
from stratus.sources.catalog import Workspace
from stratus.sources.tables import read_stream, read_table
from stratus.streaming.store import BatchStore, BucketedResult, in_buckets, run_available, stream_checkpoint, touched

ID_BUCKETS = 32  # hash buckets of city ids for per-city results


def id_bucket(c: str = "id"):
    return F.pmod(F.xxhash64(F.col(c)), F.lit(ID_BUCKETS)).cast("int")


class Job:
    """Folders and checkpoints of one incremental job inside a workspace."""

    def __init__(self, spark: SparkSession, ws: Workspace, name: str):
        self.spark, self.ws, self.name = spark, ws, name

    def store(self, part: str, bucket: str) -> BatchStore:
        return BatchStore(self.spark, self.ws.path(self.name, "store", part), bucket)

    def result(self, part: str, bucket: str) -> BucketedResult:
        return BucketedResult(self.spark, self.ws.path(self.name, "result", part), bucket)

    def run(self, stream: DataFrame, handler, source: str) -> None:
        run_available(stream, handler, stream_checkpoint(self.spark, f"{self.ws.database}/{self.name}/{source}"))


# --- ingest -------------------------------------------------------------------------------------

class IncrementalIngest(Job):
    """Responses stream in; a run's facts are in the workspace's fact table once all of its responses so far are ok.

    They have partitions of their own there, so a run that grew, or a batch that is played again, replaces
    them. A run whose later response fails is withdrawn, and its responses go to quarantine.

    The responses are stored by hash bucket of their run, so that a long backlog of small runs makes a few files and not
    a folder for each run.
    """

    def __init__(self, spark, ws, feed: Feed):
        super().__init__(spark, ws, f"incremental_{feed.name}_ingest")
        self.feed = feed
        self.responses = self.store("responses", "bucket")
        self.quarantine = self.result("quarantine", "run_id")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        safe = batch.withColumn("url", js.redact_url(F.col("url"))).withColumn(
            "error", js.redact_text(F.col("error")))
        self.responses.write(safe.withColumn("bucket", id_bucket("run_id")), batch_id)
        found = batch.select("run_id", id_bucket("run_id").alias("bucket")).distinct().collect()
        runs = [r.run_id for r in found]
        stored = self.responses.read(sorted({r.bucket for r in found})).drop("bucket").filter(in_buckets(F.col("run_id"), runs))
        t = rsp.with_run_status(rsp.classify(stored, self.feed))
        t = t.withColumn("run_ok", F.coalesce(F.col("run_ok"), F.lit(False)))
        ok = t.filter("run_ok").select("doc", "datetime_extracted", "run_id")
        append_facts(self.feed.flatten(ok).select(*self.feed.fact_columns(), "run_id"), self.feed, self.ws)
        failed = t.filter("not run_ok").select(F.col("run_id").cast("string").alias("value")).distinct()
        for r in self.ws.partition_values(self.feed.fact_table, "run_id").join(failed, "value").collect():
            self.ws.clear_part(self.feed.fact_table, "run_id", int(r.value))
        held = set(touched(t.filter("not run_ok"), "run_id"))
        if BatchStore(self.spark, self.quarantine.path, "run_id").exists():
            held |= set(touched(self.quarantine.read().filter(in_buckets(F.col("run_id"), runs)), "run_id"))
        self.quarantine.replace(rsp.quarantine_rows(t, self.feed).drop("body"), list(held))

    def output(self) -> DataFrame:
        return self.ws.table(self.feed.fact_table).select(*self.feed.fact_columns())


def _ingest(spark, tables_dir, feed: Feed, ws: Workspace | None = None) -> DataFrame:
    ws = ws or Workspace.create(spark, f"incremental_{feed.name}_ingest")
    job = IncrementalIngest(spark, ws, feed)
    job.run(read_stream(spark, tables_dir, f"{feed.name}_responses"), job.handle, "responses")
    return job.output()


def run_incremental_current_ingest(spark, tables_dir, ws: Workspace | None = None):
    return _ingest(spark, tables_dir, CURRENT, ws)


def run_incremental_forecast_ingest(spark, tables_dir, ws: Workspace | None = None):
    return _ingest(spark, tables_dir, FORECAST, ws)


# --- reports --------------------------------------------------------------------------------------

class IncrementalReports(Job):
    """Day/night summary and forecast-versus-observed comparison kept current per date.

    Of each batch only its exact sums per map point are stored, and a date's result is made from the sums of
    all batches. So a late batch, however old its dates, never leads back to the facts before it.
    """

    def __init__(self, spark, ws, cities: DataFrame):
        super().__init__(spark, ws, "incremental_reports")
        self.cities = cities
        self.forecasts = self.store("forecast", "date")
        self.observations = self.store("current", "date")
        self.daily = self.result("forecast_daily", "date")
        self.comparison = self.result("forecast_vs_current", "date")

    def on_forecast(self, batch: DataFrame, batch_id: int, compare: bool = True) -> None:
        self.forecasts.write(reports.forecast_sums(batch), batch_id)
        dates = touched(batch, utc_date("date_text"))
        daily = reports.forecast_daily_of(self.cities, self.forecasts.read(dates))
        self.daily.replace(daily, dates)
        if compare:
            self._compare(dates)

    def on_current(self, batch: DataFrame, batch_id: int) -> None:
        self.observations.write(reports.observed_sums(batch), batch_id)
        self._compare(touched(batch, utc_date("date_unix")))

    def _compare(self, dates: list) -> None:
        if not (self.observations.exists() and self.daily_exists()):
            return
        daily = self.daily.read().filter(in_buckets(F.col("date"), dates))
        out = reports.comparison_of(self.cities, self.observations.read(dates), daily)
        self.comparison.replace(out, dates)

    def daily_exists(self) -> bool:
        return BatchStore(self.spark, self.daily.path, "date").exists()


def run_incremental_forecast_daily(spark, tables_dir, ws: Workspace | None = None):
    ws = ws or Workspace.create(spark, "incremental_forecast_daily")
    job = IncrementalReports(spark, ws, read_table(spark, tables_dir, "target_cities"))
    job.run(read_stream(spark, tables_dir, "forecast_weather"),
            lambda b, i: job.on_forecast(b, i, compare=False), "forecast")
    return job.daily.read().select(*reports.DAILY_COLUMNS)


def run_incremental_forecast_vs_current(spark, tables_dir, ws: Workspace | None = None):
    ws = ws or Workspace.create(spark, "incremental_forecast_vs_current")
    job = IncrementalReports(spark, ws, read_table(spark, tables_dir, "target_cities"))
    job.run(read_stream(spark, tables_dir, "forecast_weather"), job.on_forecast, "forecast")
    job.run(read_stream(spark, tables_dir, "current_weather"), job.on_current, "current")
    return job.comparison.read().select(*reports.COMPARISON_COLUMNS)


# --- grouped streaming aggregates -------------------------------------------------------------

class PartialAggregate(Job):
    """Per-batch partial sums by key, combined over all batches for the buckets a batch touched."""

    def __init__(self, spark, ws, name, prepare, keys, partials, combine, bucket):
        super().__init__(spark, ws, name)
        self.prepare, self.keys, self.partials, self.combine, self.bucket = prepare, keys, partials, combine, bucket
        self.parts = self.store("partials", "bucket")
        self.out = self.result("result", "bucket")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.prepare(batch)
        self.parts.write(rows.groupBy(*self.keys).agg(*self.partials).withColumn("bucket", self.bucket()), batch_id)
        b = touched(rows, self.bucket())
        combined = self.parts.read(b).groupBy(*self.keys).agg(*self.combine[0]).select(*self.combine[1])
        self.out.replace(combined.withColumn("bucket", self.bucket()), b)

    def output(self) -> DataFrame:
        return self.out.read().drop("bucket")


def _sum(c):
    return F.sum(c).alias(c)


def _daily_observed(spark, ws):
    def prepare(b):
        return b.filter(F.col("id").isNotNull() & F.col("date_unix").isNotNull()).withColumn("date", utc_date("date_unix"))
    return PartialAggregate(
        spark, ws, "streaming_daily_observed", prepare, ["id", "date"],
        [F.count(F.lit(1)).alias("rows"), F.sum("main_temp").alias("t_sum"), F.count("main_temp").alias("t_n")],
        ([_sum("rows"), _sum("t_sum"), _sum("t_n")],
         ["id", "date", "rows", (F.col("t_sum") / F.col("t_n")).alias("mean_temp")]),
        lambda: F.col("date"))


def run_streaming_daily_observed(spark, tables_dir, ws: Workspace | None = None):
    ws = ws or Workspace.create(spark, "streaming_daily_observed")
    job = _daily_observed(spark, ws)
    job.run(read_stream(spark, tables_dir, "current_weather"), job.handle, "current")
    return job.output().select("id", "date", "rows", "mean_temp")


def _window_stats(keys, window):
    def prepare(b):
        return b.filter(F.col("date_unix").isNotNull()).withColumn("window_start", window(F.col("date_unix")))
    parts = [F.count(F.lit(1)).alias("rows"), F.min("main_temp").alias("min_temp"),
             F.max("main_temp").alias("max_temp"), F.sum("main_temp").alias("t_sum"),
             F.count("main_temp").alias("t_n")]
    combine = ([_sum("rows"), F.min("min_temp").alias("min_temp"), F.max("max_temp").alias("max_temp"),
                _sum("t_sum"), _sum("t_n")],
               [*keys, "rows", "min_temp", "max_temp", (F.col("t_sum") / F.col("t_n")).alias("mean_temp")])
    return prepare, parts, combine


def run_streaming_hourly_windows(spark, tables_dir, ws: Workspace | None = None):
    """Tumbling one-hour windows per city id; every late row still lands in its window."""
    ws = ws or Workspace.create(spark, "streaming_hourly_windows")
    keys = ["id", "window_start"]
    prep, parts, combine = _window_stats(keys, lambda t: F.window(t, "1 hour")["start"])

    def prepare(b):
        return prep(b.filter(F.col("id").isNotNull()))
    job = PartialAggregate(spark, ws, "streaming_hourly_windows", prepare, keys, parts, combine,
                           lambda: utc_date("window_start"))
    job.run(read_stream(spark, tables_dir, "current_weather"), job.handle, "current")
    return job.output().select(*keys, "rows", "min_temp", "max_temp", "mean_temp")


class SlidingMean(Job):
    """Six-hour windows sliding by one hour of forecast temperature per forecast point.

    Of each batch the sums per point and hour are stored, and a window adds up those of its six hours. So a row
    is stored once, not once for each window that it lies in.
    """

    HOURS = 6
    POINT = ["latitude", "longitude"]

    def __init__(self, spark, ws):
        super().__init__(spark, ws, "streaming_sliding_mean")
        self.hours = self.store("hours", "date")
        self.windows = self.result("windows", "date")

    def _first_start(self, time: str):
        return F.col(time) - F.expr(f"INTERVAL {self.HOURS - 1} HOURS")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("date_unix").isNotNull())
        rows = rows.withColumn("hour", F.date_trunc("hour", "date_unix"))
        self.hours.write(rows.groupBy(*self.POINT, "hour").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("main_temp").alias("t_sum"), F.count("main_temp").alias("t_n"))
            .withColumn("date", utc_date("hour")), batch_id)
        starts = touched(rows, F.explode(F.array(F.to_date(self._first_start("hour")), utc_date("hour"))))
        # Windows that start late on a date end on the next one.
        hours = self.hours.read(sorted({*starts, *[d + dt.timedelta(days=1) for d in starts if d < dt.date.max]})).drop("date")
        start = F.explode(F.sequence(self._first_start("hour"), F.col("hour"), F.expr("INTERVAL 1 HOUR")))
        sums = (hours.withColumn("window_start", start).filter(in_buckets(utc_date("window_start"), starts))
                .groupBy(*self.POINT, "window_start").agg(_sum("rows"), _sum("t_sum"), _sum("t_n")))
        self.windows.replace(sums.select(*self.POINT, "window_start", "rows", (F.col("t_sum") / F.col("t_n")).alias("mean_temp"),
                                         utc_date("window_start").alias("date")), starts)

    def output(self) -> DataFrame:
        return self.windows.read().select(*self.POINT, "window_start", "rows", "mean_temp")


def run_streaming_sliding_mean(spark, tables_dir, ws: Workspace | None = None):
    ws = ws or Workspace.create(spark, "streaming_sliding_mean")
    job = SlidingMean(spark, ws)
    job.run(read_stream(spark, tables_dir, "forecast_weather"), job.handle, "forecast")
    return job.output()


# --- responses ------------------------------------------------------------------------------------

class ResponseMonitor(Job):
    """Hourly request, failure and retry counts per feed; copies of a request count once.

    Each feed keeps its own store: batch ids count from zero in every stream, so a shared store
    would let one feed's batch overwrite the other's.
    """

    FEEDS = (CURRENT, FORECAST)

    def __init__(self, spark, ws):
        super().__init__(spark, ws, "streaming_response_monitor")
        self.requests = {f.name: self.store(f"requests_{f.name}", "date") for f in self.FEEDS}
        self.out = self.result("hourly", "date")

    def handle_for(self, feed: Feed):
        def handle(batch: DataFrame, batch_id: int) -> None:
            r = batch.select(
                F.lit(feed.service_path).alias("feed"), "request_id",
                F.date_trunc("hour", "datetime_extracted").alias("hour"),
                (F.col("status").isNull() | (F.col("status") != 200)).alias("failed"),
                (F.col("attempts") > 1).alias("retried"),
            ).withColumn("date", utc_date("hour"))
            self.requests[feed.name].write(r, batch_id)
            dates = touched(r, "date")
            stored = [s.read(dates) for s in self.requests.values() if s.exists()]
            per_hour = (reduce(DataFrame.unionByName, stored).dropDuplicates(["feed", "request_id"])
                        .groupBy("feed", "hour", "date").agg(
                            F.count(F.lit(1)).alias("requests"),
                            F.count(F.when(F.col("failed"), 1)).alias("failed"),
                            F.count(F.when(F.col("retried"), 1)).alias("retried")))
            self.out.replace(per_hour, dates)
        return handle


def run_streaming_response_monitor(spark, tables_dir, ws: Workspace | None = None):
    ws = ws or Workspace.create(spark, "streaming_response_monitor")
    job = ResponseMonitor(spark, ws)
    for feed in (CURRENT, FORECAST):
        job.run(read_stream(spark, tables_dir, f"{feed.name}_responses"), job.handle_for(feed), feed.name)
    return job.out.read().select("feed", "hour", "requests", "failed", "retried")


def run_streaming_dedup_responses(spark, tables_dir, ws: Workspace | None = None):
    """Each request once: streaming deduplication on (feed, request_id) into a file sink.

    The deduplication state keeps every key seen (no watermark), so a copy arriving in any later
    batch, or after a restart, is dropped; the file sink commits each batch exactly once.
    """
    ws = ws or Workspace.create(spark, "streaming_dedup_responses")
    outs = []
    for feed in (CURRENT, FORECAST):
        s = read_stream(spark, tables_dir, f"{feed.name}_responses").select(
            F.lit(feed.service_path).alias("feed"), *rsp.ENVELOPE).dropDuplicates(["feed", "request_id"])
        path = ws.path("streaming_dedup_responses", feed.name)
        q = (s.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", stream_checkpoint(spark, f"{ws.database}/dedup/{feed.name}"))
             .trigger(availableNow=True).start())
        q.awaitTermination()
        outs.append(spark.read.parquet(path))
    return reduce(DataFrame.unionByName, outs).select("feed", *rsp.ENVELOPE)


# --- latest state per city ----------------------------------------------------------------------

LATEST_COLUMNS = ["id", "name", "date_unix", "datetime_extracted", "main_temp", "main_humidity",
                  "wind_speed", "weather_main"]


def latest_rank():
    """Ordering of a city's rows: newest observation, newest poll, warmest, smallest condition id."""
    return F.struct(
        F.col("date_unix").alias("o1"), F.col("datetime_extracted").alias("o2"),
        F.col("main_temp").isNotNull().alias("o3"), F.col("main_temp").alias("o4"),
        F.col("weather_id").isNotNull().alias("o5"), (-F.col("weather_id")).alias("o6"),
        *[F.col(c).alias(c) for c in LATEST_COLUMNS if c != "id"],
        F.col("weather_id").alias("weather_id"),
    )


def latest_per_id(rows: DataFrame) -> DataFrame:
    """Each id's winning row; rows without an observation time never win."""
    win = rows.filter(F.col("id").isNotNull() & F.col("date_unix").isNotNull()).groupBy("id").agg(
        F.max(latest_rank()).alias("w"))
    return win.select("id", *[F.col("w")[c].alias(c) for c in LATEST_COLUMNS if c != "id"],
                      F.col("w")["weather_id"].alias("weather_id"))


class LatestObservation(Job):
    """The per-city latest-observation table, upserted from a stream or a batch."""

    def __init__(self, spark, ws, name="streaming_latest_observation"):
        super().__init__(spark, ws, name)
        self.table = self.result("latest", "bucket")

    def merge(self, batch: DataFrame) -> None:
        """Insert new ids and replace those the batch's latest row beats; idempotent."""
        incoming = latest_per_id(batch).withColumn("bucket", id_bucket())
        buckets = touched(incoming, "bucket")
        if BatchStore(self.spark, self.table.path, "bucket").exists():
            current = self.table.read().filter(in_buckets(F.col("bucket"), buckets))
            merged = latest_per_id(current.drop("bucket").unionByName(incoming.drop("bucket")))
            merged = merged.withColumn("bucket", id_bucket()).checkpoint()
        else:
            merged = incoming
        self.table.replace(merged, buckets)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.merge(batch)

    def output(self) -> DataFrame:
        return self.table.read().select(*LATEST_COLUMNS)


def run_streaming_latest_observation(spark, tables_dir, ws: Workspace | None = None):
    ws = ws or Workspace.create(spark, "streaming_latest_observation")
    job = LatestObservation(spark, ws)
    job.run(read_stream(spark, tables_dir, "current_weather"), job.handle, "current")
    return job.output()


# --- rain onsets -----------------------------------------------------------------------------------

class RainOnsets(Job):
    """Rainy times whose previous time at the same city was dry, with raise/retract alerts."""

    def __init__(self, spark, ws):
        super().__init__(spark, ws, "streaming_rain_onsets")
        self.times = self.store("times", "bucket")
        self.onsets = self.result("onsets", "bucket")
        self.alerts = self.store("alerts", "bucket")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("id").isNotNull() & F.col("date_unix").isNotNull())
        self.times.write(rows.groupBy("id", "date_unix").agg(F.bool_or(is_rain("weather_main")).alias("rainy"))
                         .withColumn("bucket", id_bucket()), batch_id)
        buckets = touched(rows, id_bucket())
        times = self.times.read(buckets).groupBy("id", "date_unix", "bucket").agg(F.bool_or("rainy").alias("rainy"))
        p = seq.with_previous(times, ["id"], ["date_unix"], ["rainy"], seq.day_bucket(F.col("date_unix")))
        new = p.filter(F.col("rainy") & ~F.coalesce(F.col("prev_rainy"), F.lit(False))).select("id", "date_unix", "bucket")
        if BatchStore(self.spark, self.onsets.path, "bucket").exists():
            old = self.onsets.read().filter(in_buckets(F.col("bucket"), buckets)).select(*new.columns).checkpoint()
        else:
            old = new.limit(0)
        new = new.checkpoint()
        changes = (new.exceptAll(old).withColumn("action", F.lit("raise"))
                   .unionByName(old.exceptAll(new).withColumn("action", F.lit("retract"))))
        self.alerts.write(changes, batch_id)
        self.onsets.replace(new, buckets)

    def output(self) -> DataFrame:
        return self.onsets.read().select("id", "date_unix")


def run_streaming_rain_onsets(spark, tables_dir, ws: Workspace | None = None):
    ws = ws or Workspace.create(spark, "streaming_rain_onsets")
    job = RainOnsets(spark, ws)
    job.run(read_stream(spark, tables_dir, "current_weather"), job.handle, "current")
    return job.output()


# --- forecast error -------------------------------------------------------------------------------

class ForecastError(Job):
    """Error by lead day from slot-observation pairs, refreshed per slot date as either side arrives."""

    def __init__(self, spark, ws):
        super().__init__(spark, ws, "streaming_forecast_error")
        self.slots = self.store("slots", "date")
        self.polls = self.store("polls", "date")
        self.sums = self.result("sums", "date")

    def on_forecast(self, batch: DataFrame, batch_id: int) -> None:
        s = batch.select(*schemas.slot_columns()).withColumn("date", utc_date("date_unix"))
        self.slots.write(s, batch_id)
        self._refresh(touched(s, "date"))

    def on_current(self, batch: DataFrame, batch_id: int) -> None:
        p = batch.select(*schemas.poll_columns()).withColumn("date", utc_date("date_unix"))
        self.polls.write(p, batch_id)
        days = touched(p, "date")
        self._refresh(sorted({d for d in days if d is not None}
                             | {d - dt.timedelta(days=1) for d in days if d is not None}))

    def _refresh(self, dates: list) -> None:
        dates = [d for d in dates if d is not None]  # rows without a time never pair
        if not dates or not (self.slots.exists() and self.polls.exists()):
            return
        later = sorted(set(dates) | {d + dt.timedelta(days=1) for d in dates})
        pairs = skill.temperature_pairs(self.slots.read(dates), self.polls.read(later))
        e = F.col("error")
        sums = pairs.groupBy(utc_date("date_unix").alias("date"),
                             F.floor(F.col("lead_seconds") / 86400).cast("int").alias("lead_day")).agg(
            F.count(F.lit(1)).alias("pairs"), F.sum(F.abs(e)).alias("abs_sum"), F.sum(e).alias("sum"),
            F.sum(e * e).alias("sq_sum"))
        self.sums.replace(sums, dates)

    def output(self) -> DataFrame:
        s = self.sums.read().groupBy("lead_day").agg(
            F.sum("pairs").alias("pairs"), F.sum("abs_sum").alias("a"), F.sum("sum").alias("b"),
            F.sum("sq_sum").alias("c"))
        return s.select("lead_day", "pairs", (F.col("a") / F.col("pairs")).alias("mae"),
                        (F.col("b") / F.col("pairs")).alias("bias"),
                        F.sqrt(F.col("c") / F.col("pairs")).alias("rmse"))


def run_streaming_forecast_error(spark, tables_dir, ws: Workspace | None = None):
    ws = ws or Workspace.create(spark, "streaming_forecast_error")
    job = ForecastError(spark, ws)
    job.run(read_stream(spark, tables_dir, "forecast_weather"), job.on_forecast, "forecast")
    job.run(read_stream(spark, tables_dir, "current_weather"), job.on_current, "current")
    return job.output()
