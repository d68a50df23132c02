"""Analytics jobs over the stored fact tables: each reads what it needs and returns a result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import forecasts, observations as obs, quality, sketches, skill
from stratus.session import ensure_utc
from stratus.sources.catalog import Workspace
from stratus.sources.tables import read_table


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "current_weather")


def _forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "forecast_weather")


def run_daily_observed_extremes(spark, tables_dir):
    return obs.daily_observed_extremes(_current(spark, tables_dir))


def run_feels_like_gap(spark, tables_dir):
    return obs.feels_like_gap(_current(spark, tables_dir))


def run_grid_daily_summary(spark, tables_dir):
    return obs.grid_daily_summary(_current(spark, tables_dir))


def run_country_date_rollup(spark, tables_dir):
    return obs.country_date_rollup(_current(spark, tables_dir))


def run_condition_pivot(spark, tables_dir):
    return obs.condition_pivot(_current(spark, tables_dir))


def run_condition_frequency(spark, tables_dir):
    return obs.condition_frequency(_current(spark, tables_dir))


def run_monthly_city_climate(spark, tables_dir):
    return obs.monthly_city_climate(_current(spark, tables_dir))


def run_humidity_temp_correlation(spark, tables_dir):
    return obs.humidity_temp_correlation(_current(spark, tables_dir))


def run_temperature_trend(spark, tables_dir):
    return obs.temperature_trend(_current(spark, tables_dir))


def run_rolling_7day_mean(spark, tables_dir):
    return obs.rolling_7day_mean(_current(spark, tables_dir))


def run_hottest_cities_daily(spark, tables_dir):
    return obs.hottest_cities_daily(_current(spark, tables_dir))


def run_wind_rose(spark, tables_dir):
    return obs.wind_rose(_current(spark, tables_dir))


def run_daylight_length(spark, tables_dir):
    return obs.daylight_length(_current(spark, tables_dir))


def run_stale_observations(spark, tables_dir):
    return obs.stale_observations(_current(spark, tables_dir))


def run_poll_delay_profile(spark, tables_dir):
    return obs.poll_delay_profile(_current(spark, tables_dir))


def run_temperature_anomalies(spark, tables_dir):
    return obs.temperature_anomalies(_current(spark, tables_dir))


def run_observation_gaps(spark, tables_dir):
    return obs.observation_gaps(_current(spark, tables_dir))


def run_poll_cadence(spark, tables_dir):
    return obs.poll_cadence(_current(spark, tables_dir))


def run_condition_transitions(spark, tables_dir):
    return obs.condition_transitions(_current(spark, tables_dir))


def run_rain_spells(spark, tables_dir):
    return obs.rain_spells(_current(spark, tables_dir))


def run_pressure_drop_alerts(spark, tables_dir):
    return obs.pressure_drop_alerts(_current(spark, tables_dir))


def run_hourly_gap_fill(spark, tables_dir):
    return obs.hourly_gap_fill(_current(spark, tables_dir))


def run_approx_distinct_cities_daily(spark, tables_dir):
    return sketches.approx_distinct_cities_daily(_current(spark, tables_dir))


def run_approx_temp_quantiles(spark, tables_dir):
    return sketches.approx_temp_quantiles(_current(spark, tables_dir))


def run_approx_heavy_cities(spark, tables_dir):
    return sketches.heavy_cities(_current(spark, tables_dir))


def run_audit_sample(spark, tables_dir):
    return sketches.audit_sample(_current(spark, tables_dir))


def run_latest_forecast_per_slot(spark, tables_dir):
    return forecasts.latest_forecast_per_slot(_forecast(spark, tables_dir))


def run_forecast_history(spark, tables_dir, ws: Workspace | None = None):
    """What was forecast for each slot at any earlier moment, stored as ``forecast_history``."""
    return (ws or Workspace.create(spark, "forecast_history")).overwrite(forecasts.forecast_history(_forecast(spark, tables_dir)), "forecast_history")


def run_forecast_vs_persistence(spark, tables_dir):
    """Whether forecasts beat the temperature last known when they were made, per whole day ahead."""
    return skill.forecast_vs_persistence(_temperature_pairs(spark, tables_dir), _current(spark, tables_dir))


def run_forecast_revisions(spark, tables_dir):
    return forecasts.forecast_revisions(_forecast(spark, tables_dir))


def run_rain_accumulation_daily(spark, tables_dir):
    return forecasts.rain_accumulation_daily(_forecast(spark, tables_dir))


def run_forecast_poll_completeness(spark, tables_dir):
    return forecasts.forecast_poll_completeness(_forecast(spark, tables_dir))


def _temperature_pairs(spark, tables_dir):
    return skill.temperature_pairs(_forecast(spark, tables_dir), _current(spark, tables_dir))


def _rain_pairs(spark, tables_dir):
    return skill.rain_pairs(_forecast(spark, tables_dir), _current(spark, tables_dir))


def run_forecast_error_by_lead(spark, tables_dir):
    return skill.forecast_error_by_lead(_temperature_pairs(spark, tables_dir))


def run_forecast_skill_by_point(spark, tables_dir):
    return skill.forecast_skill_by_point(_temperature_pairs(spark, tables_dir))


def run_forecast_skill_by_week(spark, tables_dir):
    return skill.forecast_skill_by_week(_temperature_pairs(spark, tables_dir))


def run_forecast_bias_by_local_hour(spark, tables_dir):
    return skill.forecast_bias_by_local_hour(_temperature_pairs(spark, tables_dir))


def run_rain_forecast_brier(spark, tables_dir):
    return skill.rain_forecast_brier(_rain_pairs(spark, tables_dir))


def run_pop_calibration(spark, tables_dir):
    return skill.pop_calibration(_rain_pairs(spark, tables_dir))


def run_duplicate_fact_report(spark, tables_dir):
    return quality.duplicate_summary(_current(spark, tables_dir), "current_weather").unionByName(
        quality.duplicate_summary(_forecast(spark, tables_dir), "forecast_weather"))


def run_value_range_check(spark, tables_dir):
    """Violations per table and rule; violating rows are written to a quarantine table."""
    ws = Workspace.create(spark, "value_range_check")
    v = quality.range_violations(_current(spark, tables_dir), "current_weather").select(
        "table_name", "rule", F.to_json(F.struct("*")).alias("row"))
    v = v.unionByName(quality.range_violations(_forecast(spark, tables_dir), "forecast_weather").select(
        "table_name", "rule", F.to_json(F.struct("*")).alias("row")))
    stored = ws.overwrite(v, "range_quarantine")
    return quality.range_counts(stored, ["current_weather", "forecast_weather"])


def run_deduplicate_current_facts(spark, tables_dir):
    """Distinct current facts, written as a new table; the source is left unchanged."""
    ws = Workspace.create(spark, "deduplicate_current_facts")
    return ws.overwrite(quality.deduplicate(_current(spark, tables_dir)), "current_weather_distinct")


def run_unmatched_facts(spark, tables_dir):
    return quality.unmatched_facts(
        read_table(spark, tables_dir, "target_cities"),
        {"current": _current(spark, tables_dir), "forecast": _forecast(spark, tables_dir)})
