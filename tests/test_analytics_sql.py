"""Every analytics job against its reference SQL, on the sf0.01 tables and on the odd tables."""

import pytest
from oracle import assert_matches

from stratus.operators import forecasts_sql, locations_sql, observations_sql, quality_sql, skill_sql
from stratus.plans import analytics, locations

CASES = {
    observations_sql: (analytics, """daily_observed_extremes feels_like_gap grid_daily_summary
        country_date_rollup condition_pivot condition_frequency monthly_city_climate
        humidity_temp_correlation temperature_trend rolling_7day_mean hottest_cities_daily wind_rose
        daylight_length stale_observations poll_delay_profile temperature_anomalies observation_gaps
        poll_cadence condition_transitions rain_spells pressure_drop_alerts hourly_gap_fill"""),
    forecasts_sql: (analytics, """latest_forecast_per_slot forecast_revisions rain_accumulation_daily
        forecast_poll_completeness forecast_history"""),
    skill_sql: (analytics, """forecast_error_by_lead forecast_skill_by_point forecast_skill_by_week
        forecast_bias_by_local_hour
        rain_forecast_brier pop_calibration forecast_vs_persistence"""),
    quality_sql: (analytics, "duplicate_fact_report value_range_check unmatched_facts"),
    locations_sql: (locations, "location_validation location_limit request_urls ambiguous_location_points"),
}
PARAMS = [(m, jobs, n) for m, (jobs, names) in CASES.items() for n in names.split()]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("sql_module,jobs,name", PARAMS, ids=[p[2] for p in PARAMS])
def test_job_matches_sql(spark, request, folder, sql_module, jobs, name):
    tables = request.getfixturevalue(folder)
    df = getattr(jobs, f"run_{name}")(spark, tables)
    assert_matches(df, tables, getattr(sql_module, f"{name.upper()}_SQL"))
