"""Building energy consumption: from raw meter readings and weather reports to validated models and forecasts."""

from fitloom.plans.energy.faults import (
    energy_clean_training_table,
    energy_zero_cleanup,
    meter_reading_spikes,
    zero_run_lengths,
)
from fitloom.plans.energy.ingest import compact_energy_exports
from fitloom.plans.energy.profiles import (
    approx_reading_quantiles,
    building_register_coverage,
    building_size_outliers,
    energy_site_hour_profile,
    meter_coverage,
    top_readings,
    weather_correlations,
    weather_site_density,
)
from fitloom.plans.energy.sampling import (
    blocked_time_folds,
    sample_readings,
    split_readings_by_building,
)
from fitloom.plans.energy.series import (
    meter_series_repair,
    per_series_temperature_model,
    stream_reading_merge,
    stream_request_scoring,
)

__all__ = [
    "approx_reading_quantiles",
    "blocked_time_folds",
    "building_register_coverage",
    "building_size_outliers",
    "compact_energy_exports",
    "energy_clean_training_table",
    "energy_site_hour_profile",
    "energy_zero_cleanup",
    "meter_coverage",
    "meter_reading_spikes",
    "meter_series_repair",
    "per_series_temperature_model",
    "sample_readings",
    "split_readings_by_building",
    "stream_reading_merge",
    "stream_request_scoring",
    "top_readings",
    "weather_correlations",
    "weather_site_density",
    "zero_run_lengths",
]
