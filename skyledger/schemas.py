"""Explicit Spark DDL schemas for every table read or written. Schema inference is never used."""

STATION_DAY = ["station_id", "observation_date"]
CITY_DAY = ["city", "observation_date"]
MART_KEY = ["city", "station_id", "station_name", "observation_date"]
OBSERVATION_FIELDS = [
    "station_id",
    "obs_date",
    "element",
    "obs_value",
    "mflag",
    "qflag",
    "sflag",
    "obs_time",
]

# Landing zone inputs.
TEXT_LINES = "line string"
OBSERVATION_LINES = "file_name string, line_no bigint, line string"
LANDED_FILES = "file_name string, size_bytes bigint, landed_at timestamp_ntz"

# Raw layer.
RAW_OBSERVATIONS = (
    "station_id string, obs_date date, element string, obs_value bigint, mflag string, "
    "qflag string, sflag string, obs_time string, received_at timestamp_ntz"
)
STORED_OBSERVATIONS = f"{RAW_OBSERVATIONS}, origin string"
RAW_STATIONS = (
    "station_id string, latitude string, longitude string, elevation string, state string, "
    "station_name string, gsn_flag string, hcn_crn_flag string, wmo_id string"
)
RAW_INVENTORY = (
    "station_id string, latitude string, longitude string, element string, "
    "first_year string, last_year string"
)
RAW_COUNTRIES = "country_code string, country_name string"
CONFIGURED_STATIONS = "city string, station_id string"
ELEMENT_METADATA = (
    "element string, description string, scale_factor double, unit string"
)
QUALITY_FLAG_METADATA = "quality_flag string, description string"

# Staging and mart models.
READINGS = (
    "station_id string, observation_date date, element string, raw_value int, "
    "measurement_flag string, quality_flag string, source_flag string, observation_time string"
)
MART = (
    "city string, station_id string, station_name string, observation_date date, "
    "tmax_c double, tmin_c double, tavg_c double, precipitation_mm double, snowfall_mm double, "
    "snow_depth_mm double, avg_wind_speed_ms double"
)

# Narrative generation.
NARRATIVES = (
    "city string, station_id string, observation_date date, narrative string, "
    "model_name string, generated_at timestamp_ntz"
)
MODEL_REPLIES = (
    "call_id bigint, model_name string, replied_at timestamp_ntz, "
    "requested array<struct<city: string, station_id: string, observation_date: date>>, "
    "reply string, error_text string"
)

# Rejected and quarantined records, and reports.
REJECTED_LINES = "file_name string, line string, reason string"
QUARANTINED_ROWS = "source string, reason string, record string"
REJECTED_REPLIES = (
    "call_id bigint, item_no int, model_name string, reason string, "
    "station_id string, date_text string"
)
REMOVED_NARRATIVES = f"{NARRATIVES}, reason string, copies bigint"
WITHHELD_NARRATIVES = f"{NARRATIVES}, reasons array<string>"
DAILY_REPORTS = (
    f"{MART}, narrative string, model_name string, generated_at timestamp_ntz, origin string, "
    "withheld_count bigint"
)
QUALITY_REPORT = "model_name string, check_name string, column_name string, failures bigint, passed boolean"
RUN_STEPS = "step_no int, step_name string, status string, item_count bigint"
COVERAGE_SKETCHES = "element string, year int, reading_count bigint, stations binary, station_dates binary"

# Tables maintained by streaming jobs.
LOADED_FILES = (
    "file_name string, loaded_count bigint, rejected_count bigint, skipped_count bigint, "
    "first_date date, last_date date"
)
LIVE_MART = f"{MART}, last_received_at timestamp_ntz"
FEED_QUALITY = (
    "arrival_date date, source_flag string, reading_count bigint, flagged_count bigint, "
    "unusable_count bigint, out_of_range_count bigint, late_count bigint, max_delay_days int"
)
LATEST_CONDITIONS = (
    "station_id string, element string, observation_date date, received_at timestamp_ntz, "
    "normalized_value double, unit string"
)
LAST_ARRIVALS = "station_id string, last_received_at timestamp_ntz"
SILENCES = "station_id string, silent_since timestamp_ntz, resumed_at timestamp_ntz, silent_hours double"
