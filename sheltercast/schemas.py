"""Declared input layouts and output column orders.

These are the only places that know the occupancy vocabulary; operators take
column names as arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Occupancy extract, one row per program and night, in publisher order.
OCCUPANCY_SCHEMA = T.StructType(
    [
        T.StructField("x_id", T.LongType()),
        T.StructField("occupancy_date", T.DateType()),
        T.StructField("organization_id", T.LongType()),
        T.StructField("organization_name", T.StringType()),
        T.StructField("shelter_id", T.LongType()),
        T.StructField("shelter_group", T.StringType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("location_address", T.StringType()),
        T.StructField("location_postal_code", T.StringType()),
        T.StructField("location_city", T.StringType()),
        T.StructField("location_province", T.StringType()),
        T.StructField("program_id", T.LongType()),
        T.StructField("program_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("program_model", T.StringType()),
        T.StructField("overnight_service_type", T.StringType()),
        T.StructField("program_area", T.StringType()),
        T.StructField("service_user_count", T.LongType()),
        T.StructField("capacity_type", T.StringType()),
        T.StructField("capacity_actual_bed", T.LongType()),
        T.StructField("capacity_funding_bed", T.LongType()),
        T.StructField("occupied_beds", T.LongType()),
        T.StructField("unoccupied_beds", T.LongType()),
        T.StructField("unavailable_beds", T.LongType()),
        T.StructField("capacity_actual_room", T.LongType()),
        T.StructField("capacity_funding_room", T.LongType()),
        T.StructField("occupied_rooms", T.LongType()),
        T.StructField("unoccupied_rooms", T.LongType()),
        T.StructField("unavailable_rooms", T.LongType()),
        T.StructField("occupancy_rate_beds", T.DoubleType()),
        T.StructField("occupancy_rate_rooms", T.DoubleType()),
    ]
)

# Daily summary of one station, public daily-summary layout (33 columns).
WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("stn", T.StringType()),
        T.StructField("wban", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("year", T.StringType()),
        T.StructField("mo", T.StringType()),
        T.StructField("da", T.StringType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("count_temp", T.LongType()),
        T.StructField("dewp", T.DoubleType()),
        T.StructField("count_dewp", T.LongType()),
        T.StructField("slp", T.DoubleType()),
        T.StructField("count_slp", T.LongType()),
        T.StructField("stp", T.DoubleType()),
        T.StructField("count_stp", T.LongType()),
        T.StructField("visib", T.DoubleType()),
        T.StructField("count_visib", T.LongType()),
        T.StructField("wdsp", T.DoubleType()),
        T.StructField("count_wdsp", T.LongType()),
        T.StructField("mxpsd", T.DoubleType()),
        T.StructField("gust", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
        T.StructField("flag_max", T.StringType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("flag_min", T.StringType()),
        T.StructField("prcp", T.DoubleType()),
        T.StructField("flag_prcp", T.StringType()),
        T.StructField("sndp", T.DoubleType()),
        T.StructField("fog", T.StringType()),
        T.StructField("rain_drizzle", T.StringType()),
        T.StructField("snow_ice_pellets", T.StringType()),
        T.StructField("hail", T.StringType()),
        T.StructField("thunder", T.StringType()),
        T.StructField("tornado_funnel_cloud", T.StringType()),
    ]
)

# Prediction log: the columns the build relies on.  Other columns pass through.
PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("pkey", T.StringType()),
        T.StructField("occupancy_date", T.DateType()),
        T.StructField("pred_time", T.StringType()),
        T.StructField("pred_occupied", T.DoubleType()),
        T.StructField("pred_lower_80", T.DoubleType()),
        T.StructField("pred_upper_80", T.DoubleType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("horizon_day", T.LongType()),
    ]
)

# The five categorical occupancy columns that the dictionary encodes, in key order
# after the four natural ids.
CATEGORY_COLUMNS = (
    "sector",
    "program_model",
    "program_area",
    "overnight_service_type",
    "capacity_type",
)

# Bed and room columns merged into one measure each, in output order.
MEASURE_FAMILIES = (
    ("capacity_actual", "capacity_actual_bed", "capacity_actual_room"),
    ("capacity_funding", "capacity_funding_bed", "capacity_funding_room"),
    ("occupied", "occupied_beds", "occupied_rooms"),
    ("unoccupied", "unoccupied_beds", "unoccupied_rooms"),
    ("unavailable", "unavailable_beds", "unavailable_rooms"),
    ("occupancy_rate", "occupancy_rate_beds", "occupancy_rate_rooms"),
)

# The nine ids of the entity key, in key order.
KEY_ID_COLUMNS = (
    "organization_id",
    "shelter_id",
    "location_id",
    "program_id",
    "sector_id",
    "program_model_id",
    "program_area_id",
    "overnight_service_type_id",
    "capacity_type_id",
)

# Descriptive attributes carried by every flagged row, in output order.
ATTRIBUTE_COLUMNS = (
    "organization_id",
    "organization_name",
    "shelter_id",
    "shelter_group",
    "location_id",
    "location_name",
    "location_address",
    "location_postal_code",
    "location_city",
    "location_province",
    "program_id",
    "program_name",
    "sector_id",
    "sector",
    "program_model_id",
    "program_model",
    "overnight_service_type_id",
    "overnight_service_type",
    "program_area_id",
    "program_area",
    "capacity_type_id",
    "capacity_type",
)

CLEAN_COLUMNS = tuple(f.name for f in OCCUPANCY_SCHEMA.fields[:20]) + tuple(
    m[0] for m in MEASURE_FAMILIES
)

DICTIONARY_COLUMNS = ("value", "name", "id") + tuple(f"{c}_id" for c in CATEGORY_COLUMNS)

FLAGGED_COLUMNS = (
    ("x_id", "occupancy_date", "year_date", "pkey")
    + ATTRIBUTE_COLUMNS
    + (
        "service_user_count",
        "capacity_actual",
        "capacity_funding",
        "occupied",
        "unavailable",
        "occupancy_rate",
        "days_open",
        "days_open_pct",
        "model_cohort",
        "model_cohort_adj",
    )
)

TEMPERATURE_COLUMNS = ("temp_min", "temp_max", "temp_avg")
# Stands for a missing temperature in the weather extracts.
MISSING_TEMPERATURE = 9999.9

WEATHER_INTEGRATED_COLUMNS = FLAGGED_COLUMNS + TEMPERATURE_COLUMNS

TRAILING_AVERAGE_COLUMNS = (
    "avg_capacity_actual_l7d",
    "avg_occupied_l7d",
    "avg_occupancy_rate_l7d",
)

FORECAST_FEATURE_COLUMNS = (
    ("occupancy_date", "pkey") + ATTRIBUTE_COLUMNS + TRAILING_AVERAGE_COLUMNS
)
