"""Schemas for archive observations, live readings and the input tables."""

from collections.abc import Iterable
from typing import NamedTuple


class CsvColumn(NamedTuple):
    """Mapping from a city CSV header to its target column name and type."""

    header: str
    name: str
    type: str


# Headers of the city CSV files. Units don't map consistently to name suffixes, so each is listed explicitly.
CSV_COLUMNS = (
    CsvColumn("time", "time", "timestamp_ntz"),
    CsvColumn("temperature_2m (°C)", "temperature_2m_c", "double"),
    CsvColumn("relative_humidity_2m (%)", "relative_humidity_2m_percent", "int"),
    CsvColumn("dew_point_2m (°C)", "dew_point_2m_c", "double"),
    CsvColumn("apparent_temperature (°C)", "apparent_temperature_c", "double"),
    CsvColumn("cloud_cover (%)", "cloud_cover_percent", "int"),
    CsvColumn("cloud_cover_low (%)", "cloud_cover_low_percent", "int"),
    CsvColumn("cloud_cover_mid (%)", "cloud_cover_mid_percent", "int"),
    CsvColumn("cloud_cover_high (%)", "cloud_cover_high_percent", "int"),
    CsvColumn("wind_direction_10m (°)", "wind_direction_10m", "int"),
    CsvColumn("wind_direction_100m (°)", "wind_direction_100m", "int"),
    CsvColumn(
        "soil_temperature_0_to_7cm (°C)", "soil_temperature_0_to_7cm_c", "double"
    ),
    CsvColumn(
        "soil_temperature_7_to_28cm (°C)", "soil_temperature_7_to_28cm_c", "double"
    ),
    CsvColumn(
        "soil_temperature_28_to_100cm (°C)", "soil_temperature_28_to_100cm_c", "double"
    ),
    CsvColumn(
        "soil_temperature_100_to_255cm (°C)",
        "soil_temperature_100_to_255cm_c",
        "double",
    ),
    CsvColumn("soil_moisture_0_to_7cm (m³/m³)", "soil_moisture_0_to_7cm", "double"),
    CsvColumn("soil_moisture_7_to_28cm (m³/m³)", "soil_moisture_7_to_28cm", "double"),
    CsvColumn(
        "soil_moisture_28_to_100cm (m³/m³)", "soil_moisture_28_to_100cm", "double"
    ),
    CsvColumn(
        "soil_moisture_100_to_255cm (m³/m³)", "soil_moisture_100_to_255cm", "double"
    ),
    CsvColumn("shortwave_radiation (W/m²)", "shortwave_radiation", "double"),
    CsvColumn("direct_radiation (W/m²)", "direct_radiation", "double"),
    CsvColumn("diffuse_radiation (W/m²)", "diffuse_radiation", "double"),
    CsvColumn("direct_normal_irradiance (W/m²)", "direct_normal_irradiance", "double"),
    CsvColumn("terrestrial_radiation (W/m²)", "terrestrial_radiation", "double"),
    CsvColumn(
        "shortwave_radiation_instant (W/m²)", "shortwave_radiation_instant", "double"
    ),
    CsvColumn("direct_radiation_instant (W/m²)", "direct_radiation_instant", "double"),
    CsvColumn(
        "diffuse_radiation_instant (W/m²)", "diffuse_radiation_instant", "double"
    ),
    CsvColumn(
        "direct_normal_irradiance_instant (W/m²)",
        "direct_normal_irradiance_instant",
        "double",
    ),
    CsvColumn(
        "terrestrial_radiation_instant (W/m²)",
        "terrestrial_radiation_instant",
        "double",
    ),
    CsvColumn("precipitation (mm)", "precipitation_mm", "double"),
    CsvColumn("rain (mm)", "rain_mm", "double"),
    CsvColumn("snowfall (cm)", "snowfall_cm", "double"),
    CsvColumn("snow_depth (m)", "snow_depth_m", "double"),
    CsvColumn("weather_code (wmo code)", "weather_code", "int"),
    CsvColumn("pressure_msl (hPa)", "pressure_msl_hpa", "double"),
    CsvColumn("surface_pressure (hPa)", "surface_pressure_hpa", "double"),
    CsvColumn(
        "et0_fao_evapotranspiration (mm)", "et0_fao_evapotranspiration", "double"
    ),
    CsvColumn("vapour_pressure_deficit (kPa)", "vapour_pressure_deficit_kpa", "double"),
    CsvColumn("wind_speed_10m (km/h)", "wind_speed_10m_kmh", "double"),
    CsvColumn("wind_speed_100m (km/h)", "wind_speed_100m_kmh", "double"),
    CsvColumn("wind_gusts_10m (km/h)", "wind_gusts_10m_kmh", "double"),
    CsvColumn("is_day ()", "is_day", "int"),
    CsvColumn("sunshine_duration (s)", "sunshine_duration_s", "double"),
)

UNUSED_CSV_COLUMNS = ("et0_fao_evapotranspiration",)
LOADED_COLUMNS = tuple(
    column for column in CSV_COLUMNS if column.name not in UNUSED_CSV_COLUMNS
)
MEASURES = tuple(column.name for column in LOADED_COLUMNS if column.name != "time")
OBSERVATION_COLUMNS = ("time", *MEASURES, "city")


class ReadingField(NamedTuple):
    """Mapping from a leaf field of a live JSON message to its flattened column name and type."""

    path: str
    name: str
    type: str


# Fields of the weather API response, in the order the API returns them.
READING_FIELDS = (
    ReadingField("location.name", "location_name", "string"),
    ReadingField("location.region", "region", "string"),
    ReadingField("location.country", "country", "string"),
    ReadingField("location.lat", "lat", "double"),
    ReadingField("location.lon", "lon", "double"),
    ReadingField("location.tz_id", "tz_id", "string"),
    ReadingField("location.localtime_epoch", "localtime_epoch", "bigint"),
    ReadingField("location.localtime", "localtime", "string"),
    ReadingField("current.last_updated_epoch", "last_updated_epoch", "bigint"),
    ReadingField("current.last_updated", "last_updated", "string"),
    ReadingField("current.temp_c", "temp_c", "double"),
    ReadingField("current.temp_f", "temp_f", "double"),
    ReadingField("current.is_day", "is_day", "int"),
    ReadingField("current.condition.text", "condition_text", "string"),
    ReadingField("current.condition.icon", "condition_icon", "string"),
    ReadingField("current.condition.code", "condition_code", "int"),
    ReadingField("current.wind_mph", "wind_mph", "double"),
    ReadingField("current.wind_kph", "wind_kph", "double"),
    ReadingField("current.wind_degree", "wind_degree", "int"),
    ReadingField("current.wind_dir", "wind_dir", "string"),
    ReadingField("current.pressure_mb", "pressure_mb", "double"),
    ReadingField("current.pressure_in", "pressure_in", "double"),
    ReadingField("current.precip_mm", "precip_mm", "double"),
    ReadingField("current.precip_in", "precip_in", "double"),
    ReadingField("current.humidity", "humidity", "int"),
    ReadingField("current.cloud", "cloud", "int"),
    ReadingField("current.feelslike_c", "feelslike_c", "double"),
    ReadingField("current.feelslike_f", "feelslike_f", "double"),
    ReadingField("current.vis_km", "vis_km", "double"),
    ReadingField("current.vis_miles", "vis_miles", "double"),
    ReadingField("current.uv", "uv", "double"),
    ReadingField("current.gust_mph", "gust_mph", "double"),
    ReadingField("current.gust_kph", "gust_kph", "double"),
)

READING_COLUMNS = tuple(field.name for field in READING_FIELDS)


def nested_struct_ddl(fields: Iterable[ReadingField]) -> str:
    """Build the DDL for a nested struct type from the given leaf fields."""
    fields_by_root: dict[str, list[ReadingField]] = {}
    for field in fields:
        root, _, subpath = field.path.partition(".")
        fields_by_root.setdefault(root, []).append(field._replace(path=subpath))
    field_ddls = (
        f"`{root}`: {nested_struct_ddl(leaves) if leaves[0].path else leaves[0].type}"
        for root, leaves in fields_by_root.items()
    )
    return f"struct<{', '.join(field_ddls)}>"


CITIES_SCHEMA = "city string, location_name string, region_name string, country string, lat double, lon double"
OBSERVATIONS_SCHEMA = ", ".join(
    [*(f"{column.name} {column.type}" for column in LOADED_COLUMNS), "city string"]
)
CSV_LINES_SCHEMA = "file_id bigint, line_no bigint, city string, delivered_at timestamp_ntz, line_text string"
MESSAGES_SCHEMA = "message_key string, message_value binary, shard_id bigint, message_offset bigint, arrived_at timestamp_ntz"
POLLS_SCHEMA = (
    "poll_id bigint, polled_at timestamp_ntz, asked_name string, status_code int, "
    f"response {nested_struct_ddl(READING_FIELDS)}"
)
