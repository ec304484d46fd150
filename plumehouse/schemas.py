"""Explicit schemas for all inputs and stored tables. The library never uses schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
DOUBLES = ArrayType(DOUBLE)
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by a nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Producer payload for a single reading.
READING = columns(
    location=STRING,
    parameter=STRING,
    value=DOUBLE,
    unit=STRING,
    timestamp=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    country=STRING,
    city=STRING,
    source_name=STRING,
)
TYPED_READING = columns(
    **{field.name: field.dataType for field in READING} | {"timestamp": TIMESTAMP}
)

# Landed inputs.
RAW_READINGS = columns(columns(record_id=BIGINT, arrived_at=TIMESTAMP), READING)
RAW_WEATHER = columns(
    variable=STRING,
    value=DOUBLE,
    latitude=DOUBLE,
    longitude=DOUBLE,
    forecast_time=STRING,
    cycle_date=STRING,
    cycle_hour=STRING,
)
GRID_MESSAGES = columns(
    message_id=BIGINT,
    short_name=STRING,
    level_type=STRING,
    level=INT,
    step=INT,
    cycle_date=STRING,
    cycle_hour=STRING,
    lats=DOUBLES,
    lons=DOUBLES,
    vals=DOUBLES,
)
API_PAGES = columns(
    page_id=BIGINT,
    fetched_at=TIMESTAMP,
    parameter_code=INT,
    http_status=INT,
    body=STRING,
)
ENVELOPE = columns(sequence_number=BIGINT, partition_key=STRING, arrived_at=TIMESTAMP)
STREAM_RECORDS = columns(ENVELOPE, data=STRING)
FILE_TEXTS = columns(object_key=STRING, content=STRING)
HISTORY_ROWS = columns(
    location_id=STRING,
    sensors_id=STRING,
    location=STRING,
    datetime=STRING,
    lat=STRING,
    lon=STRING,
    parameter=STRING,
    units=STRING,
    value=STRING,
)
METRIC_POINTS = columns(
    resource=STRING, metric_name=STRING, recorded_at=TIMESTAMP, value=DOUBLE
)
CATALOG_COLUMNS = columns(
    table_name=STRING,
    ordinal=INT,
    column_name=STRING,
    data_type=STRING,
    is_partition=BOOLEAN,
)

# Refined layer.
STATION_READING = columns(columns(station_id=STRING), TYPED_READING)
REFINED_READINGS = columns(columns(record_id=BIGINT), STATION_READING)
REFINED_WEATHER = columns(
    variable=STRING,
    value=DOUBLE,
    forecast_time=TIMESTAMP,
    grid_lat=DOUBLE,
    grid_lon=DOUBLE,
    cycle_date=DATE,
    cycle_hour=INT,
)
REFINED_HISTORY = columns(
    location_id=BIGINT,
    sensors_id=BIGINT,
    location=STRING,
    timestamp=TIMESTAMP,
    latitude=DOUBLE,
    longitude=DOUBLE,
    parameter=STRING,
    unit=STRING,
    value=DOUBLE,
    year=INT,
    month=INT,
)

# Curated layer.
FACT = columns(
    record_id=BIGINT,
    station_id=STRING,
    parameter=STRING,
    actual_value=DOUBLE,
    unit=STRING,
    reading_timestamp=TIMESTAMP,
    forecast_value=DOUBLE,
    forecast_timestamp=TIMESTAMP,
    nearest_grid_lat=DOUBLE,
    nearest_grid_lon=DOUBLE,
    distance_km=DOUBLE,
    country=STRING,
    city=STRING,
    region=STRING,
    event_date=STRING,
)
STATION_HOURS = columns(
    station_id=STRING,
    hour_start=TIMESTAMP,
    latitude=DOUBLE,
    longitude=DOUBLE,
    pm25=DOUBLE,
    pm25_max=DOUBLE,
    wind_u_10m=DOUBLE,
    wind_v_10m=DOUBLE,
    wind_speed=DOUBLE,
    temp_2m=DOUBLE,
)
DIM_STATION = columns(
    station_id=STRING,
    name=STRING,
    country=STRING,
    city=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    sensor_type=STRING,
    region=STRING,
)
DIM_DATE = columns(
    date_key=STRING,
    full_date=DATE,
    year=INT,
    month=INT,
    day=INT,
    day_of_week=STRING,
    month_name=STRING,
    quarter=INT,
)
DIM_POLLUTANT = columns(
    pollutant_code=STRING,
    name=STRING,
    unit=STRING,
    safe_threshold=DOUBLE,
    health_category=STRING,
)

# Composite keys used throughout the library.
POSITION = ["latitude", "longitude"]
CELL = ["grid_lat", "grid_lon"]
CYCLE = ["cycle_date", "cycle_hour"]
SERIES = ["location", "parameter"]
