"""Access to the tables in a landing folder and the layers derived from them."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from plumehouse import schemas
from plumehouse.jobs import refine
from plumehouse.plans import dimensions, fact, history, readings, smoke, weather
from plumehouse.session import (
    configure_session,
    run_concurrently,
    scale_shuffle_partitions,
)
from plumehouse.sources.lake import Lake
from plumehouse.sources.scratch import materialize, create_scratch_folder
from plumehouse.sources.table import Table

# Default run date, fixed so that results never depend on the system clock.
RUN_DATE = date(2026, 4, 6)

_SCHEMAS = {
    "raw_readings": schemas.RAW_READINGS,
    "raw_weather": schemas.RAW_WEATHER,
    "grid_messages": schemas.GRID_MESSAGES,
    "stream_records": schemas.STREAM_RECORDS,
    "history_rows": schemas.HISTORY_ROWS,
    "catalog_columns": schemas.CATALOG_COLUMNS,
    "smoke_readings": schemas.RAW_READINGS,
    "smoke_weather": schemas.RAW_WEATHER,
}


class Landing:
    """Reader for the landed tables in ``folder``. Derived layers are lazy, so Spark can prune them for each report.

    If ``folder`` is a lake root, layers already persisted there are read instead of recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure_session(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.stored(name) or Table(_SCHEMAS[name]).read(
            self.spark, self.path(name)
        )

    def stored(self, name: str) -> DataFrame | None:
        lake = Lake(self.folder)
        return (
            scale_shuffle_partitions(lake.read(self.spark, name))
            if lake.holds(self.spark, name)
            else None
        )

    def refine_once(self) -> Landing:
        """Materialize the refined readings for reports that scan them in full several times."""
        self.readings = self.whereabouts = self.stored(
            "refine_readings"
        ) or materialize(self.readings)
        return self

    @cached_property
    def readings(self) -> DataFrame:
        return self.stored("refine_readings") or readings.refine_readings(
            scale_shuffle_partitions(self.table("raw_readings"))
        )

    @cached_property
    def whereabouts(self) -> DataFrame:
        """Readings used to find where weather data is needed. May contain duplicates, which avoids a shuffle."""
        return self.stored("refine_readings") or readings.standardise(
            self.table("raw_readings")
        )

    @cached_property
    def stations(self) -> DataFrame:
        return self.stored("dim_station") or dimensions.dim_station(self.readings)

    @cached_property
    def hourly(self) -> DataFrame:
        return readings.hourly_means(self.readings)

    @cached_property
    def forecasts(self) -> weather.Forecasts:
        if stored_df := self.stored("refine_weather"):
            return weather.Forecasts(stored_df)
        # Deduplication never removes a whole cell or cycle, so it can be skipped when listing them.
        raw_df = scale_shuffle_partitions(self.table("raw_weather"))
        return weather.Forecasts(
            weather.refine_weather(raw_df), outline=weather.parse_weather(raw_df)
        )

    @cached_property
    def history(self) -> DataFrame:
        return self.stored("refine_history") or history.refine_history(
            self.table("history_rows")
        )

    @cached_property
    def fact(self) -> DataFrame:
        return self.stored("curated_fact") or fact.curated_fact(
            self.readings, self.forecasts, whereabouts=self.whereabouts
        )

    @cached_property
    def station_hours(self) -> DataFrame:
        return self.stored("station_hour_weather") or smoke.station_hours(
            self.readings, self.forecasts, self.whereabouts
        )


class Workspace(Landing):
    """A landing folder paired with an empty scratch lake for job output."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.lake = Lake(create_scratch_folder(spark, "lake"))

    def output(self, name: str) -> str:
        """Return a path in the scratch lake for a table outside the standard layout."""
        return f"{self.lake.root}/{name}"

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table in the scratch lake and read it back."""
        self.lake.overwrite(name, df)
        return self.lake.read(self.spark, name)

    def store_readings(self) -> str:
        """Write the refined readings to the scratch lake and return the table path."""
        refine.refine_readings(
            self.spark, self.path("raw_readings"), self.lake.path("refine_readings")
        )
        return self.lake.path("refine_readings")

    def store_weather(self) -> str:
        """Write the refined weather to the scratch lake and return the table path."""
        self.lake.overwrite("refine_weather", self.forecasts.weather)
        return self.lake.path("refine_weather")

    def store_refined_layer(self) -> list[str]:
        """Write both refined tables concurrently and return the readings and weather paths, in that order."""
        return run_concurrently(self.spark, self.store_readings, self.store_weather)
