"""Table definitions and paths for the raw, refined and curated layers of the lakehouse."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NullType, StructType

from plumehouse import schemas
from plumehouse.sources.filesystem import HadoopPath
from plumehouse.sources.table import Table

RAW_READINGS = Table(
    schemas.columns(schemas.RAW_READINGS, ingest_date=schemas.DATE),
    ("ingest_date",),
    compression="zstd",
)
RAW_WEATHER = Table(
    schemas.RAW_WEATHER, ("cycle_date", "cycle_hour"), format="json", compression="gzip"
)
HISTORY_ROWS = Table(schemas.HISTORY_ROWS)
REFINED_READINGS = Table(schemas.REFINED_READINGS, compression="zstd")
REFINED_WEATHER = Table(
    schemas.REFINED_WEATHER, ("cycle_date", "cycle_hour"), compression="zstd"
)
REFINED_HISTORY = Table(schemas.REFINED_HISTORY, ("year", "month"))
FACT = Table(schemas.FACT, ("event_date", "region"), compression="zstd")
STATION_HOURS = Table(schemas.STATION_HOURS)
DIM_STATION = Table(schemas.DIM_STATION)
DIM_DATE = Table(schemas.DIM_DATE)
DIM_POLLUTANT = Table(schemas.DIM_POLLUTANT)


class LayoutEntry(NamedTuple):
    folder: str
    table: Table


# Tables keyed by catalog name.
LAYOUT = {
    "raw_readings": LayoutEntry("raw/readings", RAW_READINGS),
    "raw_weather": LayoutEntry("raw/weather", RAW_WEATHER),
    "history_rows": LayoutEntry("raw/history", HISTORY_ROWS),
    "refine_readings": LayoutEntry("refined/readings", REFINED_READINGS),
    "refine_weather": LayoutEntry("refined/weather", REFINED_WEATHER),
    "refine_history": LayoutEntry("refined/history", REFINED_HISTORY),
    "curated_fact": LayoutEntry("curated/fact", FACT),
    "station_hour_weather": LayoutEntry("curated/station_hours", STATION_HOURS),
    "dim_station": LayoutEntry("curated/dim_station", DIM_STATION),
    "dim_date": LayoutEntry("curated/dim_date", DIM_DATE),
    "dim_pollutant": LayoutEntry("curated/dim_pollutant", DIM_POLLUTANT),
}


@dataclass(frozen=True)
class Lake:
    """A lakehouse stored under ``root``."""

    root: str

    @property
    def curated(self) -> str:
        return f"{self.root}/curated"

    def path(self, name: str) -> str:
        return f"{self.root}/{LAYOUT[name].folder}"

    def holds(self, spark: SparkSession, name: str) -> bool:
        return name in LAYOUT and HadoopPath(spark, self.path(name)).exists()

    def stored(self, spark: SparkSession) -> list[str]:
        """Return the names of the tables that exist in storage."""
        return [name for name in LAYOUT if self.holds(spark, name)]

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return LAYOUT[name].table.read(spark, self.path(name))

    def overwrite(self, name: str, df: DataFrame) -> int:
        return LAYOUT[name].table.overwrite(df, self.path(name))

    def written_schema(self, spark: SparkSession, name: str) -> StructType:
        """Infer a table's actual schema from its data files and partition directories.

        Falls back to the declared schema where inference is impossible: for an empty table, and for the type of a
        partition column whose values are all null.
        """
        table = LAYOUT[name].table
        if self.read(spark, name).isEmpty():
            return table.schema
        inferred = spark.read.load(self.path(name), table.format).schema
        return StructType(
            [
                table.schema[field.name] if field.dataType == NullType() else field
                for field in inferred
            ]
        )
