"""Generators for a small edge-case landing dataset. All rows, including corrupt payloads, are synthetic test data."""

from __future__ import annotations

import base64
import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from plumehouse import schemas
from plumehouse.plans.messages import SURFACE_FIELDS
from plumehouse.plans.weather import VARIABLES, WIND
from tests.support import create_arrow_table, strip_timezones

START = datetime(2026, 3, 31, 12)
NUM_HOURS = 44
SIX_HOURS = timedelta(hours=6)
NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]

SCHEMAS = {
    "raw_readings": schemas.RAW_READINGS,
    "raw_weather": schemas.RAW_WEATHER,
    "grid_messages": schemas.GRID_MESSAGES,
    "api_pages": schemas.API_PAGES,
    "stream_records": schemas.STREAM_RECORDS,
    "history_rows": schemas.HISTORY_ROWS,
    "metric_points": schemas.METRIC_POINTS,
    "catalog_columns": schemas.CATALOG_COLUMNS,
    "smoke_readings": schemas.RAW_READINGS,
    "smoke_weather": schemas.RAW_WEATHER,
}

# Location, latitude, longitude, country and city.
STATIONS = [
    ("loc_1", 40.07, -73.89, "XA", "Élan"),
    ("loc_2", 40.07, -73.89, "XA", "Élan"),  # co-located with loc_1
    ("loc_3", 40.0706, -73.89, "", ""),  # 67 metres from loc_1
    (
        "loc_4",
        40.0712,
        -73.89,
        None,
        None,
    ),  # linked to loc_1 only transitively, through loc_3
    ("loc_5", 40.25, -74.0, "XA", "élan "),  # on a grid point
    ("loc_6", 40.125, -73.875, "XA", 'a "}{" b'),  # equidistant from four cells
    ("loc_7", -17.03, 179.93, "XB", "East"),  # across the antimeridian from loc_8
    ("loc_8", -17.06, -179.97, "XB", "East"),
    ("loc_9", 43.0, -74.0, "XA", "North"),  # exactly two degrees from a single cell
    (
        "loc_10",
        25.0,
        -100.0,
        "XC",
        "Edge",
    ),  # on a region boundary, and far from every cell
    ("loc_11", 89.93, 0.1, "XD", "Pole"),  # close to loc_12 across the pole
    ("loc_12", 89.94, 170.0, "XD", "Pole"),
    ("loc_unknown", 40.07, -73.89, "", ""),
]


def write_table(
    folder: Path, name: str, rows: list[tuple], schema: StructType | None = None
) -> str:
    """Write rows to a Parquet landing table with timezone-naive timestamps and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        strip_timezones(create_arrow_table(rows, schema or SCHEMAS[name])),
        folder / f"{name}.parquet",
    )
    return str(folder / f"{name}.parquet")


def write_edge_case_dataset(folder: Path) -> str:
    generators = [
        raw_readings,
        raw_weather,
        grid_messages,
        api_pages,
        stream_records,
        history_rows,
        metric_points,
        catalog_columns,
        smoke_readings,
        smoke_weather,
    ]
    for generator in generators:
        rows = generator(Random(generator.__name__))
        Random(0).shuffle(rows)
        write_table(folder, generator.__name__, rows)
    return str(folder)


def write_empty_dataset(folder: Path) -> str:
    for name in SCHEMAS:
        write_table(folder, name, [])
    return str(folder)


def generate_reading_arrivals(random: Random) -> list[tuple[datetime, dict]]:
    """Generate (arrival time, reading) pairs, sorted by arrival time."""
    arrivals = []
    for station_index, (location, lat, lon, country, city) in enumerate(STATIONS):
        for parameter in [
            "pm25",
            "pm10",
            random.choice(["no2", "o3", "PM25", "pm25 "]),
        ]:
            step = (
                timedelta(minutes=13, milliseconds=7)
                if location == "loc_1"
                else timedelta(hours=1)
            )
            for time in (
                START + step * i for i in range(timedelta(hours=NUM_HOURS) // step)
            ):
                hour = (time - START) // timedelta(hours=1)
                if (hour + station_index) % 31 < station_index % 4:
                    continue
                is_relocated = (
                    location == "loc_1" and hour % 9 == 4 and random.random() < 0.5
                )
                reading = {
                    "location": location,
                    "parameter": parameter,
                    "value": _random_reading_value(random, station_index, hour),
                    "unit": _inject_anomaly(random, "ug/m3", ["ppm", "PPM", None, ""]),
                    "timestamp": _random_timestamp_string(random, time),
                    "latitude": _inject_anomaly(
                        random,
                        lat + 0.3 * is_relocated,
                        NULL_AND_NON_FINITE_VALUES,
                        0.02,
                    ),
                    "longitude": _inject_anomaly(
                        random, lon, NULL_AND_NON_FINITE_VALUES, 0.02
                    ),
                    "country": (
                        "XE"
                        if location in ("loc_3", "loc_unknown") and hour > 30
                        else country
                    ),
                    "city": _inject_anomaly(random, city, [None, ""], 0.02),
                    "source_name": random.choice(["north", "south", None]),
                }
                delays = [
                    timedelta(0),
                    timedelta(hours=2),
                    timedelta(hours=2, microseconds=1),
                    timedelta(days=2),
                ]
                arrived_at = time + _inject_anomaly(
                    random,
                    timedelta(minutes=5),
                    [*delays, timedelta(microseconds=-1500)],
                    0.15,
                )
                arrivals.append((arrived_at, reading))
                if random.random() < 0.15:
                    revised_fields = {
                        "value": _random_reading_value(random, station_index, hour),
                        "timestamp": _random_timestamp_string(random, time, 0.4),
                    }
                    arrivals.append(
                        (
                            arrived_at + random.choice(delays),
                            reading | random.choice([{}, revised_fields]),
                        )
                    )
    stale_reading = arrivals[0][1] | {
        "timestamp": "2023-02-24T05:00:00Z",
        "value": 7.0,
        "latitude": 40.07,
        "longitude": -73.89,
    }
    arrivals += [
        (START + timedelta(hours=hour), stale_reading) for hour in range(NUM_HOURS)
    ]
    return sorted(arrivals, key=lambda arrival: arrival[0])


def raw_readings(random: Random) -> list[tuple]:
    arrivals = generate_reading_arrivals(random)
    ids = random.sample(range(-100, 10 * len(arrivals)), len(arrivals))
    return [
        (record_id, arrived_at, *reading.values())
        for record_id, (arrived_at, reading) in zip(ids, arrivals)
    ]


def stream_records(random: Random) -> list[tuple]:
    """Generate stream records in arrival order, with some redelivered much later."""

    def encode_base64(text: str) -> str:
        return base64.b64encode(text.encode()).decode()

    schema_drift = [
        {"value": "151"},
        {"value": 200},
        {"location": 7},
        {"Value": 999},
        {"nested": {"value": 999, "s": "}"}},
    ]
    records = []
    for index, (arrived_at, reading) in enumerate(generate_reading_arrivals(random)):
        fields = {
            name: value
            for name, value in reading.items()
            if value is None or value not in NULL_AND_NON_FINITE_VALUES
        }
        text = json.dumps(
            fields
            | _inject_anomaly(
                random, {}, [*schema_drift, {"unit": [1], "city": True}], 0.1
            ),
            ensure_ascii=False,
        )
        json_edge_cases = [
            text[:-9],
            text + text,
            text + "]",
            f"{text},1]",
            f"[{text}]",
            "null",
            "",
            f" \n{text}\t",
        ]
        encoding_edge_cases = [
            "%%%",
            "//6Av00=",
            encode_base64(text + " ")[:-1],
            encode_base64(text)[:8] + "\r\n\r\n" + encode_base64(text)[8:],
        ]
        data = _inject_anomaly(
            random,
            encode_base64(text + "\n"),
            [*map(encode_base64, json_edge_cases), *encoding_edge_cases],
        )
        records.append(
            (
                7 * 10**15 + index,
                _inject_anomaly(random, reading["location"], ["default"]),
                arrived_at,
                data,
            )
        )
    for position in sorted(random.sample(range(len(records)), 150), reverse=True):
        records.insert(position + random.randrange(1, 600), records[position])
    return records


def raw_weather(random: Random) -> list[tuple]:
    cells = [(40 + y / 4, 285.5 + x / 4) for y in range(5) for x in range(5)]
    cells += [(-17 - y / 4, 179.5 + x / 4) for y in range(2) for x in range(5)]
    cells += [(89.75, 0.0), (90.0, 0.0), (89.75, 359.75)]
    # A row of cells with a known value at only one end needs many gap-filling iterations.
    gap_fill_cells = [(-60.0, 10 + x / 4) for x in range(11)]
    rows = []
    for hours in [-12, 0, 6, 36, 42]:
        start = START + timedelta(hours=hours)
        cycle = (f"{start:%Y-%m-%d}", f"{start:%H}")
        for x, cell in enumerate(gap_fill_cells):
            rows.append(
                (
                    "temp_2m" if x == 0 else "sst",
                    250.0 + hours,
                    *cell,
                    _format_utc_timestamp(start),
                    *cycle,
                )
            )
        for lat, lon in [cell for cell in cells if random.random() < 0.9]:
            time_offset = _inject_anomaly(
                random, timedelta(0), [timedelta(hours=6), timedelta(minutes=100)], 0.2
            )
            for variable in [*VARIABLES, "grib_chunk", "cloud_cover", None]:
                for lead_hours in (
                    [0, 6]
                    if variable == "temp_2m"
                    else [0] * _inject_anomaly(random, 1, [0, 2])
                ):
                    value = _inject_anomaly(
                        random,
                        round(random.uniform(-3, 3), 3),
                        [*NULL_AND_NON_FINITE_VALUES, 0.0],
                        0.08,
                    )
                    time = _inject_anomaly(
                        random,
                        _format_utc_timestamp(
                            start + time_offset + timedelta(hours=lead_hours)
                        ),
                        [None, "", "soon"],
                        0.02,
                    )
                    coordinates = _inject_anomaly(
                        random,
                        (lat, lon),
                        [(lat + 0.0002, lon), (None, lon), (lat, math.nan)],
                        0.03,
                    )
                    cycle_fields = _inject_anomaly(
                        random, cycle, [("n/a", "00"), (cycle[0], "")], 0.02
                    )
                    rows.append((variable, value, *coordinates, time, *cycle_fields))
    zero_wind_rows = [
        (name, 0.0, 40.0, 285.25, _format_utc_timestamp(START), "2026-03-31", "12")
        for name in ("wind_u_10m", "wind_v_10m")
    ]
    return (
        rows
        + zero_wind_rows
        + [("temp_2m", 1.0, 40.0, 286.0, "2026-04-05T06:00:00Z", "2026-04-05", "06")]
    )


def smoke_readings(random: Random) -> list[tuple]:
    return raw_readings(random)


def smoke_weather(random: Random) -> list[tuple]:
    """Generate wind rows in which each cycle also has a forecast for the start of the next cycle."""
    analyses = [
        row for row in raw_weather(random) if row[0] in (*WIND, "grib_chunk", None)
    ]
    forecasts = [
        (
            variable,
            random.uniform(-3, 3),
            lat,
            lon,
            _format_utc_timestamp(datetime.fromisoformat(time[:-1]) + SIX_HOURS),
            *cycle,
        )
        for variable, _, lat, lon, time, *cycle in analyses
        if time and time.endswith("Z")
    ]
    return analyses + forecasts


def grid_messages(random: Random) -> list[tuple]:
    cycles = [
        ("20260331", "12"),
        ("20260402", "18"),
        ("20260405", "06"),
        ("20260405", "15"),
        ("20260406", "00"),
    ]
    cycles += [("20260431", "00"), ("2026-04-05", "18"), ("20260405", "6")]
    fields = [
        *SURFACE_FIELDS,
        ("2t", "heightAboveGround", 80),
        ("2T", "heightAboveGround", 2),
        (None, "surface", None),
    ]
    rows = []
    for cycle in cycles:
        for field in fields * 2:
            size = random.choice([0, 1, 3, 4])
            lats = [_inject_anomaly(random, 40.00004, [None]) for _ in range(size)]
            lons = [286 + i / 4 for i in range(size)]
            vals = [
                _inject_anomaly(
                    random, random.uniform(-300, 300), NULL_AND_NON_FINITE_VALUES, 0.2
                )
                for _ in range(size)
            ]
            malformed = [
                (None, lons, vals),
                (lats, lons, None),
                (lats, [*lons, 1.0], vals),
            ]
            arrays = _inject_anomaly(random, (lats, lons, vals), malformed, 0.2)
            rows.append(
                (len(rows), *field, random.choice([0, 0, 6, 30, None]), *cycle, *arrays)
            )
    return rows


def api_pages(random: Random) -> list[tuple]:
    coordinates = {"latitude": 1, "longitude": 2.5}
    base_result = {
        "locationsId": 4,
        "value": 1.5,
        "coordinates": coordinates,
        "datetime": {"utc": "then"},
    }
    overrides = [
        {},
        {"value": 7},
        {"value": "7"},
        {"value": None},
        {"locationsId": "4"},
        {"locationsId": 4.5},
        {"locationsId": None},
        {"coordinates": None},
        {"coordinates": [1, 2]},
        {"coordinates": {"latitude": "1", "Longitude": 2}},
        {"datetime": "then"},
        {"datetime": {"utc": 5}},
    ]
    page = json.dumps(
        {
            "meta": {},
            "results": [
                None,
                5,
                *[base_result | override for override in overrides],
                {"value": -1e3},
            ],
        }
    )
    without_results = ["{}", '{"results": []}', '{"results": 3}', "", None]
    bodies = [page, f" {page}\n", page[:-3], page + "x", f"[{page}]", *without_results]
    responses = [(2, 200), (8, 200), (19, 200), (2, 503), (1, None)]
    api_calls = [(code, status, body) for code, status in responses for body in bodies]
    return [
        (index, START + timedelta(hours=random.randrange(30)), *api_call)
        for index, api_call in enumerate(api_calls)
    ]


def history_rows(random: Random) -> list[tuple]:
    numeric_edge_cases = [
        "-999",
        "-999.0",
        "-9.99e2",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "n/a",
        "",
        None,
    ]
    numeric_edge_cases += [" +1.5e1 ", ".5", "-2"]
    rows = []
    for site in ["1", "5", "900", "901"]:
        for day in [
            datetime(2020, 1, 31),
            datetime(2020, 12, 31),
            datetime(2023, 6, 1),
            datetime(2026, 3, 31),
        ]:
            for parameter, hour in [
                (parameter, hour) for parameter in ("pm25", "no2") for hour in range(30)
            ]:
                local_time = f"{day + timedelta(hours=hour):%Y-%m-%dT%H:%M:%S}"
                row = (
                    _inject_anomaly(
                        random,
                        site,
                        ["unknown", None, "1.5", "99999999999999999999"],
                        0.02,
                    ),
                    _inject_anomaly(random, "12", ["", "1.5", None]),
                    _inject_anomaly(random, f"Site {site}", [None, ""]),
                    _inject_anomaly(
                        random,
                        local_time + "+02:00",
                        [
                            local_time,
                            local_time + "Z",
                            "2021-02-30T00:00:00Z",
                            "2021",
                            None,
                        ],
                    ),
                    (
                        None
                        if site == "901"
                        else _inject_anomaly(random, "40.07", numeric_edge_cases, 0.2)
                    ),
                    _inject_anomaly(random, "-73.89", numeric_edge_cases, 0.2),
                    _inject_anomaly(
                        random,
                        parameter,
                        ["-73.89", " 1e2", "NaN", "PM25", "", None],
                        0.04,
                    ),
                    _inject_anomaly(random, "µg/m³", ["ug/m3", "ppm", "μg/m³", None]),
                    _inject_anomaly(
                        random,
                        str(round(random.uniform(0, 80), 1)),
                        numeric_edge_cases,
                        0.08,
                    ),
                )
                rows += [row] * _inject_anomaly(random, 1, [2, 3]) + [
                    (*row[:7], None, row[8])
                ] * _inject_anomaly(random, 0, [1])
    return [*rows, (None,) * 9]


def metric_points(random: Random) -> list[tuple]:
    """Generate out-of-order metric points, so that any batch contains late data."""
    values = {
        "failures": [0.0, 0.0, 1.0, -1.0],
        "errors": [0.0, 2.0],
        "throttles": [0.0],
        "iterator_age_ms": [5.0, 300_000.0, 300_001.0],
        "scanned_bytes": [2.0**24, 2.0**26],
        "duration_ms": [1e9],
        "Errors": [1.0],
    }
    offset_seconds = (-300, -1e-6, 0, 299.999999, 300, 86_400 * 3)
    times = [
        datetime(2026, 4, 1) + timedelta(seconds=offset) for offset in offset_seconds
    ]
    rows = [
        (
            random.choice("ab"),
            name,
            random.choice(times),
            _inject_anomaly(
                random, random.choice(choices), NULL_AND_NON_FINITE_VALUES, 0.1
            ),
        )
        for name, choices in values.items()
        for _ in range(160 if name == "scanned_bytes" else 30)
    ]
    return rows + rows[::7] + [("c", "scanned_bytes", times[2], 2.0**30)]


def catalog_columns(random: Random) -> list[tuple]:
    declared_columns = [
        ("dim_date", "Year", "INT"),
        ("dim_date", "month", "bigint"),
        ("dim_date", "day", None),
        ("dim_station", "region", "string"),
        ("dim_station", "REGION", None),
        ("dim_station", "owner", "string"),
        ("refine_weather", "cycle_date", "date"),
        ("refine_weather", "cycle_hour", "string"),
        ("DIM_DATE", "quarter", "int"),
    ]
    return [
        (table, position, name, data_type, random.random() < 0.5)
        for position, (table, name, data_type) in enumerate(declared_columns)
    ]


def _inject_anomaly(random: Random, normal_value, anomalies: list, share: float = 0.05):
    return random.choice(anomalies) if random.random() < share else normal_value


def _format_utc_timestamp(time: datetime) -> str:
    return time.isoformat() + "Z"


def _random_timestamp_string(
    random: Random, time: datetime, anomaly_rate: float = 0.06
) -> str | None:
    with_offset = (time + timedelta(hours=2)).isoformat() + "+02:00"
    variants = [
        with_offset,
        with_offset,
        time.isoformat(),
        None,
        "",
        "2026",
        "2026-13-41T27:00:00Z",
        "not recorded",
    ]
    return _inject_anomaly(random, _format_utc_timestamp(time), variants, anomaly_rate)


def _random_reading_value(random: Random, station: int, hour: int) -> float | None:
    if station % 4 == 0 and 2 <= hour < 8 + station // 4:
        return 12.0
    is_smoke_event = 26 <= hour + station % 3 < 34 or (station % 2 == 0 and hour > 41)
    normal_value = round(
        random.uniform(120, 400) if is_smoke_event else random.uniform(8, 60), 1
    )
    return _inject_anomaly(
        random,
        normal_value,
        [
            *NULL_AND_NON_FINITE_VALUES,
            -999.0,
            0.0,
            35.0,
            55.0,
            150.0,
            1000.0,
            1000.5,
            0.2,
        ],
        0.1,
    )
