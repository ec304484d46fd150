"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

import base64
import math
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, lit, parse_json

from plumehouse.functions import (
    air,
    air_index,
    geo,
    json_values,
    parsing,
    times,
    values,
    wind,
)
from plumehouse.schemas import DOUBLE, STRING, columns
from tests.brute_force import great_circle_km
from tests.support import create_df, strip_timezones


@pytest.fixture
def check(spark):
    """``check(input_types, column_fn, cases)`` asserts that a column function maps each input to its expected value."""

    def assert_cases(input_types: str, column_fn, cases: dict, **tolerance) -> None:
        column_names = "abcd"[: len(input_types.split())]
        rows = [args if isinstance(args, tuple) else (args,) for args in cases]
        input_df = create_df(
            spark,
            rows,
            ", ".join(
                f"{name} {dtype}"
                for name, dtype in zip(column_names, input_types.split())
            ),
        )
        results = strip_timezones(
            input_df.select(
                column_fn(*map(col, column_names)).alias("result")
            ).toArrow()
        )
        actual = dict(zip(cases, results["result"].to_pylist()))
        assert actual == (pytest.approx(cases, **tolerance) if tolerance else cases)

    return assert_cases


def test_region_uses_exclusive_bounds_and_first_matching_bounding_box(check):
    cases = {
        (25, -100): "other",
        (25.01, -100): "north_america",
        (48.85, 2.35): "europe",
        (35, 0): "other",
        (28.6, 77.2): "asia",
        (0, 0): "africa",
        (-23.5, -46.6): "south_america",
        (-33.9, 151.2): "oceania",
        (-10, 120): "other",
        (None, 5): "unknown",
    }
    check("double double", geo.region, cases)


def test_haversine_matches_reference_great_circle_distance(check):
    rng = Random(1)
    pairs = [
        tuple(rng.uniform(-limit, limit) for limit in (90, 180, 90, 180))
        for _ in range(200)
    ]
    known_distances = {
        (0, 0, 0, 1): 111.194927,
        (10, 179.9, 10, -179.9): 21.901125,
        (45, 7, 45, 7): 0,
    }
    antipodes = {(0, 0, 0, 180): math.pi * 6371}
    cases = (
        {pair: great_circle_km(*pair) for pair in pairs} | known_distances | antipodes
    )
    check("double double double double", geo.haversine_km, cases, abs=1e-6)


def test_longitude_wrapping_preserves_positive_180(check):
    check(
        "double",
        geo.signed_longitude,
        {0: 0, 180: 180, 180.25: -179.75, 359.75: -0.25, None: None},
    )
    check(
        "double",
        geo.wrap_longitude,
        {-180: 180, 180: 180, 181: -179, -181: 179, 725: 5, 0.1: 0.1},
    )


def test_bearing_sector_includes_boundary(check):
    def is_in_northeast_sector(lat1, lon1, lat2, lon2):
        bearing = geo.initial_bearing_vector(
            geo.unit_vector(lat1, lon1), geo.unit_vector(lat2, lon2)
        )
        return geo.sector_depth(bearing, [lit(2.0), lit(2.0)], 45) > 0

    inside = [
        (40, -74, 40.1, -74),
        (0, 179.9, 0, -179.9),
        (60, 5, 60, 6),
        (89.9, 0, 89.9, 170),
    ]
    outside = [
        (40, -74, 40.1, -74.0001),
        (-60, 5, -60, 6),
        (40, -74, 39, -75),
        (40, -74, 40, -74),
    ]
    check(
        "double double double double",
        is_in_northeast_sector,
        {pair: pair in inside for pair in inside + outside},
    )


def test_inverse_square_weight_is_one_at_zero_distance(check):
    check("double", geo.inverse_square_weight, {0: 1, 0.5: 4, 2: 0.25})


def test_wind_directions_and_sectors(check):
    check(
        "double double",
        wind.origin_degrees,
        {(1, 0): 270, (0, -1): 0, (-1, 0): 90, (0, 1): 180, (0, 0): None},
    )
    check(
        "double double",
        wind.heading_degrees,
        {(1, 0): 90, (0, 1): 0, (-1e-300, 1): 0, (0, 0): None},
    )
    check(
        "double double",
        wind.sector,
        {(0, -0.49): "calm", (0, -0.5): "N", (0.3, -1): "N", (1, 1): "SW"},
    )


def test_pm25_colour_thresholds(check):
    cases = {
        11.9: "green",
        12: "yellow",
        35: "orange",
        55: "orange",
        55.1: "red",
        None: None,
    }
    check("double", air.pm25_colour, cases)


def test_aqi_breakpoints_and_categories(check):
    pm25_cases = {
        0: 0,
        12.09: 50,
        12.1: 51,
        35.4: 100,
        35.9: 102,
        150.4: 200,
        150.5: 201,
        9000: 500,
        None: None,
    }
    check("double", lambda mean: air_index.sub_index("pm25", mean), pm25_cases)
    check(
        "double",
        lambda mean: air_index.sub_index("pm10", mean),
        {54.9: 50, 55: 51, 210: 128, 604: 500},
    )
    check(
        "int",
        air_index.category,
        {
            50: "good",
            51: "moderate",
            300: "very_unhealthy",
            301: "hazardous",
            None: None,
        },
    )


def test_parse_number_accepts_only_finite_decimals(check):
    valid_cases = {
        "1": 1,
        "-999.0": -999,
        " +1.5e1 ": 15,
        ".5": 0.5,
        "5.": 5,
        "1E-2": 0.01,
    }
    invalid_inputs = [
        "",
        " ",
        "NaN",
        "-Infinity",
        "1e999",
        "1d",
        "0x10",
        "0x1p3",
        "0X1P3",
        "1,5",
        "1 2",
        "\t1",
        "1\n",
        "٣",
    ]
    check(
        "string",
        parsing.parse_number,
        valid_cases | dict.fromkeys([*invalid_inputs, "-", None]),
    )


def test_integer_and_date_parsing_is_strict(check):
    check(
        "string",
        parsing.parse_integer,
        {" -7 ": -7, "+7": 7, "1.0": None, "9223372036854775808": None, "": None},
    )
    check(
        "string",
        parsing.parse_date,
        {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024": None},
    )


def test_parse_instant_normalizes_to_utc(check):
    noon = datetime(2026, 4, 1, 12)
    tz_aware_cases = dict.fromkeys(
        ["2026-04-01T12:00:00Z", "2026-04-01T17:30:00+05:30", "2026-04-01T09:00-0300"],
        noon,
    )
    tz_aware_cases["2026-04-01T12:00:00.123456789Z"] = noon + timedelta(
        microseconds=123_456
    )
    invalid_cases = dict.fromkeys(
        [
            "",
            "2026",
            "12:00:00",
            "now",
            "2026-02-30T00:00:00Z",
            "2026-04-01T12:00:00 Asia/Tokyo",
            None,
        ]
    )
    check(
        "string",
        parsing.parse_instant,
        tz_aware_cases | invalid_cases | {"2026-04-01T12:00:00": noon},
    )
    check(
        "string",
        lambda text: parsing.parse_instant(text, True),
        tz_aware_cases | invalid_cases | {"2026-04-01T12:00:00": None},
    )


def test_hour_start_truncates_pre_epoch_timestamps(check):
    check(
        "timestamp",
        times.hour_start,
        {datetime(1969, 12, 31, 23, 59, 59, 999_999): datetime(1969, 12, 31, 23)},
    )


def test_fast_round_matches_decimal_half_up(check):
    rng = Random(2)
    numbers = [
        round(rng.uniform(-360, 360), rng.choice([2, 3, 3, 12])) for _ in range(3000)
    ]
    numbers += [0.125, -0.125, 2.675, 1.005, -0.001, 1e15]
    cases = {
        number: float(Decimal(repr(number)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for number in numbers
    }
    check("double", lambda number: values.fast_round(number, 2), cases)


def test_base64_text_requires_padding_standard_alphabet_and_utf8(check):
    valid_cases = {
        base64.b64encode(text.encode()).decode(): text
        for text in ["", "a", "ab", "abc", "é?>~" * 40]
    }
    invalid_inputs = [
        "YQ",
        "YQ=",
        "YQ  ",
        "YQ=\n",
        "YWJj\r\n\r\n",
        "Y===",
        "====",
        "YQ==YQ==",
        "Pz4-",
        "//4=",
        "é===",
        None,
    ]
    check(
        "string", json_values.base64_text, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_strict_object_accepts_only_a_single_json_object(check):
    valid_inputs = ["{}", ' \n{"a": {"b": [1, "}"]}}\t', '{"a": 1, "a": 2}']
    invalid_inputs = [
        "",
        "null",
        "[{}]",
        "{}{}",
        "{},{}",
        "{},1]",
        "{}]",
        "{} x",
        '{"a":',
        "{'a': 1}",
        '{"a": 01}',
        None,
    ]
    cases = dict.fromkeys(valid_inputs, True) | dict.fromkeys(invalid_inputs, False)
    check(
        "string", lambda text: json_values.parse_strict_object(text).isNotNull(), cases
    )


@pytest.mark.parametrize("quoted_numbers", [False, True])
def test_json_fields_respects_json_types(check, quoted_numbers):
    def make_field_extractor(dtype):
        return lambda text: json_values.json_fields(
            parse_json(text), columns(a=dtype), quoted_numbers
        )["a"]

    json_literals = [
        "7",
        "1.5",
        "1e3",
        "123456789012345678901234567890",
        '"7"',
        '"é"',
        '""',
        "true",
        "null",
        "[7]",
        '{"a": 7}',
    ]
    null_defaults = dict.fromkeys(
        [*[f'{{"a": {value}}}' for value in json_literals], '{"A": 7}']
    )
    numeric_cases = {f'{{"a": {value}}}': float(value) for value in json_literals[:4]}
    check(
        "string",
        make_field_extractor(DOUBLE),
        null_defaults | numeric_cases | {'{"a": "7"}': 7 if quoted_numbers else None},
    )
    check(
        "string",
        make_field_extractor(STRING),
        null_defaults
        | {f'{{"a": {value}}}': value[1:-1] for value in json_literals[4:7]},
    )
