"""Brute-force Python reference implementations for testing logic that can't be expressed in SQL."""

from __future__ import annotations

import csv
import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from datetime import UTC, date, datetime

from plumehouse.schemas import READING

FileContents = dict[str, str | None]


def great_circle_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        lat_rad = math.radians(lat)
        lon_rad = math.radians(lon)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * 6371
        * math.asin(
            min(
                1.0,
                math.dist(to_unit_vector(lat1, lon1), to_unit_vector(lat2, lon2)) / 2,
            )
        )
    )


def initial_bearing(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Return the initial great-circle bearing from the first point to the second, in degrees."""
    lat1_rad, lat2_rad, delta_lon = map(math.radians, (lat1, lat2, lon2 - lon1))
    north_component = math.cos(lat1_rad) * math.sin(lat2_rad) - math.sin(
        lat1_rad
    ) * math.cos(lat2_rad) * math.cos(delta_lon)
    return math.degrees(
        math.atan2(math.sin(delta_lon) * math.cos(lat2_rad), north_component)
    )


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def parse_concatenated_json(text: str | None) -> tuple[list[dict], bool]:
    """Return the leading JSON objects in ``text`` and whether any unparsed content remains."""
    objects, remaining = [], text or ""
    while remaining := remaining.lstrip(" \t\r\n"):
        try:
            value, end = json.JSONDecoder().raw_decode(remaining)
        except ValueError:
            break
        if not isinstance(value, dict):
            break
        objects.append(value)
        remaining = remaining[end:]
    return objects, bool(remaining)


def refine_archive(files: FileContents) -> list[tuple]:
    """Return the deduplicated, cleaned readings from the archive files, each with its file key and record index."""
    seen, refined = set(), []
    for key in _list_archive_keys(files):
        for index, record in enumerate(parse_concatenated_json(files[key])[0]):
            location, parameter, value, unit, time, lat, lon, *labels = (
                _parse_field(record, name) for name in READING.names
            )
            is_duplicate = (location, parameter, time) in seen
            seen.add((location, parameter, time))
            if is_duplicate or None in (value, lat, lon):
                continue
            if (parameter, unit) == ("pm25", "ppm"):
                value, unit = value * 1000, "ug/m3"
            station = "_".join(
                part for part in (location, labels[0]) if part is not None
            )
            refined.append(
                (
                    key,
                    index,
                    station,
                    location,
                    parameter,
                    value,
                    unit,
                    _parse_timestamp(time),
                    lat,
                    lon,
                    *labels,
                )
            )
    return refined


def summarize_archive_by_day(files: FileContents) -> list[tuple]:
    """Count the archive's files, empty files, corrupt files and records per day."""
    counts_by_day = defaultdict(Counter)
    for key in _list_archive_keys(files):
        objects, is_corrupt = parse_concatenated_json(files[key])
        try:
            day = date(*map(int, key.split("/")[2:5]))
        except ValueError:
            day = None
        counts_by_day[day].update(
            files=1,
            empty=int(not objects and not is_corrupt),
            broken=int(is_corrupt),
            records=len(objects),
        )
    return [(day, *counts.values()) for day, counts in counts_by_day.items()]


def parse_history_lines(files: FileContents) -> list[tuple]:
    """Parse the data rows of the bulk archive's CSV files, padding or truncating each to nine fields."""
    texts = [text or "" for key, text in files.items() if key.endswith(".csv.gz")]
    lines = [line for text in texts for line in re.split("\r?\n", text)[1:] if line]
    return [
        tuple(field or None for field in [*fields, *[""] * 9][:9])
        for fields in csv.reader(lines)
    ]


def _list_archive_keys(files: FileContents) -> list[str]:
    return sorted(
        key for key in files if key.startswith("raw/readings/") and key.endswith(".gz")
    )


def _parse_field(record: dict, name: str) -> str | float | None:
    value = record.get(name)
    if name not in ("value", "latitude", "longitude"):
        return value if isinstance(value, str) else None
    try:
        return (
            float(value)
            if not isinstance(value, bool) and math.isfinite(float(value))
            else None
        )
    except (TypeError, ValueError):
        return None


def _parse_timestamp(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
