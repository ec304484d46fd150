"""Tests for jobs that read directory trees of gzip files. All test data, including corrupt files, is synthetic."""

import gzip
import json
from itertools import repeat
from pathlib import Path
from random import Random

import pytest

from plumehouse.jobs import history
from plumehouse.sources import lake
from tests import brute_force
from tests.awkward_data import NULL_AND_NON_FINITE_VALUES, generate_reading_arrivals
from tests.support import assert_same_rows

HEADER = '"location_id","sensors_id","location","datetime","lat","lon","parameter","units","value"'


def write_tree(root: Path, files: brute_force.FileContents) -> str:
    for relative_path, text in files.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(gzip.compress(text.encode()))
    return str(root)


@pytest.fixture(scope="module")
def archived() -> brute_force.FileContents:
    rng = Random(1)
    readings = [
        {
            name: value
            for name, value in reading.items()
            if value not in NULL_AND_NON_FINITE_VALUES
        }
        | rng.choice(
            [
                {},
                {},
                {"value": "7.5"},
                {"value": True},
                {"location": None},
                {"more": {"a": [{}, {}]}},
            ]
        )
        for _, reading in generate_reading_arrivals(rng)
    ]
    payloads = [
        json.dumps(reading, indent=rng.choice([None, 2]), ensure_ascii=False)
        for reading in readings
    ]
    day_prefix = "raw/readings/2026/03/25"
    return {
        f"{day_prefix}/joined.gz": "".join(payloads[:900]),
        f"{day_prefix}/spaced +%20é.gz": " \n".join(payloads[600:1200]) + "\n",
        f"{day_prefix}/cut-off.gz": "".join(payloads[1200:1300])[:-5],
        f"{day_prefix}/blank.gz": " \n",
        "raw/readings/2026/03/26/interrupted.gz": payloads[1300]
        + " oops "
        + payloads[1301],
        "raw/readings/2026/02/30/undated.gz": payloads[1302],
        f"{day_prefix}/other-suffix.GZ": payloads[1303],
        "errors/readings/2026/03/25/other-prefix.gz": payloads[1304],
    }


def test_history_backfill_preserves_raw_text_and_is_idempotent(spark, tmp_path):
    lines = [
        '1,10,"Main St, ""north""",2019-01-01T00:00:00+02:00,1.5,2.5,pm25,µg/m³,-999.0',
        "1,10,Main St, annex,2019-01-01T00:00:00+02:00,1.5,2.5,pm25,µg/m³,7",
        '1,"", padded ,,back\\slash,"ends in \\",null',
        "#1,not a comment",
        " ",
        ",",
        "",
    ]
    partition_dir = "records/locationid=1/year=2019/month=01"
    files = {
        f"{partition_dir}/unix.csv.gz": "\n".join([HEADER, *lines, lines[0]]),
        f"{partition_dir}/windows.csv.gz": "\r\n".join([HEADER, *lines, HEADER, ""]),
        f"{partition_dir}/header-only.csv.gz": HEADER,
        f"{partition_dir}/empty.csv.gz": "",
        f"{partition_dir}/unfinished.csv.gz.partial": "\n".join([HEADER, *lines]),
    }
    source_path = write_tree(tmp_path / "tree", files)
    expected = brute_force.parse_history_lines(files)
    for _ in range(2):
        report = history.backfill_history(spark, source_path, str(tmp_path / "history"))
    assert report == {"files_read": 4, "rows_written": len(expected)}
    assert_same_rows(lake.HISTORY_ROWS.read(spark, str(tmp_path / "history")), expected)
