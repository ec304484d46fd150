"""Tests that compare sketch-based estimates with exact counts and ranks."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from plumehouse.queries import archive, data_quality, sql
from tests.support import data_folder, collect_sorted_rows, run_sql


@pytest.mark.parametrize("data", ["awkward", "sample", "empty"])
def test_distinct_counts_are_within_three_percent(spark, folders, data):
    keys_by_arrival_date = defaultdict(list)
    for row in pq.read_table(f"{folders[data]}/raw_readings.parquet").to_pylist():
        keys_by_arrival_date[row["arrived_at"].date()].append(
            (row["location"], row["parameter"], row["timestamp"])
        )

    estimates = collect_sorted_rows(
        data_quality.approx_station_counts(spark, folders[data])
    )
    assert [row[:2] for row in estimates] == [
        (day, window_days)
        for day in sorted(keys_by_arrival_date)
        for window_days in (1, 7)
    ]
    for (
        window_end,
        window_days,
        record_count,
        location_count,
        reading_count,
    ) in estimates:
        window_keys = [
            key
            for day, keys in keys_by_arrival_date.items()
            if 0 <= (window_end - day).days < window_days
            for key in keys
        ]
        assert record_count == len(window_keys)
        assert location_count == pytest.approx(
            len({key[0] for key in window_keys}), rel=0.03
        )
        assert reading_count == pytest.approx(len(set(window_keys)), rel=0.03)


@pytest.mark.parametrize("data", ["awkward", "large", "empty"])
def test_percentiles_are_observed_values_within_half_percent_rank_error(
    spark, folders, data
):
    folder = folders.get(data) or data_folder("sf0.1")
    values_by_group = {}
    values_sql = f"SELECT parameter, unit, year, list(value) FROM ({sql.statement('refine_history')}) GROUP BY ALL"
    for *group_key, values in map(dict.values, run_sql(folder, values_sql).to_pylist()):
        values_by_group[tuple(group_key)] = np.array(values)

    estimates = collect_sorted_rows(archive.approx_value_percentiles(spark, folder))
    assert len(estimates) == len(values_by_group)
    for *group_key, reading_count, min_value, p50, p90, p98, max_value in estimates:
        values = values_by_group[tuple(group_key)]
        assert (reading_count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in [(0.5, p50), (0.9, p90), (0.98, p98)]:
            assert estimate in values
            assert (
                (values < estimate).mean() - 0.005
                <= quantile
                <= (values <= estimate).mean() + 0.005
            )
