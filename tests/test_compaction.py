"""Tests that stream archive compaction preserves every record and rewrites only the affected date partitions."""

from datetime import datetime

import pytest

from plumehouse.jobs import compaction
from plumehouse.queries import sql, streams
from plumehouse.streaming.archive import read_archive, start_archive
from plumehouse.streaming.consumer import Consumer, await_all
from plumehouse.streaming.source import read_records
from tests.support import assert_same_table, list_data_files, run_sql
from tests.test_jobs import SimulatedCrash, inject_write_failure
from tests.test_streaming import write_stream_file, record


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_compaction_stats_match_stream_across_two_runs(spark, folders, data):
    cutoff = datetime(2026, 4, 1, 12)
    expected_sql = f"""
        WITH archived AS (
            SELECT DISTINCT a.*, CASE WHEN arrived_at < '{cutoff}' THEN 1 ELSE 2 END AS delivery
            FROM ({sql.statement("archive_stream")}) a JOIN stream_records USING (sequence_number)
        )
        SELECT
            run, ingest_date, destination, count(*) AS records, count(*) FILTER (delivery = run) AS new_records,
            min(sequence_number) AS first_sequence_number, max(sequence_number) AS last_sequence_number,
            sum(strlen(payload))::BIGINT AS payload_bytes, 1::BIGINT AS compacted_files,
            count(DISTINCT delivery) AS source_files
        FROM archived JOIN (VALUES (1), (2)) runs(run) ON delivery <= run
        GROUP BY run, ingest_date, destination
    """
    expected = run_sql(folders[data], expected_sql)
    actual_df = streams.compact_stream_archive(spark, folders[data], cutoff)
    assert_same_table(actual_df.select(expected.column_names), expected)


def test_failed_compaction_is_retryable_and_preserves_other_partitions(
    spark, tmp_path, monkeypatch
):
    archiver = Consumer(str(tmp_path / "archive"))
    compacted_path = str(tmp_path / "compacted")

    def archive_batches(*batches: list[tuple]) -> None:
        for rows in batches:
            write_stream_file(tmp_path / "in", rows)
        await_all(
            start_archive(
                read_records(spark, str(tmp_path / "in"), files_per_batch=1), archiver
            )
        )

    def compact() -> dict:
        return compaction.compact_stream_archive(spark, archiver.folder, compacted_path)

    archive_batches([record(1, 1, 10)], [record(2, 2, 10), record(3, 25, 10)])
    assert compact() == {"days_read": 2, "days_rewritten": 2, "new_records": 3}
    archive_batches([record(4, 26, 10), record(1, 1, 10)])
    files_before = list_data_files(compacted_path)
    source_files = list_data_files(archiver.folder)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_write_failure(patch, "overwrite_partitions", compaction.COMPACTED)
        compact()
    assert list_data_files(compacted_path) == files_before

    assert compact()["days_read"] == 1
    files_after = list_data_files(compacted_path)
    assert (
        compact() == {"days_read": 0, "days_rewritten": 0, "new_records": 0}
        and list_data_files(compacted_path) == files_after
    )
    assert (len(files_after), len(files_after.items() & files_before.items())) == (
        2,
        1,
    ) and list_data_files(archiver.folder) == source_files
    assert_same_table(
        compaction.COMPACTED.read(spark, compacted_path), read_archive(spark, archiver)
    )
