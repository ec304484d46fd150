"""Jobs that load, clean and extract the bulk archive."""

from __future__ import annotations

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lit

from plumehouse import schemas
from plumehouse.jobs import Report, job
from plumehouse.operators.ranking import take_smallest_rows
from plumehouse.plans import history
from plumehouse.session import run_concurrently
from plumehouse.sources.gzip_tree import LINES, GzipTree
from plumehouse.sources.lake import HISTORY_ROWS, REFINED_HISTORY
from plumehouse.sources.table import Table

QUARANTINE = Table(
    schemas.columns(schemas.HISTORY_ROWS, reason=schemas.STRING, copies=schemas.BIGINT)
)

MAX_EXTRACT_ROWS = 3_000_000


@job
def backfill_history(
    spark: SparkSession, archive: str, history_rows: str, spread: bool = False
) -> Report:
    """Overwrite the history table with the rows of the archive's gzip CSV files, keeping all columns as strings."""
    lines_df = GzipTree(archive, suffix=history.HISTORY_SUFFIX).pieces(
        spark, LINES, spread=spread
    )
    observation = Observation()
    observed_df = lines_df.observe(
        observation, count_if(coalesce("place", lit(0)) == 0).alias("files")
    )
    rows_written = HISTORY_ROWS.overwrite(
        history.parse_csv_lines(observed_df), history_rows
    )
    return {"files_read": observation.get["files"], "rows_written": rows_written}


@job
def quarantine_history(
    spark: SparkSession, history_rows: str, quarantine: str
) -> Report:
    """Write each distinct invalid archive row to quarantine, with its rejection reason and occurrence count."""
    distinct_rows = QUARANTINE.overwrite(
        history.quarantine(HISTORY_ROWS.read(spark, history_rows)), quarantine
    )
    (rows_rejected,) = QUARANTINE.read(spark, quarantine).agg(F.sum("copies")).first()
    return {"rows_rejected": rows_rejected or 0, "distinct_rows": distinct_rows}


@job
def refine_history(
    spark: SparkSession, history_rows: str, refined_history: str, quarantine: str
) -> Report:
    """Write the typed history partitioned by year and month, and quarantine invalid rows.

    Raises ``RuntimeError`` if the written and rejected row counts don't reconcile with the input.
    """
    raw_df = HISTORY_ROWS.read(spark, history_rows)
    rows_read, rows_written, rows_rejected = run_concurrently(
        spark,
        raw_df.count,
        lambda: REFINED_HISTORY.overwrite(
            history.refine_history(raw_df), refined_history
        ),
        lambda: quarantine_history(spark, history_rows, quarantine)["rows_rejected"],
    )
    if rows_written + rows_rejected != rows_read:
        raise RuntimeError(
            f"history rows don't add up: {rows_read} read, but {rows_written} kept and {rows_rejected} rejected"
        )
    return {
        "rows_read": rows_read,
        "rows_written": rows_written,
        "rows_rejected": rows_rejected,
    }


@job
def extract_history(
    spark: SparkSession, history_rows: str, extract: str, cap: int = MAX_EXTRACT_ROWS
) -> Report:
    """Write a deterministic extract of the archive: its first ``cap`` rows in lexicographic order."""
    return {
        "rows_written": HISTORY_ROWS.overwrite(
            take_smallest_rows(HISTORY_ROWS.read(spark, history_rows), cap), extract
        )
    }
