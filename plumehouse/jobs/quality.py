"""Non-blocking data quality checks between the refined and curated layers."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from plumehouse.jobs import Report, job, log
from plumehouse.plans import quality
from plumehouse.schemas import BIGINT, STRING, columns
from plumehouse.session import run_concurrently
from plumehouse.sources import lake
from plumehouse.sources.table import Table, literal_rows

ISSUES = Table(
    columns(table_name=STRING, check_name=STRING, bad_rows=BIGINT, total_rows=BIGINT)
)


@job
def check_quality(
    spark: SparkSession, refined_readings: str, refined_weather: str, issues: str
) -> Report:
    """Check both refined tables and write the issues found. An unreadable table is also recorded as an issue."""
    reading_issues, weather_issues = run_concurrently(
        spark,
        partial(
            _collect_issues,
            spark,
            "readings",
            lake.REFINED_READINGS,
            refined_readings,
            quality.reading_issues,
        ),
        partial(
            _collect_issues,
            spark,
            "weather",
            lake.REFINED_WEATHER,
            refined_weather,
            quality.weather_issues,
        ),
    )
    all_issues = reading_issues + weather_issues
    for issue in all_issues:
        log.warning("quality issue in %s: %s (%s of %s rows)", *issue)
    if all_issues:
        log.warning("%d quality issues found; later jobs go on", len(all_issues))
    else:
        log.info("all quality checks passed")
    return {
        "issues": ISSUES.overwrite(
            literal_rows(spark, ISSUES.schema, all_issues), issues
        )
    }


def _collect_issues(
    spark: SparkSession,
    name: str,
    table: Table,
    path: str,
    check: Callable[[DataFrame], DataFrame],
) -> list[tuple]:
    """Collect a table's quality issues to the driver, at most one row per check."""
    try:
        return check(table.read(spark, path)).collect()
    except (PySparkException, Py4JJavaError) as error:
        log.warning(
            "cannot read %s at %s: %s", name, path, str(error).partition("\n")[0]
        )
        return [(name, "unreadable_table", None, None)]
