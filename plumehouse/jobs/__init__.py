"""Batch entry points. A job takes a session and locations, stores its output, and logs and returns a report."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import wraps
from typing import Any

from pyspark.sql import SparkSession

from plumehouse.session import configure_session

Report = dict[str, Any]

log = logging.getLogger("plumehouse.jobs")


def job(function: Callable[..., Report]) -> Callable[..., Report]:
    """Run ``function`` with the library's settings in force, and log what it reports."""

    @wraps(function)
    def run(spark: SparkSession, *args: Any, **kwargs: Any) -> Report:
        report = function(configure_session(spark), *args, **kwargs)
        log.info(
            "%s: %s",
            function.__name__,
            ", ".join(f"{name}={value}" for name, value in report.items()),
        )
        return report

    return run
