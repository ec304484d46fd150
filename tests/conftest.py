from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from plumehouse.session import create_local_session
from tests.awkward_data import write_edge_case_dataset, write_empty_dataset
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    shared_dir = tmp_path_factory.mktemp("shared")
    session = create_local_session(
        settings={
            "spark.checkpoint.dir": str(shared_dir),
            "spark.sql.warehouse.dir": str(shared_dir),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the landing directory of each test dataset, keyed by name."""
    return {
        "sample": data_folder("sf0.01"),
        "awkward": write_edge_case_dataset(tmp_path_factory.mktemp("awkward")),
        "empty": write_empty_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def computed_ahead(request: pytest.FixtureRequest) -> Iterator[Callable]:
    """Precompute results concurrently to speed up a parametrized test whose cases mostly wait for small Spark jobs.

    ``computed_ahead(request, compute)`` returns ``compute(**parameters)`` for the calling case. The first call submits
    all selected cases of the test to a thread pool.
    """
    futures: dict[str, Future] = {}
    pool = ThreadPoolExecutor(6)

    def get_result(case_request: pytest.FixtureRequest, compute: Callable):
        if case_request.node.nodeid not in futures:
            test_cases = [
                item
                for item in request.session.items
                if item.function is case_request.function
            ]
            futures.update(
                {
                    item.nodeid: pool.submit(compute, **item.callspec.params)
                    for item in test_cases
                }
            )
        return futures[case_request.node.nodeid].result()

    yield get_result
    pool.shutdown(cancel_futures=True)
