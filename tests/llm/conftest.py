"""Fixtures that precompute each test module's ``QUERY`` on the sample tables in the background."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from billwright.llm.jobs.steps import materialise_step
from tests.llm.corpus import get_sample_folder


@pytest.fixture(scope="session", autouse=True)
def started_queries(request, spark):
    def run_query(query):
        return materialise_step(query(spark.newSession(), get_sample_folder()))

    tests = (
        test for test in request.session.items if "sample_result" in test.fixturenames
    )
    pool = ThreadPoolExecutor(2)
    yield {test.module: pool.submit(run_query, test.module.QUERY) for test in tests}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def sample_result(request, started_queries):
    return started_queries[request.module].result()
